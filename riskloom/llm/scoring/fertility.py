"""Quality rules based on tokeniser fertility: low-quality text has unusually many, few or repetitive tokens."""

from collections.abc import Callable
from functools import partial
from itertools import chain, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from riskloom.llm.core.arrays import (
    to_list_array,
    to_struct_array,
    dictionary_encode,
    flat_bytes,
    flat_words,
    list_sums,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    iter_text_blocks,
    window_codes,
    window_starts,
)
from riskloom.llm.core.frames import (
    DOC_KEY_COLUMNS,
    broadcast_if_small,
    document_key,
    make_arrow_udf_with_setup,
    text_or_empty,
    with_lookup,
)
from riskloom.llm.tokens.vocabularies import SPLIT_PATTERN, WordCache, read_ranks
from riskloom.sources.scratch import materialize


class Script(NamedTuple):
    """A script family, identified by the UTF-8 lead bytes of its letters, and its absolute quality thresholds."""

    lead_bytes: tuple[int, ...]
    least_chars_per_token: float
    most_fallback_share: float
    spaces_words: bool = True


SCRIPTS = {
    "none": Script((), 1.2, 0.2),
    "latin": Script(
        (*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xCA)), 1.2, 0.2
    ),
    "greek": Script((0xCE, 0xCF), 0.7, 0.3),
    "cyrillic": Script(tuple(range(0xD0, 0xD5)), 1.0, 0.3),
    "hebrew": Script((0xD7,), 0.6, 0.4),
    "arabic": Script(tuple(range(0xD8, 0xDC)), 0.6, 0.4),
    "brahmic": Script((0xE0,), 0.25, 1.0, spaces_words=False),
    "han": Script(tuple(range(0xE3, 0xEA)), 0.4, 0.9, spaces_words=False),
    "hangul": Script(tuple(range(0xEA, 0xEE)), 0.35, 0.9),
    "other": Script(
        (0xD5, 0xD6, *range(0xDC, 0xE0), 0xE1), 0.25, 1.0, spaces_words=False
    ),
}


class QualityRules(NamedTuple):
    """Base thresholds and the allowed deviation from the median for a document's language and script.

    The ratios and the fallback margin do not depend on group size.
    """

    least_words: int = 50
    most_repeated_percent: int = 50
    chars_per_token_ratio: float = 1.45
    tokens_per_word_ratio: float = 1.5
    entropy_ratio: float = 1.1
    fallback_margin: float = 0.15


_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_FERTILITY_COLUMNS = (
    "chars_per_token",
    "tokens_per_word",
    "fallback_share",
    "token_entropy",
)
_METRICS_SCHEMA = ", ".join(
    [
        *(f"{name} long" for name in _COUNT_COLUMNS),
        "script string",
        *(f"{f} double" for f in _FERTILITY_COLUMNS),
    ]
)
_SYMBOLS = list(b"#*$%&|<>")
_WORD_LEAD_BYTES = [
    byte
    for byte in range(256)
    if not bytes([byte]).isspace() and not 0x80 <= byte < 0xC0
]
_REPEAT_WORDS = 3
_ENTROPY_WINDOW = 96
# Drop the lookahead: it only matters between words and overflows the regex stack on long runs of wide spaces.
_WORD_PATTERN = SPLIT_PATTERN.replace(r"\s+(?!\S)|", "")
_BLOCK_BYTES = 1 << 18


def evaluate_quality(
    docs: DataFrame,
    sentencepiece_file: Path | str,
    ranks_file: Path | str,
    rules: QualityRules | None = None,
) -> DataFrame:
    """Add quality metrics and a `kept` flag to each document. Requires a `lang` column.

    Counts: `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank lines that duplicate an earlier line) and
    `n_repeat_words` (words in repeated trigrams); `base_failed` flags documents that are too short or too
    repetitive. Fertility metrics, averaged over both tokenisers: `chars_per_token`, `tokens_per_word`,
    `fallback_share` (fraction of byte-fallback tokens) and `token_entropy` (over 96-token windows,
    normalised by the maximum possible). `rejection` names the first rule that a document fails.

    A text without words has null fertility metrics and fails the base rules. A null `lang` forms its own group.
    Medians cover all rows that pass the base rules, including duplicates. A value equal to a threshold passes.
    """
    rules = rules or QualityRules()
    vocabularies = docs.sparkSession.sparkContext.broadcast(
        _load_tokenizers(sentencepiece_file, ranks_file)
    )
    metrics_udf = make_arrow_udf_with_setup(
        docs, partial(_make_metrics_function, vocabularies), _METRICS_SCHEMA
    )
    language = F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("language")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.most_repeated_percent * F.col(
        "n_words"
    )
    metrics_df = docs.select(
        *document_key(), language, metrics_udf(text_or_empty()).alias("measures")
    )
    metrics_df = metrics_df.select(*DOC_KEY_COLUMNS, "language", "measures.*")
    metrics_df = metrics_df.withColumn(
        "base_failed", (F.col("n_words") < rules.least_words) | is_repetitive
    )
    metrics_df = materialize(metrics_df, "fertility")

    # Round first so that each median only merges small histograms, regardless of a language's document count.
    medians = [
        F.median(F.round(name, 2)).alias(f"usual_{name}") for name in _FERTILITY_COLUMNS
    ]
    baselines = metrics_df.filter(~F.col("base_failed")).groupBy("language", "script")
    baselines = broadcast_if_small(
        materialize(baselines.agg(*medians), "fertility-medians")
    )
    results_df = metrics_df.join(baselines, ["language", "script"], "left").select(
        F.struct(*DOC_KEY_COLUMNS, "language").alias("key"),
        *_COUNT_COLUMNS,
        "base_failed",
        _rejection_reason(rules).isNull().alias("kept"),
        _rejection_reason(rules).alias("rejection"),
        "script",
        *_FERTILITY_COLUMNS,
    )
    join_key = F.struct(*document_key(), language)
    return with_lookup(
        docs, join_key, results_df.dropDuplicates(["key"]), lambda row: row
    )


def _rejection_reason(rules: QualityRules) -> Column:
    def get_script_setting(field: str) -> Column:
        pairs = chain.from_iterable(
            (name, getattr(script, field)) for name, script in SCRIPTS.items()
        )
        return F.create_map(*map(F.lit, pairs))[F.col("script")]

    def is_high_outlier(name: str, ratio: float) -> Column:
        return F.col(name) > F.col(f"usual_{name}") * ratio

    def is_low_outlier(name: str, ratio: float) -> Column:
        return F.col(name) < F.col(f"usual_{name}") / ratio

    max_fallback_share = F.col("usual_fallback_share") + rules.fallback_margin
    return (
        F.when(F.col("base_failed"), "base")
        .when(
            F.col("fallback_share")
            > F.least(max_fallback_share, get_script_setting("most_fallback_share")),
            "byte_fallback",
        )
        .when(
            F.col("chars_per_token") < get_script_setting("least_chars_per_token"),
            "short_tokens",
        )
        .when(
            is_low_outlier("chars_per_token", rules.chars_per_token_ratio),
            "short_tokens",
        )
        .when(
            is_high_outlier("chars_per_token", rules.chars_per_token_ratio),
            "long_tokens",
        )
        .when(
            get_script_setting("spaces_words")
            & is_high_outlier("tokens_per_word", rules.tokens_per_word_ratio),
            "shattered_words",
        )
        .when(is_low_outlier("token_entropy", rules.entropy_ratio), "low_entropy")
    )


def _load_tokenizers(sentencepiece_file: Path | str, ranks_file: Path | str) -> tuple:
    """Load both tokenisers, each with a mask of its byte-fallback token ids (raw bytes, not whole characters)."""
    sp_tokenizer = SentencePieceProcessor(model_file=str(sentencepiece_file))
    ranks = read_ranks(ranks_file)
    bpe_fallback_mask = np.zeros(max(ranks.values()) + 1, bool)
    bpe_fallback_mask[
        [
            rank
            for token, rank in ranks.items()
            if token.decode(errors="ignore").encode() != token
        ]
    ] = True
    bpe_tokenizer = tiktoken.Encoding(
        "fertility", pat_str=_WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return (
        sp_tokenizer,
        bpe_tokenizer,
        [
            np.array(sp_tokenizer.is_byte(list(range(len(sp_tokenizer))))),
            bpe_fallback_mask,
        ],
    )


def _make_metrics_function(
    vocabularies: Broadcast,
) -> Callable[[pa.Array], pa.StructArray]:
    sp_tokenizer, bpe_tokenizer, fallback_masks = vocabularies.value
    cache = WordCache(
        [
            lambda words: _to_id_list_array(sp_tokenizer.encode(words, num_threads=1)),
            lambda words: _to_id_list_array(
                [bpe_tokenizer.encode_ordinary(f" {word}") for word in words]
            ),
        ]
    )

    def compute_metrics(texts: pa.Array) -> pa.StructArray:
        counts = pa.concat_arrays(
            [
                _compute_text_counts(texts[block])
                for block in iter_text_blocks(texts, _BLOCK_BYTES)
            ]
        )
        n_words = counts.field("n_words").to_numpy()
        n_chars = counts.field("word_chars").to_numpy()
        encodings = zip(cache.encode(*flat_words(texts)), fallback_masks, strict=True)
        means = np.mean(
            [
                _compute_fertility(*encoding, mask, n_words, n_chars)
                for encoding, mask in encodings
            ],
            axis=0,
        )
        fertility = {
            name: pa.array(values, mask=n_words == 0)
            for name, values in zip(_FERTILITY_COLUMNS, means, strict=True)
        }
        return to_struct_array(
            **dict(zip(counts.type.names, counts.flatten(), strict=True)), **fertility
        )

    return compute_metrics


def _to_id_list_array(id_lists: list[list[int]]) -> pa.ListArray:
    offsets = lengths_to_offsets(
        np.fromiter(map(len, id_lists), np.int64, len(id_lists))
    )
    return to_list_array(
        np.fromiter(chain.from_iterable(id_lists), np.int32, offsets[-1]), offsets
    )


def _compute_fertility(
    ids: np.ndarray,
    offsets: np.ndarray,
    fallback_mask: np.ndarray,
    n_words: np.ndarray,
    n_chars: np.ndarray,
) -> list[np.ndarray]:
    n_tokens = np.maximum(np.diff(offsets), 1)
    fallback_share = list_sums(fallback_mask[ids], offsets) / n_tokens
    return [
        n_chars / n_tokens,
        n_tokens / np.maximum(n_words, 1),
        fallback_share,
        _mean_window_entropy(ids, offsets),
    ]


def _mean_window_entropy(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each text's mean normalised window entropy. Unlike whole-text entropy, it does not grow with length."""
    n_windows = -(-np.diff(offsets) // _ENTROPY_WINDOW)
    sizes = np.minimum(np.diff(offsets), _ENTROPY_WINDOW).repeat(n_windows)
    starts = offsets[:-1].repeat(n_windows) + _ENTROPY_WINDOW * concat_ranges(
        0, n_windows
    )
    window_tokens = ids[
        concat_ranges(np.minimum(starts, offsets[1:].repeat(n_windows) - sizes), sizes)
    ]
    keys, counts = np.unique(
        parent_indices(lengths_to_offsets(sizes)) << 32 | window_tokens,
        return_counts=True,
    )
    entropy = (
        np.log2(sizes)
        - np.bincount(keys >> 32, counts * np.log2(counts), len(sizes)) / sizes
    )
    return list_sums(
        entropy / np.log2(np.maximum(sizes, 2)), lengths_to_offsets(n_windows)
    ) / np.maximum(n_windows, 1)


def _compute_text_counts(texts: pa.Array) -> pa.StructArray:
    data, byte_offsets = flat_bytes(texts)
    text_bytes = [data[start:end] for start, end in pairwise(byte_offsets)]
    byte_counts = np.array([np.bincount(text, minlength=256) for text in text_bytes])
    letter_counts = [
        byte_counts[:, list(script.lead_bytes)].sum(axis=1)
        for script in SCRIPTS.values()
    ]
    lines_per_text = (
        [line for line in text.tobytes().split(b"\n") if line.strip()]
        for text in text_bytes
    )

    words, offsets = flat_words(texts)
    windows, window_offsets = window_starts(offsets, _REPEAT_WORDS)
    codes = dictionary_encode(
        parent_indices(window_offsets) << 32
        | window_codes(dictionary_encode(words), _REPEAT_WORDS)[windows]
    )
    is_repeated = np.zeros(len(words), bool)
    is_repeated[
        windows[np.bincount(codes)[codes] > 1, None] + np.arange(_REPEAT_WORDS)
    ] = True
    return to_struct_array(
        n_words=np.diff(offsets),
        word_chars=byte_counts[:, _WORD_LEAD_BYTES].sum(axis=1),
        n_symbols=byte_counts[:, _SYMBOLS].sum(axis=1),
        n_dup_lines=np.array(
            [len(lines) - len(set(lines)) for lines in lines_per_text]
        ),
        n_repeat_words=list_sums(is_repeated, offsets),
        script=pa.array(list(SCRIPTS)).take(np.argmax(letter_counts, axis=0)),
    )
