"""Pack documents into training sequences by concatenating their token ids and splitting at a fixed length.

Token ids are stored as little-endian uint32 values in binary columns, matching the training shard format.
"""

import os
from collections.abc import Callable
from functools import partial
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from riskloom.llm.core.arrays import (
    to_list_array,
    to_struct_array,
    to_binary_array,
    flat_bytes,
    lengths_to_offsets,
)
from riskloom.llm.core.frames import (
    broadcast_if_small,
    make_arrow_udf_with_setup,
    text_or_empty,
)
from riskloom.llm.tokens.vocabularies import (
    TOKEN_IDS_TYPE,
    WordCache,
    split_at_word_boundaries,
    find_word_boundaries,
)
from riskloom.operators.rows import small_frame
from riskloom.sources.scratch import materialize

ID_BYTES = 4

_WORDS_PER_STRING = 128


def pack_documents(
    docs: DataFrame, tokenizer_file: Path | str, length: int = 1024, separator: int = 0
) -> DataFrame:
    """Return one row per document piece, packed so that every sequence but the last has exactly `length` tokens.

    Each document is terminated by `separator`; special token strings in the text are encoded as ordinary text.
    Output columns are `doc_id`, the piece's `start` within the document's `doc_tokens` tokens, its `length` and
    `ids`, and its `sequence_id` and `offset` in that sequence. Documents are packed in input partition order.

    Null or empty text yields only the separator, and long text spans multiple sequences. All rows are packed,
    including those with a null or duplicate id. Other input columns are dropped.

    The first pass materializes the token ids with partition-local offsets. The second adds the cumulative token
    count of earlier partitions and splits at sequence boundaries. Token ids are never shuffled, and materializing
    keeps the order stable if an executor is lost.
    """
    if length < 1:
        raise ValueError("length must be positive")
    spark = docs.sparkSession
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    broadcast_tokenizer = spark.sparkContext.broadcast(
        (tokenizer, _token_byte_lengths(tokenizer))
    )
    return_type = "part int, within long, doc_tokens long, ids binary"
    # Offsets depend on preceding rows, so the optimizer must not reorder or duplicate this UDF.
    tokenize = make_arrow_udf_with_setup(
        docs, partial(_make_tokenize_fn, broadcast_tokenizer, separator), return_type
    ).asNondeterministic()
    tokens = docs.select("doc_id", tokenize(text_or_empty()).alias("tokens")).select(
        "doc_id", "tokens.*"
    )
    tokens = materialize(tokens, "token-ids")

    partition_totals = dict(sorted(tokens.groupBy("part").sum("doc_tokens").collect()))
    partition_offsets = list(
        zip(
            partition_totals,
            accumulate(partition_totals.values(), initial=0),
            strict=False,
        )
    )
    with_offsets = tokens.join(
        broadcast_if_small(
            small_frame(spark, partition_offsets, "part int, base long")
        ),
        "part",
    )
    with_offsets = with_offsets.withColumn("begin", F.col("base") + F.col("within"))
    sequence_ids = F.expr(
        f"sequence(begin div {length}, (begin + doc_tokens - 1) div {length})"
    )
    sequence_start_in_doc = F.col("sequence_id") * length - F.col("begin")
    start = F.greatest(sequence_start_in_doc, F.lit(0))
    size = F.least(sequence_start_in_doc + length, "doc_tokens") - start
    return with_offsets.withColumn("sequence_id", F.explode(sequence_ids)).select(
        "doc_id",
        start.alias("start"),
        size.alias("length"),
        F.substring(
            "ids", (start * ID_BYTES + 1).cast("int"), (size * ID_BYTES).cast("int")
        ).alias("ids"),
        "doc_tokens",
        "sequence_id",
        (start - sequence_start_in_doc).alias("offset"),
    )


def assemble_sequences(
    pieces: DataFrame, length: int = 1024, pad_token_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its `n_tokens`, `ids` and document `boundaries`.

    Short sequences are padded to `length` unless their token count is a power of two.
    """
    fields = ["offset", "length", "doc_id", "start"]
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct(*fields, "ids"))).alias("pieces"),
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded = F.rpad(
        ids, length * ID_BYTES, F.lit(pad_token_id.to_bytes(ID_BYTES, "little"))
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"),
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias(
            "boundaries"
        ),
    )


def _make_tokenize_fn(
    shared: Broadcast, separator: int
) -> Callable[[pa.Array], pa.StructArray]:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer, token_bytes = shared.value
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    can_split_words, running_total = _supports_word_splitting(tokenizer), 0
    encode = (
        partial(_encode_words, tokenizer, token_bytes)
        if can_split_words
        else partial(_encode_texts, tokenizer)
    )
    cache = WordCache([encode])

    def tokenize(texts: pa.Array) -> pa.StructArray:
        nonlocal running_total
        [(ids, offsets)] = cache.encode(
            *(
                split_at_word_boundaries(texts)
                if can_split_words
                else (texts, np.arange(len(texts) + 1))
            )
        )
        ids, offsets = np.insert(ids, offsets[1:], separator).astype(
            "<u4"
        ), offsets + np.arange(len(offsets))
        offsets_in_partition, running_total = (
            running_total + offsets[:-1],
            running_total + offsets[-1],
        )
        return to_struct_array(
            part=np.full(len(texts), TaskContext.get().partitionId(), np.int32),
            within=offsets_in_partition,
            doc_tokens=np.diff(offsets),
            ids=to_binary_array(ids.view(np.uint8), offsets * ID_BYTES),
        )

    return tokenize


def _encode_texts(tokenizer: Tokenizer, texts: list[str]) -> pa.ListArray:
    return pa.array(
        [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ],
        TOKEN_IDS_TYPE,
    )


def _encode_words(
    tokenizer: Tokenizer, token_bytes: np.ndarray, words: list[str]
) -> pa.ListArray:
    """Encode words, concatenating those the tokenizer will split again to amortize per-call overhead."""
    data, offsets = flat_bytes(pa.array(words, pa.string()))
    chunks = to_binary_array(
        data,
        np.union1d(
            offsets[~find_word_boundaries(data)[offsets]], offsets[::_WORDS_PER_STRING]
        ),
    )
    ids = _encode_texts(tokenizer, chunks.cast(pa.string()).to_pylist()).flatten()
    return to_list_array(
        ids, np.searchsorted(lengths_to_offsets(token_bytes[ids.to_numpy()]), offsets)
    )


def _token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray:
    """Return the byte length of each token by id. Byte-level vocabularies represent each byte as one character."""
    return np.array(
        [
            len(tokenizer.id_to_token(token_id) or "")
            for token_id in range(tokenizer.get_vocab_size())
        ]
    )


def _supports_word_splitting(tokenizer: Tokenizer) -> bool:
    """Return whether `split_at_word_boundaries` preserves token ids, as it does for plain byte-level tokenizers."""
    pre_tokenizer = tokenizer.pre_tokenizer
    is_plain = tokenizer.normalizer is None and all(
        t.special for t in tokenizer.get_added_tokens_decoder().values()
    )
    return (
        is_plain
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
