"""Remove every occurrence of repeated word sequences using sharded Aho-Corasick automata.

Repeated passages are verified word by word, then partitioned by anchor into automata of bounded size. Scanning
every document with every automaton would be quadratic, so each stretch of a document is routed only to the shard
that owns its anchor (see `stretches`). That shard alone is enough to find its repeated windows.
"""

from collections.abc import Callable
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.core.arrays import (
    to_list_array,
    to_struct_array,
    dictionary_encode,
    flat_words,
    list_offsets,
    list_sums,
    merge_spans,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    window_codes,
    window_starts,
)
from riskloom.llm.core.frames import (
    DOC_KEY_COLUMNS,
    Batches,
    make_arrow_udf,
    broadcast_if_small,
    map_small_groups,
    probe_shards,
    text_or_empty,
    with_document_lookup,
)
from riskloom.llm.dedup.stretches import (
    WORDS,
    group_stretches,
    find_candidate_stretches,
)
from riskloom.sources.scratch import ScratchTables, materialize

_RESULT_SCHEMA = "n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>, kept_text string"


def remove_repeated_phrases(
    docs: DataFrame,
    min_words: int = 35,
    automaton_bytes: int = 1 << 17,
    stretches_per_replica: int = 20_000,
    most_variants: int = 1024,
) -> DataFrame:
    """Remove every word covered by a sequence of `min_words` words that occurs more than once in the corpus.

    Text is split on ASCII whitespace and words are compared exactly. Duplicates are detected on the original
    input, and all occurrences are removed, including the first and those within a single document. Adds `n_words`,
    `n_removed`, `removed_spans` (merged spans in word offsets) and `kept_text` (the remaining words joined by
    single spaces).

    Nothing is removed from null, empty or short texts. Ids are ignored, so duplicate rows count as repeats and
    their phrases are removed from both. The last three parameters limit per-task work and never affect the result.
    """
    with ScratchTables(docs.sparkSession) as scratch:
        candidates = find_candidate_stretches(docs, WORDS, min_words, scratch)
        stretches = group_stretches(
            docs, candidates, WORDS, min_words, most_variants, scratch, with_copies=True
        )
        variants = stretches.groupBy("fingerprint", "content").count()
        find_passages = partial(_find_repeated_passages, size=min_words)
        passages = scratch.store(
            map_small_groups(
                variants,
                "fingerprint",
                find_passages,
                "fingerprint long, content string",
            )
        )
        sharded = _assign_shards(
            passages, stretches, automaton_bytes, stretches_per_replica, scratch
        )
        matches = probe_shards(
            *sharded,
            _build_matcher,
            "doc_order long, text_hash long, start int, end int",
        )
        spans = F.collect_set(F.struct("start", "end")).alias("spans")
        occurrences = materialize(
            matches.groupBy(*DOC_KEY_COLUMNS).agg(spans), "repeated-phrases"
        )
    remove_spans_udf = make_arrow_udf(docs, _remove_spans, _RESULT_SCHEMA)
    return with_document_lookup(
        docs,
        occurrences,
        lambda match: remove_spans_udf(text_or_empty(), match["spans"]),
    )


def _find_repeated_passages(
    variants: pa.RecordBatch, groups: np.ndarray, size: int
) -> Batches:
    """Yield the maximal passages within stretches in which every window occurs at least twice in its group.

    Words are encoded per group, because the same occurrence can also appear in another, more finely split group.
    """
    words, offsets = flat_words(variants["content"])
    window_positions, window_offsets = window_starts(offsets, size)
    codes = window_codes(
        dictionary_encode(
            parent_indices(offsets[groups]) << 32 | dictionary_encode(words)
        ),
        size,
    )[window_positions]
    counts = np.bincount(
        codes, variants["count"].to_numpy()[parent_indices(window_offsets)]
    )
    repeated_positions = window_positions[counts[codes] > 1]
    starts, ends = merge_spans(repeated_positions, repeated_positions + 1)
    lengths = ends - starts + size - 1
    passages = pc.binary_join(
        to_list_array(
            words.take(concat_ranges(starts, lengths)), lengths_to_offsets(lengths)
        ),
        " ",
    )
    fingerprints = variants["fingerprint"].take(
        np.searchsorted(offsets, starts, "right") - 1
    )
    table = pa.table({"fingerprint": fingerprints, "content": passages})
    yield from table.group_by(table.column_names, use_threads=False).aggregate(
        []
    ).to_batches()


def _assign_shards(
    passages: DataFrame,
    stretches: DataFrame,
    automaton_bytes: int,
    stretches_per_replica: int,
    scratch: ScratchTables,
) -> tuple[DataFrame, DataFrame]:
    """Assign a `shard` to passages and stretches, replicating heavily probed automata across tasks to reduce skew."""
    num_automata = (
        passages.agg(F.sum(F.octet_length("content"))).first()[0] or 0
    ) // automaton_bytes + 1
    automaton_id = F.pmod("fingerprint", F.lit(num_automata)).alias("automaton")
    replica_counts = stretches.groupBy(automaton_id).agg(
        F.ceil(F.count("*") / stretches_per_replica).alias("replicas")
    )
    hot_automata = broadcast_if_small(
        scratch.store(replica_counts.filter(F.col("replicas") > 1))
    )
    num_replicas = F.coalesce("replicas", F.lit(1))
    shard = (F.col("replica") * num_automata + F.col("automaton")).alias("shard")
    entries = passages.select("*", automaton_id).join(hot_automata, "automaton", "left")
    probes = stretches.select("*", automaton_id).join(hot_automata, "automaton", "left")
    return (
        entries.withColumn(
            "replica", F.explode(F.sequence(F.lit(0), num_replicas - 1))
        ).select(shard, "content"),
        probes.withColumn(
            "replica", F.pmod(F.xxhash64(*DOC_KEY_COLUMNS, "first"), num_replicas)
        ).select(shard, "content", *DOC_KEY_COLUMNS, "first"),
    )


def _build_matcher(
    passages: pa.RecordBatch,
) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    """Build a search function for the passages. Passages and stretches are space-padded to match whole words only."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for passage in passages["content"].to_pylist():
        automaton.add_word(f" {passage} ")
    automaton.make_automaton()

    def search(stretches: pa.RecordBatch) -> pa.RecordBatch:
        spans = []
        for row_index, content in enumerate(
            stretches["content"].to_numpy(zero_copy_only=False)
        ):
            text = f" {content} "
            # A stretch is shorter than two windows, so its matches overlap and form one span.
            if matches := list(automaton.iter(text)):
                start = min(end_index - length for end_index, length in matches) + 1
                spans.append(
                    (
                        row_index,
                        text.count(" ", 0, start),
                        text.count(" ", 0, matches[-1][0]),
                    )
                )
        row_indices, starts, ends = np.array(spans, np.int32).reshape(-1, 3).T
        stretch_starts = stretches["first"].to_numpy()[row_indices]
        keys = stretches.select(DOC_KEY_COLUMNS).take(row_indices).columns
        return pa.record_batch(
            [*keys, stretch_starts + starts, stretch_starts + ends],
            [*DOC_KEY_COLUMNS, "start", "end"],
        )

    return search


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    words, offsets = flat_words(texts)
    # Pad each text by one position so that spans from different documents are not merged.
    padded_offsets = offsets + np.arange(len(offsets))
    shifts = padded_offsets[parent_indices(list_offsets(spans))]
    starts, ends = merge_spans(
        *(shifts + endpoints.to_numpy() for endpoints in spans.flatten().flatten())
    )
    span_offsets = np.searchsorted(starts, padded_offsets)
    doc_indices = parent_indices(span_offsets)
    keep_mask = np.ones(len(words), bool)
    keep_mask[concat_ranges(starts - doc_indices, ends - starts)] = False
    return to_struct_array(
        n_words=np.diff(offsets),
        n_removed=list_sums(ends - starts, span_offsets),
        removed_spans=to_list_array(
            to_struct_array(
                start=starts - padded_offsets[doc_indices],
                end=ends - padded_offsets[doc_indices],
            ),
            span_offsets,
        ),
        kept_text=pc.binary_join(
            to_list_array(
                words.filter(keep_mask), lengths_to_offsets(keep_mask)[offsets]
            ),
            " ",
        ),
    )
