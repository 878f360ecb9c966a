"""Exact substring deduplication with suffix arrays, keeping the first occurrence of each long byte string.

A corpus-wide suffix array cannot be built in one task, and only adjacent suffixes that share `min_bytes` bytes
matter. The corpus is therefore partitioned into small groups that co-locate equal strings (see `stretches`),
identical stretches are deduplicated to the earliest one, and a suffix array is built for each group.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.core.arrays import (
    to_list_array,
    to_struct_array,
    block_bounds,
    flat_bytes,
    list_offsets,
    list_sums,
    merge_spans,
    lengths_to_offsets,
    parent_indices,
    run_offsets,
)
from riskloom.llm.core.frames import (
    DOC_KEY_COLUMNS,
    Batches,
    make_arrow_udf,
    map_small_groups,
    text_or_empty,
    with_document_lookup,
)
from riskloom.llm.dedup.stretches import (
    BYTES,
    group_stretches,
    find_candidate_stretches,
)
from riskloom.llm.dedup.suffix_sort import build_suffix_arrays
from riskloom.sources.scratch import ScratchTables, materialize

_LOCATION_COLUMNS = [*DOC_KEY_COLUMNS, "first", "windows"]
_LOCATION_SCHEMA = "doc_order long, text_hash long, first int, windows int"
_RESULT_SCHEMA = """n_bytes long, n_removed long, removed_spans array<struct<start: long, end: long>>,
    kept_bytes binary, kept_text string"""
_SORT_BYTES = 1 << 19


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 100, max_variants: int = 64
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of `min_bytes` bytes that also starts earlier in the corpus.

    Occurrences are ordered by document id, then by offset. Substrings may overlap, never cross documents and are
    matched against the original input. Adds `n_bytes`, `n_removed`, the maximal `removed_spans`, `kept_bytes`,
    and `kept_text`, which is `kept_bytes` decoded without the characters split by a span boundary.

    Null, empty and short texts have nothing removed. Rows with the same id and text count as one document, so
    neither precedes the other. Null ids sort last. `max_variants` limits suffix array size and never affects results.
    """
    with ScratchTables(docs.sparkSession) as scratch:
        candidates = find_candidate_stretches(docs, BYTES, min_bytes, scratch)
        variants = group_stretches(
            docs, candidates, BYTES, min_bytes, max_variants, scratch, with_copies=False
        )
        first_occurrences = map_small_groups(
            variants,
            "fingerprint",
            partial(_find_first_occurrences, size=min_bytes),
            _LOCATION_SCHEMA,
        )
        candidate_runs = F.transform(
            "stretches", lambda stretch: stretch.dropFields("fingerprint", "periodic")
        )
        first_runs = F.collect_list(F.struct("first", "windows"))
        runs = candidates.select(*DOC_KEY_COLUMNS, candidate_runs.alias("runs")).union(
            first_occurrences.groupBy(*DOC_KEY_COLUMNS).agg(first_runs)
        )
        runs_by_doc = materialize(
            runs.groupBy(*DOC_KEY_COLUMNS).agg(
                F.flatten(F.collect_list("runs")).alias("runs")
            ),
            "repeated-bytes",
        )
    remove_repeats_udf = make_arrow_udf(
        docs, partial(_remove_repeats, size=min_bytes), _RESULT_SCHEMA
    )
    return with_document_lookup(
        docs, runs_by_doc, lambda row: remove_repeats_udf(text_or_empty(), row["runs"])
    )


def _find_first_occurrences(
    stretches: pa.RecordBatch, groups: np.ndarray, size: int
) -> Batches:
    """Yield the runs of first-occurrence windows. A group with a single non-periodic stretch needs no comparison."""
    group_sizes = np.diff(groups)
    needs_dedup = (group_sizes > 1) | stretches["periodic"].to_numpy(
        zero_copy_only=False
    )[groups[:-1]]
    yield stretches.select(_LOCATION_COLUMNS).filter(~needs_dedup.repeat(group_sizes))
    stretches = stretches.filter(needs_dedup.repeat(group_sizes))
    groups = lengths_to_offsets(group_sizes[needs_dedup])
    for low, high in block_bounds(
        flat_bytes(stretches["content"])[1][groups], _SORT_BYTES
    ):
        yield _deduplicate_windows(
            stretches[groups[low] : groups[high]],
            groups[low : high + 1] - groups[low],
            size,
        )


def _deduplicate_windows(
    stretches: pa.RecordBatch, groups: np.ndarray, size: int
) -> pa.RecordBatch:
    """Return the first occurrence of each distinct window, merged into runs.

    Equal windows are adjacent in their group's suffix array, and the one with the smallest offset is the earliest.
    """
    stretches = stretches.sort_by(
        [(name, "ascending") for name in ("fingerprint", *DOC_KEY_COLUMNS, "first")]
    )
    data, offsets = flat_bytes(stretches["content"])
    suffixes = build_suffix_arrays(data, offsets[groups])
    stretch_indices = parent_indices(offsets)
    windows = suffixes[suffixes + size <= offsets[1:][stretch_indices[suffixes]]]
    substrings = np.ndarray(len(data) - size + 1, f"S{size}", data, strides=1)
    first_occurrences = np.minimum.reduceat(
        windows, run_offsets(substrings[windows])[:-1]
    )
    starts, ends = merge_spans(first_occurrences, first_occurrences + 1)
    locations = stretches.select([*DOC_KEY_COLUMNS, "first"]).take(
        stretch_indices[starts]
    )
    run_starts = (
        locations["first"].to_numpy() + starts - offsets[stretch_indices[starts]]
    )
    return pa.record_batch(
        [
            *locations.columns[:-1],
            run_starts.astype(np.int32),
            (ends - starts).astype(np.int32),
        ],
        _LOCATION_COLUMNS,
    )


def _remove_repeats(texts: pa.Array, runs: pa.ListArray, size: int) -> pa.StructArray:
    data, offsets = flat_bytes(texts)
    run_starts = (
        offsets[parent_indices(list_offsets(runs))]
        + runs.flatten().field("first").to_numpy()
    )
    # First-occurrence runs lie within candidate runs, so endpoints with an odd count delimit the duplicate runs.
    endpoints, counts = np.unique(
        [run_starts, run_starts + runs.flatten().field("windows").to_numpy()],
        return_counts=True,
    )
    endpoints = endpoints[counts % 2 == 1]
    # Leave a one-byte gap between texts so that spans from different documents are not merged.
    text_indices = np.searchsorted(offsets, endpoints[::2], "right") - 1
    starts, ends = merge_spans(
        endpoints[::2] + text_indices, endpoints[1::2] + size - 1 + text_indices
    )
    padded_offsets = offsets + np.arange(len(offsets))
    span_offsets = np.searchsorted(starts, padded_offsets)
    starts, ends = (
        starts - padded_offsets[parent_indices(span_offsets)],
        ends - padded_offsets[parent_indices(span_offsets)],
    )

    kept_parts = []
    for (text_start, text_end), (low, high) in zip(
        pairwise(offsets), pairwise(span_offsets), strict=True
    ):
        text = data[text_start:text_end].tobytes()
        kept_parts.append(
            [
                text[a:b]
                for a, b in zip(
                    [0, *ends[low:high]], [*starts[low:high], None], strict=True
                )
            ]
        )
    return to_struct_array(
        n_bytes=np.diff(offsets),
        n_removed=list_sums(ends - starts, span_offsets),
        removed_spans=to_list_array(
            to_struct_array(start=starts, end=ends), span_offsets
        ),
        kept_bytes=pa.array([b"".join(parts) for parts in kept_parts], pa.binary()),
        kept_text=pa.array(
            [
                "".join(part.decode(errors="ignore") for part in parts)
                for parts in kept_parts
            ],
            pa.string(),
        ),
    )
