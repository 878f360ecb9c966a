"""Co-locate identical sliding windows across a corpus without shuffling every window.

A window's anchor is its minimizer, the sub-window with the smallest hash, so identical windows share an anchor.
Consecutive windows usually share one too, and are shuffled together as a single "stretch". A stretch whose anchor
occurs nowhere else cannot contain a duplicate window and is never extracted from its text. Hashes are used only
to partition stretches; windows are compared by content.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.core.arrays import (
    to_list_array,
    to_struct_array,
    flat_bytes,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    reduce_windows,
    window_hashes,
    window_starts,
    word_hashes,
)
from riskloom.llm.core.frames import (
    DOC_KEY_COLUMNS,
    WORD_PATTERN,
    make_arrow_udf,
    broadcast_if_small,
    document_key,
    text_or_empty,
)
from riskloom.llm.core.recurrence import find_duplicate_rows, flag_batch_duplicates
from riskloom.operators.rows import union_by_name
from riskloom.sources.scratch import ScratchTables

_STRETCH_FIELDS = "fingerprint: long, first: int, windows: int, periodic: boolean"
_WINDOWS_PER_BLOCK = 1 << 15
_POSITION_MASK = np.uint64(2**32 - 1)


class TextUnit(NamedTuple):
    """A tokenization unit: `numbers` encodes texts as integers, `listed` tokenizes a text and `part` slices the tokens."""

    numbers: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    listed: Callable[[Column], Column]
    part: Callable[[Column, Column, Column], Column]


BYTES = TextUnit(flat_bytes, lambda text: text.cast("binary"), F.substring)
WORDS = TextUnit(
    word_hashes,
    lambda text: F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
    lambda words, start, length: F.concat_ws(" ", F.slice(words, start, length)),
)


def find_candidate_stretches(
    docs: DataFrame, unit: TextUnit, size: int, scratch: ScratchTables
) -> DataFrame:
    """Return, per document key, the `stretches` that may contain a window of `size` units repeated in the corpus.

    Each stretch has a `fingerprint` (anchor hash), `first` (position of its first window), `windows` (window
    count, at most `size`) and `periodic` (whether two of its own windows may be identical).
    """
    locate = _make_stretch_locator(unit, size, _anchor_sizes(size)[0])
    locate_udf = make_arrow_udf(
        docs,
        lambda batch: flag_batch_duplicates(locate(batch)),
        f"array<struct<{_STRETCH_FIELDS}, known: boolean>>",
    )
    with ScratchTables(docs.sparkSession) as local_scratch:
        located = local_scratch.store(
            docs.select(*document_key(), locate_udf(text_or_empty()).alias("stretches"))
        )
        candidates = find_duplicate_rows(
            located.select(*DOC_KEY_COLUMNS, F.inline("stretches")),
            also=F.col("periodic"),
        )
        stretch_set = F.collect_set(
            F.struct("fingerprint", "first", "windows", "periodic")
        )
        return scratch.store(
            candidates.groupBy(*DOC_KEY_COLUMNS).agg(stretch_set.alias("stretches"))
        )


def group_stretches(
    docs: DataFrame,
    candidates: DataFrame,
    unit: TextUnit,
    size: int,
    max_variants: int,
    scratch: ScratchTables,
    with_copies: bool,
) -> DataFrame:
    """Return one row per stretch from `find_candidate_stretches`, with its `content`.

    Duplicate stretches are all kept if `with_copies` is set; otherwise only the earliest is kept.

    Identical windows end up in stretches with the same `fingerprint`, and each fingerprint has at most
    `max_variants` distinct contents. If a common line pushes an anchor over that limit, one copy of each variant
    is re-split using longer anchors, and finally whole windows. Exact duplicates only need to be grouped with
    each other, so they are not re-split.
    """

    def extract_and_store(df: DataFrame) -> DataFrame:
        if with_copies:
            return scratch.store(_extract_stretches(df, unit, size))
        # Materialize before deduplicating to release the shuffled texts before the stretches are shuffled.
        with ScratchTables(docs.sparkSession) as local_scratch:
            return scratch.store(
                _deduplicate_stretches(
                    local_scratch.store(_extract_stretches(df, unit, size))
                )
            )

    texts = docs.select(
        *document_key(), F.lit(0).alias("first"), text_or_empty().alias("content")
    )
    stretches = extract_and_store(texts.join(candidates, list(DOC_KEY_COLUMNS)))
    finalized = []
    for anchor_size in _anchor_sizes(size)[1:]:
        variant_counts = stretches.groupBy("fingerprint").agg(
            F.count_distinct(F.xxhash64("content")).alias("variants")
        )
        hot_keys = scratch.store(
            variant_counts.filter(F.col("variants") > max_variants).select(
                "fingerprint"
            )
        )
        if hot_keys.isEmpty():
            break
        hot_keys = broadcast_if_small(hot_keys)
        finalized.append(stretches.join(hot_keys, "fingerprint", "anti"))
        skewed = stretches.join(hot_keys, "fingerprint", "semi")
        if with_copies:
            finalized.append(
                skewed.withColumn(
                    "fingerprint", F.xxhash64("content", F.lit(anchor_size))
                )
            )
            skewed = _deduplicate_stretches(skewed)
        locate_udf = make_arrow_udf(
            docs,
            _make_stretch_locator(unit, size, anchor_size),
            f"array<struct<{_STRETCH_FIELDS}>>",
        )
        stretches = extract_and_store(
            skewed.withColumn("stretches", F.explode(F.array(locate_udf("content"))))
        )
    return union_by_name(*finalized, stretches)


def _deduplicate_stretches(stretches: DataFrame) -> DataFrame:
    grouped = stretches.groupBy("fingerprint", "content", "windows", "periodic")
    return (
        grouped.agg(F.min(F.struct(*DOC_KEY_COLUMNS, "first")).alias("earliest"))
        .select("*", "earliest.*")
        .drop("earliest")
    )


def _anchor_sizes(size: int) -> list[int]:
    """Return gradually increasing anchor sizes. Short anchors give fewer stretches; long ones give smaller groups."""
    if size < 2:
        raise ValueError("a window needs at least two units")
    return sorted({max(1, size * percent // 100) for percent in (32, 64, 88, 100)})


def _extract_stretches(df: DataFrame, unit: TextUnit, size: int) -> DataFrame:
    tokenized = df.select(
        *DOC_KEY_COLUMNS,
        F.col("first").alias("base"),
        unit.listed(F.col("content")).alias("units"),
        "stretches",
    )
    return tokenized.select(
        *DOC_KEY_COLUMNS, "base", "units", F.inline("stretches")
    ).select(
        *DOC_KEY_COLUMNS,
        "fingerprint",
        (F.col("base") + F.col("first")).alias("first"),
        "windows",
        "periodic",
        unit.part(
            F.col("units"), F.col("first") + 1, F.col("windows") + size - 1
        ).alias("content"),
    )


def _make_stretch_locator(
    unit: TextUnit, size: int, anchor_size: int
) -> Callable[[pa.Array], pa.ListArray]:
    """Build a function that maps texts to their stretches, processing windows in blocks even within one long text."""
    encode = unit.numbers

    def locate(texts: pa.Array) -> pa.ListArray:
        tokens, offsets = encode(texts)
        blocks = [
            _locate_stretches(
                tokens[start : start + _WINDOWS_PER_BLOCK + size - 1],
                offsets - start,
                size,
                anchor_size,
            )
            for start in range(0, len(tokens) + 1, _WINDOWS_PER_BLOCK)
        ]
        return to_list_array(
            pa.concat_arrays([stretches for stretches, _ in blocks]),
            lengths_to_offsets(sum(counts for _, counts in blocks)),
        )

    return locate


def _locate_stretches(
    tokens: np.ndarray, offsets: np.ndarray, size: int, anchor_size: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the stretches in a block of tokens and their count per text. Texts may extend past either end of the block."""
    hashes = window_hashes(tokens.astype(np.uint64), anchor_size)
    packed_hashes = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    window_positions, window_offsets = window_starts(offsets.clip(0, len(tokens)), size)
    anchor_positions = (
        reduce_windows(packed_hashes, size - anchor_size + 1, np.minimum)[
            window_positions
        ]
        & _POSITION_MASK
    ).view(np.int64)
    anchor_hashes = hashes[anchor_positions].view(np.int64)

    run_bounds = np.union1d(run_offsets(anchor_hashes), window_offsets)
    stretches_per_run = -(-np.diff(run_bounds) // size)
    starts = np.repeat(run_bounds[:-1], stretches_per_run) + size * concat_ranges(
        0, stretches_per_run
    )
    lengths = np.diff(starts, append=len(window_positions))
    stretch_offsets = np.searchsorted(starts, window_offsets)
    stretches = to_struct_array(
        fingerprint=anchor_hashes[starts],
        first=(
            window_positions[starts] - offsets[parent_indices(stretch_offsets)]
        ).astype(np.int32),
        windows=lengths.astype(np.int32),
        periodic=anchor_positions[starts] != anchor_positions[starts + lengths - 1],
    )
    return stretches, np.diff(stretch_offsets)
