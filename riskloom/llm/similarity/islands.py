"""Lossless blocking: partition a corpus into candidate clusters (islands) without separating any similar pair.

Almost all shingle sets are at Jaccard distance 1 from each other and from any pivot, so pivots alone would
replicate every document to every region. Blocking runs first, so that pivots only handle overlapping sets.

The hash range is divided into buckets, and a set has one signature per bucket: a hash of its shingles there. Two
similar sets differ in few shingles, hence in few buckets. Each set emits the signatures of its largest buckets,
`slack + 1` more than can differ, so a similar pair shares at least `slack + 1`. Each set can then drop its
`slack` most frequent signatures, which come from boilerplate, and the pair still shares one.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.core.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    mix64,
)
from riskloom.llm.core.components import connected_components
from riskloom.llm.core.recurrence import find_duplicate_rows, flag_batch_duplicates
from riskloom.operators.skew import lookup_join
from riskloom.sources.scratch import ScratchTables

SIGNATURES_TYPE = "array<struct<fingerprint: long, known: boolean>>"

# A signature's lowest bits hold its size class: the bit length of the larger set's size.
_CLASS_BITS = 5
_SHINGLES_PER_SPARE = 24


def compute_signatures(sets: list[np.ndarray], threshold: Fraction) -> pa.ListArray:
    """Compute each sorted set's signatures for its own size class and those of larger sets it could match."""
    signature_lists = [_signatures_for_set(shingles, threshold) for shingles in sets]
    values = to_struct_array(fingerprint=np.concatenate(signature_lists).view(np.int64))
    return flag_batch_duplicates(
        to_list_array(
            values,
            lengths_to_offsets([len(signatures) for signatures in signature_lists]),
        )
    )


def find_candidate_clusters(texts: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Return `text_hash` and cluster id (`island`) for match candidates in a materialized table of `signatures`."""
    with ScratchTables(texts.sparkSession) as local_scratch:
        signatures = texts.select(
            F.col("text_hash").alias("node"), F.inline("signatures")
        )
        signatures = local_scratch.store(find_duplicate_rows(signatures).distinct())
        frequencies = signatures.groupBy("fingerprint").agg(
            F.count("*").alias("holders"), F.min("node").alias("other")
        )
        shared = lookup_join(
            signatures,
            frequencies.filter(F.col("holders") > 1),
            ["fingerprint"],
            "inner",
        )
        size_class = F.col("fingerprint").bitwiseAND(2**_CLASS_BITS - 1)
        rank = F.row_number().over(
            Window.partitionBy("node", size_class).orderBy(
                F.desc("holders"), "fingerprint"
            )
        )
        flagged = shared.withColumn(
            "telling", rank > F.pow(F.lit(2), size_class) / _SHINGLES_PER_SPARE
        )
        roots = connected_components(
            flagged.filter("telling").select("node", "other"), local_scratch
        )
        members = roots.select(
            F.explode(F.array("node", "root")).alias("text_hash"),
            F.col("root").alias("island"),
        )
        return scratch.store(members.distinct())


def _signatures_for_set(shingles: np.ndarray, threshold: Fraction) -> np.ndarray:
    size, (numerator, denominator) = len(shingles), threshold.as_integer_ratio()
    if size == 0:
        return shingles
    max_match_size = size * denominator // numerator
    prefix_sums = np.zeros(size + 1, np.uint64)
    np.cumsum(shingles, out=prefix_sums[1:])
    signatures = []
    for size_class in range(size.bit_length(), max_match_size.bit_length() + 1):
        size_limit = 1 << size_class
        min_overlap = size_limit // _SHINGLES_PER_SPARE + 1
        n_buckets = size_limit * denominator // numerator - size_limit + min_overlap
        bucket_starts = np.arange(n_buckets, dtype=np.uint64) * np.uint64(
            (2**64 - 1) // n_buckets
        )
        offsets = np.append(shingles.searchsorted(bucket_starts), size)
        top_buckets = (offsets[:-1] - offsets[1:]).argsort(kind="stable")[
            : max_match_size - size + min_overlap
        ]
        hashes = mix64(
            prefix_sums[offsets[top_buckets + 1]]
            - prefix_sums[offsets[top_buckets]]
            + bucket_starts[top_buckets]
        )
        signatures.append(hashes >> _CLASS_BITS << _CLASS_BITS | size_class)
    return np.concatenate(signatures)
