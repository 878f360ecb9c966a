"""Exact top-k search by inner product, with one KD-tree per shard of the vectors.

Shards are searched in waves. Each query's k-th best score so far becomes its pruning threshold (`floor`) in
the next wave. A task processes one shard and one query slice with the same size limit. The number of shards
per wave is capped so that a wave shuffles about twice the size of the table.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numbers import is_finite
from riskloom.llm.core.arrays import list_offsets, parent_indices, concat_ranges
from riskloom.llm.core.frames import probe_shards
from riskloom.llm.similarity.kd_tree import NO_FLOOR, KdTree
from riskloom.sources.scratch import ScratchTables, materialize

_QUERY_BATCH_SIZE = 2048


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scale: int = 1024,
    shard_values: int = 1 << 22,
) -> DataFrame:
    """Return each query's top `k` vectors by inner product: `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs have `vec_id` and `embedding`. Each component x is quantized to floor(scale * x), so scores are
    exact integers. Ties go to the smaller id, a query never matches its own id, and all candidates are returned if
    there are fewer than `k`. Shorter vectors, including empty ones, are zero-padded. Rows are deduplicated;
    different queries with the same id share one ranking. Other columns are dropped. A row is skipped if its
    id or vector is null, or a component is null or not finite. Values are clamped to the 64-bit range.
    If either input is empty, the result is empty.

    `shard_values` is the approximate number of components per shard or query slice and does not affect results.
    """
    if k < 1:
        raise ValueError("k must be positive")
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    with ScratchTables(vectors.sparkSession) as scratch:
        points, query_points = scratch.store(_quantize(vectors, scale)), scratch.store(
            _quantize(queries, scale)
        )
        n_points, width = points.agg(
            F.count("*"), F.greatest(F.max(F.size("vector")), F.lit(1))
        ).first()
        n_queries = max(query_points.count(), 1)
        shards = range(max(math.ceil(n_points * width / shard_values), parallelism + 1))
        points = points.withColumn("part", _hash_bucket(len(shards)))
        search = partial(
            _search_wave,
            points,
            slices=math.ceil(n_queries * width / shard_values),
            k=k,
            width=width,
        )

        hits, wave_size = search(
            query_points.withColumn("floor", F.lit(NO_FLOOR)), shards[:1]
        ), max(n_points // n_queries, parallelism)
        for start in shards[1::wave_size]:
            top_hits = scratch.store(_top_k_hits(hits, k))
            hits = top_hits.drop("rank").unionByName(
                search(
                    _with_score_floors(query_points, top_hits, k),
                    shards[start : start + wave_size],
                )
            )
        return materialize(_top_k_hits(hits, k), "nearest-vectors")


def _quantize(df: DataFrame, scale: int) -> DataFrame:
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    valid_rows = df.filter(
        F.col("vec_id").isNotNull() & F.forall("embedding", is_finite)
    )
    return valid_rows.select(
        F.col("vec_id").cast("long"), vector.alias("vector")
    ).distinct()


def _hash_bucket(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n_buckets))


def _search_wave(
    points: DataFrame, asked: DataFrame, wave: range, slices: int, k: int, width: int
) -> DataFrame:
    """Return the hits for every query in `asked` from each shard in `wave`."""

    def explode_range(values: range) -> Column:
        return F.explode(F.sequence(F.lit(values[0]), F.lit(values[-1]).cast("long")))

    task_id = (F.col("part") * slices + F.col("slice")).alias("shard")
    build_side = points.filter(F.col("part").between(wave[0], wave[-1])).withColumn(
        "slice", explode_range(range(slices))
    )
    probe_side = asked.withColumn("slice", _hash_bucket(slices)).withColumn(
        "part", explode_range(wave)
    )
    return probe_shards(
        build_side.select(task_id, "vec_id", "vector"),
        probe_side.select(task_id, "vec_id", "vector", "floor"),
        partial(_build_searcher, k=k, width=width),
        "query_id long, vec_id long, score long",
    )


def _with_score_floors(asked: DataFrame, top_hits: DataFrame, k: int) -> DataFrame:
    min_scores = top_hits.filter(F.col("rank") == k).select(
        F.col("query_id").alias("vec_id"), "score"
    )
    return asked.join(min_scores, "vec_id", "left").withColumn(
        "floor", F.coalesce("score", F.lit(NO_FLOOR))
    )


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    offsets = list_offsets(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(vectors), max(width, lengths.max())), np.int64)
    matrix[parent_indices(offsets), concat_ranges(0, lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix[:, :width]


def _build_searcher(
    shard: pa.RecordBatch, k: int, width: int
) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    tree = KdTree(shard["vec_id"].to_numpy(), _to_matrix(shard["vector"], width))

    def search_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        query_ids = batch["vec_id"].to_numpy()
        rows, ids, scores = tree.search(
            _to_matrix(batch["vector"], width), query_ids, batch["floor"].to_numpy(), k
        )
        return pa.record_batch(
            {"query_id": query_ids[rows], "vec_id": ids, "score": scores}
        )

    def search(queries: pa.RecordBatch) -> pa.RecordBatch:
        starts = range(0, len(queries), _QUERY_BATCH_SIZE)
        return pa.concat_batches(
            [search_batch(queries.slice(start, _QUERY_BATCH_SIZE)) for start in starts]
        )

    return search
