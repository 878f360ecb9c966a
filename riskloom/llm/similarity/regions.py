"""The distributed Voronoi join: regions are split recursively by pivots until each fits in a task (see `pivots`)."""

from fractions import Fraction
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.core.arrays import list_offsets
from riskloom.llm.core.frames import (
    Batches,
    broadcast_if_small,
    map_small_groups,
    probe_shards,
)
from riskloom.llm.similarity.pivots import (
    PIVOT_SAMPLE_SIZE,
    ROUNDING_TOLERANCE,
    VISIT_BITS,
    MAX_SPLIT_COST_RATIO,
    assign_regions,
    choose_pivots,
    join_region,
)
from riskloom.operators.rows import union_by_name
from riskloom.sources.scratch import ScratchTables

# A set's weight is its shingle count plus this overhead, which also limits the number of sets per task.
SET_WEIGHT = 1000

_NODE_TYPE = "struct<doc_order: long, text_hash: long>"
_MEMBER_COLUMNS = ["region", "node", "copies", "visits", "shingles"]
_LEFT_SIDE, _RIGHT_SIDE, _FIRST_LEVEL = 1, 2, 2


def join_regions(
    sets: DataFrame,
    threshold: Fraction,
    task_weight: int,
    count_links: bool,
    scratch: ScratchTables,
) -> DataFrame:
    """Self-join each `region` on the similarity of its `shingles`. Each `node` represents `copies` documents.

    Each output row has a `node`, a partial count of its `links` to other documents, and an `other` node in the
    same component. These edges span every component, and with `count_links` the partial counts sum to the
    node's total. Similar pairs are therefore counted without being listed.
    """
    root_columns = {
        "to_pivot": F.lit(None).cast("double"),
        "parent_weight": F.lit(None).cast("long"),
    }
    rows = sets.withColumns(
        {**root_columns, "visits": F.lit(0).cast("long"), "parent": F.col("region")}
    )
    leaves, core_links = [], []
    for level in count(_FIRST_LEVEL):
        rows = scratch.store(rows.withColumn("weight", F.size("shingles") + SET_WEIGHT))
        oversized = scratch.store(_find_oversized_regions(rows, task_weight, level))
        dense_flags = {
            row.dense for row in oversized.select("dense").distinct().collect()
        }
        flagged = rows.join(broadcast_if_small(oversized), "region", "left")
        leaves.append(flagged.filter(F.col("dense").isNull()).select(*_MEMBER_COLUMNS))
        if True in dense_flags:
            dense_rows = _with_core_flag(
                flagged.filter("dense"), 1 - float(threshold), count_links, scratch
            )
            leaves.append(_tile_regions(dense_rows, task_weight))
            link_columns = F.col("hub.node").alias("other"), (
                F.col("core_copies") - F.col("copies")
            ).alias("links")
            core_links.append(dense_rows.filter("core").select("node", *link_columns))
        if False not in dense_flags:
            break
        rows = _split_regions(
            flagged.filter("NOT dense"), threshold, task_weight, level
        )
    schema = f"node {_NODE_TYPE}, other {_NODE_TYPE}, links long"
    return union_by_name(
        map_small_groups(
            union_by_name(*leaves),
            "region",
            partial(_iter_link_batches, threshold=threshold),
            schema,
        ),
        *core_links,
    )


def _find_oversized_regions(rows: DataFrame, task_weight: int, level: int) -> DataFrame:
    """Find regions too large for one task, flagging them as `dense` if the last split pruned too few pairs."""
    sizes = rows.groupBy("region", "parent", "parent_weight").agg(
        F.count("*").alias("members"),
        F.sum("weight").alias("total"),
        F.min(F.struct("to_pivot", "node")).alias("hub"),
    )
    cost_ratio = F.sum(F.pow(F.col("total") / F.col("parent_weight"), 2)).over(
        Window.partitionBy("parent")
    )
    is_dense = F.coalesce(cost_ratio > MAX_SPLIT_COST_RATIO, F.lit(False)) | F.lit(
        level >= VISIT_BITS
    )
    oversized = sizes.withColumn("dense", is_dense).filter(
        (F.col("total") > task_weight) & (F.col("members") > 2)
    )
    return oversized.drop("parent", "parent_weight")


def _with_core_flag(
    rows: DataFrame, radius: float, count_links: bool, scratch: ScratchTables
) -> DataFrame:
    """Flag each region's `core`: sets that, by the triangle inequality, need no comparison with each other.

    All sets within half a radius of the pivot are pairwise linked. If links are not counted, core sets only need
    to be linked to the `hub`, the set nearest to the pivot, so the core can extend up to a full radius.
    """
    core_radius = F.lit(radius / 2) if count_links else radius - F.col("hub.to_pivot")
    rows = rows.withColumn(
        "core",
        (F.col("visits") == 0)
        & (F.col("to_pivot") <= core_radius - ROUNDING_TOLERANCE),
    )
    totals = [
        F.sum(F.col(name) * F.col("core").cast("int")).alias(f"core_{name}")
        for name in ("weight", "copies")
    ]
    return rows.join(
        broadcast_if_small(scratch.store(rows.groupBy("region").agg(*totals))), "region"
    )


def _num_slices(weight: Column, slice_weight: float) -> Column:
    return F.least(F.ceil(weight / slice_weight), "members")


def _split_regions(
    rows: DataFrame, threshold: Fraction, task_weight: int, level: int
) -> DataFrame:
    """Partition each region into subregions. All slices of a region derive the same pivots from a shared sample."""
    n_slices = _num_slices(F.col("total"), task_weight)
    shard = F.concat_ws("/", "region", "slice").alias("shard")
    sample_rank = F.row_number().over(
        Window.partitionBy("region").orderBy(F.xxhash64("node", F.lit(level)), "node")
    )
    sample = rows.withColumn("draw", sample_rank).filter(
        F.col("draw") <= PIVOT_SAMPLE_SIZE
    )
    sample = sample.withColumn(
        "slice", F.explode(F.sequence(F.lit(0), n_slices - 1))
    ).select(shard, "draw", "shingles")
    sliced = rows.withColumn("slice", F.pmod(F.xxhash64("node"), n_slices)).select(
        shard, *_MEMBER_COLUMNS, "total"
    )
    radius = 1 - float(threshold)

    def build_partitioner(sample_batch: pa.RecordBatch):
        pivots = choose_pivots(
            _unpack_shingle_sets(sample_batch.sort_by("draw")), radius
        )

        def partition_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            row_indices, *assignment_columns = assign_regions(
                _unpack_shingle_sets(batch), pivots, radius
            )
            assigned = batch.select([*_MEMBER_COLUMNS, "total"]).take(row_indices)
            return pa.record_batch(
                [*assigned.columns, *assignment_columns],
                [*assigned.schema.names, "pivot", "visiting", "apart"],
            )

        return partition_batch

    schema = f"""region string, node {_NODE_TYPE}, copies long, visits long, shingles array<long>, total long,
        pivot long, visiting boolean, apart double"""
    replica_mask = F.col("visits") + F.col("visiting").cast("long") * (1 << level)
    return probe_shards(sample, sliced, build_partitioner, schema).select(
        F.concat_ws(".", "region", "pivot").alias("region"),
        "node",
        "copies",
        replica_mask.alias("visits"),
        "shingles",
        F.col("apart").alias("to_pivot"),
        F.col("region").alias("parent"),
        F.col("total").alias("parent_weight"),
    )


def _tile_regions(rows: DataFrame, task_weight: int) -> DataFrame:
    """Slice regions that pivots cannot split and emit one tile per pair of slices, skipping core-to-core pairs."""
    n_core_slices = _num_slices(F.col("core_weight"), task_weight / 2)
    n_outer_slices = _num_slices(F.col("total") - F.col("core_weight"), task_weight / 2)
    node_hash = F.xxhash64("node")
    is_core = F.col("core")
    sliced = rows.filter(n_outer_slices > 0).select(
        *_MEMBER_COLUMNS,
        F.when(is_core, F.pmod(node_hash, n_core_slices))
        .otherwise(n_core_slices + F.pmod(node_hash, n_outer_slices))
        .alias("own"),
        F.explode(
            F.sequence(
                F.when(is_core, n_core_slices).otherwise(0),
                n_core_slices + n_outer_slices - 1,
            )
        ).alias("met"),
    )
    side = (
        F.when(F.col("own") < F.col("met"), _LEFT_SIDE)
        .when(F.col("own") > F.col("met"), _RIGHT_SIDE)
        .otherwise(0)
    )
    tile = F.concat_ws(":", "region", F.least("own", "met"), F.greatest("own", "met"))
    return sliced.withColumns(
        {"region": tile, "visits": F.col("visits") + side}
    ).select(*_MEMBER_COLUMNS)


def _unpack_shingle_sets(batch: pa.RecordBatch) -> list[np.ndarray]:
    shingles = batch["shingles"].flatten().to_numpy().view(np.uint64)
    return [
        shingles[start:end] for start, end in pairwise(list_offsets(batch["shingles"]))
    ]


def _iter_link_batches(
    members: pa.RecordBatch, regions: np.ndarray, threshold: Fraction
) -> Batches:
    sets = _unpack_shingle_sets(members)
    replica_masks = members["visits"].to_numpy()
    copies = members["copies"].to_numpy()
    doc_order = members["node"].field("doc_order").to_numpy()
    edges = []
    for start, end in pairwise(regions):
        rows = start + doc_order[start:end].argsort()
        for leaf_rows, adjacency in join_region(
            [sets[row] for row in rows], replica_masks[rows], threshold
        ):
            leaf_rows = rows[leaf_rows]
            edges.append(
                np.stack(
                    [
                        leaf_rows,
                        leaf_rows[_component_roots(adjacency)],
                        adjacency @ copies[leaf_rows],
                    ]
                )[:, adjacency.any(axis=1)]
            )
    nodes, roots, link_counts = np.hstack(edges)
    yield pa.record_batch(
        {
            "node": members["node"].take(nodes),
            "other": members["node"].take(roots),
            "links": link_counts,
        }
    )


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the smallest row index in its connected component."""
    labels = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        root = unvisited.argmax()
        frontier = [root]
        while len(frontier):
            labels[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return labels
