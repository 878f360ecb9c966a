"""Score rows with a boosted-tree model stored as a table of trees."""

import sys
import time
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.features import FEATURES, FRAUD_THRESHOLD, feature_vector

PRODUCTION, STAGING = "production", "staging"
TOP_FEATURES = 5

# The model is serialized with every task. This many nodes take about 50 MB.
MAX_NODES = 1_000_000
_CELLS_PER_CHUNK = 65_536


@dataclass(frozen=True)
class Forest:
    """A tree ensemble stored as flat node arrays. Leaves point to themselves, so all paths have the same length."""

    version: str
    roots: np.ndarray
    feature: np.ndarray
    split_at: np.ndarray
    children: np.ndarray
    leaf_value: np.ndarray
    depth: int

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        """Predict each row's probability by traversing all trees level by level. NaN follows the missing branch."""
        margins = np.empty(len(vectors))
        rows_per_chunk = max(1, _CELLS_PER_CHUNK // len(self.roots))
        for start in range(0, len(vectors), rows_per_chunk):
            chunk = vectors[start : start + rows_per_chunk]
            row_offsets = np.arange(len(chunk))[:, None] * chunk.shape[1]
            node_ids = np.tile(self.roots, (len(chunk), 1))
            for _ in range(self.depth):
                value = chunk.take(row_offsets + self.feature.take(node_ids))
                node_ids = self.children.take(
                    3 * node_ids
                    + (value >= self.split_at.take(node_ids))
                    + 2 * np.isnan(value)
                )
            margins[start : start + len(chunk)] = self.leaf_value.take(node_ids).sum(
                axis=1
            )
        with np.errstate(over="ignore"):
            return 1 / (1 + np.exp(-margins))


def load_forests(trees: DataFrame) -> dict[str, Forest]:
    """Load all models in a tree table by alias, checking their total size before collecting to the driver."""
    node_count = trees.agg(F.sum(F.size("nodes"))).first()[0] or 0
    if node_count > MAX_NODES:
        raise ValueError(
            f"the models have {node_count} nodes; scoring supports {MAX_NODES}"
        )
    table = trees.toArrow().sort_by("tree_id")
    forests = {}
    for alias in table["model_alias"].unique().to_pylist():
        model = table.filter(pc.equal(table["model_alias"], alias))
        forests[alias] = _flatten_trees(
            model["model_version"][0].as_py(), model["nodes"].combine_chunks()
        )
    return forests


def load_forest(trees: DataFrame, alias: str | None = None) -> Forest:
    """Load the model with the given alias, or the table's only model if no alias is given."""
    forests = load_forests(
        trees if alias is None else trees.filter(F.col("model_alias") == alias)
    )
    if len(forests) != 1:
        raise LookupError(
            f"expected one model with alias {alias!r}, found {sorted(forests)}"
        )
    return next(iter(forests.values()))


def _flatten_trees(version: str, trees: pa.ListArray) -> Forest:
    sizes = trees.value_lengths().to_numpy()
    roots = np.cumsum(sizes) - sizes
    nodes = trees.flatten()

    def get_field(field: str) -> np.ndarray:
        return nodes.field(field).fill_null(0).to_numpy()

    is_split = nodes.field("feature_index").is_valid().to_numpy(zero_copy_only=False)
    branches = np.stack(
        [
            get_field(field) + np.repeat(roots, sizes)
            for field in ("yes_pos", "no_pos", "missing_pos")
        ],
        1,
    )
    children = np.where(is_split[:, None], branches, np.arange(len(nodes))[:, None])
    depth, level_nodes = 0, roots
    while is_split[level_nodes].any():
        depth = depth + 1
        level_nodes = np.unique(children[level_nodes])
    feature_indices = get_field("feature_index").astype(np.int64)
    return Forest(
        version,
        roots,
        feature_indices,
        get_field("split_at"),
        children,
        get_field("leaf_value"),
        depth,
    )


def prediction(forest: Forest) -> Column:
    """Score the 21 feature columns and return a struct of fraud `probability` and per-row `latency_ms`."""

    @F.arrow_udf("probability double, latency_ms double")
    def predict(vectors: pa.Array) -> pa.Array:
        start_time = time.perf_counter()
        matrix = (
            vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))
        )
        probability = forest.probabilities(matrix)
        latency_ms = np.full(
            len(matrix), 1000 * (time.perf_counter() - start_time) / max(len(matrix), 1)
        )
        return pa.StructArray.from_arrays(
            [probability, latency_ms], ["probability", "latency_ms"]
        )

    return predict(feature_vector())


def fraud_probability(forest: Forest) -> Column:
    return prediction(forest)["probability"]


def round_score(probability: Column) -> Column:
    return F.bround(probability, 6)


def with_decisions(
    df: DataFrame, forest: Forest, threshold: float = FRAUD_THRESHOLD
) -> DataFrame:
    """Add `fraud_score`, `is_fraud`, `model_version` and `inference_latency_ms`. Supports streaming DataFrames."""
    probability = F.col("_prediction.probability")
    decision_cols = {
        "fraud_score": round_score(probability),
        "is_fraud": probability >= threshold,
        "model_version": F.lit(forest.version),
        "inference_latency_ms": F.col("_prediction.latency_ms"),
    }
    return (
        df.withColumn("_prediction", prediction(forest))
        .withColumns(decision_cols)
        .drop("_prediction")
    )


def feature_importances(trees: DataFrame) -> DataFrame:
    """Rank each model's features by mean split gain, normalized to sum to 1."""
    splits = trees.select("model_alias", F.inline("nodes")).dropna(
        subset=["feature_index"]
    )
    gains = splits.groupBy("model_alias", "feature_index").agg(
        F.count("*").alias("splits"), F.avg("gain").alias("gain")
    )
    all_features = F.posexplode(F.lit(list(FEATURES))).alias("feature_index", "feature")
    model_features = (
        trees.select("model_alias").distinct().select("model_alias", all_features)
    )
    model_window = Window.partitionBy("model_alias")
    importance = F.coalesce(
        F.try_divide(F.col("gain"), F.sum("gain").over(model_window)), F.lit(0.0)
    )
    return (
        model_features.join(gains, ["model_alias", "feature_index"], "left")
        .select(
            "model_alias",
            "feature",
            F.coalesce("splits", F.lit(0)).alias("splits"),
            importance.alias("importance"),
        )
        .withColumn(
            "importance_rank",
            F.row_number().over(model_window.orderBy(F.desc("importance"), "feature")),
        )
        .withColumn("top_five", F.col("importance_rank") <= TOP_FEATURES)
    )


# Pickle the model class by value into task closures, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
