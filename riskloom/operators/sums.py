"""Distributed summation of small NumPy arrays, such as gradients, computed per Arrow batch."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_over_batches(
    df: DataFrame, sum_batch: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Return the elementwise sum of the fixed-length vectors from `sum_batch`. Each task shuffles one vector."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(sum_batch(batch) for batch in batches)
        if isinstance(total, np.ndarray):
            yield pa.record_batch({"place": np.arange(len(total)), "part": total})

    totals = (
        df.mapInArrow(sum_partition, "place long, part double")
        .groupBy("place")
        .agg(F.sum("part"))
    )
    return np.array([total for _, total in sorted(totals.collect())])
