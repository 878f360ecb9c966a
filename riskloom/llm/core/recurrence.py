"""Find rows with duplicate fingerprints in a single shuffle with no hot keys."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.core.arrays import to_list_array, to_struct_array, list_offsets


def flag_batch_duplicates(lists: pa.ListArray) -> pa.ListArray:
    """Add a `known` flag to each struct, set if at least two earlier structs in the batch share its `fingerprint`."""
    structs = lists.flatten()
    fingerprints = structs.field("fingerprint").to_numpy()
    order = np.argsort(fingerprints, kind="stable")
    is_known_duplicate = np.zeros(len(order), bool)
    is_known_duplicate[order[2:]] = fingerprints[order[2:]] == fingerprints[order[:-2]]
    fields = dict(zip(structs.type.names, structs.flatten(), strict=True))
    return to_list_array(
        to_struct_array(**fields, known=is_known_duplicate), list_offsets(lists)
    )


def find_duplicate_rows(df: DataFrame, also: Column | bool = False) -> DataFrame:
    """Return the rows that share a `fingerprint` with another row or satisfy `also`.

    Rows flagged as `known` duplicates bypass the shuffle, so each fingerprint is shuffled at most twice per batch.
    `df` must come from a materialized table; otherwise a retried task could flag different rows.
    """
    occurrence_count = F.count("*").over(Window.partitionBy("fingerprint"))
    duplicates = (
        df.filter(~F.col("known"))
        .drop("known")
        .withColumn("times", occurrence_count)
        .filter((F.col("times") > 1) | also)
    )
    return duplicates.drop("times").unionByName(df.filter("known").drop("known"))
