"""Corpus token counts, and per-document sums of token weights from a lookup table of any size."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.core.arrays import (
    to_list_array,
    to_struct_array,
    list_sums,
    iter_text_blocks,
)
from riskloom.llm.core.frames import Batches, make_arrow_udf, map_batches

_BLOCK_BYTES = 1 << 20
_ENTRY_BYTES = 48


class Tokenizer(NamedTuple):
    """A function that splits texts into flattened tokens and per-text offsets, plus the tokens' SQL type."""

    split: Callable[[pa.Array], tuple[pa.Array, np.ndarray]]
    token_type: str


def count_tokens(texts: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Count each token of `text` across all rows (`uses`) and across rows flagged as `training` (`count`)."""

    def count_batches(batches: Batches) -> Batches:
        for batch in batches:
            for block in iter_text_blocks(batch["text"], _BLOCK_BYTES):
                tokens, offsets = tokenizer.split(batch["text"][block])
                encoded = tokens.dictionary_encode()
                is_training = (
                    batch["training"][block]
                    .to_numpy(zero_copy_only=False)
                    .repeat(np.diff(offsets))
                )
                histogram = np.bincount(
                    2 * encoded.indices.to_numpy() + is_training,
                    minlength=2 * len(encoded.dictionary),
                )
                columns = [
                    encoded.dictionary,
                    histogram[::2] + histogram[1::2],
                    histogram[1::2],
                ]
                yield pa.record_batch(columns, ["token", "uses", "count"])

    schema = f"token {tokenizer.token_type}, uses long, count long"
    partial_counts = map_batches(
        texts.select("text", "training"), count_batches, schema
    )
    return partial_counts.groupBy("token").agg(
        F.sum("uses").alias("uses"), F.sum("count").alias("count")
    )


class TokenWeights:
    """A materialized lookup table of `token`, `uses`, `count` and `weight`, split into a head and a tail.

    The head holds the most frequent tokens, up to about `head_bytes`, and is broadcast. It resolves most tokens
    map-side, including the hot keys, so the join against the tail is small and free of skew.
    """

    def __init__(self, table: DataFrame, tokenizer: Tokenizer, head_bytes: int):
        frequency_bucket = F.floor(4 * F.log2("uses"))
        bucket_sizes = table.groupBy(frequency_bucket).agg(
            F.sum(F.octet_length(F.col("token").cast("string")) + _ENTRY_BYTES)
        )
        in_head = F.lit(False)
        remaining_bytes = head_bytes
        for bucket, size in sorted(bucket_sizes.collect(), reverse=True):
            if (remaining_bytes := remaining_bytes - size) < 0:
                break
            in_head = frequency_bucket >= bucket
        columns = ["token", "weight", (F.col("count") > 0).alias("known")]
        head = (
            table.filter(in_head)
            .select(*columns)
            .toArrow()
            .to_pandas()
            .set_index("token")
        )
        self._head = table.sparkSession.sparkContext.broadcast(head)
        self._tail = table.filter(~in_head).select(*columns)
        self._tokenizer = tokenizer

    def head_sums(self, text: Column) -> Column:
        """Return a struct of the `tokens` count, the head's `weight` and `known` sums, and tail tokens (`other`)."""
        schema = f"tokens long, weight double, known long, other array<{self._tokenizer.token_type}>"
        return make_arrow_udf(
            self._tail, partial(_head_sums, self._head, self._tokenizer), schema
        )(text)

    def completed(self, df: DataFrame, sums_column: str) -> DataFrame:
        """Add the tail tokens' contributions to the `head_sums` column of a materialized table, per `row_id`."""
        partial_sums = df.select("row_id", f"{sums_column}.*")
        tail_matches = partial_sums.select(
            "row_id", F.explode("other").alias("token")
        ).join(self._tail, "token")
        combined = partial_sums.drop("other").union(
            tail_matches.select(
                "row_id", F.lit(0), "weight", F.col("known").cast("long")
            )
        )
        totals = [F.sum(name).alias(name) for name in ("tokens", "weight", "known")]
        return combined.groupBy("row_id").agg(F.struct(*totals).alias(sums_column))

    def release(self) -> None:
        self._head.destroy()


def _head_sums(
    head: Broadcast, tokenizer: Tokenizer, texts: pa.Array
) -> pa.StructArray:
    # Tokens missing from the head get index -1, so append a zero as their default value.
    weights, known = (
        np.append(head.value[name].to_numpy(), False) for name in ("weight", "known")
    )
    block_sums = []
    for block in iter_text_blocks(texts, _BLOCK_BYTES):
        tokens, offsets = tokenizer.split(texts[block])
        encoded = tokens.dictionary_encode()
        codes = encoded.indices.to_numpy().astype(np.intp)
        head_indices = head.value.index.get_indexer(
            encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        tail_positions = np.flatnonzero((head_indices < 0)[codes])
        block_sums.append(
            to_struct_array(
                tokens=np.diff(offsets),
                weight=list_sums(weights[head_indices][codes], offsets),
                known=list_sums(known[head_indices][codes], offsets),
                other=to_list_array(
                    tokens.take(tail_positions),
                    np.searchsorted(tail_positions, offsets),
                ),
            )
        )
    return pa.concat_arrays(block_sums)
