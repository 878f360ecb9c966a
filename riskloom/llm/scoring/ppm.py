"""Document scoring with prediction by partial matching (PPM) and a word-frequency baseline.

The byte-context trie is stored as one table per depth, with one row per context and symbol, so it need not fit
on one machine. Each row's token packs the context and symbol into one integer, with the symbol in the lowest bits.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.core.arrays import flat_bytes, flat_words
from riskloom.llm.core.frames import text_or_empty
from riskloom.llm.scoring.token_tables import Tokenizer, TokenWeights, count_tokens
from riskloom.sources.scratch import ScratchTables, materialize

BOUNDARY_SYMBOL = 256
ALPHABET_SIZE = 257
MAX_ORDER = 6

_SYMBOL_BITS = 9


def score_documents(
    docs: DataFrame, training: Column, order: int = 4, head_bytes: int = 24 << 20
) -> DataFrame:
    """Train on the documents matching `training` and score all documents, after ASCII lowercasing.

    Returns one row per input row, with `doc_id`, `held_out` and:

    - `score`: the PPM log10 probability of the text's bytes and end marker, each conditioned on up to `order`
      preceding bytes. `bits_per_symbol` expresses this as a mean code length.
    - `base_score`: the add-one smoothed log10 probability of its `n_tokens` tokens (the words plus an end marker),
      of which `n_known` occur among the `train_tokens` training tokens.

    A null or empty text consists of the end marker only. Rows where `training` is null are held out, and duplicate
    rows are counted separately. With no training rows, all symbols are equally likely. Other columns are dropped.
    `head_bytes` limits the broadcast size of each model and does not affect results.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 0 and {MAX_ORDER}")
    texts = docs.select(
        "doc_id",
        text_or_empty().alias("text"),
        F.coalesce(training, F.lit(False)).alias("training"),
    )
    symbol_tokenizer = Tokenizer(partial(_tokenize_with_context, order=order), "long")
    word_tokenizer = Tokenizer(_words, "string")
    with ScratchTables(docs.sparkSession) as scratch:
        trie = scratch.store(
            _with_symbol_weights(
                scratch.store(count_tokens(texts, symbol_tokenizer)), order
            )
        )
        vocabulary = scratch.store(count_tokens(texts, word_tokenizer))
        train_tokens, vocab_size = vocabulary.agg(
            F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0)
        ).first()
        vocabulary = vocabulary.withColumn(
            "weight", F.log10((F.col("count") + 1) / (train_tokens + vocab_size + 1))
        )
        symbol_weights = TokenWeights(trie, symbol_tokenizer, head_bytes)
        word_weights = TokenWeights(vocabulary, word_tokenizer, head_bytes)
        sum_columns = symbol_weights.head_sums(F.col("text")).alias(
            "symbols"
        ), word_weights.head_sums(F.col("text")).alias("words")
        partial_sums = scratch.store(
            texts.select(
                F.monotonically_increasing_id().alias("row_id"),
                "doc_id",
                "training",
                *sum_columns,
            )
        )
        symbol_weights.release()
        word_weights.release()
        totals = symbol_weights.completed(partial_sums, "symbols").join(
            word_weights.completed(partial_sums, "words"), "row_id"
        )
        scores = totals.join(
            partial_sums.select("row_id", "doc_id", "training"), "row_id"
        ).select(
            "doc_id",
            (~F.col("training")).alias("held_out"),
            F.col("words.tokens").alias("n_tokens"),
            F.col("words.known").alias("n_known"),
            F.lit(train_tokens).cast("long").alias("train_tokens"),
            F.col("words.weight").alias("base_score"),
            F.col("symbols.weight").alias("score"),
            (F.col("symbols.weight") * -math.log2(10) / F.col("symbols.tokens")).alias(
                "bits_per_symbol"
            ),
        )
        return materialize(scores, "document-scores")


def _with_symbol_weights(counts: DataFrame, order: int) -> DataFrame:
    """Add each token's log10 probability as `weight`, working from the root of the trie to its leaves.

    A shorter context counts a symbol once for each longer context in which it was new (update exclusion).
    """
    levels = {order: counts}
    for depth in reversed(range(order)):
        continuation_count = F.count_if(F.col("count") > 0).alias("count")
        levels[depth] = (
            levels[depth + 1]
            .groupBy(_truncate_context(depth).alias("token"))
            .agg(continuation_count)
        )
    level = (
        levels[0]
        .withColumn("fallback", F.lit(1 / ALPHABET_SIZE))
        .withColumn("probability", _probability())
    )
    for depth in range(1, order + 1):
        backoff = level.select(
            F.col("token").alias("shortened"), F.col("probability").alias("fallback")
        )
        level = levels[depth].join(
            backoff, _truncate_context(depth - 1) == F.col("shortened")
        )
        level = level.withColumn("probability", _probability())
    return level.select(*counts.columns, F.log10("probability").alias("weight"))


def _truncate_context(depth: int) -> Column:
    return F.col("token").bitwiseAND((1 << _SYMBOL_BITS * (depth + 1)) - 1)


def _probability() -> Column:
    """Compute symbol probabilities with escape method D: each seen symbol gives half a count to the escape.

    After an escape, seen symbols are excluded and the shorter context is renormalized over the remaining ones.
    An unseen context escapes with probability 1. Each context's window has at most `ALPHABET_SIZE` rows.
    """
    context_window = Window.partitionBy(F.shiftright("token", _SYMBOL_BITS))
    is_seen = F.col("count") > 0
    total = F.sum("count").over(context_window)
    escape_prob = F.count(F.when(is_seen, True)).over(context_window) / 2 / total
    excluded_prob = F.sum(F.when(is_seen, F.col("fallback"))).over(context_window)
    return (
        F.when(is_seen, (F.col("count") - 0.5) / total)
        .when(total > 0, escape_prob * F.col("fallback") / (1 - excluded_prob))
        .otherwise(F.col("fallback"))
    )


def _tokenize_with_context(texts: pa.Array, order: int) -> tuple[pa.Array, np.ndarray]:
    """Emit one token per byte plus an end token, padding each text's initial context with boundary symbols."""
    data, offsets = flat_bytes(pc.ascii_lower(texts))
    offsets = offsets + np.arange(len(offsets))
    symbols = np.insert(
        data.astype(np.int16), offsets[1:] - np.arange(1, len(offsets)), BOUNDARY_SYMBOL
    )
    tokens = symbols.astype(np.int64)
    prev_symbols = symbols
    for lag in range(1, order + 1):
        prev_symbols = np.roll(prev_symbols, 1)
        prev_symbols[offsets[:-1]] = BOUNDARY_SYMBOL
        tokens |= np.left_shift(prev_symbols, _SYMBOL_BITS * lag, dtype=np.int64)
    return pa.array(tokens), offsets


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split each text into lowercased words plus an `END` marker, which is uppercase to avoid collisions."""
    return flat_words(
        pc.binary_join_element_wise(pc.ascii_lower(texts).cast(pa.string()), "END", " ")
    )
