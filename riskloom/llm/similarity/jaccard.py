"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Identical texts are deduplicated before the join. `islands` partitions the texts into candidate clusters without
losing a pair, and `regions` joins each cluster in metric space. Shingles are compared by their 64-bit hashes.
"""

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.core.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    run_offsets,
    iter_text_blocks,
    window_hashes,
    word_hashes,
)
from riskloom.llm.core.components import connected_components
from riskloom.llm.core.frames import (
    DOC_KEY_COLUMNS,
    NULL_ID_ORDER,
    make_arrow_udf,
    broadcast_if_small,
    document_key,
    temp_column_name,
    text_or_empty,
)
from riskloom.llm.similarity.islands import (
    SIGNATURES_TYPE,
    find_candidate_clusters,
    compute_signatures,
)
from riskloom.llm.similarity.regions import join_regions
from riskloom.operators.skew import lookup_join
from riskloom.sources.scratch import ScratchTables, materialize

MAX_TASK_WEIGHT = 1_000_000

_BLOCK_BYTES = 1 << 20


def find_similarity_clusters(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    task_weight: int = MAX_TASK_WEIGHT,
) -> DataFrame:
    """Cluster documents by linking pairs whose shingle sets have a Jaccard similarity of at least `threshold`.

    A set holds the distinct sequences of `shingle_words` words after ASCII lowercasing, or the whole sequence if
    the text is shorter. Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the smallest id in
    its connected component, including its own) and `n_links` (the number of directly linked rows).

    Null texts and texts without words have no links. Duplicate rows are linked to each other. Null ids sort
    last, so a component has a null id only if all of its rows do. Other columns are dropped.
    `task_weight` limits the number of shingles per task and does not affect results.
    """
    clusters = _cluster_documents(
        docs, shingle_words, threshold, task_weight, count_links=True
    )
    component_id = F.nullif("leader.doc_order", F.lit(NULL_ID_ORDER))
    return clusters.select(
        "doc_id", "n_shingles", component_id.alias("component_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    task_weight: int = MAX_TASK_WEIGHT,
) -> DataFrame:
    """Keep exactly one row per cluster (see `find_similarity_clusters`): the smallest id, with all its columns."""
    key_column = temp_column_name()
    clusters = _cluster_documents(
        docs, shingle_words, threshold, task_weight, count_links=False
    )
    canonical_keys = (
        clusters.filter(F.col("key") == F.col("leader"))
        .select(F.col("key").alias(key_column))
        .distinct()
    )
    keyed_docs = docs.withColumn(key_column, F.struct(*document_key())).dropDuplicates(
        [key_column]
    )
    return keyed_docs.join(canonical_keys, key_column, "semi").drop(key_column)


def _cluster_documents(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    task_weight: int,
    count_links: bool,
) -> DataFrame:
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need at least one word, and the threshold must be above 0 and at most 1"
        )
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    texts = docs.select("doc_id", *document_key(), text_or_empty().alias("text"))
    profile_udf = make_arrow_udf(
        docs,
        partial(_profile_texts, size=shingle_words, threshold=min_similarity),
        f"n_shingles long, signatures {SIGNATURES_TYPE}",
    )
    shingle_udf = make_arrow_udf(
        docs, partial(_shingle_lists, size=shingle_words), "array<long>"
    )
    key = F.struct(*DOC_KEY_COLUMNS)
    with ScratchTables(docs.sparkSession) as scratch:
        profiles = texts.withColumns(
            {"digest": F.unhex(F.sha2("text", 256)), "profile": profile_udf("text")}
        )
        profiles = scratch.store(
            profiles.select("doc_id", *DOC_KEY_COLUMNS, "digest", "profile.*")
        )
        unique_texts = profiles.filter(F.col("n_shingles") > 0).groupBy(
            "digest", "text_hash"
        )
        unique_texts = scratch.store(
            unique_texts.agg(F.min(key).alias("node"), F.count("*").alias("copies"))
        )

        candidates = unique_texts.join(
            find_candidate_clusters(profiles, scratch), "text_hash"
        )
        candidates = scratch.store(
            candidates.select("node", "copies", F.hex("island").alias("region"))
        )
        sets = (
            texts.select(key.alias("node"), "text")
            .join(broadcast_if_small(candidates), "node")
            .distinct()
        )
        sets = sets.select(
            "region",
            "node",
            "copies",
            F.explode(F.array(shingle_udf("text"))).alias("shingles"),
        )
        links = scratch.store(
            join_regions(sets, min_similarity, task_weight, count_links, scratch)
        )

        link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
        linked_nodes = link_counts.join(
            connected_components(links, scratch), "node", "left"
        )
        cluster_lookup = unique_texts.drop("text_hash").join(
            linked_nodes, "node", "left"
        )
        clusters = lookup_join(
            profiles.drop("signatures"), cluster_lookup, ["digest"]
        ).select(
            "doc_id",
            key.alias("key"),
            "n_shingles",
            F.coalesce("root", "node", key).alias("leader"),
            (
                F.coalesce(F.col("copies") - 1, F.lit(0))
                + F.coalesce("links", F.lit(0))
            ).alias("n_links"),
        )
        return materialize(clusters, "similarity-classes")


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    sets = []
    for block in iter_text_blocks(texts, _BLOCK_BYTES):
        words, offsets = word_hashes(pc.ascii_lower(texts[block]))
        hashes = window_hashes(words, size)
        for start, end in pairwise(offsets.tolist()):
            if end - start < size:
                sets.append(window_hashes(words[start:end], end - start))
            else:
                sorted_hashes = np.sort(hashes[start : end - size + 1])
                sets.append(sorted_hashes[run_offsets(sorted_hashes)[:-1]])
    return sets


def _profile_texts(texts: pa.Array, size: int, threshold: Fraction) -> pa.StructArray:
    sets = shingle_sets(texts, size)
    return to_struct_array(
        n_shingles=np.array([len(shingles) for shingles in sets]),
        signatures=compute_signatures(sets, threshold),
    )


def _shingle_lists(texts: pa.Array, size: int) -> pa.ListArray:
    sets = shingle_sets(texts, size)
    return to_list_array(
        np.concatenate(sets).view(np.int64),
        lengths_to_offsets([len(shingles) for shingles in sets]),
    )
