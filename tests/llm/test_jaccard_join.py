import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.core.components import connected_components
from riskloom.llm.similarity.islands import compute_signatures
from riskloom.llm.similarity.jaccard import (
    drop_near_duplicates,
    find_similarity_clusters,
)
from riskloom.llm.similarity.pivots import join_region
from riskloom.operators.rows import small_frame
from riskloom.sources.scratch import ScratchTables
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    Docs,
    ascii_lower,
    make_documents_df,
    apply_random_edits,
    sort_rows,
    assign_doc_ids,
    generate_text,
    collect_sorted_tuples,
    split_on_whitespace,
)

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def brute_force(docs: Docs, size: int, threshold_percent: int) -> list[tuple]:
    word_lists = [split_on_whitespace(ascii_lower(text)) for _, text in docs]
    shingle_sets = [
        {
            tuple(words[start : start + size])
            for start in range(max(len(words) - size + 1, 1))
        }
        - {()}
        for words in word_lists
    ]
    neighbors = [
        [
            j
            for j, right in enumerate(shingle_sets)
            if i != j
            and left
            and 100 * len(left & right) >= threshold_percent * len(left | right)
        ]
        for i, left in enumerate(shingle_sets)
    ]

    def find_component_id(row: int) -> int | None:
        visited, frontier = {row}, {row}
        while (
            frontier := {neighbor for node in frontier for neighbor in neighbors[node]}
            - visited
        ):
            visited |= frontier
        return min(
            (docs[node][0] for node in visited if docs[node][0] is not None),
            default=None,
        )

    return sort_rows(
        (
            docs[row][0],
            len(shingle_sets[row]),
            find_component_id(row),
            len(neighbors[row]),
        )
        for row in range(len(docs))
    )


def make_clustered_documents() -> Docs:
    """Build a corpus with a dense cluster, chained near-duplicates, boilerplate-heavy texts, duplicates and edge cases."""
    base_text = generate_text(1, 200)
    boilerplate = generate_text(2, 100)
    chain_words = generate_text(3, 400).split()
    docs = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS * 2,
            *[base_text] * 5,
            base_text.upper(),
            base_text.replace(" ", "\n"),
            *(apply_random_edits(base_text, seed, 1 + seed % 6) for seed in range(50)),
            *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 5)),
            *(f"{boilerplate} {generate_text(seed, seed)}" for seed in range(4, 30)),
            *(generate_text(seed, 50) for seed in range(100, 120)),
            *("Two words", "two  WORDS", "words two", "ho " * 3, "ho " * 4, "ho " * 90),
        ]
    )
    return [
        *docs,
        (900, generate_text(900, 30)),
        (900, generate_text(900, 30)),
        (None, base_text),
        (None, generate_text(901, 30)),
    ]


@pytest.mark.parametrize(
    ("size", "percent", "task_weight"),
    [(4, 85, 1_000_000), (5, 80, 25_000)],
    ids=["regions within a task", "regions across tasks"],
)
def test_components_and_edge_counts_match_brute_force(
    spark, small_batches, size, percent, task_weight
):
    docs = make_clustered_documents()
    clusters_df = find_similarity_clusters(
        make_documents_df(spark, docs), size, percent / 100, task_weight
    )
    assert collect_sorted_tuples(clusters_df, *RESULT_COLUMNS) == brute_force(
        docs, size, percent
    )


def test_drop_near_duplicates_finds_same_clusters_without_counting_edges(spark):
    docs = make_clustered_documents()
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, docs), task_weight=25_000
    )
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == sort_rows(
        {(component_id,) for _, _, component_id, _ in brute_force(docs, 5, 80)}
    )


def make_templated_documents() -> Docs:
    """Build templated pages that, depending on suffix length, match each other, only the bare template, or nothing."""

    def make_pages(template_id: int, suffix_lengths: list[int]) -> list[str]:
        template_words = [f"t{template_id}w{i}" for i in range(84)]
        suffixes = (
            [f"t{template_id}p{page}w{i}" for i in range(size)]
            for page, size in enumerate(suffix_lengths)
        )
        return [" ".join(template_words + suffix) for suffix in suffixes]

    texts = [
        *make_pages(1, [0, *[2, 10, 11, 20, 21] * 6]),
        *make_pages(2, [10, 11, 20] * 10),
    ]
    return assign_doc_ids(texts + texts[::7])


def test_templated_documents_match_brute_force(spark):
    docs = make_templated_documents()
    docs_df = make_documents_df(spark, docs)
    expected = brute_force(docs, 5, 80)
    assert (
        collect_sorted_tuples(
            find_similarity_clusters(docs_df, task_weight=25_000), *RESULT_COLUMNS
        )
        == expected
    )
    deduplicated_df = drop_near_duplicates(docs_df, task_weight=25_000)
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == sort_rows(
        {(component_id,) for _, _, component_id, _ in expected}
    )


def test_keeps_one_row_per_cluster_with_inclusive_threshold(spark):
    words = [f"w{i}" for i in range(40)]
    long_text = generate_text(1, 100_000)
    docs = [
        *enumerate(
            map(" ".join, (words[:14], words[:12], words[20:34], words[20:31])), 1
        ),
        *(
            (5, "twice"),
            (5, "twice"),
            (6, None),
            (7, None),
            (9, long_text),
            (8, apply_random_edits(long_text, 1, 500)),
        ),
        (10, long_text[:400_000] + generate_text(2, 40_000)),
    ]
    docs_df = make_documents_df(spark, docs)
    deduplicated_df = drop_near_duplicates(docs_df, shingle_words=5, threshold=0.8)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(
        row[0] for row in collect_sorted_tuples(deduplicated_df, "doc_id")
    ) == [1, 3, 4, 5, 6, 7, 8, 10]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_tuples(
            find_similarity_clusters(make_documents_df(spark, [])), *RESULT_COLUMNS
        )
        == []
    )


@settings(deadline=None, max_examples=200)
@given(
    st.integers(1, 700),
    st.sampled_from([40, 80, 85, 100]),
    st.floats(0, 1),
    st.integers(0, 2**32),
)
def test_sets_at_threshold_share_more_signatures_than_can_be_skipped(
    n_shared, threshold_percent, split_fraction, seed
):
    n_unshared = n_shared * 100 // threshold_percent - n_shared
    shingles = np.random.default_rng(seed).integers(
        2**64, size=n_shared + n_unshared, dtype=np.uint64
    )
    split_index = round(split_fraction * n_unshared)
    pair = [
        np.sort(shingles[: split_index + n_shared]),
        np.sort(shingles[split_index:]),
    ]
    signatures_per_set = compute_signatures(
        pair, Fraction(threshold_percent, 100)
    ).to_pylist()
    left, right = (
        {signature["fingerprint"] for signature in signatures}
        for signatures in signatures_per_set
    )
    size_class = max(map(len, pair)).bit_length()
    assert (
        sum(fingerprint % 32 == size_class for fingerprint in left & right)
        > 2**size_class // 24
    )


def test_pivots_partition_chain_and_count_each_edge_once():
    shingle_sets = [
        np.arange(start, start + 60, dtype=np.uint64)
        for start in random.Random(1).sample(range(900), 400)
    ]
    regions = list(
        join_region(shingle_sets, np.zeros(len(shingle_sets), np.int64), Fraction(4, 5))
    )
    edge_counts = Counter(
        (members[i], members[j])
        for members, adjacency in regions
        for i, j in np.argwhere(adjacency)
    )
    expected_edges = {
        (i, j)
        for i, a in enumerate(shingle_sets)
        for j, b in enumerate(shingle_sets)
        if 0 < abs(int(a[0]) - int(b[0])) <= 6
    }
    assert edge_counts == dict.fromkeys(expected_edges, 1)
    assert sum(len(members) ** 2 for members, _ in regions) < len(shingle_sets) ** 2 / 5


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(100, 130), 30)
    edges = [
        *zip(path, path[1:], strict=False),
        *((50, leaf) for leaf in range(1, 40)),
        (7, 7),
        (200, 200),
    ]
    with ScratchTables(spark) as scratch:
        roots = dict(
            connected_components(
                small_frame(spark, edges, "node long, other long"), scratch
            ).collect()
        )
    assert roots == {
        **dict.fromkeys(range(101, 130), 100),
        **dict.fromkeys([*range(2, 40), 50], 1),
    }
