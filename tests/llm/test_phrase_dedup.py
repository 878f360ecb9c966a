from collections import Counter

import pytest

from riskloom.llm.dedup.phrases import remove_repeated_phrases
from tests.llm.corpus import (
    Docs,
    make_documents_df,
    sort_rows,
    assign_doc_ids,
    generate_text,
    make_repetitive_texts,
    collect_sorted_tuples,
    split_on_whitespace,
)

RESULT_COLUMNS = ("doc_id", "n_words", "n_removed", "kept_text")


def brute_force(docs: Docs, size: int) -> list[tuple]:
    def extract_ngrams(words: list[str]) -> list[str]:
        return [
            " ".join(words[start : start + size])
            for start in range(len(words) - size + 1)
        ]

    ngram_counts = Counter(
        ngram for _, text in docs for ngram in extract_ngrams(split_on_whitespace(text))
    )
    results = []
    for doc_id, text in docs:
        words = split_on_whitespace(text)
        duplicate_starts = [
            start
            for start, ngram in enumerate(extract_ngrams(words))
            if ngram_counts[ngram] > 1
        ]
        removed_indices = {
            i for start in duplicate_starts for i in range(start, start + size)
        }
        kept_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        results.append((doc_id, len(words), len(removed_indices), kept_text))
    return sort_rows(results)


@pytest.mark.parametrize(
    ("size", "limits"),
    [
        (35, {}),
        (
            35,
            {"automaton_bytes": 2000, "stretches_per_replica": 10, "most_variants": 1},
        ),
        (3, {}),
    ],
    ids=["one automaton", "many shards and replicas", "short phrases"],
)
def test_deduplication_matches_brute_force(
    spark, finely_split, small_batches, size, limits
):
    docs = assign_doc_ids(make_repetitive_texts())
    docs += [
        (1000, generate_text(500, 40)),
        (1000, generate_text(500, 40)),
        (None, generate_text(501, 50)),
        (None, generate_text(501, 36)),
    ]
    deduplicated_df = remove_repeated_phrases(
        make_documents_df(spark, docs), size, **limits
    )
    assert collect_sorted_tuples(deduplicated_df, *RESULT_COLUMNS) == brute_force(
        docs, size
    )


def test_long_and_periodic_texts_are_fully_processed(spark):
    long_text = generate_text(1, 150_000)
    docs = [
        (1, long_text),
        (2, long_text[-400:]),
        (3, "a" * 1_000_000),
        (4, "ab " * 50_000),
    ]
    assert collect_sorted_tuples(
        remove_repeated_phrases(make_documents_df(spark, docs)), *RESULT_COLUMNS
    ) == brute_force(docs, 35)


def test_matches_whole_words_only_and_preserves_other_columns(spark):
    docs = [
        (1, "red fox runs far"),
        (2, "a red\nfox  runs"),
        (3, "bored fox runs"),
        (4, "Red fox runs"),
    ]
    deduplicated_df = remove_repeated_phrases(
        make_documents_df(spark, docs), min_words=3
    )
    assert collect_sorted_tuples(
        deduplicated_df, "doc_id", "removed_spans", "kept_text", "shard"
    ) == [
        (1, [{"start": 0, "end": 3}], "far", "extra"),
        (2, [{"start": 1, "end": 4}], "a", "extra"),
        (3, [], "bored fox runs", "extra"),
        (4, [], "Red fox runs", "extra"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_tuples(
            remove_repeated_phrases(make_documents_df(spark, [])), *RESULT_COLUMNS
        )
        == []
    )
