import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.core.arrays import lengths_to_offsets
from riskloom.llm.dedup.suffix_sort import build_suffix_arrays
from riskloom.llm.dedup.suffixes import remove_repeated_bytes
from tests.llm.corpus import (
    Docs,
    make_documents_df,
    sort_rows,
    assign_doc_ids,
    generate_text,
    make_repetitive_texts,
    collect_sorted_tuples,
)

RESULT_COLUMNS = ("doc_id", "n_bytes", "n_removed", "removed_spans", "kept_bytes")


def brute_force(docs: Docs, size: int) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(set(docs), key=lambda doc: (doc[0] is None, doc[0])):
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - size + 1):
            if data[start : start + size] in seen:
                removed_mask[start : start + size] = b"\1" * size
            seen.add(data[start : start + size])
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\1+", removed_mask)
        ]
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removed_mask, strict=True)
            if not is_removed
        )
        results[doc_id, text] = (
            doc_id,
            len(data),
            sum(removed_mask),
            spans,
            kept_bytes,
        )
    return sort_rows(results[doc] for doc in docs)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.one_of(st.binary(max_size=40), st.text("ab", max_size=60).map(str.encode)),
        max_size=6,
    )
)
def test_builds_sorted_suffix_array_per_text(texts):
    offsets = lengths_to_offsets([len(text) for text in texts])
    expected = [
        offset + start
        for text, offset in zip(texts, offsets, strict=False)
        for _, start in sorted((text[start:], start) for start in range(len(text)))
    ]
    assert (
        build_suffix_arrays(np.frombuffer(b"".join(texts), np.uint8), offsets).tolist()
        == expected
    )


@pytest.mark.parametrize(("size", "most_variants"), [(100, 64), (100, 1), (7, 3)])
def test_deduplication_matches_brute_force_regardless_of_group_splitting(
    spark, finely_split, small_batches, size, most_variants
):
    docs = assign_doc_ids(make_repetitive_texts())
    docs += [
        (1000, generate_text(500, 40)),
        (1000, generate_text(500, 40)),
        (None, generate_text(500, 30) + generate_text(501, 30)),
    ]
    deduplicated_df = remove_repeated_bytes(
        make_documents_df(spark, docs), size, most_variants
    )
    assert collect_sorted_tuples(deduplicated_df, *RESULT_COLUMNS) == brute_force(
        docs, size
    )


def test_long_and_periodic_texts_are_fully_processed(spark):
    long_text = generate_text(1, 150_000)
    docs = [
        (1, long_text),
        (2, long_text[-150:]),
        (3, "a" * 1_000_000),
        (4, "ab " * 200_000),
    ]
    assert collect_sorted_tuples(
        remove_repeated_bytes(make_documents_df(spark, docs)), *RESULT_COLUMNS
    ) == brute_force(docs, 100)


def test_drops_partial_utf8_characters_from_text_and_preserves_other_columns(spark):
    deduplicated_df = remove_repeated_bytes(
        make_documents_df(
            spark, [(1, "abcdé"), (2, "xabcdèy"), (3, "1wxyz"), (3, "2wxyz")]
        ),
        4,
    )
    first, second, *duplicate_id_rows = collect_sorted_tuples(
        deduplicated_df, "doc_id", "kept_bytes", "kept_text", "content"
    )
    assert (first, second) == (
        (1, "abcdé".encode(), "abcdé", "extra"),
        (2, b"x\xa8y", "xy", "extra"),
    )
    assert sorted(len(row[2]) for row in duplicate_id_rows) == [1, 5]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_tuples(
            remove_repeated_bytes(make_documents_df(spark, [])), *RESULT_COLUMNS
        )
        == []
    )
