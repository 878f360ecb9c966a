from functools import cache

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.tokens.bpe import BytePairCodec, decode_documents, encode_documents
from riskloom.llm.tokens.merges import merge_piece, build_merge_table
from riskloom.llm.tokens.vocabularies import (
    MULTILINGUAL_RANKS_FILE,
    SPLIT_PATTERN,
    read_ranks,
    get_vocabulary_path,
)
from riskloom.operators.rows import small_frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    assign_doc_ids,
    generate_text,
    collect_sorted_tuples,
)

# Text fragments whose pre-tokenization depends on the surrounding characters.
EDGE_CASE_FRAGMENTS = [
    "'",
    "'s",
    "'re",
    "'ll",
    "l",
    "e",
    "s",
    "the",
    "aaaa",
    " ",
    "   ",
    "\n",
    "\u00a0",
    "\u3000",
    "\x1c",
    "\x85",
]
EDGE_CASE_FRAGMENTS += [
    "0",
    "1234",
    "!",
    "....",
    "é",
    "日本",
    "🙂",
    "\ufffd",
    "<|endoftext|>",
]
TEXT_STRATEGY = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=50).map("".join)


@cache
def ranks() -> dict[bytes, int]:
    return read_ranks(get_vocabulary_path(MULTILINGUAL_RANKS_FILE))


@cache
def codec(leaf_size: int) -> BytePairCodec:
    return BytePairCodec(build_merge_table(ranks()), leaf_size)


@cache
def library() -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks(), special_tokens={}
    )


@settings(deadline=None, max_examples=1500)
@given(TEXT_STRATEGY, st.sampled_from([1, 3, 16]))
def test_codec_matches_tiktoken_and_round_trips_for_any_leaf_size(text, leaf_size):
    [ids] = codec(leaf_size).encode([text])
    assert ids == library().encode_ordinary(text)
    assert codec(leaf_size).decode(ids) == text.encode()


@settings(deadline=None, max_examples=200)
@given(TEXT_STRATEGY, TEXT_STRATEGY, TEXT_STRATEGY)
def test_join_is_associative(a, b, c):
    join, (x, y, z) = codec(64).join, codec(64).encode([a, b, c])
    assert (
        join(join(x, y), z)
        == join(x, join(y, z))
        == library().encode_ordinary(a + b + c)
    )


@pytest.mark.parametrize(
    "unit",
    ["a", " ", "'", "7", "=", "語", "a'", generate_text(1, 300).replace(" ", "")],
    ids=len,
)
def test_merge_window_expands_for_very_long_piece(unit):
    text = "x" + unit * (9001 // len(unit)) + "y"
    assert next(codec(100).encode([text])) == library().encode_ordinary(text)


def test_every_vocabulary_token_is_reachable_by_merges():
    assert all(
        merge_piece(token, ranks().get) == (rank,) for token, rank in ranks().items()
    )


def test_documents_round_trip(spark):
    docs = [
        *assign_doc_ids([*EDGE_CASE_TEXTS, generate_text(1, 100_000)]),
        (None, "no id"),
        (50, "twice"),
        (50, "twice"),
    ]
    ranks_path = get_vocabulary_path(MULTILINGUAL_RANKS_FILE)
    result_df = decode_documents(
        encode_documents(make_documents_df(spark, docs), ranks_path), ranks_path
    )
    expected = [
        (doc_id, library().encode_ordinary(text or ""), (text or "").encode(), "extra")
        for doc_id, text in docs
    ]
    assert collect_sorted_tuples(
        result_df, "doc_id", "token_ids", "decoded", "ids"
    ) == sort_rows(expected)
    assert (
        collect_sorted_tuples(
            decode_documents(
                encode_documents(make_documents_df(spark, []), ranks_path), ranks_path
            ),
            "decoded",
        )
        == []
    )


def test_null_token_ids_decode_to_empty_bytes(spark):
    tokens_df = small_frame(
        spark, [(None,), ([None, ranks()[b"a"]],)], "token_ids array<int>"
    )
    assert collect_sorted_tuples(
        decode_documents(tokens_df, get_vocabulary_path(MULTILINGUAL_RANKS_FILE)),
        "decoded",
    ) == [(b"",), (b"a",)]
