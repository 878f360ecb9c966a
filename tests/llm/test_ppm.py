import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from riskloom.llm.scoring.ppm import score_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents_df,
    assign_doc_ids,
    generate_text,
    collect_sorted_tuples,
    split_on_whitespace,
)

END_SYMBOL = 256
RESULT = (
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
    "score",
)


class ReferencePpm:
    """Symbol-by-symbol reference PPM model with update exclusion, escape method D and an explicit exclusion set."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.trie = defaultdict(Counter)
        for context, symbol in (event for text in texts for event in self.events(text)):
            for backoff in range(order + 1):
                self.trie[context[backoff:]][symbol] += 1
                if self.trie[context[backoff:]][symbol] > 1:
                    break

    def events(self, text: str | None) -> list[tuple[tuple, int]]:
        symbols = (*[END_SYMBOL] * self.order, *ascii_lower(text).encode(), END_SYMBOL)
        return [
            (symbols[i - self.order : i], symbols[i])
            for i in range(self.order, len(symbols))
        ]

    def probability(self, context: tuple, symbol: int) -> float:
        escape_prob, excluded = 1.0, set()
        for counts in filter(
            None,
            (self.trie.get(context[backoff:]) for backoff in range(self.order + 1)),
        ):
            total = (
                sum(
                    count - 0.5
                    for candidate, count in counts.items()
                    if candidate not in excluded
                )
                + len(counts) / 2
            )
            if symbol in counts:
                return escape_prob * (counts[symbol] - 0.5) / total
            escape_prob, excluded = escape_prob * len(
                counts
            ) / 2 / total, excluded | set(counts)
        return escape_prob / (END_SYMBOL + 1 - len(excluded))

    def score(self, text: str | None) -> float:
        return sum(
            count * math.log10(self.probability(*event))
            for event, count in Counter(self.events(text)).items()
        )


def brute_force(docs, is_training_doc, order: int) -> list[tuple]:
    training_texts = [text for doc_id, text in docs if is_training_doc(doc_id)]
    model = ReferencePpm(training_texts, order)
    unigram_counts = Counter(
        token
        for text in training_texts
        for token in [*split_on_whitespace(ascii_lower(text)), END_SYMBOL]
    )
    smoothed_total = unigram_counts.total() + len(unigram_counts) + 1
    results = []
    for doc_id, text in docs:
        token_counts = [
            unigram_counts[token]
            for token in [*split_on_whitespace(ascii_lower(text)), END_SYMBOL]
        ]
        base_score = sum(
            math.log10((count + 1) / smoothed_total) for count in token_counts
        )
        n_known = sum(count > 0 for count in token_counts)
        results.append(
            (
                doc_id,
                not is_training_doc(doc_id),
                len(token_counts),
                n_known,
                unigram_counts.total(),
                base_score,
                model.score(text),
            )
        )
    return sorted(results, key=repr)


def assert_scores(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row[:5] == expected_row[:5]
        assert actual_row[5:] == pytest.approx(expected_row[5:], rel=1e-9)


@pytest.mark.parametrize(
    ("order", "head_bytes"),
    [(4, 1 << 24), (4, 5000), (0, 0)],
    ids=["all broadcast", "some joined", "all joined"],
)
def test_scores_match_reference_model(spark, order, head_bytes):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(generate_text(seed, 5 * seed) for seed in range(25)),
        "end END End",
        "never seen: #ß",
    ]
    docs = [
        *assign_doc_ids(texts),
        (300, "#ß"),
        (301, generate_text(40, 9)),
        (301, generate_text(40, 9)),
        (None, "x"),
    ]
    docs.append((303, generate_text(1, 200_000)))
    scores_df = score_documents(
        make_documents_df(spark, docs),
        F.pmod("doc_id", F.lit(3)) != 0,
        order,
        head_bytes,
    )
    assert_scores(
        collect_sorted_tuples(scores_df, *RESULT),
        brute_force(docs, lambda doc_id: bool(doc_id and doc_id % 3), order),
    )


def test_reference_probabilities_sum_to_one_in_seen_and_unseen_contexts():
    model = ReferencePpm([generate_text(1, 50)], order=2)
    for context in (tuple(b"th"), tuple(b"qn"), tuple(b"##"), (END_SYMBOL, END_SYMBOL)):
        assert sum(
            model.probability(context, symbol) for symbol in range(END_SYMBOL + 1)
        ) == pytest.approx(1)


def test_held_out_text_has_lower_cross_entropy_than_reversed_text(spark):
    docs = [
        (-1, generate_text(99, 200)),
        (-2, generate_text(99, 200)[::-1]),
        *((seed, generate_text(seed, 200)) for seed in range(20)),
    ]
    bits_per_symbol = dict(
        collect_sorted_tuples(
            score_documents(make_documents_df(spark, docs), F.col("doc_id") >= 0),
            "doc_id",
            "bits_per_symbol",
        )
    )
    assert bits_per_symbol[-1] < 2.5 < 5 < bits_per_symbol[-2]


def test_untrained_model_is_uniform_and_empty_input_returns_no_rows(spark):
    scores_df = score_documents(
        make_documents_df(spark, [(1, "ab")]), F.lit(False), order=1
    )
    assert_scores(
        collect_sorted_tuples(scores_df, *RESULT),
        [(1, True, 2, 0, 0, 0.0, -3 * math.log10(257))],
    )
    assert (
        collect_sorted_tuples(
            score_documents(make_documents_df(spark, []), F.lit(True), order=1), *RESULT
        )
        == []
    )
