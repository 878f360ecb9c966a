"""Tests for PII detection and masking. All names, addresses, numbers and keys are synthetic."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm.privacy.label_model import estimate_reliabilities
from riskloom.llm.privacy.personal_data import (
    find_personal_data,
    fit_personal_data_model,
    mask_personal_data,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    assign_doc_ids,
    generate_text,
    collect_sorted_tuples,
)


def extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def is_card(value: str) -> bool:
    luhn_digits = (
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return 16 <= len(extract_digits(value)) <= 19 and sum(luhn_digits) % 10 == 0


BASE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def expected_base_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_base_spans_match_reference_regexes(spark):
    fragments = [
        "ann@example.org",
        "@",
        "b.c",
        "4111111111111111",
        "4111-1111 1111-1111",
        "192.0.2.7",
        "256",
        "007",
        "1",
    ]
    fragments += [
        "+1 (202) 555-0143",
        "+",
        "+49",
        ".",
        ".",
        " ",
        " ",
        "-",
        "_",
        "\n",
        "é",
        "🙂",
        "99999999999999999999",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(random.Random(seed).choices(fragments, k=25)) for seed in range(400)),
    ]
    docs = [
        *assign_doc_ids(texts),
        (None, "a@b.c_d@e.f"),
        (5000, "0.0.0.255"),
        (5000, "0.0.0.255"),
    ]
    spans_df = (
        find_personal_data(make_documents_df(spark, docs))
        .select("doc_id", F.inline("personal_spans"))
        .filter("base")
    )
    expected = [
        (doc_id, *span) for doc_id, text in docs for span in expected_base_spans(text)
    ]
    assert collect_sorted_tuples(
        spans_df, "doc_id", "kind", "start", "end"
    ) == sort_rows(expected)


def test_classifier_masks_pii_without_false_positives(spark):
    pii_cases = {
        "Dear Jane Doe, thanks": "Dear <NAME>, thanks",
        "signed by Dr. Quorvin Talsby today": "signed by Dr. <NAME> today",
        "call 202-555-0143 now": "call <PHONE> now",
        "SSN: 123-45-6789": "SSN: <NATIONAL_ID>",
        "born on 04/07/1985.": "born on <BIRTH_DATE>.",
        "she lives at 12 Maple Street": "she lives at <ADDRESS>",
        "pay DE89 3704 0044 0532 0130 00 soon": "pay <IBAN> soon",
        'token = "0123456789abcdef0123456789abcdef"': 'token = "<SECRET>"',
        "ann [at] example [dot] org": "<EMAIL>",
        "mistyped 4111111111111112": "mistyped <CARD>",
        "🙂 4111111111111111 4111111111111111 é": "🙂 <CARD> <CARD> é",
        "+1 (202) 555-0143 192.0.2.100": "<PHONE> <IP>",
        "+1.2.3.4@192.0.2.7!": "<EMAIL>!",
    }
    non_pii_texts = [
        "order 1234567812345678",
        "the New York Public Library",
        "released on 2024-03-01",
        "000-12-3456",
    ]
    non_pii_texts += [
        "commit 0123456789abcdef0123456789abcdef01234567",
        "Quorvin Talsby",
        "Chapter 12 The Long Night",
    ]
    non_pii_texts += [generate_text(1, 500), *EDGE_CASE_TEXTS]
    expected_by_input = {**pii_cases, **{text: text for text in non_pii_texts}}
    docs_df = make_documents_df(spark, list(enumerate(expected_by_input)))
    result_df = mask_personal_data(docs_df)
    assert result_df.columns == docs_df.columns
    assert dict(collect_sorted_tuples(result_df, "doc_id", "text")) == dict(
        enumerate(expected_by_input.values())
    )


def test_handles_long_character_runs_and_many_matches(spark):
    docs = [
        (1, "7" * 500_000 + " a@b.co"),
        (2, "a" * 500_000 + " x@y" + ".z" * 50_000),
        (3, "é a@b.co " * 20_000),
    ]
    masked_texts = dict(
        collect_sorted_tuples(
            mask_personal_data(make_documents_df(spark, docs)), "doc_id", "text"
        )
    )
    assert masked_texts == {
        1: "7" * 500_000 + " <EMAIL>",
        2: "a" * 500_000 + " <EMAIL>",
        3: "é <EMAIL> " * 20_000,
    }


def test_reliabilities_are_recovered_from_votes_alone():
    rng = np.random.default_rng(1)
    true_reliabilities = np.array([0.95, 0.85, 0.7, 0.55])
    labels = rng.choice([-1, 1], (20_000, 1))
    votes = np.where(rng.random((20_000, 4)) < true_reliabilities, labels, -labels) * (
        rng.random((20_000, 4)) < 0.7
    )
    assert estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True)
    ) == pytest.approx(true_reliabilities, abs=0.02)


def test_unreliable_labeling_function_is_downweighted(spark):
    ambiguous_df = make_documents_df(spark, [(1, "order 1234567812345678")])
    training_df = make_documents_df(
        spark, assign_doc_ids(["card order 4111111111111111"] * 300)
    )
    trained_model = fit_personal_data_model(training_df)
    untrained_model = fit_personal_data_model(make_documents_df(spark, []))
    assert (
        trained_model.reliabilities["counter_cue"]
        < 0.6
        < 0.9
        < trained_model.reliabilities["checksum"]
    )
    assert collect_sorted_tuples(
        mask_personal_data(ambiguous_df, trained_model), "text"
    ) == [("order <CARD>",)]
    assert collect_sorted_tuples(
        mask_personal_data(ambiguous_df, untrained_model), "text"
    ) == [("order 1234567812345678",)]


def test_plan_has_no_python_udfs_and_empty_input_returns_no_rows(spark, capsys):
    model = fit_personal_data_model(make_documents_df(spark, []))
    find_personal_data(make_documents_df(spark, [(1, "text")]), model).explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
    assert (
        collect_sorted_tuples(
            find_personal_data(make_documents_df(spark, []), model), "personal_spans"
        )
        == []
    )
