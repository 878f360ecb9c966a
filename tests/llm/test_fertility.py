import math
import random
import re
from collections import Counter
from statistics import mean

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from riskloom.llm.scoring.fertility import evaluate_quality
from riskloom.llm.tables import DOCUMENTS
from riskloom.llm.tokens.vocabularies import (
    MULTILINGUAL_RANKS_FILE,
    SENTENCEPIECE_MODEL_FILE,
    get_vocabulary_path,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    assign_doc_ids,
    generate_text,
    collect_sorted_tuples,
    split_on_whitespace,
)
from tests.llm.test_bpe import library

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
ENGLISH = """the of and to in is that for it with as was on be by at this from or have an they which one you had not but
    what all were when we there can more if no out other so up about into than them only some could time these two may
    then first any now such like our over even most made after also many before must through back years where much
    way well down should because each just those people how too little state good very make world still own""".split()


def run_quality_checks(docs_df: DataFrame) -> DataFrame:
    return evaluate_quality(
        docs_df,
        get_vocabulary_path(SENTENCEPIECE_MODEL_FILE),
        get_vocabulary_path(MULTILINGUAL_RANKS_FILE),
    )


def expected_base_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_base_metrics_match_brute_force_at_thresholds(spark):
    def make_distinct_words(count: int, prefix: str = "w") -> str:
        return " ".join(f"{prefix}{i}" for i in range(count))

    texts = [
        *EDGE_CASE_TEXTS,
        make_distinct_words(49),
        make_distinct_words(50),
        "a <b> #|$\n\n \n \na <b> #|$\na <b> #|$\r\n",
        "x x x",
        "x x x x",
    ]
    texts += [
        f"{make_distinct_words(15)} {make_distinct_words(n_unique, 'v')} {make_distinct_words(15)}"
        for n_unique in (29, 30)
    ]
    texts += [generate_text(1, 150_000), "y" * 30_000, "\u00a0" * 1_200_000]
    docs = [*assign_doc_ids(texts), (None, "no id"), (90, "twice"), (90, "twice")]
    result_df = run_quality_checks(
        make_documents_df(spark, docs).withColumn(
            "lang", F.when(F.col("doc_id") % 2 == 0, "en")
        )
    )
    assert collect_sorted_tuples(result_df, *BASE_COLUMNS) == sort_rows(
        expected_base_metrics(*doc) for doc in docs
    )
    assert (
        result_df.filter(
            "base_failed AND kept OR kept IS NULL OR (n_words = 0) != isnull(token_entropy)"
        ).count()
        == 0
    )


def test_fertility_is_averaged_over_both_vocabularies(spark):
    text = "Plain words, plain words and ꙮ a rare 𓀀 sign"
    sp_tokenizer = SentencePieceProcessor(
        model_file=str(get_vocabulary_path(SENTENCEPIECE_MODEL_FILE))
    )
    tokenizations = [
        (sp_tokenizer.encode(text), sp_tokenizer.is_byte),
        (
            library().encode_ordinary(f" {text}"),
            lambda token: "\ufffd" in library().decode([token]),
        ),
    ]

    def compute_metrics(ids: list[int], is_fallback) -> tuple:
        entropy = -sum(
            count / len(ids) * math.log(count / len(ids), len(ids))
            for count in Counter(ids).values()
        )
        return (
            len(text.replace(" ", "")) / len(ids),
            len(ids) / 10,
            mean(map(is_fallback, ids)),
            entropy,
        )

    columns = "chars_per_token", "tokens_per_word", "fallback_share", "token_entropy"
    expected = [
        mean(values)
        for values in zip(
            *(compute_metrics(*tokenization) for tokenization in tokenizations),
            strict=True,
        )
    ]
    assert list(
        *collect_sorted_tuples(
            run_quality_checks(make_documents_df(spark, [(1, text)])), *columns
        )
    ) == pytest.approx(expected)


def test_thresholds_are_computed_per_language(spark):
    def sample_english_words(seed: int) -> list[str]:
        return random.Random(seed).choices(ENGLISH, k=300)

    # Synthetic low-quality documents: mis-decoded bytes, symbol spam, and a list that is mostly separators.
    low_quality_docs = {
        -1: " ".join(f"{word}\ue000\ue001" for word in sample_english_words(1)),
        -2: " ".join(f"{word}~^" for word in sample_english_words(2)),
        -3: " and ".join(ENGLISH),
        -4: generate_text(0, 300),
    }
    docs = [
        *low_quality_docs.items(),
        *((seed, " ".join(sample_english_words(seed))) for seed in range(60)),
    ]
    docs += [(seed, generate_text(seed, 300)) for seed in range(100, 140)]
    result_df = run_quality_checks(
        make_documents_df(spark, docs).withColumn(
            "lang", F.when(F.col("doc_id") < 100, "en").otherwise("xx")
        )
    )
    assert dict(
        collect_sorted_tuples(result_df.filter("NOT kept"), "doc_id", "rejection")
    ) == {
        -1: "byte_fallback",
        -2: "short_tokens",
        -3: "low_entropy",
        -4: "short_tokens",
    }


def test_rejection_is_independent_of_corpus_size(spark):
    clean_word_lists = [
        random.Random(seed).choices(ENGLISH, k=90) for seed in range(20)
    ]
    # Synthetic low-quality text: a symbol on two of every three words puts it just outside the accepted range.
    symbols = "!?.,:;()[]/-+=*%&#"
    low_quality_text = " ".join(
        word + symbols[i % len(symbols)] if i % 3 else word
        for i, word in enumerate(clean_word_lists[0])
    )

    def collect_rejections(n_clean_docs: int) -> list[tuple]:
        docs = [
            (-1, low_quality_text),
            *(
                (doc_id, " ".join(clean_word_lists[doc_id % len(clean_word_lists)]))
                for doc_id in range(n_clean_docs)
            ),
        ]
        result_df = run_quality_checks(
            make_documents_df(spark, docs).withColumn("lang", F.lit("en"))
        )
        return collect_sorted_tuples(
            result_df.filter("NOT kept"), "doc_id", "rejection"
        )

    assert (
        collect_rejections(20)
        == collect_rejections(20_000)
        == [(-1, "shattered_words")]
    )


def test_filter_decisions_agree_with_held_out_quality_labels(spark, data_dir):
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    labeled_df = (
        run_quality_checks(DOCUMENTS.load(spark, data_dir))
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    pass_rates = dict(
        labeled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] >= 0.99
    assert pass_rates[0] <= 0.5


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_tuples(
            run_quality_checks(make_documents_df(spark, [])), *BASE_COLUMNS, "kept"
        )
        == []
    )
