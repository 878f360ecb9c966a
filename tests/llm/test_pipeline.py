"""Tests for the corpus pipeline. All documents, including any PII they contain, are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from riskloom.llm.tables import DOCUMENTS
from riskloom.llm.tokens.vocabularies import BYTE_BPE_FILE, get_vocabulary_path
from tests.compare import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    assign_doc_ids,
    generate_text,
    collect_sorted_tuples,
)


def test_packed_tokens_reflect_every_stage(spark, tmp_path):
    shared_passage = generate_text(99, 60)
    clean_docs = {doc_id: generate_text(doc_id, 200) for doc_id in range(20)} | {
        20: f"{generate_text(20, 150)} [{shared_passage}]"
    }
    dirty_docs = {
        21: "too short",
        22: " ".join(f"{word}~^~^~" for word in generate_text(22, 200).split()),
        23: clean_docs[1],
        24: apply_random_edits(clean_docs[2], 1, 2),
        25: f"{generate_text(25, 150)} ({shared_passage})",
        26: f"{generate_text(26, 150)} write to ann@example.org",
        27: None,
    }
    make_documents_df(
        spark, [*clean_docs.items(), *dirty_docs.items(), (3, clean_docs[3])]
    ).write.parquet(f"{tmp_path}/documents.parquet")

    tokenizer = Tokenizer.from_file(str(get_vocabulary_path(BYTE_BPE_FILE)))
    token_ids_by_doc = {}
    for chunk in collect_rows(
        corpus_pipeline.run_pipeline(spark, str(tmp_path)), "doc_id", "start"
    ):
        token_ids_by_doc.setdefault(chunk["doc_id"], []).extend(
            np.frombuffer(chunk["ids"], "<u4").tolist()
        )
    expected = clean_docs | {
        25: f"{generate_text(25, 150)} ()",
        26: f"{generate_text(26, 150)} write to <EMAIL>",
    }
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in token_ids_by_doc.items()
    } == expected


@pytest.mark.parametrize(
    ("name", "rows_left"),
    [
        ("quality_rules", 3),
        ("jaccard_join", 9),
        ("suffix_array_dedup", 10),
        ("personal_data", 10),
    ],
)
def test_stage_returns_valid_documents_for_edge_case_rows(spark, name, rows_left):
    docs = [
        *assign_doc_ids(EDGE_CASE_TEXTS),
        (None, generate_text(1, 80)),
        (50, generate_text(2, 80)),
        (50, generate_text(2, 80)),
    ]
    docs_df = make_documents_df(spark, docs).withColumns(
        {"lang": F.lit(None), "n_chars": F.lit(None)}
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, "")
    assert result_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in DOCUMENTS.schema
    ]
    output_rows = collect_sorted_tuples(result_df, "doc_id", "text")
    assert len(output_rows) == rows_left
    assert set(output_rows) <= set(docs)


def test_empty_input_passes_through_all_stages(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).count() == 0
