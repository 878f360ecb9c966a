"""Check the predefined queries on the sample tables against reference SQL or brute-force implementations."""

import zlib
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from riskloom.llm import queries
from riskloom.llm.tokens.vocabularies import BYTE_BPE_FILE, get_vocabulary_path
from tests.compare import assert_same_rows, run_sql
from tests.llm import (
    test_bpe,
    test_fertility,
    test_jaccard_join,
    test_personal_data,
    test_ppm,
    test_suffix_dedup,
)
from tests.llm.corpus import Docs, sort_rows, collect_sorted_tuples


@pytest.fixture(scope="module")
def docs(small_data_dir) -> Docs:
    table = pq.read_table(
        f"{small_data_dir}/documents.parquet", columns=["doc_id", "text"]
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def digest(content: str | bytes) -> str:
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


@pytest.mark.parametrize(
    "name", ["nearest_embeddings", "repeated_phrase_removal", "warc_round_trip"]
)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_same_rows(
        getattr(queries, name)(spark, data_dir),
        run_sql(queries.reference_sql(name), data_dir),
    )


def test_ppm_scores(spark, small_data_dir, docs):
    expected = test_ppm.brute_force(
        docs, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 != 2, order=4
    )
    test_ppm.assert_scores(
        collect_sorted_tuples(
            queries.ppm_scores(spark, small_data_dir), *test_ppm.RESULT
        ),
        expected,
    )


def test_bpe_round_trip(spark, small_data_dir, docs):
    encoded_docs = [
        (doc_id, text, test_bpe.library().encode_ordinary(text))
        for doc_id, text in docs
    ]
    expected = [
        (doc_id, len(ids), digest(",".join(map(str, ids))), digest(text))
        for doc_id, text, ids in encoded_docs
    ]
    result_df = queries.bpe_round_trip(spark, small_data_dir)
    assert collect_sorted_tuples(
        result_df, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    ) == sort_rows(expected)


def test_personal_data_spans(spark, small_data_dir, docs):
    columns = "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"
    results_by_doc = {
        row[0]: row[1:]
        for row in collect_sorted_tuples(
            queries.personal_data_spans(spark, small_data_dir), *columns
        )
    }
    assert len(results_by_doc) == len(docs)
    for doc_id, text in docs:
        spans = [
            ":".join(map(str, span))
            for span in test_personal_data.expected_base_spans(text)
        ]
        counts = [
            sum(span.startswith(kind) for span in spans)
            for kind in test_personal_data.BASE_RULES
        ]
        assert results_by_doc[doc_id][:-1] == (*counts, digest(",".join(spans)))
        assert set(spans) <= set(results_by_doc[doc_id][-1].split(","))


def test_jaccard_components(spark, small_data_dir, docs):
    result_df = queries.jaccard_components(spark, small_data_dir)
    assert collect_sorted_tuples(
        result_df, *test_jaccard_join.RESULT_COLUMNS
    ) == test_jaccard_join.brute_force(docs, 4, 85)


def test_fertility_verdicts(spark, small_data_dir, docs):
    result_df = queries.fertility_verdicts(spark, small_data_dir)
    assert result_df.columns[:8] == [*test_fertility.BASE_COLUMNS, "kept"]
    assert collect_sorted_tuples(result_df, *test_fertility.BASE_COLUMNS) == sort_rows(
        test_fertility.expected_base_metrics(*doc) for doc in docs
    )


def test_repeated_byte_removal(spark, small_data_dir, docs):
    expected = [
        (*id_and_counts, len(spans), digest(kept_bytes))
        for *id_and_counts, spans, kept_bytes in test_suffix_dedup.brute_force(
            docs, 100
        )
    ]
    result_df = queries.repeated_byte_removal(spark, small_data_dir)
    assert collect_sorted_tuples(
        result_df, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"
    ) == sort_rows(expected)


def test_packed_pieces(spark, small_data_dir, docs):
    tokenizer = Tokenizer.from_file(str(get_vocabulary_path(BYTE_BPE_FILE)))
    token_ids_by_doc = {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        for doc_id, text in docs
    }
    chunks = queries.packed_pieces(spark, small_data_dir).collect()
    for chunk in chunks:
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids_by_doc[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        )
    total_tokens = sum(map(len, token_ids_by_doc.values()))
    assert sum(chunk.length for chunk in chunks) == total_tokens
    assert max(chunk.sequence_id for chunk in chunks) == (total_tokens - 1) // 1024
