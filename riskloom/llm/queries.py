"""Queries that run each corpus operator on a full table with production parameters, hashing large outputs."""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.archives.warc import read_archives, write_archives
from riskloom.llm.dedup.phrases import remove_repeated_phrases
from riskloom.llm.dedup.suffixes import remove_repeated_bytes
from riskloom.llm.privacy.candidates import BASE_KINDS, KINDS
from riskloom.llm.privacy.personal_data import find_personal_data
from riskloom.llm.scoring.fertility import evaluate_quality
from riskloom.llm.scoring.ppm import score_documents
from riskloom.llm.similarity.jaccard import find_similarity_clusters
from riskloom.llm.similarity.kd_search import top_inner_products
from riskloom.llm.tables import DOCUMENTS, EMBEDDINGS, PAGES
from riskloom.llm.tokens.bpe import decode_documents, encode_documents
from riskloom.llm.tokens.packing import pack_documents
from riskloom.llm.tokens.vocabularies import (
    BYTE_BPE_FILE,
    MULTILINGUAL_RANKS_FILE,
    SENTENCEPIECE_MODEL_FILE,
    get_vocabulary_path,
)
from riskloom.operators.skew import spread
from riskloom.sources.scratch import new_scratch_folder


def ppm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a PPM language model, holding out about one in seven from training."""
    is_training = F.crc32(F.col("doc_id").cast("string")) % 7 != 2
    return score_documents(_load_documents(spark, data_dir), is_training)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and then decode each document with the multilingual BPE vocabulary."""
    ranks_file = get_vocabulary_path(MULTILINGUAL_RANKS_FILE)
    return decode_documents(
        encode_documents(_load_documents(spark, data_dir), ranks_file), ranks_file
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_phrase_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every repeated 35-word sequence and return removal statistics per document."""
    cleaned = remove_repeated_phrases(_load_documents(spark, data_dir), min_words=35)
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the PII in each document: counts and a digest of the base spans, and a list of all spans."""
    spans = F.col("personal_spans")
    base_spans = F.filter(spans, lambda span: span["base"])
    return find_personal_data(DOCUMENTS.load(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(_filter_by_kind(base_spans, kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(_format_spans(base_spans), 256).alias("base_sha256"),
        _format_spans(spans).alias("spans"),
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity of at least 0.85 on four-word shingles."""
    return find_similarity_clusters(
        _load_documents(spark, data_dir), shingle_words=4, threshold=0.85
    )


def fertility_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality rules."""
    vocabulary_paths = get_vocabulary_path(
        SENTENCEPIECE_MODEL_FILE
    ), get_vocabulary_path(MULTILINGUAL_RANKS_FILE)
    return evaluate_quality(_load_documents(spark, data_dir), *vocabulary_paths).drop(
        "text", "lang", "source", "n_chars"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 inner-product matches among all embeddings for each one whose id is divisible by 100."""
    vectors = EMBEDDINGS.load(spark, data_dir)
    return top_inner_products(
        vectors, vectors.filter(F.col("vec_id") % 100 == 0), k=10, scale=1024
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files and read them back. Response digests are recomputed from the bytes read."""
    archive_dir = new_scratch_folder(spark, "archives")
    write_archives(PAGES.load(spark, data_dir), archive_dir, revisit_bytes=100)
    stated_digest = F.substring_index("stated_digest", ":", -1)
    digest = F.when(F.col("record_type") == "revisit", stated_digest).otherwise(
        F.sha2("payload", 256)
    )
    records = read_archives(spark, archive_dir)
    return records.select(
        "page_id",
        "payload_bytes",
        digest.alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping the first occurrence, and return removal statistics per document."""
    return remove_repeated_bytes(
        _load_documents(spark, data_dir), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token training sequences and return the position of each piece."""
    pieces = pack_documents(
        _load_documents(spark, data_dir),
        get_vocabulary_path(BYTE_BPE_FILE),
        length=1024,
        separator=0,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def reference_sql(name: str) -> str:
    """Return the DuckDB SQL that defines the expected result of the named query."""
    return Path(__file__).with_name(f"{name}.sql").read_text()


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(DOCUMENTS.load(spark, data_dir))


def _filter_by_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda span: span["kind"] == kind)


def _format_spans(spans: Column) -> Column:
    by_kind = F.concat(*(_filter_by_kind(spans, kind) for kind in KINDS))
    return F.concat_ws(
        ",",
        F.transform(
            by_kind, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        ),
    )
