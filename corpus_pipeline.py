"""Build training sequences from raw documents: quality filtering, fuzzy and substring deduplication, PII masking, packing.

Each stage takes `(spark, docs, data_dir)` and processes the full output of the previous stage. All but the last
return exactly the `documents` schema. Every stage returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.dedup.suffixes import remove_repeated_bytes
from riskloom.llm.privacy.personal_data import mask_personal_data
from riskloom.llm.scoring.fertility import evaluate_quality
from riskloom.llm.similarity.jaccard import drop_near_duplicates
from riskloom.llm.tables import DOCUMENTS
from riskloom.llm.tokens.packing import assemble_sequences, pack_documents
from riskloom.llm.tokens.vocabularies import (
    BYTE_BPE_FILE,
    MULTILINGUAL_RANKS_FILE,
    SENTENCEPIECE_MODEL_FILE,
    get_vocabulary_path,
)
from riskloom.session import build_session
from riskloom.sources.scratch import ScratchTables, materialize


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Duplicate rows get the same result."""
    vocabulary_paths = get_vocabulary_path(
        SENTENCEPIECE_MODEL_FILE
    ), get_vocabulary_path(MULTILINGUAL_RANKS_FILE)
    return DOCUMENTS.conform(
        evaluate_quality(DOCUMENTS.conform(docs), *vocabulary_paths).filter("kept")
    )


def keep_one_of_similar(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop duplicate rows and keep the smallest id in each near-duplicate cluster. Texts without words are retained."""
    return drop_near_duplicates(DOCUMENTS.conform(docs), shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove all but the first occurrence of each 100-byte substring. Preserves all rows and null texts."""
    deduplicated_df = remove_repeated_bytes(DOCUMENTS.conform(docs), min_bytes=100)
    return _with_text(
        deduplicated_df, F.when(F.col("text").isNotNull(), F.col("kept_text"))
    )


def mask_people(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its type. Preserves all rows and null texts."""
    return _with_text(mask_personal_data(DOCUMENTS.conform(docs)), F.col("text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the segments with their token ids.

    A null or empty text is encoded as a single separator token.
    """
    segments_df = pack_documents(
        docs, get_vocabulary_path(BYTE_BPE_FILE), length=1024, separator=0
    )
    return segments_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("jaccard_join", keep_one_of_similar),
    ("suffix_array_dedup", cut_repeated_passages),
    ("personal_data", mask_people),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet for the next to read."""
    *cleaning_stages, (_, final_stage) = STAGES
    docs = DOCUMENTS.load(spark, data_dir)
    with ScratchTables(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.store(stage(spark, docs, data_dir))
        return materialize(final_stage(spark, docs, data_dir), "training-pieces")


def _with_text(docs: DataFrame, text: Column) -> DataFrame:
    return DOCUMENTS.conform(
        docs.withColumns({"text": text, "n_chars": F.length(text)})
    )


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new Parquet folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(
        run_pipeline(build_session("corpus pipeline"), args.data_dir)
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
