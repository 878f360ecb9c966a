"""Read and write WARC archives with Spark. All I/O uses Spark's built-in sources, so any file system is supported."""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from riskloom.llm.archives.records import (
    HEADER_END,
    MAX_RECORD_BYTES,
    Gap,
    Record,
    compress_record,
    parse_header_fields,
    scan_archive,
)
from riskloom.llm.core.frames import (
    NULL_ID_ORDER,
    Batches,
    make_arrow_udf,
    broadcast_if_small,
    map_batches,
)
from riskloom.sources import files
from riskloom.sources.scratch import ScratchTables

GAP_RECORD_TYPE = "gap"
RECORD_SCHEMA = pa.schema(
    [
        ("archive", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
        ("record_type", pa.string()),
        ("damage", pa.string()),
        ("record_id", pa.string()),
        ("url", pa.string()),
        ("page_id", pa.string()),
        ("refers_to", pa.string()),
        ("payload_bytes", pa.string()),
        ("stated_digest", pa.string()),
        ("payload", pa.binary()),
    ]
)

# Profile URI defined by the WARC standard for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
# An empty gzip member. Like every member under 16 MB, it ends in a zero byte.
_EMPTY_MEMBER = bytes.fromhex("1f8b08000000000000ff03000000000000000000")
_BATCH_BYTES = 4 << 20


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    revisit_bytes: int = 100,
    level: int = 3,
    records_per_file: int = 5000,
) -> None:
    """Write one WARC record per (`page_id`, `url`, `html`) row to a new directory of `.warc.gz` files.

    Payloads of at least `revisit_bytes` bytes are deduplicated: the page with the smallest id is written as a
    response, and the others as revisit records that refer to it and omit the payload. Rows with the same id and
    payload are all written, with the same record type.

    A null html becomes an empty payload, a null url becomes `about:blank`, and characters not allowed in a URL
    are percent-encoded. A null id sorts last and is omitted from the record. Other columns are ignored, and empty
    input produces a directory with no records. The directory is published only after the write completes.
    """
    spark = pages.sparkSession
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    url = F.coalesce(F.col("url").cast("string"), F.lit("about:blank"))
    records = pages.select(
        F.col("page_id").cast("long"), url.alias("url"), payload.alias("payload")
    )
    records = records.withColumn("digest", F.sha2("payload", 256))
    sort_key = F.coalesce("page_id", F.lit(NULL_ID_ORDER))
    duplicates = records.filter(F.length("payload") >= revisit_bytes).groupBy("digest")
    duplicates = duplicates.agg(
        F.min(sort_key).alias("original"), F.count("*").alias("pages")
    ).filter(F.col("pages") > 1)
    gzip_udf = make_arrow_udf(
        pages, partial(_build_gzip_members, date=date, level=level), "binary"
    )
    with ScratchTables(spark) as scratch, files.publishing(
        spark, output_dir
    ) as staging_dir:
        records = records.join(
            broadcast_if_small(scratch.store(duplicates.drop("pages"))),
            "digest",
            "left",
        )
        refers_to = F.when(sort_key > F.col("original"), F.col("original"))
        lines = records.select(
            gzip_udf("page_id", "url", "payload", "digest", refers_to).cast("string")
        )
        writer = lines.write.mode("append").option(
            "maxRecordsPerFile", records_per_file
        )
        # The text writer copies bytes unchanged, and the line separator restores each member's stripped zero byte.
        writer.text(staging_dir, compression="none", lineSep="\0")
        files.change_suffix(spark, staging_dir, ".txt", ".warc.gz")


def read_archives(
    spark: SparkSession, input_path: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read `.warc` and `.warc.gz` files into one row per valid record and one per corrupt byte range (gap).

    Every row has an `archive`, `offset` and `length`. Gap rows have `record_type` "gap", the failed check in
    `damage` and the quarantined bytes in `payload`. Records larger than `max_record_bytes` are also quarantined.
    For a record, `payload` is its block without any HTTP header, while `payload_bytes` and `stated_digest` describe
    the full payload, even for a revisit. Missing fields are null, and an empty file produces no rows.

    Rows from a multi-record gzip member share that member's offset and length. Gaps inside it hold decompressed
    bytes, split into rows of at most `max_record_bytes`. Such a member may decompress to any size. If it is
    truncated or corrupt, the whole member is quarantined, and any readable records that match their block digest
    are also returned, with a `length` of 0.

    Each task holds one file in memory at a time, and Spark limits binary files to 2 GB.
    """
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    archives = (
        reader.option("recursiveFileLookup", True)
        .load(input_path)
        .select("path", "content")
    )
    records = map_batches(
        archives,
        partial(_read, most_bytes=max_record_bytes),
        from_arrow_schema(RECORD_SCHEMA).toDDL(),
    )
    return records.withColumns(
        {
            name: F.col(name).try_cast("long")
            for name in ("page_id", "refers_to", "payload_bytes")
        }
    )


def ingest_archives(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Load archives in one pass into a new table partitioned by `record_type`, and return the quarantined gaps."""
    records = read_archives(spark, input_path)
    records.write.partitionBy("record_type").parquet(output_path)
    gaps = (
        spark.read.schema(records.schema)
        .parquet(output_path)
        .filter(F.col("record_type") == GAP_RECORD_TYPE)
    )
    return gaps.select("archive", "offset", "length", "damage")


def _build_gzip_members(*columns: pa.Array, date: str, level: int) -> pa.Array:
    pages = zip(*(column.to_pylist() for column in columns), strict=True)
    members = (
        compress_record(*_build_page_record(*page, date), level) for page in pages
    )
    return pa.array(
        [(member + _EMPTY_MEMBER if member[-1] else member)[:-1] for member in members],
        pa.binary(),
    )


def _build_page_record(
    page_id: int | None,
    url: str,
    payload: bytes,
    digest: str,
    refers_to: int | None,
    date: str,
) -> tuple[dict[str, str], bytes]:
    def make_record_id(target_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{date}/{target_page_id}/{digest}').urn}>"

    fields = {
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, _URL_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        fields["Page-ID"] = str(page_id)
    if refers_to is not None:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = make_record_id(refers_to)
        fields["Refers-To-Page-ID"] = str(refers_to)
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
    )
    return fields, http_header + HEADER_END + (payload if refers_to is None else b"")


def _read(archives: Batches, most_bytes: int) -> Batches:
    def iter_rows() -> Iterator[dict]:
        for batch in archives:
            for path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                archive = content.as_py()
                for item in scan_archive(archive, most_bytes):
                    yield {
                        "archive": path,
                        "offset": item.offset,
                        "length": item.length,
                        **_to_row(item, archive),
                    }

    rows, batch_bytes = [], 0
    for row in iter_rows():
        rows.append(row)
        batch_bytes += row["length"] + len(row["payload"])
        if batch_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
            rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _to_row(item: Record | Gap, archive: bytes) -> dict:
    if isinstance(item, Gap):
        quarantined = item.inflated or archive[item.offset : item.offset + item.length]
        return {
            "record_type": GAP_RECORD_TYPE,
            "damage": item.reason,
            "payload": quarantined,
        }
    fields = item.fields
    http_header = b""
    payload = item.block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = item.block.partition(HEADER_END)
    is_revisit = fields["warc-type"] == "revisit"
    return {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "url": fields.get("warc-target-uri"),
        "page_id": fields.get("page-id"),
        "refers_to": fields.get("refers-to-page-id"),
        "payload_bytes": (
            parse_header_fields(http_header).get("content-length")
            if is_revisit
            else str(len(payload))
        ),
        "stated_digest": fields.get("warc-payload-digest"),
        "payload": payload,
    }
