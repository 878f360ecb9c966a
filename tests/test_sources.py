import json
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from riskloom.functions.clock import HOUR
from riskloom.operators.rows import small_frame
from riskloom.sources import files, kafka, topics, versioned
from riskloom.sources.scratch import (
    ScratchTables,
    new_scratch_folder,
    get_checkpoint_folder,
    materialize,
)
from riskloom.sources.sinks import append_batch, insert_missing_rows, read_output
from riskloom.sources.tables import FRAUD_OUTCOMES, RAW_MESSAGES
from riskloom.sources.versioned import VersionedTable
from riskloom.streaming import history
from riskloom.streaming.history import HistoryStore, HistoryExpiredError
from tests.builders import at
from tests.compare import collect_rows

MONDAY = date(2025, 4, 14)
TUESDAY = date(2025, 4, 15)


def make_dated_df(spark, *rows):
    return small_frame(spark, rows, "id long, text string, day date")


def test_upsert_rewrites_only_affected_partitions(spark, work):
    table = VersionedTable(spark, work / "table", "day")
    table.upsert(
        make_dated_df(
            spark, (1, "old", MONDAY), (2, "old", TUESDAY), (3, "old", TUESDAY)
        ),
        ["id"],
    )
    snapshot_df = table.read()
    folders = table.current_folders()
    table.upsert(make_dated_df(spark, (2, "new", TUESDAY), (4, "new", TUESDAY)), ["id"])
    assert [row.text for row in sorted(table.read().collect())] == [
        "old",
        "new",
        "old",
        "new",
    ]
    assert table.current_folders()[str(MONDAY)] == folders[str(MONDAY)]
    assert snapshot_df.count() == 3


def test_replace_can_clear_partition(spark, work):
    table = VersionedTable(spark, work / "table", "day").replace(
        make_dated_df(spark, (1, "a", MONDAY))
    )
    cleared_df = table.replace(make_dated_df(spark), also_clear=[MONDAY]).read()
    assert (cleared_df.columns, cleared_df.count()) == (["id", "text", "day"], 0)


def test_cleanup_removes_only_superseded_versions_from_current_run(
    spark, work, monkeypatch
):
    monkeypatch.setattr(versioned, "READABLE_VERSIONS", 2)
    VersionedTable(spark, work / "table", "day").replace(
        make_dated_df(spark, (1, "earlier run", TUESDAY))
    )
    table = VersionedTable(spark, work / "table", "day").replace(
        make_dated_df(spark, (2, "still current", MONDAY))
    )
    for text in "abc":
        table.replace(make_dated_df(spark, (1, text, TUESDAY)))
    assert sorted(path.name[-1] for path in Path(work / "table").iterdir()) == list(
        "0134"
    )
    assert sorted(row.text for row in table.read().collect()) == ["c", "still current"]


def test_failed_write_leaves_data_and_metadata_unchanged(spark, work):
    table = VersionedTable(spark, work / "table").replace(
        spark.range(3), notes={"load": 1}
    )
    failing_df = spark.range(100).select(
        F.when(F.col("id") < 99, F.col("id")).otherwise(F.raise_error(F.lit("stop")))
    )
    with pytest.raises(SparkRuntimeException):
        table.replace(failing_df.toDF("id"), notes={"load": 2})
    assert (table.read().count(), table.notes()) == (3, {"load": 1})


def test_appends_are_idempotent(spark, work):
    for batch_id in (0, 1, 1):
        append_batch(
            make_dated_df(spark, (batch_id, "a", MONDAY)),
            work / "batches",
            batch_id,
            "day",
        )
    insert_missing_rows(
        make_dated_df(spark, (1, "b", MONDAY), (2, "b", MONDAY)),
        work / "batches",
        "id",
        "day",
    )
    assert sorted(read_output(spark, work / "batches").drop("day").collect()) == [
        (0, "a"),
        (1, "a"),
        (2, "b"),
    ]
    assert spark.read.parquet(work / "batches").count() == 3


def make_arrivals_df(spark, *hours: int):
    return small_frame(
        spark,
        [("a", at(hours=hour)) for hour in hours],
        "key string, received_at timestamp",
    )


def test_history_compacts_small_folders_and_prunes_reads_by_time_range(
    spark, work, monkeypatch
):
    monkeypatch.setattr(history, "MERGE_EVERY", 2)
    store = HistoryStore(spark, work / "history", "key", "received_at", reach=2 * HOUR)
    lookback_times = []
    for batch_id, hours in enumerate([[0], [1], [], [2], [50], [51], [3], [52]]):
        lookback_df = store.advance(batch_id, make_arrivals_df(spark, *hours))
        lookback_times.append(
            [row["received_at"] for row in collect_rows(lookback_df, "received_at")]
        )
    assert lookback_times == [
        [at(hours=h) for h in hours]
        for hours in ([], [0], [], [0, 1], [], [50], [1, 2], [50, 51])
    ]
    assert {Path(path).parent.name for path in lookback_df.inputFiles()} == {
        "batch_id=5"
    }
    assert sorted(path.name[-1] for path in Path(work / "history").iterdir()) == list(
        "13567"
    )


def test_batch_requiring_expired_history_raises(spark, work):
    store = HistoryStore(
        spark, work / "history", "key", "received_at", reach=HOUR, max_lag=5 * HOUR
    )
    for batch_id, hour in enumerate([0, 6, 1, 8, 3]):
        store.advance(batch_id, make_arrivals_df(spark, hour))
    with pytest.raises(HistoryExpiredError):
        store.advance(5, make_arrivals_df(spark, 2))


def test_scratch_space_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    assert new_scratch_folder(spark, "test").startswith(
        spark.sparkContext.getCheckpointDir()
    )
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(cluster_session)


def test_scratch_cleanup_on_failure_preserves_materialized_results(spark):
    with pytest.raises(ZeroDivisionError), ScratchTables(spark) as scratch:
        scratch_df = scratch.store(
            spark.range(10).groupBy((F.col("id") % 2).alias("odd")).count()
        )
        result = materialize(scratch_df, "test")
        scratch_files = scratch_df.inputFiles()
        raise ZeroDivisionError
    assert scratch_files and not any(
        files.exists(spark, path) for path in scratch_files
    )
    assert sorted(result.collect()) == [(0, 5), (1, 5)]


def test_kafka_serialization_round_trip(spark):
    value = (
        b'{"event_id":"e","actual_label":1,"labelled_at":"2025-04-14T01:00:00.000001Z"}'
    )
    schema = "key binary, value binary, partition int, offset long, timestamp timestamp"
    records = small_frame(
        spark, [(b"card", value, 11, 0, at()), (None, value, 0, 1, at())], schema
    )
    raw_messages = collect_rows(
        kafka.deserialize_records(records, RAW_MESSAGES), "message_id"
    )
    assert [(row["message_key"], row["payload"]) for row in raw_messages] == [
        ("card", value.decode()),
        (None, value.decode()),
    ]
    serialized = kafka.serialize_rows(
        kafka.deserialize_records(records, FRAUD_OUTCOMES), "event_id"
    ).first()
    assert (serialized.key, json.loads(serialized.value)) == ("e", json.loads(value))


def test_send_messages_preserves_order_topic_and_partition(spark, monkeypatch):
    sent = []
    monkeypatch.setattr(
        kafka,
        "write_records",
        lambda records, location: sent.extend(collect_rows(records)),
    )
    schema = (
        "topic string, message_key string, partition_no int, payload string, place int"
    )
    messages = small_frame(
        spark, [("t", None, 3, "second", 2), ("t", "card", 3, "first", 1)], schema
    )
    topics.send_messages(messages, "kafka://broker.invalid:9092", "run=0", ["place"])
    assert sent == [
        {"topic": "t", "key": "card", "value": "first", "partition": 3},
        {"topic": "t", "key": None, "value": "second", "partition": 3},
    ]
