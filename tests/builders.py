"""Builders for small test tables. All cards, merchants and payments are synthetic."""

import json
import math
import os
import random
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from riskloom.functions.features import FEATURES, INTEGER_FEATURES
from riskloom.plans import CUTOVER
from riskloom.sources.tables import Table

START = CUTOVER - timedelta(days=1)


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from `START`, one day before the cutover."""
    return START + timedelta(**offset)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class Workspace:
    """A test directory with input tables under `data_dir`. Use `work / "name"` to get an output path."""

    def __init__(self, spark: SparkSession, root: Path):
        self.spark = spark
        self.root = root
        self.data_dir = str(root / "data")

    def __truediv__(self, name: str) -> str:
        return str(self.root / name)

    def add(self, table: Table, rows: Sequence[dict]) -> str:
        """Append a Parquet file with a later modification time than the table's other files, and return the table path."""
        table_dir = Path(table.under(self.data_dir))
        table_dir.mkdir(parents=True, exist_ok=True)
        file_index = len(list(table_dir.iterdir()))
        temp_file = table_dir / "_draft"
        pq.write_table(
            pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema)), temp_file
        )
        os.utime(temp_file, (START.timestamp() + file_index,) * 2)
        temp_file.rename(table_dir / f"part-{file_index:03}.parquet")
        return str(table_dir)

    def frame(self, table: Table, rows: Sequence[dict]) -> DataFrame:
        return table.read(self.spark, self.add(table, rows))

    def read_csv(self, directory: str) -> list[list[str]]:
        """Return the header followed by the rows of a directory's CSV files, in file name order."""
        parts = [
            path.read_text().splitlines()
            for path in sorted((self.root / directory).glob("*.csv"))
        ]
        return [
            line.split(",")
            for line in [parts[0][0], *(line for part in parts for line in part[1:])]
        ]


def read_sorted_rows(data_dir: str, table: Table, *order: str) -> list[dict]:
    return sorted(
        pq.read_table(table.under(data_dir)).to_pylist(),
        key=lambda row: [row[name] for name in order],
    )


def split_into_chunks(rows: Sequence, num_chunks: int) -> list[Sequence]:
    return [
        rows[len(rows) * i // num_chunks : len(rows) * (i + 1) // num_chunks]
        for i in range(num_chunks)
    ]


def shuffled(rows: Sequence) -> list:
    return random.Random(7).sample(list(rows), len(rows))


def delete_last_commit(checkpoint_dir: str) -> None:
    """Simulate a stream that crashed after writing its last batch but before committing it to the checkpoint."""
    commits_dir = Path(checkpoint_dir, "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdecimal()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def make_payment(record_id: int, event_time: datetime | None, **overrides) -> dict:
    return {
        "record_id": record_id,
        "event_id": f"event-{record_id}",
        "event_time": event_time,
        "card_id": "card-a",
        "merchant_id": "shop-1",
        "merchant_category": "retail",
        "amount": 10.0,
        "currency": "USD",
        "country_code": "US",
        "pos_type": "chip",
        "mcc": 5411,
        "received_at": event_time or START,
        **overrides,
    }


def make_edge_case_payments(count: int, seed: int = 1) -> list[dict]:
    """Generate valid payments with one hot card, ties, exact window boundaries, late rows and reset clocks."""
    rng, rows = random.Random(seed), []
    for record_id in rng.sample(range(10 * count), count):
        hour = rng.choice([0, 1, 2, 24, 25, 26, 49, rng.randrange(60)])
        time = at(
            hours=hour,
            minutes=rng.choice([0, 1, 5, 59, rng.randrange(60)]),
            microseconds=rng.choice([0, 0, 1]),
        )
        delay = timedelta(
            minutes=rng.choice(
                [0, 0, 0, 1, -30, 60, 24 * 60, 25 * 60, rng.randrange(3000)]
            )
        )
        rows.append(
            make_payment(
                record_id,
                time if rng.random() > 0.03 else time.replace(year=1969),
                received_at=time + delay,
                card_id=rng.choice(
                    ["fleet", "fleet", "Fleet", f"card-{rng.randrange(30)}"]
                ),
                merchant_id=rng.choice(
                    ["", "shop-1", "SHOP-1", f"shop-{rng.randrange(40)}"]
                ),
                country_code=rng.choice(["US", "US", "us", "DE", "JP"]),
                amount=rng.randrange(1, 50_000) / 100,
            )
        )
    return rows


def make_message(
    message_id: int, text: str | None = None, without: Sequence[str] = (), **overrides
) -> dict:
    body = {
        **make_payment(message_id, None),
        "timestamp": "2025-04-15T10:00:00Z",
        **overrides,
    }
    fields = {
        name: value
        for name, value in body.items()
        if name not in ("record_id", "event_time", "received_at")
    }
    payload = json.dumps(
        {name: value for name, value in fields.items() if name not in without}
    )
    return {
        "message_id": message_id,
        "received_at": body["received_at"],
        "payload": payload if text is None else text,
    }


def make_features(
    rng: random.Random, is_fraud: bool, missing_rate: float = 0.0
) -> dict:
    """Generate features where fraud has larger amounts and more payments per hour, with some class overlap."""
    values = {
        name: rng.randrange(4) if name in INTEGER_FEATURES else round(rng.random(), 3)
        for name in FEATURES
    }
    values["amount"] = round(rng.lognormvariate(5.5 if is_fraud else 3, 0.8), 2)
    values["tx_count_1h"] = rng.randrange(3, 12) if is_fraud else rng.randrange(1, 5)
    for name in FEATURES:
        if rng.random() < missing_rate:
            values[name] = (
                None
                if name in INTEGER_FEATURES
                else rng.choice([None, math.nan, math.inf, -math.inf])
            )
    return values


def make_training_examples(count: int, seed: int = 1) -> list[dict]:
    rng = random.Random(seed)
    labels = [int(i % 10 == 0) for i in range(count)]
    return [
        {"example_id": 3 * i, "is_fraud": label, **make_features(rng, label, 0.02)}
        for i, label in enumerate(labels)
    ]


def make_decision(decision_id: int, scored_at: datetime, **overrides) -> dict:
    return {
        "decision_id": decision_id,
        "event_id": f"event-{decision_id}",
        "scored_at": scored_at,
        "card_id": "card-a",
        "fraud_score": 0.1,
        "is_fraud": False,
        "model_version": "1",
        "inference_latency_ms": 5.0,
        "replica_name": "replica-a",
        **overrides,
    }


def make_outcome(event_number: int, label: int | None, labelled_at: datetime) -> dict:
    return {
        "event_id": f"event-{event_number}",
        "actual_label": label,
        "labelled_at": labelled_at,
    }


def make_labelled_traffic(
    count: int, hours: range, seed: int = 1
) -> tuple[list[dict], list[dict]]:
    """Generate decisions with duplicates, tied scores and missing features, plus outcomes for most of them."""
    rng = random.Random(seed)
    decisions = []
    outcomes = []
    for i in range(count):
        is_fraud = rng.random() < 0.3
        score = round(
            min(max(rng.gauss(0.65 if is_fraud else 0.3, 0.2), 0), 1),
            rng.choice([1, 6]),
        )
        time = at(hours=rng.choice(hours), seconds=rng.randrange(3600))
        score_fields = {
            "fraud_score": score,
            "is_fraud": score >= 0.5,
            "chosen_threshold": rng.choice([None, rng.random()]),
        }
        decisions += [
            make_decision(
                i, time, **score_fields, **make_features(rng, is_fraud, 0.005)
            )
        ] * rng.choice([1, 1, 1, 2])
        if rng.random() < 0.9:
            outcomes += [
                make_outcome(i, int(is_fraud), time),
                make_outcome(i, None, time + timedelta(days=2)),
            ]
    return decisions, outcomes


def deduplicate_rows(rows: Sequence[dict], id_col: str) -> list[dict]:
    return list({row[id_col]: row for row in rows}.values())


def labels_by_event(outcomes: Sequence[dict]) -> dict[str, int]:
    labelled_rows = [row for row in outcomes if row["actual_label"] is not None]
    sorted_rows = sorted(
        labelled_rows, key=lambda row: (row["labelled_at"], row["actual_label"])
    )
    return {row["event_id"]: row["actual_label"] for row in sorted_rows}


def make_stump(
    tree_id: int,
    alias: str,
    version: str,
    left_value: float,
    right_value: float,
    split_at: float = 100.0,
) -> dict:
    """Build a tree with one split on the amount. Missing amounts take the right (high-amount) branch."""
    split = {
        "feature_index": 0,
        "split_at": split_at,
        "yes_pos": 1,
        "no_pos": 2,
        "missing_pos": 2,
        "gain": 1.0,
    }
    nodes = [split, {"leaf_value": left_value}, {"leaf_value": right_value}]
    return {
        "tree_id": tree_id,
        "model_alias": alias,
        "model_version": version,
        "nodes": nodes,
    }


def make_request_log_entry(log_id: int, logged_at: datetime, **overrides) -> dict:
    defaults = {
        "serving_path": "primary",
        "model_version": "1",
        "http_status": 200,
        "latency_ms": 10.0,
    }
    return {"log_id": log_id, "logged_at": logged_at, **defaults, **overrides}
