"""Table definitions with explicit schemas. Reads never use schema inference."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.functions.features import FEATURES, INTEGER_FEATURES
from riskloom.sources import files
from riskloom.sources.versioned import VersionedTable


@dataclass(frozen=True)
class Table:
    name: str
    ddl: str

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    def under(self, data_dir: str) -> str:
        """Return the table's path under `data_dir`."""
        return f"{data_dir}/{self.name}.parquet"

    def scan(self, spark: SparkSession, location: str) -> DataFrame:
        """Read a Parquet file, directory or versioned table, including any partition columns."""
        if not files.exists(spark, location):
            raise FileNotFoundError(f"{self.name} not found at {location}")
        versioned_table = VersionedTable(spark, location)
        return (
            versioned_table.read()
            if versioned_table.exists()
            else spark.read.schema(self.ddl).parquet(location)
        )

    def read(self, spark: SparkSession, location: str) -> DataFrame:
        return self.scan(spark, location).select(*self.schema.names)

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return self.read(spark, self.under(data_dir))

    def conform(self, df: DataFrame, *extra_columns: Column | str) -> DataFrame:
        """Cast `df` to this table's schema, filling missing columns with null and appending `extra_columns`."""
        input_columns = set(df.columns)
        columns = [
            (F.col(field.name) if field.name in input_columns else F.lit(None))
            .try_cast(field.dataType)
            .alias(field.name)
            for field in self.schema
        ]
        return df.select(*columns, *extra_columns)


_FEATURE_COLUMNS = ", ".join(
    f"{name} {'int' if name in INTEGER_FEATURES else 'double'}" for name in FEATURES
)

CARD_TRANSACTIONS = Table(
    "card_transactions",
    """record_id bigint, event_id string, event_time timestamp, card_id string, merchant_id string,
    merchant_category string, amount double, currency string, country_code string, pos_type string,
    mcc int, received_at timestamp""",
)
RAW_MESSAGES = Table(
    "raw_messages",
    "message_id bigint, received_at timestamp, message_key string, payload string",
)
CARD_STATS = Table(
    "card_stats",
    """card_id string, risk_score float, avg_spend_30d float, typical_countries string,
    event_timestamp timestamp, created timestamp""",
)
MERCHANT_STATS = Table(
    "merchant_stats",
    """merchant_id string, fraud_rate_30d float, avg_amount float, transaction_count_30d int,
    event_timestamp timestamp, created timestamp""",
)
FRAUD_OUTCOMES = Table(
    "fraud_outcomes",
    "event_id string, actual_label int, labelled_at timestamp, reported_by string",
)
REQUEST_OUTCOMES = Table("request_outcomes", FRAUD_OUTCOMES.ddl)
SCORING_REQUESTS = Table(
    "scoring_requests", "request_id bigint, received_at timestamp, payload string"
)
SCORED_TRANSACTIONS = Table(
    "scored_transactions",
    f"""decision_id bigint, event_id string, scored_at timestamp, card_id string, fraud_score double,
    is_fraud boolean, model_version string, inference_latency_ms double, online_model_score double,
    chosen_threshold double, replica_name string, {_FEATURE_COLUMNS}""",
)
SHADOW_RESULTS = Table(
    "shadow_results",
    "event_id string, shadow_score double, shadow_is_fraud boolean, shadow_model_version string, epoch_seconds double",
)
TRAINING_ROWS = Table(
    "training_rows", f"example_id bigint, {_FEATURE_COLUMNS}, is_fraud int"
)
FEEDBACK_QUEUE = Table(
    "feedback_queue", "entry_id bigint, enqueued_at timestamp, payload string"
)
REQUEST_LOG = Table(
    "request_log",
    """log_id bigint, logged_at timestamp, serving_path string, model_version string, http_status int,
    latency_ms double, parse_ms double, lookup_ms double, prep_ms double, pool_wait_ms double,
    model_run_ms double, build_ms double, feedback_result string, shadow_timed_out boolean,
    run_label string, profile_trace string""",
)
MODEL_TREES = Table(
    "model_trees",
    """tree_id bigint, model_alias string, model_version string,
    nodes array<struct<feature_index: int, split_at: float, yes_pos: int, no_pos: int, missing_pos: int,
                       gain: double, leaf_value: double>>""",
)
