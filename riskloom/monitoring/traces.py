"""Inference latency breakdowns from the profiler traces in the request log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions import strict_json
from riskloom.operators.rows import deduplicate_by_id

# Profiler event names for a full run and its executor, and the name suffix of kernel events.
RUN_EVENT = "model_run"
EXECUTOR_EVENT = "SequentialExecutor::Execute"
KERNEL_SUFFIX = "_kernel_time"

TOP_KERNELS = 5


def _parse_traces(request_log: DataFrame) -> DataFrame:
    """Parse `events` and `kernels` for each request whose trace is a well-formed JSON array of objects."""
    traced = deduplicate_by_id(
        request_log.dropna(subset=["profile_trace"]), "log_id", "profile_trace"
    )
    parsed = strict_json.parse_json_value(traced, "profile_trace", "trace")
    items = F.col("trace").try_cast("array<variant>")
    is_well_formed = F.forall(
        items, lambda item: strict_json.is_object(strict_json.variant_type(item))
    )
    traces = parsed.filter(is_well_formed).select(
        "log_id", F.transform(items, _parse_event).alias("events")
    )
    return traces.withColumn(
        "kernels",
        F.filter("events", lambda event: event["name"].endswith(KERNEL_SUFFIX)),
    )


def _parse_event(item: Column) -> Column:
    name = strict_json.variant_field(item, "name")
    duration = strict_json.variant_field(item, "dur")
    return F.struct(
        F.when(
            strict_json.is_string(strict_json.variant_type(name)), name.cast("string")
        )
        .otherwise("")
        .alias("name"),
        F.coalesce(strict_json.as_double(duration), F.lit(0.0)).alias("micros"),
    )


def _micros_to_millis(micros: Column) -> Column:
    return F.bround(micros / 1000, 3)


def summarize_traces(request_log: DataFrame) -> DataFrame:
    """Return the durations of the last run and executor events and the total kernel time for each trace."""

    def get_last_duration(name: str) -> Column:
        return F.try_element_at(
            F.filter("events", lambda event: event["name"] == name), F.lit(-1)
        )["micros"]

    kernel_time = F.aggregate(
        "kernels", F.lit(0.0), lambda total, kernel: total + kernel["micros"]
    )
    return _parse_traces(request_log).select(
        "log_id",
        _micros_to_millis(get_last_duration(RUN_EVENT)).alias("trace_run_ms"),
        _micros_to_millis(get_last_duration(EXECUTOR_EVENT)).alias("executor_ms"),
        F.when(F.size("kernels") > 0, _micros_to_millis(kernel_time)).alias(
            "kernel_ms"
        ),
        F.size("kernels").cast("long").alias("node_count"),
    )


def slowest_kernels(request_log: DataFrame, top_n: int = TOP_KERNELS) -> DataFrame:
    """Return the `top_n` slowest kernel executions per trace, breaking ties by earliest position."""
    sortable = F.transform(
        "kernels",
        lambda kernel, index: F.struct(
            -kernel["micros"], index, kernel.alias("kernel")
        ),
    )
    ranked = _parse_traces(request_log).select(
        "log_id", F.posexplode(F.slice(F.sort_array(sortable), 1, top_n)["kernel"])
    )
    return ranked.select(
        "log_id",
        (F.col("pos") + 1).alias("node_rank"),
        F.col("col.name").alias("node_name"),
        _micros_to_millis(F.col("col.micros")).alias("kernel_ms"),
    )
