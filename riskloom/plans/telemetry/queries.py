"""Queries for the scoring service's request log."""

from pyspark.sql import DataFrame, SparkSession
from riskloom.monitoring.traces import slowest_kernels, summarize_traces
from riskloom.sources.scratch import new_scratch_folder
from riskloom.sources.tables import REQUEST_LOG, SCORED_TRANSACTIONS
from riskloom.streaming.metrics import track_request_rates

FAILURE_LIMIT_MS = 200.0


def request_rates_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the request rate and error ratio per serving path over sliding five-minute windows."""
    scratch_dir = new_scratch_folder(spark, "request-rates")
    return track_request_rates(
        spark,
        REQUEST_LOG.under(data_dir),
        f"{scratch_dir}/output",
        f"{scratch_dir}/checkpoint",
    )


def trace_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize run, executor and kernel time for each profiler trace."""
    return summarize_traces(REQUEST_LOG.load(spark, data_dir))


def trace_top_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five slowest kernel executions in each profiler trace."""
    return slowest_kernels(REQUEST_LOG.load(spark, data_dir))
