"""Command-line interface. Each job is a subcommand with options generated from its parameters."""

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs import (
    artifacts,
    audits,
    drift,
    learning,
    lifecycle,
    payments,
    profiles,
    rehearsal,
    rollout,
    scoring,
    telemetry,
    training,
)
from riskloom.models.registry import NoPreviousVersion
from riskloom.plans.catalog import all_queries
from riskloom.session import build_session
from riskloom.sources.versioned import save
from riskloom.streaming import joins, metrics, replay, results
from riskloom.streaming import learning as learning_streams
from riskloom.streaming import payments as payment_streams
from riskloom.streaming import scoring as scoring_streams


def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a predefined query on a directory of tables, and save the result if `output` is given."""
    queries = all_queries()
    if name not in queries:
        raise LookupError(
            f"no query {name!r}; choose from {', '.join(sorted(queries))}"
        )
    result_df = queries[name](spark, data_dir)
    return save(result_df, output) if output else result_df


JOBS = (
    query,
    payments.validate_archive,
    payments.publish_topic,
    payments.merge_offline_store,
    payments.backfill_velocity,
    payments.correct_velocity,
    replay.stage_replay,
    payment_streams.route_dead_letters,
    payment_streams.deduplicate_payments,
    payment_streams.stream_velocity,
    payment_streams.maintain_velocity_view,
    payment_streams.enrich_payments,
    payment_streams.score_raw_payments,
    profiles.build_card_profiles,
    profiles.build_merchant_profiles,
    profiles.materialize_profiles,
    scoring.score_requests,
    scoring.rescore_decisions,
    scoring_streams.serve_requests,
    scoring_streams.serve_adaptively,
    scoring_streams.serve_with_shadow,
    results.publish_results,
    scoring_streams.feed_learner_queue,
    training.build_training_set,
    training.train_model,
    training.train_from_archive,
    training.run_quality_gate,
    artifacts.report_feature_importance,
    artifacts.report_roc_curves,
    artifacts.report_precision_recall_curves,
    drift.check_drift,
    drift.retrain_on_drift,
    rollout.adopt_models,
    rollout.promote_shadow_models,
    rollout.promote_model,
    rollout.roll_back_model,
    rollout.alias_history,
    lifecycle.run_cycle,
    rehearsal.rehearse_lifecycle,
    audits.backtest_history,
    audits.report_serving_skew,
    joins.match_delayed_labels,
    joins.match_shadow_results,
    learning.standardize_feedback,
    learning.refit_linear_model,
    learning.score_with_online_model,
    learning_streams.learn_online,
    learning_streams.learn_thresholds,
    metrics.track_request_rates,
    metrics.track_target_drift,
    metrics.track_fraud_rate,
    telemetry.raise_serving_alerts,
    telemetry.report_load_tests,
    telemetry.report_stage_latency,
)

_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def _job_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: object, default: object
) -> None:
    """Add the option for a job parameter. A dataclass such as `pace` gets one per field, e.g. --pace-interval."""
    flag = f"--{name.replace('_', '-')}"
    value_type = next(iter(typing.get_args(annotation)), annotation)
    if dataclasses.is_dataclass(default):
        for field in dataclasses.fields(default):
            _add_option(
                parser, f"{name}_{field.name}", field.type, getattr(default, field.name)
            )
    elif value_type is bool:
        parser.add_argument(flag, action="store_true")
    elif default is inspect.Parameter.empty:
        parser.add_argument(flag, type=_PARSERS[value_type], required=True)
    else:
        nargs = "+" if isinstance(default, tuple) else None
        parser.add_argument(
            flag,
            type=_PARSERS[value_type],
            nargs=nargs,
            default=default,
            help="default: %(default)s",
        )


def _build_argument(parameter: inspect.Parameter, options: dict) -> object:
    if not dataclasses.is_dataclass(parameter.default):
        return options[parameter.name]
    fields = {
        field.name: options[f"{parameter.name}_{field.name}"]
        for field in dataclasses.fields(parameter.default)
    }
    return dataclasses.replace(parameter.default, **fields)


def parse_command(argv: Sequence[str] | None = None) -> tuple[Callable, dict]:
    """Parse the command line and return the selected job and its keyword arguments."""
    parser = argparse.ArgumentParser(
        prog="riskloom", description="Card-fraud features, scoring and monitoring."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        description = inspect.getdoc(job)
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        for parameter in _job_parameters(job):
            _add_option(
                subparser, parameter.name, parameter.annotation, parameter.default
            )
    options = vars(parser.parse_args(argv))
    return options["job"], {
        parameter.name: _build_argument(parameter, options)
        for parameter in _job_parameters(options["job"])
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and show the first rows of its result. Returns exit status 1 if the quality gate fails."""
    job, kwargs = parse_command(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"riskloom {job.__name__}")
    try:
        result_df = job(spark, **kwargs)
    except (FileNotFoundError, NoPreviousVersion) as error:
        logging.getLogger(__name__).error("%s", error)
        return 1
    result_df.show(truncate=60)
    return 1 if job is training.run_quality_gate and not result_df.first().passed else 0
