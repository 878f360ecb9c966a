"""Persistence for learner state. The linear model, its scaler and its pending entries are saved atomically."""

import logging
from dataclasses import asdict

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.learning.bandit import Bandit
from riskloom.learning.linear import LinearModel
from riskloom.sources.sinks import empty_frame
from riskloom.sources.versioned import VersionedTable

_log = logging.getLogger(__name__)

_ENTRY_SCHEMA = (
    "enqueued_at timestamp, entry_id bigint, features array<double>, label int"
)
# Only these errors indicate data loss. After any other storage failure, the state may still be intact.
_DATA_LOSS_ERRORS = ("FileNotFoundException", "ChecksumException")


def load_bandit(spark: SparkSession, location: str) -> Bandit:
    """Load the saved bandit, or return an untrained one if none exists."""
    table = VersionedTable(spark, location)
    return Bandit.from_table(table.read()) if table.exists() else Bandit.untrained()


class LearnerStore:
    def __init__(self, spark: SparkSession, location: str):
        self._table = VersionedTable(spark, location)
        self._no_entries = empty_frame(spark, StructType.fromDDL(_ENTRY_SCHEMA))

    def save(
        self,
        model: LinearModel,
        pending_df: DataFrame | None = None,
        last_batch: list | None = None,
    ) -> None:
        entries_df = (
            self._no_entries
            if pending_df is None
            else pending_df.select(*self._no_entries.columns)
        )
        self._table.replace(
            entries_df, notes={"model": asdict(model), "last_batch": last_batch}
        )

    def load(self) -> tuple[LinearModel, DataFrame]:
        """Load the saved model and the pending entries that do not yet fill a batch.

        Returns an untrained model and no entries if the state is missing or corrupt.
        """
        metadata = self._readable_notes()
        if not metadata:
            return LinearModel.untrained(), self._no_entries
        return metadata["model"], self._table.read()

    def last_batch(self) -> list | None:
        """Return the stream and micro-batch that produced the saved state, or None if no stream wrote it."""
        return self._readable_notes().get("last_batch")

    def serving_model(self) -> LinearModel:
        """Return the model trained on all feedback so far, including pending entries."""
        model, pending_df = self.load()
        return model if pending_df.isEmpty() else model.after_learning(pending_df)

    def _readable_notes(self) -> dict:
        try:
            metadata = self._table.notes()
            return metadata and {**metadata, "model": LinearModel(**metadata["model"])}
        except (KeyError, TypeError, ValueError, Py4JJavaError) as error:
            if (
                isinstance(error, Py4JJavaError)
                and error.java_exception.getClass().getSimpleName()
                not in _DATA_LOSS_ERRORS
            ):
                raise
            _log.warning(
                "no readable model at %s, starting afresh: %s",
                self._table.location,
                error,
            )
            return {}
