"""A file-based registry of model versions and their alias history.

models/model_version=V/    trees, run.json and evaluation artifacts; immutable
alias_changes/change=N/    one JSON record per staging, promotion or rollback
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.clock import from_micros, to_micros
from riskloom.models.forest import PRODUCTION, STAGING, Forest, load_forest
from riskloom.sources import files
from riskloom.sources.sinks import write_files
from riskloom.sources.tables import MODEL_TREES

MIN_EFFECTIVE_AT = datetime.min.replace(tzinfo=UTC)
ADOPT = "adopt"
STAGE = "stage"
UNSTAGE = "unstage"
PROMOTE = "promote"
ROLLBACK = "rollback"


class NoPreviousVersion(RuntimeError):
    """Raised when there is no previous production version to roll back to."""


@dataclass(frozen=True)
class AliasChange:
    alias: str
    action: str
    model_version: str | None
    replaced_version: str | None
    effective_at: datetime


@dataclass(frozen=True)
class ModelRegistry:
    spark: SparkSession
    location: str

    def versions(self) -> list[str]:
        names = files.list_partition_values(
            self.spark, f"{self.location}/models", "model_version"
        )
        return [unquote(name) for name in names]

    def folder(self, version: str) -> str:
        return f"{self.location}/models/model_version={quote(version, safe='')}"

    def forest(self, version: str) -> Forest:
        return load_forest(
            MODEL_TREES.read(self.spark, f"{self.folder(version)}/trees")
        )

    def run_record(self, version: str) -> dict:
        """Return a version's training run metadata, or an empty dict for a version imported with `adopt`."""
        path = f"{self.folder(version)}/run.json"
        return (
            json.loads(files.read_text(self.spark, path))
            if files.exists(self.spark, path)
            else {}
        )

    @contextmanager
    def new_version(self) -> Iterator[tuple[str, str]]:
        """Yield an unused version and a temporary directory, which is registered if the block succeeds."""
        existing_versions = [
            *self.versions(),
            *(change.model_version or "" for change in self.changes()),
        ]
        version = str(
            max(
                (int(name) for name in existing_versions if name.isdecimal()), default=0
            )
            + 1
        )
        with files.publishing(self.spark, self.folder(version)) as temp_dir:
            yield version, temp_dir

    def adopt(self, trees: DataFrame) -> "ModelRegistry":
        """Import a tree table's models, along with its production and staging aliases if they have no history yet."""
        versions = dict(
            trees.select("model_alias", "model_version").distinct().collect()
        )
        # Converted copies share the original's version, so import production and staging first to keep the original.
        for alias in sorted(
            versions, key=lambda name: (name not in (PRODUCTION, STAGING), name)
        ):
            if not files.exists(self.spark, self.folder(versions[alias])):
                with files.publishing(
                    self.spark, self.folder(versions[alias])
                ) as temp_dir:
                    write_files(
                        trees.filter(F.col("model_alias") == alias), f"{temp_dir}/trees"
                    )
            if alias in (PRODUCTION, STAGING):
                self.start_history(alias, versions[alias])
        return self

    def start_history(self, alias: str, version: str) -> None:
        """Record the initial version of an alias, unless it already has a history."""
        if not self.changes(alias):
            self._record(alias, ADOPT, version, MIN_EFFECTIVE_AT)

    def changes(self, alias: str | None = None) -> list[AliasChange]:
        history = []
        for change_id in files.list_partition_numbers(
            self.spark, self._history, "change"
        ):
            record = json.loads(
                files.read_text(
                    self.spark, f"{self._history}/change={change_id}/change.json"
                )
            )
            history.append(
                AliasChange(
                    **{
                        **record,
                        "effective_at": datetime.fromisoformat(record["effective_at"]),
                    }
                )
            )
        return [change for change in history if alias in (None, change.alias)]

    def version_of(self, alias: str) -> str | None:
        history = self.changes(alias)
        return history[-1].model_version if history else None

    def has_held(self, alias: str, version: str) -> bool:
        return any(change.model_version == version for change in self.changes(alias))

    def stage(self, version: str, effective_at: datetime) -> AliasChange:
        return self._record(STAGING, STAGE, version, effective_at)

    def unstage(self, effective_at: datetime) -> AliasChange:
        return self._record(STAGING, UNSTAGE, None, effective_at)

    def can_serve(self, version: str) -> bool:
        """Return whether the version is registered. A registry with no models tracks external ones and accepts any."""
        return version in (self.versions() or [version])

    def promote(self, version: str, effective_at: datetime) -> AliasChange:
        if not self.can_serve(version):
            raise LookupError(f"{self.location} has no version {version!r}")
        return self._record(PRODUCTION, PROMOTE, version, effective_at)

    def previous_production(self) -> str | None:
        """Return the version a rollback would restore. Repeated rollbacks undo successively older promotions."""
        version_stack = []
        for change in self.changes(PRODUCTION):
            version_stack = (
                version_stack[:-1]
                if change.action == ROLLBACK
                else [*version_stack, change.model_version]
            )
        return version_stack[-2] if len(version_stack) > 1 else None

    def roll_back(self, effective_at: datetime) -> AliasChange:
        previous = self.previous_production()
        if previous is None:
            raise NoPreviousVersion(
                f"{self.location} has no earlier production version"
            )
        return self._record(PRODUCTION, ROLLBACK, previous, effective_at)

    @property
    def _history(self) -> str:
        return f"{self.location}/alias_changes"

    def _record(
        self, alias: str, action: str, version: str | None, effective_at: datetime
    ) -> AliasChange:
        history = self.changes(alias)
        effective_at = from_micros(to_micros(effective_at))
        if history and effective_at < history[-1].effective_at:
            if alias == PRODUCTION:
                raise ValueError(
                    f"{alias} last changed at {history[-1].effective_at}; its history cannot be rewritten"
                )
            # Training runs can finish out of order. Stage the one that finishes last.
            effective_at = history[-1].effective_at
        change = AliasChange(
            alias,
            action,
            version,
            history[-1].model_version if history else None,
            effective_at,
        )
        change_id = files.next_partition_number(self.spark, self._history, "change")
        with files.publishing(
            self.spark, f"{self._history}/change={change_id}"
        ) as temp_dir:
            files.write_text(
                self.spark,
                f"{temp_dir}/change.json",
                json.dumps(asdict(change), default=datetime.isoformat),
            )
        return change


def load_model(spark: SparkSession, location: str, alias: str) -> Forest:
    """Load a model by alias from a registry directory or a tree table."""
    registry = ModelRegistry(spark, location)
    if not registry.changes():
        return load_forest(MODEL_TREES.read(spark, location), alias)
    version = registry.version_of(alias)
    if version is None:
        raise LookupError(f"no model with alias {alias!r}")
    return registry.forest(version)
