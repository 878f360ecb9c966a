from collections.abc import Iterator

import pytest

from tests.builders import settings


@pytest.fixture
def small_batches(spark) -> Iterator[None]:
    """Use small Arrow batches so that groups, shards and running totals cross batch boundaries within a task."""
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "23"}):
        yield
