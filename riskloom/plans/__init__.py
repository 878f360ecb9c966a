"""Predefined queries over a data directory that stores the platform's tables by name.

Every query is a function of (spark, data_dir). Queries that run a job allocate new paths in the shared
scratch directory and return the job's output. Each package also contains `.sql` files with equivalent
DuckDB queries, which the tests use as reference implementations.
"""

from datetime import UTC, datetime

# Boundary between archived and live traffic. Queries use it as their as-of time.
CUTOVER = datetime(2025, 4, 15, tzinfo=UTC)
