"""Size checks that guard broadcasts and driver-side collects, and partition counts for compute-heavy steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest table, in rows, that a join broadcasts to every executor. A
# registry or label table of this size is a few tens of megabytes.
BROADCAST_ROWS = 2_000_000

# Largest model or centre table, in rows, that a job collects to build
# literal expressions or closures.
COLLECT_ROWS = 100_000

# Rows that one task groups by keys that hardly repeat: a few hundred megabytes of hash tables.
GROUPED_ROWS = 1_000_000


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True if ``df`` has at most ``limit`` rows; stops counting past the limit."""
    return df.limit(limit + 1).count() <= limit


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only if it has at most ``max_rows`` rows.

    Beyond the bound the DataFrame is returned unmarked, and Spark plans an
    ordinary shuffle join (or adaptive execution converts it at run time).
    """
    if row_count_at_most(df, max_rows):
        return F.broadcast(df)
    return df


def collect_bounded(df: DataFrame, what: str, max_rows: int = COLLECT_ROWS) -> list:
    """Collect a small table to the driver, failing clearly if it is not small."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what} has more than {max_rows} rows; it must be a small table")
    return rows


def spread_by(df: DataFrame, *cols: str, waves: int = 1) -> DataFrame:
    """``df`` hash-partitioned by ``cols`` into ``waves`` partitions for each core of the cluster.

    For steps whose rows or groups are small in bytes but costly to compute
    (DTW, SVM solves): adaptive execution sizes shuffle partitions by bytes
    and would pack them into a few tasks, while an explicit count is kept as
    given. A following ``groupBy`` on the same columns reuses this
    partitioning instead of shuffling again.
    """
    return df.repartition(waves * df.sparkSession.sparkContext.defaultParallelism, *cols)


def spread_by_rows(df: DataFrame, *cols: str, rows: int | None = None, rows_per_task: int = GROUPED_ROWS) -> DataFrame:
    """``df`` hash-partitioned by ``cols`` so that a task holds about ``rows_per_task`` rows.

    For grouping by keys that hardly repeat: each task keeps nearly all of its
    rows in memory. The session's own partitions don't bound that: their number
    is fixed, and adaptive execution merges them by bytes, which are few for
    such rows. A table that suits one task is returned as it is. ``rows`` is
    the table's row count, if known.
    """
    parts = -(-(df.count() if rows is None else rows) // rows_per_task)
    if parts <= 1:
        return df
    return df.repartition(max(parts, df.sparkSession.sparkContext.defaultParallelism), *cols)
