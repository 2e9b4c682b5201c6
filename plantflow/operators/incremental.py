"""Recomputing a range of days in a gold table partitioned by day.

``backfill_days`` computes gold for the days from all of their readings and
replaces exactly those partitions (``day``; null for rows without a date)
with Spark's dynamic partition overwrite. The new rows are checkpointed first.
Gold that is updated all the time is kept by ``gold_changes`` instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.functions.columns import utc_date
from plantflow.operators.rollup import GOLD_COLUMNS, period_sums, reporting_rollup
from plantflow.sources.tables import empty_partitions, overwrite_partitions, shared_root

UTC = dt.timezone.utc


def with_day(gold: DataFrame) -> DataFrame:
    return gold.withColumn("day", utc_date(F.col("date")))


def store_gold(gold: DataFrame, path: str) -> None:
    """Replace the table at ``path`` with ``gold``, partitioned by UTC day."""
    with_day(gold).write.mode("overwrite").partitionBy("day").parquet(path)


def read_gold(spark: SparkSession, path: str) -> DataFrame:
    """Stored gold without its partition column."""
    return spark.read.parquet(path).select(*GOLD_COLUMNS)


def replace_days(path: str, gold: DataFrame, in_scope: Column) -> None:
    """Replace the days of the stored table that ``in_scope`` selects by the rows of ``gold``.

    ``gold`` carries ``day`` and is already checkpointed. A day in scope that
    has no rows any more ends up empty.
    """
    spark = gold.sparkSession
    before = spark.read.parquet(path).where(in_scope).select("day").distinct().collect()
    after = gold.select("day").distinct().collect()
    overwrite_partitions(gold, path, ["day"])
    empty_partitions(spark, path, "day", [r[0] for r in set(before) - set(after)])


def _day_bounds(first_day: dt.date, last_day: dt.date) -> tuple[dt.datetime, dt.datetime]:
    """Start of the first UTC day and end of the last."""
    return dt.datetime.combine(first_day, dt.time(), UTC), dt.datetime.combine(last_day + dt.timedelta(days=1), dt.time(), UTC)


def backfill_days(
    spark: SparkSession,
    path: str,
    registry: DataFrame,
    readings: DataFrame,
    first_day: dt.date,
    last_day: dt.date,
) -> DataFrame:
    """Recompute gold for ``first_day``..``last_day`` (UTC, inclusive) and replace those partitions.

    Returns the recomputed rows. A day without readings is left empty. The
    date filter reaches the Parquet scan.
    """
    shared_root(spark)
    start, stop = _day_bounds(first_day, last_day)
    window = readings.where((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(stop)))
    gold = with_day(reporting_rollup(registry, period_sums(window, "day"))).checkpoint()
    replace_days(path, gold, F.col("day").between(F.lit(first_day), F.lit(last_day)))
    return gold.select(*GOLD_COLUMNS)
