"""Roll-up jobs: read the registries and readings of a data folder, build gold, store it.

Each function takes ``(spark, data_dir)``: ``data_dir`` holds the tables
``plant_minute``, ``plant_hour`` and ``plant_production``. Outputs that a
job must store go to a fresh run folder under the session's shared
checkpoint folder (see ``plantflow.sources.shared_root``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.operators import gold_changes, incremental, rollup
from plantflow.sources import (
    read_plant_hour,
    read_plant_minute,
    read_readings,
    read_table,
    run_folder,
    schemas,
    shared_root,
    write_table,
)


def load_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Both registries and the readings, read with declared schemas."""
    return (
        read_plant_minute(spark, data_dir),
        read_plant_hour(spark, data_dir),
        read_readings(spark, data_dir),
    )


def gold_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold computed from the data folder, not stored."""
    return rollup.daily_production(*load_inputs(spark, data_dir))


def build_gold(spark: SparkSession, data_dir: str, gold_path: str) -> DataFrame:
    """Compute gold, replace the table at ``gold_path`` in full, and read it back."""
    write_table(gold_table(spark, data_dir), gold_path)
    return read_table(spark, gold_path, schemas.GOLD)


def daily_production_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold for the data folder, stored as Parquet and returned as stored."""
    return build_gold(spark, data_dir, f"{run_folder(spark, 'daily_production')}/gold")


def hourly_production_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy per plant and UTC hour."""
    return rollup.hourly_production(*load_inputs(spark, data_dir))


def daily_production_deduplicated_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold with repeated readings counted once."""
    return rollup.daily_production_deduplicated(*load_inputs(spark, data_dir))


def plant_registry_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both registries in one table with their granularity."""
    return rollup.plant_registry(read_plant_minute(spark, data_dir), read_plant_hour(spark, data_dir))


def enrich_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry rows joined to raw readings, stored as Parquet and returned as stored."""
    path = f"{run_folder(spark, 'enrich_readings')}/enriched"
    write_table(rollup.enrich_readings(*load_inputs(spark, data_dir)), path)
    return spark.read.parquet(path)


# First run of the incremental job sees readings received before this instant.
INCREMENTAL_CUTOFF = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)

# Days recomputed by the backfill job, UTC, inclusive.
BACKFILL_FIRST_DAY = dt.date(2024, 4, 1)
BACKFILL_LAST_DAY = dt.date(2024, 4, 7)


def daily_production_incremental_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold kept current by merges: a first run before the cutoff, then two merges."""
    minute, hour, readings = load_inputs(spark, data_dir)
    registry = rollup.plant_registry(minute, hour)
    path = f"{run_folder(spark, 'daily_production_incremental')}/gold"
    shared_root(spark)
    gold_changes.initial_load(registry, readings, path, INCREMENTAL_CUTOFF)
    gold_changes.merge_new_readings(registry, readings, path)
    gold_changes.merge_new_readings(registry, readings, path)
    return gold_changes.read_gold(spark, path)


def backfill_gold_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store day-partitioned gold, recompute one week, and return that week as stored."""
    minute, hour, readings = load_inputs(spark, data_dir)
    registry = rollup.plant_registry(minute, hour)
    path = f"{run_folder(spark, 'backfill_gold_days')}/gold"
    incremental.store_gold(rollup.rollup(registry, readings), path)
    incremental.backfill_days(spark, path, registry, readings, BACKFILL_FIRST_DAY, BACKFILL_LAST_DAY)
    incremental.backfill_days(spark, path, registry, readings, BACKFILL_FIRST_DAY, BACKFILL_LAST_DAY)
    stored = spark.read.parquet(path)
    week = stored.where(F.col("day").between(F.lit(BACKFILL_FIRST_DAY), F.lit(BACKFILL_LAST_DAY)))
    return week.select(*rollup.GOLD_COLUMNS)


# Reference SQL of the backfilled week of gold, for DuckDB.
BACKFILL_GOLD_DAYS_SQL = (
    "SELECT * FROM ("
    + rollup.DAILY_PRODUCTION_SQL
    + ") WHERE date >= TIMESTAMPTZ '2024-04-01 00:00:00+00' AND date < TIMESTAMPTZ '2024-04-08 00:00:00+00'"
)
