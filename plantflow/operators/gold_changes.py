"""Gold kept current by adding the plant-days that changed, never by rewriting others.

The table is published as a whole (see ``plantflow.sources.published``), and
every update adds one or two small folders with all rows of the plant-days it
touches. A plant-day's rows with the highest ``revision`` hold. Registered
plants without readings have a row without a date, in the state ``silent``; it
is overruled by a ``gone`` row once the plant reports. A writer that dies
leaves the table as it was, and ``compact`` folds old revisions away.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantflow.functions.columns import truncate_time, utc_date
from plantflow.operators.rollup import GOLD_COLUMNS, period_sums, reporting_rollup, silent_plants
from plantflow.sources import schemas
from plantflow.sources.published import publish, read_published, switch, version, write_part

UTC = dt.timezone.utc
CHANGES = f"{schemas.GOLD}, revision BIGINT, state STRING"
MOST_PARTS = 50


def _marked(gold: DataFrame, revision: int, state: str) -> DataFrame:
    return gold.select(*GOLD_COLUMNS, F.lit(revision).cast("long").alias("revision"), F.lit(state).alias("state"))


def _newest(changes: DataFrame) -> DataFrame:
    """The rows that hold: those of each plant-day's highest revision, without ``gone`` ones."""
    latest = F.max("revision").over(Window.partitionBy("plant_id", "date"))
    return changes.withColumn("_latest", latest).where("revision = _latest AND state <> 'gone'").drop("_latest")


def read_gold(spark: SparkSession, path: str) -> DataFrame:
    """Gold as of the latest update."""
    return _newest(read_published(spark, path, CHANGES)).select(*GOLD_COLUMNS)


def start_gold(registry: DataFrame, sums: DataFrame, path: str, note: dict) -> None:
    """Publish the first gold, from energy per ``plant_id`` and ``date``."""
    gold = _marked(reporting_rollup(registry, sums), 1, "reported").unionByName(_marked(silent_plants(registry, sums), 1, "silent"))
    publish(gold, path, note)


def update_gold(registry: DataFrame, sums: DataFrame, path: str, note: dict) -> None:
    """Replace the gold rows of the plant-days in ``sums``, which hold the whole energy of each of them."""
    spark = registry.sparkSession
    last = version(spark, path)
    revision = last.number + 1
    changed = write_part(_marked(reporting_rollup(registry, sums), revision, "reported"), path)
    reporting = spark.read.schema(CHANGES).parquet(f"{path.rstrip('/')}/data/{changed}").select("plant_id").distinct()
    undated = read_published(spark, path, CHANGES).where("date IS NULL")
    gone = _newest(undated).where("state = 'silent'").join(reporting, "plant_id", "left_semi")
    parts = [*last.parts, changed]
    if not gone.isEmpty():
        parts.append(write_part(_marked(gone, revision, "gone"), path))
    switch(spark, path, parts, note, after=last.number)
    if len(parts) >= MOST_PARTS:
        compact(spark, path)


def compact(spark: SparkSession, path: str) -> None:
    """Store only the rows that hold, in one folder; what the table says does not change."""
    last = version(spark, path)
    part = write_part(_newest(read_published(spark, path, CHANGES, last.number)), path)
    switch(spark, path, [part], last.note, after=last.number)


def initial_load(registry: DataFrame, readings: DataFrame, path: str, received_before: dt.datetime) -> None:
    """First run of the roll-up: gold from the readings received before an instant."""
    seen = readings.where(F.col("received_at") < F.lit(received_before))
    start_gold(registry, period_sums(seen, "day"), path, {"received_before": received_before.isoformat()})


def merge_new_readings(registry: DataFrame, readings: DataFrame, path: str) -> int:
    """Bring gold up to all readings, given those received since the last run; returns the plant-days touched.

    Only touched plant-days are summed again, and the range of their dates
    reaches the Parquet scan. Without new readings nothing is written.
    """
    since = dt.datetime.fromisoformat(version(registry.sparkSession, path).note["received_before"])
    arrived = readings.where(F.col("plant_id").isNotNull() & (F.col("received_at") >= F.lit(since)))
    touched = arrived.select(F.col("plant_id").alias("_plant"), truncate_time(arrived, "date", "day").alias("_day")).distinct().checkpoint()
    day = utc_date(F.col("_day"))
    seen = touched.agg(F.count("*").alias("n"), F.min(day).alias("first"), F.max(day).alias("last")).first()
    if not seen["n"]:
        return 0
    in_reach = F.col("date").isNull()
    if seen["last"]:
        start = dt.datetime.combine(seen["first"], dt.time(), UTC)
        stop = dt.datetime.combine(seen["last"] + dt.timedelta(days=1), dt.time(), UTC)
        in_reach = in_reach | ((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(stop)))
    near = readings.where(in_reach)
    same_day = (F.col("plant_id") == F.col("_plant")) & truncate_time(near, "date", "day").eqNullSafe(F.col("_day"))
    latest = arrived.agg(F.max("received_at")).first()[0].astimezone(UTC) + dt.timedelta(microseconds=1)
    sums = period_sums(near.join(touched, same_day, "left_semi"), "day")
    update_gold(registry, sums, path, {"received_before": latest.isoformat()})
    return seen["n"]
