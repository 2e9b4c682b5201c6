"""The daily roll-up: plant registries joined to readings, energy summed per plant and day.

Semantics, kept from the original job:

* every registry row is left-joined to the readings on ``plant_id``, so a
  plant listed ``r`` times counts each reading ``r`` times, and a plant with
  no reading keeps one row with null date and null energy;
* readings of unknown plants, or with a null ``plant_id``, are dropped;
* the group keys are country, day, irradiation and plant; ``sum`` skips
  nulls, is null when all are null and NaN when any is NaN.

Plan: readings are first summed per ``(plant_id, day)`` (a partial plus
final hash aggregate, so a plant sending a third of all readings collapses
to one row per day before the shuffle), then joined to the registry, which
is broadcast when its size is within the bound, and summed again per gold
key. The second sum needs no shuffle: the first one already hash-partitions
on ``(plant_id, day)``, a subset of the gold keys. Registered plants with
no reading come from a small anti join and are unioned on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantflow.functions.columns import truncate_time
from plantflow.functions.sizing import BROADCAST_ROWS, GROUPED_ROWS, bounded_broadcast, spread_by_rows

GOLD_COLUMNS = ["country", "date", "average_irradiation", "plant_id", "energy_produced"]
REGISTRY_COLUMNS = ["plant_id", "country", "average_irradiation"]


def plant_registry(plant_minute: DataFrame, plant_hour: DataFrame) -> DataFrame:
    """Both registries in one table, each row marked with its reporting granularity."""
    minute = plant_minute.select(*REGISTRY_COLUMNS, F.lit("minute").alias("granularity"))
    hour = plant_hour.select(*REGISTRY_COLUMNS, F.lit("hour").alias("granularity"))
    return minute.unionByName(hour)


def period_sums(readings: DataFrame, grain: str = "day") -> DataFrame:
    """Energy per ``(plant_id, date)``, date truncated to the UTC day or hour.

    Readings with a null ``plant_id`` are dropped; a null date stays a null
    group key.
    """
    return _sums(_periods(readings, grain))


def _periods(readings: DataFrame, grain: str) -> DataFrame:
    return readings.where(F.col("plant_id").isNotNull()).select(
        "plant_id",
        truncate_time(readings, "date", grain).alias("date"),
        "energy_produced",
    )


def _sums(periods: DataFrame) -> DataFrame:
    return periods.groupBy("plant_id", "date").agg(F.sum("energy_produced").alias("energy_produced"))


def reporting_rollup(
    registry: DataFrame, sums: DataFrame, broadcast_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """Gold rows of plants that sent readings: sums joined to the registry and summed per gold key."""
    reg = registry.select(*REGISTRY_COLUMNS)
    return (
        sums.join(bounded_broadcast(reg, broadcast_rows), "plant_id", "inner")
        .groupBy("country", "date", "average_irradiation", "plant_id")
        .agg(F.sum("energy_produced").alias("energy_produced"))
        .select(*GOLD_COLUMNS)
    )


def silent_plants(registry: DataFrame, sums: DataFrame) -> DataFrame:
    """Gold rows, without date and energy, of registered plants that ``sums`` does not mention."""
    reporting = sums.select("plant_id").distinct()
    return (
        registry.select(*REGISTRY_COLUMNS)
        .join(reporting, "plant_id", "left_anti")
        .distinct()
        .select(
            "country",
            F.lit(None).cast(sums.schema["date"].dataType).alias("date"),
            "average_irradiation",
            "plant_id",
            F.lit(None).cast(sums.schema["energy_produced"].dataType).alias("energy_produced"),
        )
    )


def rollup_from_sums(
    registry: DataFrame, sums: DataFrame, broadcast_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """Gold rows from per-``(plant_id, date)`` energy sums and the registry."""
    return reporting_rollup(registry, sums, broadcast_rows).unionByName(silent_plants(registry, sums))


def rollup(
    registry: DataFrame,
    readings: DataFrame,
    grain: str = "day",
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Gold rows: energy per country, period, irradiation and plant.

    ``registry`` holds ``plant_id, country, average_irradiation`` with
    repeats; ``readings`` holds ``plant_id, date, energy_produced``.
    """
    return rollup_from_sums(registry, period_sums(readings, grain), broadcast_rows)


def daily_production(
    plant_minute: DataFrame, plant_hour: DataFrame, readings: DataFrame
) -> DataFrame:
    """The gold table: energy per plant and UTC day, with country and irradiation."""
    return rollup(plant_registry(plant_minute, plant_hour), readings, "day")


def hourly_production(
    plant_minute: DataFrame, plant_hour: DataFrame, readings: DataFrame, rows_per_task: int = GROUPED_ROWS
) -> DataFrame:
    """As ``daily_production``, at the grain of the UTC hour.

    Most plants send one reading an hour, so there are nearly as many sums as
    readings; they are spread over tasks by the number of readings.
    """
    registry = plant_registry(plant_minute, plant_hour)
    periods = spread_by_rows(
        _periods(readings, "hour"), "plant_id", "date", rows=readings.count(), rows_per_task=rows_per_task
    )
    return reporting_rollup(registry, _sums(periods)).unionByName(silent_plants(registry, period_sums(readings, "hour")))


def distinct_readings(readings: DataFrame) -> DataFrame:
    """One row per distinct ``(plant_id, date, energy_produced)``, whatever ``received_at``.

    Grouping keys are null-safe, and Spark groups NaN with NaN.
    """
    return readings.select("plant_id", "date", "energy_produced").distinct()


def daily_production_deduplicated(
    plant_minute: DataFrame, plant_hour: DataFrame, readings: DataFrame
) -> DataFrame:
    """Daily roll-up counting replayed or re-sent readings once."""
    return rollup(plant_registry(plant_minute, plant_hour), distinct_readings(readings), "day")


def enrich_readings(
    plant_minute: DataFrame,
    plant_hour: DataFrame,
    readings: DataFrame,
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Registry rows left-joined to raw readings, before any aggregation.

    Each registry row pairs with every reading of its plant; a registry row
    whose plant sent nothing gives one row with null reading columns.
    """
    reg = plant_registry(plant_minute, plant_hour)
    raw = readings.where(F.col("plant_id").isNotNull()).select(
        "plant_id", "date", "energy_produced", "received_at"
    )
    matched = raw.join(bounded_broadcast(reg, broadcast_rows), "plant_id", "inner")
    reporting = raw.select("plant_id").distinct()
    silent = reg.join(reporting, "plant_id", "left_anti").select(
        "granularity",
        "plant_id",
        "country",
        "average_irradiation",
        F.lit(None).cast("timestamp").alias("date"),
        F.lit(None).cast("double").alias("energy_produced"),
        F.lit(None).cast("timestamp").alias("received_at"),
    )
    cols = [
        "granularity",
        "plant_id",
        "country",
        "average_irradiation",
        "date",
        "energy_produced",
        "received_at",
    ]
    return matched.select(*cols).unionByName(silent)


# Reference SQL of the gold table over the stored tables, for DuckDB.
DAILY_PRODUCTION_SQL = """
WITH registry AS (
    SELECT plant_id, country, average_irradiation FROM plant_minute
    UNION ALL
    SELECT plant_id, country, average_irradiation FROM plant_hour
)
SELECT r.country,
       to_timestamp((epoch_us(p.date) // 86400000000 * 86400)::DOUBLE) AS date,
       r.average_irradiation,
       r.plant_id,
       sum(p.energy_produced) AS energy_produced
FROM registry r
LEFT JOIN plant_production p ON p.plant_id = r.plant_id
GROUP BY ALL
"""

# Reference SQL of the hourly roll-up, for DuckDB.
HOURLY_PRODUCTION_SQL = """
WITH registry AS (
    SELECT plant_id, country, average_irradiation FROM plant_minute
    UNION ALL
    SELECT plant_id, country, average_irradiation FROM plant_hour
)
SELECT r.country,
       to_timestamp((epoch_us(p.date) // 3600000000 * 3600)::DOUBLE) AS date,
       r.average_irradiation,
       r.plant_id,
       sum(p.energy_produced) AS energy_produced
FROM registry r
LEFT JOIN plant_production p ON p.plant_id = r.plant_id
GROUP BY ALL
"""

# Reference SQL of the roll-up over distinct readings, for DuckDB.
DAILY_PRODUCTION_DEDUPLICATED_SQL = """
WITH registry AS (
    SELECT plant_id, country, average_irradiation FROM plant_minute
    UNION ALL
    SELECT plant_id, country, average_irradiation FROM plant_hour
), readings AS (
    SELECT DISTINCT plant_id, date, energy_produced FROM plant_production
)
SELECT r.country,
       to_timestamp((epoch_us(p.date) // 86400000000 * 86400)::DOUBLE) AS date,
       r.average_irradiation,
       r.plant_id,
       sum(p.energy_produced) AS energy_produced
FROM registry r
LEFT JOIN readings p ON p.plant_id = r.plant_id
GROUP BY ALL
"""

# Reference SQL of both registries in one table, for DuckDB.
PLANT_REGISTRY_SQL = """
SELECT plant_id, country, average_irradiation, 'minute' AS granularity FROM plant_minute
UNION ALL
SELECT plant_id, country, average_irradiation, 'hour' AS granularity FROM plant_hour
"""

# Reference SQL of registry rows joined to raw readings, for DuckDB.
ENRICH_READINGS_SQL = """
WITH registry AS (
    SELECT plant_id, country, average_irradiation, 'minute' AS granularity FROM plant_minute
    UNION ALL
    SELECT plant_id, country, average_irradiation, 'hour' AS granularity FROM plant_hour
)
SELECT r.granularity, r.plant_id, r.country, r.average_irradiation,
       p.date, p.energy_produced, p.received_at
FROM registry r
LEFT JOIN plant_production p ON p.plant_id = r.plant_id
"""
