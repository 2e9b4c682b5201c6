"""Data-quality reports over the registries and the raw reading feed.

All reports are hash aggregates or joins against the (small, size-checked)
registry; none sorts a whole plant's readings in one task, so a plant that
sends a large share of all readings does not skew a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plantflow.functions.columns import MICROS_PER_DAY, MICROS_PER_HOUR, hours_between, is_finite, utc_date
from plantflow.functions.sizing import BROADCAST_ROWS, bounded_broadcast
from plantflow.operators.rollup import plant_registry

READING_COLUMNS = ["plant_id", "date", "energy_produced", "received_at"]


def registered_ids(plant_minute: DataFrame, plant_hour: DataFrame) -> DataFrame:
    """Distinct plant ids of both registries, with flags for each registry."""
    reg = plant_registry(plant_minute, plant_hour)
    return reg.groupBy("plant_id").agg(
        F.max(F.col("granularity") == "minute").alias("in_minute"),
        F.max(F.col("granularity") == "hour").alias("in_hour"),
    )


def validate_readings(
    plant_minute: DataFrame,
    plant_hour: DataFrame,
    readings: DataFrame,
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Every reading with ``reason``: the first check it fails, or null when clean."""
    known = bounded_broadcast(
        registered_ids(plant_minute, plant_hour).select("plant_id", F.lit(True).alias("_known")),
        broadcast_rows,
    )
    e = F.col("energy_produced")
    reason = (
        F.when(F.col("plant_id").isNull(), "null_plant")
        .when(F.col("_known").isNull(), "unknown_plant")
        .when(F.col("date").isNull(), "null_date")
        .when(e.isNull(), "null_energy")
        .when(~is_finite(e), "bad_energy")
        .when(e < 0, "negative_energy")
    )
    return (
        readings.select(*READING_COLUMNS)
        .join(known, "plant_id", "left")
        .select(*READING_COLUMNS, reason.alias("reason"))
    )


def registry_conflicts(plant_minute: DataFrame, plant_hour: DataFrame) -> DataFrame:
    """Plants listed more than once across both registries, with what differs."""
    reg = plant_registry(plant_minute, plant_hour)
    return (
        reg.groupBy("plant_id")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.sum((F.col("granularity") == "minute").cast("bigint")).alias("n_minute"),
            F.sum((F.col("granularity") == "hour").cast("bigint")).alias("n_hour"),
            F.countDistinct("country").alias("n_country"),
            F.countDistinct("average_irradiation").alias("n_irradiation"),
            F.max(F.col("country").isNull() | F.col("average_irradiation").isNull()).alias("has_null"),
        )
        .where(F.col("_rows") > 1)
        .select("plant_id", "n_minute", "n_hour", "n_country", "n_irradiation", "has_null")
    )


def unknown_plant_readings(
    plant_minute: DataFrame,
    plant_hour: DataFrame,
    readings: DataFrame,
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Readings of plants in neither registry, summarised per plant."""
    known = bounded_broadcast(registered_ids(plant_minute, plant_hour).select("plant_id"), broadcast_rows)
    e = F.col("energy_produced")
    return (
        readings.where(F.col("plant_id").isNotNull())
        .join(known, "plant_id", "left_anti")
        .groupBy("plant_id")
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.sum(F.when(is_finite(e), e)).alias("energy"),
        )
    )


def plants_without_readings(
    plant_minute: DataFrame, plant_hour: DataFrame, readings: DataFrame
) -> DataFrame:
    """Registered plants that sent no reading at all."""
    senders = readings.where(F.col("plant_id").isNotNull()).select("plant_id").distinct()
    return registered_ids(plant_minute, plant_hour).join(senders, "plant_id", "left_anti")


def duplicate_readings(readings: DataFrame) -> DataFrame:
    """Readings stored more than once: exact copies or re-sent with a later arrival."""
    return (
        readings.groupBy("plant_id", "date", "energy_produced")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct("received_at").alias("arrivals"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .where(F.col("copies") > 1)
    )


def plant_reading_coverage(readings: DataFrame) -> DataFrame:
    """Per plant: readings, null and bad values, days reported, span and clean energy."""
    e = F.col("energy_produced")
    bad = e.isNotNull() & (~is_finite(e) | (e < 0))
    return (
        readings.where(F.col("plant_id").isNotNull())
        .groupBy("plant_id")
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.sum(e.isNull().cast("bigint")).alias("n_null_energy"),
            F.sum(bad.cast("bigint")).alias("n_bad_energy"),
            F.countDistinct(utc_date(F.col("date"))).alias("n_days"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.coalesce(F.sum(F.when(is_finite(e) & (e >= 0), e)), F.lit(0.0)).alias("energy"),
        )
    )


def late_readings(readings: DataFrame, late_after_hours: float = 24.0) -> DataFrame:
    """Per UTC day of event time: readings, late readings and the greatest delay."""
    delay_micros = F.unix_micros("received_at") - F.unix_micros("date")
    return (
        readings.where(F.col("date").isNotNull())
        .groupBy(utc_date(F.col("date")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.sum((delay_micros > F.lit(int(late_after_hours * MICROS_PER_HOUR))).cast("bigint")).alias("n_late"),
            F.max(hours_between(F.col("received_at"), F.col("date"))).alias("max_delay_hours"),
        )
    )


def reporting_gaps(readings: DataFrame, min_gap_hours: float = 48.0) -> DataFrame:
    """Silences longer than ``min_gap_hours`` between consecutive readings of a plant.

    A gap of a day or more always separates two UTC days, so each plant-day is
    first reduced to its first and last reading (a partial aggregate that
    bounds skew), and gaps are looked for only between consecutive reported
    days of a plant. This is exact for any ``min_gap_hours`` of at least 24.
    """
    if min_gap_hours < 24:
        raise ValueError("min_gap_hours must be at least 24")
    days = (
        readings.where(F.col("plant_id").isNotNull() & F.col("date").isNotNull())
        .groupBy(
            "plant_id",
            F.floor(F.unix_micros("date") / F.lit(MICROS_PER_DAY)).alias("_day"),
        )
        .agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    )
    w = Window.partitionBy("plant_id").orderBy("_day")
    return (
        days.select(
            "plant_id",
            F.lag("_last").over(w).alias("gap_start"),
            F.col("_first").alias("gap_end"),
        )
        .where(F.col("gap_start").isNotNull())
        .select("plant_id", "gap_start", "gap_end", hours_between(F.col("gap_end"), F.col("gap_start")).alias("gap_hours"))
        .where(F.col("gap_hours") > F.lit(min_gap_hours))
    )


def gold_energy_balance(
    plant_minute: DataFrame, plant_hour: DataFrame, readings: DataFrame, gold: DataFrame
) -> DataFrame:
    """Per registered plant: gold energy against reading energy times registry rows."""
    reg = plant_registry(plant_minute, plant_hour).groupBy("plant_id").agg(
        F.count(F.lit(1)).alias("registry_rows")
    )
    reading_energy = (
        readings.where(F.col("plant_id").isNotNull())
        .groupBy("plant_id")
        .agg(F.sum("energy_produced").alias("reading_energy"))
    )
    gold_energy = gold.groupBy("plant_id").agg(F.sum("energy_produced").alias("gold_energy"))
    g, r, n = F.col("gold_energy"), F.col("reading_energy"), F.col("registry_rows")
    balanced = (
        F.when(g.isNull() & r.isNull(), True)
        .when(F.isnan(g) & F.isnan(r), True)
        .when(F.isnan(g) | F.isnan(r), False)
        .when(g == n * r, True)  # also where both are infinite
        .otherwise(F.coalesce(F.abs(g - n * r) <= F.lit(1e-6) * F.greatest(F.lit(1.0), F.abs(g)), F.lit(False)))
    )
    return (
        reg.join(reading_energy, "plant_id", "left")
        .join(gold_energy, "plant_id", "left")
        .select("plant_id", "registry_rows", "reading_energy", "gold_energy", balanced.alias("balanced"))
    )


# Reference SQL of reading validation, for DuckDB.
VALIDATE_READINGS_SQL = """
WITH known AS (
    SELECT DISTINCT plant_id FROM (SELECT plant_id FROM plant_minute UNION ALL SELECT plant_id FROM plant_hour)
)
SELECT p.plant_id, p.date, p.energy_produced, p.received_at,
       CASE WHEN p.plant_id IS NULL THEN 'null_plant'
            WHEN k.plant_id IS NULL THEN 'unknown_plant'
            WHEN p.date IS NULL THEN 'null_date'
            WHEN p.energy_produced IS NULL THEN 'null_energy'
            WHEN isnan(p.energy_produced) OR isinf(p.energy_produced) THEN 'bad_energy'
            WHEN p.energy_produced < 0 THEN 'negative_energy'
       END AS reason
FROM plant_production p LEFT JOIN known k ON k.plant_id = p.plant_id
"""

# Reference SQL of repeated or conflicting registry entries, for DuckDB.
REGISTRY_CONFLICTS_SQL = """
WITH reg AS (
    SELECT plant_id, country, average_irradiation, 'minute' AS g FROM plant_minute
    UNION ALL
    SELECT plant_id, country, average_irradiation, 'hour' AS g FROM plant_hour
)
SELECT plant_id,
       count(*) FILTER (WHERE g = 'minute') AS n_minute,
       count(*) FILTER (WHERE g = 'hour') AS n_hour,
       count(DISTINCT country) AS n_country,
       count(DISTINCT average_irradiation) AS n_irradiation,
       bool_or(country IS NULL OR average_irradiation IS NULL) AS has_null
FROM reg GROUP BY plant_id HAVING count(*) > 1
"""

# Reference SQL of readings from unregistered plants, for DuckDB.
UNKNOWN_PLANT_READINGS_SQL = """
SELECT plant_id, count(*) AS n_readings, min(date) AS first_date, max(date) AS last_date,
       sum(energy_produced) FILTER (WHERE NOT isnan(energy_produced) AND NOT isinf(energy_produced)) AS energy
FROM plant_production
WHERE plant_id IS NOT NULL
  AND plant_id NOT IN (SELECT plant_id FROM plant_minute UNION SELECT plant_id FROM plant_hour)
GROUP BY plant_id
"""

# Reference SQL of registered plants that sent nothing, for DuckDB.
PLANTS_WITHOUT_READINGS_SQL = """
WITH reg AS (
    SELECT plant_id, 'minute' AS g FROM plant_minute UNION ALL SELECT plant_id, 'hour' AS g FROM plant_hour
)
SELECT plant_id, bool_or(g = 'minute') AS in_minute, bool_or(g = 'hour') AS in_hour
FROM reg
WHERE plant_id NOT IN (SELECT plant_id FROM plant_production WHERE plant_id IS NOT NULL)
GROUP BY plant_id
"""

# Reference SQL of readings stored more than once, for DuckDB.
DUPLICATE_READINGS_SQL = """
SELECT plant_id, date, energy_produced, count(*) AS copies, count(DISTINCT received_at) AS arrivals,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM plant_production GROUP BY ALL HAVING count(*) > 1
"""

# Reference SQL of the per-plant coverage report, for DuckDB.
PLANT_READING_COVERAGE_SQL = """
SELECT plant_id, count(*) AS n_readings,
       count(*) FILTER (WHERE energy_produced IS NULL) AS n_null_energy,
       count(*) FILTER (WHERE isnan(energy_produced) OR isinf(energy_produced) OR energy_produced < 0) AS n_bad_energy,
       count(DISTINCT epoch_us(date) // 86400000000) AS n_days,
       min(date) AS first_date, max(date) AS last_date,
       coalesce(sum(energy_produced) FILTER (WHERE NOT isnan(energy_produced) AND NOT isinf(energy_produced)
                                             AND energy_produced >= 0), 0) AS energy
FROM plant_production WHERE plant_id IS NOT NULL GROUP BY plant_id
"""

# Reference SQL of late readings per day, for DuckDB.
LATE_READINGS_SQL = """
SELECT DATE '1970-01-01' + (epoch_us(date) // 86400000000)::INTEGER AS day,
       count(*) AS n_readings,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(date) > 86400000000) AS n_late,
       max((epoch_us(received_at) - epoch_us(date)) / 3600000000.0) AS max_delay_hours
FROM plant_production WHERE date IS NOT NULL GROUP BY 1
"""

# Reference SQL of outages longer than two days, for DuckDB.
REPORTING_GAPS_SQL = """
WITH d AS (SELECT DISTINCT plant_id, date FROM plant_production WHERE plant_id IS NOT NULL AND date IS NOT NULL),
l AS (SELECT plant_id, lag(date) OVER (PARTITION BY plant_id ORDER BY date) AS gap_start, date AS gap_end FROM d)
SELECT plant_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 3600000000.0 AS gap_hours
FROM l WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 48 * 3600000000
"""
