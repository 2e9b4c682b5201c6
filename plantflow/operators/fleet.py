"""A trusted registry of plants, and plants that fall behind their country."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantflow.functions.columns import is_finite
from plantflow.operators.reports import PLANT_CAPACITY_FACTOR_SQL

# Country names that registries use instead of the two-letter code.
COUNTRY_CODES = {"SPAIN": "ES", "GERMANY": "DE", "FRANCE": "FR", "ITALY": "IT", "PORTUGAL": "PT"}

# A plant is low on a day below this share of its country's median capacity factor.
LOW_SHARE = 0.5


def country_code(country: Column) -> Column:
    """Two-letter code of a country given as a code or a known name, whatever its case and padding; else null."""
    text = F.regexp_replace(country, r"^\s+|\s+$", "")
    letters = F.when(text.rlike("^[A-Za-z]+$"), F.upper(text))
    names = F.create_map(*[F.lit(v) for pair in COUNTRY_CODES.items() for v in pair])
    return F.when(F.length(letters) == 2, letters).otherwise(F.try_element_at(names, letters))


def clean_registry(registry: DataFrame) -> DataFrame:
    """One row per plant of both registries: its granularity, country, irradiation and whether its rows conflict.

    Countries are compared by code, and only finite irradiations above 0
    count. A value on which a plant's rows disagree is null, and ``conflict``
    is true. Rows without a plant id are left out.
    """
    irradiation = F.col("average_irradiation")
    rows = registry.where(F.col("plant_id").isNotNull()).select(
        "plant_id",
        "granularity",
        country_code(F.col("country")).alias("country"),
        F.when(is_finite(irradiation) & (irradiation > 0), irradiation).alias("average_irradiation"),
    )
    columns = ("granularity", "country", "average_irradiation")
    ends = [f(c).alias(f"{f.__name__}_{c}") for c in columns for f in (F.min, F.max)]

    def single(name: str) -> Column:
        return F.when(F.col(f"min_{name}") == F.col(f"max_{name}"), F.col(f"min_{name}"))

    differ = [F.coalesce(F.col(f"min_{c}") != F.col(f"max_{c}"), F.lit(False)) for c in columns[1:]]
    return rows.groupBy("plant_id").agg(*ends).select(
        "plant_id",
        F.coalesce(single("granularity"), F.lit("both")).alias("granularity"),
        single("country").alias("country"),
        single("average_irradiation").alias("average_irradiation"),
        (differ[0] | differ[1]).alias("conflict"),
    )


def underperforming_plants(factors: DataFrame, plants: DataFrame, min_days: int = 3) -> DataFrame:
    """Runs of ``min_days`` or more days on which a plant gives under half its country's median capacity factor.

    ``factors`` has a row per plant and day with ``capacity_factor`` and
    ``capacity_kw``; ``plants`` gives each plant's country. Rows without a
    factor or a country count nowhere, so such a day ends a run.
    ``lost_energy`` is what the plant would have given at the median.
    """
    located = plants.where(F.col("country").isNotNull()).select("plant_id", "country")
    known = factors.where(F.col("capacity_factor").isNotNull()).join(located, "plant_id")
    norms = known.groupBy("country", "day").agg(F.median("capacity_factor").alias("norm"))
    low = known.join(norms, ["country", "day"]).where(
        (F.col("norm") > 0) & (F.col("capacity_factor") < LOW_SHARE * F.col("norm"))
    )
    nth = F.row_number().over(Window.partitionBy("plant_id").orderBy("day"))
    lost = (F.col("norm") - F.col("capacity_factor")) * 24 * F.col("capacity_kw")
    return (
        low.withColumn("run", F.date_sub("day", nth))
        .groupBy("plant_id", "country", "run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("day").cast("int").alias("n_days"),
            F.sum(lost).alias("lost_energy"),
        )
        .where(F.col("n_days") >= min_days)
        .drop("run")
    )


# Reference SQL of the trusted registry, for DuckDB.
CLEAN_PLANT_REGISTRY_SQL = r"""
WITH both_tables AS (
    SELECT plant_id, country, average_irradiation, 'minute' AS granularity FROM plant_minute
    UNION ALL SELECT plant_id, country, average_irradiation, 'hour' FROM plant_hour
), trimmed AS (
    SELECT *, upper(regexp_replace(country, '^\s+|\s+$', '', 'g')) AS name FROM both_tables WHERE plant_id IS NOT NULL
), plant_rows AS (
    SELECT plant_id, granularity,
           CASE WHEN regexp_full_match(name, '[A-Z]{2}') THEN name
                ELSE CASE name WHEN 'SPAIN' THEN 'ES' WHEN 'GERMANY' THEN 'DE' WHEN 'FRANCE' THEN 'FR'
                               WHEN 'ITALY' THEN 'IT' WHEN 'PORTUGAL' THEN 'PT' END END AS code,
           CASE WHEN isfinite(average_irradiation) AND average_irradiation > 0 THEN average_irradiation END AS irradiation
    FROM trimmed
)
SELECT plant_id,
       CASE WHEN count(DISTINCT granularity) = 2 THEN 'both' ELSE min(granularity) END AS granularity,
       CASE WHEN count(DISTINCT code) = 1 THEN min(code) END AS country,
       CASE WHEN count(DISTINCT irradiation) = 1 THEN min(irradiation) END AS average_irradiation,
       count(DISTINCT code) > 1 OR count(DISTINCT irradiation) > 1 AS conflict
FROM plant_rows GROUP BY plant_id
"""

# Reference SQL of plants that fall behind their country, for DuckDB: a run starts where the day before is not low.
UNDERPERFORMING_PLANTS_SQL = f"""
WITH factors AS ({PLANT_CAPACITY_FACTOR_SQL}), plants AS ({CLEAN_PLANT_REGISTRY_SQL}), known AS (
    SELECT f.*, p.country, median(capacity_factor) OVER (PARTITION BY p.country, day) AS norm
    FROM factors f JOIN plants p USING (plant_id) WHERE capacity_factor IS NOT NULL AND p.country IS NOT NULL
), low AS (SELECT * FROM known WHERE norm > 0 AND capacity_factor < norm / 2), starts AS (
    SELECT plant_id, day AS first_day FROM low a
    WHERE NOT EXISTS (SELECT 1 FROM low b WHERE b.plant_id = a.plant_id AND b.day = a.day - 1)
), runs AS (SELECT low.*, first_day FROM low ASOF JOIN starts ON low.plant_id = starts.plant_id AND low.day >= first_day)
SELECT plant_id, country, first_day, max(day) AS last_day, count(*)::INTEGER AS n_days,
       sum((norm - capacity_factor) * 24 * capacity_kw) AS lost_energy
FROM runs GROUP BY plant_id, country, first_day HAVING count(*) >= 3
"""
