"""Reports over gold and the raw readings: totals, ranks, trends and sketches.

Windows are partitioned by plant (a plant's gold rows are bounded by the
number of days) or by country and day; the top-k report filters on
``row_number`` so Spark applies its group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plantflow.functions.columns import is_finite, utc_date, utc_hour_of_day

GOLD_COLUMNS = ["country", "date", "average_irradiation", "plant_id", "energy_produced"]


def dated(gold: DataFrame) -> DataFrame:
    """Gold rows with a date."""
    return gold.where(F.col("date").isNotNull())


def dated_finite(gold: DataFrame) -> DataFrame:
    """Gold rows with a date and a finite energy."""
    return gold.where(F.col("date").isNotNull() & is_finite(F.col("energy_produced")))


def country_daily_energy(gold: DataFrame) -> DataFrame:
    """Energy and reporting plants per country and UTC day."""
    return dated(gold).groupBy("country", "date").agg(
        F.sum("energy_produced").alias("energy_produced"),
        F.countDistinct("plant_id").alias("n_plants"),
    )


def country_monthly_energy(gold: DataFrame) -> DataFrame:
    """Energy per country and UTC month, with per-country subtotals and a grand total.

    One ROLLUP aggregate; ``grouping_id`` tells a subtotal from a real null
    country.
    """
    rows = dated_finite(gold).select(
        "country",
        F.trunc(utc_date(F.col("date")), "month").alias("month"),
        "energy_produced",
    )
    agg = rows.rollup("country", "month").agg(
        F.grouping_id().alias("_g"),
        F.sum("energy_produced").alias("energy"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    level = (
        F.when(F.col("_g") == 0, "country_month")
        .when(F.col("_g") == 1, "country")
        .otherwise("total")
    )
    return agg.select(level.alias("level"), "country", "month", "energy", "n_rows")


def plant_day_rank(gold: DataFrame) -> DataFrame:
    """Rank of each plant within its country and day, highest energy first."""
    w = Window.partitionBy("country", "date").orderBy(F.col("energy_produced").desc())
    return dated_finite(gold).select(*GOLD_COLUMNS, F.rank().over(w).alias("rank"))


def top_plants_by_energy(gold: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` plants of each country with the largest total energy."""
    totals = dated_finite(gold).groupBy("country", "plant_id").agg(
        F.sum("energy_produced").alias("total_energy")
    )
    w = Window.partitionBy("country").orderBy(F.col("total_energy").desc(), F.col("plant_id").asc())
    return (
        totals.select("country", "plant_id", "total_energy", F.row_number().over(w).alias("rank"))
        .where(F.col("rank") <= k)
        .select("country", "rank", "plant_id", "total_energy")
    )


def yield_per_irradiation(gold: DataFrame) -> DataFrame:
    """Energy per unit of site irradiation, for plant-days with a positive irradiation."""
    return (
        dated_finite(gold)
        .where(F.col("average_irradiation") > 0)
        .select(*GOLD_COLUMNS, (F.col("energy_produced") / F.col("average_irradiation")).alias("yield"))
    )


def plant_day_energy(gold: DataFrame) -> DataFrame:
    """Energy per plant and date, adding a plant's gold rows of the same day."""
    return dated_finite(gold).groupBy("plant_id", "date").agg(F.sum("energy_produced").alias("energy"))


def daily_energy_change(gold: DataFrame) -> DataFrame:
    """Change of each plant's daily energy since its previous reported day."""
    w = Window.partitionBy("plant_id").orderBy("date")
    daily = plant_day_energy(gold)
    return daily.select(
        "plant_id",
        "date",
        "energy",
        F.lag("date").over(w).alias("prev_date"),
        (F.col("energy") - F.lag("energy").over(w)).alias("change"),
    )


def rolling_7day_energy(gold: DataFrame, days: int = 7) -> DataFrame:
    """Trailing energy over the last ``days`` calendar days per plant and date."""
    daily = plant_day_energy(gold).withColumn("_day", F.unix_date(utc_date(F.col("date"))))
    w = Window.partitionBy("plant_id").orderBy("_day").rangeBetween(-(days - 1), 0)
    return daily.select(
        "plant_id",
        "date",
        F.sum("energy").over(w).alias("energy_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("n_days"),
    )


def hourly_profile(readings: DataFrame) -> DataFrame:
    """Mean energy per plant and UTC hour of day over all its finite readings."""
    e = F.col("energy_produced")
    return (
        readings.where(F.col("plant_id").isNotNull() & F.col("date").isNotNull() & is_finite(e))
        .groupBy("plant_id", utc_hour_of_day(F.col("date")).alias("hour"))
        .agg(
            F.avg(e).alias("mean_energy"),
            F.count(F.lit(1)).alias("n_readings"),
            F.countDistinct(utc_date(F.col("date"))).alias("n_days"),
        )
    )


def approx_reporting_plants(gold: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct plants per country and day, with a HyperLogLog++ sketch."""
    return dated(gold).groupBy("country", "date").agg(
        F.approx_count_distinct("plant_id", rsd).alias("n_plants")
    )


def approx_energy_quantiles(gold: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of daily energy per country.

    ``percentile_approx`` keeps a bounded summary per group; its rank error
    is at most ``n / accuracy``.
    """
    q = F.percentile_approx("energy_produced", [0.5, 0.9], accuracy)
    return (
        dated_finite(gold)
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("country", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


_GOLD_CTE = """
WITH registry AS (
    SELECT plant_id, country, average_irradiation FROM plant_minute
    UNION ALL
    SELECT plant_id, country, average_irradiation FROM plant_hour
), gold AS (
    SELECT r.country,
           to_timestamp((epoch_us(p.date) // 86400000000 * 86400)::DOUBLE) AS date,
           r.average_irradiation, r.plant_id, sum(p.energy_produced) AS energy_produced
    FROM registry r LEFT JOIN plant_production p ON p.plant_id = r.plant_id
    GROUP BY ALL
), fin AS (
    SELECT * FROM gold
    WHERE date IS NOT NULL AND NOT isnan(energy_produced) AND NOT isinf(energy_produced)
)
"""

# Reference SQL of energy per country and day, for DuckDB.
COUNTRY_DAILY_ENERGY_SQL = _GOLD_CTE + """
SELECT country, date, sum(energy_produced) AS energy_produced, count(DISTINCT plant_id) AS n_plants
FROM gold WHERE date IS NOT NULL GROUP BY country, date
"""

# Reference SQL of monthly energy with subtotals, for DuckDB.
COUNTRY_MONTHLY_ENERGY_SQL = _GOLD_CTE + """
SELECT CASE grouping(country, month) WHEN 0 THEN 'country_month' WHEN 1 THEN 'country' ELSE 'total' END AS level,
       country, month, sum(energy_produced) AS energy, count(*) AS n_rows
FROM (SELECT country,
             date_trunc('month', DATE '1970-01-01' + (epoch_us(date) // 86400000000)::INTEGER)::DATE AS month,
             energy_produced
      FROM fin)
GROUP BY ROLLUP (country, month)
"""

# Reference SQL of plant ranks within country and day, for DuckDB.
PLANT_DAY_RANK_SQL = _GOLD_CTE + """
SELECT country, date, average_irradiation, plant_id, energy_produced,
       (rank() OVER (PARTITION BY country, date ORDER BY energy_produced DESC))::INTEGER AS rank
FROM fin
"""

# Reference SQL of the top five plants per country, for DuckDB.
TOP_PLANTS_BY_ENERGY_SQL = _GOLD_CTE + """
SELECT country, rank, plant_id, total_energy FROM (
    SELECT country, plant_id, total_energy,
           (row_number() OVER (PARTITION BY country ORDER BY total_energy DESC, plant_id))::INTEGER AS rank
    FROM (SELECT country, plant_id, sum(energy_produced) AS total_energy FROM fin GROUP BY country, plant_id)
) WHERE rank <= 5
"""

# Reference SQL of energy per unit of irradiation, for DuckDB.
YIELD_PER_IRRADIATION_SQL = _GOLD_CTE + """
SELECT country, date, average_irradiation, plant_id, energy_produced,
       energy_produced / average_irradiation AS yield
FROM fin WHERE average_irradiation > 0
"""

# Reference SQL of day-over-day change per plant, for DuckDB.
DAILY_ENERGY_CHANGE_SQL = _GOLD_CTE + """
, daily AS (SELECT plant_id, date, sum(energy_produced) AS energy FROM fin GROUP BY plant_id, date)
SELECT plant_id, date, energy,
       lag(date) OVER (PARTITION BY plant_id ORDER BY date) AS prev_date,
       energy - lag(energy) OVER (PARTITION BY plant_id ORDER BY date) AS change
FROM daily
"""

# Reference SQL of seven-day trailing energy, for DuckDB.
ROLLING_7DAY_ENERGY_SQL = _GOLD_CTE + """
, daily AS (SELECT plant_id, date, sum(energy_produced) AS energy FROM fin GROUP BY plant_id, date)
SELECT a.plant_id, a.date, sum(b.energy) AS energy_7d, count(*)::INTEGER AS n_days
FROM daily a JOIN daily b
  ON a.plant_id = b.plant_id AND b.date <= a.date
 AND epoch_us(b.date) >= epoch_us(a.date) - 6 * 86400000000
GROUP BY a.plant_id, a.date
"""

# Reference SQL of the intraday profile per plant, for DuckDB.
HOURLY_PROFILE_SQL = """
SELECT plant_id, ((epoch_us(date) // 3600000000) % 24)::INTEGER AS hour,
       avg(energy_produced) AS mean_energy, count(*) AS n_readings,
       count(DISTINCT epoch_us(date) // 86400000000) AS n_days
FROM plant_production
WHERE plant_id IS NOT NULL AND date IS NOT NULL AND NOT isnan(energy_produced) AND NOT isinf(energy_produced)
GROUP BY ALL
"""


PLANT_CAPACITY_FACTOR_SQL = """
WITH readings AS (
    SELECT DISTINCT plant_id, date, energy_produced FROM plant_production
    WHERE plant_id IS NOT NULL AND date IS NOT NULL AND isfinite(energy_produced)
), days AS (
    SELECT plant_id, CAST(date AS DATE) AS day, sum(energy_produced) AS energy FROM readings GROUP BY ALL
), capacities AS (SELECT plant_id, max(capacity_kw) AS capacity_kw FROM plant_capacity GROUP BY plant_id)
SELECT plant_id, day, energy, capacity_kw,
       CASE WHEN capacity_kw > 0 AND isfinite(capacity_kw) THEN energy / (24 * capacity_kw) END AS capacity_factor
FROM days LEFT JOIN capacities USING (plant_id)
"""


def plant_capacity_factor(readings: DataFrame, capacities: DataFrame) -> DataFrame:
    """Per plant and UTC day, energy as a share of what its nameplate capacity gives in 24 hours.

    Replayed and re-sent readings count once. The share is null for a plant
    without a positive, finite capacity.
    """
    usable = readings.where(F.col("plant_id").isNotNull() & F.col("date").isNotNull() & is_finite(F.col("energy_produced")))
    once = usable.select("plant_id", "date", "energy_produced").distinct()
    days = once.groupBy("plant_id", utc_date(F.col("date")).alias("day")).agg(F.sum("energy_produced").alias("energy"))
    capacity = capacities.groupBy("plant_id").agg(F.max("capacity_kw").alias("capacity_kw"))
    known = is_finite(F.col("capacity_kw")) & (F.col("capacity_kw") > 0)
    factor = F.when(known, F.col("energy") / (24 * F.col("capacity_kw"))).alias("capacity_factor")
    return days.join(capacity, "plant_id", "left").select("plant_id", "day", "energy", "capacity_kw", factor)
