"""Daily energy series per plant, built from gold.

A plant's series is the date-ordered array of its finite daily energies.
It is one shuffle (group by plant) over gold, which already holds at most
one row per plant, day and registry entry, so an array is bounded by the
number of days a plant reported, however many readings it sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plantflow.functions.columns import is_finite
from plantflow.functions.sizing import spread_by


def plant_daily_series(
    gold: DataFrame,
    id_col: str = "plant_id",
    time_col: str = "date",
    value_col: str = "energy_produced",
) -> DataFrame:
    """``(id, values, first_date, last_date)``: values in date order, ties by value.

    Null dates and null or non-finite values are left out; a plant left with
    nothing has no series. The order does not depend on input row order.
    """
    points = gold.where(F.col(time_col).isNotNull() & is_finite(F.col(value_col)))
    grouped = points.groupBy(id_col).agg(
        F.array_sort(
            F.collect_list(F.struct(F.col(time_col).alias("t"), F.col(value_col).cast("double").alias("v")))
        ).alias("_pts"),
        F.min(time_col).alias("first_date"),
        F.max(time_col).alias("last_date"),
    )
    return grouped.select(
        id_col,
        F.transform("_pts", lambda p: p["v"]).alias("values"),
        "first_date",
        "last_date",
    )


def series_statistics(series: DataFrame, id_col: str = "plant_id") -> DataFrame:
    """Length, span, least, greatest and mean value of each series."""
    v = F.col("values")
    total = F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x)
    return series.select(
        id_col,
        F.size(v).alias("n_values"),
        "first_date",
        "last_date",
        F.array_min(v).alias("min_energy"),
        F.array_max(v).alias("max_energy"),
        (total / F.size(v)).alias("mean_energy"),
    )


def plant_slice(gold: DataFrame, plant_id, id_col: str = "plant_id") -> DataFrame:
    """One plant's gold rows with their 0-based position in date order.

    Rows sort by date, energy, country and irradiation, ascending with
    nulls last at each level. Only this plant's rows (at most one per day
    and registry entry) reach the window.
    """
    w = Window.partitionBy(id_col).orderBy(
        F.col("date").asc_nulls_last(),
        F.col("energy_produced").asc_nulls_last(),
        F.col("country").asc_nulls_last(),
        F.col("average_irradiation").asc_nulls_last(),
    )
    return (
        gold.where(F.col(id_col) == F.lit(plant_id))
        .select((F.row_number().over(w) - 1).cast("int").alias("pos"), "date", "energy_produced", "country", "average_irradiation")
    )


def spread_for_dtw(series: DataFrame, id_col: str = "plant_id") -> DataFrame:
    """Series hash-partitioned by id over the cluster's default parallelism.

    A series table is small in bytes, but each row costs DTW work that grows
    with the square of its length. Adaptive execution sizes shuffle
    partitions by bytes and would fold such a table into one or two
    partitions, leaving all DTW work to one task; an explicit partition count
    is kept as given, so the work spreads over every core.
    """
    return spread_by(series, id_col)
