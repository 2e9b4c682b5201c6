"""Forecasts of each plant's daily energy, by the rule that did best on the latest week.

Every rule gives one level per plant: its latest value, or the median of its
latest few. Rules are first tested on the latest week, for which they see only
earlier values, and the rule with the least mean absolute error then forecasts
the coming week. The latest value is one of the rules, so the chosen one is
never worse on the test week than repeating that value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantflow.functions.columns import utc_date
from plantflow.operators.reports import plant_day_energy

WEEK = 7
LATEST_VALUES = (1, 3, 7, 14, 28)  # how many latest values the median is taken of
UNTESTED = 7  # used when no plant has values both in the latest week and before it
LARGEST_ERROR = 1e30


def _level(values: Column, latest: int) -> Column:
    """Median of the ``latest`` last elements of ``values``, null if there are none."""
    last = F.array_sort(F.slice(values, F.greatest(F.size(values) - latest + 1, F.lit(1)), latest))
    middle = F.size(last) - 1
    low, high = (F.get(last, F.floor((middle + up) / 2).cast("int")) for up in (0, 1))
    return low / 2 + high / 2


def daily_histories(gold: DataFrame) -> DataFrame:
    """``plant_id`` and ``days``: its dates with their finite energy (all gold rows of a day added), in date order."""
    daily = plant_day_energy(gold).select("plant_id", F.struct(utc_date(F.col("date")).alias("day"), "energy").alias("point"))
    return daily.groupBy("plant_id").agg(F.array_sort(F.collect_list("point")).alias("days"))


def rule_errors(histories: DataFrame, last_day: dt.date) -> dict[int, float]:
    """Mean absolute error of each rule on the week that ends with ``last_day``; empty if nothing can be tested."""
    start = F.lit(last_day - dt.timedelta(days=WEEK - 1))
    before = F.transform(F.filter("days", lambda p: p["day"] < start), lambda p: p["energy"])
    tested = histories.select(before.alias("before"), F.filter("days", lambda p: p["day"] >= start).alias("week"))
    tested = tested.filter("size(before) > 0 AND size(week) > 0")
    levels = tested.select("week", *[_level(F.col("before"), n).alias(f"level_{n}") for n in LATEST_VALUES])
    values = levels.select(F.explode("week").alias("point"), *[f"level_{n}" for n in LATEST_VALUES])
    # Decimal sums are exact, so the choice of a rule does not depend on the order of rows.
    errors = [F.least(F.abs(F.col("point.energy") - F.col(f"level_{n}")), F.lit(LARGEST_ERROR)) for n in LATEST_VALUES]
    sums = values.agg(F.count("*").alias("n"), *[F.sum(e.cast("decimal(38,6)")).alias(f"sum_{n}") for e, n in zip(errors, LATEST_VALUES)]).first()
    return {n: float(sums[f"sum_{n}"] / sums["n"]) for n in LATEST_VALUES} if sums["n"] else {}


def forecast_daily_energy(histories: DataFrame) -> DataFrame:
    """Expected energy of each plant on each of the seven days after the latest date of any plant.

    Takes ``daily_histories``; returns ``plant_id``, ``day``, ``forecast``,
    ``error`` (mean absolute error of the same rule on the latest week) and
    ``naive_error`` (that of repeating the latest value). Both errors are null
    if no plant has values in that week and before it. No values give no rows.
    """
    last_day = histories.agg(F.max(F.element_at("days", -1)["day"])).first()[0]
    if last_day is None:
        last_day = dt.date(1970, 1, 1)
    errors = rule_errors(histories, last_day)
    rule = min(errors, key=lambda n: (errors[n], n)) if errors else UNTESTED
    ahead = F.explode(F.array(*[F.lit(last_day + dt.timedelta(days=d)) for d in range(1, WEEK + 1)]))
    level = _level(F.transform("days", lambda p: p["energy"]), rule)
    return histories.select(
        "plant_id",
        ahead.alias("day"),
        level.alias("forecast"),
        F.lit(errors.get(rule)).cast("double").alias("error"),
        F.lit(errors.get(1)).cast("double").alias("naive_error"),
    )
