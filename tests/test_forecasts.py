"""Forecasts of daily energy against a plain calculation."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict
from statistics import median

import pytest

from plantflow.operators import forecasts
from plantflow.plans import report_jobs
from plantflow.plans.rollup_jobs import gold_table
from tests.conftest import data_root

GOLD = "country STRING, date TIMESTAMP, average_irradiation DOUBLE, plant_id BIGINT, energy_produced DOUBLE"


def by_hand(gold_rows):
    days = defaultdict(lambda: defaultdict(float))
    for r in gold_rows:
        if r.date is not None and r.energy_produced is not None and math.isfinite(r.energy_produced):
            days[r.plant_id][r.date.date()] += r.energy_produced
    last = max(day for plant in days.values() for day in plant)
    start = last - dt.timedelta(days=6)
    errors = {}
    for n in forecasts.LATEST_VALUES:
        found = []
        for plant in days.values():
            before = [v for day, v in sorted(plant.items()) if day < start]
            found += [abs(v - median(before[-n:])) for day, v in plant.items() if day >= start and before]
        errors[n] = sum(found) / len(found) if found else None
    rule = min((e, n) for n, e in errors.items())[1] if errors[1] is not None else forecasts.UNTESTED
    return {
        (plant, last + dt.timedelta(days=ahead)): (median([v for _, v in sorted(values.items())][-rule:]), errors[rule], errors[1])
        for plant, values in days.items()
        for ahead in range(1, 8)
    }


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_forecasts_equal_a_plain_calculation(spark, odd_dir, scale):
    folder = odd_dir if scale == "odd" else os.path.join(data_root(), scale)
    found = report_jobs.forecast_plant_energy_job(spark, folder).collect()
    expected = by_hand(gold_table(spark, folder).collect())
    assert len(found) == len(expected)
    for r in found:
        assert (r.forecast, r.error, r.naive_error) == pytest.approx(expected[r.plant_id, r.day], rel=1e-6, abs=1e-5)
        assert r.error is None or r.error <= r.naive_error


def test_a_short_history_is_forecast_without_a_test(spark):
    day = dt.datetime(2024, 5, 3, tzinfo=dt.timezone.utc)
    gold = spark.createDataFrame([("ES", day, 1.0, 7, 2.0), ("ES", day, 2.0, 7, 3.0), ("ES", None, 1.0, 8, None)], GOLD)
    rows = forecasts.forecast_daily_energy(forecasts.daily_histories(gold)).collect()
    assert [(r.plant_id, r.day.day, r.forecast, r.error, r.naive_error) for r in rows] == [(7, 3 + n, 5.0, None, None) for n in range(1, 8)]
    assert forecasts.forecast_daily_energy(forecasts.daily_histories(gold.limit(0))).collect() == []
