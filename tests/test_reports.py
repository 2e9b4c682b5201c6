"""Quality and gold reports, compared with their reference SQL on DuckDB."""

from __future__ import annotations

import pytest

from plantflow.operators import fleet, quality, reports
from plantflow.plans import report_jobs
from tests.compare import assert_same_rows

CASES = [
    (report_jobs.validate_readings_job, quality.VALIDATE_READINGS_SQL),
    (report_jobs.registry_conflicts_job, quality.REGISTRY_CONFLICTS_SQL),
    (report_jobs.unknown_plant_readings_job, quality.UNKNOWN_PLANT_READINGS_SQL),
    (report_jobs.plants_without_readings_job, quality.PLANTS_WITHOUT_READINGS_SQL),
    (report_jobs.duplicate_readings_job, quality.DUPLICATE_READINGS_SQL),
    (report_jobs.plant_reading_coverage_job, quality.PLANT_READING_COVERAGE_SQL),
    (report_jobs.late_readings_job, quality.LATE_READINGS_SQL),
    (report_jobs.reporting_gaps_job, quality.REPORTING_GAPS_SQL),
    (report_jobs.country_daily_energy_job, reports.COUNTRY_DAILY_ENERGY_SQL),
    (report_jobs.country_monthly_energy_job, reports.COUNTRY_MONTHLY_ENERGY_SQL),
    (report_jobs.plant_day_rank_job, reports.PLANT_DAY_RANK_SQL),
    (report_jobs.top_plants_by_energy_job, reports.TOP_PLANTS_BY_ENERGY_SQL),
    (report_jobs.yield_per_irradiation_job, reports.YIELD_PER_IRRADIATION_SQL),
    (report_jobs.daily_energy_change_job, reports.DAILY_ENERGY_CHANGE_SQL),
    (report_jobs.rolling_7day_energy_job, reports.ROLLING_7DAY_ENERGY_SQL),
    (report_jobs.hourly_profile_job, reports.HOURLY_PROFILE_SQL),
    (report_jobs.plant_capacity_factor_job, reports.PLANT_CAPACITY_FACTOR_SQL),
    (report_jobs.clean_plant_registry_job, fleet.CLEAN_PLANT_REGISTRY_SQL),
    (report_jobs.underperforming_plants_job, fleet.UNDERPERFORMING_PLANTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf001, odd_dir, duck, job, sql):
    for folder in (sf001, odd_dir):
        assert_same_rows(job(spark, folder), duck, folder, sql)


def test_gold_is_balanced(spark, odd_dir):
    balance = report_jobs.gold_energy_balance_job(spark, odd_dir)
    assert balance.count() > 0
    assert balance.where("NOT balanced").count() == 0


def _exact_rank(values, q):
    import math

    n = len(values)
    return max(1, math.ceil(q * n))


def test_approx_quantiles_within_rank_tolerance(spark, odd_dir):
    from plantflow.plans.rollup_jobs import gold_table

    exact = {}
    for r in reports.dated_finite(gold_table(spark, odd_dir)).select("country", "energy_produced").collect():
        exact.setdefault(r.country, []).append(r.energy_produced)
    got = report_jobs.approx_energy_quantiles_job(spark, odd_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        vals = sorted(exact[r.country])
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = _exact_rank(vals, q)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(vals)


def test_approx_reporting_plants_within_tolerance(spark, odd_dir):
    import math

    from plantflow.plans.rollup_jobs import gold_table

    exact = {}
    for r in reports.dated(gold_table(spark, odd_dir)).select("country", "date", "plant_id").distinct().collect():
        exact[(r.country, r.date)] = exact.get((r.country, r.date), 0) + 1
    got = {(r.country, r.date): r.n_plants for r in report_jobs.approx_reporting_plants_job(spark, odd_dir).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert got[k] >= 1 and abs(got[k] - n) <= math.ceil(0.05 * n)
