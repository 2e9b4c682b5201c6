"""The daily roll-up and its variants."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from plantflow.operators import rollup
from plantflow.plans import rollup_jobs
from plantflow.sources import MissingColumnError, read_table, schemas
from tests.compare import assert_same_rows

UTC = dt.timezone.utc


def ts(day, hour=0, minute=0):
    return dt.datetime(2024, 1, day, hour, minute, tzinfo=UTC)


@pytest.fixture()
def small_tables(spark):
    # Plants and readings made up for the test, small enough to work out gold by hand.
    minute = spark.createDataFrame([(1, "FR", 4.0), (3, "ES", 5.5)], schemas.REGISTRY)
    hour = spark.createDataFrame([(2, "DE", 3.0), (3, "ES", 5.5), (4, "IT", 5.0)], schemas.REGISTRY)
    readings = spark.createDataFrame(
        [
            (1, ts(1), 1.0, ts(2)),
            (1, ts(1, 23, 59), 2.0, ts(2)),
            (1, ts(2), 4.0, ts(3)),
            (1, ts(2, 0, 1), None, ts(3)),
            (2, ts(1, 10), 10.0, ts(2)),
            (2, ts(2, 10), None, ts(3)),
            (3, ts(1, 12), 5.0, ts(2)),
            (9, ts(1, 12), 99.0, ts(2)),
            (None, ts(1, 12), 7.0, ts(2)),
        ],
        schemas.READINGS,
    )
    return minute, hour, readings


def test_gold_by_hand(spark, small_tables):
    got = {
        (r.country, r.date, r.average_irradiation, r.plant_id): r.energy_produced
        for r in rollup.daily_production(*small_tables).collect()
    }
    day1 = dt.datetime(2024, 1, 1)
    day2 = dt.datetime(2024, 1, 2)
    assert got == {
        ("FR", day1, 4.0, 1): 3.0,
        ("FR", day2, 4.0, 1): 4.0,
        ("DE", day1, 3.0, 2): 10.0,
        ("DE", day2, 3.0, 2): None,
        ("ES", day1, 5.5, 3): 10.0,
        ("IT", None, 5.0, 4): None,
    }


def test_days_follow_utc_whatever_the_session_zone(spark, small_tables):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        rows = rollup.daily_production(*small_tables).where("plant_id = 1").collect()
        utc_days = sorted(r.date.astimezone(UTC).date().day for r in rows)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc_days == [1, 2]


def test_gold_matches_sql(spark, sf001, duck):
    gold = rollup_jobs.daily_production_job(spark, sf001)
    assert_same_rows(gold, duck, sf001, rollup.DAILY_PRODUCTION_SQL)


def test_gold_on_odd_tables(spark, odd_dir, duck):
    assert_same_rows(rollup_jobs.gold_table(spark, odd_dir), duck, odd_dir, rollup.DAILY_PRODUCTION_SQL)


def test_hourly_and_deduplicated_match_sql(spark, sf001, duck):
    assert_same_rows(rollup_jobs.hourly_production_job(spark, sf001), duck, sf001, rollup.HOURLY_PRODUCTION_SQL)
    assert_same_rows(
        rollup_jobs.daily_production_deduplicated_job(spark, sf001),
        duck,
        sf001,
        rollup.DAILY_PRODUCTION_DEDUPLICATED_SQL,
    )


def test_registry_and_enrich_match_sql(spark, odd_dir, duck):
    assert_same_rows(rollup_jobs.plant_registry_job(spark, odd_dir), duck, odd_dir, rollup.PLANT_REGISTRY_SQL)
    assert_same_rows(rollup_jobs.enrich_readings_job(spark, odd_dir), duck, odd_dir, rollup.ENRICH_READINGS_SQL)


def test_missing_column_fails_clearly(spark, scratch_dir):
    path = f"{scratch_dir}/reg"
    spark.createDataFrame([(1, "FR")], "plant_id BIGINT, country STRING").write.parquet(path)
    with pytest.raises(MissingColumnError, match="average_irradiation"):
        read_table(spark, path, schemas.REGISTRY)


def test_gold_plan_broadcasts_a_small_registry(spark, sf001):
    plan = rollup_jobs.gold_table(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan


def _partition_files(path):
    import glob
    import os

    return {f: os.path.getmtime(f) for f in glob.glob(f"{path}/day=*/*.parquet")}


def test_incremental_merge_equals_full_rollup(spark, odd_dir, duck, scratch_dir):
    from plantflow.operators import gold_changes
    from plantflow.sources.published import read_published, version

    minute, hour, readings = rollup_jobs.load_inputs(spark, odd_dir)
    registry = rollup.plant_registry(minute, hour)
    path = f"{scratch_dir}/gold"
    gold_changes.initial_load(registry, readings, path, rollup_jobs.INCREMENTAL_CUTOFF)
    first = version(spark, path)
    touched = gold_changes.merge_new_readings(registry, readings, path)
    assert touched > 0
    second = version(spark, path)
    assert second.parts[: len(first.parts)] == first.parts, "stored rows should be left as they were"
    # Only plant-days that gained readings are written, and rows of plants that were silent until then.
    late = readings.where(F.col("received_at") >= F.lit(rollup_jobs.INCREMENTAL_CUTOFF))
    expected = {(r.plant_id, r.date) for r in rollup.period_sums(late, "day").collect()}
    written = read_published(spark, path, gold_changes.CHANGES).where("revision = 2")
    assert {(r.plant_id, r.date) for r in written.where("state = 'reported'").collect()} <= expected
    assert {r.plant_id for r in written.where("state = 'gone'").collect()} <= {plant for plant, _ in expected}
    assert_same_rows(gold_changes.read_gold(spark, path), duck, odd_dir, rollup.DAILY_PRODUCTION_SQL)
    assert gold_changes.merge_new_readings(registry, readings, path) == 0
    assert version(spark, path) == second
    gold_changes.compact(spark, path)
    assert len(version(spark, path).parts) == 1
    assert_same_rows(gold_changes.read_gold(spark, path), duck, odd_dir, rollup.DAILY_PRODUCTION_SQL)
    assert gold_changes.merge_new_readings(registry, readings, path) == 0


def test_incremental_job_matches_sql(spark, sf001, duck):
    assert_same_rows(rollup_jobs.daily_production_incremental_job(spark, sf001), duck, sf001, rollup.DAILY_PRODUCTION_SQL)


def test_backfill_replaces_only_its_week(spark, odd_dir, duck, scratch_dir):
    from plantflow.operators import incremental

    minute, hour, readings = rollup_jobs.load_inputs(spark, odd_dir)
    registry = rollup.plant_registry(minute, hour)
    path = f"{scratch_dir}/gold"
    incremental.store_gold(rollup.rollup(registry, readings), path)
    before = _partition_files(path)
    incremental.backfill_days(spark, path, registry, readings, rollup_jobs.BACKFILL_FIRST_DAY, rollup_jobs.BACKFILL_LAST_DAY)
    after = _partition_files(path)
    week = {f"day=2024-04-0{d}" for d in range(1, 8)}
    for f, t in before.items():
        if not any(w in f for w in week):
            assert after.get(f) == t
    assert_same_rows(rollup_jobs.backfill_gold_days_job(spark, odd_dir), duck, odd_dir, rollup_jobs.BACKFILL_GOLD_DAYS_SQL)
    assert_same_rows(incremental.read_gold(spark, path), duck, odd_dir, rollup.DAILY_PRODUCTION_SQL)


def test_emptied_days_leave_no_stale_gold(spark, scratch_dir):
    from plantflow.operators import gold_changes, incremental

    utc = dt.timezone.utc
    # Plants and readings made up for the test: plant 2 is silent in the first run.
    registry = spark.createDataFrame(
        [(1, "FR", 4.0), (2, "IT", 5.0)], "plant_id BIGINT, country STRING, average_irradiation DOUBLE"
    )
    ddl = "plant_id BIGINT, date TIMESTAMP, energy_produced DOUBLE, received_at TIMESTAMP"
    first = [(1, dt.datetime(2024, 4, d, 9, tzinfo=utc), 1.5 * d, dt.datetime(2024, 4, d, 10, tzinfo=utc)) for d in (1, 2)]
    later = [(2, dt.datetime(2024, 4, 2, 9, tzinfo=utc), 7.0, dt.datetime(2024, 5, 2, tzinfo=utc))]
    readings = spark.createDataFrame(first + later, ddl)
    path = f"{scratch_dir}/gold"

    def stored(table=incremental, path=path):
        return sorted((r.plant_id, r.date and r.date.day, r.energy_produced) for r in table.read_gold(spark, path).collect())

    changes = f"{scratch_dir}/changes"
    gold_changes.initial_load(registry, readings, changes, rollup_jobs.INCREMENTAL_CUTOFF)
    assert (2, None, None) in stored(gold_changes, changes)
    gold_changes.merge_new_readings(registry, readings, changes)
    assert stored(gold_changes, changes) == [(1, 1, 1.5), (1, 2, 3.0), (2, 2, 7.0)]
    incremental.store_gold(gold_changes.read_gold(spark, changes), path)
    corrected = readings.where("day(date) = 2")
    incremental.backfill_days(spark, path, registry, corrected, dt.date(2024, 4, 1), dt.date(2024, 4, 1))
    assert stored() == [(1, 2, 3.0), (2, 2, 7.0)]


def test_hourly_sums_get_more_tasks_when_readings_grow(spark, sf0001):
    from plantflow.operators import rollup
    from plantflow.plans.rollup_jobs import load_inputs

    inputs = load_inputs(spark, sf0001)
    usual = rollup.hourly_production(*inputs)
    small_tasks = rollup.hourly_production(*inputs, rows_per_task=inputs[2].count() // 40)
    assert small_tasks.rdd.getNumPartitions() >= 40
    keys = ["country", "date", "average_irradiation", "plant_id"]
    assert small_tasks.select(*keys).exceptAll(usual.select(*keys)).count() == 0
    assert small_tasks.count() == usual.count()


def test_no_task_groups_more_rows_than_asked_for(spark):
    from pyspark.sql import functions as F

    from plantflow.functions.sizing import spread_by_rows

    rows = spark.range(6000).select(F.xxhash64("id").alias("id"), F.lit(1).alias("value"))
    sums = spread_by_rows(rows, "id", rows_per_task=1000).groupBy("id").agg(F.sum("value").alias("value"))
    held = [r["count"] for r in sums.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    assert sum(held) == 6000
    assert max(held) < 1500
