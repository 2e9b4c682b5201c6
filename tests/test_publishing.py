"""Publishing tables, the command-line jobs, and what is left after a failure."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest

from plantflow.plans import command_line, curve_jobs, rollup_jobs
from plantflow.sources import published, schemas


def numbers(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "x INT")


def stored(spark, path, number=None):
    return sorted(r.x for r in published.read_published(spark, path, "x INT", number).collect())


def test_versions_replace_each_other_and_stay_readable(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    with pytest.raises(published.NotPublishedError):
        stored(spark, path)
    published.publish(numbers(spark, 1, 2), path)
    first = published.version(spark, path)
    assert published.publish(numbers(spark, 3), path, {"by": "test"}).number == first.number + 1
    assert published.version(spark, path).note == {"by": "test"}
    assert (stored(spark, path), stored(spark, path, first.number)) == ([3], [1, 2])
    published.switch(spark, path, [])
    assert stored(spark, path) == []


def test_a_writer_killed_before_the_switch_changes_nothing(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    published.publish(numbers(spark, 1, 2), path)
    script = (
        "import os, sys\n"
        "from pyspark.sql import SparkSession\n"
        "from plantflow.sources import published\n"
        "spark = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false').getOrCreate()\n"
        "published.switch = lambda *a: os._exit(9)\n"
        "published.publish(spark.range(5).selectExpr('CAST(id AS INT) AS x'), sys.argv[1])\n"
    )
    assert subprocess.run([sys.executable, "-c", script, path], capture_output=True, timeout=300).returncode == 9
    assert len(os.listdir(f"{path}/data")) == 2
    assert stored(spark, path) == [1, 2]


def test_a_failed_rollup_leaves_gold_and_predictions(spark, odd_dir, scratch_dir, monkeypatch):
    out = f"{scratch_dir}/published"
    before = sorted(map(str, curve_jobs.rollup_and_cluster(spark, odd_dir, out).collect()))
    assert sorted(map(str, curve_jobs.cluster_plants_job(spark, odd_dir).collect())) == before

    def broken(spark, data_dir):
        return rollup_jobs.gold_table(spark, data_dir).selectExpr("*", "raise_error('made to fail') AS broken")

    monkeypatch.setattr(curve_jobs, "gold_table", broken)
    with pytest.raises(Exception, match="made to fail"):
        curve_jobs.rollup_and_cluster(spark, odd_dir, out)
    assert sorted(map(str, published.read_published(spark, f"{out}/predictions", schemas.PREDICTIONS).collect())) == before


def test_commands_report_what_they_wrote(spark, odd_dir, scratch_dir):
    first = {r.job: r for r in command_line.run_report(spark, odd_dir, scratch_dir).collect()}
    assert set(first) == {"rollup", "clustering", "scoring"}
    assert first["rollup"].output_rows == first["clustering"].output_rows == rollup_jobs.gold_table(spark, odd_dir).count()
    assert 0 < first["scoring"].incomplete_rows < first["scoring"].output_rows
    again = {r.job: r for r in command_line.run_report(spark, odd_dir, scratch_dir).collect()}
    assert again == first


def test_wrong_arguments_and_failures_give_a_status(spark, odd_dir, scratch_dir, capsys):
    with pytest.raises(SystemExit) as stop:
        command_line.main(["rollup", "--input", odd_dir])
    assert stop.value.code == 2 and "--output" in capsys.readouterr().err
    assert command_line.main(["clustering", "--input", f"{scratch_dir}/none", "--output", f"{scratch_dir}/out"]) == 1
    assert "no table is published" in capsys.readouterr().err
    with pytest.raises(command_line.JobFailedError):
        command_line.run_in_order([["rollup", "--input", f"{scratch_dir}/none", "--output", f"{scratch_dir}/gold"], ["clustering"]])
