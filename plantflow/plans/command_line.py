"""The production jobs as commands with input and output paths.

``rollup`` reads a folder of registries and readings and publishes gold,
``clustering`` reads that gold and publishes it with cluster labels, and
``scoring`` answers the requests of a folder. Each output replaces the
earlier one as a whole. The exit status is 0 only if the output was published;
a failed job leaves the earlier output as it was.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.operators import scoring
from plantflow.plans.curve_jobs import labelled_gold
from plantflow.plans.rollup_jobs import gold_table
from plantflow.plans.scoring_jobs import linear_model
from plantflow.sources import read_requests, run_folder, schemas, shared_root
from plantflow.sources.published import publish, read_published


def _rollup(spark: SparkSession, source: str) -> DataFrame:
    return gold_table(spark, source)


def _clustering(spark: SparkSession, source: str) -> DataFrame:
    return labelled_gold(read_published(spark, source, schemas.GOLD))


def _scoring(spark: SparkSession, source: str) -> DataFrame:
    return scoring.score_requests(read_requests(spark, source), linear_model(spark, source))


JOBS: dict[str, tuple[Callable[[SparkSession, str], DataFrame], str]] = {
    "rollup": (_rollup, "folder with plant_minute, plant_hour and plant_production"),
    "clustering": (_clustering, "gold that the rollup job published"),
    "scoring": (_scoring, "folder with scoring_requests and species_model"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job that ``argv`` names and return its exit status; wrong arguments end with status 2."""
    parser = argparse.ArgumentParser(prog="plantflow", description="Run one production job.")
    commands = parser.add_subparsers(dest="job", required=True)
    for name, (_, source) in JOBS.items():
        command = commands.add_parser(name)
        command.add_argument("--input", required=True, help=source)
        command.add_argument("--output", required=True, help="published table to replace")
    arguments = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"plantflow-{arguments.job}").config("spark.sql.session.timeZone", "UTC").getOrCreate()
    shared_root(spark)
    try:
        publish(JOBS[arguments.job][0](spark, arguments.input), arguments.output)
    except Exception as error:
        print(f"{arguments.job} failed, {arguments.output} is unchanged: {error}", file=sys.stderr)
        return 1
    return 0


class JobFailedError(RuntimeError):
    """A job of a sequence ended with a non-zero exit status."""


def run_in_order(commands: Sequence[Sequence[str]]) -> None:
    """Start each command once the one before it has succeeded."""
    for command in commands:
        status = main(command)
        if status:
            raise JobFailedError(f"{command[0]} ended with exit status {status}")


RESPONSES = "request_id STRING, statusCode INT, body STRING"


def run_report(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Run all three jobs into ``out_dir`` and count the rows that each one wrote and left incomplete."""
    gold, predictions, responses = (f"{out_dir.rstrip('/')}/{name}" for name in ("gold", "predictions", "responses"))
    run_in_order(
        [
            ["rollup", "--input", data_dir, "--output", gold],
            ["clustering", "--input", gold, "--output", predictions],
            ["scoring", "--input", data_dir, "--output", responses],
        ]
    )

    def counted(job: str, table: DataFrame, incomplete: str) -> DataFrame:
        return table.agg(F.lit(job).alias("job"), F.count("*").alias("output_rows"), F.count_if(F.expr(incomplete)).alias("incomplete_rows"))

    return (
        counted("rollup", read_published(spark, gold, schemas.GOLD), "energy_produced IS NULL")
        .unionByName(counted("clustering", read_published(spark, predictions, schemas.PREDICTIONS), "label IS NULL"))
        .unionByName(counted("scoring", read_published(spark, responses, RESPONSES), "statusCode = 400"))
        .select("job", "output_rows", "incomplete_rows")
    )


def command_line_run_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report of one run of all jobs into a fresh folder."""
    return run_report(spark, data_dir, run_folder(spark, "command_line"))
