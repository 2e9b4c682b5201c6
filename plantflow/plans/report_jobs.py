"""Quality and report jobs over a data folder.

Each function takes ``(spark, data_dir)`` and returns one report. Reports
"from gold" compute gold from the folder's registries and readings exactly
as the roll-up job does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantflow.operators import fleet, forecasts, quality, reports
from plantflow.operators.rollup import plant_registry
from plantflow.plans.rollup_jobs import gold_table, load_inputs
from plantflow.sources import read_plant_hour, read_plant_minute, read_readings, run_folder, write_table
from plantflow.sources.tables import read_table, table_path


def validate_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with a rejection reason; stores the clean and quarantine tables."""
    checked = quality.validate_readings(*load_inputs(spark, data_dir))
    out = run_folder(spark, "validate_readings")
    write_table(checked, f"{out}/checked")
    stored = spark.read.parquet(f"{out}/checked")
    write_table(stored.where("reason IS NULL").drop("reason"), f"{out}/clean")
    write_table(stored.where("reason IS NOT NULL"), f"{out}/quarantine")
    return stored


def registry_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.registry_conflicts(read_plant_minute(spark, data_dir), read_plant_hour(spark, data_dir))


def unknown_plant_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unknown_plant_readings(*load_inputs(spark, data_dir))


def plants_without_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.plants_without_readings(*load_inputs(spark, data_dir))


def duplicate_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_readings(read_readings(spark, data_dir))


def plant_reading_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.plant_reading_coverage(read_readings(spark, data_dir))


def late_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_readings(read_readings(spark, data_dir))


def reporting_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.reporting_gaps(read_readings(spark, data_dir))


class UnbalancedGoldError(RuntimeError):
    """Gold energy does not match the readings for some plant."""


def gold_energy_balance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-plant energy balance of the roll-up, stored as a table; the run then fails if any plant is unbalanced."""
    minute, hour, readings = load_inputs(spark, data_dir)
    gold = gold_table(spark, data_dir)
    path = f"{run_folder(spark, 'gold_energy_balance')}/balance"
    write_table(quality.gold_energy_balance(minute, hour, readings, gold), path)
    balance = spark.read.parquet(path)
    bad = balance.where("NOT balanced").limit(5).collect()
    if bad:
        raise UnbalancedGoldError(f"gold is unbalanced for plants {[r.plant_id for r in bad]}; see the report at {path}")
    return balance


def country_daily_energy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.country_daily_energy(gold_table(spark, data_dir))


def country_monthly_energy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.country_monthly_energy(gold_table(spark, data_dir))


def plant_day_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.plant_day_rank(gold_table(spark, data_dir))


def top_plants_by_energy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_plants_by_energy(gold_table(spark, data_dir))


def yield_per_irradiation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.yield_per_irradiation(gold_table(spark, data_dir))


def daily_energy_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_energy_change(gold_table(spark, data_dir))


def rolling_7day_energy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rolling_7day_energy(gold_table(spark, data_dir))


def hourly_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hourly_profile(read_readings(spark, data_dir))


def approx_reporting_plants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_reporting_plants(gold_table(spark, data_dir))


def approx_energy_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_energy_quantiles(gold_table(spark, data_dir))


def plant_capacity_factor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    capacities = read_table(spark, table_path(data_dir, "plant_capacity"), "plant_id BIGINT, capacity_kw DOUBLE")
    return reports.plant_capacity_factor(read_readings(spark, data_dir), capacities)


def clean_plant_registry_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trusted registry, stored as ``plants``; registry rows of conflicting plants are stored as ``review``."""
    out = run_folder(spark, "clean_plant_registry")
    registry = plant_registry(read_plant_minute(spark, data_dir), read_plant_hour(spark, data_dir))
    write_table(fleet.clean_registry(registry), f"{out}/plants")
    plants = spark.read.parquet(f"{out}/plants")
    write_table(registry.join(plants.where("conflict").select("plant_id"), "plant_id", "left_semi"), f"{out}/review")
    return plants


def underperforming_plants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    registry = plant_registry(read_plant_minute(spark, data_dir), read_plant_hour(spark, data_dir))
    return fleet.underperforming_plants(plant_capacity_factor_job(spark, data_dir), fleet.clean_registry(registry))


def forecast_plant_energy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each plant's daily energy in the coming week, stored as a table and returned as stored."""
    folder = run_folder(spark, "forecast_plant_energy")
    write_table(forecasts.daily_histories(gold_table(spark, data_dir)), f"{folder}/histories")
    write_table(forecasts.forecast_daily_energy(spark.read.parquet(f"{folder}/histories")), f"{folder}/forecasts")
    return spark.read.parquet(f"{folder}/forecasts")
