"""Curve jobs over a data folder: daily series, DTW distances and clustering.

Each function takes ``(spark, data_dir)``. Series come from gold computed
from the folder (see ``plantflow.plans.rollup_jobs``); the three reference
curves are the series of the three smallest plant ids that have one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.functions.sizing import collect_bounded, spread_by
from plantflow.operators import dtw, kmeans, pairwise, series
from plantflow.plans.rollup_jobs import INCREMENTAL_CUTOFF, gold_table, load_inputs
from plantflow.operators.rollup import daily_production, plant_registry
from plantflow.sources.published import publish, read_published
from plantflow.sources import read_table, run_folder, schemas, write_table

# The plant that sends the most readings in the project's data.
BUSIEST_PLANT = 10000000005

# Half-width of the warping window of the banded distance, added to |n - m|.
DTW_BAND = 7

K = 3
SEED = 0


def daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.plant_daily_series(gold_table(spark, data_dir))


def stored_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily series, written once: jobs that run several actions on them roll up the readings only once."""
    path = f"{run_folder(spark, 'daily_series')}/series"
    write_table(daily_series(spark, data_dir), path)
    return spark.read.parquet(path)


def plant_daily_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_series(spark, data_dir)


def series_statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.series_statistics(daily_series(spark, data_dir))


def plant_slice_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.plant_slice(gold_table(spark, data_dir), BUSIEST_PLANT)


def dtw_distances_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = stored_series(spark, data_dir)
    return dtw.dtw_distances(s, dtw.reference_series(s, K))


def banded_dtw_distances_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = stored_series(spark, data_dir)
    return dtw.dtw_distances(s, dtw.reference_series(s, K), band=DTW_BAND)


def assign_to_reference_curves_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = stored_series(spark, data_dir)
    return dtw.assign_to_centres(s, [r[1] for r in dtw.reference_series(s, K)])


def barycentre_step_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = stored_series(spark, data_dir)
    return dtw.barycentre_step(s, [r[1] for r in dtw.reference_series(s, K)])


def seed_centres_job(spark: SparkSession, data_dir: str) -> DataFrame:
    seeds = kmeans.seed_centres(stored_series(spark, data_dir), K, SEED)
    return spark.createDataFrame(
        [(label, pid, [float(v) for v in values]) for label, (pid, values) in enumerate(seeds)],
        "label INT, plant_id BIGINT, centre ARRAY<DOUBLE>",
    )


def dtw_kmeans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = stored_series(spark, data_dir)
    model = kmeans.DTWKMeans(k=K, seed=SEED).fit(s)
    return model.transform(s)


def labelled_gold(gold: DataFrame) -> DataFrame:
    """Gold rows with the label of their plant's curve cluster."""
    s = series.plant_daily_series(gold).checkpoint()
    return kmeans.cluster_gold(gold, kmeans.DTWKMeans(k=K, seed=SEED).fit(s), s)


def cluster_stored_gold(spark: SparkSession, gold_path: str, predictions_path: str) -> DataFrame:
    """The clustering job: read stored gold, label it, write the predictions table."""
    write_table(labelled_gold(read_table(spark, gold_path, schemas.GOLD)), predictions_path)
    return read_table(spark, predictions_path, schemas.PREDICTIONS)


def cluster_plants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "cluster_plants")
    write_table(gold_table(spark, data_dir), f"{out}/gold")
    return cluster_stored_gold(spark, f"{out}/gold", f"{out}/predictions")


def rollup_and_cluster(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """The scheduled run: roll up and publish ``out_dir/gold``, then cluster and publish ``out_dir/predictions``.

    A roll-up that fails (bad input, a failing task) leaves the published gold
    and predictions as they were, and clustering does not start.
    """
    gold_path, predictions_path = (f"{out_dir.rstrip('/')}/{name}" for name in ("gold", "predictions"))
    publish(gold_table(spark, data_dir), gold_path)
    publish(labelled_gold(read_published(spark, gold_path, schemas.GOLD)), predictions_path)
    return read_published(spark, predictions_path, schemas.PREDICTIONS)


def rollup_and_cluster_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollup_and_cluster(spark, data_dir, run_folder(spark, "published"))


def cluster_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cluster: plants, countries, series lengths and daily energy."""
    out = run_folder(spark, "cluster_profiles")
    write_table(gold_table(spark, data_dir), f"{out}/gold")
    gold = read_table(spark, f"{out}/gold", schemas.GOLD)
    s = series.plant_daily_series(gold).checkpoint()
    labels = kmeans.DTWKMeans(k=K, seed=SEED).fit(s).transform(s)
    per_plant = s.join(labels, "plant_id").select(
        "label",
        "plant_id",
        F.size("values").alias("n_days"),
        F.aggregate("values", F.lit(0.0), lambda acc, x: acc + x).alias("energy"),
        "distance",
    )
    countries = (
        gold.join(labels.select("plant_id", "label"), "plant_id")
        .groupBy("label")
        .agg(F.array_sort(F.collect_set("country")).alias("countries"))
    )
    return (
        per_plant.groupBy("label")
        .agg(
            F.count(F.lit(1)).alias("n_plants"),
            F.avg("n_days").alias("mean_series_length"),
            F.min("n_days").alias("min_series_length"),
            F.max("n_days").alias("max_series_length"),
            (F.sum("energy") / F.sum("n_days")).alias("mean_daily_energy"),
            F.avg(F.pow("distance", 2)).alias("mean_squared_distance"),
        )
        .join(countries, "label", "left")
        .withColumn("n_countries", F.size("countries"))
    )


def cluster_label_stability_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plants whose cluster differs between a fit on the readings before the incremental cutoff and one on all."""
    minute, hour, readings = load_inputs(spark, data_dir)
    out = run_folder(spark, "cluster_label_stability")
    runs = {"old": readings.where(F.col("received_at") < F.lit(INCREMENTAL_CUTOFF)), "new": readings}
    for run, seen in runs.items():
        write_table(series.plant_daily_series(daily_production(minute, hour, seen)), f"{out}/{run}_series")
        s = spark.read.parquet(f"{out}/{run}_series")
        labels = kmeans.DTWKMeans(k=K, seed=SEED).fit(s).transform(s)
        write_table(labels.select("plant_id", F.col("label").alias(f"{run}_label")), f"{out}/{run}_labels")
    old, new = (spark.read.parquet(f"{out}/{run}_labels") for run in runs)
    return kmeans.label_stability(old.join(new, "plant_id"), K)


def choose_cluster_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared DTW distance of the fit for each k from 2 to 6 (all five fitted in shared rounds)."""
    models = kmeans.fit_many(stored_series(spark, data_dir), list(range(2, 7)), SEED)
    rows = [(k, float(m.objective), m.n_iter) for k, m in sorted(models.items())]
    return spark.createDataFrame(rows, "k INT, mean_squared_distance DOUBLE, n_iter INT")


def country_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(country, plant_id, values)``: each plant with a series, once per distinct country it is listed in."""
    minute, hour, _ = load_inputs(spark, data_dir)
    s = stored_series(spark, data_dir)
    countries = (
        plant_registry(minute, hour).where(F.col("country").isNotNull()).select("plant_id", "country").distinct()
    )
    return countries.join(s.select("plant_id", "values"), "plant_id").select("country", "plant_id", "values")


def dtw_nearest_plant_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairwise.nearest_other(stored_series(spark, data_dir))


def dtw_country_medoid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    members = spread_by(country_members(spark, data_dir), "plant_id").checkpoint()
    return pairwise.group_medoids(members, "country")


def country_mean_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: the DTW barycentre refined from the medoid's series, with its inertia."""
    members = spread_by(country_members(spark, data_dir), "plant_id").checkpoint()
    medoids = pairwise.group_medoids(members, "country")
    chosen = medoids.select(F.col("country").alias("_c"), F.col("medoid_plant_id").alias("_m"))
    starts = chosen.join(
        members, (F.col("_c") == F.col("country")) & (F.col("_m") == F.col("plant_id"))
    ).select("country", "values")
    initial = {r[0]: r[1] for r in collect_bounded(starts, "country medoids")}
    final = dtw.group_barycentres(members, initial, "country")
    rows = [
        (g, pos, float(v), float(inertia))
        for g, (centre, inertia) in sorted(final.items())
        for pos, v in enumerate(centre)
    ]
    return spark.createDataFrame(rows, "country STRING, pos INT, value DOUBLE, inertia DOUBLE")
