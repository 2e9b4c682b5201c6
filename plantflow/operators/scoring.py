"""Classifying flower measurements and answering scoring requests.

Every operator is a projection (plus, for the reports, one aggregate): the
request body is parsed with ``from_json``, each vector is scored with the
compiled model expressions of ``plantflow.functions.models`` inside
``transform``, and the response is serialised with ``to_json``. A bad
request becomes a 400 row; it never fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantflow.functions.columns import is_finite, normalised_label, utc_date
from plantflow.functions.models import (
    KernelSVM,
    LinearModel,
    array_features,
    column_features,
    first_max_index,
    kernel_vector_winners,
    pick,
)
from plantflow.functions.requests import parse_body
from plantflow.functions.shipping import ship_package
from plantflow.sources.schemas import FEATURE_COLUMNS

Model = LinearModel | KernelSVM


def class_values(model: Model, x) -> Column:
    """Array of per-class scores (linear) or votes (kernel), in class order."""
    return F.array(*(model.scores(x) if isinstance(model, LinearModel) else model.votes(x)))


def _with_values(df: DataFrame, model: Model, x, name: str = "_v") -> DataFrame:
    return df.withColumn(name, class_values(model, x))


def complete_samples(samples: DataFrame) -> DataFrame:
    """Samples whose four measurements are all present and finite."""
    cond = None
    for c in FEATURE_COLUMNS:
        ok = is_finite(F.col(c))
        cond = ok if cond is None else cond & ok
    return samples.where(cond)


def classify_samples(samples: DataFrame, model: Model) -> DataFrame:
    """``(sample_id, class_id, class_name, score|votes)`` for each complete sample."""
    last = "score" if isinstance(model, LinearModel) else "votes"
    scored = _with_values(complete_samples(samples), model, column_features(list(FEATURE_COLUMNS)))
    idx = first_max_index(F.col("_v"))
    best = F.array_max("_v").cast("double" if last == "score" else "int")
    return scored.select(
        "sample_id",
        pick(model.class_ids, idx).alias("class_id"),
        pick(model.class_names, idx).alias("class_name"),
        best.alias(last),
    )


def model_agreement(samples: DataFrame, linear: LinearModel, kernel: KernelSVM) -> DataFrame:
    """How often each pair of (linear, kernel) predicted classes occurs."""
    x = column_features(list(FEATURE_COLUMNS))
    scored = _with_values(_with_values(complete_samples(samples), linear, x, "_l"), kernel, x, "_k")
    return (
        scored.select(
            pick(linear.class_ids, first_max_index(F.col("_l"))).alias("linear_class"),
            pick(kernel.class_ids, first_max_index(F.col("_k"))).alias("kernel_class"),
        )
        .groupBy("linear_class", "kernel_class")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def labelled_samples(samples: DataFrame, model: LinearModel) -> DataFrame:
    """Samples whose species, trimmed and lower-cased, names a model class."""
    return samples.withColumn("_true", normalised_label(F.col("species"))).where(
        F.col("_true").isin(list(model.class_names))
    )


def evaluate_model(samples: DataFrame, model: LinearModel) -> DataFrame:
    """Confusion counts and shares per true and predicted class."""
    scored = _with_values(complete_samples(labelled_samples(samples, model)), model, column_features(list(FEATURE_COLUMNS)))
    counts = (
        scored.select(
            F.col("_true").alias("true_class"),
            pick(model.class_names, first_max_index(F.col("_v"))).alias("predicted_class"),
        )
        .groupBy("true_class", "predicted_class")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    totals = counts.groupBy("true_class").agg(F.sum("n").alias("_total"))
    return counts.join(totals, "true_class").select(
        "true_class", "predicted_class", "n", (F.col("n") / F.col("_total")).alias("share")
    )


def species_feature_summary(samples: DataFrame, model: LinearModel) -> DataFrame:
    """Per species: rows, and mean and sample deviation of each measurement."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in FEATURE_COLUMNS:
        aggs += [F.avg(c).alias(f"mean_{c}"), F.stddev_samp(c).alias(f"sd_{c}")]
    return labelled_samples(samples, model).groupBy(F.col("_true").alias("species")).agg(*aggs)


def parsed_requests(requests: DataFrame, width: int) -> DataFrame:
    """Requests with ``_p = struct(vectors, error)`` from their body."""
    return requests.withColumn("_p", parse_body(F.col("body"), width))


def _predictions(model: Model, vectors: Column) -> Column:
    """Per vector: ``struct(input_data, class_predicted, label_predicted)``, in input order.

    Class values are computed once per vector in a first ``transform`` and
    the winner read off them in a second.
    """
    if isinstance(model, KernelSVM):
        winners = kernel_vector_winners(model)(vectors)
        return F.zip_with(
            vectors,
            winners,
            lambda x, idx: F.struct(
                x.alias("input_data"),
                pick(model.class_ids, idx).alias("class_predicted"),
                pick(model.class_names, idx).alias("label_predicted"),
            ),
        )
    scored = F.transform(
        vectors, lambda v: F.struct(v.alias("x"), class_values(model, array_features(v)).alias("s"))
    )

    def one(p: Column) -> Column:
        idx = first_max_index(p["s"])
        return F.struct(
            p["x"].alias("input_data"),
            pick(model.class_ids, idx).alias("class_predicted"),
            pick(model.class_names, idx).alias("label_predicted"),
        )

    return F.transform(scored, one)


def responses(parsed: DataFrame, model: Model) -> DataFrame:
    """``(request_id, statusCode, body)`` from parsed requests."""
    if isinstance(model, KernelSVM):
        ship_package(parsed.sparkSession)
    vectors = F.col("_p.vectors")
    ok = F.col("_p.error").isNull()
    answer = F.to_json(F.struct(_predictions(model, F.when(ok, vectors)).alias("predictions")))
    failure = F.to_json(F.struct(F.col("_p.error").alias("error")))
    return parsed.select(
        "request_id",
        F.when(ok, F.lit(200)).otherwise(F.lit(400)).alias("statusCode"),
        F.when(ok, answer).otherwise(failure).alias("body"),
    )


def score_requests(requests: DataFrame, model: Model) -> DataFrame:
    """Answer each request envelope with a status code and a JSON body."""
    return responses(parsed_requests(requests, model.width), model)


def parse_request_bodies(requests: DataFrame, width: int) -> DataFrame:
    """Per request: whether its body is valid and how many vectors it holds."""
    p = parsed_requests(requests, width)
    ok = F.col("_p.error").isNull()
    return p.select(
        "request_id",
        "request_time",
        ok.alias("valid"),
        F.when(ok, F.size("_p.vectors")).cast("int").alias("n_vectors"),
    )


def request_vectors(requests: DataFrame, width: int) -> DataFrame:
    """One row per vector of each valid request, with its 0-based position."""
    p = parsed_requests(requests, width).where(F.col("_p.error").isNull())
    return p.select(
        "request_id", "request_time", F.posexplode("_p.vectors").alias("pos", "features")
    ).select("request_id", "request_time", F.col("pos").cast("int").alias("pos"), "features")


def request_status_report(requests: DataFrame, width: int) -> DataFrame:
    """Per UTC day: requests, answered, rejected and vectors scored."""
    p = parsed_requests(requests, width)
    ok = F.col("_p.error").isNull()
    return p.groupBy(utc_date(F.col("request_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.sum(ok.cast("bigint")).alias("n_ok"),
        F.sum((~ok).cast("bigint")).alias("n_rejected"),
        F.coalesce(F.sum(F.when(ok, F.size("_p.vectors"))), F.lit(0)).cast("bigint").alias("n_vectors"),
    )


def request_feature_drift(vectors: DataFrame, samples: DataFrame) -> DataFrame:
    """Per UTC day and feature, mean and spread of the requested vectors beside those of the labelled samples.

    ``shift`` is the distance of the means in sample deviations and
    ``spread_ratio`` the ratio of the deviations; both are null where the
    samples do not vary. Requests without a time are left out.
    """
    names = F.array(*[F.lit(c) for c in FEATURE_COLUMNS])

    def by_feature(values: Column) -> Column:
        return F.inline(F.arrays_zip(names.alias("feature"), values.alias("value")))

    sampled = samples.select(by_feature(F.array(*FEATURE_COLUMNS))).groupBy("feature").agg(
        F.avg("value").alias("sample_mean"), F.stddev_samp("value").alias("sample_sd")
    )
    requested = (
        vectors.where(F.col("request_time").isNotNull())
        .select(utc_date(F.col("request_time")).alias("day"), by_feature(F.col("features")))
        .groupBy("day", "feature")
        .agg(F.count("value").alias("n_vectors"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"))
    )
    varies = F.col("sample_sd") > 0
    return requested.join(sampled, "feature", "left").select(
        "day", "feature", "n_vectors", "mean", "sd", "sample_mean", "sample_sd",
        F.when(varies, (F.col("mean") - F.col("sample_mean")) / F.col("sample_sd")).alias("shift"),
        F.when(varies, F.col("sd") / F.col("sample_sd")).alias("spread_ratio"),
    )


def predicted_class_counts(requests: DataFrame, model: LinearModel) -> DataFrame:
    """Per UTC day and class: vectors of valid requests the model put in that class."""
    vecs = _with_values(request_vectors(requests, model.width), model, array_features(F.col("features")))
    idx = first_max_index(F.col("_v"))
    return (
        vecs.select(
            utc_date(F.col("request_time")).alias("day"),
            pick(model.class_ids, idx).alias("class_id"),
            pick(model.class_names, idx).alias("class_name"),
        )
        .groupBy("day", "class_id", "class_name")
        .agg(F.count(F.lit(1)).alias("n_vectors"))
    )


def client_usage(requests: DataFrame, width: int) -> DataFrame:
    """Per UTC day and client (the exact ``User-Agent`` header): requests, rejects, vectors."""
    p = parsed_requests(requests, width)
    ok = F.col("_p.error").isNull()
    client = F.try_element_at(F.col("headers"), F.lit("User-Agent"))
    return p.groupBy(utc_date(F.col("request_time")).alias("day"), client.alias("client")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.sum((~ok).cast("bigint")).alias("n_rejected"),
        F.coalesce(F.sum(F.when(ok, F.size("_p.vectors"))), F.lit(0)).cast("bigint").alias("n_vectors"),
    )


def approx_request_size_quantiles(requests: DataFrame, width: int, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 99th percentile of vectors per valid request, per UTC day."""
    p = parse_request_bodies(requests, width).where("valid")
    q = F.percentile_approx("n_vectors", [0.5, 0.99], accuracy)
    return (
        p.groupBy(utc_date(F.col("request_time")).alias("day"))
        .agg(F.count(F.lit(1)).alias("n_requests"), q.alias("_q"))
        .select("day", "n_requests", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p99"))
    )


# Reference SQL of the linear classification of samples, for DuckDB.
CLASSIFY_SAMPLES_SQL = """
WITH x AS (
    SELECT row_number() OVER () AS rid, sample_id,
           [sepal_length, sepal_width, petal_length, petal_width] AS v FROM flower_samples
    WHERE NOT (isnan(sepal_length) OR isinf(sepal_length) OR isnan(sepal_width) OR isinf(sepal_width)
            OR isnan(petal_length) OR isinf(petal_length) OR isnan(petal_width) OR isinf(petal_width))
), s AS (
    SELECT x.rid, x.sample_id, m.class_id, m.class_name,
           m.intercept + m.weights[1] * x.v[1] + m.weights[2] * x.v[2]
                       + m.weights[3] * x.v[3] + m.weights[4] * x.v[4] AS score
    FROM x CROSS JOIN species_model m
)
SELECT sample_id, class_id, class_name, score FROM (
    SELECT *, row_number() OVER (PARTITION BY rid ORDER BY score DESC, class_id) AS rn FROM s
) WHERE rn = 1
"""

# Reference SQL of the confusion table of the linear model, for DuckDB.
EVALUATE_SPECIES_MODEL_SQL = """
WITH x AS (
    SELECT sample_id, lower(trim(species)) AS t,
           [sepal_length, sepal_width, petal_length, petal_width] AS v FROM flower_samples
    WHERE NOT (isnan(sepal_length) OR isinf(sepal_length) OR isnan(sepal_width) OR isinf(sepal_width)
            OR isnan(petal_length) OR isinf(petal_length) OR isnan(petal_width) OR isinf(petal_width))
      AND lower(trim(species)) IN (SELECT class_name FROM species_model)
), s AS (
    SELECT x.t, row_number() OVER (PARTITION BY x.rid ORDER BY m.intercept + m.weights[1] * x.v[1]
             + m.weights[2] * x.v[2] + m.weights[3] * x.v[3] + m.weights[4] * x.v[4] DESC, m.class_id) AS rn,
           m.class_name
    FROM (SELECT *, row_number() OVER () AS rid FROM x) x CROSS JOIN species_model m
), c AS (SELECT t AS true_class, class_name AS predicted_class, count(*) AS n FROM s WHERE rn = 1 GROUP BY ALL)
SELECT true_class, predicted_class, n, n / sum(n) OVER (PARTITION BY true_class) AS share FROM c
"""

# Reference SQL of per-species measurement statistics, for DuckDB.
SPECIES_FEATURE_SUMMARY_SQL = """
SELECT lower(trim(species)) AS species, count(*) AS n_rows,
       avg(sepal_length) AS mean_sepal_length, stddev_samp(sepal_length) AS sd_sepal_length,
       avg(sepal_width) AS mean_sepal_width, stddev_samp(sepal_width) AS sd_sepal_width,
       avg(petal_length) AS mean_petal_length, stddev_samp(petal_length) AS sd_petal_length,
       avg(petal_width) AS mean_petal_width, stddev_samp(petal_width) AS sd_petal_width
FROM flower_samples
WHERE lower(trim(species)) IN (SELECT class_name FROM species_model)
GROUP BY 1
"""
