"""Putting retrained species models into service, and keeping those they replace.

The model in service is a published table, so scoring always finds a whole
model. A candidate is put into service only if it classifies more held-out
samples rightly; the model it replaces stays readable as the version before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.functions.models import LinearModel, column_features, first_max_index, pick
from plantflow.operators import training
from plantflow.operators.scoring import class_values
from plantflow.sources import schemas
from plantflow.sources.published import publish, read_published, version

HELD_OUT_EACH = 5


def model_in_service(spark: SparkSession, path: str, number: int | None = None) -> LinearModel:
    """The model that scoring should use, or the one of an earlier version."""
    return LinearModel.from_table(read_published(spark, path, schemas.LINEAR_MODEL, number))


def count_correct(rows: DataFrame, models: dict[str, LinearModel]) -> dict[str, int]:
    """How many labelled rows each model gives their own class, in one pass."""
    x = column_features(list(schemas.FEATURE_COLUMNS))
    right = [
        F.count_if(pick(model.class_ids, first_max_index(class_values(model, x))) == F.col("label")).alias(name)
        for name, model in models.items()
    ]
    return rows.agg(F.count("*").alias("n_samples"), *right).first().asDict()


def retrain(spark: SparkSession, samples: DataFrame, path: str, c: float = 1.0) -> DataFrame:
    """Train a candidate for the model in service at ``path`` and put it there if it is better.

    Samples whose ``sample_id`` is divisible by 5 are held out for the
    comparison, so copies of a sample are never on both sides; one without an
    id is trained on. Returns a row for ``deployed`` and one for ``candidate``:
    ``model``, ``n_samples``, ``n_correct``, ``accuracy`` (null without
    held-out samples) and ``in_service``. Without training rows it fails and
    leaves the model in service.
    """
    deployed = model_in_service(spark, path)
    held_out = F.coalesce(F.col("sample_id") % HELD_OUT_EACH == 0, F.lit(False))
    candidate = training.train_one_vs_rest(training.training_rows(samples.where(~held_out), deployed), deployed, c)
    counts = count_correct(training.training_rows(samples.where(held_out), deployed), {"deployed": deployed, "candidate": candidate})
    n = counts["n_samples"]
    better = counts["candidate"] > counts["deployed"]
    if better:
        publish(training.model_table(spark, candidate), path, {"replaces": version(spark, path).number})
    rows = [(name, n, counts[name], counts[name] / n if n else None, better == (name == "candidate")) for name in ("deployed", "candidate")]
    return spark.createDataFrame(rows, "model STRING, n_samples BIGINT, n_correct BIGINT, accuracy DOUBLE, in_service BOOLEAN")
