"""Scoring feature columns with a caller's own model object.

The scoring service accepts any trained object with a ``predict`` method.
``score_with_model`` applies such an object to feature columns through
``pyspark.ml.functions.predict_batch_udf``: the loader runs once per Python
worker, and ``predict`` receives Arrow batches as NumPy arrays of shape
``(rows, features)``.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantflow.functions.requests import parse_body
from plantflow.functions.shipping import ship_package
from plantflow.sources.tables import file_system


def score_with_model(
    df: DataFrame,
    feature_cols: list[str],
    load_model: Callable[[], object],
    batch_size: int = 4096,
    output: str = "prediction",
) -> DataFrame:
    """``df`` with ``output``: the integer class ``load_model().predict`` gives each row."""
    ship_package(df.sparkSession)

    def make_predict_fn():
        model = load_model()

        def predict(x: np.ndarray) -> np.ndarray:
            return np.asarray(model.predict(x), dtype=np.int32)

        return predict

    udf = predict_batch_udf(
        make_predict_fn, return_type=T.IntegerType(), batch_size=batch_size, input_tensor_shapes=[[len(feature_cols)]]
    )
    vector: Column = F.array(*[F.col(c).cast("double") for c in feature_cols])
    return df.withColumn(output, udf(vector))


class NearestCentroid:
    """A small classifier with a ``predict`` method: the class of the nearest mean, by Euclidean distance."""

    def __init__(self, class_ids: list[int], centroids: list[list[float]]):
        self.class_ids = np.asarray(class_ids)
        self.centroids = np.asarray(centroids, dtype=np.float64)

    def predict(self, x: np.ndarray) -> np.ndarray:
        d = ((x[:, None, :] - self.centroids[None, :, :]) ** 2).sum(axis=2)
        return self.class_ids[np.argmin(d, axis=1)]


class DecisionSteps:
    """A small classifier with a ``predict`` method: the class of the first step whose feature lies below its limit."""

    def __init__(self, steps: list[tuple[int, float, int]], otherwise: int):
        self.steps = steps
        self.otherwise = otherwise

    def predict(self, x: np.ndarray) -> np.ndarray:
        below = [x[:, feature] < limit for feature, limit, _ in self.steps]
        return np.select(below, [class_id for *_, class_id in self.steps], self.otherwise)


# Largest model file that is read into the driver and sent to every executor.
MODEL_BYTES = 512 << 20


def save_model(spark: SparkSession, model: object, path: str) -> None:
    """Store any object with a ``predict`` method as one file at ``path``, which must not exist."""
    fs, target = file_system(spark, path)
    out = fs.create(target, False)
    out.write(cloudpickle.dumps(model))
    out.close()


def saved_model(spark: SparkSession, path: str) -> Callable[[], object]:
    """A loader of the model file at ``path`` for use inside tasks.

    The file is read once and sent to each executor once; the loader opens it
    there. Only load files you trust: opening one can run code. Files above
    ``MODEL_BYTES`` are refused.
    """
    fs, target = file_system(spark, path)
    size = fs.getFileStatus(target).getLen()
    if size > MODEL_BYTES:
        raise ValueError(f"the model at {path} has {size} bytes, more than {MODEL_BYTES}")
    shared = spark.sparkContext.broadcast(bytes(spark.read.format("binaryFile").load(path).first()["content"]))
    return lambda: pickle.loads(shared.value)


def score_vector_lists(
    df: DataFrame, vectors: str, load_model: Callable[[], object], output: str = "classes"
) -> DataFrame:
    """``df`` with ``output``: the class of each vector in the column ``vectors``, an array of arrays.

    The model is loaded once per task and sees all vectors of a batch of rows
    at once. A null array gives null, an empty one an empty array.
    """
    ship_package(df.sparkSession)

    def predict(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_model()
        for lists in columns:
            flat = lists.flatten()
            width = len(flat[0]) if len(flat) else 1
            values = flat.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            classes = np.asarray(model.predict(values), np.int32) if len(flat) else np.zeros(0, np.int32)
            sizes = np.array([0 if v is None else v for v in lists.value_lengths().to_pylist()], np.int32)
            offsets = pa.array(np.append(np.int32(0), np.cumsum(sizes, dtype=np.int32)), pa.int32())
            yield pa.ListArray.from_arrays(offsets, pa.array(classes), mask=lists.is_null())

    return df.withColumn(output, F.arrow_udf(predict, "array<int>", F.ArrowUDFType.SCALAR_ITER)(F.col(vectors)))


def score_envelopes(
    envelopes: DataFrame, load_model: Callable[[], object], class_names: tuple[str, ...], width: int
) -> DataFrame:
    """Answer request envelopes with a caller's own model.

    Returns ``request_id``, ``statusCode``, ``body`` and ``classes`` (the
    predicted class ids in input order) for each row. A body that is null,
    base64 text or not a strict JSON object with vectors of ``width`` finite
    numbers gets status 400, an error body and null classes. A class id
    without a name gets a null name.
    """
    parsed = envelopes.select(F.col("requestContext.requestId").alias("request_id"), parse_body(F.col("body"), width).alias("parsed"))
    parsed = parsed.select("request_id", "parsed.vectors", "parsed.error")
    names = F.array(*[F.lit(name) for name in class_names])
    predictions = F.zip_with(
        "vectors",
        "classes",
        lambda x, c: F.struct(x.alias("input_data"), c.alias("class_predicted"), F.get(names, c).alias("label_predicted")),
    )
    ok = F.col("error").isNull()
    return score_vector_lists(parsed, "vectors", load_model).select(
        "request_id",
        F.when(ok, 200).otherwise(400).alias("statusCode"),
        F.when(ok, F.to_json(F.struct(predictions.alias("predictions")))).otherwise(F.to_json(F.struct("error"))).alias("body"),
        "classes",
    )
