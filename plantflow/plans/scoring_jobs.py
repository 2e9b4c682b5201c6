"""Scoring and classification jobs over a data folder.

Each function takes ``(spark, data_dir)``. The deployed models are read
from ``species_model`` (linear one-vs-rest) and ``svm_support`` /
``svm_pairs`` (RBF one-vs-one), once per job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantflow.functions.models import KernelSVM, LinearModel
from plantflow.operators import custom_models, scoring
from plantflow.operators.training import training_rows
from plantflow.sources import (
    read_linear_model,
    read_requests,
    read_samples,
    read_svm_pairs,
    read_svm_support,
    run_folder,
    schemas,
    write_table,
)


def linear_model(spark: SparkSession, data_dir: str) -> LinearModel:
    return LinearModel.from_table(read_linear_model(spark, data_dir))


def kernel_model(spark: SparkSession, data_dir: str) -> KernelSVM:
    return KernelSVM.from_tables(
        read_linear_model(spark, data_dir), read_svm_support(spark, data_dir), read_svm_pairs(spark, data_dir)
    )


def _stored(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    path = f"{run_folder(spark, job)}/responses"
    write_table(df, path)
    return spark.read.parquet(path)


def score_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses to every request, stored as a table and returned as stored."""
    responses = scoring.score_requests(read_requests(spark, data_dir), linear_model(spark, data_dir))
    return _stored(spark, responses, "score_requests")


def score_requests_rbf_job(spark: SparkSession, data_dir: str) -> DataFrame:
    responses = scoring.score_requests(read_requests(spark, data_dir), kernel_model(spark, data_dir))
    return _stored(spark, responses, "score_requests_rbf")


def parse_request_bodies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.parse_request_bodies(read_requests(spark, data_dir), linear_model(spark, data_dir).width)


def request_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.request_vectors(read_requests(spark, data_dir), linear_model(spark, data_dir).width)


def request_feature_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    samples = training_rows(read_samples(spark, data_dir), linear_model(spark, data_dir))
    return scoring.request_feature_drift(request_vectors_job(spark, data_dir), samples)


def request_status_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.request_status_report(read_requests(spark, data_dir), linear_model(spark, data_dir).width)


def predicted_class_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.predicted_class_counts(read_requests(spark, data_dir), linear_model(spark, data_dir))


def client_usage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.client_usage(read_requests(spark, data_dir), linear_model(spark, data_dir).width)


def approx_request_size_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.approx_request_size_quantiles(
        read_requests(spark, data_dir), linear_model(spark, data_dir).width
    )


def classify_samples_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.classify_samples(read_samples(spark, data_dir), linear_model(spark, data_dir))


def classify_samples_rbf_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.classify_samples(read_samples(spark, data_dir), kernel_model(spark, data_dir))


def model_agreement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.model_agreement(
        read_samples(spark, data_dir), linear_model(spark, data_dir), kernel_model(spark, data_dir)
    )


def evaluate_species_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.evaluate_model(read_samples(spark, data_dir), linear_model(spark, data_dir))


def species_feature_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.species_feature_summary(read_samples(spark, data_dir), linear_model(spark, data_dir))


def score_envelope_files(
    spark: SparkSession, requests: str, model: str, responses: str, class_names: tuple[str, ...], width: int = 4
) -> DataFrame:
    """Answer the JSON envelopes in the folder ``requests`` with the saved model at ``model``; write ``responses``.

    Files hold one JSON object per line. An object that is not an envelope
    gets status 400 and a null id.
    """
    envelopes = spark.read.schema(schemas.ENVELOPES).json(requests)
    answers = custom_models.score_envelopes(envelopes, custom_models.saved_model(spark, model), class_names, width)
    write_table(answers, responses)
    return spark.read.parquet(responses)
