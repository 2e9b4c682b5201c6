"""Clean a documents table and pack it into training sequences, one stored stage after another.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the one
before it kept. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.llm.common import keyed_rows, stage, tokenizer_file, without_rows
from plantflow.llm.decontamination import find_benchmark_items
from plantflow.llm.exact_dedup import drop_exact_copies
from plantflow.llm.language_id import fitted_on_table, identify_languages
from plantflow.llm.near_dedup import near_duplicates
from plantflow.llm.packing import pack_documents
from plantflow.sources.tables import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts in no learned language: null, empty, without letters, or far from the language they fit best.

    A table without any known language teaches nothing, and all its rows stay.
    """
    model = fitted_on_table(spark, data_dir)
    if model is None:
        return docs
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    found = identify_languages(rows, model, "row")
    return found.filter("fits").select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of rows with the same text, keep one with the largest id."""
    return drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents linked by four fifths of their word shingles, keep the one with the smallest id."""
    rows = keyed_rows(docs)
    groups = near_duplicates(rows.select(F.col("row_key").alias("doc_id"), "row.text"), percent=80)
    groups = groups.select(F.col("doc_id").alias("row_key"), "component_id").join(rows.select("row_key", "row.doc_id"), "row_key")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    groups = stage(groups.select("component_id", "row_key", order.alias("place")), "near-copy-groups")
    first = groups.groupBy("component_id").agg(F.min("place").alias("first"), F.count("*").alias("size")).filter("size > 1")
    return without_rows(rows, groups.join(first, "component_id").filter("row_key <> first.row_key").select("row_key"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    rows = keyed_rows(docs)
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    found = find_benchmark_items(rows.select(F.col("row_key").alias("doc_id"), "row.text"), benchmark)
    return without_rows(rows, found.select("doc_id"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokens of the remaining documents, packed into sequences of 1024."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; returns the packed pieces."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, function in STAGES:
        docs = stage(function(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
