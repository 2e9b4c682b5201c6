"""Reading document tables, staging results in shared storage, and per-document splits."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.functions.shipping import ship_package
from plantflow.sources.tables import run_folder, table_path

ASCII_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns ``doc_id`` and ``text`` of the documents table; a null text is an empty one."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return with_text(docs)


def with_text(docs: DataFrame, *keep: str) -> DataFrame:
    """``doc_id``, the text with null as empty, and the columns named in ``keep``; all others go."""
    ship_package(docs.sparkSession)
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *keep)


def hash_remainder(doc_id: str | Column, divisor: int) -> Column:
    """crc32 of the id written as text, modulo ``divisor``: a split that never changes."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string").cast("binary")), F.lit(0)) % divisor


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return the stored table.

    Later steps read the files, so a lost executor costs a re-read and not a
    recomputation, and every reader sees the same rows.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, with a unique ``row_key``, stored so that keys never change.

    Ids may be null or shared by several documents, so rows are dropped by this key.
    """
    return stage(docs.select(F.monotonically_increasing_id().alias("row_key"), F.struct("*").alias("row")), "keyed-rows")


def without_rows(rows: DataFrame, gone: DataFrame) -> DataFrame:
    """The documents in ``rows``, from ``keyed_rows``, whose key is not in the only column of ``gone``."""
    return rows.join(gone.toDF("row_key").distinct(), "row_key", "left_anti").select("row.*")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a public vocabulary file, in ``folder`` or the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def shuffle_parts(spark: SparkSession) -> int:
    """The session's number of shuffle partitions."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
