"""Exact deduplication by sorting whole texts over the cluster and comparing neighbours.

Splitters drawn from a sample cut the content order into ranges. Each range
is sorted by one task, which spills to disk as needed and compares every text
with the one before it. The row id is part of the order, so a text with very
many copies is cut into several ranges like any other stretch of rows; runs
that continue across a cut are joined afterwards from one row per range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantflow.llm.common import keyed_rows, read_documents, shuffle_parts, stage, without_rows

SAMPLES_PER_RANGE = 30

#: One row per document: its group by equal text, and whether it is the one that stays.
EXACT_COPIES_SQL = """
WITH texts AS (SELECT doc_id, coalesce(text, '') AS text FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM texts WINDOW same AS (PARTITION BY text)
"""


def _order_key() -> Column:
    """A short value in content order: the text's beginning, then its digest, then the row id."""
    return F.struct(F.substring("text", 1, 32).alias("head"), "text_sha256", "doc_id")


def _ranges(rows: DataFrame, parts: int) -> DataFrame:
    """``rows`` with the number of its range of the content order, by sampled splitters."""
    sample = (
        rows.select(F.xxhash64("doc_id", "text_sha256").alias("draw"), _order_key().alias("key"))
        .orderBy("draw")
        .limit(parts * SAMPLES_PER_RANGE)
    )
    cut = F.sort_array(F.collect_list("key"))
    splitters = sample.agg(cut.alias("keys")).select(
        F.filter("keys", lambda _, i: (i > 0) & (i % SAMPLES_PER_RANGE == 0)).alias("splitters")
    )
    return (
        rows.withColumn("splitters", splitters.scalar())  # one value, of as many splitters as there are ranges
        .withColumn("range", F.size(F.filter("splitters", lambda s: s <= _order_key())))
        .drop("splitters")
    )


def mark_exact_copies(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when identical, character by character; a null text is an
    empty one. Of equal texts the row with the largest ``doc_id`` stays (a
    null id only if all are null). Rows repeated with the same id have the
    same ``kept``. Other columns are ignored; an empty table gives no rows.
    """
    parts = shuffle_parts(docs.sparkSession)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("text_sha256", F.sha2(F.col("text").cast("binary"), 256))
    order = Window.partitionBy("range").orderBy(F.substring("text", 1, 32), "text_sha256", "text", "doc_id")
    before, after = F.lag("text").over(order), F.lead("doc_id_set").over(order)
    compared = _ranges(rows, parts).withColumn("doc_id_set", F.lit(True)).select(
        "range",
        "doc_id",
        "text_sha256",
        "text",
        (F.col("text") == before).alias("repeats"),  # null for the first of a range
        after.isNull().alias("last"),
    )
    # The text itself is only needed again where a run may go on in the next range.
    edge = F.when(F.col("repeats").isNull() | F.col("last"), F.col("text"))
    sorted_rows = stage(
        compared.withColumn("edge", edge).drop("text").withColumn("position", F.monotonically_increasing_id()),
        "content-sort",
    )
    ends = sorted_rows.filter("edge IS NOT NULL").groupBy("range").agg(
        F.max(F.when(F.col("repeats").isNull(), F.col("edge"))).alias("first_text"),
        F.max(F.when(F.col("last"), F.col("edge"))).alias("last_text"),
    )
    starts = sorted_rows.groupBy("range").agg(F.count(F.when(~F.col("repeats"), 1)).alias("new_runs"))
    # One row per range from here to the offsets, so one task can go through them in order.
    in_order = Window.orderBy("range")
    goes_on = F.coalesce(F.col("first_text") == F.lag("last_text").over(in_order), F.lit(False))
    ranges = ends.join(starts, "range").select("range", "new_runs", goes_on.alias("goes_on"))
    total = F.sum(F.col("new_runs") + F.when(F.col("goes_on"), 0).otherwise(1)).over(in_order)
    offsets = ranges.select("range", (total - F.col("new_runs")).alias("offset"))
    run = F.count(F.when(~F.col("repeats"), 1)).over(Window.partitionBy("range").orderBy("position"))
    runs = sorted_rows.select("range", "doc_id", "text_sha256", run.alias("run"))
    numbered = runs.join(F.broadcast(offsets), "range").select(
        "doc_id", "text_sha256", (F.col("run") + F.col("offset")).alias("group")
    )
    groups = numbered.groupBy("group").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return numbered.join(groups, "group").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each distinct text: of those with the largest ``doc_id``, any one."""
    rows = keyed_rows(docs)
    marked = mark_exact_copies(rows.select(F.struct("row.doc_id", "row_key").alias("doc_id"), "row.text"))
    return without_rows(rows, marked.filter(~F.col("kept")).select("doc_id.row_key"))


def exact_copies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents by equal text and mark the one of each group that stays."""
    return mark_exact_copies(read_documents(spark, data_dir))
