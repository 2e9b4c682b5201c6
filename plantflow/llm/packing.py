"""Best-fit packing of documents into fixed-length sequences, planned on the histogram of lengths.

Which document fills a gap does not matter, only how long it is. So the plan
is made from the number of pieces of each length, at most one row per
possible length, and pieces then take the planned places by their rank among
pieces of equal length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantflow.functions.sizing import bounded_broadcast
from plantflow.llm.common import read_documents, stage, tokenizer_file, with_text
from plantflow.llm.word_encoding import shared_encoder

PIECE = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids_crc32 BIGINT, ids BINARY, task INT, nth BIGINT"


def plan_places(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Places for ``counts[length]`` pieces of each length in sequences of ``capacity`` tokens.

    Each step opens a sequence with the longest piece left and keeps adding
    the longest that still fits; the same filling is then repeated for as
    long as the counts allow. A row says: the ``count`` pieces of ``length``
    from rank ``first`` on go to the sequences from ``sequence`` on, one
    each, at ``offset``. The number of rows depends on the number of
    lengths, not of pieces.
    """
    left = {length: n for length, n in counts.items() if n > 0}
    taken: Counter[int] = Counter()
    rows, sequence = [], 0
    lengths = np.array(sorted(left), np.int64)
    while len(lengths):
        filling: list[int] = []
        used: Counter[int] = Counter()
        room = capacity
        at = len(lengths) - 1
        while at >= 0:
            length = int(lengths[at])
            if length <= room and used[length] < left[length]:
                filling.append(length)
                used[length] += 1
                room -= length
            else:
                at = min(at - 1, int(np.searchsorted(lengths, room, "right")) - 1)
        repeats = min(left[length] // n for length, n in used.items())
        offset = 0
        for length in filling:
            rows.append((length, taken[length], repeats, sequence, offset))
            taken[length] += repeats
            left[length] -= repeats
            offset += length
        sequence += repeats
        lengths = np.array([x for x in lengths.tolist() if left[x]], np.int64)
    return pd.DataFrame(rows, columns=["length", "first", "count", "sequence", "offset"], dtype="int64")


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, with_ids: bool) -> DataFrame:
    """Token ids of each text with ``end_id``, cut where longer than ``capacity``; only a first piece is short.

    ``task`` and ``nth`` number the pieces of each length within the task that made them.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = shared_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        task, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py()) + end
                total = len(ids) // 4
                stops = range((total - 1) % capacity + 1, total + 1, capacity)
                start = 0
                for piece, stop in enumerate(stops):
                    part = ids[4 * start : 4 * stop]
                    length = stop - start
                    rows.append((doc_id, piece, start, length, zlib.crc32(part), part if with_ids else None, task, seen[length]))
                    seen[length] += 1
                    start = stop
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids", "task", "nth"]
            if rows:
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return with_text(docs).withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(cut, PIECE)


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int = 2, capacity: int = 1024, with_ids: bool = True
) -> DataFrame:
    """Place every token of ``docs`` in sequences of at most ``capacity`` tokens, with no gaps.

    Returns one row per piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``ids`` (little-endian 32-bit; null without ``with_ids``),
    ``sequence_id`` and ``offset``. A null or empty text is one piece holding
    the end id. Repeated rows are packed once each; an empty table gives no
    rows; columns other than ``doc_id`` and ``text`` are ignored.
    """
    pieces = stage(token_pieces(docs, tokenizer, end_id, capacity, with_ids), "token-pieces")
    per_task = pieces.groupBy("length", "task").count()
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.select("length", "task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = plan_places(histogram, capacity).sort_values(["length", "first"])
    # Ranks of one length follow those of the next shorter one, so a single search finds a piece's row.
    by_length = {length: group.to_numpy() for length, group in plan.groupby("length")}

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sequence = np.zeros(len(frame), np.int64)
            offset = np.zeros(len(frame), np.int64)
            for length, rows in frame.groupby("length").indices.items():
                rank = frame["rank"].to_numpy()[rows]
                found = by_length[length][np.searchsorted(by_length[length][:, 1], rank, "right") - 1]
                sequence[rows] = found[:, 3] + rank - found[:, 1]
                offset[rows] = found[:, 4]
            yield frame.drop(columns="rank").assign(sequence_id=sequence, offset=offset)

    # Sending the counts around keeps the token ids out of a shuffle.
    ranked = pieces.join(bounded_broadcast(offsets), ["length", "task"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "ids", (F.col("nth") + F.col("before")).alias("rank")
    )
    kept = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids_crc32 BIGINT, ids BINARY"
    return ranked.mapInPandas(place, f"{kept}, sequence_id BIGINT, offset BIGINT")


def pack_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document goes when the corpus is packed into sequences of 1024 tokens."""
    packed = pack_documents(read_documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"), with_ids=False)
    return packed.drop("ids")
