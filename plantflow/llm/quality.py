"""Text quality by attention-based multiple-instance learning.

Labels mark whole documents, but a document is bad because of some of its
passages. Every passage is encoded, a gated attention network weighs them,
and the weighted sum is classified; the weights are learned from document
labels alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import eq, or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantflow.llm.common import hash_remainder, read_documents, with_text
from plantflow.sources.tables import table_path

PASSAGE_WORDS = 40
#: Kinds of characters that are counted, each as a share of a passage's bytes.
KINDS = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".", b",", b"!?", b"|", b"%$#&*", b"<>{}[]()=\\/_~^", b":;@'\"-+`", b"\n", bytes(range(128, 256)))
FEATURES = len(KINDS) + 7


def _kind_table() -> np.ndarray:
    table = np.full(256, len(KINDS), np.int64)
    for number, characters in enumerate(KINDS):
        table[list(characters)] = number
    return table


KIND_OF = _kind_table()


def passage_features(text: str) -> np.ndarray:
    """One row per passage of 40 words: shares of character kinds, and how words repeat, here and earlier in the text."""
    words = text.split()
    if not words:
        return np.zeros((1, FEATURES), np.float32)
    rows = []
    seen: set[tuple[str, ...]] = set()
    for start in range(0, len(words), PASSAGE_WORDS):
        part = words[start : start + PASSAGE_WORDS]
        n = len(part)
        raw = np.frombuffer(" ".join(part).encode(), np.uint8)
        shares = np.bincount(KIND_OF[raw], minlength=len(KINDS) + 1)[: len(KINDS)] / len(raw)
        triples = set(zip(part, part[1:], part[2:]))
        rows.append(
            [
                *shares,
                len(set(part)) / n,
                sum(map(eq, part, part[1:])) / n,
                len(triples & seen) / max(1, len(triples)),
                min(4.0, len(raw) / n / 5),
                min(4.0, max(map(len, part)) / 20),
                sum(len(w) <= 3 for w in part) / n,
                n / PASSAGE_WORDS,
            ]
        )
        seen |= triples
    return np.array(rows, np.float32)


class AttentionClassifier:
    """Encoder, gated attention over passages, and a logistic output, trained by gradient descent."""

    def __init__(self, hidden: int = 16, gates: int = 8, seed: int = 7):
        draw = np.random.default_rng(seed)
        shapes = {"encode": (FEATURES + 1, hidden), "value": (hidden, gates), "gate": (hidden, gates), "weigh": (gates,), "output": (hidden,), "bias": ()}
        self.weights = {k: draw.normal(0, 0.3, s) if s else np.zeros(s) for k, s in shapes.items()}
        self.mean, self.spread = np.zeros(FEATURES), np.ones(FEATURES)

    def _forward(self, passages: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """``starts``: index of each document's first passage."""
        w = self.weights
        owner = np.repeat(np.arange(len(starts)), np.diff([*starts, len(passages)]))
        inputs = np.hstack([np.clip((passages - self.mean) / self.spread, -8, 8), np.ones((len(passages), 1))])
        encoded = np.tanh(inputs @ w["encode"])
        value, gate = np.tanh(encoded @ w["value"]), 1 / (1 + np.exp(-(encoded @ w["gate"])))
        raw = (value * gate) @ w["weigh"]
        share = np.exp(raw - np.maximum.reduceat(raw, starts)[owner])
        share /= np.add.reduceat(share, starts)[owner]
        pooled = np.add.reduceat(share[:, None] * encoded, starts)
        score = 1 / (1 + np.exp(-np.clip(pooled @ w["output"] + w["bias"], -40, 40)))
        return {"owner": owner, "inputs": inputs, "encoded": encoded, "value": value, "gate": gate, "share": share, "pooled": pooled, "score": score}

    def fit(self, documents: list[np.ndarray], labels: np.ndarray, steps: int = 300, rate: float = 0.02, decay: float = 1e-4) -> AttentionClassifier:
        """``documents``: passage features of each labelled text; full-batch Adam steps."""
        passages = np.vstack(documents).astype(float)
        starts = np.cumsum([0, *(len(d) for d in documents[:-1])])
        self.mean, self.spread = passages.mean(axis=0), passages.std(axis=0) + 1e-3
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            gradients = self._gradients(self._forward(passages, starts), starts, labels)
            for name, g in gradients.items():
                g = g + decay * self.weights[name]
                first[name] = 0.9 * first[name] + 0.1 * g
                second[name] = 0.99 * second[name] + 0.01 * g * g
                change = first[name] / (1 - 0.9**step) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8)
                self.weights[name] = self.weights[name] - rate * change
        return self

    def _gradients(self, f: dict[str, np.ndarray], starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, owner = self.weights, f["owner"]
        error = (f["score"] - labels) / len(labels)
        pooled = error[:, None] * w["output"]
        along = (f["encoded"] * pooled[owner]).sum(axis=1)
        raw = f["share"] * (along - np.add.reduceat(f["share"] * along, starts)[owner])
        value = raw[:, None] * w["weigh"] * f["gate"] * (1 - f["value"] ** 2)
        gate = raw[:, None] * w["weigh"] * f["value"] * f["gate"] * (1 - f["gate"])
        encoded = f["share"][:, None] * pooled[owner] + value @ w["value"].T + gate @ w["gate"].T
        return {
            "encode": f["inputs"].T @ (encoded * (1 - f["encoded"] ** 2)),
            "value": f["encoded"].T @ value,
            "gate": f["encoded"].T @ gate,
            "weigh": (f["value"] * f["gate"]).T @ raw,
            "output": f["pooled"].T @ error,
            "bias": error.sum(),
        }

    def scores(self, documents: list[np.ndarray]) -> np.ndarray:
        starts = np.cumsum([0, *(len(d) for d in documents[:-1])])
        return self._forward(np.vstack(documents), starts)["score"]


def _hash_range() -> Column:
    """The first 16 bits of ``text_hash``, in the order of the hashes."""
    return F.shiftright("text_hash", 48)


def _smallest_hashes(known: DataFrame, rows_per_label: int) -> tuple[dict[int, int], dict[int, int]]:
    """Per label: the hash range up to which it has ``rows_per_label`` rows, and its number of rows.

    Ranking whole texts would send each label to one task; after this count
    only the texts in reach are ranked.
    """
    last_range: dict[int, int] = {}
    totals: dict[int, int] = {}
    counts = known.groupBy("quality", _hash_range().alias("hash_range")).count().collect()
    for label, hash_range, n in sorted(counts):
        if totals.get(label, 0) < rows_per_label:
            last_range[label] = hash_range
        totals[label] = totals.get(label, 0) + n
    return last_range, totals


def _first_hashes(known: DataFrame, rows_per_label: int) -> tuple[DataFrame, dict[int, int]]:
    """The ``rows_per_label`` rows of each label with the smallest ``text_hash``, and each label's number of rows."""
    last_range, totals = _smallest_hashes(known, rows_per_label)
    in_reach = [(F.col("quality") == label) & (_hash_range() <= last) for label, last in last_range.items()]
    nth = F.row_number().over(Window.partitionBy("quality").orderBy("text_hash"))
    first = known.filter(reduce(or_, in_reach, F.lit(False))).withColumn("nth", nth).filter(F.col("nth") <= rows_per_label)
    return first.drop("nth"), totals


def labelled_texts(docs: DataFrame, labels: DataFrame, texts_per_label: int = 2000) -> tuple[DataFrame, dict[int, int]]:
    """The texts that ``train_quality`` would choose among all labelled documents, and each label's number of rows.

    Only ids, hashes and labels are joined; texts are fetched for the chosen
    documents alone. Other columns of both tables are ignored.
    """
    hashed = with_text(docs).select("doc_id", F.xxhash64("text").alias("text_hash"))
    known = labels.filter(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int").alias("quality"))
    chosen, totals = _first_hashes(hashed.join(known, "doc_id"), texts_per_label)
    return with_text(docs).join(F.broadcast(chosen), "doc_id").select("text", "quality"), totals


def train_quality(
    labelled: DataFrame, texts_per_label: int = 2000, totals: dict[int, int] | None = None
) -> AttentionClassifier | None:
    """Fit on ``text`` and ``quality`` (0 or 1) of ``labelled``; None if no row has both a text and a label.

    The fit uses at most ``texts_per_label`` whole texts of each label, those
    with the smallest hash, and weighs the labels as they occur among all
    labelled rows, or as ``totals`` says where ``labelled`` is already a choice.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = [passage_features(text.as_py()).tobytes() for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(features, pa.binary())], names=["quality", "features"])

    known = labelled.filter(F.col("quality").isin(0, 1)).select(
        F.col("quality").cast("int"), F.coalesce("text", F.lit("")).alias("text")
    )
    sample, counted = _first_hashes(known.withColumn("text_hash", F.xxhash64("text")), texts_per_label)
    totals = totals or counted
    rows = sample.select("quality", "text").mapInArrow(encode, "quality INT, features BINARY").collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r["quality"], bytes(r["features"])))
    documents = [np.frombuffer(r["features"], np.float32).reshape(-1, FEATURES) for r in rows]
    labels = np.array([r["quality"] for r in rows], float)
    model = AttentionClassifier().fit(documents, labels)
    if len(totals) == 2:  # undo the sample's balance in the output's bias
        sampled = labels.mean() / (1 - labels.mean())
        model.weights["bias"] = model.weights["bias"] + np.log(totals[1] / totals[0] / sampled)
    return model


def score_quality(docs: DataFrame, model: AttentionClassifier | None) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every whole text.

    A null text is an empty one and is scored like any other; without a model
    every score is 0.5. Repeated rows are scored each; other columns are
    ignored; an empty table gives no rows.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                some = batch.slice(at, 200)
                features = [passage_features(text.as_py()) for text in some.column(1)]
                scores = model.scores(features) if model else np.full(len(features), 0.5)
                yield pa.record_batch([some.column(0), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    rows = with_text(docs)
    return rows.mapInArrow(score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score DOUBLE")


def quality_job(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Score every document; labels of the quarter marked ``held_out`` are never looked at."""
    docs = read_documents(spark, data_dir)
    labels = spark.read.parquet(table_path(data_dir, "labels")).filter(hash_remainder("doc_id", 4) != 2)
    texts, totals = labelled_texts(docs, labels)
    scored = score_quality(docs, train_quality(texts, totals=totals))
    return scored.select(
        "doc_id",
        (hash_remainder("doc_id", 4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
