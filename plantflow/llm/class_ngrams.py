"""Perplexity under a class-based bigram model (Brown classes found by exchange clustering).

A token's probability is that of its class after the class before it, times
its own share of its class. Frequent words are clustered: each in turn moves
to the class where the classes' bigrams explain the corpus best. A word is
frequent by its share of all tokens, so there are at most as many of them as
that share allows, whatever the corpus. All other words form one class, with
their exact counts, discounted to leave room for words never seen.

Counts cover every training text. They are looked up in blocks: each block of
texts asks once for each of its distinct words and is then scored with the
answers, so no task needs the whole vocabulary.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.functions.sizing import collect_bounded
from plantflow.llm.common import ASCII_LOWER, hash_remainder, read_documents, shuffle_parts, stage, with_text

BLOCK_BYTES = 8_000_000
LEAST_SHARE = 2e-5
CLASSES = 32
ROUNDS = 8
END = b""  # closes every text; no word is empty


def tokens(text: str) -> list[bytes]:
    """Lower-cased (A-Z) words between ASCII white space, then the end token."""
    return [*text.encode().translate(ASCII_LOWER).split(), END]


@dataclass
class ClassModel:
    """``classes``: class of each frequent word; the class after the last cluster holds all other words."""

    classes: dict[bytes, int]
    transitions: np.ndarray  # log10 probability of a class (column) after another (row)
    class_counts: np.ndarray
    n_tokens: int
    n_words: int
    discount: float
    rare_words: int

    def emissions(self, classes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """log10 share of words with these training counts in their classes; all unseen words share one outcome."""
        rare = len(self.class_counts) - 1
        total = self.class_counts[classes]
        unseen = (self.discount * self.rare_words + 1) / (self.class_counts[rare] + 1)
        seen_rare = np.maximum(counts - self.discount, 1e-9) / (self.class_counts[rare] + 1)
        return np.log10(np.where(classes != rare, np.maximum(counts, 1) / np.maximum(total, 1), np.where(counts > 0, seen_rare, unseen)))


def _blocks(docs: DataFrame) -> DataFrame:
    """``docs`` with a block number that spreads them evenly over blocks of about 8 MB of text."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = max(shuffle_parts(docs.sparkSession), size // BLOCK_BYTES + 1)
    return docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(count)))


def _block_words(blocks: DataFrame) -> DataFrame:
    """Each distinct token of each block, with its number of occurrences in training texts."""

    def count(block: tuple, texts: pd.DataFrame) -> pd.DataFrame:
        found: dict[bool, Counter] = {True: Counter(), False: Counter()}
        for text, training in zip(texts["text"], texts["training"]):
            found[bool(training)].update(tokens(text))
        words = list(found[True] | found[False])
        return pd.DataFrame({"block": block[0], "word": words, "n": [found[True][w] for w in words]})

    columns = blocks.select("block", "text", "training")
    return columns.groupBy("block").applyInPandas(count, "block BIGINT, word BINARY, n BIGINT")


def _neighbours(docs: DataFrame, frequent: dict[bytes, int]) -> DataFrame:
    """Counts of neighbouring pairs of frequent words; ``len(frequent)`` stands for any other word."""
    rare, end = len(frequent), frequent[END]

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ids = [np.array([end, *(frequent.get(w, rare) for w in tokens(text))], np.int64) for text in frame["text"]]
            pairs = np.concatenate([i[:-1] * (rare + 1) + i[1:] for i in ids]) if ids else np.zeros(0, np.int64)
            pairs, n = np.unique(pairs, return_counts=True)
            yield pd.DataFrame({"first": pairs // (rare + 1), "second": pairs % (rare + 1), "n": n})

    found = docs.select("text").mapInPandas(count, "first BIGINT, second BIGINT, n BIGINT")
    return found.groupBy("first", "second").agg(F.sum("n").alias("n"))


def _x_log_x(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def _best_classes(contexts: pd.DataFrame, assigned: np.ndarray, matrix: np.ndarray, movable: int) -> list[int]:
    """For each word, the class that raises the likelihood of the class bigrams most, all else staying."""
    classes = len(matrix)
    out = []
    for word, before, n_before, after, n_after in contexts.itertuples(index=False):
        left = np.bincount(assigned[np.asarray(before, np.int64)], n_before, classes)
        right = np.bincount(assigned[np.asarray(after, np.int64)], n_after, classes)
        old = assigned[word]
        rest = matrix.copy()
        rest[old] -= right
        rest[:, old] -= left
        rest = np.maximum(rest, 0)
        gain = (_x_log_x(rest + right) - _x_log_x(rest)).sum(axis=1)
        gain += (_x_log_x(rest + left[:, None]) - _x_log_x(rest)).sum(axis=0)
        for side, own in ((rest.sum(axis=1), right.sum()), (rest.sum(axis=0), left.sum())):
            gain -= _x_log_x(side + own) - _x_log_x(side)
        best = int(gain[:movable].argmax())
        out.append(best if gain[best] > gain[old] + 1e-6 else int(old))
    return out


def exchange_classes(pairs: DataFrame, n_words: int, fixed: int, classes: int = CLASSES, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Class of each word id, and the final matrix of class bigrams.

    ``pairs`` counts neighbouring ids up to ``n_words``, which stands for all
    other words. That id and ``fixed`` (the end token) keep classes of their
    own. In each round half of the words may move, all at once.
    """
    after = pairs.groupBy(F.col("first").alias("word")).agg(F.collect_list(F.struct("second", "n")).alias("after"))
    before = pairs.groupBy(F.col("second").alias("word")).agg(F.collect_list(F.struct("first", "n")).alias("before"))
    contexts = after.join(before, "word", "full_outer").select(
        "word", *(F.coalesce(f"{side}.{part}", F.array().cast("array<bigint>")).alias(f"{side}_{part}") for side, part in (("before", "first"), ("before", "n"), ("after", "second"), ("after", "n")))
    )
    contexts = stage(contexts, "word-contexts")
    assigned = np.arange(n_words + 1) % classes
    assigned[fixed], assigned[n_words] = classes, classes + 1
    size = classes + 2

    def class_bigrams() -> np.ndarray:
        def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros((size, size))
            for frame in frames:
                for word, ids, n in zip(frame["word"], frame["after_second"], frame["after_n"]):
                    total[assigned[word]] += np.bincount(assigned[np.asarray(ids, np.int64)], n, size)
            yield pd.DataFrame({"cell": np.flatnonzero(total), "n": total[total > 0]})

        cells = contexts.mapInPandas(add, "cell BIGINT, n DOUBLE").groupBy("cell").agg(F.sum("n").alias("n")).collect()
        matrix = np.zeros(size * size)
        for cell in cells:
            matrix[cell["cell"]] = cell["n"]
        return matrix.reshape(size, size)

    matrix = class_bigrams()
    for turn in range(rounds):

        def move(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                words = frame["word"]
                own = frame[(words * 2654435761 // 65536 % 2 == turn % 2) & (words != fixed) & (words != n_words)]
                yield pd.DataFrame({"word": own["word"], "class": _best_classes(own, assigned, matrix, classes)})

        moves = collect_bounded(contexts.mapInPandas(move, "word BIGINT, class BIGINT"), "frequent words", int(1 / LEAST_SHARE) + 2)
        assigned = assigned.copy()
        for row in moves:
            assigned[row["word"]] = row["class"]
        matrix = class_bigrams()
    return assigned, matrix


def score_texts(docs: DataFrame, training: str) -> DataFrame:
    """Train on the rows where column ``training`` is true and score every whole text.

    Returns ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (add-one unigrams) and
    ``score`` (the class model), both log10 probabilities, and ``perplexity``.
    A null text is an empty one and has only the end token. Repeated rows
    count and are scored each; other columns are ignored; an empty table
    gives no rows. Without training texts every word is unseen.
    """
    blocks = _blocks(with_text(docs, F.coalesce(training, F.lit(False)).alias("training")))
    lookups = stage(_block_words(blocks), "block-words")
    counts = stage(lookups.filter("n > 0").groupBy("word").agg(F.sum("n").alias("c")), "word-counts")
    totals = counts.agg(
        F.coalesce(F.sum("c"), F.lit(0)).alias("tokens"), F.count("*").alias("words"), F.count_if(F.col("c") == 1).alias("once"), F.count_if(F.col("c") == 2).alias("twice")
    ).first()
    n_tokens, n_words = int(totals["tokens"]), totals["words"]
    common = counts.filter((F.col("c") >= LEAST_SHARE * n_tokens) & (F.col("c") > 1) & (F.col("word") != F.lit(END)))
    rows = collect_bounded(common, "frequent words", int(1 / LEAST_SHARE) + 1)
    rows = sorted(((-r["c"], bytes(r["word"])) for r in rows))
    frequent = {END: 0} | {word: i for i, (_, word) in enumerate(rows, 1)}
    assigned, matrix = exchange_classes(_neighbours(blocks.filter("training"), frequent), len(frequent), 0)
    class_counts = matrix.sum(axis=0)
    prior = (class_counts + 1) / (class_counts.sum() + len(class_counts))
    strength = 10.0  # tokens' worth of belief in the class's overall share
    transitions = np.log10((matrix + strength * prior) / (matrix.sum(axis=1, keepdims=True) + strength))
    discount = (totals["once"] + 0.5) / (totals["once"] + 2 * totals["twice"] + 1)
    classes = {word: int(assigned[i]) for word, i in frequent.items()}
    model = ClassModel(classes, transitions, class_counts, n_tokens, n_words, min(discount, 0.95), n_words - len(frequent) + (END not in classes))
    other = len(class_counts) - 1

    def score(texts: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        place = {bytes(word): i for i, word in enumerate(known["word"])}
        count = known["c"].to_numpy(np.int64)
        kind = np.array([model.classes.get(word, other) for word in place], np.int64)
        emission = model.emissions(kind, count)
        base = np.log10((count + 1) / (model.n_tokens + model.n_words + 1))
        first = model.classes[END]
        out = []
        for text in texts["text"]:
            ids = np.array([place[t] for t in tokens(text)])
            own = kind[ids]
            steps = model.transitions[np.concatenate([[first], own[:-1]]), own]
            out.append((len(ids), int((count[ids] > 0).sum()), base[ids].sum(), emission[ids].sum() + steps.sum()))
        result = texts[["doc_id", "training"]].copy()
        result[["n_tokens", "n_known", "base_score", "score"]] = pd.DataFrame(out, index=result.index, columns=range(4))
        return result

    asked = lookups.join(counts, "word", "left").select("block", "word", F.coalesce("c", F.lit(0)).alias("c"))
    kind = blocks.schema["doc_id"].dataType.simpleString()
    scored = blocks.groupBy("block").cogroup(asked.groupBy("block")).applyInPandas(
        score, f"doc_id {kind}, training BOOLEAN, n_tokens BIGINT, n_known BIGINT, base_score DOUBLE, score DOUBLE"
    )
    return scored.select(
        "doc_id", "training", "n_tokens", "n_known", F.lit(n_tokens).cast("long").alias("train_tokens"), "base_score", "score",
        F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def language_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, learning from all but the seventh marked ``held_out``."""
    docs = read_documents(spark, data_dir).withColumn("training", hash_remainder("doc_id", 7) != 2)
    return score_texts(docs, "training").withColumn("held_out", ~F.col("training")).drop("training")
