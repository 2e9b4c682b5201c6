"""Language identification by piece probabilities, summed over every way to cut a word into pieces.

The pieces come from a fixed public vocabulary; only their probabilities are
learned, per language, by expectation-maximisation on labelled texts. A
word's probability is the sum over all its segmentations, which a forward
pass over its letters gives exactly. A text's is the product over its words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantflow.llm.common import hash_remainder, read_documents, tokenizer_file, with_text
from plantflow.sources.tables import table_path

LETTERS = re.compile(r"[^\W\d_]+")
LONGEST_PIECE = 8
STRETCH = 32  # letters of a longer run are scored in stretches of this length
MAX_CACHED = 400_000
BASE = np.uint64(1_000_003)
# A text is foreign if it is this many times as improbable per letter as the labelled texts of its best language.
# On documents held out from the fit the factor is 1.0 in the median and 2.1 at most; Polish, Finnish and Russian
# sentences have 3 to 4. The margin, in natural-log units, keeps texts too short to tell.
FOREIGN = 2.5
MARGIN = 50.0


def vocabulary_pieces(path: str) -> list[str]:
    """Lower-case letter pieces of a sentencepiece vocabulary; a leading space marks a word's start."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = (model.id_to_piece(i).replace("▁", " ").lower() for i in range(model.get_piece_size()))
    return sorted({p for p in pieces if LETTERS.fullmatch(p.lstrip(" ")) and len(p) <= LONGEST_PIECE})


def _hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every stretch of ``length`` columns of ``codes``."""
    width = codes.shape[1] - length + 1
    out = np.zeros((len(codes), width), np.uint64)
    for at in range(length):
        out = out * BASE + codes[:, at : at + width] + np.uint64(1)
    return out


@dataclass
class PieceModel:
    """Piece probabilities per language: ``probabilities[piece, language]``, with one last row for unknown letters."""

    languages: list[str]
    pieces: list[str]
    probabilities: np.ndarray
    typical: np.ndarray | None = None  # log-probability per letter of the labelled texts, by language
    _keys: dict[int, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict, repr=False)

    def _codes(self, words: list[str]) -> np.ndarray:
        return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), -1).astype(np.uint64)

    def _found(self, codes: np.ndarray, length: int) -> np.ndarray:
        """Index of the piece at each stretch; the unknown row for single letters, else -1."""
        if not self._keys:
            for size in range(1, LONGEST_PIECE + 1):
                at = np.array([i for i, p in enumerate(self.pieces) if len(p) == size], np.int64)
                keys = _hashes(self._codes([self.pieces[i] for i in at]), size)[:, 0] if len(at) else np.zeros(0, np.uint64)
                order = np.argsort(keys)
                self._keys[size] = keys[order], at[order]
        keys, at = self._keys[length]
        missing = len(self.pieces) if length == 1 else -1
        wanted = _hashes(codes, length)
        if not len(keys):
            return np.full(wanted.shape, missing)
        place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[place] == wanted, at[place], missing)

    def forward(self, words: list[str]) -> tuple[np.ndarray, dict[int, np.ndarray]]:
        """Probability of every prefix of equally long ``words``, per language, and the pieces found."""
        codes = self._codes(words)
        n, width = codes.shape
        found = {size: self._found(codes, size) for size in range(1, min(width, LONGEST_PIECE) + 1)}
        table = np.vstack([self.probabilities, np.zeros(len(self.languages))])  # -1 finds the zeros
        alpha = np.zeros((width + 1, n, len(self.languages)))
        alpha[0] = 1
        for stop in range(1, width + 1):
            for size in range(1, min(stop, LONGEST_PIECE) + 1):
                alpha[stop] += alpha[stop - size] * table[found[size][:, stop - size]]
        return alpha, found

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log-probability of each word in each language, over all its segmentations."""
        out = np.zeros((len(words), len(self.languages)))
        sizes = np.array([len(w) for w in words])
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            for some in np.array_split(rows, len(rows) // 20_000 + 1):
                out[some] = np.log(self.forward([words[i] for i in some])[0][-1])
        return out

    def expected_counts(self, words: list[str], weights: np.ndarray) -> np.ndarray:
        """How often each piece is expected in ``words``, each word weighted by ``weights[word, language]``."""
        counts = np.zeros((len(self.pieces) + 2, len(self.languages)))
        sizes = np.array([len(w) for w in words])
        table = np.vstack([self.probabilities, np.zeros(len(self.languages))])
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            alpha, found = self.forward([words[i] for i in rows])
            beta = np.zeros_like(alpha)
            beta[-1] = weights[rows] / alpha[-1]
            for start in reversed(range(size)):
                for length in range(1, min(size - start, LONGEST_PIECE) + 1):
                    piece = found[length][:, start]
                    after = table[piece] * beta[start + length]
                    beta[start] += after
                    share = alpha[start] * after
                    for k in range(len(self.languages)):
                        counts[:, k] += np.bincount(piece + 1, share[:, k], len(counts))
        return counts[1:]


def word_stretches(text: str) -> list[str]:
    """Letter runs of lower-cased ``text`` with a space before each, long ones in stretches."""
    out = []
    for run in LETTERS.findall(text):
        marked = " " + run
        out += [marked[i : i + STRETCH] for i in range(0, len(marked), STRETCH)] if len(marked) > STRETCH else [marked]
    return out


def train_language_model(labelled: DataFrame, pieces: list[str], texts_per_language: int = 200, rounds: int = 4) -> PieceModel | None:
    """Learn piece probabilities from ``text`` and ``lang`` of ``labelled``; None if nothing is labelled.

    The fit uses at most ``texts_per_language`` whole texts of each language,
    those with the smallest hash of their content. Rows without a language
    or without a letter teach nothing.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(lang, word) for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)) for word in word_stretches(text.as_py().lower())]
            if rows:
                yield pa.record_batch([pa.array(c, pa.string()) for c in zip(*rows)], names=["lang", "word"])

    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")
    sample = (
        labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .select("lang", "text", F.row_number().over(by_hash).alias("nth"))
        .filter(F.col("nth") <= texts_per_language)
    )
    words = sample.select("lang", "text").mapInArrow(count, "lang STRING, word STRING").groupBy("lang", "word").count().toPandas()
    if words.empty:
        return None
    table = words.pivot_table(index="word", columns="lang", values="count", fill_value=0, aggfunc="sum")
    languages, names = list(table.columns), list(table.index)
    weights = table.to_numpy(float)
    model = PieceModel(languages, pieces, np.full((len(pieces) + 1, len(languages)), 1 / (len(pieces) + 1)))
    for _ in range(rounds):
        counts = model.expected_counts(names, weights) + 0.02
        model.probabilities = counts / counts.sum(axis=0)
    letters = weights * np.array([[len(name)] for name in names])
    model.typical = (weights * model.word_scores(names)).sum(axis=0) / letters.sum(axis=0)
    return model


class _TextScorer:
    """Scores texts, remembering each space-separated word's log-probabilities and number of letters."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.words: dict[str, int] = {}
        self.scores = np.zeros((1, len(model.languages) + 1))

    def texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Log-probability of each text in each language, and the number of letters it covers."""
        if len(self.words) > MAX_CACHED:
            self.__init__(self.model)
        split = [text.split(" ") for text in texts]
        new = list(set().union(*split).difference(self.words))
        runs = [word_stretches(word) for word in new]
        flat = sorted({run for word in runs for run in word})
        place = {run: i for i, run in enumerate(flat)}
        found = np.zeros((len(flat) + 1, self.scores.shape[1]))
        if flat:
            found[:-1, :-1] = self.model.word_scores(flat)
            found[:-1, -1] = [len(run) for run in flat]
        owner = np.repeat(np.arange(len(new)), [len(r) for r in runs])
        added = np.zeros((len(new), self.scores.shape[1]))
        np.add.at(added, owner, found[[place[run] for word in runs for run in word]])
        self.words.update(zip(new, range(len(self.scores), len(self.scores) + len(new))))
        self.scores = np.vstack([self.scores, added])
        sums = np.array([self.scores[[self.words[w] for w in words]].sum(axis=0) for words in split])
        return sums[:, :-1], sums[:, -1]


def identify_languages(docs: DataFrame, model: PieceModel | None, *keep: str) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``fits`` of every whole text, with the columns named in ``keep``.

    ``score`` is the predicted language's share of the text's probability
    under all learned languages. A text that is null or has no letter, and
    any text without a model, is ``und`` with score 0. ``fits`` is false for
    those and for texts far less probable than the predicted language's own:
    other languages, other scripts and strings of random letters. Repeated
    rows are scored each; an empty table gives no rows.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _TextScorer(model) if model else None
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                texts = [t.lower() for t in batch.column(1).to_pylist()]
                found = [("und", 0.0, False)] * len(texts)
                with_letters = [i for i, t in enumerate(texts) if any(map(str.isalpha, t))]
                if scorer and with_letters:
                    logs, letters = scorer.texts([texts[i] for i in with_letters])
                    best = logs.argmax(axis=1)
                    shares = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
                    fits = logs.max(axis=1) > FOREIGN * model.typical[best] * letters - MARGIN
                    for i, k, share, fit in zip(with_letters, best.tolist(), shares.tolist(), fits.tolist()):
                        found[i] = model.languages[k], share, fit
                results = [pa.array(c, kind) for c, kind in zip(zip(*found), (pa.string(), pa.float64(), pa.bool_()))]
                columns = [batch.column(0), *batch.columns[2:], *results]
                yield pa.record_batch(columns, names=["doc_id", *keep, "lang_pred", "score", "fits"])

    rows = with_text(docs, *keep)
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "text")
    return rows.mapInArrow(score, f"{kept}, lang_pred STRING, score DOUBLE, fits BOOLEAN")


def fitted_on_table(spark: SparkSession, data_dir: str) -> PieceModel | None:
    """The model learned from the documents table, leaving out the fifth held out for measuring it."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    labelled = with_text(docs.filter(hash_remainder("doc_id", 5) != 0), "lang")
    return train_language_model(labelled, vocabulary_pieces(tokenizer_file("piece_bpe_32k.model")))


def language_id_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document; ``held_out`` marks those that taught nothing."""
    predicted = identify_languages(read_documents(spark, data_dir), fitted_on_table(spark, data_dir))
    return predicted.select("doc_id", (hash_remainder("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")
