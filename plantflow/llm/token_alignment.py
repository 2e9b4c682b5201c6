"""How two tokenizers cut the same text: groups of tokens between common ends, and which tokens overlap.

Both tokenizers start a new token at a space between two words, so a text's
alignment is that of its words one after the other, and only words not met
before need aligning. Their token ends form two long sorted lists, which are
merged by equal pieces: a binary search along each diagonal of the merge grid
finds where a piece starts in both lists, and all pieces then advance together,
one end per step, as NumPy arrays. A common end may lie on a piece's border;
groups are numbered over the whole merge, which joins them across pieces.

How many documents hold a pair of overlapping ids is only known at the end.
Blocks of documents list their distinct pairs once, ask for the counts of just
these, and add them up for each document. No table of all pairs is sent around.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantflow.llm.common import read_documents, stage, tokenizer_file, with_text
from plantflow.llm.word_encoding import byte_letters

BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
PIECE_STEPS = 64
PART_CHARS = 1 << 20
BLOCK_CHARS = 64 << 20
KEPT_BYTES = 96 << 20
WORD_OVERHEAD = 400  # bytes that Python takes to remember a word besides its contents
WORDS_AT_ONCE = 20_000
COLUMNS = {
    "block": "BIGINT", "words": "BINARY", "doc_id": "BIGINT", "n_a": "BIGINT", "n_b": "BIGINT", "n_groups": "BIGINT", "n_links": "BIGINT",
    "groups_sha256": "STRING", "starts": "BINARY", "which": "BINARY", "pairs": "ARRAY<BIGINT>", "held": "ARRAY<BIGINT>",
}
ARROW = {"BIGINT": pa.int64(), "BINARY": pa.binary(), "STRING": pa.string(), "ARRAY<BIGINT>": pa.list_(pa.int64())}
ALIGNED = pa.schema([(name, ARROW[kind]) for name, kind in COLUMNS.items()])
DOCUMENT = list(COLUMNS)[:8]
RESULT = "doc_id BIGINT, n_a BIGINT, n_b BIGINT, n_groups BIGINT, n_links BIGINT, n_best BIGINT, count_sum BIGINT, groups_sha256 STRING"


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray, steps: int = PIECE_STEPS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping tokens of two cuts of the same bytes, given by sorted ends: positions in A and B, and whether both end.

    Pieces of ``steps`` ends each are merged independently of one another.
    """
    n, m = len(a_ends), len(b_ends)
    if not n or not m:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    diagonal = np.arange(0, n + m, steps)
    # The piece starts after i ends of A and diagonal - i of B, those of A first where both are equal.
    low, high = np.maximum(0, diagonal - m), np.minimum(diagonal, n)
    while (low < high).any():
        i = (low + high) // 2
        first = (low < high) & (a_ends[np.minimum(i, n - 1)] <= b_ends[np.clip(diagonal - i - 1, 0, m - 1)])
        low, high = np.where(first, i + 1, low), np.where(first, high, i)
    i, j = low, diagonal - low
    far = np.iinfo(np.int64).max
    a, b = np.append(a_ends, far), np.append(b_ends, far)
    a_starts, b_starts = np.append(0, a_ends), np.append(0, b_ends)
    left, right, common = (np.zeros((steps, len(i)), t) for t in (np.int64, np.int64, bool))
    for step in range(steps):
        x, y = a[i], b[j]
        meet = np.maximum(a_starts[i], b_starts[j]) < np.minimum(x, y)
        left[step], right[step] = np.where(meet & (i < n) & (j < m), i, -1), j
        common[step] = x == y
        take = x <= y
        i, j = np.minimum(i + take, n), np.minimum(j + ~take, m)
    left, right, common = left.T.ravel(), right.T.ravel(), common.T.ravel()
    found = left >= 0
    # The last piece may run past the end and repeat the final state.
    found[n + m :] = False
    return left[found], right[found], common[found]


class Aligner:
    """Aligns words under a byte-level ``tokenizers`` file (A) and a ``sentencepiece`` model (B), and remembers them.

    Of each word it keeps ``sizes`` (tokens of A, tokens of B, groups,
    overlaps, and 1 if A or B changes the word), its groups as text, and the
    overlapping ids.
    """

    def __init__(self, a_file: str, b_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(a_file)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=b_file)
        letters = {letter: byte for byte, letter in byte_letters().items()}
        names = [self.a.id_to_token(i) for i in range(self.a.get_vocab_size())]
        self.a_bytes = [bytes(letters[c] for c in name) if all(c in letters for c in name) else name.encode() for name in names]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any("▁" in piece.lstrip("▁") for piece in pieces):
            raise ValueError(f"pieces of {b_file} reach over spaces between words")
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.forget()

    def forget(self) -> None:
        """Drop all words."""
        self.known: dict[str, int] = {}
        self.sizes = np.zeros((0, 5), np.int64)
        self.texts: list[bytes] = []
        self.pairs: list[bytes] = []
        self.kept_bytes = 0

    def learn(self, words: list[str]) -> None:
        """Align each word with a space before it."""
        a_ids = [e.ids for e in self.a.encode_batch([" " + w for w in words], add_special_tokens=False)]
        b_ids = self.b.encode(words, num_threads=1)
        changed = np.zeros(len(words), np.int64)
        for at, (word, a, b) in enumerate(zip(words, a_ids, b_ids)):
            whole = b" " + word.encode()
            if not b"".join([self.a_bytes[i] for i in a]) == whole == b"".join([self.b_bytes[i] for i in b]):
                changed[at], a_ids[at], b_ids[at] = 1, [], []
        a_size, b_size = (np.array([len(ids) for ids in side], np.int64) for side in (a_ids, b_ids))
        a_flat, b_flat = (list(chain.from_iterable(side)) for side in (a_ids, b_ids))
        a_ends, b_ends = (np.cumsum([len(table[i]) for i in side], dtype=np.int64) for side, table in ((a_flat, self.a_bytes), (b_flat, self.b_bytes)))
        left, right, common = overlaps(a_ends, b_ends)
        owner = np.repeat(np.arange(len(words)), a_size)[left]
        links, groups = np.bincount(owner, minlength=len(words)), np.bincount(owner[common], minlength=len(words))
        pairs = ((np.array(a_flat, np.int64)[left] << 32) | np.array(b_flat, np.int64)[right]).tobytes()
        stops = (8 * np.cumsum(links)).tolist()
        self.pairs += [pairs[x:y] for x, y in zip([0, *stops], stops)]
        # In a group's text the tokens of A come first; a comma follows each token but the last of its side.
        a_last, b_last = np.zeros(len(a_flat), bool), np.zeros(len(b_flat), bool)
        a_last[left[common]] = b_last[right[common]] = True
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        tokens = np.empty(len(a_flat) + len(b_flat), object)
        for flat, last, mark, place in (
            (a_flat, a_last, b"|", np.searchsorted(b_group, a_group)),
            (b_flat, b_last, b";", np.searchsorted(a_group, b_group, "right")),
        ):
            tokens[np.arange(len(flat)) + place] = [b"%d%b" % (i, mark if end else b",") for i, end in zip(flat, last.tolist())]
        stops = np.cumsum(a_size + b_size).tolist()
        tokens = tokens.tolist()
        texts = [b"".join(tokens[x:y]) for x, y in zip([0, *stops], stops)]
        self.known.update(zip(words, range(len(self.texts), len(self.texts) + len(words))))
        self.texts += texts
        self.sizes = np.vstack([self.sizes, np.stack([a_size, b_size, groups, links, changed], axis=1)])
        self.kept_bytes += len(pairs) + sum(map(len, texts)) + sum(map(len, words)) + WORD_OVERHEAD * len(words)

    def places(self, texts: list[list[str]]) -> np.ndarray:
        """Place of each word of all texts, in order, among those remembered."""
        new = list(set(chain.from_iterable(texts)).difference(self.known))
        for at in range(0, len(new), WORDS_AT_ONCE):
            self.learn(new[at : at + WORDS_AT_ONCE])
        return np.fromiter(map(self.known.__getitem__, chain.from_iterable(texts)), np.int64)


_aligners: dict[tuple[str, str], Aligner] = {}


def shared_aligner(a_file: str, b_file: str) -> Aligner:
    """One aligner per task process and pair of files, so its words stay known between tasks."""
    if (a_file, b_file) not in _aligners:
        _aligners[a_file, b_file] = Aligner(a_file, b_file)
    return _aligners[a_file, b_file]


def _packed(numbers: np.ndarray) -> bytes:
    """32-bit numbers with their lowest bytes first, then the next ones, so that the mostly empty high ones compress."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def _aligned(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """One row per document with its words as places in its block's list, and one row per block with that list."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = shared_aligner(a_file, b_file)
        block = TaskContext.get().partitionId() << 32
        seen: list[tuple[np.ndarray, np.ndarray]] = []
        chars = 0

        def summary() -> pa.RecordBatch:
            """The block's words, their pairs, and how many of its documents hold each pair."""
            used = np.unique(np.concatenate([np.zeros(0, np.int64), *(places for places, _ in seen)]))
            links = np.frombuffer(b"".join([aligner.pairs[i] for i in used.tolist()]), np.int64)
            pairs, which = np.unique(links, return_inverse=True)
            starts = np.concatenate([[0], np.cumsum(aligner.sizes[used, 3])])
            held = np.zeros(len(pairs), np.int64)
            for places, rows in seen:
                word = np.searchsorted(used, places)
                size = starts[word + 1] - starts[word]
                inner = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                keys = np.unique(np.repeat(rows, size) * len(pairs) + which[np.repeat(starts[word], size) + inner])
                held += np.bincount(keys % max(1, len(pairs)), minlength=len(pairs))
            lists = {"words": used.astype("<u4"), "starts": starts.astype("<i8"), "which": which.astype("<i4")}
            return pa.RecordBatch.from_pylist(
                [{"block": block, **{k: v.tobytes() for k, v in lists.items()}, "pairs": pairs, "held": held}], schema=ALIGNED
            )

        for batch in batches:
            names, texts = batch.column(0).to_pylist(), batch.column(1)
            low = 0
            while low < len(names):
                split, high, size = [], low, 0
                while high < len(names) and size < PART_CHARS:
                    text = texts[high].as_py()
                    split.append(BETWEEN_WORDS.split(text) if text else [])
                    size += len(text)
                    high += 1
                places = aligner.places(split)
                stops = np.cumsum([len(words) for words in split])
                sums = np.vstack([np.zeros(5, np.int64), np.cumsum(aligner.sizes[places], axis=0)])[np.append(0, stops)]
                sums = np.diff(sums, axis=0)
                whole = sums[:, 4] == 0
                sums[~whole] = 0
                rows = []
                ends = stops.tolist()
                for at, (x, y) in enumerate(zip([0, *ends], ends)):
                    own = places[x:y] if whole[at] else places[:0]
                    groups = b"".join([aligner.texts[i] for i in own.tolist()])[:-1]
                    digest = hashlib.sha256(groups).hexdigest() if groups else ""
                    rows.append((block, _packed(own), names[low + at], *sums[at, :4].tolist(), digest))
                columns = [pa.array(c, field.type) for c, field in zip([*zip(*rows)], [ALIGNED.field(n) for n in DOCUMENT])]
                empty = {n: pa.nulls(len(rows), ALIGNED.field(n).type) for n in ALIGNED.names}
                yield pa.RecordBatch.from_arrays(list((empty | dict(zip(DOCUMENT, columns))).values()), schema=ALIGNED)
                # Each word of a document counts once for the documents that hold a pair.
                row = np.repeat(np.arange(len(split)), np.diff(stops, prepend=0))
                once = np.unique((row * len(aligner.texts) + places)[whole[row]])
                seen.append((once % max(1, len(aligner.texts)), once // max(1, len(aligner.texts))))
                chars += size
                low = high
                if chars >= BLOCK_CHARS or aligner.kept_bytes >= KEPT_BYTES:
                    yield summary()
                    block, chars = block + 1, 0
                    seen.clear()
                    if aligner.kept_bytes >= KEPT_BYTES:
                        aligner.forget()
        if seen:
            yield summary()

    rows = with_text(docs).withColumn("doc_id", F.col("doc_id").cast("long"))
    return rows.mapInArrow(align, ", ".join(f"{n} {t}" for n, t in COLUMNS.items()))


def align_tokens(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Align the tokens of A (a byte-level ``tokenizers`` file) and B (a ``sentencepiece`` model) on each text.

    A reads the text after a space, which B adds itself; strings of special
    tokens are plain text. Returns one row per row of ``docs``: ``doc_id``,
    ``n_a`` and ``n_b`` (tokens), ``n_groups`` (cuts where tokens of both end),
    ``n_links`` (pairs of overlapping tokens), ``n_best`` (links whose pair of
    ids occurs in as many documents as the best pair of that A id),
    ``count_sum`` (those numbers of documents, added over all links) and
    ``groups_sha256`` (digest of the groups as ``a1,a2|b1;a3|b2,b3``).

    A null or empty text, and one whose tokens don't spell it exactly, has no
    tokens: all numbers are 0 and the digest is empty. Each repeated row
    counts as a document; other columns are ignored; an empty table gives no
    rows.
    """
    aligned = stage(_aligned(docs, a_file, b_file), "aligned-tokens")
    asked = aligned.filter("pairs IS NOT NULL").select("block", F.posexplode(F.arrays_zip("pairs", "held")).alias("place", "x"))
    asked = asked.select("block", "place", F.col("x.pairs").alias("pair"), F.col("x.held").alias("held"))
    counts = asked.groupBy("pair").agg(F.sum("held").alias("n"))
    # One A id has at most as many pairs as B has ids.
    best = F.max("n").over(Window.partitionBy(F.shiftright("pair", 32)))
    counts = counts.withColumn("best", F.col("n") == best)
    answers = asked.drop("held").join(counts, "pair").select(F.col("block").alias("asking"), "place", "n", "best")

    def add_up(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        is_list = rows["starts"].notna()
        words, starts, which = (np.frombuffer(rows.loc[is_list, c].iloc[0], t) for c, t in (("words", "<u4"), ("starts", "<i8"), ("which", "<i4")))
        answers = answers.sort_values("place")
        docs = rows[~is_list]
        places = [np.searchsorted(words, _unpacked(w)) for w in docs["words"]]
        out = docs[["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]].copy()
        for name, column in (("n_best", "best"), ("count_sum", "n")):
            total = np.append(0, np.cumsum(answers[column].to_numpy().astype(np.int64)[which]))
            value = total[starts[1:]] - total[starts[:-1]]
            out[name] = [int(value[p].sum()) for p in places]
        return out[[name.split()[0] for name in RESULT.split(", ")]]

    documents = aligned.drop("pairs", "held")
    return documents.groupBy("block").cogroup(answers.groupBy("asking")).applyInPandas(add_up, RESULT)


def align_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align a byte-level and a piece tokenizer on all documents."""
    return align_tokens(read_documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
