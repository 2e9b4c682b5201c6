"""Exact token counts at every prefix of a text, for truncation and budgets without encoding again.

A BPE encoding is the only sequence of tokens in which every neighbouring
pair encodes to itself. So the encoding of a word's prefix is a shorter
prefix's encoding plus one token, and going through a word once, character
by character, finds the last token, and with it the count, of every prefix.
Words are gone through in alphabetical order, each from where it differs from
the one before.

Counts are stored as their differences, one signed byte per character: the
count of ``text[:n]`` is the sum of the first ``n``.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.llm.common import read_documents, tokenizer_file, with_text
from plantflow.llm.word_encoding import byte_letters

MAX_CACHED = 500_000
LONGEST_CACHED = 60
ROWS_AT_ONCE = 1000
# Runs that the pre-tokenizer takes whole: letters, or one digit, or punctuation without apostrophes.
PLAIN_WORD = re.compile(r"(?:[a-zß-öø-ÿ\n]|[!-&(-/:-@\[-`{-~])+\Z")
PLAIN_RUN = re.compile(r"[a-zß-öø-ÿ]+|\n|[!-&(-/:-@\[-`{-~]+")
# A character with the marks that normalisation may join to it.
CHARACTER = re.compile(r"[^̀-ͯ][̀-ͯ]*|[̀-ͯ]+")


def _packed(counts: list[int]) -> bytes:
    """Differences of ``counts`` from 0 on, as signed bytes."""
    steps = [n - before for before, n in zip([0, *counts], counts)]
    if max(steps) > 127 or min(steps) < -128:  # a step beyond a byte is shared with the characters before it
        for at in range(len(steps) - 1, 0, -1):
            kept = min(127, max(-128, steps[at]))
            steps[at - 1] += steps[at] - kept
            steps[at] = kept
    return array("b", steps).tobytes()


class _KnownWords(dict):
    """Steps by word, found on first use. Long words are not kept."""

    def __init__(self, find: Callable[[str], bytes]):
        super().__init__()
        self.find = find

    def __missing__(self, word: str) -> bytes:
        steps = self.find(word)
        if len(word) <= LONGEST_CACHED:
            self[word] = steps
        return steps


class PrefixCounter:
    """Counts by the rules of a ``tokenizers`` BPE file whose pre-tokenizer drops white space."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        model = stored["model"]
        self.vocabulary = model["vocab"]
        self.end = model.get("end_of_word_suffix") or ""
        self.special = [t["content"] for t in stored["added_tokens"]]
        pairs = (tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"])
        self.merges = {pair: rank for rank, pair in enumerate(pairs)}
        self.letters = byte_letters()
        # By token: which tokens it may follow, as far as known.
        self.follows: dict[str, dict[str, bool]] = {token: {} for token in self.vocabulary}
        self.pairs = 0
        # The run gone through last, and for each of its prefixes, from the empty one: its last token and its
        # count within a longer run, and its count as a run. These differ where the vocabulary marks a word's last token.
        self.run = ""
        self.last, self.count, self.whole = [""], [0], [0]
        self.runs: dict[str, list[int]] = {}
        self.plain_runs: dict[str, bytes] = {}
        self.words = _KnownWords(self._word)

    def _merge(self, symbols: list[str]) -> list[str]:
        while len(symbols) > 1:
            ranks = [self.merges.get(pair, 1 << 30) for pair in zip(symbols, symbols[1:])]
            best = min(ranks)
            if best == 1 << 30:
                break
            at = ranks.index(best)
            symbols = [*symbols[:at], symbols[at] + symbols[at + 1], *symbols[at + 2 :]]
        return symbols

    def _fits(self, left: str, right: str) -> bool:
        """Whether ``right`` follows ``left`` in an encoding; with an empty ``left``, whether it can begin one."""
        end = self.end if self.end and right.endswith(self.end) else ""
        symbols = [*left, *right.removesuffix(end)]
        symbols[-1] += end
        fits = self._merge(symbols) == ([left, right] if left else [right])
        self.pairs += 1
        if self.pairs > 4 * MAX_CACHED:
            self.pairs = 0
            for known in self.follows.values():
                known.clear()
        self.follows[right][left] = fits
        return fits

    def run_counts(self, run: str) -> list[int]:
        """Token counts of every prefix of ``run``, one pre-tokenizer piece in the byte-level alphabet."""
        found = self.runs.get(run)
        if found is None:
            if len(self.runs) > MAX_CACHED:
                self.runs.clear()
            found = self._counts(run)[1:]
            if len(run) <= LONGEST_CACHED:
                self.runs[run] = found
        return found

    def _counts(self, run: str) -> list[int]:
        """Token counts of every prefix of ``run``, from the empty one, going on from what it shares with the last run."""
        before, last, count, whole, end = self.run, self.last, self.count, self.whole, self.end
        shared = 0
        for a, b in zip(before, run):
            if a != b:
                break
            shared += 1
        del last[shared + 1 :], count[shared + 1 :], whole[shared + 1 :]
        self.run = run
        for stop in range(shared + 1, len(run) + 1):
            start = self._last_start(run, stop, last, stop - 1 - len(last[-1]))
            last.append(run[start:stop])
            count.append(count[start] + 1)
            if end:
                start = self._last_start(run, stop, last, start, end)
            whole.append(count[start] + 1)
        return whole

    def _last_start(self, run: str, stop: int, last: list[str], likely: int, end: str = "") -> int:
        """Where the last token of ``run[:stop]`` begins, given the last token of every shorter prefix.

        Only one start is right. It is seldom before ``likely``, so those come last.
        """
        follows = self.follows
        for start in chain(range(likely, stop), range(likely - 1, -1, -1)):
            token = run[start:stop] + end
            if token in follows:
                left, known = last[start], follows[token]
                if known[left] if left in known else self._fits(left, token):
                    return start
        raise ValueError(f"the vocabulary has no token for the end of {run[:stop]!r}")

    def _library(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _spelled(self, run: str) -> str:
        """``run`` in the byte-level alphabet."""
        return run if run.isascii() else run.encode().decode("latin-1").translate(self.letters)

    def _plain(self, run: str, spelled: str) -> bytes:
        """Steps of one match of ``PLAIN_RUN``."""
        if run == "\n":
            return b"\0"
        counts = self._counts(spelled)
        if len(spelled) > len(run):
            return _packed([counts[stop] for stop in accumulate(len(c.encode()) for c in run)])
        return _packed(counts[1:])

    def learn(self, texts: list[str]) -> None:
        """Go through the new words of ``texts`` together, which takes less time than text by text."""
        if len(self.words) > MAX_CACHED:
            self.words.clear()
        if len(self.plain_runs) > MAX_CACHED:
            self.plain_runs.clear()
        words: set[str] = set()
        for text in texts:
            words.update(text.split(" "))
        words.difference_update(self.words)
        runs: set[str] = set()
        for word in words:
            lower = word.lower()
            if len(word) <= LONGEST_CACHED and self._is_plain(word, lower):
                runs.update(PLAIN_RUN.findall(lower))
        runs.difference_update(self.plain_runs)
        for spelled, run in sorted((self._spelled(run), run) for run in runs):
            self.plain_runs[run] = self._plain(run, spelled)

    def _is_plain(self, word: str, lower: str) -> bool:
        return len(lower) == len(word) and PLAIN_WORD.match(lower) is not None and not any(s in word for s in self.special)

    def _any(self, word: str) -> list[int]:
        """Counts for words with digits, marks, other scripts or control strings.

        The pre-tokenizer's own pieces are counted by the same rule. A prefix
        that ends within a character and its joined marks counts as if it
        held all of them; a control string counts at its last character.
        """
        for control in self.special:
            if control in word:
                before, after = word.split(control, 1)
                counts = self._any(before + control[:-1]) + [(self._library(before) if before else 0) + 1]
                return counts + [counts[-1] + n for n in (self._any(after) if after else [])]
        characters = CHARACTER.findall(word)
        normal = [self.tokenizer.normalizer.normalize_str(c) if self.tokenizer.normalizer else c for c in characters]
        found: list[int] = []
        before = 0
        at = 0
        text = "".join(normal)
        per_character = np.zeros(len(text), np.int64)
        for piece, (start, stop) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text):
            per_character[at:start] = before
            ends = np.cumsum([len(c.encode()) for c in text[start:stop]]) - 1
            counts = self.run_counts(piece)
            per_character[start:stop] = [before + counts[min(e, len(counts) - 1)] for e in ends]
            before, at = before + counts[-1], stop
        per_character[at:] = before
        stop = 0
        for character, changed in zip(characters, normal):
            stop += len(changed)
            found += [int(per_character[stop - 1]) if stop else 0] * len(character)
        found[-1] = self._library(word)
        return found

    def _word(self, word: str) -> bytes:
        if not word:
            return b""
        lower = word.lower()
        if not self._is_plain(word, lower):
            return _packed(self._any(word))
        known = self.plain_runs
        return b"".join([known[run] if run in known else self._plain(run, self._spelled(run)) for run in PLAIN_RUN.findall(lower)])

    def steps(self, text: str) -> bytes:
        """One signed byte per character of ``text``: what it adds to the number of tokens."""
        return b"\0".join(map(self.words.__getitem__, text.split(" ")))


def tokens_before(steps: bytes, end: int | None = None) -> int:
    """Tokens of the text's first ``end`` characters; of the whole text without ``end``."""
    return int(np.frombuffer(steps, np.int8)[:end].sum(dtype=np.int64))


def longest_prefix(steps: bytes, budget: int) -> int:
    """Number of characters of the longest prefix that takes at most ``budget`` tokens."""
    counts = np.cumsum(np.frombuffer(steps, np.int8), dtype=np.int64)
    within = np.flatnonzero(counts <= budget)
    return int(within[-1]) + 1 if len(within) else 0


_counters: dict[str, PrefixCounter] = {}


def prefix_token_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``steps`` (see ``PrefixCounter.steps``) of every whole text.

    A null or empty text has no tokens and empty ``steps``. Repeated rows are
    counted each; other columns are ignored; an empty table gives no rows.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _counters:
            _counters[tokenizer] = PrefixCounter(tokenizer)
        counter = _counters[tokenizer]
        for batch in batches:
            steps: list[bytes] = []
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                texts = batch.column(1).slice(at, ROWS_AT_ONCE).to_pylist()
                counter.learn(texts)
                steps += map(counter.steps, texts)
            columns = [batch.column(0), batch.column(2), pa.array([tokens_before(s) for s in steps], pa.int64()), pa.array(steps, pa.binary())]
            yield pa.record_batch(columns, names=["doc_id", "n_bytes", "n_tokens", "steps"])

    sized = with_text(docs).select(F.col("doc_id").cast("long"), "text", F.octet_length("text").cast("long").alias("n_bytes"))
    return sized.mapInArrow(count, "doc_id BIGINT, n_bytes BIGINT, n_tokens BIGINT, steps BINARY")


def token_counts_job(spark: SparkSession, data_dir: str, limit: int = 2048) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds ``limit`` tokens."""
    counts = prefix_token_counts(read_documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"))
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
