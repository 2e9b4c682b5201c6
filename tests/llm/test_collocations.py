"""Phrase collocations against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from plantflow.llm.collocations import RANGE_BITS, RANGES, _counted_places, collocations

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, words STRING, a BIGINT, part INT, path INT, n INT"


def by_hand(rows, least, top, covered):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts.update((lang, *words[at : at + size]) for at in range(len(words) - size + 1))
    found = {}
    phrases = {p: a for p, a in counts.items() if a >= least}
    longest = Counter()
    for (lang, *words), a in phrases.items():
        for size in range(1, len(words)):
            for at in range(len(words) - size + 1):
                part = (lang, *words[at : at + size])
                longest[part] = max(longest[part], a)
    for (lang, *words), a in phrases.items():
        if len(words) < 2 or 100 * longest[(lang, *words)] >= covered * a:
            continue
        cuts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
        score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    rows = []
    for lang, phrases in found.items():
        for rank, (score, a, phrase, left, right) in enumerate(sorted(phrases)[:top], 1):
            rows.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(rows)


@pytest.fixture(scope="module")
def table():
    """Made-up texts with odd bytes inside words, marks, tabs, repeated phrases and empty rows."""
    draw = random.Random(3)
    words = ["The", "the", "sun", "über", "a\x01", "a", "\x02b", "plant", "中文", "x-1", "’s", "𝄞"]
    gaps = [" "] * 12 + ["  ", "\t", ", ", ".", "\n", "\r"]
    rows = [("".join(draw.choice(words) + draw.choice(gaps) for _ in range(draw.randint(0, 60))), draw.choice(["en", "de", None])) for _ in range(300)]
    rows += [("new york city hall " * 20, "en")] * 3 + [(None, "en"), ("", None), ("...", "fr"), ("the " * 4000, "de")]
    return rows


@pytest.mark.parametrize("least, top, parts", [(3, 2000, 8), (3, 25, 3), (30, 2000, 40)])
def test_collocations_equal_a_plain_count(spark, table, least, top, parts):
    docs = spark.createDataFrame([(i, text, lang, "w", 1, 2, 3, 4) for i, (text, lang) in enumerate(table)], SCHEMA)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        found = collocations(docs.repartition(5), least, top)
        assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert sorted(map(tuple, found.collect())) == by_hand(table, least, top, 80)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_no_rows_give_no_phrases(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_a_counted_place_takes_three_bytes():
    places = np.unique(np.random.default_rng(1).integers(0, RANGES << RANGE_BITS, 50_000))
    rows = _counted_places(places, np.ones(len(places), np.uint8)).to_pylist()
    assert sum(len(row["places"]) + len(row["counts"]) for row in rows) == 3 * len(places)
    found = [(row["part"] << RANGE_BITS) + np.frombuffer(row["places"], np.uint16).astype(np.int64) for row in rows]
    assert np.array_equal(np.concatenate(found), places)
