"""The join on three-word shingles against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from plantflow.llm import jaccard_join

SCHEMA = "doc_id BIGINT, text STRING, family STRING, component INT, low INT, n_shingles INT"


def shingles(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def all_pairs(rows, percent):
    """``doc_id``, set size and smallest linked id of every row."""
    sets = [(i, shingles(text)) for i, text in rows]
    least = {i: i for i, _ in rows if i is not None}

    def find(i):
        while least[i] != i:
            i = least[i]
        return i

    for at, (i, a) in enumerate(sets):
        for j, b in sets[:at]:
            if a and b and i is not None and j is not None and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((find(i), find(j)))
                least[high] = low
    return sorted(((i, len(s), None if i is None else find(i)) for i, s in sets), key=str)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts of many sizes, each with copies edited more and more, and odd rows."""
    draw = random.Random(8)
    words = [f"w{i}" for i in range(300)]
    texts = []
    for size in [1, 2, 3, 4, 9, 12, 13, 20, 21, 30, 45, 60, 90, 150, 400, 1500]:
        text = draw.choices(words, k=size)
        for _ in range(25):
            texts.append(" ".join(text))
            text = list(text)
            if draw.random() < 0.3:
                text = text[: -max(1, size // 60)] or text
            for _ in range(draw.randint(0, 1 + size // 50)):
                text[draw.randrange(len(text))] = draw.choice(words)
    texts += [None, "", " \n", "One", "one", "ONE two", "one\x0btwo", "x" * 20_000, "a b " * 3000]
    draw.shuffle(texts)
    return [*enumerate(texts), (None, "one"), (3, "w1 w2 w3 w4"), (3, "w1 w2 w3 w4"), (9, "one")]


@pytest.mark.parametrize("percent, block", [(90, 250_000), (90, 3000), (80, 250_000)])
def test_groups_equal_all_pairs(spark, rows, monkeypatch, percent, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", block)
    docs = spark.createDataFrame([(i, text, "f", 1, 2, 3) for i, text in rows], SCHEMA).repartition(6)
    found = jaccard_join.jaccard_groups(docs, percent)
    assert sorted(map(tuple, found.collect()), key=str) == all_pairs(rows, percent)


def test_no_rows_give_no_groups(spark):
    assert jaccard_join.jaccard_groups(spark.createDataFrame([], SCHEMA)).collect() == []
