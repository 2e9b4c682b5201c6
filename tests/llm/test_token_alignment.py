"""Token alignment against a plain comparison of all byte ranges."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from plantflow.llm import token_alignment
from plantflow.llm.common import tokenizer_file
from plantflow.llm.word_encoding import byte_letters

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
SCHEMA = "doc_id BIGINT, text STRING, block BIGINT, pair INT, words INT, n INT, best INT"


@pytest.mark.parametrize("steps", [1, 2, 7, 64])
def test_merged_pieces_equal_a_plain_search(steps):
    draw = random.Random(steps)
    for _ in range(60):
        length = draw.randint(1, 80)
        a, b = (sorted({*draw.sample(range(1, length + 1), draw.randint(0, length)), length}) for _ in "ab")
        plain = [(i, j, a[i] == b[j]) for i in range(len(a)) for j in range(len(b)) if max([0, *a][i], [0, *b][j]) < min(a[i], b[j])]
        left, right, common = token_alignment.overlaps(np.array(a), np.array(b), steps)
        assert list(zip(left.tolist(), right.tolist(), common.tolist())) == plain


def by_hand(rows):
    import sentencepiece
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    back = {letter: byte for byte, letter in byte_letters().items()}
    found, held = [], Counter()
    for doc_id, text in rows:
        a = [(i, bytes(back[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = []
        for i in second.encode(text or ""):
            piece = second.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()))
        if not text or not b"".join(x for _, x in a) == f" {text}".encode() == b"".join(x for _, x in b):
            a, b = [], []
        spans = []
        for side in (a, b):
            at, out = 0, []
            for i, piece in side:
                out.append((i, at, at + len(piece)))
                at += len(piece)
            spans.append(out)
        cuts = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups = []
        for low, high in zip([0, *cuts], cuts):
            groups.append("|".join(",".join(str(i) for i, s, e in side if low <= s and e <= high) for side in spans))
        links = [(x, y) for x, s, e in spans[0] for y, t, f in spans[1] if max(s, t) < min(e, f)]
        held.update(set(links))
        found.append((doc_id, len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    top = defaultdict(int)
    for (x, _), n in held.items():
        top[x] = max(top[x], n)
    return sorted(
        ((i, a, b, g, len(links), sum(held[k] == top[k[0]] for k in links), sum(held[k] for k in links), digest) for i, a, b, g, links, digest in found), key=str
    )


@pytest.mark.parametrize("part, block, kept", [(2 << 20, 64 << 20, 1 << 27), (300, 2000, 4000)])
def test_alignment_equals_a_plain_search(spark, monkeypatch, part, block, kept):
    """Made-up texts with odd white space, bytes that B spells out, marks that B changes, and special strings."""
    draw = random.Random(5)
    words = ["The", "plant's", "über", "energy", "kWh,", "12,345.67", "中文字", "<|endoftext|>", "</s>", "<0x41>", "\n\n", "\t", "", "", "\x1c", "don't", "antidisestablishmentarianism", "🌞🌻", "\u0085", " x"]
    rows = [(i, " ".join(draw.choices(words, k=draw.randint(1, 25)))) for i in range(150)]
    rows += [(200, None), (201, ""), (202, " "), (203, "a ▁ b"), (204, "▁"), (205, "x" * 3000), (None, "The plant's"), (1, "The"), (1, "The"), (206, " lead"), (207, "trail  ")]
    for name, value in (("PART_CHARS", part), ("BLOCK_CHARS", block), ("KEPT_BYTES", kept)):
        monkeypatch.setattr(token_alignment, name, value)
    docs = spark.createDataFrame([(i, text, 1, 2, 3, 4, 5) for i, text in rows], SCHEMA).repartition(4)
    found = token_alignment.align_tokens(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    assert sorted(map(tuple, found.collect()), key=str) == by_hand(rows)


def test_no_rows_give_no_alignment(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert token_alignment.align_tokens(empty, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")).collect() == []
