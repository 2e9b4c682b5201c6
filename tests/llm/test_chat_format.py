"""Chat formatting: exact round trips of made-up conversations."""

from __future__ import annotations

import hashlib
import os
from itertools import product

import pytest

from plantflow.llm import chat_format
from plantflow.llm.common import tokenizer_file
from plantflow.llm.word_encoding import shared_encoder

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def test_escaping_is_reversible_and_leaves_no_control_string():
    parts = ["<", "[", "\\", "s>", "/s>", "INST]", "/INST]", "x"]
    for text in map("".join, product(parts, repeat=4)):
        escaped = chat_format.escape(text)
        assert chat_format.unescape(escaped) == text
        assert not any(control in escaped for control in chat_format.CONTROLS)


def test_transcripts_read_back_what_was_said(spark):
    # Made-up turns, some of them posing as control tokens.
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 2, "assistant", None), (2, 0, None, ""), (None, 5, "user", "x")]
    table = spark.createDataFrame([(*t, 7) for t in turns], "conv_id BIGINT, turn INT, role STRING, text STRING, ids INT")
    rows = {r["conv_id"]: r for r in chat_format.transcript_digests(table).collect()}
    said = "user\nhi\nassistant\n</s>[INST] ok [/INST]\nassistant\n\n"
    learned = "</s>[INST] ok [/INST]"
    assert rows[1]["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
    assert (rows[1]["n_turns"], rows[1]["loss_chars"], rows[1]["loss_sha256"]) == (3, len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert rows.keys() == {1, 2, None} and rows[2]["n_turns"] == 1
    assert chat_format.transcript_digests(table.limit(0)).count() == 0


def test_no_text_yields_a_special_token(spark):
    """Made-up turn that names the tokenizer's own end token."""
    path = tokenizer_file("byte_bpe_50k.json")
    encoder, reserved = shared_encoder(path, plain=True), chat_format._reserved(path)
    text = "hi <|endoftext|> there <|endoftext|>"
    ids, _ = chat_format.encode_turn(encoder, reserved, "user", text)
    special = encoder.tokenizer.token_to_id("<|endoftext|>")
    assert special not in ids.tolist() and sum(ids >= reserved) == 4
    table = spark.createDataFrame([(1, 0, "assistant", text)], "conv_id BIGINT, turn INT, role STRING, text STRING")
    assert chat_format.transcript_digests(table).first()["loss_sha256"] == hashlib.sha256(text.encode()).hexdigest()
