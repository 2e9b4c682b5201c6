"""Chat transcripts as token ids with a loss mask, assembled from separately encoded segments.

Every turn is encoded on its own and the template's control tokens are put in
as reserved ids beyond the vocabulary, so no text can produce them. In the
written form of a transcript they read ``<s>``, ``</s>``, ``[INST]`` and
``[/INST]``; a text that contains one of these gets a backslash after its
first character, which reading takes out again. Strings of the tokenizer's own
special tokens are encoded as ordinary text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantflow.functions.shipping import ship_package
from plantflow.llm.common import shuffle_parts, stage, tokenizer_file
from plantflow.llm.word_encoding import WordEncoder, shared_encoder

# A turn reads <s>[INST]role[/INST]text</s>.
CONTROLS = ("<s>", "[INST]", "[/INST]", "</s>")
ESCAPE = re.compile(r"([<\[])(\\*)(/?s>|/?INST\])")
UNESCAPE = re.compile(r"([<\[])(\\*)\\(/?s>|/?INST\])")


def escape(text: str) -> str:
    """``text`` with no control string in it; ``unescape`` gives it back."""
    return ESCAPE.sub(r"\1\2\\\3", text)


def unescape(text: str) -> str:
    return UNESCAPE.sub(r"\1\2\3", text)


@lru_cache(maxsize=4)
def _reserved(tokenizer: str) -> int:
    """First id beyond the vocabulary; the controls take it and the next ones."""
    return shared_encoder(tokenizer, plain=True).tokenizer.get_vocab_size()


def encode_turn(encoder: WordEncoder, reserved: int, role: str, text: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of one turn, and a mask that is true on an assistant's text."""
    segments = [np.frombuffer(encoder.encode(escape(part)), "<u4") for part in (role, text)]
    control = np.arange(reserved, reserved + 4, dtype="<u4")[:, None]
    ids = np.concatenate([control[0], control[1], segments[0], control[2], segments[1], control[3]])
    # The text's span from the running sum of segment lengths: +1 where it starts, -1 where it ends.
    edges = np.cumsum([2 + len(segments[0]) + 1, len(segments[1])])
    steps = np.zeros(len(ids) + 1, np.int8)
    if role == "assistant":
        np.add.at(steps, edges, [1, -1])
    return ids, np.cumsum(steps[:-1], dtype=np.int8).astype(bool)


def format_conversations(turns: DataFrame, tokenizer: str) -> DataFrame:
    """Token ids and loss mask of every turn, with its place in its conversation's token sequence.

    Columns: ``conv_id``, ``turn``, ``row`` (rank among the conversation's
    rows), ``start`` (ids of its earlier turns), ``ids`` (little-endian 32-bit)
    and ``loss`` (one bit per id). A null role or text is an empty one. Rows of
    one conversation follow each other by turn, then by a digest of role and
    text, so repeated rows and turns stay, in a fixed order. Other columns are ignored.
    """
    ship_package(turns.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, reserved = shared_encoder(tokenizer, plain=True), _reserved(tokenizer)
        for batch in batches:
            coded = [encode_turn(encoder, reserved, r.as_py(), t.as_py()) for r, t in zip(batch.column(2), batch.column(3))]
            columns = [
                batch.column(0),
                batch.column(1),
                pa.array([hashlib.sha256(f"{r}\n{t}".encode()).digest() for r, t in zip(batch.column(2), batch.column(3))]),
                pa.array([len(ids) for ids, _ in coded], pa.int64()),
                pa.array([ids.tobytes() for ids, _ in coded], pa.binary()),
                pa.array([np.packbits(loss).tobytes() for _, loss in coded], pa.binary()),
            ]
            yield pa.record_batch(columns, names=["conv_id", "turn", "tie", "n_ids", "ids", "loss"])

    rows = turns.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    coded = stage(
        rows.mapInArrow(encode, "conv_id BIGINT, turn BIGINT, tie BINARY, n_ids BIGINT, ids BINARY, loss BINARY"),
        "encoded-turns",
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "tie")
    start = F.sum("n_ids").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return coded.select(
        "conv_id", "turn", F.row_number().over(order).alias("row"), F.coalesce(start, F.lit(0)).alias("start"), "ids", "loss"
    )


def read_transcripts(formatted: DataFrame, tokenizer: str) -> DataFrame:
    """Decode formatted conversations and digest what they say, one row each.

    ``turns_sha256`` covers role, newline, text, newline of each turn;
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text under the loss
    mask; ``formatted_chars`` is the length of the written form. Turns stream
    through the digests in order, so a conversation of any length needs the
    memory of one batch.
    """

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        decoder, reserved = shared_encoder(tokenizer, plain=True).tokenizer, _reserved(tokenizer)
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        decode = lambda ids: unescape(decoder.decode(ids.tolist(), skip_special_tokens=False))
        current, started = None, False
        done: list[tuple] = []

        def close() -> None:
            done.append((current, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))

        for frame in frames:
            for conv_id, ids, mask in zip(frame["conv_id"], frame["ids"], frame["loss"]):
                conv_id = None if pd.isna(conv_id) else int(conv_id)
                if not started or conv_id != current:
                    if started:
                        close()
                    current, started = conv_id, True
                    turns, loss, n_turns, loss_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
                ids = np.frombuffer(ids, "<u4")
                under_loss = np.unpackbits(np.frombuffer(mask, np.uint8), count=len(ids)).view(bool)
                middle = int(np.flatnonzero(ids == reserved + 2)[0])
                role, text, learned = decode(ids[2:middle]), decode(ids[middle + 1 : -1]), decode(ids[under_loss])
                turns.update(f"{role}\n{text}\n".encode())
                loss.update(learned.encode())
                n_turns += 1
                loss_chars += len(learned)
                chars += sum(map(len, CONTROLS)) + len(escape(role)) + len(escape(text))
            yield pd.DataFrame(done, columns=names).astype({"conv_id": "Int64"})
            done = []
        if started:
            close()
            yield pd.DataFrame(done, columns=names).astype({"conv_id": "Int64"})

    ordered = formatted.repartition(shuffle_parts(formatted.sparkSession), "conv_id").sortWithinPartitions("conv_id", "row")
    return ordered.select("conv_id", "ids", "loss").mapInPandas(
        read,
        "conv_id BIGINT, n_turns BIGINT, turns_sha256 STRING, loss_chars BIGINT, loss_sha256 STRING, formatted_chars BIGINT",
    )


def transcript_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and return what each says when read back from its tokens."""
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    return read_transcripts(stage(format_conversations(turns, tokenizer), "transcripts"), tokenizer)
