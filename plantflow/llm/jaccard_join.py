"""Similar documents by exact signatures over a partitioned domain of word shingles.

Sets are joined within bands of similar size. Two sets of a band that are
similar enough differ in at most ``k`` shingles, counted over both. The domain
of shingles is cut into more than ``k / 2`` parts, so some part holds at most
one difference; that part is cut into three again, and leaving out each third
in turn gives one signature without any difference. Similar sets therefore
always share a signature: candidates are complete, and no recall is lost.

Documents with a common signature form candidate families, found as a chain
of neighbours in sorted order instead of all pairs. Within a family, links are
confirmed on the full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.functions.sizing import bounded_broadcast
from plantflow.llm.common import read_documents, shuffle_parts, stage, with_text
from plantflow.llm.components import connected_components
from plantflow.llm.near_dedup import confirmed_links
from plantflow.llm.word_hashes import hashed_words, mix

SHINGLE = 3
THIRDS = 3
THIN = 3  # a signature of fewer shingles says little
BAND_STEPS = 2  # the largest set of a band has 1 / percent^2 times the shingles of the smallest
BLOCK_SHINGLES = 250_000


def size_bands(percent: int, largest: int) -> np.ndarray:
    """First set size of each band, up to the band after that of ``largest``.

    A band is so wide that similar sets lie in one band or in two adjacent ones.
    """
    edges = [1]
    while edges[-1] <= largest or len(edges) < 3:
        edges.append(edges[-1] * 100**BAND_STEPS // percent**BAND_STEPS + 1)
    return np.array([*edges, edges[-1] * 100**BAND_STEPS // percent**BAND_STEPS + 1])


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First row, end row, and the distinct shingles of these rows with their row, sorted by row, then shingle.

    A text of fewer words than a shingle is one shingle; one without words has none.
    """
    for low, high, words in hashed_words(texts):
        count = np.bincount(words.row, minlength=high - low)
        parts = []
        for width in range(1, SHINGLE + 1):
            hashes, whole = words.runs(width)
            row = words.row[: len(hashes)]
            take = whole if width == SHINGLE else whole & (count[row] == width)
            parts.append((hashes[take], row[take]))
        shingles, row = (np.concatenate(c) for c in zip(*parts))
        order = np.lexsort((shingles, row))
        shingles, row = shingles[order], row[order]
        new = np.ones(len(row), bool)
        new[1:] = (shingles[1:] != shingles[:-1]) | (row[1:] != row[:-1])
        yield low, high, shingles[new], row[new]


def signatures(shingles: np.ndarray, row: np.ndarray, sizes: np.ndarray, band: np.ndarray, edges: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of sets in the given bands, and the row of each.

    A few parts are added to those needed. Similar sets then agree in so many
    parts that thin signatures can be left out, unless a set has too many of
    them. Without that, common phrases would chain unlike documents together.
    """
    differences = 2 * (edges[band + 1] - 1) * (100 - percent) // (100 + percent)
    needed = np.where((sizes > 0) & (differences > 0), differences // 2 + 1, 0)
    spare = needed // 5
    parts = needed + spare
    start = np.concatenate([[0], np.cumsum(parts)])
    used = parts[row] > 0
    shingles, row = shingles[used], row[used]
    part = ((shingles >> np.uint64(32)) * parts[row].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
    third = ((shingles & np.uint64(0xFFFF)) * np.uint64(THIRDS) >> np.uint64(16)).astype(np.int64)
    cell = (start[row] + part) * THIRDS + third
    sums = np.zeros(start[-1] * THIRDS, np.uint64)
    np.add.at(sums, cell, mix(shingles))
    counts = np.bincount(cell, minlength=len(sums)).reshape(-1, THIRDS)
    sums = sums.reshape(-1, THIRDS)
    rest, left = sums.sum(axis=1, keepdims=True) - sums, counts.sum(axis=1, keepdims=True) - counts
    owner = np.repeat(np.arange(len(sizes)), parts)
    thin = left < THIN
    too_many = np.bincount(owner[thin.any(axis=1)], minlength=len(sizes)) > spare
    place = np.arange(len(owner)) - start[owner]
    names = mix((band[owner].astype(np.uint64) << np.uint64(40)) + place.astype(np.uint64))[:, None] + np.arange(1, THIRDS + 1, dtype=np.uint64)
    keep = ~thin | too_many[owner][:, None]
    return mix(rest + mix(names))[keep], np.repeat(owner, THIRDS).reshape(-1, THIRDS)[keep]


def _signed(docs: DataFrame, percent: int) -> DataFrame:
    """Set size, a digest of the set, and its signatures (64 bits each), for every row of ``docs``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, shingles, row in shingle_sets(batch.column(1)):
                sizes = np.bincount(row, minlength=high - low)
                edges = size_bands(percent, int(sizes.max()))
                band = np.maximum(np.searchsorted(edges, sizes, "right") - 1, 0)
                next_too = sizes * 100 // percent >= edges[band + 1]
                own = signatures(shingles, row, sizes, band, edges, percent)
                after = signatures(shingles[next_too[row]], row[next_too[row]], sizes * next_too, np.where(next_too, band + 1, 0), edges, percent)
                found, owner = (np.concatenate(c) for c in zip(own, after))
                found = found[np.argsort(owner, kind="stable")]
                stops = np.cumsum(np.bincount(owner, minlength=high - low)).tolist()
                ends = np.cumsum(sizes).tolist()
                signed = [found[a:b].tobytes() for a, b in zip([0, *stops], stops)]
                digests = [hashlib.blake2b(shingles[a:b].tobytes(), digest_size=16).digest() if b > a else None for a, b in zip([0, *ends], ends)]
                columns = [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(signed, pa.binary())]
                yield pa.record_batch([batch.column(0).slice(low, high - low), *columns], names=["doc_id", "n_shingles", "set_key", "signatures"])

    rows = with_text(docs).withColumn("doc_id", F.col("doc_id").cast("long"))
    return rows.mapInArrow(sign, "doc_id BIGINT, n_shingles BIGINT, set_key BINARY, signatures BINARY")


def _candidates(signed: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all documents with a common signature."""
    names = ["signature", "doc_id", "other"]

    def thin_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Link the documents at hand and send each signature on once, so that common ones stay small."""
        for batch in batches:
            found = batch.column(1).to_pylist()
            signature = np.frombuffer(b"".join(found), np.int64)
            doc = np.repeat(batch.column(0).to_numpy(), [len(s) // 8 for s in found])
            order = np.argsort(signature, kind="stable")
            signature, doc = signature[order], doc[order]
            same = np.zeros(len(signature), bool)
            same[1:] = signature[1:] == signature[:-1]
            at = np.flatnonzero(same)
            pairs = np.unique(np.stack([doc[at - 1], doc[at]], axis=1), axis=0) if len(at) else np.zeros((0, 2), np.int64)
            pairs = pairs[pairs[:, 0] != pairs[:, 1]]
            yield pa.record_batch([pa.array(signature[~same]), pa.array(doc[~same]), pa.nulls(int((~same).sum()), pa.int64())], names=names)
            yield pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=names)

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Link neighbours; rows come sorted by signature."""
        last = None
        for batch in batches:
            ready = batch.column(2).is_valid().to_numpy(zero_copy_only=False)
            signature, doc = (batch.column(c).to_numpy()[~ready] for c in (0, 1))
            made = batch.filter(pa.array(ready))
            if last is not None:
                signature, doc = np.append(last[0], signature), np.append(last[1], doc)
            at = np.flatnonzero((signature[1:] == signature[:-1]) & (doc[1:] != doc[:-1])) + 1
            last = (signature[-1:], doc[-1:]) if len(doc) else None
            a, b = (np.concatenate([x, made.column(c).to_numpy()]) for x, c in ((doc[at - 1], 1), (doc[at], 2)))
            yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    sent = signed.select("doc_id", "signatures").mapInArrow(thin_out, "signature BIGINT, doc_id BIGINT, other BIGINT")
    by_signature = sent.repartition(shuffle_parts(signed.sparkSession), "signature").sortWithinPartitions("signature")
    return by_signature.mapInArrow(chain, "a BIGINT, b BIGINT")


def _confirm(members: DataFrame, percent: int) -> DataFrame:
    """Links between members (``doc_id``, ``shingles``) of the same ``family``, ``low`` and ``high``."""

    def confirm(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("doc_id")
        links = confirmed_links(frame["doc_id"].to_numpy(), [np.frombuffer(s, np.uint64) for s in frame["shingles"]], percent)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return members.groupBy("family", "low", "high").applyInPandas(confirm, "a BIGINT, b BIGINT")


def jaccard_groups(docs: DataFrame, percent: int = 90) -> DataFrame:
    """Group documents linked by ``100 * |A ∩ B| >= percent * |A ∪ B|`` over their sets of three-word shingles.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` reachable over links. A text
    without words, also a null one, is linked with nothing. Rows with the same
    ``doc_id`` are one document, linked by any of their texts. A null
    ``doc_id`` is linked with nothing and has a null component. Other columns
    are ignored; an empty table gives no rows.
    """
    signed = stage(_signed(docs, percent), "signed-sets")
    usable = signed.filter("doc_id IS NOT NULL AND set_key IS NOT NULL")
    copies = usable.select("doc_id", "set_key").join(usable.groupBy("set_key").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).filter("n > 1"), "set_key")
    copies = stage(copies.filter("doc_id <> first").select(F.col("first").alias("a"), F.col("doc_id").alias("b"), "set_key"), "equal-sets")

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, shingles, row in shingle_sets(batch.column(1)):
                ends = np.cumsum(np.bincount(row, minlength=high - low)).tolist()
                sets = [shingles[a:b].tobytes() for a, b in zip([0, *ends], ends)]
                part = batch.slice(low, high - low)
                yield pa.record_batch([part.column(0), part.column(2), pa.array(sets, pa.binary())], names=["doc_id", "family", "shingles"])

    families = connected_components(_candidates(usable)).select(F.col("node").alias("doc_id"), F.col("component").alias("family"))
    # Few documents have candidates; sending their ids around saves a shuffle of all texts.
    families = bounded_broadcast(stage(families, "families"))
    texts = with_text(docs).withColumn("doc_id", F.col("doc_id").cast("long")).join(families, "doc_id")
    sets = texts.select("doc_id", "text", "family").mapInArrow(with_sets, "doc_id BIGINT, family BIGINT, shingles BINARY")
    # Of equal sets one is enough, and a family of one set needs no comparison.
    sets = stage(sets.filter("length(shingles) > 0").groupBy("family", "shingles").agg(F.min("doc_id").alias("doc_id")), "family-sets")
    blocks = sets.groupBy("family").agg(F.count("*").alias("sets"), F.ceil(F.sum(F.length("shingles")) / (8 * BLOCK_SHINGLES)).cast("int").alias("blocks"))
    placed = sets.join(blocks.filter("sets > 1"), "family").withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    # Each block first meets the next one only. That joins most families, and just the others compare all their blocks.
    beside = F.expr("CASE WHEN blocks = 1 THEN array(0) WHEN own = 0 THEN array(0) WHEN own = blocks - 1 THEN array(own - 1) ELSE array(own - 1, own) END")
    near = placed.withColumn("low", F.explode(beside)).withColumn("high", F.least(F.col("low") + 1, F.col("blocks") - 1))
    links = stage(_confirm(near, percent), "confirmed-links")
    large = placed.filter("blocks > 2")
    if not large.isEmpty():
        joined = connected_components(links).withColumnRenamed("node", "doc_id")
        groups = large.join(joined, "doc_id", "left").select("family", F.coalesce("component", "doc_id").alias("group"))
        apart = groups.groupBy("family").agg(F.min("group").alias("x"), F.max("group").alias("y")).filter("x <> y").select("family")
        every = large.join(apart, "family").withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).filter("abs(own - other) > 1")
        every = every.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
        links = links.unionByName(_confirm(every, percent))
    linked = connected_components(links.unionByName(copies.select("a", "b")))
    return signed.join(linked, signed["doc_id"] == linked["node"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def jaccard_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents that share at least 90 percent of their three-word shingles."""
    return jaccard_groups(read_documents(spark, data_dir))
