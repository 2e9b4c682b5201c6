"""Near-duplicate documents by a chosen-path similarity join on word shingles.

In each of several independent trees a document follows the path that its own
minwise shingles choose, so similar documents tend to reach the same node.
Documents of a small node are all compared; a large node branches again on
further minwise shingles. Comparisons there use short sketches and only
gather documents that may be linked. Every link is then confirmed on the full
shingle sets.

Families of near copies stay cheap: a document nearly equal to one already
seen in a node is linked to it and needs no comparisons of its own, since
whatever resembles it also resembles the other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.llm.class_ngrams import tokens
from plantflow.llm.common import read_documents, shuffle_parts, stage, with_text
from plantflow.llm.components import connected_components

SHINGLE = 5
TREES = 12  # 12 trees of depth 3 bring all but one in 10^5 pairs at the threshold into a common node
DEPTH = 3
FUNCTIONS = 96
MAYBE, NEARLY_EQUAL = 0.55, 0.94  # shares of equal sketch bytes: may belong together; no comparisons needed
SMALL_NODE = 2000
BLOCK_SHINGLES = 4_000_000

_draw = np.random.default_rng(20)
MULTIPLIERS = _draw.integers(0, 1 << 63, FUNCTIONS, np.uint64) * np.uint64(2) + np.uint64(1)
POWERS = _draw.integers(0, 1 << 63, SHINGLE, np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingle_set(text: str) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct five-word shingles; a shorter text is one shingle, no words none."""
    from xxhash import xxh3_64_intdigest

    words = np.array([xxh3_64_intdigest(w) for w in tokens(text)[:-1]], np.uint64)
    if not len(words):
        return words
    width = min(SHINGLE, len(words))
    count = len(words) - width + 1
    mixed = np.full(count, width, np.uint64)
    for at in range(width):
        mixed += _mix(words[at : at + count]) * POWERS[at]
    return np.unique(_mix(mixed))


def minwise(shingles: np.ndarray) -> np.ndarray:
    """The least value of the set under each of the hash functions."""
    least = np.full(FUNCTIONS, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 2000):
        part = shingles[at : at + 2000, None] * MULTIPLIERS
        least = np.minimum(least, (part ^ (part >> np.uint64(32))).min(axis=0))
    return _mix(least)


def _signatures(docs: DataFrame) -> DataFrame:
    """Set size, a digest of the set, the node reached in each tree, and one sketch byte per hash function."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, paths, sketches = [], [], [], []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py())
                sizes.append(len(shingles))
                if not len(shingles):
                    keys.append(None), paths.append(None), sketches.append(None)
                    continue
                least = minwise(shingles)
                steps = least[: TREES * DEPTH].reshape(TREES, DEPTH) * POWERS[:DEPTH]
                nodes = _mix(steps.sum(axis=1, dtype=np.uint64) + np.arange(TREES, dtype=np.uint64))
                keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                paths.append(nodes.tobytes())
                sketches.append((least & np.uint64(255)).astype(np.uint8).tobytes())
            binary = [pa.array(c, pa.binary()) for c in (keys, paths, sketches)]
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), *binary], names=["doc_id", "n_shingles", "set_key", "nodes", "sketch"])

    rows = with_text(docs).withColumn("doc_id", F.col("doc_id").cast("long"))
    return rows.mapInArrow(sign, "doc_id BIGINT, n_shingles BIGINT, set_key BINARY, nodes BINARY, sketch BINARY")


def compare_node(sketches: np.ndarray, level: int = 0) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Links that join all rows of a node which may belong together, and the rows that speak for the others."""
    n = len(sketches)
    group = np.arange(n)
    links: list[tuple[int, int]] = []
    speakers: list[int] = []
    rest = np.arange(n)
    while len(rest):
        if len(rest) > SMALL_NODE and len(speakers) >= 50 * (level + 1) and level < 3:
            draw = np.random.default_rng(level)
            for _ in range(8):  # branch on three more minwise shingles, eight times
                columns = draw.choice(np.arange(TREES * DEPTH, FUNCTIONS), 3, replace=False)
                key = sketches[rest][:, columns].astype(np.int64) @ np.array([1 << 16, 1 << 8, 1])
                order = np.argsort(key, kind="stable")
                for rows in np.split(order, np.flatnonzero(np.diff(key[order])) + 1):
                    if len(rows) > 1:
                        links += [(int(rest[rows[a]]), int(rest[rows[b]])) for a, b in compare_node(sketches[rest[rows]], level + 1)[0]]
            speakers += rest.tolist()
            break
        first = rest[0]
        speakers.append(int(first))
        alike = (sketches[rest] == sketches[first]).mean(axis=1)
        near = rest[alike >= MAYBE]
        for other in np.unique(group[near]):
            if other != group[first]:
                links.append((int(first), int(near[group[near] == other][0])))
        group[np.isin(group, group[near])] = group[first]
        rest = rest[(alike < NEARLY_EQUAL) & (rest != first)]
    return links, np.array(speakers, np.int64)


def _possible_links(sets: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) between different sets that reach a common node and have similar sketches."""
    row = "node BIGINT, doc_id BIGINT, sketch BINARY, other BIGINT"

    def reduce_nodes(nodes: np.ndarray, ids: np.ndarray, sketches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows that speak for their nodes, and links; every argument is sorted by node."""
        keep = np.ones(len(nodes), bool)
        links = []
        cuts = np.flatnonzero(np.diff(nodes)) + 1
        starts, stops = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(nodes)]])
        for at in np.flatnonzero(stops - starts > 1):
            start, stop = starts[at], stops[at]
            found, speakers = compare_node(sketches[start:stop])
            keep[start:stop] = False
            keep[start + speakers] = True
            links += [(ids[start + a], ids[start + b]) for a, b in found]
        return keep, np.array(links, np.int64).reshape(-1, 2)

    def branch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Nodes of the documents at hand, already thinned of near copies before they are sent on."""
        for frame in frames:
            if frame.empty:
                continue
            nodes = np.frombuffer(b"".join(frame["nodes"]), np.int64)
            order = np.argsort(nodes, kind="stable")
            owner = order // TREES
            matrix = np.frombuffer(b"".join(frame["sketch"]), np.uint8).reshape(-1, FUNCTIONS)
            ids = frame["doc_id"].to_numpy()
            keep, links = reduce_nodes(nodes[order], ids[owner], matrix[owner])
            sketches = frame["sketch"].to_numpy()
            yield pd.DataFrame({"node": nodes[order][keep], "doc_id": ids[owner][keep], "sketch": sketches[owner][keep], "other": None})
            yield pd.DataFrame({"node": links[:, 0], "doc_id": links[:, 0], "sketch": None, "other": links[:, 1]})

    def meet(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Compare within nodes; rows come sorted by node, and the last node of a batch may go on in the next."""
        held: pd.DataFrame | None = None
        for frame in frames:
            ready = frame["other"].notna()
            yield pd.DataFrame({"a": frame["doc_id"][ready], "b": frame["other"][ready].astype("int64")})
            frame = frame[~ready]
            frame = frame if held is None else pd.concat([held, frame])
            if frame.empty:
                continue
            last = frame["node"] == frame["node"].iloc[-1]
            yield solve(frame[~last])
            held = frame[last]
            if len(held) > SMALL_NODE:
                keep, links = reduce_nodes(*arrays(held))
                yield pd.DataFrame(links, columns=["a", "b"])
                held = held[keep]
        if held is not None:
            yield solve(held)

    def arrays(frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        matrix = np.frombuffer(b"".join(frame["sketch"]), np.uint8).reshape(-1, FUNCTIONS)
        return frame["node"].to_numpy(), frame["doc_id"].to_numpy(), matrix

    def solve(frame: pd.DataFrame) -> pd.DataFrame:
        links = reduce_nodes(*arrays(frame))[1] if len(frame) else np.zeros((0, 2), np.int64)
        return pd.DataFrame(links, columns=["a", "b"])

    sent = sets.select("doc_id", "nodes", "sketch").mapInPandas(branch, row)
    by_node = sent.repartition(shuffle_parts(sets.sparkSession), "node").sortWithinPartitions("node")
    return by_node.mapInPandas(meet, "a BIGINT, b BIGINT")


def confirmed_links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the same sets as all pairs with ``100 * shared >= percent * union`` would.

    Pairs already connected are skipped. It ends when at most one connected
    group has sets left that were not compared with everything outside it.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    _, values = np.unique(np.concatenate(sets), return_inverse=True)
    group = np.arange(len(sets))
    open_ = np.ones(len(sets), bool)
    marked = np.zeros(values.max() + 1, bool)
    links = []
    while True:
        left = np.bincount(group[open_], minlength=len(sets))
        if np.count_nonzero(left) <= 1:
            return links
        smallest = np.flatnonzero(left)[left[left > 0].argmin()]
        first = int(np.flatnonzero(open_ & (group == smallest))[0])
        open_[first] = False
        own = values[starts[first] : starts[first] + sizes[first]]
        marked[own] = True
        shared = np.add.reduceat(marked[values].astype(np.int64), starts)
        marked[own] = False
        alike = 100 * shared >= percent * (sizes + sizes[first] - shared)
        for other in np.unique(group[alike]):
            if other != group[first]:
                links.append((int(ids[first]), int(ids[alike & (group == other)][0])))
        group[np.isin(group, group[alike])] = group[first]


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents linked by ``100 * |A ∩ B| >= percent * |A ∪ B|`` over their sets of five-word shingles.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest ``doc_id`` reachable over links) and
    ``kept`` (that document itself). A text without words, also a null one,
    is linked with nothing. A null ``doc_id`` is linked with nothing and has
    a null component. Other columns are ignored; an empty table gives no rows.
    """
    signed = stage(_signatures(docs), "shingle-signatures")
    usable = signed.filter("doc_id IS NOT NULL AND set_key IS NOT NULL")
    # Copies count once from here on: the smallest id stands for each distinct set.
    sets = usable.groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("nodes").alias("nodes"), F.first("sketch").alias("sketch"), F.first("n_shingles").alias("n_shingles")
    )
    sets = stage(sets, "distinct-sets")
    families = connected_components(_possible_links(sets))
    members = families.join(sets.select("doc_id", "n_shingles"), F.col("node") == F.col("doc_id")).select("doc_id", "component", "n_shingles")
    # A family too large for one task is cut into blocks, and every two blocks meet.
    blocks = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    members = members.join(blocks, "component").withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    members = members.select("doc_id", "component", "own", other.alias("other"))
    members = members.select("doc_id", "component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([shingle_set(text.as_py()).tobytes() for text in batch.column(1)], pa.binary())
            yield pa.record_batch([batch.column(0), found, *batch.columns[2:]], names=["doc_id", "shingles", "component", "low", "high"])

    def confirm(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.drop_duplicates("doc_id").sort_values("doc_id")
        links = confirmed_links(frame["doc_id"].to_numpy(), [np.frombuffer(s, np.uint64) for s in frame["shingles"]], percent)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    texts = with_text(docs).withColumn("doc_id", F.col("doc_id").cast("long")).join(members, "doc_id")
    full = texts.mapInArrow(with_sets, "doc_id BIGINT, shingles BINARY, component BIGINT, low INT, high INT")
    links = full.groupBy("component", "low", "high").applyInPandas(confirm, "a BIGINT, b BIGINT")
    linked = connected_components(links)
    groups = sets.join(linked, sets["doc_id"] == linked["node"], "left").select("set_key", F.coalesce("component", "doc_id").alias("group_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("group_id", "doc_id"))
    return signed.join(groups, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents that share at least 85 percent of their word shingles; one of each group is kept."""
    return near_duplicates(read_documents(spark, data_dir))
