"""Phrases whose words belong together, from counts of all phrases of up to four words.

Every word begins a window of up to four words, and the windows that begin
with a phrase are its occurrences. So one stream of distinct windows in
alphabetical order gives the count of every phrase. The frequent phrases are
then walked twice: in alphabetical order, where a phrase follows its own
beginnings, and in alphabetical order of the reversed words, where it follows
its own endings. Each walk meets a phrase, its parts and its extensions side
by side, and keeps no more than one phrase of each length in memory.

Most runs of words are rare and cannot be part of a frequent phrase. Two first
passes count hashed runs in tables of fixed size, short runs before longer
ones, and windows end where the tables show that no frequent phrase goes on.
Two runs may share a place in a table, which keeps a window longer than needed
and changes no count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantflow.functions.shipping import ship_package
from plantflow.llm.common import ASCII_LOWER, shuffle_parts, stage
from plantflow.llm.word_hashes import Words, byte_kinds, hashed_words, mix
from plantflow.sources.tables import table_path

LONGEST = 4
KINDS = byte_kinds(b" \t", b".,;:!?\n\x0b\x0c\r")
RANGE_BITS, RANGES = 16, 2048  # the table has 2^27 places: 16 MB as bits; one within its range takes two bytes
COUNTED = "lang STRING, words ARRAY<STRING>, a BIGINT, open BOOLEAN"


class Windows:
    """Runs of one to four words, by first word, and which of them may be frequent phrases.

    ``tables`` hold the bits of ``_frequent_places`` for up to two words and
    for longer runs. Without the table of its size, a run may be frequent if
    the shorter runs in it are.
    """

    def __init__(self, words: Words, langs: np.ndarray, tables: list[np.ndarray]):
        self.own = words.hash ^ langs[words.row]
        self.places: list[np.ndarray] = []
        self.open: list[np.ndarray] = []
        shift = np.uint64(64 - RANGE_BITS - (RANGES - 1).bit_length())
        for size in range(1, 2 * len(tables) + 3):
            hashes, whole = words.runs(size, self.own)
            places = (hashes >> shift).astype(np.int64)
            if size > 1:
                whole &= self.open[-1][: len(whole)] & self.open[-1][1 : len(whole) + 1]
            if size <= 2 * len(tables):
                table = tables[(size - 1) // 2]
                whole &= (table[places >> 3] >> (7 - (places & 7)).astype(np.uint8)) & 1 == 1
            self.places.append(places)
            self.open.append(whole)
            if size == LONGEST:
                break


def _language_hashes(langs: pa.Array) -> np.ndarray:
    from xxhash import xxh3_64_intdigest

    return np.array([xxh3_64_intdigest(lang) for lang in langs.to_pylist()], np.uint64)


def _counted_places(places: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Sorted ``places`` and their counts, a row for each range of the table."""
    cuts = np.searchsorted(places, np.arange(RANGES + 1) << RANGE_BITS)
    used = np.flatnonzero(np.diff(cuts))
    inner = (places & ((1 << RANGE_BITS) - 1)).astype(np.uint16)
    slices = [slice(cuts[r], cuts[r + 1]) for r in used]
    columns = [pa.array(used, pa.int32()), *(pa.array([c[s].tobytes() for s in slices], pa.binary()) for c in (inner, counts))]
    return pa.record_batch(columns, names=["part", "places", "counts"])


def _frequent_places(texts: DataFrame, least: int, tables: list[np.ndarray]) -> np.ndarray:
    """Bits of a table's places that hold at least ``least`` occurrences; its size does not depend on the input.

    It counts runs of one and two words, or given their table, of three and four.
    """
    shared = texts.sparkSession.sparkContext.broadcast(tables)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = _language_hashes(batch.column(0))
            for low, high, words in hashed_words(batch.column(1), KINDS):
                windows = Windows(words, langs[low:high], shared.value)
                found = [places[open_] for places, open_ in zip(windows.places[-2:], windows.open[-2:])]
                places, counts = np.unique(np.concatenate(found), return_counts=True)
                counts = np.minimum(counts, least).astype(np.uint8 if least < 256 else np.int64)
                yield _counted_places(places, counts)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by range, so one range is open at a time."""
        part, table = None, np.zeros(1 << RANGE_BITS, np.int64)

        def bits() -> pa.RecordBatch:
            packed = np.packbits(table >= least).tobytes()
            return pa.record_batch([pa.array([part], pa.int32()), pa.array([packed], pa.binary())], names=["part", "bits"])

        for batch in batches:
            for key, places, counts in zip(*(c.to_pylist() for c in batch.columns)):
                if key != part:
                    if part is not None:
                        yield bits()
                    part, table = key, np.zeros(1 << RANGE_BITS, np.int64)
                table[np.frombuffer(places, np.uint16)] += np.frombuffer(counts, np.uint8 if least < 256 else np.int64)
        if part is not None:
            yield bits()

    counted = texts.mapInArrow(count, "part INT, places BINARY, counts BINARY")
    by_range = counted.repartition(shuffle_parts(texts.sparkSession), "part").sortWithinPartitions("part")
    frequent = np.zeros((RANGES, (1 << RANGE_BITS) // 8), np.uint8)
    for row in by_range.mapInArrow(add, "part INT, bits BINARY").toLocalIterator():
        frequent[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return frequent.ravel()


def _windows(texts: DataFrame, least: int) -> DataFrame:
    """Distinct windows of words that may belong to frequent phrases, with their counts.

    The window without words occurs once for each word of the language.
    """
    short = _frequent_places(texts, least, [])
    shared = texts.sparkSession.sparkContext.broadcast([short, _frequent_places(texts, least, [short])])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, langs = batch.column(0), _language_hashes(batch.column(0))
            for low, high, words in hashed_words(batch.column(1), KINDS):
                windows = Windows(words, langs[low:high], shared.value)
                size = np.zeros(len(words.hash), np.int64)
                for open_ in windows.open:
                    size[: len(open_)] += open_
                first = np.flatnonzero(size)
                size = size[first]
                own = np.concatenate([windows.own, np.zeros(LONGEST, np.uint64)])
                key = size.astype(np.uint64)
                for at in range(LONGEST):
                    key = mix(key * np.uint64(31) + np.where(size > at, own[first + at], 0))
                _, found, counts = np.unique(key, return_index=True, return_counts=True)
                begins = words.start[first[found]].tolist()
                ends = words.stop[first[found] + size[found] - 1].tolist()
                data = words.data.tobytes().translate(ASCII_LOWER)
                phrases = [b" ".join(data[b:e].replace(b"\t", b" ").split(b" ")) for b, e in zip(begins, ends)]
                rows = pa.array(low + np.concatenate([words.row[first[found]], np.arange(high - low)]))
                phrases = pa.array(phrases + [b""] * (high - low), pa.binary()).cast(pa.string())
                counts = np.concatenate([counts, np.bincount(words.row, minlength=high - low)])
                yield pa.record_batch([names.take(rows), phrases, pa.array(counts, pa.int64())], names=["lang", "text", "n"])

    found = texts.mapInArrow(cut, "lang STRING, text STRING, n BIGINT")
    # Several blanks between words leave empty ones behind.
    found = found.select("lang", F.array_remove(F.split("text", " "), "").alias("words"), "n")
    return found.groupBy("lang", "words").agg(F.sum("n").alias("n"))


def _frequent_phrases(windows: DataFrame, least: int) -> DataFrame:
    """Every phrase with at least ``least`` occurrences: ``lang``, ``words`` and the count ``a``.

    The phrase without words stands for all words of the language.
    """

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count beginnings of sorted windows; a phrase open at either end of the stream may go on in another one."""
        path: list[str] = []
        counts: list[int] = []
        lang, at_start, out = None, 0, []

        def close(depth: int, at_end: bool = False) -> None:
            nonlocal at_start
            while len(path) > depth:
                unsure = at_end or len(path) <= at_start
                if unsure or counts[-1] >= least:
                    out.append((lang, list(path), counts[-1], unsure))
                at_start = min(at_start, len(path) - 1)
                path.pop(), counts.pop()

        def rows() -> pa.RecordBatch:
            kinds = [pa.string(), pa.list_(pa.string()), pa.int64(), pa.bool_()]
            columns = list(zip(*out)) or [[]] * 4
            out.clear()
            return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=["lang", "words", "a", "open"])

        fresh = True
        for batch in batches:
            for name, words, n in zip(*(c.to_pylist() for c in batch.columns)):
                if name != lang:
                    close(0)
                    lang = name
                if not words:
                    out.append((lang, words, n, False))
                    continue
                shared = 0
                while shared < min(len(path), len(words)) and path[shared] == words[shared]:
                    shared += 1
                close(shared)
                path += words[shared:]
                counts += [0] * (len(words) - shared)
                if fresh:
                    at_start, fresh = len(path), False
                for depth in range(len(words)):
                    counts[depth] += n
            yield rows()
        close(0, True)
        yield rows()

    parts = shuffle_parts(windows.sparkSession)
    ordered = windows.repartitionByRange(parts, "lang", "words").sortWithinPartitions("lang", "words")
    counted = stage(ordered.mapInArrow(walk, COUNTED), "phrase-counts")
    joined = counted.filter("open").groupBy("lang", "words").agg(F.sum("a").alias("a"))
    # A phrase cut by a partition border is open on both sides of it.
    return counted.filter("NOT open").select("lang", "words", "a").unionByName(joined.filter(F.col("a") >= least))


def _beside(phrases: DataFrame, order: Column) -> DataFrame:
    """Walk phrases sorted by ``order``, an array of their words, past everything that begins like them.

    Gives ``path`` (the array), ``parts`` (counts of its proper beginnings,
    shortest first) and ``longer`` (the highest count of a phrase with one
    word more). Where a partition begins inside a group, it is first given the
    group's own phrases. A phrase may so have several rows: the greatest holds.
    """
    parts = shuffle_parts(phrases.sparkSession)
    ordered = phrases.select("lang", order.alias("path"), "a").repartitionByRange(parts, "lang", "path")
    ordered = stage(ordered.withColumn("part", F.spark_partition_id()), "ordered-phrases")
    first = ordered.groupBy("part").agg(F.min(F.struct("lang", "path")).alias("first")).filter("size(first.path) > 1")
    above = first.select("part", "first.lang", F.explode(F.expr("transform(sequence(1, size(first.path) - 1), k -> slice(first.path, 1, k))")).alias("path"))
    guests = ordered.drop("part").join(F.broadcast(above), ["lang", "path"])  # at most three rows per partition

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part_lang, path, counts, longest, out = None, [], [], [], []

        def close(depth: int) -> None:
            while len(path) > depth:
                out.append((part_lang[1], list(path), counts[-1], counts[:-1], longest[-1]))
                path.pop(), counts.pop(), longest.pop()

        def rows() -> pa.RecordBatch:
            kinds = [pa.string(), pa.list_(pa.string()), pa.int64(), pa.list_(pa.int64()), pa.int64()]
            columns = list(zip(*out)) or [[]] * 5
            out.clear()
            return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=["lang", "path", "a", "parts", "longer"])

        for batch in batches:
            for part, lang, words, a in zip(*(c.to_pylist() for c in batch.columns)):
                shared = 0
                if (part, lang) == part_lang:
                    while shared < len(path) and path[shared] == words[shared]:
                        shared += 1
                close(shared)
                part_lang = (part, lang)
                if longest:
                    longest[-1] = max(longest[-1], a)
                path.append(words[-1]), counts.append(a), longest.append(0)
            yield rows()
        close(0)
        yield rows()

    columns = ["part", "lang", "path", "a"]
    stream = ordered.select(columns).unionByName(guests.select(columns)).repartition(parts, "part")
    stream = stream.sortWithinPartitions("part", "lang", "path")
    return stream.mapInArrow(walk, "lang STRING, path ARRAY<STRING>, a BIGINT, parts ARRAY<BIGINT>, longer BIGINT")


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, covered_percent: int = 80) -> DataFrame:
    """The best-bound phrases of two to four words of each language.

    Letters A-Z are lower-cased. Phrases lie within pieces of text between the
    marks ``. , ; : ! ?`` and line ends, and must occur ``least`` times. Cut in
    two, a phrase occurring ``a`` times has parts occurring ``l`` and ``r``
    times, and ``score`` is 2,000,000 a / (l + r), rounded down, for the cut
    that gives the lowest. A phrase is left out where a longer one holds it in
    at least ``covered_percent`` percent of its occurrences.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of
    the language) and ``score`` for the first ``top`` phrases of each language
    by score, count, then phrase. A null ``lang`` counts as ``und``; null and
    empty texts hold no words; repeated rows count as often as they occur;
    other columns are ignored; an empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))

    phrases = stage(_frequent_phrases(_windows(texts, least), least), "frequent-phrases")
    totals = phrases.filter("size(words) = 0").select("lang", F.col("a").alias("n"))
    phrases = phrases.filter("size(words) > 0")
    forward = _beside(phrases, F.col("words")).select("lang", F.col("path").alias("words"), "a", F.col("parts").alias("before"), F.lit(None).cast("array<bigint>").alias("after"), "longer")
    backward = _beside(phrases, F.reverse("words")).select("lang", F.reverse("path").alias("words"), "a", F.lit(None).cast("array<bigint>").alias("before"), F.col("parts").alias("after"), "longer")
    beside = forward.unionByName(backward).filter("size(words) > 1").groupBy("lang", "words")
    beside = beside.agg(*(F.max(c).alias(c) for c in ("a", "before", "after", "longer")))
    open_ = beside.filter(F.expr(f"100 * CAST(longer AS DECIMAL(20)) < {covered_percent} * CAST(a AS DECIMAL(20))"))
    cut = """array_min(transform(sequence(1, size(words) - 1), k -> named_struct(
        'score', 2000000 * CAST(a AS DECIMAL(20)) div CAST(before[k - 1] + after[size(words) - k - 1] AS DECIMAL(20)),
        'k', k, 'l', before[k - 1], 'r', after[size(words) - k - 1])))"""
    scored = open_.select("lang", F.array_join("words", " ").alias("phrase"), "a", F.expr(cut).alias("cut"))
    scored = scored.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", F.col("score").cast("long"))


def collocations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 best-bound phrases of each language of the documents table."""
    return collocations(spark.read.parquet(table_path(data_dir, "documents")))
