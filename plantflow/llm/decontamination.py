"""Finding benchmark items in documents by edit distance, from short stretches that edits left whole.

Edits cut an item into stretches that stand in the document unchanged. The
more edits are allowed for its length, the shorter the longest stretch may be;
``seed_letters`` gives the length that at least ``RECALL`` of such copies still
have somewhere. Seeds of that length are taken at every character of the item
and looked up at every character of the documents.

A shared seed fixes where the item would lie. A lower bound of the edit
distance there, computed for many places at once, dismisses chance hits; the
edit distance between the whole item and the text decides on the rest.

A few edits turn one short phrase into another, so the shortest items must
stand in the text as they are, as whole words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.llm.common import with_text
from plantflow.sources.tables import table_path

RECALL = 0.95  # share of copies with as many edits as allowed, at random places, that must have a seed
SEEDS = (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 14, 16, 20, 24, 32)
WHOLE_WORDS = 16  # items with fewer letters are found only unchanged and as whole words
ITEMS_AT_ONCE = 20_000
CHARACTERS_AT_ONCE = 1_000_000
HITS_AT_ONCE = 1_000_000
PLACES_AT_ONCE = 4096
BLOCK = 1 << 15
PART = 64  # letters of an item whose distances fit the bits of one integer

_draw = np.random.default_rng(5)
VALUES = _draw.integers(0, 1 << 63, 1 << 16, np.uint64) * np.uint64(2) + np.uint64(1)
FACTOR = 0x9E3779B97F4A7C15


def _letter_table() -> np.ndarray:
    """Lower-case code of every letter and digit of the basic plane; 0 for all else."""
    lower = (chr(c).lower() if chr(c).isalnum() else "\0" for c in range(1 << 16))
    return np.array([min(ord(c[0]), 65535) for c in lower], np.uint16)


LETTERS = _letter_table()
#: Letters next to which a word may begin or end: none at all, and those of scripts written without spaces.
WORD_EDGE = np.zeros(1 << 16, bool)
WORD_EDGE[0] = True
for _first, _last in ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x2E80, 0x312F), (0x31A0, 0x9FFF), (0xF900, 0xFAFF)):
    WORD_EDGE[_first : _last + 1] = True


def plain_letters(text: str) -> np.ndarray:
    """Letters and digits of ``text`` in lower case, with one 0 for anything between them."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")
    letters = np.where(codes < 1 << 16, LETTERS[np.minimum(codes, 65535)], (codes % 65521 + 1).astype(np.uint16))
    keep = letters != 0
    keep[1:] |= letters[:-1] != 0
    letters = letters[keep]
    return letters[int(len(letters) > 0 and letters[0] == 0) : len(letters) - int(len(letters) > 1 and letters[-1] == 0)]


def seed_letters(letters: int, edits: int) -> int:
    """Longest seed that at least ``RECALL`` of the copies with ``edits`` random edits still share with the item.

    The edits cut the item into ``edits + 1`` stretches. Each is long enough
    with the same chance, and one of them more often than if they were
    independent, so the true share is no smaller than the one computed here.
    """
    sure = -(-(letters - edits) // (edits + 1))  # some stretch always has this length
    longest = sure
    for seed in range(sure + 1, letters + 1):
        one = (1 - (seed + 1) / (letters + 1)) ** edits
        if 1 - (1 - one) ** (edits + 1) < RECALL:
            break
        longest = seed
    return max(s for s in SEEDS if s <= max(1, longest))


class SeedHashes:
    """Hashes of all stretches of a text, of any length, from one pass over its letters."""

    powers = np.ones(1, np.uint64)
    inverse = np.ones(1, np.uint64)

    def __init__(self, letters: np.ndarray) -> None:
        if len(self.powers) < len(letters):
            size = max(len(letters), 1 << 16)
            for name, factor in (("powers", FACTOR), ("inverse", pow(FACTOR, -1, 1 << 64))):
                steps = np.full(size, factor, np.uint64)
                steps[0] = 1
                setattr(SeedHashes, name, np.multiply.accumulate(steps))
        self.sums = np.zeros(len(letters) + 1, np.uint64)
        np.cumsum(VALUES[letters] * self.powers[: len(letters)], out=self.sums[1:])

    def of_length(self, length: int, start: int, stop: int) -> np.ndarray:
        """One hash for each place from ``start`` to before ``stop`` where a stretch of ``length`` letters begins."""
        stop = min(stop, len(self.sums) - length)
        found = self.sums[start + length : stop + length] - self.sums[start:stop]
        found *= self.inverse[start:stop]
        return found


def edits_within(item: np.ndarray, text: np.ndarray) -> int:
    """Least edit distance between ``item`` and any stretch of ``text``.

    Each column of the distance table is held as two integers whose bits say
    where it rises and falls by one from row to row.
    """
    places: dict[int, int] = {}
    for at, letter in enumerate(item.tolist()):
        places[letter] = places.get(letter, 0) | 1 << at
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    rises, falls, edits = full, 0, len(item)
    best = edits
    for letter in text.tolist():
        equal = places.get(letter, 0)
        diagonal = (((equal & rises) + rises) ^ rises) | equal | falls
        right_rises = falls | ~(diagonal | rises) & full
        right_falls = rises & diagonal
        edits += bool(right_rises & top) - bool(right_falls & top)
        best = min(best, edits)
        right_rises, right_falls = right_rises << 1 & full, right_falls << 1 & full
        rises = right_falls | ~(diagonal | right_rises) & full
        falls = right_rises & diagonal
    return best


def _letter_class(letters: np.ndarray) -> np.ndarray:
    """One of 64 classes for each letter; letters of one class count as equal in the lower bound."""
    return (letters % 61).astype(np.uint8)


@dataclass
class ItemIndex:
    """Seeds of a block of benchmark items by length and hash, and where letters stand in parts of the items."""

    ids: list[int]
    items: list[np.ndarray]
    max_edits: float

    def __post_init__(self) -> None:
        self.lengths = np.array([len(item) for item in self.items])
        self.allowed = np.array([int(self.max_edits * len(item)) if len(item) >= WHOLE_WORDS else 0 for item in self.items])
        by_length: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}
        for number, item in enumerate(self.items):
            seed = seed_letters(len(item), int(self.allowed[number]))
            hashes = SeedHashes(item).of_length(seed, 0, len(item))
            by_length.setdefault(seed, []).append((hashes, np.full(len(hashes), number, np.int32), np.arange(len(hashes), dtype=np.int32)))
        self.seeds = {}
        for seed, found in by_length.items():
            keys, owners, offsets = (np.concatenate(column) for column in zip(*found))
            order = np.argsort(keys)
            bits = min(len(keys).bit_length() + 5, 24)
            shift = np.uint64(64 - bits)
            present = np.zeros(1 << bits, bool)
            present[keys >> shift] = True
            self.seeds[seed] = keys[order], owners[order], offsets[order], present, shift
        counts = -(-self.lengths // PART)
        self.first_part = np.concatenate([[0], np.cumsum(counts)])
        self.part_starts, self.part_lengths = np.zeros((2, self.first_part[-1]), np.int64)
        self.standing = np.zeros((self.first_part[-1], 64), np.uint64)
        for number, item in enumerate(self.items):
            cuts = np.linspace(0, len(item), counts[number] + 1).astype(int)
            for part, (start, stop) in enumerate(zip(cuts[:-1], cuts[1:]), self.first_part[number]):
                self.part_starts[part], self.part_lengths[part] = start, stop - start
                bits = np.uint64(1) << np.arange(stop - start, dtype=np.uint64)
                np.bitwise_or.at(self.standing[part], _letter_class(item[start:stop]), bits)

    def places(self, letters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Items and the places where they would begin, for every seed found in ``letters``."""
        held, size = [], 0
        for pairs in self._seed_places(SeedHashes(letters)):
            held.append(pairs)
            size += len(pairs)
            if size > HITS_AT_ONCE:
                held, size, pairs = [], 0, np.unique(np.concatenate(held))
                yield pairs >> 40, (pairs & ((1 << 40) - 1)) - (1 << 39)
        if held:
            pairs = np.unique(np.concatenate(held))
            yield pairs >> 40, (pairs & ((1 << 40) - 1)) - (1 << 39)

    def _seed_places(self, hashed: SeedHashes) -> Iterator[np.ndarray]:
        """Item and place in one number each, the item in the upper bits; blocks of text stay within a core's cache."""
        for seed, (keys, owners, offsets, present, shift) in self.seeds.items():
            for start in range(0, len(hashed.sums) - seed, BLOCK):
                hashes = hashed.of_length(seed, start, start + BLOCK)
                near = np.flatnonzero(present[(hashes >> shift).view(np.int64)])
                first, last = (np.searchsorted(keys, hashes[near], side) for side in ("left", "right"))
                near, first, counts = (x[first < last] for x in (near + start, first, last - first))
                ends = np.cumsum(counts)
                total = int(counts.sum())
                for low in range(0, total, HITS_AT_ONCE):
                    number = np.arange(low, min(low + HITS_AT_ONCE, total))
                    hit = np.searchsorted(ends, number, "right")
                    row = first[hit] + number - (ends[hit] - counts[hit])
                    yield (owners[row].astype(np.int64) << 40) + (near[hit] - offsets[row] + (1 << 39))

    def possible(self, classes: np.ndarray, items: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Which items may lie at their places: the least edits of their parts, added up, are within those allowed."""
        left = self.allowed[items].copy()
        part = self.first_part[items]
        rest = np.arange(len(items))
        while len(rest):
            now = part[rest]
            left[rest] -= self._part_edits(classes, now, places[rest] + self.part_starts[now], self.allowed[items[rest]])
            part[rest] += 1
            rest = rest[(left[rest] >= 0) & (part[rest] < self.first_part[items[rest] + 1])]
        return left >= 0

    def _part_edits(self, classes: np.ndarray, parts: np.ndarray, starts: np.ndarray, shifts: np.ndarray) -> np.ndarray:
        """Least edits between each part and any stretch of the text up to ``shifts`` letters around its start.

        The same steps as in ``edits_within``, for all parts side by side.
        """
        one = np.uint64(1)
        lengths = self.part_lengths[parts]
        last_bit = (lengths - 1).astype(np.uint64)
        rises, falls = np.full(len(parts), ~np.uint64(0)), np.zeros(len(parts), np.uint64)
        edits = lengths.copy()
        best = lengths.copy()
        standing, row = self.standing.ravel(), parts * 64
        at = starts - shifts
        for _ in range(int((lengths + 2 * shifts).max())):
            equal = standing[row + classes.take(at, mode="clip")]
            diagonal = (((equal & rises) + rises) ^ rises) | equal | falls
            right_rises = falls | ~(diagonal | rises)
            right_falls = rises & diagonal
            edits += ((right_rises >> last_bit) & one).view(np.int64)
            edits -= ((right_falls >> last_bit) & one).view(np.int64)
            np.minimum(best, edits, out=best)
            right_rises <<= one
            right_falls <<= one
            rises = right_falls | ~(diagonal | right_rises)
            falls = right_rises & diagonal
            at += 1
        return best


def _whole_words(index: ItemIndex, joined: np.ndarray, items: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Which items may lie at their places without cutting a word; always true of those that may be edited."""
    fits = np.ones(len(items), bool)
    short = np.flatnonzero(index.lengths[items] < WHOLE_WORDS)
    edge = WORD_EDGE[joined]  # the last letter is a gap, and stands before the first one too
    for at in (places[short], places[short] + index.lengths[items[short]]):
        fits[short] &= edge[at - 1] | edge[at]
    return fits


def _found_in(index: ItemIndex, texts: list[np.ndarray]) -> list[tuple[int, int, int]]:
    """(text, item, edits) of the items found in ``texts``."""
    gap = np.zeros(2, np.uint16)  # no text or item has two zeros in a row, so no seed reaches over it
    joined = np.concatenate([part for text in texts for part in (text, gap)])
    begins = np.concatenate([[0], np.cumsum([len(t) + len(gap) for t in texts])])
    classes = _letter_class(joined)
    stretches: dict[tuple[int, int], list[tuple[int, int]]] = {}
    for items, places in index.places(joined):
        fits = _whole_words(index, joined, items, places)
        items, places = items[fits], places[fits]
        order = np.argsort(index.allowed[items], kind="stable")  # parts with as many steps go together
        for rows in np.split(order, range(PLACES_AT_ONCE, len(order), PLACES_AT_ONCE)):
            rows = rows[index.possible(classes, items[rows], places[rows])]
            for item, place in zip(items[rows].tolist(), places[rows].tolist()):
                reach = int(index.allowed[item])
                low, high = place - reach, place + int(index.lengths[item]) + reach
                # A seed at the edge of a text can place the item partly outside it, in one or the other neighbour.
                first, last = (int(np.searchsorted(begins, max(x, 0), "right")) - 1 for x in (low, high - 1))
                for text in range(first, min(last, len(texts) - 1) + 1):
                    start, stop = int(begins[text]), int(begins[text]) + len(texts[text])
                    if max(low, start) < min(high, stop):
                        stretches.setdefault((text, item), []).append((max(low, start), min(high, stop)))
    found = []
    for (text, item), ranges in stretches.items():
        letters, joint = index.items[item], []
        for low, high in sorted(ranges):
            if joint and low <= joint[-1][1]:
                joint[-1][1] = max(high, joint[-1][1])
            else:
                joint.append([low, high])
        arounds = [joined[low:high] for low, high in joint]
        exact = any(letters.tobytes() in around.tobytes() for around in arounds)
        edits = 0 if exact else min(edits_within(letters, around) for around in arounds)
        if edits <= index.allowed[item]:
            found.append((text, item, edits))
    return found


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, max_edits: float = 0.2) -> DataFrame:
    """``doc_id``, ``item_id``, ``edits`` and ``item_letters`` for each item found in each document.

    An item is found where some stretch of the whole text is within
    ``max_edits`` edits per letter of it, ignoring case, punctuation and white
    space. Items of fewer than 16 letters are found only unchanged and as whole
    words. Items and texts without a letter or digit match nothing. Of copies with as many edits as allowed, at least 95% are
    found, and more of those with fewer; exact copies always are. Repeated documents and items are reported each. The
    benchmark is taken in blocks of 20,000 items, each against all documents.
    Other columns are ignored; an empty table gives no rows.
    """
    rows = with_text(docs)
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, item_id BIGINT, edits INT, item_letters INT"

    def search(index: ItemIndex) -> DataFrame:
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, held, size = [], [], 0
                names = batch.column(0).to_pylist()
                for number, text in enumerate(batch.column(1)):
                    letters = plain_letters(text.as_py())
                    if len(letters):
                        ids.append(names[number])
                        held.append(letters)
                        size += len(letters)
                    if held and (size > CHARACTERS_AT_ONCE or number == batch.num_rows - 1):
                        found = [(ids[t], index.ids[i], edits, len(index.items[i])) for t, i, edits in _found_in(index, held)]
                        ids, held, size = [], [], 0
                        if found:
                            kinds = (batch.schema[0].type, pa.int64(), pa.int32(), pa.int32())
                            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names=["doc_id", "item_id", "edits", "item_letters"])

        return rows.mapInArrow(scan, schema)

    found = docs.sparkSession.createDataFrame([], schema)
    ids, items = [], []
    for row in benchmark.select(F.col("item_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).toLocalIterator():
        letters = plain_letters(row["text"])
        if len(letters):
            ids.append(row["item_id"])
            items.append(letters)
        if len(items) == ITEMS_AT_ONCE:
            found = found.unionByName(search(ItemIndex(ids, items, max_edits)))
            ids, items = [], []
    return found.unionByName(search(ItemIndex(ids, items, max_edits))) if items else found


def contaminated_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that stands in a document, exactly or with small changes."""
    docs, benchmark = (spark.read.parquet(table_path(data_dir, name)) for name in ("documents", "benchmark"))
    return find_benchmark_items(docs, benchmark)
