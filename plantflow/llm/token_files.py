"""Token ids of a corpus as wavelet matrices: one compressed file per shard.

A wavelet matrix keeps one bit-plane per id bit. Each plane takes the ids in
the order that a stable partition by the bit above it left them in, so a
token's position can be followed through the planes by counting bits. One
stored shard thus answers three questions without being unpacked: which
token stands at a place, how often a token occurs before a place, and where
its n-th occurrence is.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantflow.llm.common import read_documents, shuffle_parts, tokenizer_file, with_text
from plantflow.llm.word_encoding import shared_encoder
from plantflow.sources.tables import run_folder

SHARD_TOKENS = 4_000_000
SHARD = "part INT, shard INT, n_tokens BIGINT, doc_ids BINARY, doc_tokens BINARY, planes ARRAY<BINARY>"


class WaveletMatrix:
    """Access, rank and select over a sequence of unsigned integers."""

    def __init__(self, planes: list[bytes], size: int):
        self.size = size
        self.planes = planes  # highest bit first
        self._ones: list[np.ndarray] = []

    @classmethod
    def build(cls, values: np.ndarray) -> WaveletMatrix:
        bits = int(np.max(values)).bit_length() if len(values) else 0
        planes, rest = [], np.asarray(values, np.uint16 if bits <= 16 else np.uint32)
        for bit in reversed(range(bits)):
            ones = rest & rest.dtype.type(1 << bit) != 0
            planes.append(np.packbits(ones).tobytes())
            zeros = len(rest) - int(np.count_nonzero(ones))
            parted = np.empty_like(rest)
            np.compress(~ones, rest, out=parted[:zeros])
            np.compress(ones, rest, out=parted[zeros:])
            rest = parted
        return cls(planes, len(values))

    def _bits(self, plane: int) -> np.ndarray:
        return np.unpackbits(np.frombuffer(self.planes[plane], np.uint8), count=self.size).view(bool)

    def values(self) -> np.ndarray:
        """The whole sequence, by undoing the partitions from the lowest plane up."""
        out = np.zeros(self.size, np.uint32)
        for level in reversed(range(len(self.planes))):
            ones = self._bits(level)
            zeros = self.size - int(np.count_nonzero(ones))
            before = np.empty_like(out)
            before[~ones] = out[:zeros]
            before[ones] = out[zeros:] | np.uint32(1 << (len(self.planes) - 1 - level))
            out = before
        return out

    def _counts(self, level: int) -> np.ndarray:
        """Set bits before each byte of a plane, and in all of it."""
        if not self._ones:
            for plane in self.planes:
                per_byte = np.bitwise_count(np.frombuffer(plane, np.uint8)).astype(np.int64)
                self._ones.append(np.concatenate([[0], np.cumsum(per_byte)]))
        return self._ones[level]

    def _rank1(self, level: int, end: int) -> int:
        byte, bits = divmod(end, 8)
        partial = self.planes[level][byte] >> (8 - bits) if bits else 0
        return int(self._counts(level)[byte]) + partial.bit_count()

    def access(self, index: int) -> int:
        """The value at ``index``."""
        if not 0 <= index < self.size:
            raise IndexError(index)
        value = 0
        for level, plane in enumerate(self.planes):
            bit = plane[index // 8] >> (7 - index % 8) & 1
            before = self._rank1(level, index)
            index = self.size - int(self._counts(level)[-1]) + before if bit else index - before
            value = value << 1 | bit
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        start = 0
        for level in range(len(self.planes)):
            first, last = self._rank1(level, start), self._rank1(level, end)
            if value >> (len(self.planes) - 1 - level) & 1:
                zeros = self.size - int(self._counts(level)[-1])
                start, end = zeros + first, zeros + last
            else:
                start, end = start - first, end - last
        return start, end

    def rank(self, value: int, end: int) -> int:
        """How often ``value`` occurs before position ``end``."""
        if value >> len(self.planes):
            return 0
        start, stop = self._range(value, end)
        return stop - start

    def select(self, value: int, nth: int) -> int:
        """Position of the ``nth`` occurrence of ``value``, from 0."""
        if not 0 <= nth < self.rank(value, self.size):
            raise IndexError(nth)
        low, high = 0, self.size  # least end with more than nth occurrences before it
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if self.rank(value, middle) > nth else (middle + 1, high)
        return low - 1


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode whole texts and write their ids, each text closed by ``end_id``, in ascending ``doc_id`` order.

    A shard is one Parquet file with one row: the ids of its documents, their
    lengths, and the bit-planes. A shard closes once it holds ``shard_tokens``
    ids; documents are never split between shards. A null text is an empty
    one (only the end id); rows with a null id come first; rows that share an
    id stay separate. An empty table gives no shard.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = shared_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        part, shard = TaskContext.get().partitionId(), 0
        ids, lengths, parts, held = [], [], [], 0

        def row() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.frombuffer(b"".join(parts), "<u4"))
            missing = np.array([i is None for i in ids])
            known = np.array([i or 0 for i in ids], "<i8").tobytes() + np.packbits(missing).tobytes()
            columns = [[part], [shard], [held], [known], [np.array(lengths, "<i8").tobytes()], [matrix.planes]]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.binary())]
            names = ["part", "shard", "n_tokens", "doc_ids", "doc_tokens", "planes"]
            return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                parts.append(encoder.encode(text.as_py()) + end)
                ids.append(doc_id)
                lengths.append(len(parts[-1]) // 4)
                held += lengths[-1]
                if held >= shard_tokens:
                    yield row()
                    shard += 1
                    ids, lengths, parts, held = [], [], [], 0
        if ids:
            yield row()

    ordered = with_text(docs).withColumn("doc_id", F.col("doc_id").cast("long"))
    ordered = ordered.repartitionByRange(shuffle_parts(docs.sparkSession), "doc_id").sortWithinPartitions("doc_id")
    shards = ordered.mapInArrow(encode, SHARD)
    shards.write.option("compression", "zstd").option("maxRecordsPerFile", 1).parquet(path)


def read_token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Per document, from the files alone: ``start``, ``n_tokens`` and ``ids_crc32`` of its ids."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                lengths = np.frombuffer(shard["doc_tokens"], "<i8")
                n = len(lengths)
                ids = np.frombuffer(shard["doc_ids"][: 8 * n], "<i8")
                missing = np.unpackbits(np.frombuffer(shard["doc_ids"][8 * n :], np.uint8), count=n).view(bool)
                ends = np.cumsum(lengths)
                data = memoryview(WaveletMatrix(shard["planes"], shard["n_tokens"]).values().astype("<u4")).cast("B")
                sums = [zlib.crc32(data[4 * (e - k) : 4 * e]) for e, k in zip(ends.tolist(), lengths.tolist())]
                place = [pa.array(np.full(n, shard[k]), pa.int32()) for k in ("part", "shard")]
                yield pa.record_batch(
                    [*place, pa.array(ids, mask=missing), pa.array(ends - lengths), pa.array(lengths), pa.array(sums, pa.int64())],
                    names=["part", "shard", "doc_id", "first", "n_tokens", "ids_crc32"],
                )

    shards = spark.read.schema(SHARD).parquet(path)
    found = shards.mapInArrow(digest, "part INT, shard INT, doc_id BIGINT, first BIGINT, n_tokens BIGINT, ids_crc32 BIGINT")
    # One narrow row per shard, so one task can sum them up.
    earlier = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shards.select("part", "shard", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("offset"))
    start = (F.col("first") + F.col("offset")).alias("start")
    return found.join(offsets, ["part", "shard"]).select("doc_id", start, "n_tokens", "ids_crc32")


def token_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and return each document's place, length and checksum read back from them."""
    path = run_folder(spark, "token-files")
    write_token_files(read_documents(spark, data_dir), path, tokenizer_file("byte_bpe_50k.json"))
    return read_token_digests(spark, path)
