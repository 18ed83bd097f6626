"""Token ids stored as wavelet matrices.

A corpus becomes shards of whole documents in document order.  Each shard is one
compressed binary value that answers, without being unpacked in full: the token
at a place, how often a token occurs before a place, and where its n-th
occurrence is.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import work_folder
from .tokens import id_encoder

MAGIC = b"WVMX"
#: Bits between two stored counts of ones.
BLOCK = 512
#: A shard ends with the document that brings it to this many tokens.
SHARD_TOKENS = 1 << 20

SHARD_SCHEMA = "part INT, shard INT, part_start BIGINT, n_tokens BIGINT, doc_ids ARRAY<BIGINT>, lengths ARRAY<BIGINT>, matrix BINARY"


class WaveletMatrix:
    """Bit planes of a sequence, highest bit first, each with counts of ones for rank and select.

    Below each plane the sequence is ordered stably by that plane's bit.
    """

    def __init__(self, n: int, planes: list[np.ndarray]):
        self.n, self.planes = n, planes
        self.ones = []
        for plane in planes:
            counts = np.bitwise_count(plane.view(np.uint64)).reshape(-1, BLOCK // 64).sum(1, dtype=np.int64)
            self.ones.append(np.concatenate([[0], np.cumsum(counts)]))

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        width = max(1, int(ids.max()).bit_length()) if len(ids) else 1
        rest = ids.astype(np.uint16 if width <= 16 else np.uint32)
        size = -(-len(ids) // BLOCK) * BLOCK // 8
        planes = []
        for k in range(width - 1, -1, -1):
            bit = (rest >> rest.dtype.type(k) & rest.dtype.type(1)).astype(bool)
            plane = np.zeros(size, np.uint8)
            packed = np.packbits(bit, bitorder="little")
            plane[: len(packed)] = packed
            planes.append(plane)
            rest = np.concatenate([rest.take(np.flatnonzero(~bit)), rest.take(np.flatnonzero(bit))])
        return cls(len(ids), planes)

    def to_bytes(self) -> bytes:
        return MAGIC + struct.pack("<QB", self.n, len(self.planes)) + b"".join(p.tobytes() for p in self.planes)

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        if data[:4] != MAGIC:
            raise ValueError("not a wavelet matrix")
        n, width = struct.unpack_from("<QB", data, 4)
        bits = np.frombuffer(data, np.uint8, offset=13).reshape(width, -1)
        return cls(n, [np.ascontiguousarray(b) for b in bits])

    def _rank(self, level: int, at: int) -> int:
        """Ones among the first ``at`` bits of a plane."""
        block = at // BLOCK
        part = self.planes[level][block * BLOCK // 8 : -(-at // 8)]
        return int(self.ones[level][block]) + int(np.unpackbits(part, bitorder="little")[: at - block * BLOCK].sum())

    def _zeros(self, level: int) -> int:
        return self.n - int(self.ones[level][-1])

    def __getitem__(self, at: int) -> int:
        if not 0 <= at < self.n:
            raise IndexError(at)
        value = 0
        for level in range(len(self.planes)):
            ones = self._rank(level, at)
            bit = int(self._rank(level, at + 1) - ones)
            value = value << 1 | bit
            at = self._zeros(level) + ones if bit else at - ones
        return value

    def _narrow(self, token: int, end: int) -> tuple[int, int]:
        """Where the token's occurrences before ``end`` lie below the last plane."""
        begin = 0
        for level in range(len(self.planes)):
            a, b = self._rank(level, begin), self._rank(level, end)
            if token >> (len(self.planes) - 1 - level) & 1:
                begin, end = self._zeros(level) + a, self._zeros(level) + b
            else:
                begin, end = begin - a, end - b
        return begin, end

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of a token before ``end``."""
        if token >> len(self.planes):
            return 0
        begin, stop = self._narrow(token, self.n if end is None else end)
        return stop - begin

    def find(self, token: int, nth: int) -> int:
        """Place of the token's ``nth`` occurrence, from 0; IndexError if there are fewer."""
        if not 0 <= nth < self.count(token):
            raise IndexError(nth)
        at = self._narrow(token, self.n)[0] + nth
        for level in range(len(self.planes) - 1, -1, -1):
            bit = token >> (len(self.planes) - 1 - level) & 1
            at = self._select(level, bit, at - self._zeros(level) if bit else at)
        return at

    def _select(self, level: int, bit: int, nth: int) -> int:
        ones = self.ones[level]
        before = ones if bit else np.arange(len(ones)) * BLOCK - ones
        block = int(np.searchsorted(before, nth, "right")) - 1
        bits = np.unpackbits(self.planes[level][block * BLOCK // 8 : (block + 1) * BLOCK // 8], bitorder="little")
        return block * BLOCK + int(np.flatnonzero(bits == bit)[nth - int(before[block])])

    def to_array(self) -> np.ndarray:
        """The whole sequence, rebuilt plane by plane from the last."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        rest = np.zeros(self.n, kind)
        for k, plane in enumerate(reversed(self.planes)):
            bit = np.unpackbits(plane, count=self.n, bitorder="little").astype(bool)
            above, ones = np.empty(self.n, kind), np.flatnonzero(bit)
            zeros = self.n - len(ones)
            above[np.flatnonzero(~bit)] = rest[:zeros]
            above[ones] = rest[zeros:] | kind(1 << k)
            rest = above
        return rest


def write_shards(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1, shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode ``docs`` (doc_id, text) and write them as wavelet shards, in ascending doc_id order.

    Each text is followed by ``end_id``; a null text is an empty one.  A null
    doc_id sorts first; equal ones are ordered by text.  An empty table gives no
    shards.  Other columns are ignored.
    """
    ordered = (
        docs.select("doc_id", "text")
        .repartitionByRange(F.col("doc_id").asc_nulls_first(), F.xxhash64("text"))
        .sortWithinPartitions(F.col("doc_id").asc_nulls_first(), F.xxhash64("text"))
        .select(F.spark_partition_id().alias("part"), "doc_id", "text")
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, end = id_encoder(tokenizer, control_ids=True), struct.pack("<I", end_id)
        part, shard, start, size = 0, 0, 0, 0
        docs, texts, lengths = [], [], []

        def flush() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.frombuffer(b"".join(texts), "<u4")).to_bytes()
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            row = [part, shard, start, size, docs, lengths, matrix]
            names = ["part", "shard", "part_start", "n_tokens", "doc_ids", "lengths", "matrix"]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names)

        for batch in batches:
            for at in range(batch.num_rows):
                part = batch.column(0)[at].as_py()
                data = ids_of(batch.column(2)[at].as_py()) + end
                docs.append(batch.column(1)[at].as_py())
                texts.append(data)
                lengths.append(len(data) // 4)
                size += lengths[-1]
                if size >= shard_tokens:
                    yield flush()
                    shard, start, size, docs, texts, lengths = shard + 1, start + size, 0, [], [], []
        if docs:
            yield flush()

    ordered.mapInArrow(encode, SHARD_SCHEMA).write.option("compression", "zstd").parquet(folder)


def read_documents(shards: DataFrame) -> DataFrame:
    """Per document of the shards: doc_id, start (ids of all documents before it), n_tokens and the ids' CRC-32."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, start, docs, lengths, matrix in zip(*(batch.column(k) for k in range(5))):
                ids = WaveletMatrix.from_bytes(matrix.as_py()).to_array().astype("<u4")
                ends = np.cumsum(lengths.as_py())
                begins = np.concatenate([[0], ends[:-1]]).astype(np.int64)
                crcs = [zlib.crc32(ids[a:b]) for a, b in zip(begins, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.as_py()] * len(ends), pa.int32()), docs.values, pa.array(begins + start.as_py()), lengths.values, pa.array(crcs, pa.int64())],
                    ["part", "doc_id", "in_part", "n_tokens", "ids_crc32"],
                )

    found = shards.select("part", "part_start", "doc_ids", "lengths", "matrix").mapInArrow(
        decode, "part INT, doc_id BIGINT, in_part BIGINT, n_tokens BIGINT, ids_crc32 BIGINT"
    )
    # One row per partition that wrote shards, so the running sum is over few rows.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        shards.groupBy("part")
        .agg(F.sum("n_tokens").alias("n"))
        .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    )
    return found.join(offsets, "part").select(
        "doc_id", (F.col("offset") + F.col("in_part")).alias("start"), "n_tokens", "ids_crc32"
    )


def token_archive(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write ``docs`` as wavelet shards in the shared folder and describe each document from the files read back."""
    folder = work_folder(docs.sparkSession)
    write_shards(docs, folder, tokenizer)
    return read_documents(docs.sparkSession.read.schema(SHARD_SCHEMA).parquet(folder))
