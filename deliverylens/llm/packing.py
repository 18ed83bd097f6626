"""Packing documents into training sequences by the sum-of-squares rule."""

from __future__ import annotations

import struct

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import map_slices, saved
from .tokens import id_encoder

#: Pieces that one task packs together.  Each group leaves at most a few sequences part-filled.
GROUP_PIECES = 100_000


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece.

    Pieces are placed from the longest to the shortest.  Each goes where the sum,
    over all gaps, of the squared number of open bins with that gap becomes
    smallest: into an open bin or into a new one.  Ties take the smallest gap.
    """
    n = np.zeros(capacity + 1, np.int64)  # open bins by gap; full bins aren't counted
    bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    bin_of, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    made = 0
    for item in np.argsort(-lengths, kind="stable"):
        size = int(lengths[item])
        change = n[: capacity + 1 - size] - n[size:]  # half the change of the sum, less one
        change[0] = -n[size] - 1 if size < capacity else 0  # a bin that becomes full leaves the sum
        change[n[size:] == 0] = np.iinfo(np.int64).max
        best = int(change.argmin())
        gap = best + size
        # A new bin adds 2 n + 1; moving an open one changes the sum by 2 (change + 1).
        if not n[gap] or 2 * int(change[best]) + 2 > 2 * int(n[capacity - size]) + 1:
            gap, where = capacity, made
            made += 1
        else:
            where = bins[gap].pop()
            n[gap] -= 1
        bin_of[item], offset[item] = where, capacity - gap
        if gap > size:
            bins[gap - size].append(where)
            n[gap - size] += 1
    return bin_of, offset


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Token pieces of ``docs`` (doc_id, text): piece_key, doc_id, piece, start, length, ids.

    Every text, null being empty, ends with ``end_id``.  A document longer than
    ``capacity`` is cut into pieces of that length, of which the first may be
    shorter.  ``ids`` holds little-endian 32-bit numbers.  The result is a written
    table.
    """
    schema = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"

    def make():
        ids_of, end = id_encoder(tokenizer, control_ids=True), struct.pack("<I", end_id)

        def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = ids_of(text.as_py()) + end
                n = len(data) // 4
                first = n % capacity or capacity
                for piece, stop in enumerate(range(first, n + 1, capacity)):
                    start = max(0, stop - capacity) if piece else 0
                    rows.append((doc, piece, start, stop - start, data[4 * start : 4 * stop]))
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))], ["doc_id", "piece", "start", "length", "ids"])

        return cut

    pieces = map_slices(docs.select("doc_id", "text"), make, schema)
    return saved(pieces.select(F.monotonically_increasing_id().alias("piece_key"), "*"))


def pack(pieces: DataFrame, capacity: int = 2048, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """A place for each piece (piece_key, length): piece_key, sequence_id, offset.

    Pieces are dealt evenly into groups, each packed by one task; the number of
    groups follows the number of pieces.  Offsets leave no gap in a sequence.
    """
    groups = max(1, -(-pieces.count() // group_pieces))
    dealt = pieces.select("piece_key", "length", F.pmod(F.xxhash64("piece_key"), F.lit(groups)).alias("pack_group"))

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("piece_key")
        where, offset = sum_of_squares(group["length"].to_numpy(), capacity)
        return pd.DataFrame({"piece_key": group["piece_key"], "sequence_id": where * groups + group["pack_group"], "offset": offset})

    return dealt.groupBy("pack_group").applyInPandas(place, "piece_key BIGINT, sequence_id BIGINT, offset BIGINT")


def packed_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, keep_ids: bool = False) -> DataFrame:
    """Every piece of ``docs`` with its place: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    With ``keep_ids`` each piece also has its ``ids``, as little-endian 32-bit
    numbers; joined by offset they are the training sequences.

    An empty table gives no rows; repeated rows are packed as often as they occur.
    """
    pieces = token_pieces(docs, tokenizer, capacity)
    places = pack(pieces.select("piece_key", "length"), capacity)
    ids = ["ids"] if keep_ids else []
    described = pieces.select("piece_key", "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), *ids)
    return described.join(places, "piece_key").select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", *ids)


def sequences(packed: DataFrame) -> DataFrame:
    """The training sequences of packed documents with their ids: sequence_id and the joined ids of its pieces in order."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(ordered.alias("parts"))
        .select("sequence_id", F.aggregate("parts", F.lit(b""), lambda a, p: F.concat(a, p["ids"])).alias("ids"))
    )
