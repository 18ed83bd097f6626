"""Conversations as token sequences with loss masks."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import per_worker, saved
from .tokens import id_encoder

#: Marks of the template.  Their ids follow the vocabulary's, so no text encodes to them.
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
MARKS = (TURN, TEXT, END)


def escape(text: str) -> str:
    """Break up control strings: each "<|" gets a backslash inside, and one more if it had some."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _tokenizer(path: str):
    from tokenizers import Tokenizer

    return per_worker(("tokenizer", path), lambda: Tokenizer.from_file(path))


def rows_with(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """Rows whose conv_id is among ``conversations``; null is one like any other."""
    wanted = conversations.select(F.col("conv_id").alias("_wanted"))
    return rows.join(wanted, F.col("conv_id").eqNullSafe(F.col("_wanted")), "left_semi")


TURNS = "conv_id BIGINT, place BIGINT, ids BINARY, mask BINARY"


def format_conversations(rows: DataFrame, tokenizer: str, trained_role: str = "assistant") -> DataFrame:
    """Token ids and loss mask of each turn of ``rows`` (conv_id, turn, role, text).

    Returns conv_id, place (from 0, in order of turn), ids (little-endian 32-bit)
    and mask (a byte for each id); a conversation's sequence is its turns' ids
    joined in order.  Role and text are encoded by themselves and reserved ids put
    between them: turn mark, role, text mark, text, end mark.  The mask covers the
    text of ``trained_role``.  Null text or role is empty; a null turn comes first
    and equal turns are ordered by role, then text.  Turns are dealt by range and
    streamed, so a long conversation spreads over tasks, none of which holds more
    than one batch.  The result is a written table.
    """
    order = [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "role", "text")]
    dealt = rows.select("conv_id", "turn", "role", "text").repartitionByRange(*order[:2]).sortWithinPartitions(*order)

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, first = id_encoder(tokenizer), _tokenizer(tokenizer).get_vocab_size()
        marks = [np.array([first + k], "<u4") for k in range(len(MARKS))]
        now, place, part = object(), 0, TaskContext.get().partitionId()
        for batch in batches:
            places, ids, masks = [], [], []
            for conv, role, text in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), batch.column(3)):
                now, place = conv, place + 1 if conv == now else 0
                role_ids, text_ids = (np.frombuffer(encode(escape(x or "")), "<u4") for x in (role, text.as_py()))
                sequence = np.concatenate([marks[0], role_ids, marks[1], text_ids, marks[2]])
                # The mask opens after the text mark and closes at the end mark.
                change = np.zeros(len(sequence), np.int8)
                if role == trained_role and len(text_ids):
                    change[len(role_ids) + 2] += 1
                    change[-1] -= 1
                places.append(place)
                ids.append(sequence.tobytes())
                masks.append(np.cumsum(change, dtype=np.int8).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(places, pa.int64()), pa.array(ids, pa.binary()), pa.array(masks, pa.binary()), pa.array([part] * len(ids), pa.int32())], ["conv_id", "place", "ids", "mask", "part"])

    turns = saved(dealt.mapInArrow(assemble, TURNS + ", part INT"))
    # Only the last conversation of a part can go on in the next one, so there are fewer such rows than parts.
    parts = turns.groupBy("conv_id", "part").agg(F.count("*").alias("turns"))
    divided = parts.groupBy("conv_id").agg(F.count("*").alias("n")).where("n > 1").select("conv_id")
    earlier = F.sum("turns").over(Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    before = rows_with(parts, divided).select(F.col("conv_id").alias("_conv"), F.col("part").alias("_part"), earlier.alias("_before")).where("_before > 0")
    continued = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("part") == F.col("_part"))
    return turns.join(F.broadcast(before), continued, "left").select("conv_id", (F.col("place") + F.coalesce("_before", F.lit(0))).alias("place"), "ids", "mask")


def read_turn(ids: np.ndarray, mask: np.ndarray, tokenizer) -> tuple[str, str, str, str]:
    """Role, text, text under the loss mask and the turn as formatted text."""
    first = tokenizer.get_vocab_size()
    text_mark = int(np.flatnonzero(ids == first + 1)[0])
    decode = lambda part: tokenizer.decode(part.tolist(), skip_special_tokens=False)
    role, text = decode(ids[1:text_mark]), decode(ids[text_mark + 1 : -1])
    masked = mask.astype(bool)
    under = text if masked[text_mark + 1 : -1].all() and masked.sum() == len(ids) - text_mark - 2 else decode(ids[masked & (ids < first)])
    return unescape(role), unescape(text), unescape(under), f"{TURN}{role}{TEXT}{text}{END}"


def conversation_digests(turns: DataFrame, tokenizer: str) -> DataFrame:
    """What formatted ``turns`` hold, read back from their ids and masks.

    Returns per conversation: conv_id, n_turns, turns_sha256 (of role, newline,
    text and newline of each turn), loss_chars and loss_sha256 (length and digest
    of the text under the mask) and formatted_chars.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _tokenizer(tokenizer)
        for batch in batches:
            found = [read_turn(np.frombuffer(ids.as_py(), "<u4"), np.frombuffer(mask.as_py(), np.int8), reader) for ids, mask in zip(batch.column(2), batch.column(3))]
            said = pa.array([f"{role}\n{text}\n" for role, text, _, _ in found], pa.string())
            under, sizes = pa.array([f[2] for f in found], pa.string()), pa.array([len(f[3]) for f in found], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), said, under, sizes], ["conv_id", "place", "said", "under", "size"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        table = lambda done: pa.RecordBatch.from_arrays([pa.array([d[k] for d in done], kind) for k, kind in enumerate(kinds)], names)
        close = lambda s: (s[0], s[1], s[2].hexdigest(), s[3], s[4].hexdigest(), s[5])
        state = None
        for batch in batches:
            done = []
            for conv, said, under, size in zip(*(batch.column(k).to_pylist() for k in (0, 2, 3, 4))):
                if state is None or state[0] != conv:
                    if state:
                        done.append(close(state))
                    state = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                state[1] += 1
                state[2].update(said.encode())
                state[3] += len(under)
                state[4].update(under.encode())
                state[5] += size
            yield table(done)
        if state:
            yield table([close(state)])

    turns_read = turns.mapInArrow(read, "conv_id BIGINT, place BIGINT, said STRING, under STRING, size BIGINT")
    dealt = turns_read.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return dealt.mapInArrow(digest, "conv_id BIGINT, n_turns BIGINT, turns_sha256 STRING, loss_chars BIGINT, loss_sha256 STRING, formatted_chars BIGINT")


def formatted_conversations(rows: DataFrame, tokenizer: str) -> DataFrame:
    """Format ``rows``, write the token table, and describe each conversation read back from it."""
    return conversation_digests(format_conversations(rows, tokenizer), tokenizer)
