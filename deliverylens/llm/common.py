"""Shared helpers: working tables, Arrow mapping, word splitting and hashing."""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

#: Rows of one Arrow batch that are handled at a time, to bound memory with long texts.
SLICE_ROWS = 500


def work_folder(spark: SparkSession) -> str:
    """A new folder for working tables under the shared ``spark.checkpoint.dir``.

    Where the setting is absent a temporary folder serves, but only on a local
    master; on a cluster executors could not read each other's files there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="llm-")
        spark.conf.set("spark.checkpoint.dir", root)
    return f"{root.rstrip('/')}/llm/{uuid.uuid4().hex}"


def saved(df: DataFrame) -> DataFrame:
    """``df`` written as a Parquet table in the shared folder and read back.

    Later steps then start from the table: lost executors cost no recomputation
    of what came before.
    """
    path = work_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_slices(df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch | None]], schema: str, rows: int = SLICE_ROWS) -> DataFrame:
    """Apply a function to small slices of rows; ``make`` builds it once per task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = make()
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                out = step(batch.slice(at, rows))
                if out is not None:
                    yield out

    return df.mapInArrow(run, schema)


def size_slices(texts: pa.Array, size: int) -> Iterator[pa.Array]:
    """Neighbouring texts of about ``size`` bytes together, or one longer text."""
    at, held = 0, 0
    for k, length in enumerate(pc.fill_null(pc.binary_length(texts), 0).to_pylist()):
        if held and held + length > size:
            yield texts[at:k]
            at, held = k, 0
        held += length
    if at < len(texts):
        yield texts[at:]


def per_worker(key: tuple, make: Callable[[], object]) -> object:
    """An object that a Python worker's tasks of one stage share; the next stage's first use frees it."""
    task = TaskContext.get()
    stage = task.stageId() if task else None
    held, store = vars(sys).get("_llm_worker_objects", (None, None))
    if store is None or held != stage:
        store = {}
        vars(sys)["_llm_worker_objects"] = stage, store
    if key not in store:
        store[key] = make()
    return store[key]


#: Maps A-Z to a-z and every other ASCII character that is no letter or digit to a space.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def alnum_words(text: str | None) -> list[bytes]:
    """UTF-8 words of ASCII letters, digits and all non-ASCII characters; A-Z lower-cased."""
    return (text or "").encode().translate(WORD_BYTES).split()


def spaced_words(text: str | None) -> list[bytes]:
    """UTF-8 words between ASCII white space; A-Z lower-cased."""
    return (text or "").encode().lower().split()


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _odd_numbers(n: int, seed: int) -> np.ndarray:
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)) | np.uint64(1)


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word of a text whose words are separated by spaces.

    All words are hashed at once: each byte is multiplied by a random odd number
    that depends on its place in the word, and the products of a word are added.
    """
    data = np.frombuffer(text, np.uint8)
    inside = data != 32
    edge = np.diff(inside.view(np.int8), prepend=np.int8(0), append=np.int8(0))
    start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    if not len(start):
        return np.empty(0, np.uint64)
    length = end - start
    letters = data[inside].astype(np.uint64)
    first = np.cumsum(length) - length
    place = np.arange(len(letters)) - np.repeat(first, length)
    most = int(length.max())
    factors = per_worker(("factors", most.bit_length()), lambda: _odd_numbers(1 << most.bit_length(), 7))
    return mix(np.add.reduceat((letters + np.uint64(1)) * factors[place], first) + length.astype(np.uint64))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; a shorter text is one run."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for k, factor in enumerate(_odd_numbers(size, 99)):
        total += words[k : k + len(total)] * factor
    return np.unique(mix(total))
