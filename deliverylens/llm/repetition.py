"""Stretches of text that repeat the same words again and again, and texts without the repetition."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import map_slices, size_slices
from .recompression import Grammar

#: A run repeats its period at least so many times, and has at least so many words.
LEAST_TIMES, LEAST_WORDS = 4, 6

#: Bytes of text whose grammar is built at once, and candidates that are looked up at once.
SLICE_BYTES, CANDIDATES = 2_000_000, 1_000_000


def _candidates(begins: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods such that every run with its period covers one of the places and the place a period later.

    A run of period q has at least 4 q words, so in 3 q neighbouring places each
    word equals that q later; one of them lies on the grid of every 3 q-th word.
    """
    longest = np.where(lengths >= LEAST_WORDS, lengths // LEAST_TIMES, 0)
    text = np.repeat(np.arange(len(lengths)), longest)
    period = np.arange(len(text)) - np.repeat(np.cumsum(longest) - longest, longest) + 1
    step = (LEAST_TIMES - 1) * period
    places = (lengths[text] - 1 - period) // step + 1
    done = np.cumsum(places)
    at = 0
    while at < len(text):
        end = max(at + 1, int(np.searchsorted(done, (done[at - 1] if at else 0) + CANDIDATES, "right")))
        n = places[at:end]
        k = np.arange(int(n.sum())) - np.repeat(np.cumsum(n) - n, n)
        yield np.repeat(begins[text[at:end]], n) + k * np.repeat(step[at:end], n), np.repeat(period[at:end], n)
        at = end


def runs_of(texts: list[list[bytes]]) -> list[np.ndarray]:
    """Of each text, given as words, its runs as rows of start, length and period, by start, then period.

    A run is a stretch with a smallest period q of at least max(6, 4 q) words
    that no neighbouring word extends with that period.
    """
    lengths = np.array([len(words) for words in texts], np.int64)
    begins = np.cumsum(lengths + 1) - lengths  # a number of its own stands before each text and after the last
    number = defaultdict(count(len(texts) + 1).__next__)
    sequence = np.empty(int(lengths.sum()) + len(texts) + 1, np.int64)
    for k, words in enumerate(texts):
        sequence[begins[k] - 1] = k
        sequence[begins[k] : begins[k] + len(words)] = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    sequence[-1] = len(texts)
    found = [np.empty((3, 0), np.int64)]
    ahead = back = None
    for place, period in _candidates(begins, lengths):
        some = np.flatnonzero(sequence[place] == sequence[place + period])
        if not len(some):
            continue
        ahead, back = ahead or Grammar(sequence), back or Grammar(sequence[::-1])
        place, period = place[some], period[some]
        after = ahead.common_extension(place, place + period)
        before = back.common_extension(len(sequence) - place, len(sequence) - place - period)
        length = before + after + period
        long = length >= np.maximum(LEAST_WORDS, LEAST_TIMES * period)
        found.append(np.stack([(place - before)[long], length[long], period[long]]))
    start, length, period = np.concatenate(found, 1)
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    # A stretch is found once with each multiple of its smallest period; the smallest comes first.
    new = np.append(True, (start[1:] != start[:-1]) | (length[1:] != length[:-1]))[: len(start)]
    rows = np.stack([start, length, period], 1)[new]
    rows = rows[np.lexsort((rows[:, 2], rows[:, 0]))]
    cuts = np.searchsorted(rows[:, 0], begins)
    rows[:, 0] -= begins[np.searchsorted(begins, rows[:, 0], "right") - 1]
    return np.split(rows, cuts[1:])


def once(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words without those that a run repeats after its first period."""
    if not len(runs):
        return words
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return [words[k] for k in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]


RUN = "STRUCT<start: BIGINT, length: BIGINT, period: BIGINT>"


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """Runs of every row of ``docs`` (doc_id, text), and its text without repetition.

    Returns doc_id, runs (start as word number from 0, length in words and
    period; by start, then period) and collapsed: the words of the text, joined
    by one space, without those that a run repeats after its first period.
    Words stand between ASCII white space and are compared exactly.  Every row
    gives one row, repeated rows and null ids too.  Texts that are null or hold
    no word have no runs and an empty collapsed text.  Other columns are ignored.
    """

    def make():
        def find(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts, runs, kept = batch.column(1).cast(pa.binary()), [], []
            for part in size_slices(texts, SLICE_BYTES):
                words = [(text.as_py() or b"").split() for text in part]
                for found, own in zip(runs_of(words), words):
                    runs.append(found)
                    kept.append(b" ".join(once(own, found)))
            ends = np.cumsum([0, *map(len, runs)], dtype=np.int32)
            columns = [pa.array(c) for c in np.concatenate([np.empty((0, 3), np.int64), *runs]).T]
            structs = pa.StructArray.from_arrays(columns, ["start", "length", "period"])
            listed = pa.ListArray.from_arrays(pa.array(ends), structs)
            return pa.RecordBatch.from_arrays([batch.column(0), listed, pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])

        return find

    ids = docs.schema["doc_id"].dataType.simpleString()
    return map_slices(docs.select("doc_id", "text"), make, f"doc_id {ids}, runs ARRAY<{RUN}>, collapsed STRING")


def repetition_report(docs: DataFrame) -> DataFrame:
    """One row per document with its number of runs, the most repetitive one and digests of runs and collapsed text.

    Of several runs that repeat their period equally often, the first counts,
    then that with the smaller period.  Without a run its columns are null.
    """
    better = lambda best, run: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    most = F.aggregate("runs", F.lit(None).cast(RUN), lambda best, run: F.when(better(best, run), run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = repeated_stretches(docs).select("*", most.alias("most"))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length DIV most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
