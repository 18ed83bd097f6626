"""Benchmark passages in documents, found with a generalised suffix automaton."""

from __future__ import annotations

import hashlib
import re
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .common import alnum_words, per_worker, saved

#: Consecutive words that count as a copied passage; shorter items count whole.
WINDOW = 13
#: Words of test items in one automaton; more items are matched in further passes.
AUTOMATON_WORDS = 2_000_000
#: A word, in terms of the original text.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


class ItemAutomaton:
    """Recognises every run of words that occurs in any of the items.

    ``step`` follows a text word by word and keeps the longest run, ending at the
    current word, that some item contains.
    """

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.ids: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = array("q", [-1]), array("q", [0])
        self.owners: list[set[tuple[int, str]]] = [set()]  # length and item of the windows in each state
        self.shortest = min((min(window, len(words)) for _, words in items if words), default=window)
        coded = [(item, [self.ids.setdefault(w, len(self.ids)) for w in words]) for item, words in items]
        for _, words in coded:
            last = 0
            for word in words:
                last = self._extend(last, word)
        for item, words in coded:
            state = length = 0
            size = min(window, len(words))
            for at, word in enumerate(words, 1):
                state, length = self.step(state, length, word)
                if at >= size:
                    self.owners[self.holder(state, size)].add((size, item))

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            old = self.next[last][word]
            return old if self.length[old] == self.length[last] + 1 else self._copy(last, word, old)
        new = self._state(self.length[last] + 1, {}, 0)
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            old = self.next[at][word]
            self.link[new] = old if self.length[old] == self.length[at] + 1 else self._copy(at, word, old)
        return new

    def _state(self, length: int, after: dict[int, int], link: int) -> int:
        self.next.append(after)
        self.length.append(length)
        self.link.append(link)
        self.owners.append(set())
        return len(self.next) - 1

    def _copy(self, at: int, word: int, old: int) -> int:
        new = self._state(self.length[at] + 1, dict(self.next[old]), self.link[old])
        self.link[old] = new
        while at >= 0 and self.next[at].get(word) == old:
            self.next[at][word] = new
            at = self.link[at]
        return new

    def step(self, state: int, length: int, word: int) -> tuple[int, int]:
        while state and word not in self.next[state]:
            state = self.link[state]
            length = self.length[state]
        if word in self.next[state]:
            return self.next[state][word], length + 1
        return 0, 0

    def holder(self, state: int, size: int) -> int:
        """The state of the last ``size`` words of a match that ends in ``state``."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def matches(self, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Which words lie in an occurrence of a window, and the items whose windows occur."""
        hit, items = np.zeros(len(words), bool), set()
        if len(words) < self.shortest or not self.ids:
            return hit, items
        known = np.fromiter((self.ids.get(w, -1) for w in words), np.int64, len(words))
        # Only runs of item words that are long enough for a window can hold one.
        edge = np.diff((known >= 0).view(np.int8), prepend=np.int8(0), append=np.int8(0))
        starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        long = ends - starts >= self.shortest
        for start, end in zip(starts[long].tolist(), ends[long].tolist()):
            state = length = 0
            for at, word in enumerate(known[start:end].tolist(), start + 1):
                state, length = self.step(state, length, word)
                if length < self.shortest:
                    continue
                up = self.holder(state, min(length, self.window))
                while self.length[up] >= self.shortest:
                    for size, item in self.owners[up]:
                        if size <= length:
                            hit[at - size : at] = True
                            items.add(item)
                    up = self.link[up]
        return hit, items


def item_blocks(items: DataFrame, block_words: int = AUTOMATON_WORDS):
    """Test items (item_id, text) as lists of (id, words), each of bounded size.

    Items without an id or without words have no windows.
    """
    block, size = [], 0
    for row in items.select(F.col("item_id").cast("string"), "text").where("item_id IS NOT NULL").toLocalIterator():
        words = alnum_words(row.text)
        if words:
            block.append((row.item_id, words))
            size += len(words)
        if size >= block_words:
            yield block
            block, size = [], 0
    if block:
        yield block


MATCH = "n_words BIGINT, spans ARRAY<STRUCT<start: BIGINT, stop: BIGINT>>, items ARRAY<STRING>"


def _spans(hit: np.ndarray) -> list[dict[str, int]]:
    edge = np.diff(hit.view(np.int8), prepend=np.int8(0), append=np.int8(0))
    return [{"start": a, "stop": b} for a, b in zip(np.flatnonzero(edge == 1).tolist(), np.flatnonzero(edge == -1).tolist())]


def _matcher(shared, key: tuple, window: int):
    def match(texts: pa.Array, before: pa.Array) -> pa.Array:
        automaton = per_worker(key, lambda: ItemAutomaton(shared.value, window))
        out = []
        for text, old in zip(texts, before):
            hit, names = automaton.matches(alnum_words(text.as_py()))
            old = old.as_py()
            for span in old["spans"]:
                hit[span["start"] : span["stop"]] = True
            out.append({"n_words": len(hit), "spans": _spans(hit), "items": sorted(names.union(old["items"]))})
        return pa.array(out, before.type)

    return match


def with_passages(docs: DataFrame, items: DataFrame, name: str = "passages", window: int = WINDOW, block_words: int = AUTOMATON_WORDS) -> DataFrame:
    """``docs`` with a column ``name`` that tells where ``text`` repeats test items.

    It holds n_words, spans (word places, from start up to but without stop) and
    the ids of the items found, sorted as strings.  A null text has no words.  One
    pass serves items of up to ``block_words`` words; further items are matched in
    further passes, each from the written result of the one before, so only one
    block of items is held at once.
    """
    empty = "named_struct('n_words', 0L, 'spans', array(), 'items', array())"
    found = docs.withColumn(name, F.expr(empty).cast(StructType.fromDDL(MATCH)))
    blocks = item_blocks(items, block_words)
    block = next(blocks, [])
    while block is not None:
        shared = docs.sparkSession.sparkContext.broadcast(block)
        key = ("automaton", window, hashlib.sha256(repr(block).encode()).hexdigest())

        found = found.withColumn(name, F.arrow_udf(_matcher(shared, key, window), StructType.fromDDL(MATCH))("text", name))
        block = None  # freed before the next one is read
        block = next(blocks, None)
        if block is not None:
            found = saved(found)
            shared.unpersist()
    return found


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """How much of each document repeats test items.

    Returns doc_id, n_words, n_hit (words inside a copied passage), n_items,
    items_sha256 (of the comma-joined sorted item ids) and contaminated: at least
    one word in twenty is hit.  Repeated rows give repeated results.
    """
    found = with_passages(docs.select("doc_id", "text"), items)
    n_hit = F.aggregate("passages.spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return found.select("doc_id", "passages", n_hit.alias("n_hit")).select(
        "doc_id", "passages.n_words", "n_hit", F.size("passages.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "passages.items"), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("passages.n_words"))).alias("contaminated"),
    )


def without_contaminated(docs: DataFrame, items: DataFrame, least_share: float = 0.05, longest: int | None = None) -> DataFrame:
    """``docs`` without documents that repeat test items too much.

    A document goes if copied passages cover at least ``least_share`` of its words,
    or if one is longer than ``longest`` words, where that is given.  All others
    stay unchanged, with all their columns.
    """
    name = "_passages"
    found = with_passages(docs, items, name)
    n_hit = F.aggregate(f"{name}.spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    bad = (n_hit > 0) & (n_hit >= F.lit(least_share) * F.col(f"{name}.n_words"))
    if longest is not None:
        bad = bad | F.exists(f"{name}.spans", lambda s: s["stop"] - s["start"] > longest)
    return found.where(~bad).select(*docs.columns)


def without_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` whose texts lose the copied passages; what remains is joined by a space.

    Words are cut out of the original text, so its case, white space and
    punctuation elsewhere stay as they are.
    """
    name = "_passages"

    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for text, spans in zip(texts.to_pylist(), found.field("spans").to_pylist()):
            if spans:
                words = [m.span() for m in WORD.finditer(text)]
                keep, at = [], 0
                for span in spans:
                    keep.append(text[at : words[span["start"]][0]].rstrip())
                    at = words[span["stop"] - 1][1]
                text = " ".join(x for x in [*keep, text[at:].lstrip()] if x)
            out.append(text)
        return pa.array(out, pa.string())

    return with_passages(docs, items, name).withColumn("text", F.arrow_udf(cut, "string")("text", name)).select(*docs.columns)
