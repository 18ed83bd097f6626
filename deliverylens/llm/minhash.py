"""Near-duplicate documents by circulant MinHash, confirmed on full shingle sets."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import map_slices, mix, per_worker, saved, shingle_hashes, spaced_words, word_hashes
from .components import connected_components

#: Places of the circle on which shingles are laid.
CIRCLE = 1 << 20
#: A pair at similarity 0.8 shares none of 40 bands of 5 coordinates once in eight million times.
BANDS, BAND_ROWS = 40, 5


def _circle(coordinates: int) -> np.ndarray:
    """Row p holds what the fixed permutation gives at p, p + 1, ... around the circle."""
    order = np.random.default_rng(20240229).permutation(CIRCLE).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([order, order[: coordinates - 1]]), coordinates)


def signature(shingles: np.ndarray, coordinates: int = BANDS * BAND_ROWS) -> np.ndarray:
    """Circulant MinHash: one permutation lays shingles on a circle, the second, shifted by k, gives coordinate k."""
    circle = per_worker(("circle", coordinates), lambda: _circle(coordinates))
    places = np.unique(mix(shingles ^ np.uint64(0xA5A5A5A5)) >> np.uint64(44)).astype(np.int64)
    low = np.full(coordinates, CIRCLE, np.uint32)
    for at in range(0, len(places), 2048):
        np.minimum(low, circle[places[at : at + 2048]].min(axis=0), out=low)
    return low


def band_keys(low: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of a signature."""
    rows = low.reshape(BANDS, BAND_ROWS).astype(np.uint64)
    key = np.arange(BANDS, dtype=np.uint64)
    for k in range(BAND_ROWS):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + rows[:, k])
    return key.view(np.int64)


def _shingles(text: str | None, size: int) -> np.ndarray:
    return shingle_hashes(word_hashes(b" ".join(spaced_words(text))), size)


def text_digests(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id, text_key (digest of the word sequence, null without words), n_shingles and band keys."""

    def make():
        def digest(batch: pa.RecordBatch) -> pa.RecordBatch:
            keys, counts, bands = [], [], []
            for text in batch.column(1):
                words = b" ".join(spaced_words(text.as_py()))
                found = shingle_hashes(word_hashes(words), shingle_words)
                counts.append(len(found))
                keys.append(hashlib.blake2b(words, digest_size=16).digest() if words else None)
                bands.append(band_keys(signature(found)) if words else None)
            columns = [batch.column(0), pa.array(keys, pa.binary()), pa.array(counts, pa.int64()), pa.array(bands, pa.list_(pa.int64()))]
            return pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "n_shingles", "bands"])

        return digest

    return map_slices(docs.select("doc_id", "text"), make, "doc_id BIGINT, text_key BINARY, n_shingles BIGINT, bands ARRAY<BIGINT>")


#: Tasks over which the comparisons with one much-copied document are spread.
SPREAD = 64


def compared(pairs: DataFrame, texts: DataFrame, shingle_words: int) -> DataFrame:
    """Compare the full shingle sets of ``pairs`` (a, b): a, b, the size of both sets, how much they have in common, and what only one of them has.

    Each task streams over rows sorted by ``a``: first that document, then all it
    is compared with, so it holds two sets at a time.  A document with many
    partners is sent to several tasks.
    """
    dealt = pairs.select("a", "b", F.pmod(F.xxhash64("b"), F.lit(SPREAD)).cast("int").alias("part"))
    needed = dealt.select(F.col("b").alias("doc_id"), "a", "part").union(dealt.select("a", "a", "part").distinct())
    rows = (
        needed.join(texts, "doc_id")
        .select("a", "part", F.col("doc_id").alias("b"), "text")
        .repartition("a", "part")
        .sortWithinPartitions("a", "part", F.col("a") != F.col("b"))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, base = None, np.empty(0, np.uint64)
        for batch in batches:
            found: list[tuple] = []
            for a, part, b, text in zip(*(batch.column(k) for k in range(4))):
                a, b, own = a.as_py(), b.as_py(), _shingles(text.as_py(), shingle_words)
                if a == b:
                    group, base = (a, part.as_py()), own
                    continue
                assert group == (a, part.as_py())
                edits = np.setxor1d(base, own, assume_unique=True)
                found.append((a, b, len(base), len(own), (len(base) + len(own) - len(edits)) // 2, edits.view(np.int64)))
            kinds = [pa.int64()] * 5 + [pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], kind) for k, kind in enumerate(kinds)], ["a", "b", "n_a", "n", "common", "edits"])

    return rows.mapInArrow(compare, "a BIGINT, b BIGINT, n_a BIGINT, n BIGINT, common BIGINT, edits ARRAY<BIGINT>")


def links_beyond_leaders(tested: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) where a isn't similar enough to the leader that both were compared with.

    Let a document's edits be the shingles that only it or only the leader has.
    Two documents differ in exactly those edits that they don't share.  As a alone
    differs too much from the leader, b can only be similar to a if they share at
    least half of b's edits, but for a difference in length.  So one of b's rarer
    edits must be a's too, and pairs are found through these.
    """
    of = lambda c: groups.select(F.col("node").alias(c), F.col("component_id").alias(f"group_{c}"))
    placed = tested.join(of("a"), "a", "left").join(of("b"), "b", "left").select(
        F.col("a").alias("leader"), "b", F.coalesce("group_a", "a").alias("group_a"), F.coalesce("group_b", "b").alias("group"), "n_a", "n", "edits"
    )
    outside = placed.where("group <> group_a").select("leader", F.col("b").alias("a"), F.col("group").alias("ga"), F.size("edits").alias("ea"), F.col("n").alias("na"), F.explode("edits").alias("edit"))
    outside = saved(outside)
    common = outside.groupBy("leader", "edit").agg(F.count("*").alias("times"), F.min("ga").alias("low"), F.max("ga").alias("high"))
    # Shared edits >= (edits + q (n_a - n)) / 2 with q = (1 - similarity) / (1 + similarity); a little less guards against rounding.
    size, q = F.size("edits"), (100 - percent) / (100 + percent)
    least = F.greatest(F.ceil((size + q * (F.col("n_a") - F.col("n"))) / 2 - 1e-6), F.lit(1))
    members = placed.join(outside.select("leader").distinct(), "leader", "left_semi").select(
        "leader", "b", F.col("group").alias("gb"), (size - least + 1).alias("tries"), size.alias("eb"), F.col("n").alias("nb"), F.explode("edits").alias("edit")
    )

    def ranked(rows: DataFrame, node: str) -> DataFrame:
        """Each document's edits that documents outside have, with their place among all its edits, the rarest first."""
        rarest = F.row_number().over(Window.partitionBy("leader", node).orderBy(F.coalesce("times", F.lit(0)), "edit"))
        return rows.join(common, ["leader", "edit"], "left").withColumn(f"place_{node}", rarest).where("times > 0").drop("times")

    # Documents differ at least by as many shingles as their numbers of edits do.
    near = (100 + percent) * F.abs(F.col("ea") - F.col("eb")) <= (100 - percent) * (F.col("na") + F.col("nb"))
    # Two sets that share so many edits also share one that leaves room for the others behind it in both.
    needed = F.greatest(F.ceil((F.col("ea") + F.col("eb") - q * (F.col("na") + F.col("nb"))) / 2 - 1e-6), F.lit(1))
    room = (F.col("ea") - F.col("place_a") + 1 >= needed) & (F.col("eb") - F.col("place_b") + 1 >= needed)
    # An edit that only a document's own group has outside can't link it with another group.
    keys = ranked(members, "b").where("place_b <= tries AND (low <> gb OR high <> gb)").drop("low", "high")
    pairs = keys.join(ranked(outside, "a"), ["leader", "edit"]).where((F.col("ga") != F.col("gb")) & near & room)
    edits = lambda c: tested.select(F.col("a").alias("leader"), F.col("b").alias(c), F.col("n").alias(f"n_{c}"), F.col("edits").alias(f"edits_{c}"))
    both = pairs.groupBy("a", "b").agg(F.min("leader").alias("leader")).join(edits("a"), ["leader", "a"]).join(edits("b"), ["leader", "b"])
    apart = F.size("edits_a") + F.size("edits_b") - 2 * F.size(F.array_intersect("edits_a", "edits_b"))
    total = F.col("n_a") + F.col("n_b")
    return both.where(100 * (total - apart) >= percent * (total + apart)).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of near copies among ``docs`` (doc_id, text).

    Two documents are linked if their sets of ``shingle_words``-word shingles have
    a Jaccard similarity of at least ``percent`` / 100.  Returns one row per input
    row: doc_id, n_shingles, component_id (the smallest doc_id that links reach)
    and kept (doc_id = component_id).  A text without words is linked with
    nothing; shorter texts than a shingle are one shingle.  Rows with equal
    doc_id count as one document; a null doc_id forms no links.

    Candidates share a band.  Equal word sequences are first reduced to one
    document.  In each band bucket only the member that shares most buckets is
    compared with the others, which links copies of one original without forming
    all pairs.  Members that this leaves apart are then linked by how they
    differ from the leader.
    """
    digests = saved(text_digests(docs, shingle_words))
    usable = digests.where("doc_id IS NOT NULL AND text_key IS NOT NULL")
    firsts = saved(usable.groupBy("text_key").agg(F.min("doc_id").alias("first_id")))
    bands = (
        usable.join(firsts.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id", "left_semi")
        .select("doc_id", F.explode("bands").alias("band"))
    )
    sizes = bands.groupBy("band").agg(F.count("*").alias("members"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    shared = saved(bands.join(sizes.where("low <> high").select("band", "members"), "band"))
    weight = shared.groupBy("doc_id").agg(F.sum("members").alias("weight"))
    leaders = (
        shared.join(weight, "doc_id").groupBy("band")
        .agg(F.max(F.struct("weight", (-F.col("doc_id")).alias("less"))).alias("top"))
        .select("band", (-F.col("top.less")).alias("a"))
    )
    pairs = saved(shared.join(leaders, "band").where("a <> doc_id").select("a", F.col("doc_id").alias("b")).distinct())
    texts = saved(docs.select("doc_id", "text").join(shared.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    similar = F.expr(f"100 * common >= {percent} * (n_a + n - common)")
    tested = saved(compared(pairs, texts, shingle_words))
    stars = connected_components(tested.where(similar).select("a", "b"))
    more = saved(links_beyond_leaders(tested, stars, percent))
    groups = stars if more.isEmpty() else connected_components(stars.toDF("a", "b").union(more))

    classes = firsts.join(groups, F.col("first_id") == F.col("node"), "left").select(
        "text_key", F.coalesce("component_id", "first_id").alias("class_id")
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("class_id", "doc_id"))
    return (
        digests.drop("bands").join(classes, "text_key", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
    )


def without_near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the smallest doc_id.

    Keeps all columns.  Repeated rows of a document become one row; rows without
    doc_id stay.
    """
    copies = near_duplicates(docs, shingle_words, percent).where("doc_id <> component_id").select("doc_id").distinct()
    kept = docs.where("doc_id IS NOT NULL").join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return kept.select(*docs.columns).union(docs.where("doc_id IS NULL"))
