"""Nearest vectors through shifted Hilbert curves."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import saved

#: Curves, the projected dimensions each runs through, and bits of a coordinate.
CURVES, AXES, BITS = 8, 6, 8
#: Rows between two borders of a curve, and how many such blocks on either side a query looks at, at least.
BLOCK_ROWS, REACH = 4096, 2
#: Queries compared with all rows to measure how far to look, and the share of their neighbours that must be met.
PROBES, MET = 400, 0.95
#: Queries multiplied with a batch of rows at a time, and numbers in the queries that one pass over all rows takes.
STEP, PASS_NUMBERS = 256, 1 << 22
#: Vectors that fix the borders of the blocks and the range of the coordinates.
SAMPLE = 50_000


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the Hilbert curve of each point, given as unsigned integers (rows, axes) of ``bits`` bits.

    From the highest bit down, each axis whose bit is set flips the first axis's
    lower bits, else swaps them with its own; the Gray code of the result is the
    place.
    """
    x = points.astype(np.uint64).T.copy()
    for b in range(bits - 1, 0, -1):
        low, bit = np.uint64((1 << b) - 1), np.uint64(b)
        for axis in range(len(x)):
            set_ = (x[axis] >> bit & np.uint64(1)).astype(bool)
            swap = np.where(set_, np.uint64(0), (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(set_, low, swap)
            x[axis] ^= swap
    key = np.zeros(x.shape[1], np.uint64)
    parity = np.zeros(x.shape[1], np.uint64)
    for b in range(bits - 1, -1, -1):
        for axis in range(len(x)):
            parity ^= x[axis] >> np.uint64(b) & np.uint64(1)
            key = key << np.uint64(1) | parity
    return key


class Curves:
    """Several orderings of unit vectors: each its own random projection, shifted by a random part of its range."""

    def __init__(self, dimension: int, sample: np.ndarray, blocks: int):
        draw = np.random.default_rng(7)
        self.axes = draw.normal(size=(CURVES, dimension, AXES))
        self.shift = draw.random((CURVES, AXES)) * 0.5
        seen = np.einsum("nd,cda->cna", sample, self.axes)
        self.low, self.span = seen.min(1), np.maximum(np.ptp(seen, 1), 1e-9)
        at = np.linspace(0, 1, blocks + 1)[1:-1]
        keys = self.keys(sample)
        # A place that many vectors share would be several borders, with empty blocks between them.
        self.borders = [np.unique(np.quantile(k, at, method="nearest")) if len(k) else np.empty(0, np.uint64) for k in keys]

    def keys(self, unit: np.ndarray) -> list[np.ndarray]:
        places = [(np.clip((unit @ a - low) / span, 0, 1) + s) / 1.5 for a, low, span, s in zip(self.axes, self.low, self.span, self.shift)]
        return [hilbert_keys((p * ((1 << BITS) - 1)).astype(np.uint64)) for p in places]

    def blocks(self, unit: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(b, k, "right") for b, k in zip(self.borders, self.keys(unit))]


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)  # very large or small components must not overflow
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _closest(asks: np.ndarray, unit: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``unit`` of the ``most`` vectors closest to each of ``asks``, in no order, and their cosines."""
    most = min(most, len(unit))
    top = np.argpartition(-(asks @ unit.T), most - 1, 1)[:, :most]
    return top, (asks[:, None] * unit[top]).sum(2)


def _compared_with_all(rows: DataFrame, asked: pa.Table, most: int) -> DataFrame:
    """The ``most`` rows closest to each of ``asked`` (class_id, embedding) in each task: class_id, near_id and score."""
    asks = asked.column("class_id").to_numpy(), _unit(_matrix(asked.column("embedding").combine_chunks()))
    shared = rows.sparkSession.sparkContext.broadcast(asks)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, asks = shared.value
        score, near = np.full((len(asks), most), -np.inf), np.zeros((len(asks), most), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, unit = batch.column(0).to_numpy(), _unit(_matrix(batch.column(1)))
            for at in range(0, len(asks), STEP):
                part = slice(at, at + STEP)
                top, exact = _closest(asks[part], unit, most)
                scores, found = np.concatenate([score[part], exact], 1), np.concatenate([near[part], ids[top]], 1)
                best = np.lexsort((found, -scores))[:, :most]
                score[part], near[part] = np.take_along_axis(scores, best, 1), np.take_along_axis(found, best, 1)
        held = np.isfinite(score)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (np.repeat(names, held.sum(1)), near[held], score[held])], ["class_id", "near_id", "score"])

    return rows.select("class_id", "embedding").mapInArrow(compare, "class_id BIGINT, near_id BIGINT, score DOUBLE")


def _curves_and_reach(rows: DataFrame, asking: DataFrame, k: int, blocks: int) -> tuple[int, int]:
    """How many curves to search, and blocks on either side, so that queries meet the share MET of their ``k`` nearest rows.

    All curves with REACH blocks if that is enough, else the choice with the fewest comparisons.  A
    single curve can take no more than all ``blocks``, so these never exceed one pass over all rows.
    """
    probes = asking.orderBy(F.xxhash64("class_id"), "class_id").limit(PROBES).select("class_id", "embedding").toArrow()
    step = max(1, PASS_NUMBERS // len(probes["embedding"][0])) if probes.num_rows else 1
    passes = [saved(_compared_with_all(rows, probes.slice(at, step), k + 1)) for at in range(0, probes.num_rows, step)]
    if not passes:
        return CURVES, REACH
    closest = F.row_number().over(Window.partitionBy("class_id").orderBy(F.desc("score"), "near_id"))
    pairs = reduce(DataFrame.union, passes).where("near_id <> class_id").withColumn("n", closest).where(F.col("n") <= k)
    own, near = rows.select("class_id", F.col("blocks").alias("own")), rows.select(F.col("class_id").alias("near_id"), F.col("blocks").alias("near"))
    apart = F.zip_with("own", "near", lambda a, b: F.abs(a - b))
    found = np.array([r.apart for r in pairs.join(own, "class_id").join(near, "near_id").select(apart.alias("apart")).collect()]).reshape(-1, CURVES)
    if not len(found):
        return CURVES, REACH
    needed = [int(np.quantile(found[:, :curves].min(1), MET, method="higher")) for curves in range(1, CURVES + 1)]
    if needed[-1] <= REACH:
        return CURVES, REACH
    return min(enumerate(needed, 1), key=lambda choice: choice[0] * min(2 * choice[1] + 1, blocks))


def nearest(vectors: DataFrame, is_query, k: int = 5) -> DataFrame:
    """The ``k`` rows nearest to each query row of ``vectors`` (vec_id, embedding) by cosine.

    ``is_query`` is a condition on the rows; candidates are all rows but the query's own.  Returns
    query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id.
    Vectors that are null, zero, or hold a null or non-finite component take no
    part, nor do those of another length than the most frequent one.

    Equal vectors are searched as one, with their k + 1 smallest ids, which is all
    that an answer can contain.  Each curve is cut into blocks of about BLOCK_ROWS
    vectors; a query is compared with its own and at least REACH blocks on either
    side.  PROBES queries are first compared with all rows; queries look as far as
    these must to meet the share MET of their neighbours.  The less structure the
    vectors have, the farther that is, and the fewer curves are searched.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    usable = vectors.select("vec_id", "embedding").where("vec_id IS NOT NULL AND embedding IS NOT NULL").where(finite)
    sizes = usable.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    result = "query_id BIGINT, rank INT, vec_id BIGINT, score DOUBLE"
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], result)
    usable = usable.where(F.size("embedding") == sizes["size"])
    first = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    classes = saved(
        usable.dropDuplicates(["vec_id"]).withColumn("n", first).where(F.col("n") <= k + 1)
        .groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
        .select(F.col("ids")[0].alias("class_id"), "ids", "embedding")
    )
    queries = saved(
        usable.where(is_query).select(F.col("vec_id").alias("query_id"), "embedding").distinct()
        .join(classes.select("class_id", "embedding"), "embedding").select("query_id", "class_id")
    )
    total = classes.count()
    share = min(1.0, SAMPLE / total)
    chosen = classes.where(F.pmod(F.xxhash64("class_id"), F.lit(1_000_000)) < share * 1_000_000).select("embedding").toArrow()
    sample = _matrix(chosen.column(0).combine_chunks()) if chosen.num_rows else np.ones((1, sizes["size"]))
    shared = vectors.sparkSession.sparkContext.broadcast(vars(curves := Curves(sizes["size"], _unit(sample), max(1, total // BLOCK_ROWS))))
    last = [len(b) for b in curves.borders]

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        curves = Curves.__new__(Curves)
        vars(curves).update(shared.value)
        for batch in batches:
            if batch.num_rows:
                blocks = np.stack(curves.blocks(_unit(_matrix(batch.column(2)))), 1)
                offsets = np.arange(0, blocks.size + 1, CURVES, dtype=np.int32)
                column = pa.ListArray.from_arrays(pa.array(offsets), pa.array(blocks.ravel().astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, "blocks"])

    rows = saved(classes.mapInArrow(placed, "class_id BIGINT, ids ARRAY<BIGINT>, embedding ARRAY<FLOAT>, blocks ARRAY<INT>"))
    asking = rows.join(queries.select("class_id").distinct(), "class_id", "left_semi")
    used, reach = _curves_and_reach(rows, asking, k, max(last) + 1)
    places = F.posexplode(F.slice("blocks", 1, used))
    candidates = rows.select(places.alias("curve", "block"), F.lit(False).alias("asks"), "class_id", "ids", "embedding")
    end = F.array(*map(F.lit, last))
    asked = asking.select("*", places.alias("curve", "own")).select(
        "curve", F.explode(F.sequence(F.greatest(F.col("own") - reach, F.lit(0)), F.least(F.col("own") + reach, end[F.col("curve")]))).alias("block"),
        F.lit(True).alias("asks"), "class_id", "ids", "embedding",
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come block by block, queries first; only a block's queries are kept."""
        at, asks, ids = None, [], []
        for batch in batches:
            if not batch.num_rows:
                continue
            table = _matrix(batch.column("embedding"))
            unit = _unit(table)
            keys = list(zip(*(batch.column(c).to_pylist() for c in ("curve", "block", "asks"))))
            names, copies = batch.column("class_id").to_pylist(), batch.column("ids").to_pylist()
            borders = [0, *(i for i in range(1, len(keys)) if keys[i] != keys[i - 1]), len(keys)]
            found: dict[str, list] = {"class_id": [], "vec_id": [], "score": []}
            for begin, stop in zip(borders, borders[1:]):
                if keys[begin][:2] != at:
                    at, asks, ids = keys[begin][:2], [], []
                if keys[begin][2]:
                    asks.append(unit[begin:stop])
                    ids += names[begin:stop]
                elif asks:
                    asks = [np.concatenate(asks)]
                    for first in range(0, len(ids), STEP):
                        # A few more than asked for, as equal scores may differ in the last bit.
                        top, exact = _closest(asks[0][first : first + STEP], unit[begin:stop], k + 3)
                        for query, places, scores in zip(ids[first : first + STEP], top.tolist(), exact.tolist()):
                            pairs = sorted((-s, v) for p, s in zip(places, scores) for v in copies[begin + p])[: k + 1]
                            found["class_id"] += [query] * len(pairs)
                            found["vec_id"] += [v for _, v in pairs]
                            found["score"] += [-s for s, _ in pairs]
            yield pa.RecordBatch.from_arrays([pa.array(found["class_id"], pa.int64()), pa.array(found["vec_id"], pa.int64()), pa.array(found["score"], pa.float64())], ["class_id", "vec_id", "score"])

    met = candidates.union(asked).repartition("curve", "block").sortWithinPartitions("curve", "block", F.desc("asks"))
    met = met.mapInArrow(search, "class_id BIGINT, vec_id BIGINT, score DOUBLE")
    found = met.groupBy("class_id", "vec_id").agg(F.max("score").alias("score"))
    order = [F.desc("score"), F.col("vec_id")]
    best = found.withColumn("n", F.row_number().over(Window.partitionBy("class_id").orderBy(*order))).where(F.col("n") <= k + 1)
    answers = queries.join(best.drop("n"), "class_id").where("vec_id <> query_id")
    ranked = answers.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", F.least(F.col("score"), F.lit(1.0)).alias("score"))


def nearest_of_fiftieth(vectors: DataFrame) -> DataFrame:
    """The five nearest rows of every row whose vec_id is divisible by 50."""
    return nearest(vectors, F.col("vec_id") % 50 == 0)
