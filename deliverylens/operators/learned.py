"""Results learned from history: recommendations, late-delivery chances and customer segments.

Models are fitted on Spark over all rows; only their parameters reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import day_index, r2, r4
from ..sources.tables import new_version, warehouse_root
from .partials import CUSTOMER_ORDERS

RECOMMENDED, SEGMENTS = 10, 5


def _dealt(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows written in an order that their keys alone decide, so that a fit doesn't depend on how the input was split."""
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(partitions, keys[0]).sortWithinPartitions(*keys).checkpoint()


def _stored(model: PipelineModel, spark: SparkSession, name: str) -> PipelineModel:
    """The model written to the warehouse and read back.

    A model just fitted still holds its training summary and through it the
    session, which can't be sent to tasks once the session has observed a write.
    """
    model.save(path := f"{warehouse_root(spark)}/_models/{name}/{new_version()}")
    return PipelineModel.load(path)


def _each_order_once(orders: DataFrame) -> DataFrame:
    return orders.dropDuplicates(["order_id"])


#: Groups of IDs that ALS deals the factors of customers and restaurants to.
BLOCKS = 10
#: Customers and restaurants multiplied at a time, and restaurants that are sent to all tasks in one pass.
CUSTOMERS, RESTAURANTS, PASS = 512, 8192, 500_000


def _numbered(rows: DataFrame, key: str) -> DataFrame:
    """A number below 2**31 for each ID of up to 200 million: ``key`` and number.

    Numbers keep the order and the block of the IDs, which decide where ALS starts.
    """
    placed = rows.select(key).dropna().distinct().orderBy(key).rdd.zipWithIndex().map(lambda r: (r[0][0], r[1]))
    return placed.toDF(f"{key} BIGINT, place BIGINT").select(key, (F.col("place") * BLOCKS + F.pmod(key, F.lit(BLOCKS))).cast("int").alias("number"))


def _favourites(wants: np.ndarray, owner: np.ndarray, tried: np.ndarray, factors: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` rows of ``factors`` with the highest products with each row of ``wants``, as pairs of row numbers.

    The pairs (``owner``, ``tried``) are left out.
    """
    everyone = np.arange(len(wants))
    rows, places, scores = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.float32)
    least = np.full(len(wants), -np.inf, np.float32)
    for at in range(0, len(factors), RESTAURANTS):
        found = wants @ factors[at : at + RESTAURANTS].T
        here = (tried >= at) & (tried < at + RESTAURANTS)
        found[owner[here], tried[here] - at] = -np.inf
        if at == 0 and found.shape[1] > most:
            least = np.partition(found, -most, 1)[:, -most]
        row, place = np.nonzero(found >= least[:, None])
        rows, places, scores = np.concatenate([rows, row]), np.concatenate([places, place + at]), np.concatenate([scores, found[row, place]])
        order = np.lexsort((places, -scores, rows))
        order = order[np.arange(len(order)) - np.searchsorted(rows[order], everyone)[rows[order]] < most]
        order = order[scores[order] > -np.inf]
        rows, places, scores = rows[order], places[order], scores[order]
        full = np.bincount(rows, minlength=len(wants)) == most
        least = np.full(len(wants), -np.inf, np.float32)
        least[full] = scores[np.searchsorted(rows, everyone[full], "right") - 1]
    return rows, places


def _best_untried(customers: DataFrame, restaurants: pa.Table, top: int) -> DataFrame:
    """The ``top`` of ``restaurants`` (restaurant_id, features) for each of ``customers`` (customer_id, features, tried)."""
    matrix = lambda column: column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    sold = restaurants.sort_by("restaurant_id").combine_chunks().to_batches()[0]
    shared = customers.sparkSession.sparkContext.broadcast((sold.column(0).to_numpy(), matrix(sold.column(1))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, factors = shared.value
        for batch in batches:
            if not batch.num_rows:
                continue
            names, wants, lists = batch.column(0).to_numpy(), matrix(batch.column(1)), batch.column(2)
            owner, known = np.repeat(np.arange(len(names)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy()
            tried = np.searchsorted(ids, known).clip(max=len(ids) - 1)
            owner, tried = owner[ids[tried] == known], tried[ids[tried] == known]
            for at in range(0, len(names), CUSTOMERS):
                part = (owner >= at) & (owner < at + CUSTOMERS)
                # A few more than asked for, as equal scores may differ in the last bit.
                rows, places = _favourites(wants[at : at + CUSTOMERS], owner[part] - at, tried[part], factors, top + 3)
                scores = (wants[at + rows].astype(np.float64) * factors[places]).sum(1)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (names[at + rows], ids[places], scores)], ["customer_id", "restaurant_id", "score"])

    return customers.select("customer_id", "features", "tried").mapInArrow(search, "customer_id BIGINT, restaurant_id BIGINT, score DOUBLE")


def restaurant_recommendations(
    order_transactions: DataFrame, restaurants_master: DataFrame, top: int = RECOMMENDED, rank: int = 16, seed: int = 7
) -> DataFrame:
    """The ``top`` active restaurants for each customer among those they haven't ordered from.

    Restaurants are ranked by matrix factorisation of who orders where: how often
    a customer ordered counts as confidence that they like a restaurant.  Orders
    without a customer, and of restaurants unknown to the master, are left out.
    One row per customer and recommended restaurant: customer_id, rank (from 1),
    restaurant_id, restaurant_name, score.  A customer who has tried nearly all
    restaurants gets fewer rows.

    Every customer is compared with every active restaurant; a task keeps only the
    best ones of a few hundred customers at a time.
    """
    restaurants = restaurants_master.select("restaurant_id", F.col("name").alias("restaurant_name"), "active_status")
    active = restaurants.where("active_status = 'active'")
    buyers, kitchens = _numbered(order_transactions, "customer_id"), _numbered(restaurants, "restaurant_id")
    tried = _dealt(
        _each_order_once(order_transactions.where(F.col("customer_id").isNotNull()))
        .join(restaurants, "restaurant_id", "left_semi")
        .groupBy("customer_id", "restaurant_id")
        .agg(F.log1p(F.count(F.lit(1))).alias("liking"))
        .join(buyers.withColumnRenamed("number", "customer"), "customer_id")
        .join(kitchens.withColumnRenamed("number", "restaurant"), "restaurant_id"),
        "customer_id",
        "restaurant_id",
    )
    nothing = tried.limit(0).select("customer_id", F.lit(0).alias("rank"), "restaurant_id", F.lit("").alias("restaurant_name"), F.lit(0.0).alias("score"))
    if tried.isEmpty():
        return nothing
    model = ALS(
        userCol="customer", itemCol="restaurant", ratingCol="liking", implicitPrefs=True, alpha=10.0, rank=rank, seed=seed,
        numUserBlocks=BLOCKS, numItemBlocks=BLOCKS,
    ).fit(tried)
    known = tried.groupBy("customer_id", F.col("customer").alias("id")).agg(F.collect_list("restaurant_id").alias("tried"))
    customers = _dealt(known.join(model.userFactors, "id"), "customer_id")
    names = tried.select("restaurant_id", F.col("restaurant").alias("id")).distinct().join(active, "restaurant_id", "left_semi")
    sold = names.join(model.itemFactors, "id").select("restaurant_id", "features").checkpoint()
    passes = -(-sold.count() // PASS)
    new = None
    for n in range(passes):
        chosen = sold.where(F.pmod(F.xxhash64("restaurant_id"), F.lit(passes)) == n).toArrow()
        if chosen.num_rows:
            best = _best_untried(customers, chosen, top)
            new = best if new is None else new.union(best)
    if new is None:
        return nothing
    place = F.row_number().over(Window.partitionBy("customer_id").orderBy(F.desc("score"), "restaurant_id"))
    ranked = new.join(active, "restaurant_id").withColumn("rank", place).where(F.col("rank") <= top)
    return ranked.select("customer_id", "rank", "restaurant_id", "restaurant_name", "score")


#: Weight, in orders, of the belief that a feature makes no difference.
CAUTION = 50.0
KNOWN_AT_ORDER = ["hour", "weekday", "zone", "zone_hour", "category", "payment", "distance", "prep_time", "drivers_per_zone"]


def late_delivery_chances(
    order_transactions: DataFrame, restaurants_master: DataFrame, drivers_master: DataFrame, held_out: float = 0.2
) -> DataFrame:
    """Chance that each of the latest orders arrives late, learned only from the orders before them.

    The latest ``held_out`` share of the time span is scored.  A logistic model
    uses what is known when an order is placed: hour (also per zone), weekday, zone, distance,
    payment, the restaurant's category and preparation time, and the drivers
    registered in the zone; never its times, driver or outcome.  The model departs
    from the plain rate only as far as the latest of the earlier orders, which it
    wasn't fitted to, bear it out.  Orders whose
    lateness is NULL (canceled or pending) take no part.  One row per scored
    order: order_id, order_datetime, late_chance, plain_rate (share of late
    orders before) and is_late (what happened).  See :func:`chance_quality`.
    """
    supply = drivers_master.groupBy(F.lower(F.trim("region")).alias("zone")).agg(F.count(F.lit(1)).cast("double").alias("drivers_per_zone"))
    kitchens = restaurants_master.select("restaurant_id", F.lower("category").alias("category"), F.col("prep_time_min").cast("double").alias("prep_time"))
    at = F.col("order_datetime")
    rows = _dealt(
        _each_order_once(order_transactions.where(F.col("is_late_delivery").isNotNull()))
        .select(
            "order_id", "restaurant_id", at, F.col("is_late_delivery").alias("is_late"), F.col("is_late_delivery").cast("double").alias("late"),
            F.hour(at).cast("string").alias("hour"), F.dayofweek(at).cast("string").alias("weekday"), F.lower(F.trim("delivery_zone")).alias("zone"),
            F.col("payment_method").alias("payment"), F.coalesce(F.col("delivery_distance_km").cast("double"), F.lit(0.0)).alias("distance"),
        )
        .join(kitchens, "restaurant_id", "left")
        .join(supply, "zone", "left")
        .na.fill(0.0, ["prep_time", "drivers_per_zone"])
        .na.fill("none", ["zone", "category", "payment"])
        .withColumn("zone_hour", F.concat_ws(" ", "zone", "hour")),
        "order_id",
    )
    first, last = rows.agg(F.min(day_index(at)), F.max(day_index(at))).first()
    days = 0 if first is None else max(1, round((last + 1 - first) * held_out))
    split = 0 if first is None else last + 1 - days
    before, after = rows.where(day_index(at) < split), rows.where(day_index(at) >= split)
    fitted, recent = before.where(day_index(at) < split - days), before.where(day_index(at) >= split - days)
    rate = before.agg(F.avg("late")).first()[0]
    n, kinds = fitted.agg(F.count("late"), F.count_distinct("late")).first()
    plain = F.lit(rate).cast("double")
    result = ["order_id", "order_datetime", "late_chance", "plain_rate", "is_late"]
    if kinds < 2:  # nothing to tell apart
        return after.withColumns({"late_chance": r4(plain), "plain_rate": r4(plain)}).select(*result)
    hashed = FeatureHasher(inputCols=KNOWN_AT_ORDER, outputCol="features", numFeatures=4096)
    fit = Pipeline(stages=[hashed, LogisticRegression(labelCol="late", regParam=CAUTION / n)]).fit(fitted)
    model = _stored(fit, rows.sparkSession, "late_delivery")
    # The share of the model's departures from the plain rate that recent orders bore out.
    apart = vector_to_array("probability")[1] - plain
    borne_out = model.transform(recent).agg(F.try_divide(F.sum(apart * (F.col("late") - plain)), F.sum(apart * apart))).first()[0]
    trust = min(1.0, max(0.0, borne_out or 0.0))
    return model.transform(after).withColumns({"late_chance": r4(plain + F.lit(trust) * apart), "plain_rate": r4(plain)}).select(*result)


def chance_quality(scored: DataFrame) -> DataFrame:
    """Mean squared error of the chances and of the plain rate; the smaller, the better."""
    late = F.col("is_late").cast("double")
    return scored.agg(F.count(F.lit(1)).alias("orders"), *(F.avg((F.col(c) - late) ** 2).alias(f"{c}_error") for c in ("late_chance", "plain_rate")))


BEHAVIOUR = ["orders", "spend", "days_since_order", "sessions"]


def customer_segments(
    customers_master: DataFrame, order_transactions: DataFrame, customer_app_sessions: DataFrame, segments: int = SEGMENTS, seed: int = 7
) -> DataFrame:
    """Customers clustered by number of orders, spend, recency and app use.

    One row per customer of the master: customer_id, the four measures, segment
    (from 1, highest mean spend first), its number of customers and its centre:
    the mean of each measure.  Recency counts days back from the latest order of
    all; customers without an order are as long back as the earliest one.
    Measures are clustered on a logarithmic scale, so that a shared account
    doesn't get a segment of its own.
    """
    orders = CUSTOMER_ORDERS.of(_each_order_once(order_transactions))
    first, last = orders.agg(F.min(day_index(F.col("first_order_datetime"))), F.max(day_index(F.col("last_order_datetime")))).first()
    sessions = customer_app_sessions.dropDuplicates(["session_id"]).groupBy("customer_id").agg(F.count(F.lit(1)).alias("sessions"))
    since = F.coalesce(F.lit(last) - day_index(F.col("last_order_datetime")), F.lit((last or 0) - (first or 0)))
    rows = _dealt(
        customers_master.select("customer_id").where("customer_id IS NOT NULL").distinct()
        .join(orders, "customer_id", "left").join(sessions, "customer_id", "left")
        .select(
            "customer_id", F.coalesce("total_orders", F.lit(0)).alias("orders"), F.coalesce("total_spend", F.lit(0)).cast("decimal(28,2)").alias("spend"),
            since.cast("long").alias("days_since_order"), F.coalesce("sessions", F.lit(0)).alias("sessions"),
        ),
        "customer_id",
    )
    if rows.isEmpty():
        clustered = rows.withColumn("cluster", F.lit(0))
    else:
        scaled = rows.withColumns({f"log_{c}": F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))) for c in BEHAVIOUR})
        steps = [
            VectorAssembler(inputCols=[f"log_{c}" for c in BEHAVIOUR], outputCol="measures"),
            StandardScaler(inputCol="measures", outputCol="features", withMean=True),
            KMeans(k=segments, seed=seed, maxIter=50, predictionCol="cluster"),
        ]
        clustered = Pipeline(stages=steps).fit(scaled).transform(scaled).select(*rows.columns, "cluster")
    centres = clustered.groupBy("cluster").agg(F.count(F.lit(1)).alias("segment_customers"), *(r2(F.avg(c)).alias(f"segment_{c}") for c in BEHAVIOUR))
    # As many rows as there are segments.
    numbered = centres.withColumn("segment", F.row_number().over(Window.orderBy(F.desc("segment_spend"), F.desc("segment_customers"), "cluster")))
    return clustered.join(numbered, "cluster").select("customer_id", *BEHAVIOUR, "segment", "segment_customers", *(f"segment_{c}" for c in BEHAVIOUR))
