"""Approximate queries stay within their stated error of brute-force answers."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from deliverylens.functions import minutes_between, month_start
from deliverylens.operators import sketches
from deliverylens.sources import read_source


def test_reach_is_close_and_exact_when_small(spark, sf001, odd):
    for d in (sf001, odd):
        i = read_source(spark, d, "campaign_interactions")
        exact = i.groupBy("campaign_id", month_start(F.col("interaction_datetime")).alias("month")).agg(
            F.count_distinct("customer_id").alias("exact")
        )
        rows = sketches.approx_campaign_reach(i).join(exact, ["campaign_id", "month"]).collect()
        for r in rows:
            if r.exact < 1000:
                assert r.approx_customers == r.exact
            else:
                assert abs(r.approx_customers - r.exact) <= 0.05 * r.exact


def test_reach_of_a_large_group_within_two_percent(spark):
    # Made-up interactions: one campaign-month with 50,000 customers, each seen three times.
    base = spark.range(150_000).select(
        F.lit(1).cast("long").alias("campaign_id"),
        (F.col("id") % 50_000).alias("customer_id"),
        F.lit("2024-03-05 10:00:00").cast("timestamp_ntz").alias("interaction_datetime"),
    )
    r = sketches.approx_campaign_reach(base).collect()[0]
    assert r.interactions == 150_000
    assert abs(r.approx_customers - 50_000) <= 0.02 * 50_000


def test_quantiles_rank_within_one_percent(spark, sf001):
    o = read_source(spark, sf001, "order_transactions")
    done = o.where(F.col("order_status") == "completed").select(
        "delivery_zone",
        month_start(F.col("order_datetime")).alias("order_month"),
        minutes_between(F.col("order_datetime"), F.col("delivery_datetime")).alias("v"),
    ).where(F.col("v").isNotNull())
    values = {}
    for r in done.collect():
        values.setdefault((r.delivery_zone, r.order_month), []).append(r.v)
    for r in sketches.approx_delivery_time_quantiles(o).collect():
        vs = sorted(values[(r.delivery_zone, r.order_month)])
        n = len(vs)
        assert r.orders == n
        for q, got in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            assert got in vs
            ranks = [k for k, v in enumerate(vs) if v == got]
            assert min(abs(k - q * n) for k in ranks) <= max(0.01 * n, 1)


def test_heavy_hitters_equal_a_plain_count(spark, sf001):
    i = read_source(spark, sf001, "campaign_interactions")
    pairs = Counter((r.interaction_datetime.strftime("%Y-%m"), r.customer_id) for r in i.select("interaction_datetime", "customer_id").collect())
    months = Counter()
    for (month, _), n in pairs.items():
        months[month] += n
    got = {(r.month.strftime("%Y-%m"), r.customer_id): (r.approx_interactions, r.month_rows) for r in sketches.heavy_hitter_customers(i).collect()}
    assert got and got == {key: (n, months[key[0]]) for key, n in pairs.items() if n >= months[key[0]] * 0.01}
