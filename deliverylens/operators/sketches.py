"""Approximate aggregates for dashboards over the whole history.

Reach uses mergeable theta sketches (``theta_sketch_agg``), quantiles use
Spark's Greenwald-Khanna ``percentile_approx``; both aggregate map-side and
move fixed-size summaries through the shuffle, whatever the group size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import minutes_between, month_start

# log2 of the number of hashes a theta sketch keeps: counts are exact until it
# is full and have a relative error of about 0.8% beyond.
REACH_LG_K = 14
# percentile_approx accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def campaign_reach_sketches(campaign_interactions: DataFrame) -> DataFrame:
    """Per (campaign, month): exact row count and a theta sketch of customers.

    Sketches of different months can be merged with ``theta_union_agg`` to get
    reach over any span without rescanning the interactions.
    """
    i = campaign_interactions
    return i.groupBy("campaign_id", month_start(i.interaction_datetime).alias("month")).agg(
        F.count(F.lit(1)).alias("interactions"),
        F.theta_sketch_agg(i.customer_id, REACH_LG_K).alias("customer_sketch"),
    )


def approx_campaign_reach(campaign_interactions: DataFrame) -> DataFrame:
    """Approximate distinct customers per campaign and month; repeated rows never add."""
    return campaign_reach_sketches(campaign_interactions).select(
        "campaign_id",
        "month",
        "interactions",
        F.theta_sketch_estimate("customer_sketch").alias("approx_customers"),
    )


def approx_delivery_time_quantiles(order_transactions: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of total minutes per zone and month.

    Every returned value occurs in its group, and its rank is within
    1/``QUANTILE_ACCURACY`` of the group size of the exact rank.
    """
    o = order_transactions.where(F.col("order_status") == "completed").select(
        "delivery_zone",
        month_start(F.col("order_datetime")).alias("order_month"),
        minutes_between(F.col("order_datetime"), F.col("delivery_datetime")).alias("v"),
    ).where(F.col("v").isNotNull())
    q = F.percentile_approx("v", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return o.groupBy("delivery_zone", "order_month").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q")).select(
        "delivery_zone",
        "order_month",
        "orders",
        F.col("_q")[0].cast("long").alias("q50"),
        F.col("_q")[1].cast("long").alias("q90"),
        F.col("_q")[2].cast("long").alias("q99"),
    )


HEAVY_SHARE = 0.01


def heavy_hitter_customers(campaign_interactions: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Customers holding at least ``share`` of a month's ad interactions, such as bots and shared accounts.

    Rows are counted per (month, customer) before the shuffle, which carries
    one number per pair and task, and the months' totals are sums of these
    counts.  So ``approx_interactions`` is the exact count.
    """
    per_customer = campaign_interactions.groupBy(month_start(F.col("interaction_datetime")).alias("month"), "customer_id").agg(
        F.count(F.lit(1)).alias("approx_interactions")
    )
    totals = per_customer.groupBy("month").agg(F.sum("approx_interactions").alias("month_rows"))
    return (
        per_customer.join(totals, "month")
        .where(F.col("approx_interactions") >= F.col("month_rows") * F.lit(share))
        .select("month", "customer_id", "approx_interactions", "month_rows")
    )
