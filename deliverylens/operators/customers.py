"""Customer and restaurant analytics beyond the core reports.

Each query first collapses repeated rows with a partially aggregated grouping
keyed on the row's own ID, then aggregates to the reported grain; no query
holds a whole customer's or restaurant's rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import count_where, month_index, month_start

COMPLETED = "completed"


def distinct_orders(order_transactions: DataFrame, *columns: str) -> DataFrame:
    """One row per order ID with the given columns (copies of an order are identical)."""
    return order_transactions.groupBy("order_id").agg(*[F.any_value(c).alias(c) for c in columns])


def customer_360(
    customers_master: DataFrame,
    order_transactions: DataFrame,
    support_tickets: DataFrame,
    customer_app_sessions: DataFrame,
    campaign_interactions: DataFrame,
) -> DataFrame:
    """One wide profile row per master customer: orders, tickets, sessions and ad events.

    Each activity is aggregated to one row per customer on its own, so the
    four joins to the master are one-to-one; a shared account with a large
    share of the activity is reduced map-side before any shuffle.
    """
    o = distinct_orders(order_transactions, "customer_id", "order_status", "total_amount", "order_datetime")
    completed = o.order_status == COMPLETED
    orders = o.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        count_where(completed).alias("completed_orders"),
        F.sum(F.when(completed, o.total_amount)).cast("decimal(28,2)").alias("total_spend"),
        F.max("order_datetime").alias("last_order_at"),
    )
    tickets = support_tickets.groupBy("customer_id").agg(F.count(F.lit(1)).alias("tickets"))
    sessions = customer_app_sessions.groupBy("customer_id").agg(F.count(F.lit(1)).alias("sessions"))
    i = campaign_interactions
    per_interaction = i.groupBy("customer_id", "interaction_id").agg(
        F.max(i.event_type == "conversion").alias("is_conversion")
    )
    interactions = per_interaction.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("interactions"),
        count_where(F.col("is_conversion")).alias("conversions"),
    )
    zero = F.lit(0).cast("long")
    return (
        customers_master.select("customer_id", "customer_segment", "status")
        .join(orders, "customer_id", "left")
        .join(tickets, "customer_id", "left")
        .join(sessions, "customer_id", "left")
        .join(interactions, "customer_id", "left")
        .select(
            "customer_id",
            "customer_segment",
            "status",
            F.coalesce("orders", zero).alias("orders"),
            F.coalesce("completed_orders", zero).alias("completed_orders"),
            "total_spend",
            "last_order_at",
            F.coalesce("tickets", zero).alias("tickets"),
            F.coalesce("sessions", zero).alias("sessions"),
            F.coalesce("interactions", zero).alias("interactions"),
            F.coalesce("conversions", zero).alias("conversions"),
        )
    )


def customer_monthly_cohorts(order_transactions: DataFrame) -> DataFrame:
    """Share of each first-order-month cohort still ordering in later months.

    Orders are reduced to distinct (customer, month) activity first; a
    customer's cohort is the minimum over at most one row per month, so the
    window that finds it holds a handful of rows per customer.
    """
    activity = (
        order_transactions.where(F.col("customer_id").isNotNull())
        .select("customer_id", month_start(F.col("order_datetime")).alias("month"))
        .where(F.col("month").isNotNull())
        .distinct()
    )
    by_customer = Window.partitionBy("customer_id")
    offsets = activity.select(
        "customer_id",
        F.min("month").over(by_customer).alias("cohort_month"),
        "month",
    ).select(
        "cohort_month",
        (month_index(F.col("month")) - month_index(F.col("cohort_month"))).cast("int").alias("month_offset"),
    )
    counts = offsets.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active_customers"))
    by_cohort = Window.partitionBy("cohort_month")
    size = F.max(F.when(F.col("month_offset") == 0, F.col("active_customers"))).over(by_cohort)
    return counts.select(
        "cohort_month",
        "month_offset",
        size.alias("cohort_size"),
        "active_customers",
        (F.col("active_customers") / size).alias("retention"),
    )


def top_restaurants_per_city(
    restaurants_master: DataFrame, order_transactions: DataFrame, top_n: int = 10
) -> DataFrame:
    """The ``top_n`` restaurants per city by distinct completed orders.

    Ranking uses ``row_number`` with a ``rank <= top_n`` filter, which Spark
    turns into a per-partition group limit before the shuffle.
    """
    completed = order_transactions.where(F.col("order_status") == COMPLETED)
    per_order = completed.groupBy("order_id").agg(
        F.any_value("restaurant_id").alias("restaurant_id"), F.any_value("total_amount").alias("total_amount")
    )
    per_restaurant = per_order.groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("completed_orders"),
        F.sum("total_amount").cast("decimal(28,2)").alias("revenue"),
    )
    ranked = per_restaurant.join(
        restaurants_master.select("restaurant_id", "city", F.col("name").alias("restaurant_name")),
        "restaurant_id",
    )
    w = Window.partitionBy("city").orderBy(F.col("completed_orders").desc(), F.col("restaurant_id").asc())
    return (
        ranked.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top_n)
        .select("city", "rank", "restaurant_id", "restaurant_name", "completed_orders", "revenue")
    )


def restaurant_reorder_rate(order_transactions: DataFrame, restaurants_master: DataFrame) -> DataFrame:
    """Per restaurant: customers, customers with two or more distinct orders, and their share."""
    o = order_transactions.where(F.col("customer_id").isNotNull() & F.col("restaurant_id").isNotNull())
    per_customer = o.groupBy("restaurant_id", "customer_id").agg(F.count_distinct("order_id").alias("n_orders"))
    per_restaurant = per_customer.groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("customers"),
        count_where(F.col("n_orders") >= 2).alias("repeat_customers"),
    )
    names = restaurants_master.select("restaurant_id", F.col("name").alias("restaurant_name"))
    return per_restaurant.join(names, "restaurant_id", "left").select(
        "restaurant_id",
        "restaurant_name",
        "customers",
        "repeat_customers",
        (F.col("repeat_customers") / F.col("customers")).alias("reorder_rate"),
    )
