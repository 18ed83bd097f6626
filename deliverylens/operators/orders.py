"""Order-centred intermediate models: enriched orders and lifetime customer orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import days_between, r2
from .partials import CUSTOMER_ORDERS, mean_of


def int_order_enriched(
    stg_orders: DataFrame,
    stg_customers: DataFrame,
    stg_drivers: DataFrame,
    stg_restaurants: DataFrame,
) -> DataFrame:
    """Each staged order with customer, driver and restaurant attributes.

    Three left joins on the masters' keys: an order is never dropped, and its
    attributes are NULL when the ID is NULL or unknown.  The masters are joined
    as they are; when one is small enough Spark broadcasts it at run time
    (adaptive execution), otherwise it is a sort-merge join on the key.
    """
    customers = stg_customers.select(
        "customer_id",
        "customer_segment",
        "customer_status",
        F.col("signup_date").alias("customer_signup_date"),
        "gender",
    )
    drivers = stg_drivers.select(
        "driver_id",
        "vehicle_type",
        F.col("region").alias("driver_region"),
        "driver_rating",
        "bonus_tier",
    )
    restaurants = stg_restaurants.select(
        "restaurant_id",
        "restaurant_name",
        F.col("category").alias("restaurant_category"),
        F.col("city").alias("restaurant_city"),
        F.col("average_rating").alias("restaurant_rating"),
    )
    o = stg_orders.alias("o")
    return (
        o.join(customers.alias("c"), F.col("o.customer_id") == F.col("c.customer_id"), "left")
        .join(drivers.alias("d"), F.col("o.driver_id") == F.col("d.driver_id"), "left")
        .join(restaurants.alias("r"), F.col("o.restaurant_id") == F.col("r.restaurant_id"), "left")
        .select(
            "o.*",
            "c.customer_segment",
            "c.customer_status",
            "c.customer_signup_date",
            "c.gender",
            "d.vehicle_type",
            "d.driver_region",
            "d.driver_rating",
            "d.bonus_tier",
            "r.restaurant_name",
            "r.restaurant_category",
            "r.restaurant_city",
            "r.restaurant_rating",
        )
    )


def int_customer_orders(stg_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Lifetime orders, spend, active span and repeat flag per customer ID in orders.

    ``total_spend`` adds 0 for orders that are not completed, so it is 0 for a
    customer without completed orders and NULL only when every order is
    completed with a NULL amount.  ``active_days_span`` counts midnights crossed
    between the first and last order of any status.
    """
    return customer_orders(CUSTOMER_ORDERS.of(stg_orders), stg_customers)


def customer_orders(totals: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """:func:`int_customer_orders` from the customers' order totals."""
    totals = totals.withColumn("_mean_value", mean_of("amount")).alias("t")
    customers = stg_customers.alias("c")
    return totals.join(customers, F.col("t.customer_id") == F.col("c.customer_id"), "left").select(
        F.col("t.customer_id").alias("customer_id"),
        "c.signup_date",
        "c.customer_segment",
        "c.customer_status",
        "c.referral_source",
        "c.gender",
        "t.total_orders",
        "t.completed_orders",
        F.col("t.total_spend").cast("decimal(28,2)").alias("total_spend"),
        r2(F.col("t._mean_value")).alias("avg_order_value"),
        "t.first_order_datetime",
        "t.last_order_datetime",
        days_between(F.col("t.first_order_datetime"), F.col("t.last_order_datetime")).alias("active_days_span"),
        (F.col("t.completed_orders") > 1).alias("is_repeat_customer"),
    )
