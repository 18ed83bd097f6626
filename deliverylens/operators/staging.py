"""Staging: one model per source, pinning column names and adding derived time fields.

Staging never filters, deduplicates, trims, recases or casts: every input row
becomes exactly one output row, dirty values included, so that data problems
stay visible to the checks and reports downstream.  Each function is a single
projection and runs inside the scan's code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..functions import minutes_between, month_start


def stg_customers(customers_master: DataFrame) -> DataFrame:
    """Customers with ``status`` renamed to ``customer_status``."""
    c = customers_master
    return c.select(
        "customer_id",
        "signup_date",
        "customer_segment",
        c.status.alias("customer_status"),
        "referral_source",
        "birth_year",
        "gender",
        "preferred_device",
    )


def stg_drivers(drivers_master: DataFrame) -> DataFrame:
    """Drivers as delivered; region keeps its case and stray spaces."""
    return drivers_master.select(
        "driver_id", "join_date", "vehicle_type", "region", "active_status", "driver_rating", "bonus_tier"
    )


def stg_restaurants(restaurants_master: DataFrame) -> DataFrame:
    """Restaurants with ``name`` renamed to ``restaurant_name`` (byte for byte)."""
    r = restaurants_master
    return r.select(
        "restaurant_id",
        r["name"].alias("restaurant_name"),
        "category",
        "city",
        "average_rating",
        "active_status",
        "prep_time_min",
    )


def stg_campaigns(campaign_master: DataFrame) -> DataFrame:
    """Campaigns as delivered, including one that ends before it starts."""
    return campaign_master.select(
        "campaign_id",
        "campaign_name",
        "start_date",
        "end_date",
        "campaign_type",
        "objective",
        "channel",
        "budget",
        "cost_model",
        "targeting_strategy",
        "is_active",
    )


def stg_orders(order_transactions: DataFrame) -> DataFrame:
    """Orders plus ``order_month`` and wait, delivery and total minutes.

    Minutes count minute boundaries crossed on the zone-less clock and keep
    their sign, so a delivery stamped before pickup gives a negative value.
    """
    o = order_transactions
    return o.select(
        "order_id",
        "customer_id",
        "restaurant_id",
        "driver_id",
        "order_datetime",
        "pickup_datetime",
        "delivery_datetime",
        "order_status",
        "delivery_zone",
        "total_amount",
        "payment_method",
        "is_late_delivery",
        "delivery_distance_km",
        month_start(o.order_datetime).alias("order_month"),
        minutes_between(o.order_datetime, o.pickup_datetime).alias("wait_time_min"),
        minutes_between(o.pickup_datetime, o.delivery_datetime).alias("delivery_time_min"),
        minutes_between(o.order_datetime, o.delivery_datetime).alias("total_time_min"),
    )


def stg_order_status_logs(order_status_logs: DataFrame) -> DataFrame:
    """Order status changes as delivered; upper-case statuses and repeats stay."""
    return order_status_logs.select("log_id", "order_id", "status", "status_datetime", "updated_by")


def stg_support_tickets(support_tickets: DataFrame) -> DataFrame:
    """Tickets with ``status`` renamed to ``ticket_status``, plus month and resolution minutes."""
    t = support_tickets
    return t.select(
        "ticket_id",
        "order_id",
        "customer_id",
        "driver_id",
        "restaurant_id",
        "issue_type",
        "issue_sub_type",
        "channel",
        "opened_datetime",
        "resolved_datetime",
        t.status.alias("ticket_status"),
        "csat_score",
        "compensation_amount",
        "resolved_by_agent_id",
        month_start(t.opened_datetime).alias("opened_month"),
        minutes_between(t.opened_datetime, t.resolved_datetime).alias("resolution_time_min"),
    )


def stg_support_ticket_logs(support_ticket_status_logs: DataFrame) -> DataFrame:
    """Ticket status changes as delivered."""
    return support_ticket_status_logs.select("log_id", "ticket_id", "status", "status_datetime", "agent_id")


def stg_campaign_interactions(campaign_interactions: DataFrame) -> DataFrame:
    """Ad interactions plus ``interaction_month``; unknown campaigns and customers stay."""
    i = campaign_interactions
    return i.select(
        "interaction_id",
        "campaign_id",
        "customer_id",
        "interaction_datetime",
        "event_type",
        "platform",
        "device_type",
        "ad_cost",
        "order_id",
        "is_new_customer",
        "revenue",
        "session_id",
        month_start(i.interaction_datetime).alias("interaction_month"),
    )


def stg_driver_incentives(driver_incentive_logs: DataFrame) -> DataFrame:
    """Incentive records as delivered; ``bonus_qualified`` is not recomputed."""
    return driver_incentive_logs.select(
        "log_id",
        "driver_id",
        "incentive_program",
        "bonus_amount",
        "applied_date",
        "delivery_target",
        "actual_deliveries",
        "bonus_qualified",
        "region",
    )


def stg_app_sessions(customer_app_sessions: DataFrame) -> DataFrame:
    """App sessions plus ``session_duration_min`` (NULL without an end, negative if reversed)."""
    s = customer_app_sessions
    return s.select(
        "session_id",
        "customer_id",
        "session_start",
        "session_end",
        "device_type",
        "os_version",
        "app_version",
        "location",
        minutes_between(s.session_start, s.session_end).alias("session_duration_min"),
    )
