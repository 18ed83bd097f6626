"""Declared schemas of the eleven raw source tables.

Column names and order follow the staging models; types are those the batch
jobs deliver: zone-less timestamps, ``decimal(18,2)`` money and ``bigint`` IDs.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

SOURCE_DDL: dict[str, str] = {
    "customers_master": (
        "customer_id BIGINT, signup_date DATE, customer_segment STRING, status STRING, "
        "referral_source STRING, birth_year INT, gender STRING, preferred_device STRING"
    ),
    "drivers_master": (
        "driver_id BIGINT, join_date DATE, vehicle_type STRING, region STRING, "
        "active_status STRING, driver_rating DOUBLE, bonus_tier STRING"
    ),
    "restaurants_master": (
        "restaurant_id BIGINT, name STRING, category STRING, city STRING, "
        "average_rating DOUBLE, active_status STRING, prep_time_min INT"
    ),
    "campaign_master": (
        "campaign_id BIGINT, campaign_name STRING, start_date DATE, end_date DATE, "
        "campaign_type STRING, objective STRING, channel STRING, budget DECIMAL(18,2), "
        "cost_model STRING, targeting_strategy STRING, is_active BOOLEAN"
    ),
    "order_transactions": (
        "order_id BIGINT, customer_id BIGINT, restaurant_id BIGINT, driver_id BIGINT, "
        "order_datetime TIMESTAMP_NTZ, pickup_datetime TIMESTAMP_NTZ, "
        "delivery_datetime TIMESTAMP_NTZ, order_status STRING, delivery_zone STRING, "
        "total_amount DECIMAL(18,2), payment_method STRING, is_late_delivery BOOLEAN, "
        "delivery_distance_km DECIMAL(18,2)"
    ),
    "order_status_logs": (
        "log_id BIGINT, order_id BIGINT, status STRING, status_datetime TIMESTAMP_NTZ, "
        "updated_by STRING"
    ),
    "support_tickets": (
        "ticket_id BIGINT, order_id BIGINT, customer_id BIGINT, driver_id BIGINT, "
        "restaurant_id BIGINT, issue_type STRING, issue_sub_type STRING, channel STRING, "
        "opened_datetime TIMESTAMP_NTZ, resolved_datetime TIMESTAMP_NTZ, status STRING, "
        "csat_score INT, compensation_amount DECIMAL(18,2), resolved_by_agent_id BIGINT"
    ),
    "support_ticket_status_logs": (
        "log_id BIGINT, ticket_id BIGINT, status STRING, status_datetime TIMESTAMP_NTZ, "
        "agent_id BIGINT"
    ),
    "campaign_interactions": (
        "interaction_id BIGINT, campaign_id BIGINT, customer_id BIGINT, "
        "interaction_datetime TIMESTAMP_NTZ, event_type STRING, platform STRING, "
        "device_type STRING, ad_cost DECIMAL(18,2), order_id BIGINT, "
        "is_new_customer BOOLEAN, revenue DECIMAL(18,2), session_id BIGINT"
    ),
    "driver_incentive_logs": (
        "log_id BIGINT, driver_id BIGINT, incentive_program STRING, "
        "bonus_amount DECIMAL(18,2), applied_date DATE, delivery_target INT, "
        "actual_deliveries INT, bonus_qualified BOOLEAN, region STRING"
    ),
    "customer_app_sessions": (
        "session_id BIGINT, customer_id BIGINT, session_start TIMESTAMP_NTZ, "
        "session_end TIMESTAMP_NTZ, device_type STRING, os_version STRING, "
        "app_version STRING, location STRING"
    ),
}

SOURCE_NAMES: tuple[str, ...] = tuple(SOURCE_DDL)

#: Tables that single queries read beside the eleven sources of the warehouse.
EXTRA_DDL: dict[str, str] = {
    "driver_ratings": "rating_id BIGINT, driver_id BIGINT, order_id BIGINT, rated_at TIMESTAMP_NTZ, rating INT",
}

# The first column of each event source identifies a row; rows that share it
# are exact copies delivered twice.
EVENT_SOURCE_KEYS: dict[str, str] = {
    "order_transactions": "order_id",
    "order_status_logs": "log_id",
    "support_ticket_status_logs": "log_id",
    "campaign_interactions": "interaction_id",
}


def source_schema(name: str) -> StructType:
    """The declared ``StructType`` of a source table."""
    return StructType.fromDDL((SOURCE_DDL | EXTRA_DDL)[name])
