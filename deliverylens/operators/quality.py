"""Data-quality operators: key checks, referential integrity, time order and copies.

A check passes when it returns no failing rows.  Every check here is one
aggregation per table (partial aggregation before the shuffle), never a
collect of the data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import count_where

# (staging table, key column) for the unique and not_null checks, plus the
# extra not_null check on the orders' customer.
STAGING_KEYS: list[tuple[str, str]] = [
    ("stg_customers", "customer_id"),
    ("stg_drivers", "driver_id"),
    ("stg_restaurants", "restaurant_id"),
    ("stg_orders", "order_id"),
    ("stg_order_status_logs", "log_id"),
    ("stg_campaigns", "campaign_id"),
    ("stg_campaign_interactions", "interaction_id"),
    ("stg_support_tickets", "ticket_id"),
    ("stg_support_ticket_logs", "log_id"),
    ("stg_driver_incentives", "log_id"),
    ("stg_app_sessions", "session_id"),
]
EXTRA_NOT_NULL: list[tuple[str, str]] = [("stg_orders", "customer_id")]


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Every non-NULL value of ``column`` that occurs on more than one row, with its count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("unique_field"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """The rows where ``column`` is NULL, all columns, repeats kept."""
    return df.where(F.col(column).isNull())


def _table_key_checks(table_name: str, df: DataFrame, key: str, not_null_extra: list[str]) -> DataFrame:
    """Unique and not-null failures of one table's key from a single aggregation.

    Rows are counted per key value first (one shuffle, partially aggregated),
    carrying NULL counts for any extra not-null columns; then one tiny global
    aggregate yields every failure count of the table.
    """
    per_key = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"),
        *[count_where(F.col(c).isNull()).alias(f"_null_{c}") for c in not_null_extra],
    )
    totals = per_key.agg(
        count_where(F.col(key).isNotNull() & (F.col("_n") > 1)).alias("unique_failures"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).alias("null_failures"),
        *[F.coalesce(F.sum(f"_null_{c}"), F.lit(0)).alias(f"extra_{c}") for c in not_null_extra],
    )
    checks = [
        F.struct(F.lit(key).alias("column_name"), F.lit("unique").alias("check_name"), F.col("unique_failures").alias("failures")),
        F.struct(F.lit(key).alias("column_name"), F.lit("not_null").alias("check_name"), F.col("null_failures").alias("failures")),
    ] + [
        F.struct(F.lit(c).alias("column_name"), F.lit("not_null").alias("check_name"), F.col(f"extra_{c}").alias("failures"))
        for c in not_null_extra
    ]
    return totals.select(F.inline(F.array(*checks))).select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        "check_name",
        F.col("failures").cast("long").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )


def staging_key_checks(staging: dict[str, DataFrame]) -> DataFrame:
    """The 23 key checks on the staging tables: one row per check with its failure count.

    ``failures`` is, for ``unique``, the number of distinct non-NULL key values
    on more than one row and, for ``not_null``, the number of NULL rows.
    """
    parts = []
    for table, key in STAGING_KEYS:
        extra = [c for t, c in EXTRA_NOT_NULL if t == table]
        parts.append(_table_key_checks(table, staging[table], key, extra))
    return reduce(DataFrame.unionByName, parts)


# child table, child column, parent table, parent column
RELATIONS: list[tuple[str, str, str, str]] = [
    ("order_transactions", "customer_id", "customers_master", "customer_id"),
    ("order_transactions", "restaurant_id", "restaurants_master", "restaurant_id"),
    ("order_transactions", "driver_id", "drivers_master", "driver_id"),
    ("order_status_logs", "order_id", "order_transactions", "order_id"),
    ("support_tickets", "order_id", "order_transactions", "order_id"),
    ("campaign_interactions", "order_id", "order_transactions", "order_id"),
    ("support_tickets", "customer_id", "customers_master", "customer_id"),
    ("support_tickets", "driver_id", "drivers_master", "driver_id"),
    ("support_tickets", "restaurant_id", "restaurants_master", "restaurant_id"),
    ("support_ticket_status_logs", "ticket_id", "support_tickets", "ticket_id"),
    ("campaign_interactions", "campaign_id", "campaign_master", "campaign_id"),
    ("campaign_interactions", "customer_id", "customers_master", "customer_id"),
    ("campaign_interactions", "session_id", "customer_app_sessions", "session_id"),
    ("driver_incentive_logs", "driver_id", "drivers_master", "driver_id"),
    ("customer_app_sessions", "customer_id", "customers_master", "customer_id"),
]


def orphan_keys(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Values of ``column`` that match no parent key, NULL among them, with their number of rows: orphan_key, child_rows.

    The child is reduced to one row per key value before it meets the parent,
    so a hot key costs a single row.
    """
    per_key = child.groupBy(F.col(column).alias("orphan_key")).agg(F.count(F.lit(1)).alias("child_rows"))
    return per_key.join(parent.select(F.col(parent_column).alias("orphan_key")), "orphan_key", "left_anti")


def orphan_rows(child: DataFrame, column: str, orphans: DataFrame) -> DataFrame:
    """Child rows whose non-NULL ``column`` is one of the ``orphans`` (orphan_key)."""
    return child.join(orphans.select(F.col("orphan_key").alias(column)), column, "left_semi").select(*child.columns)


def orphan_counts(orphans: DataFrame) -> DataFrame:
    """NULL rows, orphan rows and distinct orphan keys per ``relation`` of ``orphans`` (relation, orphan_key, child_rows)."""
    null = F.col("orphan_key").isNull()
    rows_where = lambda condition: F.sum(F.when(condition, F.col("child_rows")).otherwise(0)).cast("long")
    return orphans.groupBy("relation").agg(
        rows_where(null).alias("null_rows"), rows_where(~null).alias("orphan_rows"), F.count("orphan_key").alias("orphan_keys")
    )


# rule name, source, record id column, earlier timestamp, later timestamp;
# the rule fires when the later-named timestamp precedes the earlier-named one.
TIME_RULES: list[tuple[str, str, str, str, str]] = [
    ("pickup_before_order", "order_transactions", "order_id", "order_datetime", "pickup_datetime"),
    ("delivery_before_pickup", "order_transactions", "order_id", "pickup_datetime", "delivery_datetime"),
    ("resolved_before_opened", "support_tickets", "ticket_id", "opened_datetime", "resolved_datetime"),
    ("session_end_before_start", "customer_app_sessions", "session_id", "session_start", "session_end"),
]


def time_order_violations(sources: dict[str, DataFrame]) -> DataFrame:
    """One row per (source, record, rule) whose timestamps run backwards.

    A rule with a NULL side does not fire.  ``event_time`` is the timestamp
    that comes too early; repeated rows collapse to one.
    """
    parts = []
    for rule, source, id_col, first, second in TIME_RULES:
        df = sources[source]
        parts.append(
            df.where(F.col(second) < F.col(first)).select(
                F.lit(source).alias("source_name"),
                F.col(id_col).cast("long").alias("record_id"),
                F.lit(rule).alias("rule"),
                F.col(second).alias("event_time"),
            )
        )
    flagged = reduce(DataFrame.unionByName, parts)
    return flagged.groupBy("source_name", "record_id", "rule").agg(F.min("event_time").alias("event_time"))


def rows_passing_time_rules(source: str, df: DataFrame) -> DataFrame:
    """Rows of ``source`` that break none of its time-order rules."""
    rules = [(first, second) for _, s, _, first, second in TIME_RULES if s == source]
    if not rules:
        return df
    bad = reduce(lambda a, b: a | b, [F.coalesce(F.col(s) < F.col(f), F.lit(False)) for f, s in rules])
    return df.where(~bad)


COPY_CHUNK = 100_000


def one_of_each(df: DataFrame, key: str) -> DataFrame:
    """One row per value of ``key``, NULL counting as one value, of rows that are exact copies where they share it."""
    return df.groupBy(key).agg(F.any_value(F.struct(*df.columns)).alias("_row")).select("_row.*")


def extra_copies(kept: DataFrame, df: DataFrame, key: str) -> DataFrame:
    """The rows of ``df`` beyond those in ``kept``, which holds one row of each ``key``.

    Only the keys of ``df`` are read and counted; the copies are regenerated
    from the kept row, in chunks of at most ``COPY_CHUNK`` rows that are spread
    over tasks.  A key with a huge number of copies thus neither builds a large
    array nor lands in one task.
    """
    repeated = df.groupBy(F.col(key).alias("_key")).agg((F.count(F.lit(1)) - 1).alias("_extra")).where("_extra > 0")
    chunks = kept.join(repeated, F.col(key).eqNullSafe(F.col("_key"))).select(
        F.struct(*kept.columns).alias("_row"),
        "_extra",
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_extra") - 1) / COPY_CHUNK).cast("long"))).alias("_chunk"),
    )
    size = F.least(F.lit(COPY_CHUNK).cast("long"), F.col("_extra") - F.col("_chunk") * COPY_CHUNK)
    return (
        chunks.repartition("_chunk", "_row")
        .select("_row", F.explode(F.sequence(F.lit(1).cast("long"), size)).alias("_i"))
        .select("_row.*")
    )
