"""What came of it: deliveries added by incentives, and how long customers stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import day_index, exact_mean, month_index, round_half_up


def incentive_effect(driver_incentive_logs: DataFrame, order_transactions: DataFrame, drivers_master: DataFrame) -> DataFrame:
    """Deliveries that each incentive program added, measured against drivers without incentives.

    A driver counts as treated in a month in which they have a record of the
    program, after a month without any record.  The change in their completed
    orders from the month before is compared with the mean change of the drivers
    of their region that have no record in either month.  Months without orders
    of their own or in the month before, and drivers without a region, are left out.

    One row per program: incentive_program, treated_months, matched_months (those
    with drivers to compare with), treated_change, control_change, effect (their
    difference) and bonus_paid for the matched months.

    The drivers compared with are never listed: their sums are those of the whole
    region less those of the drivers with records.
    """
    region = F.translate(F.trim("region"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    drivers = drivers_master.where("region IS NOT NULL").select("driver_id", region.alias("region"))
    orders = order_transactions.select("order_id", "driver_id", "order_status", month_index(F.col("order_datetime")).alias("month"))
    months = orders.select("month").distinct()
    months = months.join(months.select((F.col("month") + 1).alias("month")), "month", "left_semi")

    completed = orders.where("order_status = 'completed' AND driver_id IS NOT NULL").dropDuplicates(["order_id"]).groupBy("driver_id", "month").agg(F.count(F.lit(1)).alias("n"))
    changes = (
        completed.union(completed.select("driver_id", F.col("month") + 1, -F.col("n")))
        .groupBy("driver_id", "month").agg(F.sum("n").alias("change"))
        .join(drivers, "driver_id").join(months, "month", "left_semi")
    )
    records = driver_incentive_logs.select("driver_id", "incentive_program", "bonus_amount", "bonus_qualified", month_index(F.col("applied_date")).alias("month"))
    active = records.select("driver_id", "month").distinct()
    after = active.select("driver_id", (F.col("month") + 1).alias("month"))
    with_records = active.union(after).distinct().join(drivers, "driver_id").join(months, "month", "left_semi")

    change = F.coalesce("change", F.lit(0))
    all_drivers = drivers.groupBy("region").agg(F.count(F.lit(1)).alias("drivers"))
    region_change = changes.groupBy("region", "month").agg(F.sum("change").alias("region_change"))
    apart = (
        with_records.join(changes.drop("region"), ["driver_id", "month"], "left")
        .groupBy("region", "month").agg(F.count(F.lit(1)).alias("apart"), F.sum(change).alias("apart_change"))
    )
    controls = apart.join(all_drivers, "region").join(region_change, ["region", "month"], "left").select(
        "region", "month", F.try_divide(F.coalesce("region_change", F.lit(0)) - F.col("apart_change"), F.col("drivers") - F.col("apart")).alias("control")
    )

    paid = F.sum(F.when(F.col("bonus_qualified"), F.col("bonus_amount")))
    treated = (
        records.groupBy("incentive_program", "driver_id", "month").agg(paid.alias("bonus"))
        .join(after, ["driver_id", "month"], "left_anti")
        .join(drivers, "driver_id").join(months, "month", "left_semi")
        .join(changes.drop("region"), ["driver_id", "month"], "left")
        .join(controls, ["region", "month"], "left")
    )
    matched = F.col("control").isNotNull()
    means = treated.groupBy("incentive_program").agg(
        F.count(F.lit(1)).alias("treated_months"),
        F.count("control").alias("matched_months"),
        exact_mean(F.when(matched, change)).alias("treated"),
        F.avg("control").alias("control"),
        F.coalesce(F.sum(F.when(matched, F.col("bonus"))), F.lit(0)).cast("decimal(28,2)").alias("bonus_paid"),
    )
    return means.select(
        "incentive_program",
        "treated_months",
        "matched_months",
        round_half_up(F.col("treated"), 8).alias("treated_change"),
        round_half_up(F.col("control"), 8).alias("control_change"),
        round_half_up(F.col("treated") - F.col("control"), 8).alias("effect"),
        "bonus_paid",
    )


def customer_active_lifetime(order_transactions: DataFrame, customers_master: DataFrame, inactive_days: int = 90) -> DataFrame:
    """Share of customers still active so many days after their first order, per referral source.

    A customer becomes inactive ``inactive_days`` after an order that no other
    follows by then; coming back later doesn't count.  Customers for whom that
    day lies after the latest order of all are still active: they count for as
    long as they have been seen (Kaplan-Meier estimate).

    One row per referral source, NULL for unknown customers, and number of days
    after which somebody became inactive: referral_source, lifetime_days, at_risk
    (customers seen at least that long), became_inactive and survival.
    """
    day = day_index(F.col("order_datetime"))
    last = order_transactions.agg(F.max(day)).first()[0]
    days = order_transactions.where("customer_id IS NOT NULL").select("customer_id", day.alias("day")).distinct()
    following = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    gone = F.col("day") + inactive_days
    is_gone = (gone <= F.lit(last)) & (F.col("following").isNull() | (F.col("following") > gone))
    seen = days.withColumn("following", following).groupBy("customer_id").agg(F.min("day").alias("first"), F.min(F.when(is_gone, gone)).alias("gone"))
    spans = seen.join(customers_master.select("customer_id", "referral_source"), "customer_id", "left").groupBy(
        "referral_source", (F.coalesce("gone", F.lit(last)) - F.col("first")).cast("int").alias("lifetime_days")
    ).agg(F.count(F.lit(1)).alias("customers"), F.count("gone").alias("became_inactive"))
    # From here on there is at most one row per referral source and day.
    source = Window.partitionBy("referral_source")
    at_risk = spans.withColumn("at_risk", F.sum("customers").over(source.orderBy(F.desc("lifetime_days")))).where("became_inactive > 0")
    survival = F.product(1 - F.col("became_inactive") / F.col("at_risk")).over(source.orderBy("lifetime_days"))
    return at_risk.select("referral_source", "lifetime_days", "at_risk", "became_inactive", survival.alias("survival"))
