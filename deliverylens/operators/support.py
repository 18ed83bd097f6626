"""Customer-service models: enriched tickets and the three complaint reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import count_where, day_index, exact_mean, minutes_between, month_start, r2, r4, rate, ratio, sort_asc
from .partials import DRIVER_ORDERS, LATEST_ORDERS, RESTAURANT_ORDERS


def int_ticket_enriched(
    stg_support_tickets: DataFrame,
    stg_drivers: DataFrame,
    stg_restaurants: DataFrame,
    stg_orders: DataFrame,
) -> DataFrame:
    """Each staged ticket with driver, restaurant and order attributes.

    Driver and restaurant come from the ticket's own IDs, not its order's.  A
    ticket whose order ID sits on several order rows (copies delivered twice)
    appears once per order row.
    """
    t = stg_support_tickets.alias("t")
    drivers = stg_drivers.select("driver_id", "vehicle_type", F.col("region").alias("driver_region"), "driver_rating")
    restaurants = stg_restaurants.select(
        "restaurant_id",
        "restaurant_name",
        F.col("category").alias("restaurant_category"),
        F.col("city").alias("restaurant_city"),
    )
    orders = stg_orders.select(
        "order_id", "order_status", F.col("total_amount").alias("order_amount"), "delivery_zone"
    )
    return (
        t.join(drivers.alias("d"), F.col("t.driver_id") == F.col("d.driver_id"), "left")
        .join(restaurants.alias("r"), F.col("t.restaurant_id") == F.col("r.restaurant_id"), "left")
        .join(orders.alias("o"), F.col("t.order_id") == F.col("o.order_id"), "left")
        .select(
            "t.*",
            "d.vehicle_type",
            "d.driver_region",
            "d.driver_rating",
            "r.restaurant_name",
            "r.restaurant_category",
            "r.restaurant_city",
            "o.order_status",
            "o.order_amount",
            "o.delivery_zone",
        )
    )


def report_complaint_summary(int_ticket_enriched: DataFrame) -> DataFrame:
    """Ticket volume, resolution, compensation and satisfaction per month and issue.

    A ticket with a NULL status is neither resolved nor unresolved.
    """
    t = int_ticket_enriched
    return (
        t.groupBy(
            F.col("opened_month").alias("report_month"),
            "issue_type",
            "issue_sub_type",
        )
        .agg(
            F.count(F.lit(1)).alias("total_tickets"),
            count_where(t.ticket_status == "resolved").alias("resolved_tickets"),
            count_where(t.ticket_status != "resolved").alias("unresolved_tickets"),
            r2(exact_mean(t.resolution_time_min)).alias("avg_resolution_time_min"),
            F.min("resolution_time_min").alias("min_resolution_time_min"),
            F.max("resolution_time_min").alias("max_resolution_time_min"),
            F.sum("compensation_amount").cast("decimal(28,2)").alias("total_compensation"),
            r2(exact_mean(t.compensation_amount)).alias("avg_compensation"),
            r2(exact_mean(t.csat_score)).alias("avg_csat_score"),
            F.count_distinct("customer_id").alias("unique_customers"),
            F.count_distinct("driver_id").alias("unique_drivers_involved"),
            F.count_distinct("restaurant_id").alias("unique_restaurants_involved"),
        )
        .orderBy(*sort_asc("report_month", "issue_type", "issue_sub_type"))
    )


def report_driver_complaints(
    int_ticket_enriched: DataFrame, stg_drivers: DataFrame, stg_orders: DataFrame
) -> DataFrame:
    """Complaint mix, resolution and complaint rate per driver named on tickets.

    Every ticket carrying the driver's ID counts, whatever its issue; the rate
    divides by all the driver's order rows.  Tickets are aggregated before the
    driver attributes are attached, so the joins move one row per driver.
    """
    return driver_complaints(int_ticket_enriched, stg_drivers, DRIVER_ORDERS.of(stg_orders))


def driver_complaints(int_ticket_enriched: DataFrame, stg_drivers: DataFrame, order_totals: DataFrame) -> DataFrame:
    """:func:`report_driver_complaints` from the drivers' order totals."""
    t = int_ticket_enriched.where(F.col("driver_id").isNotNull())
    grouped = t.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("total_complaints"),
        count_where(t.issue_type == "rider").alias("rider_complaints"),
        count_where(t.issue_type == "delivery").alias("delivery_complaints"),
        count_where(t.issue_sub_type == "rude").alias("rude_complaints"),
        count_where(t.issue_sub_type == "no_mask").alias("no_mask_complaints"),
        count_where(t.issue_sub_type == "late").alias("late_complaints"),
        count_where(t.issue_sub_type == "not_delivered").alias("not_delivered_complaints"),
        r2(exact_mean(t.resolution_time_min)).alias("avg_resolution_time_min"),
        r2(exact_mean(t.csat_score)).alias("avg_csat_after_complaint"),
        F.sum("compensation_amount").cast("decimal(28,2)").alias("total_compensation"),
    ).alias("g")
    drivers = stg_drivers.select("driver_id", "vehicle_type", "region", "driver_rating", "active_status").alias("d")
    orders = order_totals.select("driver_id", "total_orders").alias("o")
    return (
        grouped.join(drivers, F.col("g.driver_id") == F.col("d.driver_id"), "left")
        .join(orders, F.col("g.driver_id") == F.col("o.driver_id"), "left")
        .select(
            F.col("g.driver_id").alias("driver_id"),
            "d.vehicle_type",
            "d.region",
            "d.driver_rating",
            "d.active_status",
            "g.total_complaints",
            "g.rider_complaints",
            "g.delivery_complaints",
            "g.rude_complaints",
            "g.no_mask_complaints",
            "g.late_complaints",
            "g.not_delivered_complaints",
            "g.avg_resolution_time_min",
            "g.avg_csat_after_complaint",
            "g.total_compensation",
            "o.total_orders",
            rate(F.col("g.total_complaints"), F.col("o.total_orders")).alias("complaint_to_order_ratio"),
        )
        .orderBy(F.col("total_complaints").desc(), *sort_asc("driver_id"))
    )


def report_restaurant_quality(
    int_ticket_enriched: DataFrame, stg_restaurants: DataFrame, stg_orders: DataFrame
) -> DataFrame:
    """Complaint mix, compensation, complaint rate and reordering per restaurant on tickets.

    A complainant counts as reordering when they have an order at the
    restaurant, of any status and with no time limit, strictly after one of
    their tickets there was opened.  Orders are reduced to the latest one per
    customer and restaurant, which answers that with one equi-join.
    """
    known = stg_orders.where(F.col("customer_id").isNotNull() & F.col("restaurant_id").isNotNull())
    return restaurant_quality(int_ticket_enriched, stg_restaurants, RESTAURANT_ORDERS.of(stg_orders), LATEST_ORDERS.of(known))


def restaurant_quality(
    int_ticket_enriched: DataFrame, stg_restaurants: DataFrame, order_totals: DataFrame, latest_orders: DataFrame
) -> DataFrame:
    """:func:`report_restaurant_quality` from order totals and latest orders."""
    t = int_ticket_enriched.where(F.col("restaurant_id").isNotNull()).join(
        latest_orders, ["customer_id", "restaurant_id"], "left"
    )
    reordered_after = F.col("latest_order") > F.col("opened_datetime")
    grouped = t.groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("total_complaints"),
        count_where(t.issue_type == "food").alias("food_complaints"),
        count_where(t.issue_sub_type == "wrong_item").alias("wrong_item_complaints"),
        count_where(t.issue_sub_type == "cold").alias("cold_food_complaints"),
        count_where(t.issue_type == "payment").alias("payment_complaints"),
        r2(exact_mean(t.resolution_time_min)).alias("avg_resolution_time_min"),
        r2(exact_mean(t.csat_score)).alias("avg_csat_score"),
        F.sum("compensation_amount").cast("decimal(28,2)").alias("total_compensation"),
        r2(exact_mean(t.compensation_amount)).alias("avg_compensation"),
        F.count_distinct("customer_id").alias("unique_affected_customers"),
        F.count_distinct(F.when(reordered_after, F.col("customer_id"))).alias("_reordered"),
    ).alias("g")
    restaurants = stg_restaurants.select(
        "restaurant_id", "restaurant_name", F.col("category").alias("restaurant_category"), "city", "average_rating"
    ).alias("r")
    orders = order_totals.alias("o")
    reordered = F.col("g._reordered")
    return (
        grouped.join(restaurants, F.col("g.restaurant_id") == F.col("r.restaurant_id"), "left")
        .join(orders, F.col("g.restaurant_id") == F.col("o.restaurant_id"), "left")
        .select(
            F.col("g.restaurant_id").alias("restaurant_id"),
            "r.restaurant_name",
            "r.restaurant_category",
            "r.city",
            "r.average_rating",
            "g.total_complaints",
            "g.food_complaints",
            "g.wrong_item_complaints",
            "g.cold_food_complaints",
            "g.payment_complaints",
            "g.avg_resolution_time_min",
            "g.avg_csat_score",
            "g.total_compensation",
            "g.avg_compensation",
            "g.unique_affected_customers",
            "o.total_orders",
            rate(F.col("g.total_complaints"), F.col("o.total_orders")).alias("complaint_to_order_ratio"),
            F.col("g.unique_affected_customers").alias("customers_with_complaints"),
            reordered.alias("customers_reordered_after_complaint"),
            rate(reordered, F.col("g.unique_affected_customers")).alias("repeat_after_complaint_rate"),
        )
        .orderBy(F.col("total_complaints").desc(), *sort_asc("restaurant_id"))
    )


def complaint_category_rank(support_tickets: DataFrame) -> DataFrame:
    """Complaint categories ranked within each opened month, most frequent first.

    Tickets are counted per (month, type, sub-type) first; the ranking window
    then holds one row per category of a month.
    """
    t = support_tickets
    counts = t.groupBy(
        month_start(t.opened_datetime).alias("report_month"), "issue_type", "issue_sub_type"
    ).agg(F.count(F.lit(1)).alias("tickets"))
    month = Window.partitionBy("report_month")
    return counts.select(
        "report_month",
        "issue_type",
        "issue_sub_type",
        "tickets",
        (F.col("tickets") / F.sum("tickets").over(month)).alias("share"),
        F.dense_rank().over(month.orderBy(F.col("tickets").desc())).alias("category_rank"),
    )


def ticket_status_milestones(support_ticket_status_logs: DataFrame, support_tickets: DataFrame) -> DataFrame:
    """Per ticket: when it opened, escalated and resolved, and how long each step took."""
    logs = support_ticket_status_logs
    ts, st = logs.status_datetime, logs.status
    per_ticket = logs.groupBy("ticket_id").agg(
        F.min(F.when(st == "open", ts)).alias("opened_at"),
        F.min(F.when(st == "escalated", ts)).alias("escalated_at"),
        F.max(F.when(st == "resolved", ts)).alias("resolved_at"),
        count_where(st == "resolved").alias("_resolved_rows"),
        F.count_distinct("agent_id").alias("agents"),
    )
    known = support_tickets.select("ticket_id").distinct().withColumn("in_tickets", F.lit(True))
    return per_ticket.join(known, "ticket_id", "left").select(
        "ticket_id",
        "opened_at",
        "escalated_at",
        "resolved_at",
        F.col("escalated_at").isNotNull().alias("escalated"),
        minutes_between(F.col("opened_at"), F.col("escalated_at")).alias("minutes_to_escalate"),
        minutes_between(F.col("opened_at"), F.col("resolved_at")).alias("minutes_to_resolve"),
        (F.col("_resolved_rows") == 0).alias("still_open"),
        "agents",
        F.coalesce(F.col("in_tickets"), F.lit(False)).alias("in_tickets"),
    )


def agent_workload(support_tickets: DataFrame) -> DataFrame:
    """Tickets resolved, resolution speed and compensation per agent and resolved month."""
    t = support_tickets.where(F.col("resolved_by_agent_id").isNotNull())
    return t.groupBy(
        F.col("resolved_by_agent_id").alias("agent_id"),
        month_start(t.resolved_datetime).alias("resolved_month"),
    ).agg(
        F.count(F.lit(1)).alias("tickets_resolved"),
        exact_mean(minutes_between(t.opened_datetime, t.resolved_datetime)).alias("avg_resolution_min"),
        F.sum("compensation_amount").cast("decimal(28,2)").alias("total_compensation"),
        exact_mean(t.csat_score).alias("avg_csat"),
    )


def escalated_ticket_backlog(support_ticket_status_logs: DataFrame) -> DataFrame:
    """Escalated tickets still unresolved at the end of each day.

    A ticket joins the backlog when it is escalated and leaves it at the next
    ``resolved`` log; escalated once more after that, it joins again.  Repeated
    logs change nothing, and at equal times the escalation comes first.
    Entries and exits are summed per day (one row per calendar day, however
    many tickets), and accumulated over the days in order; days without events
    carry the backlog forward.
    """
    status, before = F.col("status"), F.lag("status").over(Window.partitionBy("ticket_id").orderBy("status_datetime", "status"))
    turns = (
        support_ticket_status_logs.where(status.isin("escalated", "resolved") & F.col("ticket_id").isNotNull() & F.col("status_datetime").isNotNull())
        .select(F.col("status_datetime").cast("date").alias("day"), "status", F.coalesce(before, F.lit("resolved")).alias("before"))
        .where(status != F.col("before"))
    )
    events = turns.select("day", (status == "escalated").cast("int").alias("escalated"), (status == "resolved").cast("int").alias("resolved"))
    daily = events.groupBy("day").agg(
        F.sum("escalated").cast("long").alias("newly_escalated"),
        F.sum("resolved").cast("long").alias("resolved"),
    )
    span = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    filled = calendar.join(daily, "day", "left").select(
        "day",
        F.coalesce("newly_escalated", F.lit(0)).cast("long").alias("newly_escalated"),
        F.coalesce("resolved", F.lit(0)).cast("long").alias("resolved"),
    )
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.select(
        "day",
        "newly_escalated",
        "resolved",
        F.sum(F.col("newly_escalated") - F.col("resolved")).over(running).cast("long").alias("backlog"),
    )


RATING_DAYS = 30


def driver_rating_around_complaints(
    support_tickets: DataFrame, driver_ratings: DataFrame, drivers_master: DataFrame, days: int = RATING_DAYS
) -> DataFrame:
    """How customers rated each driver before and after complaints about them.

    For each ticket that names a driver, their star ratings of the ``days``
    calendar days before the day it was opened are set against those of the
    ``days`` days after it.  Ratings of that day itself belong to neither side,
    as the complaint may be about any of its deliveries.  One row per driver
    named on a ticket, also if unknown to the master:

    * ``complaints``: their tickets; ``compared_complaints``: those with a rating on both sides.
    * ``avg_rating_before``, ``avg_rating_after``: mean over the compared
      complaints of each side's mean rating; ``rating_change``: their difference.
      All three are NULL if no complaint could be compared.

    Repeated tickets and ratings count once, and ratings without a value not at
    all.  Both are summed per driver and day first, so that the sums over days
    hold one row per day however many deliveries a driver makes.
    """
    tickets = support_tickets.where(F.col("driver_id").isNotNull()).dropDuplicates(["ticket_id"])
    ratings = driver_ratings.where(F.col("driver_id").isNotNull() & F.col("rating").isNotNull()).dropDuplicates(["rating_id"])
    zero = F.lit(0).cast("long")
    daily = (
        tickets.select("driver_id", day_index(F.col("opened_datetime")).alias("day"), F.lit(1).cast("long").alias("complaints"), zero.alias("stars"), zero.alias("ratings"))
        .unionByName(ratings.select("driver_id", day_index(F.col("rated_at")).alias("day"), zero.alias("complaints"), F.col("rating").cast("long").alias("stars"), F.lit(1).cast("long").alias("ratings")))
        .groupBy("driver_id", "day")
        .agg(*(F.sum(c).alias(c) for c in ("complaints", "stars", "ratings")))
    )
    by_day = Window.partitionBy("driver_id").orderBy("day")
    side = {"before": by_day.rangeBetween(-days, -1), "after": by_day.rangeBetween(1, days)}
    # A mean in billionths is a whole number, so that sums don't depend on their order.
    means = {n: F.round(ratio(F.sum("stars").over(w), F.sum("ratings").over(w)) * F.lit(1e9)).cast("long") for n, w in side.items()}
    compared = F.col("before").isNotNull() & F.col("after").isNotNull()
    per_driver = (
        daily.select("driver_id", "complaints", *(m.alias(n) for n, m in means.items()))
        .where(F.col("complaints") > 0)
        .groupBy("driver_id")
        .agg(
            F.sum("complaints").alias("complaints"),
            F.sum(F.when(compared, F.col("complaints")).otherwise(0)).alias("compared_complaints"),
            *(F.sum(F.when(compared, F.col("complaints") * F.col(n))).alias(n) for n in side),
        )
        .alias("t")
    )
    mean = lambda total: r4(ratio(total, F.col("compared_complaints") * F.lit(1e9)))
    drivers = drivers_master.select("driver_id", "vehicle_type", "region", "driver_rating").alias("d")
    return per_driver.join(drivers, F.col("t.driver_id") == F.col("d.driver_id"), "left").select(
        "t.driver_id", "d.vehicle_type", "d.region", "d.driver_rating", "complaints", "compared_complaints",
        mean(F.col("before")).alias("avg_rating_before"), mean(F.col("after")).alias("avg_rating_after"),
        mean(F.col("after") - F.col("before")).alias("rating_change"),
    )
