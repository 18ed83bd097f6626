"""Fleet models: driver performance, zone heatmap and incentive impact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import (
    count_where,
    exact_mean,
    mean_of_ratio,
    mean_of_rounded,
    minutes_between,
    month_start,
    per,
    r2,
    ratio,
    r4,
    rate,
    sort_asc,
    sum_where,
)
from .partials import DRIVER_ACCEPTANCE, DRIVER_ORDERS, DRIVER_TICKETS, mean_of

COMPLETED, CANCELED, FAILED = "completed", "canceled", "failed"


def _zone_outcomes(stg_orders: DataFrame) -> DataFrame:
    """Order counts, completed-only means, lateness and active drivers per zone and month."""
    o = stg_orders
    completed = o.order_status == COMPLETED
    return o.groupBy("delivery_zone", "order_month").agg(
        F.count(F.lit(1)).alias("total_orders"),
        count_where(completed).alias("completed_orders"),
        count_where(o.order_status == CANCELED).alias("canceled_orders"),
        count_where(o.order_status == FAILED).alias("failed_orders"),
        exact_mean(F.when(completed, o.delivery_time_min)).alias("_mean_delivery"),
        exact_mean(F.when(completed, o.total_time_min)).alias("_mean_total"),
        count_where(o.is_late_delivery).alias("late_deliveries"),
        F.sum(F.when(completed, o.total_amount)).alias("_revenue"),
        exact_mean(F.when(completed, o.delivery_distance_km)).alias("_mean_distance"),
        F.count_distinct(o.driver_id).alias("active_drivers"),
    )


def order_acceptance(stg_orders: DataFrame, stg_order_status_logs: DataFrame) -> DataFrame:
    """Per driver: orders with any log, orders accepted and minutes to accept.

    Logs are first reduced to one row per order (earliest ``created`` and
    earliest ``accepted``), so the join to orders moves one row per order
    rather than every log row.  Each distinct (order, driver) pair counts once;
    orders without logs are left out, and acceptance is credited to the
    order's own driver.
    """
    logs = stg_order_status_logs
    per_order = logs.groupBy("order_id").agg(
        F.min(F.when(logs.status == "created", logs.status_datetime)).alias("created_at"),
        F.min(F.when(logs.status == "accepted", logs.status_datetime)).alias("accepted_at"),
    )
    # Partitioning the pairs by order ID serves both the de-duplication and the
    # join with the per-order log summary, so the pairs are shuffled once.
    assignments = (
        stg_orders.select("order_id", "driver_id")
        .repartition("order_id")
        .dropDuplicates(["order_id", "driver_id"])
    )
    minutes = minutes_between(F.col("created_at"), F.col("accepted_at"))
    return DRIVER_ACCEPTANCE.of(assignments.join(per_order, "order_id").withColumn("accept_min", minutes))


def int_driver_performance(
    stg_drivers: DataFrame, stg_orders: DataFrame, stg_order_status_logs: DataFrame
) -> DataFrame:
    """Delivery outcomes and job acceptance per registered driver.

    Every driver row is kept.  A driver without orders has NULL counts, means
    and revenue but rates of 0.  ``late_delivery_rate`` divides late orders of
    any status by completed orders, so it can exceed 1.
    """
    assigned = stg_orders.where(F.col("driver_id").isNotNull())
    return driver_performance(stg_drivers, DRIVER_ORDERS.of(assigned), order_acceptance(stg_orders, stg_order_status_logs))


def driver_performance(stg_drivers: DataFrame, order_totals: DataFrame, acceptance: DataFrame) -> DataFrame:
    """:func:`int_driver_performance` from the drivers' totals."""
    means = {f"_mean_{name}": mean_of(name) for name in ("delivery", "total", "distance")}
    outcomes = order_totals.withColumns(means).alias("m")
    acceptance = acceptance.withColumn("_mean_accept", mean_of("accept")).alias("a")
    d = stg_drivers.alias("d")
    j = d.join(outcomes, F.col("d.driver_id") == F.col("m.driver_id"), "left").join(
        acceptance, F.col("d.driver_id") == F.col("a.driver_id"), "left"
    )
    return j.select(
        F.col("d.driver_id").alias("driver_id"),
        "d.vehicle_type",
        "d.region",
        "d.active_status",
        "d.driver_rating",
        "d.bonus_tier",
        F.col("m.total_orders").alias("total_orders_assigned"),
        "m.completed_orders",
        "m.canceled_orders",
        "m.failed_orders",
        r2(F.col("m._mean_delivery")).alias("avg_delivery_time_min"),
        r2(F.col("m._mean_total")).alias("avg_total_time_min"),
        "m.late_deliveries",
        rate(F.col("m.late_deliveries"), F.col("m.completed_orders")).alias("late_delivery_rate"),
        rate(F.col("m.completed_orders"), F.col("m.total_orders")).alias("completion_rate"),
        F.col("m.revenue_or_zero").cast("decimal(28,2)").alias("total_revenue_delivered"),
        r2(F.col("m._mean_distance")).alias("avg_delivery_distance_km"),
        r2(F.col("a._mean_accept")).alias("avg_acceptance_time_min"),
        rate(F.col("a.orders_accepted"), F.col("a.orders_with_logs")).alias("acceptance_rate"),
    )


def report_driver_performance(int_driver_performance: DataFrame, stg_support_tickets: DataFrame) -> DataFrame:
    """Driver scorecard: performance plus complaints and satisfaction.

    Every ticket naming the driver counts as a complaint, whatever its issue.
    ``complaint_to_order_ratio`` divides by completed orders (0 when there are
    none), unlike the driver-complaints report, which divides by all orders.
    """
    return driver_scorecard(int_driver_performance, DRIVER_TICKETS.of(stg_support_tickets.where(F.col("driver_id").isNotNull())))


def driver_scorecard(int_driver_performance: DataFrame, ticket_totals: DataFrame) -> DataFrame:
    """:func:`report_driver_performance` from the drivers' ticket totals."""
    tickets = ticket_totals.withColumn("_mean_csat", mean_of("csat")).alias("t")
    p = int_driver_performance.alias("p")
    complaints = F.coalesce(F.col("t.complaints"), F.lit(0)).cast("long")
    return (
        p.join(tickets, F.col("p.driver_id") == F.col("t.driver_id"), "left")
        .select(
            F.col("p.driver_id").alias("driver_id"),
            "p.vehicle_type",
            "p.region",
            "p.active_status",
            "p.driver_rating",
            "p.bonus_tier",
            "p.total_orders_assigned",
            "p.completed_orders",
            "p.canceled_orders",
            "p.failed_orders",
            "p.completion_rate",
            "p.acceptance_rate",
            "p.avg_acceptance_time_min",
            "p.avg_delivery_time_min",
            "p.avg_total_time_min",
            "p.late_deliveries",
            "p.late_delivery_rate",
            "p.total_revenue_delivered",
            "p.avg_delivery_distance_km",
            complaints.alias("total_complaints"),
            r2(F.col("t._mean_csat")).alias("avg_csat_score"),
            rate(complaints, F.col("p.completed_orders")).alias("complaint_to_order_ratio"),
        )
        .orderBy(*sort_asc("driver_id"))
    )


def report_delivery_zone_heatmap(stg_orders: DataFrame, stg_drivers: DataFrame) -> DataFrame:
    """Demand, supply and service level per delivery zone and month.

    Registered drivers are counted per region regardless of status and joined
    on exact text equality with the zone, so they are the same every month.
    """
    zones = _zone_outcomes(stg_orders).alias("z")
    registered = stg_drivers.groupBy("region").agg(F.count(F.lit(1)).alias("_registered")).alias("r")
    total = F.col("z.total_orders")
    return (
        zones.join(registered, F.col("z.delivery_zone") == F.col("r.region"), "left")
        .select(
            "z.delivery_zone",
            "z.order_month",
            "z.total_orders",
            "z.completed_orders",
            "z.canceled_orders",
            "z.failed_orders",
            rate(F.col("z.completed_orders"), total).alias("completion_rate"),
            rate(F.col("z.canceled_orders"), total).alias("cancellation_rate"),
            r2(F.col("z._mean_delivery")).alias("avg_delivery_time_min"),
            r2(F.col("z._mean_total")).alias("avg_total_time_min"),
            "z.late_deliveries",
            rate(F.col("z.late_deliveries"), F.col("z.completed_orders")).alias("late_delivery_rate"),
            "z.active_drivers",
            F.coalesce(F.col("r._registered"), F.lit(0)).cast("long").alias("total_registered_drivers"),
            per(total, F.col("z.active_drivers"), 2).alias("orders_per_driver"),
            r2(F.col("z._mean_distance")).alias("avg_delivery_distance_km"),
            F.coalesce(r2(F.col("z._revenue")), F.lit(0.0)).alias("total_revenue"),
        )
        .orderBy(*sort_asc("delivery_zone", "order_month"))
    )


def report_driver_incentive_impact(
    stg_driver_incentives: DataFrame, int_driver_performance: DataFrame
) -> DataFrame:
    """Participation, payout and participants' lifetime performance per program and region.

    Each incentive record is joined to its driver's lifetime performance with
    no date condition, so lifetime revenue is added once per record.  The
    driver table has one row per driver, so the join keeps one row per record
    and a single aggregation yields both the payout summary and the driver
    metrics.  Groups whose program or region is NULL keep their summary but get
    NULL driver metrics and ratio, as if the metrics were matched to the
    summary on those keys.
    """
    di = stg_driver_incentives
    perf = int_driver_performance.select(
        "driver_id",
        "avg_delivery_time_min",
        "completion_rate",
        "acceptance_rate",
        "late_delivery_rate",
        "total_revenue_delivered",
    )
    j = di.join(perf, "driver_id", "left")
    qualified = j.bonus_qualified
    keys = ["incentive_program", "region"]
    g = j.groupBy(*keys).agg(
        F.count_distinct("driver_id").alias("participating_drivers"),
        F.count(F.lit(1)).alias("total_incentive_records"),
        count_where(qualified).alias("qualified_count"),
        r2(sum_where(qualified, j.bonus_amount)).alias("total_bonus_paid"),
        r2(exact_mean(j.bonus_amount)).alias("avg_bonus_amount"),
        r2(exact_mean(j.delivery_target)).alias("avg_delivery_target"),
        r2(exact_mean(j.actual_deliveries)).alias("avg_actual_deliveries"),
        r4(mean_of_ratio(j.actual_deliveries, j.delivery_target)).alias("avg_target_achievement_rate"),
        r2(mean_of_rounded(F.col("avg_delivery_time_min"), 2)).alias("_delivery_time"),
        r4(mean_of_rounded(F.col("completion_rate"), 4)).alias("_completion"),
        r4(mean_of_rounded(F.col("acceptance_rate"), 4)).alias("_acceptance"),
        r4(mean_of_rounded(F.col("late_delivery_rate"), 4)).alias("_late"),
        r2(F.sum("total_revenue_delivered")).alias("_revenue"),
    )
    matched = F.col("incentive_program").isNotNull() & F.col("region").isNotNull()
    revenue = F.when(matched, F.col("_revenue"))
    return g.select(
        *keys,
        "participating_drivers",
        "total_incentive_records",
        "qualified_count",
        r4(F.col("qualified_count") / F.col("total_incentive_records")).alias("qualification_rate"),
        "total_bonus_paid",
        "avg_bonus_amount",
        "avg_delivery_target",
        "avg_actual_deliveries",
        "avg_target_achievement_rate",
        F.when(matched, F.col("_delivery_time")).alias("avg_driver_delivery_time"),
        F.when(matched, F.col("_completion")).alias("avg_driver_completion_rate"),
        F.when(matched, F.col("_acceptance")).alias("avg_driver_acceptance_rate"),
        F.when(matched, F.col("_late")).alias("avg_driver_late_rate"),
        revenue.alias("total_revenue_by_participants"),
        per(revenue, F.col("total_bonus_paid"), 4).alias("revenue_to_bonus_ratio"),
    ).orderBy(*sort_asc("incentive_program", "region"))


def driver_segment_rollup(stg_drivers: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Driver performance across vehicle types and regions with subtotals and a total.

    Orders are aggregated per driver first and only the per-driver rows are
    expanded by the cube, so the expansion never touches the order rows.  Only
    orders whose driver is registered count.
    """
    o = stg_orders.where(F.col("driver_id").isNotNull())
    completed = o.order_status == COMPLETED
    per_driver = o.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("orders"),
        count_where(completed).alias("completed_orders"),
        F.sum(F.when(completed, o.delivery_time_min)).alias("delivery_min_sum"),
        F.count(F.when(completed, o.delivery_time_min)).alias("delivery_min_n"),
        count_where(o.is_late_delivery).alias("late_deliveries"),
    )
    drivers = stg_drivers.select("driver_id", "vehicle_type", "region")
    joined = drivers.join(per_driver, "driver_id")
    level = (
        F.when(F.grouping_id() == 0, "vehicle_region")
        .when(F.grouping_id() == 1, "vehicle")
        .when(F.grouping_id() == 2, "region")
        .otherwise("all")
    )
    cubed = joined.cube("vehicle_type", "region").agg(
        level.alias("level"),
        F.count_distinct("driver_id").alias("drivers"),
        F.sum("orders").alias("orders"),
        F.sum("completed_orders").alias("completed_orders"),
        F.sum("delivery_min_sum").alias("_min_sum"),
        F.sum("delivery_min_n").alias("_min_n"),
        F.sum("late_deliveries").alias("late_deliveries"),
    )
    return cubed.select(
        "level",
        "vehicle_type",
        "region",
        "drivers",
        "orders",
        "completed_orders",
        (F.col("completed_orders") / F.col("orders")).alias("completion_rate"),
        F.try_divide(F.col("_min_sum").cast("double"), F.col("_min_n").cast("double")).alias("avg_delivery_time_min"),
        "late_deliveries",
    )


def zone_unassigned_cancellations(order_transactions: DataFrame, order_status_logs: DataFrame) -> DataFrame:
    """Canceled orders no driver ever accepted, per zone and month.

    A proxy for cancellations caused by missing drivers: the canceled orders
    are left-joined to the distinct IDs of orders with an ``accepted`` log.
    """
    canceled = (
        order_transactions.where(F.col("order_status") == CANCELED)
        .groupBy("order_id")
        .agg(F.any_value("delivery_zone").alias("delivery_zone"), F.any_value("order_datetime").alias("order_datetime"))
    )
    accepted = (
        order_status_logs.where(F.col("status") == "accepted")
        .select("order_id")
        .distinct()
        .withColumn("_accepted", F.lit(True))
    )
    j = canceled.join(accepted, "order_id", "left")
    return j.groupBy("delivery_zone", month_start(F.col("order_datetime")).alias("order_month")).agg(
        F.count(F.lit(1)).alias("canceled_orders"),
        count_where(F.col("_accepted").isNull()).alias("unassigned_cancellations"),
    ).withColumn("unassigned_share", F.col("unassigned_cancellations") / F.col("canceled_orders"))


def incentive_period_performance(driver_incentive_logs: DataFrame, order_transactions: DataFrame) -> DataFrame:
    """Each incentive record with its driver's completed deliveries in the record's month.

    Completed orders are reduced to one row per (driver, month) before they
    meet the records, and the driver's other months come from the driver's
    total minus the period.
    """
    o = (
        order_transactions.where((F.col("order_status") == COMPLETED) & F.col("driver_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.any_value("driver_id").alias("driver_id"),
            F.any_value("order_datetime").alias("order_datetime"),
            F.any_value(minutes_between(F.col("pickup_datetime"), F.col("delivery_datetime"))).alias("minutes"),
        )
    )
    per_month = o.groupBy("driver_id", month_start(F.col("order_datetime")).alias("period")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("minutes").alias("min_sum"),
        F.count("minutes").alias("min_n"),
    )
    per_driver = per_month.groupBy("driver_id").agg(F.sum("n").alias("n_total"))
    logs = (
        driver_incentive_logs.groupBy("log_id")
        .agg(
            F.any_value("driver_id").alias("driver_id"),
            F.any_value("incentive_program").alias("incentive_program"),
            F.any_value("applied_date").alias("applied_date"),
            F.any_value("delivery_target").alias("delivery_target"),
        )
        .withColumn("period", F.trunc("applied_date", "MM").cast("timestamp_ntz"))
    )
    j = logs.join(per_month, ["driver_id", "period"], "left").join(per_driver, "driver_id", "left")
    in_period = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return j.select(
        "log_id",
        "driver_id",
        "incentive_program",
        "applied_date",
        "delivery_target",
        in_period.alias("completed_in_period"),
        F.try_divide(F.col("min_sum").cast("double"), F.col("min_n").cast("double")).alias("avg_delivery_min_in_period"),
        ((F.coalesce(F.col("n_total"), F.lit(0)) - in_period) / F.lit(11.0)).alias("completed_per_other_month"),
        (in_period >= F.col("delivery_target")).alias("meets_target"),
    )


def incentive_period_revenue(driver_incentive_logs: DataFrame, order_transactions: DataFrame) -> DataFrame:
    """Revenue that an incentive program's drivers delivered in its months, beside the bonus paid.

    Completed orders are summed per (driver, month) before they meet the
    participants.  A driver in two programs in one month counts in both.
    """
    per_month = (
        order_transactions.where((F.col("order_status") == COMPLETED) & F.col("driver_id").isNotNull())
        .groupBy("order_id")
        .agg(*[F.any_value(c).alias(c) for c in ("driver_id", "order_datetime", "total_amount")])
        .groupBy("driver_id", F.trunc(F.col("order_datetime").cast("date"), "MM").alias("period"))
        .agg(F.sum("total_amount").alias("in_month"))
    )
    per_driver = per_month.groupBy("driver_id").agg(F.sum("in_month").alias("in_all"))
    participants = driver_incentive_logs.groupBy(
        "incentive_program", F.trunc("applied_date", "MM").alias("period"), "driver_id"
    ).agg(F.sum(F.when(F.col("bonus_qualified"), F.col("bonus_amount"))).alias("bonus"))
    money = lambda total: F.coalesce(total, F.lit(0)).cast("decimal(28,2)")
    totals = (
        participants.join(per_month, ["driver_id", "period"], "left")
        .join(per_driver, "driver_id", "left")
        .groupBy("incentive_program", "period")
        .agg(
            F.count("driver_id").alias("drivers"),
            money(F.sum("bonus")).alias("bonus_paid"),
            money(F.sum("in_month")).alias("revenue"),
            money(F.sum("in_all")).alias("in_all"),
        )
    )
    return totals.select(
        "incentive_program",
        "period",
        "drivers",
        "bonus_paid",
        "revenue",
        ((F.col("in_all") - F.col("revenue")).cast("double") / F.lit(11.0)).alias("revenue_per_other_month"),
        F.when(F.col("bonus_paid") > 0, ratio(F.col("revenue"), F.col("bonus_paid"))).alias("revenue_per_bonus"),
    )


def zone_peak_open_orders(order_transactions: DataFrame) -> DataFrame:
    """The most orders open at once in each delivery zone and day, and when that was first reached.

    Changes are summed per moment, and each day starts from the number carried
    over midnight.  So a busy zone is spread over its days, and the running sum
    over a whole zone has one row per day.
    """
    o = (
        order_transactions.where(
            (F.col("order_status") == COMPLETED) & (F.col("delivery_datetime") > F.col("order_datetime"))
        )
        .groupBy("order_id")
        .agg(*[F.any_value(c).alias(c) for c in ("delivery_zone", "order_datetime", "delivery_datetime")])
    )
    changes = (
        o.select("delivery_zone", F.explode(F.create_map("order_datetime", F.lit(1), "delivery_datetime", F.lit(-1))).alias("at", "change"))
        .groupBy("delivery_zone", "at")
        .agg(F.sum("change").alias("change"))
    )
    day = F.col("at").cast("date").alias("day")
    by_day = Window.partitionBy("delivery_zone").orderBy("day")
    open_after = F.sum("change").over(by_day)
    # Days without any change still count while orders stay open.
    last_day = F.when(F.col("after") > 0, F.date_sub("next_day", 1)).otherwise(F.col("day"))
    days = (
        changes.groupBy("delivery_zone", day)
        .agg(F.sum("change").alias("change"))
        .select("delivery_zone", "day", "change", open_after.alias("after"), F.lead("day").over(by_day).alias("next_day"))
        .select("delivery_zone", F.col("day").alias("first_day"), "change", "after", F.explode(F.sequence("day", F.coalesce(last_day, "day"))).alias("day"))
    )
    carried = F.when(F.col("day") == F.col("first_day"), F.col("after") - F.col("change")).otherwise(F.col("after"))
    midnights = days.select("delivery_zone", F.col("day").cast("timestamp_ntz").alias("at"), carried.alias("change"))
    moments = changes.union(midnights).groupBy("delivery_zone", "at").agg(F.sum("change").alias("change"))
    within_day = Window.partitionBy("delivery_zone", "day").orderBy("at")
    return (
        moments.select("delivery_zone", day, "at", "change")
        .select("delivery_zone", "day", "at", F.sum("change").over(within_day).alias("n"))
        .groupBy("delivery_zone", "day")
        .agg(F.min(F.struct((-F.col("n")).alias("less"), "at")).alias("peak"))
        .where("peak.less < 0")
        .select("delivery_zone", "day", (-F.col("peak.less")).alias("peak_open_orders"), F.col("peak.at").alias("peak_at"))
    )


def driver_bonus_paid(driver_incentive_logs: DataFrame) -> DataFrame:
    """Incentive bonus offered and paid per driver and program."""
    di = driver_incentive_logs
    qualified = F.coalesce(di.bonus_qualified, F.lit(False))
    return di.groupBy("driver_id", "incentive_program").agg(
        F.count(F.lit(1)).alias("records"),
        count_where(qualified).alias("qualified_records"),
        F.coalesce(F.sum(F.when(qualified, di.bonus_amount)), F.lit(0)).cast("decimal(28,2)").alias("bonus_paid"),
        F.sum("bonus_amount").cast("decimal(28,2)").alias("bonus_offered"),
    )


FINAL_STATUSES = ("canceled", "completed", "failed")


def order_status_milestones(order_status_logs: DataFrame, order_transactions: DataFrame) -> DataFrame:
    """Per order: time of each status milestone and the minutes between them.

    The final status is the latest among completed, canceled and failed; on a
    time tie the alphabetically first name wins.  Statuses match exactly, so
    upper-case rows match nothing.
    """
    logs = order_status_logs
    ts, st = logs.status_datetime, logs.status
    # Higher key wins a tie, so the alphabetically first final status gets the highest key.
    tie_key = F.when(st == FINAL_STATUSES[0], 3).when(st == FINAL_STATUSES[1], 2).when(st == FINAL_STATUSES[2], 1)
    final = F.max(F.when(st.isin(*FINAL_STATUSES), F.struct(ts.alias("at"), tie_key.alias("k"), st.alias("s"))))
    per_order = logs.groupBy("order_id").agg(
        F.min(F.when(st == "created", ts)).alias("created_at"),
        F.min(F.when(st == "accepted", ts)).alias("accepted_at"),
        F.min(F.when(st == "picked_up", ts)).alias("picked_up_at"),
        final.alias("_final"),
        F.count_distinct(F.when(st == "accepted", ts)).alias("_accept_times"),
    )
    known = order_transactions.select("order_id").distinct().withColumn("has_order", F.lit(True))
    j = per_order.join(known, "order_id", "left")
    return j.select(
        "order_id",
        "created_at",
        "accepted_at",
        "picked_up_at",
        F.col("_final.s").alias("final_status"),
        F.col("_final.at").alias("final_at"),
        minutes_between(F.col("created_at"), F.col("accepted_at")).alias("accept_min"),
        minutes_between(F.col("accepted_at"), F.col("picked_up_at")).alias("pickup_min"),
        minutes_between(F.col("picked_up_at"), F.col("_final.at")).alias("finish_min"),
        (F.col("_accept_times") > 1).alias("reassigned"),
        F.coalesce(F.col("has_order"), F.lit(False)).alias("has_order"),
    )


def delivery_time_percentiles_by_zone(order_transactions: DataFrame) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile of total minutes per zone.

    Orders are first counted per (zone, minute value).  The cumulative count
    then runs over distinct minute values only, which are bounded by the
    range of delivery times, so a zone with most of the orders still ranks a
    small number of rows; nothing holds a zone's orders in memory.
    """
    o = (
        order_transactions.where(F.col("order_status") == COMPLETED)
        .groupBy("order_id")
        .agg(
            F.any_value("delivery_zone").alias("delivery_zone"),
            F.any_value(minutes_between(F.col("order_datetime"), F.col("delivery_datetime"))).alias("v"),
        )
        .where(F.col("v").isNotNull())
    )
    counts = o.groupBy("delivery_zone", "v").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("delivery_zone")
    running = counts.select(
        "delivery_zone",
        "v",
        "n",
        F.sum("n").over(w.orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("cum"),
        F.sum("n").over(w).alias("total"),
    )

    def nearest_rank(p: int):
        return F.min(F.when(F.col("cum") * 100 >= F.col("total") * p, F.col("v")))

    return running.groupBy("delivery_zone").agg(
        F.sum("n").alias("orders"),
        nearest_rank(50).alias("p50"),
        nearest_rank(90).alias("p90"),
        nearest_rank(99).alias("p99"),
        (F.sum(F.col("v") * F.col("n")).cast("double") / F.sum("n")).alias("mean_minutes"),
    )


def incentive_period_acceptance(
    driver_incentive_logs: DataFrame, order_transactions: DataFrame, order_status_logs: DataFrame
) -> DataFrame:
    """Each incentive record with its driver's job acceptance in the record's month versus other months.

    Acceptance follows the driver scorecard: for each distinct (order, driver)
    with at least one status log, the order counts as accepted when it has an
    ``accepted`` log, and the minutes to accept run from the earliest
    ``created`` to the earliest ``accepted`` log.  Orders fall in the calendar
    month of their order time.  Logs are reduced per order and orders per
    (driver, month) before they meet the incentive records.
    """
    logs = order_status_logs
    per_order = logs.groupBy("order_id").agg(
        F.min(F.when(logs.status == "created", logs.status_datetime)).alias("created_at"),
        F.min(F.when(logs.status == "accepted", logs.status_datetime)).alias("accepted_at"),
    )
    assignments = (
        order_transactions.where(F.col("driver_id").isNotNull())
        .groupBy("order_id", "driver_id")
        .agg(F.min("order_datetime").alias("order_datetime"))
    )
    minutes = minutes_between(F.col("created_at"), F.col("accepted_at"))
    per_month = (
        assignments.join(per_order, "order_id")
        .groupBy("driver_id", month_start(F.col("order_datetime")).alias("period"))
        .agg(
            F.count(F.lit(1)).alias("logged"),
            F.count("accepted_at").alias("accepted"),
            F.sum(minutes).alias("min_sum"),
            F.count(minutes).alias("min_n"),
        )
    )
    per_driver = per_month.groupBy("driver_id").agg(
        F.sum("logged").alias("logged_all"),
        F.sum("accepted").alias("accepted_all"),
        F.sum("min_sum").alias("min_sum_all"),
        F.sum("min_n").alias("min_n_all"),
    )
    records = (
        driver_incentive_logs.groupBy("log_id")
        .agg(
            F.any_value("driver_id").alias("driver_id"),
            F.any_value("incentive_program").alias("incentive_program"),
            F.any_value("applied_date").alias("applied_date"),
        )
        .withColumn("period", F.trunc("applied_date", "MM").cast("timestamp_ntz"))
    )
    j = records.join(per_month, ["driver_id", "period"], "left").join(per_driver, "driver_id", "left")
    zero = F.lit(0).cast("long")
    logged = F.coalesce("logged", zero)
    accepted = F.coalesce("accepted", zero)
    other_logged = F.coalesce("logged_all", zero) - logged
    other_accepted = F.coalesce("accepted_all", zero) - accepted
    other_min_sum = F.col("min_sum_all") - F.coalesce("min_sum", zero)
    other_min_n = F.coalesce("min_n_all", zero) - F.coalesce("min_n", zero)
    return j.select(
        "log_id",
        "driver_id",
        "incentive_program",
        "applied_date",
        logged.alias("orders_in_period"),
        ratio(accepted, logged).alias("acceptance_rate_in_period"),
        ratio(F.col("min_sum"), F.col("min_n")).alias("avg_acceptance_min_in_period"),
        other_logged.alias("orders_other_months"),
        ratio(other_accepted, other_logged).alias("acceptance_rate_other_months"),
        ratio(other_min_sum, other_min_n).alias("avg_acceptance_min_other_months"),
    )
