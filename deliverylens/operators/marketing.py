"""Marketing models: campaign funnel, customer acquisition and retargeting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import (
    count_where,
    days_between,
    exact_mean,
    hours_between,
    mean_of_rounded,
    month_index,
    month_start,
    per,
    r2,
    r4,
    rate,
    ratio,
    sort_asc,
    sum_where,
)
from .partials import CUSTOMER_ORDERS, FIRST_TOUCHES, RETARGETED
from .temporal import nearest_events

IMPRESSION, CLICK, CONVERSION = "impression", "click", "conversion"
CAMPAIGN_ATTRIBUTES = [
    "campaign_name",
    "campaign_type",
    "objective",
    "channel",
    "budget",
    "cost_model",
    "targeting_strategy",
]


def int_campaign_performance(stg_campaign_interactions: DataFrame, stg_campaigns: DataFrame) -> DataFrame:
    """Monthly ad funnel, reach, cost and return per campaign ID.

    Reach is counted in two steps: interactions are first reduced to one row
    per (campaign, month, customer), carrying that customer's event counts and
    sums, and only then to one row per (campaign, month).  Three exact distinct
    counts thus cost one shuffle of customer-level partial rows instead of a
    three-way expansion of every interaction, and a customer holding a large
    share of all events collapses map-side into one row per partition.
    Unknown campaigns keep their rows with NULL attributes.
    """
    i = stg_campaign_interactions
    is_conv = i.event_type == CONVERSION
    per_customer = i.groupBy("campaign_id", "interaction_month", "customer_id").agg(
        F.count(F.lit(1)).alias("n"),
        count_where(i.event_type == IMPRESSION).alias("n_impr"),
        count_where(i.event_type == CLICK).alias("n_click"),
        count_where(is_conv).alias("n_conv"),
        F.sum(i.ad_cost).alias("cost"),
        F.sum(F.when(is_conv, i.revenue)).alias("revenue"),
        F.max(F.coalesce(i.is_new_customer, F.lit(False))).alias("any_new"),
    )
    c = per_customer
    monthly = c.groupBy("campaign_id", F.col("interaction_month").alias("report_month")).agg(
        F.sum("n").alias("total_interactions"),
        F.sum("n_impr").alias("impressions"),
        F.sum("n_click").alias("clicks"),
        F.sum("n_conv").alias("conversions"),
        F.sum("cost").cast("decimal(28,2)").alias("total_ad_cost"),
        F.sum("revenue").cast("decimal(28,2)").alias("total_revenue"),
        F.count(c.customer_id).alias("unique_customers"),
        count_where(c.customer_id.isNotNull() & c.any_new).alias("new_customers"),
        count_where(c.customer_id.isNotNull() & (c.n_conv > 0)).alias("converting_customers"),
    ).alias("m")
    campaigns = stg_campaigns.select("campaign_id", *CAMPAIGN_ATTRIBUTES).alias("k")
    cost, revenue = F.col("m.total_ad_cost"), F.col("m.total_revenue")
    return monthly.join(campaigns, F.col("m.campaign_id") == F.col("k.campaign_id"), "left").select(
        F.col("m.campaign_id").alias("campaign_id"),
        *[F.col(f"k.{a}") for a in CAMPAIGN_ATTRIBUTES],
        "m.report_month",
        "m.total_interactions",
        "m.impressions",
        "m.clicks",
        "m.conversions",
        "m.total_ad_cost",
        "m.total_revenue",
        "m.unique_customers",
        "m.new_customers",
        "m.converting_customers",
        rate(F.col("m.clicks"), F.col("m.impressions")).alias("ctr"),
        rate(F.col("m.conversions"), F.col("m.clicks")).alias("cvr"),
        per(cost, F.col("m.converting_customers"), 2).alias("cpa"),
        per(revenue, cost, 4).alias("roas"),
    )


def report_campaign_effectiveness(int_campaign_performance: DataFrame) -> DataFrame:
    """Funnel and unit costs per campaign and month for the marketing team.

    ``cpm`` and ``cpc`` use the unrounded cost; both are NULL without
    impressions or clicks respectively.
    """
    p = int_campaign_performance
    cost = p.total_ad_cost.cast("double")
    return p.select(
        "campaign_id",
        *CAMPAIGN_ATTRIBUTES,
        "report_month",
        "impressions",
        "clicks",
        "conversions",
        r2(p.total_ad_cost).alias("total_ad_cost"),
        r2(p.total_revenue).alias("total_revenue"),
        "unique_customers",
        "new_customers",
        "converting_customers",
        "ctr",
        "cvr",
        "cpa",
        "roas",
        F.when(p.impressions > 0, r2(cost / p.impressions * F.lit(1000.0))).alias("cpm"),
        per(cost, p.clicks, 2).alias("cpc"),
    ).orderBy(*sort_asc("campaign_id", "report_month"))


def report_customer_acquisition(
    stg_campaign_interactions: DataFrame, int_customer_orders: DataFrame, stg_campaigns: DataFrame
) -> DataFrame:
    """New customers per campaign and platform, their later behaviour and acquisition cost.

    A customer counts as acquired on any interaction flagged new, conversion or
    not; the first touch per (campaign, customer, platform) is its earliest
    such interaction.  The whole campaign cost is charged to every platform
    row, so ``cac`` per platform cannot be summed across platforms, and the
    "first purchase" is the customer's first order of any status, which may
    precede the touch.
    """
    i = stg_campaign_interactions
    costs = i.groupBy("campaign_id").agg(F.sum("ad_cost").alias("campaign_cost"))
    return customer_acquisition(FIRST_TOUCHES.of(i.where(i.is_new_customer)), int_customer_orders, stg_campaigns, costs)


def customer_acquisition(
    first_touches: DataFrame, int_customer_orders: DataFrame, stg_campaigns: DataFrame, campaign_costs: DataFrame
) -> DataFrame:
    """:func:`report_customer_acquisition` from first touches and the campaigns' whole costs."""
    touches = first_touches.alias("t")
    co = int_customer_orders.alias("co")
    enriched = touches.join(co, F.col("t.customer_id") == F.col("co.customer_id"), "left")
    grouped = enriched.groupBy(F.col("t.campaign_id").alias("campaign_id"), F.col("t.platform").alias("platform")).agg(
        F.count_distinct(F.col("t.customer_id")).alias("new_customers_acquired"),
        r2(exact_mean(F.col("co.total_spend"))).alias("avg_customer_total_spend"),
        r2(mean_of_rounded(F.col("co.avg_order_value"), 2)).alias("avg_order_value"),
        r2(exact_mean(F.col("co.completed_orders"))).alias("avg_orders_per_customer"),
        count_where(F.col("co.is_repeat_customer")).alias("repeat_customers"),
        r4(count_where(F.col("co.is_repeat_customer")) / F.count(F.lit(1))).alias("repeat_rate"),
        r2(exact_mean(F.col("co.active_days_span"))).alias("avg_active_days"),
        r2(exact_mean(hours_between(F.col("t.first_touch"), F.col("co.first_order_datetime")))).alias(
            "avg_hours_to_first_purchase"
        ),
    ).alias("g")
    costs = campaign_costs.alias("cc")
    campaigns = stg_campaigns.select("campaign_id", "campaign_name", "campaign_type", "channel").alias("k")
    cost = F.col("cc.campaign_cost")
    return (
        grouped.join(campaigns, F.col("g.campaign_id") == F.col("k.campaign_id"), "left")
        .join(costs, F.col("g.campaign_id") == F.col("cc.campaign_id"), "left")
        .select(
            F.col("g.campaign_id").alias("campaign_id"),
            "k.campaign_name",
            "k.campaign_type",
            "k.channel",
            "g.platform",
            "g.new_customers_acquired",
            "g.avg_customer_total_spend",
            "g.avg_order_value",
            "g.avg_orders_per_customer",
            "g.repeat_customers",
            "g.repeat_rate",
            "g.avg_active_days",
            "g.avg_hours_to_first_purchase",
            r2(cost).alias("total_marketing_cost"),
            per(cost, F.col("g.new_customers_acquired"), 2).alias("cac"),
        )
        .orderBy(*sort_asc("campaign_id", "platform"))
    )


def retargeting_interactions(stg_campaigns: DataFrame, stg_campaign_interactions: DataFrame) -> DataFrame:
    """Interactions of retargeting campaigns."""
    retargeting = stg_campaigns.where(F.col("campaign_type") == "retargeting").select("campaign_id")
    return stg_campaign_interactions.join(retargeting, "campaign_id", "left_semi")


def report_retargeting_performance(
    stg_campaigns: DataFrame, stg_campaign_interactions: DataFrame, stg_orders: DataFrame
) -> DataFrame:
    """Return rate, spend, cost and recency per retargeting campaign.

    "Returned" means the customer has a conversion event.  The customer's
    latest order and order count cover all orders ever, including those placed
    after the first touch, so the recency can be negative.  A customer seen
    with different new-customer flags forms several units and weighs more in
    the means.
    """
    units = RETARGETED.of(retargeting_interactions(stg_campaigns, stg_campaign_interactions))
    return retargeting_performance(units, CUSTOMER_ORDERS.of(stg_orders), stg_campaigns)


def retargeting_performance(units: DataFrame, order_totals: DataFrame, stg_campaigns: DataFrame) -> DataFrame:
    """:func:`report_retargeting_performance` from totals per targeted customer and the customers' order totals."""
    units = units.alias("u")
    history = order_totals.select(
        "customer_id", F.col("last_order_datetime").alias("last_order"), F.col("total_orders").alias("order_count")
    ).alias("h")
    j = units.join(history, F.col("u.customer_id") == F.col("h.customer_id"), "left")
    since_order = days_between(F.col("h.last_order"), F.col("u.first_touch"))
    # Units of one customer are brought together first, so that customers are
    # counted without a copy of every unit for each of the three counts.
    c = j.groupBy(F.col("u.campaign_id").alias("campaign_id"), F.col("u.customer_id").alias("customer_id")).agg(
        F.max(F.col("u.conversions") > 0).alias("returned"),
        F.max(~F.col("u.is_new_customer")).alias("existing"),
        F.sum("u.conversion_revenue").alias("revenue_sum"),
        F.count("u.conversion_revenue").alias("revenue_n"),
        F.sum("u.ad_cost").alias("cost"),
        F.sum(since_order).alias("days_sum"),
        F.count(since_order).alias("days_n"),
        F.sum("h.order_count").alias("orders_sum"),
        F.count("h.order_count").alias("orders_n"),
    )
    known = F.col("customer_id").isNotNull()
    revenue, cost = F.sum("revenue_sum"), F.sum("cost")
    mean = lambda name: r2(ratio(F.sum(f"{name}_sum"), F.sum(f"{name}_n")))
    grouped = c.groupBy("campaign_id").agg(
        F.count("customer_id").alias("targeted_customers"),
        count_where(known & F.col("returned")).alias("returned_customers"),
        r2(revenue).alias("total_spend_by_retargeted"),
        mean("revenue").alias("avg_spend_per_customer"),
        mean("days").alias("avg_days_since_last_order"),
        r2(cost).alias("total_retarget_cost"),
        per(revenue, cost, 4).alias("retarget_roas"),
        count_where(known & F.col("existing")).alias("existing_customers_targeted"),
        mean("orders").alias("avg_historical_orders"),
    ).alias("g")
    campaigns = stg_campaigns.select(
        "campaign_id", "campaign_name", "channel", "targeting_strategy", "objective"
    ).alias("k")
    return (
        grouped.join(campaigns, F.col("g.campaign_id") == F.col("k.campaign_id"), "left")
        .select(
            F.col("g.campaign_id").alias("campaign_id"),
            "k.campaign_name",
            "k.channel",
            "k.targeting_strategy",
            "k.objective",
            "g.targeted_customers",
            "g.returned_customers",
            per(F.col("g.returned_customers"), F.col("g.targeted_customers"), 4).alias("return_rate"),
            "g.total_spend_by_retargeted",
            "g.avg_spend_per_customer",
            "g.avg_days_since_last_order",
            "g.total_retarget_cost",
            "g.retarget_roas",
            "g.existing_customers_targeted",
            "g.avg_historical_orders",
        )
        .orderBy(*sort_asc("campaign_id"))
    )


def retargeting_targets(stg_campaigns: DataFrame, stg_campaign_interactions: DataFrame) -> DataFrame:
    """Distinct (campaign, customer) pairs of retargeting campaigns with their first touch."""
    retargeting = stg_campaigns.where(F.col("campaign_type") == "retargeting").select("campaign_id")
    return (
        stg_campaign_interactions.join(retargeting, "campaign_id", "left_semi")
        .groupBy("campaign_id", "customer_id")
        .agg(F.min("interaction_datetime").alias("first_touch"))
    )


def retarget_return_gap(
    stg_campaigns: DataFrame, stg_campaign_interactions: DataFrame, stg_orders: DataFrame
) -> DataFrame:
    """Gap between each retargeted customer's last order before first touch and first order after.

    The two neighbouring orders are found with the as-of lookup of
    :mod:`deliverylens.operators.temporal`, never by pairing a customer's
    targets with all of their orders.
    """
    targets = retargeting_targets(stg_campaigns, stg_campaign_interactions)
    # Only targeted customers' orders take part in the lookup.
    orders = stg_orders.select("customer_id", "order_datetime").join(targets.select("customer_id"), "customer_id", "left_semi")
    found = nearest_events(
        targets, orders, "customer_id", "first_touch", "order_datetime", ["campaign_id", "customer_id"]
    )
    return found.select(
        "campaign_id",
        "customer_id",
        "first_touch",
        F.col("last_before").alias("last_order_before"),
        F.col("first_at_or_after").alias("first_order_after"),
        days_between(F.col("last_before"), F.col("first_at_or_after")).alias("gap_days"),
        F.col("first_at_or_after").isNotNull().alias("returned"),
    )


def retarget_order_return_rate(
    campaign_master: DataFrame, campaign_interactions: DataFrame, order_transactions: DataFrame
) -> DataFrame:
    """Share of each retargeting campaign's earlier customers who ordered again after first touch.

    A customer's earliest and latest order decide both questions, so orders
    are reduced to one row per customer before they meet the targets.
    """
    span = order_transactions.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min("order_datetime").alias("first_order"), F.max("order_datetime").alias("last_order")
    )
    previous = F.col("first_order") < F.col("first_touch")
    counts = (
        retargeting_targets(campaign_master, campaign_interactions)
        .join(span, "customer_id", "left")
        .groupBy("campaign_id")
        .agg(
            F.count(F.lit(1)).alias("targeted_customers"),
            count_where(previous).alias("previous_customers"),
            count_where(previous & (F.col("last_order") >= F.col("first_touch"))).alias("returned_customers"),
        )
    )
    names = (
        campaign_master.where(F.col("campaign_type") == "retargeting")
        .groupBy("campaign_id")
        .agg(F.min("campaign_name").alias("campaign_name"), F.min("targeting_strategy").alias("targeting_strategy"))
    )
    return counts.join(names, "campaign_id").select(
        "campaign_id",
        "campaign_name",
        "targeting_strategy",
        "targeted_customers",
        "previous_customers",
        "returned_customers",
        ratio(F.col("returned_customers"), F.col("previous_customers")).alias("return_rate"),
    )


def campaign_last_click_revenue(order_transactions: DataFrame, campaign_interactions: DataFrame) -> DataFrame:
    """Completed orders and their revenue, credited to the campaign the customer clicked last.

    Orders without an earlier click form the group of the NULL campaign.  The
    time of the last click comes from the as-of lookup, so a customer's orders
    are never paired with all of their clicks.
    """
    placed = (
        order_transactions.where(F.col("order_status") == "completed")
        .groupBy("order_id")
        .agg(*[F.any_value(c).alias(c) for c in ("customer_id", "order_datetime", "total_amount")])
        .groupBy("customer_id", "order_datetime")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue"))
        # A click in the moment of the order counts as earlier.
        .withColumn("just_after", F.col("order_datetime") + F.expr("INTERVAL '0.000001' SECOND"))
    )
    clicks = campaign_interactions.where((F.col("event_type") == CLICK) & F.col("customer_id").isNotNull())
    found = nearest_events(
        placed, clicks, "customer_id", "just_after", "interaction_datetime", ["customer_id", "order_datetime"]
    )
    clicked = clicks.groupBy("customer_id", F.col("interaction_datetime").alias("last_before")).agg(
        F.max_by("campaign_id", "interaction_id").alias("campaign_id")
    )
    return (
        found.join(clicked, ["customer_id", "last_before"], "left")
        .groupBy("campaign_id", month_start(F.col("order_datetime")).alias("order_month"), "customer_id")
        .agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
        .groupBy("campaign_id", "order_month")
        .agg(
            F.sum("orders").alias("orders"),
            F.count("customer_id").alias("customers"),
            F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
        )
    )


def conversion_order_reconciliation(campaign_interactions: DataFrame, order_transactions: DataFrame) -> DataFrame:
    """Each campaign's logged conversions and revenue beside the orders that they name.

    Conversions are counted per (campaign, order, customer) before they meet
    the orders, and then per (campaign, order), so every order counts once.
    """
    conversions = (
        campaign_interactions.where(F.col("event_type") == CONVERSION)
        .groupBy("interaction_id")
        .agg(*[F.any_value(c).alias(c) for c in ("campaign_id", "order_id", "customer_id", "revenue")])
        .groupBy("campaign_id", "order_id", "customer_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("logged"))
    )
    named = conversions.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.sum("n").alias("times_named"))
    orders = (
        order_transactions.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.any_value("customer_id").alias("buyer"),
            F.any_value("total_amount").alias("amount"),
            F.any_value(F.coalesce(F.col("order_status") == "completed", F.lit(False))).alias("completed"),
        )
        .join(named, "order_id")
    )
    same_customer = F.coalesce(F.col("buyer") == F.col("customer_id"), F.lit(False))
    per_order = (
        conversions.join(orders, "order_id", "left")
        .groupBy("campaign_id", "order_id", "completed", "amount", "times_named")
        .agg(
            F.sum("n").alias("n"),
            F.sum("logged").alias("logged"),
            sum_where(F.col("completed").isNotNull() & ~same_customer, F.col("n")).alias("other"),
        )
    )
    known = F.col("completed").isNotNull()
    money = lambda total: F.coalesce(total, F.lit(0)).cast("decimal(28,2)")
    return per_order.groupBy("campaign_id").agg(
        F.sum("n").alias("conversions"),
        sum_where(~known, F.col("n")).alias("no_order"),
        sum_where(~F.col("completed"), F.col("n")).alias("not_completed"),
        F.sum("other").alias("other_customer"),
        count_where(known).alias("named_orders"),
        count_where(F.col("times_named") > 1).alias("shared_orders"),
        money(F.sum("logged")).alias("logged_revenue"),
        money(F.sum(F.when(F.col("completed"), F.col("amount")))).alias("order_revenue"),
    )


def retarget_retention_by_month(
    stg_campaigns: DataFrame, stg_campaign_interactions: DataFrame, stg_orders: DataFrame
) -> DataFrame:
    """Retargeted customers still ordering in each month after their first touch.

    Orders are reduced to distinct (customer, month) first, so a customer
    contributes at most one row per calendar month however many orders they
    place; only then do they meet the customer's handful of targets.
    """
    targets = retargeting_targets(stg_campaigns, stg_campaign_interactions).withColumn(
        "touch_month", month_index(F.col("first_touch"))
    )
    months = (
        stg_orders.where(F.col("customer_id").isNotNull() & F.col("order_datetime").isNotNull())
        .select("customer_id", month_index(F.col("order_datetime")).alias("order_month"))
        .distinct()
    )
    cohort = targets.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("cohort_customers"))
    active = (
        targets.join(months, "customer_id")
        .select("campaign_id", "customer_id", (F.col("order_month") - F.col("touch_month")).cast("int").alias("m"))
        .where(F.col("m") >= 0)
        .groupBy("campaign_id", F.col("m").alias("months_since_touch"))
        .agg(F.count_distinct("customer_id").alias("active_customers"))
    )
    return active.join(cohort, "campaign_id").select(
        "campaign_id",
        "months_since_touch",
        "cohort_customers",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention_rate"),
    )


def campaign_segment_comparison(stg_campaign_interactions: DataFrame, stg_campaigns: DataFrame) -> DataFrame:
    """Funnel and return across campaign types and targeting strategies, with subtotals.

    Interactions are reduced to one row per (type, strategy, customer) before
    the rollup, so the rollup's expansion and its distinct counts run over
    customer-level rows rather than raw events.  Unknown campaigns are dropped.
    """
    campaigns = stg_campaigns.select("campaign_id", "campaign_type", "targeting_strategy")
    i = stg_campaign_interactions.join(campaigns, "campaign_id")
    is_conv = i.event_type == CONVERSION
    per_customer = i.groupBy("campaign_type", "targeting_strategy", "customer_id").agg(
        count_where(is_conv).alias("conversions"),
        F.sum("ad_cost").alias("cost"),
        F.sum(F.when(is_conv, i.revenue)).alias("revenue"),
    )
    level = F.when(F.grouping_id() == 0, "type_strategy").when(F.grouping_id() == 1, "type").otherwise("all")
    rolled = per_customer.rollup("campaign_type", "targeting_strategy").agg(
        level.alias("level"),
        F.count_distinct("customer_id").alias("reached_customers"),
        F.count_distinct(F.when(F.col("conversions") > 0, F.col("customer_id"))).alias("converting_customers"),
        F.sum("conversions").alias("conversions"),
        F.sum("cost").cast("decimal(28,2)").alias("total_ad_cost"),
        F.sum("revenue").cast("decimal(28,2)").alias("total_revenue"),
    )
    return rolled.select(
        "level",
        "campaign_type",
        "targeting_strategy",
        "reached_customers",
        "converting_customers",
        "conversions",
        "total_ad_cost",
        "total_revenue",
        F.when(F.col("total_ad_cost") > 0, F.col("total_revenue").cast("double") / F.col("total_ad_cost").cast("double")).alias("roas"),
    )
