"""Runnable jobs: each takes a Spark session and a folder of raw sources.

* Staging, intermediate and analytics jobs return lazy DataFrames.
* Report jobs write their named report table (replaced in full, atomically)
  into the warehouse folder of that source folder and return the table read
  back in report order.
* Table jobs (ingest, materialize, refreshes, dedup and quarantines) write
  tables and return what they wrote or a status table.
* Live jobs run a stream over the files available now, then return the
  maintained result table; run again, they continue from their checkpoints.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import attribution, customers, fleet, learned, marketing, outcomes, quality, series, sketches, support
from ..sources import EVENT_SOURCE_KEYS, SOURCE_NAMES, Sources, TableStore, warehouse_for_sources
from ..sources.reader import check_every_file
from ..sources.tables import new_version
from ..streaming.live import LiveJobs
from . import refresh
from .models import MODEL_BY_NAME, LazyModels


def _sort_keys(order_by: tuple[str, ...]) -> list[Column]:
    keys = []
    for k in order_by:
        if k.startswith("-"):
            keys.append(F.col(k[1:]).desc_nulls_last())
        else:
            keys.append(F.col(k).asc_nulls_last())
    return keys


def models(spark: SparkSession, source_dir: str) -> LazyModels:
    """All 25 models of a source folder as lazy DataFrames."""
    return LazyModels(Sources(spark, source_dir))


def store_for(spark: SparkSession, source_dir: str) -> TableStore:
    """The table store of a source folder's warehouse."""
    return TableStore(spark, warehouse_for_sources(spark, source_dir))


def write_report(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Build a report, replace its named table in full and return it read back, sorted."""
    back = store_for(spark, source_dir).replace(models(spark, source_dir)[name], name)
    return back.orderBy(*_sort_keys(MODEL_BY_NAME[name].order_by))


# Staging -----------------------------------------------------------------

def stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged customers (status renamed customer_status)."""
    return models(spark, source_dir)["stg_customers"]


def stg_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged drivers, as delivered."""
    return models(spark, source_dir)["stg_drivers"]


def stg_restaurants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged restaurants (name renamed restaurant_name)."""
    return models(spark, source_dir)["stg_restaurants"]


def stg_campaigns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged campaigns, as delivered."""
    return models(spark, source_dir)["stg_campaigns"]


def stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged orders with order month and wait, delivery and total minutes."""
    return models(spark, source_dir)["stg_orders"]


def stg_order_status_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged order status logs, as delivered."""
    return models(spark, source_dir)["stg_order_status_logs"]


def stg_support_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged tickets with opened month and resolution minutes."""
    return models(spark, source_dir)["stg_support_tickets"]


def stg_support_ticket_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged ticket status logs, as delivered."""
    return models(spark, source_dir)["stg_support_ticket_logs"]


def stg_campaign_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged ad interactions with their month."""
    return models(spark, source_dir)["stg_campaign_interactions"]


def stg_driver_incentives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged driver incentive records, as delivered."""
    return models(spark, source_dir)["stg_driver_incentives"]


def stg_app_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged app sessions with session minutes."""
    return models(spark, source_dir)["stg_app_sessions"]


# Intermediate ------------------------------------------------------------

def int_order_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with customer, driver and restaurant attributes."""
    return models(spark, source_dir)["int_order_enriched"]


def int_ticket_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickets with driver, restaurant and order attributes."""
    return models(spark, source_dir)["int_ticket_enriched"]


def int_customer_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifetime orders, spend, span and repeat flag per customer."""
    return models(spark, source_dir)["int_customer_orders"]


def int_campaign_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly funnel, reach, cost and return per campaign."""
    return models(spark, source_dir)["int_campaign_performance"]


def int_driver_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery outcomes and job acceptance per registered driver."""
    return models(spark, source_dir)["int_driver_performance"]


# Reports -----------------------------------------------------------------

def report_campaign_effectiveness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes and returns the campaign effectiveness report."""
    return write_report(spark, source_dir, "report_campaign_effectiveness")


def report_customer_acquisition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes and returns the customer acquisition report."""
    return write_report(spark, source_dir, "report_customer_acquisition")


def report_retargeting_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes and returns the retargeting performance report."""
    return write_report(spark, source_dir, "report_retargeting_performance")


def report_driver_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes and returns the driver scorecard."""
    return write_report(spark, source_dir, "report_driver_performance")


def report_delivery_zone_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes and returns the delivery-zone heatmap."""
    return write_report(spark, source_dir, "report_delivery_zone_heatmap")


def report_driver_incentive_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes and returns the driver incentive impact report."""
    return write_report(spark, source_dir, "report_driver_incentive_impact")


def report_complaint_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes and returns the complaint summary."""
    return write_report(spark, source_dir, "report_complaint_summary")


def report_driver_complaints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes and returns the driver complaints report."""
    return write_report(spark, source_dir, "report_driver_complaints")


def report_restaurant_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes and returns the restaurant quality report."""
    return write_report(spark, source_dir, "report_restaurant_quality")


# Checks ------------------------------------------------------------------

def check_unique(spark: SparkSession, source_dir: str, model: str = "stg_orders", column: str = "order_id") -> DataFrame:
    """Values of ``model.column`` found on more than one row (default: order IDs)."""
    return quality.check_unique(models(spark, source_dir)[model], column)


def check_not_null(
    spark: SparkSession, source_dir: str, model: str = "stg_orders", column: str = "customer_id"
) -> DataFrame:
    """Rows of ``model`` where ``column`` is NULL (default: orders without a customer)."""
    return quality.check_not_null(models(spark, source_dir)[model], column)


def staging_key_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 23 key checks over the staging models of a source folder."""
    m = models(spark, source_dir)
    return quality.staging_key_checks({t: m[t] for t, _ in quality.STAGING_KEYS})


# Tables and refreshes ----------------------------------------------------

def table_materialize(spark: SparkSession, source_dir: str, model: str = "stg_orders", name: str | None = None) -> DataFrame:
    """Write a model under a table name (fresh by default) and return it read back."""
    name = name or f"{model}_{new_version()}"
    return store_for(spark, source_dir).replace(models(spark, source_dir)[model], name)


def warehouse_refresh(spark: SparkSession, source_dir: str, gate: bool = True) -> DataFrame:
    """Full refresh of the source folder's warehouse; one status row per table."""
    return refresh.warehouse_refresh(spark, source_dir, warehouse_for_sources(spark, source_dir), gate)


def warehouse_refresh_resume(spark: SparkSession, source_dir: str, gate: bool = True) -> DataFrame:
    """Resume the latest unfinished refresh of the source folder's warehouse, or run one."""
    return refresh.resume_warehouse_refresh(spark, source_dir, warehouse_for_sources(spark, source_dir), gate)


def single_model_refresh(spark: SparkSession, source_dir: str, model: str = "stg_app_sessions") -> DataFrame:
    """Rebuild one model (default: app sessions) from its stored inputs; returns it read back."""
    return refresh.refresh_one_model(spark, source_dir, warehouse_for_sources(spark, source_dir), model)


SOURCE_COUNT_SCHEMA = "source_name STRING, row_count BIGINT, column_count INT"


def source_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the eleven raw sources as raw tables with their declared schemas.

    Every file of every source is validated before anything is written, so a
    missing or mistyped column fails the job without landing any table.  Row counts are
    observed during the writes.
    """
    for name in SOURCE_NAMES:
        check_every_file(spark, source_dir, name)
    sources = Sources(spark, source_dir, validate=False)
    frames = {name: sources.table(name) for name in SOURCE_NAMES}
    commits = store_for(spark, source_dir).write_all({f"raw_{n}": df for n, df in frames.items()})
    rows = [(n, commits[f"raw_{n}"].row_count, len(df.columns)) for n, df in frames.items()]
    return spark.createDataFrame(rows, SOURCE_COUNT_SCHEMA)


DEDUP_SCHEMA = "source_name STRING, rows_in BIGINT, rows_out BIGINT, copies_removed BIGINT"


def source_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate the four event sources; extra copies go to quarantine tables.

    Writes ``dedup_<source>`` (one row per ID) and ``quarantine_copies_<source>``
    (every removed copy) and returns the row counts per source.
    """
    sources = Sources(spark, source_dir)
    store = store_for(spark, source_dir)
    commits = store.write_all({f"dedup_{n}": quality.one_of_each(sources.table(n), key) for n, key in EVENT_SOURCE_KEYS.items()})
    kept = {n: store.read_commit(commits[f"dedup_{n}"]) for n in EVENT_SOURCE_KEYS}
    copies = {f"quarantine_copies_{n}": quality.extra_copies(kept[n], sources.table(n), key) for n, key in EVENT_SOURCE_KEYS.items()}
    commits |= store.write_all(copies)
    rows = []
    for name in EVENT_SOURCE_KEYS:
        rows_out, removed = commits[f"dedup_{name}"].row_count, commits[f"quarantine_copies_{name}"].row_count
        rows.append((name, rows_out + removed, rows_out, removed))
    return spark.createDataFrame(rows, DEDUP_SCHEMA)


def orphan_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Referential integrity of the 15 references between sources.

    The keys without a parent are found once and written to ``orphan_keys``.
    From them come the orphan rows of each relation, written to
    ``quarantine_orphans_<child>_<column>``, and the result: one row per relation
    with its NULL rows, orphan rows and distinct orphan keys.
    """
    sources, store = Sources(spark, source_dir), store_for(spark, source_dir)
    keys = [
        quality.orphan_keys(sources.table(child), column, sources.table(parent), parent_column).select(F.lit(k).alias("relation"), "*")
        for k, (child, column, parent, parent_column) in enumerate(quality.RELATIONS)
    ]
    orphans = store.replace(reduce(DataFrame.unionByName, keys), "orphan_keys")
    store.write_all({
        f"quarantine_orphans_{child}_{column}": quality.orphan_rows(sources.table(child), column, orphans.where(F.col("relation") == k))
        for k, (child, column, _, _) in enumerate(quality.RELATIONS)
    })
    relations = [(k, child, column, parent) for k, (child, column, parent, _) in enumerate(quality.RELATIONS)]
    return (
        spark.createDataFrame(relations, "relation INT, child_table STRING, child_column STRING, parent_table STRING")
        .join(quality.orphan_counts(orphans), "relation", "left")
        .drop("relation")
        .fillna(0, ["null_rows", "orphan_rows", "orphan_keys"])
    )


def time_order_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine records whose timestamps run backwards.

    Flagged records go to ``quarantine_time_order``; the remaining rows of each
    checked source pass on unchanged to ``time_checked_<source>``.  Returns the
    flagged records read back.
    """
    sources = Sources(spark, source_dir)
    store = store_for(spark, source_dir)
    frames = {s: sources.table(s) for s in {r[1] for r in quality.TIME_RULES}}
    store.write_all({f"time_checked_{n}": quality.rows_passing_time_rules(n, df) for n, df in frames.items()})
    return store.replace(quality.time_order_violations(frames), "quarantine_time_order")


# Further analytics ------------------------------------------------------

def customer_360(spark: SparkSession, source_dir: str) -> DataFrame:
    """One profile row per master customer across orders, tickets, sessions and ads."""
    s = Sources(spark, source_dir)
    return customers.customer_360(
        s.customers_master, s.order_transactions, s.support_tickets, s.customer_app_sessions, s.campaign_interactions
    )


def customer_monthly_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order retention of each first-order-month cohort."""
    return customers.customer_monthly_cohorts(Sources(spark, source_dir).order_transactions)


def top_restaurants_per_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top ten restaurants per city by completed orders."""
    s = Sources(spark, source_dir)
    return customers.top_restaurants_per_city(s.restaurants_master, s.order_transactions)


def restaurant_reorder_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers coming back to each restaurant."""
    s = Sources(spark, source_dir)
    return customers.restaurant_reorder_rate(s.order_transactions, s.restaurants_master)


def delivery_time_percentiles_by_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact median, 90th and 99th percentile of total minutes per zone."""
    return fleet.delivery_time_percentiles_by_zone(Sources(spark, source_dir).order_transactions)


def approx_campaign_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct customers per campaign and month."""
    return sketches.approx_campaign_reach(Sources(spark, source_dir).campaign_interactions)


def approx_delivery_time_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate delivery-time quantiles per zone and month."""
    return sketches.approx_delivery_time_quantiles(Sources(spark, source_dir).order_transactions)


def heavy_hitter_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with at least 1% of a month's ad interactions."""
    return sketches.heavy_hitter_customers(Sources(spark, source_dir).campaign_interactions)


def driver_segment_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Driver performance by vehicle type and region with subtotals."""
    m = models(spark, source_dir)
    return fleet.driver_segment_rollup(m["stg_drivers"], m["stg_orders"])


def zone_unassigned_cancellations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Canceled orders no driver accepted, per zone and month."""
    s = Sources(spark, source_dir)
    return fleet.zone_unassigned_cancellations(s.order_transactions, s.order_status_logs)


def incentive_period_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deliveries in each incentive record's month versus other months."""
    s = Sources(spark, source_dir)
    return fleet.incentive_period_performance(s.driver_incentive_logs, s.order_transactions)


def driver_bonus_paid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bonus offered and paid per driver and program."""
    return fleet.driver_bonus_paid(Sources(spark, source_dir).driver_incentive_logs)


def order_status_milestones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status milestones and minutes between them per order."""
    s = Sources(spark, source_dir)
    return fleet.order_status_milestones(s.order_status_logs, s.order_transactions)


def retarget_return_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gap between orders before and after each retargeting first touch."""
    m = models(spark, source_dir)
    return marketing.retarget_return_gap(m["stg_campaigns"], m["stg_campaign_interactions"], m["stg_orders"])


def retarget_retention_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retargeted customers still ordering each month after first touch."""
    m = models(spark, source_dir)
    return marketing.retarget_retention_by_month(m["stg_campaigns"], m["stg_campaign_interactions"], m["stg_orders"])


def campaign_segment_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Funnel and return by campaign type and strategy with subtotals."""
    m = models(spark, source_dir)
    return marketing.campaign_segment_comparison(m["stg_campaign_interactions"], m["stg_campaigns"])


def complaint_category_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Complaint categories ranked within each month."""
    return support.complaint_category_rank(Sources(spark, source_dir).support_tickets)


def ticket_status_milestones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Escalation and resolution milestones per ticket."""
    s = Sources(spark, source_dir)
    return support.ticket_status_milestones(s.support_ticket_status_logs, s.support_tickets)


def restaurant_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten restaurants for each customer that they haven't ordered from yet."""
    s = Sources(spark, source_dir)
    return learned.restaurant_recommendations(s.order_transactions, s.restaurants_master)


def late_delivery_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chance of a late delivery for the latest fifth of orders, learned from those before."""
    s = Sources(spark, source_dir)
    return learned.late_delivery_chances(s.order_transactions, s.restaurants_master, s.drivers_master)


def customer_segments_kmeans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers grouped by how often, how much and how lately they order and use the app."""
    s = Sources(spark, source_dir)
    return learned.customer_segments(s.customers_master, s.order_transactions, s.customer_app_sessions)


def driver_rating_around_complaints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ratings of each driver in the 30 days before and after their complaints."""
    s = Sources(spark, source_dir)
    return support.driver_rating_around_complaints(s.support_tickets, s.driver_ratings, s.drivers_master)


def agent_workload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickets resolved, speed and compensation per agent and month."""
    return support.agent_workload(Sources(spark, source_dir).support_tickets)


# Live views ---------------------------------------------------------------

def stream_files(source_dir: str, source: str) -> str:
    """Glob of a source's files in a source folder: ``<source>*.parquet``.

    New files appended under that name pattern are picked up by the stream.
    """
    return f"{source_dir.rstrip('/')}/{source}*.parquet"


def live(spark: SparkSession, source_dir: str) -> LiveJobs:
    return LiveJobs(spark, store_for(spark, source_dir))


def live_order_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live current status of every order from the status-log stream."""
    return live(spark, source_dir).order_status(stream_files(source_dir, "order_status_logs"))


def live_zone_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live orders per zone in 15-minute windows."""
    return live(spark, source_dir).zone_demand(stream_files(source_dir, "order_transactions"))


def live_campaign_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live hourly funnel and spend per campaign, repeats removed."""
    return live(spark, source_dir).campaign_funnel(stream_files(source_dir, "campaign_interactions"))


def live_interaction_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live deduplicated interactions, each exactly once."""
    return live(spark, source_dir).interaction_dedup(stream_files(source_dir, "campaign_interactions"))


def live_ticket_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live hourly flow of ticket status changes."""
    return live(spark, source_dir).ticket_flow(stream_files(source_dir, "support_ticket_status_logs"))


def live_stuck_order_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live alerts for orders unfinished 60 minutes after creation."""
    return live(spark, source_dir).stuck_orders(stream_files(source_dir, "order_status_logs"))


def live_app_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live daily app usage per version and device."""
    return live(spark, source_dir).app_usage(stream_files(source_dir, "customer_app_sessions"))


def escalated_ticket_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Escalated tickets still unresolved at the end of each day."""
    return support.escalated_ticket_backlog(Sources(spark, source_dir).support_ticket_status_logs)


def incentive_period_acceptance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Acceptance in each incentive record's month versus other months."""
    s = Sources(spark, source_dir)
    return fleet.incentive_period_acceptance(s.driver_incentive_logs, s.order_transactions, s.order_status_logs)


def incentive_period_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue of participating drivers per incentive program and month, against the bonus paid."""
    s = Sources(spark, source_dir)
    return fleet.incentive_period_revenue(s.driver_incentive_logs, s.order_transactions)


def zone_peak_open_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Most orders open at once per delivery zone and day, and when."""
    return fleet.zone_peak_open_orders(Sources(spark, source_dir).order_transactions)


def retarget_order_return_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of earlier customers who ordered again after a retargeting campaign reached them."""
    s = Sources(spark, source_dir)
    return marketing.retarget_order_return_rate(s.campaign_master, s.campaign_interactions, s.order_transactions)


def campaign_last_click_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order revenue per month, credited to the campaign each customer clicked last."""
    s = Sources(spark, source_dir)
    return marketing.campaign_last_click_revenue(s.order_transactions, s.campaign_interactions)


def conversion_order_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Logged conversions and revenue per campaign, checked against the orders they name."""
    s = Sources(spark, source_dir)
    return marketing.conversion_order_reconciliation(s.campaign_interactions, s.order_transactions)


def campaign_path_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conversion revenue credited to all campaigns on the customers' paths."""
    return attribution.campaign_path_attribution(Sources(spark, source_dir).campaign_interactions)


def incentive_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deliveries that each incentive program added, against drivers without incentives."""
    s = Sources(spark, source_dir)
    return outcomes.incentive_effect(s.driver_incentive_logs, s.order_transactions, s.drivers_master)


def customer_active_lifetime(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long customers stay active after their first order, per referral source."""
    s = Sources(spark, source_dir)
    return outcomes.customer_active_lifetime(s.order_transactions, s.customers_master)


def zone_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly orders to expect per delivery zone over two weeks."""
    return series.zone_demand_forecast(Sources(spark, source_dir).order_transactions)


def complaint_trend_breaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days on which the number of complaints of a category lastingly changed."""
    return series.complaint_trend_breaks(Sources(spark, source_dir).support_tickets)
