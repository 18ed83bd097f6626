"""Live views of orders, ad interactions, tickets and app sessions.

Each job turns one source into a stream, removes exact repeats with
watermarked deduplication, aggregates with Spark's stateful operators and writes the changed
result rows after every micro-batch (see :mod:`deliverylens.streaming.sink`).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import clock_of_instant, event_instant, micros_of
from ..sources import TableStore, source_schema
from .sink import ChangeLog, read_result, run_changelog, run_upserting

# Rows arrive up to three days behind their neighbours; the watermark trails
# the latest event time by more than that, so no row is ever dropped as late.
ALLOWED_LATENESS = "4 days"
# Day-bucketed event times trail the true time by up to a day more.
ALLOWED_DAY_LATENESS = "5 days"
EVENT = "_event"


def read_stream(spark: SparkSession, path: str, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A source as a file stream with its declared schema.

    ``path`` is a folder of Parquet files or a glob; new files are picked up
    in the order they appear.
    """
    reader = spark.readStream.schema(source_schema(source))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def with_event_time(df: DataFrame, ts: str) -> DataFrame:
    """Add the watermarked event-time column derived from a zone-less timestamp."""
    return df.withColumn(EVENT, event_instant(F.col(ts))).withWatermark(EVENT, ALLOWED_LATENESS)


def _window_columns(window: str = "_w") -> list:
    return [
        clock_of_instant(F.col(f"{window}.start")).alias("window_start"),
        clock_of_instant(F.col(f"{window}.end")).alias("window_end"),
    ]


# Partial results of an order's logs and how those of several micro-batches combine.
def order_status_combined() -> dict:
    return {
        "last": F.max("last"),
        "first_seen": F.min("first_seen"),
        "log_ids": F.array_distinct(F.flatten(F.collect_list("log_ids"))),
    }


def order_status_parts(logs: DataFrame) -> DataFrame:
    """Per order of one micro-batch: latest log (ties to the larger log ID), first time and log IDs."""
    return logs.groupBy("order_id").agg(
        F.max(F.struct("status_datetime", "log_id", "status")).alias("last"),
        F.min("status_datetime").alias("first_seen"),
        F.collect_set("log_id").alias("log_ids"),
    )


def current_order_status(parts: DataFrame) -> DataFrame:
    """The current-status table from the combined partial results."""
    return parts.select(
        "order_id",
        F.col("last.status").alias("current_status"),
        F.col("last.status_datetime").alias("status_at"),
        "first_seen",
        F.size("log_ids").cast("long").alias("log_rows"),
    )


def zone_demand_updates(orders: DataFrame) -> DataFrame:
    """Orders, cancellations and active drivers per zone in 15-minute windows.

    Windows are tumbling and aligned to midnight.  Distinct drivers are kept as
    a set per window, bounded by the drivers working a zone in 15 minutes.
    """
    deduped = with_event_time(orders, "order_datetime").dropDuplicates(["order_id", EVENT])
    agg = deduped.groupBy(F.window(EVENT, "15 minutes").alias("_w"), "delivery_zone").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("order_status") == "canceled", 1)).alias("canceled"),
        F.size(F.collect_set("driver_id")).cast("long").alias("drivers"),
    )
    return agg.select("delivery_zone", *_window_columns(), "orders", "canceled", "drivers")


def campaign_funnel_updates(interactions: DataFrame) -> DataFrame:
    """Hourly ad funnel and spend per campaign, repeats removed on interaction ID."""
    deduped = with_event_time(interactions, "interaction_datetime").dropDuplicates(["interaction_id", EVENT])
    et = F.col("event_type")
    agg = deduped.groupBy(F.window(EVENT, "1 hour").alias("_w"), "campaign_id").agg(
        F.count(F.when(et == "impression", 1)).alias("impressions"),
        F.count(F.when(et == "click", 1)).alias("clicks"),
        F.count(F.when(et == "conversion", 1)).alias("conversions"),
        F.sum("ad_cost").cast("decimal(28,2)").alias("ad_cost"),
        F.sum(F.when(et == "conversion", F.col("revenue"))).cast("decimal(28,2)").alias("revenue"),
    )
    return agg.select(
        "campaign_id",
        clock_of_instant(F.col("_w.start")).alias("window_start"),
        "impressions",
        "clicks",
        "conversions",
        "ad_cost",
        "revenue",
    )


TICKET_FLOW_STATUSES = ("open", "escalated", "resolved")


def ticket_flow_other_updates(ticket_logs: DataFrame) -> DataFrame:
    """Hourly count of log rows with any status other than open, escalated or resolved.

    Repeated logs are removed on log ID first.
    """
    deduped = with_event_time(ticket_logs, "status_datetime").dropDuplicates(["log_id", EVENT])
    st = F.col("status")
    agg = deduped.groupBy(F.window(EVENT, "1 hour").alias("_w")).agg(
        F.count(F.when(~st.isin(*TICKET_FLOW_STATUSES) | st.isNull(), 1)).alias("other_status")
    )
    return agg.select(clock_of_instant(F.col("_w.start")).alias("window_start"), "other_status")


def ticket_flow_status_updates(ticket_logs: DataFrame) -> DataFrame:
    """Hourly distinct tickets opened, escalated and resolved.

    Each (hour, status, ticket) is kept once by a watermarked deduplication
    and only then counted, so the state holds no per-hour set of tickets.
    """
    logs = ticket_logs.where(F.col("status").isin(*TICKET_FLOW_STATUSES))
    # Start of the log's clock hour as an instant, computed without the session zone.
    hour_micros = F.floor(micros_of(F.col("status_datetime")) / F.lit(3_600_000_000)).cast("long") * 3_600_000_000
    timed = logs.withColumn(EVENT, F.timestamp_micros(hour_micros)).withWatermark(EVENT, ALLOWED_LATENESS)
    firsts = timed.dropDuplicates([EVENT, "status", "ticket_id"])
    st = F.col("status")
    agg = firsts.groupBy(F.window(EVENT, "1 hour").alias("_w")).agg(
        *[F.count(F.when(st == s, 1)).alias(name) for s, name in zip(TICKET_FLOW_STATUSES, ("opened", "escalated", "resolved"))]
    )
    return agg.select(clock_of_instant(F.col("_w.start")).alias("window_start"), "opened", "escalated", "resolved")


def app_usage_session_updates(sessions: DataFrame) -> DataFrame:
    """Daily sessions and mean minutes per app version and device."""
    s = with_event_time(sessions, "session_start")
    secs = (micros_of(F.col("session_end")) - micros_of(F.col("session_start"))) / F.lit(1_000_000.0)
    valid = F.col("session_end").isNotNull() & (F.col("session_end") >= F.col("session_start"))
    agg = s.groupBy(F.window(EVENT, "1 day").alias("_w"), "app_version", "device_type").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum(F.when(valid, secs)).alias("_secs"),
        F.count(F.when(valid, 1)).alias("_timed"),
    )
    return agg.select(
        clock_of_instant(F.col("_w.start")).cast("date").alias("session_day"),
        "app_version",
        "device_type",
        "sessions",
        "_secs",
        "_timed",
    )


def app_usage_customer_updates(sessions: DataFrame) -> DataFrame:
    """Daily distinct customers per app version and device.

    Each (day, version, device, customer) is kept once by a watermarked
    deduplication and only then counted, so the state never holds a set of
    all customers of a day.
    """
    s = sessions.withColumn("_day", F.col("session_start").cast("date"))
    s = s.withColumn(EVENT, event_instant(F.col("_day").cast("timestamp_ntz"))).withWatermark(
        EVENT, ALLOWED_DAY_LATENESS
    )
    firsts = s.dropDuplicates([EVENT, "app_version", "device_type", "customer_id"])
    agg = firsts.groupBy(F.window(EVENT, "1 day").alias("_w"), "app_version", "device_type").agg(
        F.count(F.lit(1)).alias("customers")
    )
    return agg.select(
        clock_of_instant(F.col("_w.start")).cast("date").alias("session_day"), "app_version", "device_type", "customers"
    )


FINAL_STATUSES = ["completed", "canceled", "failed"]
STUCK_AFTER = "INTERVAL 60 MINUTES"
#: A finish may be logged so long before the creation and still counts as in time.
REVERSED_BY = "INTERVAL 7 DAYS"


def stuck_order_combined() -> dict:
    return {"created_at": F.min("created_at"), "finished_at": F.min("finished_at")}


def stuck_order_parts(logs: DataFrame) -> DataFrame:
    """Per order of one micro-batch: earliest creation and earliest finish."""
    at = lambda *statuses: F.min(F.when(F.col("status").isin(*statuses), F.col("status_datetime")))
    return logs.groupBy("order_id").agg(at("created").alias("created_at"), at(*FINAL_STATUSES).alias("finished_at"))


def stuck_order_alerts(parts: DataFrame) -> DataFrame:
    """Orders not finished within 60 minutes of creation, from the combined partial results."""
    minutes = F.timestamp_diff("MINUTE", F.col("created_at"), F.col("finished_at"))
    late = F.col("finished_at").isNull() | (F.col("finished_at") > F.col("created_at") + F.expr(STUCK_AFTER))
    return parts.where(F.col("created_at").isNotNull() & late).select(
        "order_id", "created_at", "finished_at", minutes.cast("long").alias("minutes_open")
    )


def overdue_orders(created: DataFrame, finished: DataFrame) -> DataFrame:
    """One alert per order once event time shows that no finish came within 60 minutes of its creation.

    Both arguments are streams of status logs.  An order without a match is
    released by the watermark, after which its state is dropped.  Event time moves
    on only while both new and finished orders arrive, so the latest orders are
    reported once newer logs come.
    """
    c = with_event_time(created.where(F.col("status") == "created"), "status_datetime").dropDuplicates(["order_id", EVENT])
    f = with_event_time(finished.where(F.col("status").isin(*FINAL_STATUSES)), "status_datetime")
    f = f.select(F.col("order_id").alias("_id"), F.col(EVENT).alias("_finished"))
    in_time = (F.col("order_id") == F.col("_id")) & (F.col("_finished") <= F.col(EVENT) + F.expr(STUCK_AFTER)) & (F.col("_finished") >= F.col(EVENT) - F.expr(REVERSED_BY))
    joined = c.join(f, in_time, "left_outer")
    late = joined.where("_id IS NULL").select("order_id", "status_datetime", EVENT)
    return late.dropDuplicatesWithinWatermark(["order_id"]).select("order_id", F.col("status_datetime").alias("created_at"))


# Bump when a view's state layout changes, so it starts from a fresh checkpoint.
STATE_VERSION = 2


class LiveJobs:
    """Runs the live jobs of one warehouse, each with its own checkpoint."""

    def __init__(self, spark: SparkSession, store: TableStore, max_files_per_trigger: int | None = None):
        self.spark = spark
        self.store = store
        self.max_files = max_files_per_trigger
        if spark.sparkContext.getCheckpointDir() is None:
            # Micro-batches are checkpointed before merging; use the warehouse
            # folder when the session names no checkpoint folder.
            spark.sparkContext.setCheckpointDir(f"{store.root}/_checkpoints")

    @staticmethod
    def tagged(name: str, stream: DataFrame) -> str:
        """A view's name keyed by the version of its state and the layout of its output.

        A change of either starts the view anew from its sources; any other
        change of code resumes from the checkpoint.
        """
        key = f"{STATE_VERSION}:{stream.schema.simpleString()}"
        return f"{name}_{hashlib.sha1(key.encode()).hexdigest()[:8]}"

    def checkpoint(self, tagged_name: str) -> str:
        return f"{self.store.root}/_streams/{tagged_name}"

    def _run(self, name: str, stream: DataFrame, keys: list[str]) -> DataFrame:
        """Maintain a small per-window view by upserting each micro-batch."""
        table = self.tagged(name, stream)
        run_upserting(self.spark, stream, self.store, table, keys, self.checkpoint(table))
        return read_result(self.spark, self.store, table, stream.schema)

    def _run_changelog(self, name: str, stream: DataFrame, summarise, combine: dict) -> DataFrame:
        """Maintain a view with one row per order from the partial results of its micro-batches."""
        table = self.tagged(name, stream)
        log = ChangeLog(self.store, table, ["order_id"], combine)
        run_changelog(stream, log, self.checkpoint(table), summarise)
        return log.read(summarise(self.spark.createDataFrame([], stream.schema)).schema)

    def _status_logs(self, logs_path: str) -> DataFrame:
        return read_stream(self.spark, logs_path, "order_status_logs", self.max_files)

    def order_status(self, logs_path: str) -> DataFrame:
        parts = self._run_changelog("live_order_status", self._status_logs(logs_path), order_status_parts, order_status_combined())
        return current_order_status(parts)

    def zone_demand(self, orders_path: str) -> DataFrame:
        stream = zone_demand_updates(read_stream(self.spark, orders_path, "order_transactions", self.max_files))
        return self._run("live_zone_demand", stream, ["delivery_zone", "window_start"])

    def campaign_funnel(self, interactions_path: str) -> DataFrame:
        stream = campaign_funnel_updates(
            read_stream(self.spark, interactions_path, "campaign_interactions", self.max_files)
        )
        return self._run("live_campaign_funnel", stream, ["campaign_id", "window_start"])

    def ticket_flow(self, ticket_logs_path: str) -> DataFrame:
        def stream():
            return read_stream(self.spark, ticket_logs_path, "support_ticket_status_logs", self.max_files)

        statuses = self._run("live_ticket_flow_statuses", ticket_flow_status_updates(stream()), ["window_start"])
        others = self._run("live_ticket_flow_other", ticket_flow_other_updates(stream()), ["window_start"])
        zero = F.lit(0).cast("long")
        joined = statuses.join(others, statuses["window_start"] == others["window_start"], "full")
        return joined.select(
            F.coalesce(statuses["window_start"], others["window_start"]).alias("window_start"),
            F.coalesce(statuses["opened"], zero).alias("opened"),
            F.coalesce(statuses["escalated"], zero).alias("escalated"),
            F.coalesce(statuses["resolved"], zero).alias("resolved"),
            F.coalesce(others["other_status"], zero).alias("other_status"),
        )

    def app_usage(self, sessions_path: str) -> DataFrame:
        keys = ["session_day", "app_version", "device_type"]
        sessions = self._run(
            "live_app_usage_sessions",
            app_usage_session_updates(read_stream(self.spark, sessions_path, "customer_app_sessions", self.max_files)),
            keys,
        )
        customers = self._run(
            "live_app_usage_customers",
            app_usage_customer_updates(read_stream(self.spark, sessions_path, "customer_app_sessions", self.max_files)),
            keys,
        )
        joined = sessions.join(
            customers,
            [sessions[k].eqNullSafe(customers[k]) for k in keys],
        )
        return joined.select(
            *[sessions[k] for k in keys],
            sessions["sessions"],
            customers["customers"],
            (F.try_divide(sessions["_secs"], sessions["_timed"].cast("double")) / F.lit(60.0)).alias("avg_minutes"),
        )

    def _append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append a stream's rows to a table by the file sink, whose commit log keeps restarts exactly-once."""
        table = self.tagged(name, rows)
        path = f"{self.store.root}/{table}"
        writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", self.checkpoint(table))
        writer.trigger(availableNow=True).start(path).awaitTermination()
        return self.spark.read.schema(rows.schema).parquet(path)

    def overdue_alerts(self, logs_path: str) -> DataFrame:
        """Alerts written so far, each once, when event time passed the order's limit."""
        return self._append("live_overdue_alerts", overdue_orders(self._status_logs(logs_path), self._status_logs(logs_path)))

    def stuck_orders(self, logs_path: str) -> DataFrame:
        """Write the alerts that are due, then return the state after all logs."""
        self.overdue_alerts(logs_path)
        parts = self._run_changelog("live_stuck_orders", self._status_logs(logs_path), stuck_order_parts, stuck_order_combined())
        return stuck_order_alerts(parts)

    def interaction_dedup(self, interactions_path: str) -> DataFrame:
        """Each interaction exactly once, appended to a clean table by the file sink.

        The file sink's commit log makes the append exactly-once across
        restarts; readers of the folder see only committed files.
        """
        stream = read_stream(self.spark, interactions_path, "campaign_interactions", self.max_files)
        deduped = with_event_time(stream, "interaction_datetime").dropDuplicates(["interaction_id", EVENT])
        return self._append("live_interaction_dedup", deduped.drop(EVENT))
