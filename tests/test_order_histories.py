"""Order views whose logs are spread over long spans, keyed merges and exact small reach, by hand-worked rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from deliverylens.operators import quality, sketches
from deliverylens.plans.merge import merge_batch
from deliverylens.sources import TableStore, source_schema
from deliverylens.streaming import sink
from deliverylens.streaming.live import LiveJobs

START = dt.datetime(2024, 3, 1, 10, 0)


def _log(log_id, order_id, status, days=0, minutes=0):
    row = {"log_id": log_id, "order_id": order_id, "status": status, "status_datetime": START + dt.timedelta(days=days, minutes=minutes), "updated_by": None}
    return tuple(row[f.name] for f in source_schema("order_status_logs").fields)


def test_an_order_that_finishes_a_week_later_keeps_its_history_and_alert(spark):
    incoming = tempfile.mkdtemp(prefix="live-in-")
    jobs = LiveJobs(spark, TableStore(spark, tempfile.mkdtemp(prefix="live-wh-")), max_files_per_trigger=1)
    files = [
        [_log(1, 1, "created"), _log(2, 2, "created"), _log(3, 2, "completed", minutes=20)],
        [_log(4, 3, "created", days=6), _log(5, 3, "completed", days=6, minutes=61)],
        [_log(6, 4, "created", days=12), _log(1, 1, "created")],
        [_log(7, 1, "completed", days=8), _log(8, 5, "completed", days=12)],
        [_log(9, 6, "completed", days=12), _log(11, 8, "created", days=12)],  # released by the batches that follow
        [_log(10, 7, "completed", days=12), _log(12, 9, "created", days=12)],
    ]
    for k, rows in enumerate(files):
        part = os.path.join(tempfile.mkdtemp(prefix="live-part-"), "p")
        spark.createDataFrame(rows, source_schema("order_status_logs")).coalesce(1).write.parquet(part)
        name = next(f for f in os.listdir(part) if f.endswith(".parquet"))
        os.link(os.path.join(part, name), os.path.join(incoming, f"{k}-{name}"))
        status = {r.order_id: r for r in jobs.order_status(incoming).collect()}
        stuck = {r.order_id: r.minutes_open for r in jobs.stuck_orders(incoming).collect()}
    first = status[1]
    assert (first.current_status, first.first_seen, first.log_rows) == ("completed", START, 2)
    assert stuck == {1: 8 * 24 * 60, 3: 61, 4: None, 8: None, 9: None}
    alerts = [r.order_id for r in jobs.overdue_alerts(incoming).collect()]
    # The others are new, so event time hasn't passed their limit yet.
    assert sorted(alerts) == [1, 3]


def test_change_log_keeps_changes_after_many_empty_batches(spark, monkeypatch):
    monkeypatch.setattr(sink, "COMPACT_AFTER", 3)
    monkeypatch.setattr(sink, "EPOCH", 2)
    log = sink.ChangeLog(TableStore(spark, tempfile.mkdtemp(prefix="changelog-")), "t", ["k"])
    schema = "k BIGINT, v STRING"
    log.append(spark.createDataFrame([(1, "a")], schema), 0)
    for batch in range(1, 9):
        log.append(spark.createDataFrame([], schema), batch)
    log.append(spark.createDataFrame([(1, "b"), (2, "c")], schema), 9)
    assert sorted(map(tuple, log.read(schema).collect())) == [(1, "b"), (2, "c")]


def test_merge_keeps_the_latest_version_of_a_row(spark):
    store, schema = TableStore(spark, tempfile.mkdtemp(prefix="merge-")), "id BIGINT, status STRING, version INT"
    store.write(spark.createDataFrame([(1, "created", 1), (2, "created", 1), (None, "x", 1)], schema), "orders")
    batch = spark.createDataFrame([(1, "accepted", 2), (1, "completed", 3), (3, "created", 1), (None, "y", 2)], schema)
    for _ in range(2):  # a replay changes nothing
        merged = merge_batch(store, "orders", batch, ["id"], "version")
        assert sorted(map(tuple, merged.collect()), key=repr) == sorted([(1, "completed", 3), (2, "created", 1), (3, "created", 1), (None, "y", 2)], key=repr)


def test_small_reach_is_exact(spark):
    rows = spark.range(300 * 999).selectExpr("id div 999 AS campaign_id", "id * 7919 AS customer_id", "TIMESTAMP_NTZ '2024-05-05 00:00:00' AS interaction_datetime")
    assert {r.approx_customers for r in sketches.approx_campaign_reach(rows).collect()} == {999}


def test_event_time_is_the_timestamp_that_comes_too_early(spark):
    early, late = START, START + dt.timedelta(hours=1)
    empty = lambda columns: spark.createDataFrame([], columns)
    sources = {
        "order_transactions": spark.createDataFrame([(1, late, early, None)], "order_id BIGINT, order_datetime TIMESTAMP_NTZ, pickup_datetime TIMESTAMP_NTZ, delivery_datetime TIMESTAMP_NTZ"),
        "support_tickets": empty("ticket_id BIGINT, opened_datetime TIMESTAMP_NTZ, resolved_datetime TIMESTAMP_NTZ"),
        "customer_app_sessions": empty("session_id BIGINT, session_start TIMESTAMP_NTZ, session_end TIMESTAMP_NTZ"),
    }
    assert [tuple(r) for r in quality.time_order_violations(sources).collect()] == [("order_transactions", 1, "pickup_before_order", early)]
