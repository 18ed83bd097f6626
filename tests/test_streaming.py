"""Live views survive a restart: two runs over growing input equal one batch answer."""

from __future__ import annotations

import os
import tempfile

from deliverylens.operators.sql import reference_sql
from deliverylens.sources import TableStore, read_source
from deliverylens.streaming.live import LiveJobs

from .compare import assert_same_rows


def _split(spark, source_dir, source, parts, folder):
    """Write a source as ``parts`` files in file order (made-up split of real rows)."""
    df = read_source(spark, source_dir, source)
    n = df.count()
    indexed = df.rdd.zipWithIndex()
    for p in range(parts):
        lo, hi = p * n // parts, (p + 1) * n // parts
        rows = indexed.filter(lambda x, lo=lo, hi=hi: lo <= x[1] < hi).map(lambda x: x[0])
        spark.createDataFrame(rows, df.schema).coalesce(1).write.parquet(os.path.join(folder, f"part{p}"))


def _stage(folder, upto, target):
    for p in range(upto):
        src = os.path.join(folder, f"part{p}")
        for f in os.listdir(src):
            if f.endswith(".parquet"):
                dst = os.path.join(target, f"{p:04d}-{f}")
                if not os.path.exists(dst):
                    os.link(os.path.join(src, f), dst)


def test_restart_continues_from_checkpoint(spark, sf001):
    parts = tempfile.mkdtemp(prefix="live-parts-")
    incoming = tempfile.mkdtemp(prefix="live-in-")
    _split(spark, sf001, "order_status_logs", 3, parts)
    jobs = LiveJobs(spark, TableStore(spark, tempfile.mkdtemp(prefix="live-wh-")), max_files_per_trigger=1)

    _stage(parts, 1, incoming)
    jobs.order_status(incoming)
    _stage(parts, 3, incoming)
    result = jobs.order_status(incoming)
    assert_same_rows(result, sf001, reference_sql("live_order_status"))

    again = jobs.stuck_orders(incoming)
    assert_same_rows(again, sf001, reference_sql("live_stuck_order_alerts"))


def test_change_log_keeps_latest_row_per_key_across_replays_and_compaction(spark, monkeypatch):
    from deliverylens.streaming import sink

    monkeypatch.setattr(sink, "COMPACT_AFTER", 3)
    monkeypatch.setattr(sink, "EPOCH", 2)
    store = TableStore(spark, tempfile.mkdtemp(prefix="changelog-"))
    log = sink.ChangeLog(store, "status", ["k"])
    schema = "k BIGINT, v STRING"
    log.append(spark.createDataFrame([(1, "a"), (2, "a")], schema), 0)
    log.append(spark.createDataFrame([(1, "b")], schema), 1)
    log.append(spark.createDataFrame([(1, "b")], schema), 1)  # a replayed batch
    log.append(spark.createDataFrame([(3, "c"), (None, "n")], schema), 2)
    # Batch 2 completes three batches and writes a snapshot.
    assert log.store.current("status/snapshot") is not None
    first = sorted((tuple(r) for r in log.read(schema).collect()), key=repr)
    assert first == sorted([(1, "b"), (2, "a"), (3, "c"), (None, "n")], key=repr)
    log.append(spark.createDataFrame([(2, "d")], schema), 3)
    log.append(spark.createDataFrame([(3, "e")], schema), 4)
    log.append(spark.createDataFrame([(3, "c")], schema), 4)  # a replay with other values wins
    second = sorted((tuple(r) for r in log.read(schema).collect()), key=repr)
    assert second == sorted([(1, "b"), (2, "d"), (3, "c"), (None, "n")], key=repr)
    for batch in range(5, 9):
        log.append(spark.createDataFrame([(4, str(batch))], schema), batch)
    third = {r.k: r.v for r in log.read(schema).collect()}
    assert third[4] == "8" and third[2] == "d" and len(third) == 5


def test_windowed_views_restart_over_growing_input(spark, sf001):
    parts = tempfile.mkdtemp(prefix="live-parts-")
    interactions = tempfile.mkdtemp(prefix="live-in-")
    sessions = tempfile.mkdtemp(prefix="live-in-")
    _split(spark, sf001, "campaign_interactions", 3, os.path.join(parts, "i"))
    _split(spark, sf001, "customer_app_sessions", 2, os.path.join(parts, "s"))
    jobs = LiveJobs(spark, TableStore(spark, tempfile.mkdtemp(prefix="live-wh-")), max_files_per_trigger=1)

    _stage(os.path.join(parts, "i"), 2, interactions)
    _stage(os.path.join(parts, "s"), 1, sessions)
    jobs.campaign_funnel(interactions)
    jobs.app_usage(sessions)
    _stage(os.path.join(parts, "i"), 3, interactions)
    _stage(os.path.join(parts, "s"), 2, sessions)
    assert_same_rows(jobs.campaign_funnel(interactions), sf001, reference_sql("live_campaign_funnel"))
    assert_same_rows(jobs.app_usage(sessions), sf001, reference_sql("live_app_usage"))
    assert_same_rows(jobs.interaction_dedup(interactions), sf001, reference_sql("live_interaction_dedup"))


def test_live_windows_ignore_a_half_hour_session_zone(spark, sf001):
    jobs = LiveJobs(spark, TableStore(spark, tempfile.mkdtemp(prefix="live-wh-")))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        flow = jobs.ticket_flow(os.path.join(sf001, "support_ticket_status_logs*.parquet"))
        demand = jobs.zone_demand(os.path.join(sf001, "order_transactions*.parquet"))
        assert_same_rows(flow, sf001, reference_sql("live_ticket_flow"))
        assert_same_rows(demand, sf001, reference_sql("live_zone_demand"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
