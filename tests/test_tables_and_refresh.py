"""Atomic table writes, gated refreshes, resumed refreshes and one-model rebuilds."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from deliverylens.plans import jobs, models, refresh
from deliverylens.plans.models import MODELS
from deliverylens.sources import SourceSchemaError, TableStore, read_source


@pytest.fixture()
def warehouse():
    return tempfile.mkdtemp(prefix="deliverylens-test-wh-")


def test_replace_never_appends_and_failed_write_keeps_previous(spark, warehouse):
    store = TableStore(spark, warehouse)
    store.replace(spark.range(5), "t")
    store.replace(spark.range(3), "t")
    assert store.read("t").count() == 3
    failing = spark.range(10).select((F.col("id") / F.lit(0)).cast("int").alias("id"))  # raises at run time under ANSI mode
    with pytest.raises(Exception):
        store.write(failing, "t")
    assert sorted(r.id for r in store.read("t").collect()) == [0, 1, 2]


def test_table_materialize_round_trip(spark, sf001):
    back = jobs.table_materialize(spark, sf001)
    expected = models.LazyModels(jobs.Sources(spark, sf001))["stg_orders"]
    assert back.schema == expected.schema
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_refresh_gate_skips_downstream_when_a_check_fails(spark, sf0001, warehouse):
    status = {r.table_name: r for r in refresh.warehouse_refresh(spark, sf0001, warehouse, gate=True).collect()}
    assert len(status) == 25
    # Repeated order rows make the order-ID uniqueness check fail.
    assert all(status[m.name].status == "written" for m in MODELS if m.layer == "staging")
    assert all(status[m.name].status == "skipped" and status[m.name].row_count is None
               for m in MODELS if m.layer != "staging")


def _expected_counts(spark, source_dir):
    lazy = models.LazyModels(jobs.Sources(spark, source_dir))
    return {m.name: lazy[m.name].count() for m in MODELS}


def test_refresh_without_gate_writes_exact_rows(spark, sf0001, warehouse):
    status = refresh.warehouse_refresh(spark, sf0001, warehouse, gate=False).collect()
    expected = _expected_counts(spark, sf0001)
    assert {r.table_name: r.row_count for r in status} == expected
    store = TableStore(spark, warehouse)
    assert store.read("report_delivery_zone_heatmap").count() == expected["report_delivery_zone_heatmap"]


def test_resume_after_a_stop_matches_an_uninterrupted_run(spark, sf0001, warehouse, monkeypatch):
    original = refresh.build_model

    def stop_at_reports(name, inputs):
        if name == "report_driver_performance":
            raise RuntimeError("stopped")
        return original(name, inputs)

    monkeypatch.setattr(refresh, "build_model", stop_at_reports)
    with pytest.raises(RuntimeError):
        refresh.warehouse_refresh(spark, sf0001, warehouse, gate=False)
    store = TableStore(spark, warehouse)
    before = {c.table_name: c.version for c in store.commits().collect()}
    assert "report_driver_performance" not in before and "int_driver_performance" in before

    monkeypatch.setattr(refresh, "build_model", original)
    status = refresh.resume_warehouse_refresh(spark, sf0001, warehouse, gate=False).collect()
    assert all(r.status == "written" for r in status)
    assert {r.table_name: r.row_count for r in status} == _expected_counts(spark, sf0001)
    after = {c.table_name: c.version for c in store.commits().collect()}
    # Model tables completed before the stop were kept, not rebuilt.
    models_before = {n: v for n, v in before.items() if n in {m.name for m in MODELS}}
    assert models_before and all(after[n] == v for n, v in models_before.items())
    assert store.read(refresh.CHECKS_TABLE).count() == 23
    # Nothing is left to resume.
    assert refresh.unfinished_run(store) is None


def test_single_model_refresh_touches_only_its_table(spark, sf0001, warehouse):
    refresh.warehouse_refresh(spark, sf0001, warehouse, gate=False)
    store = TableStore(spark, warehouse)
    before = {c.table_name: c.version for c in store.commits().collect()}
    back = refresh.refresh_one_model(spark, sf0001, warehouse, "stg_app_sessions")
    after = {}
    for c in store.commits().collect():
        after[c.table_name] = max(after.get(c.table_name, ""), c.version)
    changed = {n for n in after if after[n] != before.get(n)}
    assert changed == {"stg_app_sessions"}
    assert back.count() == read_source(spark, sf0001, "customer_app_sessions").count()
    report = refresh.refresh_one_model(spark, sf0001, warehouse, "report_driver_performance")
    assert report.count() == store.read("int_driver_performance").count()


def test_mistyped_source_fails_before_landing(spark, tmp_path):
    bad = spark.range(3).select(F.col("id").cast("string").alias("driver_id"))
    bad.write.parquet(os.path.join(tmp_path, "drivers_master.parquet"))
    with pytest.raises(SourceSchemaError):
        read_source(spark, str(tmp_path), "drivers_master")


def test_source_dedup_counts_and_quarantine(spark, odd):
    out = {r.source_name: r for r in jobs.source_dedup(spark, odd).collect()}
    src = read_source(spark, odd, "order_transactions")
    assert out["order_transactions"].rows_in == src.count()
    assert out["order_transactions"].rows_out == src.select("order_id").distinct().count()
    store = jobs.store_for(spark, odd)
    kept = store.read("dedup_order_transactions")
    copies = store.read("quarantine_copies_order_transactions")
    assert kept.unionByName(copies).exceptAll(src).count() == 0
    assert src.exceptAll(kept.unionByName(copies)).count() == 0


def test_only_the_latest_run_is_resumed(spark, sf0001, warehouse, monkeypatch):
    original = refresh.build_model

    def stop(name, inputs):
        raise RuntimeError("stopped")

    monkeypatch.setattr(refresh, "build_model", stop)
    with pytest.raises(RuntimeError):
        refresh.warehouse_refresh(spark, sf0001, warehouse, gate=False)
    monkeypatch.setattr(refresh, "build_model", original)
    store = TableStore(spark, warehouse)
    assert refresh.unfinished_run(store) is not None
    refresh.warehouse_refresh(spark, sf0001, warehouse, gate=True)
    assert refresh.unfinished_run(store) is None


def test_ingest_fails_whole_job_before_landing_anything(spark, sf0001, tmp_path):
    from deliverylens.sources import SOURCE_NAMES

    for name in SOURCE_NAMES:
        if name != "support_tickets":
            os.symlink(os.path.join(sf0001, f"{name}.parquet"), os.path.join(tmp_path, f"{name}.parquet"))
    # Made-up tickets whose ticket_id arrives as text.
    good = read_source(spark, sf0001, "support_tickets")
    good.withColumn("ticket_id", F.col("ticket_id").cast("string")).write.parquet(
        os.path.join(tmp_path, "support_tickets.parquet")
    )
    with pytest.raises(SourceSchemaError):
        jobs.source_ingest(spark, str(tmp_path))
    assert jobs.store_for(spark, str(tmp_path)).commits().count() == 0
