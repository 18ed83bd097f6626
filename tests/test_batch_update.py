"""A warehouse brought up to date by batches equals one built from all rows."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from deliverylens.plans.batch_update import add_batch
from deliverylens.plans.models import MODELS, LazyModels
from deliverylens.plans.refresh import warehouse_refresh
from deliverylens.sources import SOURCE_NAMES, Sources, TableStore

TIMES = {
    "order_transactions": "order_datetime",
    "order_status_logs": "status_datetime",
    "support_tickets": "opened_datetime",
    "support_ticket_status_logs": "status_datetime",
    "campaign_interactions": "interaction_datetime",
    "driver_incentive_logs": "applied_date",
    "customer_app_sessions": "session_start",
}


def stored_until(spark, source_dir: str, cut: str) -> TableStore:
    """A warehouse of the event rows before ``cut`` and all masters."""
    folder = tempfile.mkdtemp(prefix="deliverylens-test-batch-")
    for name in SOURCE_NAMES:
        rows = Sources(spark, source_dir).table(name)
        (rows.where(~after(name, cut)) if name in TIMES else rows).write.parquet(f"{folder}/raw/{name}.parquet")
    warehouse_refresh(spark, f"{folder}/raw", f"{folder}/warehouse", gate=False)
    return TableStore(spark, f"{folder}/warehouse")


def after(name: str, cut: str):
    return F.coalesce(F.col(TIMES[name]).cast("timestamp_ntz") >= F.lit(cut).cast("timestamp_ntz"), F.lit(True))


def rows_of(df) -> Counter:
    return Counter(map(repr, df.collect()))


def assert_complete(spark, store: TableStore, source_dir: str, status) -> None:
    models = LazyModels(Sources(spark, source_dir))
    after = {r.table_name: r.rows_after for r in status.collect()}
    for model in MODELS:
        expected = rows_of(models[model.name])
        assert rows_of(store.read(model.name)) == expected, model.name
        assert after[model.name] == sum(expected.values())


@pytest.mark.parametrize("cut", ["2024-03-05 12:30:00", "2024-12-15 00:00:00"])
def test_one_batch_gives_the_tables_of_a_full_refresh(spark, odd, cut):
    store = stored_until(spark, odd, cut)
    staged = store.current("stg_orders")
    status = add_batch(store, {n: Sources(spark, odd).table(n).where(after(n, cut)) for n in TIMES})
    assert_complete(spark, store, odd, status)
    # Stored rows stay where they are; the batch's get a folder of their own.
    assert store.current("stg_orders").parts[:-1] == staged.parts


def test_a_refresh_stores_the_rows_that_its_sources_give(spark, odd):
    class Before(Sources):
        def table(self, name):
            rows = super().table(name)
            return rows.where(~after(name, "2024-09-10 07:00:00")) if name in TIMES else rows

    store = TableStore(spark, tempfile.mkdtemp(prefix="deliverylens-test-batch-"))
    warehouse_refresh(spark, Before(spark, odd), store.root, gate=False)
    models = LazyModels(Before(spark, odd))
    for model in MODELS:
        assert rows_of(store.read(model.name)) == rows_of(models[model.name]), model.name


def test_batches_add_up_and_a_repeated_one_counts_once(spark, odd):
    """Tickets arrive before their orders, and logs after them."""
    first, second = "2024-05-01 00:00:00", "2024-09-10 07:00:00"
    store, sources = stored_until(spark, odd, first), Sources(spark, odd)
    between = {n: sources.table(n).where(after(n, first) & ~after(n, second)) for n in TIMES}
    add_batch(store, {n: rows for n, rows in between.items() if n not in ("order_transactions", "order_status_logs")})
    add_batch(store, {"order_transactions": between["order_transactions"]})
    rest = {n: sources.table(n).where(after(n, second)) for n in TIMES}
    rest["order_status_logs"] = rest["order_status_logs"].union(between["order_status_logs"])
    add_batch(store, rest, "last")
    assert_complete(spark, store, odd, add_batch(store, rest, "last"))


def test_masters_and_missing_tables_are_refused(spark, odd):
    store = TableStore(spark, tempfile.mkdtemp(prefix="deliverylens-test-batch-"))
    with pytest.raises(ValueError, match="not an event source"):
        add_batch(store, {"drivers_master": Sources(spark, odd).drivers_master})
    with pytest.raises(ValueError, match="full refresh first"):
        add_batch(store, {"order_transactions": Sources(spark, odd).order_transactions})
