"""Bringing the stored warehouse up to date with a batch of new source rows.

History is not built again:

* Staged rows and enriched orders are appended; stored ones are not rewritten.
* Totals per customer, driver, restaurant and campaign are kept as tables of
  their own (``totals_*``), to which the batch's totals are added.
* Tables by month are computed again for the months that the batch touches.
* Enriched tickets change only where the batch brings their order.
* Reports read totals, intermediate tables and tickets, never the history of
  orders, logs, interactions or sessions.

The tables end up as a full refresh over all rows would write them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import fleet, marketing, orders, partials, support
from ..sources import TableStore
from ..sources.tables import Commit, commit_of, new_version, rows_with_keys
from .models import MODEL_BY_NAME, MODELS, STAGING, build_model

UPDATE_SCHEMA = "table_name STRING, layer STRING, rows_before BIGINT, rows_after BIGINT"
TABLES = [m.name for m in MODELS]


def _all(tasks: Mapping[str, Callable[[], object]]) -> dict[str, object]:
    """Run independent writes side by side; an error is raised once all have ended."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        running = {name: pool.submit(task) for name, task in tasks.items()}
    return {name: task.result() for name, task in running.items()}


def _latest(store: TableStore, names: list[str], where) -> dict[str, Commit]:
    """The latest commit of each table among those that ``where`` admits."""
    record = F.struct("table_name", "version", "row_count", "run_id", "parts")
    found = store.commits(names).where(where).groupBy("table_name").agg(F.max_by(record, "version").alias("commit"))
    return {r.table_name: commit_of(r.commit) for r in found.collect()}


class _Update:
    """One batch being added: the tables before it, and what it adds to the staging tables."""

    def __init__(self, store: TableStore, batch_id: str):
        self.store, self.batch_id = store, batch_id
        self.before = _latest(store, TABLES, F.col("run_id").isNull() | (F.col("run_id") != batch_id))
        self.now = self.before | _latest(store, TABLES, F.col("run_id") == batch_id)
        if missing := set(TABLES) - set(self.before):
            raise ValueError(f"no stored table {', '.join(sorted(missing))}; run a full refresh first")

    def write(self, tasks: Mapping[str, Callable[[Commit], Commit]]) -> None:
        """Write the tables that this batch hasn't written yet."""
        todo = {n: t for n, t in tasks.items() if self.now[n] is self.before[n]}
        self.now |= _all({n: lambda n=n, t=t: t(self.before[n]) for n, t in todo.items()})

    def append(self, rows: DataFrame) -> Callable[[Commit], Commit]:
        return lambda current: self.store.write(rows, current.table_name, self.batch_id, current.parts)

    def replace(self, rows: DataFrame) -> Callable[[Commit], Commit]:
        return lambda current: self.store.write(rows, current.table_name, self.batch_id)

    def change(self, keys: DataFrame, rows: DataFrame) -> Callable[[Commit], Commit]:
        return lambda current: self.store.change(current, keys, rows, self.batch_id)

    def old(self, name: str) -> DataFrame:
        return self.store.read_commit(self.before[name])

    def all(self, name: str) -> DataFrame:
        return self.store.read_commit(self.now[name])

    def new(self, name: str) -> DataFrame:
        """The batch's rows of a staging table; none if the batch has none."""
        if self.now[name] is self.before[name]:
            return self.old(name).limit(0)
        return self.store.read_version(name, self.now[name].version)

    def totals(self, inputs: Mapping[str, tuple[partials.Partial, tuple[str, ...], Callable, Callable]]) -> dict[str, DataFrame]:
        """Stored totals with the batch's added.

        Each entry has its staging tables, and functions that give the totals of
        the batch and of all rows.  Totals carry the versions of the tables they
        were built from: those of other versions, such as before a full refresh,
        are built anew from all rows.
        """
        names = [f"totals_{n}" for n in inputs]
        stored = _latest(self.store, names, F.lit(True))

        def task(name: str) -> Commit:
            partial, tables, of_batch, of_all = inputs[name]
            before, now = ("+".join(c[t].version for t in tables) for c in (self.before, self.now))
            held = stored.get(f"totals_{name}")
            if held and held.run_id == now:
                return held
            rows = partial.merged(self.store.read_commit(held), of_batch()) if held and held.run_id == before else of_all()
            return self.store.write(rows, f"totals_{name}", now)

        return {n: self.store.read_commit(c) for n, c in _all({n: lambda n=n: task(n) for n in inputs}).items()}


def _of_months(rows: DataFrame, column: str, months: DataFrame) -> DataFrame:
    """Rows of the given months, as a literal filter that skips the files of others; one value for each month."""
    found = [r[0] for r in months.distinct().collect()]
    known = [F.lit(str(m)).cast("timestamp_ntz") for m in found if m is not None]
    return rows.where(F.col(column).isin(*known) | (F.col(column).isNull() if None in found else F.lit(False)))


def _acceptance_change(u: _Update) -> DataFrame:
    """What the batch changes in the drivers' acceptance totals: orders it touches count anew instead of as before."""
    touched = u.new("stg_orders").select("order_id").union(u.new("stg_order_status_logs").select("order_id")).distinct()
    totals = lambda read: fleet.order_acceptance(*(read(t).join(touched, "order_id", "left_semi") for t in ("stg_orders", "stg_order_status_logs")))
    before = totals(u.old)
    less = before.select("driver_id", *((-F.col(c)).alias(c) for c in before.columns if c != "driver_id"))
    return partials.DRIVER_ACCEPTANCE.merged(totals(u.all), less)


def add_batch(store: TableStore, batch: Mapping[str, DataFrame], batch_id: str | None = None) -> DataFrame:
    """Add new rows of the event sources to all 25 stored tables.

    ``batch`` holds the new rows by source name.  They may be late, repeat
    stored rows or change results already reported.  Masters can't be part of
    it: their attributes reach all rows, which takes a full refresh.  An update
    that stopped is finished by running it again with the same ``batch_id`` and
    batch; tables already written are kept.  Returns one row per table with its
    rows before and after.
    """
    staging = {m.inputs[0]: m.name for m in MODELS if m.layer == STAGING and not m.inputs[0].endswith("_master")}
    if other := set(batch) - set(staging):
        raise ValueError(f"not an event source: {', '.join(sorted(other))}")
    u = _Update(store, batch_id or new_version())
    u.write({staging[s]: u.append(build_model(staging[s], {s: rows})) for s, rows in batch.items()})

    customers, drivers, restaurants, campaigns = (u.old(f"stg_{t}") for t in ("customers", "drivers", "restaurants", "campaigns"))
    known = lambda *columns: lambda rows: rows.dropna(subset=[*columns])
    simple = {
        "customer_orders": (partials.CUSTOMER_ORDERS, "stg_orders", lambda rows: rows),
        "driver_orders": (partials.DRIVER_ORDERS, "stg_orders", known("driver_id")),
        "restaurant_orders": (partials.RESTAURANT_ORDERS, "stg_orders", lambda rows: rows),
        "latest_orders": (partials.LATEST_ORDERS, "stg_orders", known("customer_id", "restaurant_id")),
        "driver_tickets": (partials.DRIVER_TICKETS, "stg_support_tickets", known("driver_id")),
        "first_touches": (partials.FIRST_TOUCHES, "stg_campaign_interactions", lambda rows: rows.where("is_new_customer")),
        "retargeted": (partials.RETARGETED, "stg_campaign_interactions", lambda rows: marketing.retargeting_interactions(campaigns, rows)),
    }
    inputs = {
        name: (p, (table,), lambda p=p, t=table, f=chosen: p.of(f(u.new(t))), lambda p=p, t=table, f=chosen: p.of(f(u.all(t))))
        for name, (p, table, chosen) in simple.items()
    }
    logged = ("stg_orders", "stg_order_status_logs")
    inputs["driver_acceptance"] = (partials.DRIVER_ACCEPTANCE, logged, lambda: _acceptance_change(u), lambda: fleet.order_acceptance(*map(u.all, logged)))
    totals = u.totals(inputs)

    new_orders = u.new("stg_orders")
    # Stored tickets whose order comes only now, or comes again.
    orders_come = new_orders.select("order_id").distinct()
    changed = u.old("stg_support_tickets").join(orders_come, "order_id", "left_semi")
    tickets = u.new("stg_support_tickets").unionByName(changed)
    their_orders = u.all("stg_orders").join(tickets.select("order_id").distinct(), "order_id", "left_semi")
    buyers = new_orders.select("customer_id").distinct()
    ad_months = u.new("stg_campaign_interactions").select(F.col("interaction_month").alias("report_month"))
    u.write({
        "int_order_enriched": u.append(orders.int_order_enriched(new_orders, customers, drivers, restaurants)),
        "int_ticket_enriched": u.change(orders_come, support.int_ticket_enriched(tickets, drivers, restaurants, their_orders)),
        "int_customer_orders": u.change(buyers, orders.customer_orders(rows_with_keys(totals["customer_orders"], buyers), customers)),
        "int_campaign_performance": u.change(
            ad_months, marketing.int_campaign_performance(_of_months(u.all("stg_campaign_interactions"), "interaction_month", ad_months), campaigns)
        ),
        "int_driver_performance": u.replace(fleet.driver_performance(drivers, totals["driver_orders"], totals["driver_acceptance"])),
    })

    by_campaign, by_customer, by_driver, enriched = (
        u.all(t) for t in ("int_campaign_performance", "int_customer_orders", "int_driver_performance", "int_ticket_enriched")
    )
    costs = by_campaign.groupBy("campaign_id").agg(F.sum("total_ad_cost").alias("campaign_cost"))
    order_months, ticket_months = new_orders.select("order_month"), tickets.select(F.col("opened_month").alias("report_month"))
    u.write({
        "report_campaign_effectiveness": u.replace(marketing.report_campaign_effectiveness(by_campaign)),
        "report_customer_acquisition": u.replace(marketing.customer_acquisition(totals["first_touches"], by_customer, campaigns, costs)),
        "report_retargeting_performance": u.replace(marketing.retargeting_performance(totals["retargeted"], totals["customer_orders"], campaigns)),
        "report_driver_performance": u.replace(fleet.driver_scorecard(by_driver, totals["driver_tickets"])),
        "report_delivery_zone_heatmap": u.change(
            order_months, fleet.report_delivery_zone_heatmap(_of_months(u.all("stg_orders"), "order_month", order_months), drivers)
        ),
        "report_driver_incentive_impact": u.replace(fleet.report_driver_incentive_impact(u.all("stg_driver_incentives"), by_driver)),
        "report_complaint_summary": u.change(ticket_months, support.report_complaint_summary(_of_months(enriched, "opened_month", ticket_months))),
        "report_driver_complaints": u.replace(support.driver_complaints(enriched, drivers, totals["driver_orders"])),
        "report_restaurant_quality": u.replace(
            support.restaurant_quality(enriched, restaurants, totals["restaurant_orders"], totals["latest_orders"])
        ),
    })
    rows = [(n, MODEL_BY_NAME[n].layer, u.before[n].row_count, u.now[n].row_count) for n in TABLES]
    return store.spark.createDataFrame(rows, UPDATE_SCHEMA)
