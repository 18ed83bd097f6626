"""The 25 models of the warehouse and their dependencies.

Staging models read one raw source each; intermediate and report models read
other models.  ``MODELS`` is in dependency order, so building it front to back
always finds every input ready.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ..operators import fleet, marketing, orders, staging, support

STAGING, INTERMEDIATE, REPORT = "staging", "intermediate", "report"


@dataclass(frozen=True)
class Model:
    name: str
    layer: str
    inputs: tuple[str, ...]
    build: Callable[..., DataFrame]
    order_by: tuple[str, ...] = ()


MODELS: tuple[Model, ...] = (
    Model("stg_customers", STAGING, ("customers_master",), staging.stg_customers),
    Model("stg_drivers", STAGING, ("drivers_master",), staging.stg_drivers),
    Model("stg_restaurants", STAGING, ("restaurants_master",), staging.stg_restaurants),
    Model("stg_campaigns", STAGING, ("campaign_master",), staging.stg_campaigns),
    Model("stg_orders", STAGING, ("order_transactions",), staging.stg_orders),
    Model("stg_order_status_logs", STAGING, ("order_status_logs",), staging.stg_order_status_logs),
    Model("stg_support_tickets", STAGING, ("support_tickets",), staging.stg_support_tickets),
    Model("stg_support_ticket_logs", STAGING, ("support_ticket_status_logs",), staging.stg_support_ticket_logs),
    Model("stg_campaign_interactions", STAGING, ("campaign_interactions",), staging.stg_campaign_interactions),
    Model("stg_driver_incentives", STAGING, ("driver_incentive_logs",), staging.stg_driver_incentives),
    Model("stg_app_sessions", STAGING, ("customer_app_sessions",), staging.stg_app_sessions),
    Model(
        "int_order_enriched",
        INTERMEDIATE,
        ("stg_orders", "stg_customers", "stg_drivers", "stg_restaurants"),
        orders.int_order_enriched,
    ),
    Model(
        "int_ticket_enriched",
        INTERMEDIATE,
        ("stg_support_tickets", "stg_drivers", "stg_restaurants", "stg_orders"),
        support.int_ticket_enriched,
    ),
    Model("int_customer_orders", INTERMEDIATE, ("stg_orders", "stg_customers"), orders.int_customer_orders),
    Model(
        "int_campaign_performance",
        INTERMEDIATE,
        ("stg_campaign_interactions", "stg_campaigns"),
        marketing.int_campaign_performance,
    ),
    Model(
        "int_driver_performance",
        INTERMEDIATE,
        ("stg_drivers", "stg_orders", "stg_order_status_logs"),
        fleet.int_driver_performance,
    ),
    Model(
        "report_campaign_effectiveness",
        REPORT,
        ("int_campaign_performance",),
        marketing.report_campaign_effectiveness,
        ("campaign_id", "report_month"),
    ),
    Model(
        "report_customer_acquisition",
        REPORT,
        ("stg_campaign_interactions", "int_customer_orders", "stg_campaigns"),
        marketing.report_customer_acquisition,
        ("campaign_id", "platform"),
    ),
    Model(
        "report_retargeting_performance",
        REPORT,
        ("stg_campaigns", "stg_campaign_interactions", "stg_orders"),
        marketing.report_retargeting_performance,
        ("campaign_id",),
    ),
    Model(
        "report_driver_performance",
        REPORT,
        ("int_driver_performance", "stg_support_tickets"),
        fleet.report_driver_performance,
        ("driver_id",),
    ),
    Model(
        "report_delivery_zone_heatmap",
        REPORT,
        ("stg_orders", "stg_drivers"),
        fleet.report_delivery_zone_heatmap,
        ("delivery_zone", "order_month"),
    ),
    Model(
        "report_driver_incentive_impact",
        REPORT,
        ("stg_driver_incentives", "int_driver_performance"),
        fleet.report_driver_incentive_impact,
        ("incentive_program", "region"),
    ),
    Model(
        "report_complaint_summary",
        REPORT,
        ("int_ticket_enriched",),
        support.report_complaint_summary,
        ("report_month", "issue_type", "issue_sub_type"),
    ),
    Model(
        "report_driver_complaints",
        REPORT,
        ("int_ticket_enriched", "stg_drivers", "stg_orders"),
        support.report_driver_complaints,
        ("-total_complaints", "driver_id"),
    ),
    Model(
        "report_restaurant_quality",
        REPORT,
        ("int_ticket_enriched", "stg_restaurants", "stg_orders"),
        support.report_restaurant_quality,
        ("-total_complaints", "restaurant_id"),
    ),
)

MODEL_BY_NAME: dict[str, Model] = {m.name: m for m in MODELS}


def build_model(name: str, inputs: Mapping[str, DataFrame]) -> DataFrame:
    """Build one model from DataFrames of its inputs (sources or models)."""
    model = MODEL_BY_NAME[name]
    return model.build(*[inputs[i] for i in model.inputs])


def downstream_of(names: set[str]) -> set[str]:
    """The given models plus every model that depends on them, directly or not."""
    out = set(names)
    for model in MODELS:
        if any(i in out for i in model.inputs):
            out.add(model.name)
    return out


class LazyModels(Mapping[str, DataFrame]):
    """Models built on demand from raw sources, each plan built at most once.

    Nothing executes here: every value is a lazy DataFrame whose plan starts at
    the source scans, so Catalyst sees the whole chain and prunes columns and
    pushes filters down to the files.
    """

    def __init__(self, sources):
        self._sources = sources
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            model = MODEL_BY_NAME[name]
            if model.layer == STAGING:
                args = [self._sources.table(i) for i in model.inputs]
            else:
                args = [self[i] for i in model.inputs]
            self._built[name] = model.build(*args)
        return self._built[name]

    def __iter__(self):
        return iter(MODEL_BY_NAME)

    def __len__(self) -> int:
        return len(MODEL_BY_NAME)
