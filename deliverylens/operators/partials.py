"""Sums, counts and extremes per key that add up over batches of rows.

The models that look at a key's whole history start from such totals.  Built
from all rows at once or merged batch by batch, they are equal, so a stored
total makes reading the history again unnecessary.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HOW = {"sum": F.sum, "min": F.min, "max": F.max}


@dataclass(frozen=True)
class Partial:
    """Totals per ``keys``: each column is a sum, min or max of an SQL expression over the rows."""

    keys: tuple[str, ...]
    columns: dict[str, tuple[str, str]]

    def of(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*(_HOW[how](F.expr(of)).alias(name) for name, (how, of) in self.columns.items()))

    def merged(self, stored: DataFrame, more: DataFrame) -> DataFrame:
        """Totals over the rows of both, with the column types of ``stored``."""
        both = stored.unionByName(more).groupBy(*self.keys).agg(*(_HOW[how](name).alias(name) for name, (how, _) in self.columns.items()))
        return both.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in stored.schema))


def mean_of(name: str) -> Column:
    """Mean from the exact sum ``<name>_sum`` and the count ``<name>_n``."""
    return F.try_divide(F.col(f"{name}_sum").cast("double"), F.col(f"{name}_n").cast("double"))


def _mean(name: str, value: str) -> dict[str, tuple[str, str]]:
    return {f"{name}_sum": ("sum", value), f"{name}_n": ("sum", f"IF(({value}) IS NULL, 0, 1)")}


_ROWS = ("sum", "1")


def _status(status: str) -> tuple[str, str]:
    return "sum", f"IF(order_status = '{status}', 1, 0)"


def _if_completed(value: str) -> str:
    return f"CASE WHEN order_status = 'completed' THEN {value} END"


_REVENUE_OR_ZERO = ("sum", "CASE WHEN order_status = 'completed' THEN total_amount ELSE 0 END")

#: Orders of each customer; those without one form a group of their own.
CUSTOMER_ORDERS = Partial(
    ("customer_id",),
    {
        "total_orders": _ROWS,
        "completed_orders": _status("completed"),
        "total_spend": _REVENUE_OR_ZERO,
        **_mean("amount", _if_completed("total_amount")),
        "first_order_datetime": ("min", "order_datetime"),
        "last_order_datetime": ("max", "order_datetime"),
    },
)

DRIVER_ORDERS = Partial(
    ("driver_id",),
    {
        "total_orders": _ROWS,
        "completed_orders": _status("completed"),
        "canceled_orders": _status("canceled"),
        "failed_orders": _status("failed"),
        **_mean("delivery", _if_completed("delivery_time_min")),
        **_mean("total", _if_completed("total_time_min")),
        "late_deliveries": ("sum", "IF(is_late_delivery, 1, 0)"),
        "revenue_or_zero": _REVENUE_OR_ZERO,
        **_mean("distance", _if_completed("delivery_distance_km")),
    },
)

RESTAURANT_ORDERS = Partial(("restaurant_id",), {"total_orders": _ROWS})

#: The latest order of a customer at a restaurant tells whether they came back after any earlier moment.
LATEST_ORDERS = Partial(("customer_id", "restaurant_id"), {"latest_order": ("max", "order_datetime")})

#: Over the orders with logs: how many a driver accepted, and how fast.
DRIVER_ACCEPTANCE = Partial(
    ("driver_id",),
    {
        "orders_with_logs": _ROWS,
        "orders_accepted": ("sum", "IF(accepted_at IS NULL, 0, 1)"),
        **_mean("accept", "accept_min"),
    },
)

DRIVER_TICKETS = Partial(("driver_id",), {"complaints": _ROWS, **_mean("csat", "csat_score")})

#: Over the interactions flagged as those of new customers.
FIRST_TOUCHES = Partial(("campaign_id", "customer_id", "platform"), {"first_touch": ("min", "interaction_datetime")})

#: Over the interactions of retargeting campaigns; a NULL flag forms its own unit.
RETARGETED = Partial(
    ("campaign_id", "customer_id", "is_new_customer"),
    {
        "first_touch": ("min", "interaction_datetime"),
        "conversions": ("sum", "IF(event_type = 'conversion', 1, 0)"),
        "conversion_revenue": ("sum", "CASE WHEN event_type = 'conversion' THEN revenue ELSE 0 END"),
        "ad_cost": ("sum", "ad_cost"),
    },
)
