"""Counts over time: hourly demand to come, and days on which complaints changed."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import day_index, minute_index

WEEK = 168
#: Hours that tell whether demand has lately risen or fallen.
RECENT = 4 * WEEK


def _trusted(spread: Column, noise: Column) -> Column:
    """Part of a pattern to believe: the share of its mean square that chance wouldn't bring about."""
    return F.greatest(F.lit(0.0), 1 - F.coalesce(F.try_divide(noise, spread), F.lit(1.0)))


def zone_demand_forecast(order_transactions: DataFrame, start: dt.datetime = dt.datetime(2024, 12, 16), days: int = 14) -> DataFrame:
    """Orders to expect per delivery zone in each hour of the ``days`` from ``start``.

    A zone's forecast is its mean number of orders an hour, changed by the time of
    day, the day of the week and the level of the last four weeks.  Each of these
    counts only as far as it stands out from chance, so zones with few orders
    get an even forecast.  Orders from ``start`` on are not learned from.

    One row per zone that had an order before, the NULL zone included, and hour:
    delivery_zone, hour, forecast_orders and actual_orders, which is 0 for a
    quiet hour and NULL for one that begins after the latest order of all.
    """
    begin = F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz")
    seconds = lambda t: minute_index(t) * 60 + F.second(t)
    hour = F.floor((seconds(F.col("order_datetime")) - seconds(begin)) / 3600)
    hourly = order_transactions.dropDuplicates(["order_id"]).groupBy("delivery_zone", hour.alias("k")).agg(F.count(F.lit(1)).alias("n"))

    # One row per zone and hour of the week; slot 0 begins as the forecast does.
    past = hourly.where("k < 0")
    zones = past.groupBy("delivery_zone").agg(F.min("k").alias("first"))
    recent = F.when(F.col("k") >= -RECENT, F.col("n")).otherwise(0)
    every_slot = zones.select("delivery_zone", F.explode(F.sequence(F.lit(0), F.lit(WEEK - 1))).alias("slot"), "first", F.lit(0).alias("n"), F.lit(0).alias("recent"))
    counted = past.select("delivery_zone", F.pmod("k", F.lit(WEEK)).alias("slot"), F.col("k").alias("first"), "n", recent.alias("recent"))
    slots = every_slot.union(counted).groupBy("delivery_zone", "slot").agg(F.min("first").alias("first"), F.sum("n").alias("n"), F.sum("recent").alias("recent"))

    zone = Window.partitionBy("delivery_zone")
    clock = Window.partitionBy("delivery_zone", F.col("slot") % 24)
    seen_days = F.ceil(-F.min("first").over(zone) / 24)
    seen = slots.withColumn("days", seen_days).withColumns({
        "weeks": F.floor((F.col("days") * 24 - WEEK + F.col("slot")) / WEEK) + 1,
        "mean": F.sum("n").over(zone) / (F.col("days") * 24),
        "daily": F.sum("n").over(clock) / F.col("days"),
    }).withColumns({
        "weekly": F.coalesce(F.try_divide("n", "weeks"), F.col("daily")),
        "lately": F.sum("recent").over(zone) / F.least(F.col("days") * 24, F.lit(RECENT)),
    })
    square = lambda x: x * x
    apart = lambda a, b: F.col(a) - F.col(b)
    parts = seen.withColumns({
        "trust_daily": _trusted(F.avg(square(apart("daily", "mean"))).over(zone), F.col("mean") / F.col("days")),
        "trust_weekly": _trusted(F.avg(square(apart("weekly", "daily"))).over(zone), F.avg(F.try_divide("daily", "weeks")).over(zone)),
        "trust_level": _trusted(square(apart("lately", "mean")), F.col("mean") / F.least(F.col("days") * 24, F.lit(RECENT))),
    })
    shape = F.col("mean") + F.col("trust_daily") * apart("daily", "mean") + F.col("trust_weekly") * apart("weekly", "daily")
    level = 1 + F.col("trust_level") * (F.col("lately") / F.col("mean") - 1)
    expected = parts.select("delivery_zone", "slot", F.greatest(shape * level, F.lit(0.0)).alias("forecast_orders"))

    weeks = F.explode(F.sequence(F.lit(0), F.lit((days * 24 - 1) // WEEK)))
    coming = expected.select("*", weeks.alias("week")).select("delivery_zone", (F.col("week") * WEEK + F.col("slot")).alias("k"), "forecast_orders", F.lit(0).alias("n"))
    latest = order_transactions.agg(F.max(seconds(F.col("order_datetime"))).alias("s")).first()[0]
    actual = hourly.select("delivery_zone", "k", F.lit(None).cast("double").alias("forecast_orders"), "n").where(F.col("k") >= 0)
    both = coming.union(actual).where(F.col("k") < days * 24).groupBy("delivery_zone", "k").agg(F.max("forecast_orders").alias("forecast_orders"), F.sum("n").alias("n"))
    return both.where("forecast_orders IS NOT NULL").select(
        "delivery_zone",
        (begin + F.make_dt_interval(hours=F.col("k").cast("int"))).alias("hour"),
        "forecast_orders",
        F.when(seconds(begin) + F.col("k") * 3600 <= F.lit(latest), F.col("n")).alias("actual_orders"),
    )


#: Days that a change must last.
LEAST_DAYS = 14


def steady_periods(daily: np.ndarray, penalty: float, least: int = LEAST_DAYS) -> list[int]:
    """First days of the periods into which daily counts fall, by exact search over all cuts.

    The sum of n ln(n / d) over the periods of n events in d days, less
    ``penalty`` for each cut, is greatest.  Among equals, fewer cuts win, then
    earlier ones.
    """
    size = len(daily)
    before = np.concatenate([[0], np.cumsum(daily)]).astype(float)
    best, cuts, following = np.full(size + 1, -np.inf), np.zeros(size + 1, np.int64), np.full(size + 1, size)
    best[size] = penalty  # the last period isn't followed by a cut
    for first in range(size - 1, -1, -1):
        ends = np.arange(first + least, size + 1) if size - first >= least else np.array([size] if first == 0 else [], np.int64)
        if not len(ends):
            continue
        n = before[ends] - before[first]
        value = n * np.log(np.maximum(n, 1) / (ends - first)) + best[ends] - penalty
        equal = np.flatnonzero(value >= value.max() - 1e-9 * max(1.0, abs(value.max())))
        chosen = ends[equal[np.argmin(cuts[ends[equal]] + (ends[equal] < size))]]
        best[first], following[first], cuts[first] = value.max(), chosen, cuts[chosen] + (chosen < size)
    starts = [0]
    while following[starts[-1]] < size:
        starts.append(int(following[starts[-1]]))
    return starts


def complaint_trend_breaks(support_tickets: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Periods of steady numbers of tickets per issue type and sub-type.

    A new period of at least LEAST_DAYS days begins where the number of tickets
    opened a day lastingly rose or fell; a higher ``penalty`` asks for clearer
    changes.  Days without tickets count, from the first to the last day on which
    any ticket was opened.  One row per period: issue_type, issue_sub_type,
    period_start, period_end, tickets, tickets_per_day and change_ratio against
    the period before, NULL for the first one or after one without tickets.

    A task gets one row per day of a category, however many tickets there are.
    """
    day = day_index(F.col("opened_datetime"))
    first, last = support_tickets.agg(F.min(day), F.max(day)).first()
    kind = ["issue_type", "issue_sub_type"]
    daily = support_tickets.where("opened_datetime IS NOT NULL").groupBy(*kind, day.alias("day")).agg(F.count(F.lit(1)).alias("n"))

    def periods(rows: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(last - first + 1, np.int64)
        counts[rows["day"].to_numpy() - first] = rows["n"]
        starts = steady_periods(counts, penalty)
        found = pd.DataFrame({"first": starts, "last": [*starts[1:], len(counts)], "tickets": np.add.reduceat(counts, starts)})
        return found.assign(first=found["first"] + first, last=found["last"] + first - 1, **{k: rows[k].iloc[0] for k in kind})

    found = daily.groupBy(*kind).applyInPandas(periods, "issue_type STRING, issue_sub_type STRING, first INT, last INT, tickets BIGINT")
    per_day = found.withColumn("tickets_per_day", F.col("tickets") / (F.col("last") - F.col("first") + 1))
    before = F.lag("tickets_per_day").over(Window.partitionBy(*kind).orderBy("first"))
    return per_day.select(
        *kind,
        F.date_from_unix_date("first").alias("period_start"),
        F.date_from_unix_date("last").alias("period_end"),
        "tickets",
        "tickets_per_day",
        F.try_divide(F.col("tickets_per_day"), before).alias("change_ratio"),
    )
