"""Column expressions shared by every layer.

All helpers are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation.  Timestamps are zone-less (``timestamp_ntz``);
every helper here gives the same answer in any session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(ts: Column) -> Column:
    """First instant (00:00:00 on day 1) of the timestamp's calendar month.

    ``date_trunc`` would turn a zone-less timestamp into a session-zone one, so
    the month is taken on the date and cast back to ``timestamp_ntz``.
    """
    return F.trunc(ts.cast("date"), "MM").cast("timestamp_ntz")


def day_index(ts: Column) -> Column:
    """Days since 1970-01-01 of the timestamp's calendar date."""
    return F.unix_date(ts.cast("date")).cast("long")


def hour_index(ts: Column) -> Column:
    """Hours since 1970-01-01 00:00 of the timestamp's clock hour."""
    return day_index(ts) * 24 + F.hour(ts)


def minute_index(ts: Column) -> Column:
    """Minutes since 1970-01-01 00:00 of the timestamp's clock minute."""
    return hour_index(ts) * 60 + F.minute(ts)


def month_index(ts: Column) -> Column:
    """Calendar months since January 1970."""
    return (F.year(ts) - 1970) * 12 + F.month(ts) - 1


def days_between(a: Column, b: Column) -> Column:
    """Signed number of midnights crossed from ``a`` to ``b``; NULL if either is NULL."""
    return day_index(b) - day_index(a)


def hours_between(a: Column, b: Column) -> Column:
    """Signed number of clock-hour boundaries crossed from ``a`` to ``b``."""
    return hour_index(b) - hour_index(a)


def minutes_between(a: Column, b: Column) -> Column:
    """Signed number of minute boundaries crossed from ``a`` to ``b``.

    10:00:59 to 10:01:00 is 1 and 23:59:59 to 00:00:01 is 1, which is how
    calendar-part differences are counted; ``timestampdiff`` would give 0.
    """
    return minute_index(b) - minute_index(a)


def round_half_up(x: Column, places: int) -> Column:
    """Round a value to ``places`` decimals, half away from zero, as a double.

    The value is scaled and rounded to an integer so that a double such as
    1.005 (stored as 1.00499…) rounds the way its binary value says.
    """
    scale = float(10**places)
    return F.round(x.cast("double") * F.lit(scale), 0) / F.lit(scale)


def r2(x: Column) -> Column:
    return round_half_up(x, 2)


def r4(x: Column) -> Column:
    return round_half_up(x, 4)


def ratio(a: Column, b: Column) -> Column:
    """``a / b`` as doubles; NULL when ``b`` is NULL or zero."""
    return F.try_divide(a.cast("double"), b.cast("double"))


def rate(a: Column, b: Column, places: int = 4) -> Column:
    """Rounded ``a / b`` when ``b > 0``, else 0 (also when ``b`` is NULL)."""
    return F.when(b > 0, round_half_up(ratio(a, b), places)).otherwise(F.lit(0.0))


def per(a: Column, b: Column, places: int) -> Column:
    """Rounded ``a / b`` when ``b > 0``, else NULL."""
    return F.when(b > 0, round_half_up(ratio(a, b), places))


def count_where(cond: Column) -> Column:
    """Rows where the condition is true; 0 when none (NULL counts as false)."""
    return F.count(F.when(cond, F.lit(1)))


def sum_where(cond: Column, x: Column) -> Column:
    """``sum(case when cond then x else 0 end)``: 0 when nothing matches."""
    return F.sum(F.when(cond, x).otherwise(F.lit(0)))


def exact_mean(x: Column) -> Column:
    """Mean of an integer or decimal column as a double, from its exact sum.

    ``avg`` on decimals rounds to six places in Spark; summing exactly and
    dividing once keeps full double precision and does not depend on row order.
    """
    return F.try_divide(F.sum(x).cast("double"), F.count(x).cast("double"))


def mean_of_rounded(x: Column, places: int) -> Column:
    """Exact mean of values that were already rounded to ``places`` decimals.

    The values are summed as decimals so the result is independent of the
    order in which partitions are combined.
    """
    return exact_mean(x.cast(f"decimal(18,{max(places, 4)})"))


def mean_of_ratio(num: Column, den: Column) -> Column:
    """Mean of ``num / den`` over rows with a non-zero denominator.

    Each ratio is summed as a fixed-point integer in units of 1e-9 so the sum
    is exact and independent of partitioning.
    """
    q = F.when(den != 0, F.round(num.cast("double") / den.cast("double") * F.lit(1e9), 0).cast("long"))
    return F.try_divide(F.sum(q).cast("double"), F.count(q).cast("double") * F.lit(1e9))


def sort_asc(*cols: str) -> list[Column]:
    """Ascending sort keys with NULLs last."""
    return [F.col(c).asc_nulls_last() for c in cols]


def micros_of(ts: Column) -> Column:
    """Microseconds since 1970 on the zone-less clock of a ``timestamp_ntz``."""
    whole = (day_index(ts) * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60) * 1_000_000
    return whole + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long")


def event_instant(ts: Column) -> Column:
    """The zone-less clock reading as an instant (``timestamp``), for watermarks and windows.

    Streaming watermarks need a ``timestamp`` column.  The reading is mapped
    as if it were UTC, which keeps window boundaries on the zone-less clock's
    hours and midnights in every session time zone.
    """
    return F.timestamp_micros(micros_of(ts))


def clock_of_instant(ts: Column) -> Column:
    """Inverse of :func:`event_instant`: the zone-less clock reading of an instant."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
