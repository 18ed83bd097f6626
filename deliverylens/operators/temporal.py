"""As-of lookups: for each probe time, the nearest event before and after it.

Joining probes to every event of the same key would emit all pairs within a
key, which explodes for a key that holds a large share of the events (a shared
guest account, say).  Instead the lookup runs in two bounded passes:

1. Within each (key, hour) bucket, probes and events are sorted together and
   a window finds the nearest event on each side of every probe.  A hot key
   is spread over as many tasks as it has active hours.
2. Events are summarised to one row per (key, hour) (earliest and latest
   time).  A window over those summaries, partitioned by key and framed by
   hour ranges, finds the nearest event in earlier and later hours.  It holds
   at most one row per active hour of a key plus that key's probes.

The two answers are combined with ``greatest`` / ``least``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import hour_index

PROBE, EVENT = 0, 1


def nearest_events(
    probes: DataFrame, events: DataFrame, key: str, probe_time: str, event_time: str, probe_id: list[str]
) -> DataFrame:
    """Add ``last_before`` and ``first_at_or_after`` to every probe row.

    ``last_before`` is the latest event time of the same key strictly before
    the probe time; ``first_at_or_after`` is the earliest event time at or
    after it.  Both are NULL when no such event exists.  ``probe_id`` names
    non-NULL columns that identify a probe row; probe rows keep all their
    columns, and a probe with a NULL key or time gets NULLs.
    """
    pid = "_probe_id"
    p = probes.withColumn(pid, F.struct(*probe_id))
    probe_rows = p.select(
        F.col(pid), F.col(key).alias("_k"), F.col(probe_time).alias("_t"), F.lit(PROBE).alias("_kind")
    ).where(F.col("_k").isNotNull() & F.col("_t").isNotNull())
    event_times = (
        events.select(F.col(key).alias("_k"), F.col(event_time).alias("_t"))
        .where(F.col("_k").isNotNull() & F.col("_t").isNotNull())
        .distinct()
    )

    # Pass 1: neighbours inside the probe's own hour.
    no_probe = F.lit(None).cast(p.schema[pid].dataType).alias(pid)
    event_rows = event_times.select(no_probe, "_k", "_t", F.lit(EVENT).alias("_kind"))
    both = probe_rows.unionByName(event_rows).withColumn("_h", hour_index(F.col("_t")))
    ordered = Window.partitionBy("_k", "_h").orderBy("_t", "_kind")
    ev = F.when(F.col("_kind") == EVENT, F.col("_t"))
    same_hour = both.select(
        pid,
        "_k",
        "_h",
        "_kind",
        F.max(ev).over(ordered.rowsBetween(Window.unboundedPreceding, -1)).alias("_before_in_hour"),
        F.min(ev).over(ordered.rowsBetween(1, Window.unboundedFollowing)).alias("_after_in_hour"),
    ).where(F.col("_kind") == PROBE)

    # Pass 2: neighbours in earlier and later hours, from one summary row per hour.
    summaries = event_times.groupBy("_k", hour_index(F.col("_t")).alias("_h")).agg(
        F.min("_t").alias("_first"), F.max("_t").alias("_last")
    )
    no_time = F.lit(None).cast("timestamp_ntz")
    probe_hours = same_hour.select(pid, "_k", "_h", no_time.alias("_first"), no_time.alias("_last"))
    summary_rows = summaries.select(no_probe, "_k", "_h", "_first", "_last")
    by_hour = Window.partitionBy("_k").orderBy("_h")
    other_hours = (
        probe_hours.unionByName(summary_rows)
        .select(
            pid,
            F.max("_last").over(by_hour.rangeBetween(Window.unboundedPreceding, -1)).alias("_before_earlier"),
            F.min("_first").over(by_hour.rangeBetween(1, Window.unboundedFollowing)).alias("_after_later"),
        )
        .where(F.col(pid).isNotNull())
    )

    found = same_hour.join(other_hours, pid).select(
        pid,
        F.greatest("_before_in_hour", "_before_earlier").alias("last_before"),
        F.least("_after_in_hour", "_after_later").alias("first_at_or_after"),
    )
    return p.join(found, pid, "left").drop(pid)
