"""The as-of lookup and copy splitting agree with brute force on awkward input."""

from __future__ import annotations

import datetime as dt
import random


from deliverylens.operators import quality, temporal


def _brute(probes, events):
    out = {}
    for pid, key, t in probes:
        times = [e for k, e in events if k == key and k is not None and t is not None]
        before = [e for e in times if e < t]
        after = [e for e in times if e >= t]
        out[pid] = (max(before) if before else None, min(after) if after else None)
    return out


def test_nearest_events_matches_brute_force(spark):
    rng = random.Random(7)
    base = dt.datetime(2024, 3, 10, 0, 0, 0)
    # Made-up events: key 1 is hot, times cluster inside a few hours, with exact ties.
    events = [(1, base + dt.timedelta(minutes=rng.randrange(0, 600))) for _ in range(400)]
    events += [(k, base + dt.timedelta(minutes=rng.randrange(0, 6000))) for k in range(2, 30) for _ in range(5)]
    events += [(None, base), (3, None)]
    probes = [(i, rng.choice([1, 1, 1, 2, 5, 99]), base + dt.timedelta(minutes=rng.randrange(-60, 700))) for i in range(200)]
    probes.append((500, 1, events[0][1]))  # a probe exactly at an event time
    probes.append((501, None, base))
    probes.append((502, 1, None))
    p = spark.createDataFrame(probes, "pid BIGINT, k BIGINT, t TIMESTAMP_NTZ")
    e = spark.createDataFrame(events, "k BIGINT, et TIMESTAMP_NTZ")
    got = {r.pid: (r.last_before, r.first_at_or_after) for r in temporal.nearest_events(p, e, "k", "t", "et", ["pid"]).collect()}
    assert got == _brute(probes, events)


def test_extra_copies_regenerates_every_extra_copy_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(quality, "COPY_CHUNK", 7)
    rows = [(1, "a")] * 30 + [(2, "b")] * 2 + [(3, "c")] + [(None, "n")] * 3
    df = spark.createDataFrame(rows, "k BIGINT, v STRING")
    kept = quality.one_of_each(df, "k")
    copies = quality.extra_copies(kept, df, "k")
    assert sorted(kept.collect(), key=repr) == sorted({r for r in rows}, key=repr)
    counts = {r.k: r["count"] for r in copies.groupBy("k").count().collect()}
    assert counts == {1: 29, 2: 1, None: 2}
    assert kept.unionByName(copies).exceptAll(df).count() == 0
    assert df.exceptAll(kept.unionByName(copies)).count() == 0
