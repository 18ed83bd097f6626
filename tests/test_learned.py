"""Learned results on rows made up with a known pattern, and on tables with odd rows."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
from pyspark.sql import Observation
from pyspark.sql import functions as F

from deliverylens.operators.learned import _favourites, chance_quality, customer_segments, late_delivery_chances, restaurant_recommendations
from deliverylens.sources import Sources

from .rows import empty, money, table, ts


def test_recommendations_follow_taste_and_beat_popularity(spark):
    """Two tastes of 12 restaurants each; number 100 is everybody's most popular one, 101 has closed."""
    pick, orders, hidden = random.Random(3), [], {}
    for customer in range(120):
        own = [r + 12 * (customer % 2) for r in range(12)]
        pick.shuffle(own)
        hidden[customer] = own[0]
        orders += [{"customer_id": customer, "restaurant_id": r} for r in [*own[1:9], 100, 101] if r < 100 or customer % 3]
    orders = [o | {"order_id": k} for k, o in enumerate(orders)] + [{"order_id": 10**6, "restaurant_id": 1}, orders[0] | {"order_id": 0}]
    restaurants = [{"restaurant_id": r, "name": f"r{r}", "active_status": "inactive" if r == 101 else "active"} for r in [*range(24), 100, 101]]
    found = restaurant_recommendations(table(spark, "order_transactions", orders), table(spark, "restaurants_master", restaurants), top=4).collect()
    tried = {(o.get("customer_id"), o["restaurant_id"]) for o in orders}
    lists = {c: [r.restaurant_id for r in sorted(found, key=lambda r: r.rank) if r.customer_id == c] for c in hidden}
    assert not tried & {(r.customer_id, r.restaurant_id) for r in found} and 101 not in {r.restaurant_id for r in found}
    assert all(len(set(chosen)) == 4 for chosen in lists.values())
    popular = sorted(range(24), key=lambda r: -sum(o["restaurant_id"] == r for o in orders))
    plain = sum(hidden[c] in [r for r in popular if (c, r) not in tried][:4] for c in hidden)
    assert sum(hidden[c] in lists[c] for c in hidden) > 1.5 * plain
    assert restaurant_recommendations(empty(spark, "order_transactions"), empty(spark, "restaurants_master")).count() == 0


def test_recommendations_take_ids_of_any_size(spark):
    def lists(more: int) -> list[tuple]:
        orders = [{"order_id": 10 * c + k, "customer_id": more + c, "restaurant_id": more + (3 * c + k * k) % 30} for c in range(40) for k in range(6)]
        restaurants = [{"restaurant_id": more + r, "name": f"r{r}", "active_status": "closed" if r % 3 == 0 else "active"} for r in range(30)]
        found = restaurant_recommendations(table(spark, "order_transactions", orders), table(spark, "restaurants_master", restaurants), top=3).collect()
        return sorted((r.customer_id - more, r.rank, r.restaurant_id - more, r.restaurant_name) for r in found)

    assert len(small := lists(0)) == 120
    assert lists(10**12) == small


def test_favourites_over_several_blocks_equal_a_full_sort():
    draw = np.random.default_rng(5)
    wants, factors = draw.normal(size=(7, 4)).astype("f4"), draw.normal(size=(20_000, 4)).astype("f4")
    owner, tried = np.repeat(np.arange(7), 3000), draw.integers(0, 20_000, 21_000)
    owner, tried = np.append(owner, np.full(20_000, 6)), np.append(tried, np.arange(20_000))  # the last one has tried all
    products = wants @ factors.T
    products[owner, tried] = -np.inf
    rows, places = _favourites(wants, owner, tried, factors, 5)
    assert [sorted(places[rows == r]) for r in range(7)] == [sorted(np.argsort(-products[r])[:5]) for r in range(6)] + [[]]


def test_late_chances_beat_the_plain_rate_on_later_orders(spark):
    """Evening orders of one zone are usually late."""
    pick, orders = random.Random(1), []
    for k in range(3000):
        at = ts("2024-01-01 00:00:00") + dt.timedelta(minutes=47 * k)
        slow = at.hour >= 17 and k % 3 == 0
        orders.append({"order_id": k, "order_datetime": at, "delivery_zone": "north" if k % 3 == 0 else "south", "is_late_delivery": pick.random() < (0.8 if slow else 0.1)})
    orders += [orders[-1], {"order_id": 9999, "order_datetime": at, "is_late_delivery": None}]
    scored = late_delivery_chances(*(table(spark, n, r) for n, r in [("order_transactions", orders), ("restaurants_master", []), ("drivers_master", [{"driver_id": 1, "region": "North "}])]))
    quality = chance_quality(scored).first()
    since = scored.agg({"order_datetime": "min"}).first()[0].date()
    assert quality.orders == len({o["order_id"] for o in orders if o["order_datetime"].date() >= since} - {9999})
    assert quality.late_chance_error < 0.8 * quality.plain_rate_error
    assert late_delivery_chances(*(empty(spark, n) for n in ("order_transactions", "restaurants_master", "drivers_master"))).count() == 0


def test_late_chances_in_a_session_that_has_observed_a_write(spark, tmp_path):
    spark.range(3).observe(seen := Observation("seen"), F.count(F.lit(1)).alias("rows")).write.parquet(str(tmp_path / "rows"))
    assert seen.get["rows"] == 3
    orders = [{"order_id": k, "order_datetime": ts("2024-01-01 00:00:00") + dt.timedelta(hours=k), "is_late_delivery": k % 3 == 0} for k in range(240)]
    inputs = [table(spark, "order_transactions", orders), empty(spark, "restaurants_master"), empty(spark, "drivers_master")]
    assert late_delivery_chances(*inputs).count() == len(late_delivery_chances(*inputs).collect()) == 48


def test_segments_separate_plain_groups_and_ignore_partitioning(spark, odd):
    orders = [{"order_id": 100 * c + k, "customer_id": c, "order_datetime": ts("2024-06-01 10:00:00"), "order_status": "completed", "total_amount": money(50)}
              for c in range(20) for k in range(30 if c < 10 else 1)]
    inputs = [table(spark, "customers_master", [{"customer_id": c} for c in range(30)]), table(spark, "order_transactions", orders), empty(spark, "customer_app_sessions")]
    found = {r.customer_id: r for r in customer_segments(*inputs, segments=3).collect()}
    assert [found[c].segment for c in range(30)] == [1] * 10 + [2] * 10 + [3] * 10
    assert (found[0].segment_customers, found[0].segment_orders, found[0].segment_spend) == (10, 30.0, 1500.0)
    s = Sources(spark, odd)
    whole = [s.customers_master, s.order_transactions, s.customer_app_sessions]
    assert sorted(customer_segments(*whole).collect()) == sorted(customer_segments(*(t.repartition(7) for t in whole)).collect())
    assert customer_segments(*(empty(spark, n) for n in ("customers_master", "order_transactions", "customer_app_sessions"))).count() == 0
