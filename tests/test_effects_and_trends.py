"""Attribution, incentive effects, lifetimes, demand forecasts and complaint trends.

Small rows made up for the tests, worked out by hand or by a plain recount.
"""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from deliverylens.operators.attribution import campaign_path_attribution
from deliverylens.operators.outcomes import customer_active_lifetime, incentive_effect
from deliverylens.operators.series import complaint_trend_breaks, steady_periods, zone_demand_forecast

from .rows import empty, money, table, ts


def touches(*paths: str, first: int = 1) -> list[dict]:
    """A customer per path: a touch is a campaign's digit, in brackets if it converts."""
    rows = []
    for customer, path in enumerate(paths, first):
        at = ts("2024-05-01 10:30:00")
        for k, sign in enumerate(path):
            if sign in "()":
                continue
            converts = path[k - 1 : k] == "("
            rows.append({
                "interaction_id": 100 * customer + k, "campaign_id": int(sign), "customer_id": customer, "interaction_datetime": at,
                "event_type": "conversion" if converts else "click", "revenue": money(60) if converts else money(1),
            })
            at += dt.timedelta(minutes=20)  # paths cross hours, and the first two touches share one
    return rows


def test_attribution_of_a_chain_worked_by_hand(spark):
    """start -> 1 always; 1 -> 2 in half of its moves, else lost; 2 always converts: both are needed for every conversion."""
    found = campaign_path_attribution(table(spark, "campaign_interactions", touches("1(2)", "1"))).orderBy("campaign_id").collect()
    assert [tuple(r) for r in found] == [(1, 2, 1.0, 0.5, 30.0), (2, 1, 1.0, 0.5, 30.0)]
    # Half of the paths begin at each campaign, both convert at once: each carries half.
    found = campaign_path_attribution(table(spark, "campaign_interactions", touches("(1)(2)"))).orderBy("campaign_id").collect()
    assert [tuple(r) for r in found] == [(1, 1, 0.5, 0.5, 60.0), (2, 1, 0.5, 0.5, 60.0)]


def converted_share(rows: list[dict], removed: int | None) -> float:
    """Chance of a conversion by following the chain for many steps."""
    moves, paths = Counter(), {}
    for r in sorted(rows, key=lambda r: (r["customer_id"], r["interaction_datetime"], r["interaction_id"])):
        before = paths.get(r["customer_id"], "start")
        moves[before, r["campaign_id"]] += 1
        paths[r["customer_id"]] = r["campaign_id"]
        if r["event_type"] == "conversion":
            moves[r["campaign_id"], "converted"] += 1
            paths[r["customer_id"]] = "start"
    for last in paths.values():
        if last != "start":
            moves[last, "lost"] += 1
    out = Counter()
    for (a, _), n in moves.items():
        out[a] += n
    at, done = {"start": 1.0}, 0.0
    for _ in range(400):
        then = Counter()
        for (a, b), n in moves.items():
            if b not in (removed, "lost"):
                then[b] += at.get(a, 0.0) * n / out[a]
        done += then.pop("converted", 0.0)
        at = then
    return done


def test_attribution_equals_following_the_chain(spark):
    pick = random.Random(5)
    paths = ["".join(f"({c})" if pick.random() < 0.2 else c for c in pick.choices("1234", k=pick.randint(1, 12))) for _ in range(40)]
    rows = touches(*paths)
    found = {r.campaign_id: r for r in campaign_path_attribution(table(spark, "campaign_interactions", rows + rows[:30])).collect()}
    whole = converted_share(rows, None)
    for campaign, r in found.items():
        assert r.touches == sum(x["campaign_id"] == campaign for x in rows)
        assert r.removal_effect == pytest.approx(1 - converted_share(rows, campaign) / whole, abs=2e-8)
    assert sum(r.credit_share for r in found.values()) == pytest.approx(1)
    assert sum(r.credited_revenue for r in found.values()) == pytest.approx(60 * sum(x["event_type"] == "conversion" for x in rows))


def test_attribution_without_conversions(spark):
    found = campaign_path_attribution(table(spark, "campaign_interactions", touches("11", "2"))).orderBy("campaign_id").collect()
    assert [tuple(r) for r in found] == [(1, 2, None, None, None), (2, 1, None, None, None)]
    assert campaign_path_attribution(empty(spark, "campaign_interactions")).count() == 0


def driver_orders(counts: dict[int, tuple[int, ...]]) -> list[dict]:
    """Completed orders per driver in January, February, ..."""
    return [
        {"order_id": 10000 * d + 100 * m + k, "driver_id": d, "order_status": "completed", "order_datetime": dt.datetime(2024, m, 1 + k % 28)}
        for d, months in counts.items() for m, n in enumerate(months, 1) for k in range(n)
    ]


def test_incentive_effect_is_what_drivers_of_the_region_did_not_do_too(spark):
    """In February everybody gains 2 orders; driver 1, with an incentive, 5."""
    orders = driver_orders({1: (3, 8), 2: (4, 6), 3: (0, 2), 4: (1, 9), 5: (2, 3), 6: (1, 7)})
    orders += [orders[0], orders[1] | {"order_id": 1, "order_status": "canceled"}, {"order_id": 2, "order_datetime": ts("2024-02-03 00:00:00"), "order_status": "completed"}]
    drivers = [{"driver_id": d, "region": r} for d, r in [(1, "North "), (2, "north"), (3, "NORTH"), (4, "north"), (5, "south"), (6, None)]]
    log = lambda k, d, program, day, bonus=None, ok=True: {
        "log_id": k, "driver_id": d, "incentive_program": program, "applied_date": dt.date.fromisoformat(day), "bonus_amount": bonus, "bonus_qualified": ok
    }
    logs = [
        log(1, 1, "boost", "2024-02-05", money(10)), log(2, 1, "boost", "2024-02-25", money(7)), log(3, 1, "boost", "2024-02-26", money(90), False),
        log(4, 4, "other", "2024-01-05"), log(5, 4, "boost", "2024-02-05", money(99)),  # had a record the month before
        log(6, 5, "alone", "2024-02-05", money(5)),  # nobody in the south to compare with
        log(7, 6, "boost", "2024-02-05"), log(8, 77, "boost", "2024-02-05"), log(9, 2, "late", "2024-03-05"),  # no region, unknown, month without orders
    ]
    found = incentive_effect(table(spark, "driver_incentive_logs", logs), table(spark, "order_transactions", orders), table(spark, "drivers_master", drivers))
    assert sorted(tuple(r) for r in found.collect()) == [("alone", 1, 0, None, None, None, money(0)), ("boost", 1, 1, 5.0, 2.0, 3.0, money(17))]
    assert incentive_effect(*(empty(spark, n) for n in ("driver_incentive_logs", "order_transactions", "drivers_master"))).count() == 0


def test_lifetimes_equal_a_table_worked_by_hand(spark):
    """10 days without an order make a customer inactive; the data end on day 40."""
    days = {1: [0, 5], 2: [0, 5, 30], 3: [0, 10, 20, 30], 4: [35], 5: [0], 6: [40], None: [40]}
    orders = [{"order_id": 100 * (c or 9) + d, "customer_id": c, "order_datetime": ts("2024-03-01 23:00:00") + dt.timedelta(days=d)} for c, ds in days.items() for d in ds]
    customers = [{"customer_id": c, "referral_source": "ad"} for c in (1, 2, 3, 4, 5)]
    found = customer_active_lifetime(table(spark, "order_transactions", orders + orders[:2]), table(spark, "customers_master", customers), inactive_days=10)
    # 5 leaves after 10 days, 1 and 2 after 15, 3 after 40; 4 was seen for 5 days and 6, who is unknown, for none.
    assert [tuple(r)[:4] for r in found.orderBy("lifetime_days").collect()] == [("ad", 10, 4, 1), ("ad", 15, 3, 2), ("ad", 40, 1, 1)]
    assert [r.survival for r in found.orderBy("lifetime_days").collect()] == pytest.approx([3 / 4, 1 / 4, 0])
    assert customer_active_lifetime(empty(spark, "order_transactions"), empty(spark, "customers_master")).count() == 0


def test_forecast_beats_the_last_week_and_the_mean_hour(spark):
    """Evenings are busy in one zone; the others are even, quiet and without a name."""
    draw, start, orders = np.random.default_rng(2), dt.datetime(2024, 6, 3), []
    rates = {"busy": lambda h: 2.0 if 17 <= h < 21 else 0.3, "even": lambda h: 0.5, "quiet": lambda h: 0.05, None: lambda h: 0.2}
    for zone, rate in rates.items():
        for k in range(-70 * 24, 13 * 24):
            at = start + dt.timedelta(hours=k, minutes=59)
            orders += [{"delivery_zone": zone, "order_datetime": at} for _ in range(draw.poisson(rate(at.hour)))]
    orders = [o | {"order_id": k} for k, o in enumerate(orders)] + [{"order_id": -1, "delivery_zone": "new", "order_datetime": start}]
    found = zone_demand_forecast(table(spark, "order_transactions", orders + [orders[0] | {"order_id": 0}]), start).collect()
    counts = Counter((o["delivery_zone"], o["order_datetime"].replace(minute=0)) for o in orders)
    latest = max(o["order_datetime"] for o in orders)
    assert {(r.delivery_zone, r.hour) for r in found} == {(z, start + dt.timedelta(hours=k)) for z in rates for k in range(336)} and len(found) == 4 * 336
    assert all(r.actual_orders == (counts[r.delivery_zone, r.hour] if r.hour <= latest else None) for r in found)
    for zone in ("busy", "even", None):
        known = [r for r in found if r.delivery_zone == zone and r.actual_orders is not None]
        mean = sum(n for (z, h), n in counts.items() if z == zone and h < start) / (70 * 24)
        error = lambda guess: sum((guess(r) - r.actual_orders) ** 2 for r in known) / len(known)
        own = error(lambda r: r.forecast_orders)
        assert own < error(lambda r: counts[zone, start - dt.timedelta(days=7) + (r.hour - start) % dt.timedelta(days=7)])
        assert own <= error(lambda r: mean) * (0.9 if zone == "busy" else 1.01)
    before = [o for o in orders if o["order_datetime"] < start]
    alone = {(r.delivery_zone, r.hour): r.forecast_orders for r in zone_demand_forecast(table(spark, "order_transactions", before), start).collect()}
    assert alone == {(r.delivery_zone, r.hour): r.forecast_orders for r in found}
    assert zone_demand_forecast(empty(spark, "order_transactions")).count() == 0


def test_periods_equal_trying_all_cuts():
    pick = random.Random(4)
    for trial in range(60):
        days = [pick.choice([0, 0, 1, 5]) if k < 9 or trial % 2 else pick.choice([3, 9]) for k in range(pick.randint(1, 14))]
        ways = []
        for cuts in (c for n in range(4) for c in combinations(range(1, len(days)), n)):
            edges = [0, *cuts, len(days)]
            if cuts and min(b - a for a, b in zip(edges, edges[1:])) < 3:
                continue
            sums = [(sum(days[a:b]), b - a) for a, b in zip(edges, edges[1:])]
            ways.append((-round(sum(n * math.log(n / d) for n, d in sums if n) - 2 * len(cuts), 7), len(cuts), cuts))
        assert steady_periods(np.array(days), 2.0, least=3) == [0, *min(ways)[2]], days


def test_complaint_trends_find_planted_breaks_only(spark):
    day = lambda k: ts("2024-01-01 12:00:00") + dt.timedelta(days=k)
    tickets = [{"issue_type": "food", "issue_sub_type": "cold", "opened_datetime": day(k)} for k in range(100) for _ in range(2 if k < 40 else 8)]
    tickets += [{"issue_type": None, "issue_sub_type": "late", "opened_datetime": day(k)} for k in range(100) for _ in range(1 + k % 2)]
    found = complaint_trend_breaks(table(spark, "support_tickets", [t | {"ticket_id": k} for k, t in enumerate(tickets)])).orderBy("issue_type", "period_start").collect()
    date = lambda k: day(k).date()
    assert [tuple(r) for r in found] == [
        (None, "late", date(0), date(99), 150, 1.5, None),
        ("food", "cold", date(0), date(39), 80, 2.0, None),
        ("food", "cold", date(40), date(99), 480, 8.0, 4.0),
    ]
    assert complaint_trend_breaks(empty(spark, "support_tickets")).count() == 0
