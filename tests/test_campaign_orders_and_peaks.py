"""Hand-worked cases: orders behind campaigns and incentives, and open orders per zone.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from deliverylens.operators import fleet, marketing

from .rows import empty, money, table, ts


def order(order_id, at, customer=1, amount=10, **more):
    return {"order_id": order_id, "customer_id": customer, "order_datetime": ts(at), "order_status": "completed",
            "total_amount": None if amount is None else money(amount), **more}


def event(interaction_id, campaign, at="2024-01-10 12:00:00", customer=1, kind="click", **more):
    return {"interaction_id": interaction_id, "campaign_id": campaign, "customer_id": customer,
            "interaction_datetime": ts(at), "event_type": kind, **more}


def test_last_click_wins_up_to_the_moment_of_the_order(spark):
    clicks = table(spark, "campaign_interactions", [
        event(1, 7), event(2, 8), event(2, 8),  # same moment: the higher id wins; repeats change nothing
        event(3, 9, "2024-01-10 12:00:01"),
        event(4, 9, "2024-01-01 00:00:00", kind="impression", customer=2),
        event(5, 9, "2024-01-01 00:00:00", customer=None),
    ])
    placed = table(spark, "order_transactions", [
        order(1, "2024-01-10 12:00:00"), order(1, "2024-01-10 12:00:00"),
        order(2, "2024-02-03 08:00:00", amount=None),
        order(3, "2024-01-10 11:59:59", amount=4), order(4, "2024-01-20 00:00:00", customer=2, amount=5),
        order(5, "2024-01-20 00:00:00", customer=None, amount=6),
        {**order(6, "2024-01-20 00:00:00"), "order_status": "canceled"},
    ])
    found = {(r.campaign_id, str(r.order_month)[:7]): (r.orders, r.customers, r.revenue)
             for r in marketing.campaign_last_click_revenue(placed, clicks).collect()}
    assert found == {(8, "2024-01"): (1, 1, money(10)), (9, "2024-02"): (1, 1, None), (None, "2024-01"): (3, 2, money(15))}


def test_conversions_are_checked_against_the_orders_they_name(spark):
    logged = table(spark, "campaign_interactions", [
        event(1, 7, kind="conversion", order_id=1, revenue=money(9)),
        event(1, 7, kind="conversion", order_id=1, revenue=money(9)),
        event(2, 7, kind="conversion", order_id=1, revenue=None, customer=2),
        event(3, 7, kind="conversion", order_id=2, revenue=money(1)),
        event(4, 7, kind="conversion", order_id=99), event(5, 7, kind="conversion"),
        event(6, 8, kind="conversion", order_id=1, revenue=money(3)), event(7, 9, order_id=1),
    ])
    placed = table(spark, "order_transactions", [
        order(1, "2024-01-01 00:00:00"), order(1, "2024-01-01 00:00:00"),
        {**order(2, "2024-01-01 00:00:00", customer=None), "order_status": None},
    ])
    found = {r.campaign_id: tuple(r)[1:] for r in marketing.conversion_order_reconciliation(logged, placed).collect()}
    assert found == {7: (5, 2, 1, 2, 2, 1, money(10), money(10)), 8: (1, 0, 0, 0, 1, 1, money(3), money(10))}


def test_return_rate_counts_orders_on_both_sides_of_first_touch(spark):
    campaigns = table(spark, "campaign_master", [
        {"campaign_id": 7, "campaign_type": "retargeting", "campaign_name": "Back"}, {"campaign_id": 8, "campaign_type": "brand"},
        {"campaign_id": 9, "campaign_type": "retargeting"},
    ])
    touches = table(spark, "campaign_interactions", [
        event(1, 7), event(2, 7, "2024-03-01 00:00:00"), event(3, 7, customer=2), event(4, 7, customer=3), event(5, 8), event(6, 9, customer=4),
    ])
    placed = table(spark, "order_transactions", [
        order(1, "2024-01-09 00:00:00"), order(2, "2024-01-10 12:00:00"),  # an order in the moment of the touch comes after it
        order(3, "2024-01-09 00:00:00", customer=2), order(4, "2024-01-11 00:00:00", customer=3),
    ])
    found = {r.campaign_id: tuple(r)[1:] for r in marketing.retarget_order_return_rate(campaigns, touches, placed).collect()}
    assert found == {7: ("Back", None, 3, 2, 1, 0.5), 9: (None, None, 1, 0, 0, None)}


def test_incentive_revenue_counts_each_driver_once_per_program_and_month(spark):
    logs = table(spark, "driver_incentive_logs", [
        {"log_id": k, "driver_id": d, "incentive_program": p, "applied_date": dt.date(2024, 2, day), "bonus_amount": money(b), "bonus_qualified": q}
        for k, d, p, day, b, q in [(1, 5, "rain", 1, 4, True), (2, 5, "rain", 29, 6, None), (3, 6, "rain", 3, 1, True), (4, 5, "night", 3, 2, False)]
    ])
    placed = table(spark, "order_transactions", [
        order(1, "2024-02-29 23:59:59", driver_id=5), order(1, "2024-02-29 23:59:59", driver_id=5),
        order(2, "2024-03-01 00:00:00", driver_id=5, amount=22), order(3, "2024-02-05 00:00:00", driver_id=6, amount=None),
        order(4, "2024-02-05 00:00:00", driver_id=None),
    ])
    found = {r.incentive_program: tuple(r)[1:] for r in fleet.incentive_period_revenue(logs, placed).collect()}
    month = dt.date(2024, 2, 1)
    assert found == {"rain": (month, 2, money(5), money(10), 2.0, 2.0), "night": (month, 1, money(0), money(10), 2.0, None)}


def test_open_orders_peak_over_midnight_and_idle_days(spark):
    def trip(order_id, start, end, zone="old town"):
        return order(order_id, start, delivery_datetime=None if end is None else ts(end), delivery_zone=zone)

    placed = table(spark, "order_transactions", [
        trip(1, "2024-01-01 23:00:00", "2024-01-04 00:00:00"),  # open on two days without any change; not on the fourth
        trip(2, "2024-01-01 10:00:00", "2024-01-01 11:00:00"), trip(2, "2024-01-01 10:00:00", "2024-01-01 11:00:00"),
        trip(3, "2024-01-01 11:00:00", "2024-01-01 12:00:00"),  # starts as the other ends
        trip(4, "2024-01-01 10:00:00", "2024-01-01 10:00:00"), trip(5, "2024-01-01 10:00:00", None),
        trip(6, "2024-01-03 05:00:00", "2024-01-03 06:00:00"), trip(7, "2024-01-03 05:00:00", "2024-01-03 06:00:00", None),
    ])
    found = {(r.delivery_zone, r.day.day): (r.peak_open_orders, str(r.peak_at)) for r in fleet.zone_peak_open_orders(placed).collect()}
    assert found == {
        ("old town", 1): (1, "2024-01-01 10:00:00"), ("old town", 2): (1, "2024-01-02 00:00:00"),
        ("old town", 3): (2, "2024-01-03 05:00:00"), (None, 3): (1, "2024-01-03 05:00:00"),
    }


def test_without_rows_nothing_is_reported(spark):
    orders, events = empty(spark, "order_transactions"), empty(spark, "campaign_interactions")
    assert fleet.zone_peak_open_orders(orders).isEmpty()
    assert marketing.campaign_last_click_revenue(orders, events).isEmpty()
    assert marketing.conversion_order_reconciliation(events, orders).isEmpty()
