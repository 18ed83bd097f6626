"""Results worked out by hand for small tables made up for the tests.

The rows hold NULLs, repeats, unknown IDs, ties and text in another case.
"""

from __future__ import annotations

import datetime as dt

import pytest

from deliverylens.operators import customers, fleet, marketing, orders, quality, sketches, staging, support

from .rows import money, table, ts


def found(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def expected(*rows: tuple) -> list[tuple]:
    return sorted(rows, key=repr)


def order(order_id, at="2024-01-10 12:00:00", status="completed", **more) -> dict:
    return {"order_id": order_id, "order_datetime": ts(at), "order_status": status, **more}


def test_customer_profile(spark):
    masters = table(spark, "customers_master", [{"customer_id": 1, "customer_segment": " student"}, {"customer_id": 2, "status": "active"}])
    first = order(1, "2024-01-05 10:00:00", customer_id=1, total_amount=money(10.5))
    placed = [first, first, order(2, "2024-01-07 10:00:00", customer_id=1), order(3, "2024-01-09 10:00:00", "canceled", customer_id=1, total_amount=money(99)), order(4), order(5, customer_id=3)]
    event = lambda k, kind: {"interaction_id": k, "customer_id": 1, "event_type": kind}
    profile = customers.customer_360(
        masters,
        table(spark, "order_transactions", placed),
        table(spark, "support_tickets", [{"ticket_id": 1, "customer_id": 1}, {"ticket_id": 2, "customer_id": 1}, {"ticket_id": 3}]),
        table(spark, "customer_app_sessions", [{"session_id": 1, "customer_id": 1}]),
        table(spark, "campaign_interactions", [event(1, "conversion"), event(1, "conversion"), event(2, "Conversion"), event(3, "click")]),
    )
    assert found(profile) == expected(
        (1, " student", None, 3, 2, money(10.5), ts("2024-01-09 10:00:00"), 2, 1, 3, 1),
        (2, None, "active", 0, 0, None, None, 0, 0, 0, 0),
    )


def test_cohorts_cross_the_year(spark):
    december, february = order(1, "2023-12-31 23:59:59", customer_id=1), order(2, "2024-02-01 00:00:00", "failed", customer_id=1)
    placed = [december, december, february, order(3, "2023-12-05 08:00:00", customer_id=2), order(4, "2024-02-10 08:00:00", customer_id=3), order(5)]
    assert found(customers.customer_monthly_cohorts(table(spark, "order_transactions", placed))) == expected(
        (ts("2023-12-01"), 0, 2, 2, 1.0), (ts("2023-12-01"), 2, 2, 1, 0.5), (ts("2024-02-01"), 0, 1, 1, 1.0)
    )


def test_top_ten_restaurants_break_ties_by_id(spark):
    masters = [{"restaurant_id": k, "name": f"r{k}", "city": "X"} for k in range(1, 12)] + [{"restaurant_id": 12, "city": "Y"}]
    placed = [order(k, restaurant_id=k, total_amount=money(k)) for k in range(1, 12)]
    placed += [placed[0], order(20, restaurant_id=11), order(21, "2024-01-01", "canceled", restaurant_id=12), order(22, restaurant_id=99), order(23, restaurant_id=99)]
    top = customers.top_restaurants_per_city(table(spark, "restaurants_master", masters), table(spark, "order_transactions", placed))
    assert found(top) == expected(("X", 1, 11, "r11", 2, money(11)), *(("X", k + 1, k, f"r{k}", 1, money(k)) for k in range(1, 10)))


def test_delivery_time_percentiles(spark):
    trip = lambda k, minutes, zone, **more: order(k, delivery_zone=zone, delivery_datetime=ts("2024-01-10 12:00:00") + dt.timedelta(minutes=minutes), **more)
    trips = [trip(k, k, "a") for k in range(1, 11)]
    trips += [trips[9], trip(11, 7, None), trip(12, 500, "a", status="Completed"), order(13, delivery_zone="b")]
    assert found(fleet.delivery_time_percentiles_by_zone(table(spark, "order_transactions", trips))) == expected(("a", 10, 5, 9, 10, 5.5), (None, 1, 7, 7, 7, 7.0))


def test_reorder_rate_keeps_unknown_restaurants(spark):
    at = lambda k, customer, restaurant: order(k, customer_id=customer, restaurant_id=restaurant)
    placed = [at(1, 1, 1), at(2, 1, 1), at(3, 2, 1), at(3, 2, 1), at(4, None, 1), at(5, 1, None), at(6, 1, 9)]
    rates = customers.restaurant_reorder_rate(table(spark, "order_transactions", placed), table(spark, "restaurants_master", [{"restaurant_id": 1, "name": "One"}]))
    assert found(rates) == expected((1, "One", 2, 1, 0.5), (9, None, 1, 0, 0.0))


def test_driver_rollup_tells_null_regions_from_subtotals(spark):
    drivers = table(spark, "drivers_master", [{"driver_id": 1, "vehicle_type": "bike", "region": "north"}, {"driver_id": 2, "vehicle_type": "bike"}])
    done = order(1, driver_id=1, pickup_datetime=ts("2024-01-10 12:05:00"), delivery_datetime=ts("2024-01-10 12:15:00"), is_late_delivery=True)
    placed = [done, order(2, status="canceled", driver_id=1), order(3, driver_id=2), order(3, driver_id=2), order(4, driver_id=9), order(5)]
    rollup = fleet.driver_segment_rollup(staging.stg_drivers(drivers), staging.stg_orders(table(spark, "order_transactions", placed)))
    north, nowhere, both = (1, 2, 1, 0.5, 10.0, 1), (1, 2, 2, 1.0, None, 0), (2, 4, 3, 0.75, 10.0, 1)
    assert found(rollup) == expected(
        ("vehicle_region", "bike", "north", *north), ("vehicle_region", "bike", None, *nowhere), ("vehicle", "bike", None, *both),
        ("region", None, "north", *north), ("region", None, None, *nowhere), ("all", None, None, *both),
    )


def test_cancellations_without_a_driver(spark):
    canceled = lambda k, at, zone: order(k, at, "canceled", delivery_zone=zone)
    placed = [canceled(1, "2024-01-31 23:59:59", "a"), canceled(2, "2024-01-01", "a"), canceled(2, "2024-01-01", "a"), canceled(3, "2024-02-01", None), order(4, delivery_zone="a")]
    logs = [{"log_id": 1, "order_id": 1, "status": "accepted"}, {"log_id": 2, "order_id": 2, "status": "ACCEPTED"}]
    shares = fleet.zone_unassigned_cancellations(table(spark, "order_transactions", placed), table(spark, "order_status_logs", logs))
    assert found(shares) == expected(("a", ts("2024-01-01"), 2, 1, 0.5), (None, ts("2024-02-01"), 1, 1, 1.0))


def incentive(log_id, driver, program="p", **more) -> dict:
    return {"log_id": log_id, "driver_id": driver, "incentive_program": program, "applied_date": dt.date(2024, 2, 29), **more}


def test_deliveries_in_an_incentive_month(spark):
    ride = lambda k, at, status="completed", **more: order(k, at, status, driver_id=1, **more)
    timed = ride(1, "2024-02-01", pickup_datetime=ts("2024-02-01 00:10:59"), delivery_datetime=ts("2024-02-01 00:16:00"))
    placed = [timed, timed, ride(2, "2024-02-29 23:59:59"), ride(3, "2024-03-01"), ride(4, "2024-01-31 23:59:59"), ride(5, "2024-02-10", "canceled")]
    records = [incentive(1, 1, delivery_target=2), incentive(1, 1, delivery_target=2), incentive(2, 2, delivery_target=0), incentive(3, 1)]
    day = dt.date(2024, 2, 29)
    assert found(fleet.incentive_period_performance(table(spark, "driver_incentive_logs", records), table(spark, "order_transactions", placed))) == expected(
        (1, 1, "p", day, 2, 2, 6.0, 2 / 11, True), (2, 2, "p", day, 0, 0, None, 0.0, True), (3, 1, "p", day, None, 2, 6.0, 2 / 11, None)
    )


def test_acceptance_in_an_incentive_month(spark):
    """February: one of two logged jobs accepted after 3 minutes; other months: the only one, after 10."""
    placed = [order(k, at, driver_id=1) for k, at in ((1, "2024-02-01"), (2, "2024-02-20"), (3, "2024-03-01"), (4, "2024-02-02"))]
    log = lambda k, order_id, status, at: {"log_id": k, "order_id": order_id, "status": status, "status_datetime": ts(at)}
    logs = [
        log(1, 1, "created", "2024-02-01 00:00:00"), log(2, 1, "accepted", "2024-02-01 00:03:00"), log(3, 1, "accepted", "2024-02-01 00:09:00"),
        log(4, 2, "created", "2024-02-20 00:00:00"), log(5, 3, "created", "2024-03-01 00:00:00"), log(6, 3, "accepted", "2024-03-01 00:10:00"),
    ]
    tables = (table(spark, name, rows) for name, rows in (("driver_incentive_logs", [incentive(1, 1)]), ("order_transactions", placed), ("order_status_logs", logs)))
    (row,) = fleet.incentive_period_acceptance(*tables).collect()
    assert {0.5, 3.0, 1.0, 10.0} <= {v for v in row if isinstance(v, float)}


def test_bonus_is_paid_only_when_qualified(spark):
    records = [
        incentive(1, 1, bonus_amount=money(100), bonus_qualified=True), incentive(2, 1, bonus_amount=money(50), bonus_qualified=False),
        incentive(3, 1, bonus_qualified=True), incentive(4, 1, None),
    ]
    assert found(fleet.driver_bonus_paid(table(spark, "driver_incentive_logs", records))) == expected(
        (1, "p", 3, 2, money(100), money(150)), (1, None, 1, 0, money(0), None)
    )


def test_order_milestones(spark):
    log = lambda k, order_id, status, time: {"log_id": k, "order_id": order_id, "status": status, "status_datetime": ts(f"2024-01-10 {time}")}
    logs = [
        log(1, 1, "created", "10:00:59"), log(2, 1, "accepted", "10:05:00"), log(3, 1, "accepted", "10:01:00"), log(4, 1, "picked_up", "10:10:00"),
        log(5, 1, "completed", "10:30:00"), log(6, 1, "canceled", "10:30:00"), log(6, 1, "canceled", "10:30:00"), log(7, 2, "CREATED", "11:00:00"),
    ]
    at = lambda time: ts(f"2024-01-10 {time}")
    assert found(fleet.order_status_milestones(table(spark, "order_status_logs", logs), table(spark, "order_transactions", [order(1)]))) == expected(
        (1, at("10:00:59"), at("10:01:00"), at("10:10:00"), "canceled", at("10:30:00"), 1, 9, 20, True, True),
        (2, None, None, None, None, None, None, None, None, False, False),
    )


def touch(interaction_id, campaign, customer, kind="click", at="2024-01-10", **more) -> dict:
    return {"interaction_id": interaction_id, "campaign_id": campaign, "customer_id": customer, "event_type": kind, "interaction_datetime": ts(at), **more}


def test_retargeted_customers_return(spark):
    campaigns = staging.stg_campaigns(table(spark, "campaign_master", [{"campaign_id": 7, "campaign_type": "retargeting"}, {"campaign_id": 8, "campaign_type": "brand"}]))
    touches = staging.stg_campaign_interactions(table(spark, "campaign_interactions", [touch(1, 7, 1, at="2024-01-31"), touch(2, 7, 1, at="2024-03-01"), touch(3, 7, 2, at="2024-02-10"), touch(4, 8, 3)]))
    placed = [order(1, "2024-01-01", customer_id=1), order(2, "2024-02-01", customer_id=1), order(2, "2024-02-01", customer_id=1), order(3, "2024-01-31", customer_id=2), order(4, customer_id=3)]
    placed = staging.stg_orders(table(spark, "order_transactions", placed))
    assert found(marketing.retarget_retention_by_month(campaigns, touches, placed)) == expected((7, 0, 2, 1, 0.5), (7, 1, 2, 1, 0.5))
    assert found(marketing.retarget_return_gap(campaigns, touches, placed)) == expected(
        (7, 1, ts("2024-01-31"), ts("2024-01-01"), ts("2024-02-01"), 31, True), (7, 2, ts("2024-02-10"), ts("2024-01-31"), None, None, False)
    )


def test_campaigns_compared_by_type_and_strategy(spark):
    campaigns = table(spark, "campaign_master", [{"campaign_id": 1, "campaign_type": "brand", "targeting_strategy": "s"}, {"campaign_id": 2, "campaign_type": "brand"}])
    sold = touch(2, 1, 1, "conversion", revenue=money(10), ad_cost=money(1))
    events = [touch(1, 1, 1, ad_cost=money(2), revenue=money(500)), sold, sold, touch(3, 2, 2, "conversion", ad_cost=money(0), revenue=money(4)), touch(4, 9, 4)]
    compared = marketing.campaign_segment_comparison(staging.stg_campaign_interactions(table(spark, "campaign_interactions", events)), staging.stg_campaigns(campaigns))
    assert found(compared) == expected(
        ("type_strategy", "brand", "s", 1, 1, 2, money(4), money(20), 5.0), ("type_strategy", "brand", None, 1, 1, 1, money(0), money(4), None),
        ("type", "brand", None, 2, 2, 3, money(4), money(24), 6.0), ("all", None, None, 2, 2, 3, money(4), money(24), 6.0),
    )


def test_equal_complaint_categories_share_a_rank(spark):
    kinds = [("food", "cold"), ("food", "cold"), ("food", "late"), ("food", "late"), (None, None)]
    tickets = [{"ticket_id": k, "issue_type": a, "issue_sub_type": b, "opened_datetime": ts("2024-01-31 23:00:00")} for k, (a, b) in enumerate(kinds)]
    month = ts("2024-01-01")
    assert found(support.complaint_category_rank(table(spark, "support_tickets", tickets))) == expected(
        (month, "food", "cold", 2, 0.4, 1), (month, "food", "late", 2, 0.4, 1), (month, None, None, 1, 0.2, 2)
    )


def ticket_log(ticket, status, at, agent=None) -> dict:
    return {"log_id": 1, "ticket_id": ticket, "status": status, "status_datetime": ts(at), "agent_id": agent}


def test_ticket_milestones(spark):
    at = lambda hour: f"2024-01-10 {hour}:00:00"
    logs = [
        ticket_log(1, "open", at(10), 5), ticket_log(1, "escalated", at(11), 5), ticket_log(1, "escalated", at(11), 5),
        ticket_log(1, "resolved", at(12)), ticket_log(1, "resolved", at(13), 6), ticket_log(2, "escalated", at(10)),
    ]
    assert found(support.ticket_status_milestones(table(spark, "support_ticket_status_logs", logs), table(spark, "support_tickets", [{"ticket_id": 1}]))) == expected(
        (1, ts(at(10)), ts(at(11)), ts(at(13)), True, 60, 180, False, 2, True), (2, None, ts(at(10)), None, True, None, None, True, 0, False)
    )


def test_backlog_counts_each_time_a_ticket_is_escalated(spark):
    """Ticket 1 is resolved after a day and escalated again later; ticket 2 is resolved before it is escalated."""
    logs = [
        ticket_log(1, "escalated", "2024-01-01"), ticket_log(1, "escalated", "2024-01-01"), ticket_log(1, "resolved", "2024-01-02"), ticket_log(1, "resolved", "2024-01-03"),
        ticket_log(1, "open", "2024-01-04"), ticket_log(1, "escalated", "2024-01-05"), ticket_log(2, "resolved", "2024-01-01"), ticket_log(2, "escalated", "2024-01-02"),
    ]
    days = [(dt.date(2024, 1, k + 1), *row) for k, row in enumerate([(1, 0, 1), (1, 1, 1), (0, 0, 1), (0, 0, 1), (1, 0, 2)])]
    assert found(support.escalated_ticket_backlog(table(spark, "support_ticket_status_logs", logs))) == days


def test_agent_workload(spark):
    ticket = lambda k, agent, opened, resolved=None, **more: {
        "ticket_id": k, "resolved_by_agent_id": agent, "opened_datetime": ts(f"2024-01-10 {opened}"), "resolved_datetime": resolved and ts(f"2024-01-10 {resolved}"), **more,
    }
    tickets = [ticket(1, 1, "10:00", "10:30", compensation_amount=money(5)), ticket(2, 1, "11:00", "10:50", csat_score=4), ticket(3, 1, "10:00"), ticket(4, None, "10:00", "11:00")]
    assert found(support.agent_workload(table(spark, "support_tickets", tickets))) == expected((1, ts("2024-01-01"), 2, 10.0, money(5), 4.0), (1, None, 1, None, None, None))


def test_orders_keep_their_row_without_known_masters(spark):
    placed = [order(1, customer_id=1, driver_id=2, restaurant_id=3), order(1, customer_id=1, driver_id=2, restaurant_id=3), order(2, customer_id=9, driver_id=9, restaurant_id=9), order(3), order(None)]
    enriched = orders.int_order_enriched(
        staging.stg_orders(table(spark, "order_transactions", placed)),
        staging.stg_customers(table(spark, "customers_master", [{"customer_id": 1, "customer_segment": " Regular", "status": "churned", "signup_date": dt.date(2023, 5, 1), "gender": "f"}, {}])),
        staging.stg_drivers(table(spark, "drivers_master", [{"driver_id": 2, "vehicle_type": "car", "region": "north ", "driver_rating": 4.5, "bonus_tier": "gold"}, {}])),
        staging.stg_restaurants(table(spark, "restaurants_master", [{"restaurant_id": 3, "name": " Café", "category": "thai", "city": "X", "average_rating": 3.5}, {}])),
    )
    known = (" Regular", "churned", dt.date(2023, 5, 1), "f", "car", "north ", 4.5, "gold", " Café", "thai", "X", 3.5)
    assert found(enriched.select("order_id", *enriched.columns[17:])) == expected((1, *known), (1, *known), *((k, *[None] * 12) for k in (2, 3, None)))


def test_key_checks_count_failures_of_a_dirty_table(spark):
    """Orders: IDs 1 and 2 repeat, two are NULL, and one customer is missing; sessions have one NULL."""
    keys = {name: spark.createDataFrame([], f"{key} BIGINT") for name, key in quality.STAGING_KEYS}
    keys["stg_orders"] = spark.createDataFrame([(1, 5), (1, None), (2, 5), (2, 5), (2, 5), (None, 5), (None, 6), (3, 7)], "order_id BIGINT, customer_id BIGINT")
    keys["stg_app_sessions"] = spark.createDataFrame([(None,), (1,)], "session_id BIGINT")
    checks = found(quality.staging_key_checks(keys))
    assert len(checks) == 23
    assert [c for c in checks if not c[4]] == expected(
        ("stg_orders", "order_id", "unique", 2, False), ("stg_orders", "order_id", "not_null", 2, False),
        ("stg_orders", "customer_id", "not_null", 1, False), ("stg_app_sessions", "session_id", "not_null", 1, False),
    )
    assert all(c[3] == 0 for c in checks if c[4])


def test_orphans_and_nulls_are_counted_apart(spark):
    placed = table(spark, "order_transactions", [order(k, customer_id=c) for k, c in enumerate((1, 1, 8, 8, 9, None))])
    masters = table(spark, "customers_master", [{"customer_id": 1}, {"customer_id": 1}, {}])
    orphans = quality.orphan_keys(placed, "customer_id", masters, "customer_id")
    assert found(orphans) == expected((8, 2), (9, 1), (None, 1))
    assert found(quality.orphan_counts(orphans.selectExpr("0 AS relation", "*"))) == [(0, 1, 3, 2)]
    rows = quality.orphan_rows(placed, "customer_id", orphans)
    assert rows.columns == placed.columns and sorted(r.order_id for r in rows.collect()) == [2, 3, 4]


@pytest.mark.parametrize("share, reported", [(0.5, {(1, 3)}), (0.25, {(1, 3), (None, 2)}), (0.01, {(1, 3), (None, 2), (2, 1)})])
def test_heavy_customers_hold_their_share_of_a_month(spark, share, reported):
    events = [touch(k, 1, c, at="2024-01-31 23:59:59") for k, c in enumerate((1, 1, 1, None, None, 2))]
    heavy = sketches.heavy_hitter_customers(table(spark, "campaign_interactions", events), share).collect()
    assert {(r.customer_id, r.approx_interactions) for r in heavy} == reported and {r.month_rows for r in heavy} == {6}
