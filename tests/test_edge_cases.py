"""Hand-worked cases for the staging, intermediate and report operators."""

from __future__ import annotations

import pytest

from deliverylens.operators import fleet, marketing, orders, quality, staging, support

from .rows import money, table, ts


def by_key(df, key):
    return {r[key]: r for r in df.collect()}


def test_minute_boundaries_and_nulls(spark):
    o = table(spark, "order_transactions", [
        {"order_id": 1, "order_datetime": ts("2024-03-01 10:00:59"), "pickup_datetime": ts("2024-03-01 10:01:00")},
        {"order_id": 2, "order_datetime": ts("2024-03-31 23:59:59"), "pickup_datetime": ts("2024-04-01 00:00:01"),
         "delivery_datetime": ts("2024-03-31 23:00:00")},
    ])
    r = by_key(staging.stg_orders(o), "order_id")
    assert (r[1].wait_time_min, r[1].delivery_time_min, r[1].total_time_min) == (1, None, None)
    assert r[2].wait_time_min == 1
    assert r[2].delivery_time_min == -60  # delivery stamped before pickup keeps its sign
    assert str(r[2].order_month) == "2024-03-01 00:00:00"


def test_month_and_minutes_do_not_depend_on_session_zone(spark):
    o = table(spark, "order_transactions", [
        # 2024-03-10 02:30 does not exist in New York; the zone-less clock does not care.
        {"order_id": 1, "order_datetime": ts("2024-03-10 01:59:00"), "pickup_datetime": ts("2024-03-10 03:01:00")},
    ])
    for zone in ["UTC", "America/New_York", "Asia/Bangkok"]:
        spark.conf.set("spark.sql.session.timeZone", zone)
        row = staging.stg_orders(o).collect()[0]
        assert row.wait_time_min == 62
        assert str(row.order_month) == "2024-03-01 00:00:00"
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")


def _customers(spark):
    return staging.stg_customers(table(spark, "customers_master", [{"customer_id": 1}, {"customer_id": 2}, {"customer_id": 3}]))


def test_customer_orders_span_spend_and_repeat(spark):
    o = staging.stg_orders(table(spark, "order_transactions", [
        {"order_id": 1, "customer_id": 1, "order_status": "completed", "total_amount": money(10),
         "order_datetime": ts("2024-01-01 23:59:59")},
        {"order_id": 2, "customer_id": 1, "order_status": "pending", "total_amount": money(5),
         "order_datetime": ts("2024-01-02 00:00:01")},
        {"order_id": 3, "customer_id": 2, "order_status": "canceled", "total_amount": money(7),
         "order_datetime": ts("2024-02-01 10:00:00")},
        {"order_id": 4, "customer_id": 3, "order_status": "completed", "total_amount": None,
         "order_datetime": ts("2024-02-01 10:00:00")},
        {"order_id": 5, "customer_id": None, "order_status": "completed", "total_amount": money(1),
         "order_datetime": ts("2024-02-01 10:00:00")},
    ]))
    r = by_key(orders.int_customer_orders(o, _customers(spark)), "customer_id")
    assert r[1].active_days_span == 1
    assert r[2].total_orders == 1 and float(r[2].total_spend) == 0.0 and r[2].avg_order_value is None
    assert r[2].first_order_datetime is not None and r[2].is_repeat_customer is False
    assert r[3].total_spend is None
    assert r[None].total_orders == 1  # orders without a customer form their own row


def test_zero_cost_conversion_month(spark):
    i = staging.stg_campaign_interactions(table(spark, "campaign_interactions", [
        {"interaction_id": 1, "campaign_id": 7, "customer_id": 1, "interaction_datetime": ts("2024-05-05 10:00:00"),
         "event_type": "conversion", "ad_cost": money(0), "revenue": money(50)},
    ]))
    c = staging.stg_campaigns(table(spark, "campaign_master", [{"campaign_id": 7, "campaign_name": "c"}]))
    perf = marketing.int_campaign_performance(i, c)
    row = marketing.report_campaign_effectiveness(perf).collect()[0]
    assert (row.ctr, row.cvr, row.cpa) == (0.0, 0.0, 0.0)
    assert (row.roas, row.cpm, row.cpc) == (None, None, None)


def _driver_perf(spark, order_rows, log_rows, drivers=(1, 2)):
    d = staging.stg_drivers(table(spark, "drivers_master", [{"driver_id": x} for x in drivers]))
    o = staging.stg_orders(table(spark, "order_transactions", order_rows))
    lg = staging.stg_order_status_logs(table(spark, "order_status_logs", log_rows))
    return d, o, fleet.int_driver_performance(d, o, lg)


def test_driver_without_orders_and_lateness_over_completed(spark):
    t0 = ts("2024-01-01 10:00:00")
    _, _, perf = _driver_perf(spark, [
        {"order_id": 1, "driver_id": 1, "order_status": "completed", "is_late_delivery": True, "order_datetime": t0},
        {"order_id": 2, "driver_id": 1, "order_status": "failed", "is_late_delivery": True, "order_datetime": t0},
    ], [])
    r = by_key(perf, "driver_id")
    assert r[1].late_delivery_rate == 2.0 and r[1].completion_rate == 0.5
    assert r[2].total_orders_assigned is None and r[2].total_revenue_delivered is None
    assert (r[2].completion_rate, r[2].late_delivery_rate, r[2].acceptance_rate) == (0.0, 0.0, 0.0)


def test_acceptance_uses_earliest_accept_and_skips_orders_without_logs(spark):
    t0 = ts("2024-01-01 10:00:00")
    _, _, perf = _driver_perf(spark, [
        {"order_id": 1, "driver_id": 1, "order_status": "completed", "order_datetime": t0},
        {"order_id": 2, "driver_id": 1, "order_status": "completed", "order_datetime": t0},
        {"order_id": 3, "driver_id": 1, "order_status": "completed", "order_datetime": t0},
    ], [
        {"log_id": 1, "order_id": 1, "status": "created", "status_datetime": ts("2024-01-01 10:00:00")},
        {"log_id": 2, "order_id": 1, "status": "accepted", "status_datetime": ts("2024-01-01 10:02:00")},
        {"log_id": 3, "order_id": 1, "status": "accepted", "status_datetime": ts("2024-01-01 10:09:00")},
        {"log_id": 4, "order_id": 2, "status": "created", "status_datetime": ts("2024-01-01 10:00:00")},
    ])
    r = by_key(perf, "driver_id")[1]
    assert r.acceptance_rate == 0.5 and r.avg_acceptance_time_min == 2.0


def test_acquisition_charges_whole_campaign_cost_per_platform(spark):
    rows = [
        {"interaction_id": 1, "campaign_id": 5, "customer_id": 1, "platform": "ios", "is_new_customer": True,
         "event_type": "impression", "ad_cost": money(40), "interaction_datetime": ts("2024-01-01 00:00:00")},
        {"interaction_id": 2, "campaign_id": 5, "customer_id": 2, "platform": "web", "is_new_customer": True,
         "event_type": "impression", "ad_cost": money(30), "interaction_datetime": ts("2024-01-01 00:00:00")},
        {"interaction_id": 3, "campaign_id": 5, "customer_id": 3, "platform": "web", "is_new_customer": True,
         "event_type": "click", "ad_cost": money(30), "interaction_datetime": ts("2024-01-01 00:00:00")},
    ]
    i = staging.stg_campaign_interactions(table(spark, "campaign_interactions", rows))
    c = staging.stg_campaigns(table(spark, "campaign_master", [{"campaign_id": 5}]))
    co = orders.int_customer_orders(
        staging.stg_orders(table(spark, "order_transactions", [])), _customers(spark)
    )
    r = by_key(marketing.report_customer_acquisition(i, co, c), "platform")
    assert r["ios"].total_marketing_cost == 100.0 and r["web"].total_marketing_cost == 100.0
    assert r["ios"].cac == 100.0 and r["web"].cac == 50.0
    assert r["ios"].repeat_rate == 0.0 and r["ios"].avg_customer_total_spend is None


def test_retargeting_recency_uses_latest_order_ever_and_flag_units(spark):
    c = staging.stg_campaigns(table(spark, "campaign_master", [{"campaign_id": 9, "campaign_type": "retargeting"}]))
    i = staging.stg_campaign_interactions(table(spark, "campaign_interactions", [
        {"interaction_id": 1, "campaign_id": 9, "customer_id": 1, "event_type": "impression",
         "is_new_customer": True, "interaction_datetime": ts("2024-01-10 12:00:00"), "ad_cost": money(1)},
        {"interaction_id": 2, "campaign_id": 9, "customer_id": 1, "event_type": "conversion",
         "is_new_customer": False, "interaction_datetime": ts("2024-01-11 12:00:00"), "ad_cost": money(1),
         "revenue": money(100)},
    ]))
    o = staging.stg_orders(table(spark, "order_transactions", [
        {"order_id": 1, "customer_id": 1, "order_datetime": ts("2024-01-01 09:00:00")},
        {"order_id": 2, "customer_id": 1, "order_datetime": ts("2024-01-20 09:00:00")},
    ]))
    r = marketing.report_retargeting_performance(c, i, o).collect()[0]
    assert r.targeted_customers == 1 and r.returned_customers == 1
    assert r.avg_spend_per_customer == 50.0
    assert r.avg_days_since_last_order == -9.5  # units touched 10 and 11 Jan, latest order 20 Jan


def test_complaint_ratio_divides_by_completed_in_scorecard_and_all_orders_per_driver(spark):
    t0 = ts("2024-01-01 10:00:00")
    d, o, perf = _driver_perf(spark, [
        {"order_id": k, "driver_id": 1, "order_status": s, "order_datetime": t0}
        for k, s in [(1, "completed"), (2, "completed"), (3, "failed"), (4, "canceled")]
    ], [], drivers=(1,))
    tickets = staging.stg_support_tickets(table(spark, "support_tickets", [
        {"ticket_id": 1, "order_id": 1, "driver_id": 1, "opened_datetime": t0, "issue_sub_type": "late"},
    ]))
    scorecard = fleet.report_driver_performance(perf, tickets).collect()[0]
    enriched = support.int_ticket_enriched(tickets, d, staging.stg_restaurants(table(spark, "restaurants_master", [])), o)
    complaints = support.report_driver_complaints(enriched, d, o).collect()[0]
    assert scorecard.complaint_to_order_ratio == 0.5
    assert complaints.complaint_to_order_ratio == 0.25


def test_zone_without_registered_or_active_drivers(spark):
    o = staging.stg_orders(table(spark, "order_transactions", [
        {"order_id": 1, "delivery_zone": "outskirts", "order_status": "canceled", "order_datetime": ts("2024-01-01 10:00:00")},
    ]))
    d = staging.stg_drivers(table(spark, "drivers_master", [{"driver_id": 1, "region": "central"}]))
    r = fleet.report_delivery_zone_heatmap(o, d).collect()[0]
    assert (r.active_drivers, r.total_registered_drivers, r.orders_per_driver) == (0, 0, None)
    assert r.total_revenue == 0.0


def test_incentive_revenue_per_record_null_region_and_target_ratio(spark):
    t0 = ts("2024-01-01 10:00:00")
    _, _, perf = _driver_perf(spark, [
        {"order_id": 1, "driver_id": 1, "order_status": "completed", "total_amount": money(100), "order_datetime": t0},
    ], [], drivers=(1,))
    logs = staging.stg_driver_incentives(table(spark, "driver_incentive_logs", [
        {"log_id": k, "driver_id": 1, "incentive_program": "rain", "region": "north", "bonus_amount": money(10),
         "bonus_qualified": True, "delivery_target": t, "actual_deliveries": 5}
        for k, t in [(1, 0), (2, 10), (3, 10)]
    ] + [
        {"log_id": 4, "driver_id": 1, "incentive_program": "rain", "region": None, "bonus_amount": money(10),
         "bonus_qualified": True, "delivery_target": 5, "actual_deliveries": 5},
    ]))
    r = by_key(fleet.report_driver_incentive_impact(logs, perf), "region")
    assert r["north"].total_revenue_by_participants == 300.0
    assert r["north"].revenue_to_bonus_ratio == 10.0
    assert r["north"].avg_target_achievement_rate == 0.5
    assert r[None].total_incentive_records == 1
    assert r[None].avg_driver_completion_rate is None and r[None].revenue_to_bonus_ratio is None


def test_null_ticket_status_is_neither_resolved_nor_unresolved(spark):
    t0 = ts("2024-01-01 10:00:00")
    tickets = staging.stg_support_tickets(table(spark, "support_tickets", [
        {"ticket_id": k, "order_id": k, "issue_type": "food", "issue_sub_type": "cold", "opened_datetime": t0, "status": s}
        for k, s in [(1, "resolved"), (2, "open"), (3, None)]
    ]))
    empty_d = staging.stg_drivers(table(spark, "drivers_master", []))
    empty_r = staging.stg_restaurants(table(spark, "restaurants_master", []))
    empty_o = staging.stg_orders(table(spark, "order_transactions", []))
    r = support.report_complaint_summary(support.int_ticket_enriched(tickets, empty_d, empty_r, empty_o)).collect()[0]
    assert (r.total_tickets, r.resolved_tickets, r.unresolved_tickets) == (3, 1, 1)


def test_ticket_repeats_once_per_order_row(spark):
    t0 = ts("2024-01-01 10:00:00")
    tickets = staging.stg_support_tickets(table(spark, "support_tickets", [
        {"ticket_id": 1, "order_id": 1, "opened_datetime": t0, "issue_sub_type": "late"},
    ]))
    o = staging.stg_orders(table(spark, "order_transactions", [
        {"order_id": 1, "order_datetime": t0}, {"order_id": 1, "order_datetime": t0},
    ]))
    empty_d = staging.stg_drivers(table(spark, "drivers_master", []))
    empty_r = staging.stg_restaurants(table(spark, "restaurants_master", []))
    assert support.int_ticket_enriched(tickets, empty_d, empty_r, o).count() == 2


def test_reorder_after_complaint_must_be_strictly_later(spark):
    t = ts("2024-01-05 10:00:00")
    tickets = staging.stg_support_tickets(table(spark, "support_tickets", [
        {"ticket_id": 1, "order_id": 1, "customer_id": 1, "restaurant_id": 50, "opened_datetime": t, "issue_sub_type": "cold"},
        {"ticket_id": 2, "order_id": 2, "customer_id": 2, "restaurant_id": 50, "opened_datetime": t, "issue_sub_type": "cold"},
    ]))
    o = staging.stg_orders(table(spark, "order_transactions", [
        {"order_id": 1, "customer_id": 1, "restaurant_id": 50, "order_datetime": t},
        {"order_id": 2, "customer_id": 2, "restaurant_id": 50, "order_datetime": ts("2024-01-05 10:00:01"),
         "order_status": "canceled"},
    ]))
    d = staging.stg_drivers(table(spark, "drivers_master", []))
    r = staging.stg_restaurants(table(spark, "restaurants_master", []))
    row = support.report_restaurant_quality(support.int_ticket_enriched(tickets, d, r, o), r, o).collect()[0]
    assert row.customers_reordered_after_complaint == 1 and row.repeat_after_complaint_rate == 0.5


def test_key_checks_report_duplicates_and_nulls(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (2,), (None,), (None,)], "k BIGINT")
    dup = quality.check_unique(df, "k").collect()
    assert [(r.unique_field, r.n_records) for r in dup] == [(1, 3)]
    assert quality.check_not_null(df, "k").count() == 2


@pytest.mark.parametrize("x,places,expected", [(1.005, 2, 1.0), (2.5, 0, 3.0), (-2.5, 0, -3.0), (0.12345, 4, 0.1235)])
def test_round_half_away_from_zero_on_binary_value(spark, x, places, expected):
    from pyspark.sql import functions as F

    from deliverylens.functions import round_half_up

    got = spark.range(1).select(round_half_up(F.lit(x), places).alias("r")).collect()[0].r
    assert got == expected
