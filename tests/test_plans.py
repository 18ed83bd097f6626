"""Physical plans: no pair explosion, and scans read only what they need."""

from __future__ import annotations

import contextlib
import io

import pytest

from deliverylens.plans import jobs
from deliverylens.plans.models import MODELS

LAZY_JOBS = [
    "customer_360",
    "customer_monthly_cohorts",
    "top_restaurants_per_city",
    "delivery_time_percentiles_by_zone",
    "restaurant_reorder_rate",
    "approx_campaign_reach",
    "approx_delivery_time_quantiles",
    "heavy_hitter_customers",
    "driver_segment_rollup",
    "zone_unassigned_cancellations",
    "incentive_period_performance",
    "driver_bonus_paid",
    "order_status_milestones",
    "retarget_return_gap",
    "retarget_retention_by_month",
    "campaign_segment_comparison",
    "complaint_category_rank",
    "ticket_status_milestones",
    "agent_workload",
    "escalated_ticket_backlog",
    "incentive_period_acceptance",
    "staging_key_checks",
    "check_unique",
]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", [m.name for m in MODELS] + LAZY_JOBS)
def test_no_cartesian_or_nested_loop_join(spark, sf001, name):
    lazy = jobs.models(spark, sf001)
    df = lazy[name] if name in lazy else getattr(jobs, name)(spark, sf001)
    plan = _plan(df)
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_report_scans_are_pruned_and_filtered(spark, sf001):
    df = jobs.models(spark, sf001)["report_retargeting_performance"]
    plan = _plan(df)
    # The campaign-type filter reaches the campaign scan, and the wide order
    # table is read for two columns only.
    assert "PushedFilters: [IsNotNull(campaign_type), EqualTo(campaign_type,retargeting)" in plan
    assert "ReadSchema: struct<customer_id:bigint,order_datetime:timestamp_ntz>" in plan
