"""Sort order, empty inputs, string IDs and partition counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from deliverylens.operators import orders, staging
from deliverylens.plans import jobs
from deliverylens.plans.models import MODELS, LazyModels
from deliverylens.sources import source_schema

from .compare import normalized
from .rows import money, ts


class EmptySources:
    """Every source present with its schema and no rows."""

    def __init__(self, spark):
        self.spark = spark

    def table(self, name):
        return self.spark.createDataFrame([], source_schema(name))


def test_reports_come_back_in_report_order(spark, sf001):
    heat = jobs.report_delivery_zone_heatmap(spark, sf001).collect()
    keys = [(r.delivery_zone is None, r.delivery_zone or "", r.order_month) for r in heat]
    assert keys == sorted(keys)
    complaints = [r.total_complaints for r in jobs.report_driver_complaints(spark, sf001).collect()]
    assert complaints == sorted(complaints, reverse=True)


def test_every_model_accepts_empty_sources(spark):
    lazy = LazyModels(EmptySources(spark))
    for model in MODELS:
        assert lazy[model.name].collect() == [], model.name


def test_string_ids_work_like_numbers(spark):
    o = spark.createDataFrame(
        [("o1", "c1", "completed", money(10), ts("2024-01-01 10:00:00")),
         ("o2", "c1", "completed", money(20), ts("2024-01-03 10:00:00")),
         ("o3", None, "canceled", money(5), ts("2024-01-03 10:00:00"))],
        "order_id STRING, customer_id STRING, order_status STRING, total_amount DECIMAL(18,2), order_datetime TIMESTAMP_NTZ",
    )
    for col in ["restaurant_id", "driver_id"]:
        o = o.withColumn(col, F.lit(None).cast("string"))
    for col in ["pickup_datetime", "delivery_datetime"]:
        o = o.withColumn(col, F.lit(None).cast("timestamp_ntz"))
    for col, kind in [("delivery_zone", "string"), ("payment_method", "string"), ("is_late_delivery", "boolean"),
                      ("delivery_distance_km", "decimal(18,2)")]:
        o = o.withColumn(col, F.lit(None).cast(kind))
    c = spark.createDataFrame([("c1", "regular")], "customer_id STRING, customer_segment STRING")
    for col in ["signup_date", "status", "referral_source", "gender", "preferred_device"]:
        c = c.withColumn(col, F.lit(None).cast("date" if col == "signup_date" else "string"))
    c = c.withColumn("birth_year", F.lit(None).cast("int"))
    r = {row.customer_id: row for row in orders.int_customer_orders(staging.stg_orders(o), staging.stg_customers(c)).collect()}
    assert r["c1"].completed_orders == 2 and r["c1"].is_repeat_customer and r["c1"].active_days_span == 2
    assert r[None].total_orders == 1


def test_results_do_not_depend_on_partition_counts(spark, sf001):
    names = ["report_driver_incentive_impact", "report_customer_acquisition", "int_campaign_performance"]
    results = {}
    for parts in ("1", "37"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        results[parts] = {n: normalized(jobs.models(spark, sf001)[n].collect()) for n in names}
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert results["1"] == results["37"]
