"""Ratings around complaints, worked out by hand, and source files that lack a declared column."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from deliverylens.operators.support import driver_rating_around_complaints
from deliverylens.plans import jobs
from deliverylens.sources import SOURCE_NAMES, Sources, SourceSchemaError, TableStore, warehouse_for_sources

from .rows import empty, table, ts


def test_ratings_before_and_after_complaints(spark):
    tickets = [
        {"ticket_id": 1, "driver_id": 7, "opened_datetime": ts("2024-03-31 23:59:59")},
        {"ticket_id": 1, "driver_id": 7, "opened_datetime": ts("2024-03-31 23:59:59")},  # repeated
        {"ticket_id": 2, "driver_id": 7, "opened_datetime": ts("2024-03-31 08:00:00")},  # same day
        {"ticket_id": 3, "driver_id": 7, "opened_datetime": ts("2024-05-05 00:00:00")},
        {"ticket_id": 4, "driver_id": 7, "opened_datetime": ts("2024-12-01 00:00:00")},  # nothing to compare
        {"ticket_id": 5, "driver_id": 8, "opened_datetime": ts("2024-03-01 00:00:00")},  # unknown driver
        {"ticket_id": 6, "opened_datetime": ts("2024-03-01 00:00:00")},
    ]
    stars = [
        (1, "2024-02-29 23:00:00", 1), (2, "2024-03-01 00:00:00", 5), (3, "2024-03-30 12:00:00", 4), (3, "2024-03-30 12:00:00", 4),
        (4, "2024-03-31 12:00:00", 1), (5, "2024-04-01 00:00:00", 2), (6, "2024-04-30 23:59:59", 3), (7, "2024-05-01 00:00:00", None),
        (8, "2024-05-05 09:00:00", 1), (9, "2024-06-04 10:00:00", 5), (10, "2024-06-05 00:00:00", 1),
    ]
    ratings = [{"rating_id": k, "driver_id": 7, "rated_at": ts(at), "rating": n} for k, at, n in stars]
    drivers = [{"driver_id": 7, "vehicle_type": "bike", "region": "north", "driver_rating": 4.5}]
    found = driver_rating_around_complaints(table(spark, "support_tickets", tickets), table(spark, "driver_ratings", ratings), table(spark, "drivers_master", drivers))
    # Tickets 1 and 2: (5 + 4) / 2 before, (2 + 3) / 2 after.  Ticket 3: 3 before, as 1 April lies 34 days back, and 5 after.
    assert {tuple(r) for r in found.collect()} == {(7, "bike", "north", 4.5, 4, 3, 4.0, 3.3333, -0.6667), (8, None, None, None, 1, 0, None, None, None)}
    none = driver_rating_around_complaints(*(empty(spark, t) for t in ("support_tickets", "driver_ratings", "drivers_master")))
    assert none.count() == 0


@pytest.mark.parametrize("change", ["missing", "mistyped"])
def test_one_file_without_a_declared_column_fails_the_ingest(spark, odd, change):
    folder = tempfile.mkdtemp(prefix="deliverylens-test-files-")
    for name in SOURCE_NAMES:
        Sources(spark, odd).table(name).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    rows = Sources(spark, odd).driver_incentive_logs
    other = rows.drop("region") if change == "missing" else rows.withColumn("delivery_target", F.col("delivery_target").cast("long"))
    other.limit(5).write.mode("append").parquet(f"{folder}/driver_incentive_logs.parquet")
    with pytest.raises(SourceSchemaError, match="driver_incentive_logs"):
        jobs.source_ingest(spark, folder)
    assert TableStore(spark, warehouse_for_sources(spark, folder)).current("raw_customers_master") is None
