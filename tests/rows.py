"""Small source tables built inside tests, with the declared schemas.

Rows are dicts; missing columns are NULL.  All values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from deliverylens.sources import source_schema


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


def table(spark, source: str, rows: list[dict]):
    schema = source_schema(source)
    names = [f.name for f in schema.fields]
    unknown = {k for r in rows for k in r} - set(names)
    assert not unknown, unknown
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def empty(spark, source: str):
    return table(spark, source, [])
