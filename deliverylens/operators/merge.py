"""Keyed merges: apply a batch of new and changed rows to a stored table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_row_per_key(batch: DataFrame, keys: list[str], version: str | None = None) -> DataFrame:
    """Keep one row per key: that with the largest ``version``, or with the largest values where that ties or isn't given."""
    others = [c for c in batch.columns if c not in keys]
    if not others:
        return batch.distinct()
    first = [version] if version else []
    return batch.groupBy(*keys).agg(F.max(F.struct(*first, *(c for c in others if c not in first))).alias("_row")).select(
        *keys, *[F.col(f"_row.{c}").alias(c) for c in others]
    ).select(*batch.columns)


def merge_rows(current: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``current`` whose key is not in ``updates``, plus all ``updates``.

    Keys match NULL-safely, so a NULL zone or program is a key like any other.
    Every stored row of an updated key gives way to the update.
    """
    u = updates.select(*[F.col(k).alias(f"_u_{k}") for k in keys]).distinct()
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_u_{k}")) for k in keys])
    kept = current.join(u, cond, "left_anti")
    return kept.unionByName(updates.select(*current.columns))
