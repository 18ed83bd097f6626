"""Merging a batch of new and changed rows into a stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..operators.merge import one_row_per_key
from ..sources import TableStore


def merge_batch(store: TableStore, name: str, batch: DataFrame, keys: list[str], version: str | None = None) -> DataFrame:
    """Upsert ``batch`` into table ``name`` and return the merged table read back.

    New keys are inserted, keys already stored are replaced by the batch's
    row, and every other stored row is kept as it is: data folders without a
    replaced row aren't written again.  Of several rows of a
    key in the batch, that with the largest ``version`` column counts.  The merged table is committed as a new
    version, so readers never see a half-merged table; if the table does not
    exist yet the batch becomes its first version.
    """
    updates = one_row_per_key(batch, keys, version)
    current = store.current(name)
    if current is None:
        return store.replace(updates, name)
    updates = updates.to(store.read_commit(current).schema)
    return store.read_commit(store.change(current, updates.select(*keys), updates))
