"""Sinks that keep a streaming view's result table in the warehouse.

Two forms, both idempotent so that replaying a micro-batch after a failure
leaves the same table (exactly-once end to end):

* ``run_upserting``: each micro-batch's updated rows replace the rows with the
  same key and the whole result is committed as a new table version; meant
  for small per-window views.
* ``ChangeLog`` with ``run_changelog``: each micro-batch appends only its
  changed rows, and reads resolve the latest row per key; meant for views with
  a row per order, where rewriting the result every batch would not scale.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.merge import merge_rows
from ..sources import TableStore
from ..sources.tables import COMMIT_SCHEMA


def upsert(store: TableStore, name: str, updates: DataFrame, keys: list[str]) -> None:
    """Apply ``updates`` to table ``name`` (created from them if it does not exist)."""
    current = store.current(name)
    if current is None:
        store.write(updates, name)
        return
    merged = merge_rows(store.read_version(name, current.version), updates, keys)
    store.write(merged, name)


def run_upserting(
    spark: SparkSession,
    stream: DataFrame,
    store: TableStore,
    name: str,
    keys: list[str],
    checkpoint: str,
) -> StreamingQuery:
    """Run ``stream`` in update mode until the available input is processed."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        # The merge reads the batch twice.  Checkpointing it to the session's
        # checkpoint folder runs the stateful part of the plan exactly once per
        # micro-batch and gives the merge a plain, lineage-free input.
        upsert(store, name, batch.checkpoint(eager=True), keys)

    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .queryName(f"{name}_{abs(hash(checkpoint)) % 10**8}")
        .start()
    )
    query.awaitTermination()
    return query


def read_result(spark: SparkSession, store: TableStore, name: str, schema) -> DataFrame:
    """The current result table, or an empty one with ``schema`` before the first batch."""
    if store.current(name) is None:
        return spark.createDataFrame([], schema)
    return store.read(name)


# A snapshot is written every COMPACT_AFTER micro-batches.
COMPACT_AFTER = 32
# Batch tables are grouped in folders of EPOCH batches, so a read lists only
# the folders written since the latest snapshot.
EPOCH = 1000
BATCH_COLUMN = "_batch"


class ChangeLog:
    """A keyed result table kept as a snapshot plus per-micro-batch changes.

    Each micro-batch writes only its own changed rows, as an atomic table named
    after the batch ID, so appending costs O(batch) however large the result
    has grown; a replayed batch writes a new version of the same batch table
    and readers take its latest version.  Every ``COMPACT_AFTER`` batches the
    latest row per key is written as a new snapshot.  A read resolves, per key,
    the row of the latest batch on top of the latest snapshot, touching only
    the batches written since that snapshot.
    """

    def __init__(self, store: TableStore, name: str, keys: list[str], combine: dict | None = None):
        """``combine`` maps each value column to the aggregate that joins a key's partial results; without it the latest batch wins."""
        self.store = store
        self.name = name
        self.keys = keys
        self.combine = combine

    def _batch_table(self, batch_id: int) -> str:
        return f"{self.name}/changes/{batch_id // EPOCH:09d}/{batch_id:012d}"

    def append(self, batch: DataFrame, batch_id: int) -> None:
        self.store.write(batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long")), self._batch_table(batch_id))
        if (batch_id + 1) % COMPACT_AFTER == 0:
            self.compact(batch_id)

    def _latest_versions(self, pattern: str, after_batch: int | None = None) -> list[tuple[str, str]]:
        """(table, version) of the latest commit of each table matching ``pattern``."""
        spark = self.store.spark
        try:
            commits = spark.read.schema(COMMIT_SCHEMA).json(f"{self.store.root}/{pattern}/_commits/*")
        except AnalysisException:
            return []
        if after_batch is not None:
            batch = F.element_at(F.split("table_name", "/"), -1).cast("long")
            commits = commits.where(batch > after_batch)
        rows = commits.groupBy("table_name").agg(F.max("version").alias("version")).collect()
        return sorted((r.table_name, r.version) for r in rows)

    def _snapshot(self) -> tuple[DataFrame | None, int]:
        """The latest snapshot and the last batch it covers (-1 without one)."""
        commit = self.store.current(f"{self.name}/snapshot")
        if commit is None:
            return None, -1
        # The run that wrote a snapshot is the last batch it covers, whether or not that batch changed a row.
        return self.store.read_version(commit.table_name, commit.version), int(commit.run_id)

    def _resolve(self) -> DataFrame | None:
        base, covered = self._snapshot()
        first_epoch = (covered + 1) // EPOCH
        epochs = ",".join(f"{e:09d}" for e in range(first_epoch, first_epoch + COMPACT_AFTER // EPOCH + 2))
        pending = self._latest_versions(f"{self.name}/changes/{{{epochs}}}/*", after_batch=covered)
        parts = [self.store.read_version(t, v) for t, v in pending]
        if base is not None:
            parts.append(base)
        if not parts:
            return None
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part)
        values = [c for c in rows.columns if c not in self.keys]
        if self.combine:
            return rows.groupBy(*self.keys).agg(*[f.alias(c) for c, f in self.combine.items()], F.max(BATCH_COLUMN).alias(BATCH_COLUMN))
        return rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_row")).select(
            *self.keys, *[F.col(f"_row.{c}").alias(c) for c in values]
        )

    def compact(self, batch_id: int) -> None:
        """Write the latest row per key as a new snapshot that covers all batches up to ``batch_id``."""
        latest = self._resolve()
        if latest is not None:
            self.store.write(latest, f"{self.name}/snapshot", run_id=str(batch_id))

    def read(self, schema) -> DataFrame:
        latest = self._resolve()
        if latest is None:
            return self.store.spark.createDataFrame([], schema)
        return latest.drop(BATCH_COLUMN)


def run_changelog(stream: DataFrame, log: ChangeLog, checkpoint: str, summarise=lambda batch: batch) -> StreamingQuery:
    """Run ``stream`` in update mode, appending what ``summarise`` makes of each micro-batch to ``log``."""
    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: log.append(summarise(batch), batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query
