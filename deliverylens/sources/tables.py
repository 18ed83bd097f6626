"""Named tables in a warehouse folder, replaced atomically.

A table is a folder ``<warehouse>/<name>`` holding immutable data versions
``data/<version>`` and one small commit record per successful write under
``_commits/<version>``.  A write first lands a complete new version and only
then adds its commit record, so readers see either the previous table or the
new one in full, never a partial table.  A failed write leaves no
commit record and the previous version stays current.

A version may also consist of several data folders: the new rows of a batch and
the folders of the version before, which are not written again.

Only Spark's public reader and writer are used, so the folder can live on any
file system the cluster shares (HDFS, object stores, a local disk in tests).
"""

from __future__ import annotations

import hashlib
import os
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

COMMIT_SCHEMA = "table_name STRING, version STRING, row_count BIGINT, run_id STRING, committed_at_ms BIGINT, parts ARRAY<STRUCT<version: STRING, row_count: BIGINT>>"

WAREHOUSE_CONF = "spark.deliverylens.warehouse"


def warehouse_root(spark: SparkSession) -> str:
    """Shared folder for written tables, taken from the session.

    ``spark.deliverylens.warehouse`` wins; otherwise a folder under
    ``spark.checkpoint.dir`` (the cluster's shared checkpoint folder); otherwise
    the session's SQL warehouse folder.
    """
    explicit = spark.conf.get(WAREHOUSE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/") + "/deliverylens"
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/deliverylens"


def warehouse_for_sources(spark: SparkSession, source_dir: str) -> str:
    """A warehouse folder dedicated to one source folder.

    Tables built from different source folders never share a folder, so two
    data sets can be refreshed side by side.
    """
    normalized = os.path.normpath(source_dir)
    tag = hashlib.sha1(normalized.encode()).hexdigest()[:10]
    base = "".join(ch if ch.isalnum() else "_" for ch in os.path.basename(normalized)) or "sources"
    return f"{warehouse_root(spark)}/{base}_{tag}"


def rows_with_keys(rows: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows whose key columns are in ``keys``, or not in them with ``left_anti``; NULL equals NULL."""
    wanted = keys.select(*(F.col(k).alias(f"_key_{k}") for k in keys.columns))
    return rows.join(wanted, reduce(and_, (F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys.columns)), how)


def new_version() -> str:
    """A version string that sorts by creation time and never repeats."""
    return f"{time.time_ns():020d}_{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class Commit:
    table_name: str
    version: str
    row_count: int
    run_id: str | None
    parts: tuple[tuple[str, int], ...] = ()  # data folders and their rows; by default the version's own


def commit_of(record) -> Commit:
    parts = record.parts or [(record.version, record.row_count)]
    return Commit(record.table_name, record.version, int(record.row_count), record.run_id, tuple((v, int(n)) for v, n in parts))


class TableStore:
    """Atomic replace-in-full writes and reads of named tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def data_path(self, name: str, version: str) -> str:
        return f"{self.root}/{name}/data/{version}"

    def write(self, df: DataFrame, name: str, run_id: str | None = None, beside: tuple[tuple[str, int], ...] = ()) -> Commit:
        """Write ``df`` as a new version of ``name`` and commit it.

        ``beside`` names data folders of an earlier version whose rows stay.
        The row count is observed while writing, so no second pass is needed.
        """
        version = new_version()
        observation = Observation(f"rows_{version}")
        counted = df.observe(observation, F.count(F.lit(1)).alias("rows"))
        counted.write.mode("errorifexists").parquet(self.data_path(name, version))
        rows = int(observation.get["rows"])
        parts = (*beside, (version, rows))
        commit = Commit(name, version, sum(n for _, n in parts), run_id, parts)
        record = self.spark.range(1, numPartitions=1).select(
            F.lit(name).alias("table_name"),
            F.lit(version).alias("version"),
            F.lit(commit.row_count).cast("long").alias("row_count"),
            F.lit(run_id).cast("string").alias("run_id"),
            F.lit(int(time.time() * 1000)).cast("long").alias("committed_at_ms"),
            F.array(*(F.struct(F.lit(v).alias("version"), F.lit(n).cast("long").alias("row_count")) for v, n in parts)).alias("parts"),
        )
        record.write.mode("errorifexists").json(f"{self.table_path(name)}/_commits/{version}")
        return commit

    def write_all(self, tables: dict[str, DataFrame], run_id: str | None = None, parallelism: int = 8) -> dict[str, Commit]:
        """Write independent tables concurrently; returns each table's commit.

        Each write is its own Spark job; submitting them from several threads
        lets the scheduler run small jobs side by side instead of one after
        another.  If any write fails the error is raised after all finish;
        the tables that did commit stay committed.
        """
        if not tables:
            return {}
        with ThreadPoolExecutor(max_workers=min(parallelism, len(tables))) as pool:
            futures = {name: pool.submit(self.write, df, name, run_id) for name, df in tables.items()}
            return {name: f.result() for name, f in futures.items()}

    def replace(self, df: DataFrame, name: str, run_id: str | None = None) -> DataFrame:
        """Replace ``name`` with ``df`` in full and return the table read back."""
        commit = self.write(df, name, run_id)
        return self.read_version(name, commit.version, df.schema)

    def read_version(self, name: str, version: str, schema=None) -> DataFrame:
        """One committed version; with ``schema`` the Parquet footers need not be read."""
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.data_path(name, version))

    def read_commit(self, commit: Commit) -> DataFrame:
        """All data folders of a committed version."""
        return self.spark.read.parquet(*(self.data_path(commit.table_name, v) for v, _ in commit.parts))

    def change(self, current: Commit, keys: DataFrame, rows: DataFrame, run_id: str | None = None) -> Commit:
        """Replace the rows whose key is in ``keys`` by ``rows``; NULL is a key like any other.

        Only data folders that hold such rows are written again.
        """
        keys = keys.distinct()
        folder = F.regexp_extract("_metadata.file_path", f"/{current.table_name}/data/([^/]+)/", 1)
        stored = self.read_commit(current).select(*keys.columns, folder.alias("_folder"))
        # One row for each folder, of which a table has one for each batch since its last full write.
        changed = {r[0] for r in rows_with_keys(stored, keys).select("_folder").distinct().collect()}
        if changed:
            old = self.spark.read.parquet(*(self.data_path(current.table_name, v) for v in sorted(changed)))
            rows = rows_with_keys(old, keys, "left_anti").unionByName(rows)
        return self.write(rows, current.table_name, run_id, tuple(p for p in current.parts if p[0] not in changed))

    def commits(self, names: list[str] | None = None) -> DataFrame:
        """All commit records of the given tables (all tables by default)."""
        pattern = "*" if names is None else "{" + ",".join(names) + "}"
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).json(
                f"{self.root}/{pattern}/_commits/*"
            )
        except AnalysisException:
            return self.spark.createDataFrame([], COMMIT_SCHEMA)

    def current(self, name: str) -> Commit | None:
        """The latest committed version of ``name``, or None."""
        row = (
            self.commits([name])
            .where(F.col("table_name") == name)
            .orderBy(F.col("version").desc())
            .limit(1)
            .collect()
        )
        if not row:
            return None
        return commit_of(row[0])

    def read(self, name: str) -> DataFrame:
        """The current version of ``name``; raises if it was never written."""
        commit = self.current(name)
        if commit is None:
            raise FileNotFoundError(f"table {name} has no committed version in {self.root}")
        return self.read_commit(commit)
