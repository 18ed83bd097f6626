"""Full and partial warehouse refreshes.

A refresh writes the 11 staging tables, runs the 23 key checks on what was
written, and, when the checks pass or the gate is off, writes the 5
intermediate tables and 9 reports.  Each layer reads its inputs back from the
tables just written, which cuts the lineage: a lost executor never forces a
recomputation from the raw sources, and every table is built from exactly the
rows stored upstream.

Every table write is atomic (see :mod:`deliverylens.sources.tables`) and tagged
with the run ID.  A run that stops part-way can be resumed: tables the run
already committed are kept, and the rest are built in dependency order.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from ..operators.quality import staging_key_checks
from ..sources import Sources, TableStore
from ..sources.tables import new_version
from .models import INTERMEDIATE, MODEL_BY_NAME, MODELS, REPORT, STAGING, build_model

STATUS_SCHEMA = "table_name STRING, layer STRING, status STRING, row_count BIGINT"
RUN_SCHEMA = "run_id STRING, phase STRING, gate BOOLEAN, at_ms BIGINT, code STRING"
CHECKS_TABLE = "staging_key_check_results"


#: Raise this when a model's definition changes, so that a stopped run isn't finished with tables of two kinds.
MODELS_VERSION = "1"


def _mark_run(store: TableStore, run_id: str, phase: str, gate: bool) -> None:
    """Record that a run started or finished (one small JSON file per event)."""
    store.spark.range(1, numPartitions=1).select(
        F.lit(run_id).alias("run_id"),
        F.lit(phase).alias("phase"),
        F.lit(gate).alias("gate"),
        F.lit(int(time.time() * 1000)).cast("long").alias("at_ms"),
        F.lit(MODELS_VERSION).alias("code"),
    ).write.mode("errorifexists").json(f"{store.root}/_runs/{run_id}_{phase}")


def unfinished_run(store: TableStore) -> tuple[str, bool] | None:
    """The latest run, with its gate setting, if it started but never finished.

    Only the most recent run can be resumed: once a later run has started, an
    older stopped run is superseded.  A run started by other code is not
    resumed either.
    """
    try:
        runs = store.spark.read.schema(RUN_SCHEMA).json(f"{store.root}/_runs/*")
    except AnalysisException:
        return None
    latest = (
        runs.groupBy("run_id")
        .agg(
            F.max(F.col("phase") == "finished").alias("finished"),
            F.max(F.when(F.col("phase") == "started", F.col("gate"))).alias("gate"),
            F.max(F.when(F.col("phase") == "started", F.col("code"))).alias("code"),
        )
        .orderBy(F.col("run_id").desc())
        .limit(1)
        .collect()
    )
    if not latest or latest[0].finished or latest[0].code != MODELS_VERSION:
        return None
    return latest[0].run_id, bool(latest[0].gate)


def _run_models(
    spark: SparkSession,
    sources: Sources,
    store: TableStore,
    run_id: str,
    gate: bool,
    done: dict[str, tuple[str, int]],
) -> DataFrame:
    """Build every model of the run not in ``done`` and return the status table."""
    versions: dict[str, str] = {name: v for name, (v, _) in done.items()}
    counts: dict[str, int] = {name: n for name, (_, n) in done.items()}
    schemas = {}

    def stored(name: str) -> DataFrame:
        return store.read_version(name, versions[name], schemas.get(name))

    def build_wave(layer: str, inputs_of) -> None:
        todo = {m.name: build_model(m.name, inputs_of(m)) for m in MODELS if m.layer == layer and m.name not in versions}
        for name, commit in store.write_all(todo, run_id).items():
            versions[name], counts[name] = commit.version, commit.row_count
            schemas[name] = todo[name].schema

    build_wave(STAGING, lambda m: {s: sources.table(s) for s in m.inputs})

    staging_tables = {m.name: stored(m.name) for m in MODELS if m.layer == STAGING}
    # The check results are kept as a table of the run, so a blocked refresh
    # shows which check stopped it.
    checks = store.replace(staging_key_checks(staging_tables), CHECKS_TABLE, run_id)
    failed = checks.where(~F.col("passed")).count()
    blocked = gate and failed > 0

    if not blocked:
        # Intermediate models read only staging tables and reports read only
        # staging and intermediate tables, so each layer is one wave of
        # independent writes.
        build_wave(INTERMEDIATE, lambda m: {i: stored(i) for i in m.inputs})
        build_wave(REPORT, lambda m: {i: stored(i) for i in m.inputs})

    rows = []
    for model in MODELS:
        if model.name in versions:
            rows.append((model.name, model.layer, "written", counts[model.name]))
        else:
            rows.append((model.name, model.layer, "skipped", None))
    return spark.createDataFrame(rows, STATUS_SCHEMA)


def warehouse_refresh(
    spark: SparkSession, source_dir: str | Sources, warehouse: str, gate: bool = True, run_id: str | None = None
) -> DataFrame:
    """Full refresh of all 25 tables; returns one status row per table.

    With ``gate`` on, a failing key check stops the build after staging and
    the downstream tables are reported as ``skipped`` with no row count.
    ``source_dir`` may also be :class:`Sources` that give only some of the
    rows, so that these need no copy of their own.
    """
    sources = source_dir if isinstance(source_dir, Sources) else Sources(spark, source_dir)
    store = TableStore(spark, warehouse)
    run_id = run_id or new_version()
    _mark_run(store, run_id, "started", gate)
    status = _run_models(spark, sources, store, run_id, gate, {})
    _mark_run(store, run_id, "finished", gate)
    return status


def resume_warehouse_refresh(spark: SparkSession, source_dir: str, warehouse: str, gate: bool = True) -> DataFrame:
    """Finish the latest refresh that stopped part-way with the same gate, or run a fresh one.

    Tables the stopped run already committed are kept as they are; tables it
    never committed, and so every table downstream of them, are built now.
    A table is visible only once complete, so nothing half written or appended
    is ever read.  The result equals that of an uninterrupted run.
    """
    store = TableStore(spark, warehouse)
    pending = unfinished_run(store)
    if pending is None or pending[1] != gate:
        return warehouse_refresh(spark, source_dir, warehouse, gate)
    run_id = pending[0]
    commits = store.commits([m.name for m in MODELS]).where(F.col("run_id") == run_id).collect()
    done = {c.table_name: (c.version, int(c.row_count)) for c in commits if c.table_name in MODEL_BY_NAME}
    status = _run_models(spark, Sources(spark, source_dir), store, run_id, gate, done)
    _mark_run(store, run_id, "finished", gate)
    return status


def refresh_one_model(spark: SparkSession, source_dir: str, warehouse: str, model: str) -> DataFrame:
    """Rebuild one model from its stored inputs, without checks; returns it read back.

    A staging model reads its raw source; any other model reads the current
    stored tables of its inputs, which must exist.  Only that table is replaced.
    """
    store = TableStore(spark, warehouse)
    m = MODEL_BY_NAME[model]
    if m.layer == STAGING:
        sources = Sources(spark, source_dir)
        inputs = {s: sources.table(s) for s in m.inputs}
    else:
        inputs = {i: store.read(i) for i in m.inputs}
    return store.replace(build_model(model, inputs), model)
