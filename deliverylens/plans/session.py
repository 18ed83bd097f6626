"""Session settings sized for the cluster that runs the jobs.

The jobs take the caller's session and never change its settings.  This
helper only suggests values; pass them to the session builder or to
``spark-submit --conf``.
"""

from __future__ import annotations


def recommended_conf(total_cores: int, input_bytes: int | None = None) -> dict[str, str]:
    """Settings for ``total_cores`` executor cores reading about ``input_bytes``.

    * Adaptive execution re-plans joins from measured sizes (broadcasting only
      sides under the threshold), coalesces small shuffle partitions and splits
      skewed ones, e.g. a shared guest account or NULL driver IDs.
    * Shuffle partitions start at about three per core, or one per 256 MB of
      input when that is larger; adaptive execution coalesces them down.
    * Scan splits of 256 MB keep tasks few on large inputs while fitting in
      executor memory.
    * Streaming state lives in RocksDB, so per-order state can exceed memory.
    """
    partitions = 3 * total_cores
    if input_bytes:
        partitions = max(partitions, input_bytes // (256 * 1024 * 1024))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.shuffle.partitions": str(int(partitions)),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
