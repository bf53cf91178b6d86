"""Session settings for running the jobs.

At cluster scale the defaults that matter are AQE (coalescing and skew-join
handling), shuffle partitions sized to the data (about 128-256 MB each) and
128 MB file splits.
"""

from __future__ import annotations

def cluster_defaults() -> dict[str, str]:
    """Settings recommended for large runs (apply at session build time)."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 << 20),
        "spark.sql.files.maxPartitionBytes": str(128 << 20),
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
