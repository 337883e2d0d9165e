"""Session helpers: time zone, shared work folders and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Lookups at or below this many rows are broadcast (tens of MB at most); larger
# ones are joined by shuffle. The fixed lookups hold a few thousand rows.
BROADCAST_ROW_LIMIT = 500_000


def use_utc(spark: SparkSession) -> None:
    """Feed times are zone-less UTC values; parse and render them in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def recommended_conf(shuffle_partitions: int = 200) -> dict[str, str]:
    """Settings for large runs: adaptive execution with skew splitting.

    ``shuffle_partitions`` is the starting partition count of every shuffle;
    adaptive execution coalesces it down to partitions near the advisory size,
    so on a large cluster set it high (e.g. shuffled bytes / 256 MB of the
    largest shuffle, which is the hand-off log's range partitioning).
    """
    return {
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(shuffle_partitions),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.parquet.filterPushdown": "true",
        # Per-case streaming state can be large: keep it in RocksDB, not the JVM heap.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def build_session(master: str | None = None, app_name: str = "brasa", shuffle_partitions: int = 200,
                  **extra: str) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**recommended_conf(shuffle_partitions), **extra}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for work tables: spark.checkpoint.dir.

    When the session names none, the warehouse folder is used, which on a
    cluster also lives on shared storage.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` when it names none."""
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        return current
    spark.sparkContext.setCheckpointDir(fallback)
    spark.conf.set("spark.checkpoint.dir", fallback)
    return fallback


def fresh_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one run's tables."""
    return f"{shared_dir(spark)}/brasa-{label}-{uuid.uuid4().hex[:12]}"


def broadcast_checked(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast a lookup only after checking its size; otherwise join by shuffle.

    The lookup is cached while it is counted, so the broadcast reuses the
    rows instead of computing them again.
    """
    small = df.persist(StorageLevel.MEMORY_AND_DISK)
    if small.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(small)
    small.unpersist()
    return df


def read_if_written(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet table at ``path``, empty if nothing was ever written there.

    Any other failure to read is raised: a table that cannot be reached for a
    moment must not pass for an empty one.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def spread(df: DataFrame) -> DataFrame:
    """Give CPU-heavy narrow work at least one task per core.

    Large inputs already come in many splits and pass through unchanged; a
    small input stored as a single block is redistributed round-robin.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


def ensure_checkpointing(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable: keep the session's folder, else use the shared one."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/brasa-checkpoints")
