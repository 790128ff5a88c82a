"""Session settings the jobs are tuned for.

On a cluster the platform's session is used as it is; these settings are the
ones the jobs assume and are applied by ``configure``: adaptive execution
(runtime join strategy, partition coalescing, skew-join splitting), UTC as
the session zone, and Arrow for the few pandas UDFs.  Given the input size,
``configure`` also sizes scan splits and shuffle partitions for it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


# Partition sizing for cluster runs: scan splits and post-shuffle partitions of
# about 256 MiB, which fit comfortably in an executor core's share of memory.
PARTITION_BYTES = 256 << 20
CLUSTER = {
    "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(PARTITION_BYTES),
}


def shuffle_partitions_for(input_bytes: int, lo: int = 200) -> int:
    """Initial shuffle partitions for ``input_bytes`` of input: one per ``PARTITION_BYTES``, ``lo`` at least.

    Adaptive execution coalesces the partitions a stage does not need, so the
    initial number only has to be large enough for the biggest shuffle.
    """
    return max(lo, -(-int(input_bytes) // PARTITION_BYTES))


def configure(spark: SparkSession, input_bytes: int | None = None) -> SparkSession:
    """Apply the recommended settings; with ``input_bytes``, also size partitions for that input."""
    for k, v in RECOMMENDED.items():
        spark.conf.set(k, v)
    if input_bytes is not None:
        for k, v in CLUSTER.items():
            spark.conf.set(k, v)
        n = str(shuffle_partitions_for(input_bytes))
        spark.conf.set("spark.sql.shuffle.partitions", n)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", n)
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which the driver and every executor can reach.

    ``spark.checkpoint.dir`` names it on a cluster.  A session without one gets a
    folder beside its warehouse, which is shared for the same reason.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        own = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or own)
    return context.getCheckpointDir()


def new_shared_path(spark: SparkSession, name: str) -> str:
    """A path inside the shared folder that nothing uses yet."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def local_session(cpus: int = 8, shuffle_partitions: int = 8, app: str = "plantilla") -> SparkSession:
    """A local session for development and tests (no web UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cpus}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for k, v in RECOMMENDED.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
