"""Session settings the jobs rely on, and where they may write scratch data."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# While an intermediate result is written: drop its shuffle files after the
# job, and hand Python workers small batches, so that long texts do not pile up.
_WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def use_utc(spark: SparkSession) -> SparkSession:
    """All store times are UTC instants; dates and months are taken in UTC.

    Also lets a JSON object repeat a key, the last value counting, as request
    bodies may."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


LOCAL_DIR_CONF = "bazaar.local.shared.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be configured (a folder every executor can reach).
    Only a local-mode session without the setting gets a fresh temporary
    folder, remembered in the session for later jobs.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None) or spark.conf.get(LOCAL_DIR_CONF, None)
    if not path:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        path = tempfile.mkdtemp(prefix="bazaar-")
        spark.conf.set(LOCAL_DIR_CONF, path)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh, not yet existing folder for one run of ``job`` under the
    shared folder; the writer that uses it creates it."""
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def materialise(df: DataFrame, job: str = "stage") -> DataFrame:
    """Write an intermediate result to the shared folder and read it back.

    Cuts the lineage (a lost executor re-reads the files instead of
    recomputing the whole plan) and computes the result once, in one job.
    The job's shuffle files go when it ends, since nothing reads them again."""
    spark = df.sparkSession
    path = new_output_dir(spark, job)
    before = {k: spark.conf.get(k) for k in _WRITE_CONF}
    for k, v in _WRITE_CONF.items():
        spark.conf.set(k, v)
    try:
        df.write.parquet(path)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    return spark.read.parquet(path)


# Session settings the jobs are written for.  Adaptive execution re-plans
# joins from runtime sizes (broadcasting a side only when it is measured to
# be small), merges small shuffle partitions and splits skewed join
# partitions - the hot products, buyers and addresses of the shop's data.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(builder: SparkSession.Builder, shuffle_partitions: int | None = None) -> SparkSession.Builder:
    """Apply ``RECOMMENDED_CONF`` to a session builder.  Size
    ``shuffle_partitions`` to the data (about 128-256 MB per partition)."""
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder
