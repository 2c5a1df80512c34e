"""Spark session settings and the shared workspace the jobs write into."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime coalescing,
# skew-join splitting even where it costs another shuffle, broadcast conversion
# from measured sizes), streaming state on disk rather than in memory, UTC so that
# timestamps without zone never shift, and ANSI arithmetic so that a decimal
# overflow raises instead of turning into NULL.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "bazaar",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def workspace_dir(spark: SparkSession) -> str:
    """The shared folder jobs keep their tables, states and checkpoints in.

    It is the folder named by ``spark.checkpoint.dir``, which on a cluster must
    be a shared file system (HDFS, S3, ABFS, ...). A session without that
    setting uses a folder inside its SQL warehouse, which is shared as well.
    """
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not conf_dir:
        conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    active = spark.sparkContext.getCheckpointDir()
    if active:
        # SparkContext.setCheckpointDir adds a random sub-folder; use its parent
        # so that later sessions find the same tables.
        return active.rstrip("/").rsplit("/", 1)[0]
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_workspace"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write below the workspace."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(workspace_dir(spark) + "/_checkpoints")
