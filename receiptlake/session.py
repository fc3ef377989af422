"""Spark session settings the jobs rely on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Settings every job needs, whatever the cluster sets: for correct results, and to parse documents at full speed.
REQUIRED_CONF = {
    # A JSON key given twice keeps its last value instead of failing the parse.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Receipt tables get a bucket per 256 MB, however large they are.
    "spark.sql.sources.bucketing.maxBuckets": str(1 << 24),
    # HotSpot never compiles a method of more than 8000 bytes, and the normalisers' rules
    # make larger ones when Spark puts a whole stage into one method.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# Settings recommended for throughput; applied only by ``build_session``.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (ids already seen) kept in RocksDB rather than on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the loaders need to an existing session."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "receiptlake", **conf: str) -> SparkSession:
    """Create or reuse a session with the required and recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **REQUIRED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return prepare(builder.getOrCreate())


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``, if the cluster sets one."""
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    return value or None


def storage_root(spark: SparkSession) -> str:
    """Shared folder for tables the jobs write: the checkpoint folder, else the warehouse.

    On a cluster the warehouse must not be a local folder, as every machine
    would write to its own.
    """
    root = checkpoint_root(spark) or spark.conf.get("spark.sql.warehouse.dir")
    if not checkpoint_root(spark) and root.startswith("file:") and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines share: the warehouse is a local one")
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read from there.

    For tables that are built up step by step: losing an executor costs reading
    the files again, not the steps behind them.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(f"{storage_root(df.sparkSession)}/checkpoints")
    return df.checkpoint()
