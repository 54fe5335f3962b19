"""Spark session configuration and the shared checkpoint directory for intermediate data."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SESSION_SETTINGS = {
    # AQE skips skew join optimization when the next operator could reuse the join's partitioning.
    # That is common after joins on `shop_id`, where one shop can account for much of a table.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A sales row compresses to a few bytes, so even files below Spark's 4 MB default are worth splitting.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A job runs dozens of stages, and a stream runs them again for each micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression takes longer than building the plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    # Otherwise Spark renders the full plan after every stage, even though the UI is disabled.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession for the jobs. If `master` is omitted, `spark-submit` sets it."""
    builder = SparkSession.builder.appName("tillbook").config(
        map=SESSION_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single process."""
    return spark.sparkContext.master.split("[")[0] == "local"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session can do without one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir():
        if not (configured_dir or is_local(spark)):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tillbook-"))
    return configured_dir or sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path accessible to all executors."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/tillbook-{purpose}-{uuid.uuid4().hex}"


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, truncating its lineage."""
    _get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
