"""Spark session setup, partition sizing and checkpointing of intermediate results."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from hourlake.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# An input below this size is read by very few tasks and is cheap to shuffle.
_SMALL_INPUT_BYTES = 32 << 20

# Target rows per task. This many narrow rows can be sorted in a few hundred megabytes.
_TASK_ROWS = 1_000_000

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Build a session with the recommended settings. The library also runs on any other session."""
    builder = SparkSession.builder.appName("hourlake").config(
        map=DEFAULT_SPARK_CONF | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_shuffle_partitions(spark: SparkSession, rows: int) -> int:
    """Estimate the partition count for shuffling arrays that explode into ``rows`` rows.

    The arrays' size in bytes does not reflect the exploded row count.
    """
    return max(spark.sparkContext.defaultParallelism, rows // _TASK_ROWS + 1)


def is_small(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``rows`` is below the small-input threshold."""
    return (
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        < _SMALL_INPUT_BYTES
    )


def repartition_if_small(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all cores before costly parsing; leave a large one as is."""
    num_partitions = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(num_partitions, *keys) if is_small(rows) else rows


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` directory, which all executors must be able to access.

    In local mode it defaults to a temporary directory. On a cluster the setting is required,
    because a temporary directory would be lost along with its node.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="hourlake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/hourlake-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage so that the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stored(
    rows: DataFrame, path: str | None = None, compression: str | None = None
) -> DataFrame:
    """Write ``rows`` as Parquet, by default under the checkpoint directory, and read them back.

    Files provide real size statistics, whereas ``checkpoint`` propagates the plan's estimate. This
    lets Spark identify the small side of a join before shuffling the large one. Loops need it too:
    each iteration's joins square the estimate, which stalls planning after about twenty iterations.
    """
    path = path or new_scratch_path(rows.sparkSession)
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(files.escape_glob(path))
