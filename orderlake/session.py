"""Session settings, the shared scratch directory and helpers for jobs with multiple outputs."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from orderlake.sources.files import Location

# These two options affect the data that jobs read and write. Opening a store sets them if unset.
REQUIRED_DEFAULTS = {
    # Spark's default, INT96, has no min/max statistics, which prevents data skipping by time.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A JSON object with duplicate keys is still valid; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Performance tuning, applied only by ``build_session``.
TUNING_DEFAULTS = {
    # Split a hot join key even if the next operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Hot keys compress well, so their size is underestimated. Lower the skew thresholds.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    # Let AQE split skewed partitions and coalesce small ones in cached plans too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Cached rows are short-lived and mostly unique ids: compressing them doubles the cost.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # The JVM does not JIT-compile larger methods, so wide JSON stages run faster when split up.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Keep several years of daily sketches in memory before falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
}

# Additional settings for sessions that the library starts itself.
STARTUP_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # A micro-batch generates more than the default 100 classes and would recompile them every time.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("orderlake")
    if master:
        builder = builder.master(master)
    spark = builder.config(map=STARTUP_DEFAULTS | (settings or {})).getOrCreate()
    return apply_defaults(spark, REQUIRED_DEFAULTS | TUNING_DEFAULTS)


def apply_defaults(spark: SparkSession, defaults: dict[str, str]) -> SparkSession:
    """Set runtime options without overriding those set by the user."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@cache
def _create_local_scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="orderlake-")


def get_shared_scratch_dir(spark: SparkSession) -> str:
    """The scratch folder that all executors can reach: ``spark.checkpoint.dir``.

    Only a session that runs on one machine may leave it unset.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _create_local_scratch_dir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_shared_scratch_dir(spark)}/orderlake-{uuid.uuid4().hex}"


def checkpoint_to_parquet(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared scratch directory so executor loss cannot change them.

    The Parquet files also give Spark size statistics for planning downstream joins.
    """
    spark = rows.sparkSession
    location = (
        Location(spark, get_shared_scratch_dir(spark)).temporary("orderlake-") / "rows"
    )
    rows.write.parquet(location.path)
    return spark.read.schema(rows.schema).parquet(location.path)


@contextmanager
def at_most_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Cap the session's shuffle partitions at ``count`` for the duration of the block."""
    key = "spark.sql.shuffle.partitions"
    original_count = spark.conf.get(key)
    spark.conf.set(key, min(int(original_count), count))
    try:
        yield
    finally:
        spark.conf.set(key, original_count)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` for the duration of the block. Lost partitions are recomputed."""
    rows = rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently to improve cluster utilization.

    Waits for all of them, then returns their results or raises the first failure.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
