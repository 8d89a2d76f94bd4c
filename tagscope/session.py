"""SparkSession setup for the CLI, and concurrent job execution. Library functions accept any session."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
ARROW_BATCH_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = "4m"


def build_session(
    app_name: str, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master and its resources come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SPARK_CONF, **(extra_conf or {})})
        .getOrCreate()
    )


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the byte size of Arrow batches sent to Python, unless the session already sets a limit.

    Each task holds several off-heap copies of a batch, and by default a batch of large rows can reach 64 MB.
    """
    if spark.conf.get(ARROW_BATCH_CONF_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_CONF_KEY, ARROW_BATCH_BYTES)


def run_concurrently(spark: SparkSession, func: Callable, inputs: Sequence) -> list:
    """Apply ``func`` to a few independent inputs concurrently, so that straggler tasks do not leave cores idle.

    Each thread inherits the caller's job group and scratch directory.
    """
    with ThreadPoolExecutor(len(inputs)) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in inputs
        ]
    return [future.result() for future in futures]
