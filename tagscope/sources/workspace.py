"""Scratch space in shared storage, so that intermediate results survive executor loss."""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tagscope.sources import storage

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_current_scratch_folder: ContextVar[str | None] = ContextVar(
    "scratch folder of the current block", default=None
)
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_single_machine_folder: str | None = None


def set_local_scratch_folder(folder: str | None) -> None:
    """Set the scratch directory for local-mode sessions that have no checkpoint directory configured."""
    global _single_machine_folder
    _single_machine_folder = folder


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    If none is set, fall back to the local scratch directory (local mode only), then to a warehouse subdirectory.
    On a cluster, raise an error if the warehouse is on a local disk, since other nodes could not access it.
    """
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    fallback_dir = storage.qualify_path(
        spark, f"{spark.conf.get('spark.sql.warehouse.dir')}/tagscope-scratch"
    )
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return _single_machine_folder or fallback_dir
    if fallback_dir.startswith("file:"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return fallback_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path in shared storage."""
    return f"{_current_scratch_folder.get() or get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Redirect scratch files to a temporary directory that is deleted on exit.

    DataFrames may read scratch files lazily, so results must be consumed inside the ``with`` block.
    """
    folder = new_scratch_path(spark, "run")
    storage.make_folder(spark, folder)
    token = _current_scratch_folder.set(folder)
    try:
        yield
    finally:
        _current_scratch_folder.reset(token)
        storage.remove_owned_folder(spark, folder)


def materialize(rows: DataFrame, partition_cols: Sequence[str] = ()) -> DataFrame:
    """Write the DataFrame to Parquet in shared storage and read it back, truncating its lineage.

    Downstream reads benefit from column pruning, and the optimizer gets accurate size statistics.
    Filters on ``partition_cols`` also benefit from partition pruning.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path, partitionBy=list(partition_cols) or None)
    table = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[table] = path
    return table


def release_materialized(*tables: DataFrame) -> None:
    """Delete the files backing ``materialize`` results, which must not be read again. Ignore other DataFrames."""
    for table in tables:
        if path := _materialized_paths.pop(table, None):
            storage.remove_owned_folder(table.sparkSession, path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint to shared storage. Unlike ``materialize``, this preserves partitioning and row order."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()
