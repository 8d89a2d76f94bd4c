"""Read a directory tree of result files with the schema of the ``result_files`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagscope.operators.results import RESULT_SUFFIX
from tagscope.sources import storage

TREE_FORMAT = "binaryFile"
TREE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
RESULT_FILE_GLOB = f"*{RESULT_SUFFIX}"


def to_result_files(files: DataFrame, root: str) -> DataFrame:
    """Convert binary file rows to ``file_path`` and ``body``, with paths prefixed by ``root`` as it was passed in."""
    relative_path = F.substr(
        "path", F.lit(len(storage.qualify_path(files.sparkSession, root)) + 1)
    )
    file_path = F.concat(F.lit(root.rstrip("/")), relative_path)
    return files.select(
        file_path.alias("file_path"), F.col("content").cast("string").alias("body")
    )


def read_result_tree(spark: SparkSession, root: str) -> DataFrame:
    """Read all result files recursively. As usual in Spark, names that start with ``_`` or ``.`` are ignored."""
    files = _scan(spark, root)
    return to_result_files(files.unionByName(_list_skipped_files(files)), root)


def read_empty_files(spark: SparkSession, root: str) -> DataFrame:
    """Return the zero-byte result files, which crashed runs often leave behind. No file is opened."""
    return to_result_files(_list_skipped_files(_scan(spark, root)), root)


def _scan(spark: SparkSession, root: str) -> DataFrame:
    options = {"recursiveFileLookup": True, "pathGlobFilter": RESULT_FILE_GLOB}
    return spark.read.load(
        storage.require_exists(spark, root), TREE_FORMAT, **options
    ).select("path", "content")


def _list_skipped_files(files: DataFrame) -> DataFrame:
    """Return the empty files, which a scan skips but still includes in its file listing."""
    return (
        storage.list_scan_paths(files)
        .join(files, "path", "left_anti")
        .withColumn("content", F.lit(b""))
    )
