"""Directory listing and small-file I/O for any Hadoop-compatible file system."""

import uuid
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

# File name prefixes in a Spark output directory: data files, markers and checksums.
_OUTPUT_FILE_PREFIXES = ("part-", "_", ".part-", "._")
_MAX_PARALLEL_RENAMES = 16


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_exists(spark: SparkSession, path: str) -> str:
    """Return ``path``, or raise if it does not exist, so that a missing input is not mistaken for an empty one."""
    if not exists(spark, path):
        raise FileNotFoundError(path)
    return path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark reports it for input files."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM to avoid one Py4J round trip per entry.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.scala.collection.mutable.ArraySeq.make(paths).mkString("\0")
    return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)


def list_scan_paths(scan_df: DataFrame) -> DataFrame:
    """Return the ``path`` of each file in a scan's listing, which Spark builds on the executors for wide trees.

    The paths stay in the JVM, and are normalized to the format used by the ``binaryFile`` source.
    """
    spark = scan_df.sparkSession
    jvm = scan_df.sparkSession._jvm
    uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    uri_dataset = spark._jsparkSession.createDataset(
        uris, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    uri_df = DataFrame(uri_dataset.toDF(), spark)
    uri = F.regexp_replace("value", r"\A([^:/]+):///", "$1:/")
    return uri_df.select(
        F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B"))).alias("path")
    )


def safe_overwrite_writer(df: DataFrame, directory: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, or raise if ``directory`` contains anything other than Spark output."""
    unexpected_names = [
        name
        for name in list_child_names(df.sparkSession, directory)
        if not name.startswith(_OUTPUT_FILE_PREFIXES)
    ]
    if unexpected_names:
        raise FileExistsError(
            f"{directory} holds {unexpected_names[0]}, which is not the output of an earlier run"
        )
    return df.write.mode("overwrite")


def get_folder_size(spark: SparkSession, directory: str) -> dict[str, int]:
    """Return the number of ``files`` and ``bytes`` under a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    summary = fs.getContentSummary(hadoop_path)
    return {"files": summary.getFileCount(), "bytes": summary.getLength()}


def read_small_file(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Write or overwrite a UTF-8 file via a temporary file and rename, so that partial content is never visible."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    target_path = fs.makeQualified(hadoop_path)
    temp_path = hadoop.Path(target_path.getParent(), f"_{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
    _rename_with_overwrite(spark, temp_path, target_path)


def _rename_with_overwrite(spark: SparkSession, source_path, target_path) -> None:
    hadoop = spark._jvm.org.apache.hadoop.fs
    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(
        target_path.toUri(), spark._jsc.hadoopConfiguration()
    )
    context.rename(source_path, target_path, rename_options)


def write_named_files(files: DataFrame, root: str) -> None:
    """Write or overwrite ``<root>/<folder>/<name>`` with each row's ``text`` and a trailing newline.

    Executors write to a hidden temporary directory. As with any Spark output, the files are then committed by rename.
    """
    spark = files.sparkSession
    temp_dir = f"{root}/_{uuid.uuid4().hex}.drafts"
    files.select("folder", "name", "text").write.partitionBy("folder", "name").text(
        temp_dir
    )
    fs, hadoop_temp_dir = resolve_hadoop_path(spark, temp_dir)
    file_statuses = fs.listFiles(hadoop_temp_dir, True)

    def commit_file(temp_path) -> None:
        folder, name = (
            unquote(segment.partition("=")[2])
            for segment in temp_path.toString().split("/")[-3:-1]
        )
        target_path = fs.makeQualified(
            resolve_hadoop_path(spark, f"{root}/{folder}/{name}")[1]
        )
        fs.mkdirs(target_path.getParent())
        _rename_with_overwrite(spark, temp_path, target_path)

    paths = iter(
        lambda: file_statuses.next().getPath() if file_statuses.hasNext() else None,
        None,
    )
    with ThreadPoolExecutor(_MAX_PARALLEL_RENAMES) as pool:
        list(
            pool.map(
                commit_file,
                [path for path in paths if path.getName().startswith("part-")],
            )
        )
    remove_owned_folder(spark, temp_dir)


def publish_folder(spark: SparkSession, temp_dir: str, target_dir: str) -> None:
    """Rename a fully written directory to its final path, which must not already exist."""
    fs, source_path = resolve_hadoop_path(spark, temp_dir)
    _, target_path = resolve_hadoop_path(spark, target_dir)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"cannot publish {temp_dir} as {target_dir}")


def make_folder(spark: SparkSession, directory: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    fs.mkdirs(hadoop_path)


def remove_owned_folder(spark: SparkSession, directory: str) -> None:
    """Recursively delete a directory that the caller named and wrote in this run. Never pass any other path."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    fs.delete(hadoop_path, True)
