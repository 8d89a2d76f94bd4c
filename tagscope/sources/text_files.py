"""Read and write UTF-8 text files, including word counts as unquoted ``word<TAB>count`` lines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagscope.sources import storage
from tagscope.sources.workspace import materialize

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# The lower 33 bits of monotonically_increasing_id() hold the row index within the partition.
_PARTITION_ROW_MASK = (1 << 33) - 1


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``file_path`` and ``line_text`` from a file, or recursively from all files in a directory."""
    lines = spark.read.text(
        storage.require_exists(spark, path), recursiveFileLookup=True
    )
    return lines.select("_metadata.file_path", F.col("value").alias("line_text"))


def read_numbered_lines(
    spark: SparkSession, path: str, per_file: bool = False
) -> DataFrame:
    """Read ``file_path``, ``line_no`` and ``line_text``, using LF as the only line separator.

    Line numbers start at 1 and continue across files in name order, or restart per file if ``per_file`` is set.
    Each file split is numbered independently; only one row per split is sorted to compute the split offsets.
    """
    split_key = ["file_path", "file_block_start"]
    raw_df = spark.read.text(
        storage.require_exists(spark, path), lineSep="\n", recursiveFileLookup=True
    )
    lines = materialize(
        raw_df.select(
            *(f"_metadata.{field}" for field in split_key),
            F.monotonically_increasing_id().alias("id"),
            "value",
        )
    )
    split_stats = lines.groupBy(*split_key).agg(
        F.count("*").alias("lines"), F.max("id").alias("last_id")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy(["file_path"] if per_file else []).orderBy(*split_key)
    )
    offsets = split_stats.select(
        *split_key, (last_line_no - F.col("last_id")).alias("shift")
    )
    return lines.join(offsets, split_key).select(
        "file_path",
        (F.col("id") + F.col("shift")).alias("line_no"),
        F.col("value").alias("line_text"),
    )


def write_lines(lines: DataFrame, path: str) -> None:
    """Overwrite ``path`` with one text file of ``line_text`` per partition.

    Readers strip a leading U+FEFF as a byte order mark (BOM). If a file's first line starts with
    that character, an extra BOM is prepended to preserve it.
    """
    line = F.col("line_text")
    is_first_line = F.monotonically_increasing_id().bitwiseAND(_PARTITION_ROW_MASK) == 0
    with_bom = F.when(
        is_first_line & line.startswith(BYTE_ORDER_MARK),
        F.concat(F.lit(BYTE_ORDER_MARK), line),
    )
    storage.safe_overwrite_writer(lines.select(with_bom.otherwise(line)), path).option(
        "maxRecordsPerFile", 0
    ).text(path)


def write_counts(counts: DataFrame, path: str) -> None:
    """Overwrite ``path`` with word counts, globally sorted by word in UTF-8 byte order across the part files."""
    line = F.concat_ws("\t", "word", "occurrences")
    write_lines(counts.orderBy("word").select(line.alias("line_text")), path)


def parse_counts(lines: DataFrame) -> DataFrame:
    """Parse tab-separated ``line_text`` into ``word`` and ``occurrences`` columns."""
    return lines.withColumns(
        {
            "word": F.substring_index("line_text", "\t", 1),
            "occurrences": F.substring_index("line_text", "\t", -1).cast("long"),
        }
    ).drop("line_text")


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read word counts from all files under ``path``. Raise an error if the path does not exist."""
    return parse_counts(read_lines(spark, path).select("line_text"))
