"""Helpers that keep partitions balanced when the data is skewed toward a hot key."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

MAX_BROADCAST_ROWS = 100_000
ROWS_PER_CHUNK = 100_000


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_scan(scan_df: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files across all cores before costly per-row work. Other scans are unchanged."""
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    is_small_scan = (
        scan_df.rdd.getNumPartitions() <= num_cores
        and len(scan_df.inputFiles()) < num_cores
    )
    return scan_df.repartition(num_cores) if is_small_scan else scan_df


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Eagerly collect a narrow DataFrame and add a broadcast hint if it has at most ``max_rows`` rows.

    A larger DataFrame is returned unchanged, and joins with it shuffle as usual.
    """
    head = rows.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows:
        return rows
    return F.broadcast(rows.sparkSession.createDataFrame(head, rows.schema))


def broadcast_table_if_small(
    table: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Count a narrow, materialized table and add a broadcast hint if it has at most ``max_rows`` rows."""
    return F.broadcast(table) if table.count() <= max_rows else table


def join_totals(
    rows: DataFrame, totals: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate with one row per key, allowing hot keys to be split across tasks.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a
    shuffle. A plain join would reuse the aggregate's partitioning and send all rows of a key to one
    task. A null-safe join hashes different expressions, which forces a separate shuffle of the
    aggregate. It also matches null keys, consistent with ``groupBy``.
    """
    key_aliases = {key: f"_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(totals.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def repeat_rows(
    rows: DataFrame, count_col: str, index_col: str, chunk: int = ROWS_PER_CHUNK
) -> DataFrame:
    """Repeat each row ``count_col`` times (must be at least 1), numbering the copies from 1 in ``index_col``.

    Rows with a count above ``chunk`` are first split into chunks and repartitioned across all tasks.
    """
    count = F.col(count_col)
    low_count_df = rows.filter(count <= chunk).withColumn(
        "_first", F.lit(1).cast("long")
    )
    high_count_df = rows.filter(count > chunk).withColumn(
        "_first", F.explode(F.sequence(F.lit(1), count, F.lit(chunk)))
    )
    chunks_df = low_count_df.unionByName(
        high_count_df.repartition(get_shuffle_partitions(rows))
    )
    indices = F.sequence("_first", F.least(count, F.col("_first") + (chunk - 1)))
    return chunks_df.withColumn(index_col, F.explode(indices)).drop("_first")


def count_copies(
    rows: DataFrame, tasks: int, together: Column | None = None
) -> DataFrame:
    """Return each distinct row with its ``count`` and ``share``, its partition id out of ``tasks`` partitions.

    A plain ``groupBy`` holds a whole input split in memory for partial aggregation before the shuffle.
    Pre-aggregating within each batch is enough to keep a heavily duplicated row from overloading a task.

    Rows with the same ``together`` value are co-located. Rows where it is null are spread across all partitions.
    """
    columns = rows.columns
    partition_key = F.hash(*columns)
    if together is not None:
        partition_key = F.when(together.isNotNull(), F.hash(together)).otherwise(
            partition_key
        )

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_counts = (
                pa.table(batch)
                .group_by(columns, use_threads=False)
                .aggregate([([], "count_all")])
            )
            yield from batch_counts.select([*columns, "count_all"]).to_batches()

    partial_counts_df = rows.mapInArrow(
        pre_aggregate, StructType([*rows.schema, StructField("count_all", LongType())])
    )
    partitioned_df = partial_counts_df.withColumn(
        "share", F.pmod(partition_key, F.lit(tasks))
    ).repartitionById(tasks, "share")
    # A sort uses less memory than a groupBy. Sorting by share first would be slow, as it is constant within a partition.
    window = Window.partitionBy(columns[0], "share", *columns[1:]).orderBy("count_all")
    count = F.sum("count_all").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    numbered_df = partitioned_df.select(
        "share",
        *columns,
        count.alias("count"),
        F.row_number().over(window).alias("_place"),
    )
    return numbered_df.filter(F.col("_place") == 1).drop("_place")


def number_duplicates(rows: DataFrame, chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Add ``copy_no``, which numbers identical rows from 1 to give every row a stable key.

    Duplicates are counted and then regenerated, since a window would sort them all in one task. Rows
    are grouped as a single struct: grouping by individual columns would reuse the partitioning of an
    upstream join and prevent that join's hot keys from being split.
    """
    counts_df = rows.groupBy(F.struct(*rows.columns).alias("row")).count()
    return repeat_rows(counts_df, "count", "copy_no", chunk).select("row.*", "copy_no")
