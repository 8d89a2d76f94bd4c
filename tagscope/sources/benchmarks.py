"""Reader that combines the open-ended and multiple-choice benchmarks into one table of items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagscope.functions.answers import CHOICE, OPEN_QA
from tagscope.sources.tables import read_table


def read_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the items of both tasks, labeled by ``task_name``. ``choices`` is null only for open-ended questions."""
    common_columns = ["item_id", "image_id", "question", "answer"]
    open_items = read_table(spark, data_dir, "open_items").select(
        F.lit(OPEN_QA).alias("task_name"), *common_columns
    )
    choice_items = read_table(spark, data_dir, "choice_items").select(
        F.lit(CHOICE).alias("task_name"),
        *common_columns,
        F.coalesce("choices", F.array()).alias("choices")
    )
    return open_items.unionByName(choice_items, allowMissingColumns=True)
