"""Readers and writers for CSV files with a header, in a dialect that preserves free text."""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tagscope.functions.csv_lines import null_if_missing, split_fields
from tagscope.functions.text import matches_fully
from tagscope.operators.balance import broadcast_table_if_small
from tagscope.operators.ranking import with_prefix_sum
from tagscope.sources import storage, tables
from tagscope.sources.text_files import read_numbered_lines
from tagscope.sources.workspace import materialize, new_scratch_path

# Embedded quotes are doubled rather than backslash-escaped, and whitespace is not trimmed.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class CsvDataset(NamedTuple):
    """The CSV layout of a table. Free text may contain line breaks, which produce multiline records."""

    name: str
    header: tuple[str, ...]
    schema: str
    has_free_text: bool

    def path(self, directory: str) -> str:
        return f"{directory}/{self.name}.csv"


RATINGS_CSV = CsvDataset(
    "ratings",
    ("userId", "movieId", "rating", "timestamp"),
    tables.RATINGS_SCHEMA,
    False,
)
TAGS_CSV = CsvDataset(
    "tags", ("userId", "movieId", "tag", "timestamp"), tables.TAGS_SCHEMA, True
)
DATASETS = (RATINGS_CSV, TAGS_CSV)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with CSV files that each have a header. Nulls are written as empty cells."""
    storage.safe_overwrite_writer(df, path).options(**CSV_OPTIONS, lineSep="\n").csv(
        path
    )


def read_csv_cells(spark: SparkSession, path: str, num_columns: int) -> DataFrame:
    """Read each record written by ``write_csv`` as a string array ``cells``, for tables with dynamic column names."""
    columns = [f"cell_{index}" for index in range(num_columns)]
    schema = StructType([StructField(name, StringType()) for name in columns])
    records = (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS, multiLine=True, lineSep="\n")
        .csv(path)
    )
    return records.select(F.array(*columns).alias("cells"))


def write_dataset(df: DataFrame, dataset: CsvDataset, directory: str) -> None:
    columns = StructType.fromDDL(dataset.schema).names
    write_csv(df.select(*columns).toDF(*dataset.header), dataset.path(directory))


def _has_unbalanced_quotes() -> Column:
    line = F.col("line_text")
    return (F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))) % 2 == 1


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read multiline CSV files as one row per ``record``, keeping each file splittable across tasks.

    Spark's multiline reader uses a single task per file, so the input is read as lines instead. Lines with
    an odd number of quotes alternately open and close a multiline record, and only the lines of those records
    are shuffled. An unclosed quote, or an unpaired quote inside an unquoted field, fails the read.
    """
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).toDF(
        "line_text"
    )
    if not lines.filter(_has_unbalanced_quotes()).count():
        return lines.toDF("record")
    lines = read_numbered_lines(spark, path, per_file=True)
    join_keys = ["file_path", "line_no"]
    boundaries = with_prefix_sum(
        lines.filter(_has_unbalanced_quotes()).select(*join_keys),
        ["file_path"],
        ["line_no"],
        F.lit(1),
        "turn",
    )
    spans = boundaries.groupBy(
        "file_path", F.floor(F.col("turn") / 2).alias("span")
    ).agg(F.sequence(F.min("line_no"), F.max("line_no")).alias("line_nos"))
    span_lookup = broadcast_table_if_small(
        materialize(
            spans.select("file_path", "span", F.explode("line_nos").alias("line_no"))
        )
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))[
        "line_text"
    ]
    multiline_records = (
        lines.join(span_lookup, join_keys)
        .groupBy("file_path", "span")
        .agg(F.array_join(sorted_lines, "\n").alias("record"))
    )
    record = F.col("record")
    quote_error = F.raise_error(
        F.concat("file_path", F.lit(": stray quote in "), F.left(record, F.lit(200)))
    )
    validated = multiline_records.select(
        F.when(
            split_fields(_strip_carriage_returns(record)).isNull(), quote_error
        ).otherwise(record)
    )
    return (
        lines.join(span_lookup, join_keys, "left_anti")
        .select("line_text")
        .union(validated)
        .toDF("record")
    )


def _strip_carriage_returns(record: Column) -> Column:
    return F.rtrim(record, F.lit("\r"))


def _read_data_records(
    spark: SparkSession, dataset: CsvDataset, path: str
) -> DataFrame:
    """Read records, skipping blank lines and the expected header. Any other header is kept and fails type checks."""
    header_pattern = ",".join(f'"?{name}"?' for name in dataset.header)
    records = read_records(spark, path).filter(
        ~matches_fully(F.col("record"), f"(?i:{header_pattern})?\r*")
    )
    return records.select(_strip_carriage_returns(F.col("record")).alias("record"))


def _parse_records(records: DataFrame, schema: StructType) -> DataFrame:
    options = {
        name: str(value) for name, value in CSV_OPTIONS.items() if name != "header"
    } | {"mode": "FAILFAST"}
    # Wrapping from_csv in a generator parses each record once, however many filters reference its fields.
    return records.select(
        F.inline_outer(F.array(F.from_csv("record", schema.toDDL(), options)))
    )


def read_dataset(
    spark: SparkSession,
    dataset: CsvDataset,
    directory: str,
    missing_tokens: Collection[str] = (),
) -> DataFrame:
    """Read a CSV dataset with its declared schema, renaming header columns to the table's column names.

    Empty cells and ``missing_tokens`` become null. A mismatched header or any other value that
    cannot be cast to its type fails the read instead of being silently dropped.
    """
    declared_schema = StructType.fromDDL(dataset.schema)
    string_schema = StructType(
        [StructField(name, StringType()) for name in dataset.header]
    )
    path = storage.require_exists(spark, dataset.path(directory))
    if dataset.has_free_text:
        raw_df = _parse_records(_read_data_records(spark, dataset, path), string_schema)
    else:
        raw_df = (
            spark.read.schema(string_schema)
            .options(**CSV_OPTIONS)
            .csv(path, mode="FAILFAST", enforceSchema=False)
        )

    def cast_or_fail(name: str, field: StructField):
        cell = null_if_missing(F.col(name), missing_tokens)
        cast_error = F.raise_error(
            F.concat(F.lit(f"{dataset.name}: bad {name} "), cell)
        )
        return F.coalesce(
            cell.try_cast(field.dataType), F.when(cell.isNotNull(), cast_error)
        ).alias(field.name)

    return raw_df.select(*map(cast_or_fail, dataset.header, declared_schema))


def read_dataset_inferred(
    spark: SparkSession, dataset: CsvDataset, directory: str
) -> DataFrame:
    """Read a CSV dataset with a schema inferred from all values, using the table's column names.

    IDs and timestamps must be inferred as integers, and are widened to 64 bits. Free text stays a string
    even if every value looks like a number or a date, so that ``042`` keeps its leading zero.
    """
    path = storage.require_exists(spark, dataset.path(directory))
    records = _read_data_records(spark, dataset, path)
    # Spark infers schemas only from files. Writing one record per line keeps those files splittable.
    scratch_path = new_scratch_path(spark, "records")
    records.select(F.regexp_replace("record", "[\r\n]", " ")).write.text(scratch_path)
    # An all-null record does not affect the inferred types, and defines the columns even for empty input.
    storage.write_small_file(
        spark, f"{scratch_path}/columns.txt", "," * (len(dataset.header) - 1)
    )
    inferred_df = (
        spark.read.options(**CSV_OPTIONS, inferSchema=True)
        .csv(scratch_path, header=False)
        .toDF(*dataset.header)
    )
    declared_schema = StructType.fromDDL(dataset.schema)
    schema = StructType()
    for inferred, expected in zip(inferred_df.schema, declared_schema, strict=True):
        expects_integer = expected.dataType == LongType()
        if (
            expects_integer
            and not isinstance(inferred.dataType, IntegralType)
            and not records.isEmpty()
        ):
            raise ValueError(
                f"{path}: {inferred.name} holds {inferred.dataType.simpleString()}, not integers"
            )
        use_declared_type = expects_integer or expected.dataType == StringType()
        schema.add(
            inferred.name, expected.dataType if use_declared_type else inferred.dataType
        )
    return _parse_records(records, schema).toDF(*declared_schema.names)
