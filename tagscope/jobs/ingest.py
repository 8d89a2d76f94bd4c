"""Idempotent ingestion of incoming CSV lines into persistent tables."""

from collections.abc import Collection
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagscope.functions.csv_lines import MISSING_TOKENS
from tagscope.operators.deliveries import (
    accepted_ratings,
    accepted_tags,
    filter_by_file_name,
    rejected_ratings,
    rejected_tags,
)
from tagscope.operators.pairs import PAIR_KEY
from tagscope.operators.ratings import current_ratings
from tagscope.sources import tables
from tagscope.sources.incremental import (
    IncrementalTable,
    Transform,
    UpsertTable,
    load_new_files,
)
from tagscope.sources.workspace import materialize, release_materialized

TAG_COLUMNS = [*PAIR_KEY, "tag", "tagged_at"]


class IngestResult(NamedTuple):
    """Contents of the accepted table (typed rows) and the quarantine table (raw lines with a ``reason``)."""

    accepted: DataFrame
    quarantined: DataFrame


def _ingest_lines(
    lines: DataFrame,
    accept_fn: Transform,
    reject_fn: Transform,
    schema: str,
    folder: str,
) -> IngestResult:
    spark = lines.sparkSession
    accepted_table = IncrementalTable(
        spark, f"{folder}/accepted", f"file_path string, line_no long, {schema}"
    )
    quarantine_table = IncrementalTable(
        spark, f"{folder}/quarantine", f"{tables.FILE_LINES_SCHEMA}, reason string"
    )
    load_new_files(
        lines,
        f"{folder}/loaded_files",
        {accepted_table: accept_fn, quarantine_table: reject_fn},
    )
    return IngestResult(accepted_table.read(), quarantine_table.read())


def ingest_ratings(lines: DataFrame, folder: str) -> IngestResult:
    """Ingest lines from ``ratings.csv`` files that have not yet been loaded into ``folder``."""
    return _ingest_lines(
        filter_by_file_name(lines, "ratings.csv"),
        accepted_ratings,
        rejected_ratings,
        tables.RATINGS_SCHEMA,
        folder,
    )


def ingest_tags(
    lines: DataFrame, folder: str, missing_tokens: Collection[str] = MISSING_TOKENS
) -> IngestResult:
    """Ingest lines from ``tags.csv`` files that have not yet been loaded into ``folder``."""
    accept_fn = partial(accepted_tags, missing_tokens=missing_tokens)
    return _ingest_lines(
        filter_by_file_name(lines, "tags.csv"),
        accept_fn,
        rejected_tags,
        tables.TAGS_SCHEMA,
        folder,
    )


class CurrentRatings:
    """Table of the latest rating for each user and movie.

    ``outcome`` is ``inserted``, ``updated`` or ``unchanged``, relative to the initial snapshot.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = UpsertTable(
            spark, path, f"{tables.RATINGS_SCHEMA}, outcome string", PAIR_KEY
        )

    def start_from(self, ratings: DataFrame) -> None:
        latest_df = current_ratings(ratings).drop("first_rated_at")
        self.table.replace(latest_df.withColumn("outcome", F.lit("unchanged")))

    def merge(self, lines: DataFrame) -> None:
        """Upsert incoming ratings that have a new key or are newer than the stored rating."""
        version = F.struct("rated_at", "rating")
        incoming_df = materialize(
            current_ratings(accepted_ratings(filter_by_file_name(lines, "ratings.csv")))
        )
        # Semi-join on the incoming keys first to avoid shuffling the full table when the batch is small.
        existing_df = self.table.read().join(incoming_df, PAIR_KEY, "left_semi")
        joined_df = incoming_df.join(
            existing_df.select(*PAIR_KEY, version.alias("stored"), "outcome"),
            PAIR_KEY,
            "left",
        )
        outcome = F.when(F.col("outcome") != "inserted", "updated").otherwise(
            "inserted"
        )
        upserts_df = joined_df.filter(
            F.col("stored").isNull() | (version > F.col("stored"))
        )
        self.table.append_any(
            upserts_df.select(*PAIR_KEY, "rating", "rated_at", outcome.alias("outcome"))
        )
        release_materialized(incoming_df)


class StoredTags:
    """Table of deduplicated tags. ``origin`` is ``stored`` for rows in the initial snapshot, otherwise ``delivered``."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = IncrementalTable(
            spark, path, f"{tables.TAGS_SCHEMA}, origin string"
        )

    def start_from(self, tags: DataFrame) -> None:
        self.table.replace(self._distinct(tags, "stored"))

    def merge(self, lines: DataFrame) -> None:
        """Append incoming tags that are not already in the table. Values such as ``NA`` are kept as literal text."""
        parsed_df = accepted_tags(
            filter_by_file_name(lines, "tags.csv"), missing_tokens=()
        )
        incoming_df = materialize(self._distinct(parsed_df, "delivered"))
        duplicates_df = self.table.read().join(incoming_df, TAG_COLUMNS, "left_semi")
        self.table.append_any(incoming_df.join(duplicates_df, TAG_COLUMNS, "left_anti"))
        release_materialized(incoming_df)

    @staticmethod
    def _distinct(tags: DataFrame, origin: str) -> DataFrame:
        return (
            tags.filter(F.col("tag") != "")
            .select(*TAG_COLUMNS)
            .distinct()
            .withColumn("origin", F.lit(origin))
        )
