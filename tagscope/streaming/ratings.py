"""Streaming jobs for ratings and tags."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tagscope.functions.stats import total
from tagscope.functions.times import utc_date
from tagscope.operators.pairs import PAIR_KEY, is_good_rating, join_pairs, with_lag
from tagscope.operators.ratings import (
    current_ratings,
    merge_current_ratings,
    user_rows_only,
    explode_by_entity,
)
from tagscope.sources import tables
from tagscope.sources.incremental import IncrementalTable, UpsertTable
from tagscope.sources.workspace import materialize, release_materialized
from tagscope.streaming.job import StreamJob, upsert_changes

_ENTITY_KEY = ["is_user", "entity_id"]
# A micro-batch has far fewer pairs than a full table, so the hot key threshold is much lower.
HOT_KEY_PAIRS_PER_BATCH = 500


def _sum_entity_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*_ENTITY_KEY).agg(
        *(F.sum(name).alias(name) for name in ("rows", "good", "rated", "rating_sum"))
    )


def _sum_report_metrics(figures: DataFrame) -> DataFrame:
    return figures.agg(*(total(name).alias(name) for name in figures.columns))


def _compute_metric_contributions(entity_totals: DataFrame, sign: int) -> DataFrame:
    """Compute each user's and movie's contribution to the report metrics. A ``sign`` of -1 retracts it."""
    user_mean = user_rows_only(F.try_divide("rating_sum", "rated"))
    is_user = F.col("is_user").cast("long")
    contributions = {
        "ratings_count": user_rows_only("rows"),
        "films_unique": 1 - is_user,
        "users_unique": is_user,
        "good_rating": user_rows_only("good"),
        "means": user_mean.isNotNull().cast("long"),
        "mean_sum": user_mean,
    }
    return entity_totals.select(
        *((sign * expr).alias(name) for name, expr in contributions.items())
    )


class RatingsReportStream(StreamJob):
    """Maintains per-user and per-movie totals, and publishes the report's rating metrics after each batch.

    Metrics are updated with deltas, so only the users and movies in the batch are re-aggregated.
    """

    input_schemas = (tables.RATINGS_SCHEMA,)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        totals_schema = "is_user boolean, entity_id long, rows long, good long, rated long, rating_sum double"
        metrics_schema = "ratings_count long, films_unique long, users_unique long, good_rating long, means long, mean_sum double"
        self.totals = IncrementalTable(
            spark, f"{folder}/totals", totals_schema, _sum_entity_totals, _ENTITY_KEY
        )
        self.figures = IncrementalTable(
            spark, f"{folder}/figures", metrics_schema, _sum_report_metrics
        )

    def sink(self, ratings: DataFrame) -> DataStreamWriter:
        return ratings.writeStream.foreachBatch(self._publish)

    def _publish(self, ratings: DataFrame, batch_id: int) -> None:
        count_cols = {
            "rows": F.lit(1),
            "good": is_good_rating().cast("long"),
            "rated": F.isnotnull("rating").cast("long"),
        }
        entity_rows = (
            explode_by_entity(ratings)
            .withColumns(count_cols)
            .withColumnRenamed("rating", "rating_sum")
        )
        batch_totals = materialize(_sum_entity_totals(entity_rows))
        prev_totals = _sum_entity_totals(self.totals.rows_of(batch_totals))
        deltas = _compute_metric_contributions(
            _sum_entity_totals(prev_totals.union(batch_totals)), 1
        ).union(_compute_metric_contributions(prev_totals, -1))
        # Write the totals last, so that a retried batch still reads their pre-batch values.
        self.figures.append(_sum_report_metrics(deltas), batch_id)
        self.totals.append(batch_totals, batch_id)
        release_materialized(batch_totals)

    def result(self) -> DataFrame:
        metrics = _sum_report_metrics(self.figures.read()).withColumn(
            "avg_rating", F.try_divide("mean_sum", "means")
        )
        return metrics.drop("means", "mean_sum")


class DailyRatingsStream(StreamJob):
    """Maintains rating counts and the mean rating per UTC day. Late ratings update the row for their event date."""

    input_schemas = (tables.RATINGS_SCHEMA,)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "rating_date date, ratings_count long, good_rating long, mean_rating double"
        )
        self.days = UpsertTable(spark, f"{folder}/days", schema, ["rating_date"])

    def sink(self, ratings: DataFrame) -> DataStreamWriter:
        daily_stats = ratings.groupBy(utc_date("rated_at").alias("rating_date")).agg(
            F.count("*").alias("ratings_count"),
            F.count_if(is_good_rating()).alias("good_rating"),
            F.avg("rating").alias("mean_rating"),
        )
        return upsert_changes(daily_stats, self.days)

    def result(self) -> DataFrame:
        return self.days.read()


class CurrentRatingsStream(StreamJob):
    """Maintains the latest rating per user and movie. An older row arriving late never overwrites a newer one.

    Nearly every row has a unique key, so keyed streaming state would duplicate the table.
    Instead, each batch appends its own latest ratings, and the table's merge function deduplicates them.
    """

    input_schemas = (tables.RATINGS_SCHEMA,)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"{tables.RATINGS_SCHEMA}, first_rated_at long"
        self.current = IncrementalTable(
            spark, f"{folder}/current", schema, merge_current_ratings, PAIR_KEY
        )

    def sink(self, ratings: DataFrame) -> DataStreamWriter:
        return ratings.writeStream.foreachBatch(self._upsert)

    def _upsert(self, ratings: DataFrame, batch_id: int) -> None:
        self.current.append(current_ratings(ratings), batch_id)

    def result(self) -> DataFrame:
        return self.current.read()


class TagLagStream(StreamJob):
    """Joins ratings with tags regardless of arrival order or delay, and writes each pair exactly once.

    A stream-stream join permanently assigns each key to one partition. Instead, each batch is joined with
    the stored rows for its keys, so a key can be spread across tasks whenever it becomes skewed.
    """

    input_schemas = (tables.RATINGS_SCHEMA, tables.TAGS_SCHEMA)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        pairs_schema = (
            f"{tables.TAGS_SCHEMA}, rating double, rated_at long, lag_seconds long"
        )
        self.pairs = IncrementalTable(spark, f"{folder}/pairs", pairs_schema)
        events_schema = f"{tables.RATINGS_SCHEMA}, is_tag boolean, tag string, tagged_at long, batch_id long"
        self._seen = IncrementalTable(
            spark, f"{folder}/seen", events_schema, keys=PAIR_KEY
        )

    def sink(self, ratings: DataFrame, tags: DataFrame) -> DataStreamWriter:
        events = ratings.withColumn("is_tag", F.lit(False)).unionByName(
            tags.withColumn("is_tag", F.lit(True)), True
        )
        return events.writeStream.foreachBatch(self._match)

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        # Store the batch ID with each row, so that a retried batch can distinguish its own rows from earlier ones.
        self._seen.write(
            batch_df.withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id
        )
        new_events = self._seen.written(batch_id)
        is_new = F.col("batch_id").eqNullSafe(batch_id)
        is_tag = F.col("is_tag")
        tag_columns = [*PAIR_KEY, "tag", "tagged_at"]
        rating_columns = [*PAIR_KEY, "rating", "rated_at"]

        new_tags = new_events.filter(is_tag).select(*tag_columns)
        old_tags = (
            self._seen.rows_of(new_events.filter(~is_tag))
            .filter(is_tag & ~is_new)
            .select(*tag_columns)
        )
        # The first batch has no earlier tags to look up.
        old_tags = materialize(old_tags) if batch_id else old_tags.limit(0)
        # Filter out ratings with no matching tag once, before the joins check for skew and match the rest.
        matched_ratings = self._seen.rows_of(new_tags.union(old_tags)).filter(~is_tag)
        # Repartition because the lookup colocates a hot key's ratings, which would leave one file for one task to read.
        ratings = materialize(
            matched_ratings.select(*rating_columns, "batch_id").repartition(
                *rating_columns
            )
        )

        def build_pairs(ratings_df: DataFrame, tags_df: DataFrame) -> DataFrame:
            joined = join_pairs(
                ratings_df.select(*rating_columns),
                tags_df,
                min_tags=1,
                min_pairs=HOT_KEY_PAIRS_PER_BATCH,
            )
            return with_lag(joined)

        self.pairs.append(
            build_pairs(ratings, new_tags).union(
                build_pairs(ratings.filter(is_new), old_tags)
            ),
            batch_id,
        )
        self._seen.compact()
        release_materialized(old_tags, ratings)

    def result(self) -> DataFrame:
        """Return each user's pair count, number of pairs tagged before rating, and mean signed lag."""
        return (
            self.pairs.read()
            .groupBy("user_id")
            .agg(
                F.count("*").alias("pairs"),
                F.count_if(F.col("lag_seconds") < 0).alias("tagged_first"),
                F.avg("lag_seconds").alias("avg_lag"),
            )
        )
