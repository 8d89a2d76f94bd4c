"""The ratings report: its figures and their rendering as text."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagscope.functions.stats import root, total, zero_if_null
from tagscope.functions.times import month_label, utc_month
from tagscope.operators import scheduler_logs
from tagscope.operators.balance import join_totals
from tagscope.operators.pairs import PAIR_KEY, is_good_rating
from tagscope.operators.ratings import user_rows_only, explode_by_entity
from tagscope.operators.scoring import Scorer

# The job group under which applications count the two input tables.
COUNTING_JOB_GROUP = "count_ratings_tags"

# The report's lines in order, each as its labels and the figures behind them. The last label is
# the established one, although its figure is not divided by the number of pairs.
REPORT_LAYOUT = (
    {"ratingsCount": "ratings_count", "tagsCount": "tags_count"},
    {"stages": "stages", "tasks": "tasks"},
    {"filmsUnique": "films_unique", "usersUnique": "users_unique"},
    {"goodRating": "good_rating"},
    {"timeDifference": "time_difference"},
    {"avgRating": "avg_rating"},
    {"rmse": "root_sum_squared_error"},
)

_SECONDS_DECIMAL_TYPE = "decimal(19,0)"


def compute_entity_totals(ratings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows, good ratings and the mean rating of each user and each movie. Works on streams too."""
    return (
        explode_by_entity(ratings)
        .groupBy(*by, "is_user", "entity_id")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(is_good_rating()).alias("good"),
            F.avg("rating").alias("mean"),
        )
    )


def compute_rating_metrics(entities: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The figures that need only ratings, from ``entity_totals``. Each user weighs the same in the mean."""
    return entities.groupBy(*by).agg(
        total(user_rows_only("rows")).alias("ratings_count"),
        F.count_if(~F.col("is_user")).alias("films_unique"),
        F.count_if("is_user").alias("users_unique"),
        total(user_rows_only("good")).alias("good_rating"),
        F.avg(user_rows_only("mean")).alias("avg_rating"),
    )


def compute_pair_metrics(
    ratings: DataFrame,
    tags: DataFrame,
    model: Scorer | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """``pairs``, their mean signed lag ``time_difference`` and, given a model, its error on them.

    No pair is ever formed. The tags shrink to counts and sums per user and movie, and from these
    each rating gets its share of the sums over pairs. ``by`` names rating columns.
    """
    prediction = F.col("prediction")
    rating = F.col("rating")
    # Decimals keep sums of times exact far beyond the range of 64 bits.
    tag_sums = [
        F.count("*").alias("tags"),
        F.sum(F.col("tagged_at").cast(_SECONDS_DECIMAL_TYPE)).alias("tag_seconds"),
    ]
    lag = F.sum(
        F.col("tag_seconds")
        - F.col("tags") * F.col("rated_at").cast(_SECONDS_DECIMAL_TYPE)
    )
    figures = [
        total("tags").alias("pairs"),
        (lag.cast("double") / F.sum("tags")).alias("time_difference"),
    ]
    if model:
        tags = model.score(tags.withColumn("tag", F.nullif("tag", F.lit(""))), "tag")
        tag_sums += [
            F.count(prediction).alias("predictions"),
            F.sum(prediction).alias("sum"),
            F.sum(prediction * prediction).alias("squares"),
        ]
        squared_error = (
            F.col("squares")
            - 2 * rating * F.col("sum")
            + F.col("predictions") * rating * rating
        )
        figures.append(root(total(squared_error)).alias("root_sum_squared_error"))
    return (
        join_totals(ratings, tags.groupBy(*PAIR_KEY).agg(*tag_sums), PAIR_KEY)
        .groupBy(*by)
        .agg(*figures)
    )


def _combine_single_rows(*rows: DataFrame) -> DataFrame:
    """One row with the columns of several one-row tables, computed in one plan."""
    stacked = reduce(
        lambda above, row: above.unionByName(row, allowMissingColumns=True), rows
    )
    return stacked.agg(*(F.max(name).alias(name) for name in stacked.columns))


def compute_row_counts(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    return _combine_single_rows(
        ratings.agg(F.count("*").alias("ratings_count")),
        tags.agg(F.count("*").alias("tags_count")),
    )


def ratings_report(
    ratings: DataFrame,
    tags: DataFrame,
    model: Scorer | None = None,
    job_stages: DataFrame | None = None,
) -> DataFrame:
    """All figures in one row. The error and the stage counts appear when their inputs are given."""
    parts = [
        compute_rating_metrics(compute_entity_totals(ratings)),
        tags.agg(F.count("*").alias("tags_count")),
        compute_pair_metrics(ratings, tags, model),
    ]
    if job_stages is not None:
        parts.append(
            scheduler_logs.compute_job_group_totals(job_stages, COUNTING_JOB_GROUP)
        )
    figures = _combine_single_rows(*parts)
    return figures.select(
        *(
            name
            for line in REPORT_LAYOUT
            for name in line.values()
            if name in figures.columns
        )
    )


def build_monthly_report(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """The figures of each UTC month's ratings. Their tags count whenever they were put."""
    monthly = ratings.withColumn("month", utc_month("rated_at"))
    figures = compute_rating_metrics(
        compute_entity_totals(monthly, ["month"]), ["month"]
    )
    return (
        figures.join(compute_pair_metrics(monthly, tags, by=["month"]), "month", "left")
        .withColumns({"month": month_label("month"), "pairs": zero_if_null("pairs")})
        .withColumnRenamed("month", "rating_month")
    )


def format_report(report: DataFrame) -> DataFrame:
    """The report as ``line_no`` and ``line_text``, leaving out lines whose figures it lacks.

    Fractions get six places, rounded half away from zero, in any locale. A missing one is ``None``.
    """
    types = dict(report.dtypes)

    def rendered(label: str, name: str) -> Column:
        value = (
            F.col(name).cast("decimal(38,6)")
            if types[name] == "double"
            else F.col(name)
        )
        return F.concat(
            F.lit(f"{label}:"), F.coalesce(value.cast("string"), F.lit("None"))
        )

    lines = [
        F.concat_ws(" ", *(rendered(label, name) for label, name in line.items()))
        for line in REPORT_LAYOUT
        if all(name in types for name in line.values())
    ]
    numbered = report.select(
        F.posexplode(F.array(*lines)).alias("position", "line_text")
    )
    return numbered.select((F.col("position") + 1).alias("line_no"), "line_text")
