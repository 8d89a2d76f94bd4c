"""Scoring and evaluation for the linear text-to-rating model."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagscope.functions.stats import root, sum_squared_deviations, total
from tagscope.functions.text import TOKEN_PATTERN, tokens
from tagscope.functions.times import year_label
from tagscope.operators.balance import join_totals
from tagscope.operators.tfidf import count_terms
from tagscope.operators.vocabulary import MAX_TERMS, Vocabulary, collect_terms


@dataclass(frozen=True, eq=False)
class RatingModel:
    """An in-memory linear model with an intercept and one coefficient per vocabulary term."""

    vocabulary: Vocabulary
    coef: np.ndarray
    intercept: float

    @classmethod
    def from_table(
        cls,
        table: DataFrame,
        intercept: float,
        max_words: int = 2,
        max_terms: int = MAX_TERMS,
    ) -> "RatingModel":
        """Build a model from a table of ``term``, ``idf`` and ``coef``."""
        terms = collect_terms(table.select("term", "idf", "coef"), max_terms)
        return cls(
            Vocabulary.from_arrow(terms, max_words), terms["coef"].to_numpy(), intercept
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        return self.vocabulary.to_table(spark, coef=self.coef)

    def predict(self, text_col: Column | str) -> Column:
        """Predict the unclipped rating for a batch or streaming text column, without a shuffle.

        Returns null for null text, and the intercept for text with no vocabulary terms.
        """
        return self._token_scorer()(tokens(text_col))

    def score(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add a ``prediction`` column computed from ``text_col``."""
        return df.withColumn("prediction", self.predict(text_col))

    def register(self, spark: SparkSession, name: str = "predict_rating") -> None:
        """Register ``predict`` as the session-scoped SQL function ``name(text)``."""
        if not name.isidentifier():
            raise ValueError(f"not a plain function name: {name!r}")
        spark.udf.register(f"{name}_of_tokens", self._token_scorer())
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(text STRING) RETURNS DOUBLE "
            f"RETURN {name}_of_tokens(regexp_extract_all(lower(text), r'{TOKEN_PATTERN}', 0))"
        )

    def _token_scorer(self):
        @F.arrow_udf("double")
        def predict(token_lists: pa.Array) -> pa.Array:
            features = self.vocabulary.weigh(token_lists)
            dot_products = np.bincount(
                features.row,
                features.weight * self.coef[features.term_index],
                len(token_lists),
            )
            is_null = token_lists.is_null().to_numpy(zero_copy_only=False)
            return pa.array(self.intercept + dot_products, pa.float64(), mask=is_null)

        return predict


@dataclass(frozen=True, eq=False)
class TableModel:
    """A linear model of any size, backed by a DataFrame of ``term``, ``idf`` and ``coef``."""

    terms: DataFrame
    intercept: float
    max_words: int = 2

    def score(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add a ``prediction`` column computed from ``text_col``."""
        return predict_by_join(
            df.drop("prediction"), text_col, self.terms, self.intercept, self.max_words
        )


Scorer = RatingModel | TableModel


def predict_by_join(
    df: DataFrame, text_col: str, terms: DataFrame, intercept: float, max_words: int = 2
) -> DataFrame:
    """Add a ``prediction`` column by joining to a ``term``, ``idf`` and ``coef`` table of any size.

    Equivalent to ``RatingModel.predict`` but uses only joins, which suits models too large to send
    to every task and executors without Python. Each distinct text is scored once.
    """
    # Use a hash as the join key to avoid repeating the full text for each of its terms.
    keyed_df = df.withColumn("_digest", F.unhex(F.sha2(text_col, 256)))
    weight = F.col("occurrences") * F.col("idf")
    dot_products = (
        count_terms(
            keyed_df.select("_digest", text_col).distinct(),
            text_col,
            ["_digest"],
            max_words,
            one_text_each=True,
        )
        .join(terms, "term")
        .groupBy("_digest")
        .agg(
            (F.sum(weight * F.col("coef")) / F.sqrt(F.sum(weight * weight))).alias(
                "_effect"
            )
        )
    )
    prediction = F.when(
        F.col(text_col).isNotNull(), intercept + F.coalesce("_effect", F.lit(0.0))
    )
    return join_totals(keyed_df, dot_products, ["_digest"], "left").select(
        *df.columns, prediction.alias("prediction")
    )


def rmse(prediction_col: str = "prediction", label_col: str = "rating") -> Column:
    """Return an aggregate expression for root mean squared error, ignoring rows where either value is null."""
    return F.sqrt(F.avg(F.pow(F.col(prediction_col) - F.col(label_col), 2)))


def compare_models(pairs: DataFrame, models: Mapping[str, RatingModel]) -> DataFrame:
    """Compute each named model's ``rmse`` on the same labelled pairs in a single pass."""
    scored = pairs.select(
        "rating", *(model.predict("tag").alias(name) for name, model in models.items())
    )
    errors = scored.agg(
        F.count("*").alias("pairs"), *(rmse(name).alias(name) for name in models)
    )
    return errors.unpivot("pairs", list(models), "model", "rmse").select(
        "model", "pairs", "rmse"
    )


def compute_errors_by_year(texts: DataFrame, model: RatingModel) -> DataFrame:
    """Compute model and mean-rating baseline errors on labelled texts, per ``year`` and overall (``all``)."""
    prediction, pairs, rating_sum, rating_squares = map(
        F.col, ("prediction", "pairs", "rating_sum", "rating_squares")
    )
    squared_error = (
        pairs * prediction * prediction - 2 * prediction * rating_sum + rating_squares
    )
    sums = [
        total(name).alias(name)
        for name in ("pairs", "rating_sum", "rating_squares", "squared_error")
    ]
    yearly = (
        texts.withColumn("prediction", model.predict("tag"))
        .withColumn("squared_error", squared_error)
        .groupBy("year")
        .agg(*sums)
    )
    return yearly.unionByName(yearly.agg(*sums), allowMissingColumns=True).select(
        year_label("year").alias("year_label"),
        pairs,
        root(F.col("squared_error")).alias("root_sum_squared_error"),
        root(F.try_divide("squared_error", pairs)).alias("rmse"),
        root(
            F.try_divide(
                sum_squared_deviations(pairs, rating_sum, rating_squares), pairs
            )
        ).alias("baseline_rmse"),
    )


def compute_calibration(texts: DataFrame, model: RatingModel) -> DataFrame:
    """Compare predicted and actual ratings of labelled texts, binned by prediction to the nearest half star."""
    prediction = F.col("prediction")
    pairs = F.sum("pairs")
    return (
        texts.withColumn("prediction", model.predict("tag"))
        .groupBy(F.floor(2 * prediction + 0.5).cast("int").alias("half_stars"))
        .agg(
            pairs.alias("pairs"),
            (F.sum(F.col("pairs") * prediction) / pairs).alias("avg_prediction"),
            (F.sum("rating_sum") / pairs).alias("avg_rating"),
            (F.sum("good_pairs") / pairs).alias("good_share"),
        )
    )
