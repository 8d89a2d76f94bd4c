"""Exact ridge regression of ratings on tag features in a single distributed pass.

Each labelled pair is a vector ``z = (features, 1, rating)``. The sum of ``z z'`` over all pairs, the
*moment matrix* (Gram matrix), is a sufficient statistic for both the optimal model and any model's squared
error. Its size is bounded by the vocabulary, and it is additive across disjoint datasets. Spark therefore
aggregates each fold, year or micro-batch once, and any combination can be fitted without another pass.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagscope.functions.times import utc_year
from tagscope.operators.balance import get_shuffle_partitions
from tagscope.operators.pairs import (
    build_labelled_texts,
    join_rating_totals,
    sum_pair_totals,
)
from tagscope.operators.scoring import RatingModel
from tagscope.operators.vocabulary import Vocabulary
from tagscope.sources.tables import ddl_to_arrow_schema, build_arrow_table
from tagscope.sources.workspace import materialize

DEFAULT_PENALTY = 1e-4
MOMENT_CELLS_SCHEMA = "i int, j int, moment double"


def compute_moment_cells(
    texts: DataFrame, vocabulary: Vocabulary, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the non-zero upper-triangular cells (``i <= j``) of the labelled texts' moment matrix, per group.

    Each text contributes only for its in-vocabulary terms, and cells are partially aggregated before the shuffle.
    """
    intercept_index = vocabulary.size
    rating_index = vocabulary.size + 1
    mean_rating = F.col("rating_sum") / F.col("pairs")
    vectors = texts.withColumn("features", vocabulary.features("tag")).withColumns(
        {
            "indices": F.concat(
                "features.term_index", F.lit([intercept_index, rating_index])
            ),
            "values": F.concat("features.weight", F.array(F.lit(1.0), mean_rating)),
        }
    )
    cells = (
        vectors.select("*", F.posexplode_outer("indices").alias("left", "i"))
        .withColumn("right", F.explode(F.sequence("left", F.size("indices") - 1)))
        .withColumn("j", F.get("indices", "right"))
    )
    product = F.col("pairs") * F.get("values", "left") * F.get("values", "right")
    moment = F.when(F.col("i") == rating_index, F.col("rating_squares")).otherwise(
        product
    )
    return cells.groupBy(*by, "i", "j").agg(F.sum(moment).alias("moment"))


def sum_cells(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum ``compute_moment_cells`` output across groups or batches."""
    return cells.groupBy(*by, "i", "j").agg(F.sum("moment").alias("moment"))


@dataclass(frozen=True, eq=False)
class Moments:
    """The symmetric moment matrix in sparse CSR format. The last two rows are for the intercept and the rating."""

    vocabulary: Vocabulary
    diagonal: np.ndarray
    row_starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def from_cells(cls, cells: pa.Table, vocabulary: Vocabulary) -> "Moments":
        i, j, moment = (cells[name].to_numpy() for name in ("i", "j", "moment"))
        indices = np.arange(vocabulary.size + 2)
        off_diag = i != j
        diagonal = np.zeros(len(indices))
        diagonal[i[~off_diag]] = moment[~off_diag]
        rows = np.concatenate([indices, i[off_diag], j[off_diag]])
        columns = np.concatenate([indices, j[off_diag], i[off_diag]])
        order = np.argsort(rows * len(indices) + columns)
        values = np.concatenate([diagonal, moment[off_diag], moment[off_diag]])
        return cls(
            vocabulary,
            diagonal,
            np.searchsorted(rows[order], indices),
            columns[order],
            values[order],
        )

    def _times(self, vector: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.values * vector[self.columns], self.row_starts)

    def _with_rating(self) -> np.ndarray:
        """Return ``X'y``: the sum of each feature times the rating, followed by the sum of the ratings."""
        return self._times(np.append(np.zeros(self.vocabulary.size + 1), 1.0))[:-1]

    @property
    def pairs(self) -> int:
        return round(self.diagonal[-2])

    def mean_model(self) -> RatingModel:
        """Return a baseline model that always predicts the mean rating, or 0 if there are no pairs."""
        mean = self._with_rating()[-1] / max(self.pairs, 1)
        return RatingModel(self.vocabulary, np.zeros(self.vocabulary.size), float(mean))

    def fit(self, penalty: float = DEFAULT_PENALTY) -> RatingModel:
        """Fit the model that minimizes mean squared error plus ``penalty`` times the sum of squared coefficients."""
        shrinkage = np.append(np.full(self.vocabulary.size, penalty * self.pairs), 0.0)
        solution = _solve_conjugate_gradient(
            lambda weights: self._times(np.append(weights, 0.0))[:-1]
            + shrinkage * weights,
            self.diagonal[:-1] + shrinkage,
            self._with_rating(),
        )
        return RatingModel(self.vocabulary, solution[:-1], float(solution[-1]))

    def squared_error(self, model: RatingModel) -> float:
        """Return the model's sum of squared errors on these pairs."""
        residual_weights = np.append(model.coef, [model.intercept, -1.0])
        return max(float(residual_weights @ self._times(residual_weights)), 0.0)


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    diagonal: np.ndarray,
    rhs: np.ndarray,
    tolerance: float = 1e-14,
) -> np.ndarray:
    """Solve a symmetric positive semidefinite system to double precision, using a Jacobi preconditioner."""
    preconditioner = 1 / np.where(diagonal > 0, diagonal, 1)
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = preconditioner * rhs
    norm = initial_norm = residual @ direction
    for _ in range(100 * len(rhs)):
        if norm <= tolerance**2 * initial_norm:
            return solution
        product = matvec(direction)
        step = norm / (direction @ product)
        solution = solution + step * direction
        residual = residual - step * product
        prev_norm = norm
        norm = residual @ (preconditioner * residual)
        direction = preconditioner * residual + norm / prev_norm * direction
    raise ArithmeticError("the normal equations did not settle; use a larger penalty")


def collect_moments(texts: DataFrame, vocabulary: Vocabulary) -> Moments:
    return Moments.from_cells(
        compute_moment_cells(texts, vocabulary).toArrow(), vocabulary
    )


def fit_ridge(
    texts: DataFrame, vocabulary: Vocabulary, penalty: float = DEFAULT_PENALTY
) -> RatingModel:
    """Fit an exact ridge regression model on labelled texts. The intercept is not penalised."""
    return collect_moments(texts, vocabulary).fit(penalty)


def _evaluate_splits(
    cells: DataFrame, vocabulary: Vocabulary, penalties: Sequence[float]
) -> DataFrame:
    """Evaluate each ``trial`` by holding out the cells whose ``group`` matches it and training on the rest.

    Trials run in parallel on the executors. A trial with no training pairs or no test pairs returns no rows.
    """
    schema = "trial int, choice int, train_rows long, test_rows long, error double, baseline_error double"
    arrow_schema = ddl_to_arrow_schema(schema)

    def evaluate_trial(trial_cells: pa.Table) -> pa.Table:
        train, test = (
            Moments.from_cells(
                trial_cells.filter(pc.equal(trial_cells["is_test"], is_test)),
                vocabulary,
            )
            for is_test in (False, True)
        )
        baseline_error = test.squared_error(train.mean_model())
        rows = []
        for penalty_index, penalty in enumerate(
            penalties if train.pairs and test.pairs else ()
        ):
            error = test.squared_error(train.fit(penalty))
            rows.append(
                (
                    trial_cells["trial"][0].as_py(),
                    penalty_index,
                    train.pairs,
                    test.pairs,
                    error,
                    baseline_error,
                )
            )
        return build_arrow_table(rows, arrow_schema)

    split_cells = sum_cells(
        cells.withColumn("is_test", F.col("group") == F.col("trial")),
        ["trial", "is_test"],
    )
    # The data is small but expensive to process, so repartition to keep it from being coalesced into one task.
    return (
        split_cells.repartitionById(get_shuffle_partitions(cells), "trial")
        .groupBy("trial")
        .applyInArrow(evaluate_trial, schema)
    )


def cross_validate(
    ratings: DataFrame,
    tags: DataFrame,
    vocabulary: Vocabulary,
    exponents: Sequence[int] = (-5, -4, -3, -2),
    num_folds: int = 5,
) -> DataFrame:
    """Compute the pooled out-of-fold RMSE for each penalty ``10 ** alpha_exponent``.

    Folds are assigned by user to prevent leakage between the training and test sets. Returns
    no rows if fewer than two folds contain pairs.
    """
    texts = build_labelled_texts(
        ratings, tags, [F.pmod("user_id", F.lit(num_folds)).alias("group")]
    )
    cells = compute_moment_cells(texts, vocabulary, ["group"]).withColumn(
        "trial", F.explode(F.lit(list(range(num_folds))))
    )
    return (
        _evaluate_splits(cells, vocabulary, [10.0**exponent for exponent in exponents])
        .groupBy(F.get(F.lit(list(exponents)), "choice").alias("alpha_exponent"))
        .agg(
            F.sum("test_rows").alias("pairs"),
            F.sqrt(F.sum("error") / F.sum("test_rows")).alias("rmse"),
        )
    )


def backtest(
    ratings: DataFrame,
    tags: DataFrame,
    vocabulary: Vocabulary,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Compute each year's RMSE for a ridge model and a mean-rating baseline, both trained on all earlier years.

    A pair is assigned to the later of its tag year and its rating year, when both were available.
    """
    rated_tags = join_rating_totals(
        ratings.withColumn("rating_year", utc_year("rated_at")), tags, ["rating_year"]
    )
    year = F.greatest("rating_year", utc_year("tagged_at"))
    texts = materialize(sum_pair_totals(rated_tags, [year.alias("group"), "tag"]))
    years = texts.agg(F.collect_set("group")).scalar()
    cells = compute_moment_cells(texts, vocabulary, ["group"]).withColumn(
        "years", years
    )
    cells = cells.withColumn("trial", F.explode("years")).filter(
        F.col("group") <= F.col("trial")
    )
    return _evaluate_splits(cells, vocabulary, [penalty]).select(
        F.col("trial").alias("test_year"),
        "train_rows",
        "test_rows",
        F.sqrt(F.col("error") / F.col("test_rows")).alias("rmse"),
        F.sqrt(F.col("baseline_error") / F.col("test_rows")).alias("baseline_rmse"),
    )
