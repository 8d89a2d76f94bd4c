"""User and movie biases, expressed as offsets from the global mean rating.

The biases minimise the squared error of ``mean + user bias + movie bias`` with L2 regularisation.
With one side fixed, the optimal biases of the other are a simple aggregate. Plain alternating least
squares (ALS) converges slowly, because shifting a constant between the sides barely changes the
loss. The user biases are therefore solved by conjugate gradients, with one ALS step as the operator.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagscope.functions.stats import total
from tagscope.operators.rating_matrix import MIN_SLICE, MOVIE, USER, RatingMatrix
from tagscope.operators.rating_tiles import Fit, RatingTiles
from tagscope.sources.workspace import materialize, release_materialized


def _make_bias_solver(
    penalty: float, with_excess: bool = True, with_ratings: bool = False
) -> Fit:
    """Build a solver for one side's biases with the other fixed. The target is the cells' excess, or else zero."""

    def compute_terms(
        rating_counts: np.ndarray, excess: np.ndarray, other_side: list[np.ndarray]
    ) -> list[np.ndarray]:
        return [
            (excess if with_excess else 0.0) - rating_counts * other_side[0],
            rating_counts,
        ]

    def solve(sums: np.ndarray) -> np.ndarray:
        biases = sums[:, :1] / (sums[:, 1:] + penalty)
        return np.hstack([biases, sums[:, 1:]]) if with_ratings else biases

    return Fit(compute_terms, 2, solve)


def _run_als_step(
    tiles: RatingTiles, users: DataFrame, offset: str, solver: Fit, name: str
) -> DataFrame:
    """Solve for movie biases from the ``offset`` column, then add the re-solved user biases as column ``name``."""
    solution = tiles.solve(
        tiles.relay(tiles.send(users, USER, F.array(offset)), MOVIE, solver),
        USER,
        solver,
    )
    return users.join(
        solution.select(USER, F.col("values")[0].alias(name)).hint("shuffle_hash"), USER
    )


def _solve_movie_biases(
    matrix: RatingMatrix, tiles: RatingTiles, users: DataFrame, penalty: float
) -> DataFrame:
    """Solve for movie biases with user biases fixed. Ratings with a null movie id count as one extra movie."""
    solution = tiles.solve(
        tiles.send(users, USER, F.array("offset")),
        MOVIE,
        _make_bias_solver(penalty, with_ratings=True),
    )
    movie_biases = solution.select(
        MOVIE,
        F.col("values")[1].cast("long").alias("ratings"),
        F.col("values")[0].alias("offset"),
    )
    residual_sum = F.sum(F.col("excess") - F.col("ratings") * F.col("offset"))
    null_movie_cells = matrix.cells.filter(F.col(MOVIE).isNull()).join(
        users.drop("ratings").hint("merge"), USER
    )
    return movie_biases.union(
        null_movie_cells.groupBy(MOVIE).agg(
            F.sum("ratings"), residual_sum / (F.sum("ratings") + penalty)
        )
    )


def _solve_user_biases(
    matrix: RatingMatrix,
    tiles: RatingTiles,
    penalty: float,
    tolerance: float,
    max_passes: int,
) -> DataFrame:
    """Solve for the user biases that are a fixed point of the ALS step.

    The ``residual`` is the update that another ALS step would make. A vector's ``image`` is the
    decrease in the residual when that vector is added to the biases. This is the conjugate gradient
    variant with one pass and one reduction per iteration (Chronopoulos and Gear 1989).
    """
    rating_counts = (
        matrix.cells.dropna(subset=[USER, MOVIE])
        .groupBy(USER)
        .agg(F.sum("ratings").alias("ratings"))
    )
    initial_state = materialize(
        rating_counts.withColumns(
            {name: F.lit(0.0) for name in ("offset", "direction", "direction_image")}
        )
    )
    state = materialized_state = materialize(
        _run_als_step(
            tiles, initial_state, "offset", _make_bias_solver(penalty), "residual"
        )
    )
    release_materialized(initial_state)
    residual = F.col("residual")
    image = F.col("image")
    weight = F.col("ratings") + penalty
    prev_norm, step_size = float("inf"), 1.0
    for _ in range(max_passes):
        state = _run_als_step(
            tiles,
            state,
            "residual",
            _make_bias_solver(penalty, with_excess=False),
            "echo",
        )
        state = materialize(
            state.withColumn("image", residual - F.col("echo")).drop("echo")
        )
        release_materialized(materialized_state)
        materialized_state = state
        norm, curvature, max_residual = state.agg(
            total(weight * residual * residual),
            total(weight * residual * image),
            F.max(F.abs(weight * residual)),
        ).first()
        # The system is diagonally dominant by a margin of the penalty, which bounds the error of every bias.
        if (max_residual or 0.0) / penalty <= tolerance:
            return state.select(USER, "ratings", "offset")
        beta = norm / prev_norm
        prev_norm = norm
        step_size = norm / (curvature - beta * norm / step_size)
        state = state.withColumns(
            {
                "direction": residual + beta * F.col("direction"),
                "direction_image": image + beta * F.col("direction_image"),
            }
        ).withColumns(
            {
                "offset": F.col("offset") + step_size * F.col("direction"),
                "residual": residual - step_size * F.col("direction_image"),
            }
        )
    raise RuntimeError(f"the offsets did not settle within {max_passes} passes")


def compute_adjusted_means(
    ratings: DataFrame,
    penalty: float = 10.0,
    tolerance: float = 1e-7,
    max_passes: int = 500,
    min_slice: int = MIN_SLICE,
) -> DataFrame:
    """Return the ``ratings`` count and ``adjusted_mean`` (global mean plus bias) of each user and movie.

    Every bias is within ``tolerance`` of the exact optimum.
    """
    with RatingMatrix(ratings, min_slice) as matrix:
        tiles = RatingTiles(matrix)
        user_biases = _solve_user_biases(matrix, tiles, penalty, tolerance, max_passes)
        movie_biases = materialize(
            _solve_movie_biases(matrix, tiles, user_biases, penalty)
        )

    def format_output(biases: DataFrame, entity: str, id_col: str) -> DataFrame:
        adjusted_mean = (F.col("offset") + matrix.mean).alias("adjusted_mean")
        return biases.select(
            F.lit(entity).alias("entity"),
            F.col(id_col).alias("entity_id"),
            "ratings",
            adjusted_mean,
        )

    return format_output(user_biases, "user", USER).unionByName(
        format_output(movie_biases, "movie", MOVIE)
    )
