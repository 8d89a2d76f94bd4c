"""Aggregate and statistical expressions. Undefined results are null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Sum the values, returning 0 instead of null for empty or all-null input."""
    return zero_if_null(F.sum(value))


def percent(numerator: Column | str, denominator: str) -> Column:
    """Compute a percentage. Multiplying before dividing gives equal ratios identical results, preserving ties."""
    return F.try_divide(F.try_multiply(numerator, F.lit(100)), denominator)


def proportion_stderr(successes: str, trials: str) -> Column:
    """Compute the standard error of the mean of 0/1 outcomes, with divisor n - 1. Null for a single trial."""
    proportion = F.try_divide(successes, trials)
    return F.sqrt(F.try_divide(proportion * (1 - proportion), F.col(trials) - 1))


def root(sum_squares: Column) -> Column:
    """Take the square root of an expanded sum of squares, clamping negative rounding error to zero."""
    return F.sqrt(F.when(sum_squares < 0, 0.0).otherwise(sum_squares))


def sum_squared_deviations(
    count: Column, sum_values: Column, sum_squares: Column
) -> Column:
    """Compute the sum of squared deviations from the mean, given the count, sum and sum of squares."""
    return F.try_divide(count * sum_squares - sum_values * sum_values, count)
