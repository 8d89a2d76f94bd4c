"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tagscope.plans import (
    applications,
    benchmarks,
    features,
    ingest,
    ratings,
    results,
    samples,
    scoring,
    streams,
    training,
    words,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    ratings,
    applications,
    ingest,
    words,
    features,
    scoring,
    training,
    benchmarks,
    samples,
    results,
    streams,
)


def get_all_queries() -> dict[str, Query]:
    """Return every public function defined in ``QUERY_MODULES``, keyed by name."""
    return {
        name: func
        for module in QUERY_MODULES
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and not name.startswith("_")
    }
