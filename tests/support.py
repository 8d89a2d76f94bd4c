"""Test helpers for comparing query results and inspecting Spark plans and metrics."""

import importlib.util
import io
import math
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa

from tagscope.sources.tables import SCHEMAS, table_path


def get_reference_sql(query) -> str | None:
    """Return a built-in query's reference SQL from its sibling ``_sql`` module, or None if it has none."""
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query.__name__.upper(), None)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return pa.table(connection.sql(statement))


def collect_tuples(table) -> list[tuple]:
    """Collect the rows of a DataFrame or an Arrow table as tuples."""
    arrow_table = table if isinstance(table, pa.Table) else table.toArrow()
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def _order(row: tuple) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [
        round(value, 6) for value in row if isinstance(value, float)
    ]


def _values_equal(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right


def assert_rows(actual, expected: list[tuple], tolerance: float = 1e-9) -> None:
    """Assert that a table has exactly the expected rows, in any order, comparing floats within ``tolerance``."""
    actual_rows = sorted(collect_tuples(actual), key=_order)
    expected_rows = sorted(expected, key=_order)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            _values_equal(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(df, statement: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same column names, types and rows as the SQL statement's result."""
    actual = df.toArrow()
    expected = run_sql(statement, data_dir)
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert_rows(actual, collect_tuples(expected))


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_executed_plan(df) -> str:
    """Return the physical plan as text. This is the final plan if the DataFrame has been executed."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def get_shuffle_write_bytes(df) -> int:
    """Return the total shuffle bytes written by a DataFrame that has been executed with AQE disabled."""

    def sum_shuffle_bytes(node) -> int:
        metric = node.metrics().get("shuffleBytesWritten")
        children = node.children()
        child_bytes = sum(
            sum_shuffle_bytes(children.apply(index)) for index in range(children.size())
        )
        return child_bytes + (metric.get().value() if metric.isDefined() else 0)

    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan())


def collect_stage_metrics(spark, action) -> dict[str, int]:
    """Run ``action`` and return the input and shuffle write row counts, summed over all its Spark jobs."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark.sparkContext._jvm

    def get_stages_by_id() -> dict:
        context.listenerBus().waitUntilEmpty()
        store = context.statusStore()
        stages = store.stageList(
            None,
            False,
            False,
            spark.sparkContext._gateway.new_array(jvm.double, 0),
            None,
        )
        return {
            stage.stageId(): stage
            for stage in jvm.scala.jdk.javaapi.CollectionConverters.asJava(stages)
        }

    existing_stages = get_stages_by_id()
    action()
    new_stages = [
        stage
        for stage_id, stage in get_stages_by_id().items()
        if stage_id not in existing_stages
    ]
    return {
        "rows_read": sum(stage.inputRecords() for stage in new_stages),
        "rows_shuffled": sum(stage.shuffleWriteRecords() for stage in new_stages),
    }


def list_part_files(directory) -> list[Path]:
    """Recursively list the part files under a directory, sorted by path."""
    return sorted(Path(directory).rglob("part-*"))
