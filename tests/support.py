"""Test helpers for querying landed tables, inspecting query plans and comparing results."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from panelsmith import definitions
from panelsmith.sources.landing import SCHEMAS


@contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SqlModel:
    """Run the SQL definitions in DuckDB over a folder of landed tables, materializing each once."""

    def __init__(self, folder: Path):
        self.database = duckdb.connect()
        for table in SCHEMAS:
            path = folder / f"{table}.parquet"
            path_pattern = path / "*.parquet" if path.is_dir() else path
            self.database.sql(
                f"CREATE VIEW {table} AS FROM read_parquet('{path_pattern}')"
            )

    def query(self, sql: str) -> pa.Table:
        for name in definitions.resolve_dependencies(sql):
            self.database.sql(
                f"CREATE TABLE IF NOT EXISTS {name} AS {definitions.statements()[name]}"
            )
        return self.database.sql(sql).to_arrow_table()

    def table(self, name: str) -> pa.Table:
        return self.query(f"FROM {name}")


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    if isinstance(result, DataFrame):
        result = (result.select(*columns) if columns else result).toArrow()
    rows = zip(*(column.to_pylist() for column in result.columns))
    return sorted(rows, key=_sort_key)


def to_matrix(cells_df: DataFrame) -> dict:
    """Pivot the cells of one sheet into ``{ticker: {label: value}}``."""
    result = {}
    for ticker, label, value in collect_sorted_rows(
        cells_df, "ticker", "period_label", "cell_value"
    ):
        assert label not in result.setdefault(ticker, {})
        result[ticker][label] = value
    return result


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan as a string."""
    return _get_final_plan(df).toString()


def count_shuffled_rows(df: DataFrame) -> list[int]:
    """Execute the DataFrame and return the number of records written by each shuffle."""
    counts, nodes = [], [_get_final_plan(df)]
    for node in nodes:
        if node.nodeName() == "Exchange":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        children = node.children()
        nodes += [children.apply(i) for i in range(children.size())]
        nodes += [node.plan()] if node.nodeName().endswith("QueryStage") else []
    return counts


def assert_rows(result: DataFrame | pa.Table, expected: list[tuple]) -> None:
    """Assert that the rows match in any order, comparing floats within a tolerance."""
    actual = collect_sorted_rows(result)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_same_table(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that the column names, types and rows match."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_rows(actual, collect_sorted_rows(expected))


def _get_final_plan(df: DataFrame):
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    return plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def _sort_key(row: tuple) -> tuple:
    """Return a key that compares rounded numbers first, so float error cannot change the order."""
    rounded = [
        f"{value + 0.0:.6e}" if type(value) in (int, float) else repr(value)
        for value in row
    ]
    return rounded, repr(row)
