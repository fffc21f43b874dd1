"""Helpers for comparing results with each other and with DuckDB SQL results, ignoring row order."""

import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, Row

_DUCKDB_TO_SPARK_TYPE = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "TIMESTAMP": "timestamp_ntz",
}


def connect_duckdb(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``tables_dir``."""
    connection = duckdb.connect()
    for path in Path(tables_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def _round_mantissa(value: float) -> float:
    if not math.isfinite(value):
        return math.inf if math.isnan(value) else value
    mantissa, exponent = math.frexp(value)
    return math.ldexp(round(mantissa * 2**24), exponent - 24)


def _sort_key(row: Sequence) -> tuple:
    """Build a sort key, rounding floats in binary because short decimals often lie on a decimal rounding boundary."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        _round_mantissa(value) for value in row if isinstance(value, float)
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs have the same rows, including duplicates, with a float tolerance of 1e-9."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame, sql: str, tables_dir: str) -> None:
    """Assert that ``result`` has the same columns, types and rows as ``sql`` run in DuckDB."""
    with connect_duckdb(tables_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            _DUCKDB_TO_SPARK_TYPE.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        assert result.dtypes == list(
            zip(expected.columns, expected_types)
        ), f"got {result.dtypes}, expected {expected_types}"
        assert_same_rows(result, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_shuffled_rows(df: DataFrame) -> int:
    """Return the total number of shuffle records written by ``df``. Adaptive query execution must be disabled."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    records_written = 0
    while stack:
        node = stack.pop()
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
        if node.nodeName() == "Exchange":
            records_written += node.metrics().apply("shuffleRecordsWritten").value()
    return records_written


def count_scanned_rows(df: DataFrame) -> int:
    """Return the number of rows output by the file scan. The plan must have a single scan and no shuffle."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def compute_roc_auc(rows: Sequence[Row]) -> float:
    """Compute ROC AUC as the fraction of (fraud, non-fraud) pairs that ``fraud_probability`` ranks correctly."""
    positives, negatives = (
        [row.fraud_probability for row in rows if row.label == label]
        for label in (1, 0)
    )
    return sum((a > b) + (a == b) / 2 for a in positives for b in negatives) / (
        len(positives) * len(negatives)
    )
