"""Helpers for comparing Spark results against DuckDB."""

import math
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import duckdb
import pytest
from pyspark.sql import DataFrame


def run_sql(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(f"CREATE VIEW {table.stem} AS FROM '{files}'")
        result = connection.execute(sql)
        names = [column[0] for column in result.description]
        return [dict(zip(names, row)) for row in result.fetchall()]


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert multiset equality, allowing rounding error in doubles and single-precision error in stored vectors."""
    assert len(actual) == len(expected)
    for left, right in zip(
        sorted(actual, key=_exact_fields_key), sorted(expected, key=_exact_fields_key)
    ):
        assert list(left) == list(right)
        for name in left:
            if not _close(left[name], right[name], 1e-9):
                raise AssertionError(
                    f"{name} of {_exact_fields_key(left)[:300]}: {left[name]!r} != {right[name]!r}"
                )


def _exact_fields_key(row: dict) -> str:
    return repr(
        [value for value in row.values() if not isinstance(value, float | list)]
    )


def _close(left, right, tolerance: float) -> bool:
    if left == right:
        return True
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            _close(a, b, 1e-7) for a, b in zip(left, right)
        )
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return False


@contextmanager
def run_ahead(
    request: pytest.FixtureRequest, parameter: str, run: Callable
) -> Iterator[dict[Any, Future]]:
    """Submit ``run`` to a thread pool for each value of ``parameter`` in the selected tests that use this fixture.

    Spark planning dominates query time on small tables, so several concurrent queries take little longer than one.
    """
    module_tests = (
        test for test in request.session.items if test.module is request.module
    )
    dependent_tests = [
        test for test in module_tests if request.fixturename in test.fixturenames
    ]
    values = dict.fromkeys(test.callspec.params[parameter] for test in dependent_tests)
    with ThreadPoolExecutor(4) as pool:
        yield {value: pool.submit(run, value) for value in values}
        pool.shutdown(cancel_futures=True)
