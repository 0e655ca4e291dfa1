"""Helpers for comparing results with each other and with DuckDB."""

import math
from collections.abc import Callable
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwise.sources.schemas import RAW_SCHEMAS


def get_job_sql(job: Callable) -> str | None:
    """Return the job's reference SQL, if any: the constant named after it in the sibling ``sql`` module."""
    module_name = job.__module__.rpartition(".")[0] + ".sql"
    return (
        getattr(import_module(module_name), job.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the raw tables in a data directory."""
    with duckdb.connect() as connection:
        for table in RAW_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        return connection.sql(sql).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[dict]:
    """Collect the rows as dictionaries, in no particular order."""
    return _as_arrow(result).to_pylist()


def index_by_key(result: DataFrame | pa.Table, key: str) -> dict:
    """Index the rows by a key column, asserting that the key is unique."""
    rows = collect_rows(result)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} repeats"
    return rows_by_key


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared with a small tolerance."""
    actual, expected = _as_arrow(actual), _as_arrow(expected)
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], schemas
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    float_columns = {name for name, dtype in schemas[0] if pa.types.is_floating(dtype)}
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    for left, right in zip(
        actual.sort_by(sort_keys).to_pylist(),
        expected.sort_by(sort_keys).to_pylist(),
        strict=True,
    ):
        assert left == right or all(
            _is_close(left[name], right[name]) for name in left
        ), (left, right)


def pairwise_auc(rows: list[dict], score_col: str, label_col: str) -> float:
    """Compute ROC AUC by brute force over all positive-negative pairs."""
    positives, negatives = (
        np.array([row[score_col] for row in rows if row[label_col] == label])
        for label in (1, 0)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result
