"""Test helpers for building small DataFrames, comparing results and inspecting query plans."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

at = datetime.fromisoformat


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    struct_type = StructType.fromDDL(schema)
    row_dicts = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type)), struct_type
    )


def records(df: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries."""
    return df.toArrow().to_pylist()


def to_multiset(rows: DataFrame | pa.Table | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset of tuples, treating NaNs as equal and rounding floats to 12 significant digits."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = rows.to_pylist()
    return Counter(_to_hashable(row) for row in rows)


def sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement over the Parquet tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def assert_matches_sql(result: pa.Table, data_dir: str, statement: str) -> None:
    """Assert that the result has the same columns and rows as the SQL statement, ignoring row order."""
    columns, rows = sql(data_dir, statement)
    assert result.column_names == columns
    actual = to_multiset(result)
    expected = to_multiset(rows)
    assert not actual - expected, "unexpected rows"
    assert not expected - actual, "missing rows"


def physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including each scan's pushed filters and columns."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Run the query and count the rows output by its file scans, which excludes skipped row groups."""
    df.collect()
    return get_scanned_rows_metric(df)


def get_scanned_rows_metric(df: DataFrame) -> int:
    """Sum ``numOutputRows`` over the file scans of a query that has already been collected."""
    stack = [df._jdf.queryExecution().executedPlan()]
    total = 0
    while stack:
        node = stack.pop()
        name, children = node.getClass().getSimpleName(), node.children()
        stack += [children.apply(index) for index in range(children.size())]
        if name == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStageExec"):
            stack.append(node.plan())
        elif name == "FileSourceScanExec":
            total += node.metrics().apply("numOutputRows").value()
    return total


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition."""
    sizes = [
        row["count"]
        for row in records(
            df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
    ]
    return max(sizes) / sum(sizes)


@contextmanager
def run_ahead(
    request: pytest.FixtureRequest, compute: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Submit ``compute(job)`` to a thread pool for each selected test that uses the requesting fixture.

    Jobs on tiny tables spend most of their time waiting, so running them concurrently makes the suite much faster.
    """
    job_names = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    try:
        yield {name: pool.submit(compute, name) for name in dict.fromkeys(job_names)}
    finally:
        pool.shutdown(cancel_futures=True)


def _to_hashable(value: object) -> object:
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.12g}")
    if isinstance(value, dict):
        return tuple(map(_to_hashable, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_to_hashable, value))
    return value
