"""Helpers for running NumPy and Arrow code on executors in size-limited batches."""

from __future__ import annotations

import sys
import zipfile
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from functools import cache, lru_cache
from pathlib import Path
from typing import TypeVar
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import SparkContext, SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8, struct

import tidemark
from tidemark.operators.columns import exact_column
from tidemark.session import apply_defaults

State = TypeVar("State")

# Keep batches small: their intermediate arrays take tens of times the batch size.
_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(3 * 2**20)}


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(exact_column(column).cast("string")), lit(""))


def make_arrow_udf(
    spark: SparkSession, kernel: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Create a UDF that calls ``kernel`` with one Arrow array per argument.

    The UDF is marked non-deterministic only to stop the optimizer from duplicating it into a filter.
    """

    def compute(*columns: pa.Array) -> pa.Array:
        accesses_before = _count_worker_state_accesses()
        result = kernel(*columns)
        if _count_worker_state_accesses() == accesses_before:
            worker_state.cache_clear()
        release_memory()
        return result

    _prepare_session(spark)
    return arrow_udf(compute, result_type).asNondeterministic()


def map_batches(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with this package available on the executors."""

    def with_memory_release(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch
            release_memory()

    _prepare_session(df.sparkSession)
    return df.mapInArrow(lambda batches: kernel(with_memory_release(batches)), schema)


@lru_cache(maxsize=1)
def worker_state(build: Callable[[Hashable], State], argument: Hashable) -> State:
    """Return ``build(argument)``, cached across tasks until the worker runs a UDF that doesn't use it."""
    return build(argument)


def repartition_and_sort(
    df: DataFrame, key: str, *order: str, min_partitions: int = 1
) -> DataFrame:
    """Repartition by ``key`` and sort within partitions, as ``iter_key_groups`` requires.

    Spark coalesces small partitions of this shuffle but never splits large ones, so set ``min_partitions`` based on
    the data size. It only takes effect when ``spark.sql.shuffle.partitions`` is lower.
    """
    has_enough_partitions = (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) >= min_partitions
    )
    partitioned_df = (
        df.repartition(key)
        if has_enough_partitions
        else df.repartition(min_partitions, key)
    )
    return partitioned_df.sortWithinPartitions(key, *order)


def iter_key_groups(
    batches: Iterable[pa.RecordBatch], key: str, max_rows: int = sys.maxsize
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group of consecutive rows with the same integer key, splitting groups over ``max_rows``.

    Unlike ``applyInArrow``, this has little per-group overhead and need not hold an entire large group in memory.
    """
    pending, pending_key, pending_rows = [], None, 0
    for batch in batches:
        keys = batch[key].to_numpy()
        group_ends = np.flatnonzero(np.r_[keys[1:] != keys[:-1], len(keys) > 0]) + 1
        start = 0
        for end in group_ends.tolist():
            while start < end:
                if pending and (keys[start] != pending_key or pending_rows == max_rows):
                    yield _concat_batches(pending)
                    pending, pending_rows = [], 0
                pending.append(
                    batch.slice(start, min(end - start, max_rows - pending_rows))
                )
                pending_key = keys[start]
                pending_rows = pending_rows + len(pending[-1])
                start += len(pending[-1])
    if pending:
        yield _concat_batches(pending)


def filter_with_derived_columns(
    df: DataFrame,
    input_columns: Sequence[str],
    add_columns: Callable[[DataFrame], DataFrame],
    condition: Column,
) -> DataFrame:
    """Filter on columns that ``add_columns`` derives from ``input_columns``, returning the matching rows unchanged."""
    row_column = unique_column_name(df, "whole_row")
    derived_df = add_columns(
        df.select(*map(exact_column, input_columns), struct("*").alias(row_column))
    )
    return derived_df.filter(condition).select(f"{row_column}.*")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it doesn't collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def release_memory() -> None:
    """Release unused Arrow memory. Arrow pools it and Spark reuses workers, so they would otherwise stay at peak size."""
    pa.default_memory_pool().release_unused()


def _count_worker_state_accesses() -> int:
    return worker_state.cache_info().hits + worker_state.cache_info().misses


def _concat_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return batches[0] if len(batches) == 1 else pa.concat_batches(batches)


def _prepare_session(spark: SparkSession) -> None:
    apply_defaults(spark, _BATCH_SETTINGS)
    _ship_package(spark.sparkContext)


@cache
def _ship_package(context: SparkContext) -> None:
    """Ship this package's source to the executors, once per application.

    The archive lives in the SparkFiles root directory because Spark also serves it to executors that join later.
    """
    root = Path(tidemark.__file__).parent
    archive_path = Path(SparkFiles.getRootDirectory()) / f"tidemark-{uuid4().hex}.zip"
    with zipfile.ZipFile(archive_path, "w") as archive:
        for source in sorted(root.rglob("*.py")):
            archive.write(source, source.relative_to(root.parent))
    context.addPyFile(str(archive_path))
