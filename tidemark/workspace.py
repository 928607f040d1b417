"""Temporary directories and intermediate tables on storage shared by all executors."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import is_local
from tidemark.sources import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Spark's default limit on the number of buckets per table.
MAX_BUCKETS = 100_000


def shared_folder(spark: SparkSession) -> str:
    """Return the folder configured by ``spark.checkpoint.dir``. The setting is optional only in local mode."""
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if folder:
        return folder.rstrip("/")
    if is_local(spark):
        return _get_local_temp_folder()
    raise ValueError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
    )


def generate_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark)}/tidemark/{prefix}-{uuid4().hex}"


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` as a new Parquet table and read them back. Fails if ``path`` exists."""
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back, so they are computed only once.

    This truncates the lineage, survives executor loss and gives Spark accurate size statistics.
    """
    return write_table(rows, generate_temp_path(rows.sparkSession, prefix))


def materialize_bucketed(rows: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Materialize a large DataFrame bucketed by ``key``, so that a join on that key does not shuffle it.

    Bucketing requires a catalog table. The catalog entry is dropped immediately, leaving the data files in place.
    """
    spark = rows.sparkSession
    table_name = f"tidemark_{uuid4().hex}"
    writer = rows.write.bucketBy(num_buckets, key).options(
        path=generate_temp_path(spark, f"{key}-buckets"), compression="zstd"
    )
    writer.saveAsTable(table_name, "parquet")
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


class ScratchSpace:
    """Context manager for temporary tables, deleted on exit or by ``release``. It only deletes tables it created."""

    def __init__(self):
        self._tables: dict[int, tuple[DataFrame, str]] = {}

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_) -> None:
        self.release(*[table for table, _ in self._tables.values()])

    def store(
        self, rows: DataFrame, prefix: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Materialize ``rows`` as a temporary table. Any ``partition_by`` columns should be last in the schema."""
        folder = generate_temp_path(rows.sparkSession, prefix)
        table = write_table(rows, folder, partition_by)
        self._tables[id(table)] = table, folder
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by ``store``. They must not be read afterwards."""
        for table in tables:
            filesystem.delete_owned_folder(
                table.sparkSession, self._tables.pop(id(table))[1]
            )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist an expensive DataFrame for reuse within the ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="tidemark-")
