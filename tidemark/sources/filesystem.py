"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import Column, DataFrame, SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``, without a directory listing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, including the scheme that other libraries require."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the entries in ``folder``, or an empty list if it does not exist."""
    return [status.getPath().getName() for status in _glob(spark, f"{folder}/*")]


def list_subfolders_with_marker(
    spark: SparkSession, folder: str, marker: str
) -> dict[str, float]:
    """Map the name of each subfolder containing a ``marker`` file to that file's modification time in epoch seconds."""
    statuses = _glob(spark, f"{folder}/*/{marker}")
    return {
        status.getPath().getParent().getName(): status.getModificationTime() / 1_000
        for status in statuses
    }


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``, recursively."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def get_input_file_column(df: DataFrame) -> Column | None:
    """Return the input file path column, for use in file pruning, or None if ``df`` is not a plain file scan.

    After a join or an aggregation, a row's input file is not deterministic.
    """
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    is_file_scan = plan.nodeName() == "LogicalRelation" and df.inputFiles()
    return df.metadataColumn("_metadata")["file_path"] if is_file_scan else None


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def delete_owned_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Use only for folders that the caller named and created in this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file. Fails if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def _glob(spark: SparkSession, pattern: str) -> list:
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return list(fs.globStatus(hadoop_path) or [])


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
