"""Read a collection as a batch, or as a stream of new and changed documents."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark.functions.log_lines import SNAPSHOT_FIELDS
from tidemark.sources import filesystem

BATCH_BYTES_SETTING = "spark.tidemark.batchBytes"
BATCH_BYTES_PER_CORE = 2**29

_BATCH_LIMIT_OPTIONS = ("maxfilespertrigger", "maxbytespertrigger")
# By default, a file stream silently skips files over a week older than the newest, which can affect copied files.
_FILE_STREAM_OPTIONS = {"maxFileAge": "36500d"}
_JSON_LINES_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class Source:
    """Configuration of a document source.

    Attributes:
        path: A file or folder, or None for a connector that takes its address from ``options``.
        format: Any Spark data source format.
        options: Reader options, such as a connector's address or ``maxBytesPerTrigger``.
        schema: Required only if the source does not provide one.
    """

    path: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    schema: StructType | str | None = None


def scan_collection(spark: SparkSession, source: Source) -> DataFrame:
    """Read all documents with all fields."""
    return spark.read.load(source.path, source.format, source.schema, **source.options)


def scan_collection_fields(
    spark: SparkSession, source: Source, fields: Sequence[str] = SNAPSHOT_FIELDS
) -> DataFrame:
    """Read all documents, loading only ``fields`` from the source."""
    return scan_collection(spark, source).select(*fields)


def topic_subscribe(spark: SparkSession, source: Source) -> DataFrame:
    """Read the source as a stream. A file source without a declared schema infers it from its files.

    A file backlog is split into micro-batches, so retries are cheap and results appear early. Unless the
    source options set a limit, each batch is capped at ``spark.tidemark.batchBytes`` (by default
    ``BATCH_BYTES_PER_CORE`` per core) or is a single larger file. Connectors take their limit from their options.
    """
    path, schema, options = source.path, source.schema, source.options
    if path is not None:
        options = {**_FILE_STREAM_OPTIONS, **options}
        if not any(
            option_name.lower() in _BATCH_LIMIT_OPTIONS for option_name in options
        ):
            default_batch_bytes = str(
                BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
            )
            options["maxBytesPerTrigger"] = spark.conf.get(
                BATCH_BYTES_SETTING, default_batch_bytes
            )
        schema = schema or scan_collection(spark, source).schema
        if filesystem.is_file(spark, path):
            # File streams require a folder or a glob, so express a single file as a glob pattern.
            folder, separator, file_name = path.rpartition("/")
            path = f"{folder}{separator}{{{file_name}}}"
    return spark.readStream.load(path, source.format, schema, **options)


def export_json_lines(documents_df: DataFrame, path: str) -> Source:
    """Write documents to a new folder as JSON Lines, and return a source that reads them back."""
    documents_df.write.options(**_JSON_LINES_OPTIONS).json(path)
    return json_lines_source(path, documents_df.schema)


def json_lines_source(path: str, schema: StructType | str) -> Source:
    """Return a source for a JSON Lines folder with a known schema. A malformed line fails the job."""
    return Source(path, "json", {**_JSON_LINES_OPTIONS, "mode": "FAILFAST"}, schema)
