"""Jobs that serialize and parse JSON documents, mostly from the schemaless ``raw_feed``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.batch.maintenance import split_by_key
from tidemark.batch.nesting import write_nested_table
from tidemark.operators import documents, schemas
from tidemark.sources.tables import read_table
from tidemark.workspace import generate_temp_path

# Maps each log document column to its source JSON field and data type.
LOG_DOCUMENT_FIELDS = {
    "id": ("id", "string"),
    "doc_version": ("_version_", "bigint"),
    "file_name": ("file", "string"),
    "message": ("message", "string"),
    "time_stamp": ("timeStamp", "string"),
    "elapsed_ms": ("elapsed_ms", "double"),
    "retried": ("retried", "boolean"),
    "tags": ("tags", "array<string>"),
    "http_status": (("http", "status"), "bigint"),
}


def doc_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each document in the collection, with all its fields, to a single-line JSON string."""
    return documents.doc_to_json(read_table(spark, data_dir, "log_docs")).select(
        "id", "payload"
    )


def json_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw feed into typed columns. An invalid value does not affect the rest of the row."""
    return documents.json_to_table(_read_raw_feed(spark, data_dir), LOG_DOCUMENT_FIELDS)


def json_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a merged schema for all documents in the raw feed."""
    return schemas.infer_schema(_read_raw_feed(spark, data_dir))


def json_nested_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write ``commit_feed`` as a table of nested structs and typed arrays, then read back and list every value."""
    output = output or generate_temp_path(spark, "nested")
    changes_df = read_table(spark, data_dir, "commit_feed")
    nested_df, layout = write_nested_table(
        changes_df, f"{output}/documents", f"{output}/unreadable"
    )
    return layout.values(nested_df)


def json_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift in the raw feed by counting fields and types per day and flagging new ones."""
    return schemas.detect_schema_drift(read_table(spark, data_dir, "raw_feed"))


def quarantine_bad_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write records with a valid key to ``accepted`` and the rest to ``quarantine`` with a rejection reason."""
    output = output or generate_temp_path(spark, "validated")
    keyed_df = documents.extract_key(_read_raw_feed(spark, data_dir)).select(
        "feed_seq", "row_key", "reason", "payload"
    )
    return split_by_key(keyed_df, f"{output}/accepted", f"{output}/quarantine")


def quarantine_recover_keys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Retry records rejected for an invalid key, writing successes to ``recovered`` and failures to ``quarantine``."""
    output = output or generate_temp_path(spark, "recovered")
    keyed_df = documents.recover_keys(_read_raw_feed(spark, data_dir)).select(
        "feed_seq", "row_key", "recovery", "payload"
    )
    return split_by_key(keyed_df, f"{output}/recovered", f"{output}/quarantine")


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each document's timestamp string to UTC, flagging missing or unparseable values."""
    return documents.parse_timestamp(
        read_table(spark, data_dir, "log_docs").select("id", "time_stamp")
    )


def format_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the replay tracker's creation timestamps for use in date range queries."""
    files_df = read_table(spark, data_dir, "replay_tracker")
    return documents.format_timestamp(files_df, "created_date").select(
        "id", "formatted"
    )


def _read_raw_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_feed").select("feed_seq", "payload")
