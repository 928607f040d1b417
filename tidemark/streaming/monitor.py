"""Monitor the feed by writing each micro-batch as JSON and previewing it as a table alongside the snapshot."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidemark.operators.collection import PREVIEW_ROWS, show_table
from tidemark.operators.columns import exact_column
from tidemark.operators.documents import document_to_json
from tidemark.operators.topics import filter_after_start_version
from tidemark.sources.batch_table import BatchTable
from tidemark.streaming.subscription import BatchHandler, Subscription

# Feed polling interval, in seconds.
POLL_SECONDS = 1


def monitor_topic(
    feed: DataFrame,
    snapshot: DataFrame,
    json_path: str,
    subscription: Subscription,
    sink: BatchHandler | None = None,
) -> StreamingQuery:
    """Write new documents as JSON Lines and preview each micro-batch as a table.

    The executors infer the schema from that batch's JSON alone. ``sink`` receives the full parsed batch.
    """
    json_table = BatchTable(
        feed.sparkSession, json_path, "value string", file_format="text"
    )

    def show_batch(documents: DataFrame, batch_id: str) -> None:
        if json_table.append(documents, batch_id).isEmpty():
            return
        parsed = documents.sparkSession.read.json(json_table.folder_of(batch_id))
        snapshot.show(PREVIEW_ROWS)
        parsed.show(PREVIEW_ROWS)
        if sink:
            sink(parsed, batch_id)

    show_table(snapshot)
    return subscription.to_handler(
        filter_after_start_version(feed).select(
            document_to_json(feed.columns).alias("value")
        ),
        show_batch,
    )


def select_fields_by_path(
    df: DataFrame, paths: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Select nested fields by path, returning null for any path missing from the inferred schema."""
    return df.select(
        *[
            _get_nested_field(df.schema, path).alias(name)
            for name, path in paths.items()
        ]
    )


def _get_nested_field(schema: StructType, path: Sequence[str]) -> Column:
    column = None
    for name in path:
        if not isinstance(schema, StructType) or name not in schema.names:
            return lit(None)
        column = exact_column(name) if column is None else column[name]
        schema = schema[name].dataType
    return column
