"""Ingest a schemaless feed into a typed table with schema evolution."""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidemark.operators import inferred_table
from tidemark.operators.documents import with_json_tree
from tidemark.operators.inferred_table import RECORD_COLUMNS, FieldType, TableLayout
from tidemark.sources import filesystem
from tidemark.sources.batch_table import BatchTable
from tidemark.streaming.subscription import Subscription
from tidemark.workspace import cached

_FIELD_TYPES_SCHEMA = "number bigint, field string, value_type string"


class EvolvingTable:
    """A persisted ``inferred_table``. Adding or widening a field, at any depth, never rewrites a file.

    The schema is an append-only list of field types, and its length is the schema version. Each batch is
    stored under the version current at write time, and upgraded to the latest version on read.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._data_path = f"{path}/data"
        self._types = BatchTable(spark, f"{path}/schema", _FIELD_TYPES_SCHEMA)

    def follow(self, feed: DataFrame, subscription: Subscription) -> StreamingQuery:
        """Stream the feed into the table. Only one subscription may write to it."""
        return subscription.to_handler(
            feed.select("feed_seq", "received_at", "payload"), self.append
        )

    def append(self, records: DataFrame, batch_id: str) -> None:
        """Write any new field types in ``records`` to the schema, then write the records. Idempotent.

        The schema is only written once Spark has accepted a plan for it, so it never leaves the table unreadable.
        """
        with cached(with_json_tree(records)) as parsed:
            known_types = self.field_types()
            layout = inferred_table.infer_layout(
                parsed, "feed_seq", known_types, RECORD_COLUMNS
            )
            types = layout.field_types
            stored_records = inferred_table.to_stored_records(parsed, layout)
            if new_types := [
                {"number": i, **types[i]._asdict()}
                for i in range(len(known_types), len(types))
            ]:
                new_types_df = self._spark.createDataFrame(
                    pa.Table.from_pylist(new_types)
                ).coalesce(1)
                self._types.append(new_types_df, f"from-{len(known_types)}")
            if not any(
                self._data(version, layout).holds(batch_id)
                for version in self._versions()[-1:]
            ):
                self._data(len(types), layout).append(stored_records, batch_id)

    def read(self) -> DataFrame:
        """Read all records using the latest schema."""
        versions = self._versions()
        types = self.field_types()
        latest_layout = TableLayout(types, RECORD_COLUMNS)

        def read_and_upgrade(version: int) -> DataFrame:
            layout = TableLayout(types[:version], RECORD_COLUMNS)
            document = latest_layout.store(layout.restore(col("document")))
            return self._data(version, layout).read().withColumn("document", document)

        upgraded_dfs = [
            read_and_upgrade(version) for version in versions if version < len(types)
        ]
        latest_df = self._data(len(types), latest_layout).read()
        return inferred_table.expand_document_columns(
            reduce(lambda acc, df: acc.union(df), upgraded_dfs, latest_df),
            latest_layout,
        )

    def field_types(self) -> list[FieldType]:
        """Return the stored field types in the order they were added."""
        return [FieldType(*row[1:]) for row in sorted(self._types.read().collect())]

    def _versions(self) -> list[int]:
        return sorted(map(int, filesystem.children(self._spark, self._data_path)))

    def _data(self, version: int, layout: TableLayout) -> BatchTable:
        record_schema = StructType.fromDDL(
            ", ".join(
                f"{name} {data_type}" for name, data_type in RECORD_COLUMNS.items()
            )
        )
        return BatchTable(
            self._spark,
            f"{self._data_path}/{version}",
            record_schema.add("document", layout.stored_type),
        )
