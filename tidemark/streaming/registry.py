"""A registry of the distinct document schemas in a schemaless feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidemark.operators.documents import log_rejects, with_json_tree
from tidemark.operators.latest import CHANGE_KEY
from tidemark.sources.batch_table import BatchTable, Upkeep
from tidemark.streaming.subscription import Subscription
from tidemark.workspace import cached

_CHANGE_SCHEMA = "shard string, doc_version bigint, indexed_at timestamp_ntz"


def _aggregate_schema_counts(schemas: DataFrame) -> DataFrame:
    totals = schemas.groupBy("schema_id").agg(
        F.min(struct("indexed_at", "doc_version", "shard")).alias("first"),
        any_value("entries").alias("entries"),
        F.sum("changes").alias("changes"),
    )
    return totals.select(
        "first.shard",
        "first.doc_version",
        "first.indexed_at",
        "schema_id",
        "entries",
        "changes",
    )
