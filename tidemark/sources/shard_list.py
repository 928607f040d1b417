"""Persist a feed's known shards so that polls can discover new ones without scanning its full history."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.joins import create_local_table
from tidemark.operators.shards import discover_new_shards
from tidemark.sources.batch_table import BatchTable, Upkeep

# Above this many new files, filtering by file name is slower than a full scan.
_MAX_SELECTED_FILES = 2_000


class ShardList:
    """Tracks the known shards and already scanned files of a feed whose files are immutable.

    It stores one name per file, as Spark itself does for any scan. All topics on a feed can share one list.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = "is_file boolean, name string"
        self._table = BatchTable(
            spark, path, schema, lambda df: df.distinct(), upkeep=Upkeep()
        )

    def refresh(self, changes_df: DataFrame) -> list[str]:
        """Record new shards and return all seen so far. ``changes_df`` must be a plain scan; only new files are read."""
        stored_rows = self._table.read().collect()
        known_shards = {name for is_file, name in stored_rows if not is_file}
        input_files = set(changes_df.inputFiles())
        new_files = input_files - {name for is_file, name in stored_rows if is_file}
        if new_files < input_files and len(new_files) <= _MAX_SELECTED_FILES:
            file_names = {file.rpartition("/")[2] for file in new_files}
            changes_df = changes_df.filter(
                changes_df.metadataColumn("_metadata")["file_name"].isin(
                    *file_names, *map(unquote, file_names)
                )
            )
        new_shards = discover_new_shards(changes_df, known_shards)
        if new_rows := [
            *((False, shard) for shard in new_shards),
            *((True, file) for file in new_files),
        ]:
            self._table.append(
                create_local_table(
                    changes_df.sparkSession, new_rows, self._table.schema.toDDL()
                ).coalesce(1)
            )
        return sorted([*known_shards, *new_shards])
