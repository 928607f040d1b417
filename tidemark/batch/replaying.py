"""Replay unfinished files by resending their documents and marking their stages as done."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tidemark.functions.stages import DONE_FLAG, STAGES, is_pending, is_unfinished
from tidemark.operators.joins import salted_lookup_join
from tidemark.operators.replay import filter_created_between, is_created_between
from tidemark.operators.replay_writes import VALUE_COLUMNS
from tidemark.sources.batch_table import BatchTable
from tidemark.sources.stores import StoredReplayTracker

# An attempt is identified by the file and the sequence number of the update that left its stage flag unfinished.
# Flags from the tracker's initial load sort before all updates.
_ATTEMPT_KEY = ["file_name", "flag_seq"]
_MIN_SEQUENCE_NUMBER = -(2**63)


def run_replay(
    tracker: StoredReplayTracker,
    documents_df: DataFrame,
    start: str,
    end: str,
    output_path: str,
) -> DataFrame:
    """Replay the unfinished stages of files created strictly between ``start`` and ``end`` (UTC timestamp strings).

    Each stage has a table under ``output_path`` that receives the documents with their file's ``replay`` instruction.
    Each sent document records the update that left its flag unfinished, and flags are only set from rows already
    in the stage's table. An interrupted run can therefore be restarted without data loss or duplicates, while a
    file that fails again is resent. Concurrent replays are not supported.

    Returns the updated tracker with each file's ``outcome`` and the number of documents sent to each stage.
    """
    selected_df = filter_created_between(tracker.read_stamped(), start, end)
    sent_count_dfs = []
    schema = f"{documents_df.schema.toDDL()}, replay string, flag_seq bigint"
    for stage in STAGES:
        stage_table = BatchTable(
            documents_df.sparkSession, f"{output_path}/{stage}", schema
        )
        flag_seq = coalesce(f"{stage}_seq", lit(_MIN_SEQUENCE_NUMBER)).alias("flag_seq")
        pending_df = selected_df.filter(is_unfinished(stage)).select(
            col("id").alias("file_name"), "replay", flag_seq
        )
        unsent_df = pending_df.join(
            stage_table.read().select(*_ATTEMPT_KEY).distinct(), _ATTEMPT_KEY, "anti"
        )
        stage_table.append(salted_lookup_join(documents_df, unsent_df, "file_name"))

        sent_df = stage_table.read().groupBy(*_ATTEMPT_KEY).count()
        completed_df = (
            sent_df.join(pending_df, _ATTEMPT_KEY, "semi")
            .select(*_ATTEMPT_KEY)
            .toDF("id", "update_seq")
        )
        tracker.upsert(
            completed_df.withColumns(
                {
                    name: lit(DONE_FLAG if name == stage else None)
                    for name in VALUE_COLUMNS
                }
            )
        )
        sent_count_dfs.append(
            sent_df.groupBy(col("file_name").alias("id")).agg(
                F.sum("count").alias(f"sent_to_{stage}")
            )
        )
    return _with_outcomes(tracker.read(), sent_count_dfs, start, end)


def _with_outcomes(
    files_df: DataFrame, sent_count_dfs: list[DataFrame], start: str, end: str
) -> DataFrame:
    sent_columns = [f"sent_to_{stage}" for stage in STAGES]
    in_range = is_created_between(start, end)
    joined_df = files_df
    for sent_count_df in sent_count_dfs:
        joined_df = joined_df.join(sent_count_df, "id", "left")
    outcome = (
        when(in_range & is_pending(), "no_documents")
        .when(in_range & coalesce(*sent_columns).isNotNull(), "replayed")
        .otherwise("not_selected")
    )
    return joined_df.select(
        *files_df.columns, outcome.alias("outcome"), *sent_columns
    ).fillna(0, sent_columns)
