"""Write JSON documents to a single nested, typed table with an inferred schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tidemark.operators.documents import log_rejects, with_json_tree
from tidemark.operators.inferred_table import STORED_COLUMNS, TableLayout, infer_layout
from tidemark.operators.latest import CHANGE_KEY
from tidemark.workspace import cached, write_table


def write_nested_table(
    changes_df: DataFrame, path: str, rejected_path: str
) -> tuple[DataFrame, TableLayout]:
    """Deduplicate changes and write each payload as a ``document``, using one schema inferred from all payloads.

    Payloads that fail to parse are written to ``rejected_path`` with their rejection reason, and logged.
    Returns the table as read back from storage, and its layout.
    """
    with cached(
        with_json_tree(changes_df.select(*CHANGE_KEY, "payload").distinct())
    ) as parsed_df:
        document = col("document")
        is_valid = col("reason").isNull()
        rejected_df = parsed_df.filter(~is_valid).select(
            *CHANGE_KEY, "reason", "payload"
        )
        log_rejects(write_table(rejected_df, rejected_path), rejected_path)
        layout = infer_layout(parsed_df, "doc_version")
        output_columns = {
            "document": layout.store(document),
            "overflow": layout.overflow(document),
        }
        documents_df = (
            parsed_df.filter(is_valid)
            .withColumns(output_columns)
            .select(*CHANGE_KEY, *STORED_COLUMNS)
        )
        return write_table(documents_df, path), layout
