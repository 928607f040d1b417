"""Helpers for adding expensive columns and for escaping and generating column names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode


def with_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate ``expr`` only once per row.

    The optimizer inlines an ordinary column's expression into every filter that references it, which
    would parse the same text several times. A generator acts as an optimization barrier.
    """
    return df.select("*", explode(array(expr)).alias(name))


def exact_column(name: str) -> Column:
    """Return the top-level column ``name``, escaping any dots or backticks in the name."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Prefix ``name`` with underscores until it does not collide with any column in ``dfs``."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name
