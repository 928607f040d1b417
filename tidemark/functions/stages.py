"""Predicates on the replay tracker's stage flags."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col

# A file's processing stages, and the flag values that mark a stage as unfinished or done.
STAGES = ("indexing", "persistence")
UNFINISHED_FLAGS = ("0", "")
DONE_FLAG = "1"


def is_unfinished(flag_col: str, null_pending: bool = False) -> Column:
    """Check whether the stage is unfinished. A null flag counts as unfinished if ``null_pending`` is set.

    Never returns null. Invalid values such as a space or ``00`` are neither unfinished nor done.
    """
    has_unfinished_flag = col(flag_col).isin(*UNFINISHED_FLAGS)
    return (
        col(flag_col).isNull() | has_unfinished_flag
        if null_pending
        else col(flag_col).isNotNull() & has_unfinished_flag
    )


def is_done(flag_col: str) -> Column:
    """Check whether the stage is done. Never returns null."""
    return col(flag_col).eqNullSafe(DONE_FLAG)


def is_pending(flag_cols: Sequence[str] = STAGES, null_pending: bool = False) -> Column:
    """Check whether any stage is unfinished, meaning the file needs to be replayed. Never returns null."""
    return reduce(
        operator.or_, (is_unfinished(flag_col, null_pending) for flag_col in flag_cols)
    )
