"""Window functions over groups that are too large for one task.

``Window.partitionBy(group)`` sorts a whole group in one task. This module range-partitions large groups
into slices by sort key and runs the window per slice. State that crosses slice boundaries (such as row
offsets and last non-null values) is aggregated separately, with one row per slice.
"""

from __future__ import annotations

from collections.abc import Sequence
from copy import copy

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    from_json,
    get,
    last,
    lead,
    lit,
    min_by,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from tidemark.operators.joins import broadcast_if_small, null_safe_isin
from tidemark.operators.latest import latest_value

SLICE_ROWS = 100_000
MAX_SLICE_BOUNDARIES = 16_384

_SAMPLES_PER_SLICE = 16
_SLICE_COLUMN = "_slice"
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


class OrderedGroups:
    """Rows sorted in ascending order within each group, with ``with_...`` methods that add window columns.

    The constructor eagerly counts the rows and, for large inputs, samples their sort keys. The sample
    only determines the slice boundaries: results are exact for any choice of boundaries.

    Args:
        rows: The input. It is read more than once, so materialize it first if it is expensive to compute.
        group: The column to partition by, or None to treat all rows as one group.
        order: Sort columns that uniquely identify a row within its group. Nulls sort first.
        drop_copies: Whether to deduplicate rows on the group and order columns.
        slice_rows: The row count above which a group is split. It is raised as needed to stay within
            ``MAX_SLICE_BOUNDARIES``.
    """

    def __init__(
        self,
        rows: DataFrame,
        group: str | None,
        order: Sequence[str],
        *,
        drop_copies: bool = False,
        slice_rows: int | None = None,
    ):
        self._group = [group] if group else []
        self._order = list(order)
        self._drop_copies = drop_copies
        self._rows, self._cut_rows, self._parts = rows, None, self._group

        boundaries = self._choose_cuts(rows, slice_rows or SLICE_ROWS)
        if boundaries:
            is_split = (
                null_safe_isin(group, {boundary.group for boundary in boundaries})
                if group
                else lit(True)
            )
            slice_index = self._slice_no(
                rows, [boundary.key for boundary in boundaries]
            )
            self._rows = rows.withColumn(
                _SLICE_COLUMN, when(is_split, slice_index).otherwise(0)
            )
            self._cut_rows = rows.filter(is_split).withColumn(
                _SLICE_COLUMN, slice_index
            )
            self._parts = [_SLICE_COLUMN, *self._group]
        self._in_slice = Window.partitionBy(*self._parts).orderBy(*order)
        self._over_slices = Window.partitionBy(*self._group).orderBy(_SLICE_COLUMN)

        if (
            drop_copies
            and self._parts
            and all(boundary.hits == 1 for boundary in boundaries)
        ):
            # No row has enough duplicates to fill a slice, so deduplication can reuse the window's shuffle.
            self._rows = self._rows.repartition(*self._parts)
        self._rows = self._once(self._rows)

    @property
    def rows(self) -> DataFrame:
        """The input with the added columns."""
        return self._rows.drop(_SLICE_COLUMN)

    def with_position(self, name: str) -> OrderedGroups:
        """Add the 1-based row number within each group."""
        local_row_number = F.row_number().over(self._in_slice).cast("long")
        if self._cut_rows is None:
            return self._with(name, local_row_number)
        slice_sizes = self._per_slice(self._once(self._cut_rows), F.count("*"))
        row_offset = F.sum("_summary").over(_preceding_rows(self._over_slices))
        return self._with(
            name,
            local_row_number + coalesce("_carried", lit(0)),
            slice_sizes,
            row_offset,
        )

    def with_last_known(self, column: str, name: str) -> OrderedGroups:
        """Add the last non-null value of ``column`` among the preceding rows of the group."""
        local_last = last(column, ignorenulls=True).over(
            _preceding_rows(self._in_slice)
        )
        if self._cut_rows is None:
            return self._with(name, local_last)
        last_per_slice = self._per_slice(
            self._cut_rows, latest_value(column, struct(*self._order))
        )
        preceding_last = last("_summary", ignorenulls=True).over(
            _preceding_rows(self._over_slices)
        )
        return self._with(
            name, coalesce(local_last, "_carried"), last_per_slice, preceding_last
        )

    def with_following(self, column: str, count: int, name: str) -> OrderedGroups:
        """Add an array of the values of ``column`` in up to ``count`` following rows of the group."""
        wrapped = struct(col(column).alias("value"))
        leads = array_compact(
            array(*[lead(wrapped, n).over(self._in_slice) for n in range(1, count + 1)])
        )
        if self._cut_rows is None:
            return self._with(name, leads["value"])
        if count == 1:
            slice_heads = self._per_slice(
                self._cut_rows, array(min_by(wrapped, struct(*self._order)))
            )
        else:
            ranked = self._once(self._cut_rows).withColumn(
                "_place", F.row_number().over(self._in_slice)
            )
            sorted_values = sort_array(
                collect_list(struct("_place", wrapped.alias("box")))
            )["box"]
            slice_heads = self._per_slice(
                ranked.filter(col("_place") <= count), sorted_values
            )
        next_heads = flatten(
            collect_list("_summary").over(self._over_slices.rowsBetween(1, count))
        )
        following = F.slice(concat(leads, coalesce("_carried", array())), 1, count)
        return self._with(name, following["value"], slice_heads, next_heads)

    def _once(self, df: DataFrame) -> DataFrame:
        return (
            df.dropDuplicates([*self._parts, *self._order]) if self._drop_copies else df
        )

    def _per_slice(self, df: DataFrame, agg_expr: Column) -> DataFrame:
        return df.groupBy(*self._parts).agg(agg_expr.alias("_summary"))

    def _with(
        self,
        name: str,
        value: Column,
        summaries: DataFrame | None = None,
        carried: Column | None = None,
    ) -> OrderedGroups:
        """Add ``value`` as a column. It may reference ``_carried``, the result of ``carried`` over ``summaries``."""
        df = self._rows
        if summaries is not None:
            # Each boundary creates at most two slices, so there are at most 2 * MAX_SLICE_BOUNDARIES summaries.
            slice_key = struct(*self._parts)
            slice_state = summaries.select(
                slice_key.alias("_carried_to"), carried.alias("_carried")
            )
            df = df.join(
                broadcast_if_small(slice_state), slice_key == col("_carried_to"), "left"
            )
        result = copy(self)
        result._rows = df.withColumn(name, value).drop("_carried_to", "_carried")
        return result

    def _choose_cuts(self, df: DataFrame, slice_rows: int) -> list[Row]:
        """Sample up to ``MAX_SLICE_BOUNDARIES`` sort keys, as JSON, about one slice apart within each group."""
        row_count = df.count()
        if row_count <= slice_rows:
            return []
        slice_rows = max(slice_rows, -(-row_count // MAX_SLICE_BOUNDARIES))
        step = min(slice_rows, _SAMPLES_PER_SLICE)
        sample = df.select(*self._group, *self._order).sample(step / slice_rows, seed=0)
        row_number = F.row_number().over(
            Window.partitionBy(*self._group).orderBy(*self._order)
        )
        boundaries = sample.withColumn("_place", row_number).filter(
            col("_place") % step == 0
        )
        json_key = to_json(struct(*self._group, *self._order), _JSON_OPTIONS)
        grouped = boundaries.groupBy(
            json_key.alias("key"), *[col(group).alias("group") for group in self._group]
        )
        return (
            grouped.agg(F.count("*").alias("hits"))
            .limit(MAX_SLICE_BOUNDARIES)
            .collect()
        )

    def _slice_no(self, df: DataFrame, boundaries: list[str]) -> Column:
        """Count the boundaries at or below the row's sort key, using binary search over a constant array."""
        key = struct(*self._group, *self._order)
        key_type = df.select(key).schema[0].dataType
        sorted_keys = sort_array(
            from_json(
                lit(f"[{','.join(boundaries)}]"), ArrayType(key_type), _JSON_OPTIONS
            )
        )
        strides = lit(
            [1 << bit for bit in reversed(range(len(boundaries).bit_length()))]
        )
        return aggregate(
            strides,
            lit(0),
            lambda acc, stride: when(
                get(sorted_keys, acc + stride - 1) <= key, acc + stride
            ).otherwise(acc),
        )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
