"""Per-shard version range filters that support predicate pushdown, so scans can skip files and row groups."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

MAX_VERSION = 2**63 - 1
MAX_PUSHED_SPANS = 200


class VersionRange(NamedTuple):
    """A range of a shard's versions, from ``after`` (exclusive) to ``until`` (inclusive)."""

    shard: str
    after: int
    until: int = MAX_VERSION


def version_range_predicate(ranges: Iterable[VersionRange]) -> Column:
    """Build a pushdown predicate with literal bounds that matches every change in the given ranges.

    Each shard has its own bounds, so a lagging shard doesn't force a scan of the other shards' history. Beyond
    ``MAX_PUSHED_SPANS``, ranges with nearby start versions share bounds, so some changes outside them also match.
    """
    merged: list[VersionRange] = []
    for current in sorted(ranges):
        if (
            merged
            and merged[-1].shard == current.shard
            and current.after <= merged[-1].until
        ):
            merged[-1] = merged[-1]._replace(until=max(merged[-1].until, current.until))
        else:
            merged.append(current)
    merged.sort(key=attrgetter("after"))
    chunk_size = max(1, -(-len(merged) // MAX_PUSHED_SPANS))
    return _any_of(
        [
            _covering_predicate(merged[i : i + chunk_size])
            for i in range(0, len(merged), chunk_size)
        ]
    )


def discover_new_shards(
    changes: DataFrame, known_shards: Collection[str] = ()
) -> list[str]:
    """Return the shards that are not in ``known_shards``.

    The result is safe to collect because the shard count scales with a collection's servers, not its documents.
    Only the shard column is read, and files that contain just one known shard are skipped.
    """
    return [
        row[0]
        for row in changes.filter(~col("shard").isin(*known_shards))
        .select("shard")
        .distinct()
        .collect()
    ]


def _covering_predicate(ranges: Sequence[VersionRange]) -> Column:
    shards = sorted({r.shard for r in ranges})
    version = col("doc_version")
    until = max(r.until for r in ranges)
    condition = col("shard").isin(shards) & (version > ranges[0].after)
    return condition if until == MAX_VERSION else condition & (version <= until)


def _any_of(conditions: Sequence[Column]) -> Column:
    if len(conditions) < 2:
        return conditions[0] if conditions else lit(False)
    return _any_of(conditions[: len(conditions) // 2]) | _any_of(
        conditions[len(conditions) // 2 :]
    )
