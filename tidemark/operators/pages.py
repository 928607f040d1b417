"""Cursor-based topic pagination whose cost depends on the page rather than on the size of the backlog.

The search scans a window of versions just past the cursor, then successively wider windows until the page is full or
the feed ends. Window bounds are pushed down as literals, so when files are clustered by version, as in a feed, the
rest of the backlog is never read. No window is scanned twice for a topic, and all topics share each pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, pmod, xxhash64

from tidemark.operators.cursors import CURSOR_KEY, PAGE_SIZE, get_saved_positions
from tidemark.operators.joins import create_local_table
from tidemark.operators.latest import CHANGE_KEY
from tidemark.operators.shards import (
    MAX_VERSION,
    VersionRange,
    discover_new_shards,
    version_range_predicate,
)
from tidemark.operators.topics import (
    START_VERSION,
    Topic,
    match_topics,
    apply_topic_filter,
)
from tidemark.workspace import generate_temp_path

# Target size of the first window, in pages of changes per shard.
FIRST_WINDOW_PAGES = 64
# Number of (topic, shard) positions tracked per search. Above this, topics are searched in batches.
POSITIONS_PER_SEARCH = 20_000

_WINDOW_GROWTH_FACTOR = 4
_SAMPLE_ROWS = 2_048
_CURSOR_UPDATE_SCHEMA = (
    "topic_id string, shard string, cursor_version bigint, delivered bigint"
)

Positions = Mapping[tuple[str, str], int]


class Page(NamedTuple):
    """A page's highest version and number of changes."""

    last: int
    size: int


def fetch_topic_page(
    changes_df: DataFrame,
    topic: Topic,
    cursors_df: DataFrame,
    page_rows: int = PAGE_SIZE,
    shards: Sequence[str] = (),
) -> DataFrame:
    """Return the topic's next ``page_rows`` distinct changes past its cursor in each shard, with ``topic_id``.

    The search reads only the columns used by the query; full rows are read only for the page itself. If ``shards``
    is empty, shards without a saved position are discovered from the feed.
    """
    saved_positions = get_saved_positions(cursors_df, topic.topic_id)
    polled_shards = shards or [
        *saved_positions,
        *discover_new_shards(changes_df, saved_positions),
    ]
    start_positions = _starts(
        changes_df,
        [topic.topic_id],
        polled_shards,
        {
            (topic.topic_id, shard): version
            for shard, version in saved_positions.items()
        },
    )
    topic_id = lit(topic.topic_id).alias("topic_id")
    pages = find_pages(
        changes_df,
        apply_topic_filter(changes_df, topic.query).select(topic_id, *CHANGE_KEY),
        start_positions,
        page_rows,
    )

    version_ranges = [
        VersionRange(key[1], start_positions[key], page.last)
        for key, page in pages.items()
    ]
    bounds_df = create_local_table(
        changes_df.sparkSession,
        version_ranges,
        "shard string, _after bigint, _until bigint",
    )
    matches_df = topic.select(
        changes_df.filter(version_range_predicate(version_ranges))
    )
    page_df = matches_df.join(broadcast(bounds_df), "shard").filter(
        "doc_version > _after AND doc_version <= _until"
    )
    return (
        page_df.drop("_after", "_until")
        .dropDuplicates(list(CHANGE_KEY))
        .select(topic_id, "*")
    )


def compute_next_positions(
    changes_df: DataFrame,
    topics: DataFrame,
    cursors_df: DataFrame,
    page_rows: int = PAGE_SIZE,
    shards: Sequence[str] = (),
) -> DataFrame:
    """Return the new ``cursor_version`` and ``delivered`` count for each topic and shard that has a next page."""
    spark, shards = changes_df.sparkSession, shards or discover_new_shards(changes_df)

    def search_batch(topic_batch_df: DataFrame) -> DataFrame:
        cursor_rows = (
            topic_batch_df.select("topic_id")
            .join(cursors_df.filter(col("shard").isin(*shards)), "topic_id", "left")
            .collect()
        )
        saved_positions = {
            (row["topic_id"], row["shard"]): row["cursor_version"]
            for row in cursor_rows
        }
        start_positions = _starts(
            changes_df,
            sorted({row["topic_id"] for row in cursor_rows}),
            shards,
            saved_positions,
        )
        # A batch has few topics, so coalesce to one partition to group them without a shuffle.
        pages = find_pages(
            changes_df,
            match_topics(changes_df, topic_batch_df.coalesce(1)),
            start_positions,
            page_rows,
        )
        return create_local_table(
            spark, [(*key, *page) for key, page in pages.items()], _CURSOR_UPDATE_SCHEMA
        ).coalesce(1)

    num_batches = -(-topics.count() * len(shards) // POSITIONS_PER_SEARCH)
    if num_batches <= 1:
        return search_batch(topics)
    output_dir = generate_temp_path(spark, "positions")
    for batch_index in range(num_batches):
        search_batch(
            topics.filter(pmod(xxhash64("topic_id"), lit(num_batches)) == batch_index)
        ).write.parquet(output_dir, "append")
    return spark.read.parquet(output_dir)


def find_pages(
    changes_df: DataFrame,
    matches_df: DataFrame,
    start_positions: Positions,
    page_rows: int,
) -> dict[tuple, Page]:
    """Find the next page per topic and shard, omitting empty pages. ``matches_df`` holds changes tagged with a topic."""
    if page_rows < 1:
        raise ValueError("a page needs room for a change")
    scan_positions, pages, width = dict(start_positions), {}, 0
    while scan_positions:
        backlog_df = changes_df.filter(
            version_range_predicate(
                VersionRange(shard, version)
                for (_, shard), version in scan_positions.items()
            )
        )
        if not (sample_rows := backlog_df.select(*CHANGE_KEY).take(_SAMPLE_ROWS)):
            break
        width = max(
            _WINDOW_GROWTH_FACTOR * width,
            FIRST_WINDOW_PAGES * page_rows * _estimate_version_gap(sample_rows),
        )
        is_last_window = len(sample_rows) < _SAMPLE_ROWS
        window_ends = {
            key: MAX_VERSION if is_last_window else min(start + width, MAX_VERSION)
            for key, start in scan_positions.items()
        }
        remaining_capacity = {
            key: page_rows - pages.get(key, Page(0, 0)).size for key in scan_positions
        }
        windows = [
            (*key, scan_positions[key], window_ends[key], remaining_capacity[key])
            for key in scan_positions
        ]
        for topic_id, shard, last_version, match_count in _scan_version_windows(
            matches_df, windows, page_rows
        ):
            remaining_capacity[topic_id, shard] -= match_count
            pages[topic_id, shard] = Page(
                last_version, page_rows - remaining_capacity[topic_id, shard]
            )
        scan_positions = {
            key: end
            for key, end in window_ends.items()
            if remaining_capacity[key] and end < MAX_VERSION
        }
    return pages


def _starts(
    changes_df: DataFrame,
    topic_ids: Sequence[str],
    shards: Sequence[str],
    saved_positions: Positions,
) -> Positions:
    """Resolve start positions. Versions can begin at any value, so the default is just before the shard's first change."""
    keys = [(topic_id, shard) for topic_id in topic_ids for shard in shards]
    unread_ranges = {
        VersionRange(shard, START_VERSION)
        for topic_id, shard in keys
        if (topic_id, shard) not in saved_positions
    }
    min_versions = (
        dict(
            changes_df.filter(version_range_predicate(unread_ranges))
            .groupBy("shard")
            .min("doc_version")
            .collect()
        )
        if unread_ranges
        else {}
    )
    return {
        key: (
            saved_positions[key] if key in saved_positions else min_versions[key[1]] - 1
        )
        for key in keys
        if key in saved_positions or key[1] in min_versions
    }


def _estimate_version_gap(sample_rows: list[Row]) -> int:
    """Estimate the mean gap between a shard's consecutive versions, excluding the largest 5% as they may span files."""
    gaps = sorted(
        high - low
        for (shard, low), (next_shard, high) in pairwise(sorted(set(sample_rows)))
        if shard == next_shard
    )
    trimmed_gaps = gaps[: len(gaps) * 19 // 20]
    return -(-sum(trimmed_gaps) // len(trimmed_gaps)) if trimmed_gaps else 1


def _scan_version_windows(
    matches_df: DataFrame, windows: list[tuple], page_rows: int
) -> list[tuple]:
    """Return the topic, shard, last version and count of the matches that fit on the page, per window with matches.

    Matches are shuffled by window index and version, so no topic or shard strings are shuffled, hashed or sorted.
    """
    schema = "_window int, topic_id string, shard string, _after bigint, _until bigint, _room bigint"
    bounds_df = create_local_table(
        matches_df.sparkSession,
        [(index, *window) for index, window in enumerate(windows)],
        schema,
    )
    scanned_df = matches_df.filter(
        version_range_predicate(VersionRange(*window[1:4]) for window in windows)
    ).select(*CURSOR_KEY, "doc_version")
    in_window_df = scanned_df.join(broadcast(bounds_df), list(CURSOR_KEY)).filter(
        "doc_version > _after AND doc_version <= _until"
    )
    row_number = F.row_number().over(
        Window.partitionBy("_window").orderBy("doc_version")
    )
    ranked_df = (
        in_window_df.select("_window", "_room", "doc_version")
        .distinct()
        .withColumn("_place", row_number)
    )
    # The literal limit lets each task keep at most one page per window before the shuffle.
    page_df = ranked_df.filter(
        (col("_place") <= page_rows) & (col("_place") <= col("_room"))
    )
    window_stats = (
        page_df.groupBy("_window").agg(F.max("doc_version"), count("*")).collect()
    )
    return [
        (*windows[index][:2], last_version, match_count)
        for index, last_version, match_count in window_stats
    ]
