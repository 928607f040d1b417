"""Approximate aggregations using small, mergeable sketches. The input rows are never shuffled."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    pmod,
    spark_partition_id,
    struct,
    to_date,
    when,
    xxhash64,
)

from tidemark.functions.log_lines import indexing_delay

DELAY_QUANTILES = {"p50_us": 0.5, "p90_us": 0.9, "p99_us": 0.99}
HEAVY_HITTER_SHARE = 0.0025

# Relative standard error of 0.8%.
_HLL_LOG_REGISTERS = 14
# Normalized rank error of about 0.15%.
_KLL_SIZE = 2_000
# Counts are overestimated by at most 0.043% of the total row count.
_MAX_TRACKED_VALUES = 6_000
_MIN_HEAVY_HITTER_SHARE = 0.001
# False positive rate of about 0.6%.
_FILTER_KEYS_PER_WORD = 4
_FILTER_BITS_PER_KEY = 5
_FILTER_MIN_WORDS = 64

_MERGE_FAN_IN = 256


def estimate_distinct_by_day(changes: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Return daily delivery counts and approximate distinct counts of documents, files and timestamp strings.

    ``documents_<n>d`` covers a trailing window. It merges the daily sketches, so the feed is read only once.
    """
    source_columns = {
        "documents": "id",
        "files": "file_name",
        "time_keys": "time_stamp",
    }

    def build_sketch(column: str) -> Column:
        # Hash the values first because the sketch ignores empty strings.
        return hll_sketch_agg(
            when(col(column).isNotNull(), xxhash64(column)), _HLL_LOG_REGISTERS
        )

    partial_sketches = changes.groupBy(
        to_date("indexed_at").alias("day"), _merge_group()
    ).agg(
        count("*").alias("deliveries"),
        *[build_sketch(column).alias(name) for name, column in source_columns.items()],
    )
    daily_sketches = partial_sketches.groupBy("day").agg(
        F.sum("deliveries").alias("deliveries"),
        *[hll_union_agg(name).alias(name) for name in source_columns],
    )

    def current_day_value(value: Column) -> Column:
        return F.max(when(col("age") == 0, value))

    exploded = daily_sketches.withColumn(
        "age", explode(lit(list(range(trailing_days))))
    )
    report = exploded.groupBy(date_add("day", "age").alias("indexed_day")).agg(
        current_day_value(col("deliveries")).alias("deliveries"),
        *[
            current_day_value(_estimate_cardinality(col(name))).alias(name)
            for name in source_columns
        ],
        _estimate_cardinality(hll_union_agg("documents")).alias(
            f"documents_{trailing_days}d"
        ),
    )
    return report.filter(col("deliveries").isNotNull())


def estimate_delay_quantiles(changes: DataFrame) -> DataFrame:
    """For each shard, count the deliveries with a parseable timestamp and estimate their indexing delay quantiles."""
    delays = changes.select("shard", indexing_delay().alias("delay"))
    partial_sketches = delays.groupBy("shard", _merge_group()).agg(
        count("delay").alias("timed_rows"),
        kll_sketch_agg_bigint("delay", _KLL_SIZE).alias("sketch"),
    )
    merged = (
        partial_sketches.filter(col("timed_rows") > 0)
        .groupBy("shard")
        .agg(
            F.sum("timed_rows").alias("timed_rows"),
            kll_merge_agg_bigint("sketch").alias("sketch"),
        )
    )
    quantiles = [
        kll_sketch_get_quantile_bigint("sketch", lit(rank)).alias(name)
        for name, rank in DELAY_QUANTILES.items()
    ]
    return merged.select("shard", "timed_rows", *quantiles)


def find_heavy_hitters(
    df: DataFrame, fields: Sequence[str], share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return the non-null values of each string field that are estimated to occur in at least ``share`` of the rows."""
    if not _MIN_HEAVY_HITTER_SHARE <= share <= 1:
        raise ValueError(
            f"share must be from {_MIN_HEAVY_HITTER_SHARE} to 1, not {share}"
        )

    def top_k(phase: str, column: str, size: int) -> Column:
        return call_function(f"approx_top_k_{phase}", col(column), lit(size))

    sketches = [
        struct(
            lit(field).alias("field_name"),
            top_k("accumulate", field, _MAX_TRACKED_VALUES).alias("sketch"),
        )
        for field in fields
    ]
    partial_sketches = df.groupBy(_merge_group()).agg(
        count("*").alias("total"), array(*sketches).alias("sketches")
    )
    merged = (
        partial_sketches.select("total", inline("sketches"))
        .groupBy("field_name")
        .agg(
            F.sum("total").alias("total"),
            top_k("combine", "sketch", _MAX_TRACKED_VALUES).alias("sketch"),
        )
    )
    # There are at most 1 / share heavy hitters; fetch twice as many to allow for estimation error.
    candidates = merged.select(
        "field_name", "total", inline(top_k("estimate", "sketch", int(2 / share)))
    )
    return candidates.filter(
        col("item").isNotNull() & (col("count") >= col("total") * share)
    ).select(
        "field_name",
        col("item").alias("hot_value"),
        col("count").alias("estimated_rows"),
    )


def build_bloom_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a blocked Bloom filter of the keys as a table of 64-bit words, using two bytes per key.

    All bits of a key are in the same word, so the filter can be built with an aggregation and probed
    with a join, and never has to fit on a single machine.
    """
    num_words = max(_FILTER_MIN_WORDS, df.count() // _FILTER_KEYS_PER_WORD)
    words = df.groupBy(_word_index(key, num_words).alias("word_no")).agg(
        bit_or(_key_bit_mask(key)).alias("bits")
    )
    return words.withColumn("words", lit(num_words).cast("long"))


def probe_bloom_filter(df: DataFrame, key: str, bloom_filter: DataFrame) -> DataFrame:
    """Add ``maybe_stored`` to rows with distinct keys. False means that the key is definitely not in the filter."""
    first_row = bloom_filter.select("words").first()
    if first_row is None:
        return df.withColumn("maybe_stored", lit(False))
    joined = df.join(
        bloom_filter, _word_index(key, first_row.words) == col("word_no"), "left"
    )
    all_bits_set = (
        col("bits").bitwiseAND(_key_bit_mask(key)).eqNullSafe(_key_bit_mask(key))
    )
    return joined.select(*df.columns, all_bits_set.alias("maybe_stored"))


def _estimate_cardinality(sketch: Column) -> Column:
    """Estimate the distinct count after a self-union, since an unmerged sketch's estimate depends on input order."""
    return hll_sketch_estimate(hll_union(sketch, sketch))


def _word_index(key: str, num_words: int) -> Column:
    return pmod(xxhash64(key), lit(num_words))


def _key_bit_mask(key: str) -> Column:
    """Return a 64-bit mask with the key's bits set. ``shiftleft`` uses only the lowest six bits of each hash."""
    one = lit(1).cast("long")
    bits = [
        call_function("shiftleft", one, F.hash(key, lit(seed)))
        for seed in range(_FILTER_BITS_PER_KEY)
    ]
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def _merge_group() -> Column:
    """Return the grouping key for a two-stage merge, so that no task receives a sketch from every input split."""
    return (spark_partition_id() % _MERGE_FAN_IN).alias("merge_group")
