"""Join helpers for skewed keys and for joins without an equality key."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.functions.numbers import int_divide
from tidemark.functions.timestamps import MICROSECOND, epoch_micros
from tidemark.operators.columns import exact_column, unique_column_name
from tidemark.sources import filesystem
from tidemark.workspace import ScratchSpace, materialize, generate_temp_path

JoinKey = str | Sequence[str]

HOT_KEY_ROWS = 100_000
MAX_HOT_KEYS = 1_000
MAX_BROADCAST_ROWS = 50_000
MAX_BROADCAST_BYTES = 16 * 2**20
FILTER_WORDS = 2**21

_NUM_SALTS = 1_024
_NUM_STREAM_SALTS = 32
_SAMPLES_PER_HOT_KEY = 100

# Keys per Bloom filter word for false positive rates of about 0.05% and 3%, respectively.
_ROOMY_FILTER, _FULL_FILTER = 2, 8
_MIN_FILTER_WORDS = 2**12
# Offsets of the 6-bit slices of a key's hash. Each slice selects one bit in the key's word.
_FILTER_SHIFTS = range(32, 62, 6)
_FILE_BUCKETS_PER_FILTER = 16
_MAX_CONCURRENT_FILTERS = 2

# Bucket widths for interval joins, from an hour to millennia, growing by a factor of _FAN_OUT per level.
_FAN_OUT = 32
_BUCKET_MICROS = [
    timedelta(hours=1) // MICROSECOND * _FAN_OUT**level for level in range(6)
]


def null_safe_isin(column: Column | str, values: Collection[object]) -> Column:
    """Like ``isin``, but also match nulls if ``values`` contains ``None``."""
    column = col(column) if isinstance(column, str) else column
    is_match = column.isin([value for value in values if value is not None])
    return is_match | column.isNull() if None in values else is_match


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from tuples that tasks can read without starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to a join side that is expected to be small, such as one row per shard.

    The input is computed once and measured. Above ``MAX_BROADCAST_ROWS`` or ``MAX_BROADCAST_BYTES`` it is
    materialized for a shuffle join instead. If the other side has hot keys, use ``broadcast_or_salted_join``.
    """
    broadcast_df = _try_broadcast(rows)
    return materialize(rows, "join-side") if broadcast_df is None else broadcast_df


def broadcast_or_salted_join(
    rows: DataFrame, side: DataFrame, key: JoinKey, how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if ``side`` is small enough, and otherwise a join with the hot keys salted.

    A stream cannot be sampled for hot keys, so for streaming input all of ``side`` is replicated across a few salts.
    """
    if (broadcast_df := _try_broadcast(side)) is not None:
        return rows.join(broadcast_df, _columns(key), how)
    materialized_df = materialize(side, "join-side")
    if not rows.isStreaming:
        return salted_lookup_join(rows, materialized_df, key, how)
    salt_col = unique_column_name("_salt", rows, side)
    salted_df = rows.withColumn(salt_col, spark_partition_id() % _NUM_STREAM_SALTS)
    replicated_df = materialized_df.withColumn(
        salt_col, explode(sequence(lit(0), lit(_NUM_STREAM_SALTS - 1)))
    )
    return salted_df.join(replicated_df, [*_columns(key), salt_col], how).drop(salt_col)


def find_hot_keys(rows: DataFrame, key: JoinKey) -> list[object]:
    """Find keys above ``HOT_KEY_ROWS`` rows by sampling. A result longer than ``MAX_HOT_KEYS`` may be truncated."""
    sample_threshold = min(HOT_KEY_ROWS, _SAMPLES_PER_HOT_KEY)
    counts_df = (
        rows.select(_single_key_column(key).alias("key"))
        .sample(sample_threshold / HOT_KEY_ROWS, seed=0)
        .groupBy("key")
        .count()
    )
    return [
        row[0]
        for row in counts_df.where(col("count") >= sample_threshold)
        .limit(MAX_HOT_KEYS + 1)
        .collect()
    ]


def salted_lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: JoinKey,
    how: str = "inner",
    hot: Collection[object] | None = None,
) -> DataFrame:
    """Join ``rows`` (``inner`` or ``left``) to a lookup table with few rows per key, salting hot keys to avoid skew.

    Rows with a hot key are salted, and their lookup rows are replicated across all salts. With more than
    ``MAX_HOT_KEYS`` hot keys, every row is salted and lookup rows are replicated only to the salts their key uses.
    Spark still broadcasts a lookup table that it knows to be small. ``hot`` defaults to
    ``find_hot_keys(rows, key)``; pass it explicitly when ``rows`` is expensive to read twice.
    """
    key_columns = _columns(key)
    hot = find_hot_keys(rows, key) if hot is None else hot
    if not hot:
        return rows.join(lookup_df, key_columns, how)
    # Salting by partition ID also spreads identical rows, and is stable across task retries.
    salt_col = unique_column_name("_salt", rows, lookup_df)
    partition_salt = spark_partition_id() % _NUM_SALTS
    if len(hot) > MAX_HOT_KEYS:
        salted_df = materialize(rows.withColumn(salt_col, partition_salt), "salted")
        replicated_df = lookup_df.join(
            salted_df.select(*key_columns, salt_col).distinct(), key_columns
        )
    else:
        is_hot = null_safe_isin(_single_key_column(key), hot)
        salted_df = rows.withColumn(salt_col, when(is_hot, partition_salt).otherwise(0))
        replicated_df = lookup_df.withColumn(
            salt_col,
            explode(sequence(lit(0), when(is_hot, _NUM_SALTS - 1).otherwise(0))),
        )
    return salted_df.join(replicated_df, [*key_columns, salt_col], how).drop(salt_col)


def prefilter_by_batch_keys(
    table: DataFrame, batch_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Drop rows of a large table that cannot match a key in ``batch_df``, before a join shuffles them.

    The batch keys are broadcast as a Bloom filter sized from the batch's row count, up to ``FILTER_WORDS`` 64-bit
    words. If they exceed its capacity (about 17 million keys), the table's files are read in groups, each with a filter
    of only the keys it contains, and the result is materialized. This caps the false positive rate at about 3% and
    shuffles only keys. A table that is not a file scan cannot be split, so its false positive rate is then higher.
    """
    return _apply_bloom_filters(
        table,
        batch_df,
        key,
        lambda rows, bloom_filter: bloom_filter.filtered(rows, "left_semi"),
    )


def anti_join_batch(
    table: DataFrame, batch_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Anti-join, shuffling only the rows that pass ``prefilter_by_batch_keys``. Both sides are read multiple times."""
    return _apply_bloom_filters(
        table, batch_df, key, lambda rows, bloom_filter: bloom_filter.taken_from(rows)
    )


def join_intervals(
    points_df: DataFrame, time: str, intervals_df: DataFrame, start: str, end: str
) -> DataFrame:
    """Join each point to every interval that contains it (bounds exclusive), using a bucketed equi-join.

    Each interval, whether a minute or a century long, is exploded into the buckets it overlaps at the finest width
    that keeps their count small. Each point is exploded into one bucket per width in use. A pair matches exactly once.
    """
    start_micros = epoch_micros(col(start))
    end_micros = epoch_micros(col(end))
    level_cases = [
        when(end_micros - start_micros <= width * _FAN_OUT, level)
        for level, width in enumerate(_BUCKET_MICROS)
    ]
    with_level_df = intervals_df.where(start_micros < end_micros).withColumn(
        "_level", coalesce(*level_cases, lit(len(level_cases) - 1))
    )
    levels = [row[0] for row in with_level_df.select("_level").distinct().collect()]
    bucket_ids = sequence(
        _cell(start_micros), _cell(end_micros), lit(len(_BUCKET_MICROS)).cast("long")
    )
    interval_buckets_df = with_level_df.withColumn("_cell", explode(bucket_ids)).drop(
        "_level"
    )
    point_buckets_df = (
        points_df.where(col(time).isNotNull())
        .withColumn("_micros", epoch_micros(col(time)))
        .withColumn("_level", explode(lit(levels).cast("array<int>")))
        .withColumn("_cell", _cell(col("_micros")))
    )
    joined_df = broadcast_or_salted_join(point_buckets_df, interval_buckets_df, "_cell")
    return joined_df.where((col(time) > col(start)) & (col(time) < col(end))).drop(
        "_level", "_cell", "_micros"
    )


def _columns(key: JoinKey) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _single_key_column(key: JoinKey) -> Column:
    return col(key) if isinstance(key, str) else xxhash64(*key)


class _KeyBloomFilter:
    """Bloom filter over the keys of a batch of ``size`` rows. A key's bits share one word, so a join can probe it."""

    def __init__(self, batch_df: DataFrame, key: Sequence[str], size: int):
        self._batch, self._key = batch_df, key
        self._n_words = min(max(size // _ROOMY_FILTER, _MIN_FILTER_WORDS), FILTER_WORDS)

    def filtered(self, rows: DataFrame, how: str) -> DataFrame:
        """Return the rows that might match a batch key (``left_semi``) or definitely do not (``left_anti``)."""
        key_hash = _hash_key(self._key)
        word_index = pmod(key_hash, lit(self._n_words))
        key_mask = reduce(
            lambda acc, bit: acc.bitwiseOR(bit),
            [_bit_mask(shiftright(key_hash, shift)) for shift in _FILTER_SHIFTS],
        )
        word_col = unique_column_name("_filter_word", rows)
        bits_col = unique_column_name("_filter_bits", rows)
        filter_df = self._batch.groupBy(word_index.alias(word_col)).agg(
            bit_or(key_mask).alias(bits_col)
        )
        might_contain = (word_index == col(word_col)) & (
            key_mask.bitwiseAND(col(bits_col)) == key_mask
        )
        return rows.join(broadcast(filter_df), might_contain, how)

    def taken_from(self, rows: DataFrame) -> DataFrame:
        """Return the exact anti-join of ``rows`` against the batch keys."""
        candidates_df = self.filtered(rows, "left_semi")
        keys_df = _rename_columns_by_position(
            self._batch.select(*map(exact_column, self._key))
        )
        join_condition = [
            candidates_df[column] == keys_df[i] for i, column in enumerate(self._key)
        ]
        return self.filtered(rows, "left_anti").union(
            candidates_df.join(keys_df, join_condition, "left_anti")
        )


def _apply_bloom_filters(
    table: DataFrame,
    batch_df: DataFrame,
    key: Sequence[str],
    apply_filter: Callable[[DataFrame, _KeyBloomFilter], DataFrame],
) -> DataFrame:
    """Apply a single Bloom filter of the batch keys to the table, or one filter per group of files."""
    size = batch_df.count()
    capacity = FILTER_WORDS * _FULL_FILTER
    if (
        size <= capacity
        or (input_file := filesystem.get_input_file_column(table)) is None
    ):
        return apply_filter(table, _KeyBloomFilter(batch_df, key, size))

    # Hash the files into buckets, then group the buckets by how many batch keys they contain.
    spark = table.sparkSession
    output_dir = generate_temp_path(table.sparkSession, "filtered")
    num_buckets = _FILE_BUCKETS_PER_FILTER * size // capacity
    bucket = pmod(xxhash64(input_file), lit(num_buckets))
    key_hash = _hash_key(key).alias("hash")
    key_struct = struct(
        *[exact_column(column).alias(f"key_{i}") for i, column in enumerate(key)]
    )
    key_buckets_df = table.select(key_hash, bucket.alias("lot")).distinct()
    matched_keys_df = (
        batch_df.select(key_hash, key_struct.alias("key"))
        .distinct()
        .join(key_buckets_df, "hash")
        .drop("hash")
    )
    with ScratchSpace() as scratch, ThreadPoolExecutor(_MAX_CONCURRENT_FILTERS) as pool:
        keys_by_bucket_df = scratch.store(
            matched_keys_df.hint("rebalance", "lot"), "held-keys", partition_by=["lot"]
        )

        def write_filtered_group(group: _FileBucketRange) -> None:
            keys_df = (
                keys_by_bucket_df.where(col("lot").between(group.first, group.last))
                .select("key.*")
                .toDF(*key)
            )
            filtered_df = apply_filter(
                table.where(bucket.between(group.first, group.last)),
                _KeyBloomFilter(keys_df, key, group.keys),
            )
            _rename_columns_by_position(filtered_df).write.parquet(
                f"{output_dir}/{group.first}"
            )

        list(
            pool.map(
                write_filtered_group,
                _group_file_buckets(
                    dict(keys_by_bucket_df.groupBy("lot").count().collect()),
                    num_buckets,
                    capacity,
                ),
            )
        )
    result_df = spark.read.schema(_rename_columns_by_position(table).schema).parquet(
        output_dir, recursiveFileLookup=True
    )
    return result_df.toDF(*table.columns)


class _FileBucketRange(NamedTuple):
    first: int
    last: int
    keys: int


def _group_file_buckets(
    key_counts: Mapping[int, int], num_buckets: int, capacity: int
) -> Iterator[_FileBucketRange]:
    """Group all buckets into contiguous ranges of at most ``capacity`` keys, unless a single bucket exceeds that."""
    first_bucket, total_keys = 0, 0
    for bucket, key_count in sorted(key_counts.items()):
        if total_keys and total_keys + key_count > capacity:
            yield _FileBucketRange(first_bucket, bucket - 1, total_keys)
            first_bucket, total_keys = bucket, 0
        total_keys += key_count
    yield _FileBucketRange(first_bucket, num_buckets - 1, total_keys)


def _hash_key(key: Sequence[str]) -> Column:
    return xxhash64(*map(exact_column, key))


def _rename_columns_by_position(rows: DataFrame) -> DataFrame:
    return rows.toDF(*[f"_column_{i}" for i in range(len(rows.columns))])


def _bit_mask(place: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("long"), place.bitwiseAND(63).cast("int")
    )


def _cell(micros: Column) -> Column:
    """Encode the level and the timestamp's bucket at that level as a single ID."""
    width = array(*[lit(width).cast("long") for width in _BUCKET_MICROS])[col("_level")]
    return int_divide(micros, width) * len(_BUCKET_MICROS) + col("_level")


def _try_broadcast(rows: DataFrame) -> DataFrame | None:
    # Arrow rejects a null struct whose fields are non-nullable.
    schema = rows.schema.toNullable()
    nullable_df = rows.select(
        *[exact_column(column.name).cast(column.dataType) for column in schema]
    )
    arrow_table = nullable_df.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    # Avoid Arrow's nbytes: it reads offsets that an empty nested list may lack, which can crash the process.
    if (
        arrow_table.num_rows > MAX_BROADCAST_ROWS
        or arrow_table.get_total_buffer_size() > MAX_BROADCAST_BYTES
    ):
        return None
    return broadcast(rows.sparkSession.createDataFrame(arrow_table, schema))
