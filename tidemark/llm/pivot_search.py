"""Exact top-k inner product search using a pivot table (Micó, Oncina and Vidal's LAESA, 1994).

An extra coordinate maps all indexed vectors onto a sphere, where a higher inner product with a query means
a shorter distance to it. The index stores each vector's distances to a few dozen pivots. By the triangle
inequality, the largest difference between those and the query's pivot distances is a lower bound on their
distance. Candidates are scored in order of that bound until it exceeds the distance of the k-th best result.

The same bound prunes entire index cells using their min/max pivot distances. A query first probes its nearest
cell to get an initial k-th score, then probes only the cells that could match that score.

Pruning is effective when the vectors are clustered or have a low intrinsic dimension, and weak when they are
uniformly distributed. The result is exact either way.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    desc,
    explode,
    forall,
    from_json,
    hypot,
    lit,
    pmod,
    raise_error,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
)

from tidemark.llm import arrays
from tidemark.llm.runtime import make_arrow_udf, map_batches, iter_key_groups
from tidemark.operators.columns import exact_column
from tidemark.workspace import ScratchSpace, materialize

BLOCK_VALUES = 2**19
QUERIES_PER_BLOCK = 4_096

_FIRST_BATCH, _BATCH_GROWTH = 64, 8
# With more tiles than this, a task processes several tiles sequentially.
_MAX_TASKS = 2**17
# Distances are stored as float32; this fraction of the largest distance covers the rounding error.
_TOLERANCE = 1e-6
# At this distance the tolerance already spans the whole sphere, so query coordinates can safely be clipped.
_MAX_COORDINATE = 1e15
# Integer scores that overflow 64 bits saturate at this magnitude and keep their sign.
_OVERFLOW_SCORE = 2**63 - 1


@dataclass(frozen=True)
class PivotSpace:
    """The sphere of indexed vectors and its pivots. Lengths are scaled by ``unit`` to avoid overflow."""

    dimension: int
    radius_squared: float
    pivots: np.ndarray
    unit: float = 1.0

    def matrix(self, vectors: pa.Array) -> np.ndarray:
        """Convert vectors to matrix rows, zero-padding or truncating each to the index dimension."""
        values, offsets = arrays.flatten(vectors)
        lengths = np.minimum(np.diff(offsets), self.dimension)
        rows = np.zeros((len(vectors), self.dimension))
        rows[np.arange(self.dimension) < lengths[:, None]] = values[
            arrays.concat_ranges(offsets[:-1], lengths)
        ]
        return rows

    def lifted(self, rows: np.ndarray) -> np.ndarray:
        """Scale indexed vectors and append the extra coordinate that maps them onto the sphere."""
        rows = rows / self.unit
        return np.column_stack(
            [
                rows,
                np.sqrt(
                    np.maximum(self.radius_squared - np.square(rows).sum(axis=1), 0)
                ),
            ]
        )

    def placed(self, queries: np.ndarray) -> np.ndarray:
        """Scale and clip query vectors and append 0 as the extra coordinate."""
        return np.pad(_scale_and_clip(queries, self.unit), ((0, 0), (0, 1)))

    def distances(self, points: np.ndarray) -> np.ndarray:
        """Return the distance from each point to each pivot, one row per point."""
        squared_norm_sums = np.square(points).sum(axis=1)[:, None] + np.square(
            self.pivots
        ).sum(axis=1)
        return np.sqrt(
            np.maximum(squared_norm_sums - 2 * points @ self.pivots.T, 0)
        ).astype(np.float32)


@dataclass(frozen=True)
class CellStatistics:
    """Each cell's centre, block count, and min/max distance to each pivot. Rows belong to their nearest centre."""

    centres: np.ndarray
    blocks: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray

    def within_reach(self, distances: np.ndarray, reach: float) -> np.ndarray:
        """Return the cells that may contain a row within radius ``reach`` of a query with these pivot distances."""
        lower_bounds = np.maximum(
            self.nearest - distances, distances - self.farthest
        ).max(axis=1)
        return np.flatnonzero((lower_bounds <= reach) & (self.blocks > 0))


@dataclass(frozen=True)
class PivotIndex:
    """An index backed by a materialized ``table`` of ``vec_id``, ``vector``, pivot ``distances`` and ``cell``."""

    table: DataFrame
    space: PivotSpace
    cells: CellStatistics


def build_index(
    vectors: DataFrame,
    *,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    pivots: int = 32,
    sample: int = 2_048,
) -> PivotIndex:
    """Index all valid rows, choosing pivots and centres by farthest-point sampling over ``sample`` rows.

    A row is invalid if its id or vector is null, or a component is null or not finite. Components are cast to
    double, and shorter vectors are treated as zero-padded. Rows with duplicate ids are all indexed. The number of
    cells is the row count divided by the block size, capped at ``sample``; larger cells are hashed into blocks.
    """
    valid_df = _filter_valid_vectors(vectors, vec_id, vector)
    norm = aggregate("vector", lit(0.0), lambda acc, x: hypot(acc, x))
    n_rows, dimension, radius = valid_df.agg(
        F.count("*"), F.max(size("vector")), F.max(norm)
    ).first()
    if radius == np.inf:
        raise ValueError("a vector is too long for its length to fit a double")
    base_space = PivotSpace(max(1, dimension or 0), 1.0, np.empty(0), radius or 1.0)
    rows_per_block = max(1, BLOCK_VALUES // (base_space.dimension + pivots))
    sample_points = base_space.lifted(
        base_space.matrix(
            valid_df.orderBy(xxhash64("vec_id"))
            .limit(sample)
            .toArrow()[1]
            .combine_chunks()
        )
    )
    space = replace(base_space, pivots=_farthest_point_sample(sample_points, pivots))
    centres = _farthest_point_sample(sample_points, -(-n_rows // rows_per_block))

    def compute_index_fields(batch: pa.Array) -> pa.Array:
        points = space.lifted(space.matrix(batch))
        distances = arrays.to_lists(
            space.distances(points).ravel(),
            np.arange(len(batch) + 1) * len(space.pivots),
        )
        return pa.record_batch(
            {"distances": distances, "cell": _assign_nearest_centres(points, centres)}
        ).to_struct_array()

    index_fields = make_arrow_udf(
        vectors.sparkSession,
        compute_index_fields,
        "struct<distances array<float>, cell long>",
    )("vector")
    table = materialize(
        valid_df.withColumn("located", index_fields).select(
            "vec_id", "vector", "located.*"
        ),
        "pivot-table",
    )
    pivot_distances = [col("distances")[pivot] for pivot in range(len(space.pivots))]
    cell_ranges = table.groupBy("cell").agg(
        F.count("*"),
        array(*map(F.min, pivot_distances)),
        array(*map(F.max, pivot_distances)),
    )
    cells = CellStatistics(
        centres,
        np.zeros(len(centres), np.int64),
        *np.zeros((2, len(centres), len(pivot_distances))),
    )
    for cell, count, min_distances, max_distances in cell_ranges.collect():
        cells.blocks[cell], cells.nearest[cell], cells.farthest[cell] = (
            -(-count // rows_per_block),
            min_distances,
            max_distances,
        )
    return PivotIndex(table, space, cells)


def search(
    index: PivotIndex,
    queries: DataFrame,
    k: int,
    *,
    query_id: str = "vec_id",
    vector: str = "embedding",
    skip_own_id: bool = False,
    whole_numbers: bool = False,
) -> DataFrame:
    """Return up to ``k`` top matches per valid query, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Ties go to the lower id. Queries are deduplicated by id, keeping the lexicographically smallest vector. An empty
    index or query set produces no rows. Scores are doubles by default. Set ``whole_numbers`` if all components are
    integers to get exact 64-bit integer scores; the search fails if a returned score would overflow.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    space = index.space
    cells = index.cells

    def find_nearest_cell(batch: pa.Array) -> pa.Array:
        return arrays.to_lists(
            _assign_nearest_centres(space.placed(space.matrix(batch)), cells.centres),
            np.arange(len(batch) + 1),
        )

    def find_candidate_cells(batch: pa.Array, scores: pa.Array) -> pa.Array:
        rows = space.matrix(batch)
        rows_with_scores = zip(rows, scores.fill_null(-np.inf).to_pylist(), strict=True)
        radii = [
            _search_radius(
                _scaled_norm(row, space.unit), score, space.radius_squared, space.unit
            )
            for row, score in rows_with_scores
        ]
        return pa.array(
            map(cells.within_reach, space.distances(space.placed(rows)), radii),
            pa.list_(pa.int64()),
        )

    unique_queries = (
        _filter_valid_vectors(queries, query_id, vector)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    with ScratchSpace() as scratch:
        nearest_cells = make_arrow_udf(spark, find_nearest_cell, "array<long>")(
            "vector"
        )
        initial_probes = scratch.store(
            unique_queries.withColumn("cells", nearest_cells), "queries"
        )
        initial_matches = _visit(
            index,
            initial_probes,
            np.minimum(cells.blocks, 1),
            k,
            skip_own_id,
            whole_numbers,
        )
        kth_scores = initial_matches.filter(col("rank") == k).selectExpr(
            "query_id AS vec_id", "double(score) AS score"
        )
        candidate_cells = make_arrow_udf(spark, find_candidate_cells, "array<long>")(
            "vector", "score"
        )
        probes = materialize(
            initial_probes.join(kth_scores, "vec_id", "left").withColumn(
                "cells", candidate_cells
            ),
            "queries",
        )
    matches = _visit(index, probes, cells.blocks, k, skip_own_id, whole_numbers)
    score = col("score")
    is_in_range = F.abs(score) < (_OVERFLOW_SCORE if whole_numbers else np.inf)
    return matches.withColumn(
        "score",
        when(is_in_range, score).otherwise(raise_error("an inner product overflows")),
    )


def top_k_with_pruning(
    query: np.ndarray,
    rows: np.ndarray,
    ids: np.ndarray,
    order: np.ndarray,
    lower_bounds: np.ndarray,
    radius_squared: float,
    k: int,
    unit: float = 1.0,
    score_fn: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.matmul,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the indices and scores of the top ``k`` rows in ``order``, and the number of rows scored."""
    sorted_bounds = lower_bounds[order]
    norm = _scaled_norm(query, unit)
    top_indices = order[:0]
    scores = score_fn(rows[:0], query)
    n_scored = 0
    end = len(order)
    while n_scored < end:
        batch = order[
            n_scored : min(end, _BATCH_GROWTH * n_scored + max(k, _FIRST_BATCH))
        ]
        # Gathering a large fraction of the rows is slower than scoring all of them without a copy.
        is_large = _BATCH_GROWTH * len(batch) > len(rows)
        batch_scores = (
            score_fn(rows, query)[batch] if is_large else score_fn(rows[batch], query)
        )
        is_candidate = batch_scores >= (scores[-1] if len(scores) == k else -np.inf)
        n_scored = n_scored + len(batch)
        top_indices = np.concatenate([top_indices, batch[is_candidate]])
        scores = np.concatenate([scores, batch_scores[is_candidate]])
        top_k_order = np.lexsort((ids[top_indices], -scores))[:k]
        top_indices = top_indices[top_k_order]
        scores = scores[top_k_order]
        if len(scores) == k:
            search_radius = np.float32(
                _search_radius(norm, float(scores[-1]), radius_squared, unit)
            )
            end = sorted_bounds.searchsorted(search_radius, side="right")
    return top_indices, scores, n_scored


def _visit(
    index: PivotIndex,
    queries: DataFrame,
    blocks: np.ndarray,
    k: int,
    skip_own_id: bool,
    whole_numbers: bool,
) -> DataFrame:
    """Search the first ``blocks`` of each query's ``cells``. A tile pairs an index block with a block of queries."""
    space = index.space
    query_blocks = np.zeros_like(blocks)
    for cell, cell_queries in (
        queries.select(explode("cells").alias("cell")).groupBy("cell").count().collect()
    ):
        query_blocks[cell] = -(-cell_queries // QUERIES_PER_BLOCK)
    tile_offsets = arrays.lengths_to_offsets(blocks * query_blocks)

    def lookup_by_cell(values: np.ndarray) -> Column:
        return from_json(lit(json.dumps(values.tolist())), "array<long>")[col("cell")]

    def assign_tiles(
        rows: DataFrame,
        hash_axis: str,
        bucket_counts: np.ndarray,
        replica_axis: str,
        replica_counts: np.ndarray,
    ) -> DataFrame:
        assigned = rows.filter(lookup_by_cell(blocks * query_blocks) > 0)
        assigned = assigned.withColumn(
            hash_axis,
            pmod(
                xxhash64("vec_id", "vector"),
                lookup_by_cell(np.maximum(bucket_counts, 1)),
            ),
        )
        return assigned.withColumn(
            replica_axis, explode(sequence(lit(0), lookup_by_cell(replica_counts) - 1))
        )

    indexed = assign_tiles(
        index.table, "row", index.cells.blocks, "column", query_blocks
    ).filter(col("row") < lookup_by_cell(blocks))
    cell_queries = queries.select("vec_id", "vector", explode("cells").alias("cell"))
    combined = indexed.unionByName(
        assign_tiles(cell_queries, "column", query_blocks, "row", blocks),
        allowMissingColumns=True,
    )
    tile_id = (
        lookup_by_cell(tile_offsets)
        + col("row") * lookup_by_cell(query_blocks)
        + col("column")
    )
    tiles = combined.select("vec_id", "vector", "distances", tile_id.alias("tile"))

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in iter_key_groups(batches, "tile"):
            yield from _search_tile(tile, space, k, skip_own_id, whole_numbers)

    n_tasks = int(np.clip(tile_offsets[-1], 1, _MAX_TASKS))
    partitioned = tiles.repartitionById(
        n_tasks, (col("tile") % n_tasks).cast("int")
    ).sortWithinPartitions("tile")
    schema = (
        f"query_id long, vec_id long, score {'long' if whole_numbers else 'double'}"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    matches = map_batches(partitioned, search_tiles, schema).select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    )
    return matches.filter(col("rank") <= k)


def _search_tile(
    tile: pa.RecordBatch,
    space: PivotSpace,
    k: int,
    skip_own_id: bool,
    whole_numbers: bool,
) -> Iterator[pa.RecordBatch]:
    index_batch = tile.filter(tile["distances"].is_valid())
    query_batch = tile.filter(tile["distances"].is_null())
    if not len(index_batch) or not len(query_batch):
        return
    ids = index_batch["vec_id"].to_numpy()
    rows = space.matrix(index_batch["vector"])
    queries = space.matrix(query_batch["vector"])
    index_distances = np.ascontiguousarray(
        arrays.flatten(index_batch["distances"])[0].reshape(len(ids), -1).T
    )
    query_distances = space.distances(space.placed(queries))
    diffs = np.empty_like(index_distances)
    matches = []
    float_safe_mask = np.abs(queries) @ np.abs(rows).max(axis=0) < 2**52
    for query_id, query, distances, is_float_safe in zip(
        query_batch[0].to_numpy(),
        queries,
        query_distances,
        float_safe_mask,
        strict=True,
    ):
        score_fn = (
            (_fast_inner_products if is_float_safe else _exact_inner_products)
            if whole_numbers
            else np.matmul
        )
        lower_bounds = np.abs(
            np.subtract(index_distances, distances[:, None], out=diffs), out=diffs
        ).max(axis=0)
        order = np.argsort(lower_bounds)
        order = order[ids[order] != query_id] if skip_own_id else order
        top_indices, scores, _ = top_k_with_pruning(
            query,
            rows,
            ids,
            order,
            lower_bounds,
            space.radius_squared,
            k,
            space.unit,
            score_fn,
        )
        matches.append((np.full(len(top_indices), query_id), ids[top_indices], scores))
    yield pa.record_batch(
        [*map(np.concatenate, zip(*matches, strict=True))],
        names=["query_id", "vec_id", "score"],
    )


def _fast_inner_products(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    return (rows @ query).astype(np.int64)


def _exact_inner_products(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute exact integer inner products where doubles would lose precision."""
    as_integers = np.frompyfunc(int, 1, 1)
    return np.clip(
        as_integers(rows) @ as_integers(query), -_OVERFLOW_SCORE, _OVERFLOW_SCORE
    ).astype(np.int64)


def _scale_and_clip(queries: np.ndarray, unit: float) -> np.ndarray:
    return np.clip(queries / unit, -_MAX_COORDINATE, _MAX_COORDINATE)


def _scaled_norm(query: np.ndarray, unit: float) -> float:
    return math.hypot(*_scale_and_clip(query, unit).tolist())


def _search_radius(
    norm: float, score: float, radius_squared: float, unit: float
) -> float:
    """Return the maximum distance from the query to a row scoring at least ``score``, or infinity on overflow."""
    radius = math.sqrt(radius_squared)
    inner_product = (
        min(score / unit / unit, norm * radius)
        if abs(score) < _OVERFLOW_SCORE
        else -math.inf
    )
    return math.sqrt(
        max(norm**2 + radius_squared - 2 * inner_product, 0)
    ) + _TOLERANCE * (norm + 2 * radius)


def _assign_nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return each point's nearest centre. Centres lie on the sphere, so the nearest has the highest inner product."""
    chunks = np.array_split(points, 1 + len(points) * len(centres) // BLOCK_VALUES)
    return np.concatenate([np.argmax(chunk @ centres.T, axis=1) for chunk in chunks])


def _filter_valid_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    vectors = rows.select(
        exact_column(key).cast("long").alias("vec_id"),
        exact_column(vector).cast("array<double>").alias("vector"),
    )
    # Spark orders NaN above every number, and a null component makes the predicate null, so both are filtered out.
    return vectors.dropna().filter(forall("vector", lambda x: F.abs(x) < np.inf))


def _farthest_point_sample(points: np.ndarray, count: int) -> np.ndarray:
    if not len(points):
        return np.zeros((1, points.shape[1]))
    selected = []
    min_squared_distances = np.full(len(points), np.inf)
    for _ in range(min(max(1, count), len(points))):
        selected.append(np.argmax(min_squared_distances))
        min_squared_distances = np.minimum(
            min_squared_distances, np.square(points - points[selected[-1]]).sum(axis=1)
        )
    return points[selected]
