"""Skew handling for the Jaccard join, when many texts share most of their shingles but don't match.

Pages generated from one template contain only frequent shingles, so even shingle pairs and triples produce
buckets that grow with the corpus. Overlapping skewed candidate groups (the ``site`` column) are merged into a
*cluster* (the ``crowd`` column), which is re-indexed with longer token combinations:

1. Shingles that occur in exactly the same members, such as those around one value of a template field, are merged
   into one weighted token, a *bundle*. Bundles are ordered by exact document frequency.
2. A member is indexed under every combination that could be the first bundles it shares with a match. A combination
   is extended until few members are expected to contain all of it, so its length scales with the cluster size.
3. A member with too many combinations is compared with its whole cluster instead.

Candidate pairs are counted before any comparison runs, and each cluster uses the cheapest of three exact
strategies: group by combination, use one candidate group for the whole cluster, or keep the original groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    least,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from tidemark.llm import arrays
from tidemark.llm.runtime import map_batches
from tidemark.llm.shingles import SimilarityConfig
from tidemark.operators.components import connected_components
from tidemark.operators.joins import salted_lookup_join
from tidemark.workspace import ScratchSpace

CROWDED_SITE = 1_000
BUCKET_MEMBERS = 16
MAX_COMBINATIONS = 512


def split_skewed_buckets(
    members_df: DataFrame,
    get_shingle_sets: Callable[[DataFrame], DataFrame],
    similarity: SimilarityConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Split skewed candidate groups to reduce the number of candidate pairs without losing any match.

    ``members_df`` must be materialized and have the columns ``site``, ``doc_id``, ``component``, ``probes`` and
    ``size``. The result has the same columns except ``size``. ``get_shingle_sets`` returns the ``doc_id`` and
    shingle ``set`` of the documents listed in a DataFrame.
    """
    group_stats_df = members_df.groupBy("site").agg(
        count("*").alias("n"), count_if("probes").alias("probing")
    )
    # Ignore groups where one component has the majority, since most of their pairs are skipped anyway.
    skewed_df = group_stats_df.filter(
        (col("probing") > CROWDED_SITE) & (2 * col("probing") > col("n"))
    )
    if skewed_df.isEmpty():
        return members_df.drop("size")

    clustered_df, cluster_stats_df = _cluster_skewed_buckets(
        members_df, skewed_df, scratch
    )
    bundles_df = _build_shingle_bundles(
        get_shingle_sets(clustered_df).join(clustered_df, "doc_id"), scratch
    )
    postings_df = scratch.store(
        _postings(
            salted_lookup_join(bundles_df, cluster_stats_df, "crowd"), similarity
        ),
        "combinations",
    )
    plan_df = scratch.store(
        salted_lookup_join(
            clustered_df,
            _choose_split_strategies(cluster_stats_df, postings_df),
            "crowd",
        ),
        "planned",
    )

    # Members with the same label need no comparison in a group: they are already connected, or are compared in another.
    cluster_id = col("crowd")
    component = col("component")
    original_groups_df = members_df.join(
        plan_df.select("doc_id", "crowd"), "doc_id", "left"
    )
    buckets_df = (
        postings_df.drop("crowd").dropna().join(plan_df.filter("is_combined"), "doc_id")
    )
    unindexed_df = postings_df.filter("signature IS NULL").select(
        "doc_id", lit(True).alias("is_unposted")
    )
    full_clusters_df = plan_df.join(unindexed_df, "doc_id", "left")
    is_indexed = col("is_combined") & col("is_unposted").isNull()
    labelled_df = (
        _to_labelled_members(
            original_groups_df, "site", coalesce(cluster_id, component)
        )
        .union(_to_labelled_members(buckets_df, "signature", component))
        .union(
            _to_labelled_members(
                full_clusters_df,
                "crowd",
                when(is_indexed, cluster_id).otherwise(component),
            )
        )
    )
    return _mark_probe_members(scratch.store(labelled_df, "sites"))


def build_combination_signatures(
    bundles: np.ndarray,
    weights: np.ndarray,
    doc_freqs: np.ndarray,
    cluster_size: int,
    max_missing_weight: int,
) -> np.ndarray | None:
    """Return a member's combination signatures, or None if there would be more than ``MAX_COMBINATIONS``.

    A match may lack at most ``max_missing_weight`` of the member's weight. Each bundle, from rarest to most
    frequent, is treated as either shared or missing. Where a combination ends depends only on its bundles, so
    two matching members end the combination of their shared bundles at the same point.
    """
    if max_missing_weight < 0:
        return bundles[:0]
    signatures = np.zeros(1, np.uint64)
    missing_weights = np.zeros(1, np.int64)
    expected_sizes = np.full(1, float(cluster_size))
    completed, n_completed = [], 0
    for bundle, weight, selectivity in zip(
        bundles, weights, doc_freqs / cluster_size, strict=True
    ):
        extended_signatures = arrays.chain_hash(signatures, bundle)
        extended_sizes = expected_sizes * selectivity
        needs_extension = extended_sizes > BUCKET_MEMBERS
        can_skip = missing_weights + weight <= max_missing_weight
        completed.append(extended_signatures[~needs_extension])
        n_completed += len(completed[-1])
        signatures = np.concatenate(
            [extended_signatures[needs_extension], signatures[can_skip]]
        )
        missing_weights = np.concatenate(
            [missing_weights[needs_extension], missing_weights[can_skip] + weight]
        )
        expected_sizes = np.concatenate(
            [extended_sizes[needs_extension], expected_sizes[can_skip]]
        )
        if n_completed + len(signatures) > MAX_COMBINATIONS:
            return None
        if not len(signatures):
            break
    return np.concatenate([*completed, signatures])


def _cluster_skewed_buckets(
    members_df: DataFrame, skewed_df: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Merge overlapping skewed candidate groups into clusters.

    Returns the members with their cluster id (``crowd``), and per cluster its member count, smallest set size and
    the number of candidate pairs in its original groups.
    """
    skewed_members_df = scratch.store(
        salted_lookup_join(members_df, skewed_df.select("site", "probing"), "site"),
        "seats",
    )
    # A group's id is a component id, so these edges connect groups that share a member.
    roots_df = connected_components(
        skewed_members_df.select("site", "component").toDF("a", "b")
    )
    assigned_df = salted_lookup_join(
        skewed_members_df,
        roots_df.select(col("node").alias("site"), xxhash64("root").alias("crowd")),
        "site",
    )
    pair_count = F.sum(col("probing").cast("double")).alias("site_pairs")
    clustered_df = scratch.store(
        assigned_df.groupBy("crowd", "doc_id", "component", "size").agg(pair_count),
        "crowds",
    )
    cluster_stats_df = clustered_df.groupBy("crowd").agg(
        count("*").alias("crowd_size"),
        F.min("size").alias("smallest"),
        F.sum("site_pairs").alias("site_pairs"),
    )
    return clustered_df.drop("site_pairs"), cluster_stats_df


def _build_shingle_bundles(sets_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return each member with the bundles it shares with other members, sorted by ascending document frequency."""
    exploded_df = sets_df.select(
        "crowd", "doc_id", "size", explode("set").alias("shingle")
    )
    shingles_df = scratch.store(
        exploded_df.withColumn("shingle", xxhash64("crowd", "shingle")),
        "crowd-shingles",
    )
    doc_freqs_df = shingles_df.groupBy("shingle").agg(
        count("*").alias("holders"), bit_xor(xxhash64("doc_id")).alias("bundle")
    )
    shared_df = salted_lookup_join(
        shingles_df, doc_freqs_df.filter("holders > 1"), "shingle"
    )
    weighted_df = shared_df.groupBy("crowd", "doc_id", "size", "holders", "bundle").agg(
        count("*").alias("weight")
    )
    sorted_bundles = array_sort(
        collect_list(struct("holders", "bundle", "weight"))
    ).alias("bundles")
    return scratch.store(
        weighted_df.groupBy("crowd", "doc_id", "size").agg(sorted_bundles), "bundles"
    )


def _postings(bundles_df: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per member and combination. A member with too many gets one row with a null ``signature``."""

    def add_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signature_lists = []
            array_values = (
                [row.values.to_numpy() for row in batch[name]]
                for name in ("bundle", "weight", "holders")
            )
            scalar_values = (
                batch[name].to_pylist() for name in ("size", "smallest", "crowd_size")
            )
            for bundles, weights, doc_freqs, size, min_size, cluster_size in zip(
                *array_values, *scalar_values, strict=True
            ):
                max_missing_weight = weights.sum() - similarity.least_overlap(
                    size, min_size
                )
                signatures = build_combination_signatures(
                    bundles.view(np.uint64),
                    weights,
                    doc_freqs,
                    cluster_size,
                    max_missing_weight,
                )
                signature_lists.append(
                    [None] if signatures is None else signatures.view(np.int64)
                )
            yield batch.select(["crowd", "doc_id"]).append_column(
                "signatures", pa.array(signature_lists, pa.list_(pa.int64()))
            )

    array_cols = [f"bundles.{name}" for name in ("bundle", "weight", "holders")]
    projected_df = bundles_df.select(
        "crowd", "doc_id", "size", "smallest", "crowd_size", *array_cols
    )
    signatures_df = map_batches(
        projected_df, add_signatures, "crowd long, doc_id long, signatures array<long>"
    )
    return signatures_df.select(
        "crowd", "doc_id", explode("signatures").alias("signature")
    )


def _choose_split_strategies(
    cluster_stats_df: DataFrame, postings_df: DataFrame
) -> DataFrame:
    """Return the clusters that are cheaper to regroup, with ``is_combined`` set where combinations cost the least."""
    bucket_size = col("count").cast("double")
    cluster_size = col("crowd_size").cast("double")
    costs_df = (
        postings_df.groupBy("crowd", "signature")
        .count()
        .groupBy("crowd")
        .agg(
            F.sum(when(col("signature").isNotNull(), bucket_size * bucket_size)).alias(
                "bucket_pairs"
            ),
            F.sum(when(col("signature").isNull(), bucket_size)).alias("unposted"),
        )
    )
    combination_cost = col("bucket_pairs") + 2 * col("unposted") * cluster_size
    all_pairs_cost = cluster_size * cluster_size
    cheaper_df = (
        cluster_stats_df.join(costs_df, "crowd", "left")
        .fillna(0)
        .filter(least(combination_cost, all_pairs_cost) < col("site_pairs"))
    )
    return cheaper_df.select(
        "crowd", (combination_cost < all_pairs_cost).alias("is_combined")
    )


def _to_labelled_members(df: DataFrame, group_col: str, label: Column) -> DataFrame:
    return df.select(
        col(group_col).alias("site"), "doc_id", "component", label.alias("label")
    )


def _mark_probe_members(labelled_df: DataFrame) -> DataFrame:
    """Keep candidate groups with multiple labels, and mark members outside the most common label as probes."""
    label_counts_df = labelled_df.groupBy("site", "label").count()
    group_stats_df = label_counts_df.groupBy("site").agg(
        max_by("label", struct("count", "label")).alias("main"),
        count("*").alias("labels"),
    )
    multi_label_df = salted_lookup_join(
        labelled_df, group_stats_df.filter("labels > 1"), "site"
    )
    return multi_label_df.select(
        "site", "doc_id", "component", (col("label") != col("main")).alias("probes")
    )
