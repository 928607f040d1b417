"""Tests for distributed Merkle manifests against reference trees built level by level. All data is synthetic."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support import (
    to_multiset,
    create_df,
    max_partition_fraction,
    physical_plan,
    records,
)
from tidemark.llm.jobs import manifest_audit
from tidemark.llm.merkle import build_manifest, compute_root_from_proof, open_manifest

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def digest(texts):
    return sha256("".join(texts).encode()).hexdigest()


def leaf(row):
    return digest(
        "-" if value is None else f"{len(str(value).encode())}:{value}" for value in row
    )


def tree(nodes, fanout):
    """Build a Merkle tree and return its root and the inclusion proof of each input node."""
    proofs, span = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for leaf_idx, proof in enumerate(proofs):
            group_idx, position = divmod(leaf_idx // span, fanout)
            proof.append(
                (groups[group_idx][:position], groups[group_idx][position + 1 :])
            )
        nodes, span = [*map(digest, groups)], span * fanout
    return nodes[0], proofs


def reference_manifest(rows, fanout):
    by_source = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, leaf(row))
    ):
        by_source[row[1]].append(row)
    sources = sorted(
        by_source, key=lambda source: (source is not None, (source or "").encode())
    )
    trees = [tree([*map(leaf, by_source[source])], fanout) for source in sources]
    root, source_proofs = tree([subroot for subroot, _ in trees], fanout)
    for source, (subroot, proofs), source_proof in zip(
        sources, trees, source_proofs, strict=True
    ):
        for row, proof in zip(by_source[source], proofs, strict=True):
            yield row[0], leaf(row), subroot, root, proof + source_proof


def reference_audit(rows, copy_rows, fanout):
    copy_hashes = {row[0]: leaf(row) for row in copy_rows}
    for doc_id, leaf_hash, subroot, root, proof in reference_manifest(rows, fanout):
        node = copy_hashes.get(doc_id)
        for left, right in proof:
            node = node and digest([*left, node, *right])
        siblings_hash = digest(
            sibling for left, right in proof for sibling in left + right
        )
        yield doc_id, leaf_hash, subroot, root, siblings_hash, node, node == root


@pytest.mark.parametrize(
    ("fanout", "partition_leaves"), [(2, 4), (3, 3), (3, 1_024), (5, 5)]
)
def test_proofs_match_reference_across_tree_sizes(spark, fanout, partition_leaves):
    sources = [f"s{size}" for size in [*range(1, 30), 81, 82, 126] for _ in range(size)]
    ids = Random(0).sample(range(-500, 5_000), len(sources))
    rows = [
        (doc_id, source, "en", 1, "x")
        for doc_id, source in zip(ids, sources, strict=True)
    ]
    proofs_df = build_manifest(
        create_df(spark, SCHEMA, rows), fanout, partition_leaves=partition_leaves
    ).proofs()
    recomputed_df = proofs_df.withColumn(
        "folded", compute_root_from_proof(col("leaf"), col("proof"))
    )
    assert to_multiset(recomputed_df) == to_multiset(
        (*row, row[3]) for row in reference_manifest(rows, fanout)
    )


def test_handles_nulls_ties_duplicates_and_column_name_collisions(spark):
    sources = [None, "", "-", "a", "A", "～", "😀"]
    rows = [
        (i // 2, sources[i % 7], None, None, text)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        rows[0],
        rows[0],
        (0, None, "", 0, ""),
        (None, "a", "en", 1, "x"),
        (99, "a", "en", 1, "long " * 4_000_000),
    ]
    docs_df = create_df(spark, SCHEMA, rows).withColumns(
        {name: lit(1) for name in ("leaf", "tree", "part", "key", "_salt")}
    )
    verified_df = build_manifest(docs_df, 3, partition_leaves=3).verify(docs_df)
    assert to_multiset(verified_df) == to_multiset(
        (*row, row[3], True) for row in reference_manifest(rows, 3)
    )


def test_only_changed_and_missing_rows_fail_verification(spark):
    rows = [(i, f"s{i % 2}", "en", 3, "a\nb") for i in range(12)]
    copy_rows = [
        (0, "s0", "en", 3, "ab"),
        (1, "s0", "en", 3, "a\nb"),
        (2, "s0", None, 3, "a\nb"),
    ]
    copy_rows += [*rows[4:], (50, "s0", "en", 3, "new")]
    audit_df = manifest_audit(
        create_df(spark, SCHEMA, rows), create_df(spark, SCHEMA, copy_rows)
    )
    assert to_multiset(audit_df) == to_multiset(reference_audit(rows, copy_rows, 3))
    assert sorted(
        row["doc_id"] for row in records(audit_df.filter("NOT verified"))
    ) == [0, 1, 2, 3]


def test_single_row_root_equals_leaf_hash(spark):
    row = (7, "s", "en", 1, "x")
    assert to_multiset(
        build_manifest(create_df(spark, SCHEMA, [row])).proofs()
    ) == to_multiset([(7, *[leaf(row)] * 3, [])])


def test_skewed_source_is_split_across_partitions_without_shuffling_proofs(
    unbroadcast, low_limits
):
    rows = [(i, "hot" if i % 10 else f"s{i % 7}", "en", 1, "x") for i in range(1_000)]
    proofs_df = build_manifest(
        create_df(unbroadcast, SCHEMA, rows), 3, partition_leaves=9
    ).proofs()
    assert to_multiset(proofs_df) == to_multiset(reference_manifest(rows, 3))
    assert max_partition_fraction(proofs_df) < 0.3
    assert not any(
        "lower" in node
        for node in physical_plan(proofs_df).split("\n\n")
        if ") Exchange\n" in node
    )


def test_saved_manifest_audits_copy_against_published_root(spark, tmp_path):
    rows = [(i, f"s{i % 2}", "en", 1, "x") for i in range(14)] + [
        (None, None, None, None, None)
    ] * 2
    manifest = build_manifest(create_df(spark, SCHEMA, rows), 3, partition_leaves=3)
    manifest.save(str(tmp_path))
    session = spark.newSession()
    published_root = manifest.root()
    loaded = open_manifest(session, str(tmp_path))
    unchanged_df = create_df(session, SCHEMA, rows)
    assert to_multiset(loaded.verify(unchanged_df, published_root)) == to_multiset(
        (*row, published_root, True) for row in reference_manifest(rows, 3)
    )
    assert (
        loaded.verify(unchanged_df, digest(["another dataset"]))
        .filter("verified")
        .isEmpty()
    )
    assert loaded.unlisted(unchanged_df).isEmpty()

    new_row = (50, "s0", "en", 1, "x")
    changed_row = (0, "s0", "en", 1, "y")
    modified_df = create_df(
        session, SCHEMA, [new_row, changed_row, *rows[2:], rows[5], rows[5], rows[-1]]
    )
    unlisted_counts = {new_row: 1, changed_row: 1, rows[5]: 2, rows[-1]: 1}
    assert to_multiset(loaded.unlisted(modified_df)) == to_multiset(
        (row[0], leaf(row), count) for row, count in unlisted_counts.items()
    )


def test_empty_manifest_round_trips_and_missing_manifest_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="no complete manifest"):
        open_manifest(spark, str(tmp_path))
    build_manifest(create_df(spark, SCHEMA, [])).save(str(tmp_path))
    loaded = open_manifest(spark, str(tmp_path))
    row = (7, "s", "en", 1, "x")
    assert loaded.root() is None
    assert to_multiset(loaded.unlisted(create_df(spark, SCHEMA, [row]))) == to_multiset(
        [(7, leaf(row), 1)]
    )
