"""Merkle manifest of a dataset: one root hash over all rows, plus an inclusion proof for each row.

Rows form the leaves of one tree per source, and those trees' roots form the leaves of a top-level tree. Both are
built the same way. A tree is split into *partitions*, aligned subtrees of several hundred leaves that are hashed
independently. The partitions then run a butterfly exchange: in round ``r``, partitions whose indices differ only
in base-``fanout`` digit ``r`` exchange their nodes, and each computes the parent hash locally. After the last
round every partition holds the root and the upper part of its proofs, so no top-down pass is needed.

Texts are hashed at read time. Each round shuffles one small row per partition, and proofs, which are larger than
many documents, are only expanded after the last shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import count, takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    explode,
    flatten,
    get,
    inline,
    least,
    lit,
    octet_length,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tidemark.functions.numbers import int_divide
from tidemark.operators.columns import exact_column, with_computed_once
from tidemark.operators.joins import salted_lookup_join, broadcast_or_salted_join
from tidemark.operators.sequences import OrderedGroups
from tidemark.sources import filesystem
from tidemark.workspace import ScratchSpace, materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PARTITION_LEAVES = 1_024

_METADATA_FILE = "manifest.json"
_PROOF_TYPE = "array<struct<before array<string>, after array<string>>>"


def hash_leaf(fields: Sequence[str]) -> Column:
    """Return a row's leaf hash. Each field is encoded as ``<byte length>:<text>``, or as ``-`` if it is null."""
    texts = [exact_column(name).cast("string") for name in fields]
    length_prefixed = [
        concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
    ]
    return hash_concatenated(
        array(*[coalesce(text, lit("-")) for text in length_prefixed])
    )


def hash_concatenated(texts: Column) -> Column:
    """Concatenate an array of strings and return its SHA-256 hex digest."""
    return sha2(concat_ws("", texts), 256)


def flatten_proof(proof: Column) -> Column:
    """Flatten a proof into an array of hashes, ordered from the leaf level upwards and from left to right."""
    return flatten(transform(proof, lambda step: concat(step["before"], step["after"])))


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root hash from a leaf and its proof. Returns null for a null leaf."""

    def hash_parent(node: Column, step: Column) -> Column:
        return hash_concatenated(concat(step["before"], array(node), step["after"]))

    return when(leaf.isNotNull(), aggregate(proof, leaf, hash_parent))


@dataclass(frozen=True)
class _ManifestMetadata:
    """Settings that a manifest reader needs to hash rows and look up their proofs."""

    fanout: int
    partition_leaves: int
    doc_id: str
    fields: Sequence[str]

    def leaves(self, docs: DataFrame, *extra_cols: Column) -> DataFrame:
        return docs.select(
            exact_column(self.doc_id).alias("doc_id"),
            hash_leaf(self.fields).alias("leaf"),
            *extra_cols,
        )


def build_manifest(
    docs: DataFrame,
    fanout: int = 2,
    *,
    doc_id: str = "doc_id",
    source: str = "source",
    fields: Sequence[str] = FIELDS,
    partition_leaves: int = PARTITION_LEAVES,
) -> MerkleManifest:
    """Build the Merkle manifest of ``docs`` and materialize it in temporary tables.

    Leaves are sorted by id within each source, and sources are sorted bytewise, with nulls first in both cases.
    Each level is hashed in groups of ``fanout`` nodes (the last group may be smaller) until one node remains, so
    a single leaf is its own subroot. Every row becomes a leaf: rows that share an id are ordered by hash, and
    duplicate rows are adjacent. Null and empty fields hash differently, texts are never truncated, and columns
    outside ``fields`` are ignored. An empty table has no root and produces no rows. ``partition_leaves`` does not
    affect any hash.
    """
    if fanout < 2:
        raise ValueError("the fanout must be at least 2")
    metadata = _ManifestMetadata(fanout, partition_leaves, doc_id, list(fields))
    builder = _TreeBuilder(fanout, partition_leaves)
    with ScratchSpace() as scratch:
        leaves = scratch.store(
            metadata.leaves(docs, _sort_key(exact_column(source)).alias("tree")),
            "leaves",
        )
        indexed_leaves = materialize(
            builder.place(leaves, ["doc_id", "leaf"]), "leaves"
        )
        partitions = scratch.store(builder.exchange(indexed_leaves), "partitions")

        source_roots = (
            partitions.filter("part = 0")
            .select(lit(""), "tree", "root")
            .toDF("tree", "source", "leaf")
        )
        subroots = scratch.store(builder.place(source_roots, ["source"]), "subroots")
        source_proofs = builder.proofs(subroots, builder.exchange(subroots))
        top_proofs = source_proofs.select("source", "root", "proof").toDF(
            "tree", "root", "top"
        )
        joined = broadcast_or_salted_join(
            partitions.withColumnRenamed("root", "subroot"), top_proofs, "tree"
        )
        partition_proofs = joined.withColumn("upper", concat("upper", "top")).drop(
            "top"
        )
        return MerkleManifest(
            indexed_leaves, materialize(partition_proofs, "partitions"), metadata
        )


def open_manifest(spark: SparkSession, path: str) -> MerkleManifest:
    """Load a manifest saved at ``path`` by any application. The original documents are not required."""
    if not filesystem.exists(spark, f"{path}/{_METADATA_FILE}"):
        raise ValueError(f"{path} holds no complete manifest")
    metadata = _ManifestMetadata(
        **json.loads(filesystem.read_text(spark, f"{path}/{_METADATA_FILE}"))
    )
    return MerkleManifest(
        spark.read.parquet(f"{path}/leaves"),
        spark.read.parquet(f"{path}/partitions"),
        metadata,
    )


class MerkleManifest:
    """A leaf hash per row and an upper proof per partition. Created by ``build_manifest`` or ``open_manifest``."""

    def __init__(
        self,
        indexed_leaves: DataFrame,
        partitions: DataFrame,
        metadata: _ManifestMetadata,
    ):
        self._placed = indexed_leaves
        self._partitions = partitions
        self._format = metadata
        self._shape = _TreeBuilder(metadata.fanout, metadata.partition_leaves)

    def root(self) -> str | None:
        """Return the root hash to publish for the dataset, or None if the dataset is empty."""
        return next(
            (row["root"] for row in self._partitions.select("root").take(1)), None
        )

    def save(self, path: str) -> None:
        """Write the manifest to a new directory. The metadata file is written last and acts as the commit marker."""
        self._placed.write.parquet(f"{path}/leaves")
        self._partitions.write.parquet(f"{path}/partitions")
        filesystem.write_text(
            self._placed.sparkSession,
            f"{path}/{_METADATA_FILE}",
            json.dumps(asdict(self._format)),
        )

    def proofs(self) -> DataFrame:
        """Return each row's ``doc_id``, ``leaf``, source ``subroot``, ``root`` and inclusion ``proof``.

        A proof has one step per level, holding the siblings ``before`` and ``after`` the node on the path to the root.
        """
        return self._shape.proofs(self._placed, self._partitions).select(
            "doc_id", "leaf", "subroot", "root", "proof"
        )

    def verify(self, docs: DataFrame, trusted_root: str | None = None) -> DataFrame:
        """Verify ``docs``, returning ``proofs`` with each row's recomputed ``folded_root`` and a ``verified`` flag.

        If several rows in ``docs`` share an id, an unchanged row is preferred, then the one with the lowest hash. Rows
        missing from ``docs`` have a null ``folded_root`` and fail verification. Use ``unlisted`` to detect added rows.
        Anyone who can tamper with the data may also be able to modify its manifest, so pass the published
        ``trusted_root``.
        """
        join_key = _sort_key(col("doc_id")).alias("key")
        actual_leaves = materialize(
            self._format.leaves(docs).select(join_key, "leaf").distinct(), "presented"
        )
        min_leaves = actual_leaves.groupBy("key").agg(F.min("leaf").alias("lowest"))
        matched = salted_lookup_join(
            self._placed.select("*", join_key), min_leaves, "key", "left"
        )
        matched = salted_lookup_join(
            matched,
            actual_leaves.withColumn("same", col("leaf")),
            ["key", "leaf"],
            "left",
        )
        leaves = matched.select(
            *self._placed.columns, coalesce("same", "lowest").alias("presented")
        )
        proofs_df = self._shape.proofs(leaves, self._partitions)
        recomputed_df = proofs_df.withColumn(
            "folded_root", compute_root_from_proof(col("presented"), col("proof"))
        )
        expected_root = col("root") if trusted_root is None else lit(trusted_root)
        verified = col("folded_root").eqNullSafe(expected_root).alias("verified")
        return recomputed_df.select(
            "doc_id", "leaf", "subroot", "root", "proof", "folded_root", verified
        )

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return the ``doc_id``, ``leaf`` and ``surplus`` of rows in ``docs`` that are new, modified or duplicated.

        ``surplus`` is the row's count in ``docs`` minus its count in the manifest. A copy is exact if every row
        passes ``verify`` and this result is empty.
        """
        expected_leaves = self._placed.select("leaf", lit(-1).alias("surplus"))
        actual_leaves = self._format.leaves(docs).withColumn("surplus", lit(1))
        by_leaf = actual_leaves.unionByName(
            expected_leaves, allowMissingColumns=True
        ).groupBy("leaf")
        count_diffs = by_leaf.agg(
            F.min("doc_id").alias("doc_id"), F.sum("surplus").alias("surplus")
        )
        return count_diffs.filter("surplus > 0").select("doc_id", "leaf", "surplus")


class _TreeBuilder:
    """Builds multiple Merkle trees in parallel from rows with ``tree`` and ``leaf`` columns."""

    def __init__(self, fanout: int, partition_leaves: int):
        self._fanout = fanout
        self._spans = list(
            takewhile(lambda span: span < 2**62, (fanout**level for level in count()))
        )
        self._height = max(1, sum(span <= partition_leaves for span in self._spans) - 1)

    def place(self, leaves: DataFrame, order: Sequence[str]) -> DataFrame:
        """Add each leaf's partition index (``part``) and offset within it (``place``), avoiding a single-task sort."""
        position = col("place") - 1
        partition_size = self._spans[self._height]
        numbered = (
            OrderedGroups(leaves, "tree", order, slice_rows=partition_size)
            .with_position("place")
            .rows
        )
        return numbered.withColumns(
            {
                "part": int_divide(position, lit(partition_size)),
                "place": position % partition_size,
            }
        )

    def exchange(self, indexed_leaves: DataFrame) -> DataFrame:
        """Run the butterfly exchange, returning each partition's tree ``depth``, ``root`` and ``upper`` proof steps."""
        depth = size(F.filter(lit(self._spans), lambda span: span < col("count")))
        depths = (
            indexed_leaves.groupBy("tree").count().select("tree", depth.alias("depth"))
        )
        subtrees = broadcast_or_salted_join(
            self._gathered(indexed_leaves.select("tree", "part", "place", "leaf")),
            depths,
            "tree",
        )
        partition_root = element_at(self._levels(), -1)[0]
        empty_proof = array().cast(_PROOF_TYPE)
        state = subtrees.select(
            "tree",
            "depth",
            "part",
            partition_root.alias("node"),
            empty_proof.alias("upper"),
        )
        for round_index in range(
            (depths.agg(F.max("depth")).first()[0] or 0) - self._height
        ):
            state = self._swap(state, round_index)
        return state.filter(col("upper").isNotNull()).withColumnRenamed("node", "root")

    def proofs(self, indexed_leaves: DataFrame, partitions: DataFrame) -> DataFrame:
        """Return each leaf with its partition's columns and its full ``proof``."""

        def add_lower_steps(member: Column, leaf_index: Column) -> Column:
            def build_step(nodes: Column, level: Column) -> Column:
                node_index = int_divide(
                    leaf_index, lit(self._spans[: self._height])[level]
                ).cast("int")
                return self._step(
                    F.slice(
                        nodes, node_index - node_index % self._fanout + 1, self._fanout
                    ),
                    node_index % self._fanout,
                )

            return member.withField(
                "lower", transform(F.slice("levels", 1, size("levels") - 1), build_step)
            )

        subtrees = with_computed_once(
            self._gathered(indexed_leaves).join(partitions, ["tree", "part"]),
            "levels",
            self._levels(),
        )
        leaves = subtrees.select(
            *partitions.columns, inline(transform("members", add_lower_steps))
        )
        return leaves.withColumn("proof", concat("lower", "upper"))

    def _gathered(self, indexed_leaves: DataFrame) -> DataFrame:
        member = struct("place", *indexed_leaves.drop("tree", "part", "place").columns)
        return indexed_leaves.groupBy("tree", "part").agg(
            sort_array(collect_list(member)).alias("members")
        )

    def _levels(self) -> Column:
        """Return a partition's node hashes by level, from its leaves to its root. Small trees have fewer levels."""

        def add_parents(levels: Column, _: Column) -> Column:
            nodes = element_at(levels, -1)
            starts = sequence(lit(1), size(nodes), lit(self._fanout))
            return array_append(
                levels,
                transform(
                    starts,
                    lambda start: hash_concatenated(
                        F.slice(nodes, start, self._fanout)
                    ),
                ),
            )

        leaves = array(col("members.leaf")).cast("array<array<string>>")
        return aggregate(
            array_repeat(lit(0), least("depth", lit(self._height))), leaves, add_parents
        )

    def _swap(self, state: DataFrame, round_index: int) -> DataFrame:
        """Run one round of the butterfly exchange. Trees whose root is already computed pass through unchanged.

        If a tree's last group is incomplete, it is padded with placeholder rows that have a null proof and carry the
        parent hash into later rounds. This gives every partition a partner in each sibling subtree while keeping
        group sizes within the fanout.
        """
        stride = lit(self._spans[round_index]).cast("long")
        child_index = (int_divide(col("part"), stride) % self._fanout).cast("int")
        members = sort_array(collect_list(struct(child_index, "node", "upper"))).alias(
            "members"
        )
        groups = state.groupBy(
            "tree", "depth", (col("part") - child_index * stride).alias("first")
        ).agg(members)

        is_active = col("depth") > self._height + round_index
        child_indices = explode(
            sequence(lit(0), when(is_active, self._fanout - 1).otherwise(0))
        )
        nodes = col("members.node")
        member = get("members", col("seat"))
        extended_proof = array_append(member["upper"], self._step(nodes, col("seat")))
        return groups.withColumn("seat", child_indices).select(
            "tree",
            "depth",
            (col("first") + col("seat") * stride).alias("part"),
            when(is_active, hash_concatenated(nodes))
            .otherwise(member["node"])
            .alias("node"),
            when(is_active, extended_proof).otherwise(member["upper"]).alias("upper"),
        )

    def _step(self, children: Column, child_index: Column) -> Column:
        return struct(
            F.slice(children, 1, child_index).alias("before"),
            F.slice(children, child_index + 2, self._fanout).alias("after"),
        )


def _sort_key(value: Column) -> Column:
    """Return a non-null string key that sorts in the byte order of the value cast to string, with nulls first."""
    return coalesce(concat(lit("x"), F.hex(value.cast("string"))), lit(""))
