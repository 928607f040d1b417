"""An exact self-join of texts by the Jaccard index of their word shingles.

Texts with equal sets are represented by their lowest id. Each set is posted under its prefix signatures
(see ``shingles``), and sets that share one are candidates. Candidates are never listed as pairs: they are
sent to a *site*, which is cut into tiles of bounded size. A tile first screens its members by their parity
bitmaps, so that only texts with a likely partner are fetched and compared exactly.

Groups take two passes, so that a huge family of near copies costs no more than its size. First every text
is compared with one central text of its largest bucket. Then all candidates that this has left in
different groups are compared, which loses no link that matters. Sites that are still crowded then, as those
of templated pages are, get longer combinations (see ``crowds``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lead,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tidemark.llm import arrays, shingles
from tidemark.llm.crowds import split_skewed_buckets
from tidemark.llm.runtime import (
    make_arrow_udf,
    repartition_and_sort,
    map_batches,
    iter_key_groups,
    sanitize_text,
)
from tidemark.llm.shingles import ShingleOrder, SimilarityConfig
from tidemark.operators.columns import exact_column
from tidemark.operators.components import connected_components
from tidemark.operators.joins import (
    salted_lookup_join,
    prefilter_by_batch_keys,
    anti_join_batch,
)
from tidemark.workspace import ScratchSpace, materialize

MIN_COUNTERS = 2**21
MAX_COUNTERS = 2**25
SHINGLES_PER_COUNTER = 128
BLOCK_SHINGLES = 2**19
PARTITION_SHINGLES = 2**24

_COUNTER_STRIPES = 64
_COUNTING_TASKS_PER_CORE = 4
# What a set weighs in a block beyond its shingles, which bounds the number of small sets in it.
_SET_OVERHEAD_BYTES = 256
_MEMBER_SCHEMA = (
    "site long, doc_id long, component long, probes boolean, size long, parity binary"
)
_TEXT_KEY = ["doc_id", "text_hash"]
_LINK_SCHEMA = "a long, b long, intersection long, union long"


class JaccardJoin:
    """The signatures of a corpus, from which ``groups`` and ``links`` follow.

    Words are runs of characters other than blank and tab to carriage return, with A-Z lower-cased. A text
    shorter than a shingle is one shingle. A null or wordless text has none and links to nothing. Rows
    without an id are left out, and of rows that share an id one stands for it: the text with the lowest hash.
    An empty table gives no rows. A text is held whole, so a task needs some tens of times its longest one.

    ``counters``, a power of two, sizes the table that orders shingles by frequency, and by default follows the
    corpus (see ``counters_for``). It never changes the result, only the number of false candidates.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilarityConfig = SimilarityConfig(),
        *,
        doc_id: str = "doc_id",
        text: str = "text",
        counters: int | None = None,
    ):
        if counters is not None and (
            counters < _COUNTER_STRIPES or counters.bit_count() != 1
        ):
            raise ValueError(
                f"counters must be a power of two, at least {_COUNTER_STRIPES}"
            )
        self._similarity = similarity
        self._docs = (
            docs.select(exact_column(doc_id).cast("long"), sanitize_text(text))
            .toDF("doc_id", "text")
            .dropna()
        )
        self._profiles = _profiles(self._docs, similarity)
        self._sets = self._profiles.filter("doc_id = representative AND size > 0")
        n_shingles = self._profiles.agg(F.sum("size")).first()[0] or 0
        self._partitions = n_shingles // PARTITION_SHINGLES + 1
        order = _compute_shingle_order(
            self._docs, similarity, counters or counters_for(n_shingles)
        )
        postings = _postings(self._docs, order, similarity)
        self._postings = materialize(
            _prune_postings_by_size(postings).join(self._sets, "doc_id", "semi"),
            "postings",
        )

    def membership(self) -> DataFrame:
        """Per document: ``doc_id``, ``n_shingles`` and the ``representative`` of the documents with that set."""
        return self._profiles.select(
            "doc_id", col("size").alias("n_shingles"), "representative"
        )

    def links(self) -> DataFrame:
        """Every linked pair of representatives, ``a`` below ``b``, with its ``intersection`` and ``union``."""
        return self._settle(
            self._postings.withColumn("component", col("doc_id")), spanning_only=False
        ).distinct()

    def groups(self) -> DataFrame:
        """Per document: ``doc_id``, ``n_shingles`` and ``component_id``, the lowest id that links lead to."""
        first_links = self._compare(
            _group_by_leader(self._postings), spanning_only=True
        )
        known = connected_components(first_links).withColumnRenamed("node", "doc_id")
        labelled = self._postings.join(known, "doc_id", "left").withColumn(
            "component", coalesce("root", "doc_id")
        )
        with ScratchSpace() as scratch:
            other_links = self._settle(
                scratch.store(labelled, "labelled"), spanning_only=True
            )

        roots = connected_components(first_links.union(other_links))
        lowest = salted_lookup_join(
            roots, roots.groupBy("root").agg(F.min("node").alias("lowest")), "root"
        )
        by_representative = lowest.select(col("node").alias("representative"), "lowest")
        grouped = salted_lookup_join(
            self.membership(), by_representative, "representative", "left"
        )
        return grouped.select(
            "doc_id",
            "n_shingles",
            coalesce("lowest", "representative").alias("component_id"),
        )

    def _settle(self, postings: DataFrame, spanning_only: bool) -> DataFrame:
        """The links between sets that share a signature and lie in different components."""
        with ScratchSpace() as scratch:
            members = scratch.store(_get_cross_component_members(postings), "unsettled")
            return self._compare(
                split_skewed_buckets(members, self._sets_of, self._similarity, scratch),
                spanning_only,
            )

    def _texts_of(self, named: DataFrame) -> DataFrame:
        """Each distinct text of the ids in ``named``, and of a few others, with its ``text_hash``."""
        wanted = prefilter_by_batch_keys(self._docs, named, ["doc_id"]).withColumn(
            "text_hash", xxhash64("text")
        )
        return wanted.dropDuplicates(_TEXT_KEY)

    def _sets_of(self, named: DataFrame) -> DataFrame:
        """The ``doc_id`` and shingle ``set`` of the documents in ``named``, and of a few others."""
        similarity = self._similarity
        texts = self._texts_of(named).join(self._sets, _TEXT_KEY, "semi")

        def signed_sets(batch: pa.Array) -> pa.Array:
            return _build_shingle_sets(batch, similarity).view(pa.list_(pa.int64()))

        set_of = make_arrow_udf(texts.sparkSession, signed_sets, "array<long>")
        return texts.select("doc_id", set_of("text").alias("set"))

    def _compare(self, members: DataFrame, spanning_only: bool) -> DataFrame:
        """The links within each site from a member that ``probes`` to a member of another component."""
        similarity, sets = self._similarity, self._sets
        with ScratchSpace() as scratch:
            described = scratch.store(
                members.join(sets.select("doc_id", "size", "parity"), "doc_id"),
                "members",
            )
            in_tiles = repartition_and_sort(
                _build_block_pairs(described), "tile", min_partitions=self._partitions
            )
            screened = map_batches(
                in_tiles,
                lambda rows: _filter_candidates(rows, similarity),
                _MEMBER_SCHEMA,
            )
            likely = scratch.store(
                screened.dropDuplicates(["site", "doc_id"]), "likely"
            )

            tiles = _build_block_pairs(likely).join(sets.select(*_TEXT_KEY), "doc_id")
            with_texts = repartition_and_sort(
                tiles.join(self._texts_of(likely), _TEXT_KEY),
                "tile",
                min_partitions=self._partitions,
            )
            links = map_batches(
                with_texts,
                lambda rows: _verify_candidates(rows, similarity, spanning_only),
                _LINK_SCHEMA,
            )
            return materialize(links, "links")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the rows of the lowest id of each group, and all rows that link to nothing."""
    groups = JaccardJoin(docs, similarity, doc_id=doc_id, text=text).groups()
    duplicates = groups.filter("doc_id != component_id").select(
        col("doc_id").cast(docs.schema[doc_id].dataType)
    )
    return anti_join_batch(
        docs, materialize(duplicates, "duplicates").toDF(doc_id), [doc_id]
    )


def counters_for(n_shingles: int) -> int:
    """The counters for a corpus. Two bytes of each are broadcast, so there are at most ``MAX_COUNTERS``."""
    return min(
        max(1 << (n_shingles // SHINGLES_PER_COUNTER).bit_length(), MIN_COUNTERS),
        MAX_COUNTERS,
    )


def _profiles(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def describe(texts: pa.Array) -> pa.Array:
        sets = shingles.compute_shingle_sets(texts, similarity.words)
        columns = {
            "size": pa.array(map(len, sets), pa.int64()),
            "fingerprint": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            "parity": pa.array(map(shingles.parity_of, sets), pa.binary()),
        }
        return pa.record_batch(columns).to_struct_array()

    profile = make_arrow_udf(
        docs.sparkSession,
        describe,
        "struct<size long, fingerprint binary, parity binary>",
    )
    described = docs.select(
        "doc_id",
        struct(xxhash64("text").alias("text_hash"), profile("text").alias("set")),
    )
    per_id = (
        described.toDF("doc_id", "text")
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"))
    )
    with ScratchSpace() as scratch:
        profiles = scratch.store(
            per_id.select("doc_id", "text.text_hash", "text.set.*"), "profiles"
        )
        firsts = (
            profiles.filter("size > 0")
            .groupBy("fingerprint")
            .agg(F.min("doc_id").alias("first"))
        )
        represented = salted_lookup_join(profiles, firsts, "fingerprint", "left")
        representative = coalesce("first", "doc_id").alias("representative")
        return materialize(
            represented.select("doc_id", "text_hash", "size", "parity", representative),
            "profiles",
        )


def _compute_shingle_order(
    docs: DataFrame, similarity: SimilarityConfig, n_counters: int
) -> ShingleOrder:
    """Count the shingles of all documents in a table of fixed size, which is summed stripe by stripe."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(n_counters, np.float32)
        for batch in batches:
            found = np.concatenate(
                shingles.compute_shingle_sets(batch["text"], similarity.words)
            )
            np.add.at(
                counters, shingles.get_counter_indices(found, n_counters), np.float32(1)
            )
        if counters.any():
            bounds = np.arange(0, n_counters + 1, n_counters // _COUNTER_STRIPES)
            yield pa.record_batch(
                {"start": bounds[:-1], "counts": arrays.to_lists(counters, bounds)}
            )

    # Every task sends a whole table, so their number should follow the cluster's size and not the corpus's.
    texts = docs.select("text").coalesce(
        _COUNTING_TASKS_PER_CORE * docs.sparkSession.sparkContext.defaultParallelism
    )
    stripes = map_batches(texts, count, "start long, counts array<float>").groupBy(
        "start"
    )
    totals = stripes.agg(
        vector_to_array(Summarizer.sum(array_to_vector("counts")), "float32").alias(
            "counts"
        )
    )
    counters = np.zeros(n_counters, np.float32)
    for batch in totals.toArrow().to_batches():
        for start, counts in zip(
            batch["start"].to_pylist(), batch["counts"], strict=True
        ):
            counters[start : start + len(counts)] = counts.values
    return ShingleOrder.from_counters(counters)


def _postings(
    docs: DataFrame, order: ShingleOrder, similarity: SimilarityConfig
) -> DataFrame:
    """A row per signature of a set. ``reach`` is the size of the largest partner that can be met first there."""
    shared_order = docs.sparkSession.sparkContext.broadcast(order)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingles.compute_shingle_sets(batch["text"], similarity.words)
            found = [
                shingles.compute_signatures(one, shared_order.value, similarity)
                for one in sets
            ]
            signatures, missed, is_rare = map(np.concatenate, zip(*found, strict=True))
            owners = arrays.parent_indices(
                arrays.lengths_to_offsets([len(one[0]) for one in found])
            )
            sizes = np.array([*map(len, sets)])[owners]
            columns = {
                "signature": signatures.view(np.int64),
                "doc_id": batch["doc_id"].take(owners),
                "size": sizes,
                "reach": similarity.largest_partner(sizes, missed),
                "is_rare": is_rare,
            }
            yield pa.record_batch(columns)

    return map_batches(
        docs,
        post,
        "signature long, doc_id long, size long, reach long, is_rare boolean",
    )


def _prune_postings_by_size(postings: DataFrame) -> DataFrame:
    """Drop the postings, nearly all, whose bucket holds no set of a fitting size.

    Only the buckets of rare shingles are sorted for this. The others may be huge, and pass unseen.
    """
    bucket = Window.partitionBy(
        "signature", when(~col("is_rare"), col("doc_id"))
    ).orderBy("size")
    fits_larger = lead("size").over(bucket) <= col("reach")
    fits_smaller = F.max("reach").over(
        bucket.rowsBetween(Window.unboundedPreceding, -1)
    ) >= col("size")
    judged = postings.withColumn(
        "possible", ~col("is_rare") | fits_larger | fits_smaller
    )
    return judged.filter("possible").select("signature", "doc_id", "size", "reach")


def _passes_size_filter(size: Column, reach: Column) -> Column:
    return (size <= col("reach")) & (col("size") <= reach)


def _group_by_leader(postings: DataFrame) -> DataFrame:
    """Sites of one probing leader each: the set with the fewest shingles of its own in a follower's largest bucket."""
    oddity = (col("size") / col("reach")).alias("oddity")
    leader = F.min(struct(oddity, "size", "doc_id", "reach")).alias("leader")
    buckets = (
        postings.groupBy("signature")
        .agg(leader, F.count("*").alias("n"))
        .filter("n > 1")
    )
    led = salted_lookup_join(postings, buckets, "signature").filter(
        col("doc_id") != col("leader.doc_id")
    )
    options = led.filter(_passes_size_filter(col("leader.size"), col("leader.reach")))
    followers = options.groupBy("doc_id").agg(
        max_by("leader.doc_id", struct("n", "signature")).alias("site")
    )
    members = followers.select(
        "site", explode(array("doc_id", "site")).alias("doc_id")
    ).distinct()
    return members.withColumns(
        {"component": col("doc_id"), "probes": col("doc_id") == col("site")}
    )


def _get_cross_component_members(postings: DataFrame) -> DataFrame:
    """Send each bucket that spans components to the site of its main component. All but that one probe."""
    per_component = postings.groupBy("signature", "component").agg(
        F.count("*").alias("n"),
        F.min("size").alias("smallest"),
        F.max("reach").alias("farthest"),
    )
    buckets = per_component.groupBy("signature").agg(
        max_by("component", struct("n", "component")).alias("site"),
        F.min("smallest").alias("smallest"),
        F.max("farthest").alias("farthest"),
        F.count("*").alias("components"),
    )
    placed = salted_lookup_join(postings, buckets.filter("components > 1"), "signature")
    fitting = placed.filter(_passes_size_filter(col("smallest"), col("farthest")))
    members = fitting.select("site", "doc_id", "component", "size").distinct()
    return members.withColumn("probes", col("component") != col("site"))


def _build_block_pairs(members: DataFrame) -> DataFrame:
    """Cut each site into blocks, and meet each block of probing members with every block once."""
    weight = col("size") + _SET_OVERHEAD_BYTES
    probes = col("probes")
    sites = members.groupBy("site").agg(
        F.sum(weight).alias("total"), F.sum(when(probes, weight)).alias("probing")
    )
    is_cut = col("total") > BLOCK_SHINGLES
    layouts = sites.filter(col("probing").isNotNull()).select(
        "site",
        ceil(col("probing") / BLOCK_SHINGLES).alias("n_probing"),
        when(is_cut, ceil((col("total") - col("probing")) / BLOCK_SHINGLES))
        .otherwise(0)
        .alias("n_other"),
    )
    n_probing = col("n_probing")
    n_other = col("n_other")
    dealt = xxhash64("doc_id")
    leads = probes | (n_other == 0)
    block = when(leads, pmod(dealt, n_probing)).otherwise(
        n_probing + pmod(dealt, n_other)
    )
    partner = explode(
        sequence(lit(0), n_probing + when(leads, n_other).otherwise(0) - 1)
    )
    met = salted_lookup_join(members, layouts, "site").select(
        *members.columns, block.alias("block"), partner.alias("partner")
    )
    return met.select(
        *members.columns,
        xxhash64("site", least("block", "partner"), greatest("block", "partner")).alias(
            "tile"
        ),
        (probes & (col("block") <= col("partner"))).alias("is_left"),
        (col("block") >= col("partner")).alias("is_right"),
    )


def _generate_candidates(
    tile: pa.RecordBatch, components: np.ndarray, similarity: SimilarityConfig
) -> Iterator[tuple]:
    """Each left row, with the right rows of other components that sizes and parities can't rule out."""
    sizes = tile["size"].to_numpy()
    parities = shingles.fold_parity_bitmaps(tile["parity"].to_pylist())
    lefts, rights = (
        np.flatnonzero(tile[side].to_numpy(zero_copy_only=False))
        for side in ("is_left", "is_right")
    )
    for left in lefts:
        others = rights[components[rights] != components[left]]
        flipped = np.bitwise_count(parities[others] ^ parities[left]).sum(
            axis=1, dtype=np.int64
        )
        least_distance = np.maximum(flipped, np.abs(sizes[others] - sizes[left]))
        yield left, others[
            similarity.allows(least_distance, sizes[others] + sizes[left])
        ]


def _filter_candidates(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for tile in iter_key_groups(batches, "tile"):
        is_likely = np.zeros(len(tile), bool)
        for left, others in _generate_candidates(
            tile, tile["component"].to_numpy(), similarity
        ):
            is_likely[others] = True
            is_likely[left] |= len(others) > 0
        if is_likely.any():
            yield tile.select(
                ["site", "doc_id", "component", "probes", "size", "parity"]
            ).filter(is_likely)


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig, spanning_only: bool
) -> Iterator[pa.RecordBatch]:
    for tile in iter_key_groups(
        (_with_shingle_sets(batch, similarity) for batch in batches), "tile"
    ):
        ids = tile["doc_id"].to_pylist()
        components = tile["component"].to_numpy().copy()
        links = []
        values, bounds = arrays.flatten(tile["set"])
        sets = np.split(values, bounds[1:-1])
        for left, others in _generate_candidates(tile, components, similarity):
            for right in others:
                if components[right] == components[left]:
                    continue
                total = len(sets[left]) + len(sets[right])
                shared = len(
                    np.intersect1d(sets[left], sets[right], assume_unique=True)
                )
                if similarity.allows(total - 2 * shared, total):
                    links.append(
                        (*sorted((ids[left], ids[right])), shared, total - shared)
                    )
                    if spanning_only:
                        components[components == components[right]] = components[left]
        if links:
            yield pa.record_batch(
                list(np.array(links, np.int64).T),
                names=["a", "b", "intersection", "union"],
            )


def _with_shingle_sets(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> pa.RecordBatch:
    return batch.drop_columns("text").append_column(
        "set", _build_shingle_sets(batch["text"], similarity)
    )


def _build_shingle_sets(texts: pa.Array, similarity: SimilarityConfig) -> pa.ListArray:
    sets = shingles.compute_shingle_sets(texts, similarity.words)
    return arrays.to_lists(
        np.concatenate(sets), arrays.lengths_to_offsets([*map(len, sets)])
    )
