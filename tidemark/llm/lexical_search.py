"""Ranked lexical search without an inverted index: query terms are matched directly against the document texts.

Each query is called an *item*. Item terms are compiled into an Aho-Corasick automaton (Aho and Corasick, 1975),
wrapped in separators so that only whole terms match. The automaton is broadcast and the corpus is scanned twice:
once to compute document frequencies, and once to count each document's terms, map them to the items that contain
them, and keep the top documents. No texts or postings are shuffled; each task emits only one count per term and
``k`` rows per item.

With many tasks even that shuffle grows large, so a sample of about sqrt(n) of the n input files is ranked first.
Each item's ``k``-th document in the sample sets a score threshold. Documents below it cannot be in the top ``k``
and are pruned before the shuffle.

BM25 scores use integer arithmetic, so they do not depend on summation order.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, row_number, xxhash64

from tidemark.llm import arrays
from tidemark.llm.runtime import map_batches, sanitize_text
from tidemark.operators.columns import exact_column
from tidemark.sources import filesystem
from tidemark.workspace import generate_temp_path

# An automaton uses up to about 40x the size of its terms in memory.
BLOCK_TERM_BYTES = 2**21
# Below this many files, computing a score threshold costs more than it saves.
THRESHOLD_SAMPLE_FILES = 128

_TERM_SEPARATOR = b" "
# Lowercases A-Z and maps every non-alphanumeric ASCII character to the separator.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else _TERM_SEPARATOR[0]
    for byte in range(256)
).lower()
_SCAN_BYTES = 2**20
_MAX_SCORE_CELLS = 2**21
# pyahocorasick traverses its trie recursively, so longer terms are matched by prefix and then verified in full.
_HEAD_BYTES = 1_024
_LONG_TERM = -1


@dataclass(frozen=True)
class Bm25Params:
    """BM25 parameters as integers: ``k1`` in tenths and ``b`` in percent."""

    k1_tenths: int = 12
    b_percent: int = 75

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 can't be negative, and b must be from 0 to 100 percent"
            )

    def weights(self, doc_frequencies: np.ndarray, documents: int) -> np.ndarray:
        """Return each term's inverse document frequency (IDF), in thousandths."""
        ratios = (2 * documents + 2) / (2 * doc_frequencies + 1)
        return np.array(
            [math.floor(1_000 * math.log(ratio)) for ratio in ratios], np.int64
        )

    def dampers(
        self, doc_lengths: np.ndarray, documents: int, total_terms: int
    ) -> np.ndarray:
        """Return each document's length normalization factor, ``k1 * (1 - b + b * dl / avgdl)``, in thousandths.

        This is the term frequency at which a term scores half its IDF weight.
        """
        scaled_lengths = (
            self.b_percent * documents * doc_lengths.astype(object) // total_terms
        )
        return self.k1_tenths * (100 - self.b_percent + scaled_lengths.astype(np.int64))


class TermFrequencies(NamedTuple):
    """Each text's length in terms, plus sparse (text, query term, count) entries ordered by text."""

    lengths: np.ndarray
    texts: np.ndarray
    terms: np.ndarray
    counts: np.ndarray


class CorpusStatistics(NamedTuple):
    """The number of documents with any terms, their total term count, and each query term's document frequency."""

    documents: int
    terms: int
    frequencies: np.ndarray


class ScoreThreshold(NamedTuple):
    """Per-item minimum score, and the highest document id that still qualifies when tied at that score."""

    scores: np.ndarray
    doc_ids: np.ndarray

    @classmethod
    def lowest(cls, n_items: int) -> ScoreThreshold:
        """Return a threshold that accepts every match."""
        return cls(np.ones(n_items, np.int64), np.full(n_items, np.iinfo(np.int64).max))


class ItemAutomaton:
    """Term matcher for a block of items. Items are indexed in input order, and terms by first occurrence."""

    def __init__(self, items: list[Counter[bytes]]):
        vocabulary = {
            term: term_id
            for term_id, term in enumerate(dict.fromkeys(chain.from_iterable(items)))
        }
        self.n_items = len(items)
        self.n_terms = len(vocabulary)
        self._long_terms = {
            term: term_id
            for term, term_id in vocabulary.items()
            if len(term) >= _HEAD_BYTES
        }
        self._automaton = ahocorasick.Automaton()
        for term, term_id in vocabulary.items():
            pattern = (_TERM_SEPARATOR + term + _TERM_SEPARATOR)[: 1 + _HEAD_BYTES]
            self._automaton.add_word(
                pattern.decode("latin-1"),
                _LONG_TERM if term in self._long_terms else term_id,
            )
        self._automaton.make_automaton()

        postings = [
            (vocabulary[term], item, count)
            for item, terms in enumerate(items)
            for term, count in terms.items()
        ]
        term_ids, self._users, self._repeats = np.array(
            sorted(postings), np.int64
        ).T.copy()
        self._uses = arrays.lengths_to_offsets(np.bincount(term_ids))

    def scan(self, texts: pa.Array) -> TermFrequencies:
        """Compute term frequencies over full texts. Apart from copies of the texts, memory does not grow with length."""
        data, offsets = arrays.utf8_bytes(texts)
        normalized = _TERM_SEPARATOR.join(
            [b"", *np.split(data, offsets[1:-1]), b""]
        ).translate(_NORMALIZATION_TABLE)
        text_starts = offsets + np.arange(len(offsets))
        lengths = np.zeros(len(texts), np.int64)
        pair_keys = []
        counts = []
        start = 0
        while start < len(normalized) - 1:
            # Windows start and end on a separator so that no term is split.
            end = normalized.index(
                _TERM_SEPARATOR, min(start + _SCAN_BYTES, len(normalized) - 1)
            )
            window = normalized[start : end + 1]
            in_term = np.frombuffer(window, np.uint8) != _TERM_SEPARATOR[0]
            lengths += np.diff(
                np.searchsorted(
                    np.flatnonzero(in_term[1:] > in_term[:-1]), text_starts - start
                )
            )
            match_ends, term_ids = self._matches(window)
            text_indices = np.searchsorted(text_starts, start + match_ends) - 1
            window_counts = np.unique_counts(text_indices * self.n_terms + term_ids)
            pair_keys.append(window_counts.values)
            counts.append(window_counts.counts)
            start = end
        unique_keys, inverse = np.unique(np.concatenate(pair_keys), return_inverse=True)
        totals = np.bincount(inverse, np.concatenate(counts)).astype(np.int64)
        return TermFrequencies(lengths, *np.divmod(unique_keys, self.n_terms), totals)

    def item_scores(
        self, hits: TermFrequencies, term_scores: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Sum term scores per item, yielding each chunk's first text index and its text-by-item score matrix."""
        n_postings = np.diff(self._uses)[hits.terms]
        hit_offsets = np.searchsorted(hits.texts, np.arange(len(hits.lengths) + 1))
        cumulative_cost = arrays.lengths_to_offsets(
            arrays.segment_sums(n_postings, hit_offsets) + self.n_items
        )
        for start, end in pairwise(
            arrays.chunk_boundaries(cumulative_cost, _MAX_SCORE_CELLS)
        ):
            chunk = slice(hit_offsets[start], hit_offsets[end])
            posting_indices = arrays.concat_ranges(
                self._uses[hits.terms[chunk]], n_postings[chunk]
            )
            flat_indices = (
                np.repeat((hits.texts[chunk] - start) * self.n_items, n_postings[chunk])
                + self._users[posting_indices]
            )
            scores = np.zeros((end - start) * self.n_items, np.int64)
            np.add.at(
                scores,
                flat_indices,
                np.repeat(term_scores[chunk], n_postings[chunk])
                * self._repeats[posting_indices],
            )
            yield start, scores.reshape(-1, self.n_items)

    def _matches(self, window: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the end offset and term id of each match."""
        raw_matches = chain.from_iterable(
            self._automaton.iter(window.decode("latin-1"))
        )
        match_ends, term_ids = np.fromiter(raw_matches, np.int64).reshape(-1, 2).T
        for i in np.flatnonzero(term_ids == _LONG_TERM):
            full_term = window[
                match_ends[i]
                + 1
                - _HEAD_BYTES : window.index(_TERM_SEPARATOR, match_ends[i])
            ]
            term_ids[i] = self._long_terms.get(full_term, _LONG_TERM)
        return match_ends[term_ids != _LONG_TERM], term_ids[term_ids != _LONG_TERM]


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int,
    bm25: Bm25Params = Bm25Params(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    block_term_bytes: int = BLOCK_TERM_BYTES,
) -> DataFrame:
    """Return each item's top ``k`` documents with a positive score: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    A term is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Terms are weighted by
    their frequency in the item. Ties are broken by ascending ``doc_id``, which must be an integer.

    Null texts have no terms, and documents without terms are excluded from both statistics and results. Duplicate
    documents are counted and ranked once per row. Documents with a null id contribute to the statistics but are
    not ranked. Distinct texts that share an item id, including a null id, are merged into one item. Items without
    a match produce no rows, so the result is empty if either input is empty. Other columns are ignored.

    Items are processed in blocks, with two corpus scans per block. To bound the broadcast size, a block holds at
    most ``block_term_bytes`` of terms, or a single oversized item. Each task needs about three times the size of
    its longest text in memory.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = docs.sparkSession
    output_path = generate_temp_path(docs.sparkSession, "rankings")
    corpus = docs.select(exact_column(doc_id).cast("long"), sanitize_text(text)).toDF(
        "doc_id", "text"
    )
    distinct_items = (
        items.select(exact_column(item_id), sanitize_text(item_text))
        .toDF("item_id", "text")
        .distinct()
    )
    id_type = distinct_items.schema["item_id"].dataType.simpleString()
    sample_df = _sample_corpus_files(corpus)

    filesystem.create_folder(spark, output_path)
    sorted_rows = (
        distinct_items.repartition("item_id")
        .sortWithinPartitions("item_id")
        .toLocalIterator()
    )
    for block in _chunk_items(_count_item_terms(sorted_rows), block_term_bytes):
        automaton = spark.sparkContext.broadcast(ItemAutomaton(list(block.values())))
        statistics = _compute_corpus_statistics(corpus, automaton)
        if statistics.frequencies.any():
            threshold = ScoreThreshold.lowest(len(block))
            if sample_df is not None:
                threshold = _compute_score_threshold(
                    _top_k_per_partition(
                        sample_df, automaton, statistics, bm25, k, threshold
                    ),
                    len(block),
                    k,
                )
            ranked_df = _ranked(
                _top_k_per_partition(corpus, automaton, statistics, bm25, k, threshold)
            )
            id_mapping = pa.table(
                {"item": np.arange(len(block)), "item_id": list(block)}
            )
            lookup_df = broadcast(
                spark.createDataFrame(id_mapping, f"item long, item_id {id_type}")
            )
            ranked_df.filter(col("rank") <= k).join(lookup_df, "item").drop(
                "item"
            ).write.parquet(output_path, "append")
        automaton.destroy()
    return spark.read.schema(
        f"item_id {id_type}, rank int, doc_id long, score long"
    ).parquet(output_path)


class _TopKAccumulator:
    """Tracks each item's running top ``k`` documents among those that meet the score threshold."""

    def __init__(self, threshold: ScoreThreshold, k: int):
        self._k = k
        self._bar = ScoreThreshold(*map(np.copy, threshold))
        self.rows = np.empty((3, 0), np.int64)

    def offer(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        doc_indices, items = np.nonzero(scores >= self._bar.scores)
        qualifies = (scores[doc_indices, items] > self._bar.scores[items]) | (
            doc_ids[doc_indices] <= self._bar.doc_ids[items]
        )
        doc_indices = doc_indices[qualifies]
        items = items[qualifies]
        if not len(items):
            return
        rows = np.hstack(
            [self.rows, [items, doc_ids[doc_indices], scores[doc_indices, items]]]
        )
        rows = rows[:, np.lexsort((rows[1], -rows[2], rows[0]))]
        ranks = 1 + np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        kth_items, kth_doc_ids, kth_scores = rows[:, ranks == self._k]
        self._bar.scores[kth_items], self._bar.doc_ids[kth_items] = (
            kth_scores,
            kth_doc_ids,
        )
        self.rows = rows[:, ranks <= self._k]


def _sample_corpus_files(corpus: DataFrame) -> DataFrame | None:
    """Sample the corpus by input file to compute the score threshold, or return None to skip sampling.

    The sample is sized so that it shuffles about as many rows as pass the threshold in the remaining files.
    """
    file_col = filesystem.get_input_file_column(corpus)
    n_files = len(corpus.inputFiles())
    if file_col is None or n_files < THRESHOLD_SAMPLE_FILES:
        return None
    return corpus.filter(xxhash64(file_col) % math.isqrt(n_files) == 0)


def _compute_score_threshold(best: DataFrame, n_items: int, k: int) -> ScoreThreshold:
    kth_rows = _ranked(best).filter(col("rank") == k).toArrow()
    threshold = ScoreThreshold.lowest(n_items)
    kth_items = kth_rows["item"].to_numpy()
    threshold.scores[kth_items], threshold.doc_ids[kth_items] = (
        kth_rows["score"].to_numpy(),
        kth_rows["doc_id"].to_numpy(),
    )
    return threshold


def _ranked(best: DataFrame) -> DataFrame:
    return best.withColumn(
        "rank",
        row_number().over(Window.partitionBy("item").orderBy(desc("score"), "doc_id")),
    )


def _count_item_terms(rows: Iterable[Row]) -> Iterator[tuple[object, Counter[bytes]]]:
    for item_id, item_rows in groupby(rows, itemgetter("item_id")):
        if terms := Counter(
            term
            for row in item_rows
            for term in row["text"].encode().translate(_NORMALIZATION_TABLE).split()
        ):
            yield item_id, terms


def _chunk_items(
    items: Iterable[tuple[object, Counter[bytes]]], most_bytes: int
) -> Iterator[dict[object, Counter[bytes]]]:
    block, block_bytes = {}, 0
    for item_id, terms in items:
        item_bytes = sum(len(term) + 2 * len(_TERM_SEPARATOR) for term in terms)
        if block and block_bytes + item_bytes > most_bytes:
            yield block
            block, block_bytes = {}, 0
        block[item_id], block_bytes = terms, block_bytes + item_bytes
    if block:
        yield block


def _compute_corpus_statistics(
    corpus: DataFrame, automaton: Broadcast[ItemAutomaton]
) -> CorpusStatistics:
    """Run the first scan. The counters hold the document and term totals, then each term's document frequency."""
    n_counters = 2 + automaton.value.n_terms

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(n_counters, np.int64)
        for batch in batches:
            hits = automaton.value.scan(batch["text"])
            counters[:2] += np.count_nonzero(hits.lengths), hits.lengths.sum()
            np.add.at(counters, 2 + hits.terms, 1)
        yield pa.record_batch(
            {"counter": np.flatnonzero(counters), "count": counters[counters > 0]}
        )

    partial_counts = map_batches(
        corpus.select("text"), count_partition, "counter long, count long"
    )
    totals = (
        partial_counts.groupBy("counter").agg(F.sum("count").alias("count")).toArrow()
    )
    counters = np.zeros(n_counters, np.int64)
    counters[totals["counter"].to_numpy()] = totals["count"].to_numpy()
    return CorpusStatistics(int(counters[0]), int(counters[1]), counters[2:])


def _top_k_per_partition(
    corpus: DataFrame,
    automaton: Broadcast[ItemAutomaton],
    statistics: CorpusStatistics,
    bm25: Bm25Params,
    k: int,
    threshold: ScoreThreshold,
) -> DataFrame:
    """Run the second scan: score documents and keep the top ``k`` per item in each partition."""
    n_docs, total_terms, doc_frequencies = statistics
    idf = bm25.weights(doc_frequencies, n_docs)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = _TopKAccumulator(threshold, k)
        for batch in batches:
            hits = automaton.value.scan(batch["text"])
            doc_ids = batch["doc_id"].to_numpy()
            length_norms = bm25.dampers(hits.lengths, n_docs, total_terms)[hits.texts]
            term_scores = idf[hits.terms] * (
                10**9 * hits.counts // (1_000 * hits.counts + length_norms)
            )
            for start, scores in automaton.value.item_scores(hits, term_scores):
                top_k.offer(doc_ids[start:], scores)
        yield pa.record_batch(list(top_k.rows), names=["item", "doc_id", "score"])

    return map_batches(
        corpus.filter("doc_id IS NOT NULL"),
        score_partition,
        "item long, doc_id long, score long",
    )
