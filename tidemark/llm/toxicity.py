"""Toxicity scoring with a bidirectional gated recurrent network over word and character features.

Each text is split into overlapping word windows, and its score is the maximum window score. Labels are
document-level, so training alternates between selecting each document's top-scoring window and fitting on those.

A word's input features are its embedding, the mean embedding of its character trigrams, and its document
frequency in toxic and in clean training documents. These counts make a few hundred labels sufficient. During
training they exclude the current document (leave-one-out), so the network learns how reliable they are.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, octet_length, xxhash64

from tidemark.llm import arrays, recurrent
from tidemark.llm.labels import labelled
from tidemark.llm.runtime import make_arrow_udf, release_memory, sanitize_text
from tidemark.llm.shingles import compute_shingle_sets
from tidemark.operators.columns import exact_column
from tidemark.workspace import materialize

WINDOW_WORDS = 32
WINDOW_STRIDE = 24

_HIDDEN_SIZE = 8
_EVIDENCE_FEATURES = 3
_WORD_FEATURES = 4
_CHARACTER_FEATURES = 5
_TRIGRAM_BITS = 15
_WINDOWS_PER_PASS = 1_024
# Pseudo-count of documents that smooths each word's toxic rate toward the overall rate.
_PRIOR_DOCUMENTS = 10
_EPOCHS = 6
_STEPS_PER_EPOCH = 50
_WINDOWS_PER_STEP = 96
_NETWORK_RATE = 0.02
_EMBEDDING_RATE = 1.0
_WEIGHT_DECAY = 0.02
# Ratio of toxic to clean windows in each training batch.
_TRAINING_ODDS = 0.5
_SKETCH_SHINGLES = 8
# Operations on the full sample are split into this many chunks to keep temporary arrays small.
_PARTS = 32


@dataclass(frozen=True)
class ToxicityModel:
    """Network weights and feature tables. Row 0 of ``documents`` and ``word_vectors`` is the out-of-vocabulary row."""

    vocabulary: pa.Array
    documents: np.ndarray
    word_vectors: np.ndarray
    trigram_vectors: np.ndarray
    weights: recurrent.Weights

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        words = _normalize_words(texts)
        vocab_ids = (
            pc.index_in(words.distinct, self.vocabulary).fill_null(-1).to_numpy() + 1
        )
        count_features = self.evidence(self.documents[vocab_ids])
        features = np.hstack(
            [
                count_features,
                self.word_vectors[vocab_ids],
                _Trigrams(words.distinct).means(self.trigram_vectors),
            ]
        )
        windows = _Windows(words.offsets)
        return recurrent.sigmoid(
            windows.worst(self.weights, features, words.codes)[1].astype(np.float64)
        )

    def evidence(self, doc_counts: np.ndarray) -> np.ndarray:
        """Compute smoothed log odds and log counts from rows of (clean, toxic) document counts."""
        totals = self.documents.sum(axis=0) + 1
        class_priors = totals / totals.sum()
        log_clean, log_toxic = np.log(doc_counts / class_priors + _PRIOR_DOCUMENTS).T
        return np.column_stack(
            [log_toxic - log_clean, np.log1p(doc_counts) / 4]
        ).astype(np.float32)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_documents: int = 6_000,
    max_bytes: int = 16_000_000,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a toxicity model from document-level ``labels``: toxic (1) or clean (0).

    Training runs on the driver, on a hash-based sample of at most ``max_documents`` documents and
    ``max_bytes`` of text, with half of each limit per class. Scores are corrected for the class sampling ratio.
    Near-duplicates within the sample are excluded from training.
    If either class is missing, every text gets the smoothed toxic label rate, which is 0.5 without any labels.
    """
    sample_key = xxhash64(exact_column(doc_id), sanitize_text(text), lit(seed))
    candidates = labelled(
        docs,
        labels,
        doc_id,
        label,
        sample_key.alias("key"),
        octet_length(sanitize_text(text)).alias("size"),
    )
    candidates = materialize(candidates, "toxicity-examples")
    class_counts = dict(candidates.groupBy("label").count().collect())
    label_by_key = {}
    for class_label in class_counts:
        remaining_bytes = max_bytes // 2
        for row in (
            candidates.filter(col("label") == class_label)
            .orderBy("key")
            .limit(max_documents // 2)
            .collect()
        ):
            if row.size <= remaining_bytes:
                label_by_key[row.key], remaining_bytes = (
                    class_label,
                    remaining_bytes - row.size,
                )
    sampled_docs = docs.select(
        sample_key.alias("key"), sanitize_text(text).alias("text")
    ).filter(col("key").isin(list(label_by_key)))
    sample = sampled_docs.distinct().toArrow().sort_by("key")
    sample_labels = np.array(
        [label_by_key[key] for key in sample["key"].to_pylist()], np.int64
    )
    return train(
        sample["text"].combine_chunks(),
        sample_labels,
        (class_counts.get(1, 0) + 1) / (class_counts.get(0, 0) + 1),
        seed,
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add ``score``, the maximum toxicity probability over all windows of the full text.

    A text that is null or has no words is scored as a single empty word.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    score_udf = make_arrow_udf(
        docs.sparkSession,
        lambda texts: pa.array(broadcast_model.value.score(texts)),
        "double",
    )
    return docs.withColumn("score", score_udf(sanitize_text(text)))


def train(
    texts: pa.Array, labels: np.ndarray, toxic_odds: float, seed: int = 0
) -> ToxicityModel:
    """Fit a model to a sample from a corpus whose ratio of toxic to clean documents is ``toxic_odds``."""
    rng = np.random.default_rng(seed)
    keep_mask = _near_dedup_mask(texts)
    words = _normalize_words(texts.filter(keep_mask))
    labels = labels[keep_mask]
    doc_counts = np.zeros((len(words.distinct) + 1, 2), np.float32)
    for codes, label in zip(
        np.split(words.codes, words.offsets[1:-1]), labels, strict=False
    ):
        doc_counts[codes + 1, label] += 1
    release_memory()
    model = ToxicityModel(
        words.distinct,
        doc_counts,
        np.zeros((len(doc_counts), _WORD_FEATURES), np.float32),
        rng.normal(0, 0.1, (1 << _TRIGRAM_BITS, _CHARACTER_FEATURES)).astype(
            np.float32
        ),
        recurrent.init_weights(
            _EVIDENCE_FEATURES + _WORD_FEATURES + _CHARACTER_FEATURES, _HIDDEN_SIZE, rng
        ),
    )
    if len(set(labels)) == 2:
        _Trainer(model, words, labels, rng).run()
        model.weights["output_bias"] += np.log(toxic_odds / _TRAINING_ODDS)
    else:
        model.weights["output"][:], model.weights["output_bias"][:] = 0, np.log(
            toxic_odds
        )
    return model


class _Trigrams:
    """Hashed byte trigrams of words, padded with a space at each end."""

    def __init__(self, words: pa.Array):
        data, offsets = arrays.utf8_bytes(
            pc.binary_join_element_wise(" ", words, "  ", "")
        )
        self.counts = np.diff(offsets) - 2
        starts = arrays.concat_ranges(offsets[:-1], self.counts)
        data = data.astype(np.uint32)
        packed = data[starts] << 16 | data[starts + 1] << 8 | data[starts + 2]
        self.slots = packed * np.uint32(0x9E3779B1) >> (32 - _TRIGRAM_BITS)

    def means(self, vectors: np.ndarray) -> np.ndarray:
        """Return the mean trigram embedding of each word."""
        offsets = arrays.lengths_to_offsets(self.counts)
        totals = [
            arrays.segment_sums(
                np.ascontiguousarray(column)[self.slots], offsets, np.float32
            )
            for column in vectors.T
        ]
        return np.column_stack(totals) / self.counts[:, None].astype(np.float32)


class _Windows:
    """Overlapping sliding windows over texts. Each text's last window is aligned to the end of the text."""

    def __init__(self, word_offsets: np.ndarray):
        word_counts = np.diff(word_offsets)
        max_starts = np.maximum(word_counts - WINDOW_WORDS, 0)
        self.offsets = arrays.lengths_to_offsets(1 + -(-max_starts // WINDOW_STRIDE))
        self._owners = arrays.parent_indices(self.offsets)
        local_indices = np.arange(self.offsets[-1]) - self.offsets[self._owners]
        self._starts = word_offsets[self._owners] + np.minimum(
            local_indices * WINDOW_STRIDE, max_starts[self._owners]
        )
        self._lengths = np.minimum(word_counts, WINDOW_WORDS)[self._owners]

    def words(self, window_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return word positions and a mask that is false for padding, both of shape (time step, window)."""
        steps = np.arange(WINDOW_WORDS)[:, None]
        return (
            self._starts[window_ids] + np.minimum(steps, self._lengths[window_ids] - 1),
            steps < self._lengths[window_ids],
        )

    def worst(
        self, weights: recurrent.Weights, features: np.ndarray, codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's most toxic window and its logit. Word ``i`` has the features ``features[codes[i]]``."""
        logits = np.empty(self.offsets[-1], np.float32)
        for start in range(0, len(logits), _WINDOWS_PER_PASS):
            window_ids = np.arange(start, min(start + _WINDOWS_PER_PASS, len(logits)))
            positions, mask = self.words(window_ids)
            logits[window_ids] = recurrent.forward(
                weights, _build_inputs(features, codes[positions], mask), mask
            ).logits
        return self.highest(logits)

    def highest(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and value of each text's highest-valued window."""
        top_windows = np.lexsort((-values, self._owners))[self.offsets[:-1]]
        return top_windows, values[top_windows]


class _Trainer:
    """Multiple-instance trainer. Each word has two leave-one-out feature rows, for clean and for toxic documents."""

    def __init__(
        self,
        model: ToxicityModel,
        words: arrays.WordBatch,
        labels: np.ndarray,
        rng: np.random.Generator,
    ):
        self._model = model
        self._labels = labels
        self._random = rng
        self._windows = _Windows(words.offsets)
        self._codes = 2 * words.codes + np.repeat(labels.astype(np.int32), words.counts)
        leave_one_out_counts = np.maximum(
            model.documents[1:, None] - np.eye(2, dtype=np.float32), 0
        ).reshape(-1, 2)
        self._evidence = model.evidence(leave_one_out_counts)
        self._is_known = leave_one_out_counts.any(axis=1)
        self._optimizer = recurrent.Adam(model.weights, _WEIGHT_DECAY)

    def run(self) -> None:
        """Train the model, selecting windows by maximum word log odds in the first epoch and by logit afterward."""
        chunks = np.array_split(np.arange(self._windows.offsets[-1]), _PARTS)
        max_log_odds = [
            self._evidence[self._codes[self._windows.words(chunk)[0]], 0].max(axis=0)
            for chunk in chunks
        ]
        top_windows = self._windows.highest(np.concatenate(max_log_odds))[0]
        docs_by_class = [np.flatnonzero(self._labels == label) for label in (0, 1)]
        n_toxic = round(_WINDOWS_PER_STEP * _TRAINING_ODDS / (1 + _TRAINING_ODDS))
        for epoch in range(_EPOCHS):
            if epoch:
                chunks = np.array_split(np.arange(len(self._evidence)), _PARTS)
                features = np.concatenate([self._features(rows)[0] for rows in chunks])
                top_windows = self._windows.worst(
                    self._model.weights, features, self._codes
                )[0]
            for _ in range(_STEPS_PER_EPOCH):
                batch = np.concatenate(
                    [
                        *map(
                            self._random.choice,
                            docs_by_class,
                            (_WINDOWS_PER_STEP - n_toxic, n_toxic),
                        )
                    ]
                )
                self._step(top_windows[batch], self._labels[batch], 1 - epoch / _EPOCHS)

    def _features(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, _Trigrams]:
        vocab_ids = np.where(self._is_known[rows], rows // 2 + 1, 0)
        trigrams = _Trigrams(self._model.vocabulary.take(rows // 2))
        embeddings = [
            self._model.word_vectors[vocab_ids],
            trigrams.means(self._model.trigram_vectors),
        ]
        return np.hstack([self._evidence[rows], *embeddings]), vocab_ids, trigrams

    def _step(
        self, window_ids: np.ndarray, labels: np.ndarray, lr_scale: float
    ) -> None:
        model, (positions, mask) = self._model, self._windows.words(window_ids)
        rows, codes = np.unique(self._codes[positions], return_inverse=True)
        features, vocab_ids, trigrams = self._features(rows)
        trace = recurrent.forward(
            model.weights, _build_inputs(features, codes, mask), mask
        )
        d_logits = (recurrent.sigmoid(trace.logits) - labels.astype(np.float32)) / len(
            labels
        )
        gradients, d_inputs = recurrent.backward(model.weights, trace, d_logits)
        self._optimizer.step(gradients, lr_scale * _NETWORK_RATE)

        # Plain SGD updates each embedding in proportion to its word's frequency, which avoids overfitting rare words.
        d_features = np.zeros_like(features)
        np.add.at(d_features, codes[mask], d_inputs.swapaxes(1, 2)[mask])
        _, d_words, d_means = np.hsplit(
            -lr_scale * _EMBEDDING_RATE * d_features,
            [_EVIDENCE_FEATURES, -_CHARACTER_FEATURES],
        )
        np.add.at(model.word_vectors, vocab_ids, d_words)
        d_trigrams = np.repeat(
            d_means / trigrams.counts[:, None], trigrams.counts, axis=0
        )
        np.add.at(model.trigram_vectors, trigrams.slots, d_trigrams)


def _build_inputs(
    features: np.ndarray, codes: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    inputs = features.take(codes, axis=0)
    inputs[~mask] = 0
    return inputs.swapaxes(1, 2)


def _normalize_words(texts: pa.Array) -> arrays.WordBatch:
    """Split texts into lowercase words and trim surrounding punctuation. A text with no words yields one empty word."""
    words = arrays.split_words(
        pc.if_else(pc.match_substring_regex(texts, r"[^ \t-\r]"), texts, ".")
    )
    normalized = pc.ascii_trim(
        pc.utf8_lower(words.distinct), string.punctuation
    ).dictionary_encode()
    return arrays.WordBatch(
        normalized.dictionary, normalized.indices.to_numpy()[words.codes], words.offsets
    )


def _near_dedup_mask(texts: pa.Array) -> np.ndarray:
    """Return a mask that is true for texts that are not near-duplicates of an earlier text.

    Duplicates would make all of their words look predictive of the label.
    """
    seen = set()
    keep_mask = np.empty(len(texts), bool)
    chunk_size = 1 + len(texts) // _PARTS
    shingle_sets = chain.from_iterable(
        compute_shingle_sets(texts[i : i + chunk_size], 5)
        for i in range(0, len(texts), chunk_size)
    )
    for i, shingles in enumerate(shingle_sets):
        sketch = set(shingles[:_SKETCH_SHINGLES].tolist())
        keep_mask[i] = 2 * len(sketch & seen) <= len(sketch)
        seen |= sketch
    return keep_mask
