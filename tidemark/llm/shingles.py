"""Shingle sets and prefix-filter signatures for finding candidate pairs of similar sets.

Signatures follow Wang et al., "Local similarity search for unstructured text", SIGMOD 2016. Shingles are
ordered from rare to frequent and divided into classes. A rare shingle is a signature by itself. Frequent ones
are hashed into groups, and every pair (for the most frequent, every triple) within a group is a signature. A
prefix is extended until another set could only miss all its signatures by lacking more shingles than the
threshold allows. Any ordering finds every match; a good one produces few false-positive candidates.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidemark.llm import arrays

# Thresholds, in standard deviations of counter noise, at which shingles are combined into pairs and triples.
_CLASS_DEVIATIONS = (8, 512)
_MIN_DEVIATION = 8
_LEVELS_PER_DOUBLING = 1_024


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match when their shingle sets (``words`` words per shingle) have a Jaccard index of at least ``percent``."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 1 <= self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the threshold must be from 1 to 100 percent"
            )

    def allows(
        self, distance: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray | bool:
        """Return whether two sets match, given the size of their symmetric difference and the sum of their sizes."""
        return distance * (100 + self.percent) <= total_size * (100 - self.percent)

    def smallest_partner(self, size: int) -> int:
        """Return the minimum overlap between a set of ``size`` shingles and any matching set."""
        return -(-size * self.percent // 100)

    def least_overlap(self, size: int, min_match_size: int) -> int:
        """Return the minimum overlap with a matching set that has at least ``min_match_size`` shingles."""
        return -(
            -(size + max(min_match_size, self.smallest_partner(size)))
            * self.percent
            // (100 + self.percent)
        )

    def largest_partner(self, size: int, n_missing: np.ndarray) -> np.ndarray:
        """Return the maximum size of a matching set that lacks ``n_missing`` of this set's shingles."""
        return (size - n_missing) * (100 + self.percent) // self.percent - size


@dataclass(frozen=True)
class ShingleOrder:
    """Global shingle ordering: by the frequency level of each shingle's hashed counter, then by hash."""

    levels: np.ndarray
    class_starts: np.ndarray

    @classmethod
    def from_counters(cls, counters: np.ndarray) -> ShingleOrder:
        """Build the ordering. Hash collisions inflate rare shingles' counts, so frequent means far above the median."""

        def to_level(counts: np.ndarray) -> np.ndarray:
            return (_LEVELS_PER_DOUBLING * np.log2(1 + counts - counters.min())).astype(
                np.uint16
            )

        lower_quantile, median = np.quantile(counters, [0.16, 0.5])
        deviation = max(median - lower_quantile, _MIN_DEVIATION)
        return cls(
            to_level(counters),
            to_level(median + deviation * np.array(_CLASS_DEVIATIONS)),
        )

    def arrange(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a hash-sorted set in this ordering, along with each shingle's arity (the size of its combinations)."""
        levels = self.levels[get_counter_indices(shingles, len(self.levels))]
        order = np.argsort(levels, kind="stable")
        return shingles[order], 1 + np.searchsorted(
            self.class_starts, levels[order], side="right"
        )


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word n-grams, after ASCII lowercasing.

    A text with fewer than ``width`` words has one shingle, and a text without words has none.
    """
    words = arrays.split_words(pc.ascii_lower(texts))
    # Zero-pad each text so that a short text still forms one complete shingle.
    offsets = arrays.lengths_to_offsets(words.counts + width - 1)
    padded = np.zeros(offsets[-1] + width - 1, np.uint64)
    padded[arrays.concat_ranges(offsets[:-1], words.counts)] = arrays.hash_strings(
        words.distinct
    )[words.codes]
    hashes = padded[: offsets[-1]]
    for shift in range(1, width):
        hashes = arrays.chain_hash(hashes, padded[shift : shift + offsets[-1]])
    hashes = arrays.chain_hash(hashes, np.uint64(0))
    n_shingles = np.maximum(words.counts - width + 1, words.counts > 0)
    return [
        _unique_hashes(hashes[start : start + n])
        for start, n in zip(offsets.tolist(), n_shingles.tolist(), strict=False)
    ]


def get_counter_indices(shingles: np.ndarray, n_counters: int) -> np.ndarray:
    """Return each shingle's counter index. ``n_counters`` must be a power of two."""
    return (shingles >> np.uint64(65 - n_counters.bit_length())).view(np.int64)


def parity_of(shingles: np.ndarray) -> bytes:
    """Build a parity bitmap, sized at two to four bits per shingle, in which each shingle flips one bit.

    The Hamming distance of two bitmaps folded to the same length is a lower bound on their sets' symmetric difference.
    """
    n_bits = 1 << max(6, (2 * len(shingles)).bit_length())
    return np.packbits(
        np.bincount(shingles.view(np.int64) & (n_bits - 1), minlength=n_bits) & 1
    ).tobytes()


def fold_parity_bitmaps(bitmaps: list[bytes]) -> np.ndarray:
    """XOR-fold the bitmaps to the length of the shortest and return them as rows of 64-bit words."""
    width = min(map(len, bitmaps)) // 8
    words = np.frombuffer(b"".join(bitmaps), np.uint64).reshape(-1, width)
    return np.bitwise_xor.reduceat(
        words,
        arrays.lengths_to_offsets([len(bitmap) // 8 // width for bitmap in bitmaps])[
            :-1
        ],
    )


def compute_signatures(
    shingles: np.ndarray, order: ShingleOrder, similarity: SimilarityConfig
) -> tuple[np.ndarray, ...]:
    """Return a set's signatures, their missing-shingle counts and a mask of the rare signatures.

    Each count is the number of shingles another set must lack if that signature is the first one they share.
    """
    size = len(shingles)
    max_missing = size - similarity.smallest_partner(size)
    ordered, arities = order.arrange(shingles)
    n_rare = int(np.searchsorted(arities, 2))
    single_indices = np.arange(min(max_missing + 1, size))
    if n_rare >= len(single_indices):
        return ordered[single_indices], single_indices, single_indices < n_rare

    # Both sets in a pair must use the same grouping, which is determined by the size of the smaller set.
    min_bits, max_bits = (
        _group_bits(match_size, similarity) for match_size in (size - max_missing, size)
    )
    prefixes = [
        _build_prefix_combinations(
            ordered[n_rare:], arities[n_rare:], bits, max_missing - n_rare
        )
        for bits in range(min_bits, max_bits + 1)
    ]
    # If matching sets share no combination, both have too few combinations and fall back to single shingles.
    if all(is_sufficient for *_, is_sufficient in prefixes):
        single_indices = single_indices[:n_rare]
    signatures = np.concatenate(
        [ordered[single_indices], *[combinations for combinations, _, _ in prefixes]]
    )
    n_missing = np.concatenate(
        [
            single_indices,
            *[n_rare + n_frequent_missing for _, n_frequent_missing, _ in prefixes],
        ]
    )
    sort_indices = np.argsort(n_missing, kind="stable")
    unique_indices = sort_indices[
        np.unique(signatures[sort_indices], return_index=True)[1]
    ]
    return (
        signatures[unique_indices],
        n_missing[unique_indices],
        unique_indices < n_rare,
    )


def _unique_hashes(hashes: np.ndarray) -> np.ndarray:
    sorted_hashes = np.sort(hashes)
    is_first = np.ones(len(hashes), bool)
    np.not_equal(sorted_hashes[1:], sorted_hashes[:-1], out=is_first[1:])
    return sorted_hashes[is_first]


def _group_bits(size: int, similarity: SimilarityConfig) -> int:
    """Return log2 of the group count, which scales with the prefix length so each group holds only a few shingles."""
    return max(1, size * (100 - similarity.percent) // 100).bit_length() - 1


def _build_prefix_combinations(
    frequent_shingles: np.ndarray,
    arities: np.ndarray,
    group_bits: int,
    max_missing: int,
) -> tuple:
    """Return the prefix's combinations, their missing-shingle counts and whether there are enough combinations.

    Each count is the number of shingles another set must lack to miss all earlier combinations.
    """
    groups = arities << group_bits | (frequent_shingles.view(np.int64) >> 20) & (
        (1 << group_bits) - 1
    )
    sort_indices = np.argsort(groups, kind="stable")
    sorted_positions = np.empty_like(sort_indices)
    sorted_positions[sort_indices] = np.arange(len(sort_indices))
    rank_in_group = sorted_positions - np.searchsorted(groups[sort_indices], groups)
    # To miss every combination in a group, another set must lack all but arity - 1 of the group's shingles.
    completes_combination = rank_in_group >= arities - 1
    members = np.flatnonzero(completes_combination)[: max_missing + 1]
    signatures = frequent_shingles[members]
    n_missing = np.arange(len(members))
    results = []
    for arity in range(2, len(_CLASS_DEVIATIONS) + 2):
        n_choices = rank_in_group[members]
        members = sort_indices[
            arrays.concat_ranges(sorted_positions[members] - n_choices, n_choices)
        ]
        signatures = arrays.chain_hash(
            np.repeat(signatures, n_choices), frequent_shingles[members]
        )
        n_missing = np.repeat(n_missing, n_choices)
        is_complete = arities[members] == arity
        results.append((signatures[is_complete], n_missing[is_complete]))
        members = members[~is_complete]
        signatures = signatures[~is_complete]
        n_missing = n_missing[~is_complete]
    return (
        *map(np.concatenate, zip(*results, strict=True)),
        completes_combination.sum() > max_missing,
    )
