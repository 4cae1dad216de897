"""Executor-side near-duplicate detection: shingling, MinHash and exact Jaccard comparison."""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import xxhash

from tarnmill.llm.batches import expand_ranges, lengths_to_offsets

SHINGLES_PER_STEP = 4096

# An odd multiplier with well-distributed bits: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: bytes | None, shingle_size: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of a text's distinct word shingles.

    A text with at least one word but fewer than `shingle_size` produces a single shingle.
    """
    words = (text or b"").lower().split()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    if not words:
        return word_hashes
    shingle_size = min(shingle_size, len(words))
    shingles = np.zeros(len(words) - shingle_size + 1, np.uint64)
    for offset in range(shingle_size):
        shingles += word_hashes[offset : offset + len(shingles)]
        shingles *= HASH_MULTIPLIER
        shingles ^= shingles >> 32
    shingles.sort()
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


class HalfKeyHasher:
    """A small family of hash functions, each combining a few MinHash values."""

    def __init__(self, count: int, minhashes_per_key: int, seed: int):
        rng = np.random.default_rng(seed)
        shape = (count, minhashes_per_key)
        self._permutations = (
            rng.integers(2**32, size=shape, dtype=np.uint32).reshape(-1, 1) | 1
        )
        self._factors = rng.integers(2**64, size=shape, dtype=np.uint64) | 1

    def of(self, shingles: np.ndarray) -> np.ndarray:
        """Return one key per hash function for a non-empty shingle set."""
        shingles_32 = shingles.astype(np.uint32)
        chunk_minima = [
            (self._permutations * shingles_32[start : start + SHINGLES_PER_STEP]).min(
                axis=1
            )
            for start in range(0, len(shingles_32), SHINGLES_PER_STEP)
        ]
        minhashes = np.minimum.reduce(chunk_minima).reshape(self._factors.shape)
        return (minhashes * self._factors).sum(axis=1).view(np.int64)


class Member(NamedTuple):
    """A shingle set encoded as its `size` and its symmetric `difference` with the group's pivot.

    The encoding is compact for near-duplicates, and the symmetric difference of two sets equals
    that of their stored differences.
    """

    component: int
    size: int
    difference: np.ndarray


def build_members(
    components: Sequence[int], shingle_sets: Sequence[np.ndarray]
) -> list[Member]:
    """Encode shingle sets as group members, using the first set as the pivot."""
    differences = (
        np.setxor1d(shingles, shingle_sets[0], assume_unique=True)
        for shingles in shingle_sets
    )
    return list(map(Member, components, map(len, shingle_sets), differences))


def spanning_links(
    members: Sequence[Member], threshold: Fraction
) -> Iterator[tuple[int, int]]:
    """Yield spanning forest edges that connect the components of similar members, larger ID first.

    Each member is compared with all earlier members at once, using an inverted index of the
    differences. The comparison is skipped if they all already belong to its component.
    """
    components, sizes, differences = zip(*members)
    labels = np.array(components)
    sizes = np.array(sizes)
    diff_sizes = np.array([*map(len, differences)])
    shingles = np.concatenate(differences)
    offsets = lengths_to_offsets(diff_sizes)
    order = np.argsort(shingles, kind="stable")
    postings = np.repeat(np.arange(len(members)), diff_sizes)[order]
    posting_starts = np.searchsorted(shingles[order], shingles)
    posting_positions = np.argsort(order)

    max_diff_ratio = (1 - threshold) / (1 + threshold)
    margins = sizes * max_diff_ratio.numerator - diff_sizes * max_diff_ratio.denominator
    for i in range(1, len(members)):
        in_other_component = labels[:i] != labels[i]
        if not in_other_component.any():
            continue
        member_slice = slice(offsets[i], offsets[i + 1])
        _, earlier_positions = expand_ranges(
            posting_starts[member_slice], posting_positions[member_slice]
        )
        scaled_overlap = (
            2
            * max_diff_ratio.denominator
            * np.bincount(postings[earlier_positions], minlength=i)
        )
        is_match = in_other_component & (margins[:i] + scaled_overlap >= -margins[i])
        if is_match.any():
            min_label, *other_labels = sorted(
                {int(labels[i]), *labels[:i][is_match].tolist()}
            )
            for label in other_labels:
                labels[labels == label] = min_label
                yield label, min_label
