"""Signature trees for set similarity joins between two blocks without an all-pairs comparison.

Each leaf stores one set as a bitmap. Each internal node stores the OR of its children's bitmaps
and their size range. These give an upper bound on the overlap, and therefore the similarity, of
any pair of sets from two subtrees.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple, Self

import numpy as np

_FANOUT = 4
# Node pairs are compared in batches of about this many bitmap words.
_BATCH_WORDS = 1 << 18


class TreeLevel(NamedTuple):
    """One tree level. ``most_bits`` is the maximum popcount of any leaf in each node's subtree."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    most_bits: np.ndarray

    @classmethod
    def leaves(cls, sets: Sequence[np.ndarray]) -> Self:
        bitmaps = build_overlap_bitmaps(sets)
        sizes = np.array([len(members) for members in sets])
        return cls(bitmaps, sizes, sizes, _count_bits(bitmaps))

    def part(self, rows: slice) -> Self:
        return type(self)(*(values[rows] for values in self))

    def parents(self) -> Self:
        starts = np.arange(0, len(self.bitmaps), _FANOUT)
        ufuncs = (np.bitwise_or, np.minimum, np.maximum, np.maximum)
        return type(self)(
            *(ufunc.reduceat(values, starts) for ufunc, values in zip(ufuncs, self))
        )


def build_overlap_bitmaps(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build one bitmap per set, with a dedicated bit for each element found in two or more sets.

    Other elements cannot contribute to an overlap, so the popcount of the AND of two bitmaps is
    the exact intersection size.
    """
    _, element_ids, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    rows = np.repeat(np.arange(len(sets)), [len(members) for members in sets])[
        is_shared[element_ids]
    ]
    words, bits = np.divmod(
        (np.cumsum(is_shared) - 1)[element_ids[is_shared[element_ids]]], 64
    )
    bitmaps = np.zeros((len(sets), np.count_nonzero(is_shared) // 64 + 1), np.uint64)
    np.bitwise_or.at(bitmaps, (rows, words), np.uint64(1) << bits.astype(np.uint64))
    return bitmaps


def find_similar_pairs(
    left: TreeLevel, right: TreeLevel | None, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of leaf pairs whose Jaccard similarity is at least ``threshold``.

    If ``right`` is None, self-join ``left`` and emit each pair once. Both trees are traversed
    together, and a node pair is pruned as soon as the upper bound on its overlap is too small. For
    two leaves, that bound is exact.
    """
    levels = [(left, right or left)]
    while max(len(nodes.bitmaps) for nodes in levels[-1]) > _FANOUT:
        levels.append(tuple(nodes.parents() for nodes in levels[-1]))
    batch_size = max(1, _BATCH_WORDS // (left.bitmaps.shape[1] * _FANOUT**2))
    left_child_offsets, right_child_offsets = np.divmod(np.arange(_FANOUT**2), _FANOUT)

    def descend(
        level: int, left_parents: np.ndarray, right_parents: np.ndarray
    ) -> Iterator:
        left_nodes, right_nodes = levels[level]
        a = (left_parents[:, None] * _FANOUT + left_child_offsets).ravel()
        b = (right_parents[:, None] * _FANOUT + right_child_offsets).ravel()
        is_valid = (a < len(left_nodes.bitmaps)) & (b < len(right_nodes.bitmaps))
        if right is None:
            is_valid &= a <= b if level else a < b
        a, b = _promising(left_nodes, a[is_valid], right_nodes, b[is_valid], threshold)
        if level == 0:
            yield a, b
            return
        for start in range(0, len(a), batch_size):
            yield from descend(
                level - 1, a[start : start + batch_size], b[start : start + batch_size]
            )

    root = np.zeros(1, np.int64)
    return descend(len(levels) - 1, root, root)


def _promising(
    ours: TreeLevel,
    a: np.ndarray,
    theirs: TreeLevel,
    b: np.ndarray,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the node pairs that may contain similar sets, filtering by size and then by bitmap."""
    size_upper_bound = np.minimum(ours.largest[a], theirs.largest[b])
    size_lower_bound = np.maximum(ours.smallest[a], theirs.smallest[b])
    size_mask = (
        size_upper_bound * threshold.denominator
        >= size_lower_bound * threshold.numerator
    )
    a, b = a[size_mask], b[size_mask]
    overlap = np.minimum(ours.most_bits[a], theirs.most_bits[b])
    overlap = np.minimum(overlap, _count_bits(ours.bitmaps[a] & theirs.bitmaps[b]))
    size_sum = np.maximum(ours.smallest[a], overlap) + np.maximum(
        theirs.smallest[b], overlap
    )
    jaccard_mask = (
        overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator
    )
    return a[jaccard_mask], b[jaccard_mask]


def _count_bits(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
