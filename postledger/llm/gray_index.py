"""A hierarchical index for Hamming distance search over 64-bit codes (Tang et al., 2015).

Codes are sorted in Gray code order, where adjacent codes share many bits, and are grouped level by
level. Bits common to a whole group are factored out into its node, and each node stores only the
bits not covered by its parent. A probe accumulates its Hamming distance to these masked patterns as
it descends, and prunes a subtree as soon as the distance exceeds the threshold.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

FAN_OUT = 4
FRONTIER = 1 << 15


class _Level(NamedTuple):
    patterns: np.ndarray
    masks: np.ndarray


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each unsigned code in the reflected Gray code sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> shift)
    return codes


class GrayIndex:
    """Hamming distance index over unsigned codes, which are stored in ``codes`` in Gray order."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = codes[np.argsort(gray_rank(codes))]
        self._levels: list[_Level] = []
        ones, zeros = self.codes, ~self.codes
        while len(ones) > 1:
            starts = np.arange(0, len(ones), FAN_OUT)
            parent_ones = np.bitwise_and.reduceat(ones, starts)
            parent_zeros = np.bitwise_and.reduceat(zeros, starts)
            parent_masks = np.repeat(parent_ones | parent_zeros, FAN_OUT)[: len(ones)]
            self._levels.append(_Level(ones, (ones | zeros) & ~parent_masks))
            ones, zeros = parent_ones, parent_zeros

    def links(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of each code pair within ``max_distance`` once, in bounded batches."""
        initial_probes = np.arange(1, len(self.codes))
        root_nodes = np.zeros_like(initial_probes)
        stack = [
            (len(self._levels), initial_probes, root_nodes, root_nodes.astype(np.uint8))
        ]
        while stack:
            height, *frontier = stack.pop()
            probes, nodes, _ = frontier
            if height == 0:
                yield probes, nodes
            elif len(probes) > FRONTIER:
                for start in range(0, len(probes), FRONTIER):
                    stack.append(
                        (height, *(part[start : start + FRONTIER] for part in frontier))
                    )
            elif len(probes):
                stack.append(
                    (height - 1, *self._descend(height - 1, *frontier, max_distance))
                )

    def _descend(
        self,
        height: int,
        probes: np.ndarray,
        nodes: np.ndarray,
        sums: np.ndarray,
        limit: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Advance probes to child nodes that contain earlier codes and may be within ``limit``."""
        patterns, masks = self._levels[height]
        children = nodes[:, None] * FAN_OUT + np.arange(FAN_OUT)
        diff_bits = self.codes[probes, None] ^ patterns.take(children, mode="clip")
        sums = sums[:, None] + np.bitwise_count(
            diff_bits & masks.take(children, mode="clip")
        )
        candidates = np.nonzero(
            (sums <= limit) & (children * FAN_OUT**height < probes[:, None])
        )
        return probes[candidates[0]], children[candidates], sums[candidates]
