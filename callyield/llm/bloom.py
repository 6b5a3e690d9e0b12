"""Vectorized Bloom filters over hashed keys."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np

from callyield.llm.words import mix64

MAX_FILTER_BYTES = 32 * 1024 * 1024


class BloomFilter:
    """A probabilistic set of 64-bit hashes that allows false positives but no false negatives.

    Size is capped at `MAX_FILTER_BYTES`. Exceeding capacity only raises the false positive rate.
    """

    def __init__(self, n_keys: int, error_rate: float):
        n_keys = max(n_keys, 1)
        target_probes = max(math.ceil(-math.log2(error_rate)), 1)
        n_bytes = min(
            math.ceil(n_keys * target_probes / math.log(2) / 8), MAX_FILTER_BYTES
        )
        self.probes = min(target_probes, math.ceil(8 * n_bytes * math.log(2) / n_keys))
        self.bits = np.zeros(n_bytes, np.uint8)

    def _cells(self, hashes: np.ndarray, probe: int) -> tuple[np.ndarray, np.ndarray]:
        bit_indices = (mix64(hashes + probe) % (8 * len(self.bits))).view(np.int64)
        return bit_indices >> 3, (1 << (bit_indices & 7)).astype(np.uint8)

    def add(self, hashes: np.ndarray) -> Self:
        for probe in range(self.probes):
            np.bitwise_or.at(self.bits, *self._cells(hashes, probe))
        return self

    def matches(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the filter."""
        candidates = np.arange(len(hashes))
        for probe in range(self.probes):
            byte_indices, masks = self._cells(hashes[candidates], probe)
            candidates = candidates[self.bits[byte_indices] & masks != 0]
        return candidates


def level_hashes(digests: np.ndarray, level: int) -> np.ndarray:
    """Compute level-specific hashes of 128-bit digests, given as rows of two 64-bit halves."""
    return mix64(digests[:, 0] + level) ^ digests[:, 1]


@dataclass(frozen=True)
class BloomFilterCascade:
    """Exact membership testing within a known universe of keys (Larisch et al., 2017).

    Level 0 stores the members, level 1 stores level 0's false positives, level 2 stores the members
    that falsely match level 1, and so on until a level has no false positives.
    """

    levels: tuple[BloomFilter, ...]

    @classmethod
    def build(
        cls,
        members: np.ndarray,
        n_non_members: int,
        find_false_positives: Callable[[BloomFilter], np.ndarray],
    ) -> Self:
        """Build a cascade that separates `members` from at most `n_non_members` other keys.

        `find_false_positives` returns the non-members that match level 0. That level is sized to
        produce about half as many false positives as there are members.
        """
        error_rate = min(max(len(members), 1) / max(n_non_members, 1), 1) / 2
        levels = [BloomFilter(len(members), error_rate).add(level_hashes(members, 0))]
        included = find_false_positives(levels[0])
        excluded = members
        while len(included):
            level = BloomFilter(len(included), 0.5).add(
                level_hashes(included, len(levels))
            )
            included, excluded = (
                excluded[level.matches(level_hashes(excluded, len(levels)))],
                included,
            )
            levels.append(level)
        return cls(tuple(levels))

    @classmethod
    def separating(cls, members: np.ndarray, non_members: np.ndarray) -> Self:
        return cls.build(
            members,
            len(non_members),
            lambda level: non_members[level.matches(level_hashes(non_members, 0))],
        )

    def contains(self, digests: np.ndarray) -> np.ndarray:
        """Return a membership mask. A key is a member if it passes an odd number of levels."""
        is_member = np.zeros(len(digests), bool)
        candidates = np.arange(len(digests))
        for level_index, level in enumerate(self.levels):
            candidates = candidates[
                level.matches(level_hashes(digests[candidates], level_index))
            ]
            is_member[candidates] ^= True
        return is_member
