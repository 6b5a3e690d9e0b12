"""Hash and compare the character shingles of lines with NumPy, one chunk of lines at a time."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from callyield.llm.words import (
    ngram_hashes,
    list_column,
    mix64,
    sizes_to_offsets,
    iter_chunk_slices,
)

# Each hash function scans all shingles in a chunk, so they should fit in the CPU cache.
_CHUNK_BYTES = 64 * 1024


def _hash_chunks(lines: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per chunk, the shingle hash at each character and each line's (start, end) range."""
    for chunk_slice in iter_chunk_slices(lines, _CHUNK_BYTES):
        # Lines never contain a line feed, so padding with one cannot make distinct lines equal.
        padded = [
            line.decode(errors="replace").ljust(size, "\n")
            for line in lines[chunk_slice].cast(pa.large_binary()).to_pylist()
        ]
        code_points = np.frombuffer("".join([*padded, "\n"]).encode("utf-32-le"), "<u4")
        offsets = sizes_to_offsets([len(line) for line in padded])
        spans = np.column_stack([offsets[:-1], offsets[1:] - size + 1])
        yield ngram_hashes(code_points.astype(np.uint64), size), spans


def band_keys(lines: pa.Array, size: int, bands: int, band_rows: int) -> pa.ListArray:
    """Return one LSH key per band of each line's MinHash signature."""
    multipliers = (
        mix64(np.arange(bands * band_rows, dtype=np.uint64)).astype(np.uint32) | 1
    )
    signatures = []
    for hashes, spans in _hash_chunks(lines, size):
        values, bounds = hashes.astype(np.uint32), spans.ravel()
        signatures.append(
            [np.minimum.reduceat(values * m, bounds)[::2] for m in multipliers]
        )
    keys = np.arange(bands, dtype=np.uint64)[:, None]
    for min_hashes in np.hstack(signatures).reshape(band_rows, bands, -1):
        keys = mix64(keys) + min_hashes
    return list_column(np.arange(len(lines) + 1) * bands, keys.T.ravel())


def _sorted_unique(hashes: np.ndarray) -> np.ndarray:
    sorted_hashes = np.sort(hashes)
    return sorted_hashes[
        np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
    ]


def _shingle_sets(lines: pa.Array, size: int) -> Iterator[np.ndarray]:
    for hashes, spans in _hash_chunks(lines, size):
        yield from (_sorted_unique(hashes[start:end]) for start, end in spans.tolist())


def are_similar(
    left: pa.Array, right: pa.Array, size: int, percent: int
) -> pa.BooleanArray:
    """Return whether each line pair's shingle Jaccard similarity meets the `percent` threshold."""

    def meets_threshold(left_set: np.ndarray, right_set: np.ndarray) -> bool:
        union_size = len(_sorted_unique(np.concatenate([left_set, right_set])))
        return (
            100 * (len(left_set) + len(right_set) - union_size) >= percent * union_size
        )

    results = map(
        meets_threshold, _shingle_sets(left, size), _shingle_sets(right, size)
    )
    return pa.array(np.fromiter(results, bool, len(left)))


def find_similar_indices(
    lines: list[bytes], candidates: list[bytes], size: int, percent: int
) -> Iterator[np.ndarray]:
    """Yield, per line, the indices of the `candidates` that meet the Jaccard threshold `percent`.

    Shingle sets are built once and dictionary-encoded, so an intersection size is a sum of lookups.
    """
    shingle_sets = list(
        _shingle_sets(pa.array(candidates + lines, pa.large_binary()), size)
    )
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    offsets = sizes_to_offsets(sizes)
    unique_shingles, codes = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    n_candidates = len(candidates)
    for start, end in pairwise(offsets[n_candidates:].tolist()):
        mask = np.zeros(len(unique_shingles), np.int64)
        mask[codes[start:end]] = 1
        intersection_sizes = np.add.reduceat(
            mask.take(codes[: offsets[n_candidates]]), offsets[:n_candidates]
        )
        union_sizes = sizes[:n_candidates] + (end - start) - intersection_sizes
        yield np.flatnonzero(100 * intersection_sizes >= percent * union_sizes)
