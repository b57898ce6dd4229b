"""Vectorized 64-bit hashing of strings and word n-grams, deterministic across machines."""

from collections.abc import Iterable

import numpy as np

from gaugehouse.llm.arrays.ragged import Ragged, span_indices

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply the SplitMix64 mixer to uint64 values. Each seed gives a different bijection."""
    mixed = values + np.uint64((seed + 1) * int(_GOLDEN_GAMMA) % 2**64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS, strict=True):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Combine equal-length unsigned arrays into element-wise hashes. Column order matters."""
    combined = np.uint64(0)
    for column in columns:
        combined = mix64(column ^ combined)
    return combined


def read_uint64_prefixes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Read each span's first eight bytes as a little-endian uint64, zero-padding shorter spans."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    strided_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    return strided_view[np.minimum(starts, len(data))] & _LOW_BYTE_MASKS.take(
        lengths, mode="clip"
    )


def hash_strings(strings: Ragged) -> np.ndarray:
    """Hash each row by summing position-dependent hashes of its eight-byte chunks."""

    def hash_chunks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        return mix64(
            read_uint64_prefixes(strings.values, starts, remaining_bytes)
            + remaining_bytes.view(np.uint64) * _GOLDEN_GAMMA
        )

    hashes = hash_chunks(strings.starts, strings.lengths)
    long_rows = np.flatnonzero(strings.lengths > 8)
    extra_chunk_counts = (strings.lengths[long_rows] - 1) // 8
    row_indices = np.repeat(long_rows, extra_chunk_counts)
    chunk_offsets = 8 * span_indices(
        np.ones_like(extra_chunk_counts), extra_chunk_counts
    )
    chunk_hashes = hash_chunks(
        strings.starts[row_indices] + chunk_offsets,
        strings.lengths[row_indices] - chunk_offsets,
    )
    np.add.at(hashes, row_indices, chunk_hashes)
    return hashes


def hash_windows(hashes: Ragged, width: int) -> Ragged:
    """Hash each sliding window of `width` values per row. A shorter row forms a single window."""
    padded = hashes.padded(0, after=width)
    num_windows = len(padded.values) - width + 1
    window_hashes = combine_hashes(
        padded.values[shift : shift + num_windows] for shift in range(width)
    )
    window_counts = np.maximum(hashes.lengths - width + 1, 1)
    return Ragged.of_lengths(
        window_hashes[span_indices(padded.starts, window_counts)], window_counts
    )
