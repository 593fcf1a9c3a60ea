"""Shingling and HyperMinHash sketches for a bounded batch of texts.

See Yu and Weber, "HyperMinHash: MinHash in LogLog space" (2017). The top bits of a shingle's hash select
its bucket. Each bucket stores its minimum hash in a 16-bit register, encoded as a leading-zero count and
the mantissa bits after the first set bit. An empty bucket holds 0.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

BUCKET_BITS = 8
MANTISSA_BITS = 10
N_BUCKETS = 2**BUCKET_BITS
REGISTER_DTYPE = np.dtype("<u2")

_FLOAT_BITS = 53


def hash_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct `width`-word shingles as sorted 64-bit hashes.

    A non-blank text with fewer than `width` words yields a single shingle.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    is_word = pc.not_equal(tokens.flatten(), "")
    encoded = tokens.flatten().filter(is_word).dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[encoded.indices.to_numpy()]

    text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    n_words = np.bincount(text_indices, minlength=len(texts))
    ends = np.cumsum(n_words)
    n_remaining = ends[text_indices] - np.arange(len(word_hashes))
    hashes = np.zeros(len(word_hashes), np.uint64)
    for offset in range(width):
        hashes = _splitmix64(
            hashes + np.roll(word_hashes, -offset) * (n_remaining > offset)
        )
    n_shingles = np.minimum(n_words, np.maximum(n_words - width + 1, 1))
    return [
        _sorted_unique(hashes[start : start + n])
        for start, n in zip((ends - n_words).tolist(), n_shingles.tolist())
    ]


def sketch(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Build one row of registers per shingle set. Each set must be sorted in ascending order."""
    hashes = np.concatenate(shingle_sets)
    set_indices = np.repeat(
        np.arange(len(shingle_sets)), [len(shingles) for shingles in shingle_sets]
    )
    register_indices = set_indices * N_BUCKETS + (hashes >> (64 - BUCKET_BITS)).astype(
        np.int64
    )
    min_indices = np.flatnonzero(np.diff(register_indices, prepend=-1))
    fraction, exponent = np.frexp(
        (hashes[min_indices] << BUCKET_BITS >> (64 - _FLOAT_BITS) | 1).astype(
            np.float64
        )
    )
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.int32)
    registers = np.zeros(len(shingle_sets) * N_BUCKETS, REGISTER_DTYPE)
    registers[register_indices[min_indices]] = (
        _FLOAT_BITS + 1 - exponent
    ) << MANTISSA_BITS | mantissa
    return registers.reshape(len(shingle_sets), N_BUCKETS)


def choose_band_width(similarity: float, max_miss_rate: float) -> int:
    """Return the largest LSH band width with a false-negative rate of at most `max_miss_rate` at `similarity`, or 1."""
    widths = range(1, N_BUCKETS + 1)
    return max(
        (w for w in widths if (1 - similarity**w) ** (N_BUCKETS // w) <= max_miss_rate),
        default=1,
    )


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Return one LSH key per sketch and band of `width` registers."""
    n_bands = N_BUCKETS // width
    bands = _densify(registers)[:, : n_bands * width].reshape(
        len(registers), width, n_bands
    )
    keys = _splitmix64(np.arange(1, n_bands + 1, dtype=np.uint64))
    for i in range(width):
        keys = _splitmix64(keys + bands[:, i])
    return keys.view(np.int64)


def estimate_jaccard(
    query: np.ndarray,
    query_size: int,
    candidates: np.ndarray,
    candidate_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the estimated Jaccard similarity of a non-empty sketch to each candidate, and the number of buckets used.

    Short registers can match by chance, so the collisions expected for unrelated sets of these sizes are subtracted.
    """
    n_matches = np.count_nonzero((candidates == query) & (query != 0), axis=1)
    n_occupied = np.count_nonzero(candidates | query, axis=1)
    return (
        n_matches - expected_collisions(query_size, candidate_sizes)
    ) / n_occupied, n_occupied


def expected_collisions(query_size: int, candidate_sizes: np.ndarray) -> np.ndarray:
    """Estimate the number of register collisions between unrelated sets of the given sizes.

    Sums, over leading-zero counts, the density of both minima falling in that range times the mantissa step width.
    """
    low = 0.5 ** np.arange(1, 33)
    rate = (query_size + candidate_sizes[:, None]) / N_BUCKETS
    density = (
        query_size
        * candidate_sizes[:, None]
        / N_BUCKETS**2
        / rate
        * (np.exp(-rate * low) - np.exp(-rate * 2 * low))
    )
    return N_BUCKETS * (density * low).sum(axis=1) / 2**MANTISSA_BITS


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty bucket in its fixed probe order.

    Without densification, short texts would all collide on their empty buckets.
    """
    filled = registers.astype(np.uint64)
    rows, buckets = np.nonzero((registers == 0) & registers.any(axis=1, keepdims=True))
    for probes in _build_probe_order():
        if not len(rows):
            break
        source_buckets = probes[buckets]
        source_values = registers[rows, source_buckets]
        filled[rows, buckets] = (source_buckets + 1) << 16 | source_values
        rows = rows[source_values == 0]
        buckets = buckets[source_values == 0]
    return filled


@cache
def _build_probe_order() -> np.ndarray:
    return (
        _splitmix64(np.arange(1, N_BUCKETS**2 + 1, dtype=np.uint64))
        .reshape(N_BUCKETS, N_BUCKETS)
        .argsort(axis=0)
    )


def _sorted_unique(hashes: np.ndarray) -> np.ndarray:
    ordered = np.sort(hashes)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31
