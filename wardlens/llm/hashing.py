"""64-bit hashing of words and of word or character n-grams, with compact lookup structures."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import xxhash

# 2^64 divided by the golden ratio, the usual multiplier for mixing bits.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def combine_hashes(
    columns: Iterable[np.ndarray], size: int, seed: int = 1
) -> np.ndarray:
    """Hash ``size`` sequences, where the i-th array in ``columns`` holds the i-th element of every sequence."""
    hashes = np.full(size, seed, np.uint64)
    for column in columns:
        hashes *= _MULTIPLIER
        hashes ^= hashes >> 32
        hashes += column
    return hashes


def ngram_hashes(values: np.ndarray, n: int) -> np.ndarray:
    """Hash each sliding window of ``n`` consecutive values."""
    num_ngrams = max(len(values) - n + 1, 0)
    return combine_hashes(
        (values[offset : offset + num_ngrams] for offset in range(n)), num_ngrams
    )


def find_hash_positions(
    sorted_hashes: np.ndarray, query_hashes: np.ndarray
) -> np.ndarray:
    """Return the index of each query hash in ``sorted_hashes``, or -1 if it is missing."""
    if not len(sorted_hashes):
        return np.full(len(query_hashes), -1)
    positions = np.minimum(
        np.searchsorted(sorted_hashes, query_hashes), len(sorted_hashes) - 1
    )
    return np.where(sorted_hashes[positions] == query_hashes, positions, -1)


class HashedWords:
    """Flattened words and hashes of a batch. ``owner`` is each word's text index; ``offsets`` marks text boundaries."""

    def __init__(self, texts: Sequence[Sequence[bytes | str]]):
        self.words = list(chain.from_iterable(texts))
        self.hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.words), np.uint64, len(self.words)
        )
        self.counts = np.fromiter(map(len, texts), np.int64, len(texts))
        self.offsets = np.append(0, np.cumsum(self.counts))
        self.owner = np.repeat(np.arange(len(texts)), self.counts)

    def run_starts(self, n: int) -> np.ndarray:
        """Return the start positions of the word n-grams that don't cross a text boundary."""
        end_text_indices = self.owner[n - 1 :]
        return np.flatnonzero(self.owner[: len(end_text_indices)] == end_text_indices)


@dataclass(frozen=True)
class HashFilter:
    """A single-hash Bloom filter indexed by a hash's low bits. It has no false negatives and few false positives."""

    cells: np.ndarray

    BITS_PER_MEMBER = 256
    MAX_BITS = 2**28

    @classmethod
    def bits_for(cls, num_members: int) -> int:
        return min(
            1 << (max(num_members, 1) * cls.BITS_PER_MEMBER - 1).bit_length(),
            cls.MAX_BITS,
        )

    @classmethod
    def of(cls, hashes: np.ndarray) -> "HashFilter":
        bits = np.zeros(cls.bits_for(len(hashes)), bool)
        bits[hashes & np.uint64(len(bits) - 1)] = True
        return cls(np.packbits(bits, bitorder="little").view("<u8"))

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        cells = self.cells[(hashes >> 6).view(np.int64) & (len(self.cells) - 1)]
        return ((cells >> (hashes & 63)) & 1).astype(bool)
