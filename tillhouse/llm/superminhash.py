"""Compute shingle sets and SuperMinHash signatures (Ertl, arXiv 1706.05698) within one task."""

import numpy as np
import xxhash

# Maximum number of elements whose permutations are held in memory at once.
_ELEMENT_BATCH_SIZE = 4096

# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


def hash_shingles(text: bytes | None, shingle_size: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of a UTF-8 text's word shingles.

    Words are split on ASCII whitespace, with A-Z lowercased. Fewer than `shingle_size` words form
    a single shingle.
    """
    words = (text or b"").lower().split()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    n_shingles = max(1, len(words) - shingle_size + 1)
    shingles = word_hashes[:n_shingles]
    for offset in range(1, min(shingle_size, len(words))):
        shingles = (
            shingles * np.uint64(_GOLDEN) + word_hashes[offset : offset + n_shingles]
        )
    shingles = np.sort(shingles)
    is_first_occurrence = np.ones(len(shingles), bool)
    is_first_occurrence[1:] = shingles[1:] != shingles[:-1]
    return shingles[is_first_occurrence]


def compute_signature(elements: np.ndarray, size: int) -> np.ndarray:
    """Compute a SuperMinHash signature with `size` slots.

    Two sets match in each slot with probability equal to their Jaccard index. Each element draws
    its own permutation of the slots, and its candidate value for the slot at rank j is j plus a
    random 32-bit fraction. An element that is the minimum in one slot is thus less likely to be the
    minimum in others, which reduces variance. Iteration stops once no slot can be lowered further.
    """
    signature = np.full(size, (size << 32) - 1, np.uint64)
    slots = np.arange(size, dtype=np.min_scalar_type(size))
    for start in range(0, len(elements), _ELEMENT_BATCH_SIZE):
        seeds = elements[start : start + _ELEMENT_BATCH_SIZE]
        rows = np.arange(len(seeds))
        permutations = np.tile(slots, (len(seeds), 1))
        rank = 0
        while rank <= int(signature.max()) >> 32:
            random_bits = _mix_bits(seeds + np.uint64((rank + 1) * _GOLDEN % 2**64))
            swap_indices = rank + ((random_bits >> 32) * (size - rank) >> 32).astype(
                np.intp
            )
            target_slots = permutations[rows, swap_indices]
            permutations[rows, swap_indices] = permutations[:, rank]
            np.minimum.at(
                signature, target_slots, (random_bits & 0xFFFFFFFF) | (rank << 32)
            )
            rank += 1
    return signature


def hash_bands(signature: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one hash per LSH band, salted by position so that bands hash differently."""
    salted_hashes = _mix_bits(
        signature + np.arange(len(signature), dtype=np.uint64) * np.uint64(_GOLDEN)
    )
    return salted_hashes.reshape(n_bands, -1).sum(axis=1)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * np.uint64(_MIX_1)
    values = (values ^ (values >> 27)) * np.uint64(_MIX_2)
    return values ^ (values >> 31)
