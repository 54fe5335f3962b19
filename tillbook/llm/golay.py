"""Locality-sensitive hashing (LSH) of 64-bit fingerprints with the binary Golay code.

This is a perfect code: every 23-bit word is within Hamming distance 3 of exactly one of its 4,096
codewords. A word and its 23 neighbours decode to either one or six distinct codewords. Two words within
distance 2 have a common neighbour, so they share one of these nearby codewords.

Each fingerprint is split into three segments. Between two fingerprints, each segment is either identical,
within distance 2, or further apart. The hash tables cover every possible combination of these cases,
so two fingerprints within the maximum distance always share a key. At distance 4, keys have 33 to 36 bits,
and two unrelated fingerprints collide with a probability of about one in ten million.
"""

from enum import IntEnum
from functools import cache
from itertools import combinations, product

import numpy as np

_LENGTH = 23
_INDEX_BITS = 12
_CHECK_BITS = 11
_RADIUS = 3
_MOST_NEARBY = 6
# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101
# The (bit offset, width) of each segment. Segments are zero-padded to the code length.
_SEGMENTS = [(0, 22), (22, 21), (43, 21)]
MAX_DISTANCE = 3 * len(_SEGMENTS) - 1


class SegmentRole(IntEnum):
    """A segment's contribution to an LSH key, ordered from strictest to most tolerant."""

    BITS, CODEWORD, NOTHING = range(3)


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is zero for codewords."""
    for bit in reversed(range(_INDEX_BITS)):
        words = words ^ (words >> (bit + _CHECK_BITS) & 1) * (
            _GENERATOR_POLYNOMIAL << bit
        )
    return words


@cache
def _errors_by_syndrome() -> np.ndarray:
    error_positions = (
        bits
        for count in range(_RADIUS + 1)
        for bits in combinations(range(_LENGTH), count)
    )
    error_patterns = np.array(
        [sum(1 << bit for bit in bits) for bits in error_positions]
    )
    return error_patterns[np.argsort(_syndromes(error_patterns))]


def decode(words: np.ndarray) -> np.ndarray:
    """Return the 12-bit index of the codeword nearest to each 23-bit word."""
    return (words ^ _errors_by_syndrome()[_syndromes(words)]) >> _CHECK_BITS


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return one row per word of the distinct indices that it and its neighbours decode to, padded with -1."""
    indices = np.sort(decode(words[:, None] ^ np.append(0, 1 << np.arange(_LENGTH))))
    indices[np.diff(indices, prepend=-1) == 0] = -1
    return np.sort(indices)[:, -_MOST_NEARBY:]


def build_table_layout(max_distance: int) -> list[tuple[SegmentRole, ...]]:
    """Return the segment roles of each LSH table, covering every distribution of `max_distance` differing bits."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")
    candidates = {
        tuple(
            (
                SegmentRole.BITS
                if distance == 0
                else SegmentRole.CODEWORD if distance <= 2 else SegmentRole.NOTHING
            )
            for distance in distances
        )
        for distances in product(range(max_distance + 1), repeat=len(_SEGMENTS))
        if sum(distances) == max_distance
    }

    def is_redundant(roles: tuple[SegmentRole, ...]) -> bool:
        return any(
            all(role <= other_role for role, other_role in zip(roles, other))
            for other in candidates - {roles}
        )

    return sorted(roles for roles in candidates if not is_redundant(roles))


def compute_lsh_keys(
    fingerprints: np.ndarray, layout: list[tuple[SegmentRole, ...]]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the LSH keys for all tables in `layout`, along with the source fingerprint of each key."""
    segments = [
        fingerprints >> bit_offset & (1 << width) - 1 for bit_offset, width in _SEGMENTS
    ]
    segment_codewords = [nearby_codewords(segment) for segment in segments]
    all_keys, all_parent_indices = [], []
    for table_id, roles in enumerate(layout):
        keys = np.full(len(fingerprints), table_id)
        parent_indices = np.arange(len(fingerprints))
        for role, segment, codewords, (_, width) in zip(
            roles, segments, segment_codewords, _SEGMENTS
        ):
            if role == SegmentRole.BITS:
                keys = keys << width | segment[parent_indices]
            elif role == SegmentRole.CODEWORD:
                rows, cols = np.nonzero(codewords[parent_indices] >= 0)
                keys = keys[rows] << _INDEX_BITS | codewords[parent_indices[rows], cols]
                parent_indices = parent_indices[rows]
        all_keys.append(keys)
        all_parent_indices.append(parent_indices)
    return np.concatenate(all_keys), fingerprints[np.concatenate(all_parent_indices)]
