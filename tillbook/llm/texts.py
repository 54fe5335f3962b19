"""Text batches stored as flat NumPy arrays for vectorised processing.

The elements of all texts, such as bytes or words, are concatenated into one array. An offsets array,
`bounds`, has one more entry than the batch has texts and marks where each text's elements start and end.
"""

from collections.abc import Iterator
from enum import IntEnum
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import xxhash

# Any odd number with well-mixed bits works as the base of a polynomial hash modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15


class CharacterClass(IntEnum):
    OTHER, SMALL, CAPITAL, DIGIT, SPACE, STOP, EXCLAMATION, QUESTION, SYMBOL = range(9)


_CHARACTERS_BY_CLASS = {
    CharacterClass.SPACE: " \t\n\v\f\r",
    CharacterClass.STOP: ".,;:。、，",
    CharacterClass.EXCLAMATION: "!¡！",
    CharacterClass.QUESTION: "?¿？",
    CharacterClass.SYMBOL: "#*$%&|<>",
}


@cache
def _character_classes() -> np.ndarray:
    """Build the class lookup table for code points below 65,536. Uncased letters count as lowercase."""
    characters = np.arange(2**16, dtype=np.uint32).view("U1")
    conditions = [
        np.char.isupper(characters),
        np.char.isalpha(characters),
        np.char.isdigit(characters),
    ]
    classes = np.select(
        conditions, [CharacterClass.CAPITAL, CharacterClass.SMALL, CharacterClass.DIGIT]
    ).astype(np.uint8)
    for char_class, members in _CHARACTERS_BY_CLASS.items():
        classes[list(map(ord, members))] = char_class
    return classes


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values in a non-empty array."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))


def get_parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the text that each element belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def count_flags_per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the flagged elements in each text."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), bounds))


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` that is true inside any of the half-open intervals."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Group consecutive elements into slices totalling about `target_size`, without splitting any element."""
    offsets = [
        *np.unique(counts_to_bounds(sizes)[:-1] // target_size, return_index=True)[
            1
        ].tolist(),
        len(sizes),
    ]
    return map(slice, offsets, offsets[1:])


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the SplitMix64 finaliser."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the Rabin-Karp hash of every window of `window_size` values from a single prefix sum."""
    if len(values) < window_size:
        return values[:0]
    powers = np.cumprod(np.full(len(values), _HASH_BASE, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(values), pow(_HASH_BASE, -1, 2**64), np.uint64)
    )
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(values * inverse_powers)]
    )
    return (prefix_sums[window_size:] - prefix_sums[:-window_size]) * powers[
        window_size - 1 :
    ]


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Return two independent 64-bit hashes per string, as an array of shape (2, n)."""
    digests = b"".join(
        map(
            xxhash.xxh3_128_digest,
            strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False),
        )
    )
    return np.frombuffer(digests, "<u8").reshape(-1, 2).T


def slice_buffer(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.large_string()
) -> pa.Array:
    """Return zero-copy slices of a buffer between consecutive byte offsets."""
    return pa.Array.from_buffers(
        data_type,
        len(offsets) - 1,
        [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)],
    )


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def get_list_offsets(list_array: pa.Array) -> np.ndarray:
    """Return the offsets into `list_array.flatten()`, treating null lists as empty."""
    return counts_to_bounds(list_array.value_lengths().fill_null(0).to_numpy())


class TextBatch:
    """A batch of texts stored as UTF-8 bytes. Nulls are treated as empty strings."""

    def __init__(self, column: pa.Array):
        column = column.cast(pa.large_string()).fill_null("")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.bounds = offsets - offsets[0]

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @cached_property
    def words(self) -> "Words":
        return Words(self)

    def code_points(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all code points and their starting byte offsets."""
        code_points = np.frombuffer(str(self.data, "utf-8").encode("utf-32-le"), "<u4")
        return code_points, np.flatnonzero(self.data & 0xC0 != 0x80)

    def character_counts(self) -> np.ndarray:
        """Count code points by `CharacterClass` (rows) and text (columns)."""
        code_points, byte_offsets = self.code_points()
        bin_indices = get_parent_indices(
            np.searchsorted(byte_offsets, self.bounds)
        ) * len(CharacterClass)
        bin_indices += _character_classes().take(code_points, mode="clip")
        return (
            np.bincount(bin_indices, minlength=len(self) * len(CharacterClass))
            .reshape(len(self), len(CharacterClass))
            .T
        )


class Words:
    """The words of a text batch, tokenised on ASCII whitespace (spaces, tabs, line and page breaks)."""

    def __init__(self, texts: TextBatch):
        self._data = data = texts.data
        is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[texts.bounds] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, texts.bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        return get_parent_indices(self.bounds)

    def strings(self) -> pa.Array:
        gaps_and_words = slice_buffer(
            self._data, np.append(0, np.column_stack([self.starts, self.ends]))
        )
        return gaps_and_words.take(np.arange(1, 2 * len(self), 2))

    @cached_property
    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """The distinct words and each word's index into them, so expensive steps run once per distinct word."""
        encoded = self.strings().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        vocab, word_ids = self.vocabulary
        return string_hashes(vocab).take(word_ids, axis=1)

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the start index of every window of `window_size` words that fits within a single text."""
        return np.flatnonzero(
            np.arange(window_size, len(self) + window_size)
            <= np.repeat(self.bounds[1:], self.counts)
        )
