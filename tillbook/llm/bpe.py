"""Byte-level BPE by forced-boundary splitting.

A merge can only produce a token in the vocabulary. If two bytes are never adjacent in any token, no
merge can join them, so there must be a token boundary between them. Splitting at these boundaries and at
the pre-tokenizer's word boundaries yields short fragments. Each distinct fragment is encoded once,
independently, and the results are concatenated. The token ids match those of the `tokenizers` library.
"""

import heapq
import json
import os
import re
import struct
import sys
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from tokenizers.pre_tokenizers import ByteLevel

from tillbook.llm.tasks import BATCH_BYTES, map_text_batches, distribute_package
from tillbook.llm.texts import (
    TextBatch,
    to_list_array,
    slice_buffer,
    get_list_offsets,
    slice_by_size,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Tokenizer files map these bytes to the same code points, and all other bytes, in order, to U+0100 and up.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _VISIBLE_BYTES} | {
    chr(0x100 + i): byte
    for i, byte in enumerate(sorted(set(range(256)) - set(_VISIBLE_BYTES)))
}
# Contraction suffixes that form a separate word together with the preceding apostrophe.
_CONTRACTIONS = ["s", "t", "re", "ve", "m", "ll", "d"]
_UNSEEN, _LETTER, _NUMBER, _MARK, _BLANK = range(5)

_MAX_CACHED_FRAGMENTS = 400_000
_MAX_CACHED_FRAGMENT_BYTES = 64


class Vocabulary:
    """A byte-level BPE tokenizer, built from the contents of a `tokenizers` JSON file."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        config = json.loads(tokenizer_json)
        _validate_byte_level_bpe(config)
        vocab = config["model"]["vocab"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        id_to_bytes = {
            token_id: bytes(map(_CHAR_TO_BYTE.__getitem__, token))
            for token, token_id in vocab.items()
        }

        self._ranks = {
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._merged = [vocab[left + right] for left, right in merges]
        self._byte_ids = [
            vocab[symbol] for symbol in sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)
        ]
        self._added = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        self._kinds = np.full(sys.maxunicode + 1, _UNSEEN, np.uint8)
        self._remembered: dict[bytes, bytes] = {}

        self._never_joined = np.ones(2**16, bool)
        self._never_joined[
            [
                left << 8 | right
                for token in id_to_bytes.values()
                for left, right in pairwise(token)
            ]
        ] = False

        id_to_bytes |= {token_id: token for token, token_id in self._added.items()}
        self._unknown = max(id_to_bytes) + 1
        self._tokens = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(self._unknown + 1)],
            pa.large_binary(),
        )

    def __reduce__(self):
        return _get_cached_vocabulary, (self._definition,)

    @staticmethod
    def load(path: str | None = None) -> "Vocabulary":
        """Load a tokenizer file, by default `DEFAULT_TOKENIZER` in `$TOKENIZER_DIR`. Only the driver needs the file."""
        return _get_cached_vocabulary(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
            ).read_text("utf-8")
        )

    def encode(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offsets into them."""
        boundaries = np.flatnonzero(self._cuts(texts))
        fragments = slice_buffer(
            texts.data, boundaries, pa.large_binary()
        ).dictionary_encode()
        get_cached = self._remembered.get
        encoded = [
            get_cached(fragment) or self._encode_fragment(fragment)
            for fragment in fragments.dictionary.to_numpy(False)
        ]
        data, offsets = _get_bytes_and_offsets(
            pa.array(encoded, pa.large_binary()).take(fragments.indices)
        )
        return data.view("<i4"), offsets[np.searchsorted(boundaries, texts.bounds)] // 4

    def spell(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode token ids to concatenated bytes and per-token offsets. Unknown ids produce no bytes."""
        return _get_bytes_and_offsets(
            self._tokens.take(
                np.where((ids >= 0) & (ids < self._unknown), ids, self._unknown)
            )
        )

    def forced_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of forced boundaries: both ends, and offsets whose surrounding byte pair is in no token."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._never_joined.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        return is_boundary

    def _cuts(self, texts: TextBatch) -> np.ndarray:
        """Return a mask of forced boundaries and word starts. Added tokens such as `<|endoftext|>` are not split."""
        added_spans = list(self._added_spans(texts))
        code_points, offsets = texts.code_points()
        segment_bounds = np.searchsorted(
            offsets, np.append(texts.bounds, np.array(added_spans, np.int64))
        )
        is_boundary = self.forced_cuts(texts.data)
        is_boundary[
            offsets[
                _find_word_starts(
                    code_points, self._kinds_of(code_points), segment_bounds
                )
            ]
        ] = True
        for start, end in added_spans:
            is_boundary[start + 1 : end] = False
        return is_boundary

    def _added_spans(self, texts: TextBatch) -> Iterator[tuple[int, int]]:
        content = texts.data.tobytes()
        if present_tokens := sorted(
            (token for token in self._added if token in content), key=len, reverse=True
        ):
            pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
            for start, end in pairwise(texts.bounds.tolist()):
                yield from (
                    match.span() for match in pattern.finditer(content, start, end)
                )

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        char_classes = self._kinds.take(code_points)
        if unseen := np.unique(code_points[char_classes == _UNSEEN]).tolist():
            self._kinds[unseen] = [
                _classify_character(chr(code_point)) for code_point in unseen
            ]
            char_classes = self._kinds.take(code_points)
        return char_classes

    def _encode_fragment(self, fragment: bytes) -> bytes:
        ids = (
            [self._added[fragment]]
            if fragment in self._added
            else self._merge(fragment)
        )
        packed = struct.pack(f"<{len(ids)}i", *ids)
        if len(self._remembered) >= _MAX_CACHED_FRAGMENTS:
            self._remembered.clear()
        if len(fragment) <= _MAX_CACHED_FRAGMENT_BYTES:
            self._remembered[fragment] = packed
        return packed

    def _merge(self, fragment: bytes) -> list[int]:
        """Merge the lowest-ranked adjacent pair, leftmost first, until no merge applies. A heap keeps it O(n log n)."""
        get_rank = self._ranks.get
        merged_ids = self._merged
        ids = [None, *map(self._byte_ids.__getitem__, fragment), None]
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))
        heap = [
            (rank, pos)
            for pos, rank in enumerate(map(get_rank, pairwise(ids)))
            if rank is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            right = next_pos[pos]
            if get_rank((ids[pos], ids[right])) != rank:
                continue
            ids[pos], ids[right] = merged_ids[rank], None
            left, right = prev_pos[pos], next_pos[right]
            next_pos[pos], prev_pos[right] = right, pos
            if (rank := get_rank((ids[left], ids[pos]))) is not None:
                heapq.heappush(heap, (rank, left))
            if (rank := get_rank((ids[pos], ids[right]))) is not None:
                heapq.heappush(heap, (rank, pos))
        return [token_id for token_id in ids if token_id is not None]


@lru_cache(maxsize=2)
def _get_cached_vocabulary(tokenizer_json: str) -> Vocabulary:
    """Return one shared instance per process, so that later tasks reuse its fragment cache."""
    return Vocabulary(tokenizer_json)


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            [
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ],
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ["single_word", "lstrip", "rstrip"]
        ),
    ]
    if (
        model.get("type", "BPE") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "only byte-level BPE without normalisation, affixes or dropout is supported"
        )


def _get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1)
    return np.frombuffer(data or b"", np.uint8, offsets[-1]), offsets


def _classify_character(character: str) -> int:
    """Classify a character using the `tokenizers` library, whose Unicode version may differ from Python's."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    samples = {_LETTER: "a", _NUMBER: "1", _MARK: "!"}
    return next(
        (
            char_class
            for char_class, sample in samples.items()
            if len(pre_tokenize(sample + character)) == 1
        ),
        _BLANK,
    )


def _find_word_starts(
    code_points: np.ndarray, char_classes: np.ndarray, segment_bounds: np.ndarray
) -> np.ndarray:
    """Flag the code points where the byte-level pre-tokenizer starts a word. Words never cross `segment_bounds`.

    A word is a run of one character class. The last whitespace character before a word becomes that
    word's prefix if it is a space, and a separate word otherwise.
    """
    size = len(code_points)
    padding = max(map(len, _CONTRACTIONS)) + 1
    is_boundary = np.zeros(size + padding, bool)
    is_boundary[segment_bounds] = True
    is_start = is_boundary.copy()
    is_start[1:size] |= char_classes[1:] != char_classes[:-1]

    last_whitespace = np.flatnonzero(
        (char_classes[:-1] == _BLANK)
        & (char_classes[1:] != _BLANK)
        & ~is_boundary[1:size]
    )
    is_start[last_whitespace] = True
    is_start[last_whitespace + 1] = code_points[last_whitespace] != ord(" ")

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:size])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    return is_start[:size]


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode text as token ids, without truncating or adding special tokens. Null or empty text gives no ids."""
    return map_text_batches(
        lambda texts: to_list_array(*vocabulary.encode(texts)), "array<int>", text
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to text, including special tokens.

    Null and unknown ids are skipped, a null array gives an empty string, and invalid UTF-8 becomes U+FFFD.
    """
    distribute_package()

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slice_by_size(
                np.diff(get_list_offsets(batch)), BATCH_BYTES // 4
            ):
                data, offsets = vocabulary.spell(
                    batch[row_slice].flatten().fill_null(-1).to_numpy()
                )
                text_offsets = offsets[get_list_offsets(batch[row_slice])].tolist()
                yield pa.array(
                    [
                        str(data[start:end], "utf-8", "replace")
                        for start, end in pairwise(text_offsets)
                    ],
                    pa.string(),
                )

    return arrow_udf(decode_batches, "string")(ids)
