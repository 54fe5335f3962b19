"""Document fingerprints by consistent weighted sampling (Ioffe, "Improved Consistent Sampling", 2010).

Each text is represented as a set of lower-cased terms weighted by 1 + ln(term frequency). Each sample
selects one term and a quantised level below its weight. The probability that two texts agree on a sample
equals their generalised Jaccard similarity: the sum of minimum weights divided by the sum of maximum weights.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    lower,
    size,
    substring,
    transform,
    zip_with,
)

from tillbook.llm.tasks import map_text_batches
from tillbook.llm.texts import TextBatch, to_list_array, splitmix64_mix, string_hashes

# Samples and terms processed per batch. These limit memory usage and do not affect the results.
_SAMPLE_BATCH_SIZE = 32
_TERM_BATCH_SIZE = 512


def _log_uniform(bits: np.ndarray) -> np.ndarray:
    """Convert 16 random bits to the logarithm of a uniform variate in the open interval (0, 1)."""
    return np.log((bits + np.float32(0.5)) * np.float32(2**-16))


def _sample_ranks_and_levels(
    terms: np.ndarray, log_weights: np.ndarray, seeds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the rank and level of each weighted term per sample. The term with the lowest rank is selected.

    The two Gamma(2, 1) variates and the uniform variate depend only on the term and the sample, which
    keeps sampling consistent across texts.
    """
    bits = splitmix64_mix(terms + seeds)
    bits16 = bits[..., None].view(np.uint16)
    step = -(_log_uniform(bits16[..., 0]) + _log_uniform(bits16[..., 1]))
    scale = -(_log_uniform(bits16[..., 2]) + _log_uniform(bits16[..., 3]))
    offset = (bits * np.uint64(0xD1342543DE82EF95) >> np.uint64(40)).astype(
        np.int32
    ).astype(np.float32) * 2**-24
    level = np.floor(log_weights / step + offset)
    return np.log(scale) - step * (level - offset + 1), level


def weighted_minhash(
    terms: np.ndarray, weights: np.ndarray, bounds: np.ndarray, samples: int, seed: int
) -> np.ndarray:
    """Compute a signature of `samples` 32-bit hashes for each set of 64-bit `terms` with positive `weights`.

    Empty sets get an all-zero signature.
    """
    log_weights = np.log(weights).astype(np.float32)
    # Deduplicate (term, weight) pairs across sets, so that each is sampled only once.
    _, unique_indices, inverse = np.unique(
        splitmix64_mix(terms) + log_weights.view(np.uint32),
        return_index=True,
        return_inverse=True,
    )
    terms = terms[unique_indices]
    log_weights = log_weights[unique_indices]
    term_sets = [
        inverse[start:end] for start, end in pairwise(bounds.tolist()) if end > start
    ]
    seeds = splitmix64_mix(
        splitmix64_mix(np.full(samples, seed, np.uint64))
        + np.arange(1, samples + 1, dtype=np.uint64)
    )

    min_indices = np.zeros((len(term_sets), samples), np.int64)
    for sample_start in range(0, samples, _SAMPLE_BATCH_SIZE):
        sample_slice = slice(sample_start, sample_start + _SAMPLE_BATCH_SIZE)
        ranks = np.empty((len(terms), len(seeds[sample_slice])), np.float32)
        for start in range(0, len(terms), _TERM_BATCH_SIZE):
            term_slice = slice(start, start + _TERM_BATCH_SIZE)
            ranks[term_slice], _ = _sample_ranks_and_levels(
                terms[term_slice, None],
                log_weights[term_slice, None],
                seeds[sample_slice],
            )
        for row, term_indices in enumerate(term_sets):
            min_indices[row, sample_slice] = term_indices[
                ranks.take(term_indices, axis=0).argmin(axis=0)
            ]

    _, levels = _sample_ranks_and_levels(
        terms[min_indices], log_weights[min_indices], seeds
    )
    signatures = np.zeros((len(bounds) - 1, samples), np.int32)
    signatures[np.diff(bounds) > 0] = splitmix64_mix(
        splitmix64_mix(terms[min_indices]) + levels.astype(np.int64).view(np.uint64)
    ).astype(np.int32)
    return signatures


def _extract_weighted_terms(
    texts: TextBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the term hashes, their weights, and the offsets delimiting each text's terms."""
    unique_words, word_indices = texts.words.vocabulary
    hashes, term_indices = np.unique(
        string_hashes(pc.utf8_lower(unique_words))[0], return_inverse=True
    )
    doc_term_pairs, term_counts = np.unique(
        texts.words.owners << 32 | term_indices[word_indices], return_counts=True
    )
    bounds = np.searchsorted(doc_term_pairs >> 32, np.arange(len(texts) + 1))
    return hashes[doc_term_pairs & 0xFFFFFFFF], 1 + np.log(term_counts), bounds


def fingerprint(text: Column | str, samples: int = 128, seed: int = 0) -> Column:
    """Compute a text's weighted MinHash signature as `samples` integers. It depends only on the text and `seed`.

    Null, empty and blank texts get an all-zero signature, so they match only each other.
    """

    def compute_signatures(texts: TextBatch) -> pa.Array:
        signatures = weighted_minhash(*_extract_weighted_terms(texts), samples, seed)
        return to_list_array(signatures.ravel(), np.arange(len(texts) + 1) * samples)

    return map_text_batches(compute_signatures, "array<int>", text)


def estimate_jaccard_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate generalised Jaccard similarity as the fraction of samples on which two signatures agree."""
    return size(array_remove(zip_with(left, right, lambda x, y: x == y), False)) / size(
        left
    )


def as_hex(signature: Column | str) -> Column:
    """Format a signature as a hexadecimal string with eight digits per sample."""
    digits = transform(
        signature, lambda value: substring(F.hex(value.cast("bigint") + 2**33), 2, 8)
    )
    return lower(array_join(digits, ""))
