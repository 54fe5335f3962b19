"""Score document quality with two heuristic rules and gradient-boosted trees over text statistics.

Monotonic constraints ensure that more symbols, capitals, exclamation marks or repetition never
increase a score, regardless of noise in the labelled sample.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.boosting import (
    GradientBoosting,
    Forest,
    collect_examples,
    to_feature_array,
    sigmoid,
)
from tillbook.llm.corpus import sample_labelled_documents, with_struct_fields
from tillbook.llm.tasks import map_text_batches
from tillbook.llm.texts import (
    CharacterClass,
    TextBatch,
    to_struct_array,
    count_flags_per_text,
    interval_mask,
    slice_buffer,
    splitmix64_mix,
    rolling_hashes,
)

REPEAT_WINDOW = 5

# Monotonic constraint for each feature: increasing (1), decreasing (-1) or unconstrained (0).
FEATURE_DIRECTIONS = {
    "words": 0,
    "word_length": 0,
    "words_per_line": 0,
    "stops_per_word": 0,
    "digit_share": 0,
    "letter_share": 1,
    "distinct_word_share": 1,
    "capital_share": -1,
    "symbols_per_word": -1,
    "exclamations_per_word": -1,
    "duplicate_line_share": -1,
    "repeated_word_share": -1,
}

_COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_QUALITY_SCHEMA = (
    ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
    + ", base_failed boolean, kept boolean, quality_score double"
)


def _count_distinct_per_text(
    text_indices: np.ndarray, value_ids: np.ndarray, num_texts: int
) -> np.ndarray:
    pairs = np.sort(text_indices << 32 | value_ids)
    return np.bincount(pairs[np.diff(pairs, prepend=-1) > 0] >> 32, minlength=num_texts)


def _count_lines(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Count the non-blank lines in each text, and how many of them duplicate an earlier line."""
    lines = pc.split_pattern(slice_buffer(texts.data, texts.bounds), "\n")
    has_word = pc.match_substring_regex(lines.flatten(), r"[^ \t-\r]")
    text_indices = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    line_ids = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    line_counts = np.bincount(text_indices, minlength=len(texts))
    return line_counts, line_counts - _count_distinct_per_text(
        text_indices, line_ids, len(texts)
    )


def _count_repeated_words(texts: TextBatch) -> np.ndarray:
    """Count the words in each text covered by an n-gram of `REPEAT_WINDOW` words that repeats in that text."""
    words = texts.words
    starts = words.window_starts(REPEAT_WINDOW)
    ngram_hashes = rolling_hashes(words.hashes()[0], REPEAT_WINDOW)[
        starts
    ] + splitmix64_mix(words.owners[starts].view(np.uint64))
    order = np.argsort(ngram_hashes)
    duplicate_indices = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    repeat_starts = starts[order[np.append(duplicate_indices, duplicate_indices + 1)]]
    return count_flags_per_text(
        interval_mask(repeat_starts, repeat_starts + REPEAT_WINDOW, len(words)),
        words.bounds,
    )


def compute_text_statistics(
    texts: TextBatch,
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return the counts keyed by output column, and the feature matrix in `FEATURE_DIRECTIONS` order."""
    words = texts.words
    char_counts = texts.character_counts()
    word_chars = char_counts.sum(axis=0) - char_counts[CharacterClass.SPACE]
    letter_counts = (
        char_counts[CharacterClass.SMALL] + char_counts[CharacterClass.CAPITAL]
    )
    line_counts, duplicate_line_counts = _count_lines(texts)
    repeated_word_counts = _count_repeated_words(texts)
    fractions = {
        "words": (words.counts, 1),
        "word_length": (word_chars, words.counts),
        "words_per_line": (words.counts, line_counts),
        "stops_per_word": (char_counts[CharacterClass.STOP], words.counts),
        "digit_share": (char_counts[CharacterClass.DIGIT], word_chars),
        "letter_share": (letter_counts, word_chars),
        "distinct_word_share": (
            _count_distinct_per_text(words.owners, words.vocabulary[1], len(texts)),
            words.counts,
        ),
        "capital_share": (char_counts[CharacterClass.CAPITAL], letter_counts),
        "symbols_per_word": (char_counts[CharacterClass.SYMBOL], words.counts),
        "exclamations_per_word": (
            char_counts[CharacterClass.EXCLAMATION],
            words.counts,
        ),
        "duplicate_line_share": (duplicate_line_counts, line_counts),
        "repeated_word_share": (repeated_word_counts, words.counts),
    }
    features = np.column_stack(
        [
            numerator / np.maximum(denominator, 1)
            for numerator, denominator in map(fractions.get, FEATURE_DIRECTIONS)
        ]
    )
    counts = [
        words.counts,
        word_chars,
        char_counts[CharacterClass.SYMBOL],
        duplicate_line_counts,
        repeated_word_counts,
    ]
    return dict(zip(_COUNT_COLUMNS, counts)), features


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    boosting: GradientBoosting = GradientBoosting(),
) -> Forest:
    """Train a classifier for `labels.quality` (1 = good) on at most `max_examples` labelled documents.

    Only feature rows, one per `doc_id`, are collected to the driver. With no labels, the model accepts every document.
    """
    featurised = sample_labelled_documents(
        docs, labels, "quality", max_examples
    ).withColumn(
        "features",
        map_text_batches(
            lambda texts: to_feature_array(compute_text_statistics(texts)[1]),
            "array<double>",
            "text",
        ),
    )
    deduplicated = (
        featurised.groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .drop("doc_id")
    )
    examples = collect_examples(deduplicated, len(FEATURE_DIRECTIONS))
    return boosting.fit(
        examples["features"],
        examples["label"],
        list(FEATURE_DIRECTIONS.values()),
        prior=0.9,
    )


def score_quality(
    docs: DataFrame,
    model: Forest,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    min_score: float = 0.5,
) -> DataFrame:
    """Add count columns, `base_failed`, `kept` and `quality_score` to each document without a shuffle.

    The counts are `n_words`, `word_chars` (code points in words), `n_symbols` (any of `#*$%&|<>`),
    `n_dup_lines` and `n_repeat_words`. `base_failed` flags texts that are too short or too repetitive;
    the rest are marked `kept` if they score at least `min_score`. Each row, including duplicates, is scored
    independently on its full text. Null or empty texts have zero counts and fail. Existing columns are
    preserved unless they share a name with an output column. Empty input returns an empty DataFrame.
    """

    def score_batch(texts: TextBatch) -> pa.Array:
        counts, features = compute_text_statistics(texts)
        word_counts = counts["n_words"]
        scores = sigmoid(model.margins(features))
        failed = (word_counts < min_words) | (
            100 * counts["n_repeat_words"] > max_repeat_percent * word_counts
        )
        return to_struct_array(
            **counts,
            base_failed=failed,
            kept=~failed & (scores >= min_score),
            quality_score=scores,
        )

    return with_struct_fields(
        docs, map_text_batches(score_batch, _QUALITY_SCHEMA, "text")
    )
