"""Toxicity classifier: gradient-boosted trees over a few dense text features, with isotonic calibration.

Part of the lexicon is mined from the labelled examples. To avoid target leakage, the examples are
split into folds, and each fold's features are computed with a lexicon mined from the other folds.
The calibration is likewise fitted only on out-of-fold scores.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, pmod, struct, xxhash64

from tillbook.llm.boosting import (
    GradientBoosting,
    Forest,
    Isotonic,
    collect_examples,
    to_feature_array,
)
from tillbook.llm.corpus import sample_labelled_documents, stored
from tillbook.llm.lexicons import (
    FIXED_LEXICON,
    SECOND_PERSON,
    MinedLexicon,
    mine_lexicon,
    normalise_words,
)
from tillbook.llm.tasks import map_text_batches
from tillbook.llm.texts import (
    CharacterClass,
    TextBatch,
    count_flags_per_text,
    interval_mask,
    rolling_hashes,
)
from tillbook.operators.relational import keep_last

# Monotonic constraint on the score for each feature: non-decreasing (1) or unconstrained (0).
FEATURE_DIRECTIONS = {
    "abuse_density": 1,
    "abusive_words": 1,
    "insult_density": 1,
    "profanity_density": 1,
    "threat_density": 1,
    "mined_density": 1,
    "mined_evidence_density": 1,
    "strongest_evidence": 1,
    "abuse_near_second_person": 1,
    "second_person_density": 0,
    "capital_share": 0,
    "shouted_word_rate": 0,
    "exclamation_rate": 0,
    "question_rate": 0,
    "symbol_rate": 0,
    "obfuscation_rate": 0,
    "obfuscated_abuse_rate": 1,
}
PROXIMITY_WINDOW_WORDS = 4
_SHINGLE_SIZE = 5
_CALIBRATION_PARTS = 4


def extract_features(
    texts: TextBatch, lexicon: MinedLexicon, fold_ids: np.ndarray | None = None
) -> np.ndarray:
    """Compute the feature matrix in `FEATURE_DIRECTIONS` order. Pass `fold_ids` for training examples."""
    words = texts.words
    char_counts = texts.character_counts()
    vocab, word_ids = words.vocabulary
    normalised_vocab, is_obfuscated = normalise_words(vocab)
    word_counts = np.maximum(words.counts, 1)

    def match_terms(terms: list[str]) -> np.ndarray:
        return pc.is_in(normalised_vocab, pa.array(terms)).to_numpy(
            zero_copy_only=False
        )[word_ids]

    def compute_rate(mask: np.ndarray) -> np.ndarray:
        return count_flags_per_text(mask, words.bounds) / word_counts

    category_masks = {
        category: match_terms(terms) for category, terms in FIXED_LEXICON.items()
    }
    evidence = np.log1p(lexicon.evidence_for(normalised_vocab))[
        -1 if fold_ids is None else fold_ids[words.owners], word_ids
    ]
    is_abusive = np.logical_or.reduce([evidence > 0, *category_masks.values()])
    max_evidence = np.zeros(len(texts))
    np.maximum.at(max_evidence, words.owners[is_abusive], evidence[is_abusive])

    is_second_person = match_terms(SECOND_PERSON)
    positions = np.flatnonzero(is_second_person)
    doc_indices = words.owners[is_second_person]
    window_starts = np.maximum(
        positions - PROXIMITY_WINDOW_WORDS, words.bounds[doc_indices]
    )
    window_ends = np.minimum(
        positions + PROXIMITY_WINDOW_WORDS + 1, words.bounds[doc_indices + 1]
    )

    uppercase_counts = char_counts[CharacterClass.CAPITAL]
    features = {
        f"{category}_density": compute_rate(mask)
        for category, mask in category_masks.items()
    } | {
        "abuse_density": compute_rate(is_abusive),
        "abusive_words": count_flags_per_text(is_abusive, words.bounds),
        "mined_density": compute_rate(evidence > 0),
        "mined_evidence_density": np.bincount(words.owners, evidence, len(texts))
        / word_counts,
        "strongest_evidence": max_evidence,
        "abuse_near_second_person": compute_rate(
            is_abusive & interval_mask(window_starts, window_ends, len(words))
        ),
        "second_person_density": compute_rate(is_second_person),
        "capital_share": uppercase_counts
        / np.maximum(uppercase_counts + char_counts[CharacterClass.SMALL], 1),
        "shouted_word_rate": compute_rate(
            pc.utf8_is_upper(vocab).to_numpy(zero_copy_only=False)[word_ids]
        ),
        "exclamation_rate": char_counts[CharacterClass.EXCLAMATION] / word_counts,
        "question_rate": char_counts[CharacterClass.QUESTION] / word_counts,
        "symbol_rate": char_counts[CharacterClass.SYMBOL] / word_counts,
        "obfuscation_rate": compute_rate(is_obfuscated[word_ids]),
        "obfuscated_abuse_rate": compute_rate(is_obfuscated[word_ids] & is_abusive),
    }
    return np.column_stack([features[name] for name in FEATURE_DIRECTIONS])


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: MinedLexicon
    forest: Forest
    calibration: Isotonic

    def scores(self, texts: TextBatch) -> np.ndarray:
        return self.calibration.probabilities(
            self.forest.margins(extract_features(texts, self.lexicon))
        )


def _compute_minhash(texts: TextBatch) -> pa.Array:
    """Compute a single MinHash value, which near-duplicates tend to share. Null for texts shorter than a shingle."""
    words = texts.words
    shingle_starts = words.window_starts(_SHINGLE_SIZE)
    min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(
        min_hashes,
        words.owners[shingle_starts],
        rolling_hashes(words.hashes()[0], _SHINGLE_SIZE)[shingle_starts].view(np.int64),
    )
    return pa.array(min_hashes, mask=words.counts < _SHINGLE_SIZE)


def _drop_near_duplicates(sample_df: DataFrame, num_folds: int) -> DataFrame:
    """Keep one example per label and MinHash bucket, so words in heavily duplicated texts do not look predictive."""
    bucket = coalesce(
        map_text_batches(_compute_minhash, "bigint", "text"), xxhash64("text")
    )
    deduplicated_df = keep_last(
        sample_df.withColumn("family", bucket), ["family", "label"], ["doc_id", "text"]
    )
    return deduplicated_df.select(
        "doc_id",
        "text",
        "label",
        pmod(xxhash64("family"), lit(num_folds)).alias("fold"),
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_terms: int = 20_000,
    num_folds: int = 8,
    boosting: GradientBoosting = GradientBoosting(),
) -> ToxicityModel:
    """Train a model to predict `labels.toxic` (1 = toxic) on at most `max_examples` labelled documents.

    Only `max_terms` lexicon entries and one feature row per `doc_id` are collected to the driver. Without
    labels, the model classifies nothing as toxic.
    """
    sample_df = stored(
        _drop_near_duplicates(
            sample_labelled_documents(docs, labels, "toxic", max_examples), num_folds
        )
    )
    lexicon = mine_lexicon(sample_df, num_folds, max_terms)

    def featurise_batch(texts: TextBatch, fold_ids: pa.Array) -> pa.Array:
        return to_feature_array(extract_features(texts, lexicon, fold_ids.to_numpy()))

    features_df = sample_df.withColumn(
        "features", map_text_batches(featurise_batch, "array<double>", "text", "fold")
    )
    deduplicated_df = features_df.groupBy("doc_id").agg(
        F.min(struct("features", "label", "fold")).alias("example")
    )
    examples = collect_examples(
        deduplicated_df.select("example.*"), len(FEATURE_DIRECTIONS)
    )
    features = examples["features"]
    targets = examples["label"]

    def fit_forest(train_rows: np.ndarray | slice) -> Forest:
        return boosting.fit(
            features[train_rows],
            targets[train_rows],
            list(FEATURE_DIRECTIONS.values()),
            prior=0.1,
        )

    out_of_fold_margins = np.zeros(len(targets))
    for calibration_fold in range(_CALIBRATION_PARTS):
        is_held_out = examples["fold"] % _CALIBRATION_PARTS == calibration_fold
        out_of_fold_margins[is_held_out] = fit_forest(~is_held_out).margins(
            features[is_held_out]
        )
    return ToxicityModel(
        lexicon, fit_forest(slice(None)), Isotonic.fit(out_of_fold_margins, targets)
    )


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Return the probability (0 to 1) that a text as a whole is toxic, based only on the text.

    Identical texts get identical scores. Null or empty text is scored as having no abusive features.
    """
    return map_text_batches(lambda texts: pa.array(model.scores(texts)), "double", text)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows scoring below `threshold` unchanged, including duplicates. Empty input gives an empty result."""
    return docs.filter(toxicity_score("text", model) < threshold)
