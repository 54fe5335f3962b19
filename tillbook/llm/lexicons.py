"""Lexicons of abusive words: a small fixed one, and one mined from labelled documents in any language."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_if,
    get,
    lit,
    log,
    sequence,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from tillbook.llm.tasks import (
    BATCH_BYTES,
    sanitise_text,
    distribute_package,
    iter_text_batches,
)
from tillbook.llm.texts import TextBatch

# Common abusive words in English, German, French and Spanish, by category.
FIXED_LEXICON = {
    "insult": """idiot idiots idiotic stupid moron morons dumb fool imbecile loser losers pathetic worthless useless
        disgusting ugly scum trash garbage jerk creep freak dummkopf trottel vollidiot abschaum crétin imbécile
        abruti ordure idiota estúpido imbécil basura""".split(),
    "profanity": """fuck fucking fucker shit bullshit crap damn ass asshole bitch bastard dick piss scheiße
        arschloch merde putain connard salope mierda joder puta cabrón gilipollas""".split(),
    "threat": "kill murder stab shoot strangle hurt destroy hate töten umbringen hasse tuer crève matar odio".split(),
}
# Second-person words in the same languages.
SECOND_PERSON = """you your yours yourself you're youre u ur du dich dir dein deine euch tu toi ton vous votre tú
    usted ustedes vosotros eres""".split()

# Words are matched in full and by prefixes of these lengths, to cover inflected forms.
STEM_LENGTHS = (3, 4, 5, 6, 7)
# Abusive terms are bursty, so repeats within a text carry signal. Cap them so that no single text dominates.
_MAX_TERM_COUNT_PER_TEXT = 6
_MIN_TERM_COUNT = 10

_OUTER_PUNCTUATION = ".,;:!?¡¿\"'“”„‘’«»()[]{}<>*_~#%&|-…"
# Map lookalike digits, symbols and Cyrillic homoglyphs to Latin letters, and strip inserted separators.
_DEOBFUSCATION_TABLE = str.maketrans(
    "013457@$!аеіорсух", "oieastasiaeiopcyx", "._-\u200b\u200c\u200d\u00ad"
)
_OBFUSCATION_PATTERN = "|".join(
    [
        r"\pL[0-9@$!*._\x{200b}-\x{200d}\x{ad}]+\pL",
        r"^[015@$]\pL{3}|\pL\$",
        r"^(\pL-){2}",
        r"\p{Latin}\p{Cyrillic}|\p{Cyrillic}\p{Latin}",
        *(letter * 3 for letter in ascii_lowercase),
    ]
)
_FIXED_WORDS = dict.fromkeys(word for words in FIXED_LEXICON.values() for word in words)


def _deobfuscate(word: str) -> str:
    """Normalise an obfuscated spelling, e.g. `1d10t`, `i.d.i.o.t`, `idiooot` and `id*ot` all become `idiot`."""
    collapsed = re.sub(
        r"([^*])\1{2,}", r"\1\1", translated := word.translate(_DEOBFUSCATION_TABLE)
    )
    if collapsed in _FIXED_WORDS:
        return collapsed
    if "*" in translated:
        candidates = (entry for entry in _FIXED_WORDS if len(entry) == len(translated))
        return next(
            (
                entry
                for entry in candidates
                if all(
                    char in ("*", expected) for char, expected in zip(translated, entry)
                )
            ),
            translated,
        )
    return re.sub(r"(.)\1{2,}", r"\1", translated)


def normalise_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lower-case words, trim punctuation and deobfuscate them. Also return a mask of the words that were obfuscated."""
    normalised = pc.utf8_trim(
        pc.utf8_lower(words.cast(pa.string())), _OUTER_PUNCTUATION
    )
    is_obfuscated = pc.match_substring_regex(normalised, _OBFUSCATION_PATTERN)
    deobfuscated = pa.array(
        map(_deobfuscate, normalised.filter(is_obfuscated).to_pylist()), pa.string()
    )
    return pc.replace_with_mask(
        normalised, is_obfuscated, deobfuscated
    ), is_obfuscated.to_numpy(zero_copy_only=False)


def _extract_terms(words: pa.Array) -> pa.Array:
    """Return all words with a trailing space appended, followed by their prefixes for each of `STEM_LENGTHS`."""
    terminated = pc.binary_join_element_wise(words, "", " ")
    return pa.concat_arrays(
        [
            terminated,
            *(
                pc.utf8_slice_codeunits(terminated, 0, length)
                for length in STEM_LENGTHS
            ),
        ]
    )


@dataclass(frozen=True)
class MinedLexicon:
    """Mined terms and their toxicity evidence: a log-likelihood ratio, or 0 if below the mining thresholds.

    Row `f` of `evidence` is computed with fold `f` held out. The last row uses all examples.
    """

    terms: pa.Array
    evidence: np.ndarray

    def evidence_for(self, words: pa.Array) -> np.ndarray:
        """Return the maximum evidence among each normalised word's terms, for each row of `evidence`."""
        term_indices = (
            pc.index_in(_extract_terms(words), self.terms).fill_null(-1).to_numpy()
        )
        matches = np.flatnonzero(term_indices >= 0)
        max_evidence = np.zeros((len(words), len(self.evidence)))
        np.maximum.at(
            max_evidence,
            matches % max(len(words), 1),
            self.evidence.T[term_indices[matches]],
        )
        return max_evidence.T


def _count_terms(examples_df: DataFrame, count_cols: list[str]) -> DataFrame:
    """Count occurrences of each `term`, capped per text, with one column per (label, fold) group indexed by `cell`."""
    distribute_package()

    def count_partition_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_text_batches(batch["text"], 2 * BATCH_BYTES):
                words = TextBatch(batch["text"][rows]).words
                unique_words, word_indices = words.vocabulary
                terms = _extract_terms(
                    normalise_words(unique_words)[0]
                ).dictionary_encode()
                term_indices = terms.indices.to_numpy().reshape(
                    len(STEM_LENGTHS) + 1, -1
                )
                pairs = np.sort(
                    words.owners << 32 | term_indices.take(word_indices, axis=1),
                    axis=None,
                )
                pairs = pairs[
                    pairs
                    != np.append(np.full(_MAX_TERM_COUNT_PER_TEXT, -1), pairs)[
                        : len(pairs)
                    ]
                ]
                n_terms = len(terms.dictionary)
                bin_indices = batch["cell"][rows].to_numpy()[pairs >> 32] * n_terms + (
                    pairs & 0xFFFFFFFF
                )
                counts = np.bincount(
                    bin_indices, minlength=len(count_cols) * n_terms
                ).reshape(len(count_cols), n_terms)
                yield pa.record_batch(
                    [terms.dictionary, *counts], names=["term", *count_cols]
                )

    partial_counts_df = examples_df.mapInArrow(
        count_partition_terms,
        "term string, " + ", ".join(f"{name} bigint" for name in count_cols),
    )
    return partial_counts_df.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )


def _log_likelihood_ratio(
    n_toxic: Column,
    n_clean: Column,
    toxic_prior: float,
    min_evidence: float,
    min_precision: float,
) -> Column:
    """Return a term's log-likelihood ratio against the prior, or 0 if its count, precision or evidence is too low."""
    precision = try_divide(n_toxic, n_toxic + n_clean)
    clean_contribution = when(
        n_clean > 0, n_clean * log((1 - precision) / (1 - toxic_prior))
    ).otherwise(0)
    evidence = n_toxic * log(precision / toxic_prior) + clean_contribution
    is_precise = precision >= toxic_prior + (1 - toxic_prior) * min_precision
    return when(
        (n_toxic >= _MIN_TERM_COUNT) & is_precise & (evidence >= min_evidence), evidence
    ).otherwise(0.0)


def mine_lexicon(
    examples_df: DataFrame,
    n_folds: int,
    max_terms: int,
    min_evidence: float = 12.0,
    min_precision: float = 0.6,
) -> MinedLexicon:
    """Select up to `max_terms` words and stems most predictive of `label` 1 in `examples_df` (`text`, `fold`, `label`).

    A term needs a log-likelihood ratio of at least `min_evidence`, and the fraction of its occurrences
    found in toxic examples must be at least `prior + (1 - prior) * min_precision`.
    """
    positives, total = examples_df.agg(count_if(col("label") == 1), count("*")).first()
    toxic_prior = (positives + 0.5) / (total + 1)
    count_cols = [
        f"{label}_{fold}" for label in ("clean", "toxic") for fold in range(n_folds)
    ]
    group_index = (col("label") * n_folds + col("fold")).cast("bigint").alias("cell")
    cols_by_label = {"clean": count_cols[:n_folds], "toxic": count_cols[n_folds:]}

    def score_excluding_fold(fold: Column) -> Column:
        n_clean, n_toxic = (
            col(label) - zeroifnull(get(array(*fold_cols), fold))
            for label, fold_cols in cols_by_label.items()
        )
        return _log_likelihood_ratio(
            n_toxic, n_clean, toxic_prior, min_evidence, min_precision
        )

    top_terms = (
        _count_terms(examples_df.select(sanitise_text(), group_index), count_cols)
        .withColumns(
            {
                label: sum(map(col, fold_cols))
                for label, fold_cols in cols_by_label.items()
            }
        )
        .filter(col("toxic") >= _MIN_TERM_COUNT)
        .select(
            "term",
            transform(sequence(lit(0), lit(n_folds)), score_excluding_fold).alias(
                "evidence"
            ),
        )
        .filter(array_max("evidence") > 0)
        .orderBy(array_max("evidence").desc(), "term")
        .limit(max_terms)
        .toArrow()
    )
    evidence = (
        top_terms["evidence"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, n_folds + 1)
    )
    return MinedLexicon(top_terms["term"].combine_chunks(), evidence.T)
