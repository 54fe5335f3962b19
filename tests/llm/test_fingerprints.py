"""Test weighted MinHash collision rates against the generalised Jaccard similarity."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_column,
    create_documents_df,
    generate_text,
    split_words,
)
from tillbook.llm.fingerprints import (
    as_hex,
    fingerprint,
    estimate_jaccard_similarity,
    weighted_minhash,
)


def generalised_jaccard(left: str, right: str) -> float:
    left_weights, right_weights = (
        Counter(
            {
                word: 1 + math.log(count)
                for word, count in Counter(split_words(text.lower())).items()
            }
        )
        for text in (left, right)
    )
    return (left_weights & right_weights).total() / (
        left_weights | right_weights
    ).total()


@pytest.mark.parametrize(
    ("left", "right"),
    [
        ([1.0], [3.0]),
        ([0.2, 5.0, 1.0], [0.1, 9.0, 1.0]),
        ([1000.0, 1.0], [1.0, 1000.0]),
        ([2.5] * 20, [2.0] * 20),
    ],
)
def test_minhash_collision_rate_matches_generalised_jaccard(left, right):
    terms = np.tile(np.arange(len(left), dtype=np.uint64), 2)
    signatures = weighted_minhash(
        terms,
        np.array(left + right),
        np.array([0, len(left), 2 * len(left)]),
        20_000,
        seed=3,
    )
    expected_similarity = sum(map(min, left, right)) / sum(map(max, left, right))
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(
        expected_similarity, abs=0.012
    )


def test_estimated_text_similarity_matches_generalised_jaccard(spark):
    text = generate_text(400, 1)
    candidates = [
        text.upper(),
        f"{text} {text} {text}",
        f"{text[:1500]} {generate_text(150, 2)}",
        generate_text(400, 3),
    ]
    estimate_col = estimate_jaccard_similarity(
        fingerprint("text", samples=2048), fingerprint(lit(text), samples=2048)
    )
    estimates = collect_column(
        create_documents_df(spark, candidates).withColumn("estimate", estimate_col),
        "estimate",
    )
    assert estimates == pytest.approx(
        [generalised_jaccard(text, candidate) for candidate in candidates], abs=0.04
    )
    assert estimates[0] == 1


def test_signature_is_deterministic_and_uses_full_text(spark):
    prefix = "word " * 300_000
    texts = [
        *EDGE_CASE_TEXTS,
        prefix + generate_text(50, 4),
        prefix + generate_text(50, 5),
    ]

    def compute_signatures(texts: list, num_partitions: int) -> list[str]:
        docs = create_documents_df(spark, texts).repartition(num_partitions)
        return collect_column(
            docs.withColumn("hex", as_hex(fingerprint("text"))), "hex"
        )

    baseline = compute_signatures(texts, 1)
    assert compute_signatures(texts[::-1] * 2, 4) == baseline[::-1] * 2
    assert baseline[:3] == ["0" * 1024] * 3
    assert len(set(baseline)) == len(texts) - 2 and all(
        len(bytes.fromhex(signature)) == 512 for signature in baseline
    )
