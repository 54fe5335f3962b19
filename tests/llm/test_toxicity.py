"""Tests for toxicity features and held-out accuracy. All insults are synthetic test data."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_sorted_by_id,
    collect_column,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_table_rows
from tillbook.llm.jobs import toxicity_scores
from tillbook.llm.lexicons import MinedLexicon, normalise_words
from tillbook.llm.texts import TextBatch
from tillbook.llm.toxicity import (
    FEATURE_DIRECTIONS,
    drop_toxic,
    extract_features,
    fit_toxicity,
    toxicity_score,
)

EMPTY_LEXICON = MinedLexicon(pa.array([], pa.string()), np.zeros((1, 0)))
DUPLICATED_TOXIC_TEXT = f"{generate_text(40, 999)} you idiot"


def compute_named_features(*texts: str) -> dict[str, list[float]]:
    return dict(
        zip(
            FEATURE_DIRECTIONS,
            extract_features(TextBatch(pa.array(texts)), EMPTY_LEXICON).T.tolist(),
        )
    )


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on lexicon insults, inflections of the out-of-lexicon `xarq`, and one heavily duplicated text."""
    insults = ["you idiot", "stupid moron", "xarqo xarqen", "xarqish xarq"]
    toxic = [f"{generate_text(30, seed)} {insults[seed % 4]}" for seed in range(80)] + [
        DUPLICATED_TOXIC_TEXT
    ] * 150
    texts = toxic + [generate_text(32, seed) for seed in range(100, 400)]
    labels = [(doc_id, int(doc_id < len(toxic))) for doc_id in range(len(texts))] + [
        (0, 1),
        (None, 1),
        (300, None),
    ]
    return fit_toxicity(
        create_documents_df(spark, texts),
        spark.createDataFrame(labels, "doc_id bigint, toxic int"),
    )


def test_normalises_obfuscated_words():
    obfuscated = [
        "1d10t",
        "i.d.i.o.t",
        "IDIOOOT!!",
        "id*ot",
        "idi\N{CYRILLIC SMALL LETTER O}t",
        "i-d-i-o-t",
        "id!ot",
    ]
    normalised, is_obfuscated = normalise_words(
        pa.array([*obfuscated, "(Idiot),", "well-known", "2024", "a$$"])
    )
    assert normalised.to_pylist() == ["idiot"] * 8 + ["well-known", "2024", "ass"]
    assert is_obfuscated.tolist() == [True] * 7 + [False, False, False, True]


def test_feature_rates_are_computed_per_document():
    features = compute_named_features(
        "YOU are a st*pid fool!", "you a b c d e idiot", "you and I?", ""
    )
    assert features["insult_density"] == [2 / 5, 1 / 7, 0, 0]
    assert features["abuse_near_second_person"] == [2 / 5, 0, 0, 0]
    assert (
        features["obfuscated_abuse_rate"]
        == features["exclamation_rate"]
        == [1 / 5, 0, 0, 0]
    )
    assert features["capital_share"] == [3 / 16, 0, 1 / 7, 0]


def test_detects_unseen_variants_without_overfitting_to_duplicated_text(spark, model):
    toxic = [
        f"{generate_text(30, 500)} {insult}"
        for insult in ("xarqus Xarqette!", "y0u 1d10t", "stuuupid m0r0n")
    ]
    clean = [generate_text(30, 501), DUPLICATED_TOXIC_TEXT.removesuffix(" you idiot")]
    scores = collect_column(
        create_documents_df(spark, toxic + clean).withColumn(
            "score", toxicity_score("text", model)
        ),
        "score",
    )
    assert [score >= 0.5 for score in scores] == [True, True, True, False, False]


def test_drop_toxic_preserves_non_toxic_edge_case_rows(spark, model):
    texts = [*EDGE_CASE_TEXTS, generate_text(200_000, 600), "twice", "twice", "no id"]
    docs = create_documents_df(
        spark,
        [DUPLICATED_TOXIC_TEXT, *texts],
        [-1, *range(len(texts) - 3), 90, 90, None],
    )
    filtered_rows = collect_sorted_by_id(
        drop_toxic(with_conflicting_columns(docs), model)
    )
    assert [row["text"] for row in filtered_rows] == texts
    assert_conflicting_columns_preserved(filtered_rows)


def test_toxicity_job_predicts_held_out_labels_without_leakage(spark, sample, tmp_path):
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_sorted_by_id(toxicity_scores(spark, sample))
    }
    labels = read_table_rows(sample, "labels")
    scored = (rows_by_id[label["doc_id"]] | label for label in labels)
    outcomes = [(row["predicted"], row["toxic"]) for row in scored if row["held_out"]]
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in rows_by_id.values()
    )
    assert sum(predicted == actual for predicted, actual in outcomes) >= 0.93 * len(
        outcomes
    )
    assert outcomes.count((1, 1)) > outcomes.count((0, 1))

    flipped_labels = [
        label | {"toxic": label["toxic"] ^ rows_by_id[label["doc_id"]]["held_out"]}
        for label in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.Table.from_pylist(read_table_rows(sample, "documents")[::-1]),
        tmp_path / "documents.parquet",
    )
    assert collect_sorted_by_id(toxicity_scores(spark, str(tmp_path))) == list(
        rows_by_id.values()
    )
