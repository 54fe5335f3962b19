"""Tests for repeated passage removal against brute-force and SQL references."""

import random
from collections import Counter
from itertools import groupby

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_rows
from tillbook.llm.jobs import repeated_passages
from tillbook.llm.jobs_sql import WORDS_KEPT_AFTER_PASSAGE_REMOVAL
from tillbook.llm.substrings import remove_repeated_passages


def assert_matches_brute_force(
    docs, texts: list, window_words: int, block_bytes: int
) -> list[dict]:
    def extract_ngrams(text: str | None) -> list[str]:
        words = split_words(text)
        return [
            " ".join(words[start : start + window_words])
            for start in range(len(words) - window_words + 1)
        ]

    ngram_counts = Counter(ngram for text in texts for ngram in extract_ngrams(text))
    rows = collect_rows(
        remove_repeated_passages(
            docs.withColumn("original", docs.text), window_words, block_bytes
        )
    )
    assert Counter(row["original"] for row in rows) == Counter(texts)
    for row in rows:
        words = split_words(row["original"])
        starts = (
            i
            for i, ngram in enumerate(extract_ngrams(row["original"]))
            if ngram_counts[ngram] > 1
        )
        removed_indices = {
            start + offset for start in starts for offset in range(window_words)
        }
        spans = (
            list(span)
            for is_removed, span in groupby(
                range(len(words)), removed_indices.__contains__
            )
            if is_removed
        )
        assert split_words(row["text"]) == [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        assert row["removed_spans"] == [
            {"start": span[0], "end": span[-1] + 1} for span in spans
        ]
        assert (row["n_words"], row["n_removed"]) == (len(words), len(removed_indices))
    return rows


def test_removes_all_occurrences_and_preserves_surrounding_whitespace(spark):
    texts = [
        "Intro:\n\nmix  the\tdough well\nOutro",
        "mix the dough well",
        "Mix the dough, well",
    ]
    rows = collect_sorted_by_id(
        remove_repeated_passages(create_documents_df(spark, texts), window_words=3)
    )
    assert [row["text"] for row in rows] == ["Intro:\n\n\nOutro", "", texts[2]]


@pytest.mark.parametrize("block_bytes", [200, 2**22])
def test_small_vocabulary_texts_match_brute_force(spark, block_bytes):
    rng = random.Random(block_bytes)
    texts = [
        " ".join(rng.choices(["a", "b", "é", "ab"], k=rng.randint(0, 40)))
        for _ in range(120)
    ]
    assert_matches_brute_force(create_documents_df(spark, texts), texts, 6, block_bytes)


def test_edge_case_rows_match_brute_force(spark):
    shared = generate_text(35, 1)
    too_short = generate_text(34, 2)
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(150_000, 3)} {shared}",
        f"{shared} end",
        f"a {too_short} b",
        f"c {too_short} d",
        "la " * 36,
    ]
    ids = [*range(len(texts)), 50, 50, 50, None, None]
    texts += [
        generate_text(40, 4),
        generate_text(40, 4),
        generate_text(40, 5),
        generate_text(40, 6),
        f"{generate_text(9, 7)} {shared}",
    ]
    rows = assert_matches_brute_force(
        with_conflicting_columns(create_documents_df(spark, texts, ids)),
        texts,
        35,
        1000,
    )
    assert_conflicting_columns_preserved(rows)


def test_repeated_passages_job_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.register(
            "documents", pq.read_table(data_dir / "sf0.001/documents.parquet")
        )
        expected = pa.table(
            connection.sql(WORDS_KEPT_AFTER_PASSAGE_REMOVAL)
        ).to_pylist()
    assert any(row["n_removed"] for row in expected)
    assert_same_rows(repeated_passages(spark, str(data_dir / "sf0.001")), expected)
