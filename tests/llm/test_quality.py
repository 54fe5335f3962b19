"""Test quality statistics against a brute-force reference, and predictions against held-out labels."""

import zlib
from collections import Counter

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import read_table_rows
from tillbook.llm.jobs import quality_verdicts
from tillbook.llm.quality import fit_quality, score_quality


def reference_quality_counts(text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def test_edge_case_counts_are_exact_and_only_rules_apply_without_labels(spark):
    at_threshold, above_threshold = (
        f"a b c d e {generate_text(num_filler_words, 1)} a b c d e"
        for num_filler_words in (40, 39)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        at_threshold,
        above_threshold,
        "a a a a a a",
        "x\n\n \nx\nx \nx\n",
        "<#*$%&|>",
        generate_text(200_000, 2),
    ]
    texts += [generate_text(10, 3), generate_text(10, 3), generate_text(9, 4)]
    docs = with_conflicting_columns(
        create_documents_df(spark, texts, [*range(len(texts) - 3), 90, 90, None])
    )
    labels_df = spark.createDataFrame(
        [(None, 0), (1, None), (12345, 0)], "doc_id bigint, quality int"
    )

    rows = collect_sorted_by_id(
        score_quality(docs.withColumn("kept", docs.text), fit_quality(docs, labels_df))
    )

    assert len(rows) == len(texts)
    for row, text in zip(rows, texts):
        assert row.items() >= reference_quality_counts(text).items()
        assert (row["kept"], row["text"]) == (not row["base_failed"], text)
    assert_conflicting_columns_preserved(rows)


def test_job_matches_reference_counts_and_held_out_labels(spark, sample):
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_sorted_by_id(quality_verdicts(spark, sample))
    }
    for document in read_table_rows(sample, "documents"):
        assert (
            rows_by_id[document["doc_id"]].items()
            >= reference_quality_counts(document["text"]).items()
        )

    held_out_labels = (
        label
        for label in read_table_rows(sample, "labels")
        if zlib.crc32(b"%d" % label["doc_id"]) % 5 == 0
    )
    labelled_rows = (rows_by_id[label["doc_id"]] | label for label in held_out_labels)
    predictions_and_labels = [
        (row["kept"], row["quality"]) for row in labelled_rows if not row["base_failed"]
    ]
    assert (False, 0) in predictions_and_labels
    assert sum(
        prediction == label for prediction, label in predictions_and_labels
    ) >= 0.97 * len(predictions_and_labels)
