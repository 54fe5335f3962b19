"""Test BPE encoding and decoding against the `tokenizers` library."""

import os
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    collect_column,
    create_documents_df,
    generate_text,
)
from tests.support import read_table_rows
from tillbook.llm.bpe import Vocabulary, decode, encode
from tillbook.llm.jobs import token_round_trip
from tillbook.llm.texts import TextBatch

TRICKY_PIECES = [
    *"'stdm .\n\t1a!é漢\xa0\x1c",
    "'re",
    "'ve",
    "'ll",
    "  ",
    "\r\n",
    "<|endoftext|>",
    "<|end",
    "oftext|>",
]
TRICKY_TEXTS = st.lists(st.sampled_from(TRICKY_PIECES), max_size=12).map("".join)


def encode_texts(vocabulary: Vocabulary, texts: list) -> list[list[int]]:
    ids, offsets = vocabulary.encode(TextBatch(pa.array(texts, pa.string())))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


def reference_encode(tokenizer, texts: list) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(TRICKY_TEXTS | st.text(max_size=20), max_size=6))
def test_batch_encoding_matches_reference(vocabulary, library, texts):
    assert encode_texts(vocabulary, texts) == reference_encode(library, texts)


def test_long_runs_without_split_points_match_reference(vocabulary, library):
    texts = [
        "a" * 100_001,
        " " * 30_000 + "b",
        generate_text(5000, 1).replace(" ", ""),
        "=-" * 20_000,
        "漢字" * 10_000,
    ]
    assert encode_texts(vocabulary, texts) == reference_encode(library, texts)


def test_forced_splits_align_with_reference_token_boundaries(vocabulary, library):
    text = "Überschüsse漢字かな漢字 " + generate_text(300, 2)
    split_offsets = np.flatnonzero(
        vocabulary.forced_cuts(np.frombuffer(text.encode(), np.uint8))
    )
    _, token_offsets = vocabulary.spell(np.array(reference_encode(library, [text])[0]))
    assert len(split_offsets) > len(text.split()) + 1
    assert set(split_offsets) <= set(token_offsets)


def test_round_trips_edge_case_and_long_texts(spark, vocabulary, library):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(200_000, 3),
        "a<|endoftext|>b",
    ]
    encoded_df = create_documents_df(spark, texts).withColumn(
        "ids", encode("text", vocabulary)
    )
    rows = collect_sorted_by_id(
        encoded_df.withColumn("text", decode("ids", vocabulary))
    )
    assert [row["ids"] for row in rows] == reference_encode(library, texts)
    assert [row["text"] for row in rows] == [text or "" for text in texts]


def test_decoding_invalid_sequences_and_unknown_ids_matches_reference(
    spark, vocabulary, library
):
    sequences = [
        reference_encode(library, ["😀"])[0][:1],
        [64, 999_999, 65],
        list(range(100, 256)),
        [],
    ]
    ids_df = spark.createDataFrame(
        list(enumerate([*sequences, None, [64, None, -1]])),
        "doc_id int, ids array<int>",
    )
    decoded = collect_column(
        ids_df.withColumn("text", decode("ids", vocabulary)), "text"
    )
    assert decoded == [
        *(library.decode(ids, skip_special_tokens=False) for ids in sequences),
        "",
        "a",
    ]


def test_encodes_invalid_utf8_as_replacement_characters(spark, vocabulary, library):
    invalid_df = spark.sql("SELECT 0 AS doc_id, CAST(X'61FF62' AS string) AS text")
    assert collect_column(
        invalid_df.withColumn("text", encode("text", vocabulary)), "text"
    ) == reference_encode(library, ["a\ufffdb"])


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="only byte-level"):
        Vocabulary.load(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def test_job_digests_match_reference(spark, sample, library):
    texts = [
        row["text"]
        for row in sorted(
            read_table_rows(sample, "documents"), key=lambda row: row["doc_id"]
        )
    ]
    assert [
        tuple(row.values())[1:]
        for row in collect_sorted_by_id(token_round_trip(spark, sample))
    ] == [
        (
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for text, ids in zip(texts, reference_encode(library, texts))
    ]
