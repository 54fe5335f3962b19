"""Test power-of-two chunking: lossless round trips and contiguous sequence IDs ordered by bucket."""

import zlib
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows, session_settings, read_table_rows, values
from tillbook.llm.jobs import packed_sequences
from tillbook.llm.packing import (
    decompose,
    bucket_by_length,
    compute_chunk_lengths,
    write_buckets,
)


def test_chunk_lengths_follow_binary_decomposition():
    lengths, doc_indices = compute_chunk_lengths(np.array([5000, 1, 2048, 7]), 2048)
    assert lengths.tolist() == [2048, 2048, 512, 256, 128, 8, 1, 2048, 4, 2, 1]
    assert doc_indices.tolist() == [0] * 6 + [1, 2, 3, 3, 3]


def test_chunks_reconstruct_document_token_ids(spark, vocabulary, library):
    texts = [*EDGE_CASE_TEXTS, generate_text(30_000, 1)]
    chunks_df = decompose(
        with_conflicting_columns(create_documents_df(spark, texts)),
        vocabulary,
        end_id=1,
        max_length=64,
    )
    reconstructed = defaultdict(list)
    for doc_id, start, length, doc_tokens, ids in values(
        chunks_df, "doc_id", "start", "length", "doc_tokens", "ids"
    ):
        assert (
            start == len(reconstructed[doc_id, doc_tokens])
            and length.bit_count() == 1
            and len(ids) == 4 * length <= 256
        )
        reconstructed[doc_id, doc_tokens] += np.frombuffer(ids, "<u4").tolist()
    expected_ids = [
        [*library.encode(text or "", add_special_tokens=False).ids, 1] for text in texts
    ]
    assert reconstructed == {
        (doc_id, len(ids)): ids for doc_id, ids in enumerate(expected_ids)
    }


def test_sequence_ids_follow_bucket_order_regardless_of_partitioning(
    spark, vocabulary, tmp_path
):
    texts = [generate_text(num_words, num_words) for num_words in range(40)] + [
        "twice",
        "twice",
        "no id",
        "no id either",
    ]
    docs = create_documents_df(spark, texts, [*range(40), 7, 7, None, None])
    sequences_df = bucket_by_length(decompose(docs, vocabulary, 1))
    rows = values(
        sequences_df, "sequence_id", "length", "bucket", "offset", "doc_id", "start"
    )

    assert [row[0] for row in rows] == list(range(len(rows)))
    assert [row[1] for row in rows] == sorted(2 ** row[2] for row in rows)
    assert {row[3] for row in rows} == {0}
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        repartitioned_df = bucket_by_length(
            decompose(docs.repartition(5), vocabulary, 1)
        )
        assert (
            values(
                repartitioned_df,
                "sequence_id",
                "length",
                "bucket",
                "offset",
                "doc_id",
                "start",
            )
            == rows
        )

    write_buckets(sequences_df, str(tmp_path / "out"))
    assert {partition_dir.name for partition_dir in tmp_path.glob("out/bucket=*")} == {
        f"bucket={row[2]}" for row in rows
    }


def test_max_length_must_be_power_of_two(spark, vocabulary):
    with pytest.raises(ValueError, match="power of two"):
        decompose(create_documents_df(spark, []), vocabulary, 1, max_length=1000)


def test_job_reports_checksum_for_each_chunk(spark, sample, library):
    token_ids_by_doc = {
        row["doc_id"]: np.array(
            [*library.encode(row["text"], add_special_tokens=False).ids, 1], "<u4"
        )
        for row in read_table_rows(sample, "documents")
    }
    chunks = collect_rows(packed_sequences(spark, sample))
    for chunk in chunks:
        ids = token_ids_by_doc[chunk["doc_id"]]
        assert chunk["ids_crc32"] == zlib.crc32(
            ids[chunk["start"] :][: chunk["length"]]
        )
        assert chunk["doc_tokens"] == len(ids) and chunk["length"] <= 2048
    assert sum(chunk["length"] for chunk in chunks) == sum(
        map(len, token_ids_by_doc.values())
    )
