"""Test the pipeline end to end on a small synthetic corpus, and all jobs on empty tables."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_sorted_by_id,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows, values
from tillbook.llm import jobs
from tillbook.llm.corpus import read_table, stored

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "n_chars": pa.int64(),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "conversations": {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    },
}


def write_corpus(corpus_dir, **tables: list[dict]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), pa.schema(schema)),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, library):
    texts = {
        doc_id: f"{generate_text(40, doc_id)}\nPage {doc_id} of 99"
        for doc_id in range(60)
    }
    texts |= {
        doc_id: f"{generate_text(30, doc_id)} you stupid idiot"
        for doc_id in range(60, 80)
    }
    labels = [{"doc_id": doc_id, "toxic": int(doc_id >= 60)} for doc_id in texts]
    texts |= {
        80: f"{generate_text(40, 7)}\nPage 1 of 2",
        81: f"{generate_text(40, 81)} jo@example.com",
    }
    texts |= dict(enumerate(EDGE_CASE_TEXTS, 90))
    input_rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in [*texts.items(), (81, texts[81]), (None, "no id")]
    ]
    source_dir = write_corpus(tmp_path, documents=input_rows, labels=labels)

    docs = input_df = with_conflicting_columns(
        read_table(spark, source_dir, "documents")
    )
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, source_dir))
        assert docs.dtypes == input_df.dtypes
        assert_conflicting_columns_preserved(output_rows := collect_sorted_by_id(docs))
        stage_outputs[name] = {row["doc_id"]: row["text"] for row in output_rows}

    assert set(texts) - set(stage_outputs["toxicity"]) == set(range(60, 80))
    assert [stage_outputs["line_dedup"][doc_id] for doc_id in (0, 7, 80, 90)] == [
        texts[0],
        generate_text(40, 7),
        generate_text(40, 7),
        None,
    ]
    assert set(stage_outputs["line_dedup"]) - set(stage_outputs["near_dedup"]) == {
        80,
        91,
        92,
    }
    assert [
        doc_id
        for doc_id, text in stage_outputs["pii"].items()
        if text != stage_outputs["near_dedup"][doc_id]
    ] == [81]
    assert len(output_rows) == len(stage_outputs["pii"]) and all(
        row["n_chars"] == (row["text"] and len(row["text"])) for row in output_rows
    )

    packed_ids = dict.fromkeys(stage_outputs["pii"], b"")
    for doc_id, _, ids in values(
        corpus_pipeline.run(spark, source_dir), "doc_id", "start", "ids"
    ):
        packed_ids[doc_id] += ids
    assert {
        doc_id: library.decode(np.frombuffer(ids, "<u4")[:-1].tolist())
        for doc_id, ids in packed_ids.items()
    } == {doc_id: text or "" for doc_id, text in stage_outputs["pii"].items()}


@pytest.mark.parametrize(
    "job",
    [
        jobs.token_round_trip,
        jobs.quality_verdicts,
        jobs.chat_perspectives,
        jobs.toxicity_scores,
        jobs.simhash_components,
        jobs.packed_sequences,
        jobs.repeated_passages,
        jobs.texts_without_boilerplate,
        jobs.texts_with_surrogates,
        corpus_pipeline.run,
    ],
)
def test_empty_input_produces_empty_output(spark, tmp_path, job):
    assert collect_rows(job(spark, write_corpus(tmp_path))) == []
