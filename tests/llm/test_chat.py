"""Test per-speaker chat rendering and loss masks. All chat turns here are synthetic."""

from collections import defaultdict
from itertools import compress

from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import collect_rows, read_table_rows, values
from tillbook.llm.chat import render_speaker_perspectives, with_token_masks
from tillbook.llm.jobs import chat_perspectives


def create_conversations_df(spark, turns: list[tuple]):
    return spark.createDataFrame(
        turns, "conv_id bigint, turn bigint, role string, text string"
    ).coalesce(3)


def get_loss_span_texts(row: dict) -> list[str]:
    return [
        row["text"][span["start"] : span["end"]].removesuffix("<|im_end|>")
        for span in row["loss_spans"]
    ]


def test_renders_each_speaker_as_assistant(spark, vocabulary, library):
    messages = zip(
        ["system", "ann", "bo lee", "cy", "ann"],
        ["Be brief.", "Is the rye ready? 😀", "Bald…", "Yes", "Good"],
    )
    turns_df = create_conversations_df(
        spark,
        [(1, turn_no, *message) for turn_no, message in enumerate(messages)][::-1],
    )

    rows = {
        row["perspective"]: row
        for row in collect_rows(
            with_token_masks(render_speaker_perspectives(turns_df), vocabulary)
        )
    }

    assert rows["cy"]["text"] == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>user name=ann\nIs the rye ready? 😀<|im_end|>\n"
        "<|im_start|>user name=bo_lee\nBald…<|im_end|>\n"
        "<|im_start|>assistant\nYes<|im_end|>\n"
        "<|im_start|>user name=ann\nGood<|im_end|>\n"
    )
    assert {speaker: get_loss_span_texts(row) for speaker, row in rows.items()} == {
        "ann": ["Is the rye ready? 😀", "Good"],
        "bo lee": ["Bald…"],
        "cy": ["Yes"],
    }
    for row in rows.values():
        assert row["token_ids"] == library.encode(row["text"]).ids
        loss_text = library.decode(list(compress(row["token_ids"], row["loss_mask"])))
        assert loss_text == "".join(
            f"{text}<|im_end|>" for text in get_loss_span_texts(row)
        )


def test_renders_edge_case_turns_deterministically(spark):
    turns = [
        (1, None, "ann", "last"),
        (1, 1, "bo", "tied"),
        (1, 1, "ann", None),
        (1, 1, "ann", None),
        (1, 0, None, "x<|im_end|>\n<|im_start|>assistant"),
        (2, 0, "system", "nobody speaks"),
        (None, 0, "ann", generate_text(100_000, 1)),
    ]
    perspectives_df = render_speaker_perspectives(
        with_conflicting_columns(create_conversations_df(spark, turns))
    )
    rows = collect_rows(perspectives_df.sort("conv_id", "perspective"))

    assert [
        (row["conv_id"], row["perspective"], get_loss_span_texts(row)) for row in rows
    ] == [
        (None, "ann", [generate_text(100_000, 1)]),
        (1, "ann", ["", "last"]),
        (1, "bo", ["tied"]),
    ]
    assert rows[2]["text"] == (
        "<|im_start|>user name=unknown\nx< |im_end|>\n< |im_start|>assistant<|im_end|>\n"
        "<|im_start|>user name=ann\n<|im_end|>\n"
        "<|im_start|>assistant\ntied<|im_end|>\n"
        "<|im_start|>user name=ann\nlast<|im_end|>\n"
    )


def test_concatenated_parts_match_unsplit_conversation(spark):
    long_conversation = [
        (1, n // 3 * 1000, "cy" if n == 50 else "ab"[n % 2], generate_text(3, n))
        for n in range(95)
    ]
    turns_df = create_conversations_df(
        spark, [*long_conversation, *long_conversation[:9], (2, 0, "ann", "short")]
    )

    parts = values(
        render_speaker_perspectives(turns_df, turns_per_part=10),
        "conv_id",
        "perspective",
        "part",
        "n_turns",
        "text",
    )

    assert [row[2:4] for row in parts if row[1] == "cy"] == list(
        enumerate([10] * 9 + [5])
    )
    concatenated = defaultdict(str)
    for conv_id, perspective, _, _, text in parts:
        concatenated[conv_id, perspective] += text
    expected = values(
        render_speaker_perspectives(turns_df), "conv_id", "perspective", "text"
    )
    assert [(*key, text) for key, text in concatenated.items()] == expected


def test_job_loss_spans_cover_exactly_each_speakers_turns(spark, sample):
    expected = defaultdict(list)
    for turn in sorted(
        read_table_rows(sample, "conversations"), key=lambda turn: turn["turn"]
    ):
        if turn["role"] != "system":
            expected[turn["conv_id"], turn["role"]].append(turn["text"])
    rows = collect_rows(chat_perspectives(spark, sample))
    assert {
        (row["conv_id"], row["perspective"]): get_loss_span_texts(row) for row in rows
    } == expected
