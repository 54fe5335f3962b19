"""Build chat training examples from multi-party conversations, one per speaker perspective.

Each conversation is rendered once per participant. That speaker's turns take the assistant role and
contribute to the loss; every other participant appears as a named user:

    <|im_start|>user name=ann
    Is the rye ready?<|im_end|>
    <|im_start|>assistant
    In ten minutes.<|im_end|>
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    floor,
    isnull,
    length,
    lit,
    regexp_replace,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tillbook.llm.bpe import Vocabulary
from tillbook.llm.corpus import stored, with_struct_fields
from tillbook.llm.tasks import map_text_batches, sanitise_text
from tillbook.llm.texts import (
    TextBatch,
    to_list_array,
    to_struct_array,
    interval_mask,
    get_list_offsets,
    get_parent_indices,
)
from tillbook.operators.relational import partition_by_range, join_lookup

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
SYSTEM = "system"

_TURN_ORDER = ["unnumbered", "turn", "speaker", "text"]
_EMPTY_SPAN_ACCUMULATOR = "named_struct('length', 0L, 'spans', CAST(array() AS array<struct<start: bigint, end: bigint>>))"


def _escape_chat_markers(text: Column) -> Column:
    """Escape anything resembling a chat marker, so that message text cannot inject or terminate a turn."""
    return regexp_replace(text, r"<\|(?=\w+\|>)", "< |")


def _is_participant(speaker: Column) -> Column:
    return speaker != SYSTEM


def _group_turns(turns_df: DataFrame) -> DataFrame:
    return turns_df.groupBy("conversation", "part").agg(
        sort_array(collect_set(struct(*_TURN_ORDER))).alias("turns")
    )


def _build_single_part_views(turns_df: DataFrame) -> DataFrame:
    """Return one row per participant for conversations that fit in a single part."""
    participants = array_distinct(F.filter(col("turns.speaker"), _is_participant))
    grouped_df = _group_turns(turns_df.withColumn("part", lit(0).cast("bigint")))
    return grouped_df.withColumn("perspective", explode(participants))


def _build_multipart_views(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Return one row per participant and part. Turns are numbered per range partition to avoid a single-task bottleneck."""
    partition_cols = ["conversation", "stretch"]
    partitioned_df = partition_by_range(
        turns_df.distinct(), ["conversation", *_TURN_ORDER]
    )
    partition_offset = F.sum("count").over(
        Window.partitionBy("conversation").orderBy("stretch")
    ) - col("count")
    offsets_df = (
        partitioned_df.groupBy(partition_cols)
        .count()
        .select(*partition_cols, partition_offset.alias("earlier"))
    )
    turn_index = (
        col("earlier")
        + row_number().over(Window.partitionBy(*partition_cols).orderBy(*_TURN_ORDER))
        - 1
    )
    parts_df = _group_turns(
        partitioned_df.join(offsets_df, partition_cols).withColumn(
            "part", floor(turn_index / turns_per_part)
        )
    )
    speakers_df = partitioned_df.select(
        "conversation", col("speaker").alias("perspective")
    ).distinct()
    return join_lookup(
        parts_df.hint("rebalance"),
        speakers_df.filter(_is_participant(col("perspective"))),
        "conversation",
    )


def _format_message(turn: Column) -> Column:
    """Format a turn as a struct of `header`, `body` and `own`, which is true if its speaker is `perspective`."""
    speaker = turn["speaker"]
    is_assistant = speaker.eqNullSafe(col("perspective"))
    name = regexp_replace(
        _escape_chat_markers(coalesce(speaker, lit("unknown"))), r"(?U)\s", "_"
    )
    role = (
        when(is_assistant, "assistant")
        .when(speaker == SYSTEM, SYSTEM)
        .otherwise(concat(lit("user name="), name))
    )
    header = concat(lit(TURN_START), role, lit("\n"))
    body = concat(_escape_chat_markers(turn["text"]), lit(TURN_END))
    return struct(header.alias("header"), body.alias("body"), is_assistant.alias("own"))


def _add_span(acc: Column, message: Column) -> Column:
    start = acc["length"] + length(message["header"])
    end = start + length(message["body"])
    updated_spans = array_append(
        acc["spans"], struct(start.alias("start"), end.alias("end"))
    )
    return struct(
        (end + 1).alias("length"),
        when(message["own"], updated_spans).otherwise(acc["spans"]).alias("spans"),
    )


def render_speaker_perspectives(
    conversations_df: DataFrame, speaker: str = "role", turns_per_part: int = 1024
) -> DataFrame:
    """Render each conversation (`conv_id`, `turn`, `speaker`, `text`) from each participant's perspective.

    Returns `conv_id`, `perspective`, `part`, `n_turns`, `text` and `loss_spans`: the half-open code point
    intervals covering the participant's own turns, including their end markers. Conversations longer than
    `turns_per_part` turns are split into zero-indexed parts whose texts concatenate to the full conversation.

    `system` turns keep their role, and turns with a null speaker are attributed to the user `unknown`.
    Neither counts as a participant, so a conversation with only these turns produces no rows. Duplicate
    rows are dropped. Ties on `turn` are broken by speaker and text, and null turn numbers sort last. Null
    text is treated as empty, and rows with a null `conv_id` form one conversation. Other columns are
    ignored, and empty input returns an empty result.
    """
    turns_df = conversations_df.select(
        struct("conv_id").alias("conversation"),
        isnull("turn").alias("unnumbered"),
        "turn",
        col(speaker).cast("string").alias("speaker"),
        sanitise_text(),
    )
    oversized_df = stored(
        turns_df.groupBy("conversation")
        .count()
        .filter(col("count") > turns_per_part)
        .drop("count")
    )
    views_df = _build_single_part_views(
        turns_df.join(oversized_df, "conversation", "left_anti")
    )
    if not oversized_df.isEmpty():
        views_df = views_df.unionByName(
            _build_multipart_views(
                turns_df.join(oversized_df, "conversation", "left_semi"), turns_per_part
            )
        )

    rendered_messages = transform(
        "messages",
        lambda message: concat(message["header"], message["body"], lit("\n")),
    )
    return views_df.withColumn("messages", transform("turns", _format_message)).select(
        "conversation.conv_id",
        "perspective",
        "part",
        size("messages").alias("n_turns"),
        array_join(rendered_messages, "").alias("text"),
        aggregate("messages", expr(_EMPTY_SPAN_ACCUMULATOR), _add_span)["spans"].alias(
            "loss_spans"
        ),
    )


def with_token_masks(examples_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `token_ids` for each rendered `text`, and a `loss_mask` that is true for tokens overlapping a loss span."""

    def encode_with_mask(texts: TextBatch, spans: pa.Array) -> pa.Array:
        ids, bounds = vocabulary.encode(texts)
        _, token_offsets = vocabulary.spell(ids)
        code_point_offsets = np.append(texts.code_points()[1], len(texts.data))
        text_starts = np.searchsorted(code_point_offsets, texts.bounds)[
            get_parent_indices(get_list_offsets(spans))
        ]
        byte_starts, byte_ends = (
            code_point_offsets[text_starts + endpoints.to_numpy()]
            for endpoints in spans.flatten().flatten()
        )
        token_starts = np.searchsorted(token_offsets, byte_starts, side="right") - 1
        token_ends = np.searchsorted(token_offsets, byte_ends)
        return to_struct_array(
            token_ids=to_list_array(ids, bounds),
            loss_mask=to_list_array(
                interval_mask(token_starts, token_ends, len(ids)), bounds
            ),
        )

    schema = "token_ids array<int>, loss_mask array<boolean>"
    return with_struct_fields(
        examples_df, map_text_batches(encode_with_mask, schema, "text", "loss_spans")
    )
