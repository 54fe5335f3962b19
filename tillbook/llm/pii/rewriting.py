"""Replace PII in documents with surrogates, preserving the format of each original value."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    initcap,
    left,
    length,
    lit,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
    zip_with,
)

from tillbook.llm.corpus import temp_column_name, stored, join_by_document_key
from tillbook.llm.pii.detection import (
    GROUPED_KINDS,
    find_mentions,
    mention_pattern,
    split_mentions,
)
from tillbook.llm.pii.surrogates import (
    ENTITY_KEY,
    assign_surrogates,
    derive_key_from_entities,
)

_REPLACEMENTS_TYPE = "array<struct<kind: string, surrogate: string>>"


def _match_original_format(value: Column, surrogate: Column, kind: Column) -> Column:
    """Apply the original value's grouping, punctuation and case to the surrogate."""

    def count_alphanumeric(text: Column) -> Column:
        return length(regexp_replace(text, "[^A-Za-z0-9]", ""))

    def replace_character(character: Column, index: Column) -> Column:
        replacement = substr(
            surrogate, count_alphanumeric(left(value, index + 1)), lit(1)
        )
        return when(character.rlike("[A-Za-z0-9]"), replacement).otherwise(character)

    def match_case(character: Column, index: Column) -> Column:
        return when(
            substr(value, index + 1, lit(1)).rlike(r"\p{Lu}"), upper(character)
        ).otherwise(character)

    extra_characters = substr(surrogate, count_alphanumeric(value) + 1)
    regrouped = array_append(
        transform(split(value, ""), replace_character), extra_characters
    )
    characters = when(kind.isin(GROUPED_KINDS), regrouped).otherwise(
        split(surrogate, "")
    )
    return (
        when(kind.isNull(), value)
        .when(kind == "secret", surrogate)
        .when(
            kind == "name",
            when(value == upper(value), upper(surrogate)).otherwise(initcap(surrogate)),
        )
        .otherwise(array_join(transform(characters, match_case), ""))
    )


def _collect_ordered(order_by: str, item: Column) -> Column:
    return sort_array(collect_list(struct(order_by, item.alias("item"))))["item"]


def _group_replacements_by_document(
    values: DataFrame, surrogates: DataFrame
) -> DataFrame:
    """Aggregate `known_names`, rewritten `mentions` and `replacements` per document `key`, in text order."""
    kind = col("kind")
    surrogate = col("surrogate")
    return (
        values.join(surrogates, ENTITY_KEY, "left")
        .withColumn("surrogate", _match_original_format(col("value"), surrogate, kind))
        .repartition("key")
        .groupBy("key", "mention_no")
        .agg(
            F.max("known_names").alias("known_names"),
            array_join(
                _collect_ordered("value_no", concat("lead", surrogate)), ""
            ).alias("mention"),
            array_compact(
                _collect_ordered(
                    "value_no", when(kind.isNotNull(), struct(kind, surrogate))
                )
            ).alias("replacements"),
        )
        .groupBy("key")
        .agg(
            F.max("known_names").alias("known_names"),
            _collect_ordered("mention_no", col("mention")).alias("mentions"),
            flatten(_collect_ordered("mention_no", col("replacements"))).alias(
                "replacements"
            ),
        )
    )


def replace_personal_data(docs: DataFrame, key: str | None = None) -> DataFrame:
    """Replace names, contact details, account numbers, network addresses and secrets in `text` with surrogates.

    Each entity maps to one unique surrogate across the corpus, regardless of formatting, and no
    surrogate equals a detected value. The `replacements` column lists the `kind` and `surrogate` of
    each replacement in text order. Names in Latin, Cyrillic and Greek script are supported.

    Pass a secret `key` to keep surrogates stable across corpora, except where collisions occur. By default,
    the key is derived from all detected entities and is hard to guess only if there are many of them.

    Null texts and texts with no detected PII are unchanged. All rows are preserved, including those with
    null or duplicate IDs, which are processed normally. Other columns are preserved, and empty input
    returns an empty DataFrame.
    """
    values = stored(split_mentions(find_mentions(docs).distinct()))
    entities = stored(
        values.dropna(subset="kind")
        .groupBy(ENTITY_KEY)
        .agg(F.max("gender").alias("gender"))
    )
    surrogates = assign_surrogates(
        entities, derive_key_from_entities(entities) if key is None else key
    )

    findings_column = temp_column_name()
    findings = col(findings_column)
    segments = split("text", mention_pattern(findings["known_names"]))
    rewritten = array_join(
        zip_with(
            segments,
            findings["mentions"],
            lambda segment, mention: concat_ws("", segment, mention),
        ),
        "",
    )
    return (
        join_by_document_key(
            docs,
            stored(_group_replacements_by_document(values, surrogates)),
            findings_column,
        )
        .withColumn("text", when(findings.isNull(), col("text")).otherwise(rewritten))
        .withColumn(
            "replacements",
            coalesce(findings["replacements"], array().cast(_REPLACEMENTS_TYPE)),
        )
        .drop(findings_column)
    )
