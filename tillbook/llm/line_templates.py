"""Remove boilerplate lines using a log template parse tree (based on He et al., "Drain", 2017).

Tokens containing a digit are masked first. Each line is then routed through a fixed-depth tree, by
token count and then by each leading token. Within a leaf, tokens that occur frequently at the same
position are treated as constants, and the rest become `<*>`:

    Posted by ann in Bread on 2024-05-01   ->   Posted by <*> in <*> on <*>

Drain matches lines against a leaf's templates in arrival order. This implementation counts support per
position instead, so the result is order-independent and a skewed leaf is never collected into one task.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_distinct,
    get,
    greatest,
    isnull,
    least,
    lit,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from tillbook.llm.corpus import (
    document_key,
    normalise_whitespace,
    temp_column_name,
    stored,
    join_by_document_key,
)
from tillbook.operators.relational import join_lookup

WILDCARD = "<*>"
_TOKEN_WITH_DIGIT = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"
_TOKEN_WITHOUT_DIGIT = r"(?<!\S)[^\s0-9]++(?!\S)"
_SHAPE = ["leaf", "shape_id"]
_FIELD = ["leaf", "position", "token"]
_TEMPLATE = ["leaf", "template_id"]


@dataclass(frozen=True)
class TemplateTree:
    """Parameters for template mining.

    Lines share a template only if they match in token count, in their first `leading_tokens` tokens,
    and in at least a `similarity` fraction of all tokens. A template is recurring if it appears in at
    least `min_documents` distinct texts. Exact duplicates count once.
    """

    leading_tokens: int = 2
    similarity: float = 0.6
    min_documents: int = 5


def _route_lines_to_leaves(docs_df: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return the document `key`, `line_no`, digit-masked `shape` and `leaf` of each non-blank line."""
    lines_df = (
        docs_df.select(document_key().alias("key"), "text")
        .select("key", posexplode(split("text", "\n")).alias("line_no", "line"))
        .filter(col("line").rlike(r"\S"))
        .withColumn("line", normalise_whitespace("line"))
    )
    line, shape = col("line"), col("shape")
    # Skip masking when every token contains a digit (e.g. a table row), as no constant would be left to match on.
    should_mask = line.rlike("[0-9]") & line.rlike(_TOKEN_WITHOUT_DIGIT)
    masked_line = when(
        should_mask, regexp_replace(line, _TOKEN_WITH_DIGIT, WILDCARD)
    ).otherwise(line)
    n_tokens = octet_length(shape) - octet_length(replace(shape, lit(" "))) + 1
    leaf = xxhash64(n_tokens, substring_index(shape, " ", tree.leading_tokens))
    return lines_df.select("key", "line_no", masked_line.alias("shape")).withColumn(
        "leaf", leaf
    )


def _get_candidate_lines(docs_df: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return lines whose leaf is large enough to contain a recurring template. This filters out most prose."""
    lines_df = _route_lines_to_leaves(docs_df, tree)
    frequent_leaves_df = (
        lines_df.groupBy("leaf")
        .count()
        .filter(col("count") >= tree.min_documents)
        .select("leaf")
    )
    return stored(
        join_lookup(lines_df, frequent_leaves_df, "leaf", "left_semi").withColumn(
            "shape_id", xxhash64("shape")
        )
    )


def _render_template(constants: Column, n_tokens: Column) -> Column:
    """Build a template string from constant (`position`, `token`) pairs, with wildcards at all other positions."""
    variable_positions = array_except(
        sequence(lit(0), n_tokens - 1), constants["position"]
    )
    wildcards = transform(
        variable_positions,
        lambda pos: struct(pos.alias("position"), lit(WILDCARD).alias("token")),
    )
    constant_tokens = transform(constants, lambda field: field.dropFields("support"))
    return array_join(sort_array(concat(constant_tokens, wildcards))["token"], " ")


def _infer_templates(lines_df: DataFrame, tree: TemplateTree) -> DataFrame:
    """Infer a `template` for each distinct shape that matches other lines in enough positions."""
    shapes_df = lines_df.groupBy(*_SHAPE, "shape").agg(
        count_distinct("key.text_hash").alias("texts")
    )
    tokens_df = (
        stored(shapes_df)
        .select(*_SHAPE, "texts", split("shape", " ").alias("tokens"))
        .withColumn("length", size("tokens"))
        .select(
            *_SHAPE,
            "texts",
            "length",
            posexplode_outer("tokens").alias("position", "token")
        )
    )
    frequent_tokens_df = (
        tokens_df.groupBy(_FIELD)
        .agg(F.sum("texts").alias("support"))
        .filter(col("support") >= tree.min_documents)
    )
    candidates_df = (
        join_lookup(tokens_df, frequent_tokens_df, _FIELD)
        .groupBy(*_SHAPE, "length")
        .agg(
            sort_array(
                collect_list(struct("support", "position", "token")), asc=False
            ).alias("fields")
        )
    )

    n_tokens = col("length")
    # All lines in a leaf share their leading tokens, so those alone are not enough to form a template.
    min_constants = least(
        n_tokens,
        greatest(ceil(n_tokens * tree.similarity - 1e-9), lit(tree.leading_tokens + 1)),
    )
    # The highest-support tokens set the baseline. A frequent token with much lower support is still a variable.
    baseline_support = get("fields", (min_constants - 1).cast("int"))["support"]
    constants = F.filter(
        "fields", lambda field: 2 * field["support"] > baseline_support
    )
    return (
        candidates_df.filter(size("fields") >= min_constants)
        .withColumn("constants", constants)
        .select(*_SHAPE, _render_template(col("constants"), n_tokens).alias("template"))
        .withColumn("template_id", xxhash64("template"))
    )


def _mine_templates(
    docs_df: DataFrame, tree: TemplateTree
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all inferred templates, the lines matching them, and the recurring templates."""
    lines_df = _get_candidate_lines(docs_df, tree)
    templates_df = stored(_infer_templates(lines_df, tree))
    matched_df = stored(
        lines_df.join(templates_df, _SHAPE).select("key", "line_no", *_TEMPLATE)
    )
    counts_df = matched_df.groupBy(_TEMPLATE).agg(
        count_distinct("key.text_hash").alias("n_documents"),
        F.min("key.doc_id").alias("first_doc_id"),
    )
    return (
        templates_df,
        matched_df,
        counts_df.filter(col("n_documents") >= tree.min_documents),
    )


def find_recurring_templates(
    docs_df: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Return each `template` whose lines would be dropped, with its `n_documents` and `first_doc_id`."""
    templates_df, _, recurring_df = _mine_templates(docs_df, tree)
    template_text_df = templates_df.select(*_TEMPLATE, "template").distinct()
    return recurring_df.join(template_text_df, _TEMPLATE).select(
        "template", "n_documents", "first_doc_id"
    )


def drop_template_lines(
    docs_df: DataFrame, tree: TemplateTree = TemplateTree(), keep_first: bool = False
) -> DataFrame:
    """Remove lines matching recurring templates from `text`, listing their zero-based numbers in `dropped_lines`.

    With `keep_first`, the lowest `doc_id` containing a template keeps its matching lines, so one copy of
    a text with many near-duplicates is retained. Lines are split on line feeds and may be any length.
    Blank lines, null texts, and all rows and other columns are preserved. Rows with null or duplicate
    ids are cleaned like any other. Empty input returns an empty result.
    """
    _, matched_df, recurring_df = _mine_templates(docs_df, tree)
    boilerplate_df = join_lookup(matched_df, recurring_df, _TEMPLATE)
    if keep_first:
        boilerplate_df = boilerplate_df.filter(
            isnull("key.doc_id") | (col("key.doc_id") != col("first_doc_id"))
        )
    dropped_lines_df = stored(
        boilerplate_df.groupBy("key").agg(
            sort_array(collect_set("line_no")).alias("numbers")
        )
    )

    match_col = temp_column_name()
    lines_col = temp_column_name()
    dropped_indices = col(match_col)["numbers"]
    retained_indices = array_except(
        sequence(lit(0), size(lines_col) - 1), dropped_indices
    )
    cleaned_text = array_join(
        transform(retained_indices, lambda index: get(lines_col, index)), "\n"
    )
    return (
        join_by_document_key(docs_df, dropped_lines_df, match_col)
        .withColumn(lines_col, when(dropped_indices.isNotNull(), split("text", "\n")))
        .withColumn(
            "text", when(dropped_indices.isNull(), col("text")).otherwise(cleaned_text)
        )
        .withColumn(
            "dropped_lines", coalesce(dropped_indices, array().cast("array<int>"))
        )
        .drop(match_col, lines_col)
    )
