"""Test line template mining on synthetic pages and against a pure-Python reference implementation."""

import math
import re
from collections import Counter, defaultdict

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_sorted_by_id,
    collect_column,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import read_table_rows, values
from tillbook.llm.jobs import texts_without_boilerplate
from tillbook.llm.line_templates import drop_template_lines, find_recurring_templates


def shape_of(line: str) -> tuple[str, ...]:
    masked_tokens = tuple(
        "<*>" if re.search("[0-9]", token) else token for token in split_words(line)
    )
    return (
        tuple(split_words(line))
        if all(re.search("[0-9]", token) for token in split_words(line))
        else masked_tokens
    )


def reference_remove_boilerplate(texts: list[str]) -> list[str]:
    texts_by_shape = defaultdict(set)
    shapes_by_leaf = defaultdict(list)
    recurring_shapes = set()
    for text in texts:
        for shape in filter(None, map(shape_of, text.split("\n"))):
            texts_by_shape[shape].add(text)
    for shape in texts_by_shape:
        shapes_by_leaf[len(shape), shape[:2]].append(shape)

    for (length, _), shapes in shapes_by_leaf.items():
        support = Counter(
            field
            for shape in shapes
            for _ in texts_by_shape[shape]
            for field in enumerate(shape)
        )
        min_constants = min(length, max(math.ceil(length * 3 / 5), 3))
        shapes_by_template = defaultdict(list)
        for shape in shapes:
            baseline_support = sorted(map(support.get, enumerate(shape)))[
                -min_constants
            ]
            if baseline_support >= 5:
                constants = (
                    field
                    for field in enumerate(shape)
                    if support[field] >= 5 and 2 * support[field] > baseline_support
                )
                shapes_by_template[tuple(constants)].append(shape)
        for template_shapes in shapes_by_template.values():
            if len(set().union(*map(texts_by_shape.get, template_shapes))) >= 5:
                recurring_shapes.update(template_shapes)
    return [
        "\n".join(
            line for line in text.split("\n") if shape_of(line) not in recurring_shapes
        )
        for text in texts
    ]


def page(page_no: int) -> str:
    section = ["Bread", "Cakes", "Pies"][page_no % 3]
    byline = f"Posted by {generate_text(1, page_no)} in {section} on 2024-05-{page_no} at noon"
    return f"{byline}\n\n{generate_text(30, page_no)}\n  All rights\treserved. "


def test_generalises_variable_fields_and_preserves_prose(spark):
    rare_texts = [
        f"Seen in four texts only\n{n} {n + 1}\nIt is {generate_text(1, n)}"
        for n in range(4)
    ]
    dissimilar_texts = [
        f"{n} 7\nIt is {generate_text(1, n)}\nPosted by {generate_text(7, n)}"
        for n in range(50, 60)
    ]
    duplicate_texts = [generate_text(20, 70)] * 9
    docs = create_documents_df(
        spark, [*map(page, range(24)), *rare_texts, *dissimilar_texts, *duplicate_texts]
    )

    assert values(
        find_recurring_templates(docs), "template", "n_documents", "first_doc_id"
    ) == [
        ("All rights reserved.", 24, 0),
        ("Posted by <*> in <*> on <*> at noon", 24, 0),
    ]
    cleaned_rows = collect_sorted_by_id(drop_template_lines(docs))
    assert [row["text"] for row in cleaned_rows] == [
        *(f"\n{generate_text(30, n)}" for n in range(24)),
        *rare_texts,
        *dissimilar_texts,
        *duplicate_texts,
    ]
    assert (cleaned_rows[0]["dropped_lines"], cleaned_rows[-1]["dropped_lines"]) == (
        [0, 3],
        [],
    )


def test_keep_first_preserves_lines_in_first_document(spark):
    docs = create_documents_df(spark, list(map(page, range(6))), [3, 4, 5, 6, 7, None])
    cleaned_texts = collect_column(drop_template_lines(docs, keep_first=True), "text")
    assert cleaned_texts == [
        page(0),
        *(f"\n{generate_text(30, n)}" for n in range(1, 6)),
    ]


def test_removes_template_lines_from_edge_case_rows(spark):
    long_line = generate_text(20_000, 1)
    texts = [
        *EDGE_CASE_TEXTS,
        "Read more\n" * 50_000 + "end",
        *(f"{long_line}\nRead more\n{generate_text(3, n)}" for n in range(5)),
    ]
    doc_ids = [*range(len(texts)), 50, 50, 50, None]
    texts += ["Read more\na", "Read more\na", "b\nRead more", "Read more"]

    rows = collect_sorted_by_id(
        drop_template_lines(
            with_conflicting_columns(create_documents_df(spark, texts, doc_ids))
        )
    )

    assert [row["text"] for row in rows[:-4]] == [
        *EDGE_CASE_TEXTS,
        "end",
        *(generate_text(3, n) for n in range(5)),
    ]
    assert sorted(row["text"] for row in rows[-4:]) == ["", "a", "a", "b"]
    assert_conflicting_columns_preserved(rows)


def test_job_matches_reference(spark, sample):
    texts = [
        row["text"]
        for row in sorted(
            read_table_rows(sample, "documents"), key=lambda row: row["doc_id"]
        )
    ]
    assert (
        collect_column(texts_without_boilerplate(spark, sample), "text")
        == reference_remove_boilerplate(texts)
        != texts
    )
