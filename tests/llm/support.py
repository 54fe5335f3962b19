"""Helpers for small test corpora. All texts, names, addresses and numbers in these tests are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import collect_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\v\f ",
    "one",
    "\nleading and trailing breaks\n\n",
    "no\N{NO-BREAK SPACE}break\N{EM SPACE}spaces\x1c\x85stay inside\N{LINE SEPARATOR}words",
    "ÀÉÎ İstanbul ΣΟΦΟΣ Straße 漢字かな 😀👩‍👩‍👧 e\u0301\x00",
    "tabs\tand\r\nline ends\r\ntabs\tand\r\n",
    "x" * 5000,
]

# Names that the transformations use for their intermediate columns.
CONFLICTING_COLUMN_NAMES = "key line leaf shape fingerprint root count score label value kind mention row found TEXTS a.b".split()


def generate_text(num_words: int, seed: int) -> str:
    """Generate random pseudo-words. Texts from different seeds have no passage in common."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouéü"
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_documents_df(
    spark: SparkSession, texts: list, doc_ids: list | None = None
) -> DataFrame:
    rows = list(zip(doc_ids or range(len(texts)), texts))
    return spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def assert_conflicting_columns_preserved(rows: list[dict]) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES
    )


def collect_sorted_by_id(df: DataFrame) -> list[dict]:
    """Collect the rows sorted by `doc_id`, nulls last."""
    return sorted(
        collect_rows(df), key=lambda row: (row["doc_id"] is None, row["doc_id"])
    )


def collect_column(df: DataFrame, column_name: str) -> list:
    return [row[column_name] for row in collect_sorted_by_id(df)]
