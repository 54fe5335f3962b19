"""Convert raw documents into training sequences: `spark-submit corpus_pipeline.py SOURCE TARGET`.

SOURCE contains `documents.parquet` and `labels.parquet`. Each stage reads the full output of the previous
stage and is materialised as Parquet before the next begins. All but the last stage preserve their input
columns, regardless of name. Texts are never truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct

from tillbook.llm.bpe import Vocabulary
from tillbook.llm.corpus import read_table, temp_column_name, stored
from tillbook.llm.jobs import (
    END_OF_DOCUMENT,
    SURROGATE_KEY_SETTING,
    train_toxicity_model,
)
from tillbook.llm.line_templates import drop_template_lines
from tillbook.llm.packing import decompose, bucket_by_length, write_buckets
from tillbook.llm.pii.rewriting import replace_personal_data
from tillbook.llm.simhash import drop_near_duplicates
from tillbook.llm.toxicity import drop_toxic
from tillbook.session import build_session


def _rewrite_text(docs: DataFrame, transform, **kwargs) -> DataFrame:
    """Apply `transform` to `text` and recompute `n_chars`, preserving the other columns of `docs`."""
    passthrough_col = temp_column_name()
    rewritten_df = transform(
        docs.select(
            "doc_id", "text", struct(docs.drop("text")["*"]).alias(passthrough_col)
        ),
        **kwargs
    )
    updated_cols = {"text": col("text"), "n_chars": length("text").cast("bigint")}
    return rewritten_df.select(
        *(
            updated_cols.get(name, col(passthrough_col)[name]).alias(name)
            for name in docs.columns
        )
    )


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the rows whose text is more likely non-toxic than toxic. Null and empty texts are scored too."""
    return drop_toxic(docs, train_toxicity_model(spark, docs, sf_dir))


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove recurring lines from all but their first document, so heavily duplicated text is not lost entirely.

    No rows are dropped, and null texts remain null.
    """
    return _rewrite_text(docs, drop_template_lines, keep_first=True)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster. Repeated rows count as duplicates, as do all texts without words."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def disguise_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with surrogate values. No rows are dropped, and null texts remain null."""
    return _rewrite_text(
        docs, replace_personal_data, key=spark.conf.get(SURROGATE_KEY_SETTING, None)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document into sequences of power-of-two lengths. A null text yields one end-of-document token."""
    chunks_df = decompose(docs, Vocabulary.load(), END_OF_DOCUMENT)
    return bucket_by_length(chunks_df).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_boilerplate_lines),
    ("near_dedup", keep_one_of_near_copies),
    ("pii", disguise_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Stage outputs persist for the lifetime of the application."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("source")
    parser.add_argument(
        "target", help="a new folder for the sequences, with one subfolder per length"
    )
    args = parser.parse_args()
    with build_session() as spark:
        write_buckets(run(spark, args.source), args.target)


if __name__ == "__main__":
    main()
