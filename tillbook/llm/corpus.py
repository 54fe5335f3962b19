"""Corpus table access and DataFrame helpers shared by the operators."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, regexp_replace, struct, trim, xxhash64

from tillbook.sources.folder import Scratch

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read the `documents`, `labels` or `conversations` table from `<source>/<table>.parquet`."""
    return spark.read.parquet(f"{source}/{table}.parquet")


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def stored(df: DataFrame) -> DataFrame:
    """Eagerly materialise the DataFrame to shared scratch storage, so that it survives executor loss.

    The upstream shuffle files are no longer needed afterwards, so they are cleaned up immediately.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return Scratch(df.sparkSession).until_exit().keep(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def normalise_whitespace(text: Column | str) -> Column:
    """Collapse each run of whitespace to a single space and trim the result."""
    return trim(regexp_replace(text, r"\s{2,}|[\t-\r]", " "))


def document_key() -> Column:
    """Build a composite key that handles null or duplicate `doc_id` values. Only duplicate rows share a key."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add each field of a struct as a column, computing the struct once."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct_expr)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def join_by_document_key(
    docs_df: DataFrame, results_df: DataFrame, output_col: str
) -> DataFrame:
    """Left join `results_df` on its `key`, adding the matching row as the struct `output_col` (null if unmatched).

    The results grow with the corpus, so they are never broadcast. A shuffle hash join avoids sorting the texts.
    """
    key_col = temp_column_name()
    nested_df = results_df.select(
        col("key").alias(key_col),
        struct(*results_df.drop("key").columns).alias(output_col),
    )
    return (
        docs_df.withColumn(key_col, document_key())
        .join(nested_df.hint("shuffle_hash"), key_col, "left")
        .drop(key_col)
    )


def sample_labelled_documents(
    docs_df: DataFrame, labels_df: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return `doc_id`, `text` and `label` for a hash-based sample of at most `max_examples` labelled ids.

    Null ids and labels are skipped, and conflicting labels resolve to the maximum. The limit keeps
    the sample small enough to broadcast, so the corpus is scanned without a shuffle.
    """
    unique_labels_df = (
        labels_df.dropna(subset=["doc_id", label_col])
        .groupBy("doc_id")
        .agg(F.max(label_col).cast("int").alias("label"))
    )
    sample_df = unique_labels_df.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    return docs_df.select("doc_id", "text").join(broadcast(sample_df), "doc_id")
