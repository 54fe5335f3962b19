"""General-purpose DataFrame operations that tolerate data skew."""

import math

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from tillbook.schemas import Schema
from tillbook.session import checkpoint_df

# This many narrow rows take about 100 MB of executor memory.
MAX_BROADCAST_ROWS = 1_000_000


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select, order and cast columns to match `schema`, filling missing columns with nulls."""
    existing_cols = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({name if name in existing_cols else 'NULL'} AS {dtype}) AS {name}"
            for name, dtype in schema.items()
        )
    )


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from a query plan."""
    return conform_to_schema(spark.range(0).limit(0), schema)


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive computed columns without triggering predicate pushdown.

    The optimizer pushes a regular filter below the projection, which evaluates the columns twice.
    A generator that emits zero or one row has the same effect and is not pushed down.
    """
    return df.withColumn("_kept", explode(when(condition, array(lit(True))))).drop(
        "_kept"
    )


def keep_last(df: DataFrame, key_cols: list[str], order_cols: list[str]) -> DataFrame:
    """Deduplicate on `key_cols`, keeping the row that sorts last by `order_cols`.

    Spark also applies the rank filter before the shuffle, so each task sends one row per key.
    """
    latest_first = Window.partitionBy(*key_cols).orderBy(
        *(desc(name) for name in order_cols)
    )
    return (
        df.withColumn("_rank", row_number().over(latest_first))
        .filter("_rank = 1")
        .drop("_rank")
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, join_key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Perform a many-to-one join that is eligible for Spark's skew join optimization.

    Spark broadcasts `lookup` if its measured size is small. Otherwise it splits skewed partitions, but
    only when both sides come directly from a shuffle. A lookup that was just aggregated by `join_key`
    would skip that shuffle, so it is rebalanced first.
    """
    return df.join(lookup.hint("rebalance"), join_key, how)


def fits_broadcast(row_count: int) -> bool:
    """Return whether `row_count` narrow rows are within the broadcast threshold."""
    return row_count <= MAX_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Broadcast a join input of at most `row_count` narrow rows if it fits; otherwise rebalance as in `join_lookup`."""
    return broadcast(df) if fits_broadcast(row_count) else df.hint("rebalance")


def estimate_partition_count(df: DataFrame, rows_per_task: int) -> int:
    """Estimate the partitions needed for up to about `rows_per_task` each, at least one per core. Triggers a count."""
    return max(
        math.ceil(df.count() / rows_per_task),
        df.sparkSession.sparkContext.defaultParallelism,
    )


def observe_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Return the DataFrame and an `Observation` whose metrics are available after a write, without an extra pass."""
    observation = Observation()
    return (
        df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        observation,
    )


def partition_by_range(df: DataFrame, order_cols: list[str]) -> DataFrame:
    """Range-partition by `order_cols` into roughly equal partitions, storing the partition ID in `stretch`.

    A window over one range partition of a group stays small regardless of the group's size. Boundaries
    are sampled and could change on recomputation, so the result is checkpointed.
    """
    return checkpoint_df(
        df.repartitionByRange(*order_cols).withColumn("stretch", spark_partition_id())
    )


def _with_rank_range(
    histogram: DataFrame, group_cols: list[str], value_col: str, rank_offset: Column
) -> DataFrame:
    """Add the first and last rank covered by each histogram bin, based on its `_rows` count."""
    last_rank = rank_offset + F.sum("_rows").over(
        Window.partitionBy(*group_cols).orderBy(value_col)
    )
    return histogram.withColumn("_last", last_rank).withColumn(
        "_first", col("_last") - col("_rows") + 1
    )


def exact_median(
    df: DataFrame, group_cols: list[str], value_col: str, bucket_width: int
) -> DataFrame:
    """Compute the exact `median` of an integer column per group, ignoring null keys and values.

    Spark's `median` collects each group's values in one task. Instead, a coarse histogram locates the
    buckets containing the middle ranks, and only those are counted by value, so a task processes
    at most one row per bucket or `bucket_width` rows.
    """
    bucketed = (
        df.select(*group_cols, value_col)
        .dropna()
        .withColumn("_bucket", expr(f"{value_col} div {bucket_width}"))
    )
    contains_median = expr("_first <= _total div 2 + 1 AND _last >= (_total + 1) div 2")
    bucket_key = [*group_cols, "_bucket"]

    bucket_counts = bucketed.groupBy(bucket_key).agg(count("*").alias("_rows"))
    median_buckets = (
        _with_rank_range(bucket_counts, group_cols, "_bucket", lit(0))
        .withColumn("_total", F.sum("_rows").over(Window.partitionBy(*group_cols)))
        .filter(contains_median)
        .select(*bucket_key, "_total", (col("_first") - 1).alias("_before"))
    )
    value_counts = (
        bucketed.join(median_buckets, bucket_key)
        .groupBy(*bucket_key, "_total", "_before", value_col)
        .agg(count("*").alias("_rows"))
    )
    middle_values = _with_rank_range(
        value_counts, bucket_key, value_col, col("_before")
    ).filter(contains_median)
    return middle_values.groupBy(group_cols).agg(avg(value_col).alias("median"))
