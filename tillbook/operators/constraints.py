"""Checks for key constraints, which Parquet does not enforce."""

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, shiftleft, xxhash64

from tillbook.operators.relational import broadcast_if_small
from tillbook.session import checkpoint_df

# Counting this many distinct hashes uses about 100 MB of memory.
_HASHES_PER_TASK = 2**20


class KeyConstraintError(ValueError):
    """Raised when a key is duplicated or contains a null."""


def _has_null(key: list[str]) -> Column:
    return reduce(or_, (col(name).isNull() for name in key))


def _key_hash(key: list[str]) -> Column:
    """Return a hash of the key that is odd if and only if a key column is null."""
    return (
        shiftleft(xxhash64(*key).cast("bigint"), 1) + _has_null(key).cast("bigint")
    ).alias("_hash")


def _find_candidate_hashes(rows: DataFrame, key: list[str]) -> DataFrame:
    """Return the hashes of all keys that are duplicated or contain a null, plus any hash collisions.

    Hashes are repartitioned before counting, with the partition count scaled to the row count. Map-side
    aggregation would save very little and would make each task hold all the keys of its input split.
    """
    num_partitions = max(
        math.ceil(rows.count() / _HASHES_PER_TASK),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    hash_counts_df = (
        rows.select(_key_hash(key))
        .repartition(num_partitions, "_hash")
        .groupBy("_hash")
        .count()
    )
    return hash_counts_df.filter("count > 1 OR _hash % 2 != 0").select("_hash")


def find_key_violations(rows: DataFrame, key: list[str]) -> DataFrame:
    """Return the keys that are duplicated or contain a null, with `row_count` and `has_null`.

    Hashes are counted eagerly to filter out valid keys. The remaining candidates are compared by value.
    """
    candidate_hashes_df = checkpoint_df(_find_candidate_hashes(rows, key))
    candidate_keys_df = rows.select(*key, _key_hash(key)).join(
        broadcast_if_small(candidate_hashes_df, candidate_hashes_df.count()),
        "_hash",
        "left_semi",
    )
    key_counts_df = (
        candidate_keys_df.groupBy(key)
        .agg(count("*").alias("row_count"))
        .withColumn("has_null", _has_null(key))
    )
    return key_counts_df.filter((col("row_count") > 1) | col("has_null"))


def check_key(rows: DataFrame, key: list[str]) -> None:
    """Raise `KeyConstraintError` unless every row has a unique key with no nulls.

    The check runs on hashes, shuffling only eight bytes per row. The key values
    are compared only if a hash indicates a possible violation.
    """
    violation = (
        find_key_violations(rows, key).first()
        if _find_candidate_hashes(rows, key).count()
        else None
    )
    if violation:
        raise KeyConstraintError(f"null or repeated key: {violation.asDict()}")
