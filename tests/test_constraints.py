"""Tests for key constraint checks: violation detection and partition sizing."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from tests.support import physical_plan, values
from tillbook.operators import constraints
from tillbook.operators.constraints import find_key_violations


def test_key_hashes_are_repartitioned_by_input_size_before_aggregation(
    spark, monkeypatch
):
    monkeypatch.setattr(constraints, "_HASHES_PER_TASK", 100)
    num_partitions = 3 * spark.sparkContext.defaultParallelism

    candidates_df = constraints._find_candidate_hashes(
        spark.range(100 * num_partitions, numPartitions=1), ["id"]
    )

    _, pre_shuffle_plan = physical_plan(candidates_df).split("Exchange")
    assert "Aggregate" not in pre_shuffle_plan
    assert candidates_df.rdd.getNumPartitions() == num_partitions


@pytest.mark.parametrize("broadcast_rows", [0, 100])
@pytest.mark.parametrize(
    "key_hash", [xxhash64, lambda *columns: lit(-1)], ids=["spread", "colliding"]
)
def test_reports_only_duplicate_and_null_keys(
    spark, monkeypatch, key_hash, broadcast_rows
):
    monkeypatch.setattr(
        "tillbook.operators.relational.MAX_BROADCAST_ROWS", broadcast_rows
    )
    monkeypatch.setattr(F, "xxhash64", key_hash)
    keys = (
        [("a", "b")] * 3
        + [("b", "a"), ("a", "b "), ("a", None), (None, "a")]
        + [(None, None)] * 2
    )

    violations_df = find_key_violations(
        spark.createDataFrame(keys, "one string, other string"), ["one", "other"]
    )

    assert values(violations_df, "one", "other", "row_count", "has_null") == [
        (None, None, 2, True),
        (None, "a", 1, True),
        ("a", None, 1, True),
        ("a", "b", 3, False),
    ]
