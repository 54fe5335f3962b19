"""Tests for Golay LSH keys, SimHash fingerprints and near-duplicate groups against brute-force references."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import create_map, lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import physical_plan, read_table_rows, values, written_plans
from tillbook.llm import golay
from tillbook.llm.jobs import simhash_components
from tillbook.llm.simhash import (
    find_fingerprint_components,
    drop_near_duplicates,
    find_near_duplicate_groups,
)


def fingerprint_by_hand(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def reference_connected_components(fingerprints: dict[int, int]) -> dict[int, int]:
    """Map each ID to the minimum ID in its connected component, using all-pairs comparison."""
    pairs = combinations(fingerprints.items(), 2)
    edges = [
        (a, b)
        for (a, hash_a), (b, hash_b) in pairs
        if ((hash_a ^ hash_b) % 2**64).bit_count() <= 4
    ]
    roots = {node: node for node in fingerprints}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def signed(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def flip_bits(fingerprint: int, bits) -> int:
    return signed(fingerprint ^ sum(1 << bit for bit in bits))


def test_golay_decode_partitions_words_evenly_across_codewords():
    assert (
        np.bincount(golay.decode(np.arange(2**23, dtype=np.int32))).tolist()
        == [2048] * 4096
    )


def test_words_within_two_bits_share_one_of_at_most_six_codewords():
    errors = np.array(
        [
            sum(1 << bit for bit in bits)
            for count in (1, 2)
            for bits in combinations(range(23), count)
        ]
    )
    for word in random.Random(0).sample(range(2**23), 200):
        codewords = set(golay.nearby_codewords(np.array([word]))[0]) - {-1}
        assert len(codewords) in (1, 6)
        assert (
            np.isin(golay.nearby_codewords(word ^ errors), list(codewords))
            .any(axis=1)
            .all()
        )


@pytest.mark.parametrize("distance", range(golay.MAX_DISTANCE + 1))
def test_fingerprints_within_hamming_distance_share_lsh_key(distance):
    rng = random.Random(distance)
    layout = golay.build_table_layout(distance)
    for _ in range(300):
        original = signed(rng.getrandbits(64))
        flipped = flip_bits(
            original,
            rng.sample(range(64), rng.choice([distance, rng.randint(0, distance)])),
        )
        assert np.intersect1d(
            *(
                golay.compute_lsh_keys(np.array([fp]), layout)[0]
                for fp in (original, flipped)
            )
        ).size


def test_lsh_keys_rarely_collide_for_random_fingerprints():
    keys, _ = golay.compute_lsh_keys(
        np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 5000),
        golay.build_table_layout(4),
    )
    assert len(keys) - len(np.unique(keys)) < 50


def test_components_match_brute_force_for_chains_and_dense_clusters(spark):
    rng = random.Random(1)
    chain = [signed(rng.getrandbits(64))]
    for _ in range(40):
        chain.append(
            flip_bits(
                chain[-1], rng.sample(range(64), 5 if len(chain) % 15 == 0 else 4)
            )
        )
    dense_cluster = [
        flip_bits(-1, rng.sample(range(0, 64, 2), rng.randint(0, 6)))
        for _ in range(300)
    ]
    fingerprints = {fp: fp for fp in chain + dense_cluster}
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint bigint"
    )

    actual = values(
        find_fingerprint_components(fingerprints_df, tile_side=8), "fingerprint", "root"
    )

    assert actual == sorted(
        (fp, root)
        for fp, root in reference_connected_components(fingerprints).items()
        if fp != root
    )


def test_groups_and_deduplicates_edge_case_rows(spark):
    long_text = generate_text(100_000, 1)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text.encode().upper().decode() + " more",
        "ONE",
        "b",
        "b",
        "c",
        "b",
        "d",
    ]
    ids = [*range(12), 20, 20, 20, None, None]
    docs = with_conflicting_columns(create_documents_df(spark, texts, ids)).withColumn(
        "tags", create_map(lit("a"), "doc_id")
    )

    groups = values(
        find_near_duplicate_groups(docs), "doc_id", "fingerprint", "component_id"
    )
    component_ids = [0, 0, 0, 3, 4, 5, 6, 7, 8, 9, 9, 3, 20, 20, 20, 20, None]
    assert sorted(groups, key=str) == sorted(
        zip(ids, map(signed, map(fingerprint_by_hand, texts)), component_ids), key=str
    )

    deduplicated_rows = collect_sorted_by_id(drop_near_duplicates(docs))
    assert [row["doc_id"] for row in deduplicated_rows] == [
        0,
        3,
        4,
        5,
        6,
        7,
        8,
        9,
        20,
        20,
        None,
    ]
    assert list(deduplicated_rows[0]) == docs.columns
    assert_conflicting_columns_preserved(deduplicated_rows)


def test_drop_near_duplicates_does_not_broadcast(spark):
    docs = create_documents_df(
        spark, [generate_text(50, 1), generate_text(50, 1), generate_text(50, 2)]
    )
    with written_plans() as plans:
        deduplicated_df = drop_near_duplicates(docs)
    assert any("MapInArrow" in plan and "Join" in plan for plan in plans)
    assert not [
        plan for plan in [*plans, physical_plan(deduplicated_df)] if "Broadcast" in plan
    ]
    assert values(deduplicated_df, "doc_id") == [0, 2]


def test_find_near_duplicate_groups_does_not_broadcast(spark):
    docs = create_documents_df(
        spark, [generate_text(50, 1), generate_text(50, 1), generate_text(50, 2)]
    )
    with written_plans() as plans:
        groups_df = find_near_duplicate_groups(docs)
    assert not [
        plan for plan in [*plans, physical_plan(groups_df)] if "Broadcast" in plan
    ]
    assert values(groups_df, "doc_id", "component_id") == [(0, 0), (1, 0), (2, 2)]


def test_simhash_job_matches_brute_force(spark, sample):
    fingerprints = {
        row["doc_id"]: fingerprint_by_hand(row["text"])
        for row in read_table_rows(sample, "documents")
    }
    assert values(
        simhash_components(spark, sample), "doc_id", "fingerprint", "component_id"
    ) == sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in reference_connected_components(fingerprints).items()
    )
