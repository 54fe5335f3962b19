"""Detect near-duplicate documents with SimHash, using Golay-code LSH to generate candidate pairs.

Exact duplicates share a fingerprint, so the search runs on distinct fingerprints. These are joined on
their `golay` LSH keys and verified by Hamming distance. No match is missed, but only enough edges to
connect each component are emitted, rather than all of its pairs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    flatten,
    isnull,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tillbook.llm import golay
from tillbook.llm.corpus import document_key, get_shuffle_partitions, stored
from tillbook.llm.tasks import map_text_batches, distribute_package
from tillbook.llm.texts import (
    TextBatch,
    to_list_array,
    counts_to_bounds,
    get_list_offsets,
    get_parent_indices,
    slice_by_size,
    run_bounds,
)
from tillbook.operators.components import find_connected_components
from tillbook.operators.relational import join_lookup, keep_last

_SEED = 42
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1
_FINGERPRINT_BATCH_SIZE = 2**11
_PAIR_BATCH_SIZE = 2**18


def _compute_fingerprints(texts: TextBatch, shingle_words: int) -> np.ndarray:
    words = texts.words
    padded_words = TextBatch(
        pc.binary_join_element_wise(
            pc.ascii_lower(words.strings()).cast(pa.string()), "", " "
        )
    )
    is_short = (words.counts > 0) & (words.counts < shingle_words)
    starts = np.append(words.window_starts(shingle_words), words.bounds[:-1][is_short])
    text_indices = words.owners[starts]
    ends = np.minimum(starts + shingle_words, words.bounds[text_indices + 1])

    content = padded_words.data.tobytes()
    spans = zip(
        padded_words.bounds[starts].tolist(), (padded_words.bounds[ends] - 1).tolist()
    )
    hashes = np.array(
        [xxh64_intdigest(content[start:end], _SEED) for start, end in spans], "<u8"
    )
    bit_counts = [
        np.bincount(text_indices * 256 + byte, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = (
        2 * np.hstack(bit_counts)
        > np.bincount(text_indices, minlength=len(texts))[:, None]
    )
    return np.packbits(majority_bits, bitorder="little").view("<i8")


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a 64-bit SimHash as the strict bitwise majority of XXH64 shingle hashes, counting duplicates.

    Shingles are space-joined, ASCII-lowercased word n-grams. A text with fewer than `shingle_words` words
    forms a single shingle, and a text with no words has fingerprint 0.
    """
    return map_text_batches(
        lambda texts: pa.array(_compute_fingerprints(texts, shingle_words)),
        "bigint",
        text,
    )


def _hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to prevent broadcasting when both sides grow with the corpus.

    Spark estimates the size of generated rows from their source file, so it would otherwise collect
    hundreds of keys per fingerprint into a single process.
    """
    return df.hint("merge")


def _build_lsh_buckets(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return one row per LSH `key` in each batch of sorted fingerprints, with that batch's `members`.

    Near-duplicates tend to sort together, so large clusters are mostly pre-aggregated before the shuffle by key.
    """
    layout = golay.build_table_layout(max_distance)

    def group_by_lsh_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _FINGERPRINT_BATCH_SIZE):
                chunk = (
                    batch["fingerprint"]
                    .slice(start, _FINGERPRINT_BATCH_SIZE)
                    .to_numpy()
                )
                keys, members = golay.compute_lsh_keys(chunk, layout)
                order = np.argsort(keys)
                bounds = run_bounds(keys[order])
                yield pa.record_batch(
                    {
                        "key": keys[order[bounds[:-1]]],
                        "members": to_list_array(members[order], bounds),
                    }
                )

    partitioned = fingerprints.select("fingerprint").repartitionByRange(
        get_shuffle_partitions(fingerprints), "fingerprint"
    )
    return partitioned.sortWithinPartitions("fingerprint").mapInArrow(
        group_by_lsh_key, "key bigint, members array<bigint>"
    )


def _build_candidate_tiles(buckets: DataFrame, tile_side: int) -> DataFrame:
    """Build `left` and `right` arrays whose cross products cover every pair of fingerprints sharing a key.

    To handle skew, large buckets are split into slices of about `tile_side` fingerprints, with one row per
    pair of slices. Similar fingerprints share many keys, so identical tiles are deduplicated.
    """
    bucket_sizes = buckets.groupBy("key").agg(F.sum(size("members")).alias("size"))
    slice_counts = bucket_sizes.filter("size > 1").select(
        "key", ceil(col("size") / tile_side).alias("slices")
    )
    slices = stored(
        join_lookup(buckets, _hint_shuffle_join(slice_counts), "key")
        .groupBy("key", "slices", pmod(xxhash64("members"), "slices").alias("slice"))
        .agg(sort_array(flatten(collect_list("members"))).alias("members"))
    )
    left = slices.selectExpr(
        "key",
        "slice AS row",
        "explode(sequence(slice, slices - 1)) AS column",
        "members AS left",
    )
    right = slices.selectExpr(
        "key",
        "explode(sequence(0, slice)) AS row",
        "slice AS column",
        "members AS right",
    )
    tiles = (
        left.join(_hint_shuffle_join(right), ["key", "row", "column"])
        .select("left", "right")
        .distinct()
    )
    return tiles.repartition(get_shuffle_partitions(tiles), xxhash64("left", "right"))


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run union-find over the edges, updating `roots` in place to point to the smallest node in each set."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _find_spanning_edges(tiles: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Verify candidate pairs by Hamming distance and link each fingerprint to the smallest in its local component."""
    left = tiles["left"].flatten().to_numpy()
    right = tiles["right"].flatten().to_numpy()
    nodes, node_ids = np.unique(np.append(left, right), return_inverse=True)
    tile_indices = get_parent_indices(get_list_offsets(tiles["left"]))
    right_bounds = get_list_offsets(tiles["right"])
    candidate_starts = right_bounds[tile_indices]
    candidate_counts = np.diff(right_bounds)[tile_indices]

    roots = np.arange(len(nodes))
    for chunk in slice_by_size(candidate_counts, _PAIR_BATCH_SIZE):
        bounds = counts_to_bounds(candidate_counts[chunk])
        left_indices = get_parent_indices(bounds) + chunk.start
        right_indices = np.arange(bounds[-1]) + np.repeat(
            candidate_starts[chunk] - bounds[:-1], candidate_counts[chunk]
        )
        is_match = (
            np.bitwise_count(
                (left[left_indices] ^ right[right_indices]).view(np.uint64)
            )
            <= max_distance
        )
        _union_sets(
            roots,
            node_ids[left_indices[is_match]],
            node_ids[len(left) + right_indices[is_match]],
        )
    has_parent = nodes[roots] != nodes
    return pa.record_batch(
        {"node": nodes[has_parent], "parent": nodes[roots[has_parent]]}
    )


def find_fingerprint_components(
    fingerprints: DataFrame, max_distance: int = 4, tile_side: int = 1024
) -> DataFrame:
    """Map each distinct `fingerprint` to its `root`, the smallest fingerprint in its connected component.

    Edges connect fingerprints within Hamming distance `max_distance`. Roots themselves have no output row.
    `tile_side` limits the size of each unit of work and does not affect the result.
    """
    distribute_package()
    edges = _build_candidate_tiles(
        _build_lsh_buckets(fingerprints, max_distance), tile_side
    ).mapInArrow(
        lambda batches: (
            _find_spanning_edges(tiles, max_distance) for tiles in batches
        ),
        "node bigint, parent bigint",
    )
    return find_connected_components(
        edges.withColumn("corpus", lit(0)), "corpus"
    ).selectExpr("node AS fingerprint", "root")


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames: `key` and `fingerprint` per row, and `root` and `first` document per fingerprint."""
    doc_fingerprints = stored(
        docs.select(
            document_key().alias("key"),
            simhash("text", shingle_words).alias("fingerprint"),
        )
    )
    sort_key = struct(isnull("key.doc_id").alias("lacks_id"), "key")
    distinct_fingerprints = stored(
        doc_fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components = distinct_fingerprints.join(
        _hint_shuffle_join(
            find_fingerprint_components(distinct_fingerprints, max_distance)
        ),
        "fingerprint",
        "left",
    )
    return doc_fingerprints, components.withColumn(
        "root", coalesce("root", "fingerprint")
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest `doc_id` in its group.

    Fingerprints that differ in at most `max_distance` bits are grouped transitively. Null and empty
    texts have fingerprint 0, which is matched like any other. Duplicate rows are preserved.
    `component_id` is null only if every `doc_id` in the group is null. Other columns are ignored, and
    empty input returns an empty DataFrame.
    """
    doc_fingerprints, components = _cluster_documents(docs, shingle_words, max_distance)
    component_ids = components.groupBy("root").agg(
        F.min("first.key.doc_id").alias("component_id")
    )
    component_lookup = join_lookup(
        components.drop("first"), _hint_shuffle_join(component_ids), "root"
    )
    return join_lookup(
        doc_fingerprints, _hint_shuffle_join(component_lookup), "fingerprint"
    ).select("key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep only the row with the smallest `doc_id` in each group from `find_near_duplicate_groups`.

    Null IDs sort last, and ties are broken by row hash. All columns are returned unchanged, regardless of name.
    """
    _, components = _cluster_documents(docs, shingle_words, max_distance)
    keys_to_keep = stored(
        components.groupBy("root")
        .agg(F.min("first").alias("first"))
        .select("first.key")
    )
    row = struct("*")
    keyed_rows = docs.select(
        document_key().alias("key"),
        row.alias("row"),
        xxhash64(row.cast("string")).alias("tie"),
    )
    return (
        keep_last(keyed_rows, ["key"], ["tie"])
        .join(_hint_shuffle_join(keys_to_keep), "key", "left_semi")
        .select("row.*")
    )
