"""Substring deduplication: remove passages that occur more than once in a corpus.

1. Tasks split the documents into *blocks* of a few MB and compute a Rabin-Karp hash of every word window.
2. Spark counts the blocks in which each hash occurs. Hashes are deduplicated within a block before the
   shuffle, so a passage that appears in a third of all documents costs one entry per block.
3. The positions of repeated windows are grouped by block and merged into maximal intervals.

Windows are shuffled as arrays, one per block and partition, at twelve bytes per window. A second, independent
hash selects the partition, so a false match requires both hashes to collide: with 100 million
windows in a partition, about once in 200 billion windows.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, arrays_zip, col, collect_list, inline_outer

from tillbook.llm.corpus import (
    document_key,
    get_shuffle_partitions,
    temp_column_name,
    stored,
    with_struct_fields,
    join_by_document_key,
)
from tillbook.llm.tasks import (
    map_text_batches,
    sanitise_text,
    distribute_package,
    iter_text_batches,
)
from tillbook.llm.texts import (
    TextBatch,
    to_list_array,
    to_struct_array,
    counts_to_bounds,
    interval_mask,
    slice_buffer,
    get_list_offsets,
    splitmix64_mix,
    get_parent_indices,
    rolling_hashes,
    run_bounds,
)

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def _generate_block_rows(
    block_id: int,
    keys: pa.Array,
    texts: TextBatch,
    window_words: int,
    num_partitions: int,
) -> Iterator[pa.RecordBatch]:
    """Yield a block's distinct windows grouped by partition, plus a final row with its `contents` and no windows.

    A window's position (in `places`) is the index of its first word within the block. `contents` maps
    words to documents and lists the windows that repeat within the block.
    """
    positions = texts.words.window_starts(window_words).astype(np.int32)
    if not len(positions):
        return
    hashes, partition_hashes = (
        rolling_hashes(word_hashes, window_words)
        for word_hashes in texts.words.hashes()
    )
    positions = positions[np.argsort(hashes[positions])]
    run_offsets = run_bounds(hashes[positions])
    repeated_positions = np.sort(
        positions[np.repeat(np.diff(run_offsets) > 1, np.diff(run_offsets))]
    )
    positions = positions[run_offsets[:-1]]
    block_metadata = to_struct_array(
        keys=to_list_array(keys, [0, len(keys)]),
        bounds=to_list_array(texts.words.bounds, [0, len(keys) + 1]),
        repeated=to_list_array(repeated_positions, [0, len(repeated_positions)]),
    )

    packed_positions = np.sort(
        (splitmix64_mix(partition_hashes[positions]) % np.uint64(num_partitions)).view(
            np.int64
        )
        << 32
        | positions
    )
    partition_ids = (packed_positions >> 32).astype(np.int32)
    positions = packed_positions.astype(np.int32)
    run_offsets = run_bounds(partition_ids)
    bounds = np.append(run_offsets, len(positions))
    yield pa.record_batch(
        {
            "partition": np.append(
                partition_ids[run_offsets[:-1]],
                np.int32(int(hashes[positions[0]]) % num_partitions),
            ),
            "block": np.full(len(run_offsets), block_id),
            "hashes": to_list_array(hashes[positions].view(np.int64), bounds),
            "places": to_list_array(positions, bounds),
            "contents": block_metadata.take(
                pa.array([None] * (len(run_offsets) - 1) + [0], pa.int32())
            ),
        }
    )


def _hash_document_blocks(
    docs: DataFrame, window_words: int, block_bytes: int
) -> DataFrame:
    num_partitions = get_shuffle_partitions(docs)

    def hash_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_ids = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for row_slice in iter_text_batches(batch["text"], block_bytes):
                yield from _generate_block_rows(
                    next(block_ids),
                    batch["key"][row_slice],
                    TextBatch(batch["text"][row_slice]),
                    window_words,
                    num_partitions,
                )

    # Sort so that a task retried after an executor failure produces identical blocks.
    keyed_df = docs.select(
        document_key().alias("key"), sanitise_text()
    ).sortWithinPartitions("key")
    contents_type = f"struct<keys: array<{dict(keyed_df.dtypes)['key']}>, bounds: array<bigint>, repeated: array<int>>"
    schema = f"partition int, block bigint, hashes array<bigint>, places array<int>, contents {contents_type}"
    return keyed_df.mapInArrow(hash_blocks, schema).repartitionById(
        num_partitions, "partition"
    )


def _merge_spans(
    block_metadata: pa.StructScalar, positions: pa.ListScalar, window_words: int
) -> Iterator[pa.RecordBatch]:
    """Merge a block's repeated windows into word intervals, grouped by document."""
    positions = np.sort(
        np.append(
            positions.values.to_numpy(), block_metadata["repeated"].values.to_numpy()
        )
    )
    if not len(positions):
        return
    bounds = block_metadata["bounds"].values.to_numpy()
    doc_indices = np.searchsorted(bounds, positions, side="right") - 1
    is_boundary = (np.diff(positions) > window_words) | (np.diff(doc_indices) > 0)
    is_span_start = np.append(True, is_boundary)
    is_span_end = np.append(is_boundary, True)
    doc_indices = doc_indices[is_span_start]
    spans = to_struct_array(
        start=positions[is_span_start] - bounds[doc_indices],
        end=positions[is_span_end] + window_words - bounds[doc_indices],
    )
    run_offsets = run_bounds(doc_indices)
    yield pa.record_batch(
        {
            "key": block_metadata["keys"].values.take(doc_indices[run_offsets[:-1]]),
            "spans": to_list_array(spans, run_offsets),
        }
    )


def find_repeated_spans(
    docs: DataFrame, window_words: int = 35, block_bytes: int = 4 * 2**20
) -> DataFrame:
    """Return the `key` and `spans` (maximal half-open word intervals) of each document with a repeated window.

    `block_bytes` limits task memory usage and does not affect the result.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    distribute_package()
    blocks_df = _hash_document_blocks(docs, window_words, block_bytes)
    windows_df = blocks_df.select(
        "partition", "block", "contents", inline_outer(arrays_zip("hashes", "places"))
    )
    counted_df = windows_df.withColumn(
        "blocks", F.count("hashes").over(Window.partitionBy("hashes", "partition"))
    )
    block_duplicates_df = (
        counted_df.filter((col("blocks") > 1) | col("contents").isNotNull())
        .groupBy("block")
        .agg(
            any_value("contents", True).alias("contents"),
            collect_list("places").alias("places"),
        )
    )

    def merge_block_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_metadata, positions in zip(batch["contents"], batch["places"]):
                yield from _merge_spans(block_metadata, positions, window_words)

    key_type = (
        blocks_df.schema["contents"]
        .dataType["keys"]
        .dataType.elementType.simpleString()
    )
    return block_duplicates_df.mapInArrow(
        merge_block_spans, f"key {key_type}, spans {_SPANS_TYPE}"
    ).distinct()


def _remove_spans(texts: TextBatch, spans: pa.Array) -> pa.Array:
    words = texts.words
    bounds = get_list_offsets(spans)
    doc_indices = get_parent_indices(bounds)
    starts, ends = (
        words.bounds[doc_indices] + endpoints.to_numpy()
        for endpoints in spans.flatten().flatten()
    )
    start_bytes = words.starts[starts]
    end_bytes = words.ends[ends - 1]
    retained_bytes = texts.data[~interval_mask(start_bytes, end_bytes, len(texts.data))]
    return to_struct_array(
        text=slice_buffer(
            retained_bytes,
            texts.bounds - counts_to_bounds(end_bytes - start_bytes)[bounds],
        ).cast(pa.string()),
        n_words=words.counts,
        n_removed=np.diff(counts_to_bounds(ends - starts)[bounds]),
        removed_spans=to_list_array(spans.flatten(), bounds),
    )


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 35, block_bytes: int = 4 * 2**20
) -> DataFrame:
    """Remove from `text` every window of `window_words` words that occurs more than once in the corpus.

    All occurrences are removed and the surrounding whitespace is preserved. Adds `n_words` (before removal),
    `n_removed` and `removed_spans`. Null text becomes empty, and text shorter than a window is
    unchanged. Each row is treated as a document, even if its `doc_id` is null or duplicated, so all windows
    of a duplicate row count as repeated. Other columns are preserved, and empty input gives an empty result.
    """
    match_col = temp_column_name()
    joined_df = join_by_document_key(
        docs, stored(find_repeated_spans(docs, window_words, block_bytes)), match_col
    )
    result_type = (
        f"text string, n_words bigint, n_removed bigint, removed_spans {_SPANS_TYPE}"
    )
    return with_struct_fields(
        joined_df,
        map_text_batches(_remove_spans, result_type, "text", col(match_col)["spans"]),
    ).drop(match_col)
