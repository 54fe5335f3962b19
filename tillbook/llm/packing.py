"""Build training sequences by power-of-two decomposition.

Each document is split according to the binary representation of its length: 5,000 tokens become chunks
of 2048, 2048, 512, 256, 128 and 8. Each chunk is one sequence, and sequences of equal length form a bucket
from which batches are sampled. No padding is needed and no sequence crosses a document boundary
(Pouransari et al., "Dataset Decomposition", 2024).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    col,
    lit,
    row_number,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tillbook.llm.bpe import Vocabulary
from tillbook.llm.corpus import get_shuffle_partitions, temp_column_name, stored
from tillbook.llm.tasks import sanitise_text, distribute_package, iter_text_batches
from tillbook.llm.texts import TextBatch, counts_to_bounds, slice_buffer

_MAX_SHARD_BITS = 16


def compute_chunk_lengths(
    doc_lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all chunk lengths, longest first within each document, and the document index of each chunk."""
    sizes = max_length >> np.arange(max_length.bit_length())
    counts = doc_lengths[:, None] // sizes
    counts[:, 1:] &= 1
    doc_indices = np.repeat(np.arange(len(doc_lengths)), counts.sum(axis=1))
    return np.repeat(np.tile(sizes, len(doc_lengths)), counts.ravel()), doc_indices


def decompose(
    docs_df: DataFrame, vocabulary: Vocabulary, end_id: int, max_length: int = 2048
) -> DataFrame:
    """Encode each document, append `end_id` and split the tokens into chunks with power-of-two lengths.

    Returns one row per chunk: `doc_id`, `start` (token offset within the document), `length`, `doc_tokens`,
    and `ids` as little-endian unsigned 32-bit integers. Null or empty text produces one chunk containing
    only `end_id`. Each row is treated as a document, even if its `doc_id` is null or duplicated. Other
    columns are ignored, and empty input returns an empty result.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    distribute_package()

    def encode_and_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_text_batches(batch["text"]):
                ids, bounds = vocabulary.encode(TextBatch(batch["text"][rows]))
                ids = np.insert(ids, bounds[1:], end_id)
                doc_lengths = np.diff(bounds) + 1
                chunk_lengths, doc_indices = compute_chunk_lengths(
                    doc_lengths, max_length
                )
                chunk_bounds = counts_to_bounds(chunk_lengths)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows].take(doc_indices),
                        "start": chunk_bounds[:-1]
                        - counts_to_bounds(doc_lengths)[doc_indices],
                        "length": chunk_lengths,
                        "doc_tokens": doc_lengths[doc_indices],
                        "ids": slice_buffer(
                            ids, chunk_bounds * ids.itemsize, pa.large_binary()
                        ).cast(pa.binary()),
                    }
                )

    id_type = docs_df.select("doc_id").dtypes[0][1]
    schema = (
        f"doc_id {id_type}, start bigint, length bigint, doc_tokens bigint, ids binary"
    )
    return docs_df.select("doc_id", sanitise_text()).mapInArrow(
        encode_and_chunk, schema
    )


def bucket_by_length(chunks_df: DataFrame) -> DataFrame:
    """Bucket the chunks from `decompose` by length, adding `bucket` (log2 of the length), `sequence_id` and `offset`.

    Sequence ids are consecutive from 0 and ordered by bucket, so any id range within a bucket forms
    a batch. Within a bucket, rows are ordered by their hash, which gives a deterministic shuffle.
    `offset` is always 0, since each chunk fills its sequence. Duplicate rows get distinct ids.

    Each bucket is sharded by hash range, and the shards are numbered independently. Only the shard
    row counts, at most 65,536 per bucket, are moved to a single partition.
    """
    shard_col = temp_column_name()
    start_id_col = temp_column_name()
    chunks_df = stored(chunks_df.drop("bucket", "sequence_id", "offset"))
    row_hash = xxhash64(struct("*"))
    bucket = bit_count(col("length") - 1)
    shard_bits = min(
        get_shuffle_partitions(chunks_df).bit_length() + 2, _MAX_SHARD_BITS
    )
    shard_id = shiftleft(bucket, shard_bits) + shiftrightunsigned(
        row_hash, 64 - shard_bits
    )
    sharded_df = chunks_df.withColumns({"sequence_id": row_hash, shard_col: shard_id})

    counts_df = sharded_df.groupBy(shard_col).count()
    offsets_df = counts_df.select(
        shard_col,
        (F.sum("count").over(Window.orderBy(shard_col)) - col("count")).alias(
            start_id_col
        ),
    )
    index_in_shard = (
        row_number().over(Window.partitionBy(shard_col).orderBy("sequence_id")) - 1
    )
    output_cols = {
        "sequence_id": col(start_id_col) + index_in_shard,
        "offset": lit(0).cast("bigint"),
        "bucket": bucket,
    }
    return (
        sharded_df.join(broadcast(offsets_df), shard_col)
        .withColumns(output_cols)
        .drop(shard_col, start_id_col)
    )


def write_buckets(sequences_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by `bucket`, so that a data loader can read one sequence length at a time."""
    sequences_df.write.partitionBy("bucket").parquet(path)
