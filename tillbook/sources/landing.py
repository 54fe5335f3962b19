"""Landing zone for uploaded files awaiting ingestion.

    files/<delivery>/<upload_id>    raw file content
    receipts/*.parquet              one row per file: owner, arrival time and location

A receipt is written after its file, so it never references a partial file. Jobs discover files
through the receipts and read them on the executors. This avoids listing millions of small files
and also picks up empty files, which Spark's file sources skip.
"""

import re
import sys
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    md5,
    regexp_replace,
    shiftrightunsigned,
    substring_index,
    timestamp_millis,
    xxhash64,
)

from tillbook.operators.relational import create_empty_df, keep_last
from tillbook.schemas import UPLOAD_DETAILS, UPLOADS, Schema, to_ddl
from tillbook.sources.folder import Folder, Scratch

RECEIPTS: Schema = UPLOAD_DETAILS | {"size_bytes": "bigint", "location": "string"}

_BYTES_PER_TASK = 128 * 2**20
_BYTES_PER_BATCH = 16 * 2**20

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _file_system(root: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a fully qualified Hadoop path."""
    if root.startswith("file:"):
        return LocalFileSystem(), root.removeprefix("file:")
    return FileSystem.from_uri(root.replace("s3a://", "s3://", 1))


def _write_files(
    root: str, uploads: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each upload's content and yield the receipts. A retried task always writes to a new folder."""
    fs, path = _file_system(root)
    for batch in uploads:
        delivery_dir = f"files/{uuid.uuid4().hex}"
        fs.create_dir(f"{path}/{delivery_dir}")
        locations = [
            f"{delivery_dir}/{upload_id}"
            for upload_id in batch["upload_id"].to_pylist()
        ]
        for location, content in zip(locations, batch["content"]):
            with fs.open_output_stream(f"{path}/{location}") as file:
                file.write(content.as_buffer())
        yield batch.drop_columns("content").append_column(
            "location", pa.array(locations, pa.string())
        )


def _read_file(fs: FileSystem, path: str) -> bytes | None:
    try:
        with fs.open_input_file(path) as file:
            return file.read()
    except FileNotFoundError:
        return None


def _read_files(
    root: str, receipts: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the receipts with their file content, in batches of bounded byte size."""
    fs, path = _file_system(root)
    for batch in receipts:
        contents, buffered_bytes = [], 0
        for files_read, location in enumerate(batch["location"].to_pylist(), start=1):
            contents.append(_read_file(fs, f"{path}/{location}"))
            buffered_bytes += len(contents[-1] or b"")
            if buffered_bytes >= _BYTES_PER_BATCH or files_read == len(batch):
                receipt_slice = batch.slice(files_read - len(contents), len(contents))
                yield receipt_slice.append_column(
                    "content", pa.array(contents, pa.binary())
                )
                contents, buffered_bytes = [], 0


def _with_content(files: DataFrame, root: str) -> DataFrame:
    schema = to_ddl(dict(files.dtypes) | {"content": "binary"})
    return files.mapInArrow(lambda batches: _read_files(root, batches), schema)


def deduplicate_receipts(receipts: DataFrame) -> DataFrame:
    """Keep one receipt per upload. Concurrent deliveries of the same upload can create duplicates."""
    return keep_last(receipts, ["upload_id"], ["location"])


class LandingZone:
    """Storage for uploaded files and their receipts."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)

    def deliver(self, uploads: DataFrame) -> None:
        """Write uploads to the landing zone, skipping those that already have a receipt."""
        root = self._folder.path
        with Scratch(self.spark) as scratch:
            if self._folder.exists("receipts"):
                uploads = scratch.unseen(uploads, self._all_receipts(), "upload_id")
            uploads_with_size = uploads.select(
                *UPLOADS, length("content").cast("bigint").alias("size_bytes")
            )
            receipts = uploads_with_size.mapInArrow(
                lambda batches: _write_files(root, batches), to_ddl(RECEIPTS)
            )
            receipts.write.mode("append").parquet(self._folder.child("receipts"))

    def receipts(self) -> DataFrame:
        """Return one receipt per landed file."""
        return deduplicate_receipts(self._all_receipts())

    def watch(self, files_per_batch: int) -> DataFrame:
        """Return the receipts as a streaming DataFrame."""
        reader = self.spark.readStream.schema(to_ddl(RECEIPTS)).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # Use a glob pattern so the folder does not have to exist before the first delivery.
        return reader.parquet(self._folder.child("{receipts}"))

    def open(self, receipts: DataFrame, total_bytes: int | None = None) -> DataFrame:
        """Add each file's `content` to its receipt, or null if the file is missing.

        Receipts are much smaller than their files, so the partition count is based on the `total_bytes`
        to be read, which defaults to the total size of all landed files.
        """
        if total_bytes is None:
            total_bytes = self._all_receipts().agg(F.sum("size_bytes")).first()[0] or 0
        num_partitions = max(
            total_bytes // _BYTES_PER_TASK, self.spark.sparkContext.defaultParallelism
        )
        return _with_content(
            receipts.repartition(num_partitions, "upload_id"), self._folder.path
        )

    def _all_receipts(self) -> DataFrame:
        if not self._folder.exists("receipts"):
            return create_empty_df(self.spark, RECEIPTS)
        return self.spark.read.schema(to_ddl(RECEIPTS)).parquet(
            self._folder.child("receipts")
        )


def uploads_from_files(
    spark: SparkSession, path: str, shop_id: int, started_by: str | None = None
) -> DataFrame:
    """Read the files at `path` as uploads for one shop, using the modification time as `received_at`.

    IDs are derived from each file's path and modification time, so resubmitting a folder adds only new or
    modified files. All files are included, regardless of size or name. Raises FileNotFoundError if there are none.
    """
    folder = Folder(spark, path)
    if not (modification_times := folder.files()):
        raise FileNotFoundError(path)
    root = re.match(r"[^:]+:(//[^/]*)?", folder.path)[0]
    file_rows = [
        (name.removeprefix(f"{root}/"), millis)
        for name, millis in modification_times.items()
    ]
    files = _with_content(
        spark.createDataFrame(file_rows, "location string, millis bigint"), root
    )
    upload_key = concat_ws(
        "|", lit(shop_id), concat(lit(f"{root}/"), "location"), col("millis") * 1000
    )
    return files.select(
        shiftrightunsigned(xxhash64(upload_key), 1).alias("upload_id"),
        lit(shop_id).cast("bigint").alias("shop_id"),
        regexp_replace(
            md5(upload_key), "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"
        ).alias("job_id"),
        substring_index("location", "/", -1).alias("file_name"),
        lit(started_by).cast("string").alias("started_by"),
        timestamp_millis("millis").alias("received_at"),
        coalesce("content", lit(b"")).alias("content"),
    )
