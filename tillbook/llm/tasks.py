"""Helpers for running NumPy code on executors, batching text to limit memory usage."""

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8, struct

import tillbook
from tillbook.llm.texts import TextBatch, slice_by_size
from tillbook.sources.folder import Scratch

BATCH_BYTES = 2**20
_BYTES_PER_ROW = 64
_ARCHIVE = "tillbook-tasks.zip"


def distribute_package() -> None:
    """Ship the tillbook package to the executors once per application, so they do not need it installed."""
    spark = SparkSession.active()
    package_dir = Path(tillbook.__file__).parent
    if not package_dir.is_dir() or any(
        name.endswith(_ARCHIVE) for name in spark.sparkContext.listFiles
    ):
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    scratch_dir = Scratch(spark).until_exit()
    scratch_dir.create_bytes(_ARCHIVE, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(scratch_dir.child(_ARCHIVE))


def sanitise_text(text: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit(""))).alias("text")


def iter_text_batches(
    texts: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Return row slices of about `batch_bytes` each, without splitting any text."""
    return slice_by_size(
        pc.binary_length(texts).to_numpy() + _BYTES_PER_ROW, batch_bytes
    )


def map_text_batches(
    func: Callable[..., pa.Array],
    result_type: str,
    text: Column | str,
    *extra_cols: Column | str
) -> Column:
    """Apply `func(texts, *extra_cols)` to batches of rows as an Arrow UDF that returns one value per row."""
    distribute_package()

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts, *extra_arrays = batch.flatten()
            for row_slice in iter_text_batches(texts):
                yield func(
                    TextBatch(texts[row_slice]),
                    *(column[row_slice] for column in extra_arrays)
                )

    return arrow_udf(process_batches, result_type)(
        struct(sanitise_text(text), *extra_cols)
    )
