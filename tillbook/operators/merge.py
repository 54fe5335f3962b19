"""Upserts of daily totals into the sales table by natural key."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    shiftright,
    struct,
    unix_date,
    when,
)

from tillbook.functions.dates import weekday_from_sunday
from tillbook.functions.text import variation_or_default
from tillbook.operators.relational import partition_by_range, keep_last
from tillbook.schemas import CLEAN_SALES, DAY, FLAGS, SALES_KEY, SALES_VALUES, SHOP_DAY

_BATCH_ORDER = ["received_at", "batch_id"]


def revision(source_col: str, line_col: str) -> Column:
    """Build a revision struct that sorts by received time, then upload or batch ID, then line number."""
    return struct(
        "received_at",
        col(source_col).alias("source_id"),
        col(line_col).cast("bigint").alias("line_no"),
    )


def get_valid_batch_rows(batches: DataFrame) -> DataFrame:
    """Drop batch rows without a date or item name, and fill null variation IDs and quantities with defaults."""
    return batches.dropna(subset=[DAY, "item_name"]).withColumns(
        {
            "variation_id": variation_or_default(col("variation_id")),
            "quantity": coalesce("quantity", lit(0)),
        }
    )


def get_latest_revisions(df: DataFrame, source_col: str, line_col: str) -> DataFrame:
    """Return the latest row for each sales key, with its `revision`."""
    latest = keep_last(df, SALES_KEY, ["received_at", source_col, line_col])
    return latest.select(*CLEAN_SALES, revision(source_col, line_col).alias("revision"))


def get_latest_batch_rows(batches: DataFrame) -> DataFrame:
    """Return the latest valid batch row for each sales key, ready to upsert."""
    return get_latest_revisions(get_valid_batch_rows(batches), "batch_id", "line_no")


def with_weekday(sales: DataFrame) -> DataFrame:
    """Derive the sales table's `sale_dow`."""
    return sales.withColumn("sale_dow", weekday_from_sunday(DAY))


def upsert(sales: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `get_latest_revisions` output into the existing sales.

    Matched keys take the incoming names and quantity, including nulls, and keep their weather and
    flags. New keys are inserted with null weather and both flags set to 0. Rows older than the stored
    revision are ignored, so merges are idempotent and can be applied in any order.
    """
    source = updates.select(
        *SALES_KEY, struct(*SALES_VALUES, "revision").alias("_incoming")
    )
    joined = sales.withColumn("_stored", lit(True)).join(source, SALES_KEY, "full")
    incoming = col("_incoming")
    use_incoming = incoming.isNotNull() & (
        col("revision").isNull() | (incoming["revision"] >= col("revision"))
    )
    values = {
        name: when(use_incoming, incoming[name]).otherwise(col(name))
        for name in [*SALES_VALUES, "revision"]
    }
    flags = {
        name: when(col("_stored"), col(name)).otherwise(0).cast(dtype)
        for name, dtype in FLAGS.items()
    }
    return with_weekday(joined.withColumns(values | flags).drop("_stored", "_incoming"))


def get_shop_days(df: DataFrame) -> DataFrame:
    """Return the distinct (shop, day) pairs, excluding null dates."""
    return df.select(SHOP_DAY).filter(col(DAY).isNotNull()).distinct()


def _block_and_bit() -> tuple[Column, Column]:
    """Return the 64-day block index for a row's date and its single-bit mask within that block."""
    return shiftright(unix_date(DAY), 6), expr(f"shiftleft(1L, unix_date({DAY}) & 63)")


def build_day_masks(shop_days: DataFrame) -> DataFrame:
    """Encode shop days as bitmasks, one row per shop and 64-day block, for joining on `in_day_mask`."""
    block, bit = _block_and_bit()
    return shop_days.groupBy(col("shop_id").alias("_shop"), block.alias("_block")).agg(
        bit_or(bit).alias("_mask")
    )


def in_day_mask() -> Column:
    """Return a join condition matching rows whose shop day is set in a `build_day_masks` bitmask."""
    block, bit = _block_and_bit()
    return (
        (col("shop_id") == col("_shop"))
        & (block == col("_block"))
        & (bit.bitwiseAND(col("_mask")) != 0)
    )


def number_batch_days(batches: DataFrame) -> DataFrame:
    """Number the distinct days per batch and shop in ascending order, and add their date range and count."""
    days = get_valid_batch_rows(batches).select("batch_id", *SHOP_DAY).distinct()
    day_window = Window.partitionBy("batch_id", "shop_id").orderBy(DAY)
    unbounded_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return days.withColumns(
        {
            "day_no": row_number().over(day_window),
            "first_day": F.min(DAY).over(unbounded_window),
            "last_day": F.max(DAY).over(unbounded_window),
            "day_count": count("*").over(unbounded_window).cast("int"),
        }
    )


def find_duplicate_batch_keys(batches: DataFrame) -> DataFrame:
    """Find keys duplicated within a batch and the quantity discarded by keeping only the last line."""
    lines = (
        get_valid_batch_rows(batches)
        .select("batch_id", *SALES_KEY, "line_no", "quantity")
        .distinct()
    )
    kept_quantity = max_by("quantity", "line_no")
    key_stats = lines.groupBy("batch_id", *SALES_KEY).agg(
        count("*").alias("row_count"),
        F.max("line_no").alias("kept_line_no"),
        kept_quantity.alias("kept_quantity"),
        (F.sum("quantity") - kept_quantity).alias("discarded_quantity"),
    )
    return key_stats.filter(col("row_count") > 1)


def _get_range_start_states(versions: DataFrame, sales: DataFrame) -> DataFrame:
    """Return the prior values and version count per key and range partition, with `final_version` set on the last."""
    range_summaries = versions.groupBy(*SALES_KEY, "stretch").agg(
        count("*").alias("versions"),
        max_by("values", struct(*_BATCH_ORDER)).alias("closing"),
    )
    stored = sales.select(*SALES_KEY, struct(*SALES_VALUES).alias("stored"))
    key_window = Window.partitionBy(SALES_KEY).orderBy("stretch")
    cumulative_versions = F.sum("versions").over(key_window)
    return range_summaries.join(stored, SALES_KEY, "left").select(
        *SALES_KEY,
        "stretch",
        coalesce(lag("closing").over(key_window), "stored").alias("opening"),
        (cumulative_versions - col("versions")).alias("versions_before"),
        when(lead("stretch").over(key_window).isNull(), cumulative_versions).alias(
            "final_version"
        ),
    )


def build_change_feed(batches: DataFrame, sales: DataFrame) -> DataFrame:
    """Build a change feed comparing each batch's version of a key with the previous version.

    A key can have any number of versions, so they are compared within range partitions, each
    initialized from a summary of the preceding partitions.
    """
    deduplicated = keep_last(
        get_valid_batch_rows(batches), ["batch_id", *SALES_KEY], ["line_no"]
    )
    order_cols = [*SALES_KEY, *_BATCH_ORDER]
    versions = partition_by_range(
        deduplicated.select(*order_cols, struct(*SALES_VALUES).alias("values")),
        order_cols,
    )
    version_window = Window.partitionBy(*SALES_KEY, "stretch").orderBy(_BATCH_ORDER)
    with_previous = versions.join(
        _get_range_start_states(versions, sales), [*SALES_KEY, "stretch"]
    ).withColumns(
        {
            "version_no": (
                col("versions_before") + row_number().over(version_window)
            ).cast("int"),
            "previous": coalesce(lag("values").over(version_window), "opening"),
        }
    )
    old, new = col("previous"), col("values")
    change_kind = (
        when(old.isNull(), "insert")
        .when(old.eqNullSafe(new), "unchanged")
        .otherwise("update")
    )
    return with_previous.select(
        "batch_id",
        *SALES_KEY,
        "version_no",
        change_kind.alias("change_kind"),
        old["quantity"].alias("old_quantity"),
        new["quantity"].alias("new_quantity"),
        col("version_no").eqNullSafe(col("final_version")).alias("is_current"),
    )
