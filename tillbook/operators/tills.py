"""Aggregate till lines into daily totals and reconcile them with stored sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    lit,
    when,
    zeroifnull,
)

from tillbook.functions.dates import to_local_date, parse_instant
from tillbook.functions.text import strip, variation_or_default
from tillbook.operators.relational import join_lookup, filter_without_pushdown
from tillbook.operators.shops import with_time_zone
from tillbook.schemas import DAY, SALES_KEY, SHOP_DAY

# A product's baseline is its mean quantity on the same weekday over this many preceding weeks.
HISTORY_WEEKS = 4
MIN_HISTORY_DAYS = 2
ALERT_PERCENT = 150


def prepare_till_lines(lines: DataFrame, shops: DataFrame) -> DataFrame:
    """Deduplicate till lines, derive sales keys in shop-local time, and set `skip_reason` on invalid lines."""
    deduplicated = lines.select(
        "line_id", "shop_id", "created_at", "item_name", "variation_id", "quantity"
    ).distinct()
    normalized = with_time_zone(deduplicated, shops).select(
        "line_id",
        "shop_id",
        "created_at",
        to_local_date(parse_instant(col("created_at")), col("time_zone")).alias(DAY),
        strip(col("item_name")).alias("item_name"),
        variation_or_default(col("variation_id")).alias("variation_id"),
        coalesce("quantity", lit(0)).alias("quantity"),
    )
    skip_reason = when(col("item_name").isNull(), "no_item").when(
        col(DAY).isNull(), "bad_time"
    )
    return normalized.withColumn("skip_reason", skip_reason)


def get_valid_lines(lines: DataFrame) -> DataFrame:
    """Return the lines from `prepare_till_lines` that have no `skip_reason`."""
    return filter_without_pushdown(lines, col("skip_reason").isNull()).select(
        "line_id", *SALES_KEY, "quantity"
    )


def get_skipped_lines(lines: DataFrame) -> DataFrame:
    """Return the lines from `prepare_till_lines` with a missing item or an invalid timestamp."""
    return lines.filter(col("skip_reason").isNotNull()).drop(DAY)


def aggregate_daily_totals(valid_lines: DataFrame) -> DataFrame:
    """Compute the total `quantity` and `line_count` per sales key."""
    return valid_lines.groupBy(SALES_KEY).agg(
        F.sum("quantity").alias("quantity"), count("*").alias("line_count")
    )


def find_quantity_mismatches(totals: DataFrame, sales: DataFrame) -> DataFrame:
    """Return keys whose till and stored quantities differ, for shop days present in both inputs."""
    till = totals.select(*SALES_KEY, col("quantity").alias("till_quantity"))
    stored = sales.select(*SALES_KEY, col("quantity").alias("stored_quantity"))
    shared_days = (
        till.select(SHOP_DAY)
        .distinct()
        .join(sales.select(SHOP_DAY).distinct(), SHOP_DAY)
    )
    till, stored = (
        join_lookup(df, shared_days, SHOP_DAY, "left_semi") for df in (till, stored)
    )
    joined = till.join(stored, SALES_KEY, "full")
    till_qty = col("till_quantity")
    stored_qty = col("stored_quantity")
    finding = (
        when(stored_qty.isNull(), "only_till")
        .when(till_qty.isNull(), "only_stored")
        .otherwise("differs")
    )
    compared = joined.withColumns(
        {
            "difference": zeroifnull(till_qty) - zeroifnull(stored_qty),
            "finding": finding,
        }
    )
    return compared.filter(col("difference") != 0)


def detect_demand_spikes(totals: DataFrame, sales: DataFrame) -> DataFrame:
    """Return daily totals that exceed `ALERT_PERCENT` of the product's baseline for that weekday."""
    lookback_days = array(
        *(date_sub(DAY, 7 * week) for week in range(1, HISTORY_WEEKS + 1))
    )
    lookups = totals.withColumn("alert_day", col(DAY)).withColumn(
        DAY, explode(lookback_days)
    )
    history = (
        lookups.join(
            sales.select(*SALES_KEY, col("quantity").alias("earlier")), SALES_KEY
        )
        .withColumn(DAY, col("alert_day"))
        .groupBy(*SALES_KEY, "quantity")
        .agg(
            F.sum("earlier").alias("units"),
            count("*").cast("int").alias("history_days"),
        )
    )
    units = col("units")
    day_count = col("history_days")
    # Cross-multiply so rounding cannot trigger an alert for a total exactly at the threshold.
    exceeds_threshold = col("quantity") * day_count * 100 > units * ALERT_PERCENT
    alerts = history.filter(
        (day_count >= MIN_HISTORY_DAYS) & (units > 0) & exceeds_threshold
    )
    return alerts.select(
        *SALES_KEY, "quantity", (units / day_count).alias("expected"), "history_days"
    )
