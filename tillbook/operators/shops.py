"""Enrichment of rows with shop settings, using defaults for missing values."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tillbook.functions.dates import DEFAULT_TIME_ZONE, zone_or_default


class Location(NamedTuple):
    """Fallback coordinates and time zone for shops with missing settings."""

    latitude: float = -33.8908
    longitude: float = 151.2495
    time_zone: str = DEFAULT_TIME_ZONE


def with_settings(df: DataFrame, shops: DataFrame, *setting_cols: str) -> DataFrame:
    """Left-join the given columns from `shops`; unknown shops get nulls.

    The shops table grows with the chain, so Spark decides whether to broadcast it based on its size.
    """
    return df.join(shops.select("shop_id", *setting_cols), "shop_id", "left")


def with_time_zone(
    df: DataFrame, shops: DataFrame, default: str = DEFAULT_TIME_ZONE
) -> DataFrame:
    """Add the shop's `time_zone`, falling back to `default` if it is missing or invalid."""
    validated_shops = shops.withColumn(
        "time_zone", zone_or_default(col("time_zone"), default)
    )
    return with_settings(df, validated_shops, "time_zone").fillna(
        {"time_zone": default}
    )


def with_location(
    df: DataFrame, shops: DataFrame, default: Location = Location()
) -> DataFrame:
    """Add `latitude`, `longitude` and `time_zone`, filling nulls in each column independently from `default`."""
    joined = with_settings(df, shops, *Location._fields)
    return joined.withColumns(
        {name: coalesce(name, lit(value)) for name, value in default._asdict().items()}
    )
