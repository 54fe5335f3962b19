"""Reports on each shop's products, derived from its sales."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    max_by,
    min_by,
    struct,
    when,
)

from tillbook.functions.text import NO_VARIATION, normalise_name
from tillbook.operators.components import find_connected_components
from tillbook.operators.relational import join_lookup
from tillbook.schemas import DAY, SERIES_KEY
from tillbook.session import checkpoint_df
from tillbook.sources.inputs import Inputs

__all__ = ["product_catalog", "product_families", "item_spellings"]


def product_catalog(spark: SparkSession, source: str) -> DataFrame:
    """List each shop's products with their latest names, sales date range and category count."""
    sales_df = Inputs(spark, source).read("daily_items_sale")
    # Names rarely change, so a numeric pre-aggregation by name leaves few rows for the string comparisons.
    name_stats_df = sales_df.groupBy(
        *SERIES_KEY, "item_variation_name", "category_name"
    ).agg(
        F.min(DAY).alias("first_day"),
        F.max(DAY).alias("last_day"),
        count("*").alias("day_count"),
        F.sum("quantity").alias("units"),
    )

    def latest_non_null(col_name: str) -> Column:
        return max_by(col_name, when(col(col_name).isNotNull(), col("last_day"))).alias(
            col_name
        )

    return name_stats_df.groupBy(SERIES_KEY).agg(
        latest_non_null("item_variation_name"),
        latest_non_null("category_name"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.sum("day_count").alias("day_count"),
        F.sum("units").alias("units"),
        count_distinct("category_name").alias("category_count"),
    )


def _link_names_by_code(series_df: DataFrame) -> DataFrame:
    """Build an edge from each item name to the smallest name sharing its variation ID, avoiding all-pairs edges."""
    with_variation_df = series_df.filter(col("variation_id") != NO_VARIATION)
    parents_df = with_variation_df.groupBy("shop_id", "variation_id").agg(
        F.min("item_name").alias("parent")
    )
    edges_df = join_lookup(
        with_variation_df, parents_df, ["shop_id", "variation_id"]
    ).filter(col("item_name") != col("parent"))
    return edges_df.select("shop_id", col("item_name").alias("node"), "parent")


def product_families(spark: SparkSession, source: str) -> DataFrame:
    """Group each shop's products into families: connected components linked by renames and variation ID changes.

    A forecast would treat a renamed product as new; its family links it to its earlier sales history.
    Products with the same name always belong to one family, so the graph has one node per name.
    """
    sales_df = Inputs(spark, source).read("daily_items_sale")
    series_df = checkpoint_df(
        sales_df.groupBy(SERIES_KEY).agg(F.sum("quantity").alias("units"))
    )
    components_df = find_connected_components(
        _link_names_by_code(series_df), "shop_id"
    ).withColumnRenamed("node", "item_name")
    with_root_df = series_df.join(components_df, ["shop_id", "item_name"], "left")
    members_df = with_root_df.withColumn("family_name", coalesce("root", "item_name"))
    family_key = ["shop_id", "family_name"]
    totals_df = members_df.groupBy(family_key).agg(
        count("*").alias("family_size"), F.sum("units").alias("family_units")
    )
    return join_lookup(members_df, totals_df, family_key).select(
        *SERIES_KEY, "family_name", "family_size", "family_units"
    )


def item_spellings(spark: SparkSession, source: str) -> DataFrame:
    """Find a shop's item names that differ only in case, whitespace or Unicode normalization form.

    Keys are matched exactly, so each spelling has a separate sales history. `main_name` is the spelling
    with the most rows; ties go to the lexicographically smallest.
    """
    normalized_key = ["shop_id", "folded"]
    spellings_df = checkpoint_df(
        Inputs(spark, source)
        .read("daily_items_sale")
        .groupBy("shop_id", "item_name")
        .agg(count("*").alias("row_count"), F.sum("quantity").alias("units"))
        .withColumn("folded", normalise_name(col("item_name")))
    )
    main_name = min_by("item_name", struct(-col("row_count"), "item_name"))
    items_df = spellings_df.groupBy(normalized_key).agg(
        main_name.alias("main_name"), count("*").alias("spellings")
    )
    spelling_variants_df = join_lookup(
        spellings_df, items_df.filter(col("spellings") > 1), normalized_key
    )
    return spelling_variants_df.select(
        "shop_id", "item_name", "main_name", "spellings", "row_count", "units"
    )
