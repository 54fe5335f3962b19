"""Jobs that process individual till lines."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.tills import (
    get_valid_lines,
    aggregate_daily_totals,
    prepare_till_lines,
    find_quantity_mismatches,
    get_skipped_lines,
)
from tillbook.session import checkpoint_df
from tillbook.sources.folder import Scratch
from tillbook.sources.inputs import Inputs
from tillbook.sources.warehouse import Warehouse

__all__ = ["till_line_days", "till_daily_totals", "till_reconciliation"]

SKIPPED_LINES = "skipped_till_lines"


def till_line_days(spark: SparkSession, source: str) -> DataFrame:
    """Return each till line with its local trading day and sales key, or its skip reason."""
    inputs = Inputs(spark, source)
    return prepare_till_lines(inputs.read("till_lines"), inputs.read("shops"))


def till_daily_totals(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Aggregate till lines into daily totals by each shop's local date and quarantine invalid lines."""
    warehouse = Warehouse(spark, target)
    with Scratch(spark) as scratch:
        lines_df = scratch.keep(till_line_days(spark, source))
        warehouse.set_aside(SKIPPED_LINES, get_skipped_lines(lines_df), "line_id")
        return warehouse.publish(
            "till_daily_totals", aggregate_daily_totals(get_valid_lines(lines_df))
        )


def till_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Return the sales keys whose till totals differ from the stored daily quantities.

    Only shop days present on both sides are compared, so a missing till export is not reported as a mismatch.
    """
    totals_df = checkpoint_df(
        aggregate_daily_totals(get_valid_lines(till_line_days(spark, source)))
    )
    return find_quantity_mismatches(
        totals_df, Inputs(spark, source).read("daily_items_sale")
    )
