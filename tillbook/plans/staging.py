"""Jobs that backfill the sales table from historical, unpivoted sales sheets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillbook.operators.staging import (
    find_rule_violations,
    get_rows_to_promote,
    get_valid_rows,
)
from tillbook.schemas import FLAGS
from tillbook.sources.inputs import Inputs
from tillbook.sources.warehouse import Warehouse

__all__ = ["staging_load", "staging_violations", "staging_promote"]


def staging_violations(spark: SparkSession, source: str) -> DataFrame:
    """List the rule violations for each imported row, with the offending raw value."""
    return find_rule_violations(Inputs(spark, source).read("staging_rows")).select(
        "row_id", "rule", "shop_id", "raw_value"
    )


def staging_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load valid imported rows into the typed staging table, and quarantine invalid rows.

    Validation is stricter than for uploads: values are never rounded or defaulted, and negatives are invalid.
    """
    raw_rows = Inputs(spark, source).read("staging_rows")
    out = Warehouse(spark, target)
    out.publish("invalid_staging_rows", find_rule_violations(raw_rows))
    return out.publish("staging_sales", get_valid_rows(raw_rows))


def staging_promote(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Insert staged rows that are missing from the sales table, and return the inserted rows.

    This extends the training history for forecasts. Existing sales rows are never overwritten.
    """
    inputs = Inputs(spark, source)
    out = Warehouse(spark, target)
    sales = out.sales(inputs)
    promoted = out.publish(
        "promoted_sales",
        get_rows_to_promote(staging_load(spark, source, out.path), sales.read()),
    )
    sales.append(promoted.withColumns(dict.fromkeys(FLAGS, lit(0))))
    return promoted
