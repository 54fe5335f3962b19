"""Jobs that flag holidays and local events."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.enrichment import (
    label_calendar_holidays,
    label_local_events,
    label_national_holidays,
    build_national_calendar,
)
from tillbook.operators.merge import get_shop_days
from tillbook.schemas import SALES
from tillbook.sources.folder import Scratch
from tillbook.sources.inputs import Inputs
from tillbook.sources.warehouse import Warehouse

__all__ = [
    "national_holidays",
    "batch_day_holidays",
    "holiday_calendar_override",
    "holiday_flag_update",
    "local_event_flag_update",
]


def national_holidays(spark: SparkSession, source: str) -> DataFrame:
    """List Australia's national holidays for the years that occur in the batches."""
    return build_national_calendar(Inputs(spark, source).read("batch_rows"))


def batch_day_holidays(spark: SparkSession, source: str) -> DataFrame:
    """Flag whether each shop day in the batches is a national holiday."""
    return label_national_holidays(
        get_shop_days(Inputs(spark, source).read("batch_rows"))
    )


def holiday_calendar_override(spark: SparkSession, source: str) -> DataFrame:
    """Label every trading day using a custom regional calendar instead of the national rules."""
    inputs = Inputs(spark, source)
    days = get_shop_days(inputs.read("daily_items_sale"))
    return label_calendar_holidays(
        days, inputs.read("shops"), inputs.read("holiday_calendar")
    )


def _write_flag(
    job_name: str,
    labelled_days: DataFrame,
    flag_col: str,
    inputs: Inputs,
    out: Warehouse,
) -> DataFrame:
    sales = out.sales(inputs)
    with Scratch(out.spark) as scratch:
        days = scratch.keep(labelled_days)
        sales.set_columns(days, [flag_col])
        out.report(job_name, days_processed=days.count())
    return sales.read().select(*SALES)


def holiday_flag_update(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    own_calendar: bool = False
) -> DataFrame:
    """Set `is_holiday` on all sales rows for the days in the batches, and return the table.

    If `own_calendar` is set, use the `holiday_calendar` input instead of the national rules.
    """
    inputs = Inputs(spark, source)
    days = get_shop_days(inputs.read("batch_rows"))
    if own_calendar:
        labelled_days = label_calendar_holidays(
            days, inputs.read("shops"), inputs.read("holiday_calendar")
        )
    else:
        labelled_days = label_national_holidays(days)
    return _write_flag(
        "holiday_flag_update",
        labelled_days,
        "is_holiday",
        inputs,
        Warehouse(spark, target),
    )


def local_event_flag_update(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Set `is_local_event` on all sales rows for the days in the batches, and return the table.

    If the source has no event list, the flag is set to 0 for those days.
    """
    inputs = Inputs(spark, source)
    days = get_shop_days(inputs.read("batch_rows"))
    labelled_days = label_local_events(
        days, inputs.read("shops"), inputs.read("local_events")
    )
    return _write_flag(
        "local_event_flag_update",
        labelled_days,
        "is_local_event",
        inputs,
        Warehouse(spark, target),
    )
