"""Jobs that read, validate and clean uploaded files without modifying the sales table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from tillbook.operators.cleaning import (
    ACCEPTED,
    get_clean_sales,
    summarize_cleaning_losses,
    extract_normalized_records,
    get_bad_date_examples,
    find_missing_columns,
    parse_uploads,
    describe_rejection,
    validate_uploads,
    with_rejection_reasons,
)
from tillbook.operators.guessing import (
    best_delimiter,
    infer_date_orders,
    cast_with_inferred_dates,
)
from tillbook.operators.headers import explode_headers, map_headers
from tillbook.operators.relational import filter_without_pushdown
from tillbook.operators.sheets import unpivot_sheets
from tillbook.operators.shops import with_time_zone
from tillbook.schemas import CLEAN_SALES, UPLOAD_DETAILS
from tillbook.session import checkpoint_df
from tillbook.sources.delimited import split_files, parse_text_records
from tillbook.sources.folder import Scratch
from tillbook.sources.inputs import Inputs
from tillbook.sources.landing import uploads_from_files
from tillbook.sources.warehouse import Warehouse

__all__ = [
    "submit_files",
    "upload_validation",
    "clean_sales_files",
    "free_form_upload_parse",
    "wide_sheet_unpivot",
    "csv_records",
    "header_mapping",
    "missing_column_report",
    "bad_date_examples",
    "cleaning_loss_report",
]

REJECTED_UPLOADS = "rejected_uploads"


def land_uploads(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Write new uploads to the landing folder and return the receipts for all landed uploads."""
    landing = warehouse.landing()
    landing.deliver(inputs.read_documents("uploads"))
    return landing.receipts()


def quarantine_rejected_uploads(verdicts_df: DataFrame, warehouse: Warehouse) -> None:
    """Write the metadata, `verdict` and `reason` of rejected uploads to the quarantine table."""
    rejected_df = verdicts_df.filter(col("verdict") != ACCEPTED).select(
        *UPLOAD_DETAILS, "verdict", "reason"
    )
    warehouse.set_aside(REJECTED_UPLOADS, rejected_df, "upload_id")


def clean_uploads(inputs: Inputs, warehouse: Warehouse, scratch: Scratch) -> DataFrame:
    """Land and validate all uploads, quarantine the rejected ones, and return cleaned sales from the rest."""
    receipts_df = land_uploads(inputs, warehouse)
    records_df = scratch.keep(
        parse_uploads(
            warehouse.landing().open(with_time_zone(receipts_df, inputs.read("shops")))
        )
    )
    verdicts_df = scratch.keep_lookup(
        with_rejection_reasons(validate_uploads(records_df), records_df)
    )
    quarantine_rejected_uploads(receipts_df.join(verdicts_df, "upload_id"), warehouse)
    return get_clean_sales(records_df, verdicts_df)


def submit_files(
    spark: SparkSession,
    target: str,
    *,
    files: str,
    shop_id: int,
    started_by: str | None = None
) -> DataFrame:
    """Write one shop's files to the landing folder and return the job ID assigned to each.

    `files` is a file path, a directory or a glob pattern.
    """
    uploads_df = uploads_from_files(spark, files, shop_id, started_by)
    Warehouse(spark, target).landing().deliver(uploads_df)
    return uploads_df.select(*UPLOAD_DETAILS)


def upload_validation(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Accept or reject each upload as a whole and quarantine the rejected ones.

    A partial load would look like days of low sales, so one invalid record rejects the entire file.
    """
    inputs = Inputs(spark, source)
    warehouse = Warehouse(spark, target)
    verdicts_df = warehouse.publish(
        "upload_verdicts",
        validate_uploads(parse_uploads(inputs.read_documents("uploads"))),
    )
    with_reasons_df = verdicts_df.withColumn(
        "reason", describe_rejection(col("verdict"))
    )
    quarantine_rejected_uploads(
        inputs.read("uploads").join(with_reasons_df, "upload_id"), warehouse
    )
    return verdicts_df


def clean_sales_files(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Parse landed files of any layout into typed rows, deduplicated by key within each file."""
    warehouse = Warehouse(spark, target)
    with Scratch(spark) as scratch:
        sales_df = clean_uploads(Inputs(spark, source), warehouse, scratch)
        return warehouse.publish(
            "clean_sales", sales_df.select("upload_id", *CLEAN_SALES)
        )


def free_form_upload_parse(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Clean uploads leniently, inferring each file's delimiter and date format.

    Reads `uploads` and, if present, third-party exports in `free_form_uploads`; `origin` identifies the
    source table. Each row includes its file's inferred settings, and `is_ambiguous` flags dates with
    more than one valid interpretation. Nothing is merged, because these rows need manual review first.
    """
    inputs = Inputs(spark, source, optional=["free_form_uploads"])
    warehouse = Warehouse(spark, target)
    # Upload IDs are only unique within each table, so qualify them with the table name.
    uploads_df, free_form_df = (
        inputs.read_documents(table).withColumn(
            "upload_id", struct(lit(table).alias("origin"), "upload_id")
        )
        for table in ("uploads", "free_form_uploads")
    )

    def publish(name: str, df: DataFrame) -> DataFrame:
        return warehouse.publish(
            name, df.select("upload_id.*", *df.drop("upload_id").columns)
        )

    with Scratch(spark) as scratch:
        files_df = with_time_zone(
            uploads_df.unionByName(free_form_df), inputs.read("shops")
        )
        text_records_df = scratch.keep(
            extract_normalized_records(files_df, best_delimiter)
        )
        inferred_formats_df = scratch.keep_lookup(infer_date_orders(text_records_df))
        records_df = scratch.keep(
            cast_with_inferred_dates(text_records_df, inferred_formats_df)
        )
        verdicts_df = scratch.keep(validate_uploads(records_df))
        publish("guessed_upload_verdicts", verdicts_df)
        sales_df = get_clean_sales(records_df, verdicts_df).select(
            "upload_id", *CLEAN_SALES
        )
        return publish("guessed_sales", sales_df.join(inferred_formats_df, "upload_id"))


def wide_sheet_unpivot(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Unpivot uploaded sheets from one column per day to one row per product and day, as the merge expects."""
    sales_df = unpivot_sheets(Inputs(spark, source).read_documents("uploads"))
    return Warehouse(spark, target).publish("unpivoted_sales", sales_df)


def csv_records(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Read landed files into untyped records in file order, for inspection and reprocessing."""
    warehouse = Warehouse(spark, target)
    files_df = warehouse.landing().open(land_uploads(Inputs(spark, source), warehouse))
    return parse_text_records(files_df).select(
        "upload_id", "record_no", "delimiter", "cell_count", "cells"
    )


def header_mapping(spark: SparkSession, source: str) -> DataFrame:
    """Report how each header is normalized and which column maps to each sales field."""
    return explode_headers(
        map_headers(split_files(Inputs(spark, source).read_documents("uploads")))
    )


def missing_column_report(spark: SparkSession, source: str) -> DataFrame:
    """Report the required columns missing from each file and the headers found instead."""
    return find_missing_columns(Inputs(spark, source).read_documents("uploads"))


def bad_date_examples(spark: SparkSession, source: str) -> DataFrame:
    """Return each file's first five records without a valid date, along with its total count of such records."""
    records_df = parse_uploads(Inputs(spark, source).read_documents("uploads"))
    # Examples and counts each scan the invalid records, so checkpoint them to parse the files only once.
    bad_dates_df = filter_without_pushdown(records_df, col("bad_date")).select(
        "upload_id", "record_no", "day_text", "bad_date"
    )
    return get_bad_date_examples(checkpoint_df(bad_dates_df))


def cleaning_loss_report(spark: SparkSession, source: str) -> DataFrame:
    """Count the records dropped and values modified by cleaning for each accepted file."""
    inputs = Inputs(spark, source)
    return summarize_cleaning_losses(
        parse_uploads(
            with_time_zone(inputs.read_documents("uploads"), inputs.read("shops"))
        )
    )
