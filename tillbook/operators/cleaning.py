"""Parse and validate raw uploads, producing a verdict per file and clean sales rows.

uploads -> extract_normalized_records -> cast_records -+-> validate_uploads
                                                       '-> get_clean_sales
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_if,
    format_string,
    get,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from tillbook.functions.dates import to_local_date, parse_day, parse_instant
from tillbook.functions.numbers import parse_quantity
from tillbook.functions.text import (
    NO_VARIATION,
    null_if_missing,
    strip,
    variation_or_default,
)
from tillbook.operators.headers import ACCEPTED_HEADERS, map_headers
from tillbook.operators.relational import keep_last
from tillbook.schemas import CLEAN_SALES, DAY, SALES_KEY, SHOP_DAY
from tillbook.sources.delimited import (
    most_frequent_delimiter,
    split_files,
    split_records,
    unquote,
)

ACCEPTED = "ok"

# File rejection reasons in priority order. If several apply, the first is the file's verdict.
REJECTION_REASONS = {
    "not_csv": "the file name does not end in .csv",
    "unreadable": "the file is empty, is not UTF-8 or has a badly quoted cell",
    "long_row": "a record has more cells than the header",
    "header_clash": "two different headers stand for the same column name",
    "missing_column": "a required column is absent",
    "bad_date": "a record has a missing or invalid date",
    "bad_quantity": "a quantity is infinite or too large",
}

NAME_FIELDS = ["item_name", "item_variation_name", "category_name"]
MAX_BAD_DATE_EXAMPLES = 5
MAX_REPORTED_HEADERS = 25

_UPLOAD_KEY = ["upload_id", *SALES_KEY]


def is_csv(file_name: Column) -> Column:
    """Check whether the untrimmed file name ends in `.csv` (case-insensitive)."""
    return file_name.rlike(r"(?i)\.csv\z")


def extract_raw_records(
    uploads: DataFrame,
    detect_delimiter: Callable[[Column], Column] = most_frequent_delimiter,
) -> DataFrame:
    """Return one row per record with each sales field's raw text (null if absent) and structural error flags.

    Each error flag is a boolean column named after a key of `REJECTION_REASONS`. An upload without records
    produces one row with a null `record_no`. The `time_zone` column is passed through if present.
    """
    has_missing_fields = array_size("missing_fields") > 0
    headers_seen = array_join(F.slice("clean_headers", 1, MAX_REPORTED_HEADERS), ", ")
    header_note = format_string(
        "%s not among %s", array_join("missing_fields", ", "), headers_seen
    )
    files_df = map_headers(split_files(uploads, detect_delimiter)).select(
        "upload_id",
        "shop_id",
        "received_at",
        *({"time_zone"} & set(uploads.columns)),
        (~is_csv(col("file_name"))).alias("not_csv"),
        col("header").isNull().alias("unreadable"),
        "header_clash",
        has_missing_fields.alias("missing_column"),
        when(has_missing_fields, header_note).alias("header_note"),
        "delimiter",
        col("column_of")[DAY].isNotNull().alias("has_day_column"),
        "day_is_instant",
        "column_of",
        array_size("header").alias("width"),
        "body",
    )
    field_exprs = {
        field: unquote(try_element_at("cells", col("column_of")[field]))
        for field in ACCEPTED_HEADERS
    }
    return (
        split_records(files_df)
        .withColumns(field_exprs | {"long_row": array_size("cells") > col("width")})
        .drop("cells", "column_of", "width")
    )


def extract_normalized_records(
    uploads: DataFrame,
    detect_delimiter: Callable[[Column], Column] = most_frequent_delimiter,
) -> DataFrame:
    """Extract raw records, replace missing-value tokens with null and rename the day column to `day_text`."""
    normalized_fields = {
        field: null_if_missing(col(field)) for field in ACCEPTED_HEADERS
    }
    return (
        extract_raw_records(uploads, detect_delimiter)
        .withColumns(normalized_fields)
        .withColumnRenamed(DAY, "day_text")
    )


def cast_records(records: DataFrame, parsed_day: Column) -> DataFrame:
    """Cast the output of `extract_normalized_records` and add the `bad_date` and `bad_quantity` error flags.

    A record's date comes from `parsed_day`, the caller's expression for parsing `day_text`, or from the UTC
    timestamp `sold_at` if the file has no day column. `quantity` becomes the struct returned by `parse_quantity`.
    """
    is_timestamp = col("day_is_instant")
    typed_df = records.withColumns(
        {
            "written_day": when(~is_timestamp, parsed_day),
            "sold_at": when(is_timestamp, parse_instant(col("day_text"))),
            **{name: strip(col(name)) for name in NAME_FIELDS},
            "variation_id": variation_or_default(col("variation_id")),
            "quantity": parse_quantity(col("quantity")),
        }
    )
    has_invalid_date = (
        col("has_day_column") & col("written_day").isNull() & col("sold_at").isNull()
    )
    return typed_df.withColumns(
        {
            "bad_date": col("record_no").isNotNull() & has_invalid_date,
            "bad_quantity": col("quantity.units").isNull(),
        }
    )


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Parse uploads in the standard file format into typed records (see `cast_records`)."""
    return cast_records(extract_normalized_records(uploads), parse_day(col("day_text")))


def _first_error_index() -> Column:
    """Return an aggregate for the lowest `REJECTION_REASONS` index among the records' errors, or null if none."""
    return F.min(
        coalesce(
            *(
                when(col(error_col), index)
                for index, error_col in enumerate(REJECTION_REASONS)
            )
        )
    )


def validate_uploads(records: DataFrame) -> DataFrame:
    """Return each upload's `verdict` and, for readable CSV files, its `record_count`."""
    verdict = coalesce(
        get(lit(list(REJECTION_REASONS)), _first_error_index()), lit(ACCEPTED)
    )
    verdicts_df = records.groupBy("upload_id").agg(
        verdict.alias("verdict"), count("record_no").alias("record_count")
    )
    is_readable = ~col("verdict").isin("not_csv", "unreadable")
    return verdicts_df.withColumn(
        "record_count", when(is_readable, col("record_count"))
    )


def _with_sale_day(records: DataFrame) -> DataFrame:
    return records.withColumn(
        DAY, coalesce("written_day", to_local_date(col("sold_at"), col("time_zone")))
    )


def to_sales_records(records: DataFrame) -> DataFrame:
    """Convert typed records with an item name to sales rows dated in their `time_zone`, without deduplicating."""
    sales_df = _with_sale_day(records.dropna(subset="item_name")).withColumn(
        "quantity", col("quantity.units")
    )
    return sales_df.select("upload_id", "received_at", "record_no", *CLEAN_SALES)


def get_clean_sales(records: DataFrame, verdicts_df: DataFrame) -> DataFrame:
    """Return the sales rows of accepted uploads, keeping the last record with an item name per upload and key."""
    accepted_df = verdicts_df.filter(col("verdict") == ACCEPTED).select("upload_id")
    return keep_last(
        to_sales_records(records).join(accepted_df, "upload_id", "left_semi"),
        _UPLOAD_KEY,
        ["record_no"],
    )


def count_rows_per_day(sales: DataFrame) -> DataFrame:
    """Count clean `rows` per upload and day in `to_sales_records` output. File size bounds each product set."""
    products = collect_set(struct("item_name", "variation_id"))
    return sales.groupBy("upload_id", "received_at", *SHOP_DAY).agg(
        size(products).alias("rows")
    )


def summarize_cleaning_losses(records: DataFrame) -> DataFrame:
    """Count the records that cleaning drops and the retained values it modifies, per accepted upload."""

    def last_record_matches(condition: Column) -> Column:
        return F.max(when(condition, col("record_no"))) == F.max("record_no")

    key_stats_df = (
        _with_sale_day(records)
        .groupBy(_UPLOAD_KEY)
        .agg(
            _first_error_index().alias("fault"),
            count("record_no").alias("records"),
            last_record_matches(~col("quantity.is_number")).alias("zeroed"),
            last_record_matches(col("quantity.truncated")).alias("truncated"),
        )
    )
    has_item_name = col("item_name").isNotNull()
    records_per_key = col("records")
    upload_stats_df = key_stats_df.groupBy("upload_id").agg(
        F.min("fault").alias("fault"),
        F.sum(records_per_key).alias("record_count"),
        F.sum(when(has_item_name, 0).otherwise(records_per_key)).alias("no_item"),
        F.sum(when(has_item_name, records_per_key - 1).otherwise(0)).alias(
            "overridden"
        ),
        count_if(has_item_name).alias("clean_rows"),
        count_if(has_item_name & col("zeroed")).alias("quantity_zeroed"),
        count_if(has_item_name & col("truncated")).alias("quantity_truncated"),
        count_if(has_item_name & (col("variation_id") == NO_VARIATION)).alias(
            "code_defaulted"
        ),
    )
    return upload_stats_df.filter(col("fault").isNull()).drop("fault")


def _take_examples(invalid_df: DataFrame, *columns: str) -> DataFrame:
    example_no = row_number().over(Window.partitionBy("upload_id").orderBy("record_no"))
    ranked_df = invalid_df.select(
        "upload_id",
        example_no.alias("example_no"),
        "record_no",
        col("day_text").alias("raw_value"),
        *columns,
    )
    return ranked_df.filter(col("example_no") <= MAX_BAD_DATE_EXAMPLES)


def get_bad_date_examples(records: DataFrame) -> DataFrame:
    """Return each upload's first few records with a missing or invalid date, and the total number of such records."""
    totals_df = (
        records.filter("bad_date")
        .groupBy("upload_id")
        .agg(count("*").alias("bad_records"))
    )
    return _take_examples(records.filter("bad_date")).join(totals_df, "upload_id")


def describe_rejection(verdict: Column) -> Column:
    """Return a human-readable description of a verdict, or null for an accepted file."""
    return coalesce(
        *(when(verdict == code, message) for code, message in REJECTION_REASONS.items())
    )


def with_rejection_reasons(verdicts_df: DataFrame, records: DataFrame) -> DataFrame:
    """Add a user-facing `reason` to rejected uploads, listing the missing columns or the first invalid dates."""
    is_first_missing_column_row = col("missing_column") & (
        coalesce("record_no", lit(1)) == 1
    )
    example = format_string(
        "'%s' in record %d", coalesce("raw_value", lit("")), "record_no"
    )
    examples = sort_array(collect_list(struct("record_no", example.alias("text"))))[
        "text"
    ]
    details_df = (
        _take_examples(
            records.filter(is_first_missing_column_row | col("bad_date")), "header_note"
        )
        .groupBy("upload_id")
        .agg(coalesce(F.max("header_note"), array_join(examples, ", ")).alias("detail"))
    )
    verdict = col("verdict")
    detail = when(verdict.isin("missing_column", "bad_date"), col("detail"))
    reason = when(
        verdict != ACCEPTED, concat_ws(": ", describe_rejection(verdict), detail)
    )
    return (
        verdicts_df.join(details_df, "upload_id", "left")
        .withColumn("reason", reason)
        .drop("detail")
    )


def find_missing_columns(uploads: DataFrame) -> DataFrame:
    """Return the readable uploads that are missing a required field, along with their actual headers."""
    return (
        map_headers(split_files(uploads))
        .filter(array_size("missing_fields") > 0)
        .select(
            "upload_id",
            "missing_fields",
            F.slice("clean_headers", 1, MAX_REPORTED_HEADERS).alias("headers_seen"),
            array_size("clean_headers").alias("header_count"),
        )
    )
