"""Cleaning of names, codes and header cells."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    lower,
    reflect,
    regexp_replace,
    replace,
    translate,
    when,
)

# Code points with the Unicode White_Space property.
_WHITESPACE_CODE_POINTS = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
WHITE_SPACE = "".join(map(chr, _WHITESPACE_CODE_POINTS))
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Strings that spreadsheets and export tools use for missing values.
MISSING_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# Sentinel id for products without a variation; it keeps the sales key non-null.
NO_VARIATION = "NA"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's `trim` removes only ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def null_if_missing(cell: Column) -> Column:
    """Replace cells that exactly match a missing-value token, without trimming, with null."""
    return when(~cell.isin(MISSING_TOKENS), cell)


def variation_or_default(variation_id: Column) -> Column:
    """Return the id unchanged, or `NO_VARIATION` if it is null or empty."""
    return when(variation_id != "", variation_id).otherwise(NO_VARIATION)


def normalise_nfkc(text: Column) -> Column:
    """Apply Unicode NFKC normalisation to non-null text, using the ICU library bundled with Spark."""
    return reflect(lit("com.ibm.icu.text.Normalizer"), lit("compose"), text, lit(True))


def normalise_name(name: Column) -> Column:
    """Normalise a non-null name: apply NFKC, remove byte order marks, trim and collapse whitespace, and lowercase."""
    without_bom = replace(normalise_nfkc(name), lit(BYTE_ORDER_MARK))
    return lower(regexp_replace(strip(without_bom), r"(?U)\s+", " "))


def clean_header(header: Column) -> Column:
    """Normalise a header name for comparison: ` Order  Date ` becomes `order_date`."""
    return translate(normalise_name(coalesce(header, lit(""))), " ", "_")
