"""Delimiter and date format inference for files that do not follow the standard format.

A single value such as `03/04/25` is ambiguous, but a whole file usually is not: each candidate date
order is scored against the file, and the one that parses the most values is applied to every record.
"""

import calendar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_max,
    array_position,
    array_size,
    array_union,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count_if,
    datediff,
    exists,
    format_string,
    get,
    left,
    length,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillbook.functions.dates import to_utc_ntz, parse_iso_date
from tillbook.functions.text import clean_header
from tillbook.operators.cleaning import cast_records
from tillbook.operators.headers import ACCEPTED_HEADERS, INSTANT_HEADER
from tillbook.sources.delimited import DELIMITERS, escape_delimiter

# Candidate date orders, most preferred first. Each maps to the positions of the year, month and day.
DATE_ORDERS = {
    "day_month_year": (2, 1, 0),
    "month_day_year": (2, 0, 1),
    "year_month_day": (0, 1, 2),
}

# A two-digit year resolves to at most this many years before the year its file was received.
_TWO_DIGIT_YEAR_LOOKBACK = 50

_MONTHS = [month.name.lower() for month in calendar.Month]
_MONTH_SPELLINGS = [*_MONTHS, *(name[:3] for name in _MONTHS), "sept"]
_TIME_OF_DAY = r"(?:t|\s+(?:at\s+)?)\d\d?:\d\d.*"
_WEEKDAY = r"\b(?:mon|tue|wed|thu|fri|sat|sun)[a-z]*"
_ORDINAL_SUFFIX = r"(?<=\d)(?:st|nd|rd|th)\b(?:\s+of\b)?"


def best_delimiter(header_line: Column) -> Column:
    """Return the delimiter that yields the most known column names, preferring a standard delimiter on a tie."""
    known_headers = lit(
        [
            INSTANT_HEADER,
            *(header for headers in ACCEPTED_HEADERS.values() for header in headers),
        ]
    )
    unquoted = replace(header_line, lit('"'))
    separators = regexp_extract_all(unquoted, lit(r"[^\p{L}\p{M}\p{N}_\r]"), 0)
    candidates = array_union(lit(list(DELIMITERS)), separators)

    def score_delimiter(delimiter: Column, rank: Column) -> Column:
        names = transform(split(unquoted, escape_delimiter(delimiter)), clean_header)
        return struct(
            array_size(array_intersect(names, known_headers)),
            -rank,
            delimiter.alias("delimiter"),
        )

    return array_max(transform(candidates, score_delimiter))["delimiter"]


def _tokenize_date(text: Column) -> Column:
    """Split a date into word and number tokens, dropping weekday, time and ordinal suffix. Also splits `yyyyMMdd`."""
    cleaned = regexp_replace(
        lower(text), f"{_TIME_OF_DAY}|{_WEEKDAY}|{_ORDINAL_SUFFIX}", " "
    )
    spaced = regexp_replace(cleaned, r"^\s*(\d{4})(\d\d)(\d\d)\s*$", "$1 $2 $3")
    return regexp_extract_all(spaced, lit(r"(\d+|\p{L}+)"))


def _year_of_receipt() -> Column:
    return F.year(to_utc_ntz(col("received_at")))


def _parse_date_parts(
    parts: Column, positions: Column, year_received: Column
) -> Column:
    """Parse three tokens as a date using `positions`, unless a leading full year or a month name sets the order."""
    year_first = get(parts, 0).try_cast("int") >= 1000
    month_name_first, month_name_second = (
        get(parts, index).rlike(r"\D") for index in (0, 1)
    )
    positions = (
        when(year_first, lit(list(DATE_ORDERS["year_month_day"])))
        .when(month_name_first, lit(list(DATE_ORDERS["month_day_year"])))
        .when(month_name_second, lit(list(DATE_ORDERS["day_month_year"])))
        .otherwise(positions)
    )
    return transform(
        array(positions),
        lambda order: _parse_date_in_order(parts, order, year_received),
    )[0]


def _parse_date_in_order(
    parts: Column, positions: Column, year_received: Column
) -> Column:
    year, month, day = (get(parts, get(positions, n)) for n in range(3))
    min_year = year_received - _TWO_DIGIT_YEAR_LOOKBACK
    expanded_year = (min_year + pmod(year.try_cast("int") - min_year, lit(100))).cast(
        "string"
    )
    month_from_name = array_position(
        lit([name[:3] for name in _MONTHS]), left(month, lit(3))
    )
    month_no = when(month.isin(_MONTH_SPELLINGS), month_from_name).otherwise(
        month.try_cast("bigint")
    )
    full_year = when(length(year) == 2, expanded_year).otherwise(year)
    iso_date = format_string("%s-%02d-%02d", full_year, month_no, day.try_cast("int"))
    return when(array_size(parts) == 3, parse_iso_date(iso_date))


def _date_part_positions(order: Column) -> Column:
    return coalesce(
        *(
            when(order == name, lit(list(positions)))
            for name, positions in DATE_ORDERS.items()
        )
    )


def infer_date_orders(records: DataFrame) -> DataFrame:
    """Infer the most likely date order for each upload in `extract_normalized_records` output.

    Returns `delimiter`, `date_order` and `is_ambiguous` per upload. The order that parses the most
    distinct values is chosen. Ties go to the narrowest date range, because a file covers consecutive
    days. The result is ambiguous if another order parses as many values but produces different dates.
    `date_order` is null when all orders give the same result.
    """
    date_text = when(~col("day_is_instant"), col("day_text")).alias("text")
    values = records.select(
        "upload_id", "delimiter", date_text, _year_of_receipt().alias("year")
    ).distinct()
    candidate_dates = (
        values.withColumn("parts", _tokenize_date(col("text")))
        .select(
            "*", posexplode(lit(list(DATE_ORDERS))).alias("preference", "date_order")
        )
        .withColumn(
            "day",
            _parse_date_parts(
                col("parts"), _date_part_positions(col("date_order")), col("year")
            ),
        )
    )
    scores = candidate_dates.groupBy(
        "upload_id", "delimiter", "preference", "date_order"
    ).agg(
        count_if(col("day").isNull()).alias("misses"),
        datediff(F.max("day"), F.min("day")).alias("span"),
        bit_xor(xxhash64("text", "day")).alias("fingerprint"),
    )
    ranking = sort_array(
        collect_list(
            struct("misses", "span", "preference", "date_order", "fingerprint")
        )
    )
    best = col("ranking")[0]

    def differs_from_best(score: Column) -> Column:
        return score["fingerprint"] != best["fingerprint"]

    return (
        scores.groupBy("upload_id", "delimiter")
        .agg(ranking.alias("ranking"))
        .select(
            "upload_id",
            "delimiter",
            when(exists("ranking", differs_from_best), best["date_order"]).alias(
                "date_order"
            ),
            exists(
                "ranking",
                lambda x: differs_from_best(x) & (x["misses"] == best["misses"]),
            ).alias("is_ambiguous"),
        )
    )


def cast_with_inferred_dates(records: DataFrame, date_orders: DataFrame) -> DataFrame:
    """Apply `cast_records`, parsing each file's dates with its inferred date order."""
    order = coalesce("date_order", lit(next(iter(DATE_ORDERS))))
    joined = records.join(
        date_orders.select("upload_id", _date_part_positions(order).alias("_places")),
        "upload_id",
    )
    tokenized = joined.withColumn("_parts", _tokenize_date(col("day_text")))
    day = _parse_date_parts(col("_parts"), col("_places"), _year_of_receipt())
    return cast_records(tokenized, day).drop("_parts", "_places")
