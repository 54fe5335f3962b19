"""Unit and property-based tests for column expressions."""

import decimal
from datetime import UTC, date, datetime, timedelta

import pytest
from dateutil.easter import easter
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit

from tests import brute_force
from tests.support import collect_rows
from tillbook.functions import dates, holidays, numbers, text

STRING_ARRAY_TYPE = "array<string>"

# Each example is a batch of values, evaluated in a single Spark job.
hypothesis_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def evaluate(spark, column_fn, inputs: list, data_type: str = "string") -> list:
    input_df = spark.createDataFrame(
        list(enumerate(inputs)), f"place int, value {data_type}"
    )
    result_df = input_df.select("place", column_fn(col("value")).alias("result")).sort(
        "place"
    )
    return [row["result"] for row in collect_rows(result_df)]


def assert_cases(spark, column_fn, cases: dict, data_type: str = "string") -> None:
    assert dict(zip(cases, evaluate(spark, column_fn, list(cases), data_type))) == cases


def text_list_strategy(*fragments: list[str]):
    """Build a strategy for lists of strings, each concatenating one sample from every fragment list."""
    return st.lists(
        st.tuples(*map(st.sampled_from, fragments)).map("".join),
        min_size=80,
        max_size=80,
    )


def test_strip_removes_only_surrounding_unicode_whitespace(spark):
    padded = f"{brute_force.WHITESPACE}a b{brute_force.WHITESPACE}"
    zero_width = "\N{ZERO WIDTH SPACE}"
    assert_cases(
        spark, text.strip, {padded: "a b", " ": "", zero_width: zero_width, None: None}
    )


def test_null_if_missing_requires_exact_token_match(spark):
    assert_cases(
        spark,
        text.null_if_missing,
        {"": None, "N/A": None, "null": None, " NA": " NA", "Null": "Null", "na": "na"},
    )


def test_variation_ids_are_defaulted_but_not_trimmed(spark):
    assert_cases(
        spark, text.variation_or_default, {None: "NA", "": "NA", " ": " ", " r1": " r1"}
    )


def test_clean_header(spark):
    fullwidth_q = "\N{FULLWIDTH LATIN CAPITAL LETTER Q}"
    bom = text.BYTE_ORDER_MARK
    cases = {
        " Order  Date ": "order_date",
        f"{fullwidth_q}TY": "qty",
        "Item-Name": "item-name",
        f"{bom} a{bom}\t\xa0b": "a_b",
        None: "",
    }
    assert_cases(spark, text.clean_header, cases)


def test_parse_day_accepts_year_first_or_day_first(spark):
    valid = [
        "2025-04-03",
        "03/04/2025",
        " 3.4.2025 ",
        "2025/4/3 9:05",
        "3-4-2025T23:59:59",
    ]
    invalid = [
        "31/02/2025",
        "04/13/2025",
        "3/4/25",
        "2025-04/03",
        "2025-04-03\n",
        "2025-04-03 24:00",
        "",
        None,
    ]
    assert_cases(
        spark,
        dates.parse_day,
        dict.fromkeys(valid, date(2025, 4, 3)) | dict.fromkeys(invalid),
    )


@hypothesis_settings
@given(
    text_list_strategy(
        ["", " "],
        ["2024", "0000", "29", "1", "001"],
        list("-/."),
        ["2", "02", "13"],
        list("-/"),
        ["2023", "29", "7"],
        ["", " 7:05", "T7:60"],
    )
)
def test_parse_day_matches_python(spark, raw_values):
    assert evaluate(spark, dates.parse_day, raw_values) == [
        brute_force.parse_date(value) for value in raw_values
    ]


@hypothesis_settings
@given(
    text_list_strategy(
        ["2024-02-29", "2025-02-29"],
        list("T "),
        ["02:30:00", "23:59:60", "2:30:00"],
        ["", ".999"],
        ["", "Z", "+23:59", "-09:30", "+24:00"],
        ["", " "],
    )
)
def test_parse_instant_matches_python(spark, raw_values):
    timestamps = map(brute_force.read_instant, raw_values)
    expected = [
        ts and ts.astimezone(UTC).replace(tzinfo=None, microsecond=0)
        for ts in timestamps
    ]
    assert evaluate(spark, dates.parse_instant, raw_values) == expected


def test_are_local_minutes_validates_calendar_dates(spark):
    month_days = [(month, day) for month in range(14) for day in range(33)]
    days = [f"{year:04d}-02-29" for year in range(2500)]
    days += [
        f"{year:04d}-{month:02d}-{day:02d}"
        for year in (0, 2024, 2025)
        for month, day in month_days
    ]
    actual = evaluate(
        spark,
        dates.are_local_minutes,
        [["2025-01-01T00:00", f"{day}T23:59"] for day in days],
        STRING_ARRAY_TYPE,
    )
    assert actual == [brute_force.parse_date(day) is not None for day in days]


def test_are_local_minutes_rejects_array_with_any_invalid_element(spark):
    valid = "2025-04-05T00:00"
    invalid = [
        None,
        "",
        f"{valid},{valid}",
        f"{valid}:00",
        f"{valid}\n",
        "2025-04-05T24:00",
        "2025-04-05 00:00",
    ]
    assert not any(
        evaluate(
            spark,
            dates.are_local_minutes,
            [[], None, *([valid, value] for value in invalid)],
            STRING_ARRAY_TYPE,
        )
    )


def test_to_local_date_handles_daylight_saving(spark):
    cases = {
        "2025-09-10T13:59:59Z": date(2025, 9, 10),
        "2025-09-10T14:00:00Z": date(2025, 9, 11),
        "2025-01-10 13:00:00": date(2025, 1, 11),
    }
    assert_cases(
        spark,
        lambda value: dates.to_local_date(
            dates.parse_instant(value), lit("Australia/Sydney")
        ),
        cases,
    )


def test_only_named_time_zones_are_valid(spark):
    invalid = dict.fromkeys(
        [None, "", "australia/perth", "Australia/Nowhere", "+08:00"], "Australia/Sydney"
    )
    assert_cases(
        spark,
        dates.zone_or_default,
        invalid | {"Australia/Perth": "Australia/Perth", "UTC": "UTC"},
    )


def test_to_local_date_handles_short_time_zone_ids(spark):
    def get_local_date(zone):
        return dates.to_local_date(
            lit("2025-07-02 04:30").cast("timestamp_ntz"), dates.zone_or_default(zone)
        )

    assert_cases(
        spark,
        get_local_date,
        dict.fromkeys(["EST", "MST", "HST"], date(2025, 7, 1))
        | {"EST5EDT": date(2025, 7, 2)},
    )


def test_iso_instant_matches_python_isoformat(spark):
    base_ts = datetime(2025, 3, 4, 5, 6, 7, tzinfo=UTC)
    pre_epoch_ts = base_ts.replace(year=1969, microsecond=1)
    timestamps = [
        base_ts,
        base_ts.replace(microsecond=120000),
        base_ts.replace(second=0),
        pre_epoch_ts,
    ]
    assert_cases(
        spark,
        dates.iso_instant,
        {ts: ts.isoformat() for ts in timestamps} | {None: None},
        "timestamp",
    )


def test_sunday_and_monday_based_weekday_numbering(spark):
    wednesday = date(2025, 9, 10)
    sunday = date(2025, 9, 14)
    assert_cases(spark, dates.weekday_from_sunday, {wednesday: 3, sunday: 0}, "date")
    assert_cases(spark, dates.weekday_from_monday, {wednesday: 2, sunday: 6}, "date")


def test_parse_quantity_truncates_toward_zero(spark):
    valid = {
        "3.9": 3,
        "-2.7": -2,
        " 7 ": 7,
        "1e2": 100,
        "0." + "9" * 30: 0,
        "-2147483648.9": -(2**31),
        "0e999": 0,
    }
    non_numeric = dict.fromkeys(
        ["1,200", "5d", ".", "\N{ARABIC-INDIC DIGIT FIVE}", "7\n", None], 0
    )
    out_of_range = dict.fromkeys(["inf", " -INFINITY", "2147483648", "1e" + "9" * 30])
    assert_cases(
        spark,
        lambda value: numbers.parse_quantity(value)["units"],
        valid | non_numeric | out_of_range,
    )


@hypothesis_settings
@given(
    text_list_strategy(
        ["", "-", " +"],
        ["", "0", "0012", "2147483647", "214748364"],
        ["", ".", ".0", ".05", ".80"],
        ["", "e1", "E-2", "e+12", "e"],
    )
)
def test_parse_quantity_matches_python_decimal(spark, raw_values):
    for raw_value, parsed in zip(
        raw_values, evaluate(spark, numbers.parse_quantity, raw_values)
    ):
        number = brute_force.parse_decimal(raw_value)
        units = int(number or 0)
        expected_units = units if -(2**31) <= units < 2**31 else None
        assert parsed == {
            "units": expected_units,
            "is_number": number is not None,
            "truncated": units != (number or 0),
        }


@pytest.mark.parametrize("places", [6, 20])
def test_to_fixed_point_uses_decimal_representation_of_doubles(spark, places):
    literals = [
        "2.675",
        "-0.0000005",
        "0.0000004999",
        "0.30000000000000004",
        "123456.7890125",
        "1e-30",
        "0",
        "-9e11",
    ]
    rounded = {
        float(literal): decimal.Decimal(literal)
        .scaleb(places)
        .to_integral_value(decimal.ROUND_HALF_UP)
        for literal in literals
    }
    parts = {
        value: [*map(int, divmod(scaled.scaleb(20 - places), 10**14))]
        for value, scaled in rounded.items()
    }
    unrepresentable = dict.fromkeys([1e300, float("inf"), None], [None, None])
    assert_cases(
        spark,
        lambda value: array(*numbers.to_fixed_point(value, places)),
        parts | unrepresentable,
        "double",
    )


def test_easter_sunday_matches_dateutil(spark):
    assert_cases(
        spark,
        holidays.easter_sunday,
        {year: easter(year) for year in range(1583, 4100)},
        "int",
    )


def test_is_national_holiday_handles_overlapping_holidays(spark):
    days = [date(2011, 1, 1) + timedelta(n) for n in range(365)]
    assert_cases(
        spark,
        holidays.is_national_holiday,
        {day: brute_force.is_holiday(day) for day in days},
        "date",
    )
