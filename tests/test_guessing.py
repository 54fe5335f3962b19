"""Tests for delimiter and date format inference on free-form and standard uploads."""

from collections import defaultdict

from tests.brute_force import parse_all_uploads
from tests.support import assert_same_rows, make_date, collect_rows, upload, values
from tillbook.plans.uploads import free_form_upload_parse
from tillbook.schemas import CLEAN_SALES, DAY
from tillbook.sources.warehouse import Warehouse

DATE_FORMATS = [
    "%d %B %Y",
    "%b %d, %Y",
    "%d-%b-%y",
    "%A, %d %B %Y",
    "%a %b %d %Y 09:30",
    "%m/%d/%Y",
    "%m/%d/%y 1:05 PM",
    "%d.%m.%y",
    "%y-%m-%d",
    "%Y%m%d",
    "%Y %b %d",
    "%dth of %B %Y",
]


def file_of(dates: list[str], delimiter: str = ",") -> str:
    records = [
        ["Date", "Item", "Qty"],
        *([f'"{text}"', "Rye", str(n)] for n, text in enumerate(dates)),
    ]
    return "".join(delimiter.join(record) + "\n" for record in records)


def test_dates_round_trip_across_formats_and_delimiters(spark, source):
    days = [make_date("2025-07-28", n) for n in range(21)]
    delimiters = (":~^# \x1f" * 2)[: len(DATE_FORMATS)]
    files = map(
        file_of,
        ([f"{day:{date_format}}" for day in days] for date_format in DATE_FORMATS),
        delimiters,
    )
    source.add("uploads", *(upload(n, text) for n, text in enumerate(files)))

    parsed_df = free_form_upload_parse(spark, source.path)

    dates_by_format = defaultdict(list)
    for upload_id, _, delimiter, sale_date in values(
        parsed_df, "upload_id", "quantity", "delimiter", DAY
    ):
        dates_by_format[DATE_FORMATS[upload_id], delimiter].append(sale_date)

    assert dates_by_format == dict.fromkeys(zip(DATE_FORMATS, delimiters), days)


def test_flags_ambiguous_date_order_and_rejects_inconsistent_order(
    spark, source, target
):
    dates_per_file = [
        ["04/01/2025", "04/02/2025"],
        ["04/01/2025"],
        ["04/13/2025"],
        ["2025-04-01"],
        ["04/13/2025", "13/04/2025"],
    ]
    source.add(
        "uploads",
        *(upload(n, file_of(dates)) for n, dates in enumerate(dates_per_file)),
    )

    parsed_df = free_form_upload_parse(spark, source.path, target).filter(
        "quantity = 0"
    )

    assert values(parsed_df, "upload_id", DAY, "date_order", "is_ambiguous") == [
        (0, make_date("2025-04-01"), "month_day_year", True),
        (1, make_date("2025-01-04"), "day_month_year", True),
        (2, make_date("2025-04-13"), "month_day_year", False),
        (3, make_date("2025-04-01"), None, False),
    ]
    verdicts_df = Warehouse(spark, target).table("guessed_upload_verdicts").read()
    assert (4, "bad_date") in values(verdicts_df, "upload_id", "verdict")


def test_free_form_uploads_support_mixed_date_formats_and_custom_delimiters(
    spark, source, target
):
    mixed_dates = [
        "03-JUL-75",
        "July 3rd, 74",
        "Thu, 3 Sept 2025",
        "7/13/25",
        "20250703",
    ]
    source.add("uploads", upload(1, file_of(["2025-04-01"])))
    source.add(
        "free_form_uploads",
        upload(1, file_of(mixed_dates, "\x01")),
        upload(2, file_of(["3 Julyy 2025"], "!")),
    )

    parsed_df = free_form_upload_parse(spark, source.path, target)

    expected_dates = [
        "1975-07-03",
        "2074-07-03",
        "2025-09-03",
        "2025-07-13",
        "2025-07-03",
    ]
    assert values(parsed_df, "origin", "upload_id", "quantity", DAY) == [
        *(
            ("free_form_uploads", 1, n, make_date(text))
            for n, text in enumerate(expected_dates)
        ),
        ("uploads", 1, 0, make_date("2025-04-01")),
    ]


def test_standard_format_files_match_reference_parser(spark, tables):
    accepted = [
        result for result in parse_all_uploads(tables) if result.verdict == "ok"
    ]
    expected = [
        {"upload_id": result.upload["upload_id"]} | row
        for result in accepted
        for row in result.rows.values()
    ]

    parsed_df = free_form_upload_parse(spark, tables)

    accepted_ids = [result.upload["upload_id"] for result in accepted]
    standard_df = parsed_df.filter("origin = 'uploads'").filter(
        parsed_df["upload_id"].isin(accepted_ids)
    )
    assert_same_rows(standard_df.select("upload_id", *CLEAN_SALES), expected)
    assert all(row[DAY] for row in collect_rows(parsed_df))
