"""Tests for reports with no SQL reference, checked against brute-force results or error bounds."""

import random
from collections import Counter, defaultdict
from statistics import median

import pytest

from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_date,
    collect_rows,
    make_sale,
    read_table_rows,
    upload,
    values,
)
from tillbook.operators.relational import exact_median
from tillbook.reports import uploads
from tillbook.reports.products import item_spellings, product_families
from tillbook.reports.sizing import (
    approx_best_sellers,
    approx_product_counts,
    approx_quantity_quantiles,
)
from tillbook.schemas import DAY, SERIES_KEY


def reference_product_families(sales: list[dict]) -> list[dict]:
    units = Counter()
    for row in sales:
        units[tuple(row[name] for name in SERIES_KEY)] += row["quantity"]
    unvisited, rows = set(units), []
    while unvisited:
        family = [unvisited.pop()]
        for shop_id, name, variation_id in family:
            neighbors = {
                other
                for other in unvisited
                if other[0] == shop_id
                and (other[1] == name or other[2] == variation_id != "NA")
            }
            unvisited -= neighbors
            family += neighbors
        totals = {
            "family_size": len(family),
            "family_units": sum(units[series] for series in family),
        }
        rows += [
            dict(zip(SERIES_KEY, series), family_name=min(family)[1], **totals)
            for series in family
        ]
    return rows


def test_product_families(spark, tables):
    assert_same_rows(
        product_families(spark, tables),
        reference_product_families(read_table_rows(tables, "daily_items_sale")),
    )


def test_long_rename_chain_forms_one_product_family(spark, source):
    names = random.Random(1).sample([f"Loaf {n:03d}" for n in range(300)], 300)
    chain = [
        make_sale("2025-04-01", name, variation_id=str(n + offset))
        for n, name in enumerate(names)
        for offset in (0, 1)
    ]
    source.add(
        "daily_items_sale",
        *chain,
        make_sale("2025-04-01", "Bun", variation_id="7", shop_id=2),
    )

    families_df = (
        product_families(spark, source.path)
        .select("shop_id", "family_name", "family_size")
        .distinct()
    )
    assert values(families_df, *families_df.columns) == [
        (1, "Loaf 000", 600),
        (2, "Bun", 1),
    ]


def test_item_spellings(spark, tables):
    items = defaultdict(lambda: defaultdict(list))
    for row in read_table_rows(tables, "daily_items_sale"):
        items[row["shop_id"], brute_force.clean_header(row["item_name"])][
            row["item_name"]
        ].append(row["quantity"])
    expected = [
        {
            "shop_id": shop_id,
            "item_name": name,
            "spellings": len(spellings),
            "row_count": len(quantities),
            "units": sum(quantities),
        }
        | {
            "main_name": min(
                spellings, key=lambda spelling: (-len(spellings[spelling]), spelling)
            )
        }
        for (shop_id, _), spellings in items.items()
        for name, quantities in spellings.items()
        if len(spellings) > 1
    ]
    assert expected
    assert_same_rows(item_spellings(spark, tables), expected)


def test_product_counts_are_within_five_percent(spark, tables):
    series_by_period = defaultdict(list)
    for row in read_table_rows(tables, "daily_items_sale"):
        periods = [
            ("month", row[DAY].replace(day=1)),
            ("year", row[DAY].replace(month=1, day=1)),
            ("total", None),
        ]
        for period in periods if row["quantity"] > 0 else ():
            series_by_period[period].append(tuple(row[name] for name in SERIES_KEY))

    estimates = collect_rows(approx_product_counts(spark, tables))

    assert len(estimates) == len(series_by_period)
    for row in estimates:
        series = series_by_period[row["grain"], row["period_start"]]
        assert row["row_count"] == len(series)
        assert row["series_estimate"] == pytest.approx(
            len(set(series)), rel=0.05, abs=2
        )


def test_quantity_quantile_rank_error_is_within_half_a_percent(spark, tables):
    groups = defaultdict(list)
    for row in read_table_rows(tables, "daily_items_sale"):
        groups[row["category_name"], row[DAY].isoweekday() % 7].append(row["quantity"])

    estimates = collect_rows(approx_quantity_quantiles(spark, tables))

    assert len(estimates) == len(groups)
    for row in estimates:
        quantities = groups[row["category_name"], row["sale_dow"]]
        assert (
            row["row_count"] == len(quantities)
            and row["p50"] <= row["p90"] <= row["p99"]
        )
        for name, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            assert row[name] in quantities
            assert (
                sum(quantity < row[name] for quantity in quantities)
                <= (quantile + 0.005) * len(quantities) + 1
            )
            assert (
                sum(quantity <= row[name] for quantity in quantities)
                >= (quantile - 0.005) * len(quantities) - 1
            )


def test_best_sellers_are_exact(spark, tables):
    units = Counter()
    for row in read_table_rows(tables, "daily_items_sale"):
        units[row["item_name"]] += max(row["quantity"], 0)
    expected = [
        (name, units_sold, units.total())
        for name, units_sold in units.items()
        if units_sold * 100 >= units.total()
    ]
    assert values(
        approx_best_sellers(spark, tables), "item_name", "units_estimate", "total_units"
    ) == sorted(expected)


@pytest.mark.parametrize("bucket_width", [1, 7, 1000])
def test_exact_median_is_independent_of_bucket_width(spark, bucket_width):
    rng = random.Random(bucket_width)
    groups = {
        size: [rng.randrange(-40, 40) for _ in range(size)]
        for size in (1, 2, 3, 4, 50, 501)
    }
    rows = [(size, n) for size, numbers in groups.items() for n in [*numbers, None]]
    medians_df = exact_median(
        spark.createDataFrame(rows, "size int, n long"), ["size"], "n", bucket_width
    )
    assert values(medians_df, "size", "median") == [
        (size, median(numbers)) for size, numbers in groups.items()
    ]


@pytest.fixture
def two_files(source) -> str:
    first_csv = 'date,item,category,qty\n3/4/2025, Rye ,"N/A",2.5\n31/02/2025,None, NA ,lots\n3/4/2025, Rye ,,inf\n'
    second_csv = "created_at;item;variation;category;sku;qty\n2025-04-03T00:00:00Z; Rye ;a;b;;2.5\n"
    source.add(
        "uploads", upload(1, first_csv), upload(2, second_csv), upload(3, b"\xff")
    )
    return source.path


def test_missing_token_usage(spark, two_files):
    usage_df = uploads.missing_token_usage(spark, two_files)
    assert values(usage_df, "token", "cells", "uploads") == [
        ("", 2, 2),
        ("N/A", 1, 1),
        ("None", 1, 1),
    ]


def test_padded_names(spark, two_files):
    names_df = uploads.padded_names(spark, two_files)
    assert values(names_df, *names_df.columns) == [
        ("category_name", " NA ", "NA", 1, 1),
        ("item_name", " Rye ", "Rye", 3, 2),
    ]


def test_day_readings(spark, two_files):
    actual = values(
        uploads.day_readings(spark, two_files), "raw_value", "cells", "read_as"
    )
    assert actual == [("3/4/2025", 2, make_date("2025-04-03")), ("31/02/2025", 1, None)]


def test_quantity_readings(spark, two_files):
    actual = values(
        uploads.quantity_readings(spark, two_files),
        "raw_value",
        "uploads",
        "units",
        "truncated",
    )
    assert actual == [
        ("2.5", 2, 2, True),
        ("inf", 1, None, False),
        ("lots", 1, 0, False),
    ]


def test_parsing_reports_skip_absent_cells_and_preserve_raw_tokens(spark, source):
    source.add(
        "uploads",
        upload(1, "item,date,qty\nRye,nan,N/A\nRye,,\nRye\n"),
        upload(2, "item\nRye\n"),
    )
    quantities_df = uploads.quantity_readings(spark, source.path)
    days_df = uploads.day_readings(spark, source.path)
    assert values(quantities_df, "raw_value", "cells", "units") == [
        ("", 1, 0),
        ("N/A", 1, 0),
    ]
    assert values(days_df, "raw_value", "cells", "read_as") == [
        ("", 1, None),
        ("nan", 1, None),
    ]


def test_absent_optional_columns(spark, two_files):
    absent_df = uploads.absent_optional_columns(spark, two_files)
    assert values(absent_df, "upload_id", "absent_fields") == [
        (1, ["item_variation_name", "variation_id"])
    ]
