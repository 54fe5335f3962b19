"""Tests for unpivoting wide-format sheets with one column per date."""

from tests.brute_force import WHITESPACE, parse_date, parse_decimal, parse_all_uploads
from tests.support import assert_same_rows, make_date, upload, values
from tillbook.plans.uploads import wide_sheet_unpivot
from tillbook.schemas import DAY

# Synthetic sheet with deliberate data quality issues.
SHEET = """Item;SKU;"1/4/2025";Total;2025-04-02;01.04.2025;31/04/2025
 Rye ;r1;2.9;9;-1;lots;5;beyond
N/A;r2;1;1;1;1;1
Bun;;inf
"""


def test_unpivots_date_columns_for_records_with_item_name(spark, source):
    ignored_files = (
        "item,date,1/4/2025\nRye,x,1\n",
        "item,created_at,1/4/2025\nRye,x,1\n",
        "sku,1/4/2025\na,1\n",
        b"\xff",
    )
    source.add(
        "uploads",
        upload(9, SHEET, file_name="april.txt"),
        *(upload(*args) for args in enumerate(ignored_files)),
    )
    april_1 = make_date("2025-04-01")
    april_2 = make_date("2025-04-02")

    unpivoted_df = wide_sheet_unpivot(spark, source.path)

    assert values(
        unpivoted_df,
        "record_no",
        "column_no",
        DAY,
        "item_name",
        "variation_id",
        "quantity",
    ) == [
        (1, 3, april_1, "Rye", "r1", 2),
        (1, 5, april_2, "Rye", "r1", -1),
        (1, 6, april_1, "Rye", "r1", 0),
        (3, 3, april_1, "Bun", "NA", None),
        (3, 5, april_2, "Bun", "NA", 0),
        (3, 6, april_1, "Bun", "NA", 0),
    ]


def test_sample_sheets_match_brute_force(spark, sample):
    expected = []
    for parsed in parse_all_uploads(sample):
        field_positions = {
            column["field"]: column["column_no"]
            for column in parsed.columns
            if column["chosen"]
        }
        date_columns = {
            column["column_no"]: sale_date
            for column in parsed.columns
            if (sale_date := parse_date(column["raw_header"]))
        }
        for record_no, record in enumerate(
            parsed.records if DAY not in field_positions else (), start=1
        ):
            cells = dict(enumerate(record, start=1))
            row = {
                name: cells.get(field_positions.get(name))
                for name in ("item_name", "item_variation_name", "category_name")
            }
            row = {name: text and text.strip(WHITESPACE) for name, text in row.items()}
            row |= {name: parsed.upload[name] for name in ("upload_id", "shop_id")}
            row |= {
                "record_no": record_no,
                "variation_id": cells.get(field_positions.get("variation_id")) or "NA",
            }
            for column_no, sale_date in (
                date_columns.items() if row["item_name"] is not None else ()
            ):
                number = parse_decimal(cells.get(column_no)) or 0
                quantity = int(number) if -(2**31) - 1 < number < 2**31 else None
                expected.append(
                    row | {"column_no": column_no, DAY: sale_date, "quantity": quantity}
                )
    assert expected
    assert_same_rows(wide_sheet_unpivot(spark, sample), expected)
