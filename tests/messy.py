"""Generate edge-case data for every input table of a small retail chain.

All data, including the corrupted files and payloads, is synthetic. Values are sampled from
short lists so that ties, duplicates and key collisions are common. The data is heavily skewed
towards shop 1, and shop 9 is missing from the shops table.
"""

import random
from datetime import timedelta

from tests.support import (
    SourceTables,
    make_timestamp,
    make_batch_row,
    make_date,
    make_event,
    make_hourly_payload,
    make_weather_reading,
    make_weather_response,
    run,
    make_sale,
    make_till_line,
    upload,
)

FIRST_DAY = "2025-03-10"
SHOP_IDS = [1, 1, 1, 2, 3, 4, 9]
ITEMS = [
    "Rye",
    "rye",
    " Rye",
    "Caf\xe9",
    "Cafe\N{COMBINING ACUTE ACCENT}",
    "",
    '6" Tart, lemon',
    "\N{CROISSANT}",
]
VARIATION_IDS = ["NA", "NA", "a", "a ", "B"]
NAMES = [None, "", "Bread", "bread"]

DATE_STRINGS = [
    "2025-04-18",
    "18/4/2025",
    " 25.04.2025 ",
    "2025/4/5 7:05",
    "06-04-2025T23:59:59",
    "2011-04-25",
]
BAD_DATE_STRINGS = [
    "31/02/2025",
    "04/13/2025",
    "2025-04/05",
    "5/4/25",
    "",
    "N/A",
    "2025-04-05 25:00",
    "0000-01-01",
    "Total",
]
TIMESTAMP_STRINGS = [
    "2025-04-05T12:59:59Z",
    "2025-04-05T13:00:00Z",
    "2025-04-06 13:59:59.9999999",
    " 2025-04-06T14:00:00 ",
    "2025-04-19T00:30:00+10:30",
    "2025-04-17T20:00:00-04:00",
    "2025-04-25T15:59:59.5Z",
]
BAD_TIMESTAMP_STRINGS = [
    "2025-02-30T10:00:00Z",
    "2025-04-05",
    "2025-04-05T10:00Z",
    "2025-04-05T24:00:00",
    "clock not set",
    "",
]
QUANTITIES = [
    "3",
    "007",
    "-2.7",
    ".5",
    "1.2E1",
    " 7 ",
    "+4.",
    "1,200",
    "5d",
    "0x1F",
    "",
    "NaN",
    "1e-400",
    "2147483647.9",
]
BAD_QUANTITIES = ["inf", "-Infinity", "2147483648", "-2147483649", "1e400"]
CELL_TEXTS = [
    *ITEMS,
    "\xa0Rye\t",
    " ",
    "NA",
    " NA ",
    "null",
    "two\nlines",
    "a\r\n\r\nb",
    "lone\rreturn",
    "x;y|z",
    'say "hi"',
]

HEADERS = [
    [
        "sale_day_manual",
        "item_name",
        "item_variation_name",
        "category_name",
        "variation_id",
        "quantity",
    ],
    [" Order  Date ", "ITEM", "Category", "SKU", "Qty", "Price"],
    ["Item", "SKU", "Created At", "Qty"],
    ["created_at", "Created At", "name", "quantity", "qty", "quantity"],
    [
        "Created At",
        "Date",
        "Item\xa0Name",
        "\N{FULLWIDTH LATIN CAPITAL LETTER Q}ty",
        "Category-Name",
        "",
    ],
    ["order_date", "sale_date", "item", "qty", "qty", "Notes", "notes"],
]
BAD_HEADERS = [
    ["date", "item"],
    ["Date", "date", "item", "qty"],
    ["Weekly report", "", ""],
    [f"c{n}" for n in range(30)],
]

BAD_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    "<html>busy</html>",
    "{}",
    "{} and more",
    "{},{}",
    "{'hourly': {}}",
    '{"hourly": null}',
    '{"hourly": 5}',
    '{"hourly": {"time": null}}',
    '{"hourly": {"time": [], "precipitation": "none"}}',
    '{"hourly": {"time": "2025-04-05T00:00"}}',
    '{"hourly": {"time": ["2025-04-05T00:00"]',
    '[{"hourly": {"time": ["2025-04-05T00:00"]}}]',
    make_hourly_payload(time=["2025-04-05T00:00"]) + "}",
    make_hourly_payload(time=[None]),
    make_hourly_payload(time=[20250405]),
    make_hourly_payload(time=["2025-02-30T00:00"]),
    make_hourly_payload(time=["2025-04-05T00:00:00"]),
    make_hourly_payload(time=["2025-04-05T00:00"], precipitation=[]),
    make_hourly_payload(time=["2025-04-05T00:00"], precipitation=["1.5"]),
    make_hourly_payload(time=["2025-04-05T00:00"], precipitation=[True]),
    make_hourly_payload(time=["2025-04-05T00:00"], weathercode=3),
]


def _random_file(rng: random.Random) -> bytes:
    def sample_value(invalid: list, valid: list, error_rate: float = 0.02):
        return rng.choice(invalid if rng.random() < error_rate else valid)

    def generate_cell(header: str) -> str:
        name = header.lower()
        if "created" in name:
            return sample_value(
                BAD_TIMESTAMP_STRINGS, TIMESTAMP_STRINGS, date_error_rate
            )
        if "date" in name or "day" in name:
            return sample_value(BAD_DATE_STRINGS, DATE_STRINGS, date_error_rate)
        if name.endswith("ty"):
            return sample_value(BAD_QUANTITIES, QUANTITIES, 0.01)
        return rng.choice(
            VARIATION_IDS if name in ("sku", "variation_id") else CELL_TEXTS
        )

    def format_cell(text: str) -> str:
        needs_quotes = delimiter in text or "\n" in text or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    header = sample_value(BAD_HEADERS, HEADERS, 0.1)
    delimiter = rng.choice(",;\t|")
    date_error_rate = sample_value([0.7], [0], 0.1)
    records = [
        [generate_cell(name) for name in header]
        for _ in range(rng.choice([0, 1, 5, 20]))
    ]
    records = [
        sample_value([record[:-1], record[:-1], record + [""]], [record])
        for record in records
    ]
    line_endings = ["\n", "\n", "\r\n", "\n\n", "\r\n\r\n"]
    text = "".join(
        delimiter.join(map(format_cell, record)) + rng.choice(line_endings)
        for record in [header, *records]
    )
    content = (
        rng.choice(["", "", "\N{BYTE ORDER MARK}", "\n"])
        + rng.choice([text, text.rstrip("\r\n")])
    ).encode()
    corrupt_contents = [
        b"",
        b"\n\r\n",
        text.encode("utf-16"),
        content[: len(content) // 2],
        content + b'\n"open',
        content + b'\n"a"b',
    ]
    return sample_value(corrupt_contents, [content], 0.12)


def _random_payload(rng: random.Random) -> str:
    start = rng.randrange(60)
    times = [
        f"{make_date(FIRST_DAY, start + rng.randrange(6))}T{rng.choice([0, 2, 2, 23]):02d}:00"
        for _ in range(16)
    ]
    choices = {
        "temperature_2m": [None, -0.01, 0, 2.675, 18.5, 21.25, 5000],
        "relative_humidity_2m": [None, None, 55, 80],
        "precipitation": [None, 0, 0.1, 0.2, 0.005],
        "weathercode": [None, 3, 3.0, 61],
    }
    arrays = {
        name: [rng.choice(options) for _ in times]
        for name, options in choices.items()
        if rng.random() < 0.9
    }
    nullable_arrays = {
        name: entries if rng.random() < 0.9 else None
        for name, entries in arrays.items()
    }
    return make_hourly_payload(time=times, **nullable_arrays)


def _random_sales(rng: random.Random) -> list[dict]:
    products = [
        (rng.choice(SHOP_IDS), rng.choice(ITEMS), rng.choice(VARIATION_IDS))
        for _ in range(45)
    ]
    rows = []
    for shop_id, item, variation_id in dict.fromkeys(products):
        start = rng.choice([0, 0, 0, 20, 50])
        for n in range(
            start, min(start + rng.choice([1, 13, 14, 70, 70, 70]), 70 - shop_id)
        ):
            if (n + shop_id) % 17 < 2 or rng.random() < 0.15:
                continue
            temperature = 20 if shop_id == 3 else n % 11 * 2.5
            weather = {
                "weather_code": n % 3,
                "temperature": temperature,
                "precipitation": n % 4 / 2,
            }
            fields = {
                "shop_id": shop_id,
                "variation_id": variation_id,
                "item_variation_name": rng.choice(NAMES),
                "category_name": rng.choice(NAMES),
                "is_holiday": rng.choice([0, 1, None]) if n % 9 == 0 else 0,
                "is_local_event": rng.choice([0, 1, None]) if n % 13 == 0 else 0,
            }
            quantity = rng.choice([-3, 0, 1, 2, 2, 3, 4, 4, 90])
            rows.append(
                make_sale(
                    make_date(FIRST_DAY, n),
                    item,
                    quantity,
                    **fields,
                    **rng.choice([weather] * 9 + [{}]),
                )
            )
    return rows


def _random_batch_rows(rng: random.Random) -> list[dict]:
    days = [None, "2011-04-25", "2025-04-05", "2025-04-18", "2025-04-19", "2025-05-01"]
    rows = []
    for batch_id in range(30):
        metadata = {
            "shop_id": rng.choice(SHOP_IDS),
            "received_at": make_timestamp(rng.choice([0, 0, 60, 7200, 90000])),
        }
        for line_no in range(rng.choice([1, 25])):
            fields = {
                "variation_id": rng.choice([None, "", "NA", "a"]),
                "category_name": rng.choice(NAMES[:2]),
            }
            item = rng.choice([None, *ITEMS[:3]])
            quantity = rng.choice([None, 0, 5])
            rows.append(
                make_batch_row(
                    batch_id,
                    line_no,
                    rng.choice(days),
                    item,
                    quantity,
                    **metadata,
                    **fields,
                )
            )
    return rows


def _random_staging_row(rng: random.Random, row_id: int) -> dict:
    days = ["2025-03-09", " 2025-03-10 "] * 8 + [
        None,
        " ",
        "2025-3-9",
        "2025-03-09\n",
        *BAD_DATE_STRINGS,
    ]
    quantities = ["0", "-0", "+3", " 12 ", "2147483647"] * 4 + [
        None,
        "",
        "3.0",
        "-1",
        "\t1",
        *BAD_QUANTITIES,
    ]
    return {
        "row_id": row_id,
        "shop_id": rng.choice(SHOP_IDS),
        "item_name": rng.choice([None, "Unknown", *ITEMS[:3]]),
        "item_variation_name": rng.choice(NAMES),
        "sale_day_manual": rng.choice(days),
        "quantity": rng.choice(quantities),
    }


def _random_till_line(rng: random.Random, line_id: int) -> dict:
    fields = {
        "item_name": rng.choice([None, "\xa0Rye\t", *ITEMS]),
        "variation_id": rng.choice([None, "", *VARIATION_IDS]),
    }
    created_at = rng.choice(TIMESTAMP_STRINGS * 5 + [None, *BAD_TIMESTAMP_STRINGS])
    return make_till_line(
        line_id,
        created_at,
        rng.choice([None, -2, 1, 3, 6]),
        shop_id=rng.choice(SHOP_IDS),
        **fields,
    )


def _random_weather_reading(rng: random.Random, reading_id: int) -> dict:
    special_values = [None, float("nan"), float("inf")]
    return make_weather_reading(
        reading_id,
        f"{make_date('2025-03-25', rng.randrange(14))}T{rng.choice([0, 2, 23]):02d}:00",
        shop_id=rng.choice(SHOP_IDS),
        temperature_2m=rng.choice([*special_values, -0.005, 2.675, 19.125, 3000.0]),
        relative_humidity_2m=rng.choice([*special_values, 60.0, 60.01]),
        precipitation=rng.choice([*special_values, 0.1, 0.005, 9000.0]),
        weathercode=rng.choice([None, 3, 61]),
    )


def _random_run(rng: random.Random, run_number: int) -> dict:
    logs = [
        None,
        "",
        "ERROR: Disk full: retry\n",
        "sale days: 9\nweather days: 2\n",
        "sale days: 1",
        "ERR",
        "x\nERROR: cut",
    ]
    started_at = make_timestamp(rng.choice([0, 0.12, 43199.999999, 43200]))
    return run(
        f"run-{run_number}",
        rng.choice(["QUEUED", "RUNNING", "SUCCESS", "SUCCESS", "FAILED", "PENDING"]),
        shop_id=rng.choice(SHOP_IDS),
        kind=rng.choice(["INGEST_ENRICH", "BACKFILL"]),
        started_at=started_at,
        finished_at=rng.choice(
            [
                None,
                *(
                    started_at + timedelta(seconds=s)
                    for s in (-5, 0, 1.5, 1.75, 1200, 1200.5)
                ),
            ]
        ),
        log=rng.choice(logs),
        ready_for_prediction=rng.choice([None, True, True, False]),
    )


def _random_events(rng: random.Random, run_number: int) -> list[dict]:
    messages = [
        None,
        None,
        "",
        "0",
        "OR: glued",
        "ERROR: ",
        "a\nERROR:  disk FULL \nb",
        " ERROR: no",
        "sale days: 7",
    ]
    messages += ["weather days: 3", "weather days: 3\r", "weather days: 1234567890"]
    return [
        make_event(
            f"run-{run_number}",
            seq,
            event_time=make_timestamp(rng.choice([-60, 0, 30.25, 50000])),
            status=rng.choice(
                [
                    None,
                    None,
                    "RUNNING",
                    "SUCCESS",
                    "SUCCESS",
                    "FAILED",
                    "QUEUED",
                    "success",
                ]
            ),
            ready=rng.choice([None, None, True, True, False]),
            message=rng.choice(messages),
        )
        for seq in rng.sample(range(-3, 30), rng.choice([0, 1, 6]))
    ]


def populate_messy_tables(source: SourceTables, seed: int = 7) -> None:
    """Populate all tables. Streamable tables are shuffled and split into three files, some with duplicate rows."""
    rng = random.Random(seed)

    def write_shuffled_files(
        table: str, rows: list[dict], add_duplicates: bool = True
    ) -> None:
        rows = rows + (rng.sample(rows, len(rows) // 4) if add_duplicates else [])
        rng.shuffle(rows)
        for part in range(3):
            source.add(table, *rows[part::3])

    source.add(
        "shops",
        {
            "shop_id": 1,
            "area": "Quay",
            "region": "east",
            "latitude": -33.0,
            "time_zone": "Australia/Sydney",
        },
        {
            "shop_id": 2,
            "area": "Quay",
            "region": "west",
            "longitude": 116.0,
            "time_zone": "Australia/Perth",
        },
        {"shop_id": 3, "area": "Downs", "time_zone": "Australia/Nowhere"},
        {"shop_id": 4},
    )
    source.add("daily_items_sale", *_random_sales(rng))
    holidays = [
        {
            "holiday_date": make_date(FIRST_DAY, rng.randrange(9)),
            "holiday_name": rng.choice([None, *ITEMS]),
            "region": region,
        }
        for region in [None, "east", "east", "West"] * 5
    ]
    write_shuffled_files("holiday_calendar", holidays)
    event_days = [
        None,
        make_date("2025-04-05"),
        make_date("2025-04-18"),
        make_date("2025-04-19"),
    ]
    areas = [None, "Quay", "quay ", "Downs"]
    events = [
        {"event_id": n, "event_date": rng.choice(event_days), "area": rng.choice(areas)}
        for n in range(16)
    ]
    write_shuffled_files("local_events", events)

    file_names = ["a.csv"] * 20 + [
        "B.CSV",
        ".csv",
        "a.csv ",
        "a.csv\n",
        "a.csv.bak",
        "a_csv",
    ]
    uploads = [
        upload(
            n,
            _random_file(rng),
            shop_id=rng.choice(SHOP_IDS),
            received_at=make_timestamp(rng.randrange(5)),
            file_name=rng.choice(file_names),
        )
        for n in range(300)
    ]
    write_shuffled_files("uploads", uploads, add_duplicates=False)
    http_results = [(200, payload) for payload in BAD_PAYLOADS]
    http_results += [
        (rng.choice([200] * 8 + [None, 503]), _random_payload(rng)) for _ in range(150)
    ]
    date_range = {
        "start_date": make_date(FIRST_DAY),
        "end_date": make_date(FIRST_DAY, 30),
    }
    responses = [
        make_weather_response(
            n,
            payload,
            http_status=status,
            shop_id=rng.choice(SHOP_IDS),
            fetched_at=make_timestamp(rng.randrange(3)),
            **date_range,
        )
        for n, (status, payload) in enumerate(http_results)
    ]
    write_shuffled_files("weather_responses", responses, add_duplicates=False)

    write_shuffled_files("batch_rows", _random_batch_rows(rng))
    write_shuffled_files(
        "staging_rows",
        [_random_staging_row(rng, n) for n in range(600)],
        add_duplicates=False,
    )
    write_shuffled_files("till_lines", [_random_till_line(rng, n) for n in range(1500)])
    write_shuffled_files(
        "hourly_weather", [_random_weather_reading(rng, n) for n in range(300)]
    )
    write_shuffled_files(
        "job_runs", [_random_run(rng, n) for n in range(200, 400)], add_duplicates=False
    )
    write_shuffled_files(
        "run_events", [row for n in range(190, 400) for row in _random_events(rng, n)]
    )
