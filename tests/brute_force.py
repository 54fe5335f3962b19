"""Brute-force reference implementation of file parsing and ingestion, one character and one row at a time."""

import json
import re
import unicodedata
from dataclasses import dataclass, field
from datetime import UTC, date, datetime, time, timedelta
from decimal import ROUND_HALF_UP, Decimal
from zoneinfo import ZoneInfo, available_timezones

from dateutil.easter import easter

from tests.support import read_table_rows
from tillbook.schemas import DAY, SALES_KEY, WEATHER

# The file format's header names and missing-value tokens, defined independently of the library's lists.
ACCEPTED_HEADERS = {
    "sale_day_manual": ["sale_day_manual", "sale_date", "order_date", "date"],
    "item_name": ["item_name", "name", "item"],
    "item_variation_name": [
        "item_variation_name",
        "item_variation",
        "variation_name",
        "variation",
    ],
    "category_name": ["category_name", "category", "cat_name"],
    "variation_id": ["variation_id", "item_variation_id", "sku"],
    "quantity": ["quantity", "qty"],
}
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
WEATHER_VARIABLES = [
    "temperature_2m",
    "relative_humidity_2m",
    "precipitation",
    "weathercode",
]

WHITESPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f"
)
HEADER_TO_FIELD = {
    header: name for name, headers in ACCEPTED_HEADERS.items() for header in headers
}
TIME_ZONES = available_timezones()


def parse_file(content: bytes) -> tuple[str, list[list[str]]] | None:
    """Return the file's delimiter and all records (header first), or None if it is unreadable."""
    try:
        text = content.decode("utf-8-sig")
    except UnicodeDecodeError:
        return None
    first_line = next((line for line in re.split("\r?\n", text) if line), "")
    delimiter = max(",;\t|", key=first_line.count)
    records, cells, cell, state = [], [], "", "start"
    for token in re.findall("\r\n|.", text, re.DOTALL) + [None]:
        if state == "quoted":
            if token is None:
                return None
            state, cell = ("closed", cell) if token == '"' else (state, cell + token)
        elif token == '"' and state != "plain":
            state, cell = "quoted", cell + ('"' if state == "closed" else "")
        elif token == delimiter:
            cells, cell, state = cells + [cell], "", "start"
        elif token in ("\n", "\r\n", None):
            if cells or state != "start":
                records.append(cells + [cell])
            cells, cell, state = [], "", "start"
        elif state == "closed":
            return None
        else:
            state, cell = "plain", cell + token
    return (delimiter, records) if records else None


def clean_header(header: str) -> str:
    normalised = (
        unicodedata.normalize("NFKC", header)
        .replace("\N{BYTE ORDER MARK}", "")
        .strip(WHITESPACE)
    )
    return re.sub(f"[{WHITESPACE}]+", "_", normalised).lower()


def parse_date(text: str | None) -> date | None:
    match = re.fullmatch(
        r"(\d+)([-/.])(\d\d?)\2(\d+)(?:[ T](\d\d?(?::\d\d){1,2}))?",
        (text or "").strip(" "),
        re.ASCII,
    )
    if not match:
        return None
    year, day = sorted([match[1], match[4]], key=len, reverse=True)
    try:
        time(*map(int, (match[5] or "0").split(":")))
        return (
            date(int(year), int(match[3]), int(day))
            if len(year) == 4 and len(day) <= 2
            else None
        )
    except ValueError:
        return None


def read_instant(text: str | None) -> datetime | None:
    text = (text or "").strip(" ")
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?",
        text,
        re.ASCII,
    ):
        return None
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def parse_decimal(text: str | None) -> Decimal | None:
    pattern = r"[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)"
    text = (text or "").strip(" ")
    return (
        Decimal(text) if re.fullmatch(pattern, text, re.ASCII | re.IGNORECASE) else None
    )


@dataclass
class ParsedUpload:
    """Parsed content and validation results for one upload."""

    upload: dict
    faults: list[str] = field(default_factory=list)
    delimiter: str | None = None
    columns: list[dict] = field(default_factory=list)
    missing: list[str] = field(default_factory=list)
    records: list[list[str | None]] = field(default_factory=list)
    bad_dates: list[tuple[int, str | None]] = field(default_factory=list)
    without_item: int = 0
    rows: dict[tuple, dict] = field(default_factory=dict)
    numbers: dict[tuple, Decimal | None] = field(default_factory=dict)

    @property
    def verdict(self) -> str:
        return self.faults[0] if self.faults else "ok"


def _describe_columns(header: list[str]) -> list[dict]:
    cleaned_headers = [clean_header(raw) for raw in header]
    field_by_header = (
        HEADER_TO_FIELD
        if DAY in map(HEADER_TO_FIELD.get, cleaned_headers)
        else HEADER_TO_FIELD | {"created_at": DAY}
    )
    index_by_field = {
        field_by_header.get(name): i
        for i, name in enumerate(cleaned_headers)
        if header.index(header[i]) == i
    }
    return [
        {
            "column_no": i + 1,
            "raw_header": header[i],
            "clean_header": name,
            "field": field_by_header.get(name),
            "chosen": name in field_by_header
            and index_by_field[field_by_header[name]] == i,
        }
        for i, name in enumerate(cleaned_headers)
    ]


def _parse_records(parsed: ParsedUpload, time_zone: ZoneInfo) -> bool:
    """Populate the rows and invalid dates of `parsed`, and return whether any quantity is out of range."""
    column_by_field = {
        column["field"]: column for column in parsed.columns if column["chosen"]
    }
    out_of_range = False
    for record_no, record in enumerate(parsed.records, start=1):
        cells = {
            name: dict(enumerate(record, start=1)).get(column["column_no"])
            for name, column in column_by_field.items()
        }
        if (
            DAY in column_by_field
            and column_by_field[DAY]["clean_header"] == "created_at"
        ):
            timestamp = read_instant(cells[DAY])
            day = timestamp and timestamp.astimezone(time_zone).date()
        else:
            day = parse_date(cells.get(DAY))
        if DAY in column_by_field and not day:
            parsed.bad_dates.append((record_no, cells[DAY]))

        quantity = parse_decimal(cells.get("quantity"))
        if quantity is not None and not -(2**31) - 1 < quantity < 2**31:
            out_of_range = True
        elif cells.get("item_name") is None:
            parsed.without_item += 1
        else:
            row = {
                "shop_id": parsed.upload["shop_id"],
                DAY: day,
                "variation_id": cells.get("variation_id") or "NA",
            }
            for name in ("item_name", "item_variation_name", "category_name"):
                row[name] = cells.get(name) and cells[name].strip(WHITESPACE)
            parsed.rows[get_sales_key(row)] = row | {"quantity": int(quantity or 0)}
            parsed.numbers[get_sales_key(row)] = quantity
    return out_of_range


def parse_upload(upload: dict, time_zone: str | None) -> ParsedUpload:
    parsed = ParsedUpload(
        upload, [] if upload["file_name"].lower().endswith(".csv") else ["not_csv"]
    )
    content = parse_file(upload["content"])
    if content is None:
        parsed.faults.append("unreadable")
        return parsed
    parsed.delimiter, (header, *records) = content
    parsed.records = [
        [None if cell in MISSING_TOKENS else cell for cell in record]
        for record in records
    ]
    parsed.columns = _describe_columns(header)
    present_fields = {column["field"] for column in parsed.columns}
    parsed.missing = [
        name for name in (DAY, "item_name", "quantity") if name not in present_fields
    ]
    out_of_range = _parse_records(
        parsed, ZoneInfo(time_zone if time_zone in TIME_ZONES else "Australia/Sydney")
    )
    known_headers = [
        clean_header(raw) for raw in set(header) if clean_header(raw) in HEADER_TO_FIELD
    ]
    error_conditions = {
        "long_row": any(len(record) > len(header) for record in records),
        "header_clash": len(known_headers) > len(set(known_headers)),
        "missing_column": parsed.missing,
        "bad_date": parsed.bad_dates,
        "bad_quantity": out_of_range,
    }
    parsed.faults += [name for name, failed in error_conditions.items() if failed]
    return parsed


def parse_all_uploads(source_dir: str) -> list[ParsedUpload]:
    """Parse all uploads in the order they were received."""
    time_zone_by_shop = {
        shop["shop_id"]: shop["time_zone"]
        for shop in read_table_rows(source_dir, "shops")
    }
    uploads = sorted(
        read_table_rows(source_dir, "uploads"),
        key=lambda row: (row["received_at"], row["upload_id"]),
    )
    return [parse_upload(row, time_zone_by_shop.get(row["shop_id"])) for row in uploads]


def get_sales_key(row: dict) -> tuple:
    return tuple(row[name] for name in SALES_KEY)


def is_holiday(day: date) -> bool:
    easter_holidays = [easter(day.year) - timedelta(2), easter(day.year) + timedelta(1)]
    return day in easter_holidays or f"{day:%d.%m}" in (
        "01.01",
        "26.01",
        "25.04",
        "25.12",
        "26.12",
    )


def _aggregate_hourly_weather(hourly_rows: list[list]) -> dict:
    temperatures, humidities, precipitation, codes = (
        [value for value in column if value is not None] for column in zip(*hourly_rows)
    )

    def round_or_none(value: Decimal | int, limit: int) -> Decimal | None:
        in_range = abs(value) < limit - Decimal("0.005")
        return (
            Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)
            if in_range
            else None
        )

    return {
        "weather_code": int(max(sorted(codes), key=codes.count)) if codes else None,
        "temperature": (
            round_or_none(sum(temperatures) / len(temperatures), 1000)
            if temperatures
            else None
        ),
        "humidity": (
            round_or_none(sum(humidities) / len(humidities), 1000)
            if humidities
            else None
        ),
        "precipitation": round_or_none(sum(precipitation), 10_000),
    }


def parse_weather_response(response: dict) -> tuple[str, dict[date, dict]]:
    """Return the response's status and, if it is usable, its weather aggregated by day."""
    if response["http_status"] != 200:
        return "no_reply" if response["http_status"] is None else "http_error", {}
    try:
        body = json.loads(
            response["payload"],
            parse_float=Decimal,
            parse_int=Decimal,
            parse_constant=int,
        )
        hourly = body.get("hourly")
    except (AttributeError, TypeError, ValueError):
        return "bad_json", {}
    if hourly is None or isinstance(hourly, dict) and hourly.get("time") in (None, []):
        return "empty", {}
    if not isinstance(hourly, dict) or not isinstance(
        timestamps := hourly["time"], list
    ):
        return "malformed", {}

    days = [
        re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d", str(timestamp))
        and parse_date(timestamp)
        for timestamp in timestamps
    ]
    columns = [
        [None] * len(timestamps) if hourly.get(name) is None else hourly[name]
        for name in WEATHER_VARIABLES
    ]
    lengths_match = all(
        isinstance(column, list) and len(column) == len(timestamps)
        for column in columns
    )
    if not (
        all(days)
        and lengths_match
        and all(
            isinstance(value, Decimal | None) for column in columns for value in column
        )
    ):
        return "malformed", {}
    rows_by_day = {
        day: [row for row_day, *row in zip(days, *columns) if row_day == day]
        for day in set(days)
    }
    return "usable", {
        day: _aggregate_hourly_weather(rows_by_day[day]) for day in rows_by_day
    }


def compute_daily_weather(source_dir: str) -> dict[tuple, dict]:
    responses = sorted(
        read_table_rows(source_dir, "weather_responses"),
        key=lambda row: (row["fetched_at"], row["fetch_id"]),
    )
    return {
        (response["shop_id"], day): values
        for response in responses
        for day, values in parse_weather_response(response)[1].items()
    }


def compute_merged_sales(
    source_dir: str, parsed_uploads: list[ParsedUpload]
) -> dict[tuple, dict]:
    """Upsert the accepted uploads into the existing sales in order, and return the rows by sales key."""
    sales = {
        get_sales_key(row): row
        for row in read_table_rows(source_dir, "daily_items_sale")
    }
    for parsed in parsed_uploads:
        for key, row in parsed.rows.items() if parsed.verdict == "ok" else ():
            sales[key] = (
                sales.get(
                    key, dict.fromkeys(WEATHER) | {"is_holiday": 0, "is_local_event": 0}
                )
                | row
            )
    return {
        key: row | {"sale_dow": row[DAY].isoweekday() % 7} for key, row in sales.items()
    }


def compute_ingested_sales(
    source_dir: str,
    parsed_uploads: list[ParsedUpload],
    weather: dict[tuple, dict] | None = None,
) -> list[dict]:
    """Enrich the uploaded days in the `compute_merged_sales` result, using the latest weather by default."""
    sales = compute_merged_sales(source_dir, parsed_uploads)
    affected_shop_days = {
        key[:2]
        for parsed in parsed_uploads
        if parsed.verdict == "ok"
        for key in parsed.rows
    }
    weather = compute_daily_weather(source_dir) if weather is None else weather
    area_by_shop = {
        shop["shop_id"]: shop["area"] for shop in read_table_rows(source_dir, "shops")
    }
    events = {
        (row["area"], row["event_date"])
        for row in read_table_rows(source_dir, "local_events")
        if row["area"] is not None
    }
    for (shop_id, day, *_), row in sales.items():
        if (shop_id, day) in affected_shop_days:
            row |= weather.get((shop_id, day), {})
            row |= {
                "is_holiday": int(is_holiday(day)),
                "is_local_event": int((area_by_shop.get(shop_id), day) in events),
            }
    return list(sales.values())
