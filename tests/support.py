"""Test data builders and result comparison helpers. All values are synthetic."""

import io
import json
import math
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from tillbook.schemas import INPUT_TABLES

NOON = datetime(2025, 5, 1, 12, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "double": pa.float64(),
    "decimal(5,2)": pa.decimal128(5, 2),
    "decimal(6,2)": pa.decimal128(6, 2),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}


class SourceTables:
    """A directory of Parquet input tables. Each `add` writes a new file for streaming queries to pick up."""

    def __init__(self, root_dir: Path):
        self.path = str(root_dir)
        for table in INPUT_TABLES:
            (root_dir / f"{table}.parquet").mkdir(parents=True)
            self.add(table)

    def add(self, table: str, *rows: dict) -> None:
        schema = pa.schema(
            {name: _ARROW_TYPES[dtype] for name, dtype in INPUT_TABLES[table].items()}
        )
        table_dir = Path(self.path, f"{table}.parquet")
        file_name = f"{len(list(table_dir.iterdir())):04d}.parquet"
        # Write to a hidden file and then rename it, so a running stream never reads a partial file.
        pq.write_table(
            pa.Table.from_pylist(list(rows), schema), table_dir / f"_{file_name}"
        )
        (table_dir / f"_{file_name}").rename(table_dir / file_name)


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def written_plans():
    """Yield a list that captures the physical plan of every DataFrame written within the block."""
    plans = []
    original_write = ClassicDataFrame.write.fget

    def capture_plan(df: DataFrame):
        plans.append(physical_plan(df))
        return original_write(df)

    with patch.object(ClassicDataFrame, "write", property(capture_plan)):
        yield plans


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def read_table_rows(source: str, table: str) -> list[dict]:
    return pq.read_table(f"{source}/{table}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as sorted values, or multiple columns as sorted tuples."""
    rows = sorted(
        (tuple(row.values()) for row in collect_rows(df.select(*columns))),
        key=_nulls_first_key,
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def query_duckdb(source: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(source).glob("*.parquet"):
            if table_path.stem in sql:
                connection.register(table_path.stem, pq.read_table(table_path))
        return pa.table(connection.sql(sql)).to_pylist()


def _nulls_first_key(row) -> list:
    return [(value is not None, value) for value in row]


def _sort_rows(rows: list[dict]) -> list[dict]:
    """Sort rows by non-float columns first, so that floating-point error does not change the order."""
    float_cols = {
        name for row in rows for name, value in row.items() if isinstance(value, float)
    }
    return sorted(
        rows,
        key=lambda row: [
            str(row[name]) for name in sorted(row, key=lambda n: (n in float_cols, n))
        ],
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(df: DataFrame, expected: list[dict]) -> None:
    """Assert that rows match in any order, comparing doubles with a 1e-9 tolerance and other types exactly."""
    actual = collect_rows(df)
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def make_date(iso_date: str, offset_days: int = 0) -> date:
    return date.fromisoformat(iso_date) + timedelta(offset_days)


def make_timestamp(offset_seconds: float) -> datetime:
    return NOON + timedelta(seconds=offset_seconds)


def make_sale(
    sale_date: str | date, item: str = "Rye", quantity: int = 1, **overrides
) -> dict:
    row = {
        "shop_id": 1,
        "sale_day_manual": make_date(str(sale_date)),
        "item_name": item,
        "variation_id": "NA",
    }
    measures = {
        name: Decimal(str(overrides[name]))
        for name in ("temperature", "humidity", "precipitation")
        if name in overrides
    }
    return (
        row
        | {"quantity": quantity, "is_holiday": 0, "is_local_event": 0}
        | overrides
        | measures
    )


def make_batch_row(
    batch_id: int,
    line_no: int,
    sale_date: str | None,
    item: str | None = "Rye",
    quantity=1,
    **overrides,
) -> dict:
    row = {"batch_id": batch_id, "line_no": line_no, "shop_id": 1, "received_at": NOON}
    return (
        row
        | {
            "sale_day_manual": sale_date and make_date(sale_date),
            "item_name": item,
            "quantity": quantity,
        }
        | overrides
    )


def upload(upload_id: int, content: str | bytes, **overrides) -> dict:
    row = {
        "upload_id": upload_id,
        "shop_id": 1,
        "job_id": f"run-{upload_id}",
        "file_name": "sales.csv",
    }
    return (
        row
        | {
            "received_at": NOON,
            "content": content.encode() if isinstance(content, str) else content,
        }
        | overrides
    )


def make_weather_response(
    fetch_id: int, payload: str | None = None, **overrides
) -> dict:
    row = {
        "fetch_id": fetch_id,
        "shop_id": 1,
        "start_date": make_date("2025-04-01"),
        "end_date": make_date("2025-04-30"),
    }
    return (
        row | {"fetched_at": NOON, "http_status": 200, "payload": payload} | overrides
    )


def make_hourly_payload(**hourly_fields) -> str:
    return json.dumps({"hourly": hourly_fields})


def make_temperature_payload(temps_by_day: dict[str, float | None]) -> str:
    """Build a payload with one noon temperature per day."""
    return make_hourly_payload(
        time=[f"{day}T12:00" for day in temps_by_day],
        temperature_2m=list(temps_by_day.values()),
    )


def make_weather_reading(reading_id: int, obs_time: str, **overrides) -> dict:
    row = {"reading_id": reading_id, "shop_id": 1, "arrived_at": NOON}
    return row | {"obs_time": datetime.fromisoformat(obs_time)} | overrides


def make_till_line(
    line_id: int, created_at: str | None, quantity: int | None = 1, **overrides
) -> dict:
    row = {
        "line_id": line_id,
        "shop_id": 1,
        "created_at": created_at,
        "arrived_at": NOON,
    }
    return row | {"item_name": "Rye", "quantity": quantity} | overrides


def run(job_id: str, status: str = "QUEUED", **overrides) -> dict:
    return {
        "job_id": job_id,
        "shop_id": 1,
        "kind": "INGEST_ENRICH",
        "started_at": NOON,
        "status": status,
    } | overrides


def make_event(job_id: str, seq: int, **overrides) -> dict:
    return {"job_id": job_id, "seq": seq, "event_time": make_timestamp(seq)} | overrides
