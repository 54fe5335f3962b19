"""Column groups and declared schemas. A schema maps column names to Spark SQL type names."""

Schema = dict[str, str]

SALES_TABLE = "daily_items_sale"
LEDGER_TABLE = "job_runs"

DAY = "sale_day_manual"
SHOP_DAY = ["shop_id", DAY]
SERIES_KEY = ["shop_id", "item_name", "variation_id"]
SALES_KEY = ["shop_id", DAY, "item_name", "variation_id"]
SALES_VALUES = ["item_variation_name", "category_name", "quantity"]

CLEAN_SALES: Schema = {
    "shop_id": "bigint",
    DAY: "date",
    "item_name": "string",
    "variation_id": "string",
    "item_variation_name": "string",
    "category_name": "string",
    "quantity": "int",
}
WEATHER: Schema = {
    "weather_code": "int",
    "temperature": "decimal(5,2)",
    "humidity": "decimal(5,2)",
    "precipitation": "decimal(6,2)",
}
FLAGS: Schema = {"is_holiday": "smallint", "is_local_event": "smallint"}

SALES: Schema = CLEAN_SALES | WEATHER | FLAGS
SALES_WITH_WEEKDAY: Schema = CLEAN_SALES | {"sale_dow": "smallint"} | WEATHER | FLAGS

# `revision` identifies the source record that last wrote a row, so that older data cannot overwrite it.
STORED_SALES: Schema = SALES_WITH_WEEKDAY | {
    "revision": "struct<received_at:timestamp,source_id:bigint,line_no:bigint>"
}

SHOPS: Schema = {
    "shop_id": "bigint",
    "shop_name": "string",
    "area": "string",
    "region": "string",
    "latitude": "double",
    "longitude": "double",
    "time_zone": "string",
}
UPLOAD_DETAILS: Schema = {
    "upload_id": "bigint",
    "shop_id": "bigint",
    "job_id": "string",
    "file_name": "string",
    "started_by": "string",
    "received_at": "timestamp",
}
UPLOADS: Schema = UPLOAD_DETAILS | {"content": "binary"}
BATCH_ROWS: Schema = {
    "batch_id": "bigint",
    "line_no": "int",
    "received_at": "timestamp",
} | CLEAN_SALES
STAGING_ROWS: Schema = {
    "row_id": "bigint",
    "shop_id": "bigint",
    "item_name": "string",
    "item_variation_name": "string",
    "category_name": "string",
    DAY: "string",
    "quantity": "string",
}
TILL_LINES: Schema = {
    "line_id": "bigint",
    "shop_id": "bigint",
    "created_at": "string",
    "arrived_at": "timestamp",
    "item_name": "string",
    "variation_id": "string",
    "quantity": "int",
}
WEATHER_RESPONSES: Schema = {
    "fetch_id": "bigint",
    "shop_id": "bigint",
    "start_date": "date",
    "end_date": "date",
    "fetched_at": "timestamp",
    "http_status": "int",
    "error_text": "string",
    "payload": "string",
}
ARCHIVE_DAYS: Schema = {
    "shop_id": "bigint",
    DAY: "date",
    "fetched_at": "timestamp",
    "fetch_id": "bigint",
} | WEATHER
HOURLY_VARIABLES: Schema = {
    "temperature_2m": "double",
    "relative_humidity_2m": "double",
    "precipitation": "double",
    "weathercode": "int",
}
HOURLY_WEATHER: Schema = {
    "reading_id": "bigint",
    "shop_id": "bigint",
    "obs_time": "timestamp_ntz",
    "arrived_at": "timestamp",
} | HOURLY_VARIABLES
HOLIDAY_CALENDAR: Schema = {
    "holiday_date": "date",
    "holiday_name": "string",
    "region": "string",
}
LOCAL_EVENTS: Schema = {
    "event_id": "bigint",
    "event_date": "date",
    "area": "string",
    "event_name": "string",
}
JOB_RUNS: Schema = {
    "job_id": "string",
    "shop_id": "bigint",
    "kind": "string",
    "started_by": "string",
    "started_at": "timestamp",
    "finished_at": "timestamp",
    "status": "string",
    "log": "string",
    "ready_for_prediction": "boolean",
}
RUN_EVENTS: Schema = {
    "job_id": "string",
    "seq": "bigint",
    "event_time": "timestamp",
    "status": "string",
    "ready": "boolean",
    "message": "string",
}

INPUT_TABLES: dict[str, Schema] = {
    "shops": SHOPS,
    SALES_TABLE: SALES,
    "uploads": UPLOADS,
    "free_form_uploads": UPLOADS,
    "batch_rows": BATCH_ROWS,
    "staging_rows": STAGING_ROWS,
    "till_lines": TILL_LINES,
    "weather_responses": WEATHER_RESPONSES,
    "hourly_weather": HOURLY_WEATHER,
    "holiday_calendar": HOLIDAY_CALENDAR,
    "local_events": LOCAL_EVENTS,
    LEDGER_TABLE: JOB_RUNS,
    "run_events": RUN_EVENTS,
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"{name} {type_name}" for name, type_name in schema.items())
