"""Validation and parsing of the weather archive's JSON responses."""

import uuid
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    posexplode_outer,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
)

from tillbook.functions.dates import are_local_minutes
from tillbook.schemas import DAY, HOURLY_VARIABLES

HTTP_OK = 200
USABLE = "usable"

_VARIABLE_LISTS = ", ".join(f"{name}: array<double>" for name in HOURLY_VARIABLES)
# The field name is random so that a payload cannot forge the sentinel.
_SENTINEL_FIELD = f"seal_{uuid.uuid4().hex}"
_BODY_SCHEMA = f"struct<hourly: struct<time: array<string>, {_VARIABLE_LISTS}>, {_SENTINEL_FIELD}: boolean>"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}


def _wrap_with_sentinels(payload: Column) -> Column:
    """Wrap the payload in an array between two sentinels to detect trailing text, which Spark's parsers ignore."""
    sentinel = f'{{"{_SENTINEL_FIELD}":true}}'
    return concat(lit(f'{{"bodies":[{sentinel},'), payload, lit(f",{sentinel}]}}"))


def _extract_hourly_arrays(parsed: Column) -> Column:
    """Return the `hourly` object if the payload is a single JSON value matching the schema, otherwise null."""
    first, body, last = (get(parsed["bodies"], index) for index in range(3))
    return when(
        first[_SENTINEL_FIELD] & last[_SENTINEL_FIELD] & parsed["misfit"].isNull(),
        body["hourly"],
    )


def _classify_payload_error(payload: Column) -> Column:
    """Classify why a payload yields no hourly data by parsing it again without a schema."""
    document = try_parse_json(_wrap_with_sentinels(payload))

    def get_type(path: str) -> Column:
        return coalesce(
            schema_of_variant(try_variant_get(document, path, "variant")), lit("ABSENT")
        )

    has_start_sentinel, has_end_sentinel = (
        get_type(f"$.bodies[{i}].{_SENTINEL_FIELD}") == "BOOLEAN" for i in (0, 2)
    )
    is_object = (
        get_type("$.bodies[1]").startswith("OBJECT")
        & has_start_sentinel
        & has_end_sentinel
    )
    hourly_type = get_type("$.bodies[1].hourly")
    time_type = get_type("$.bodies[1].hourly.time")
    is_empty_array = time_type.startswith("ARRAY") & (
        get_type("$.bodies[1].hourly.time[0]") == "ABSENT"
    )
    no_times = hourly_type.startswith("OBJECT") & (
        time_type.isin("ABSENT", "VOID") | is_empty_array
    )
    return (
        when(~is_object, "bad_json")
        .when(hourly_type.isin("ABSENT", "VOID") | no_times, "empty")
        .otherwise("malformed")
    )


def validate_responses(responses: DataFrame) -> DataFrame:
    """Replace `payload` with an `outcome` and, for `USABLE` responses, an `hours` array.

    A response is usable if it has at least one timestamp, all timestamps are valid, and each variable
    present has one value per timestamp. Each `hours` element is a struct of the `time` string and the variables.
    """
    status = col("http_status")
    arrays = col("_lists")
    times = col("_lists.time")
    body = when(status == HTTP_OK, _wrap_with_sentinels(col("payload")))
    parsed = from_json(
        body, f"bodies array<{_BODY_SCHEMA}>, misfit string", _STRICT_JSON_OPTIONS
    )

    size_checks = (
        arrays[name].isNull() | (array_size(arrays[name]) == array_size(times))
        for name in HOURLY_VARIABLES
    )
    is_usable = are_local_minutes(times) & reduce(and_, size_checks)
    # `arrays_zip` pads shorter arrays with nulls, so a missing variable becomes null for every hour.
    variables = (
        coalesce(arrays[name], array().cast("array<double>")).alias(name)
        for name in HOURLY_VARIABLES
    )
    outcome = (
        when(col("hours").isNotNull(), USABLE)
        .when(status.isNull(), "no_reply")
        .when(status != HTTP_OK, "http_error")
        .otherwise(_classify_payload_error(col("payload")))
    )
    return (
        responses.withColumn("_parsed", parsed)
        .withColumn("_lists", _extract_hourly_arrays(col("_parsed")))
        .withColumn(
            "hours", when(is_usable, arrays_zip(times.alias("time"), *variables))
        )
        .withColumn("outcome", outcome)
        .drop("payload", "_parsed", "_lists")
    )


def explode_hours(validated_responses: DataFrame) -> DataFrame:
    """Explode `validate_responses` output to one row per hour, with its `hour_no`, timestamp and date.

    Each unusable response keeps one row with a null hour, so a single pass yields both data and rejects.
    """
    exploded = validated_responses.select(
        "*", posexplode_outer("hours").alias("_position", "_hour")
    )
    hour = col("_hour")
    variables = {
        name: hour[name].try_cast(dtype) for name, dtype in HOURLY_VARIABLES.items()
    }
    time_cols = {
        "obs_time": hour["time"].cast("timestamp_ntz"),
        DAY: hour["time"].cast("date"),
    }
    numbered = exploded.withColumns(
        {"hour_no": col("_position") + 1} | time_cols | variables
    )
    return numbered.drop("hours", "_position", "_hour")


def get_skipped_responses(df: DataFrame) -> DataFrame:
    """Return the unusable responses in a DataFrame derived from `validate_responses`."""
    return df.filter(col("outcome") != USABLE).select("fetch_id", "shop_id", "outcome")
