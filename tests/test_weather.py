"""Tests for daily weather aggregation, backfills and archive requests. None require network access."""

import io
import json
import subprocess
import sys
import urllib.error
import urllib.request
from decimal import Decimal

import pytest
from tests.support import (
    make_batch_row,
    make_date,
    make_hourly_payload,
    make_weather_response,
    make_sale,
    make_temperature_payload,
    values,
)
from tillbook.plans.weather import (
    weather_backfill_all,
    weather_backfill_dates,
    weather_daily_latest,
    weather_response_check,
)
from tillbook.schemas import SALES_TABLE, WEATHER
from tillbook.sources.tables import Table
from tillbook.sources.warehouse import Warehouse


@pytest.fixture
def three_chunks(source) -> str:
    source.add("daily_items_sale", make_sale("2025-01-01"), make_sale("2025-03-05"))
    return source.path


def test_daily_values_skip_nulls_and_round_half_away_from_zero(spark, source):
    payload = make_hourly_payload(
        time=[
            "2025-04-03T00:00",
            "2025-04-03T23:00",
            "2025-04-03T23:00",
            "2025-04-04T00:00",
            "2025-04-05T00:00",
        ],
        temperature_2m=[-2.67, -2.68, None, None, 999.995],
        relative_humidity_2m=[80, 70, 51, None, 1e300],
        precipitation=[0.1, 0.2, 0.005, None, 0.0049999999],
        weathercode=[61, 3.0, None, None, 2],
    )
    source.add("weather_responses", make_weather_response(1, payload))

    assert values(
        weather_daily_latest(spark, source.path), "sale_day_manual", *WEATHER
    ) == [
        (make_date("2025-04-03"), 3, Decimal("-2.68"), 67, Decimal("0.31")),
        (make_date("2025-04-04"), None, None, None, 0),
        (make_date("2025-04-05"), 2, None, None, 0),
    ]


def test_large_and_high_precision_readings_are_aggregated_exactly(spark, source):
    payload = make_hourly_payload(
        time=["2025-04-03T00:00", "2025-04-03T01:00"],
        temperature_2m=[1e6, -1e6],
        relative_humidity_2m=[0.0049999999999996, None],
        precipitation=[0.0049999999999996, 4e-16],
    )
    source.add("weather_responses", make_weather_response(1, payload))
    assert values(weather_daily_latest(spark, source.path), *WEATHER) == [
        (None, 0, 0, Decimal("0.01"))
    ]


def test_payload_with_trailing_text_is_rejected_as_bad_json(spark, source):
    payload = make_temperature_payload({"2025-04-03": 3})
    suffixes = [
        "",
        '],"x":[1',
        "]}",
        f",{payload}",
        f'],"bodies":[{{}},{payload}',
        " x",
    ]
    source.add(
        "weather_responses",
        *(
            make_weather_response(n, payload + suffix)
            for n, suffix in enumerate(suffixes)
        ),
    )
    outcomes = values(weather_response_check(spark, source.path), "fetch_id", "outcome")
    assert outcomes == list(enumerate(["usable"] + ["bad_json"] * 5))


@pytest.mark.parametrize("backfill", [weather_backfill_all, weather_backfill_dates])
def test_backfill_writes_only_when_matching_weather_exists(
    spark, source, target, backfill
):
    source.add("daily_items_sale", make_sale("2025-04-03", temperature=5))
    source.add("batch_rows", make_batch_row(1, 1, "2025-04-03"))
    source.add(
        "weather_responses",
        make_weather_response(1, http_status=500),
        make_weather_response(2, make_temperature_payload({"2025-04-09": 30})),
    )
    warehouse = Warehouse(spark, target)

    assert values(backfill(spark, source.path, target), "temperature") == [5]
    assert (
        warehouse.table(SALES_TABLE).version,
        warehouse.last_report(backfill.__name__)["weather_days"],
    ) == (0, 0)

    source.add(
        "weather_responses",
        make_weather_response(3, make_temperature_payload({"2025-04-03": 12})),
    )
    assert values(backfill(spark, source.path, target), "temperature") == [12]
    assert (
        warehouse.table(SALES_TABLE).version,
        warehouse.last_report(backfill.__name__)["weather_days"],
    ) == (1, 1)
    assert values(warehouse.table("skipped_weather_responses").read(), "fetch_id") == [
        1
    ]


def test_response_is_parsed_once_and_reused_by_later_jobs(spark, source, target):
    source.add("daily_items_sale", make_sale("2025-04-03"), make_sale("2025-04-04"))
    source.add(
        "weather_responses",
        make_weather_response(
            1, make_temperature_payload({"2025-04-03": 3, "2025-04-04": 4})
        ),
    )

    for line_no, sale_date in enumerate(["2025-04-03", "2025-04-04"]):
        source.add("batch_rows", make_batch_row(1, line_no, sale_date))
        sales = weather_backfill_dates(spark, source.path, target)

    assert values(sales, "temperature") == [3, 4]
    assert Warehouse(spark, target).table("weather_by_response").version == 1
