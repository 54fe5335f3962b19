"""Check that jobs expressible in SQL return the same rows as their reference queries in DuckDB."""

import pytest

from tests.support import assert_same_rows, query_duckdb
from tillbook.plans import (
    batches_sql,
    tills_sql,
    weather_sql,
)
from tillbook.streaming.runner import TriggerConfig
from tillbook.streaming.runs import stream_run_status
from tillbook.streaming.runs_sql import CONSOLE_STATUSES
from tillbook.streaming.sales import stream_sales_upsert
from tillbook.streaming.tills import stream_demand_alerts, stream_till_totals
from tillbook.streaming.tills_sql import DEMAND_ALERTS
from tillbook.streaming.weather import stream_weather_backfill, stream_weather_daily

STREAM_REFERENCE_SQL = {
    stream_sales_upsert: batches_sql.MERGED_SALES,
    stream_weather_backfill: weather_sql.SALES_WITH_ALL_WEATHER,
    stream_weather_daily: weather_sql.FEED_DAILY_WEATHER,
    stream_till_totals: tills_sql.TILL_TOTALS,
    stream_demand_alerts: DEMAND_ALERTS,
    stream_run_status: CONSOLE_STATUSES,
}


@pytest.mark.parametrize("stream", STREAM_REFERENCE_SQL)
def test_stream_with_one_file_per_batch_matches_reference_sql(spark, tables, stream):
    expected = query_duckdb(tables, STREAM_REFERENCE_SQL[stream])
    assert expected
    assert_same_rows(
        stream(spark, tables, pace=TriggerConfig(files_per_batch=1)), expected
    )
