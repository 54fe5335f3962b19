"""Tests for streaming restarts with late, duplicate and out-of-order data, and partial micro-batch failures."""

import time
from concurrent.futures import ThreadPoolExecutor
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    make_timestamp,
    make_batch_row,
    make_date,
    make_event,
    make_weather_reading,
    make_weather_response,
    run,
    make_sale,
    session_settings,
    make_temperature_payload,
    make_till_line,
    values,
    written_plans,
)
from tillbook.sources.folder import Folder
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.runner import TriggerConfig
from tillbook.streaming.runs import stream_run_status
from tillbook.streaming.sales import stream_sales_upsert
from tillbook.streaming.tills import stream_demand_alerts, stream_till_totals
from tillbook.streaming.weather import stream_weather_backfill, stream_weather_daily

MORNING = "2025-04-29T23:00:00Z"


def test_older_batch_does_not_overwrite_newer_batch(spark, source, target):
    source.add(
        "daily_items_sale",
        make_sale("2025-04-01", category_name="Bread", weather_code=3, is_holiday=1),
    )
    source.add(
        "batch_rows",
        make_batch_row(1, 1, "2025-04-01", quantity=9, received_at=make_timestamp(60)),
    )
    stream_sales_upsert(spark, source.path, target)
    source.add(
        "batch_rows",
        make_batch_row(2, 1, "2025-04-01", quantity=5),
        make_batch_row(2, 2, "2011-04-25", quantity=7),
    )

    sales_df = stream_sales_upsert(spark, source.path, target)

    assert values(
        sales_df, "quantity", "category_name", "weather_code", "is_holiday"
    ) == [
        (7, None, None, 0),
        (9, None, 3, 1),
    ]


def test_older_fetch_backfills_only_dates_not_covered_by_newer_fetch(
    spark, source, target
):
    source.add(
        "daily_items_sale",
        make_sale("2025-04-01", temperature=5),
        make_sale("2025-04-02", quantity=2),
    )
    source.add(
        "weather_responses",
        make_weather_response(
            1,
            make_temperature_payload({"2025-04-01": None}),
            fetched_at=make_timestamp(60),
        ),
    )
    stream_weather_backfill(spark, source.path, target)
    source.add(
        "weather_responses",
        make_weather_response(
            2, make_temperature_payload({"2025-04-01": 10, "2025-04-02": 11})
        ),
        make_weather_response(3, "{}"),
    )

    sales_df = stream_weather_backfill(spark, source.path, target)

    assert values(sales_df, "quantity", "temperature") == [(1, None), (2, 11)]
    assert values(
        Warehouse(spark, target).table("skipped_weather_responses").read(), "fetch_id"
    ) == [3]


def test_backfill_above_broadcast_threshold_shuffles_sales_once_per_fetch(
    spark, source, target, monkeypatch
):
    monkeypatch.setattr("tillbook.operators.relational.MAX_BROADCAST_ROWS", 0)
    source.add(
        "daily_items_sale",
        *(
            make_sale(make_date("2025-04-01", n), quantity=n, temperature=5)
            for n in range(3)
        )
    )
    newer_response = make_weather_response(
        1,
        make_temperature_payload({"2025-04-01": None, "2025-05-01": 7}),
        fetched_at=make_timestamp(60),
    )
    older_response = make_weather_response(
        2, make_temperature_payload({"2025-04-01": 10, "2025-04-02": 11})
    )

    with written_plans() as plans:
        for response in (newer_response, older_response):
            source.add("weather_responses", response)
            sales_df = stream_weather_backfill(spark, source.path, target)

    assert [plan.count("Exchange ") for plan in plans if "item_name" in plan] == [1, 1]
    assert values(sales_df, "quantity", "temperature") == [(0, None), (1, 11), (2, 5)]


def test_large_response_table_is_aggregated_with_one_shuffle(
    spark, source, monkeypatch
):
    monkeypatch.setattr("tillbook.sources.inputs._BYTES_TO_OCCUPY_A_CORE", 0)
    source.add(
        "daily_items_sale", make_sale("2025-04-01"), make_sale("2025-04-02", quantity=2)
    )
    older_response = make_weather_response(
        1, make_temperature_payload({"2025-04-01": 10, "2025-04-02": 11})
    )
    source.add(
        "weather_responses",
        older_response,
        make_weather_response(2, make_temperature_payload({"2025-04-02": 12})),
    )

    with written_plans() as plans:
        sales_df = stream_weather_backfill(spark, source.path)

    assert [plan.count("Exchange ") for plan in plans if "weathercode" in plan] == [1]
    assert values(sales_df, "quantity", "temperature") == [(1, 10), (2, 12)]


def test_large_backfill_bounds_sort_size_regardless_of_shuffle_partitions(
    spark, source, monkeypatch
):
    monkeypatch.setattr("tillbook.operators.relational.MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr("tillbook.operators.enrichment._ROWS_PER_SORT", 20)
    source.add(
        "daily_items_sale",
        *(make_sale("2025-04-01", shop_id=shop) for shop in range(400))
    )
    source.add(
        "weather_responses",
        make_weather_response(1, make_temperature_payload({"2025-04-01": 10})),
    )

    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        sales_df = stream_weather_backfill(spark, source.path)

    rows_per_file_df = (
        spark.read.parquet(*sales_df.inputFiles())
        .groupBy("_metadata.file_path")
        .count()
    )
    assert max(values(rows_per_file_df, "count")) <= 20
    assert values(sales_df, "shop_id", "temperature") == [
        (shop, 10 if shop == 1 else None) for shop in range(400)
    ]


def test_daily_weather_includes_late_readings_and_ignores_duplicates(
    spark, source, target
):
    first_reading = make_weather_reading(1, "2024-01-01T10:00", temperature_2m=10.0)
    source.add(
        "hourly_weather",
        first_reading,
        make_weather_reading(2, "2025-06-01T10:00", temperature_2m=1.0),
    )
    stream_weather_daily(spark, source.path, target)
    source.add(
        "hourly_weather",
        first_reading,
        make_weather_reading(3, "2024-01-01T10:00", temperature_2m=20.0),
    )

    assert values(
        stream_weather_daily(spark, source.path, target), "temperature", "readings"
    ) == [(1, 1), (15, 2)]


def test_late_event_is_logged_in_event_order(spark, source, target):
    source.add("job_runs", run("a", log="queued\n"), run("idle"))
    final_event = make_event("a", 9, status="SUCCESS", ready=True, message="done")
    source.add("run_events", final_event, make_event("a", 1, message="begun"))
    stream_run_status(spark, source.path, target)
    source.add(
        "run_events",
        final_event,
        make_event("a", 5, status="RUNNING", ready=False, message="again"),
        make_event("unknown", 1),
    )

    runs_df = stream_run_status(spark, source.path, target)

    assert values(runs_df, "job_id", "status", "started_at", "log", "gate_open") == [
        ("a", "SUCCESS", make_timestamp(5), "queued\nbegun\nagain\ndone\n", True),
        ("idle", "QUEUED", make_timestamp(0), None, False),
    ]


def test_running_stream_processes_new_events(spark, source, target):
    source.add("job_runs", run("a"))
    warehouse = Warehouse(spark, target)
    deadline = time.monotonic() + 300

    def wait_for_version(version: int) -> None:
        while (
            warehouse.table("job_runs").version < version
            and time.monotonic() < deadline
            and not stream_future.done()
        ):
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            stream_run_status,
            spark,
            source.path,
            target,
            pace=TriggerConfig(poll_seconds=0.5),
        )
        try:
            wait_for_version(1)
            source.add("run_events", make_event("a", 1, status="RUNNING"))
            wait_for_version(2)
            spark.streams.active[0].processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()

    assert values(stream_future.result(), "status") == ["RUNNING"]


def test_refund_retracts_demand_alert(spark, source, target):
    source.add(
        "daily_items_sale",
        *(make_sale(make_date("2025-04-30", -days), quantity=2) for days in (7, 28))
    )
    source.add("till_lines", make_till_line(1, MORNING, 4))
    assert values(
        stream_demand_alerts(spark, source.path, target), "quantity", "expected"
    ) == [(4, 2.0)]

    source.add("till_lines", make_till_line(2, MORNING, -1))
    assert stream_demand_alerts(spark, source.path, target).isEmpty()


@pytest.mark.parametrize("writes_before_stop", range(3))
def test_micro_batch_retry_after_write_counts_lines_exactly_once(
    spark, source, target, monkeypatch, writes_before_stop
):
    source.add(
        "till_lines",
        make_till_line(1, MORNING, 4),
        make_till_line(2, MORNING, 3),
        make_till_line(3, None),
    )
    write_counter = count()
    create_text = Folder.create_text

    def fail_after_nth_write(folder, name, text):
        create_text(folder, name, text)
        if next(write_counter) == writes_before_stop:
            raise OSError("storage has gone away")

    monkeypatch.setattr(Folder, "create_text", fail_after_nth_write)
    with pytest.raises(StreamingQueryException, match="gone away"):
        stream_till_totals(spark, source.path, target)

    assert values(
        stream_till_totals(spark, source.path, target), "quantity", "line_count"
    ) == [(7, 2)]
    skipped_df = Warehouse(spark, target).table("skipped_till_lines").read()
    assert values(skipped_df, "line_id", "skip_reason") == [(3, "bad_time")]
