"""Tests for the ingestion job's outputs and failure recovery, using small handwritten inputs."""

import time
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal
from itertools import count
from pathlib import Path

import pytest

from tests.support import (
    NOON,
    make_timestamp,
    make_date,
    make_event,
    make_weather_response,
    collect_rows,
    run,
    make_sale,
    make_temperature_payload,
    upload,
    values,
)
from tillbook.plans.ingest import (
    ingest_enrich,
    ingest_resume,
    ingest_run_report,
    upload_admission,
)
from tillbook.plans.runs import (
    RunNotFoundError,
    prediction_gate,
    run_ledger_update,
    run_status,
)
from tillbook.plans.uploads import submit_files
from tillbook.schemas import FLAGS, JOB_RUNS, SALES_TABLE
from tillbook.sources.folder import Folder
from tillbook.sources.inputs import Inputs
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.runner import TriggerConfig
from tillbook.streaming.runs import stream_run_status
from tillbook.streaming.sales import stream_ingest_enrich

# Synthetic CSV with deliberate data quality issues.
MESSY_CSV = """\N{BYTE ORDER MARK} Order  Date ;ITEM;Category;SKU;Qty;Price
03/04/2025; Rye Loaf ;Bread;r1;4;9.50
03/04/2025;Rye Loaf;Bread;r1;6.9;9.50
03/04/2025;Scone;N/A;;many;4.00
2025-04-25;"Tart; ""lemon\""";Sweet;null;-2;6.00
04/04/2025;;Bread;x9;1;1.00
"""


def make_rye_csv(quantity: int, sale_date: str = "2025-04-25") -> str:
    return f"date,item,qty\n{sale_date},Rye,{quantity}\n"


def test_messy_csv_is_cleaned_merged_and_enriched(spark, source):
    source.add("uploads", upload(1, MESSY_CSV))
    source.add(
        "daily_items_sale",
        make_sale("2025-04-03", "Bun", is_holiday=1),
        make_sale("2025-04-04", "Bun", is_holiday=1),
    )
    source.add(
        "weather_responses",
        make_weather_response(
            1, make_temperature_payload({"2025-04-03": 18.5, "2025-04-04": 30})
        ),
    )
    source.add("shops", {"shop_id": 1, "area": "Quay"})
    source.add(
        "local_events",
        {"event_id": 1, "event_date": make_date("2025-04-03"), "area": "Quay"},
    )

    sales_df = ingest_enrich(spark, source.path)

    assert values(
        sales_df,
        "sale_day_manual",
        "item_name",
        "variation_id",
        "quantity",
        "temperature",
        *FLAGS,
    ) == [
        (make_date("2025-04-03"), "Bun", "NA", 1, Decimal("18.50"), 0, 1),
        (make_date("2025-04-03"), "Rye Loaf", "r1", 6, Decimal("18.50"), 0, 1),
        (make_date("2025-04-03"), "Scone", "NA", 0, Decimal("18.50"), 0, 1),
        (make_date("2025-04-04"), "Bun", "NA", 1, None, 1, 0),
        (make_date("2025-04-25"), 'Tart; "lemon"', "NA", -2, None, 1, 0),
    ]


def test_runs_rejections_and_skipped_weather_are_recorded_once(spark, source, target):
    files = [
        make_rye_csv(3),
        make_rye_csv(3, "31/02/2025"),
        "date,item\n",
        "date,item,qty\n",
    ]
    csv_uploads = (upload(n, text) for n, text in enumerate(files, start=1))
    source.add("uploads", *csv_uploads, upload(5, make_rye_csv(9), file_name="a.txt"))
    source.add("weather_responses", make_weather_response(8, http_status=503))
    warehouse = Warehouse(spark, target)

    for _ in range(2):
        assert values(ingest_enrich(spark, source.path, target), "quantity") == [3]

    statuses = [
        status
        for *_, status in values(
            warehouse.ledger().history(), "upload_id", "entry_no", "status"
        )
    ]
    assert statuses == [
        status
        for final_status in ("SUCCESS", "FAILED", "FAILED", "SUCCESS")
        for status in ("QUEUED", "RUNNING", final_status)
    ]
    assert all(
        NOON < row["started_at"] <= row["finished_at"]
        for row in collect_rows(warehouse.ledger().read())
    )
    assert values(
        warehouse.table("rejected_uploads").read(), "upload_id", "reason"
    ) == [
        (2, "a record has a missing or invalid date: '31/02/2025' in record 1"),
        (3, "a required column is absent: quantity not among date, item"),
        (5, "the file name does not end in .csv"),
    ]
    assert values(
        warehouse.table("skipped_weather_responses").read(), "fetch_id", "outcome"
    ) == [(8, "http_error")]
    assert warehouse.table(SALES_TABLE).version == 1

    assert run_status(spark, target, job_id="run-1")["ready_for_prediction"]
    with pytest.raises(RunNotFoundError):
        run_status(spark, target, job_id="run-5")


@pytest.mark.parametrize("writes_before_stop", range(7))
def test_restart_recovers_from_failure_at_any_write(
    spark, source, target, monkeypatch, writes_before_stop
):
    invalid_uploads = upload(3, ""), upload(4, "", file_name="a")
    source.add(
        "uploads",
        upload(1, make_rye_csv(3)),
        upload(2, make_rye_csv(9), received_at=make_timestamp(60)),
        *invalid_uploads,
    )
    source.add(
        "job_runs",
        run("run-1", "RUNNING", log="first try\n"),
        run("run-2", "SUCCESS", log="done\n"),
    )
    source.add(
        "weather_responses",
        make_weather_response(1, make_temperature_payload({"2025-04-25": 18.5})),
        make_weather_response(2, "{}"),
    )
    warehouse = Warehouse(spark, target)
    write_counter = count()
    create_text = Folder.create_text

    def fail_on_nth_write(folder, name, text):
        if next(write_counter) == writes_before_stop:
            raise OSError("storage has gone away")
        create_text(folder, name, text)

    monkeypatch.setattr(Folder, "create_text", fail_on_nth_write)
    with pytest.raises(OSError, match="gone away"):
        ingest_resume(spark, source.path, target)

    expected = [(3, Decimal("18.50"), 1)]
    sales_after_failure_df = warehouse.sales(Inputs(spark, source.path)).read()
    assert values(sales_after_failure_df, "quantity", "temperature", "is_holiday") in (
        [],
        expected,
    )
    assert ("run-1", "SUCCESS") not in values(
        warehouse.ledger().read(), "job_id", "status"
    )

    assert (
        values(
            ingest_resume(spark, source.path, target),
            "quantity",
            "temperature",
            "is_holiday",
        )
        == expected
    )
    runs = {
        row["job_id"]: row
        for row in collect_rows(warehouse.ledger().read().select(*JOB_RUNS))
    }
    statuses = {job_id: row["status"] for job_id, row in runs.items()}
    assert statuses == {"run-1": "SUCCESS", "run-2": "SUCCESS", "run-3": "FAILED"}
    assert (
        runs["run-1"]["log"].startswith("first try\n")
        and "ERROR" not in runs["run-1"]["log"]
    )
    assert runs["run-2"] == dict.fromkeys(JOB_RUNS) | run(
        "run-2", "SUCCESS", log="done\n"
    )
    assert values(warehouse.table("rejected_uploads").read(), "upload_id") == [3, 4]


def test_upload_admission_is_idempotent(spark, source, target):
    source.add(
        "uploads",
        upload(1, ""),
        upload(2, "", file_name="B.CSV"),
        upload(3, "", file_name="c.txt"),
    )
    upload_admission(spark, source.path, target)
    source.add("uploads", upload(4, make_rye_csv(1)))

    assert values(upload_admission(spark, source.path, target), "upload_id") == [
        1,
        2,
        4,
    ]
    assert Warehouse(spark, target).ledger().history().count() == 3


def test_missing_landing_file_fails_only_its_own_run(spark, source, target):
    source.add("uploads", upload(1, make_rye_csv(1)), upload(2, make_rye_csv(2)))
    upload_admission(spark, source.path, target)
    next(Path(target).glob("landing/files/*/2")).unlink()

    report_df = ingest_run_report(spark, source.path, target)
    assert values(report_df, "upload_id", "status") == [(1, "SUCCESS"), (2, "FAILED")]


def test_late_upload_after_restart_does_not_overwrite_newer_correction(
    spark, source, target
):
    correction = upload(1, make_rye_csv(9), received_at=make_timestamp(60))
    source.add("uploads", correction)
    stream_ingest_enrich(spark, source.path, target)
    source.add("uploads", correction, upload(2, make_rye_csv(3) + "2025-04-26,Rye,4\n"))

    assert values(stream_ingest_enrich(spark, source.path, target), "quantity") == [
        4,
        9,
    ]
    assert values(Warehouse(spark, target).ledger().read(), "upload_id", "status") == [
        (1, "SUCCESS"),
        (2, "SUCCESS"),
    ]


def test_uploads_with_same_job_id_are_each_ingested_once(spark, source):
    source.add(
        "uploads",
        upload(1, make_rye_csv(1), job_id="same"),
        upload(2, "", job_id="same"),
    )
    assert values(
        ingest_run_report(spark, source.path), "upload_id", "rows_upserted"
    ) == [(1, 1), (2, None)]


def test_running_stream_ingests_new_upload_with_reused_job_id(spark, source, target):
    warehouse = Warehouse(spark, target)
    deadline = time.monotonic() + 400

    def wait_for_runs(run_count: int) -> None:
        while (
            warehouse.table("job_runs").version < 2 * run_count
            and time.monotonic() < deadline
            and not stream_future.done()
        ):
            time.sleep(0.2)

    source.add("uploads", upload(1, make_rye_csv(1), job_id="same"))
    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            stream_ingest_enrich,
            spark,
            source.path,
            target,
            pace=TriggerConfig(poll_seconds=0.5),
        )
        try:
            wait_for_runs(1)
            source.add("uploads", upload(2, make_rye_csv(9), job_id="same"))
            wait_for_runs(2)
            for query in spark.streams.active:
                query.processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()

    assert values(stream_future.result(), "quantity") == [9]
    assert values(warehouse.ledger().read(), "upload_id", "status") == [
        (1, "SUCCESS"),
        (2, "SUCCESS"),
    ]


def test_unexpected_error_is_logged_and_run_is_retried(
    spark, source, target, monkeypatch
):
    source.add("uploads", upload(1, make_rye_csv(3)))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("tillbook.plans.ingest.parse_uploads", lambda files: 1 / 0)
        ingest_enrich(spark, source.path, target)

    failed_run = run_status(spark, target, job_id="run-1")
    assert (failed_run["status"], failed_run["ready_for_prediction"]) == (
        "FAILED",
        False,
    )
    assert "\nERROR: ZeroDivisionError: division by zero\n  File " in failed_run["log"]
    assert values(
        ingest_run_report(spark, source.path, target), "status", "rows_upserted"
    ) == [("SUCCESS", 1)]


@pytest.mark.parametrize("take_in_events", [run_ledger_update, stream_run_status])
def test_replayed_and_late_events_do_not_reopen_finished_run(
    spark, source, target, take_in_events
):
    start_event = make_event("run-1", 5, status="RUNNING", ready=False, message="begun")
    source.add("uploads", upload(1, make_rye_csv(3)), upload(2, make_rye_csv(4)))
    source.add("job_runs", run("run-1"))
    source.add("run_events", start_event, make_event("run-2", 1, status="RUNNING"))
    take_in_events(spark, source.path, target)
    ingest_resume(spark, source.path, target)
    source.add(
        "run_events",
        start_event,
        make_event("run-1", 2, status="RUNNING", message="straggler"),
    )

    runs_df = take_in_events(spark, source.path, target)

    assert values(runs_df, "status", "ready_for_prediction") == [("SUCCESS", True)] * 2
    log_lines = dict(values(runs_df, "job_id", "log"))["run-1"].splitlines()
    assert [
        log_lines.count(line) for line in ("begun", "merged rows: 1", "straggler")
    ] == [1, 1, 1]
    assert values(prediction_gate(spark, target), "gate") == ["open"] * 2


def test_missing_sales_table_fails_before_any_write(spark, tmp_path, target):
    with pytest.raises(FileNotFoundError, match="daily_items_sale"):
        ingest_enrich(spark, str(tmp_path), target)
    assert not Path(target).exists()


def test_submit_files_includes_empty_and_hidden_files(spark, tmp_path, target):
    input_dir = tmp_path / "loose files"
    input_dir.mkdir()
    for name, text in {
        "a.csv": make_rye_csv(1),
        "_week2.csv": make_rye_csv(2),
        ".late.csv": make_rye_csv(3),
        "empty.csv": "",
    }.items():
        (input_dir / name).write_text(text)

    submitted_df = submit_files(spark, target, files=str(input_dir), shop_id=4)

    report_df = ingest_run_report(spark, target, target, new_table=True).join(
        submitted_df, "upload_id"
    )
    assert values(report_df, "status", "file_name") == [
        ("FAILED", "empty.csv"),
        *(("SUCCESS", name) for name in (".late.csv", "_week2.csv", "a.csv")),
    ]


def test_duplicate_uploads_in_same_batch_create_one_run(spark, source, target):
    uploads = upload(1, make_rye_csv(9)), upload(2, "", file_name="a")
    source.add("uploads", *uploads, *uploads)

    assert values(
        ingest_run_report(spark, source.path, target), "upload_id", "rows_upserted"
    ) == [(1, 1)]
    assert values(
        Warehouse(spark, target).table("rejected_uploads").read(), "upload_id"
    ) == [2]
