"""Compare the upload jobs against a brute-force reference parser."""

from itertools import product

import pytest

from tests.brute_force import (
    HEADER_TO_FIELD,
    MISSING_TOKENS,
    compute_daily_weather,
    compute_ingested_sales,
    parse_all_uploads,
)
from tests.support import (
    assert_same_rows,
    collect_rows,
    read_table_rows,
    upload,
    values,
)
from tillbook.plans import ingest, uploads
from tillbook.sources.delimited import parse_text_records
from tillbook.sources.inputs import Inputs
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.runner import TriggerConfig
from tillbook.streaming.sales import stream_ingest_enrich


@pytest.fixture(scope="session")
def readings(tables):
    return parse_all_uploads(tables)


def make_upload_result(parsed, **columns) -> dict:
    return {"upload_id": parsed.upload["upload_id"]} | columns


def test_messy_uploads_cover_every_verdict(messy):
    assert len({parsed.verdict for parsed in parse_all_uploads(messy)}) == 8


def test_csv_records(spark, tables, readings):
    delimiter_names = {",": "comma", ";": "semicolon", "\t": "tab", "|": "pipe"}
    expected = [
        make_upload_result(
            parsed,
            record_no=record_no,
            delimiter=delimiter_names[parsed.delimiter],
            cell_count=len(record),
            cells=record + [None] * (len(parsed.columns) - len(record)),
        )
        for parsed in readings
        for record_no, record in enumerate(parsed.records, start=1)
    ]
    assert_same_rows(uploads.csv_records(spark, tables), expected)


def test_parser_matches_reference_on_short_quote_and_newline_combinations(
    spark, source
):
    texts = [
        "".join(chars)
        for length in range(7)
        for chars in product('a,"\r\n', repeat=length)
    ]
    source.add("uploads", *(upload(n, f"x,y\n{text}") for n, text in enumerate(texts)))
    expected = [
        make_upload_result(
            parsed, record_no=record_no, cells=record + [None] * (2 - len(record))
        )
        for parsed in parse_all_uploads(source.path)
        for record_no, record in enumerate(parsed.records, start=1)
    ]
    records = parse_text_records(Inputs(spark, source.path).read("uploads"))
    assert_same_rows(records.select("upload_id", "record_no", "cells"), expected)


def test_every_header_name_and_missing_value_token_is_recognised(spark, source):
    cells = [*MISSING_TOKENS, "none", " NA"]
    source.add(
        "uploads",
        upload(
            1, ",".join([*HEADER_TO_FIELD, "day", "price"]) + "\n" + ",".join(cells)
        ),
    )

    fields = values(uploads.header_mapping(spark, source.path), "clean_header", "field")

    assert dict(fields) == HEADER_TO_FIELD | {"day": None, "price": None}
    assert collect_rows(uploads.csv_records(spark, source.path))[0]["cells"] == [
        None
    ] * 19 + ["none", " NA"]


def test_header_mapping(spark, tables, readings):
    expected = [
        make_upload_result(parsed, **column)
        for parsed in readings
        for column in parsed.columns
    ]
    assert_same_rows(uploads.header_mapping(spark, tables), expected)


def test_missing_column_report(spark, tables, readings):
    expected = [
        make_upload_result(
            parsed,
            missing_fields=parsed.missing,
            headers_seen=[column["clean_header"] for column in parsed.columns[:25]],
            header_count=len(parsed.columns),
        )
        for parsed in readings
        if parsed.missing
    ]
    assert_same_rows(uploads.missing_column_report(spark, tables), expected)


def test_bad_date_examples(spark, tables, readings):
    expected = [
        make_upload_result(
            parsed,
            example_no=example_no,
            record_no=record_no,
            raw_value=text,
            bad_records=len(parsed.bad_dates),
        )
        for parsed in readings
        for example_no, (record_no, text) in enumerate(parsed.bad_dates[:5], start=1)
    ]
    assert_same_rows(uploads.bad_date_examples(spark, tables), expected)


def test_upload_validation(spark, tables, readings, target):
    unparsed_verdicts = ("not_csv", "unreadable")
    expected = [
        make_upload_result(
            parsed,
            verdict=parsed.verdict,
            record_count=(
                None if parsed.verdict in unparsed_verdicts else len(parsed.records)
            ),
        )
        for parsed in readings
    ]
    assert_same_rows(uploads.upload_validation(spark, tables, target), expected)
    rejected_uploads = Warehouse(spark, target).table("rejected_uploads").read()
    expected_rejections = [
        (row["upload_id"], row["verdict"]) for row in expected if row["verdict"] != "ok"
    ]
    assert values(rejected_uploads, "upload_id", "verdict") == sorted(
        expected_rejections
    )


def test_clean_sales_files(spark, tables, readings):
    expected = [
        make_upload_result(parsed, **row)
        for parsed in readings
        if parsed.verdict == "ok"
        for row in parsed.rows.values()
    ]
    assert_same_rows(uploads.clean_sales_files(spark, tables), expected)


def test_cleaning_loss_report(spark, tables, readings):
    expected = [
        make_upload_result(
            parsed,
            record_count=len(parsed.records),
            no_item=parsed.without_item,
            overridden=len(parsed.records) - parsed.without_item - len(parsed.rows),
            clean_rows=len(parsed.rows),
            quantity_zeroed=sum(
                quantity is None for quantity in parsed.numbers.values()
            ),
            quantity_truncated=sum(
                quantity is not None and quantity != int(quantity)
                for quantity in parsed.numbers.values()
            ),
            code_defaulted=sum(
                row["variation_id"] == "NA" for row in parsed.rows.values()
            ),
        )
        for parsed in readings
        if parsed.verdict == "ok"
    ]
    assert_same_rows(uploads.cleaning_loss_report(spark, tables), expected)


def test_upload_admission(spark, tables, readings):
    queued = {
        "kind": "INGEST_ENRICH",
        "status": "QUEUED",
        "ready_for_prediction": False,
    }
    expected = [
        make_upload_result(
            parsed,
            **queued,
            started_at=parsed.upload["received_at"],
            size_bytes=len(parsed.upload["content"]),
        )
        | {
            name: parsed.upload[name]
            for name in ("job_id", "shop_id", "file_name", "started_by")
        }
        for parsed in readings
        if parsed.verdict != "not_csv"
    ]
    assert_same_rows(ingest.upload_admission(spark, tables), expected)


def test_ingest_enrich(spark, tables, readings):
    assert_same_rows(
        ingest.ingest_enrich(spark, tables), compute_ingested_sales(tables, readings)
    )


def test_stream_ingest_enrich_in_several_batches(spark, tables, readings):
    result = stream_ingest_enrich(spark, tables, pace=TriggerConfig(files_per_batch=3))
    assert_same_rows(result, compute_ingested_sales(tables, readings))


def test_ingest_resume(spark, tables, readings):
    finished_job_ids = {
        run["job_id"]
        for run in read_table_rows(tables, "job_runs")
        if run["status"] in ("SUCCESS", "FAILED")
    }
    pending = [
        parsed for parsed in readings if parsed.upload["job_id"] not in finished_job_ids
    ]
    assert 0 < len(pending) < len(readings)
    assert_same_rows(
        ingest.ingest_resume(spark, tables), compute_ingested_sales(tables, pending)
    )


def test_ingest_run_report(spark, tables, readings):
    days_with_weather = compute_daily_weather(tables).keys()

    def build_expected_row(parsed) -> dict:
        days = {key[:2] for key in parsed.rows}
        accepted = parsed.verdict == "ok"
        metrics = {
            "rows_upserted": len(parsed.rows),
            "weather_days": len(days & days_with_weather),
            "holiday_days": len(days),
            "event_days": len(days),
        }
        state = {
            "status": "SUCCESS" if accepted else "FAILED",
            "ready_for_prediction": accepted,
        }
        logged_metrics = metrics if accepted else dict.fromkeys(metrics)
        return make_upload_result(
            parsed, job_id=parsed.upload["job_id"], **state, **logged_metrics
        )

    report = ingest.ingest_run_report(spark, tables)
    assert_same_rows(
        report.drop("log"),
        [
            build_expected_row(parsed)
            for parsed in readings
            if parsed.verdict != "not_csv"
        ],
    )
    for run in collect_rows(report):
        assert run["log"].endswith("\n")
        assert any(line.startswith("ERROR: ") for line in run["log"].split("\n")) == (
            run["status"] == "FAILED"
        )
