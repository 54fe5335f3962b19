"""Small test cases with hand-calculated expected rows, independent of both the jobs and their reference SQL."""

from decimal import Decimal

import pytest

from tests.support import (
    make_timestamp,
    make_batch_row,
    make_date,
    make_event,
    make_weather_response,
    run,
    make_sale,
    make_temperature_payload,
    make_till_line,
    upload,
    values,
)
from tillbook.forecasting.baselines import forecast_backtest, forecast_features
from tillbook.plans.batches import upsert_change_feed
from tillbook.plans.runs import prediction_gate
from tillbook.plans.tills import till_reconciliation
from tillbook.plans.weather import weather_revisions
from tillbook.reports import demand, quality
from tillbook.reports.products import product_catalog
from tillbook.reports.runs import run_health_daily, run_weather_shortfall, stalled_runs
from tillbook.reports.uploads import resent_uploads
from tillbook.schemas import DAY

MARCH = make_date("2025-03-01")
APRIL = make_date("2025-04-01")


def april_date(day: int):
    """Return the date for a day number, where day 1 is Tuesday, 1 April 2025."""
    return make_date("2025-03-31", day)


def test_category_sales_totals(spark, source):
    source.add(
        "shops", {"shop_id": 1, "region": "North"}, {"shop_id": 2, "region": "North"}
    )
    bread_sales = make_sale(APRIL, quantity=5, category_name="Bread"), make_sale(
        APRIL, quantity=-1, category_name="Bread", shop_id=2
    )
    source.add(
        "daily_items_sale",
        *bread_sales,
        make_sale(april_date(2), quantity=2),
        make_sale(MARCH, quantity=7, shop_id=3)
    )

    totals = demand.category_sales_totals(spark, source.path)

    assert values(
        totals,
        "grain",
        "sale_month",
        "region",
        "category_name",
        "units",
        "row_count",
        "shop_count",
    ) == [
        ("category", MARCH, None, None, 7, 1, 1),
        ("category", APRIL, "North", None, 2, 1, 1),
        ("category", APRIL, "North", "Bread", 4, 2, 2),
        ("month", MARCH, None, None, 7, 1, 1),
        ("month", APRIL, None, None, 6, 3, 2),
        ("region", MARCH, None, None, 7, 1, 1),
        ("region", APRIL, "North", None, 6, 3, 2),
        ("total", None, None, None, 13, 4, 3),
    ]


def test_top_items_monthly(spark, source):
    units_by_item = {"a": 4, "B": 4, "c": 3, "d": 2, "e": 1, "f": 1, "refunded": -9}
    rows = (make_sale(APRIL, item, units) for item, units in units_by_item.items())
    source.add(
        "daily_items_sale",
        *rows,
        make_sale(april_date(9), "d", 5, variation_id="large")
    )
    assert values(
        demand.top_items_monthly(spark, source.path),
        "item_rank",
        "item_name",
        "units",
        "unit_share",
    ) == [
        (1, "d", 7, 0.35),
        (2, "B", 4, 0.2),
        (3, "a", 4, 0.2),
        (4, "c", 3, 0.15),
        (5, "e", 1, 0.05),
    ]


def test_weekday_demand_profile(spark, source):
    source.add(
        "daily_items_sale",
        make_sale(APRIL, quantity=2),
        make_sale(april_date(8), quantity=4),
        make_sale(april_date(2), "Bun", 0),
    )
    profile = demand.weekday_demand_profile(spark, source.path)
    assert values(
        profile,
        "item_name",
        "sale_dow",
        "day_count",
        "units",
        "mean_units",
        "weekday_index",
    ) == [
        ("Bun", 3, 1, 0, 0, None),
        ("Rye", 2, 2, 6, 3, 1.5),
        ("Rye", 3, 1, 0, 0, 0),
    ]


def test_weather_demand_effect(spark, source):
    correlated_sales = (
        make_sale(
            april_date(n), quantity=2 * n, temperature=n, precipitation=int(n > 10)
        )
        for n in range(1, 15)
    )
    constant_sales = (
        make_sale(april_date(n), "Bun", 3, category_name="Buns") for n in range(1, 15)
    )
    insufficient_history = (
        make_sale(april_date(n), "Pie", n, category_name="Pies") for n in range(2, 16)
    )
    source.add(
        "daily_items_sale", *correlated_sales, *constant_sales, *insufficient_history
    )

    effects = demand.weather_demand_effect(spark, source.path)

    assert values(
        effects,
        "category_name",
        "day_count",
        "units_per_degree",
        "correlation",
        "wet_mean",
        "dry_mean",
    ) == [
        (None, 14, pytest.approx(2), pytest.approx(1), 25, 11),
        ("Buns", 14, 0, None, 3, 3),
    ]


def test_holiday_event_uplift(spark, source):
    holiday_event_sales = make_sale(
        april_date(15), quantity=9, is_holiday=1
    ), make_sale(april_date(16), quantity=5, is_local_event=1)
    regular_sales = (
        make_sale(APRIL, quantity=2),
        make_sale(april_date(22), quantity=6),
        make_sale(april_date(50), quantity=99),
        make_sale(april_date(14)),
    )
    source.add(
        "daily_items_sale",
        *holiday_event_sales,
        make_sale(april_date(15), "Bun"),
        *regular_sales
    )
    uplifts = demand.holiday_event_uplift(spark, source.path)
    assert values(
        uplifts, DAY, "is_holiday", "units", "baseline_days", "baseline_units", "uplift"
    ) == [
        (april_date(15), 1, 10, 2, 4, 2.5),
        (april_date(16), 0, 5, 0, None, None),
    ]


def test_trading_days_spans_and_gaps(spark, source):
    first_shop_sales = (
        make_sale(APRIL),
        make_sale(APRIL, "Bun"),
        make_sale(april_date(4), quantity=0),
        make_sale(april_date(5)),
    )
    source.add(
        "daily_items_sale", *first_shop_sales, make_sale(april_date(3), shop_id=2)
    )

    days = values(quality.trading_days(spark, source.path), "shop_id", "day_no", DAY)
    spans = values(
        quality.trading_spans(spark, source.path),
        "shop_id",
        "first_day",
        "last_day",
        "day_count",
    )
    gaps = values(
        quality.missing_sale_days(spark, source.path),
        "gap_start",
        "gap_end",
        "gap_days",
        "still_open",
    )

    assert days == [
        (1, 1, APRIL),
        (1, 2, april_date(4)),
        (1, 3, april_date(5)),
        (2, 1, april_date(3)),
    ]
    assert spans == [(1, APRIL, april_date(5), 3), (2, april_date(3), april_date(3), 1)]
    assert gaps == [
        (april_date(2), april_date(3), 2, False),
        (april_date(4), april_date(5), 2, True),
    ]


def test_key_audit(spark, source):
    source.add(
        "daily_items_sale",
        make_sale(APRIL),
        make_sale(APRIL, quantity=2),
        make_sale(APRIL, "rye"),
    )
    source.add(
        "batch_rows",
        make_batch_row(1, 1, "2025-04-01", variation_id="NA"),
        make_batch_row(1, 2, None, "Bun"),
    )
    assert values(
        quality.key_audit(spark, source.path),
        "table_name",
        "item_name",
        "row_count",
        "has_null",
    ) == [
        ("batch_rows", "Bun", 1, True),
        ("daily_items_sale", "Rye", 2, False),
    ]


def test_enrichment_audit(spark, source):
    source.add("shops", {"shop_id": 1, "area": "Quay"})
    source.add(
        "local_events",
        *[{"event_id": 1, "event_date": april_date(2), "area": "Quay"}] * 2
    )
    holiday_sales = make_sale(april_date(25), is_holiday=1, temperature=9), make_sale(
        april_date(25), "Bun", temperature=9
    )
    source.add(
        "daily_items_sale",
        *holiday_sales,
        make_sale(april_date(2)),
        make_sale(april_date(2), "Bun"),
        make_sale(april_date(3), is_local_event=None)
    )
    audit = quality.enrichment_audit(spark, source.path)
    assert values(audit, *audit.columns) == [(1, APRIL, 5, 3, 3, 1, 1, 3)]


def test_quantity_outliers(spark, source):
    typical_quantities = [10] * 6 + [12] * 5
    rye_sales = (
        make_sale(april_date(n), quantity=units)
        for n, units in enumerate([*typical_quantities, 17, 18, 4])
    )
    insufficient_history = (
        make_sale(april_date(n), "Bun", units)
        for n, units in enumerate([*typical_quantities, 12, 900])
    )
    source.add("daily_items_sale", *rye_sales, *insufficient_history)
    outliers = quality.quantity_outliers(spark, source.path)
    assert values(
        outliers, "quantity", "median_quantity", "median_deviation", "score"
    ) == [
        (4, 11, 1, -7),
        (18, 11, 1, 7),
    ]


def test_forecast_features_skip_closed_days_even_after_a_mistyped_year(spark, source):
    rye_sales = (
        make_sale("0025-04-01", quantity=50),
        make_sale(APRIL, quantity=4),
        make_sale(april_date(8), quantity=-1),
        make_sale(april_date(9)),
    )
    source.add(
        "daily_items_sale",
        *rye_sales,
        make_sale(april_date(2), "Bun", 3, temperature=20)
    )

    features = forecast_features(spark, source.path).filter("item_name = 'Rye'")

    assert values(
        features,
        DAY,
        "quantity",
        "was_filled",
        "lag_1",
        "lag_7",
        "mean_7",
        "mean_28",
        "temperature",
    ) == [
        (make_date("0025-04-01"), 50, False, None, None, None, None, None),
        (APRIL, 4, False, None, None, None, None, None),
        (april_date(2), 0, True, 4, None, 4, 4, 20),
        (april_date(8), -1, False, None, 4, 2, 2, None),
        (april_date(9), 1, False, -1, 0, -0.5, 1, None),
    ]


def test_forecast_backtest(spark, source):
    tuesday_sales = (
        make_sale(april_date(n), quantity=units)
        for n, units in {1: 4, 8: 6, 22: -2, 57: 9}.items()
    )
    source.add(
        "daily_items_sale", *tuesday_sales, make_sale(april_date(2), quantity=100)
    )
    scores = forecast_backtest(spark, source.path)
    assert values(
        scores,
        "sale_month",
        "scored_rows",
        "actual_units",
        "forecast_units",
        "mae",
        "wape",
    ) == [(APRIL, 2, 4, 9, 4.5, 1.125)]


def test_upsert_change_feed(spark, source):
    source.add("daily_items_sale", make_sale(APRIL, quantity=3))
    earlier_batch = make_batch_row(9, 1, "2025-04-01", quantity=8), make_batch_row(
        9, 2, "2025-04-01", quantity=3
    )
    later_batch = (
        make_batch_row(2, n, "2025-04-01", item, None, received_at=make_timestamp(5))
        for n, item in enumerate(["Rye", "Bun"])
    )
    source.add("batch_rows", *earlier_batch, *later_batch, make_batch_row(2, 7, None))
    feed = upsert_change_feed(spark, source.path)
    assert values(
        feed,
        "item_name",
        "version_no",
        "batch_id",
        "change_kind",
        "old_quantity",
        "is_current",
    ) == [
        ("Bun", 1, 2, "insert", None, True),
        ("Rye", 1, 9, "unchanged", 3, False),
        ("Rye", 2, 2, "update", 3, True),
    ]


def test_till_reconciliation(spark, source):
    stored_quantities = {"Rye": 3, "Bun": 2, "Pie": 4, "Tart": 0}
    source.add(
        "daily_items_sale",
        *(
            make_sale(april_date(2), item, units)
            for item, units in stored_quantities.items()
        ),
        make_sale(april_date(3))
    )
    till_quantities = [("Rye", 1), (" Rye", 2), ("Bun", 5), ("Scone", 1)]
    lines = [
        make_till_line(n, "2025-04-01T20:00:00Z", units, item_name=item)
        for n, (item, units) in enumerate(till_quantities)
    ]
    source.add(
        "till_lines", *lines, lines[0], make_till_line(9, "2025-04-09T00:00:00Z")
    )
    findings = till_reconciliation(spark, source.path)
    assert values(
        findings,
        "item_name",
        "till_quantity",
        "stored_quantity",
        "difference",
        "finding",
    ) == [
        ("Bun", 5, 2, 3, "differs"),
        ("Pie", None, 4, -4, "only_stored"),
        ("Scone", 1, None, 1, "only_till"),
    ]


def test_weather_revisions(spark, source):
    stale_rows = make_sale(APRIL), make_sale(
        APRIL, "Bun", temperature=17.5, humidity=60
    )
    up_to_date_rows = (
        make_sale(sale_date, "Pie", temperature=20, precipitation=0)
        for sale_date in (APRIL, april_date(2))
    )
    source.add(
        "daily_items_sale", *stale_rows, *up_to_date_rows, make_sale(april_date(3))
    )
    source.add(
        "weather_responses",
        make_weather_response(
            7, make_temperature_payload({"2025-04-01": 20, "2025-04-02": 20})
        ),
    )
    revisions = weather_revisions(spark, source.path)
    assert values(revisions, *revisions.columns) == [
        (1, APRIL, 7, 2, 1, 1, Decimal("2.50"))
    ]


def test_product_catalog(spark, source):
    first_sale = make_sale(
        APRIL, quantity=5, category_name="Bread", item_variation_name="Whole"
    )
    source.add(
        "daily_items_sale",
        first_sale,
        make_sale(april_date(3), quantity=-2, category_name="bread"),
    )
    source.add(
        "daily_items_sale",
        make_sale(april_date(9), quantity=0),
        make_sale(APRIL, variation_id="r2"),
    )
    catalog = product_catalog(spark, source.path)
    assert values(catalog, *catalog.columns) == [
        (1, "Rye", "NA", "Whole", "bread", APRIL, april_date(9), 3, 3, 2),
        (1, "Rye", "r2", None, None, APRIL, APRIL, 1, 1, 0),
    ]


def test_prediction_gate(spark, source):
    ready = {"ready_for_prediction": True}
    source.add(
        "job_runs",
        run("a"),
        run("b", "FAILED", **ready),
        run("c", "SUCCESS"),
        run("d", "SUCCESS", **ready),
    )
    terminal_events = make_event("a", 2, status="SUCCESS", ready=True), make_event(
        "a", 1, status="FAILED", event_time=make_timestamp(9)
    )
    source.add(
        "run_events",
        *terminal_events,
        make_event("a", 3, status="failed"),
        make_event("d", 1, status="RUNNING"),
        make_event("e", 1)
    )
    gates = values(prediction_gate(spark, source.path), "job_id", "gate")
    assert gates == [("a", "open"), ("b", "failed"), ("c", "waiting"), ("d", "waiting")]


def test_run_health_daily(spark, source):
    outcomes = {
        "a": ("SUCCESS", 10.5),
        "b": ("FAILED", 1200),
        "c": ("SUCCESS", -1),
        "d": ("RUNNING", 5),
    }
    source.add(
        "job_runs",
        *(
            run(job_id, status, finished_at=make_timestamp(end))
            for job_id, (status, end) in outcomes.items()
        ),
        run("e")
    )
    source.add(
        "run_events",
        make_event("e", 1, status="RUNNING"),
        make_event("e", 1301, status="SUCCESS"),
    )
    health = run_health_daily(spark, source.path)
    assert values(health, *health.columns) == [
        (make_date("2025-05-01"), "INGEST_ENRICH", 5, 3, 1, 1, 1200, 1300, 1)
    ]


def test_stalled_runs(spark, source):
    source.add(
        "job_runs", run("run-1"), run("b", "PENDING"), run("c", "SUCCESS"), run("d")
    )
    source.add(
        "run_events",
        make_event("d", 1, status="RUNNING", event_time=make_timestamp(0.5)),
        make_event("x", 1, event_time=make_timestamp(1200.5)),
    )
    source.add("uploads", upload(1, ""))
    stalled = values(
        stalled_runs(spark, source.path), "job_id", "status", "age_seconds", "upload_id"
    )
    assert stalled == [("b", "PENDING", 1200, None), ("run-1", "QUEUED", 1200, 1)]


def test_run_weather_shortfall(spark, source):
    shortfall_fields = {
        "log": "sale days: 7\nweather days: 2\n",
        "ready_for_prediction": True,
    }
    source.add(
        "job_runs",
        run("a", "SUCCESS", **shortfall_fields),
        run("b", "SUCCESS", **shortfall_fields),
        run("c", "FAILED", **shortfall_fields),
    )
    source.add(
        "run_events",
        make_event("a", 1, message="weather days: 4"),
        make_event("a", 2, message="weather days: 7 or so"),
    )
    source.add("run_events", make_event("b", 1, message="weather days: 7"))
    shortfalls = run_weather_shortfall(spark, source.path)
    assert values(
        shortfalls, "job_id", "sale_days", "weather_days", "missing_days"
    ) == [("a", 7, 4, 3)]


def test_resent_uploads(spark, source):
    duplicates = upload(1, "same", received_at=make_timestamp(9)), upload(3, "same")
    source.add(
        "uploads",
        upload(2, "same"),
        *duplicates,
        upload(4, "same", shop_id=2),
        upload(5, "same\n")
    )
    assert values(
        resent_uploads(spark, source.path), "upload_id", "first_upload_id"
    ) == [(1, 2), (3, 2)]
