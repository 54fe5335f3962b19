"""Tests for forecasting jobs against reference implementations and held-out sales."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from statistics import mean

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    make_timestamp,
    make_date,
    collect_rows,
    run,
    make_sale,
    read_table_rows,
    values,
)
from tillbook.forecasting.baselines import smoothing_forecast
from tillbook.forecasting.demand import (
    bake_quantity_forecast,
    demand_forecast_holdout,
    start_prediction,
)
from tillbook.forecasting.shops import shop_demand_regression, shop_pattern_clusters
from tillbook.schemas import DAY, SALES_KEY, SERIES_KEY
from tillbook.sources.warehouse import Warehouse


def group_rows(rows: list[dict], *columns: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in columns)].append(row)
    return groups


def split(source: str) -> tuple[list[dict], list[dict]]:
    sales = read_table_rows(source, "daily_items_sale")
    cutoff = max(row[DAY] for row in sales) - timedelta(14)
    return [row for row in sales if row[DAY] <= cutoff], [
        row for row in sales if row[DAY] > cutoff
    ]


def test_smoothing_matches_reference_implementation(spark, tables):
    expected = []
    for series, rows in group_rows(
        read_table_rows(tables, "daily_items_sale"), *SERIES_KEY
    ).items():
        rows.sort(key=lambda row: row[DAY])
        level = float(rows[0]["quantity"])
        offsets = [0.0] * 7
        for row in rows[1:]:
            error = row["quantity"] - level - offsets[row[DAY].weekday()]
            level += 0.2 * error
            offsets[row[DAY].weekday()] += 0.1 * error
        for horizon in range(1, 8):
            forecast_day = rows[-1][DAY] + timedelta(horizon)
            forecast = {
                "final_level": level,
                "predicted": max(level + offsets[forecast_day.weekday()], 0.0),
            }
            expected.append(
                dict(
                    zip(SERIES_KEY, series),
                    forecast_day=forecast_day,
                    horizon=horizon,
                    **forecast
                )
            )
    assert_same_rows(smoothing_forecast(spark, tables), expected)


def test_shop_regressions_match_least_squares(spark, tables):
    observations = defaultdict(list)
    for (shop_id, sale_date), rows in group_rows(
        read_table_rows(tables, "daily_items_sale"), "shop_id", DAY
    ).items():
        measures = ("temperature", "precipitation")
        weather = [
            [float(row[name]) for row in rows if row[name] is not None]
            for name in measures
        ]
        flags = [
            any(row[name] == 1 for row in rows)
            for name in ("is_holiday", "is_local_event")
        ]
        units = sum(row["quantity"] for row in rows)
        if all(weather):
            observations[shop_id].append(
                [1, *map(max, weather), sale_date.weekday() >= 5, *flags, units]
            )

    coef_names = [
        "intercept",
        "temperature_coef",
        "precipitation_coef",
        "weekend_coef",
        "holiday_coef",
        "event_coef",
    ]
    expected = []
    for shop_id, days in observations.items():
        x = np.array(days)[:, :-1]
        y = np.array(days)[:, -1]
        coefs = np.linalg.lstsq(
            np.vstack([x, np.eye(6)[1:]]), np.concatenate([y, np.zeros(5)])
        )[0]
        rmse = math.sqrt(np.mean((y - x @ coefs) ** 2))
        expected.append(
            dict(
                zip(coef_names, coefs.tolist()),
                shop_id=shop_id,
                day_count=len(days),
                rmse=rmse,
            )
        )
    assert_same_rows(
        shop_demand_regression(spark, tables),
        [row for row in expected if row["day_count"] >= 28],
    )


def test_constant_predictor_has_zero_coefficient(spark, source):
    sales = (
        make_sale(
            make_date("2025-03-01", n),
            quantity=n % 7,
            temperature=20.1,
            precipitation=n / 10,
        )
        for n in range(30)
    )
    source.add("daily_items_sale", *sales)
    assert values(
        shop_demand_regression(spark, source.path), "temperature_coef", "holiday_coef"
    ) == [(0.0, 0.0)]


def test_clustering_has_low_inertia_and_assigns_shops_to_nearest_centroid(
    spark, tables, target
):
    weekday_units = defaultdict(lambda: np.zeros(7))
    for row in read_table_rows(tables, "daily_items_sale"):
        weekday_units[row["shop_id"]][row[DAY].isoweekday() % 7] += max(
            row["quantity"], 0
        )
    profiles = {
        shop_id: units / units.sum()
        for shop_id, units in weekday_units.items()
        if units.any()
    }

    assignments = collect_rows(shop_pattern_clusters(spark, tables, target))

    clusters = group_rows(assignments, "cluster_no")
    centroids = {
        label: np.mean([profiles[row["shop_id"]] for row in rows], axis=0)
        for (label,), rows in clusters.items()
    }
    assert sorted(row["shop_id"] for row in assignments) == sorted(profiles) and set(
        centroids
    ) <= {0, 1, 2, 3}
    for row in assignments:
        distances = {
            label: np.linalg.norm(profiles[row["shop_id"]] - centroid)
            for label, centroid in centroids.items()
        }
        assert (
            row["distance"]
            == pytest.approx(distances[row["cluster_no"]])
            == min(distances.values())
        )
    total_sum_of_squares = np.array(list(profiles.values())).var(axis=0).sum() * len(
        profiles
    )
    assert sum(row["distance"] ** 2 for row in assignments) <= total_sum_of_squares / 2
    for row in collect_rows(
        Warehouse(spark, target).table("shop_cluster_centres").read()
    ):
        assert row["centre"] == pytest.approx(centroids[row["cluster_no"]])


def test_model_outperforms_product_mean_baseline_on_holdout(spark, sample, target):
    training, held_out = split(sample)
    means = {
        series: mean(row["quantity"] for row in rows)
        for series, rows in group_rows(training, *SERIES_KEY).items()
    }
    global_mean = mean(row["quantity"] for row in training)
    baseline_mae = mean(
        abs(
            row["quantity"]
            - means.get(tuple(row[name] for name in SERIES_KEY), global_mean)
        )
        for row in held_out
    )

    predictions = collect_rows(demand_forecast_holdout(spark, sample, target))

    model_mae = mean(abs(row["quantity"] - row["predicted"]) for row in predictions)
    assert model_mae <= 0.7 * baseline_mae
    report = Warehouse(spark, target).last_report("demand_forecast_holdout")
    assert report == pytest.approx(
        {"rows": len(held_out), "model_mae": model_mae, "baseline_mae": baseline_mae}
    )


def test_bake_quantity_coverage_is_near_90_percent(spark, sample, target):
    training, held_out = split(sample)

    def pinball_loss(actual: int, predicted: float) -> float:
        return max(0.9 * (actual - predicted), 0.1 * (predicted - actual))

    predictions = collect_rows(bake_quantity_forecast(spark, sample, target))

    coverage = mean(row["bake_quantity"] >= row["quantity"] for row in predictions)
    mean_loss = mean(
        pinball_loss(row["quantity"], row["bake_quantity"]) for row in predictions
    )
    baseline_quantile = np.quantile([row["quantity"] for row in training], 0.9)
    assert 0.86 <= coverage <= 0.94
    assert mean_loss <= 0.4 * mean(
        pinball_loss(row["quantity"], baseline_quantile) for row in held_out
    )
    report = Warehouse(spark, target).last_report("bake_quantity_forecast")
    assert report == pytest.approx(
        {"rows": len(held_out), "coverage": coverage, "loss": mean_loss}
    )


@pytest.mark.parametrize(
    ("job", "column"),
    [(demand_forecast_holdout, "predicted"), (bake_quantity_forecast, "bake_quantity")],
)
def test_predictions_are_independent_of_held_out_quantities_and_row_order(
    spark, messy, source, job, column
):
    training, held_out = split(messy)
    source.add(
        "daily_items_sale",
        *(row | {"quantity": 1000} for row in held_out),
        *training[::2]
    )
    source.add("daily_items_sale", *reversed(training[1::2]))

    predictions = values(job(spark, messy), *SALES_KEY, column)

    assert predictions == values(job(spark, source.path), *SALES_KEY, column)
    assert len(predictions) == len(held_out)
    assert all(0 <= predicted < math.inf for *_, predicted in predictions)


def test_cold_start_falls_back_to_shop_or_global_level(spark, source):
    history = [
        make_sale("2025-03-01", quantity=4),
        make_sale("2025-03-01", quantity=8, shop_id=2),
    ]
    source.add(
        "daily_items_sale",
        *history,
        make_sale("2025-04-01", "Bun"),
        make_sale("2025-04-01", shop_id=3)
    )
    assert values(
        demand_forecast_holdout(spark, source.path), "shop_id", "predicted"
    ) == [(1, 4.0), (3, 6.0)]


@pytest.mark.parametrize(
    ("job", "column"),
    [(demand_forecast_holdout, "predicted"), (bake_quantity_forecast, "bake_quantity")],
)
def test_predicts_zero_without_history(spark, source, job, column):
    source.add("daily_items_sale", make_sale("2025-04-01", quantity=5))
    assert values(job(spark, source.path), column) == [0]


def test_forecasts_next_week_for_active_products_of_ready_shops(spark, tables):
    finished_runs = sorted(
        (row for row in read_table_rows(tables, "job_runs") if row["finished_at"]),
        key=lambda row: (row["finished_at"], row["job_id"]),
    )
    ready_by_shop = {
        row["shop_id"]: row["status"] == "SUCCESS" and row["ready_for_prediction"]
        for row in finished_runs
    }
    sales = [
        row
        for row in read_table_rows(tables, "daily_items_sale")
        if ready_by_shop.get(row["shop_id"])
    ]
    last_days = {
        shop_id: max(row[DAY] for row in rows)
        for (shop_id,), rows in group_rows(sales, "shop_id").items()
    }
    active_series = group_rows(
        [row for row in sales if (last_days[row["shop_id"]] - row[DAY]).days < 28],
        *SERIES_KEY
    )

    forecast = values(
        start_prediction(spark, tables),
        *SERIES_KEY,
        "forecast_day",
        "horizon",
        "predicted"
    )

    expected = [
        (*series, last_days[series[0]] + timedelta(n), n)
        for series in active_series
        for n in range(1, 8)
    ]
    assert [row[:-1] for row in forecast] == sorted(expected)
    assert all(0 <= row[-1] < math.inf for row in forecast)
    dense_series = {series for series, rows in active_series.items() if len(rows) >= 21}
    weekly_units = (
        sum(row["quantity"] for series in dense_series for row in active_series[series])
        / 4
    )
    if len(dense_series) >= 100:
        assert sum(
            row[-1] for row in forecast if row[:3] in dense_series
        ) == pytest.approx(weekly_units, rel=0.1)


def test_latest_finished_run_determines_prediction_readiness(spark, source, target):
    source.add(
        "daily_items_sale",
        *(make_sale("2025-04-01", quantity=5, shop_id=shop_id) for shop_id in (1, 2, 3))
    )
    ready_fields = {"ready_for_prediction": True, "finished_at": make_timestamp(1)}
    source.add("job_runs", run("a", "SUCCESS", **ready_fields), run("b", "RUNNING"))
    source.add(
        "job_runs",
        run("c", "SUCCESS", shop_id=2, **ready_fields),
        run("d", "FAILED", shop_id=2, **ready_fields),
    )

    assert Counter(
        values(start_prediction(spark, source.path, target), "shop_id", "predicted")
    ) == {(1, 5.0): 7}
    assert values(
        Warehouse(spark, target).table("shops_held_back").read(), "shop_id", "status"
    ) == [(2, "FAILED"), (3, None)]
