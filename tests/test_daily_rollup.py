"""Check that daily weather aggregation uses exact sums. All readings are synthetic."""

import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

from pyspark.sql.functions import col

from tests.support import make_date, values
from tillbook.operators.weather import aggregate_daily_weather
from tillbook.schemas import DAY

HOURLY_SCHEMA = f"case_no int, {DAY} date, weathercode int, precipitation double"


def test_aggregates_across_weather_codes_match_exact_decimal_rounding(spark):
    rng = random.Random(1)
    magnitudes = [
        0.005,
        0.015,
        0.001,
        0.000999,
        0.000001,
        9e-7,
        1e-7,
        1e-20,
        0.30000000000000004,
        12.3,
    ]
    cases = [
        [rng.choice(magnitudes) * rng.choice([1, -1]) for _ in range(rng.randint(1, 6))]
        for _ in range(2000)
    ]
    cases.append([9e11] * 12 + [-9e11] * 12 + [-0.005])
    rows = [
        (n, make_date("2025-04-01"), i % 24, value)
        for n, case in enumerate(cases)
        for i, value in enumerate(case)
    ]
    hourly_df = spark.createDataFrame(rows, HOURLY_SCHEMA).withColumns(
        dict.fromkeys(["temperature_2m", "relative_humidity_2m"], col("precipitation"))
    )

    def compute_expected(readings: list[float], divisor: int) -> Decimal:
        with localcontext(prec=60):
            return (sum(Decimal(repr(value)) for value in readings) / divisor).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )

    assert values(
        aggregate_daily_weather(hourly_df, ["case_no"], 20),
        "case_no",
        "temperature",
        "precipitation",
    ) == [
        (n, compute_expected(case, len(case)), compute_expected(case, 1))
        for n, case in enumerate(cases)
    ]
