"""Independent DuckDB SQL reference implementations of the weather jobs, used to verify them in tests."""

SALES_COLUMNS = "shop_id, sale_day_manual, item_name, variation_id, item_variation_name, category_name, quantity"

_VALIDATED_RESPONSES = r"""
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS body FROM weather_responses
), listed AS (
    SELECT *, json_extract_string(body, '$.hourly.time[*]') AS times,
           coalesce(json_type(body, '$.hourly'), 'NULL') AS hourly_type,
           coalesce(json_type(body, '$.hourly.time'), 'NULL') AS time_type,
           json_extract(body, ['$.hourly.temperature_2m', '$.hourly.relative_humidity_2m',
                               '$.hourly.precipitation', '$.hourly.weathercode']) AS variables
    FROM parsed
)
SELECT fetch_id, shop_id, fetched_at, body, times,
       CASE WHEN http_status IS NULL THEN 'no_reply'
            WHEN http_status <> 200 THEN 'http_error'
            WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN hourly_type = 'NULL' THEN 'empty'
            WHEN hourly_type <> 'OBJECT' THEN 'malformed'
            WHEN time_type = 'NULL' OR (time_type = 'ARRAY' AND len(times) = 0) THEN 'empty'
            WHEN time_type = 'ARRAY'
             AND list_bool_and([regexp_full_match(t, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d')
                                AND try_strptime(t, '%Y-%m-%dT%H:%M') IS NOT NULL FOR t IN times])
             AND list_bool_and([coalesce(json_type(v), 'NULL') = 'NULL'
                                OR (json_array_length(v) = len(times)
                                    AND list_has_all(['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'], json_type(v, '$[*]')))
                                FOR v IN variables])
            THEN 'usable'
            ELSE 'malformed' END AS outcome
FROM listed
"""

RESPONSE_OUTCOMES = f"""
SELECT fetch_id, shop_id, outcome,
       CASE WHEN outcome = 'usable' THEN len(times) END::INT AS hour_count,
       CASE WHEN outcome = 'usable' THEN list_unique([t[:10] FOR t IN times]) END::INT AS day_count
FROM ({_VALIDATED_RESPONSES})
"""

PAYLOAD_HOURS = f"""
WITH usable AS MATERIALIZED (SELECT * FROM ({_VALIDATED_RESPONSES}) WHERE outcome = 'usable')
SELECT fetch_id, generate_subscripts(times, 1)::INT AS hour_no, shop_id,
       strptime(unnest(times), '%Y-%m-%dT%H:%M') AS obs_time,
       unnest(json_extract_string(body, '$.hourly.temperature_2m[*]'))::DOUBLE AS temperature_2m,
       unnest(json_extract_string(body, '$.hourly.relative_humidity_2m[*]'))::DOUBLE AS relative_humidity_2m,
       unnest(json_extract_string(body, '$.hourly.precipitation[*]'))::DOUBLE AS precipitation,
       trunc(unnest(json_extract_string(body, '$.hourly.weathercode[*]'))::DOUBLE)::INT AS weathercode
FROM usable
"""


def _round_quotient(millionths: str, count: str, precision: int) -> str:
    """Build SQL that rounds a quotient half away from zero to two decimal places using integer arithmetic."""
    hundredths = f"sign({millionths}) * ((abs({millionths}) + 5000 * {count}) // nullif(10000 * {count}, 0))"
    return f"TRY_CAST({hundredths} / 100 AS DECIMAL({precision}, 2))"


def _build_daily_rollup_query(hourly_query: str, group_cols: str) -> str:
    return f"""
    WITH hours AS (SELECT *, obs_time::DATE AS sale_day_manual FROM ({hourly_query})),
    sums AS (
        SELECT {group_cols}, sale_day_manual, count(*) AS readings,
               sum(t) AS t_sum, count(t) AS t_count, sum(h) AS h_sum, count(h) AS h_count, coalesce(sum(p), 0) AS p_sum
        FROM (SELECT *, TRY_CAST(round(temperature_2m * 1e6) AS HUGEINT) AS t,
                        TRY_CAST(round(relative_humidity_2m * 1e6) AS HUGEINT) AS h,
                        TRY_CAST(round(precipitation * 1e6) AS HUGEINT) AS p FROM hours)
        GROUP BY ALL
    ), codes AS (
        SELECT {group_cols}, sale_day_manual, first(weathercode ORDER BY n DESC, weathercode) AS weather_code
        FROM (SELECT {group_cols}, sale_day_manual, weathercode, count(*) AS n
              FROM hours WHERE weathercode IS NOT NULL GROUP BY ALL)
        GROUP BY ALL
    )
    SELECT {group_cols}, sale_day_manual, weather_code,
           {_round_quotient("t_sum", "t_count", 5)} AS temperature,
           {_round_quotient("h_sum", "h_count", 5)} AS humidity,
           {_round_quotient("p_sum", "1", 6)} AS precipitation, readings
    FROM sums LEFT JOIN codes USING ({group_cols}, sale_day_manual)
    """


FEED_DAILY_WEATHER = _build_daily_rollup_query(
    "SELECT DISTINCT ON (reading_id) * FROM hourly_weather", "shop_id"
)

RESPONSE_DAILY_WEATHER = _build_daily_rollup_query(PAYLOAD_HOURS, "fetch_id, shop_id")

LATEST_DAILY_WEATHER = f"""
SELECT shop_id, sale_day_manual, fetch_id, weather_code, temperature, humidity, precipitation
FROM ({RESPONSE_DAILY_WEATHER}) JOIN weather_responses USING (fetch_id, shop_id)
QUALIFY row_number() OVER (PARTITION BY shop_id, sale_day_manual ORDER BY fetched_at DESC, fetch_id DESC) = 1
"""

BATCH_DAYS = "SELECT DISTINCT shop_id, sale_day_manual FROM batch_rows WHERE sale_day_manual IS NOT NULL"


def build_weather_query(days_query: str) -> str:
    """Build a query for the latest daily weather of the given shop days."""
    return f"SELECT * FROM ({LATEST_DAILY_WEATHER}) SEMI JOIN ({days_query}) USING (shop_id, sale_day_manual)"


def with_weather(sales_query: str, weather_query: str) -> str:
    """Build a query for sales rows with their weather columns overwritten by any matching daily weather."""
    replacement_exprs = ", ".join(
        f"if(w.fetch_id IS NULL, s.{col_name}, w.{col_name}) AS {col_name}"
        for col_name in ("weather_code", "temperature", "humidity", "precipitation")
    )
    return f"SELECT s.* REPLACE ({replacement_exprs}) FROM ({sales_query}) s LEFT JOIN ({weather_query}) w USING (shop_id, sale_day_manual)"


ALL_SALES = f"""
SELECT {SALES_COLUMNS}, weather_code, temperature, humidity, precipitation, is_holiday, is_local_event
FROM daily_items_sale
"""

SALES_WITH_ALL_WEATHER = with_weather(ALL_SALES, LATEST_DAILY_WEATHER)

BATCH_DAY_WEATHER = build_weather_query(BATCH_DAYS)

SALES_WITH_BATCH_DAY_WEATHER = with_weather(ALL_SALES, BATCH_DAY_WEATHER)

WEATHER_CHANGES = f"""
SELECT shop_id, sale_day_manual, fetch_id,
       count(*) FILTER (changed) AS rows_changed,
       count(*) FILTER (changed AND was_blank) AS rows_filled,
       count(*) FILTER (erased) AS rows_erased,
       max(shift)::DECIMAL(6, 2) AS temperature_shift
FROM (
    SELECT shop_id, sale_day_manual, fetch_id, abs(s.temperature - w.temperature) AS shift,
           s.weather_code IS DISTINCT FROM w.weather_code OR s.temperature IS DISTINCT FROM w.temperature
               OR s.humidity IS DISTINCT FROM w.humidity OR s.precipitation IS DISTINCT FROM w.precipitation AS changed,
           coalesce(s.weather_code, s.temperature, s.humidity, s.precipitation) IS NULL AS was_blank,
           (s.weather_code IS NOT NULL AND w.weather_code IS NULL)
               OR (s.temperature IS NOT NULL AND w.temperature IS NULL)
               OR (s.humidity IS NOT NULL AND w.humidity IS NULL)
               OR (s.precipitation IS NOT NULL AND w.precipitation IS NULL) AS erased
    FROM daily_items_sale s JOIN ({LATEST_DAILY_WEATHER}) w USING (shop_id, sale_day_manual)
)
GROUP BY ALL HAVING rows_changed > 0
"""
