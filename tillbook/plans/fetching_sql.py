"""Independent DuckDB SQL reference implementation of the request planning jobs, used to verify them in tests."""

DATE_CHUNKS = """
SELECT shop_id, (n + 1)::INT AS chunk_no, first_day + (31 * n)::INT AS start_date,
       least(first_day + (31 * n + 30)::INT, last_day) AS end_date
FROM (SELECT *, unnest(range((last_day - first_day) // 31 + 1)) AS n
      FROM (SELECT shop_id, min(sale_day_manual) AS first_day, max(sale_day_manual) AS last_day
            FROM daily_items_sale GROUP BY ALL))
"""

HISTORY_REQUESTS = f"""
SELECT shop_id, chunk_no, start_date::VARCHAR AS start_date, end_date::VARCHAR AS end_date,
       coalesce(latitude, -33.8908) AS latitude, coalesce(longitude, 151.2495) AS longitude,
       coalesce(time_zone, 'Australia/Sydney') AS time_zone,
       'temperature_2m,relative_humidity_2m,precipitation,weathercode' AS hourly
FROM ({DATE_CHUNKS}) LEFT JOIN shops USING (shop_id)
"""

REPLAYED_RESPONSES = f"""
SELECT shop_id, start_date, end_date,
       CASE WHEN http_status IS NULL THEN 'no_reply' WHEN http_status = 200 THEN 'fetched'
            ELSE 'http_error' END AS outcome,
       fetch_id, http_status, payload
FROM ({DATE_CHUNKS}) LEFT JOIN weather_responses USING (shop_id, start_date, end_date)
QUALIFY row_number() OVER (PARTITION BY shop_id, start_date ORDER BY fetched_at DESC, fetch_id DESC) = 1
"""

GAP_REQUESTS = """
WITH RECURSIVE lacking AS (
    SELECT DISTINCT shop_id, sale_day_manual AS day FROM daily_items_sale
    WHERE coalesce(weather_code, temperature, humidity, precipitation) IS NULL
), starts AS (
    SELECT shop_id, 1 AS request_no, min(day) AS start_date FROM lacking GROUP BY shop_id
    UNION ALL
    SELECT shop_id, request_no + 1, min(day)
    FROM starts JOIN lacking USING (shop_id) WHERE day > start_date + 30 GROUP BY shop_id, request_no
)
SELECT shop_id, request_no, start_date, max(day) AS end_date, count(*)::INT AS lacking_days
FROM starts JOIN lacking USING (shop_id) WHERE day BETWEEN start_date AND start_date + 30
GROUP BY ALL
"""
