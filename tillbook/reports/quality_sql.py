"""Independent DuckDB SQL implementations of the data quality reports, used as a reference in tests."""

from tillbook.plans.calendars_sql import build_flags_query

TRADING_DAYS = "SELECT DISTINCT shop_id, sale_day_manual FROM daily_items_sale"

NUMBERED_TRADING_DAYS = f"""
SELECT *, (rank() OVER (PARTITION BY shop_id ORDER BY sale_day_manual))::INT AS day_no FROM ({TRADING_DAYS})
"""

TRADING_SPANS = """
SELECT shop_id, min(sale_day_manual) AS first_day, max(sale_day_manual) AS last_day,
       count(DISTINCT sale_day_manual) AS day_count
FROM daily_items_sale GROUP BY ALL
"""

KEY_VIOLATIONS = """
SELECT table_name, shop_id, sale_day_manual, item_name, variation_id, count(*) AS row_count,
       (shop_id::VARCHAR || sale_day_manual::VARCHAR || item_name || variation_id) IS NULL AS has_null
FROM (SELECT 'daily_items_sale' AS table_name, * FROM daily_items_sale
      UNION ALL BY NAME SELECT 'batch_rows' AS table_name, * FROM batch_rows)
GROUP BY table_name, shop_id, sale_day_manual, item_name, variation_id HAVING row_count > 1 OR has_null
"""

ENRICHMENT_ISSUES = f"""
SELECT shop_id, date_trunc('month', sale_day_manual)::DATE AS sale_month, sum(n)::BIGINT AS row_count,
       count(*) AS day_count, sum(blank)::BIGINT AS rows_without_weather, count(*) FILTER (kinds > 1) AS uneven_days,
       sum(wrong_holiday)::BIGINT AS wrong_holiday_rows, sum(wrong_event)::BIGINT AS wrong_event_rows
FROM (SELECT shop_id, sale_day_manual, count(*) AS n,
             count(*) FILTER (coalesce(weather_code, temperature, humidity, precipitation) IS NULL) AS blank,
             count(DISTINCT (weather_code, temperature, humidity, precipitation, s.is_holiday, s.is_local_event))
                 AS kinds,
             count(*) FILTER (s.is_holiday IS DISTINCT FROM f.is_holiday) AS wrong_holiday,
             count(*) FILTER (s.is_local_event IS DISTINCT FROM f.is_local_event) AS wrong_event
      FROM daily_items_sale s JOIN ({build_flags_query(TRADING_DAYS)}) f USING (shop_id, sale_day_manual) GROUP BY ALL)
GROUP BY ALL
"""

SALES_GAPS = """
WITH table_end AS (SELECT max(sale_day_manual) FROM daily_items_sale),
calendar AS (
    SELECT shop_id, unnest(generate_series(first_day, (FROM table_end), INTERVAL 1 DAY))::DATE AS sale_day_manual
    FROM (SELECT shop_id, min(sale_day_manual) AS first_day FROM daily_items_sale GROUP BY ALL)
), missing AS (
    SELECT *, sale_day_manual - (row_number() OVER (PARTITION BY shop_id ORDER BY sale_day_manual))::INT AS stretch
    FROM calendar ANTI JOIN daily_items_sale USING (shop_id, sale_day_manual)
)
SELECT shop_id, min(sale_day_manual) AS gap_start, max(sale_day_manual) AS gap_end, count(*)::INT AS gap_days,
       max(sale_day_manual) = (FROM table_end) AS still_open
FROM missing GROUP BY shop_id, stretch
"""

QUANTITY_OUTLIERS = """
WITH middle AS (
    SELECT shop_id, item_name, variation_id, median(quantity::DOUBLE) AS median_quantity
    FROM daily_items_sale GROUP BY ALL HAVING count(*) >= 14
), spread AS (
    SELECT middle.*, median(abs(quantity - median_quantity)) AS median_deviation
    FROM middle JOIN daily_items_sale USING (shop_id, item_name, variation_id) GROUP BY ALL
)
SELECT shop_id, sale_day_manual, item_name, variation_id, quantity, median_quantity, median_deviation,
       (quantity - median_quantity) / greatest(median_deviation, 1) AS score
FROM daily_items_sale JOIN spread USING (shop_id, item_name, variation_id) WHERE abs(score) > 6
"""
