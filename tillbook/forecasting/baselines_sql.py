"""Independent DuckDB reference queries used to test the feature table and backtest jobs."""

FEATURE_TABLE = """
WITH days AS (
    SELECT shop_id, sale_day_manual, max(weather_code) AS weather_code, max(temperature) AS temperature,
           max(humidity) AS humidity, max(precipitation) AS precipitation, max(is_holiday) AS is_holiday,
           max(is_local_event) AS is_local_event
    FROM daily_items_sale GROUP BY ALL
), spans AS (
    SELECT shop_id, item_name, variation_id, min(sale_day_manual) AS first_day, max(sale_day_manual) AS last_day
    FROM daily_items_sale GROUP BY ALL
), filled AS (
    SELECT days.*, item_name, variation_id, coalesce(s.quantity, 0) AS quantity, s.quantity IS NULL AS was_filled
    FROM days JOIN spans USING (shop_id)
    LEFT JOIN daily_items_sale s USING (shop_id, sale_day_manual, item_name, variation_id)
    WHERE sale_day_manual BETWEEN first_day AND last_day
)
SELECT shop_id, sale_day_manual, item_name, variation_id, quantity, was_filled,
       min(quantity) OVER (w RANGE BETWEEN INTERVAL 1 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS lag_1,
       min(quantity) OVER (w RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 7 DAY PRECEDING) AS lag_7,
       avg(quantity) OVER (w RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS mean_7,
       avg(quantity) OVER (w RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS mean_28,
       dayofweek(sale_day_manual)::SMALLINT AS sale_dow,
       weather_code, temperature, humidity, precipitation, is_holiday, is_local_event
FROM filled WINDOW w AS (PARTITION BY shop_id, item_name, variation_id ORDER BY sale_day_manual)
"""

BACKTEST_SCORES = """
SELECT shop_id, date_trunc('month', sale_day_manual)::DATE AS sale_month, count(*) AS scored_rows,
       sum(quantity)::BIGINT AS actual_units, sum(forecast) AS forecast_units, avg(abs(quantity - forecast)) AS mae,
       sum(abs(quantity - forecast)) / nullif(sum(abs(quantity::BIGINT)), 0) AS wape
FROM daily_items_sale
JOIN (SELECT shop_id, sale_day_manual + 7 * weeks AS sale_day_manual, item_name, variation_id, avg(quantity) AS forecast
      FROM (SELECT *, unnest([1, 2, 3, 4]) AS weeks FROM daily_items_sale) GROUP BY ALL)
USING (shop_id, sale_day_manual, item_name, variation_id)
GROUP BY ALL
"""
