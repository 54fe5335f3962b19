"""Independent DuckDB SQL reference implementations of the demand reports, used to verify them in tests."""

from tillbook.reports.quality_sql import TRADING_DAYS

CATEGORY_TOTALS = """
SELECT CASE grouping(sale_month, region, category_name)
            WHEN 0 THEN 'category' WHEN 1 THEN 'region' WHEN 3 THEN 'month' ELSE 'total' END AS grain,
       sale_month, region, category_name, sum(quantity)::BIGINT AS units, count(*) AS row_count,
       count(DISTINCT shop_id) AS shop_count
FROM (SELECT *, date_trunc('month', sale_day_manual)::DATE AS sale_month FROM daily_items_sale)
LEFT JOIN shops USING (shop_id)
GROUP BY ROLLUP (sale_month, region, category_name) HAVING count(*) > 0
"""

MONTHLY_TOP_ITEMS = """
SELECT shop_id, sale_month,
       (row_number() OVER (PARTITION BY shop_id, sale_month ORDER BY units DESC, item_name))::INT AS item_rank,
       item_name, units, units / sum(units) OVER (PARTITION BY shop_id, sale_month) AS unit_share
FROM (SELECT shop_id, date_trunc('month', sale_day_manual)::DATE AS sale_month, item_name,
             sum(quantity)::BIGINT AS units
      FROM daily_items_sale GROUP BY ALL)
WHERE units > 0 QUALIFY item_rank <= 5
"""

WEEKDAY_PROFILES = f"""
WITH sold AS (SELECT shop_id, item_name, sale_day_manual, sum(quantity) AS units FROM daily_items_sale GROUP BY ALL),
spans AS (
    SELECT shop_id, item_name, min(sale_day_manual) AS first_day, max(sale_day_manual) AS last_day
    FROM sold GROUP BY ALL
), filled AS (
    SELECT shop_id, item_name, dayofweek(sale_day_manual)::SMALLINT AS sale_dow, coalesce(units, 0) AS daily,
           avg(coalesce(units, 0)) OVER (PARTITION BY shop_id, item_name) AS overall
    FROM spans JOIN ({TRADING_DAYS}) USING (shop_id) LEFT JOIN sold USING (shop_id, item_name, sale_day_manual)
    WHERE sale_day_manual BETWEEN first_day AND last_day
)
SELECT shop_id, item_name, sale_dow, count(*) AS day_count, sum(daily)::BIGINT AS units, avg(daily) AS mean_units,
       CASE WHEN overall > 0 THEN avg(daily) / overall END AS weekday_index
FROM filled GROUP BY shop_id, item_name, sale_dow, overall
"""

WEATHER_EFFECTS = """
SELECT shop_id, category_name, count(*) AS day_count,
       CASE WHEN min(degrees) = max(degrees) THEN NULL WHEN min(units) = max(units) THEN 0
            ELSE regr_slope(units, degrees) END AS units_per_degree,
       CASE WHEN min(degrees) < max(degrees) AND min(units) < max(units) THEN corr(units, degrees) END AS correlation,
       avg(units) FILTER (rain >= 1) AS wet_mean, avg(units) FILTER (rain < 1) AS dry_mean
FROM (SELECT shop_id, sale_day_manual, category_name, sum(quantity) AS units FROM daily_items_sale GROUP BY ALL)
JOIN (SELECT shop_id, sale_day_manual, max(temperature) AS degrees, max(precipitation) AS rain
      FROM daily_items_sale GROUP BY ALL) USING (shop_id, sale_day_manual)
WHERE degrees IS NOT NULL AND rain IS NOT NULL
GROUP BY shop_id, category_name HAVING count(*) >= 14
"""

SPECIAL_DAY_UPLIFTS = """
WITH days AS (
    SELECT shop_id, sale_day_manual, max(if(is_holiday = 1, 1, 0))::SMALLINT AS is_holiday,
           max(if(is_local_event = 1, 1, 0))::SMALLINT AS is_local_event, sum(quantity)::BIGINT AS units
    FROM daily_items_sale GROUP BY shop_id, sale_day_manual
)
SELECT d.*, count(o.units)::INT AS baseline_days, avg(o.units) AS baseline_units,
       CASE WHEN avg(o.units) > 0 THEN d.units / avg(o.units) END AS uplift
FROM days d
LEFT JOIN days o ON o.shop_id = d.shop_id AND abs(o.sale_day_manual - d.sale_day_manual) IN (7, 14, 21, 28)
                AND o.is_holiday = 0 AND o.is_local_event = 0
WHERE d.is_holiday = 1 OR d.is_local_event = 1
GROUP BY d.shop_id, d.sale_day_manual, d.is_holiday, d.is_local_event, d.units
"""
