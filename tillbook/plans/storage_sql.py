"""DuckDB SQL reference query for the published sales table, used in tests to verify the data read back."""

from tillbook.plans.weather_sql import SALES_COLUMNS

SALES_BY_MONTH = f"""
SELECT {SALES_COLUMNS}, dayofweek(sale_day_manual)::SMALLINT AS sale_dow,
       weather_code, temperature, humidity, precipitation, is_holiday, is_local_event,
       date_trunc('month', sale_day_manual)::DATE AS sale_month
FROM daily_items_sale
"""
