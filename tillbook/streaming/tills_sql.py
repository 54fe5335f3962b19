"""Independent DuckDB reference query for the final demand alerts, used in tests to verify the stream."""

from tillbook.plans.tills_sql import TILL_TOTALS

DEMAND_ALERTS = f"""
SELECT shop_id, t.sale_day_manual, item_name, variation_id, t.quantity,
       avg(s.quantity) AS expected, count(*)::INT AS history_days
FROM ({TILL_TOTALS}) t JOIN daily_items_sale s USING (shop_id, item_name, variation_id)
WHERE t.sale_day_manual - s.sale_day_manual IN (7, 14, 21, 28)
GROUP BY shop_id, t.sale_day_manual, item_name, variation_id, t.quantity
HAVING count(*) >= 2 AND sum(s.quantity) > 0 AND 2 * t.quantity * count(*) > 3 * sum(s.quantity)
"""
