"""Independent DuckDB SQL reference implementations of the product reports, used to verify them in tests."""

PRODUCTS = """
SELECT shop_id, item_name, variation_id,
       any_value(item_variation_name ORDER BY sale_day_manual DESC) AS item_variation_name,
       any_value(category_name ORDER BY sale_day_manual DESC) AS category_name,
       min(sale_day_manual) AS first_day, max(sale_day_manual) AS last_day, count(*) AS day_count,
       sum(quantity)::BIGINT AS units, count(DISTINCT category_name) AS category_count
FROM daily_items_sale GROUP BY ALL
"""
