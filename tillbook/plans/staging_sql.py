"""Independent DuckDB SQL reference implementations of the staging jobs, used to verify them in tests."""

_TYPED = r"""
SELECT *, trim(sale_day_manual, ' ') AS day_text, trim(quantity, ' ') AS quantity_text,
       CASE WHEN regexp_full_match(day_text, '\d{4}-\d\d-\d\d') AND day_text >= '0001'
            THEN TRY_CAST(day_text AS DATE) END AS day,
       CASE WHEN regexp_full_match(quantity_text, '[+-]?\d+') THEN TRY_CAST(quantity_text AS INT) END AS units
FROM staging_rows
"""

STAGED_SALES = f"""
SELECT row_id, shop_id, item_name, item_variation_name, category_name, day AS sale_day_manual, units AS quantity,
       (isodow(day) - 1)::SMALLINT AS sale_dow
FROM ({_TYPED}) WHERE day IS NOT NULL AND units >= 0
"""

STAGING_RULE_VIOLATIONS = f"""
SELECT row_id, if(day_text <> '', 'day_invalid', 'day_missing') AS rule, shop_id, sale_day_manual AS raw_value
FROM ({_TYPED}) WHERE day IS NULL
UNION ALL
SELECT row_id, CASE WHEN units < 0 THEN 'quantity_negative' WHEN quantity_text <> '' THEN 'quantity_invalid'
                    ELSE 'quantity_missing' END, shop_id, quantity
FROM ({_TYPED}) WHERE units IS NULL OR units < 0
"""

PROMOTED_SALES = f"""
WITH keyed AS (
    SELECT r.*, coalesce((SELECT s.variation_id FROM daily_items_sale s
                          WHERE s.shop_id = r.shop_id AND s.item_name = r.item_name
                            AND s.item_variation_name IS NOT DISTINCT FROM r.item_variation_name
                          ORDER BY s.sale_day_manual, s.variation_id LIMIT 1), 'NA') AS variation_id
    FROM ({STAGED_SALES}) r WHERE item_name IS NOT NULL
)
SELECT shop_id, sale_day_manual, item_name, variation_id, item_variation_name, category_name, quantity,
       dayofweek(sale_day_manual)::SMALLINT AS sale_dow
FROM keyed ANTI JOIN daily_items_sale USING (shop_id, sale_day_manual, item_name, variation_id)
QUALIFY row_id = max(row_id) OVER (PARTITION BY shop_id, sale_day_manual, item_name, variation_id)
"""
