"""Independent DuckDB SQL reference implementations of the till jobs, used to verify them in tests."""

from tillbook.plans.batches_sql import KEY

DATED_TILL_LINES = r"""
SELECT line_id, shop_id, created_at,
       timezone(coalesce(zones.name, 'Australia/Sydney'), sold_at)::DATE AS sale_day_manual,
       regexp_replace(item_name, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS item_name,
       coalesce(nullif(variation_id, ''), 'NA') AS variation_id, coalesce(quantity, 0) AS quantity,
       CASE WHEN item_name IS NULL THEN 'no_item' WHEN sold_at IS NULL THEN 'bad_time' END AS skip_reason
FROM (SELECT DISTINCT ON (line_id) *, trim(created_at, ' ') AS text,
             CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3])(:\d\d){2}(\.\d+)?(Z|[+-]\d\d:\d\d)?')
                  THEN TRY_CAST(if(regexp_matches(text, '(Z|[+-]\d\d:\d\d)$'), text, text || 'Z') AS TIMESTAMPTZ)
             END AS sold_at
      FROM till_lines)
LEFT JOIN shops USING (shop_id)
LEFT JOIN pg_timezone_names() zones ON zones.name = time_zone
"""

TILL_TOTALS = f"""
SELECT {KEY}, sum(quantity)::BIGINT AS quantity, count(*) AS line_count
FROM ({DATED_TILL_LINES}) WHERE skip_reason IS NULL GROUP BY ALL
"""

TILL_MISMATCHES = f"""
SELECT {KEY}, t.quantity AS till_quantity, s.quantity AS stored_quantity,
       coalesce(t.quantity, 0) - coalesce(s.quantity, 0) AS difference,
       CASE WHEN s.quantity IS NULL THEN 'only_till' WHEN t.quantity IS NULL THEN 'only_stored'
            ELSE 'differs' END AS finding
FROM ({TILL_TOTALS}) t FULL JOIN daily_items_sale s USING ({KEY})
WINDOW same_day AS (PARTITION BY shop_id, sale_day_manual)
QUALIFY count(t.quantity) OVER same_day > 0 AND count(s.quantity) OVER same_day > 0 AND difference <> 0
"""
