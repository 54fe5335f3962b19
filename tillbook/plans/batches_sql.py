"""Independent DuckDB SQL reference implementation of the batch jobs, used to verify them in tests."""

from tillbook.plans.calendars_sql import with_flags
from tillbook.plans.weather_sql import build_weather_query, with_weather

KEY = "shop_id, sale_day_manual, item_name, variation_id"

VALID_BATCH_ROWS = """
SELECT DISTINCT * REPLACE (coalesce(nullif(variation_id, ''), 'NA') AS variation_id, coalesce(quantity, 0) AS quantity)
FROM batch_rows WHERE sale_day_manual IS NOT NULL AND item_name IS NOT NULL
"""

LATEST_BATCH_ROWS = f"""
SELECT DISTINCT ON ({KEY}) {KEY}, item_variation_name, category_name, quantity, batch_id, line_no::BIGINT AS line_no
FROM ({VALID_BATCH_ROWS}) ORDER BY received_at DESC, batch_id DESC, line_no DESC
"""

MERGED_SALES = f"""
SELECT {KEY},
       if(b.batch_id IS NULL, s.item_variation_name, b.item_variation_name) AS item_variation_name,
       if(b.batch_id IS NULL, s.category_name, b.category_name) AS category_name,
       coalesce(b.quantity, s.quantity) AS quantity, dayofweek(sale_day_manual)::SMALLINT AS sale_dow,
       weather_code, temperature, humidity, precipitation,
       if(s.quantity IS NULL, 0, is_holiday)::SMALLINT AS is_holiday,
       if(s.quantity IS NULL, 0, is_local_event)::SMALLINT AS is_local_event
FROM daily_items_sale s
FULL JOIN ({LATEST_BATCH_ROWS}) b USING ({KEY})
"""

_MERGED_DAYS = f"SELECT DISTINCT shop_id, sale_day_manual FROM ({VALID_BATCH_ROWS})"

MERGED_ENRICHED_SALES = with_flags(
    with_weather(MERGED_SALES, build_weather_query(_MERGED_DAYS)),
    _MERGED_DAYS,
    "is_holiday",
    "is_local_event",
)

DAYS_PER_BATCH = f"""
SELECT batch_id, shop_id, unnest(days) AS sale_day_manual, generate_subscripts(days, 1)::INT AS day_no,
       days[1] AS first_day, days[-1] AS last_day, len(days)::INT AS day_count
FROM (SELECT batch_id, shop_id, list_sort(list(DISTINCT sale_day_manual)) AS days
      FROM ({VALID_BATCH_ROWS}) GROUP BY batch_id, shop_id)
"""

DUPLICATE_BATCH_KEYS = f"""
SELECT batch_id, {KEY}, len(quantities) AS row_count, kept_line_no, quantities[-1] AS kept_quantity,
       list_sum(quantities[:-2])::BIGINT AS discarded_quantity
FROM (SELECT batch_id, {KEY}, max(line_no) AS kept_line_no, list(quantity ORDER BY line_no) AS quantities
      FROM ({VALID_BATCH_ROWS}) GROUP BY ALL)
WHERE len(quantities) > 1
"""

BATCH_CHANGES = f"""
WITH versions AS (
    SELECT DISTINCT ON (batch_id, {KEY}) *, struct_pack(item_variation_name, category_name, quantity) AS content
    FROM ({VALID_BATCH_ROWS}) ORDER BY line_no DESC
), history AS (
    SELECT {KEY}, received_at, batch_id, content FROM versions
    UNION ALL
    SELECT {KEY}, NULL, NULL, struct_pack(item_variation_name, category_name, quantity) FROM daily_items_sale
), compared AS (
    SELECT *, lag(content) OVER w AS earlier, count(batch_id) OVER w AS version_no,
           lead(batch_id) OVER w IS NULL AS is_current
    FROM history WINDOW w AS (PARTITION BY {KEY} ORDER BY received_at NULLS FIRST, batch_id)
)
SELECT batch_id, {KEY}, version_no::INT AS version_no,
       CASE WHEN earlier IS NULL THEN 'insert' WHEN earlier IS NOT DISTINCT FROM content THEN 'unchanged'
            ELSE 'update' END AS change_kind,
       earlier.quantity AS old_quantity, content.quantity AS new_quantity, is_current
FROM compared WHERE batch_id IS NOT NULL
"""
