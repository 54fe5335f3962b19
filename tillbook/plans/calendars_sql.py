"""Independent DuckDB SQL reference implementation of the holiday and event jobs, used to verify them in tests."""

from tillbook.plans.weather_sql import ALL_SALES, BATCH_DAYS


def _build_holidays_query(days_sql: str) -> str:
    """Build a query for national holidays in the years of `days_sql`, using Meeus-Jones-Butcher for Easter."""
    return f"""
    SELECT y::INT AS holiday_year,
           unnest(['new_year', 'australia_day', 'good_friday', 'easter_monday',
                   'anzac_day', 'christmas', 'boxing_day']) AS holiday_name,
           unnest([make_date(y, 1, 1), make_date(y, 1, 26), easter - 2, easter + 1,
                   make_date(y, 4, 25), make_date(y, 12, 25), make_date(y, 12, 26)]) AS holiday_date
    FROM (SELECT y, y % 19 AS a, y // 100 AS b, y % 100 AS c,
                 (19 * a + b - b // 4 - (b - (b + 8) // 25 + 1) // 3 + 15) % 30 AS h,
                 (32 + 2 * (b % 4) + 2 * (c // 4) - h - c % 4) % 7 AS l,
                 make_date(y, 3, 22) + (h + l - 7 * ((a + 11 * h + 22 * l) // 451))::INT AS easter
          FROM (SELECT DISTINCT year(sale_day_manual) AS y FROM ({days_sql})))
    """


def build_flags_query(days_sql: str) -> str:
    """Build a query for the expected `is_holiday` and `is_local_event` of the distinct shop days in `days_sql`."""
    return f"""
    SELECT shop_id, sale_day_manual,
           (sale_day_manual IN (SELECT holiday_date FROM ({_build_holidays_query(days_sql)})))::SMALLINT AS is_holiday,
           (EXISTS (SELECT 1 FROM shops s JOIN local_events e USING (area)
                    WHERE s.shop_id = d.shop_id AND e.event_date = d.sale_day_manual))::SMALLINT AS is_local_event
    FROM ({days_sql}) d
    """


def with_flags(sales_sql: str, days_sql: str, *flags: str) -> str:
    """Build a query for the sales rows with `flags` updated on the shop days in `days_sql`."""
    replacements = ", ".join(
        f"coalesce(f.{flag}, s.{flag}) AS {flag}" for flag in flags
    )
    return f"""
    SELECT s.* REPLACE ({replacements}) FROM ({sales_sql}) s LEFT JOIN ({build_flags_query(days_sql)}) f USING (shop_id, sale_day_manual)
    """


BATCH_YEAR_HOLIDAYS = _build_holidays_query(BATCH_DAYS)

BATCH_DAY_HOLIDAYS = f"SELECT shop_id, sale_day_manual, is_holiday FROM ({build_flags_query(BATCH_DAYS)})"

SALES_WITH_HOLIDAYS = with_flags(ALL_SALES, BATCH_DAYS, "is_holiday")

SALES_WITH_EVENTS = with_flags(ALL_SALES, BATCH_DAYS, "is_local_event")

CUSTOM_CALENDAR_DAYS = """
SELECT shop_id, sale_day_manual, (count(holiday_date) > 0)::SMALLINT AS is_holiday,
       list_sort(list_distinct(list(holiday_name))) AS holiday_names
FROM (SELECT DISTINCT shop_id, sale_day_manual FROM daily_items_sale)
LEFT JOIN shops s USING (shop_id)
LEFT JOIN holiday_calendar c ON holiday_date = sale_day_manual AND (c.region IS NULL OR c.region = s.region)
GROUP BY shop_id, sale_day_manual
"""
