"""Australian national public holidays, computed with date arithmetic to avoid joining a calendar table."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_add,
    datediff,
    dayofmonth,
    floor,
    lit,
    make_date,
    next_day,
)

# Fixed-date holidays as (month, day), and movable holidays as day offsets from Easter Sunday.
FIXED_HOLIDAYS = {
    "new_year": (1, 1),
    "australia_day": (1, 26),
    "anzac_day": (4, 25),
    "christmas": (12, 25),
    "boxing_day": (12, 26),
}
EASTER_HOLIDAYS = {"good_friday": -2, "easter_monday": 1}


def easter_sunday(year: Column) -> Column:
    """Compute Western Easter, the Sunday after the paschal full moon, with the Gauss-Lichtenberg algorithm."""
    century = floor(year / 100)
    cycle_year = year % 19
    century_shift = 15 + floor((3 * century + 3) / 4) - floor((8 * century + 13) / 25)
    lunar_offset = (19 * cycle_year + century_shift) % 30
    days_after_equinox = lunar_offset - floor(
        (lunar_offset + floor(cycle_year / 11)) / 29
    )
    full_moon = date_add(
        make_date(year, lit(3), lit(21)), days_after_equinox.cast("int")
    )
    return next_day(full_moon, "Sunday")


def holiday_dates(year: Column) -> dict[str, Column]:
    """Return the date of each national holiday in a year, excluding substitute days and state holidays."""
    easter = easter_sunday(year)
    fixed_dates = {
        name: make_date(year, lit(month), lit(day))
        for name, (month, day) in FIXED_HOLIDAYS.items()
    }
    return fixed_dates | {
        name: date_add(easter, offset) for name, offset in EASTER_HOLIDAYS.items()
    }


def is_national_holiday(day: Column) -> Column:
    """Check whether a date is a national holiday."""
    month_and_day = F.month(day) * 100 + dayofmonth(day)
    is_fixed = month_and_day.isin(
        [month * 100 + day_of_month for month, day_of_month in FIXED_HOLIDAYS.values()]
    )
    return is_fixed | datediff(day, easter_sunday(F.year(day))).isin(
        *EASTER_HOLIDAYS.values()
    )
