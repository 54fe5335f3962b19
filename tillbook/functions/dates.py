"""Date and timestamp parsing and formatting.

Timestamps are handled as `timestamp_ntz` values in UTC, so the session time zone does not affect them.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    concat,
    convert_timezone,
    dayofweek,
    expr,
    format_string,
    lit,
    make_dt_interval,
    octet_length,
    pmod,
    regexp_replace,
    substring,
    substring_index,
    translate,
    trim,
    trunc,
    try_reflect,
    unix_micros,
    weekday,
    when,
)

DEFAULT_TIME_ZONE = "Australia/Sydney"
MICROS_PER_SECOND = 1_000_000

# IANA names missing from Java's time zone database, mapped to equivalent zones.
_ZONE_ALIASES = {
    "EST": "Etc/GMT+5",
    "MST": "Etc/GMT+7",
    "HST": "Etc/GMT+10",
    "GMT+0": "Etc/GMT",
    "GMT-0": "Etc/GMT",
    "ROC": "Asia/Taipei",
}

_YEAR = r"(?!0000)\d{4}"
_ISO_DATE_PATTERN = rf"{_YEAR}-\d\d-\d\d"
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_YEAR_FIRST = rf"({_YEAR})([-/.])(\d\d?)\2(\d\d?)"
_DAY_FIRST = rf"(\d\d?)([-/.])(\d\d?)\6({_YEAR})"
_TIME_OF_DAY = r"(?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d)?"
_DATE_PATTERN = rf"\A *(?:{_YEAR_FIRST}|{_DAY_FIRST})(?:[ T]{_TIME_OF_DAY})? *\z"
_TIMESTAMP_PATTERN = rf"\A{_ISO_DATE_PATTERN}[T ]{_HOUR_MINUTE}:[0-5]\d(?:\.\d+)?(?:Z|[+-]{_HOUR_MINUTE})?\z"

# A valid `yyyy-MM-dd` calendar date: a month and day that exist every year, or 29 February of a leap year.
_MONTH_DAY = r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
_MULTIPLE_OF_FOUR = r"(?:0[48]|[2468][048]|[13579][26])"
_VALID_DATE_PATTERN = rf"(?:{_YEAR}-(?:{_MONTH_DAY})|(?:\d\d{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00)-02-29)"


def parse_day(text: Column) -> Column:
    """Parse a year-month-day or day-month-year date, ignoring a trailing time; return null if invalid.

    The format is detected per value, so a file may mix both. Month-first dates are not supported.
    """
    # Only one format matches; the capture groups of the other are empty.
    year_month_day = regexp_replace(text, _DATE_PATTERN, "$1$8-$3$7-$4$5")
    return when(text.rlike(_DATE_PATTERN), year_month_day.try_cast("date"))


def parse_iso_date(text: Column) -> Column:
    """Parse a strict `yyyy-MM-dd` date; return null if invalid."""
    return when(text.rlike(rf"\A{_ISO_DATE_PATTERN}\z"), text.try_cast("date"))


def are_local_minutes(texts: Column) -> Column:
    """Check that an array is non-empty and contains only valid timestamps in strict `yyyy-MM-ddTHH:mm` format.

    The elements are concatenated and matched once, which is much cheaper than parsing each one.
    """
    joined = concat(array_join(texts, ",", "null"), lit(","))
    has_expected_length = octet_length(joined) == array_size(texts) * len(
        "yyyy-MM-ddTHH:mm,"
    )
    return has_expected_length & joined.rlike(
        rf"\A(?:{_VALID_DATE_PATTERN}T{_HOUR_MINUTE},)++\z"
    )


def parse_instant(text: Column) -> Column:
    """Parse an ISO-8601 timestamp to UTC, truncated to seconds; return null if invalid. No offset means UTC."""
    trimmed = trim(text)
    local_ts = substring(trimmed, 1, len("yyyy-MM-ddTHH:mm:ss")).try_cast(
        "timestamp_ntz"
    )
    sign = substring(trimmed, -6, 1)
    offset_minutes = substring(trimmed, -5, 2).try_cast("int") * 60 + substring(
        trimmed, -2, 2
    ).try_cast("int")
    minutes_to_utc = (
        when(sign == "+", -offset_minutes)
        .when(sign == "-", offset_minutes)
        .otherwise(0)
    )
    return when(
        trimmed.rlike(_TIMESTAMP_PATTERN),
        local_ts + make_dt_interval(mins=minutes_to_utc),
    )


def zone_or_default(zone: Column, default: str = DEFAULT_TIME_ZONE) -> Column:
    """Resolve an IANA time zone to a name that Spark supports, falling back to `default` for any other value."""
    zone = coalesce(
        *(when(zone == alias, name) for alias, name in _ZONE_ALIASES.items()), zone
    )
    rules = try_reflect(
        lit("java.time.zone.ZoneRulesProvider"), lit("getRules"), zone, lit(False)
    )
    return when(rules.isNotNull(), zone).otherwise(default)


def to_local_date(utc_ts: Column, zone: Column) -> Column:
    """Convert a UTC timestamp to the local date in `zone`."""
    return convert_timezone(lit("UTC"), zone, utc_ts).cast("date")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a `timestamp` to a `timestamp_ntz` in UTC."""
    since_epoch = unix_micros(timestamp) * expr("INTERVAL '0.000001' SECOND")
    return lit("1970-01-01").cast("timestamp_ntz") + since_epoch


def iso_instant(timestamp: Column) -> Column:
    """Format a timestamp as ISO-8601 in UTC, with six fractional digits unless they are all zero."""
    whole_seconds = substring_index(to_utc_ntz(timestamp).cast("string"), ".", 1)
    micros = pmod(unix_micros(timestamp), lit(MICROS_PER_SECOND))
    fraction = when(micros == 0, "").otherwise(format_string(".%06d", micros))
    return concat(translate(whole_seconds, " ", "T"), fraction, lit("+00:00"))


def micros_between(start: Column, end: Column) -> Column:
    """Return the elapsed microseconds between two `timestamp` columns."""
    return unix_micros(end) - unix_micros(start)


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def weekday_from_sunday(day: Column | str) -> Column:
    """Return the day of the week with Sunday as 0, as used by the sales table."""
    return (dayofweek(day) - 1).cast("smallint")


def weekday_from_monday(day: Column | str) -> Column:
    """Return the day of the week with Monday as 0, as used by the staging table."""
    return weekday(day).cast("smallint")
