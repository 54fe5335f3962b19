"""Parsing of quantities from strings.

Numbers are parsed as digit strings rather than cast to double, which would round
`0.99999999999999999999` up to 1 and would accept Java literals such as `5d`.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    greatest,
    least,
    length,
    lit,
    regexp_replace,
    rint,
    rpad,
    split,
    struct,
    substr,
    transform,
    try_sum,
    when,
)

_SMALL_INTEGER_PATTERN = r"\A-?\d{1,9}\z"
_NUMBER_PATTERN = r"\A *([+-]?)(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d+))? *\z"
_INFINITY_PATTERN = r"\A *[+-]?(?i:inf|infinity) *\z"

# An integer part with this many digits always overflows, so further digits are ignored.
_OVERFLOW_DIGITS = 11

# Any decimal with up to this many digits round-trips through a double.
_DOUBLE_DIGITS = 15


def _quantity_struct(units: Column, is_number: bool, truncated: Column) -> Column:
    return struct(
        units.alias("units"),
        lit(is_number).alias("is_number"),
        truncated.alias("truncated"),
    )


def _quantity_from_parts(parts: Column) -> Column:
    sign, integer, fraction, exponent = (parts[i] for i in range(4))
    digits = regexp_replace(concat(integer, fraction), r"\A0+", "")
    decimal_pos = (
        length(digits)
        - length(fraction)
        + when(exponent == "", 0).otherwise(exponent.cast("double"))
    )
    integer_length = greatest(decimal_pos, lit(0))
    integer_part = rpad(
        digits, least(integer_length, lit(_OVERFLOW_DIGITS)).cast("int"), lit("0")
    )
    units = concat(sign, lit("0"), integer_part).try_cast("int")
    fraction_part = substr(
        digits, least(integer_length, length(digits)).cast("int") + 1
    )
    return _quantity_struct(units, True, fraction_part.rlike("[1-9]"))


def _parse_truncated_quantity(text: Column) -> Column:
    """Parse a quantity matching `_NUMBER_PATTERN`. Using `transform` ensures the split is evaluated only once."""
    parts = split(regexp_replace(text, _NUMBER_PATTERN, "$1 $2 $3 $4"), " ")
    return transform(array(parts), _quantity_from_parts)[0]


def parse_quantity(text: Column) -> Column:
    """Parse a quantity string into a struct of `units`, `is_number` and `truncated`.

    `units` is the number truncated toward zero, or 0 for non-numeric input. It is null only when the value
    is infinite or overflows 32 bits. `truncated` indicates that a nonzero fractional part was dropped.
    """
    return (
        when(
            text.rlike(_SMALL_INTEGER_PATTERN),
            _quantity_struct(text.try_cast("int"), True, lit(False)),
        )
        .when(text.rlike(_NUMBER_PATTERN), _parse_truncated_quantity(text))
        .when(
            text.rlike(_INFINITY_PATTERN),
            _quantity_struct(lit(None).cast("int"), False, lit(False)),
        )
        .otherwise(_quantity_struct(lit(0), False, lit(False)))
    )


def parse_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit integer; return null if invalid."""
    return when(text.rlike(r"\A[+-]?\d+\z"), text.try_cast("int"))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < float("inf"), value)


def to_fixed_point(value: Column, scale: int) -> tuple[Column, Column]:
    """Split a double, rounded to `scale` decimal places (at most 20), into integer millionths and a 1e-20 remainder.

    Both are null for magnitudes of a trillion or more. Casting to decimal is slow, so it is only used
    for values that scaling does not convert exactly.
    """
    scaled = rint(value * 10**6)
    is_exact = (F.abs(scaled) < 10**_DOUBLE_DIGITS) & (scaled / 10**6 == value)
    decimal_value = value.try_cast(f"decimal({12 + scale},{scale})").cast(
        "decimal(32,20)"
    )
    millionths = decimal_value * lit(10**6).cast("decimal(7,0)")
    remainder = (millionths % 1).cast("decimal(14,14)") * lit(10**14).cast(
        "decimal(15,0)"
    )
    return (
        when(is_exact, scaled.cast("bigint")).otherwise(millionths.cast("bigint")),
        when(is_exact, 0).otherwise(remainder.cast("bigint")),
    )


def exact_sum(millionths: Column | str, remainder: Column | str) -> Column:
    """Aggregate `to_fixed_point` values into a decimal sum; return null if there are no values or on overflow."""
    millionths_sum, remainder_sum = (
        try_sum(part).cast("decimal(19,0)") for part in (millionths, remainder)
    )
    millionth = lit(Decimal("1e-6"))
    remainder_millionths = (remainder_sum * lit(Decimal("1e-14"))).cast(
        "decimal(19,14)"
    )
    return (millionths_sum * millionth).cast(
        "decimal(19,6)"
    ) + remainder_millionths * millionth


def to_flag(condition: Column) -> Column:
    """Convert a condition to a smallint flag: 1 if true, 0 if false or null."""
    return when(condition, 1).otherwise(0).cast("smallint")
