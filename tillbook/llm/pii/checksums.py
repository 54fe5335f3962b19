"""Compute and validate check digits for payment card numbers (Luhn) and IBANs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    conv,
    left,
    length,
    lit,
    lpad,
    pmod,
    reverse,
    right,
    split,
    substr,
    substring,
    transform,
    when,
)


def luhn_check_digit(payload: Column) -> Column:
    """Compute the Luhn check digit for a card number payload, doubling every other digit from the right."""
    weighted_digits = transform(
        split(reverse(payload), ""),
        lambda digit, i: (F.ascii(digit) - ord("0")) * (2 - i % 2),
    )
    total = aggregate(
        weighted_digits, lit(0), lambda acc, x: acc + when(x > 9, x - 9).otherwise(x)
    )
    return pmod(-total, lit(10)).cast("string")


def iban_check_digits(country_code: Column, bban: Column) -> Column:
    """Compute the two mod-97 check digits that follow an IBAN's country code, mapping A-Z to 10-35."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    remainder = aggregate(
        split(concat(bban, country_code, lit("00")), ""), lit(0), update_remainder
    )
    return lpad((98 - remainder).cast("string"), 2, "0")


def is_valid_card(digits: Column) -> Column:
    return right(digits, lit(1)) == luhn_check_digit(left(digits, length(digits) - 1))


def is_valid_iban(compact_iban: Column) -> Column:
    return substring(compact_iban, 3, 2) == iban_check_digits(
        substring(compact_iban, 1, 2), substr(compact_iban, lit(5))
    )
