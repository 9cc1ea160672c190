"""Checksum validation as column expressions. Inputs must not contain spaces or dashes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    conv,
    left,
    lit,
    regexp_extract_all,
    reverse,
    substr,
    transform,
    when,
)

# Digit sum of each doubled digit in the Luhn algorithm.
_LUHN_DOUBLED_DIGITS = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
# Repeating digit weights of the ABA routing number checksum.
_ROUTING_WEIGHTS = [3, 7, 1]


def passes_luhn(digits: Column) -> Column:
    """Validate a payment card's Luhn checksum, doubling every second digit from the right."""
    luhn_values = transform(
        _base36_values(reverse(digits)),
        lambda digit, i: when(i % 2 == 1, lit(_LUHN_DOUBLED_DIGITS)[digit]).otherwise(
            digit
        ),
    )
    return _array_sum(luhn_values) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Validate an IBAN's mod-97 checksum.

    With the first four characters moved to the end and A-Z read as 10-35, the remainder must be 1.
    """
    rotated = concat(substr(iban, lit(5)), left(iban, lit(4)))
    remainder = aggregate(
        _base36_values(rotated),
        lit(0),
        lambda acc, value: (acc * when(value < 10, 10).otherwise(100) + value) % 97,
    )
    return remainder == 1


def passes_routing_check(digits: Column) -> Column:
    """Validate a US (ABA) routing number, whose weighted digit sum must be divisible by 10."""
    weighted_digits = transform(
        _base36_values(digits), lambda digit, i: digit * lit(_ROUTING_WEIGHTS)[i % 3]
    )
    return _array_sum(weighted_digits) % 10 == 0


def _base36_values(text: Column) -> Column:
    chars = regexp_extract_all(text, lit("[0-9A-Z]"), 0)
    return transform(chars, lambda char: conv(char, 36, 10).cast("int"))


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0), lambda acc, x: acc + x)
