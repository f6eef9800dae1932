"""Extract and convert calldata words: 256-bit values encoded as 64 lower-case hexadecimal digits."""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.columns import ColumnOrName, bind_once

SELECTOR_LENGTH = 10
WORD_LENGTH = 64
ADDRESS_LENGTH = 40

# For words of equal length, lexicographic order matches numeric order.
_DECIMAL_OVERFLOW_WORD = f"{10**38:064x}"

# Multiprecision conversion splits a word into ten limbs of 7 hex digits and outputs nine groups of 9 decimal digits.
# The sum of ten limb-by-group products plus a carry stays below 2^63.
_LIMBS, _LIMB_DIGITS = 10, 7
_GROUPS, _GROUP_DIGITS = 9, 9
_GROUP_BASE = 10**_GROUP_DIGITS


def word_at(calldata: ColumnOrName, slot: Column) -> Column:
    """Return the word at a zero-based slot after the selector. It is truncated or empty if the calldata ends early."""
    return F.substr(
        calldata, slot * WORD_LENGTH + (SELECTOR_LENGTH + 1), F.lit(WORD_LENGTH)
    )


def is_complete(word: Column) -> Column:
    """Check that the word has the full 64 characters."""
    return F.length(word) == WORD_LENGTH


def is_number(word: Column) -> Column:
    """Check that the word is complete and valid hexadecimal, as the conversions below assume."""
    return (F.octet_length(word) == WORD_LENGTH) & F.isnotnull(F.unhex(word))


def to_address(word: Column) -> Column:
    """Extract the address from the low 20 bytes of a word."""
    return F.concat(
        F.lit("0x"), F.substring(word, WORD_LENGTH - ADDRESS_LENGTH + 1, ADDRESS_LENGTH)
    )


def to_decimal(word: Column) -> Column:
    """Convert a word to an exact DECIMAL(38,0). Returns null for values of 10^38 or more."""
    high, low = (
        F.conv(F.substring(word, start, 16), 16, 10).cast("decimal(20,0)")
        for start in (33, 49)
    )
    return F.when(word < _DECIMAL_OVERFLOW_WORD, high * F.expr(f"{2**64}BD") + low)


def to_double(word: Column) -> Column:
    """Convert a word to the nearest double by parsing it as a hexadecimal floating-point literal."""
    return F.concat(F.lit("0x"), word, F.lit("p0")).try_cast("double")


def to_digits(word: Column) -> Column:
    """Convert a word to an exact decimal string of up to 78 digits."""
    return F.when(
        word >= _DECIMAL_OVERFLOW_WORD, _to_digits_multiprecision(word)
    ).otherwise(to_decimal(word).cast("string"))


def _to_digits_multiprecision(word: Column) -> Column:
    """Convert a word to a decimal string using schoolbook base conversion.

    Each decimal group is the sum of the limbs, weighted by the matching group of their place values, plus a carry.
    """
    padded = F.lpad(word, _LIMBS * _LIMB_DIGITS, "0")
    chunks = F.regexp_extract_all(padded, F.lit("." * _LIMB_DIGITS), 0)
    limbs = F.transform(chunks, lambda chunk: F.conv(chunk, 16, 10).cast("long"))

    place_values = [16 ** (_LIMB_DIGITS * power) for power in reversed(range(_LIMBS))]
    weights = (
        tuple(place // _GROUP_BASE**group % _GROUP_BASE for place in place_values)
        for group in range(_GROUPS)
    )
    weights_by_group = F.array(*(F.expr(f"array{row}") for row in weights))

    def compute_group_sums(limb_values: Column) -> Column:
        return F.transform(
            weights_by_group,
            lambda row: reduce(
                add, (F.get(limb_values, i) * F.get(row, i) for i in range(_LIMBS))
            ),
        )

    def prepend_group(acc: Column, group_sum: Column) -> Column:
        total = acc["carry"] + group_sum
        digits = F.lpad((total % _GROUP_BASE).cast("string"), _GROUP_DIGITS, "0")
        carry = F.call_function("div", total, F.lit(_GROUP_BASE))
        return F.struct(
            carry.alias("carry"), F.concat(digits, acc["text"]).alias("text")
        )

    initial_acc = F.expr("struct(0L AS carry, '' AS text)")
    return F.ltrim(
        F.aggregate(bind_once(limbs, compute_group_sums), initial_acc, prepend_group)[
            "text"
        ],
        F.lit("0"),
    )
