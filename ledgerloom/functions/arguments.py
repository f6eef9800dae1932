"""Decode call arguments from calldata words according to each parameter's kind."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions import words
from ledgerloom.functions.columns import ColumnOrName, bind_once
from ledgerloom.functions.text import to_json_string

NUMERIC_KINDS = ("integer", "boolean")

# Placeholders for values that cannot be decoded.
SHORT_WORD_TEMPLATE = "Error: chunk too short (%s)"
DECODE_FAILED_MESSAGE = "Failed to decode"
POINTER_TEMPLATE = "Raw/Pointer: 0x%s"


def has_selector(calldata: ColumnOrName = "input") -> Column:
    """Check whether the calldata has a full selector. Shorter calldata has no arguments, not even truncated ones."""
    return F.coalesce(F.length(calldata) >= words.SELECTOR_LENGTH, F.lit(False))


def resolve_argument_kind(word: Column, declared_kind: Column) -> Column:
    """Return the declared kind, or ``short`` or ``invalid`` if the word cannot be decoded as that kind."""
    return (
        F.when(~words.is_complete(word), "short")
        .when(declared_kind.isin(*NUMERIC_KINDS) & ~words.is_number(word), "invalid")
        .otherwise(declared_kind)
    )


def decode_argument_text(word: Column, kind: Column) -> Column:
    """Decode an argument to a string. Integers are unsigned, and pointers to dynamic data are not dereferenced."""
    return (
        F.when(kind == "address", words.to_address(word))
        .when(kind == "integer", words.to_digits(word))
        .when(kind == "boolean", (word != "0" * words.WORD_LENGTH).cast("string"))
        .when(kind == "bytes", F.concat(F.lit("0x"), word))
        .when(kind == "pointer", F.format_string(POINTER_TEMPLATE, word))
        .when(kind == "short", F.format_string(SHORT_WORD_TEMPLATE, word))
        .otherwise(DECODE_FAILED_MESSAGE)
    )


def decode_argument_json(word: Column, declared_kind: Column) -> Column:
    """Decode an argument to a JSON value. Integers and booleans are unquoted; everything else is a string."""

    def serialize(kind: Column) -> Column:
        is_unquoted = kind.isin(*NUMERIC_KINDS)
        return bind_once(
            decode_argument_text(word, kind),
            lambda text: F.when(is_unquoted, text).otherwise(to_json_string(text)),
        )

    return bind_once(resolve_argument_kind(word, declared_kind), serialize)


def extract_integer_param(decoded_params: ColumnOrName, names: Sequence[str]) -> Column:
    """Return the first integer value among the named JSON fields as a digit string, or null if there is none."""
    values = (F.get_json_object(decoded_params, f"$['{name}']") for name in names)
    return F.coalesce(
        *(F.regexp_substr(value, F.lit(r"\A[0-9]+\z")) for value in values)
    )
