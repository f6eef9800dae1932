"""Validation and filtering rules for ingested rows."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.signatures import parse_method_name

# Maximum digits per numeric field: a 64-bit block number, epoch seconds (not milliseconds) and a 256-bit amount.
MAX_DIGITS = {"block_number": 18, "epoch_s": 10, "value": 78}

# Methods that transfer no tokens and are too frequent to be worth storing.
IGNORED_METHODS = ("approve",)


def is_valid_number(field: str) -> Column:
    """Check that the field contains only ASCII digits and is within its ``MAX_DIGITS`` limit. Never null."""
    return F.coalesce(
        F.rlike(field, F.lit(rf"\A[0-9]{{1,{MAX_DIGITS[field]}}}\z")), F.lit(False)
    )


def is_well_formed() -> Column:
    """Check that all numeric fields of a row are valid. Never null."""
    return reduce(and_, map(is_valid_number, MAX_DIGITS))


def validation_errors() -> Column:
    """Return an array with a ``(field, raw_text, reason)`` struct for each invalid numeric field of a row."""
    return F.array_compact(
        F.array(
            *(
                F.when(~is_valid_number(field), _field_error(field))
                for field in MAX_DIGITS
            )
        )
    )


def is_ignored_method(names: Sequence[str] = IGNORED_METHODS) -> Column:
    """Check whether the row calls one of the given methods, ignoring its case and surrounding whitespace."""
    return parse_method_name().isin(*names)


def has_failed() -> Column:
    """Check whether the call reverted. A null ``is_error`` flag counts as a failure."""
    return F.coalesce(F.col("is_error") == "1", F.lit(True))


def _field_error(field: str) -> Column:
    raw_text = F.col(field)
    reason = (
        F.when(raw_text.isNull() | (raw_text == ""), "missing")
        .when(raw_text.rlike(r"\A[0-9]+\z"), "too_long")
        .otherwise("not_digits")
    )
    return F.struct(
        F.lit(field).alias("field"), raw_text.alias("raw_text"), reason.alias("reason")
    )
