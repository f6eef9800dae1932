"""String helpers for cases that Spark's built-in ``trim`` and ``to_json`` do not cover."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.columns import ColumnOrName

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
_TRIM_PATTERN = (
    rf"\A{_WHITESPACE_PATTERN}+|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}+\z"
)

_JSON_SAFE_PATTERN = r'\A[ -~&&[^"\\]]*\z'
# Maps each character with a short JSON escape sequence to the character that follows the backslash.
_SHORT_ESCAPES = {
    '"': '"',
    "\\": "\\",
    "\b": "b",
    "\f": "f",
    "\n": "n",
    "\r": "r",
    "\t": "t",
}


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.regexp_replace(text, _TRIM_PATTERN, "")


def to_json_string(text: Column) -> Column:
    """Encode text as a quoted, ASCII-only JSON string."""
    characters = F.regexp_extract_all(text, F.lit("(?s)."), 0)
    escaped = F.array_join(F.transform(characters, _escape_json_char), "")
    return F.concat(
        F.lit('"'),
        F.when(text.rlike(_JSON_SAFE_PATTERN), text).otherwise(escaped),
        F.lit('"'),
    )


def _escape_json_char(character: Column) -> Column:
    escape_char = F.translate(
        character, "".join(_SHORT_ESCAPES), "".join(_SHORT_ESCAPES.values())
    )
    code_units = F.lower(F.hex(F.encode(character, "UTF-16BE")))
    return (
        F.when(character.rlike(_JSON_SAFE_PATTERN), character)
        .when(character.isin(*_SHORT_ESCAPES), F.concat(F.lit("\\"), escape_char))
        .otherwise(F.regexp_replace(code_units, "(....)", r"\\u$1"))
    )
