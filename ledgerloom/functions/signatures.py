"""Function signatures such as ``transfer(address to, uint256 value)``, which say how to read a call's words."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.columns import ColumnOrName, as_column
from ledgerloom.functions.text import strip


def parse_method_name(signature: ColumnOrName = "function_name") -> Column:
    """Return the text before the first ``(``, lower-cased and trimmed. A null signature gives an empty string."""
    return strip(F.lower(F.substring_index(F.coalesce(signature, F.lit("")), "(", 1)))


def is_transfer(signature: ColumnOrName = "function_name") -> Column:
    """Check whether a lower-cased signature is a token transfer. Never null, so it is safe to negate."""
    signature_col = as_column(signature)
    return F.coalesce(
        signature_col.startswith("transfer(")
        | signature_col.startswith("transferfrom("),
        F.lit(False),
    )


def parse_parameters(signature: ColumnOrName = "function_name") -> Column:
    """Parse a lower-cased signature's parameters into an array of ``(pos, param_type, param_name, kind)``.

    Parsing stops at the first ``)``, so a tuple type truncates the list. Unnamed parameters become ``param_<pos>``.
    """
    params_text = strip(F.regexp_extract(signature, r"\A[^(]*\(([^)]*)\)", 1))
    declarations = F.when(params_text != "", F.split(params_text, ",")).otherwise(
        F.array()
    )
    return F.transform(
        F.transform(declarations, lambda declaration: strip(declaration)),
        _parse_parameter,
    )


def find_last_parameter(params: Column, name: Column) -> Column:
    """Return the last parameter with the given name, or null. If a name is repeated, the last one takes precedence."""
    return F.try_element_at(
        F.filter(params, lambda param: param["param_name"] == name), F.lit(-1)
    )


def find_parameter_slots(params: Column, names: Sequence[str], kind: str) -> Column:
    """Return the positions of the named parameters that have the given kind, in the order of ``names``."""
    matches = F.transform(
        F.lit([name.lower() for name in names]),
        lambda name: find_last_parameter(params, name),
    )
    return F.filter(matches, lambda param: param["kind"] == kind)["pos"]


def _parse_parameter(declaration: Column, pos: Column) -> Column:
    param_type = F.substring_index(declaration, " ", 1)
    default_name = F.concat(F.lit("param_"), pos.cast("string"))
    return F.struct(
        pos.alias("pos"),
        param_type.alias("param_type"),
        F.when(declaration.contains(" "), F.substring_index(declaration, " ", -1))
        .otherwise(default_name)
        .alias("param_name"),
        _classify_param_type(param_type).alias("kind"),
    )


def _classify_param_type(param_type: Column) -> Column:
    """Map an ABI type to its decoding kind. Types are matched by substring, so ``address[]`` decodes as an address."""
    is_fixed_bytes = (
        param_type.contains("bytes")
        & ~param_type.contains("[")
        & (param_type != "bytes")
    )
    return (
        F.when(param_type.contains("address"), "address")
        .when(param_type.contains("int"), "integer")
        .when(param_type.contains("bool"), "boolean")
        .when(is_fixed_bytes, "bytes")
        .otherwise("pointer")
    )
