"""Binary encoding of hashes and addresses to reduce shuffle size, since shuffle compression cannot shrink random hex.

The encoding is lossless for any string and preserves equality, but not sort order.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HEX_COLUMNS = (
    "tx_hash",
    "hash_key",
    "block_hash",
    "caller",
    "from_addr",
    "to_addr",
    "address",
)


def pack_hex_columns(df: DataFrame) -> DataFrame:
    """Encode hash and address columns as binary. Lowercase hex halves in size; other strings keep their raw bytes."""
    return _convert_hex_columns(df, "string", _to_bytes)


def unpack_hex_columns(df: DataFrame) -> DataFrame:
    """Decode any packed hash and address columns back to strings."""
    return _convert_hex_columns(df, "binary", _to_text)


def _convert_hex_columns(
    df: DataFrame, source_type: str, convert: Callable[[str], Column]
) -> DataFrame:
    columns = {
        name: convert(name)
        for name, dtype in df.dtypes
        if name in _HEX_COLUMNS and dtype == source_type
    }
    return df.withColumns(columns) if columns else df


def _to_bytes(name: str) -> Column:
    is_hex = rf"octet_length({name}) % 2 = 0 AND {name} RLIKE r'\A0x[0-9a-f]*\z'"
    return F.expr(
        f"if({is_hex}, concat(X'01', unhex(substring({name}, 3))), concat(X'00', binary({name})))"
    )


def _to_text(name: str) -> Column:
    payload = f"substring({name}, 2)"
    return F.expr(
        f"if(substring({name}, 1, 1) = X'01', concat('0x', lower(hex({payload}))), string({payload}))"
    )
