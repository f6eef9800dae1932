"""The registry of tracked tokens, and the units and thresholds derived from each token's supply and decimals."""

import json
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from decimal import Decimal
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import schemas
from ledgerloom.functions.amounts import supply_share_threshold
from ledgerloom.scaling.joins import broadcast_if_small, skew_join

DEFAULT_DECIMALS = 18


@dataclass(frozen=True)
class Token:
    """A tracked token. ``supply`` is in whole tokens, and a whole token is 10^decimals base units."""

    symbol: str
    address: str
    supply: int
    decimals: int | None = DEFAULT_DECIMALS


@dataclass(frozen=True)
class WealthThresholds:
    """The minimum share of a token's supply for each wealth class. Balances below ``retail`` are classified as dust."""

    retail: Decimal = Decimal("1e-8")
    holder: Decimal = Decimal("1e-5")
    whale: Decimal = Decimal("1e-3")


DEFAULT_THRESHOLDS = WealthThresholds()


def create_token_registry(spark: SparkSession, tokens: Iterable[Token]) -> DataFrame:
    """Create a registry DataFrame from ``Token`` definitions, as an alternative to storing it in a table."""
    rows = [
        {
            "token": token.symbol,
            "address": token.address.lower(),
            "supply": token.supply,
            "decimals": token.decimals,
        }
        for token in tokens
    ]
    # Embed the registry as a literal so the optimizer knows its size; ``createDataFrame`` provides no size statistics.
    definitions = F.from_json(
        F.lit(json.dumps(rows)), f"array<struct<{schemas.to_ddl(schemas.TOKENS)}>>"
    )
    return spark.range(1).select(F.inline(definitions))


def filter_by_symbols(df: DataFrame, symbols: Sequence[str] | None) -> DataFrame:
    """Filter any DataFrame with a ``token`` column to the given symbols. Return all rows if ``symbols`` is None."""
    return df if symbols is None else df.filter(F.col("token").isin(list(symbols)))


def filter_registered_tokens(df: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return the rows whose token is in the registry."""
    return _join_registry(df, tokens.select("token"), "left_semi")


def with_units(df: DataFrame, tokens: DataFrame) -> DataFrame:
    """Add the token's ``decimals`` and ``unit``, the number of base units in a whole token."""
    return _join_registry(df, _select_token_units(tokens).drop("supply"))


def with_class_thresholds(
    df: DataFrame, tokens: DataFrame, thresholds: WealthThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add ``unit`` and the exact balance thresholds ``retail_from``, ``holder_from`` and ``whale_from`` in base units."""
    return _join_registry(
        df,
        _select_token_units(tokens).select(
            "token", "unit", *_class_threshold_columns(thresholds)
        ),
    )


def _join_registry(df: DataFrame, registry: DataFrame, how: str = "inner") -> DataFrame:
    """Join the registry, splitting hot keys if it is too large to broadcast. Streams cannot be sampled for hot keys."""
    if df.isStreaming:
        return df.join(broadcast_if_small(registry), "token", how)
    return skew_join(df, registry, ["token"], how)


@cache
def _class_threshold_columns(thresholds: WealthThresholds) -> list[Column]:
    supply = F.col("supply")
    decimals = F.col("decimals")
    return [
        supply_share_threshold(share, supply, decimals).alias(f"{name}_from")
        for name, share in asdict(thresholds).items()
    ]


def _select_token_units(tokens: DataFrame) -> DataFrame:
    decimals = f"coalesce(decimals, {DEFAULT_DECIMALS})"
    return tokens.selectExpr(
        "token", "supply", f"{decimals} AS decimals", f"pow(10, {decimals}) AS unit"
    )
