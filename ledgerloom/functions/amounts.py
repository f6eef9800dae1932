"""Exact token arithmetic. Amounts are summed in base units as DECIMAL(38,0) and cast to double only for display."""

from decimal import Decimal

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from ledgerloom.functions.columns import ColumnOrName, as_column
from ledgerloom.schemas import AMOUNT_TYPE


def negate_amount(amount: ColumnOrName) -> Column:
    """Negate an amount without losing precision. Spark's unary minus keeps only 34 digits."""
    return as_column(amount) * -1


def exact_sum(amount: ColumnOrName, over: WindowSpec | None = None) -> Column:
    """Sum non-null amounts exactly. Raises at 10^38, even in sessions where overflow would return null."""
    total = F.sum(amount) if over is None else F.sum(amount).over(over)
    return F.coalesce(
        total,
        F.raise_error("Overflow: an exact sum of amounts reached 10^38 base units"),
    )


def sum_as_double(amount: ColumnOrName) -> Column:
    """Sum amounts to a double without overflow. The high and low digits are summed separately as exact decimals."""
    amount, base = as_column(amount), F.lit(Decimal(10**20))
    high, low = (
        F.sum(digits.cast(AMOUNT_TYPE))
        for digits in (F.call_function("div", amount, base), amount % base)
    )
    exact_total = F.try_add(F.try_multiply(high, base), low)
    return F.coalesce(
        exact_total.cast("double"), high.cast("double") * 1e20 + low.cast("double")
    )


def to_token_units(amount: ColumnOrName, unit: ColumnOrName = "unit") -> Column:
    """Convert base units to tokens, where ``unit`` is the number of base units per token."""
    return F.try_divide(as_column(amount).cast("double"), unit)


def scale_by_power_of_ten(number: Column, exponent: Column) -> Column:
    """Multiply an integer or digit string by 10^exponent exactly. Returns null for results of 10^38 or more."""
    scientific_notation = F.concat(
        number.cast("string"), F.lit("e"), exponent.cast("string")
    )
    return scientific_notation.try_cast(AMOUNT_TYPE)


def supply_share_threshold(share: Decimal, supply: Column, decimals: Column) -> Column:
    """Return the minimum balance, in base units, that reaches ``share`` of the supply, or null if none can."""
    exponent = share.as_tuple().exponent
    scaled_supply = F.try_multiply(supply, F.lit(int(share.scaleb(-exponent))))
    shift = decimals + exponent
    divisor = scale_by_power_of_ten(F.lit(1), F.greatest(-shift, F.lit(0)))
    return scale_by_power_of_ten(
        F.try_add(scaled_supply, F.pmod(negate_amount(scaled_supply), divisor)), shift
    )
