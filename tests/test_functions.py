"""Test column expressions against plain Python reference results."""

import json
import math
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ledgerloom.functions import amounts, calendar, text, validity, words
from tests.building import configured

BOUNDARY_VALUES = [
    0,
    1,
    10**9,
    2**63,
    2**64 - 1,
    2**64,
    10**38 - 1,
    10**38,
    2**128,
    10**45,
    10**77,
    2**256 - 1,
]
UINT256_STRATEGY = st.integers(0, 256).flatmap(
    lambda bits: st.integers(2**bits // 2, 2**bits - 1)
)


def evaluate_expressions(spark, values, *expressions):
    """Evaluate the expressions for each value, exposed as column ``x``, and collect the results."""
    return (
        spark.range(1)
        .select(F.explode(F.lit(list(values))).alias("x"))
        .select(*expressions)
        .collect()
    )


@given(numbers=st.lists(UINT256_STRATEGY, min_size=60, max_size=60))
@example(numbers=BOUNDARY_VALUES)
def test_abi_words_convert_exactly(spark, numbers):
    word = F.col("x")
    converted = evaluate_expressions(
        spark,
        (f"{n:064x}" for n in numbers),
        words.to_digits(word),
        words.to_decimal(word),
        words.to_double(word),
    )
    assert list(map(tuple, converted)) == [
        (str(n), n if n < 10**38 else None, float(n)) for n in numbers
    ]


def test_is_number_accepts_only_full_length_hex_words(spark):
    candidates = [
        "f" * 64,
        "f" * 63,
        "f" * 63 + "g",
        "f" * 62 + "é",
        "f" * 63 + "\n",
        "-" + "1" * 63,
        "",
    ]
    assert [
        row[0]
        for row in evaluate_expressions(spark, candidates, words.is_number(F.col("x")))
    ] == [True] + [False] * 6


@given(texts=st.lists(st.text(), min_size=40, max_size=40))
@example(
    texts=[
        "plain",
        'a"b\\c',
        "\b\f\n\r\t\x00\x1f\x7f",
        "größe 有効 😀",
        "$1",
        "line\u2028break\n",
    ]
)
def test_json_strings_are_ascii_escaped(spark, texts):
    assert [
        row[0]
        for row in evaluate_expressions(spark, texts, text.to_json_string(F.col("x")))
    ] == [json.dumps(x) for x in texts]


def test_strip_trims_unicode_whitespace(spark):
    padded = [" \t a b\n", "\u00a0a b\u3000", "\u0085a b\u2028", "a b"]
    assert {row[0] for row in evaluate_expressions(spark, padded, text.strip("x"))} == {
        "a b"
    }


def test_date_functions_use_utc(spark):
    date_col = calendar.utc_date("x")
    epoch_seconds = [-1, 0, 788_832_000, 1_706_745_599, 1_706_745_600]
    assert list(
        map(
            tuple,
            evaluate_expressions(
                spark, epoch_seconds, date_col, calendar.month_label(date_col)
            ),
        )
    ) == [
        (date(1969, 12, 31), "1969-12"),
        (date(1970, 1, 1), "1970-01"),
        (date(1994, 12, 31), "1994-12"),
        (date(2024, 1, 31), "2024-01"),
        (date(2024, 2, 1), "2024-02"),
    ]


@pytest.mark.parametrize("share", ["1e-8", "1e-5", "0.025"])
def test_supply_share_threshold_rounds_up_to_base_unit(extract, share):
    cases = [
        (supply, decimals)
        for supply in (0, 1, 1_234_567_891, 10**10, 10**30)
        for decimals in (0, 2, 8, 18)
    ]
    tokens_df = extract.table(
        "supply decimal(38,0), decimals int", [(Decimal(s), d) for s, d in cases]
    )
    thresholds = tokens_df.select(
        amounts.supply_share_threshold(
            Decimal(share), F.col("supply"), F.col("decimals")
        )
    ).collect()
    expected = [
        math.ceil(Fraction(share) * supply * 10**decimals) for supply, decimals in cases
    ]
    assert [row[0] for row in thresholds] == [
        threshold if threshold < 10**38 else None for threshold in expected
    ]


def test_negation_preserves_38_digit_precision(extract):
    max_decimal_df = extract.table("x decimal(38,0)", [(Decimal(10**38 - 1),)])
    assert max_decimal_df.select(amounts.negate_amount("x")).first()[0] == 1 - 10**38


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_sum_overflow_raises_regardless_of_ansi_mode(spark, extract, ansi):
    raises_overflow = pytest.raises(PySparkException, match="(?i)overflow|range")
    with configured(spark, {"spark.sql.ansi.enabled": ansi}), raises_overflow:
        extract.table("x decimal(38,0)", [(Decimal(5 * 10**37),)] * 2).agg(
            amounts.exact_sum("x")
        ).collect()


def test_validation_errors_report_each_invalid_numeric_field(extract):
    rows = [
        ("1", "2", "3"),
        (None, "", "1\n"),
        ("1" * 19, "1700000000000", "١"),
        ("0" * 18, "0x1", "9" * 78),
    ]
    df = extract.table("block_number string, epoch_s string, value string", rows)
    actual = df.select(
        validity.is_well_formed(), validity.validation_errors()["reason"]
    ).collect()
    assert list(map(tuple, actual)) == [
        (True, []),
        (False, ["missing", "missing", "not_digits"]),
        (False, ["too_long", "too_long", "not_digits"]),
        (False, ["not_digits"]),
    ]
