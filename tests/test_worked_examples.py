"""Test queries on small datasets against hand-calculated expected results."""

from datetime import UTC, date, datetime, timedelta

import pytest
from ledgerloom.queries import decoding, ingestion, wallets
from tests.building import (
    APPROVE,
    CONTRACT_ADDRESS,
    TRANSFER,
    address,
    make_call,
    make_calldata,
    make_cursor,
    page,
    make_success_body,
    token,
    make_transfer,
)
from tests.comparing import assert_same_rows

LARGE_AMOUNT = 6 * 10**37
NONSTANDARD_SIGNATURE = "transfer(address _to, uint256 _value)"


@pytest.fixture
def check(spark, extract):
    def assert_query_result(query, expected, **tables):
        extract.write(**{"tokens": [token()]} | tables)
        assert_same_rows(query(spark, extract.folder).collect(), expected)

    return assert_query_result


def test_ingest_dry_run_and_backlog(check):
    raw_calls = [
        *(make_call(block) for block in (5, 40, 40, 55, 61, 70, "x")),
        make_call(8, token="BBB"),
        make_call(9, token="unlisted"),
    ]
    tables = {
        "tokens": [token(), token("BBB"), token("idle")],
        "raw_transactions": raw_calls,
        "ingest_cursors": [make_cursor(50, 60, creation_block=10)],
    }
    expected_batches = [
        ("AAA", "inc", 61, 70, 2),
        ("AAA", "bf", 40, 40, 2),
        ("BBB", "init", 8, 8, 1),
    ]
    check(ingestion.ingest_dry_run, expected_batches, **tables)
    expected_backlog = [
        ("AAA", 0, 2, 3, 1, 70, 10),
        ("BBB", 1, 0, 0, 0, 8, None),
        ("idle", 0, 0, 0, 0, None, None),
    ]
    check(ingestion.ingest_backlog, expected_backlog, **tables)


def test_ingest_audit(check):
    raw_calls = [
        make_call("x", function_name=APPROVE),
        make_call(function_name=APPROVE, is_error="1"),
        make_call(is_error=None),
    ]
    raw_calls += [make_call(tx_hash="0xAA"), make_call(tx_hash="0xaa")]
    check(
        ingestion.ingest_audit, [("AAA", 5, 1, 1, 1, 2, 1)], raw_transactions=raw_calls
    )


def test_overlap_conflicts(check):
    original_call = make_call(tx_hash="0xaa", ingest_seq=1)
    refetched_call = make_call(
        101, tx_hash="0xAA", ingest_seq=7, block_hash="0xb10c", function_name=None
    )
    expected = [("AAA", "0xaa", 3, 2, 1, 7, "block_number,function_name")]
    check(
        ingestion.overlap_conflicts,
        expected,
        bronze_calls=[original_call, original_call, refetched_call, make_call()],
    )


def test_schema_drift(check):
    later_page = page(
        make_success_body({"hash": "", "fee": None}, 7),
        fetched_at=datetime(2024, 3, 5, tzinfo=UTC),
    )
    expected = [("AAA", "hash", 2, 1, 1, date(2024, 3, 1), date(2024, 3, 5))]
    expected += [("AAA", "fee", 1, 1, 2, date(2024, 3, 5), date(2024, 3, 5))]
    check(
        ingestion.page_schema_drift,
        expected,
        explorer_pages=[page(make_success_body({"hash": "0x1"}, {})), later_page],
    )


def test_silver_reconciliation(check):
    def make_silver_row(tx_hash, amount=5):
        tx_fields = {"tx_hash": tx_hash, "block_number": 100, "block_hash": "0xB10C"}
        return make_transfer("2024-01-15", address(1), address(2), amount, **tx_fields)

    silver = [
        make_silver_row("0xA"),
        make_silver_row("0xb"),
        make_silver_row("0xb"),
        make_silver_row("0xc"),
        make_silver_row("0xc", 0),
        make_silver_row("0xf"),
    ]
    bronze = [make_call(tx_hash=f"0x{hex_digit}") for hex_digit in "abcde"]
    check(
        decoding.silver_reconciliation,
        [("AAA", 1, 1, 1, 2, 1)],
        token_transfers=silver,
        bronze_calls=bronze,
    )


def test_supply_changes_beyond_38_digits(check):
    mints = [
        make_call(
            function_name="mint(address to, uint256 amount)",
            input=make_calldata(2, amount),
        )
        for amount in (LARGE_AMOUNT, LARGE_AMOUNT, 2**200)
    ]
    burns = [
        make_call(function_name="burn(uint256 value)", input=make_calldata(amount))
        for amount in (LARGE_AMOUNT, LARGE_AMOUNT - 1)
    ]
    check(
        decoding.supply_changes,
        [("AAA", "2024-01", 3, 2, 1, 1.2e38, 1.2e38, 1.0)],
        bronze_calls=mints + burns,
    )


def test_class_flows_beyond_38_digits(check):
    round_trip_transfers = [
        make_transfer("2024-01-01", "a", "b", LARGE_AMOUNT),
        make_transfer("2024-01-01", "b", "a", LARGE_AMOUNT),
    ]
    check(
        wallets.class_flows,
        [("AAA", "2024-01", "New", "New", 2, 1.2e38)],
        token_transfers=round_trip_transfers,
    )


def test_decode_status_counts(check):
    calls = [
        make_call(),
        make_call(input=make_calldata(2)),
        make_call(input=make_calldata(2, "z" * 64)),
        make_call(input=make_calldata(2, 10**38)),
    ]
    expected = [
        ("AAA", "2024-01", status, 1, 20.0)
        for status in ("ok", "short", "invalid", "overflow", "fallback")
    ]
    check(
        decoding.decode_status_counts,
        expected,
        bronze_calls=[*calls, make_call(function_name=NONSTANDARD_SIGNATURE)],
    )


def test_transfers_with_parameter_aliases(check):
    calls = [
        make_call(tx_hash="0x1"),
        make_call(tx_hash="0x2", function_name=NONSTANDARD_SIGNATURE),
    ]
    calls.append(
        make_call(tx_hash="0x3", function_name="transfer(address whom, uint256 what)")
    )
    decoded_fields = [
        ("0x1", address(2), 5, False),
        ("0x2", address(2), 5, True),
        ("0x3", CONTRACT_ADDRESS, 0, False),
    ]
    expected = [
        (
            "AAA",
            tx_hash,
            address(1),
            address(1),
            recipient,
            float(raw_amount),
            raw_amount,
            changed,
        )
        for tx_hash, recipient, raw_amount, changed in decoded_fields
    ]
    check(decoding.transfers_with_aliases, expected, bronze_calls=calls)


def test_function_distribution_and_signature_recovery(check):
    calls = [
        make_call(),
        make_call(),
        make_call(from_addr=address(9), function_name=NONSTANDARD_SIGNATURE),
        make_call(tx_hash="0x1", function_name=""),
    ]
    calls.append(
        make_call(
            day="2024-02-01", tx_hash="0x2", function_name=None, method_id="0x00000000"
        )
    )
    expected_january = [
        ("AAA", "2024-01", "transfer", 3, 2, 75.0),
        ("AAA", "2024-01", "", 1, 1, 25.0),
    ]
    check(
        decoding.function_distribution,
        [*expected_january, ("AAA", "2024-02", "", 1, 1, 100.0)],
        bronze_calls=calls,
    )
    expected_signatures = [
        ("AAA", "0x1", "0xa9059cbb", TRANSFER, 2, True),
        ("AAA", "0x2", "0x00000000", None, 0, False),
    ]
    check(decoding.signature_recovery, expected_signatures, bronze_calls=calls)


def test_decodes_call_signature_arguments_and_fields(check):
    signature = "mint(address to, uint256 amount, bool)"
    parameters = [
        (0, "address", "to"),
        (1, "uint256", "amount"),
        (2, "bool", "param_2"),
    ]
    calls = [
        make_call(
            ingest_seq=1,
            function_name=signature.upper(),
            input=make_calldata(0xAB, 2**255, "00"),
        )
    ] * 2
    check(
        decoding.signature_catalog,
        [(signature, *parameter, 3, 2) for parameter in parameters],
        bronze_calls=calls,
    )
    decoded_values = [
        ("address", address(0xAB)),
        ("integer", str(2**255)),
        ("short", "Error: chunk too short (00)"),
    ]
    check(
        decoding.call_arguments,
        [
            (1, *parameter, *value)
            for parameter, value in zip(parameters, decoded_values)
        ],
    )
    check(decoding.call_fields, [(1, False, None, address(0xAB), str(2**255))])


# With a supply of 10^9, the minimum balance is 10 for the retail class and 10^6 for the whale class.
JAN_30, JAN_31, FEB_1, FEB_2 = (
    date(2024, 1, 30) + timedelta(days) for days in range(4)
)
TRANSFER_HISTORY = [
    make_transfer("2024-01-30", "mint", "a", 2_000_000),
    make_transfer("2024-01-31", "a", "b", 50, caller="router"),
    make_transfer("2024-02-02", "b", "a", 50),
]


def test_holder_overlap(check):
    other_token_transfers = [
        make_transfer("2024-01-01", "mint", holder, 100, token="BBB") for holder in "ab"
    ]
    tables = {
        "tokens": [token(), token("BBB")],
        "token_transfers": TRANSFER_HISTORY + other_token_transfers,
    }
    check(wallets.holder_overlap, [("AAA", "BBB", 1, 2, 1, 0.5)], **tables)
