"""Test the report and wallet profiles on a transfer history small enough to verify by hand."""

from decimal import Decimal

import pytest

from ledgerloom import schemas
from ledgerloom.operators import flows, ledger
from ledgerloom.operators.registry import WealthThresholds
from ledgerloom.plans.merge import refresh_ledger
from tests.building import list_data_files, token, make_transfer
from tests.comparing import assert_same_rows

# With a supply of 10^9, the thresholds are 10 for Retail, 10,000 for Holder and 1,000,000 for Whale.
TRANSFER_HISTORY = [
    make_transfer("2024-01-30", "M", "A", 2_000_000),
    make_transfer("2024-01-31", "A", "B", 10_000),
    make_transfer("2024-01-31T23:59:59", "A", "C", 10),
    make_transfer("2024-02-01", "B", "D", 5, caller="S"),
    make_transfer("2024-02-01", "A", "A", 7),
    make_transfer("2024-02-02", "C", "D", 2),
    make_transfer("2024-02-02", "B", "A", 9_995),
    make_transfer("2024-04-01", "A", "B", 999_985),
]
EXPECTED_LEDGER = [
    ("A", "2024-01-30", 2_000_000, "Whale", "Just Joined"),
    ("A", "2024-01-31", 1_989_990, "Whale", "Distributing"),
    ("A", "2024-02-01", 1_989_990, "Whale", "Holding"),
    ("A", "2024-02-02", 1_999_985, "Whale", "Accumulating"),
    ("A", "2024-04-01", 1_000_000, "Whale", "Distributing"),
    ("B", "2024-01-31", 10_000, "Holder", "Just Joined"),
    ("B", "2024-02-01", 9_995, "Retail", "Distributing"),
    ("B", "2024-02-02", 0, "Dust", "Completely Sold"),
    ("B", "2024-04-01", 999_985, "Holder", "Just Joined"),
    ("C", "2024-01-31", 10, "Retail", "Just Joined"),
    ("C", "2024-02-02", 8, "Dust", "Completely Sold"),
    ("D", "2024-02-01", 5, "Dust", "Just Joined"),
    ("D", "2024-02-02", 7, "Dust", "Accumulating"),
    ("M", "2024-01-30", -2_000_000, "Dust", "Just Joined"),
]


def collect_ledger_summary(ledger_df):
    return ledger_df.selectExpr(
        "address", "string(date_utc)", "bigint(balance)", "wealth_class", "action_class"
    ).collect()


@pytest.fixture
def inputs(extract, lake):
    other_token_transfers = [
        make_transfer("2024-01-01", "X", "Y", 1, token=symbol)
        for symbol in ("BBB", "unlisted")
    ]
    extract.write(
        tokens=[token(), token("BBB"), token("IDLE")],
        token_transfers=TRANSFER_HISTORY + other_token_transfers,
    )
    lake.transfers.append(extract.transfers())
    return extract


@pytest.mark.parametrize("many_changes", [False, True])
def test_refresh_recomputes_later_days_and_is_idempotent(
    inputs, lake, request, many_changes
):
    if many_changes:
        request.getfixturevalue("as_if_huge")
    transfers_df = inputs.listed_transfers()
    tokens_df = inputs.tokens()
    is_late = "value IN (2000000, 10)"
    lake.ledger.replace(
        ledger.build_daily_ledger(transfers_df.filter(f"NOT {is_late}"), tokens_df)
    )
    unaffected_files = list_data_files(f"{lake.ledger.path}/token=BBB")
    for _ in range(2):
        refresh_ledger(transfers_df, transfers_df.filter(is_late), tokens_df, lake)
        assert_same_rows(
            collect_ledger_summary(lake.ledger.read(["AAA"])), EXPECTED_LEDGER
        )
    assert list_data_files(f"{lake.ledger.path}/token=BBB") == unaffected_files


def test_wealth_thresholds_are_exact_and_configurable(extract):
    threshold = 100_000 * 10**18
    rows = [
        make_transfer("2024-01-01", "M", "at", threshold),
        make_transfer("2024-01-01", "M", "below", threshold - 1),
    ]
    extract.write(tokens=[token(supply=10**10, decimals=None)], token_transfers=rows)

    def get_wealth_classes(*thresholds):
        balances_df = ledger.compute_current_balances(
            extract.transfers(), extract.tokens(), *thresholds
        )
        return dict(balances_df.select("address", "wealth_class").collect())

    assert get_wealth_classes() == {"M": "Dust", "below": "Retail", "at": "Holder"}
    assert (
        get_wealth_classes(
            WealthThresholds(holder=Decimal("1e-6"), whale=Decimal("0.00001"))
        )["at"]
        == "Whale"
    )


def test_finds_round_trips_across_time_buckets(extract):
    epochs_by_pair = {
        ("A", "B"): [0, 70, 75, 79, 80, 149, 160],
        ("B", "A"): [0, 11, 80, 80, 159],
    }
    rows = [
        make_transfer("2024-01-01", *pair, 5, epoch_s=epoch)
        for pair, epochs in epochs_by_pair.items()
        for epoch in epochs
    ]
    expected = []
    for outbound in rows:
        reverse_transfers = [
            row for row in rows if row["from_addr"] == outbound["to_addr"]
        ]
        delays = [
            (inbound["epoch_s"] - outbound["epoch_s"], inbound["tx_hash"])
            for inbound in reverse_transfers
        ]
        if delays_in_window := [delay for delay in delays if 1 <= delay[0] <= 10]:
            expected.append((outbound["tx_hash"], *min(delays_in_window)))

    round_trips_df = flows.find_round_trips(
        extract.table(schemas.TRANSFERS, rows + rows[:3]), max_wait_s=10
    )
    assert_same_rows(
        round_trips_df.select("tx_hash", "seconds_later", "return_hash").collect(),
        expected,
    )
