"""Tests for in-place table maintenance jobs: corrections, ledger refreshes and compaction."""

import gzip
import json
import random
import re

import pytest

from ledgerloom import limits, schemas
from ledgerloom.operators import ledger
from ledgerloom.plans import merge
from ledgerloom.plans.compaction import compact, get_partition_file_stats
from ledgerloom.sources.tables import Table
from tests.building import (
    address,
    make_call,
    configured,
    list_data_files,
    capture_executed_plans,
    token,
    make_transfer,
)
from tests.comparing import assert_same_rows


@pytest.mark.parametrize("broadcast_bytes", [0, 10 * 2**20])
def test_ledger_refresh_recomputes_same_rows_at_any_broadcast_threshold(
    spark, extract, lake, broadcast_bytes
):
    existing_transfers = [
        make_transfer("2024-01-01", "mint", wallet, 20_000)
        for wallet in ("idle", "busy")
    ]
    new_transfer = make_transfer("2024-01-02", "mint", "busy", 1)
    extract.write(tokens=[token()], token_transfers=existing_transfers)
    lake.ledger.replace(
        ledger.build_daily_ledger(extract.transfers(), extract.tokens())
    )

    extract.write(
        tokens=[token(supply=10**10)],
        token_transfers=[*existing_transfers, new_transfer],
    )
    with configured(spark, {limits.BROADCAST_BYTES: str(broadcast_bytes)}):
        merge.refresh_ledger(
            extract.transfers(),
            extract.table(schemas.TRANSFERS, [new_transfer]),
            extract.tokens(),
            lake,
        )
    wealth_classes = (
        lake.ledger.read()
        .filter("address != 'mint'")
        .select("address", "wealth_class")
        .collect()
    )
    assert_same_rows(
        wealth_classes, [("idle", "Holder"), ("busy", "Holder"), ("busy", "Retail")]
    )


def test_large_correction_shuffles_only_new_transfers_and_compresses_output(
    spark, extract, lake
):
    existing_transfers = [
        make_transfer("2024-01-01", address(1), address(2), amount)
        for amount in range(1, 201)
    ]
    corrected_transfer = make_transfer(
        "2024-01-02", address(1), "Not hex", 7, tx_hash=existing_transfers[0]["tx_hash"]
    )
    extract.write(tokens=[token()], token_transfers=existing_transfers)
    lake.transfers.append(extract.transfers())
    corrections_df = extract.table(schemas.SILVER_TRANSFERS, [corrected_transfer])

    low_threshold_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.ledgerloom.plainExportBytes": "1000",
    }
    with configured(spark, low_threshold_conf):
        plans = capture_executed_plans(
            spark,
            lambda: merge.apply_corrections(corrections_df, extract.tokens(), lake),
        )
    (shuffle_plan,) = (
        plan for plan in plans if re.search(r"\) Exchange\nInput .*block_hash#", plan)
    )
    assert re.search(r"Arguments: .*/_staging/", shuffle_plan)
    assert all(
        path.name.endswith(".zstd.parquet")
        for path in list_data_files(lake.transfers.path)
    )

    file_contents = (
        gzip.decompress(path.read_bytes())
        for path in list_data_files(lake.transfers_json.path)
    )
    exported_rows = [
        json.loads(line) for content in file_contents for line in content.splitlines()
    ]
    assert_same_rows(
        [(row["tx_hash"], row["to_addr"], row["amount_raw"]) for row in exported_rows],
        [
            (row["tx_hash"], row["to_addr"], str(row["amount_raw"]))
            for row in (corrected_transfer, *existing_transfers[1:])
        ],
    )
    assert lake.transfers_json.read().count() == 200
    expected_balances = [
        (address(1), -20_099.0),
        (address(1), -20_106.0),
        (address(2), 20_099.0),
        ("Not hex", 7.0),
    ]
    for table in (lake.ledger, lake.top_balance_histories):
        assert_same_rows(
            table.read().select("address", "balance").collect(), expected_balances
        )
    for table in (lake.wallet_stats, lake.top_holders, lake.top_active_addresses):
        assert sorted(row.address for row in table.read().collect()) == [
            address(1),
            address(2),
            "Not hex",
        ]


def test_compaction_preserves_all_rows_after_crash(extract, lake, monkeypatch):
    batch_df = extract.table(schemas.BRONZE, [make_call(), make_call(month=None)])
    for df in (
        batch_df,
        batch_df,
        batch_df,
        extract.table(schemas.BRONZE, [make_call(token="BBB")]),
    ):
        lake.bronze.append(df)
    original_rows = lake.bronze.read().collect()
    untouched_files = list_data_files(f"{lake.bronze.path}/token=BBB")

    def simulate_crash(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "_overwrite", simulate_crash)
        compact(lake.bronze)
    compact(lake.bronze)
    compacted_files = list_data_files(lake.bronze.path)
    assert len(compacted_files) == 3 and untouched_files < compacted_files
    assert_same_rows(lake.bronze.read().collect(), original_rows)

    compact(lake.bronze)
    assert list_data_files(lake.bronze.path) == compacted_files


def test_compaction_respects_target_file_size(extract, lake):
    for batch_id in range(6):
        payloads = (
            random.Random(f"{batch_id} {row_id}").randbytes(500).hex()
            for row_id in range(100)
        )
        lake.bronze.append(
            extract.table(
                schemas.BRONZE, [make_call(input=payload) for payload in payloads]
            )
        )
    compact(
        lake.bronze,
        target_bytes=get_partition_file_stats(lake.bronze).first().bytes * 6 // 10,
    )
    assert get_partition_file_stats(lake.bronze).first().files == 2
