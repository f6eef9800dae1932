"""Tests for cleaning, slices, cursors and the ingestion job that uses them."""

import re

import pytest

from ledgerloom import schemas
from ledgerloom.operators import cleaning
from ledgerloom.queries import ingestion, ingestion_sql
from tests.building import APPROVE, make_call, token
from tests.comparing import assert_same_rows, fetch_sql_rows

PLAN_SCHEMA = (
    "token string, load_kind string, first_block long, last_block long, row_count long"
)


def position(lake):
    return tuple(
        lake.cursors.read()
        .select("min_ingested_block", "max_ingested_block", "history_status")
        .first()
    )


def get_loaded_blocks(lake):
    return sorted(
        (row.load_kind, int(row.block_number)) for row in lake.bronze.read().collect()
    )


def test_bronze_excludes_approvals_failed_calls_and_malformed_rows(extract):
    excluded_rows = [
        *(
            make_call(function_name=name)
            for name in (APPROVE, "approve", "\u00a0APPROVE\t(address a)")
        ),
        *(make_call(is_error=flag) for flag in ("1", None)),
        make_call(epoch_s="1700000000000"),
    ]
    valid_rows = [
        *(
            make_call(function_name=name)
            for name in ("approveAndCall(address a)", "", None)
        ),
        *(make_call(is_error=flag, receipt_status="0") for flag in ("0", "", "2")),
    ]
    bronze_df = cleaning.to_bronze(
        extract.table(schemas.FEED, excluded_rows + valid_rows)
    )
    assert bronze_df.columns == list(schemas.BRONZE)
    assert [row.tx_hash for row in bronze_df.collect()] == [
        row["tx_hash"] for row in valid_rows
    ]


def test_drop_methods_keeps_all_rows_without_signature_column(extract):
    assert (
        cleaning.drop_methods(extract.table("tx_hash string", [("0x1",)])).count() == 1
    )


def test_restart_appends_duplicate_transactions(spark, sample_folder):
    expected_sql = f"""
        SELECT token, load_kind, count(DISTINCT lower(tx_hash)), min(block_number::BIGINT), max(block_number::BIGINT),
               2 * count(*)
        FROM ({ingestion_sql.APPENDED_ROWS}) GROUP BY ALL"""
    assert_same_rows(
        ingestion.ingest_restart(spark, sample_folder).collect(),
        fetch_sql_rows(sample_folder, expected_sql),
    )
