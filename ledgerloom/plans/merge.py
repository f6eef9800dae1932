"""Update stored tables incrementally. Each job is safe to rerun after an interruption at any point."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ledgerloom.functions.calendar import month_label, utc_date
from ledgerloom.operators import ledger
from ledgerloom.operators.decoding import STANDARD_FIELD_NAMES, FieldNames
from ledgerloom.operators.registry import (
    DEFAULT_THRESHOLDS,
    WealthThresholds,
    filter_registered_tokens,
)
from ledgerloom.plans.process import decoded_transfers, export_transfers
from ledgerloom.plans.profile import profile
from ledgerloom.plans.report import report
from ledgerloom.scaling.actions import run_concurrently
from ledgerloom.scaling.joins import skew_join, prefilter_by_keys, anti_join_keys
from ledgerloom.scaling.packing import pack_hex_columns, unpack_hex_columns
from ledgerloom.sources.lake import Lake
from ledgerloom.sources.scratch import materialize, scratch_space
from ledgerloom.sources.tables import Table

MERGE_KEY = ("hash_key", "token")


def with_merge_key(transfers: DataFrame) -> DataFrame:
    """Add ``hash_key``, the lowercased transaction hash used in the merge key."""
    return transfers.withColumn("hash_key", F.lower("tx_hash"))


def merge_bronze(
    lake: Lake,
    tokens: DataFrame,
    symbols: Sequence[str] | None = None,
    names: FieldNames = STANDARD_FIELD_NAMES,
) -> None:
    """Decode bronze and apply its transfers as corrections. Use this when silver has history that bronze lacks."""
    with scratch_space(lake.spark):
        corrections = materialize(
            decoded_transfers(lake.bronze.read(symbols), tokens, names), dense=True
        )
        apply_corrections(corrections, tokens, lake)


def apply_corrections(corrections: DataFrame, tokens: DataFrame, lake: Lake) -> None:
    """Upsert materialized transfers into silver and rebuild all downstream tables for the affected tokens.

    Data derived from superseded rows is removed, including ledger partitions for months that no longer have transfers.
    The rebuild does not depend on which rows the upsert matched, so rerunning after an interruption is idempotent.
    """
    upsert_transfers(corrections, lake)
    if not (symbols := _distinct_symbols(lake.transfers.partitions_of(corrections))):
        return
    transfers = lake.transfers.read(symbols)
    ledger_partitions, transfer_partitions = (
        set(lake.ledger.partitions_of(df))
        for df in (lake.ledger.read(symbols), transfers)
    )
    for partition in ledger_partitions - transfer_partitions:
        lake.ledger.truncate(partition)
    run_concurrently(
        lake.spark,
        lambda: export_transfers(transfers, lake),
        lambda: report(lake, tokens, symbols),
        lambda: profile(lake, tokens, symbols),
    )


def upsert_transfers(updates: DataFrame, lake: Lake) -> DataFrame:
    """Upsert transfers (one per transaction) into silver, replacing all existing rows with the same merge key.

    Only month partitions with inserted or deleted rows are rewritten; a corrected transaction may change partition.
    ``updates`` is read several times, so it should be materialized. Returns each input row's merge key and ``origin``:
    ``updated`` or ``inserted``.
    """
    table = lake.transfers
    table.recover()
    updates = with_merge_key(updates)
    update_keys = updates.select(*MERGE_KEY)

    insert_partitions = set(table.partitions_of(updates))
    existing_keys = with_merge_key(
        table.read(_distinct_symbols(insert_partitions))
    ).select(*MERGE_KEY, "month")
    packed_matches = skew_join(
        pack_hex_columns(existing_keys),
        pack_hex_columns(update_keys),
        MERGE_KEY,
        "left_semi",
    )
    superseded_df = materialize(unpack_hex_columns(packed_matches.distinct()))
    matched_keys = superseded_df.select(*MERGE_KEY).distinct()
    delete_partitions = set(table.partitions_of(superseded_df))

    def read_unmatched_rows(partitions: set[Row]) -> DataFrame:
        existing_df = with_merge_key(table.read_partitions(partitions))
        return anti_join_keys(existing_df, matched_keys, MERGE_KEY).drop("hash_key")

    if insert_partitions:
        empty_partitions = (
            delete_partitions
            - insert_partitions
            - set(
                table.partitions_of(
                    read_unmatched_rows(delete_partitions - insert_partitions)
                )
            )
        )
        table.rewrite(
            read_unmatched_rows(insert_partitions | delete_partitions).unionByName(
                table.grouped(updates)
            )
        )
        for partition in empty_partitions:
            table.truncate(partition)

    updated_keys = matched_keys.withColumn("origin", F.lit("updated"))
    return update_keys.join(updated_keys, list(MERGE_KEY), "left").fillna(
        {"origin": "inserted"}
    )


def refresh_ledger(
    transfers: DataFrame,
    new_transfers: DataFrame,
    tokens: DataFrame,
    lake: Lake,
    thresholds: WealthThresholds = DEFAULT_THRESHOLDS,
) -> None:
    """Update the ledger for ``new_transfers``, including late-arriving ones. ``transfers`` must already include them.

    Net changes for the affected days are recomputed from all transfers rather than added to the stored values.
    """
    with scratch_space(lake.spark):
        affected_days = materialize(
            filter_registered_tokens(new_transfers, tokens)
            .select("token", utc_date().alias("date_utc"))
            .distinct()
        )
        affected_partitions = lake.ledger.partitions_of(
            affected_days.withColumn("month", month_label())
        )
        partition_transfers = transfers.filter(
            lake.transfers.is_in(affected_partitions)
        ).withColumn("date_utc", utc_date())
        affected_transfers = skew_join(
            partition_transfers, affected_days, affected_days.columns, "left_semi"
        )
        apply_daily_changes(
            materialize(ledger.compute_daily_changes(affected_transfers)),
            tokens,
            lake.ledger,
            thresholds,
        )


def apply_daily_changes(
    changes: DataFrame,
    tokens: DataFrame,
    ledger_table: Table,
    thresholds: WealthThresholds = DEFAULT_THRESHOLDS,
) -> None:
    """Upsert revised daily changes into a ledger and recompute those wallets' subsequent balances and wealth classes.

    Other rows are unchanged. The ledger may be partitioned by month or by wallet ``bucket``. Only partitions with
    restated rows are rewritten, and reads of a bucketed ledger are pruned to the changed wallets' buckets.
    """
    ledger_table.recover()
    if not ledger_table.exists():
        ledger_table.replace(
            ledger.with_bucket(
                ledger.classify_balances(
                    ledger.with_running_balance(changes), tokens, thresholds
                )
            )
        )
        return

    partitions = ledger_table.partitions_of(
        ledger.with_bucket(changes).withColumn("month", month_label())
    )
    is_bucketed = "bucket" in ledger_table.partition_by
    history = (
        ledger_table.read_partitions(partitions)
        if is_bucketed
        else ledger_table.read(_distinct_symbols(partitions))
    )
    wallet_history = prefilter_by_keys(
        history, changes, ledger.WALLET_KEY, null_safe=True
    )
    affected_df = ledger.restate_balances(wallet_history, changes).filter("affected")
    with scratch_space(ledger_table.spark):
        ledger_table.upsert(
            materialize(
                ledger.with_bucket(
                    ledger.classify_balances(affected_df, tokens, thresholds)
                )
            ),
            ledger.WALLET_DAY_KEY,
        )


def _distinct_symbols(partitions: Iterable[Row]) -> list[str]:
    return sorted({partition.token for partition in partitions})
