"""Queries for wallet balances, classifications and flows between wallets."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom import schemas
from ledgerloom.operators import flows, holders, ledger, wallets
from ledgerloom.plans.merge import apply_corrections, refresh_ledger
from ledgerloom.plans.process import decoded_transfers, export_transfers
from ledgerloom.plans.profile import publish_profiles
from ledgerloom.plans.report import publish_report
from ledgerloom.scaling.actions import run_concurrently
from ledgerloom.scaling.joins import broadcast_if_small, equi_join
from ledgerloom.sources.inputs import Inputs
from ledgerloom.sources.lake import Lake
from ledgerloom.sources.scratch import materialize


def wallet_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Publish wallet statistics, the ledger and the holder dashboard, and return the stored ledger."""
    lake = Lake.temporary(spark)
    publish_profiles(*_load_transfers_and_tokens(spark, folder), lake)
    return lake.ledger.read().drop("change_raw")


def ledger_backfill_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pre-backfill ledger, refresh it, and return the new and old balances.

    The backfill consists of the transfers below each token's ``min_ingested_block`` cursor.
    """
    transfers, tokens = _load_transfers_and_tokens(spark, folder)
    min_blocks = broadcast_if_small(
        Inputs(spark, folder).cursors().select("token", "min_ingested_block")
    )
    with_min_block = transfers.join(min_blocks, "token", "left")
    is_backfilled = "coalesce(block_number < min_ingested_block, false)"

    lake = Lake.temporary(spark)
    old_ledger = materialize(
        ledger.build_daily_ledger(with_min_block.filter(f"NOT {is_backfilled}"), tokens)
    )
    lake.ledger.replace(old_ledger)
    refresh_ledger(transfers, with_min_block.filter(is_backfilled), tokens, lake)

    new_balances = lake.ledger.read().select(
        "token", "address", "date_utc", "balance_raw"
    )
    old_balances = old_ledger.selectExpr(
        *ledger.WALLET_DAY_KEY, "balance_raw AS old_balance_raw"
    )
    return equi_join(
        new_balances, old_balances, ledger.WALLET_DAY_KEY, "left", null_safe=True
    )


def correction_propagation(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all outputs from the stored transfers, apply corrections from bronze, and return the ledger diff."""
    inputs = Inputs(spark, folder)
    lake = Lake.temporary(spark)
    transfers, tokens = _load_transfers_and_tokens(spark, folder)
    corrected, *_ = run_concurrently(
        spark,
        lambda: materialize(decoded_transfers(inputs.bronze(), tokens), dense=True),
        lambda: lake.transfers.append(inputs.transfers()),
        lambda: export_transfers(transfers, lake),
        lambda: publish_report(transfers, lake),
        lambda: publish_profiles(transfers, tokens, lake),
    )
    old_ledger = materialize(
        lake.ledger.read().select(
            *ledger.WALLET_DAY_KEY, "balance_raw", "action_class"
        ),
        dense=True,
    )
    apply_corrections(corrected, tokens, lake)
    return ledger.diff_ledgers(old_ledger, lake.ledger.read())


def wallet_lifetime_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return lifetime inbound, outbound and net statistics for each wallet."""
    transfers, tokens = _load_transfers_and_tokens(spark, folder)
    lake = Lake.temporary(spark)
    lake.wallet_stats.replace(
        wallets.wallet_stats(wallets.wallet_totals(transfers), tokens)
    )
    return lake.wallet_stats.read()


def ledger_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the double-entry journal: one debit and one credit per transfer, in exact base units."""
    return ledger.build_ledger_entries(Inputs(spark, folder).listed_transfers())


def latest_wallet_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return each wallet's current balance and classifications."""
    transfers, tokens = _load_transfers_and_tokens(spark, folder)
    return ledger.get_latest_wallet_state(
        ledger.compute_daily_changes(transfers), tokens
    ).drop("change_raw", "balance_raw", "month")


def holder_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return each token's all-time address count and its current whale, retail and dust counts."""
    return holders.holder_kpis(
        ledger.compute_current_balances(*_load_transfers_and_tokens(spark, folder))
    )


def top_holders(spark: SparkSession, folder: str) -> DataFrame:
    """Return each token's 50 largest current holders with their lifetime statistics."""
    transfers, tokens = _load_transfers_and_tokens(spark, folder)
    return wallets.top_holders(wallets.wallet_totals(transfers), tokens)


def top_peak_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Return each token's top 30 addresses by peak end-of-day balance."""
    transfers, tokens = _load_transfers_and_tokens(spark, folder)
    return wallets.top_peak_balances(_compute_balances(transfers), tokens)


def top_balance_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full balance history of each token's top 30 addresses by peak balance."""
    transfers, tokens = _load_transfers_and_tokens(spark, folder)
    top_wallets = broadcast_if_small(
        wallets.peak_wallets(_compute_balances(transfers)),
        bounded_by=tokens,
        times=wallets.TOP_PEAKS,
    )
    return ledger.classify_balances(
        _compute_balances(transfers, top_wallets), tokens
    ).select(*schemas.BALANCE_HISTORIES)


def daily_wealth_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and share of daily active addresses in each wealth class."""
    return holders.daily_mix(_build_ledger(spark, folder), "wealth_class")


def daily_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily active addresses by end-of-day holding status (``In`` or ``Out``)."""
    return holders.daily_status_counts(_build_ledger(spark, folder))


def daily_action_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily count and share of joining, accumulating, distributing, holding and sold-out addresses."""
    return holders.daily_mix(_build_ledger(spark, folder), "action_class")


def daily_holder_census(spark: SparkSession, folder: str) -> DataFrame:
    """Count each token's holders by day and wealth class, including those inactive on that day."""
    return holders.daily_holder_census(_build_ledger(spark, folder))


def month_end_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Return month-end balance snapshots for each token and holder."""
    return holders.month_end_balances(*_load_transfers_and_tokens(spark, folder))


def holder_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly holder concentration metrics for each token."""
    return holders.holder_concentration(month_end_balances(spark, folder))


def wealth_class_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count wallet transitions between wealth classes by month."""
    return holders.wealth_class_transitions(_build_ledger(spark, folder))


def holder_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the current holders shared by each pair of tokens."""
    return holders.holder_overlap(
        ledger.compute_current_balances(*_load_transfers_and_tokens(spark, folder))
    )


def holding_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return each continuous period in which a wallet held more than dust."""
    return wallets.holding_spells(_build_ledger(spark, folder))


def negative_balance_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return wallets whose balance went negative because outflows exceeded observed inflows."""
    transfers, tokens = _load_transfers_and_tokens(spark, folder)
    return wallets.negative_balances(_compute_balances(transfers), tokens)


def wallet_counterparties(spark: SparkSession, folder: str) -> DataFrame:
    """Count the distinct addresses each wallet has sent to and received from."""
    return flows.count_wallet_counterparties(Inputs(spark, folder).listed_transfers())


def class_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly flows between wealth classes, such as whales selling to retail."""
    transfers, tokens = _load_transfers_and_tokens(spark, folder)
    return flows.compute_wealth_class_flows(
        transfers, ledger.build_daily_ledger(transfers, tokens), tokens
    )


def round_trip_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Return transfers whose exact amount is sent directly back within a day, inflating reported volume."""
    return flows.find_round_trips(Inputs(spark, folder).listed_transfers())


def _load_transfers_and_tokens(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    inputs = Inputs(spark, folder)
    return inputs.listed_transfers(), inputs.tokens()


def _compute_balances(
    transfers: DataFrame, wallet_filter: DataFrame | None = None
) -> DataFrame:
    return ledger.with_running_balance(
        ledger.compute_daily_changes(transfers, wallet_filter)
    )


def _build_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.build_daily_ledger(*_load_transfers_and_tokens(spark, folder))
