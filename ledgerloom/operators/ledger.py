"""Build the daily ledger: end-of-day balances per address and token for every day the address was active.

Only direct calls to a token's contract are fetched, so mints and swaps are missing and balances can be negative.
They are never clamped. A null address counts as one address.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerloom import limits, schemas
from ledgerloom.functions.amounts import exact_sum, negate_amount, to_token_units
from ledgerloom.functions.calendar import month_label, utc_date
from ledgerloom.operators.registry import (
    DEFAULT_THRESHOLDS,
    WealthThresholds,
    with_class_thresholds,
)
from ledgerloom.scaling.joins import equi_join
from ledgerloom.scaling.packing import pack_hex_columns, unpack_hex_columns

# Address comes first because Spark sorts by a short prefix of the first key and compares full rows only on a tie.
WALLET_KEY = ("address", "token")
WALLET_DAY_KEY = (*WALLET_KEY, "date_utc")


def wallet_history_window(order_col: str = "date_utc") -> WindowSpec:
    """Return a time-ordered window partitioned by wallet. After netting, even the busiest wallet has one row per day."""
    return Window.partitionBy(*WALLET_KEY).orderBy(order_col)


def build_ledger_entries(transfers: DataFrame) -> DataFrame:
    """Unpivot each transfer into a ``debit`` entry for the sender and a ``credit`` entry for the receiver, in base units."""
    entries = transfers.select(
        "token",
        "tx_hash",
        utc_date().alias("date_utc"),
        F.expr("coalesce(amount_raw, 0) AS amount_raw"),
        F.expr("from_addr AS debit"),
        F.expr("to_addr AS credit"),
    ).unpivot(
        ["token", "tx_hash", "date_utc", "amount_raw"],
        ["debit", "credit"],
        "side",
        "address",
    )
    delta = F.when(F.expr("side = 'debit'"), negate_amount("amount_raw")).otherwise(
        F.col("amount_raw")
    )
    return entries.select(
        "token", "tx_hash", "side", "address", "date_utc", delta.alias("delta_raw")
    )


def filter_by_wallets(df: DataFrame, wallets: DataFrame) -> DataFrame:
    """Keep the rows that belong to the given wallets, using a null-safe semi join."""
    return equi_join(
        df, wallets.select(*WALLET_KEY), WALLET_KEY, "left_semi", null_safe=True
    )


def with_bucket(df: DataFrame) -> DataFrame:
    """Add the address's hash ``bucket``, which identifies the live table partition holding all of that wallet's rows."""
    bucket = F.pmod(F.xxhash64("address"), limits.get_wallet_buckets(df.sparkSession))
    return df.withColumn("bucket", bucket.cast("string"))


def compute_daily_changes(
    transfers: DataFrame, wallets: DataFrame | None = None
) -> DataFrame:
    """Compute the net ``change_raw`` per wallet and active day, including zeros, optionally restricted to ``wallets``."""
    entries = build_ledger_entries(transfers)
    if wallets is not None:
        entries = filter_by_wallets(entries, wallets)
    return entries.groupBy(*WALLET_DAY_KEY).agg(
        exact_sum("delta_raw").alias("change_raw")
    )


def with_running_balance(changes: DataFrame) -> DataFrame:
    """Add ``balance_raw``, the cumulative sum of the wallet's changes through that day."""
    cumulative_window = wallet_history_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return changes.withColumn(
        "balance_raw", exact_sum("change_raw", over=cumulative_window)
    )


def with_wealth_class(
    balances: DataFrame,
    tokens: DataFrame,
    thresholds: WealthThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Add ``balance`` in whole tokens, ``unit``, ``wealth_class`` and ``status_simple`` (``Out`` for dust, else ``In``)."""
    classified = with_class_thresholds(balances, tokens, thresholds).withColumns(
        {"balance": to_token_units("balance_raw"), "wealth_class": _wealth_class()}
    )
    return classified.selectExpr(
        "* EXCEPT (retail_from, holder_from, whale_from)",
        "if(wealth_class = 'Dust', 'Out', 'In') AS status_simple",
    )


def compute_current_balances(
    transfers: DataFrame,
    tokens: DataFrame,
    thresholds: WealthThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compute each wallet's final balance and wealth class in a single aggregation, without building the ledger."""
    balances = (
        build_ledger_entries(transfers)
        .groupBy(*WALLET_KEY)
        .agg(exact_sum("delta_raw").alias("balance_raw"))
    )
    return with_wealth_class(balances, tokens, thresholds)


def classify_balances(
    balances: DataFrame,
    tokens: DataFrame,
    thresholds: WealthThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Add wealth and action classes to daily changes and balances, and project them to the ledger schema."""
    derived_columns = {
        "daily_change": to_token_units("change_raw"),
        "action_class": _action_class(),
        "month": month_label(),
    }
    return (
        with_wealth_class(balances, tokens, thresholds)
        .withColumns(derived_columns)
        .select(*schemas.LEDGER)
    )


def build_daily_ledger(
    transfers: DataFrame,
    tokens: DataFrame,
    thresholds: WealthThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Build the classified daily ledger from all transfers."""
    return classify_balances(
        with_running_balance(compute_daily_changes(transfers)), tokens, thresholds
    )


def get_latest_wallet_state(
    changes: DataFrame,
    tokens: DataFrame,
    thresholds: WealthThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return each wallet's latest ledger row from either daily changes or the ledger, without sorting the input."""
    latest = changes.groupBy(*WALLET_KEY).agg(
        F.max("date_utc").alias("date_utc"),
        F.max_by("change_raw", "date_utc").alias("change_raw"),
        exact_sum("change_raw").alias("balance_raw"),
    )
    return classify_balances(latest, tokens, thresholds)


def with_opening_class(ledger: DataFrame) -> DataFrame:
    """Add ``opening_class``, the wallet's start-of-day wealth class, or ``New`` on its first day."""
    return ledger.withColumn(
        "opening_class", F.lag("wealth_class", 1, "New").over(wallet_history_window())
    )


def restate_balances(ledger: DataFrame, revised_changes: DataFrame) -> DataFrame:
    """Upsert revised daily changes into a ledger and recompute its running balances.

    A wallet's rows are flagged as ``affected`` from its first revised day onward. A revised change replaces the day's
    net change instead of adding to it, so the operation is idempotent.
    """
    merged = (
        ledger.selectExpr(*WALLET_DAY_KEY, "change_raw", "false AS revised")
        .unionByName(
            revised_changes.selectExpr(*WALLET_DAY_KEY, "change_raw", "true AS revised")
        )
        .repartition(*WALLET_KEY)
        .groupBy(*WALLET_DAY_KEY)
        .agg(
            F.max_by("change_raw", "revised").alias("change_raw"),
            F.max("revised").alias("revised"),
        )
    )
    return with_running_balance(merged).withColumn(
        "affected", F.max("revised").over(wallet_history_window())
    )


def diff_ledgers(old_ledger: DataFrame, new_ledger: DataFrame) -> DataFrame:
    """Return the rows that differ between two ledgers, with ``change`` as added, removed or restated (balance or action)."""
    old_rows = old_ledger.selectExpr(
        *WALLET_DAY_KEY,
        "balance_raw AS old_balance_raw",
        "action_class AS old_action_class",
    )
    combined = old_rows.unionByName(
        new_ledger.select(*WALLET_DAY_KEY, "balance_raw", "action_class"),
        allowMissingColumns=True,
    )
    value_columns = [
        "old_balance_raw",
        "balance_raw",
        "old_action_class",
        "action_class",
    ]
    change_sql = """CASE WHEN old_balance_raw IS NULL THEN 'added'
                     WHEN balance_raw IS NULL THEN 'removed'
                     WHEN balance_raw != old_balance_raw OR action_class != old_action_class THEN 'restated' END"""
    # A wallet's rows are contiguous in a ledger. Repartitioning by wallet keeps them together for better shuffle compression.
    by_wallet_day = (
        pack_hex_columns(combined).repartition(*WALLET_KEY).groupBy(*WALLET_DAY_KEY)
    )
    paired = unpack_hex_columns(
        by_wallet_day.agg(*(F.max(name).alias(name) for name in value_columns))
    )
    return paired.selectExpr(
        "token", "address", "date_utc", f"{change_sql} AS change", *value_columns
    ).filter("change IS NOT NULL")


def _wealth_class() -> Column:
    return F.expr("""CASE WHEN balance_raw >= whale_from THEN 'Whale'
                WHEN balance_raw >= holder_from THEN 'Holder'
                WHEN balance_raw >= retail_from THEN 'Retail'
                ELSE 'Dust' END""")


def _action_class() -> Column:
    """Classify a wallet's daily activity. Its opening balance was zero exactly when its balance equals the day's change."""
    return F.expr("""CASE WHEN balance_raw = change_raw THEN 'Just Joined'
                WHEN change_raw > 0 THEN 'Accumulating'
                WHEN wealth_class = 'Dust' THEN 'Completely Sold'
                WHEN change_raw < 0 THEN 'Distributing'
                ELSE 'Holding' END""")
