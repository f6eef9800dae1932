"""Streaming queries that compute monthly metrics, wallet statistics and the ledger from transfers.

None uses a watermark: arbitrarily late transfers are accepted and correct the affected results. Rows are not
deduplicated, so the source must be append-only. The queries fail once the silver table has been rewritten.

Wallet tables are partitioned by a hash of the address, so a micro-batch rewrites only the affected buckets.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom import limits
from ledgerloom.functions.calendar import month_label, month_start, utc_date
from ledgerloom.operators import activity, ledger, wallets
from ledgerloom.operators.activity import ROLES
from ledgerloom.operators.ledger import WALLET_KEY
from ledgerloom.operators.registry import (
    DEFAULT_THRESHOLDS,
    WealthThresholds,
    filter_registered_tokens,
)
from ledgerloom.plans.merge import apply_daily_changes
from ledgerloom.sources.lake import Lake
from ledgerloom.streaming.increments import (
    apply_increments,
    is_first_seen_in_batch,
    with_batch_time,
)
from ledgerloom.streaming.runner import materialize_batch, start


def stream_wallet_stats(
    transfers: DataFrame, tokens: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Maintain lifetime statistics per wallet. State holds exact totals, and each batch upserts the changed wallets."""

    def write_batch(batch_df: DataFrame, _: int) -> None:
        lake.live_wallet_stats.upsert(
            ledger.with_bucket(
                wallets.wallet_stats(materialize_batch(batch_df, lake), tokens)
            ),
            WALLET_KEY,
        )

    totals = wallets.wallet_totals(filter_registered_tokens(transfers, tokens))
    return start(
        totals,
        write_batch,
        lake,
        "wallet_stats",
        interval,
        lambda: _get_silver_invariants(lake) | _get_bucket_invariants(lake),
    )


def stream_ledger(
    transfers: DataFrame,
    tokens: DataFrame,
    lake: Lake,
    interval: str | None = None,
    thresholds: WealthThresholds = DEFAULT_THRESHOLDS,
) -> StreamingQuery:
    """Maintain the ledger. State holds daily net changes; each batch recomputes wallets from their changed dates on."""

    def write_batch(batch_df: DataFrame, _: int) -> None:
        apply_daily_changes(
            materialize_batch(batch_df, lake), tokens, lake.live_ledger, thresholds
        )

    daily_changes = ledger.compute_daily_changes(
        filter_registered_tokens(transfers, tokens)
    )
    return start(
        daily_changes,
        write_batch,
        lake,
        "ledger",
        interval,
        lambda: _get_silver_invariants(lake) | _get_bucket_invariants(lake),
    )


def stream_monthly_metrics(
    transfers: DataFrame, tokens: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Maintain monthly activity and adoption metrics. Cost scales with the batch size, not the full history.

    Each batch applies increments to the stored table. They can be negative: when a late transfer moves an address's
    first month earlier, the new-address count of its previous first month is decremented.
    """
    transfers = filter_registered_tokens(transfers, tokens)
    amounts = transfers.select(
        "token",
        month_start(utc_date()).alias("month_start"),
        "value",
        F.expr("1 AS moves"),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize_batch(batch_df, lake)
        deltas = batch_df.filter("moves = 1").unionByName(
            _compute_participant_deltas(batch_df), allowMissingColumns=True
        )
        increments = deltas.groupBy(
            "token", month_label("month_start").alias("month")
        ).agg(
            F.expr("count(moves) AS tx_count"),
            F.expr("sum(value) AS total_volume"),
            *(
                F.expr(f"sum(if(role = '{role}', active, 0)) AS active_{role}")
                for role in ROLES
            ),
            *(
                F.expr(f"sum(if(role = '{role}', new, 0)) AS new_{role}")
                for role in ROLES
            ),
        )
        table = lake.live_monthly_metrics
        table.save(
            apply_increments(table.read(), increments, ["token", "month"], batch_id)
        )

    updates = _track_address_months(transfers).unionByName(
        amounts, allowMissingColumns=True
    )
    return start(
        updates,
        write_batch,
        lake,
        "monthly_metrics",
        interval,
        lambda: _get_silver_invariants(lake),
    )


def _get_silver_invariants(lake: Lake) -> dict[str, int]:
    return {"rewrites of silver": lake.transfers.rewrites()}


def _get_bucket_invariants(lake: Lake) -> dict[str, int]:
    return {"wallet buckets": limits.get_wallet_buckets(lake.spark)}


def _track_address_months(transfers: DataFrame) -> DataFrame:
    """Emit all active months (``all_<role>``) and newly seen months (``fresh_<role>``) for each address in a batch.

    State has one row per address and month, which records the batch that first saw it, plus one row per address
    with a null period, which holds the full set of months.
    """
    participations = with_batch_time(activity.participations(transfers))
    by_month_and_overall = participations.selectExpr(
        "*", "stack(2, month_start, NULL) AS period"
    ).groupBy(*WALLET_KEY, "period")
    new_month_aggs = (
        F.when(is_first_seen_in_batch(f"role = '{role}'"), F.col("period")).alias(
            f"fresh_{role}"
        )
        for role in ROLES
    )
    all_month_aggs = (
        F.expr(
            f"collect_set(if(period IS NULL AND role = '{role}', month_start, NULL)) AS all_{role}"
        )
        for role in ROLES
    )
    return by_month_and_overall.agg(*new_month_aggs, *all_month_aggs).drop("period")


def _compute_participant_deltas(batch_df: DataFrame) -> DataFrame:
    """Compute ``active`` and ``new`` address count deltas by month and role from a ``_track_address_months`` batch."""
    role_structs = (
        f"struct('{role}' AS role, collect_list(fresh_{role}) AS fresh, flatten(collect_list(all_{role})) AS months)"
        for role in ROLES
    )
    address_months = (
        batch_df.filter("moves IS NULL")
        .groupBy(*WALLET_KEY)
        .agg(F.array(*map(F.expr, role_structs)).alias("roles"))
    )
    return (
        address_months.selectExpr("token", "inline(roles)")
        .filter("size(fresh) > 0")
        .selectExpr(
            "*",
            "array_min(months) AS first_now",
            "array_min(array_except(months, fresh)) AS first_before",
        )
        .withColumn("month_start", F.explode("months"))
        .selectExpr(
            "token",
            "role",
            "month_start",
            "int(array_contains(fresh, month_start)) AS active",
            "int(month_start = first_now) - int(month_start <=> first_before) AS new",
        )
    )
