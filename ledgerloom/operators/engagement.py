"""Token activity and retention metrics. An address is active when it sends or receives; null counts as one address."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.calendar import month_label, month_start
from ledgerloom.operators.ledger import WALLET_KEY, build_ledger_entries
from ledgerloom.operators.timeline import compute_daily_running_totals

WINDOW_DAYS = (1, 7, 30)


def compute_rolling_activity(
    transfers: DataFrame, window_days: tuple[int, ...] = WINDOW_DAYS
) -> DataFrame:
    """Compute exact daily active address counts for each trailing window, and the transfer count for the longest.

    An address enters an N-day window when it is first active or returns after at least N days, and exits N days after
    an active day with no further activity in between. A running sum of entries minus exits gives the distinct counts.
    """
    max_window_days = max(window_days)
    wallet_days = (
        build_ledger_entries(transfers)
        .groupBy(*WALLET_KEY, "date_utc")
        .agg(F.expr("count_if(side = 'debit') AS sent"))
    )
    wallet_window = Window.partitionBy(*WALLET_KEY).orderBy("date_utc")
    with_gaps = wallet_days.withColumns(
        {
            "gap_before": F.datediff("date_utc", F.lag("date_utc").over(wallet_window)),
            "gap_after": F.datediff(F.lead("date_utc").over(wallet_window), "date_utc"),
        }
    )
    daily_counts = with_gaps.groupBy("token", "date_utc").agg(
        F.expr("sum(sent) AS sent"),
        *(
            F.expr(f"count_if(coalesce(gap_before >= {size}, true)) AS enter_{size}")
            for size in window_days
        ),
        *(
            F.expr(f"count_if(coalesce(gap_after >= {size}, true)) AS leave_{size}")
            for size in window_days
        ),
    )

    metric_specs = {
        f"active_{size}d": (size, f"enter_{size}", f"leave_{size}")
        for size in window_days
    }
    metric_specs[f"tx_count_{max_window_days}d"] = (max_window_days, "sent", "sent")
    daily_deltas = (
        daily_counts.withColumn("delay", F.explode(F.lit([0, *window_days])))
        .groupBy("token", F.expr("date_utc + delay AS date_utc"))
        .agg(
            F.expr("bool_or(delay = 0) AS has_transfers"),
            *(
                F.expr(
                    f"sum(CASE delay WHEN 0 THEN {entry_col} WHEN {size} THEN -{exit_col} ELSE 0 END) AS {name}"
                )
                for name, (size, entry_col, exit_col) in metric_specs.items()
            ),
        )
    )
    return compute_daily_running_totals(daily_deltas, list(metric_specs))


def compute_cohort_retention(transfers: DataFrame) -> DataFrame:
    """Compute monthly retention per token, assigning addresses to cohorts by their first active month."""
    wallet_months = (
        build_ledger_entries(transfers)
        .select(*WALLET_KEY, month_start().alias("month_start"))
        .distinct()
    )
    with_cohort = wallet_months.withColumn(
        "cohort", F.min("month_start").over(Window.partitionBy(*WALLET_KEY))
    )
    counts = with_cohort.groupBy("token", "cohort", "month_start").agg(
        F.count("*").alias("active_addresses")
    )
    with_cohort_size = counts.withColumn(
        "cohort_size",
        F.max("active_addresses").over(Window.partitionBy("token", "cohort")),
    )
    return with_cohort_size.select(
        "token",
        month_label("cohort").alias("cohort_month"),
        F.expr(
            "12 * (year(month_start) - year(cohort)) + month(month_start) - month(cohort) AS months_later"
        ),
        "active_addresses",
        "cohort_size",
        F.expr("active_addresses / cohort_size AS retention"),
    )
