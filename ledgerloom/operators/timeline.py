"""Build gap-filled daily time series from sparse daily deltas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def compute_daily_running_totals(
    changes: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute running totals, forward-filled for every day from a token's first to its last day with transfers.

    ``changes`` has one row per ``token`` and ``date_utc`` on which a column changes, with a ``has_transfers`` flag.
    Summing deltas avoids replicating addresses across days and limits each token's window to one row per day.
    """
    token_window = Window.partitionBy("token")
    date_window = token_window.orderBy("date_utc")
    running_totals = changes.select(
        "token",
        "date_utc",
        *(F.sum(name).over(date_window).alias(name) for name in columns),
        F.lead("date_utc").over(date_window).alias("next_change"),
        F.max(F.expr("if(has_transfers, date_utc, NULL)"))
        .over(token_window)
        .alias("last_day"),
    )
    filled_dates = F.expr(
        "explode(sequence(date_utc, least(next_change - 1, last_day)))"
    )
    return running_totals.filter("date_utc <= last_day").select(
        "token", filled_dates.alias("date_utc"), *columns
    )
