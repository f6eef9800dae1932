"""Token flow analysis: counterparties, delegated calls, flows between wealth classes and round-trip transfers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import to_token_units
from ledgerloom.functions.calendar import SECONDS_PER_DAY, month_label, utc_date
from ledgerloom.operators.ledger import WALLET_DAY_KEY, with_opening_class
from ledgerloom.operators.registry import with_units
from ledgerloom.scaling.joins import equi_join, skew_join
from ledgerloom.sources.scratch import materialize

# Time bucket size for round-trip detection, as a multiple of the maximum wait.
_WAIT_PERIODS_PER_BUCKET = 8


def filter_effective_transfers(transfers: DataFrame) -> DataFrame:
    """Keep transfers of a positive amount between two different addresses."""
    return transfers.filter("amount_raw > 0 AND to_addr != from_addr")


def count_wallet_counterparties(transfers: DataFrame) -> DataFrame:
    """Count each wallet's distinct outgoing, incoming, mutual and total counterparties."""
    # Sort each address pair and flag the directions that occur, so the pair is shuffled only once.
    pairs = transfers.groupBy(
        "token",
        F.least("from_addr", "to_addr").alias("low"),
        F.greatest("from_addr", "to_addr").alias("high"),
    ).agg(
        F.expr("bool_or(from_addr < to_addr) AS up"),
        F.expr("bool_or(from_addr > to_addr) AS down"),
    )
    endpoints = pairs.selectExpr(
        "token", "stack(2, low, up, down, high, down, up) AS (address, sent, received)"
    )
    return (
        endpoints.filter("address IS NOT NULL")
        .groupBy("token", "address")
        .agg(
            F.expr("count_if(sent) AS sent_to"),
            F.expr("count_if(received) AS received_from"),
            F.expr("count_if(sent AND received) AS mutual"),
            F.expr("count_if(sent OR received) AS counterparties"),
        )
    )


def profile_delegated_callers(transfers: DataFrame) -> DataFrame:
    """Profile the routers and sweepers that sign transfers of other addresses' tokens."""
    delegated_filter = "FILTER (WHERE caller != from_addr)"
    callers = (
        transfers.withColumn("date_utc", utc_date())
        .groupBy("token", "caller")
        .agg(
            F.expr(f"count(*) {delegated_filter} AS delegated_count"),
            F.expr(f"count(DISTINCT from_addr) {delegated_filter} AS owners"),
            F.expr(f"count(DISTINCT struct(to_addr)) {delegated_filter} AS receivers"),
            F.expr(f"coalesce(sum(value) {delegated_filter}, 0) AS volume"),
            F.expr(f"min(date_utc) {delegated_filter} AS first_date"),
            F.expr(f"max(date_utc) {delegated_filter} AS last_date"),
            F.expr(f"count(*) {delegated_filter} / count(*) AS delegated_share"),
        )
    )
    return callers.filter("delegated_count > 0")


def compute_wealth_class_flows(
    transfers: DataFrame, ledger: DataFrame, tokens: DataFrame
) -> DataFrame:
    """Aggregate monthly transfer count and volume between wealth classes, using each party's start-of-day class."""
    # Wallets' first days make up much of any ledger. Exclude them from the joins and fill unmatched rows with 'New'.
    opening_classes = with_opening_class(ledger).filter("opening_class != 'New'")
    opening_classes = materialize(
        opening_classes.select(*WALLET_DAY_KEY, "opening_class")
    )

    def get_join_keys(party: str) -> list[str]:
        return [f"{party}_addr", "token", "date_utc"]

    dated_transfers = transfers.withColumn("date_utc", utc_date()).selectExpr(
        "token",
        "date_utc",
        "from_addr",
        "to_addr",
        "1L AS tx_count",
        "double(coalesce(amount_raw, 0)) AS amount_raw",
    )
    # Sum as doubles because turnover can exceed 10^38 even when every balance stays small.
    agg_exprs = F.sum("tx_count").alias("tx_count"), F.sum("amount_raw").alias(
        "amount_raw"
    )
    with_from_class = skew_join(
        dated_transfers,
        opening_classes.toDF(*get_join_keys("from"), "from_class"),
        get_join_keys("from"),
        "left",
        null_safe=True,
    )
    # Pre-aggregating by sender class leaves at most five rows per receiver and day, so the second join has no skew.
    receiver_totals = with_from_class.groupBy(*get_join_keys("to"), "from_class").agg(
        *agg_exprs
    )
    classified = equi_join(
        receiver_totals,
        opening_classes.toDF(*get_join_keys("to"), "to_class"),
        get_join_keys("to"),
        "left",
        null_safe=True,
    )
    flows = classified.fillna("New", ["from_class", "to_class"]).groupBy(
        "token", month_label().alias("month"), "from_class", "to_class"
    )
    return with_units(flows.agg(*agg_exprs), tokens).select(
        "token",
        "month",
        "from_class",
        "to_class",
        "tx_count",
        to_token_units("amount_raw").alias("volume"),
    )


def find_round_trips(
    transfers: DataFrame, max_wait_s: int = SECONDS_PER_DAY
) -> DataFrame:
    """Find transfers whose exact amount the receiver sends back within ``max_wait_s``, each with its earliest return.

    To avoid a pairwise self-join, transfers with the same address pair and amount are aggregated to one row per second
    and scanned in descending time order, tracking the last transfer seen in each direction. The window is partitioned
    into time buckets that each overlap the start of the next, so even two bots trading the same amount for years are
    spread over many tasks.
    """
    route_key = ["low", "high", "token", "amount_raw"]
    candidates = filter_effective_transfers(transfers).select(
        "token", "tx_hash", "epoch_s", "from_addr", "to_addr", "amount_raw"
    )
    candidates = materialize(_filter_round_trip_candidates(candidates).distinct())
    per_second = (
        candidates.selectExpr(
            "*",
            "least(from_addr, to_addr) AS low",
            "greatest(from_addr, to_addr) AS high",
        )
        .groupBy(*route_key, "epoch_s")
        .agg(
            *(
                F.expr(
                    f"min(if(from_addr = {endpoint}, tx_hash, NULL)) AS hash_from_{endpoint}"
                )
                for endpoint in ("low", "high")
            )
        )
    )

    bucket_size_s = _WAIT_PERIODS_PER_BUCKET * max_wait_s
    primary_bucket = f"floor(epoch_s / {bucket_size_s})"
    buckets = F.expr(
        f"explode(sequence(floor((epoch_s - {max_wait_s}) / {bucket_size_s}), {primary_bucket}))"
    )
    lookahead_window = (
        Window.partitionBy(*route_key, "stretch")
        .orderBy(F.desc("epoch_s"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def get_next_transfer(endpoint: str):
        outgoing = F.expr(
            f"if(hash_from_{endpoint} IS NULL, NULL, struct(epoch_s AS time, hash_from_{endpoint} AS hash))"
        )
        return F.last(outgoing, ignorenulls=True).over(lookahead_window)

    matched_returns = (
        per_second.withColumn("stretch", buckets)
        .withColumns(
            {
                "next_from_low": get_next_transfer("low"),
                "next_from_high": get_next_transfer("high"),
            }
        )
        .filter(f"stretch = {primary_bucket}")
        .selectExpr(
            "token",
            "amount_raw",
            "epoch_s",
            """stack(2, low, high, hash_from_low, next_from_high, high, low, hash_from_high, next_from_low)
               AS (from_addr, to_addr, sent, answer)""",
        )
        .filter(f"sent IS NOT NULL AND answer.time - epoch_s <= {max_wait_s}")
        .selectExpr(
            "* EXCEPT (sent, answer)",
            "answer.hash AS return_hash",
            "answer.time - epoch_s AS seconds_later",
        )
    )
    round_trips = skew_join(
        candidates,
        matched_returns,
        ["epoch_s", "token", "from_addr", "to_addr", "amount_raw"],
    )
    return round_trips.select(*candidates.columns, "return_hash", "seconds_later")


def _filter_round_trip_candidates(transfers: DataFrame) -> DataFrame:
    """Keep the few transfers whose amount is also sent in reverse. Hash collisions can only cause false positives."""
    route_hash = F.expr(
        "xxhash64(token, least(from_addr, to_addr), greatest(from_addr, to_addr), amount_raw)"
    )
    with_route = transfers.withColumn("route", route_hash)
    is_bidirectional = F.expr(
        "bool_or(from_addr < to_addr) AND bool_or(from_addr > to_addr) AS both_ways"
    )
    bidirectional_routes = materialize(
        with_route.groupBy("route").agg(is_bidirectional).filter("both_ways")
    )
    return skew_join(with_route, bidirectional_routes, ["route"], "left_semi").drop(
        "route"
    )
