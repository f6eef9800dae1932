"""Approximate aggregations using bounded-size sketches. Each runs in one pass and shuffles sketches, not addresses."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.calendar import month_label, month_start, utc_date
from ledgerloom.operators.activity import ROLES

# 2^14 HyperLogLog registers: about 16 KB per sketch and a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# With this many counters, the error in an address's count is below 0.03% of total appearances.
MAX_TRACKED_ADDRESSES = 10_000

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
HEAVY_HITTER_MIN_SHARE = 0.0045


def estimate_participant_counts(transfers: DataFrame) -> DataFrame:
    """Estimate distinct callers, senders and receivers per month, merging monthly sketches for ``period`` 'all'."""
    monthly_sketches = transfers.groupBy(
        "token", month_start(utc_date()).alias("month_start")
    ).agg(
        F.count("*").alias("tx_count"),
        *(_address_sketch_agg(column).alias(role) for role, column in ROLES.items()),
    )
    period_sketches = monthly_sketches.withColumn(
        "period", F.explode(F.array(month_label("month_start"), F.lit("all")))
    )
    return period_sketches.groupBy("token", "period").agg(
        F.sum("tx_count").alias("tx_count"),
        *(F.hll_sketch_estimate(F.hll_union_agg(role)).alias(role) for role in ROLES),
    )


def build_daily_address_sketches(transfers: DataFrame) -> DataFrame:
    """Build the transfer count and an HLL sketch of sender and receiver addresses per token and day."""
    daily_sketches = transfers.groupBy("token", utc_date().alias("date_utc")).agg(
        F.count("*").alias("tx_count"),
        F.hll_union(
            _address_sketch_agg("from_addr"), _address_sketch_agg("to_addr")
        ).alias("sketch"),
    )
    return daily_sketches.withColumn("month", month_label())


def compute_adoption_curves(sketches: DataFrame) -> DataFrame:
    """Compute cumulative transfer counts and 30-day rolling and cumulative distinct addresses from daily sketches."""
    date_window = Window.partitionBy("token").orderBy(F.unix_date("date_utc"))
    merged_sketch = F.hll_union_agg("sketch")
    return sketches.select(
        "token",
        "date_utc",
        F.sum("tx_count").over(date_window).alias("cum_tx_count"),
        F.hll_sketch_estimate(
            merged_sketch.over(date_window.rangeBetween(-29, 0))
        ).alias("addresses_30d"),
        F.hll_sketch_estimate(merged_sketch.over(date_window)).alias(
            "addresses_to_date"
        ),
    )


def estimate_transfer_quantiles(transfers: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of each month's transfer values, without interpolation."""
    monthly_stats = (
        transfers.filter("value IS NOT NULL")
        .groupBy("token", month_start(utc_date()).alias("month_start"))
        .agg(
            F.count("*").alias("value_count"),
            F.percentile_approx(
                "value", list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("sizes"),
        )
    )
    quantiles = (
        F.get("sizes", index).alias(name) for index, name in enumerate(QUANTILES)
    )
    return monthly_stats.select(
        "token", month_label("month_start").alias("month"), "value_count", *quantiles
    )


def find_heavy_hitters(
    transfers: DataFrame, min_share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Find addresses whose estimated share of a token's sender and receiver appearances is at least ``min_share``."""
    appearances = transfers.unpivot(
        "token", ["from_addr", "to_addr"], "side", "address"
    ).filter("address IS NOT NULL")
    top_k = int(2 / min_share)
    token_stats = appearances.groupBy("token").agg(
        F.expr("count(*) AS total_appearances"),
        F.expr(
            f"approx_top_k(address, {top_k}, {max(top_k, MAX_TRACKED_ADDRESSES)}) AS leaders"
        ),
    )
    top_addresses = token_stats.selectExpr(
        "token", "inline(leaders) AS (address, appearances)", "total_appearances"
    )
    return top_addresses.filter(
        F.col("appearances") >= F.col("total_appearances") * min_share
    )


def _address_sketch_agg(column: str) -> Column:
    """Aggregate addresses into an HLL sketch. Hashing first counts null as a distinct value instead of skipping it."""
    return F.hll_sketch_agg(F.xxhash64(column), HLL_LG_CONFIG_K)
