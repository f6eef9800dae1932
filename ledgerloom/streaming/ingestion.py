"""Streaming ingestion of explorer responses and the flattened feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.calendar import SECONDS_PER_DAY, month_label, utc_date
from ledgerloom.operators import cleaning
from ledgerloom.operators.registry import filter_registered_tokens
from ledgerloom.operators.slicing import with_block
from ledgerloom.plans.pages import store_pages
from ledgerloom.scaling.joins import skew_join
from ledgerloom.sources.lake import Lake
from ledgerloom.sources.scratch import materialize
from ledgerloom.streaming.increments import (
    apply_increments,
    is_first_seen_in_batch,
    with_batch_time,
)
from ledgerloom.streaming.runner import materialize_batch, start

# How far event time must advance past the end of a day before that day's hashes are evicted from state.
WATERMARK_DELAY = "2 days"


def stream_bronze(
    pages: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Parse explorer responses into bronze as they arrive, using the same logic as the batch job."""
    return start(
        pages, lambda batch_df, _: store_pages(batch_df, lake), lake, "bronze", interval
    )


def stream_cursors(
    feed: DataFrame, tokens: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Track each registered token's min and max block and its ``rows_seen``, seeded from the ingestion cursors.

    The result goes to a separate table. A stream's block range may contain gaps, so it must not advance the cursors
    that batch ingestion uses to determine what is already loaded.
    """
    token_stats_df = (
        with_block(filter_registered_tokens(feed, tokens))
        .groupBy("token")
        .agg(
            F.max("block").alias("max_ingested_block"),
            F.min("block").alias("min_ingested_block"),
            F.count("*").alias("rows_seen"),
        )
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        ingest_cursors_df = (
            lake.cursors.read()
            .filter("initialized AND max_ingested_block > 0")
            .withColumn("rows_seen", F.lit(0))
        )
        feed_cursors_df = lake.feed_cursors.read().filter("rows_seen > 0")
        merged_df = (
            materialize_batch(batch_df, lake)
            .unionByName(feed_cursors_df)
            .unionByName(ingest_cursors_df.select(*batch_df.columns))
            .groupBy("token")
            .agg(
                F.max("max_ingested_block").alias("max_ingested_block"),
                F.min("min_ingested_block").alias("min_ingested_block"),
                F.max("rows_seen").alias("rows_seen"),
            )
        )
        lake.feed_cursors.save(
            tokens.select("token").join(merged_df, "token", "left").fillna(0)
        )

    return start(token_stats_df, write_batch, lake, "feed_cursors", interval)


def stream_daily_counts(
    feed: DataFrame,
    tokens: DataFrame,
    lake: Lake,
    interval: str | None = None,
    watermark_delay: str = WATERMARK_DELAY,
) -> StreamingQuery:
    """Count each day's ``fetched`` rows and distinct ``transactions`` for a feed that arrives in event-time order.

    The watermark is global, so state covers only the last few days of the whole feed. A row behind the watermark, such
    as one from a lagging token, cannot be deduplicated. It counts as ``fetched`` and as ``late``, and is quarantined.
    """
    valid_df = cleaning.drop_failed(
        cleaning.drop_methods(
            cleaning.filter_well_formed(filter_registered_tokens(feed, tokens))
        )
    )
    day_end_expr = f"timestamp_seconds((try_cast(epoch_s AS BIGINT) DIV {SECONDS_PER_DAY} + 1) * {SECONDS_PER_DAY})"
    events_df = valid_df.selectExpr(
        "token",
        "lower(tx_hash) AS tx_hash",
        f"{day_end_expr} AS day_end",
        "struct(*) AS row",
    )

    grouped_by_tx = (
        with_batch_time(events_df)
        .withWatermark("day_end", watermark_delay)
        .groupBy(*cleaning.TRANSACTION_KEY, "day_end")
    )
    first_seen_df = grouped_by_tx.agg(is_first_seen_in_batch().alias("is_first"))
    updates_df = first_seen_df.unionByName(events_df, allowMissingColumns=True).drop(
        "tx_hash"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize_batch(batch_df, lake).withColumn(
            "date_utc", utc_date(F.unix_seconds("day_end") - 1)
        )
        # The aggregation emits is_first for every hash of a day still in state, and for none of an expired day.
        daily_counts_df = batch_df.groupBy("token", "date_utc").agg(
            F.expr("count(row) AS fetched"),
            F.expr("count_if(is_first) AS transactions"),
            F.expr("if(count(is_first) = 0, count(row), 0) AS late"),
        )
        increments_df = materialize(daily_counts_df.withColumn("month", month_label()))
        expired_days_df = increments_df.filter("late > 0").select("token", "date_utc")
        if not expired_days_df.isEmpty():
            late_df = skew_join(
                batch_df, expired_days_df, expired_days_df.columns, "left_semi"
            ).select("row.*")
            lake.late_feed_rows.append_missing(
                late_df.dropDuplicates(["ingest_seq"]), ["ingest_seq"]
            )
        table = lake.daily_feed_counts
        table.recover()
        if months := table.partitions_of(increments_df):
            keys = ["token", "date_utc", "month"]
            table.rewrite(
                apply_increments(
                    table.read_partitions(months), increments_df, keys, batch_id
                )
            )

    return start(updates_df, write_batch, lake, "daily_feed_counts", interval)
