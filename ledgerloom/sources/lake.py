"""Data lake layout: all tables that the jobs maintain under one root directory."""

from pyspark.sql import SparkSession

from ledgerloom import schemas
from ledgerloom.sources.scratch import create_scratch_dir
from ledgerloom.sources.tables import SnapshotTable, Table

BY_TOKEN = ("token",)
BY_MONTH = ("month",)
BY_TOKEN_AND_MONTH = ("token", "month")
BY_TOKEN_AND_BUCKET = ("token", "bucket")

# Exported strings are lowercase, so they cannot collide with the uppercase null marker.
_LOSSLESS_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "nullValue": "NULL",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_STRICT_JSON_OPTIONS = {"ignoreNullFields": "false", "mode": "FAILFAST"}


def get_landing_table(spark: SparkSession, path: str) -> Table:
    """Return the landing table of raw explorer responses: JSON Lines, one response per line, partitioned by token."""
    return Table(spark, path, schemas.PAGES, BY_TOKEN, "json", _STRICT_JSON_OPTIONS)


class Lake:
    """The tables under a data lake root directory. Each table is created on first write."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

        self.cursors = SnapshotTable(
            spark, f"{self.root}/state/cursors", schemas.CURSORS
        )
        self.ingest_log = self._table(
            "state/ingest_log", schemas.INGEST_LOG, partition_by=()
        )
        self.finished_files = self._table(
            "state/finished_files", schemas.PROCESSED_FILES, partition_by=()
        )
        self.bronze = self._table("bronze/calls", schemas.BRONZE, BY_TOKEN_AND_MONTH)

        self.rejected_feed_rows = self._table(
            "quarantine/feed_rows", schemas.REJECTED_FEED_ROWS
        )
        self.late_feed_rows = self._table("quarantine/late_feed_rows", schemas.FEED)
        self.rejected_pages = self._table("quarantine/pages", schemas.REJECTED_PAGES)
        self.rejected_records = self._table(
            "quarantine/records", schemas.REJECTED_RECORDS
        )
        self.rejected_calls = self._table("quarantine/calls", schemas.REJECTED_CALLS)

        self.transfers = Table(
            spark,
            f"{self.root}/silver/transfers",
            schemas.SILVER_TRANSFERS,
            BY_TOKEN_AND_MONTH,
            counts_rewrites=True,
        )
        self.other_calls = self._table(
            "silver/other_calls", schemas.OTHER_CALLS, BY_TOKEN_AND_MONTH
        )
        self.method_sample = self._table(
            "exports/method_sample",
            schemas.METHOD_SAMPLE,
            BY_TOKEN,
            "csv",
            _LOSSLESS_CSV_OPTIONS,
        )
        self.transfers_json = self._table(
            "exports/transfers",
            schemas.TRANSFERS,
            BY_TOKEN,
            "json",
            _STRICT_JSON_OPTIONS,
        )

        self.wallet_stats = self._table("gold/wallet_stats", schemas.WALLET_STATS)
        self.ledger = self._table("gold/ledger", schemas.LEDGER, BY_TOKEN_AND_MONTH)
        self.address_sketches = self._table(
            "gold/address_sketches", schemas.ADDRESS_SKETCHES, BY_MONTH
        )

        self.monthly_metrics = self._table(
            "reports/monthly_metrics", schemas.MONTHLY_METRICS
        )
        self.monthly_display_table = self._table(
            "reports/monthly_display_table", schemas.MONTHLY_DISPLAY
        )
        self.token_overview = self._table(
            "reports/token_overview", schemas.TOKEN_OVERVIEW
        )
        self.top_active_addresses = self._table(
            "reports/top_active_addresses", schemas.TOP_ACTIVE_ADDRESSES
        )
        self.activity_heatmap = self._table(
            "reports/activity_heatmap", schemas.ACTIVITY_HEATMAP
        )

        self.holder_kpis = self._table("reports/holder_kpis", schemas.HOLDER_KPIS)
        self.top_holders = self._table("reports/top_holders", schemas.TOP_HOLDERS)
        self.top_balance_histories = self._table(
            "reports/top_balance_histories", schemas.BALANCE_HISTORIES
        )
        self.daily_wealth_mix = self._table(
            "reports/daily_wealth_mix", schemas.DAILY_WEALTH_MIX
        )
        self.daily_status_counts = self._table(
            "reports/daily_status_counts", schemas.DAILY_STATUS_COUNTS
        )
        self.daily_action_mix = self._table(
            "reports/daily_action_mix", schemas.DAILY_ACTION_MIX
        )

        self.feed_cursors = SnapshotTable(
            spark, f"{self.root}/live/feed_cursors", schemas.FEED_CURSORS
        )
        self.live_monthly_metrics = SnapshotTable(
            spark, f"{self.root}/live/monthly_metrics", schemas.LIVE_MONTHLY_METRICS
        )
        self.live_wallet_stats = self._table(
            "live/wallet_stats", schemas.LIVE_WALLET_STATS, BY_TOKEN_AND_BUCKET
        )
        self.live_ledger = self._table(
            "live/ledger", schemas.LIVE_LEDGER, BY_TOKEN_AND_BUCKET
        )
        self.daily_feed_counts = self._table(
            "live/daily_feed_counts", schemas.DAILY_FEED_COUNTS, BY_MONTH
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake under the session's shared checkpoint directory."""
        return cls(spark, create_scratch_dir(spark, "lake").path)

    def checkpoint(self, query_name: str) -> str:
        """Return a query's checkpoint path. It is inside the lake because it is only valid with its output tables."""
        return f"{self.root}/checkpoints/{query_name}"

    def _table(
        self,
        name: str,
        schema: schemas.Schema,
        partition_by=BY_TOKEN,
        format="parquet",
        options=None,
    ) -> Table:
        return Table(
            self.spark,
            f"{self.root}/{name}",
            schema,
            partition_by,
            format,
            options or {},
        )
