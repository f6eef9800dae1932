"""Map each query that can be expressed in SQL to its reference SQL statement."""

from ledgerloom.queries import (
    decoding,
    decoding_sql,
    ingestion,
    ingestion_sql,
    network,
    network_sql,
    reports_sql,
    streams,
    streams_sql,
    wallets,
    wallets_sql,
)

QUERIES_WITH_SQL = {
    ingestion.ingest_run: ingestion_sql.APPENDED_ROWS,
    ingestion.ingest_run_log: ingestion_sql.LOG_OF_TWO_RUNS,
    ingestion.ingest_dry_run: ingestion_sql.PLANNED_SLICES,
    ingestion.cursor_upsert: ingestion_sql.ADVANCED_CURSORS,
    ingestion.ingest_catch_up: ingestion_sql.CAUGHT_UP_MONTHS,
    ingestion.ingest_landed_pages: ingestion_sql.BRONZE_FROM_PAGES,
    ingestion.creation_blocks: ingestion_sql.CREATION_BLOCKS,
    ingestion.block_range_slices: ingestion_sql.BLOCK_RANGE_SLICES,
    ingestion.ingest_backlog: ingestion_sql.INGEST_BACKLOG,
    ingestion.ingest_audit: ingestion_sql.INGEST_AUDIT,
    ingestion.malformed_transactions: ingestion_sql.MALFORMED_FIELDS,
    ingestion.overlap_conflicts: ingestion_sql.OVERLAP_CONFLICTS,
    ingestion.page_outcomes: ingestion_sql.PAGE_OUTCOMES,
    ingestion.page_schema_drift: ingestion_sql.PAGE_SCHEMA_DRIFT,
    ingestion.block_coverage: ingestion_sql.BLOCK_COVERAGE,
    decoding.silver_build: decoding_sql.DECODED_TRANSFERS,
    decoding.silver_month_replace: decoding_sql.MONTHS_AFTER_REPLACEMENT,
    decoding.silver_upsert: decoding_sql.MERGED_TRANSFERS,
    decoding.silver_reconciliation: decoding_sql.RECONCILED_TRANSFERS,
    decoding.other_calls: decoding_sql.OTHER_CALLS,
    decoding.supply_changes: decoding_sql.SUPPLY_CHANGES,
    decoding.method_sample_csv: decoding_sql.METHOD_SAMPLE,
    decoding.transfers_json_export: decoding_sql.EXPORTED_TRANSFERS,
    decoding.dedup_calls: decoding_sql.UNIQUE_CALLS,
    decoding.signature_catalog: decoding_sql.SIGNATURE_CATALOG,
    decoding.call_arguments: decoding_sql.CALL_ARGUMENTS,
    decoding.call_fields: decoding_sql.CALL_FIELDS,
    decoding.decode_status_counts: decoding_sql.DECODE_STATUS_COUNTS,
    decoding.transfers_with_aliases: decoding_sql.TRANSFERS_WITH_ALIASES,
    decoding.function_distribution: decoding_sql.FUNCTION_DISTRIBUTION,
    decoding.signature_recovery: decoding_sql.RECOVERED_SIGNATURES,
    wallets.wallet_profiles: wallets_sql.DAILY_LEDGER,
    wallets.ledger_backfill_refresh: wallets_sql.REFRESHED_BALANCES,
    wallets.correction_propagation: wallets_sql.CORRECTED_LEDGER_ROWS,
    wallets.wallet_lifetime_stats: wallets_sql.LIFETIME_STATS,
    wallets.ledger_entries: wallets_sql.LEDGER_ENTRIES,
    wallets.latest_wallet_state: wallets_sql.LATEST_WALLET_STATE,
    wallets.holder_kpis: wallets_sql.HOLDER_KPIS,
    wallets.top_holders: wallets_sql.TOP_HOLDERS,
    wallets.top_peak_balances: wallets_sql.TOP_PEAK_BALANCES,
    wallets.top_balance_histories: wallets_sql.TOP_BALANCE_HISTORIES,
    wallets.daily_wealth_mix: wallets_sql.DAILY_WEALTH_MIX,
    wallets.daily_status_counts: wallets_sql.DAILY_STATUS_COUNTS,
    wallets.daily_action_mix: wallets_sql.DAILY_ACTION_MIX,
    wallets.daily_holder_census: wallets_sql.DAILY_HOLDER_CENSUS,
    wallets.month_end_balances: wallets_sql.MONTH_END_BALANCES,
    wallets.holder_concentration: wallets_sql.HOLDER_CONCENTRATION,
    wallets.wealth_class_transitions: wallets_sql.WEALTH_CLASS_TRANSITIONS,
    wallets.holder_overlap: wallets_sql.HOLDER_OVERLAP,
    wallets.holding_spells: wallets_sql.HOLDING_SPELLS,
    wallets.negative_balance_audit: wallets_sql.NEGATIVE_BALANCES,
    wallets.wallet_counterparties: wallets_sql.WALLET_COUNTERPARTIES,
    wallets.class_flows: wallets_sql.CLASS_FLOWS,
    wallets.round_trip_transfers: wallets_sql.ROUND_TRIPS,
    streams.stream_bronze: streams_sql.STREAMED_BRONZE,
    streams.stream_transfers: streams_sql.STREAMED_TRANSFERS,
    streams.stream_cursors: streams_sql.FEED_CURSORS,
    streams.stream_forward_dedup: streams_sql.DAILY_FEED_COUNTS,
    streams.stream_monthly_metrics: streams_sql.LIVE_MONTHLY_METRICS,
    streams.stream_wallet_stats: streams_sql.LIVE_WALLET_STATS,
    streams.stream_ledger: streams_sql.LIVE_LEDGER,
    network.transfer_components: network_sql.TRANSFER_COMPONENTS,
    network.wallet_influence: network_sql.WALLET_INFLUENCE,
    network.funding_roots: network_sql.FUNDING_ROOTS,
    network.whale_distance: network_sql.WHALE_DISTANCE,
}
