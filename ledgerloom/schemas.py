"""Explicit schemas for all input and output tables. Only the feed's extra columns are inferred from files."""

import re
from collections.abc import Mapping

Schema = Mapping[str, str]

AMOUNT_TYPE = "decimal(38,0)"


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def _parse_schema(ddl: str) -> dict[str, str]:
    """Parse "name type, name type" into a dict that can be unpacked into ``select`` and extended with ``|``."""
    return dict(column.split() for column in re.split(r",\s", ddl))


# Maps each column name to its source JSON field in an explorer transaction record.
EXPLORER_FIELDS = {
    "tx_hash": "hash",
    "block_number": "blockNumber",
    "block_hash": "blockHash",
    "epoch_s": "timeStamp",
    "from_addr": "from",
    "to_addr": "to",
    "value": "value",
    "input": "input",
    "method_id": "methodId",
    "function_name": "functionName",
    "is_error": "isError",
    "receipt_status": "txreceipt_status",
    "nonce": "nonce",
    "tx_index": "transactionIndex",
    "gas": "gas",
    "gas_price": "gasPrice",
    "gas_used": "gasUsed",
    "confirmations": "confirmations",
    "cumulative_gas_used": "cumulativeGasUsed",
    "contract_address": "contractAddress",
}
_RECORD_FIELDS = dict.fromkeys(EXPLORER_FIELDS, "string")

# Inputs

TOKENS = _parse_schema(
    f"token string, address string, supply {AMOUNT_TYPE}, decimals int"
)
FEED = _parse_schema("ingest_seq bigint, token string") | _RECORD_FIELDS
PAGES = _parse_schema(
    """page_id bigint, token string, fetched_at timestamp, start_block bigint, end_block bigint, sort_order string,
    body string"""
)
FETCH_REQUESTS = _parse_schema(
    "request_id bigint, token string, start_block bigint, end_block bigint, sort_order string, row_budget int"
)
CONTRACT_CREATIONS = _parse_schema(
    "contract_address string, creator string, tx_hash string"
)
CREATION_TXS = _parse_schema("tx_hash string, block_hex string")
ADDRESS_LABELS = _parse_schema("address string, entity_type string")

# Ingestion

CURSORS = _parse_schema(
    """token string, initialized boolean, max_ingested_block bigint, min_ingested_block bigint, history_status string,
    creation_block bigint"""
)

INGEST_LOG = _parse_schema(
    """run int, token string, fetched bigint, approvals bigint, failed bigint, saved bigint, new_head bigint,
    new_floor bigint, history_status string, waiting_rows bigint, logged_at timestamp"""
)
PROCESSED_FILES = _parse_schema(
    "file_path string, file_size bigint, file_modification_time timestamp"
)

_BRONZE_CALL_FIELDS = _parse_schema(
    """token string, tx_hash string, block_number string, block_hash string, epoch_s string, from_addr string,
    to_addr string, value string, input string, method_id string, function_name string, month string"""
)
_PAGE_POSITION_FIELDS = _parse_schema("page_id bigint, pos int")
_EXTRA_FIELDS = _parse_schema("extra_fields map<string,string>")

BRONZE_FROM_FEED = (
    _parse_schema("ingest_seq bigint")
    | _BRONZE_CALL_FIELDS
    | _parse_schema("load_kind string")
)
BRONZE_FROM_PAGES = _PAGE_POSITION_FIELDS | _BRONZE_CALL_FIELDS
BRONZE = (
    BRONZE_FROM_FEED
    | _PAGE_POSITION_FIELDS
    | _EXTRA_FIELDS
    | _parse_schema("loaded_at timestamp")
)

# Quarantine

_VALIDATION_ERROR_FIELDS = _parse_schema(
    "defects array<struct<field:string,raw_text:string,reason:string>>"
)

REJECTED_FEED_ROWS = FEED | _VALIDATION_ERROR_FIELDS
REJECTED_RECORDS = (
    _PAGE_POSITION_FIELDS
    | _parse_schema("token string")
    | _RECORD_FIELDS
    | _EXTRA_FIELDS
    | _VALIDATION_ERROR_FIELDS
)
REJECTED_PAGES = PAGES | _parse_schema("outcome string, message string, detail string")
REJECTED_CALLS = BRONZE | _VALIDATION_ERROR_FIELDS

# Silver

_DECODED_CALL_FIELDS = _parse_schema(
    """token string, tx_hash string, block_number bigint, block_hash string, epoch_s bigint, caller string,
    from_addr string, to_addr string, value double"""
)

TRANSFERS = _DECODED_CALL_FIELDS | _parse_schema(
    f"amount_raw {AMOUNT_TYPE}, month string"
)
SILVER_TRANSFERS = TRANSFERS | _parse_schema("decode_status string")
OTHER_CALLS = _DECODED_CALL_FIELDS | _parse_schema(
    "input string, method_id string, function_name string, decoded_params string, month string"
)
METHOD_SAMPLE = _parse_schema(
    "token string, method_id string, function_name string, decoded_params string, tx_hash string, input string"
)

# Token report

_MONTHLY_TOTAL_FIELDS = _parse_schema(
    "token string, month string, tx_count bigint, total_volume double"
)
_MONTHLY_SIZE_FIELDS = _parse_schema(
    "avg_transfer_size double, med_transfer_size double"
)
_ACTIVE_ADDRESS_FIELDS = _parse_schema(
    "active_callers bigint, active_senders bigint, active_receivers bigint"
)
_NEW_ADDRESS_FIELDS = _parse_schema(
    "new_callers bigint, new_senders bigint, new_receivers bigint"
)
_GROWTH_FIELDS = _parse_schema(
    """cum_tx_count bigint, cum_volume double, total_unique_callers bigint, total_unique_senders bigint,
    total_unique_receivers bigint"""
)

MONTHLY_METRICS = (
    _MONTHLY_TOTAL_FIELDS
    | _MONTHLY_SIZE_FIELDS
    | _ACTIVE_ADDRESS_FIELDS
    | _NEW_ADDRESS_FIELDS
    | _GROWTH_FIELDS
)
MONTHLY_DISPLAY = (
    _MONTHLY_TOTAL_FIELDS
    | _MONTHLY_SIZE_FIELDS
    | _ACTIVE_ADDRESS_FIELDS
    | _GROWTH_FIELDS
)
TOKEN_OVERVIEW = _parse_schema(
    """token string, first_date date, last_date date, tx_count bigint, unique_callers bigint, unique_senders bigint,
    unique_receivers bigint, min_value double, max_value double, mean_value double, median_value double"""
)
TOP_ACTIVE_ADDRESSES = _parse_schema(
    "token string, place int, address string, transfer_count bigint"
)
ACTIVITY_HEATMAP = _parse_schema("token string, month string") | {
    f"day_{day}": "bigint" for day in range(1, 32)
}
ADDRESS_SKETCHES = _parse_schema(
    "token string, date_utc date, tx_count bigint, sketch binary, month string"
)

# Wallet profiles

_LIFETIME_STATS_FIELDS = _parse_schema(
    """in_tx_count bigint, in_vol double, first_in_date date, last_in_date date,
    out_tx_count bigint, out_vol double, first_out_date date, last_out_date date,
    total_tx_count bigint, total_volume double, current_balance_approx double, net_flow double"""
)

WALLET_STATS = (
    _parse_schema("token string, address string")
    | _LIFETIME_STATS_FIELDS
    | _parse_schema("entity_type string")
)
TOP_HOLDERS = (
    _parse_schema("token string, place int, address string") | _LIFETIME_STATS_FIELDS
)
LEDGER = _parse_schema(
    f"""token string, address string, date_utc date, daily_change double, balance double, change_raw {AMOUNT_TYPE},
    balance_raw {AMOUNT_TYPE}, wealth_class string, status_simple string, action_class string, month string"""
)
HOLDER_KPIS = _parse_schema(
    "token string, total_addresses bigint, whales bigint, retail bigint, dust bigint"
)
BALANCE_HISTORIES = _parse_schema(
    "token string, address string, date_utc date, balance double"
)
DAILY_WEALTH_MIX = _parse_schema(
    "token string, date_utc date, wealth_class string, addresses bigint, percent double"
)
DAILY_ACTION_MIX = _parse_schema(
    "token string, date_utc date, action_class string, addresses bigint, percent double"
)
DAILY_STATUS_COUNTS = _parse_schema(
    "token string, date_utc date, status_simple string, addresses bigint, signed_addresses bigint"
)

# Streaming output tables

FEED_CURSORS = _parse_schema(
    "token string, max_ingested_block bigint, min_ingested_block bigint, rows_seen bigint"
)
DAILY_FEED_COUNTS = _parse_schema(
    "token string, date_utc date, fetched bigint, transactions bigint, late bigint, batch_id bigint, month string"
)
LIVE_MONTHLY_METRICS = (
    _MONTHLY_TOTAL_FIELDS
    | _ACTIVE_ADDRESS_FIELDS
    | _NEW_ADDRESS_FIELDS
    | _parse_schema("batch_id bigint")
)
LIVE_WALLET_STATS = (
    _parse_schema("token string, address string")
    | _LIFETIME_STATS_FIELDS
    | _parse_schema("bucket string")
)
LIVE_LEDGER = LEDGER | _parse_schema("bucket string")
