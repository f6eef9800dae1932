"""Shared DuckDB SQL fragments for the reference queries, written for clarity and correctness over performance."""

IS_WELL_FORMED = """coalesce(regexp_full_match(block_number, '[0-9]{1,18}')
    AND regexp_full_match(epoch_s, '[0-9]{1,10}') AND regexp_full_match(value, '[0-9]{1,78}'), false)"""

IS_REGISTERED_TOKEN = "token IN (SELECT token FROM tokens)"

UTC_DATE = (
    "(DATE '1970-01-01' + CAST(floor(TRY_CAST(epoch_s AS BIGINT) / 86400) AS INTEGER))"
)
UTC_MONTH = f"strftime({UTC_DATE}, '%Y-%m')"

TRIM_WHITESPACE_PATTERN = r"'^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$'"
METHOD_NAME = f"regexp_replace(lower(split_part(coalesce(function_name, ''), '(', 1)), {TRIM_WHITESPACE_PATTERN}, '', 'g')"
IS_SUCCESSFUL_NON_APPROVAL = f"{METHOD_NAME} <> 'approve' AND is_error <> '1'"

# Transfers of registered tokens, with a debit and a credit journal entry for each.
JOURNAL_CTE = f"""
terms AS (
    SELECT token, power(10, coalesce(decimals, 18)) AS unit,
           CAST(supply || repeat('0', coalesce(decimals, 18)) AS HUGEINT) AS supply_raw,
           (supply_raw + 99999999) // 100000000 AS dust_bound,
           (supply_raw + 99999) // 100000 AS retail_bound,
           (supply_raw + 999) // 1000 AS holder_bound
    FROM tokens
), transfers AS (
    SELECT *, {UTC_DATE} AS date_utc, {UTC_MONTH} AS month, coalesce(CAST(amount_raw AS HUGEINT), 0) AS amount
    FROM token_transfers WHERE {IS_REGISTERED_TOKEN}
), entries AS (
    SELECT token, tx_hash, 'debit' AS side, from_addr AS address, date_utc, month, amount, -amount AS delta
    FROM transfers
    UNION ALL
    SELECT token, tx_hash, 'credit', to_addr, date_utc, month, amount, amount FROM transfers
)"""

# Date spine with one row per day from each token's first transfer to its last.
CALENDAR_CTE = """
calendar AS (
    SELECT token, CAST(unnest(generate_series(min(date_utc), max(date_utc), INTERVAL 1 DAY)) AS DATE) AS date_utc
    FROM transfers GROUP BY token
)"""

LEDGER_CTE = f"""{JOURNAL_CTE}, balances AS (
    SELECT token, address, date_utc, month, sum(delta) AS change,
           sum(sum(delta)) OVER (PARTITION BY token, address ORDER BY date_utc) AS held
    FROM entries GROUP BY token, address, date_utc, month
), ledger AS (
    SELECT *, change / unit AS daily_change, held / unit AS balance, CAST(held AS DECIMAL(38, 0)) AS balance_raw,
           CASE WHEN held < dust_bound THEN 'Dust' WHEN held < retail_bound THEN 'Retail'
                WHEN held < holder_bound THEN 'Holder' ELSE 'Whale' END AS wealth_class,
           CASE WHEN held < dust_bound THEN 'Out' ELSE 'In' END AS status_simple,
           CASE WHEN held_before = 0 THEN 'Just Joined' WHEN held > held_before THEN 'Accumulating'
                WHEN held < dust_bound THEN 'Completely Sold' WHEN held < held_before THEN 'Distributing'
                ELSE 'Holding' END AS action_class
    FROM (
        SELECT *, lag(held, 1, 0) OVER history AS held_before,
               lead(date_utc, 1, DATE '9999-12-31') OVER history AS next_date
        FROM balances WINDOW history AS (PARTITION BY token, address ORDER BY date_utc)
    ) JOIN terms USING (token)
), latest AS (
    SELECT * FROM ledger WHERE next_date = DATE '9999-12-31'
)"""
