"""DuckDB reference queries for the expected results of the wallet queries."""

from ledgerloom.queries.decoding_sql import MERGED_TRANSFERS
from ledgerloom.queries.shared_sql import CALENDAR_CTE, JOURNAL_CTE, LEDGER_CTE

LEDGER_ENTRIES = f"""
WITH {JOURNAL_CTE}
SELECT token, tx_hash, side, address, date_utc, CAST(delta AS DECIMAL(38, 0)) AS delta_raw FROM entries"""

DAILY_LEDGER = f"""
WITH {LEDGER_CTE}
SELECT token, address, date_utc, daily_change, balance, balance_raw, wealth_class, status_simple, action_class, month
FROM ledger"""

REFRESHED_BALANCES = f"""
WITH {LEDGER_CTE}, early AS (
    SELECT token, date_utc, unnest([from_addr, to_addr]) AS address, unnest([-amount, amount]) AS delta
    FROM transfers LEFT JOIN ingest_cursors USING (token)
    WHERE min_ingested_block IS NULL OR block_number >= min_ingested_block
), first_ledger AS (
    SELECT token, address, date_utc, sum(sum(delta)) OVER (PARTITION BY token, address ORDER BY date_utc) AS held
    FROM early GROUP BY token, address, date_utc
)
SELECT l.token, l.address, l.date_utc, balance_raw, CAST(f.held AS DECIMAL(38, 0)) AS old_balance_raw
FROM ledger l LEFT JOIN first_ledger f
    ON f.token = l.token AND f.date_utc = l.date_utc AND f.address IS NOT DISTINCT FROM l.address"""

CORRECTED_LEDGER_ROWS = f"""
WITH merged AS ({MERGED_TRANSFERS}), old_ledger AS ({DAILY_LEDGER}), new_ledger AS (
    WITH token_transfers AS (SELECT * EXCLUDE (month, origin) FROM merged) FROM ({DAILY_LEDGER})
)
SELECT coalesce(o.token, n.token) AS token, coalesce(o.address, n.address) AS address,
       coalesce(o.date_utc, n.date_utc) AS date_utc,
       CASE WHEN o.token IS NULL THEN 'added' WHEN n.token IS NULL THEN 'removed' ELSE 'restated' END AS change,
       o.balance_raw AS old_balance_raw, n.balance_raw, o.action_class AS old_action_class, n.action_class
FROM old_ledger o FULL JOIN new_ledger n
    ON o.token = n.token AND o.date_utc = n.date_utc AND o.address IS NOT DISTINCT FROM n.address
WHERE o.balance_raw IS DISTINCT FROM n.balance_raw OR o.action_class IS DISTINCT FROM n.action_class"""

_LIFETIME_STATS_CTE = f"""{JOURNAL_CTE}, lifetimes AS (
    SELECT token, address,
           count(*) FILTER (WHERE side = 'credit') AS in_tx_count,
           coalesce(sum(amount) FILTER (WHERE side = 'credit'), 0) / unit AS in_vol,
           min(date_utc) FILTER (WHERE side = 'credit') AS first_in_date,
           max(date_utc) FILTER (WHERE side = 'credit') AS last_in_date,
           count(*) FILTER (WHERE side = 'debit') AS out_tx_count,
           coalesce(sum(amount) FILTER (WHERE side = 'debit'), 0) / unit AS out_vol,
           min(date_utc) FILTER (WHERE side = 'debit') AS first_out_date,
           max(date_utc) FILTER (WHERE side = 'debit') AS last_out_date,
           count(*) AS total_tx_count, sum(amount) / unit AS total_volume,
           sum(delta) / unit AS current_balance_approx, abs(sum(delta)) / unit AS net_flow, sum(delta) AS held
    FROM entries JOIN terms USING (token) GROUP BY token, address, unit
)"""

LIFETIME_STATS = f"WITH {_LIFETIME_STATS_CTE} SELECT * EXCLUDE (held), 'unknown' AS entity_type FROM lifetimes"

_HOLDER_RANK = "CAST(row_number() OVER (PARTITION BY token ORDER BY held DESC, address NULLS LAST) AS INTEGER) AS place"

TOP_HOLDERS = f"WITH {_LIFETIME_STATS_CTE} SELECT token, {_HOLDER_RANK}, * EXCLUDE (token, held) FROM lifetimes QUALIFY place <= 50"

LATEST_WALLET_STATE = f"""
WITH {LEDGER_CTE}
SELECT token, address, date_utc, daily_change, balance, wealth_class, status_simple, action_class FROM latest"""

HOLDER_KPIS = f"""
WITH {LEDGER_CTE}
SELECT token, count(*) AS total_addresses, count(*) FILTER (WHERE wealth_class = 'Whale') AS whales,
       count(*) FILTER (WHERE wealth_class = 'Retail') AS retail, count(*) FILTER (WHERE wealth_class = 'Dust') AS dust
FROM latest GROUP BY token"""

_TOP_PEAKS_CTE = f"""{LEDGER_CTE}, peaks AS (
    SELECT * FROM ledger QUALIFY row_number() OVER (PARTITION BY token, address ORDER BY held DESC, date_utc) = 1
), top_peaks AS (
    SELECT token, {_HOLDER_RANK}, address, balance AS peak_balance, date_utc AS peak_date FROM peaks QUALIFY place <= 30
)"""

TOP_PEAK_BALANCES = f"WITH {_TOP_PEAKS_CTE} SELECT * FROM top_peaks"

TOP_BALANCE_HISTORIES = f"""
WITH {_TOP_PEAKS_CTE}
SELECT token, address, date_utc, balance
FROM ledger l SEMI JOIN top_peaks p ON p.token = l.token AND p.address IS NOT DISTINCT FROM l.address"""


def _build_daily_mix_query(class_col: str) -> str:
    return f"""
WITH {LEDGER_CTE}
SELECT token, date_utc, {class_col}, count(*) AS addresses,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY token, date_utc) AS percent
FROM ledger GROUP BY 1, 2, 3"""


DAILY_WEALTH_MIX = _build_daily_mix_query("wealth_class")

DAILY_ACTION_MIX = _build_daily_mix_query("action_class")

DAILY_STATUS_COUNTS = f"""
WITH {LEDGER_CTE}
SELECT token, date_utc, status_simple, count(*) AS addresses,
       if(status_simple = 'Out', -count(*), count(*)) AS signed_addresses
FROM ledger GROUP BY 1, 2, 3"""

_FORWARD_FILLED_CTE = f"""{LEDGER_CTE}, {CALENDAR_CTE}, carried AS (
    SELECT c.date_utc AS day, l.*
    FROM calendar c JOIN ledger l ON l.token = c.token AND l.date_utc <= c.date_utc AND c.date_utc < l.next_date
)"""

DAILY_HOLDER_CENSUS = f"""
WITH {_FORWARD_FILLED_CTE}
SELECT token, day AS date_utc, count(*) FILTER (WHERE wealth_class = 'Dust') AS dust,
       count(*) FILTER (WHERE wealth_class = 'Retail') AS retail,
       count(*) FILTER (WHERE wealth_class = 'Holder') AS holders,
       count(*) FILTER (WHERE wealth_class = 'Whale') AS whales, count(*) AS total_addresses
FROM carried GROUP BY token, day"""

_MONTH_END_BALANCES_CTE = f"""{LEDGER_CTE}, {CALENDAR_CTE}, month_ends AS (
    SELECT l.token, strftime(day, '%Y-%m') AS month, address, balance, balance_raw, date_utc AS last_active_date, held
    FROM (SELECT DISTINCT token, last_day(date_utc) AS day FROM calendar) c
    JOIN ledger l ON l.token = c.token AND l.date_utc <= day AND day < l.next_date
    WHERE held <> 0
)"""

MONTH_END_BALANCES = (
    f"WITH {_MONTH_END_BALANCES_CTE} SELECT * EXCLUDE (held) FROM month_ends"
)

HOLDER_CONCENTRATION = f"""
WITH {_MONTH_END_BALANCES_CTE}, ranked AS (
    SELECT token, month, held, row_number() OVER richest AS place, sum(held) OVER richest AS together,
           held - lead(held, 1, held) OVER richest AS step,
           count(*) OVER (PARTITION BY token, month) AS n, sum(held) OVER (PARTITION BY token, month) AS total
    FROM month_ends WHERE held > 0 WINDOW richest AS (PARTITION BY token, month ORDER BY held DESC, address)
)
SELECT token, month, n AS holders, sum(held) FILTER (WHERE place <= 10) / total AS top10_share,
       min(place) FILTER (WHERE together > total - together) AS majority_holders,
       sum(CAST(step AS DOUBLE) * place * (n - place)) / n / total AS gini
FROM ranked GROUP BY token, month, n, total"""

_OPENING_CLASSES_CTE = f"""{LEDGER_CTE}, openings AS (
    SELECT *, lag(wealth_class, 1, 'New') OVER (PARTITION BY token, address ORDER BY date_utc) AS opening FROM ledger
)"""

WEALTH_CLASS_TRANSITIONS = f"""
WITH {_OPENING_CLASSES_CTE}
SELECT token, month, opening AS from_class, wealth_class AS to_class, count(*) AS transitions,
       count(DISTINCT [address]) AS addresses
FROM openings GROUP BY ALL"""

CLASS_FLOWS = f"""
WITH {_OPENING_CLASSES_CTE}
SELECT t.token, t.month, s.opening AS from_class, r.opening AS to_class, count(*) AS tx_count,
       sum(amount) / max(s.unit) AS volume
FROM transfers t
JOIN openings s ON s.token = t.token AND s.date_utc = t.date_utc AND s.address IS NOT DISTINCT FROM from_addr
JOIN openings r ON r.token = t.token AND r.date_utc = t.date_utc AND r.address IS NOT DISTINCT FROM to_addr
GROUP BY ALL"""

HOLDING_SPELLS = f"""
WITH {_OPENING_CLASSES_CTE}, dated AS (
    SELECT *, max(date_utc) FILTER (WHERE status_simple = 'In' AND opening IN ('New', 'Dust'))
                  OVER (PARTITION BY token, address ORDER BY date_utc) AS start_date,
           min(date_utc) FILTER (WHERE status_simple = 'Out')
                  OVER (PARTITION BY token, address ORDER BY date_utc DESC) AS end_date
    FROM openings
)
SELECT token, address, start_date, end_date, CAST(end_date - start_date AS INTEGER) AS days,
       max(balance) AS peak_balance
FROM dated WHERE status_simple = 'In' GROUP BY ALL"""

HOLDER_OVERLAP = f"""
WITH {LEDGER_CTE}, holdings AS (
    SELECT token, address, count(*) OVER (PARTITION BY token) AS n
    FROM latest WHERE address IS NOT NULL AND held >= dust_bound
)
SELECT a.token AS token_a, b.token AS token_b, a.n AS holders_a, b.n AS holders_b, count(*) AS shared_holders,
       count(*) / (a.n + b.n - count(*)) AS jaccard
FROM holdings a JOIN holdings b ON a.address = b.address AND a.token < b.token GROUP BY 1, 2, 3, 4"""

NEGATIVE_BALANCES = f"""
WITH {LEDGER_CTE}
SELECT token, address, min(date_utc) FILTER (WHERE held < 0) AS first_negative_date, min(balance) AS lowest_balance,
       first(date_utc ORDER BY held, date_utc) AS lowest_date, arg_max(balance, date_utc) AS final_balance
FROM ledger GROUP BY token, address HAVING min(held) < 0"""

WALLET_COUNTERPARTIES = f"""
WITH {JOURNAL_CTE}, dealings AS (
    SELECT token, from_addr AS address, nullif(to_addr, from_addr) AS other, true AS sent FROM transfers
    UNION ALL
    SELECT token, to_addr, nullif(from_addr, to_addr), false FROM transfers WHERE to_addr IS NOT NULL
)
SELECT token, address, count(DISTINCT other) FILTER (WHERE sent) AS sent_to,
       count(DISTINCT other) FILTER (WHERE NOT sent) AS received_from,
       sent_to + received_from - count(DISTINCT other) AS mutual, count(DISTINCT other) AS counterparties
FROM dealings GROUP BY token, address"""

ROUND_TRIPS = f"""
WITH {JOURNAL_CTE}, moves AS (
    SELECT DISTINCT token, tx_hash, epoch_s, from_addr, to_addr, amount_raw FROM transfers
    WHERE amount_raw > 0 AND to_addr <> from_addr
)
SELECT m.*, back.tx_hash AS return_hash, back.epoch_s - m.epoch_s AS seconds_later
FROM moves m JOIN moves back
    ON back.token = m.token AND back.amount_raw = m.amount_raw AND back.from_addr = m.to_addr
    AND back.to_addr = m.from_addr AND back.epoch_s - m.epoch_s BETWEEN 1 AND 86400
QUALIFY row_number() OVER (PARTITION BY m.token, m.tx_hash, m.epoch_s, m.from_addr, m.to_addr, m.amount_raw
                           ORDER BY back.epoch_s, back.tx_hash) = 1"""
