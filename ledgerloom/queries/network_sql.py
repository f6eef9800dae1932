"""DuckDB reference SQL for the network queries."""

from ledgerloom.queries.shared_sql import JOURNAL_CTE, LEDGER_CTE

_GRAPH_CTE = """
moves AS (
    SELECT * FROM transfers WHERE amount_raw > 0 AND to_addr <> from_addr
), links AS (
    SELECT token, from_addr, to_addr, sum(CAST(amount AS DOUBLE)) AS volume FROM moves GROUP BY ALL
), nodes AS (
    SELECT token, from_addr AS address FROM links UNION SELECT token, to_addr FROM links
)"""

TRANSFER_COMPONENTS = f"""
WITH RECURSIVE {JOURNAL_CTE}, {_GRAPH_CTE}, neighbours AS (
    SELECT token, from_addr AS address, to_addr AS other FROM links UNION SELECT token, to_addr, from_addr FROM links
), reached AS (
    SELECT token, address, address AS origin FROM neighbours GROUP BY token, address HAVING address < min(other)
    UNION
    SELECT token, other, origin FROM reached JOIN neighbours USING (token, address) WHERE origin < other
)
SELECT token, address, min(origin) AS component, count(*) OVER (PARTITION BY token, min(origin)) AS component_size
FROM reached GROUP BY token, address"""

WALLET_INFLUENCE = f"""
WITH RECURSIVE {JOURNAL_CTE}, {_GRAPH_CTE}, members AS (
    SELECT *, count(*) OVER (PARTITION BY token) AS n FROM nodes
), shares AS (
    SELECT token, from_addr AS address, to_addr, volume / sum(volume) OVER (PARTITION BY token, from_addr) AS share
    FROM links
), scores AS (
    SELECT 0 AS step, token, address, 1 / n AS score FROM members
    UNION ALL (
        WITH flows AS (
            SELECT step, token, to_addr, sum(score * coalesce(share, 1)) AS flow
            FROM scores LEFT JOIN shares USING (token, address) WHERE step < 20 GROUP BY ALL
        ), unsent AS (
            SELECT step, token, coalesce(sum(flow) FILTER (WHERE to_addr IS NULL), 0) AS spread FROM flows GROUP BY ALL
        )
        SELECT u.step + 1, m.token, address, 0.15 / n + 0.85 * (coalesce(flow, 0) + spread / n)
        FROM members m JOIN unsent u USING (token) LEFT JOIN flows f ON f.token = m.token AND f.to_addr = address
    )
)
SELECT token, address, score FROM scores WHERE step = 20"""

FUNDING_ROOTS = f"""
WITH RECURSIVE {JOURNAL_CTE}, {_GRAPH_CTE}, first_receipts AS (
    SELECT * FROM moves
    QUALIFY row_number() OVER (PARTITION BY token, to_addr ORDER BY block_number, tx_hash, from_addr) = 1
), funded AS (
    SELECT token, to_addr AS address, from_addr AS funder FROM first_receipts r
    WHERE NOT EXISTS (
        FROM moves m WHERE m.token = r.token AND m.from_addr = r.to_addr AND m.block_number <= r.block_number)
), traced AS (
    SELECT token, address, CAST(NULL AS VARCHAR) AS funder, address AS root, 0 AS depth
    FROM nodes ANTI JOIN funded USING (token, address)
    UNION ALL
    SELECT f.token, f.address, f.funder, root, depth + 1
    FROM traced t JOIN funded f ON f.token = t.token AND f.funder = t.address
)
SELECT * FROM traced"""

WHALE_DISTANCE = f"""
WITH RECURSIVE {LEDGER_CTE}, {_GRAPH_CTE}, reached(token, address, hops, nearest_whale) USING KEY (token, address) AS (
    SELECT token, address, 0, address FROM latest WHERE held >= holder_bound AND address IS NOT NULL
    UNION ALL
    SELECT r.token, to_addr, min(r.hops) + 1, min(r.nearest_whale)
    FROM reached r JOIN links l ON l.token = r.token AND from_addr = r.address
    ANTI JOIN recurring.reached seen ON seen.token = l.token AND seen.address = to_addr
    GROUP BY r.token, to_addr
)
SELECT * FROM reached"""
