"""DuckDB reference queries for the capture jobs, excluding output that depends on hashing or JSON formatting."""

from tallybook.plans.shared_sql import (
    CAPTURED_CHANGES_CTE,
    DELIVERIES_CTE,
    PARSED_MESSAGES_CTE,
    utc_day,
)

PUBLISHED_CHANGES = f"""
WITH {CAPTURED_CHANGES_CTE},
described AS (SELECT *, CASE WHEN op = 'd' THEN before_row ELSE after_row END AS line FROM captured)
SELECT 'r' AS op, id, account_id, tx_id, amount_cents, event_seq, balance_after FROM journal_lines
WHERE NOT EXISTS (SELECT 1 FROM captured WHERE op = 'c' AND row_id = id)
UNION ALL
SELECT op, row_id, line.account_id, line.tx_id, line.amount_cents, line.event_seq, line.balance_after FROM described
UNION ALL
SELECT NULL, NULL, line.account_id, NULL, NULL, NULL, NULL FROM described WHERE op = 'd'"""

CAPTURE_ABOVE_HIGH_WATER = """
SELECT 'c' AS op, id, account_id, tx_id, amount_cents, event_seq, balance_after, created_at
FROM journal_lines
WHERE coalesce(id > (SELECT max(id) FROM journal_lines WHERE tx_id IN (SELECT tx_id FROM tx_facts)), true)"""

ROUTE_ALLOWED_TABLES = """
SELECT log_pos, 'ledger_finance.' || db_name || '.' || table_name AS topic, op,
       CASE WHEN op = 'd' THEN before_row.account_id ELSE after_row.account_id END AS account_id
FROM binlog_changes
WHERE db_name = 'ledger_db' AND table_name IN ('ledger_transaction', 'ledger_account_running')
  AND op IN ('c', 'u', 'd')"""

ACCOUNT_POSITIONS = f"""
WITH {PARSED_MESSAGES_CTE}
SELECT partition_id, msg_offset,
       coalesce(after_image ->> 'account_id', before_image ->> 'account_id', key_account, '') AS account_id,
       row_number() OVER (PARTITION BY account_id ORDER BY msg_offset, partition_id) AS account_position
FROM opened"""

ARCHIVE_TOPIC_STREAM = f"""
SELECT {utc_day("msg_ts")} AS msg_day, partition_id, count(*) AS messages,
       count(*) FILTER (msg_value IS NULL) AS tombstones,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       sum(coalesce(octet_length(msg_value), 0))::BIGINT AS value_bytes
FROM change_messages GROUP BY ALL"""

COMPACT_TOPIC_FOR_REPLAY = f"""
WITH {DELIVERIES_CTE},
cutoff AS (SELECT TIMESTAMPTZ '2025-03-23 00:00:00+00' AS moment),
needed AS (
    SELECT partition_id, msg_offset,
           row_number() OVER (PARTITION BY account_id ORDER BY event_seq DESC, msg_offset, partition_id) = 1 AS newest,
           tx_id IN (SELECT tx_id FROM deliveries, cutoff WHERE msg_ts >= moment) AS repeated
    FROM firsts)
SELECT partition_id, msg_offset,
       CASE WHEN msg_ts >= moment THEN 'recent' WHEN newest THEN 'balance' WHEN repeated THEN 'original' END AS reason,
       value_bytes
FROM cutoff, opened LEFT JOIN needed USING (partition_id, msg_offset) WHERE reason IS NOT NULL"""
