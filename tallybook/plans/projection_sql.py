"""DuckDB reference queries for the projection jobs."""

from tallybook.plans.shared_sql import (
    APPLIED_EVENTS_CTE,
    DELIVERIES_CTE,
    LAST_LINES_CTE,
    json_object,
    unread_predicate,
)

_UNPROCESSED_CTE = f"""{DELIVERIES_CTE},
fresh AS (
    SELECT *, count(*) OVER (PARTITION BY tx_id) AS deliveries
    FROM deliveries m
    WHERE {unread_predicate("projection")} AND tx_id NOT IN (SELECT tx_id FROM processed_ids)
    QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY msg_offset, partition_id) = 1)"""

_LATEST_EVENT_RANK = "row_number() OVER (PARTITION BY account_id ORDER BY event_seq DESC, msg_offset, partition_id)"

CURRENT_BALANCES = f"""
WITH {DELIVERIES_CTE}
SELECT account_id, balance_after AS balance_cents, event_seq AS last_event_seq, tx_id AS last_tx_id
FROM firsts QUALIFY {_LATEST_EVENT_RANK} = 1"""

REPLAY_REBUILD_PROJECTION = CURRENT_BALANCES

MERGE_PROJECTION_BATCH = f"""
WITH {_UNPROCESSED_CTE},
candidates AS (SELECT * FROM fresh QUALIFY {_LATEST_EVENT_RANK} = 1)
SELECT account_id,
       CASE WHEN p.last_event_seq IS NULL THEN 'inserted'
            WHEN event_seq > p.last_event_seq THEN 'updated' ELSE 'stale' END AS merge_action,
       p.last_event_seq AS old_seq,
       CASE WHEN merge_action = 'stale' THEN p.balance_cents ELSE balance_after END AS balance_cents,
       CASE WHEN merge_action = 'stale' THEN p.last_event_seq ELSE event_seq END AS last_event_seq,
       CASE WHEN merge_action = 'stale' THEN p.last_tx_id ELSE tx_id END AS last_tx_id
FROM candidates LEFT JOIN account_projection p USING (account_id)"""

PROJECT_BALANCES_STREAM = f"""
WITH merged AS ({MERGE_PROJECTION_BATCH})
SELECT account_id, balance_cents, last_event_seq, last_tx_id FROM merged
UNION ALL
SELECT account_id, balance_cents, last_event_seq, last_tx_id
FROM account_projection ANTI JOIN merged USING (account_id)"""

DRAIN_BACKLOG_ROUNDS = f"""
WITH {DELIVERIES_CTE},
shares AS (
    SELECT partition_id, msg_offset,
           8 * (row_number() OVER (PARTITION BY partition_id ORDER BY msg_offset) - 1)
               // count(*) OVER (PARTITION BY partition_id) + 1 AS part
    FROM change_messages),
sequenced AS (
    SELECT *, row_number() OVER (ORDER BY part, msg_offset, partition_id) AS arrival
    FROM deliveries JOIN shares USING (partition_id, msg_offset)),
flagged AS (SELECT *, arrival > min(arrival) OVER (PARTITION BY tx_id) AS repeated FROM sequenced),
judged AS MATERIALIZED (
    SELECT *, CASE WHEN repeated THEN 'duplicate'
                   WHEN event_seq <= max(event_seq) FILTER (NOT repeated) OVER (
                       PARTITION BY account_id ORDER BY arrival
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 'stale'
                   ELSE 'applied' END AS outcome
    FROM flagged)
SELECT n::INT AS round_no,
       (SELECT count(*) FROM shares WHERE part = n) AS messages,
       (SELECT count(*) FROM judged WHERE part = n AND outcome = 'applied') AS applied,
       (SELECT count(*) FROM judged WHERE part = n AND outcome = 'stale') AS stale,
       (SELECT count(*) FROM judged WHERE part = n AND outcome = 'duplicate') AS duplicates,
       (SELECT count(DISTINCT account_id) FROM judged WHERE part <= n AND outcome = 'applied') AS accounts,
       (SELECT coalesce(sum(balance), 0)::BIGINT FROM (
            SELECT arg_max(balance_after, arrival) AS balance FROM judged
            WHERE part <= n AND outcome = 'applied' GROUP BY account_id)) AS total_cents
FROM range(1, 9) parts(n)"""

REPAIR_PROJECTION = f"""
WITH {LAST_LINES_CTE}
SELECT account_id,
       CASE WHEN updated_at IS NULL THEN 'inserted' WHEN id IS NULL THEN 'deleted' ELSE 'updated' END AS merge_action,
       balance_after AS balance_cents, event_seq AS last_event_seq, tx_id AS last_tx_id
FROM last_lines FULL JOIN account_projection p USING (account_id)
WHERE balance_after IS DISTINCT FROM p.balance_cents OR event_seq IS DISTINCT FROM p.last_event_seq
   OR tx_id IS DISTINCT FROM p.last_tx_id"""

RECORD_PROCESSED_IDS = f"WITH {_UNPROCESSED_CTE} SELECT tx_id, partition_id, msg_offset, account_id, deliveries FROM fresh"

PRUNE_PROCESSED_IDS = """
WITH covered AS (
    SELECT tx_id FROM journal_lines JOIN account_projection USING (account_id) WHERE last_event_seq >= event_seq),
judged AS (
    SELECT tx_id, applied_at,
           CASE WHEN applied_at >= (SELECT max(applied_at) FROM processed_ids) - INTERVAL 168 HOURS THEN 'recent'
                WHEN tx_id NOT IN (SELECT tx_id FROM journal_lines) THEN 'unknown_line'
                WHEN tx_id NOT IN (SELECT tx_id FROM covered) THEN 'not_covered' END AS reason
    FROM processed_ids)
SELECT * FROM judged WHERE reason IS NOT NULL"""

DELIVERY_OUTCOMES = f"""
WITH {DELIVERIES_CTE},
flagged AS (
    SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY msg_offset, partition_id) > 1 AS repeated FROM deliveries)
SELECT partition_id, msg_offset, tx_id, account_id, event_seq,
       max(event_seq) FILTER (NOT repeated) OVER (
           PARTITION BY account_id ORDER BY msg_offset, partition_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_seq,
       CASE WHEN repeated THEN 'duplicate' WHEN event_seq <= previous_seq THEN 'stale' ELSE 'applied' END AS outcome
FROM flagged"""

BALANCE_VERSION_HISTORY = f"""
WITH {APPLIED_EVENTS_CTE}
SELECT account_id, event_seq, tx_id, balance_after AS balance_cents, msg_ts AS valid_from,
       lead(msg_ts) OVER (PARTITION BY account_id ORDER BY event_seq) AS valid_to
FROM applied"""

ACCOUNT_LOOKUP = """
SELECT account_id, balance_cents, last_event_seq, last_tx_id, updated_at
FROM account_projection WHERE account_id = 'house-clearing'"""

BULK_ACCOUNT_LOOKUP = f"""
WITH named AS (SELECT request_id, ({json_object("body")}) ->> 'accountId' AS account_id FROM posting_requests),
accounts AS (SELECT account_id, count(DISTINCT request_id) AS requests FROM named WHERE account_id <> '' GROUP BY 1)
SELECT account_id, requests, updated_at IS NOT NULL AS found, balance_cents, last_event_seq, last_tx_id, updated_at
FROM accounts LEFT JOIN account_projection USING (account_id)"""
