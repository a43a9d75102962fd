"""DuckDB reference queries for the streaming dashboards and alerts."""

from tallybook.plans.shared_sql import (
    APPLIED_EVENTS_CTE,
    CREDITS_AND_DEBITS,
    DELIVERIES_CTE,
)

STREAM_HOURLY_VOLUME = f"""
WITH {DELIVERIES_CTE}
SELECT to_timestamp(epoch_us(coalesce(TRY_CAST(created_text AS TIMESTAMPTZ), msg_ts)) // 3600000000 * 3600)
           AS hour_start,
       count(*) AS postings, {CREDITS_AND_DEBITS}
FROM firsts GROUP BY 1"""

STREAM_SLIDING_ACCOUNT_ACTIVITY = """
WITH spread AS (SELECT *, epoch_us(created_at) // 21600000000 - unnest([0, 1, 2, 3]) AS slide FROM journal_lines)
SELECT account_id, to_timestamp(slide * 21600) AS window_start, count(*) AS lines,
       sum(greatest(-amount_cents, 0))::BIGINT AS debit_cents, min(balance_after) AS lowest_cents
FROM spread GROUP BY ALL"""

STREAM_RESEQUENCE_EVENTS = f"""
WITH {DELIVERIES_CTE},
counted AS (
    SELECT * FROM deliveries WHERE event_seq >= 1
    QUALIFY row_number() OVER (PARTITION BY account_id, event_seq ORDER BY msg_offset, partition_id) = 1),
judged AS (
    SELECT *, event_seq = row_number() OVER (PARTITION BY account_id ORDER BY event_seq) AS released FROM counted)
SELECT account_id, count(*) FILTER (released) AS released_seq,
       arg_max(balance_after, event_seq) FILTER (released) AS balance_cents, count(*) FILTER (NOT released) AS waiting
FROM judged GROUP BY account_id"""

STREAM_OVERDRAFT_ALERTS = f"""
WITH {APPLIED_EVENTS_CTE}
SELECT account_id, event_seq, tx_id,
       coalesce(lag(balance_after) OVER (PARTITION BY account_id ORDER BY event_seq), 0) AS previous_cents,
       balance_after AS balance_cents, CASE WHEN balance_after < 0 THEN 'overdrawn' ELSE 'recovered' END AS alert
FROM applied QUALIFY (previous_cents < 0) <> (balance_after < 0)"""

STREAM_DELIVERY_DEADLINE = f"""
WITH {DELIVERIES_CTE}
SELECT id, tx_id, account_id, created_at FROM journal_lines j
WHERE NOT EXISTS (
    SELECT 1 FROM deliveries d
    WHERE d.tx_id = j.tx_id AND abs(epoch_us(d.msg_ts) - epoch_us(j.created_at)) <= 300000000)"""
