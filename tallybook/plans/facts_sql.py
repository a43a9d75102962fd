"""DuckDB reference queries for the fact table jobs."""

from tallybook.plans.shared_sql import CREDITS_AND_DEBITS, utc_day

DEDUPLICATE_FACTS = """
SELECT source, tx_id, account_id, amount_cents, event_seq, balance_after, ingested_at,
       count(*) OVER (PARTITION BY tx_id) AS copies, count(DISTINCT source) OVER (PARTITION BY tx_id) AS paths
FROM tx_facts WHERE tx_id <> '' AND account_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY tx_id ORDER BY ingested_at, source, account_id, event_seq, amount_cents, balance_after) = 1"""

BACKFILL_MISSING_FACTS = """
SELECT 'backfill' AS source, tx_id, account_id, amount_cents, event_seq, balance_after,
       CASE WHEN tx_id IN (SELECT tx_id FROM tx_facts) THEN 'damaged' ELSE 'missing' END AS reason
FROM journal_lines ANTI JOIN tx_facts USING (tx_id, account_id, amount_cents, event_seq, balance_after)"""

LATEST_FACTS = """
SELECT source, tx_id, account_id, amount_cents, event_seq, balance_after
FROM tx_facts ORDER BY ingested_at DESC, 1, 2, 3, 4, 5, 6 LIMIT 5"""

FACT_VOLUME_ROLLUP = f"""
WITH timed AS (
    SELECT *, {utc_day("ingested_at")} AS ingest_day, hour(ingested_at AT TIME ZONE 'UTC')::INT AS ingest_hour
    FROM tx_facts)
SELECT CASE WHEN source IS NULL THEN 'total' WHEN ingest_day IS NULL THEN 'path'
            WHEN ingest_hour IS NULL THEN 'day' ELSE 'hour' END AS grain,
       source, ingest_day, ingest_hour, count(*) AS facts,
       count(DISTINCT nullif(tx_id, '')) AS transactions, count(DISTINCT nullif(account_id, '')) AS accounts,
       {CREDITS_AND_DEBITS}
FROM timed GROUP BY ROLLUP (source, ingest_day, ingest_hour) HAVING count(*) > 0"""

ACCOUNT_ACTIVITY_SUMMARY = f"""
SELECT account_id, count(*) AS transactions, {CREDITS_AND_DEBITS},
       max(event_seq) AS last_event_seq,
       first(balance_after ORDER BY event_seq DESC, ingested_at, tx_id) AS balance_cents,
       (balance_cents - sum(amount_cents))::BIGINT AS unexplained_cents
FROM ({DEDUPLICATE_FACTS}) GROUP BY account_id"""

TOP_ACCOUNTS_DAILY = f"""
WITH turnover AS (
    SELECT {utc_day("ingested_at")} AS ingest_day, account_id,
           sum(abs(amount_cents))::BIGINT AS turnover_cents, count(*) AS transactions
    FROM ({DEDUPLICATE_FACTS}) GROUP BY ALL)
SELECT ingest_day, (row_number() OVER (PARTITION BY ingest_day ORDER BY turnover_cents DESC, account_id))::INT AS place,
       account_id, turnover_cents, transactions
FROM turnover QUALIFY place <= 10"""

INGEST_LATENCY_DAILY = f"""
WITH latencies AS (
    SELECT source, id, {utc_day("created_at")} AS posting_day,
           min(epoch_us(ingested_at) // 1000 - epoch_us(created_at) // 1000) AS ms
    FROM tx_facts JOIN journal_lines USING (tx_id) GROUP BY ALL),
days AS (SELECT source, posting_day, count(*) AS lines, list(ms ORDER BY ms) AS sorted FROM latencies GROUP BY ALL)
SELECT source, posting_day, lines, sorted[(lines * 50 + 99) // 100] AS p50_ms,
       sorted[(lines * 99 + 99) // 100] AS p99_ms, sorted[lines] AS max_ms
FROM days"""

FACT_STALENESS_DAILY = f"""
WITH reached AS (
    SELECT DISTINCT account_id, created_at, max(event_seq) OVER (PARTITION BY account_id ORDER BY created_at) AS seq
    FROM journal_lines),
lags AS (
    SELECT source, ingested_at, greatest(coalesce(seq - event_seq, 0), 0) AS behind
    FROM tx_facts f ASOF LEFT JOIN reached r ON f.account_id = r.account_id AND f.ingested_at >= r.created_at
    WHERE event_seq >= 1)
SELECT source, {utc_day("ingested_at")} AS ingest_day, count(*) AS facts,
       count(*) FILTER (behind > 0) AS outdated_facts, max(behind) AS max_lag
FROM lags GROUP BY ALL"""

ACCOUNT_FACT_RANGE = "SELECT * FROM tx_facts WHERE account_id = 'house-clearing' AND event_seq BETWEEN 20 AND 400"
