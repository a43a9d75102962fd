"""DuckDB reference queries that compute exact results for validating the approximate jobs."""

from tallybook.plans.shared_sql import DELIVERIES_CTE, utc_day

DAILY_DISTINCT_COUNTS = f"""
SELECT source, {utc_day("ingested_at")} AS ingest_day, count(*) AS facts,
       count(DISTINCT nullif(account_id, '')) AS accounts, count(DISTINCT nullif(tx_id, '')) AS transactions
FROM tx_facts GROUP BY ALL"""

DAILY_ACTIVE_ACCOUNTS = f"""
SELECT {utc_day("ingested_at")} AS ingest_day, list(DISTINCT account_id) AS accounts
FROM tx_facts WHERE account_id <> '' GROUP BY ALL"""

FACTS_PER_ACCOUNT = "SELECT account_id, count(*) AS facts FROM tx_facts WHERE account_id <> '' GROUP BY ALL"

DAILY_SORTED_SIZES = f"""
SELECT {utc_day("created_at")} AS posting_day, if(amount_cents > 0, 'credit', 'debit') AS side,
       list_sort(list(abs(amount_cents))) AS sizes
FROM journal_lines WHERE amount_cents <> 0 GROUP BY ALL"""

PROCESSED_FLAGS = f"""
WITH {DELIVERIES_CTE}
SELECT tx_id, tx_id IN (SELECT tx_id FROM processed_ids) AS processed FROM firsts"""
