"""DuckDB reference queries for the audit jobs."""

from tallybook.plans.shared_sql import CAPTURED_CHANGES_CTE, LAST_LINES_CTE

AUDIT_JOURNAL_CHAIN = """
WITH expected AS (
    SELECT id, account_id, event_seq, coalesce(lag(event_seq) OVER account, 0) + 1 AS expected_seq, balance_after,
           coalesce(lag(balance_after) OVER account, 0) + amount_cents AS expected_balance
    FROM journal_lines WINDOW account AS (PARTITION BY account_id ORDER BY event_seq, id))
SELECT *, CASE WHEN event_seq = expected_seq THEN 'balance'
               WHEN balance_after = expected_balance THEN 'sequence' ELSE 'both' END AS problem
FROM expected WHERE event_seq <> expected_seq OR balance_after <> expected_balance"""

AUDIT_ACCOUNT_SPELLINGS = """
WITH counted AS (SELECT account_id, count(*) AS lines FROM journal_lines GROUP BY account_id)
SELECT account_id, first_value(account_id) OVER (alike ORDER BY lines DESC, account_id) AS main_account_id,
       lines, count(*) OVER alike AS spellings
FROM counted WINDOW alike AS (PARTITION BY lower(strip_accents(rtrim(account_id, ' ')))) QUALIFY spellings > 1"""

AUDIT_COMMIT_PAIRS = """
WITH lines AS (
    SELECT log_pos, commit_id, after_row.account_id, after_row.event_seq, after_row.balance_after AS balance_cents
    FROM binlog_changes WHERE db_name = 'ledger_db' AND table_name = 'ledger_transaction' AND op = 'c'),
states AS (
    SELECT log_pos, commit_id, after_row.account_id, after_row.next_seq AS event_seq, after_row.balance_cents
    FROM binlog_changes WHERE db_name = 'ledger_db' AND table_name = 'ledger_account_running' AND op = 'u')
SELECT *, 'line_without_state' AS problem
FROM lines ANTI JOIN states USING (commit_id, account_id, event_seq, balance_cents)
UNION ALL
SELECT *, 'state_without_line' FROM states ANTI JOIN lines USING (commit_id, account_id, event_seq, balance_cents)"""

AUDIT_JOURNAL_EDITS = f"""
WITH {CAPTURED_CHANGES_CTE},
edits AS (
    SELECT log_pos, committed_at, op, before_row.tx_id, before_row.amount_cents AS old_amount,
           CASE WHEN op = 'u' THEN after_row.amount_cents END AS new_amount
    FROM captured WHERE op <> 'c')
SELECT *, (SELECT count(*) FROM tx_facts f WHERE f.tx_id = e.tx_id AND f.amount_cents IS DISTINCT FROM e.new_amount)
              AS outdated_facts
FROM edits e"""

AUDIT_FACT_SEQUENCE_GAPS = """
SELECT source, account_id,
       coalesce(lag(event_seq) OVER (PARTITION BY source, account_id ORDER BY event_seq), 0) + 1 AS first_missing,
       event_seq - 1 AS last_missing, event_seq - first_missing AS missing
FROM tx_facts WHERE account_id <> '' AND event_seq >= 1 QUALIFY missing > 0"""

AUDIT_TX_ID_CONFLICTS = """
SELECT tx_id, count(*) AS copies, count(DISTINCT (account_id, amount_cents, event_seq, balance_after)) AS versions,
       count(DISTINCT account_id) AS accounts, min(amount_cents) AS lowest_amount, max(amount_cents) AS highest_amount,
       count(DISTINCT (source, account_id, amount_cents, event_seq, balance_after)) > count(DISTINCT source)
           AS within_one_path
FROM tx_facts WHERE tx_id <> '' GROUP BY tx_id HAVING versions > 1"""

FIND_DOUBLE_POSTS = """
WITH paired AS (
    SELECT *, lag(id) OVER alike AS previous_id, epoch_us(created_at) - lag(epoch_us(created_at)) OVER alike AS gap
    FROM journal_lines WHERE amount_cents <> 0
    WINDOW alike AS (PARTITION BY account_id, amount_cents ORDER BY created_at, id))
SELECT id, account_id, amount_cents, previous_id, gap // 1000 AS gap_ms FROM paired WHERE gap <= 60000000"""

RECONCILE_RUNNING_STATE = f"""
WITH {LAST_LINES_CTE}
SELECT account_id,
       CASE WHEN next_seq IS NULL THEN 'no_state'
            WHEN id IS NULL AND (next_seq <> 0 OR balance_cents <> 0) THEN 'no_lines'
            WHEN next_seq < event_seq THEN 'state_behind'
            WHEN next_seq > event_seq THEN 'state_ahead'
            WHEN balance_cents <> balance_after THEN 'balance_differs' END AS problem,
       event_seq AS journal_seq, balance_after AS journal_balance, next_seq, balance_cents
FROM last_lines FULL JOIN account_running USING (account_id) WHERE problem IS NOT NULL"""

RECONCILE_PROJECTION = """
WITH compared AS (
    SELECT account_id, next_seq, last_event_seq, coalesce(next_seq, 0) - coalesce(last_event_seq, 0) AS seq_lag,
           coalesce(r.balance_cents, 0) - coalesce(p.balance_cents, 0) AS balance_gap
    FROM account_projection p FULL JOIN account_running r USING (account_id))
SELECT account_id,
       CASE WHEN last_event_seq IS NULL THEN 'not_projected' WHEN next_seq IS NULL THEN 'no_state'
            WHEN seq_lag > 0 THEN 'behind' WHEN seq_lag < 0 THEN 'ahead'
            WHEN balance_gap <> 0 THEN 'diverged' ELSE 'in_sync' END AS status,
       seq_lag, balance_gap
FROM compared"""

RECONCILE_FACTS_WITH_JOURNAL = """
WITH held AS (
    SELECT source, tx_id, count(*) AS copies, j.id AS line_id,
           bool_or(f.account_id <> j.account_id OR f.amount_cents <> j.amount_cents
                   OR f.event_seq <> j.event_seq OR f.balance_after <> j.balance_after) AS altered
    FROM tx_facts f LEFT JOIN journal_lines j USING (tx_id) GROUP BY source, tx_id, j.id),
reached AS (SELECT source, account_id, max(event_seq) AS seq FROM tx_facts GROUP BY ALL)
SELECT source, tx_id,
       CASE WHEN line_id IS NULL THEN 'unknown' WHEN altered THEN 'altered' ELSE 'repeated' END AS problem,
       copies, line_id
FROM held WHERE line_id IS NULL OR altered OR copies > 1
UNION ALL
SELECT source, tx_id, 'lost', 0, id
FROM journal_lines JOIN reached USING (account_id) ANTI JOIN held USING (source, tx_id) WHERE event_seq < seq"""

COMPARE_INGEST_PATHS = """
WITH held AS MATERIALIZED (
    SELECT source, tx_id, list_sort(list(DISTINCT (account_id, amount_cents, event_seq, balance_after))) AS contents
    FROM tx_facts WHERE tx_id <> '' GROUP BY ALL),
sizes AS (SELECT source, count(*) AS ids FROM held GROUP BY source),
shared AS (
    SELECT a.source AS source_a, b.source AS source_b, count(*) AS ids,
           count(*) FILTER (a.contents <> b.contents) AS unequal
    FROM held a JOIN held b USING (tx_id) GROUP BY ALL)
SELECT a.source AS source_a, b.source AS source_b, coalesce(s.ids, 0) AS in_both,
       a.ids - in_both AS only_a, b.ids - in_both AS only_b, coalesce(unequal, 0) AS differing
FROM sizes a JOIN sizes b ON a.source < b.source
LEFT JOIN shared s ON s.source_a = a.source AND s.source_b = b.source"""

VERIFY_FACT_CHAINS = """
WITH RECURSIVE steps AS MATERIALIZED (
    SELECT DISTINCT account_id, event_seq, balance_after, balance_after::HUGEINT - amount_cents AS balance_before
    FROM tx_facts WHERE account_id <> '' AND event_seq >= 1),
verified AS (
    SELECT account_id, event_seq, balance_after FROM steps WHERE event_seq = 1 AND balance_before = 0
    UNION
    SELECT s.account_id, s.event_seq, s.balance_after
    FROM verified v JOIN steps s
      ON s.account_id = v.account_id AND s.event_seq = v.event_seq + 1 AND s.balance_before = v.balance_after),
reach AS (
    SELECT * FROM verified
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY event_seq DESC, balance_after) = 1),
accounts AS (SELECT account_id, max(event_seq) AS highest_seq FROM steps GROUP BY account_id)
SELECT account_id, highest_seq, coalesce(event_seq, 0) AS verified_seq, balance_after AS verified_cents
FROM accounts LEFT JOIN reach USING (account_id)"""
