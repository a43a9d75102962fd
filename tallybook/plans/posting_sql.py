"""DuckDB reference queries for the posting jobs."""

from tallybook.plans.shared_sql import json_object, parse_strict_integer

_VALIDATED_CTE = f"""
bodies AS (SELECT DISTINCT request_id, tx_id, received_at, {json_object("body")} AS root FROM posting_requests),
fields AS (
    SELECT *, root ->> 'accountId' AS account_id, {parse_strict_integer("(root ->> 'amountCents')")} AS amount_cents FROM bodies),
judged AS (
    SELECT *, CASE WHEN root IS NULL THEN 'bad_body'
                   WHEN coalesce(length(account_id), 0) NOT BETWEEN 1 AND 64 THEN 'bad_account'
                   WHEN amount_cents IS NULL THEN 'bad_amount'
                   WHEN length(tx_id) NOT BETWEEN 1 AND 128 THEN 'bad_tx_id'
                   ELSE 'valid' END AS verdict
    FROM fields)"""

_POSTED_CTE = f"""{_VALIDATED_CTE},
hashed AS (
    SELECT *, sha256(concat_ws('|', request_id, epoch_us(received_at), amount_cents, account_id)) AS h
    FROM judged WHERE verdict = 'valid'),
valid AS (
    SELECT request_id, account_id, amount_cents,
           coalesce(tx_id, concat(h[1:8], '-', h[9:12], '-8', h[13:15], '-a', h[16:18], '-', h[19:30])) AS tx_id
    FROM hashed),
fresh AS (
    SELECT * FROM valid WHERE tx_id NOT IN (SELECT tx_id FROM journal_lines)
    QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY request_id) = 1),
posted AS (
    SELECT request_id, tx_id, account_id, amount_cents,
           coalesce(next_seq, 0) + row_number() OVER account AS event_seq,
           (coalesce(balance_cents, 0) + sum(amount_cents) OVER account)::BIGINT AS balance_after
    FROM fresh LEFT JOIN account_running USING (account_id)
    WINDOW account AS (PARTITION BY account_id ORDER BY request_id))"""

VALIDATE_REQUESTS = f"""
WITH {_VALIDATED_CTE}
SELECT request_id, verdict,
       CASE WHEN verdict = 'valid' THEN account_id END AS account_id,
       CASE WHEN verdict = 'valid' THEN amount_cents END AS amount_cents
FROM judged"""

POST_REQUESTS = f"WITH {_POSTED_CTE} SELECT * FROM posted"

POST_REQUESTS_STREAM = f"""
WITH {_POSTED_CTE},
moved AS (SELECT account_id, count(*) AS n, sum(amount_cents) AS net FROM posted GROUP BY account_id)
SELECT account_id, coalesce(n, 0) AS posted_lines,
       (coalesce(balance_cents, 0) + coalesce(net, 0))::BIGINT AS balance_cents,
       coalesce(next_seq, 0) + coalesce(n, 0) AS next_seq
FROM account_running FULL JOIN moved USING (account_id)"""

POSTING_RECEIPTS = f"""
WITH {_POSTED_CTE},
answers AS (
    SELECT tx_id, account_id, event_seq, balance_after, request_id FROM posted
    UNION ALL SELECT tx_id, account_id, event_seq, balance_after, NULL FROM journal_lines)
SELECT v.request_id,
       CASE WHEN a.request_id IS NULL THEN 'in_journal'
            WHEN a.request_id < v.request_id THEN 'retried' ELSE 'posted' END AS status,
       tx_id, a.account_id, event_seq, balance_after AS balance_after_cents
FROM valid v JOIN answers a USING (tx_id)"""

REQUESTS_TO_BALANCES = f"""
WITH {_POSTED_CTE}
SELECT account_id, count(*) AS facts, sum(amount_cents)::BIGINT AS net_cents,
       arg_max(balance_after, event_seq) AS balance_cents, max(event_seq) AS last_event_seq
FROM posted GROUP BY account_id"""

PROJECTED_POSTINGS = f"""
WITH {_POSTED_CTE}
SELECT request_id, account_id, amount_cents, event_seq, balance_after,
       max(event_seq) OVER account AS projected_seq, arg_max(balance_after, event_seq) OVER account AS projected_cents
FROM posted WINDOW account AS (PARTITION BY account_id)"""
