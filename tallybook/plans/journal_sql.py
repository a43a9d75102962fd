"""DuckDB reference queries for the journal jobs."""

from tallybook.plans.shared_sql import CAPTURED_CHANGES_CTE, CREDITS_AND_DEBITS, utc_day

_POSTING_DAY = utc_day("created_at")

RESTATE_JOURNAL = """
SELECT id, account_id, event_seq AS old_seq, row_number() OVER account AS new_seq,
       balance_after AS old_balance, (sum(amount_cents) OVER account)::BIGINT AS new_balance
FROM journal_lines WINDOW account AS (PARTITION BY account_id ORDER BY event_seq, id)
QUALIFY old_seq <> new_seq OR old_balance <> new_balance"""

REWIND_JOURNAL = f"""
WITH {CAPTURED_CHANGES_CTE},
undone AS (
    SELECT * FROM captured WHERE committed_at >= TIMESTAMPTZ '2025-03-27 00:00:00+00' AND row_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY log_pos) = 1)
SELECT id, account_id, tx_id, amount_cents, event_seq, balance_after, created_at, false AS restored
FROM journal_lines WHERE id NOT IN (SELECT row_id FROM undone)
UNION ALL
SELECT row_id, before_row.account_id, before_row.tx_id, before_row.amount_cents, before_row.event_seq,
       before_row.balance_after, before_row.created_at, true
FROM undone WHERE op <> 'c'"""

BALANCES_AS_OF = """
SELECT account_id, balance_after AS balance_cents, event_seq AS last_event_seq, tx_id AS last_tx_id
FROM journal_lines WHERE created_at <= TIMESTAMPTZ '2025-02-15 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY event_seq DESC, id DESC) = 1"""

DAILY_CLOSING_BALANCES = f"""
WITH dated AS (SELECT *, {_POSTING_DAY} AS day FROM journal_lines),
calendar AS (
    SELECT account_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS balance_day
    FROM dated GROUP BY account_id)
SELECT account_id, balance_day, count(*) FILTER (day = balance_day) AS lines, max(event_seq) AS closing_seq,
       arg_max(balance_after, (event_seq, id)) AS closing_cents
FROM calendar JOIN dated USING (account_id) WHERE day <= balance_day GROUP BY ALL"""

MONTHLY_STATEMENTS = f"""
WITH months AS (
    SELECT account_id, date_trunc('month', {_POSTING_DAY})::DATE AS month, count(*) AS lines, {CREDITS_AND_DEBITS}
    FROM journal_lines GROUP BY ALL),
calendar AS (
    SELECT account_id,
           unnest(generate_series(min(month), (SELECT max(month) FROM months), INTERVAL 1 MONTH))::DATE AS month_start
    FROM months GROUP BY account_id)
SELECT account_id, month_start,
       coalesce(sum(credit_cents - debit_cents) FILTER (month < month_start), 0)::BIGINT AS opening_cents,
       coalesce(max(lines) FILTER (month = month_start), 0) AS lines,
       coalesce(max(credit_cents) FILTER (month = month_start), 0) AS credit_cents,
       coalesce(max(debit_cents) FILTER (month = month_start), 0) AS debit_cents,
       sum(credit_cents - debit_cents)::BIGINT AS closing_cents
FROM calendar JOIN months USING (account_id) WHERE month <= month_start GROUP BY ALL"""

DAILY_TRIAL_BALANCE = f"""
WITH moves AS (
    SELECT account_id, {_POSTING_DAY} AS day, count(*) AS n, sum(amount_cents) AS net FROM journal_lines GROUP BY ALL),
days AS (SELECT day AS posting_day, sum(n)::BIGINT AS lines, sum(net)::BIGINT AS net_cents FROM moves GROUP BY day),
closings AS (
    SELECT posting_day, lines, net_cents, account_id, sum(net) AS closing
    FROM days JOIN moves ON day <= posting_day GROUP BY ALL)
SELECT posting_day, lines, net_cents, sum(greatest(closing, 0))::BIGINT AS held_cents,
       sum(greatest(-closing, 0))::BIGINT AS owed_cents, count(*) FILTER (closing < 0) AS overdrawn_accounts
FROM closings GROUP BY ALL"""

TIME_WEIGHTED_BALANCE = """
WITH timed AS (
    SELECT account_id, amount_cents,
           greatest(epoch_us(created_at) - epoch_us(TIMESTAMPTZ '2025-03-01 00:00:00+00'), 0) AS since
    FROM journal_lines WHERE created_at < TIMESTAMPTZ '2025-04-01 00:00:00+00'),
steps AS (
    SELECT account_id, since, sum(amount_cents) AS step
    FROM (SELECT * FROM timed UNION ALL SELECT account_id, 0, 0 FROM timed) GROUP BY ALL),
stretches AS (
    SELECT account_id, sum(step) OVER account AS balance,
           coalesce(lead(since) OVER account, 31 * 86400000000) - since AS length
    FROM steps WINDOW account AS (PARTITION BY account_id ORDER BY since))
SELECT account_id, sum(balance * length)::DOUBLE / sum(length)::DOUBLE AS average_cents,
       min(balance)::BIGINT AS lowest_cents, max(balance)::BIGINT AS highest_cents
FROM stretches GROUP BY account_id"""

OVERDRAFT_EPISODES = """
WITH placed AS (
    SELECT *, row_number() OVER account AS place, lead(created_at) OVER account AS next_at
    FROM journal_lines WINDOW account AS (PARTITION BY account_id ORDER BY event_seq, id)),
islands AS (
    SELECT *, place - row_number() OVER (PARTITION BY account_id ORDER BY place) AS island
    FROM placed WHERE balance_after < 0)
SELECT arg_min(id, place) AS first_id, account_id, arg_min(created_at, place) AS started_at,
       last(next_at ORDER BY place) AS recovered_at, count(*) AS lines, min(balance_after) AS lowest_cents
FROM islands GROUP BY account_id, island"""

RECENT_LINES_PER_ACCOUNT = """
SELECT account_id, (row_number() OVER (PARTITION BY account_id ORDER BY event_seq DESC, id DESC))::INT AS place,
       tx_id, amount_cents, event_seq, balance_after, created_at
FROM journal_lines QUALIFY place <= 5"""

TRAILING_DAY_ACTIVITY = """
SELECT id, account_id, count(*) OVER day AS lines_24h,
       (sum(greatest(amount_cents, 0)) OVER day)::BIGINT AS credit_cents_24h,
       (sum(greatest(-amount_cents, 0)) OVER day)::BIGINT AS debit_cents_24h
FROM journal_lines
WINDOW day AS (
    PARTITION BY account_id ORDER BY epoch_us(created_at) RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)"""

MATCH_TRANSFER_LEGS = """
SELECT d.id AS debit_id, c.id AS credit_id, d.account_id AS from_account, c.account_id AS to_account, c.amount_cents
FROM journal_lines d JOIN journal_lines c ON d.amount_cents = -c.amount_cents
WHERE c.amount_cents > 0 AND d.account_id <> c.account_id
  AND epoch_us(c.created_at) - epoch_us(d.created_at) BETWEEN 0 AND 2000000
QUALIFY count(*) OVER (PARTITION BY d.id) = 1 AND count(*) OVER (PARTITION BY c.id) = 1"""

TRANSFER_ACCOUNT_GROUPS = f"""
WITH RECURSIVE transfers AS MATERIALIZED ({MATCH_TRANSFER_LEGS}),
links AS MATERIALIZED (
    SELECT a, b
    FROM (SELECT from_account AS a, to_account AS b FROM transfers
          UNION ALL SELECT to_account, from_account FROM transfers)
    GROUP BY a, b HAVING count(*) >= 2),
reached AS (
    SELECT a AS account_id, a AS origin FROM links GROUP BY a HAVING a < min(b)
    UNION
    SELECT b, origin FROM reached JOIN links ON a = account_id WHERE origin < b)
SELECT account_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY account_id"""

UNIFY_ACCOUNT_IDS = """
WITH both_tables AS (
    SELECT 'journal_lines' AS table_name, account_id AS spelling, amount_cents FROM journal_lines
    UNION ALL SELECT 'tx_facts', account_id, amount_cents FROM tx_facts),
rewritten AS (
    SELECT *, coalesce(
        (SELECT account_id FROM account_running WHERE account_id = spelling),
        (SELECT min(account_id) FROM account_running
         WHERE lower(strip_accents(rtrim(account_id, ' '))) = lower(strip_accents(rtrim(spelling, ' ')))),
        spelling) AS unified
    FROM both_tables)
SELECT table_name, unified AS account_id, count(*) AS row_count,
       count(*) FILTER (unified <> spelling) AS respelled_rows, sum(amount_cents)::BIGINT AS net_cents
FROM rewritten GROUP BY ALL"""
