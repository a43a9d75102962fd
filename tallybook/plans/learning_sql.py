"""DuckDB reference queries for the ML jobs' features and actual outcomes. ``{cutoff}`` is a timestamp placeholder."""

ACCOUNT_FEATURES = """
SELECT ln(1 + count(*)) AS activity, avg((amount_cents > 0)::INT) AS credit_share,
       avg(ln(1 + abs(amount_cents))) AS amount_level
FROM journal_lines GROUP BY account_id ORDER BY account_id"""

OVERDRAFT_OUTCOMES = """
SELECT account_id, arg_max(balance_after, (event_seq, id)) FILTER (created_at < cutoff) AS balance_cents,
       bool_or(balance_after < 0 AND created_at >= cutoff AND created_at < cutoff + INTERVAL 14 DAYS) AS overdrawn
FROM (SELECT *, TIMESTAMPTZ '{cutoff}' AS cutoff FROM journal_lines) GROUP BY account_id HAVING balance_cents >= 0"""

HOURLY_LINES = """
SELECT floor(epoch(created_at - TIMESTAMPTZ '{cutoff}') / 3600)::INT AS hours_after_cutoff, count(*) AS lines
FROM journal_lines GROUP BY ALL"""
