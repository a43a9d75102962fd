"""CTEs and SQL expressions shared by the DuckDB reference queries."""


def json_object(expr: str) -> str:
    """Return SQL that casts ``expr`` to JSON if it is a single JSON object, and yields null otherwise."""
    return f"CASE WHEN json_valid({expr}) THEN CASE WHEN json_type({expr}) = 'OBJECT' THEN {expr}::JSON END END"


def truncate_to_integer(expr: str) -> str:
    """Return SQL that truncates a numeric string toward zero to a BIGINT, or yields null if it is invalid."""
    return (
        rf"TRY_CAST(regexp_extract({expr}, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS BIGINT)"
    )


def parse_strict_integer(expr: str) -> str:
    """Return SQL that casts an optionally signed string of digits to BIGINT, and yields null for other input."""
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS BIGINT) END"


def utc_day(timestamp_expr: str) -> str:
    return f"CAST({timestamp_expr} AT TIME ZONE 'UTC' AS DATE)"


def unread_predicate(group: str) -> str:
    """Return a SQL predicate matching messages that ``group`` has not consumed.

    The outer table must be aliased as ``m`` and have ``partition_id`` and ``msg_offset`` columns.
    """
    return f"""NOT EXISTS (
        SELECT 1 FROM consumer_offsets o
        WHERE o.group_id = '{group}' AND o.partition_id = m.partition_id AND m.msg_offset < o.next_offset)"""


# opened: all messages with their envelope format, op and before/after images.
# inserts: insert and snapshot messages, with the journal line's fields extracted as strings.
PARSED_MESSAGES_CTE = f"""
texts AS (SELECT *, try(decode(msg_value)) AS value_text, try(decode(msg_key)) AS key_text FROM change_messages),
objects AS (
    SELECT *, {json_object("value_text")} AS root, ({json_object("key_text")}) ->> 'account_id' AS key_account
    FROM texts),
envelopes AS (
    SELECT *,
           CASE WHEN msg_value IS NULL THEN 'tombstone'
                WHEN octet_length(msg_value) = 0 THEN 'empty'
                WHEN root IS NULL THEN 'invalid'
                WHEN json_type(root, '$.payload') = 'OBJECT' THEN 'wrapped'
                ELSE 'bare' END AS form,
           CASE WHEN form = 'wrapped' THEN root -> 'payload' ELSE root END AS envelope
    FROM objects),
opened AS MATERIALIZED (
    SELECT partition_id, msg_offset, msg_ts, form, key_account,
           coalesce(octet_length(msg_value), 0) AS value_bytes,
           envelope ->> 'op' AS op, TRY_CAST(envelope ->> '$.source.pos' AS BIGINT) AS source_pos,
           coalesce(json_type(envelope, '$.after'), 'NULL') AS after_type,
           CASE WHEN after_type = 'OBJECT' THEN envelope -> 'after' END AS after_image,
           CASE WHEN json_type(envelope, '$.before') = 'OBJECT' THEN envelope -> 'before' END AS before_image
    FROM envelopes),
inserts AS (
    SELECT *, after_image ->> 'tx_id' AS tx_id, after_image ->> 'account_id' AS account_id,
           after_image ->> 'amount_cents' AS amount_text, after_image ->> 'event_seq' AS seq_text,
           after_image ->> 'balance_after' AS balance_text
    FROM opened WHERE op IN ('c', 'r') AND after_type IN ('OBJECT', 'NULL'))"""

# deliveries: inserts with a non-empty tx_id and account_id. firsts: each transaction's first delivery.
DELIVERIES_CTE = f"""{PARSED_MESSAGES_CTE},
deliveries AS (
    SELECT partition_id, msg_offset, msg_ts, op, key_account, tx_id, account_id,
           coalesce({truncate_to_integer("amount_text")}, 0) AS amount_cents,
           coalesce({truncate_to_integer("seq_text")}, 0) AS event_seq,
           coalesce({truncate_to_integer("balance_text")}, 0) AS balance_after,
           after_image ->> 'created_at' AS created_text
    FROM inserts WHERE tx_id <> '' AND account_id <> ''),
firsts AS (
    SELECT * FROM deliveries QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY msg_offset, partition_id) = 1)"""

# applied: first deliveries with a higher event_seq than all earlier ones for the same account.
APPLIED_EVENTS_CTE = f"""{DELIVERIES_CTE},
applied AS (
    SELECT * FROM firsts
    QUALIFY coalesce(event_seq > max(event_seq) OVER (
        PARTITION BY account_id ORDER BY msg_offset, partition_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true))"""

# captured: binlog inserts, updates and deletes for the journal table.
CAPTURED_CHANGES_CTE = """
captured AS (
    SELECT * FROM binlog_changes
    WHERE db_name = 'ledger_db' AND table_name = 'ledger_transaction' AND op IN ('c', 'u', 'd'))"""

# last_lines: each account's latest journal line.
LAST_LINES_CTE = """
last_lines AS (
    SELECT * FROM journal_lines
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY event_seq DESC, id DESC) = 1)"""

CREDITS_AND_DEBITS = """sum(greatest(amount_cents, 0))::BIGINT AS credit_cents,
       sum(greatest(-amount_cents, 0))::BIGINT AS debit_cents"""
