"""DuckDB reference queries for the topic inspection jobs."""

from tallybook.plans.shared_sql import (
    CAPTURED_CHANGES_CTE,
    DELIVERIES_CTE,
    PARSED_MESSAGES_CTE,
    truncate_to_integer,
    unread_predicate,
    utc_day,
    parse_strict_integer,
)

QUARANTINE_MESSAGES = f"""
WITH {PARSED_MESSAGES_CTE}
SELECT partition_id, msg_offset,
       CASE WHEN form = 'invalid' THEN 'not_json_object'
            WHEN coalesce(op, '') NOT IN ('c', 'r') OR after_type = 'NULL' THEN NULL
            WHEN after_type <> 'OBJECT' THEN 'after_not_object'
            WHEN coalesce(after_image ->> 'tx_id', '') = '' THEN 'no_tx_id'
            WHEN coalesce(after_image ->> 'account_id', '') = '' THEN 'no_account_id' END AS reason,
       value_bytes
FROM opened WHERE reason IS NOT NULL"""

FLATTEN_CHANGE_EVENTS = f"""
WITH {PARSED_MESSAGES_CTE}
SELECT partition_id, msg_offset, 'clickhouse_kafka' AS source,
       coalesce(tx_id, '') AS tx_id, coalesce(account_id, '') AS account_id,
       coalesce({parse_strict_integer("amount_text")}, 0) AS amount_cents,
       coalesce({parse_strict_integer("seq_text")}, 0) AS event_seq,
       coalesce({parse_strict_integer("balance_text")}, 0) AS balance_after
FROM inserts"""

MESSAGE_CENSUS = f"""
WITH {PARSED_MESSAGES_CTE}
SELECT {utc_day("msg_ts")} AS msg_day, form, coalesce(op, '') AS op, count(*) AS messages,
       sum(value_bytes)::BIGINT AS value_bytes
FROM opened GROUP BY 1, 2, 3"""

DECODER_DISAGREEMENTS = f"""
WITH {PARSED_MESSAGES_CTE},
fields AS (
    SELECT partition_id, msg_offset, after_type,
           unnest(['tx_id', 'account_id', 'amount_cents', 'event_seq', 'balance_after']) AS field_name,
           unnest([tx_id, account_id, amount_text, seq_text, balance_text]) AS text
    FROM inserts),
readings AS (
    SELECT *, field_name IN ('tx_id', 'account_id') AS is_id,
           CASE WHEN is_id THEN '' ELSE '0' END AS fallback,
           CASE WHEN is_id THEN text ELSE {truncate_to_integer("text")}::VARCHAR END AS nullable_value,
           CASE WHEN after_type = 'OBJECT' THEN coalesce(nullable_value, fallback) END AS guarded_value,
           coalesce(CASE WHEN is_id THEN text ELSE ({parse_strict_integer("text")})::VARCHAR END, fallback) AS unguarded_value
    FROM fields)
SELECT partition_id, msg_offset, field_name, guarded_value, unguarded_value, nullable_value
FROM readings
WHERE guarded_value IS DISTINCT FROM unguarded_value OR guarded_value IS DISTINCT FROM nullable_value"""

PROFILE_AFTER_FIELDS = f"""
WITH {PARSED_MESSAGES_CTE},
members AS (SELECT msg_ts, after_image, unnest(json_keys(after_image)) AS field_name FROM opened)
SELECT field_name,
       CASE json_type(after_image, '/' || field_name)
           WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
           WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
       count(*) AS messages, min(msg_ts) AS first_seen, max(msg_ts) AS last_seen,
       field_name IN ('id', 'account_id', 'tx_id', 'amount_cents', 'event_seq', 'balance_after', 'created_at')
           AS expected
FROM members GROUP BY 1, 2"""

CONSUMER_LAG = """
WITH readers AS (
    SELECT *, unnest((SELECT list(DISTINCT group_id) FROM consumer_offsets)) AS group_id FROM change_messages)
SELECT group_id, partition_id, next_offset, max(msg_offset) + 1 AS end_offset,
       count(*) FILTER (coalesce(msg_offset >= next_offset, true)) AS unread_messages,
       min(msg_ts) FILTER (coalesce(msg_offset >= next_offset, true)) AS oldest_unread_at
FROM readers LEFT JOIN consumer_offsets USING (group_id, partition_id) GROUP BY ALL"""

RESET_GROUP_OFFSETS = """
SELECT 'projection' AS group_id, partition_id, o.next_offset AS old_offset,
       coalesce(min(msg_offset) FILTER (msg_ts >= TIMESTAMPTZ '2025-02-15 00:00:00+00'), max(msg_offset) + 1)
           AS next_offset
FROM change_messages LEFT JOIN (SELECT * FROM consumer_offsets WHERE group_id = 'projection') o USING (partition_id)
GROUP BY partition_id, o.next_offset"""

PARTITION_LOAD = f"""
WITH {PARSED_MESSAGES_CTE},
leaders AS (
    SELECT partition_id, key_account AS top_account, count(*) AS top_messages
    FROM opened WHERE key_account IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY partition_id ORDER BY count(*) DESC, key_account) = 1),
sizes AS (
    SELECT partition_id, count(*) AS messages, sum(value_bytes)::BIGINT AS value_bytes,
           count(DISTINCT key_account) AS accounts
    FROM opened GROUP BY 1)
SELECT partition_id, messages, value_bytes, messages / avg(messages) OVER () AS load_ratio, accounts,
       top_account, coalesce(top_messages, 0) AS top_messages
FROM sizes LEFT JOIN leaders USING (partition_id)"""

REDELIVERY_RUNS = f"""
WITH {DELIVERIES_CTE},
flagged AS (
    SELECT *, msg_offset > min(msg_offset) OVER (PARTITION BY partition_id, tx_id) AS repeated,
           row_number() OVER (PARTITION BY partition_id ORDER BY msg_offset) AS place
    FROM deliveries),
islands AS (
    SELECT *, place - row_number() OVER (PARTITION BY partition_id ORDER BY msg_offset) AS island
    FROM flagged WHERE repeated)
SELECT partition_id, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, count(*) AS events,
       count(*) FILTER (op = 'r') AS snapshot_events
FROM islands GROUP BY partition_id, island"""

AUDIT_MESSAGE_KEYS = f"""
WITH {DELIVERIES_CTE}
SELECT account_id, count(*) AS events, count(*) FILTER (key_account IS DISTINCT FROM account_id) AS wrong_keys,
       count(DISTINCT partition_id) AS partitions_used
FROM deliveries GROUP BY account_id HAVING wrong_keys > 0 OR partitions_used > 1"""

AUDIT_CAPTURE_GAPS = f"""
WITH {PARSED_MESSAGES_CTE}, {CAPTURED_CHANGES_CTE},
sent AS (
    SELECT source_pos, CASE WHEN op = 'd' THEN before_image ELSE after_image END AS image,
           (replace(op, 'r', 'c'), {truncate_to_integer("image ->> 'id'")}, image ->> 'account_id', image ->> 'tx_id',
            {truncate_to_integer("image ->> 'amount_cents'")}, {truncate_to_integer("image ->> 'event_seq'")},
            {truncate_to_integer("image ->> 'balance_after'")}, TRY_CAST(image ->> 'created_at' AS TIMESTAMPTZ)) AS change
    FROM opened),
logged AS (
    SELECT *,
           (op, row_id, line.account_id, line.tx_id, line.amount_cents, line.event_seq, line.balance_after,
            line.created_at) AS change
    FROM (SELECT *, CASE WHEN op = 'd' THEN before_row ELSE after_row END AS line FROM captured)),
unnamed AS (
    SELECT *, row_number() OVER (PARTITION BY change ORDER BY log_pos) AS occurrence FROM logged l
    WHERE NOT EXISTS (SELECT 1 FROM sent s WHERE s.change = l.change AND source_pos = log_pos))
SELECT log_pos, committed_at, op, row_id AS id, line.account_id,
       CASE WHEN committed_at <= (SELECT max(msg_ts) FROM change_messages) THEN 'lost' ELSE 'pending' END AS status
FROM unnamed l
WHERE occurrence > (SELECT count(*) FROM sent s WHERE s.change = l.change AND source_pos IS NULL)"""

AUDIT_SKIPPED_EVENTS = f"""
WITH {DELIVERIES_CTE},
skipped AS (
    SELECT * FROM deliveries m
    WHERE NOT ({unread_predicate("projection")}) AND tx_id NOT IN (SELECT tx_id FROM processed_ids)
    QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY msg_offset, partition_id) = 1)
SELECT tx_id, partition_id, msg_offset, account_id, event_seq,
       coalesce(last_event_seq < event_seq, true) AS still_matters
FROM skipped LEFT JOIN account_projection USING (account_id)"""
