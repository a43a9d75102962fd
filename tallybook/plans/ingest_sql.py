"""DuckDB reference queries for the ingest jobs."""

from tallybook.plans.shared_sql import (
    DELIVERIES_CTE,
    PARSED_MESSAGES_CTE,
    truncate_to_integer,
    unread_predicate,
    parse_strict_integer,
)

INGEST_FACTS_VIEW = f"""
WITH {PARSED_MESSAGES_CTE}
SELECT 'clickhouse_kafka' AS source, coalesce(tx_id, '') AS tx_id, coalesce(account_id, '') AS account_id,
       coalesce({parse_strict_integer("amount_text")}, 0) AS amount_cents,
       coalesce({parse_strict_integer("seq_text")}, 0) AS event_seq,
       coalesce({parse_strict_integer("balance_text")}, 0) AS balance_after
FROM inserts m WHERE {unread_predicate("clickhouse_kafka")}"""

INGEST_FACTS_BUFFERED = f"""
WITH {PARSED_MESSAGES_CTE}
SELECT 'flink' AS source, coalesce(tx_id, '') AS tx_id, coalesce(account_id, '') AS account_id,
       coalesce({truncate_to_integer("amount_text")}, 0) AS amount_cents,
       coalesce({truncate_to_integer("seq_text")}, 0) AS event_seq,
       coalesce({truncate_to_integer("balance_text")}, 0) AS balance_after
FROM inserts WHERE after_type = 'OBJECT'"""

INGEST_FACTS_DATABASE = f"""
WITH {PARSED_MESSAGES_CTE}
SELECT 'spark' AS source, tx_id, account_id, {truncate_to_integer("amount_text")} AS amount_cents,
       {truncate_to_integer("seq_text")} AS event_seq, {truncate_to_integer("balance_text")} AS balance_after
FROM inserts"""

FAN_OUT_INGEST_PATHS = f"""
WITH {PARSED_MESSAGES_CTE},
stored AS (
    SELECT 'clickhouse_kafka' AS source, account_id, {parse_strict_integer("amount_text")} AS amount FROM inserts
    UNION ALL SELECT 'flink', account_id, {truncate_to_integer("amount_text")} FROM inserts WHERE after_type = 'OBJECT'
    UNION ALL SELECT 'spark', account_id, {truncate_to_integer("amount_text")} FROM inserts)
SELECT source, coalesce(account_id, '') AS account_id, count(*) AS facts,
       sum(coalesce(amount, 0))::BIGINT AS net_cents
FROM stored GROUP BY 1, 2"""

RESUME_AFTER_CRASH = f"""
WITH {PARSED_MESSAGES_CTE}
SELECT partition_id, max(msg_offset) + 1 AS next_offset,
       count(*) FILTER (op IN ('c', 'r') AND after_type = 'OBJECT') AS facts,
       count(*) FILTER (form = 'invalid' OR op IN ('c', 'r') AND after_type NOT IN ('OBJECT', 'NULL')) AS rejected,
       count(*) - facts - rejected AS dropped
FROM opened GROUP BY partition_id"""

STREAM_EXACTLY_ONCE_FACTS = f"""
WITH {DELIVERIES_CTE}
SELECT tx_id, partition_id, msg_offset, account_id, amount_cents, event_seq, balance_after FROM firsts"""

MOST_EMISSIONS_PER_ID = f"""
WITH {DELIVERIES_CTE}
SELECT tx_id, count(*) AS deliveries, 1 + (epoch_us(max(msg_ts)) - epoch_us(min(msg_ts))) // 86400000000 AS most
FROM deliveries GROUP BY tx_id"""

MIRROR_JOURNAL_FROM_TOPIC = f"""
WITH {PARSED_MESSAGES_CTE},
changes AS (
    SELECT *, CASE WHEN op = 'd' THEN before_image ELSE after_image END AS image,
           image ->> 'tx_id' AS tx_id, image ->> 'account_id' AS account_id,
           row_number() OVER (ORDER BY msg_offset, partition_id) AS arrival
    FROM opened WHERE op IN ('c', 'r', 'u', 'd')),
deciding AS (
    SELECT * FROM changes WHERE tx_id <> '' AND account_id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY tx_id ORDER BY CASE WHEN op IN ('u', 'd') THEN -arrival ELSE arrival END) = 1)
SELECT tx_id, op AS last_op, account_id,
       coalesce({truncate_to_integer("image ->> 'amount_cents'")}, 0) AS amount_cents,
       coalesce({truncate_to_integer("image ->> 'event_seq'")}, 0) AS event_seq,
       coalesce({truncate_to_integer("image ->> 'balance_after'")}, 0) AS balance_after
FROM deciding WHERE op <> 'd'"""
