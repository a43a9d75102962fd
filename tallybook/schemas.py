"""Ledger table schemas. Every read uses an explicit schema instead of schema inference."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class Table:
    """A table's name and column types.

    ``key`` is the primary key used for upserts; tables without one are append-only.
    ``order`` lists the sort columns for tables whose row order must be preserved during compaction.
    """

    name: str
    types: Mapping[str, str] = field(compare=False)
    key: tuple[str, ...] = ()
    order: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{column}` {data_type}" for column, data_type in self.types.items()
        )

    def extended(self, **types: str) -> Table:
        """Return a copy with additional columns, which are read as null from files that lack them."""
        return replace(self, types={**self.types, **types})

    def renamed(self, name: str) -> Table:
        return replace(self, name=name)


def table(
    name: str, key: tuple[str, ...] = (), order: tuple[str, ...] = (), **types: str
) -> Table:
    """Define a table with one keyword argument per column."""
    return Table(name, types, key, order)


# Source database table names for the journal and running state, and their topic prefix.
JOURNAL_SOURCE = "ledger_db.ledger_transaction"
RUNNING_SOURCE = "ledger_db.ledger_account_running"
TOPIC_PREFIX = "ledger_finance"

# Maximum ID lengths in the journal, in characters.
MAX_ACCOUNT_ID_LENGTH = 64
MAX_TX_ID_LENGTH = 128

REQUESTS = table(
    "posting_requests",
    request_id="bigint",
    tx_id="string",
    body="string",
    received_at="timestamp",
)

REJECTED_REQUESTS = table(
    "refused_requests", key=("request_id",), **REQUESTS.types, verdict="string"
)

JOURNAL = table(
    "journal_lines",
    id="bigint",
    account_id="string",
    tx_id="string",
    amount_cents="bigint",
    event_seq="bigint",
    balance_after="bigint",
    created_at="timestamp",
)

# Despite its name, next_seq is the last sequence number issued.
RUNNING_STATE = table(
    "account_running",
    key=("account_id",),
    account_id="string",
    balance_cents="bigint",
    next_seq="bigint",
)

# A binlog row image has the columns of both tables; the journal line's id is stored separately as row_id.
ROW_IMAGE = {
    column: data_type
    for column, data_type in {**JOURNAL.types, **RUNNING_STATE.types}.items()
    if column != "id"
}
ROW_IMAGE_TYPE = (
    "struct<"
    + ", ".join(f"{column}: {data_type}" for column, data_type in ROW_IMAGE.items())
    + ">"
)

BINLOG_CHANGES = table(
    "binlog_changes",
    log_pos="bigint",
    commit_id="bigint",
    committed_at="timestamp",
    db_name="string",
    table_name="string",
    op="string",
    row_id="bigint",
    before_row=ROW_IMAGE_TYPE,
    after_row=ROW_IMAGE_TYPE,
    ddl_text="string",
)

MESSAGES = table(
    "change_messages",
    msg_offset="bigint",
    partition_id="bigint",
    topic="string",
    msg_key="binary",
    msg_value="binary",
    msg_ts="timestamp",
)

REJECTED_MESSAGES = table(
    "rejected_messages",
    partition_id="bigint",
    msg_offset="bigint",
    reason="string",
    msg_key="binary",
    msg_value="binary",
)

OFFSETS = table(
    "consumer_offsets",
    group_id="string",
    partition_id="bigint",
    next_offset="bigint",
    committed_at="timestamp",
)

FACTS = table(
    "tx_facts",
    source="string",
    tx_id="string",
    account_id="string",
    amount_cents="bigint",
    event_seq="bigint",
    balance_after="bigint",
    ingested_at="timestamp",
)

PROCESSED = table("processed_ids", tx_id="string", applied_at="timestamp")

PROJECTION = table(
    "account_projection",
    key=("account_id",),
    account_id="string",
    balance_cents="bigint",
    last_event_seq="bigint",
    last_tx_id="string",
    updated_at="timestamp",
)

# Journal line fields read by consumers.
ID_FIELDS = ("tx_id", "account_id")
NUMERIC_FIELDS = ("amount_cents", "event_seq", "balance_after")
LINE_FIELDS = ID_FIELDS + NUMERIC_FIELDS

# Offsets are only ordered within a partition; this total ordering defines "first delivery".
ARRIVAL_ORDER = ("msg_offset", "partition_id")

# Sort order of journal lines within an account. Timestamps are never used to order them.
LINE_ORDER = ("event_seq", "id")
