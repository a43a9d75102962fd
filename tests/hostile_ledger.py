"""An adversarial synthetic ledger with colliding ids and amounts, tied timestamps, one hot account and malformed payloads.

It satisfies only each table's nullability and uniqueness constraints. The tables are inconsistent with each other.
"""

from __future__ import annotations

import json
import random
from datetime import datetime
from pathlib import Path

from tallybook import schemas
from tests.support import at, append_rows

ACCOUNTS = ["house-clearing"] * 6 + [
    "a",
    "A",
    "a ",
    " a",
    "á",
    "7",
    "null",
    'q"\\',
    "口座",
    "😀",
    "￮",
    "z" * 64,
]
AMOUNTS = [0, 5, -5, 5, -5, 7, -7, 100, -100, 2**53 + 1, -(2**53) - 1]
MALFORMED_PAYLOADS = [
    "",
    " ",
    "{",
    '{"op":"c","after":{"t',
    "{'op':'c'}",
    "[{}]",
    "null",
    "7",
    "{} {}",
    "{}]",
    "words",
]
LOGGED_TABLES = (
    ["ledger_transaction"] * 4
    + ["ledger_account_running"] * 3
    + ["ledger_transaction_bak", None]
)
NUMERIC_EDGE_CASES = [
    None,
    "12",
    "-3",
    "+4",
    "007",
    12.7,
    -12.7,
    "12.7",
    5.0,
    "abc",
    "",
    2**63,
    -(2**63) - 1,
    True,
    [1],
]


class _RandomLedgerGenerator(random.Random):
    def account(self) -> str:
        return self.choice(ACCOUNTS)

    def tx_id(self) -> str:
        return "t0" if self.random() < 0.2 else f"t{self.randrange(400)}"

    def moment(self) -> datetime:
        day = self.choice([-40, -14, -14, 0, 0, 1, 1, 8, 17, 26, 26, 31])
        second = self.choice([0, 0, 0, 1, 2, 3, 60, 61, 300, 21600])
        return at(days=day, seconds=second, milliseconds=self.choice([0, 0, 1]))

    def sometimes(self, edge_cases: list, default, probability: float = 0.12):
        return self.choice(edge_cases) if self.random() < probability else default

    def without_some(self, fields: dict) -> dict:
        return {name: value for name, value in fields.items() if self.random() > 0.03}

    def line(self) -> dict:
        return {
            "account_id": self.account(),
            "tx_id": self.tx_id(),
            "amount_cents": self.choice(AMOUNTS),
            "event_seq": self.sometimes([0, -1, 10**12], self.randrange(1, 14), 0.04),
            "balance_after": self.choice([0, 5, -5, 10, 12, 2]),
            "created_at": self.moment(),
        }

    def image(self):
        line = {"id": self.randrange(0, 990, 9), **self.line()}
        line["created_at"] = self.sometimes(
            [None, "soon"], line["created_at"].isoformat().replace("+00:00", "Z")
        )
        line.update(
            {
                field: self.sometimes([None, "", 7], line[field], 0.05)
                for field in schemas.ID_FIELDS
            }
        )
        line.update(
            {
                field: self.sometimes(NUMERIC_EDGE_CASES, line[field])
                for field in schemas.NUMERIC_FIELDS
            }
        )
        line.update(
            self.sometimes([{"extra": {"tx_id": "inner"}}, {"TX_ID": False}], {})
        )
        return self.sometimes(
            [None, {}, 7, [], json.dumps(line)], self.without_some(line)
        )

    def value(self) -> bytes | None:
        op = self.choice(["c"] * 8 + ["r", "r", "u", "d", "C", None, 3])
        envelope = self.without_some(
            {"before": self.image(), "after": self.image(), "op": op}
        )
        wrapped = {"payload": envelope}
        message = self.choice(
            [envelope, wrapped, {**wrapped, "op": "d"}, {**envelope, "payload": 1}]
        )
        text = self.sometimes(
            MALFORMED_PAYLOADS,
            json.dumps(message, ensure_ascii=self.random() < 0.5),
            0.06,
        )
        return self.sometimes(
            [None, b'{"op":"c","after":{"tx_id":"\xff","account_id":"a"}}'],
            text.encode(),
            0.03,
        )

    def key(self) -> bytes | None:
        valid_key = json.dumps({"account_id": self.account()}).encode()
        return self.sometimes([None, b"a", b"{}", b'{"account_id":7}'], valid_key)

    def request(self, request_id: int) -> tuple:
        fields = {
            "accountId": self.sometimes(
                [None, "", 7, "z" * 65, "😀" * 64, "new"], self.account()
            ),
            "amountCents": self.sometimes(
                [*NUMERIC_EDGE_CASES, " 1", "1\n", "١"], self.choice(AMOUNTS), 0.25
            ),
        }
        body = self.sometimes(
            [None, *MALFORMED_PAYLOADS], json.dumps(self.without_some(fields))
        )
        tx_id = self.sometimes(
            [None, None, None, "", "x" * 128, "x" * 129], self.tx_id(), 0.4
        )
        return request_id, tx_id, body, self.moment()

    def change(self, position: int) -> tuple:
        def generate_row_image() -> dict | None:
            line = {
                **self.line(),
                "event_seq": 1,
                "account_id": self.choice(["a", "a", "b", None]),
            }
            return self.sometimes(
                [None], {**line, "balance_cents": self.choice([0, 5]), "next_seq": 1}
            )

        database = self.sometimes([None, "LEDGER_DB", "ledger_db_old"], "ledger_db")
        table = self.choice(LOGGED_TABLES)
        op = self.choice(["c", "c", "u", "u", "d", "ddl", "U"])
        row_id = self.sometimes([None], self.randrange(0, 990, 9))
        return (
            position,
            self.randrange(6),
            self.moment(),
            database,
            table,
            op,
            row_id,
            generate_row_image(),
            generate_row_image(),
            None,
        )

    def fact(self) -> tuple:
        line = self.line()
        ids = [self.sometimes([""], line[field], 0.05) for field in schemas.ID_FIELDS]
        source = self.choice(["clickhouse_kafka", "clickhouse_kafka", "flink", "spark"])
        return (
            source,
            *ids,
            *(line[field] for field in schemas.NUMERIC_FIELDS),
            self.moment(),
        )


def write_adversarial_ledger(data_dir: Path, seed: int) -> str:
    """Write each table as three files of randomly ordered rows, and return the data directory."""
    rng = _RandomLedgerGenerator(seed)
    account_ids = [*sorted(set(ACCOUNTS)), "", "elsewhere", "idle"]
    requests = [rng.request(i * 3) for i in range(-20, 300)]
    facts = [rng.fact() for _ in range(700)]
    rows_by_table = {
        schemas.REQUESTS: requests + rng.sample(requests, 30),
        schemas.JOURNAL: [
            (i * 3, *{**rng.line(), "tx_id": f"t{i}"}.values()) for i in range(1, 300)
        ],
        schemas.RUNNING_STATE: [
            (account_id, rng.choice([0, 5]), rng.choice([0, 12, 13]))
            for account_id in rng.sample(account_ids, 12)
        ],
        schemas.BINLOG_CHANGES: [rng.change(position * 7) for position in range(300)],
        schemas.MESSAGES: [
            (offset, partition, "topic", rng.key(), rng.value(), rng.moment())
            for partition, size in ((0, 400), (1, 150), (5, 150), (9, 3))
            for offset in rng.sample(range(500), size)
        ],
        schemas.OFFSETS: [
            (group, partition, rng.randrange(300), rng.moment())
            for group in ("projection", "clickhouse_kafka", "spark")
            for partition in rng.sample([0, 1, 5, 9, 77], 4)
        ],
        schemas.FACTS: facts + rng.sample(facts, 50),
        schemas.PROCESSED: [
            (f"t{i}" if i else "", rng.moment()) for i in rng.sample(range(400), 120)
        ],
        schemas.PROJECTION: [
            (
                account_id,
                rng.choice([0, 5]),
                rng.choice([3, 12, 13]),
                rng.choice([None, "t1"]),
                rng.moment(),
            )
            for account_id in rng.sample(account_ids, 12)
        ],
    }
    for table, rows in rows_by_table.items():
        rng.shuffle(rows)
        for part in range(3):
            append_rows(data_dir, table, rows[part::3])
    return str(data_dir)
