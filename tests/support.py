"""Helpers for building small ledgers and comparing results."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallybook import schemas
from tallybook.catalog import JOBS
from tallybook.schemas import Table
from tallybook.settings import BROADCAST_BYTES, SINGLE_TASK_ROWS

TABLES = (
    schemas.REQUESTS,
    schemas.JOURNAL,
    schemas.RUNNING_STATE,
    schemas.BINLOG_CHANGES,
    schemas.MESSAGES,
    schemas.OFFSETS,
    schemas.FACTS,
    schemas.PROCESSED,
    schemas.PROJECTION,
)

MAX_CENTS = 2**63 - 1

# Forces the large-input code paths even for tiny inputs: key splitting, salted joins and no data broadcasts.
LARGE_INPUT_CONF = {
    SINGLE_TASK_ROWS: "0",
    BROADCAST_BYTES: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_ARROW_TYPES[schemas.ROW_IMAGE_TYPE] = pa.struct(
    {name: _ARROW_TYPES[dtype] for name, dtype in schemas.ROW_IMAGE.items()}
)


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from 2025-03-01 00:00 UTC."""
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(**offset)


def make_arrow_table(table: Table, rows: Iterable[tuple]) -> pa.Table:
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in table.types.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(table.columns, row, strict=True)) for row in rows], schema
    )


def make_dataframe(
    spark: SparkSession, table: Table, rows: Iterable[tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows))


def append_rows(data_dir: Path | str, table: Table, rows: Iterable[tuple]) -> str:
    """Append rows to a table as a new Parquet file and return the data directory."""
    table_path = Path(data_dir) / f"{table.name}.parquet"
    table_path.mkdir(parents=True, exist_ok=True)
    # Write to a temporary file and rename it so a running stream never reads a partial file.
    temp_path = table_path / "_draft"
    pq.write_table(make_arrow_table(table, rows), temp_path)
    temp_path.rename(table_path / f"part-{len(list(table_path.iterdir())):05d}.parquet")
    return str(data_dir)


def ledger(data_dir: Path, rows_by_table: Mapping[Table, Iterable[tuple]]) -> str:
    """Write all ledger tables and return the data directory. Tables not in ``rows_by_table`` are empty."""
    for table in TABLES:
        append_rows(data_dir, table, rows_by_table.get(table, []))
    return str(data_dir)


def make_message(
    offset: int,
    value: Any,
    partition: int = 0,
    key: bytes | None = None,
    sent: datetime | None = None,
) -> tuple:
    """Build a Kafka message row. Values other than bytes, strings and None are serialized as JSON."""
    if value is not None and not isinstance(value, bytes):
        value = (value if isinstance(value, str) else json.dumps(value)).encode()
    return offset, partition, "topic", key, value, sent or at(seconds=offset)


def make_insert_event(
    tx_id: str, account_id: str, seq: int, balance: int, amount: int = 0, op: str = "c"
) -> dict:
    """Build a CDC event envelope without the schema/payload wrapper."""
    row_image = dict(
        zip(schemas.LINE_FIELDS, (tx_id, account_id, amount, seq, balance), strict=True)
    )
    return {"op": op, "before" if op == "d" else "after": row_image}


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first and timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = zip(
        *(table[column].to_pylist() for column in columns or table.column_names)
    )
    return sorted(values, key=lambda row: [(value is not None, value) for value in row])


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the data directory."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.read_parquet(str(file_pattern)).create_view(table_path.stem)
    return connection


def query(data_dir: str, sql: str) -> pa.Table:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).to_arrow_table()


def get_reference_sql(job_name: str) -> str | None:
    """Return the job's reference SQL query, or None if it has none."""
    module_name = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(import_module(module_name), job_name.upper(), None)
        if find_spec(module_name)
        else None
    )


def assert_results_equal(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Compare doubles to 12 significant digits."""

    def get_column_types(table: pa.Table) -> list[tuple[str, str]]:
        return [(field.name, str(field.type).split("[")[0]) for field in table.schema]

    def get_row_counts(table: pa.Table) -> Counter:
        return Counter(
            tuple(f"{v:.12g}" if isinstance(v, float) else v for v in row)
            for row in rows(table)
        )

    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert get_column_types(actual) == get_column_types(expected)
    extra = get_row_counts(actual) - get_row_counts(expected)
    missing = get_row_counts(expected) - get_row_counts(actual)
    assert (
        not extra and not missing
    ), f"surplus {list(extra)[:3]}, missing {list(missing)[:3]}"


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
