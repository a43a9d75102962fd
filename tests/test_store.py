"""Tests that commits are atomic and never modify existing files."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, expr, raise_error

from tallybook.schemas import PROCESSED, RUNNING_STATE, table
from tallybook.sources import workspace
from tallybook.sources.folders import get_table_path
from tallybook.sources.replay import replay_in_order
from tallybook.sources.store import DELETED, TableStore
from tallybook.sources.tables import read_rows, write_rows
from tests.support import at, make_dataframe, append_rows, rows


def test_upserts_and_deletes_persist_across_compaction(spark, tmp_path, out):
    path = get_table_path(
        append_rows(tmp_path, RUNNING_STATE, [("a", 1, 1), ("b", 2, 1), ("c", 3, 1)]),
        RUNNING_STATE,
    )
    original_files = {file: file.read_bytes() for file in Path(path).iterdir()}
    store = TableStore(spark, out, compact_after=3).start_from({RUNNING_STATE: path})
    store.commit(
        {
            RUNNING_STATE: make_dataframe(
                spark, RUNNING_STATE, [("a", 9, 2), ("d", 4, 1)]
            )
        }
    )
    changes_df = make_dataframe(spark, RUNNING_STATE, [("a", 5, 3), ("b", 2, 1)])
    store.commit(
        {RUNNING_STATE: changes_df.withColumn(DELETED, expr("account_id = 'b'"))}
    )
    assert rows(TableStore(spark, out).read(RUNNING_STATE)) == [
        ("a", 5, 3),
        ("c", 3, 1),
        ("d", 4, 1),
    ]

    store.commit({RUNNING_STATE: make_dataframe(spark, RUNNING_STATE, [("e", 0, 0)])})
    compacted_df = TableStore(spark, out).read(RUNNING_STATE)
    assert rows(compacted_df) == [("a", 5, 3), ("c", 3, 1), ("d", 4, 1), ("e", 0, 0)]
    assert len({Path(file).parent for file in compacted_df.inputFiles()}) == 1
    assert {file: file.read_bytes() for file in Path(path).iterdir()} == original_files


def test_compaction_merges_small_parts_without_losing_or_duplicating_rows(spark, out):
    store = TableStore(spark, out, compact_after=2)
    processed_rows = [(f"t{i}", at()) for i in range(5)]
    for row in processed_rows:
        store.commit({PROCESSED: make_dataframe(spark, PROCESSED, [row])})
    compacted_df = TableStore(spark, out).read(PROCESSED)
    assert (
        rows(compacted_df)
        == rows(read_rows(spark, PROCESSED, store.location(PROCESSED)))
        == processed_rows
    )
    assert len({Path(file).parent for file in compacted_df.inputFiles()}) == 2
    assert rows(store.last_appended(PROCESSED)) == processed_rows[-1:]


def test_compaction_limits_part_count_and_preserves_row_order(spark, out):
    log_table = table("log", order=("id",), id="bigint")
    store = TableStore(spark, out)
    for i in range(100):
        store.commit({log_table: spark.range(i, i + 1, numPartitions=1)})
    parts = TableStore(spark, out).parts(log_table)
    assert len(parts) == 10
    assert [row.id for part in parts for row in part.collect()] == list(range(100))


def test_failed_table_write_aborts_entire_commit(spark, out):
    store = TableStore(spark, out)
    store.commit(
        {PROCESSED: make_dataframe(spark, PROCESSED, [("t1", at())])}, marks={"step": 1}
    )
    state_df = make_dataframe(spark, RUNNING_STATE, [("a", 1, 1)]).repartition(1)
    failing_df = state_df.withColumn("next_seq", raise_error(col("account_id")))
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        store.commit(
            {
                PROCESSED: make_dataframe(spark, PROCESSED, [("t2", at())]),
                RUNNING_STATE: failing_df,
            },
            marks={"step": 2},
        )
    for reader in (store, TableStore(spark, out)):
        assert (rows(reader.read(PROCESSED), "tx_id"), reader.marks) == (
            [("t1",)],
            {"step": 1},
        )
    assert rows(read_rows(spark, PROCESSED, store.location(PROCESSED)), "tx_id") == [
        ("t1",)
    ]


def test_concurrent_writer_is_rejected(spark, out):
    first_writer = TableStore(spark, out)
    second_writer = TableStore(spark, out)
    first_writer.commit(marks={"writer": 1})
    with pytest.raises(FileExistsError):
        second_writer.commit(marks={"writer": 2})
    assert TableStore(spark, out).marks == {"writer": 1}


def test_write_rows_does_not_overwrite_existing_output(spark, out):
    write_rows(spark.range(3), out)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_rows(spark.range(1), out)


def test_intermediate_results_are_materialized_in_checkpoint_dir(spark):
    files = workspace.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_replay_writes_segments_in_order_and_resumes_with_new_files(
    spark, tmp_path, out
):
    data_dir = tmp_path / "with space"

    def append_state_rows(indices: range) -> None:
        append_rows(
            data_dir, RUNNING_STATE, [("a", 0, i // 2) for i in reversed(indices)]
        )

    def replay() -> Iterator[list[int]]:
        for landing_dir in replay_in_order(
            spark,
            RUNNING_STATE,
            get_table_path(str(data_dir), RUNNING_STATE),
            "next_seq",
            3,
            out,
        ):
            yield [seq for (seq,) in rows(spark.read.parquet(landing_dir), "next_seq")]

    append_state_rows(range(90))
    first_segment = next(replay())
    append_state_rows(range(90, 96))
    expected = [[i // 2 for i in range(end)] for end in (30, 30, 60, 90, 92, 94, 96)]
    assert [first_segment, *replay()] == expected
