"""Tests for the command-line interface."""

from __future__ import annotations

from pathlib import Path

from tallybook import cli
from tallybook.catalog import JOBS
from tallybook.schemas import MESSAGES
from tests.support import (
    make_insert_event,
    append_rows,
    make_message,
    rows,
    session_settings,
)


def test_streaming_job_runs_and_saves_result(spark, tmp_path, out):
    data_dir = append_rows(
        tmp_path, MESSAGES, [make_message(1, make_insert_event("t", "a", 1, -5))]
    )
    result_path = str(tmp_path / "result")
    with session_settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        cli.main(
            [
                "stream_overdraft_alerts",
                data_dir,
                "--output-dir",
                out,
                "--save-result",
                result_path,
            ]
        )
    assert rows(spark.read.parquet(result_path)) == [("a", 1, "t", 0, -5, "overdrawn")]


def test_every_job_is_documented():
    readme = (Path(__file__).parent.parent / "README.md").read_text()
    assert [
        name
        for name, job in JOBS.items()
        if f"`{name}`" not in readme or not job.__doc__
    ] == []
