"""Command-line interface: ``python -m tallybook JOB DATA_DIR [options]``, with one option per job parameter."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, fields
from typing import Any, get_args, get_origin, get_type_hints

from tallybook.catalog import JOBS, Job
from tallybook.settings import create_session_builder
from tallybook.streaming.runner import StreamConfig

_HELP = {
    "data_dir": "the folder with the tables, or the output folder of a job that keeps them as its state",
    "output_dir": "where to write; a job with state goes on from what is there",
    "source": "Parquet files or kafka://host:port/topic to follow instead of the data folder's table",
    "checkpoint_dir": "where to save the read position instead of in the output folder",
    "interval": "keep running, with this time between batches, such as '30 seconds'",
    "batches": "replay stored files in this many ordered batches",
    "files_per_batch": "take at most this many files at a time, oldest first",
    "block_messages": "take at most this many messages at a time from a broker or a stored backlog",
}


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    job_name = options.pop("job")
    result_path = options.pop("save_result")
    num_rows = options.pop("show")
    if "feed" in inspect.signature(jobs[job_name]).parameters:
        options["feed"] = StreamConfig(
            **{field.name: options.pop(field.name) for field in fields(StreamConfig)}
        )
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallybook").setLevel(logging.INFO)
    result = jobs[job_name](
        create_session_builder(f"tallybook {job_name}").getOrCreate(), **options
    )
    if result_path:
        result.write.parquet(result_path)
    else:
        result.show(num_rows, truncate=False)


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallybook", description="Run one job over a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_parameters(command, job)
        command.add_argument(
            "--save-result",
            metavar="PATH",
            help="write the result as Parquet instead of showing it",
        )
        command.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="(default: %(default)s)",
        )
    return parser


def _add_parameters(command: argparse.ArgumentParser, job: Job) -> None:
    hints = get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        if parameter.default is parameter.empty:
            command.add_argument(name, help=_HELP.get(name))
        elif hints[name] is StreamConfig:
            for field, default in asdict(parameter.default).items():
                _add_option(
                    command, field, get_type_hints(StreamConfig)[field], default
                )
        else:
            _add_option(command, name, hints[name], parameter.default)


def _add_option(
    command: argparse.ArgumentParser, name: str, hint: Any, default: Any
) -> None:
    """Add an option for a parameter annotated as ``T``, ``T | None`` or ``Sequence[T]``."""
    if hint is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    else:
        kwargs = {
            "type": (get_args(hint) or [hint])[0],
            "nargs": "+" if get_origin(hint) is Sequence else None,
        }
    help_text = _HELP.get(name, "") + (
        "" if default is None else " (default: %(default)s)"
    )
    command.add_argument(
        "--" + name.replace("_", "-"), default=default, help=help_text, **kwargs
    )
