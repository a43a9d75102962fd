"""Parquet table store with atomic multi-table commits.

A commit writes its tables to a staging directory and then renames that directory to
``commits/<version>``. A job that fails before the rename leaves only staged files that readers
ignore, so nothing is ever overwritten. Like a streaming checkpoint, this requires a single writer
and a file system with atomic renames.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from copy import deepcopy
from types import MappingProxyType
from typing import Any
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallybook.operators.picks import get_latest_per_key
from tallybook.schemas import Table
from tallybook.sources.files import HadoopFileSystem
from tallybook.sources.tables import read_rows

Changes = Mapping[Table, DataFrame]
CommitMetadata = Mapping[str, Any]

DELETED = "_deleted"
_VERSION = "_version"
_COMMIT_FILE = "_commit.json"
_EMPTY_MAPPING = MappingProxyType({})


class TableStore:
    """A job's committed tables and commit metadata (``marks``), such as the last batch written.

    Each table consists of a base plus the parts added by later commits. A keyed table is fully
    compacted once it has ``compact_after`` parts; an append-only table has its small parts merged
    in groups of that size. This keeps reads cheap and the manifest small.
    """

    def __init__(self, spark: SparkSession, root: str, compact_after: int = 16):
        self.spark = spark
        self.root = root
        self.compact_after = compact_after
        self._files = HadoopFileSystem(spark, root)
        latest = self._files.matches(f"{root}/commits/*", last=1)
        empty_manifest = {"version": 0, "bases": {}, "parts": {}, "marks": {}}
        self._summary = (
            self._files.read_json(f"{latest[0]}/{_COMMIT_FILE}")
            if latest
            else empty_manifest
        )

    @property
    def version(self) -> int:
        return self._summary["version"]

    @property
    def marks(self) -> CommitMetadata:
        return self._summary["marks"]

    def start_from(self, paths: Mapping[Table, str]) -> TableStore:
        """Bootstrap a new store's tables from existing datasets without copying or modifying them."""
        if self.version == 0:
            for table, path in paths.items():
                self._summary["bases"][table.name] = {
                    "outside": HadoopFileSystem(self.spark, path).qualified(path)
                }
        return self

    def has(self, table: Table) -> bool:
        return (
            table.name in self._summary["bases"] or table.name in self._summary["parts"]
        )

    def read(self, table: Table) -> DataFrame:
        """Read the table as of the latest commit."""
        base_df = self._rows(table, self._base(table))
        parts = self._parts(table)
        if not parts:
            return base_df
        if not table.key:
            return base_df.unionByName(self._rows(table, parts))
        changes_df = self._rows(
            table.extended(**{_VERSION: "bigint", DELETED: "boolean"}), parts
        )
        unchanged_df = base_df.join(changes_df, list(table.key), "left_anti")
        if len(parts) > 1:
            changes_df = get_latest_per_key(changes_df, table.key, [_VERSION])
        return (
            changes_df.filter(~col(DELETED))
            .select(*table.columns)
            .unionByName(unchanged_df)
        )

    def appended(self, table: Table) -> DataFrame:
        """Return the rows appended to a table, excluding its base."""
        return self._rows(table, self._parts(table))

    def last_appended(self, table: Table) -> DataFrame:
        """Return the rows from the append that was just committed to a table."""
        return self._rows(table, self._parts(table)[-1:])

    def parts(self, table: Table, skip: int = 0) -> list[DataFrame]:
        """Return an append-only table's base and parts as separate DataFrames, oldest first."""
        return [
            read_rows(self.spark, table, path) for path in self.folders(table)[skip:]
        ]

    def folders(self, table: Table) -> list[str]:
        return [self._folder(part) for part in self._base(table) + self._parts(table)]

    def part_versions(self, table: Table) -> list[int]:
        """Return the commit version of each entry in :meth:`parts`, or 0 for an external base."""
        return [
            part.get("version", 0) for part in self._base(table) + self._parts(table)
        ]

    def location(self, table: Table) -> str:
        """Return a glob covering all rows ever appended to a table, for any Parquet reader or file stream."""
        return f"{self.root}/commits/*/changes/{table.name}"

    def commit(
        self,
        changes: Changes = _EMPTY_MAPPING,
        replace: Changes = _EMPTY_MAPPING,
        marks: CommitMetadata = _EMPTY_MAPPING,
    ) -> None:
        """Atomically apply ``changes``, replace the tables in ``replace`` and update ``marks``.

        Changes to a table without a key are appended. Changes to a keyed table must have one row per
        key; each row is upserted, or treated as a delete if its ``DELETED`` column is true.
        """
        manifest = deepcopy(self._summary)
        writes = {}
        version = self.version + 1
        manifest["marks"].update(marks)
        for table, df in changes.items():
            part = {"version": version, "folder": f"changes/{table.name}", "commits": 1}
            writes[part["folder"]] = _to_change_records(df, table, version)
            manifest["parts"][table.name] = [*self._parts(table), part]
        for table, df in replace.items():
            base = {"version": version, "folder": f"whole/{table.name}"}
            writes[base["folder"]] = df.selectExpr(*_build_cast_expressions(table))
            manifest["bases"][table.name], manifest["parts"][table.name] = base, []
        self._write(writes, manifest)

        tables_to_compact = [
            table
            for table in changes
            if table.key and len(self._parts(table)) >= self.compact_after
        ]
        if tables_to_compact:
            self.compact(*tables_to_compact)
        for table in changes:
            if not table.key:
                self._merge_small_parts(table)

    def compact(self, *tables: Table) -> None:
        """Compact each table into one directory. Older commits are retained for readers still using them."""
        self.commit(replace={table: self.read(table) for table in tables})

    def merge_parts(
        self,
        table: Table,
        skip: int,
        sort_fn: Callable[[DataFrame], DataFrame],
        marks: CommitMetadata,
    ) -> None:
        """Merge all but the first ``skip`` entries of :meth:`parts` into one part, ordered by ``sort_fn``."""
        base = self._base(table)
        manifest = deepcopy(self._summary)
        parts = base + self._parts(table)
        merged_part = self._merged(table, parts[skip:])
        if not skip:
            manifest["bases"].pop(table.name, None)
        manifest["parts"][table.name] = [*parts[len(base) : skip], merged_part]
        manifest["marks"].update(marks)
        self._write(
            {merged_part["folder"]: sort_fn(self._rows(table, parts[skip:]))}, manifest
        )

    def publish(self, staging_dir: str, version: int) -> None:
        """Finalize a commit by renaming its staging directory. This is the only step visible to readers."""
        self._files.rename(staging_dir, self._commit_folder(version))

    def _base(self, table: Table) -> list[dict]:
        return (
            [self._summary["bases"][table.name]]
            if table.name in self._summary["bases"]
            else []
        )

    def _parts(self, table: Table) -> list[dict]:
        return self._summary["parts"].get(table.name, [])

    def _commit_folder(self, version: int) -> str:
        return f"{self.root}/commits/{version:012d}"

    def _folder(self, part: dict) -> str:
        return (
            part.get("outside")
            or f"{self._commit_folder(part['version'])}/{part['folder']}"
        )

    def _rows(self, table: Table, parts: list[dict]) -> DataFrame:
        return read_rows(self.spark, table, *map(self._folder, parts))

    def _merge_small_parts(self, table: Table) -> None:
        """Run tiered compaction, merging parts with equal commit counts to limit write amplification.

        The latest part is excluded because :meth:`last_appended` depends on it.
        """
        while len(parts := self._parts(table)) > self.compact_after:
            older_parts, small_parts = (
                parts[: -self.compact_after - 1],
                parts[-self.compact_after - 1 : -1],
            )
            if len({part["commits"] for part in small_parts}) > 1:
                return
            df = self._rows(table, small_parts)
            manifest = deepcopy(self._summary)
            merged_part = self._merged(table, small_parts)
            manifest["parts"][table.name] = [*older_parts, merged_part, parts[-1]]
            self._write(
                {
                    merged_part["folder"]: (
                        df.orderBy(*table.order) if table.order else df
                    )
                },
                manifest,
            )

    def _merged(self, table: Table, parts: list[dict]) -> dict:
        commit_count = sum(part.get("commits", 1) for part in parts)
        return {
            "version": self.version + 1,
            "folder": f"merged/{table.name}",
            "commits": commit_count,
        }

    def _write(self, writes: Mapping[str, DataFrame], manifest: dict) -> None:
        """Write the next commit's DataFrames in parallel, and publish it only if all writes succeed."""
        staging_dir = f"{self.root}/drafts/{uuid4().hex}"
        with ThreadPoolExecutor(max(len(writes), 1)) as pool:
            futures = [
                pool.submit(
                    inheritable_thread_target(self.spark)(df.write.parquet),
                    f"{staging_dir}/{subdir}",
                )
                for subdir, df in writes.items()
            ]
        for future in futures:
            future.result()
        manifest["version"] = self.version + 1
        self._files.write_json(f"{staging_dir}/{_COMMIT_FILE}", manifest)
        self.publish(staging_dir, manifest["version"])
        self._summary = manifest


def _build_cast_expressions(table: Table) -> list[str]:
    return [
        f"CAST(`{column}` AS {data_type}) AS `{column}`"
        for column, data_type in table.types.items()
    ]


def _to_change_records(df: DataFrame, table: Table, version: int) -> DataFrame:
    columns = _build_cast_expressions(table)
    if table.key:
        columns += [
            f"{version}L AS {_VERSION}",
            DELETED if DELETED in df.columns else f"false AS {DELETED}",
        ]
    return df.selectExpr(*columns)
