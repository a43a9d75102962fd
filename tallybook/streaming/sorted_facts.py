"""An ingest consumer that keeps its fact table in a bounded number of sorted parts."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from tallybook.functions.times import now
from tallybook.operators.decoding import VIEW_PATH, accepted, triage_facts
from tallybook.operators.facts import clustered
from tallybook.schemas import ARRIVAL_ORDER
from tallybook.sources.store import CommitMetadata, TableStore
from tallybook.sources.workspace import row_count
from tallybook.streaming.consumer import commit_consumed, start_consumer
from tallybook.streaming.ingest import TRACED_FACTS
from tallybook.streaming.runner import StreamConfig


class SortedPart(NamedTuple):
    rows: int
    rewritten: int
    """The total number of rows written by the compactions that produced this part."""


def start_sorted_ingest(
    store: TableStore,
    feed: StreamConfig,
    group: str,
    max_parts: int,
    min_blocks: int = 1,
) -> StreamingQuery:
    """Write each block of the topic as a sorted part, and compact parts until at most ``max_parts`` remain.

    Pre-existing facts and facts added by another job are sorted first. Each compaction is a separate
    commit, so readers always see every fact exactly once.
    """
    if not 0 < max_parts < store.compact_after:
        raise ValueError(f"max_parts must lie between 1 and {store.compact_after - 1}")

    def append_sorted_part(block_df: DataFrame, metadata: CommitMetadata) -> None:
        commit_ts = now()
        facts_df = clustered(
            accepted(block_df).withColumn("ingested_at", commit_ts),
            tie_breaker=struct(*ARRIVAL_ORDER),
        )
        parts = [*_get_sorted_parts(store), SortedPart(row_count(block_df), 0)]
        commit_consumed(
            store,
            block_df,
            group,
            {TRACED_FACTS: facts_df},
            commit_ts,
            {**metadata, **_build_parts_metadata(store, parts)},
        )
        _compact_parts(store, max_parts)

    _compact_parts(store, max_parts)
    return start_consumer(
        store,
        feed,
        group,
        partial(triage_facts, path=VIEW_PATH),
        append_sorted_part,
        min_blocks,
    )


def plan_compaction(parts: list[SortedPart], max_parts: int) -> list[SortedPart]:
    """Return the parts that result from merging the newest ones into a single part.

    Beyond what ``max_parts`` requires, an older part is included only once the rewrite cost of the newer
    parts reaches its row count. This limits write amplification, as the bulk of the table is rarely rewritten.
    """
    remaining_parts = list(parts)
    merged_rows = 0
    rewritten_rows = 0
    while remaining_parts and (
        len(remaining_parts) >= max_parts
        or remaining_parts[-1].rows <= merged_rows + rewritten_rows
    ):
        merged_rows = merged_rows + remaining_parts[-1].rows
        rewritten_rows = remaining_parts.pop().rewritten
    return [*remaining_parts, SortedPart(merged_rows, merged_rows + rewritten_rows)]


def _compact_parts(store: TableStore, max_parts: int) -> None:
    parts = _get_sorted_parts(store)
    if unsorted_parts := store.parts(TRACED_FACTS, skip=len(parts)):
        parts.append(SortedPart(sum(part.count() for part in unsorted_parts), 0))
    if unsorted_parts or len(parts) > max_parts:
        parts = plan_compaction(parts, max_parts) if len(parts) > max_parts else parts
        store.merge_parts(
            TRACED_FACTS, len(parts) - 1, clustered, _build_parts_metadata(store, parts)
        )


def _build_parts_metadata(store: TableStore, parts: list[SortedPart]) -> CommitMetadata:
    """Build metadata for the commit that writes the last of ``parts``. Each part is identified by the version that wrote it."""
    versions = [*store.part_versions(TRACED_FACTS)[: len(parts) - 1], store.version + 1]
    return {
        "sorted_parts": [[version, *part] for version, part in zip(versions, parts)]
    }


def _get_sorted_parts(store: TableStore) -> list[SortedPart]:
    """Return the table's leading parts that were written by this consumer."""
    recorded_parts = zip(
        store.marks.get("sorted_parts", []), store.part_versions(TRACED_FACTS)
    )
    return [
        SortedPart(*part)
        for (version, *part), stored_version in recorded_parts
        if version == stored_version
    ]
