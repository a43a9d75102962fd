"""End-to-end pipeline with four streaming stages: posting, publishing, fact ingestion and balance projection."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallybook.operators.decoding import VIEW_PATH
from tallybook.operators.journal import projection_status
from tallybook.schemas import JOURNAL, PROJECTION, RUNNING_STATE
from tallybook.sources.store import CommitMetadata, TableStore
from tallybook.streaming.capture import ChangePublisher
from tallybook.streaming.ingest import start_ingest
from tallybook.streaming.posting import start_posting
from tallybook.streaming.projection import start_projection
from tallybook.streaming.runner import StreamConfig, await_all, start_idempotent_stream


class LedgerPipeline:
    """Manages the stages and their stores. Each stage consumes upstream commits from its own checkpoint."""

    def __init__(self, journal: TableStore, folder: str):
        self.journal = journal
        self.publisher = ChangePublisher(TableStore(journal.spark, f"{folder}/topics"))
        self.facts = TableStore(journal.spark, f"{folder}/facts")
        self.balances = TableStore(journal.spark, f"{folder}/balances")

    def run(self, requests_config: StreamConfig) -> None:
        """Process available data through all stages or, with a trigger interval, run until any query terminates."""
        stages = (self._start_posting, self._start_publishing, self._start_consumers)
        if not requests_config.interval:
            for start_stage in stages:
                await_all(start_stage(requests_config))
            return
        with ExitStack() as stack:
            queries: list[StreamingQuery] = []
            for query in (
                query
                for start_stage in stages
                for query in start_stage(requests_config)
            ):
                stack.callback(query.stop)
                queries.append(query)
            while not any(query.awaitTermination(1) for query in queries):
                continue

    def require_in_step(self) -> None:
        """Raise an error unless the projection matches the running state for every account that was posted to."""
        posted_accounts_df = (
            self.journal.appended(JOURNAL).select("account_id").distinct()
        )
        running_state_df = self.journal.read(RUNNING_STATE).join(
            posted_accounts_df, "account_id", "left_semi"
        )
        mismatch = (
            projection_status(self.balances.read(PROJECTION), running_state_df)
            .filter("status != 'in_sync'")
            .first()
        )
        if mismatch:
            raise RuntimeError(
                f"the projection does not equal the running state, for example: {mismatch}"
            )

    def _start_posting(self, requests_config: StreamConfig) -> list[StreamingQuery]:
        return [start_posting(self.journal, requests_config)]

    def _start_publishing(self, requests_config: StreamConfig) -> list[StreamingQuery]:
        def publish_batch(lines_df: DataFrame, metadata: CommitMetadata) -> None:
            self.publisher.publish_lines(lines_df, "c", metadata)

        topic_store = self.publisher.store
        journal_config = StreamConfig(
            self.journal.location(JOURNAL),
            f"{topic_store.root}/checkpoint",
            requests_config.interval,
        )
        return [
            start_idempotent_stream(
                journal_config.follow(topic_store.spark, JOURNAL),
                journal_config,
                topic_store,
                publish_batch,
            )
        ]

    def _start_consumers(self, requests_config: StreamConfig) -> list[StreamingQuery]:
        topic_path = self.publisher.store.location(self.publisher.topic())
        return [
            start_ingest(
                self.facts,
                StreamConfig(
                    topic_path,
                    f"{self.facts.root}/checkpoint",
                    requests_config.interval,
                ),
                VIEW_PATH,
            ),
            start_projection(
                self.balances,
                StreamConfig(
                    topic_path,
                    f"{self.balances.root}/checkpoint",
                    requests_config.interval,
                ),
            ),
        ]
