"""Base class for streaming jobs.

Late rows must never be dropped, so a watermark cannot bound a state store. State is kept in the tables
instead, and each micro-batch writes only the keys it contains. Every merge is idempotent and
order-independent, so Spark can safely reprocess a micro-batch after a restart.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickerhouse.functions.dates import fetch_date
from tickerhouse.lake import landing
from tickerhouse.lake.layout import Lake
from tickerhouse.lake.partitioning import Partitioning, by_hash
from tickerhouse.lake.table import Table, Transform
from tickerhouse.runtime import run_concurrently, utc_now
from tickerhouse.sources.raw import RawTables

DEFAULT_BUCKETS = 8


class StreamJob(ABC):
    """A streaming job with a dedicated folder for its tables, quarantine and checkpoint.

    Tables without a time dimension are hash-partitioned by ticker into ``buckets``, which are compacted one
    group at a time. The bucket count is fixed when the stream first runs.
    """

    raw_tables: ClassVar[tuple[str, ...]]
    output: Table

    def __init__(
        self, spark: SparkSession, folder: str | Lake, buckets: int = DEFAULT_BUCKETS
    ) -> None:
        self.spark = spark
        self.lake = folder if isinstance(folder, Lake) else Lake(spark, folder)
        self.buckets = buckets
        self.by_ticker = by_hash("ticker", buckets)
        self.define_tables()

    @abstractmethod
    def define_tables(self) -> None:
        """Set ``output`` and any other tables that the job maintains."""

    def rows(self, raw: RawTables) -> DataFrame:
        """Return the stream whose micro-batches are passed to ``update``. Column pruning only takes effect here."""
        return raw.stream(self.raw_tables[0])

    @abstractmethod
    def update(self, batch_df: DataFrame) -> None:
        """Merge one micro-batch into the stored tables."""

    def read(self) -> DataFrame:
        """Read the job's output table."""
        return self.output.read()

    def start(
        self, input_dir: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Stream the raw tables in ``input_dir`` at an interval such as "5 minutes", or by default until caught up."""
        return self._follow(
            RawTables(self.spark, input_dir), "checkpoint", trigger_interval
        )

    def catch_up(self, input_dir: str) -> None:
        """Resume from the checkpoint, process the files that have arrived since, and stop."""
        self.start(input_dir).awaitTermination()

    def replay(self, raw_batches: Sequence[RawTables]) -> None:
        """Backfill by streaming stored fetches in place, one time range at a time.

        Each range has its own checkpoint, so an interrupted backfill resumes with the remaining ranges.
        """
        for raw_batch in raw_batches:
            range_id = "-".join(
                f"{bound:%Y%m%d%H%M%S}" if bound else "open"
                for bound in (raw_batch.start, raw_batch.end)
            )
            self._follow(raw_batch, f"backfill/{range_id}").awaitTermination()

    def compact(self) -> None:
        """Compact all of the job's tables to keep reads cheap. Do not call this while the job is running."""
        run_concurrently(
            self.spark, *[table.compact for table in self.lake.opened_tables()]
        )

    def _follow(
        self, raw: RawTables, checkpoint_dir: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = self.rows(raw).writeStream.option(
            "checkpointLocation", f"{self.lake.folder}/{checkpoint_dir}"
        )
        return (
            writer.foreachBatch(lambda batch_df, _: self.update(batch_df))
            .trigger(**trigger)
            .start()
        )

    def _table(
        self,
        name: str,
        schema: str,
        keys: Sequence[str],
        partitioning: Partitioning,
        merge_fn: Transform | None = None,
    ) -> Table:
        return self.lake.table(f"live/{name}", schema, keys, partitioning, merge_fn)

    def _quarantine(self, source: str, rejected_df: DataFrame) -> None:
        landing.quarantine(
            self.lake,
            source,
            rejected_df.withColumn("quarantine_date", fetch_date()),
            utc_now(),
        )
