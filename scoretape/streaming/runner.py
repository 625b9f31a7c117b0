"""Start streaming queries that write to managed tables and store their checkpoints alongside them."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from scoretape.session import scoped_settings
from scoretape.warehouse import Warehouse

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Reports have few groups and are partially aggregated before the shuffle, so they need few state partitions.
_REPORT_STATE_PARTITIONS = 2

BatchHandler = Callable[[DataFrame, int, Warehouse], None]


@dataclass(frozen=True)
class StreamRunner:
    """Runs streaming queries against a warehouse with a shared trigger and checkpoint root.

    With an ``interval`` such as ``"1 minute"``, a query runs until it is stopped; without one, it processes the
    available data and terminates. Checkpoints are stored in ``progress_dir``, which defaults to a location inside
    the schema directory so that they cannot outlive their tables.
    """

    warehouse: Warehouse
    interval: str | None = None
    progress_dir: str | None = None

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        handler: BatchHandler,
        output_mode: str = "append",
        settings: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Start or resume the query. Interrupted batches are retried, so ``handler`` must be idempotent."""

        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            handler(
                batch_df, batch_id, replace(self.warehouse, spark=batch_df.sparkSession)
            )

        writer = (
            stream_df.writeStream.foreachBatch(handle_batch)
            .outputMode(output_mode)
            .option("checkpointLocation", f"{self._progress_root()}/{name}")
            .trigger(
                **(
                    {"processingTime": self.interval}
                    if self.interval
                    else {"availableNow": True}
                )
            )
        )
        with scoped_settings(stream_df.sparkSession, settings or {}):
            return writer.start()

    def start_report(
        self,
        table: str,
        totals: DataFrame,
        finalize: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> StreamingQuery:
        """After each batch, overwrite a table with ``finalize`` applied to a low-cardinality streaming aggregate.

        The running totals are kept in Spark's state store, so an interrupted or retried write loses no data.
        """

        def write_report(
            batch_df: DataFrame, batch_id: int, warehouse: Warehouse
        ) -> None:
            warehouse.overwrite(table, finalize(batch_df))

        self.warehouse.ensure_table(table, finalize(totals).schema)
        return self.start(
            table,
            totals,
            write_report,
            "complete",
            {SHUFFLE_PARTITIONS_KEY: str(_REPORT_STATE_PARTITIONS)},
        )

    def _progress_root(self) -> str:
        return self.progress_dir or f"{self.warehouse.folder()}/_progress"
