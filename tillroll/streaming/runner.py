"""Run streaming queries with exactly-once writes to warehouse tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillroll.models.marketplace import Marketplace
from tillroll.operators.joins import apply_bloom_filter, null_safe_join
from tillroll.session import STREAM_DEFAULTS, default_settings
from tillroll.sources.folder import InputFolder
from tillroll.storage import files
from tillroll.storage.scratch import materialize, temporary_copies
from tillroll.storage.table import CommitMetadata, Table
from tillroll.storage.warehouse import Warehouse


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch with idempotent writes. The batch ID is committed with the data, so replays are skipped."""

    stream: str
    number: int
    rows: DataFrame

    def append(self, table: Table, df: DataFrame) -> None:
        if self._is_new_to(table):
            table.append(df, self._receipt)

    def upsert(
        self,
        table: Table,
        df: DataFrame,
        removing: DataFrame | None = None,
        notes: CommitMetadata | None = None,
    ) -> None:
        if self._is_new_to(table):
            table.upsert(df, removing, {**(notes or {}), **self._receipt})

    def accumulate(
        self,
        table: Table,
        increments: DataFrame,
        aggregate: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Merge ``increments`` into the stored totals. ``aggregate`` must reduce any mix of both to one row per key."""
        if table.exists():
            increments = materialize(aggregate(increments), "additions")
            keys = increments.select(*table.key)
            existing = null_safe_join(
                apply_bloom_filter(table.read(), keys), keys, table.key, "left_semi"
            )
            increments = increments.unionByName(existing)
        self.upsert(table, aggregate(increments))

    @property
    def _receipt(self) -> CommitMetadata:
        return {f"last_batch_of_{self.stream}": self.number}

    def _is_new_to(self, table: Table) -> bool:
        last_batch_id = table.notes.get(f"last_batch_of_{self.stream}")
        return last_batch_id is None or last_batch_id < self.number


@dataclass(frozen=True)
class StreamRunner:
    """Reads streams from ``source`` and stores their checkpoints in ``warehouse``.

    By default a run processes the available data and stops. Set ``every`` to a trigger interval,
    such as "1 minute", to keep polling.
    """

    source: InputFolder
    warehouse: Warehouse
    files_per_batch: int | None = None
    every: str | None = None

    @property
    def source_options(self) -> dict[str, str | int]:
        # By default Spark skips files a week older than the newest it has seen; late files must always be processed.
        options: dict[str, str | int] = {"maxFileAge": "36500d"}
        if self.files_per_batch:
            options["maxFilesPerTrigger"] = self.files_per_batch
        return options

    def read(self, table_name: str) -> DataFrame:
        return self.source.stream(table_name, **self.source_options)

    def static_tables(self) -> Marketplace:
        """Return static tables over the current contents of the input folder."""
        return Marketplace(self.source.read)

    def run(
        self,
        name: str,
        stream: DataFrame,
        process_batch: Callable[[MicroBatch], None],
        prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Call ``process_batch`` on each batch of new or updated rows, resuming from the checkpoint for ``name``."""

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Materialize so stateful operators run exactly once per batch. Read the result through the caller's
            # session because the streaming session disables adaptive query execution, and with it skew handling.
            with temporary_copies():
                process_batch(
                    MicroBatch(
                        name,
                        batch_id,
                        materialize(
                            prepare(batch_df), "batch", reader=self.warehouse.spark
                        ),
                    )
                )

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode("update")
            .foreachBatch(run_batch)
            .trigger(**trigger)
        )
        checkpoint = self.warehouse.path("_checkpoints", name)
        with default_settings(self.warehouse.spark, STREAM_DEFAULTS):
            query = writer.start(checkpointLocation=checkpoint)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not files.glob_paths(
            self.warehouse.spark, files.join(checkpoint, "commits", "*")
        ):
            # No input files have arrived yet. Run an empty batch before batch 0 so the output tables exist for readers.
            run_batch(
                self.warehouse.spark.createDataFrame([], stream.schema).limit(0), -1
            )
