"""Read a landing directory as a stream and apply each micro-batch exactly once.

On restart, Spark replays the batch that was in progress. To make writes idempotent, each table
records its last batch ID in the same commit as the data, and replayed batches are skipped.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from hourlake.operators.parts import Parts
from hourlake.sources import files
from hourlake.sources.inputs import read_lines
from hourlake.sources.splits import read_with_small_splits
from hourlake.sources.tables import Table

# Approximate micro-batch size when processing a backlog.
BATCH_BYTES = 64 * 2**30

BATCHES_PER_REWRITE = 32


def _landing_reader(spark: SparkSession, batch_bytes: int) -> DataStreamReader:
    # By default Spark ignores files a week older than the newest. Late files must not be dropped.
    return spark.readStream.options(
        recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    )


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the rows of the Parquet files that arrive in ``path``."""
    return read_with_small_splits(
        spark,
        lambda session: _landing_reader(session, batch_bytes)
        .schema(schema)
        .parquet(path),
    )


def read_lines_stream(
    spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the lines of text files that arrive in ``path``, as ``file`` and ``line_text``."""
    return read_lines(_landing_reader(spark, batch_bytes), path)


@dataclass(frozen=True)
class Batch:
    """One micro-batch of a stream."""

    rows: DataFrame
    stream: str
    number: int

    @property
    def receipt(self) -> dict[str, int]:
        """The idempotency marker to commit as a note with this batch's rows."""
        return {self.stream: self.number}

    def is_new_to(self, table: Table) -> bool:
        """Return whether this batch has not yet been committed to ``table``."""
        return table.note(self.stream, -1) < self.number

    def add_to(self, table: Table, df: DataFrame, parts: Parts | None = None) -> None:
        """Append ``df`` to ``table``, unless this batch is already committed there.

        Periodically the affected partitions are rewritten instead, to compact small files. Given
        ``parts`` sized for the rows, the table also records partition statistics.
        """
        if not self.is_new_to(table):
            return
        if (self.number + 1) % BATCHES_PER_REWRITE:
            table.append(df, notes=self.receipt, parts=parts)
        else:
            partitions = parts.folders if parts else table.days_of(df)
            combined_plan = parts.including(table.parts(partitions)) if parts else None
            combined_df = table.read(partitions).unionByName(
                df.select(*table.layout.schema.names)
            )
            table.replace_days(
                partitions, combined_df, notes=self.receipt, parts=combined_plan
            )


@dataclass(frozen=True)
class StreamConfig:
    """A stream's checkpoint location and trigger interval, such as "5 minutes".

    Without ``every``, the stream processes the available input and then stops.
    """

    checkpoint: str
    every: str | None = None

    def start(
        self,
        stream: DataFrame,
        process_batch: Callable[[Batch], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Run ``process_batch`` on each micro-batch, resuming from the checkpoint if it exists."""

        def dispatch_batch(batch_df: DataFrame, batch_id: int) -> None:
            # A new checkpoint restarts batch IDs at zero, but it also has a new query ID.
            metadata = files.read_text(
                stream.sparkSession, f"{self.checkpoint}/metadata"
            )
            process_batch(
                Batch(batch_df, f"stream {json.loads(metadata)['id']}", batch_id)
            )

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            stream.writeStream.foreachBatch(dispatch_batch)
            .outputMode(output_mode)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )
