"""Base class and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from tillwatch.plans.shop import Shop
from tillwatch.sources.folders import Folder
from tillwatch.sources.schemas import SCHEMAS


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and output tables in one folder.

    Restarting a job on the same folder resumes from its checkpoint. Spark may replay a batch after a restart,
    so `write_batch` must be idempotent: it reads only the output of earlier batches and writes under its own batch ID.
    """

    name: str
    # The stream's source table, and the column that increases with arrival order.
    source_table: str
    arrival_column: str
    output_mode = "append"

    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    @classmethod
    def under(cls, output_folder: Folder, shop: Shop) -> Self:
        """Create the job in a `stream_<name>` subfolder, so that multiple jobs can share an output folder."""
        return cls.for_shop(output_folder / f"stream_{cls.name}", shop)

    @classmethod
    @abstractmethod
    def for_shop(cls, folder: Folder, shop: Shop) -> Self:
        """Create the job with the shop's settings and any lookup tables it needs."""

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming operators, whose state is kept in Spark's state store."""
        return stream

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of the transformed stream to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame | None:
        """Return the current contents of the main output table, or None before the first write."""

    def flush(self) -> None:
        """Write any buffered output so that `result` reflects all rows received so far."""

    def landed(self, landing_folder: Folder) -> DataFrame:
        """Stream Parquet files recursively from the landing folder, using the source table's schema."""
        reader = landing_folder.spark.readStream.schema(SCHEMAS[self.source_table])
        return reader.parquet(landing_folder.path, recursiveFileLookup=True)

    def start(self, stream: DataFrame, **trigger: object) -> StreamingQuery:
        """Start the query on any streaming source. Without a `trigger`, process the available data and stop."""
        return (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", (self.folder / "_checkpoint").path)
            .foreachBatch(self.write_batch)
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def drain(self, landing_folder: Folder) -> None:
        """Process the files that have landed since the last call, and stop."""
        self.start(self.landed(landing_folder)).awaitTermination()


def running_aggregates(
    stream: DataFrame, keys: list[str], *aggregates: Column
) -> DataFrame:
    """Return running `aggregates` and an `is_new` flag for the groups each batch updates. Requires update mode.

    Unlike `dropDuplicates`, partial aggregation combines duplicate keys before the shuffle. A replayed batch keeps
    its original timestamp, so a group is new if its earliest and latest batch timestamps are equal.
    """
    timestamped_df = stream.withColumn("_batch_time", current_timestamp())
    return timestamped_df.groupBy(*keys).agg(
        (F.min("_batch_time") == F.max("_batch_time")).alias("is_new"), *aggregates
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. Requires update mode."""
    return running_aggregates(stream, stream.columns).filter("is_new").drop("is_new")
