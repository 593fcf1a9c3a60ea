"""Shared stream readers and the base class for starting and resuming streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from cohort_catalog.sources.folder import SourceFolder
from cohort_catalog.sources.layout import SourceFile
from cohort_catalog.sources.lines import scan_lines
from cohort_catalog.sources.release import parquet_path, parquet_schema
from cohort_catalog.storage import Location

MAX_BYTES_PER_BATCH = 256 * 2**30


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in one folder.

    Spark may replay the last micro-batch on restart, so `apply` must be idempotent.
    """

    def __init__(self, folder: Location):
        self.spark = folder.spark
        self.folder = folder

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def table(self) -> DataFrame:
        """Read the current result table."""

    def start(self, stream_df: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start or resume the query. Keyword arguments are passed to `DataStreamWriter.trigger`."""
        writer = stream_df.writeStream.trigger(**trigger)
        return (
            writer.option("checkpointLocation", str(self.folder / "checkpoint"))
            .foreachBatch(self.apply)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> Self:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self


def read_line_stream(
    source: SourceFolder, file: SourceFile, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of `file` from every release. Spark tracks files by path, so overwrites are not detected."""
    return scan_lines(
        _stream_reader(source.spark, files_per_batch),
        f"{source.root.pattern}/*/{file.name}",
    )


def read_row_stream(
    spark: SparkSession,
    folder: str,
    file: SourceFile,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from one table of a Parquet release as files are added to it."""
    parent, _, name = Location.of(spark, parquet_path(folder, file)).pattern.rpartition(
        "/"
    )
    # Use a glob so that the streaming source path can be either a single file or a folder.
    return (
        _stream_reader(spark, files_per_batch)
        .schema(parquet_schema(file))
        .parquet(f"{parent}/{{{name}}}")
    )


def _stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": MAX_BYTES_PER_BATCH}
    )
    # The default maxFileAge silently skips files more than a week older than the newest one.
    return spark.readStream.options(
        maxFileAge="36500d", recursiveFileLookup=True, **limit
    )
