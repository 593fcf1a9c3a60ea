"""Parquet tables with idempotent micro-batch writes."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cohort_catalog.operators.frames import local_lookup, local_table, stored_table
from cohort_catalog.session import n_compute_tasks
from cohort_catalog.sinks.versions import VersionedFolder
from cohort_catalog.sources.folder import StoredFile
from cohort_catalog.storage import Location


class AppendTable:
    """An append-only table partitioned by the optional `partition_by` column, then by batch id."""

    def __init__(self, root: Location, schema: str, partition_by: str | None = None):
        self._root = root
        self._schema = schema
        self._partition_by = [partition_by] if partition_by else []

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Stage the batch and move its partitions into place, skipping any committed by a previous attempt."""
        with self._root.staging() as staging:
            df.write.partitionBy(*self._partition_by).parquet(str(staging))
            moves = [(staging, self._root)]
            if self._partition_by:
                moves = [
                    (entry.location, self._root / entry.name)
                    for entry in staging.entries()
                ]
            for staged_folder, parent in moves:
                if not (parent / f"batch={batch_id}").exists():
                    staged_folder.move_to(parent / f"batch={batch_id}")

    def read(self) -> DataFrame:
        folders = [self._root] if self._root.entries() else []
        return stored_table(
            self._root.spark, folders, f"{self._schema}, batch bigint"
        ).drop("batch")


class UploadTable:
    """A table for one source file, partitioned by release. Reads return only each release's latest upload."""

    def __init__(self, root: Location, schema: str):
        self._root = root
        self._rows = AppendTable(
            root, f"{schema}, upload bigint", partition_by="release"
        )
        self._versions = VersionedFolder(root)

    def append(self, df: DataFrame, files: Sequence[StoredFile], batch_id: int) -> None:
        """Append rows read from a subset of `files`, the current file listing across all releases."""
        uploads = self._uploads() | {file.release: file.upload for file in files}
        self._rows.append(df.join(self._lookup(uploads), "release"), batch_id)
        self._versions.commit(self._root, uploads=uploads)

    def read(self) -> DataFrame:
        # Partition folder names do not distinguish an empty string from null.
        df = self._rows.read().fillna("", "release")
        return df.join(self._lookup(self._uploads()), ["release", "upload"]).drop(
            "upload"
        )

    def _uploads(self) -> dict[str, int]:
        current = self._versions.current()
        return current.details["uploads"] if current else {}

    def _lookup(self, uploads: dict[str, int]) -> DataFrame:
        return local_lookup(
            self._root.spark, uploads.items(), "release string, upload bigint"
        )


@dataclass(frozen=True)
class Bucketing:
    """Bucketing spec for a stream's state table, so that joins shuffle only the batch and never the state.

    Spark keeps bucketing metadata only in its catalog, so a folder is temporarily registered as a table on access.
    """

    schema: str
    keys: tuple[str, ...]
    n_buckets: int

    @classmethod
    def of_stream(cls, folder: Location, schema: str, *keys: str) -> Bucketing:
        """Build a spec from the stream's persisted bucket count, set by the session's parallelism on the first run."""
        config_file = folder / "buckets.json"
        if not config_file.exists():
            config_file.write_json(n_compute_tasks(folder.spark))
        return cls(schema, keys, config_file.read_json())

    def dealt(self, df: DataFrame) -> DataFrame:
        """Repartition by the bucket keys, with one partition per bucket."""
        return df.repartition(self.n_buckets, *self.keys)

    def write_once(self, df: DataFrame, parent: Location, name: str) -> None:
        """Atomically write `df` to `parent / name` unless it already exists. Expects input partitioned by `dealt`."""
        if (parent / name).exists():
            return
        with parent.staging() as staging, _temporary_table_name(
            df.sparkSession
        ) as table_name:
            writer = df.write.bucketBy(self.n_buckets, *self.keys)
            writer.saveAsTable(table_name, format="parquet", path=str(staging))
            staging.move_to(parent / name)

    def read(self, folder: Location) -> DataFrame:
        """Read a folder recursively as a bucketed table."""
        if not folder.entries():
            return local_table(folder.spark, [], self.schema)
        with _temporary_table_name(folder.spark) as table_name:
            path = folder.pattern.replace("\\", "\\\\").replace("'", "\\'")
            folder.spark.sql(
                f"""CREATE TABLE {table_name} ({self.schema}) USING parquet OPTIONS (recursiveFileLookup true)
                    CLUSTERED BY ({", ".join(self.keys)}) INTO {self.n_buckets} BUCKETS LOCATION '{path}'"""
            )
            return folder.spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, leaving its data files intact."""
    name = f"cohort_catalog_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
