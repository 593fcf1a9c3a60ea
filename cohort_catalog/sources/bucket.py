"""The object store that releases are uploaded to, represented as an object listing and a records table."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohort_catalog.sources.csv_files import RECORD_SCHEMA, CsvFile, CsvFiles
from cohort_catalog.sources.layout import SOURCE_FILES, SourceFile
from cohort_catalog.sources.store import ReleaseStore

OBJECT_SCHEMA = "object_key string, last_modified timestamp_ntz, header_line string"


class Bucket(ReleaseStore):
    """A release store whose objects consist of a `header_line` followed by records in `record_pos` order.

    The key prefix before the first slash is the release name. An object with a null header is empty.
    """

    def __init__(self, objects_df: DataFrame, records_df: DataFrame):
        self.spark = objects_df.sparkSession
        self.records = records_df
        # Unlike the `objects` property, this includes objects outside any release.
        self.all_objects = objects_df

    @property
    def objects(self) -> DataFrame:
        return self.all_objects.filter("contains(object_key, '/')").selectExpr(
            "*",
            "substring_index(object_key, '/', 1) AS release",
            "substring(object_key, instr(object_key, '/') + 1) AS path",
        )

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> Bucket:
        """Load a bucket from `bucket_objects.parquet` and `bucket_records.parquet` in `folder`."""
        objects_df = spark.read.schema(OBJECT_SCHEMA).parquet(
            f"{folder}/bucket_objects.parquet"
        )
        return cls(
            objects_df,
            spark.read.schema(RECORD_SCHEMA).parquet(
                f"{folder}/bucket_records.parquet"
            ),
        )

    def releases(self) -> list[str]:
        return sorted(
            row.release for row in self.objects.select("release").distinct().collect()
        )

    def listing(
        self,
        sources: Collection[SourceFile] = (),
        releases: Collection[str] | None = None,
    ) -> DataFrame:
        """List release objects, optionally filtered by source file and release."""
        objects_df = (
            self.objects
            if releases is None
            else self.objects.filter(col("release").isin(*releases))
        )
        return (
            objects_df.filter(col("path").isin([source.name for source in sources]))
            if sources
            else objects_df
        )

    def records_of(self, object_keys: Collection[str]) -> DataFrame:
        return self.records.filter(col("object_key").isin(*object_keys))

    def files(
        self, *sources: SourceFile, releases: Collection[str] | None = None
    ) -> list[CsvFile]:
        objects_df = self.listing(sources or SOURCE_FILES.values(), releases)
        files = (
            CsvFile(*row)
            for row in objects_df.select("release", "path", "header_line").collect()
        )
        return sorted(files, key=lambda file: (file.release, file.name))

    def open(self, files: list[CsvFile]) -> CsvFiles:
        def read_records(selected_files: list[CsvFile]) -> DataFrame:
            return self.records_of(
                [file.key for file in selected_files if file.header_line is not None]
            )

        return CsvFiles(self.spark, files, read_records)
