"""Common interface for reading CSV releases from the bucket or a source folder."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from cohort_catalog.sources.csv_files import CsvFile, CsvFiles
from cohort_catalog.sources.layout import SourceFile

LATEST = "latest"


class ReleaseStore(ABC):
    spark: SparkSession

    @property
    @abstractmethod
    def objects(self) -> DataFrame:
        """Recursive listing of the objects in all releases: `object_key, release, path, header_line`."""

    @abstractmethod
    def records_of(self, object_keys: Collection[str]) -> DataFrame:
        """Return `object_key, record_pos, record_text` for the given objects, which must have a header."""

    @abstractmethod
    def releases(self) -> list[str]:
        """Return the release names in code-point order."""

    @abstractmethod
    def files(
        self, *sources: SourceFile, releases: Collection[str] | None = None
    ) -> list[CsvFile]:
        """List existing files for the given sources and releases (all by default). Only headers are read."""

    @abstractmethod
    def open(self, files: list[CsvFile]) -> CsvFiles:
        """Open the given files for reading in place."""

    def read(
        self, *sources: SourceFile, releases: Collection[str] | None = None
    ) -> CsvFiles:
        return self.open(self.files(*sources, releases=releases))


def choose_release(names: Sequence[str], setting: str = LATEST) -> str | None:
    """Resolve `latest` to the last name in code-point order, or a pinned name to its exact match, if any."""
    if setting == LATEST:
        return max(names, default=None)
    return setting if setting in names else None
