"""Streaming jobs for release files. Use `read_line_stream` as their input; each file is parsed with its own header.

Downloading a new upload of a file replaces the release's previous data for that file, regardless of its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cohort_catalog.operators.frames import stored_table
from cohort_catalog.operators.relational import drop_null_keys, first_per_key
from cohort_catalog.session import run_concurrently
from cohort_catalog.sinks.versions import VersionedFolder
from cohort_catalog.sources.folder import SourceFolder
from cohort_catalog.sources.layout import VARIABLE, WHOWHEN
from cohort_catalog.storage import Location
from cohort_catalog.streaming.job import StreamJob
from cohort_catalog.streaming.tables import UploadTable

_FACT_SCHEMA = "release string, participant_id string, variant_id bigint"
_VARIABLE_SCHEMA = (
    "id bigint, release string, name string, label string, subvariable_of bigint"
)


class FactLanding(StreamJob):
    """Ingests each participation file once, partitioned by release. Never publish the output: it has private ids."""

    def __init__(self, folder: Location, source: SourceFolder):
        super().__init__(folder)
        self._source = source
        self._facts = UploadTable(folder / "facts", _FACT_SCHEMA)
        self._overlong = UploadTable(
            folder / "quarantine", "release string, record_text string"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        file_listing = self._source.files(WHOWHEN)
        csv_files = self._source.open(file_listing, lines=batch_df)
        overlong_records = (
            csv_files.fields().filter("overlong").select("release", "record_text")
        )
        run_concurrently(
            self.spark,
            lambda: self._overlong.append(overlong_records, file_listing, batch_id),
            lambda: self._facts.append(
                csv_files.rows(WHOWHEN).drop("row_pos"), file_listing, batch_id
            ),
        )

    def table(self) -> DataFrame:
        return self._facts.read()

    def quarantine(self) -> DataFrame:
        """Return the records quarantined as `overlong`."""
        return self._overlong.read()


class CurrentVariables(StreamJob):
    """Maintains a snapshot of the variables in the latest release (by name) that has any, regardless of arrival order.

    Rows from earlier releases are retained as a fallback in case a new upload empties the latest one.
    """

    def __init__(self, folder: Location, source: SourceFolder):
        super().__init__(folder)
        self._source = source
        self._arrived = UploadTable(
            folder / "arrived", f"{_VARIABLE_SCHEMA}, row_pos bigint"
        )
        self._versions = VersionedFolder(folder / "variables")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        file_listing = self._source.files(VARIABLE)
        variables = drop_null_keys(
            self._source.open(file_listing, lines=batch_df).rows(VARIABLE),
            "variable_id",
        )
        columns = [
            "variable_id AS id",
            "release",
            "variable_name AS name",
            "label",
            "subvariable_of",
            "row_pos",
        ]
        self._arrived.append(variables.selectExpr(*columns), file_listing, batch_id)

        all_variables = self._arrived.read()
        snapshot, lineage = all_variables.limit(0), None
        for file in reversed(file_listing):
            release_variables = all_variables.filter(col("release") == file.release)
            if n_rows := release_variables.count():
                snapshot = release_variables
                lineage = [file.release, file.upload, n_rows]
                break
        current = self._versions.current()
        if lineage != (current and current.details["made_of"]):
            draft = self._versions.draft()
            first_per_key(snapshot, ["id"], ["row_pos"]).write.parquet(str(draft))
            self._versions.commit(draft, made_of=lineage)

    def table(self) -> DataFrame:
        current = self._versions.current()
        return stored_table(
            self.spark, [current.folder] if current else [], _VARIABLE_SCHEMA
        )
