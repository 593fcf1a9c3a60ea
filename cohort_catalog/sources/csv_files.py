"""Read CSV files from multiple releases in a single scan, parsing each file by its own header."""

from __future__ import annotations

import csv
import io
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cohort_catalog.functions import cells
from cohort_catalog.operators.frames import local_lookup, local_table
from cohort_catalog.sources.layout import SOURCE_FILES, TEXT, SourceFile
from cohort_catalog.sources.release import Release

RECORD_SCHEMA = "object_key string, record_pos bigint, record_text string"

_HEADER_SCHEMA = """
    object_key string, release string, file string, n_expected int, has_marks boolean,
    listed_places array<int>, extra_places array<int>,
    typed_columns array<struct<place: int, column_name: string, spark_type: string>>
"""


@dataclass(frozen=True)
class CsvFile:
    """One of a release's nine source files. `header_line` is None for an empty file."""

    release: str
    name: str
    header_line: str | None

    @property
    def key(self) -> str:
        return f"{self.release}/{self.name}"

    @property
    def source(self) -> SourceFile:
        return SOURCE_FILES[self.name]

    @property
    def header(self) -> list[str]:
        if self.header_line is None:
            return []
        return next(csv.reader(io.StringIO(self.header_line, newline="")), None) or [""]

    @property
    def absent_columns(self) -> list[str]:
        return [column for column in self.source.listed if column not in self.header]

    @property
    def extra_columns(self) -> list[str]:
        return [
            column
            for column in dict.fromkeys(self.header)
            if column not in self.source.listed
        ]

    def places(self, columns: Iterable[str]) -> list[int | None]:
        """Return the index of each column's first occurrence in the header, or None if it is missing."""
        header = self.header
        return [
            header.index(column) if column in header else None for column in columns
        ]


def find_missing_inputs(files: Iterable[CsvFile], release: str) -> list[str]:
    """List a release's missing files and columns. It can be transformed only if nothing is missing."""
    files_by_name = {file.name: file for file in files if file.release == release}
    missing_columns = [
        f"{file.name}: {column}"
        for file in files_by_name.values()
        for column in file.absent_columns
    ]
    return [
        name for name in SOURCE_FILES if name not in files_by_name
    ] + missing_columns


def filter_complete_releases(files: list[CsvFile]) -> list[CsvFile]:
    complete_releases = {
        release
        for release in {file.release for file in files}
        if not find_missing_inputs(files, release)
    }
    return [file for file in files if file.release in complete_releases]


class CsvFiles:
    """A reader for the CSV files of any number of releases.

    `read_records` returns the records of a subset of the files as `object_key, record_pos, record_text`.
    Headers are looked up per record, so column order may differ between releases.
    """

    def __init__(
        self,
        spark: SparkSession,
        files: list[CsvFile],
        read_records: Callable[[list[CsvFile]], DataFrame],
    ):
        self.spark = spark
        self.files = files
        self._read_records = read_records

    @property
    def releases(self) -> list[str]:
        return sorted({file.release for file in self.files})

    def only(self, keys: Collection[str]) -> CsvFiles:
        """Return a reader limited to the given object keys. Other files are not scanned."""
        return CsvFiles(
            self.spark,
            [file for file in self.files if file.key in keys],
            self._read_records,
        )

    def of_releases(self, releases: Collection[str]) -> CsvFiles:
        return self.only({file.key for file in self.files if file.release in releases})

    def records(self) -> DataFrame:
        """Return all raw records, including blank ones."""
        return (
            self._read_records(self.files)
            if self.files
            else local_table(self.spark, [], RECORD_SCHEMA)
        )

    def fields(self, keep_blank: bool = False) -> DataFrame:
        """Split records into `fields` and join their header metadata. Skip blank records unless `keep_blank` is set."""
        records_df = (
            self.records()
            if keep_blank
            else self.records().filter("trim(record_text) <> ''")
        )
        fields_df = records_df.selectExpr(
            "*", f"{cells.split_fields('record_text')} AS fields"
        )
        headers_df = local_lookup(
            self.spark, map(_header_row, self.files), _HEADER_SCHEMA
        )
        return fields_df.join(headers_df, "object_key").selectExpr(
            "*", "size(fields) > n_expected AS overlong"
        )

    def rows(self, source: SourceFile) -> DataFrame:
        """Return a source file's typed rows with `release` and `row_pos`, dropping records with too many fields.

        Missing values, fields absent from truncated records, uncastable values and missing columns are null.
        If the source passes undeclared columns through, `extras` holds their text in the file's `extra_columns` order.
        """
        return (
            self.judged_rows(source)
            .filter("NOT overlong")
            .drop("overlong", "n_misfits")
        )

    def judged_rows(self, source: SourceFile) -> DataFrame:
        """Like `rows`, but keep and flag `overlong` records, and count each other row's cast failures in `n_misfits`."""
        source_files = self.only(
            {file.key for file in self.files if file.source is source}
        )
        raw_exprs = []
        cast_exprs = []
        cast_failure_exprs = []
        for index, (column, spark_type) in enumerate(source.columns.items()):
            raw_exprs.append(f"get(fields, listed_places[{index}]) AS {column}_cell")
            cast_exprs.append(
                f"{cells.to_type(f'{column}_cell', spark_type, source.marks)} AS {column}"
            )
            if spark_type != TEXT:
                cast_failure_exprs.append(
                    f"int({column} IS NULL AND NOT {cells.is_missing(f'{column}_cell', source.marks)})"
                )
        extra_exprs = []
        if source.passes_to:
            raw_exprs.append(
                "transform(extra_places, place -> get(fields, place)) AS extras"
            )
            extra_exprs.append(
                f"transform(extras, cell -> {cells.to_text('cell', source.marks)}) AS extras"
            )
        df = source_files.fields().selectExpr(
            "release", "record_pos AS row_pos", "overlong", *raw_exprs
        )
        df = df.selectExpr("*", *cast_exprs)
        failure_count_expr = (
            f"IF(overlong, 0, {' + '.join(cast_failure_exprs)}) AS n_misfits"
        )
        return df.selectExpr(
            "release",
            "row_pos",
            *source.columns,
            *extra_exprs,
            "overlong",
            failure_count_expr,
        )

    def side_by_side(self) -> Release:
        """Combine all releases into one set of tables, scoped by the `release` column."""
        return Release(self.spark, self.rows, scope=["release"])

    def release(self, name: str) -> Release:
        release_files = self.of_releases([name])
        return Release(
            self.spark, lambda source: release_files.rows(source).drop("release")
        )


def _header_row(file: CsvFile) -> tuple:
    source = file.source
    column_indices = file.places(source.listed)
    typed_columns = [
        (index, column, spark_type)
        for index, column, spark_type in zip(
            column_indices, source.listed, source.columns.values()
        )
        if index is not None and spark_type != TEXT
    ]
    extra_indices = file.places(file.extra_columns)
    return (
        file.key,
        file.release,
        file.name,
        len(file.header),
        bool(source.marks),
        column_indices,
        extra_indices,
        typed_columns,
    )
