"""Read and write TSV files whose values round-trip unchanged.

Files are UTF-8 with a header. Values containing a tab, quote or line break are quoted, with inner quotes
doubled. Whitespace and backslashes are preserved. Nulls and empty strings are both written as empty fields.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import length, monotonically_increasing_id, struct
from pyspark.sql.types import StringType, StructField, StructType

from cohort_catalog.sinks.versions import VersionedFolder
from cohort_catalog.storage import Location

_TSV_OPTIONS = {
    "sep": "\t",
    "lineSep": "\n",
    "header": True,
    "escape": '"',
    # With the default value, the reader drops a NUL character that follows a quote.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_tsv(
    df: DataFrame, folder: Location, partition_by: Sequence[str] = ()
) -> None:
    """Write one TSV file per task to `folder`, which must not already exist."""
    df.write.partitionBy(*partition_by).options(
        **_TSV_OPTIONS, emptyValue="", extension="tsv"
    ).csv(str(folder))


def write_small_tsv(rows: Iterable[Iterable[object]], file: Location) -> None:
    """Write a header and a few rows of metadata as a single file."""
    buffer = io.StringIO()
    csv.writer(buffer, delimiter="\t", lineterminator="\n").writerows(rows)
    file.write_text(buffer.getvalue())


def read_tsv(
    folder: Location, schema: StructType, check_header: bool = True
) -> DataFrame:
    """Read `write_tsv` output. Fail on malformed values and, if `check_header` is set, on a header mismatch."""
    # Only string columns can contain line breaks; without them, large files remain splittable.
    has_string_columns = any(isinstance(field.dataType, StringType) for field in schema)
    reader = folder.spark.read.options(
        **_TSV_OPTIONS,
        multiLine=has_string_columns,
        enforceSchema=not check_header,
        mode="FAILFAST",
    )
    return reader.schema(schema).csv(folder.pattern)


def written_order() -> Column:
    """Return a sort key that restores write order. It must be selected directly from the result of `read_tsv`."""
    file_sort_keys = [
        length("_metadata.file_name").alias("n_digits"),
        "_metadata.file_name",
        "_metadata.file_block_start",
    ]
    return struct(*file_sort_keys, monotonically_increasing_id().alias("serial"))


def export_tsv(df: DataFrame, root: Location) -> Location:
    """Write and commit a new export version under `root`, and return its folder."""
    versioned_folder = VersionedFolder(root)
    draft_folder = versioned_folder.draft()
    write_tsv(df, draft_folder)
    return versioned_folder.commit(draft_folder, schema=df.schema.jsonValue()).folder


def read_export(root: Location) -> DataFrame:
    """Read the current export with its original column names, even if they differ only in case."""
    version = VersionedFolder(root).current()
    if version is None:
        raise FileNotFoundError(f"nothing has been exported to {root}")
    schema = StructType.fromJson(version.details["schema"])
    positional_schema = StructType(
        [
            StructField(f"column_{index}", field.dataType)
            for index, field in enumerate(schema)
        ]
    )
    return read_tsv(version.folder, positional_schema, check_header=False).toDF(
        *schema.names
    )
