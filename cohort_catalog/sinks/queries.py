"""Export a data folder's tables to the folder given by `resolve_output_folder` and read them back for reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohort_catalog.model import ENTITIES
from cohort_catalog.operators.frames import local_table, count_rows_per_frame, union_all
from cohort_catalog.plans import code_lists
from cohort_catalog.plans.catalog import CatalogTables
from cohort_catalog.session import map_concurrently
from cohort_catalog.sinks.tsv import export_tsv, read_export
from cohort_catalog.sources.bucket import Bucket
from cohort_catalog.sources.csv_files import CsvFile
from cohort_catalog.sources.release import parquet_release
from cohort_catalog.storage import resolve_output_folder


def sink_tsv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the variables' free-text columns to TSV, including special characters, and read them back."""
    columns = [
        "row_pos AS id",
        "variable_name AS name",
        "label",
        "definition_en",
        "definition_nl",
        "subvariable_of",
    ]
    root = resolve_output_folder(spark, "export", output_dir)
    export_tsv(parquet_release(spark, data_dir).variable.selectExpr(*columns), root)
    return read_export(root)
