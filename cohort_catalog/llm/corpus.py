"""Readers for the Parquet tables in a corpus folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohort_catalog.storage import Location

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
ROW_GROUP_BYTES = 128 * 2**20
BYTES_PER_TASK = 2**20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """`documents.parquet`, with the `DOCUMENT_COLUMNS`."""
    return _read(Location.of(spark, data_dir) / "documents.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `pages.parquet`, which has the columns `page_id, url, html`."""
    return _read(Location.of(spark, data_dir) / "pages.parquet")


def _read(path: Location) -> DataFrame:
    """Read a Parquet table, repartitioning a single small file that would otherwise be processed by one task."""
    df = path.spark.read.parquet(path.pattern)
    entry = path.entry()
    n_tasks = min(
        entry.n_bytes // BYTES_PER_TASK, path.spark.sparkContext.defaultParallelism
    )
    return (
        df
        if entry.is_folder or entry.n_bytes > ROW_GROUP_BYTES or n_tasks < 2
        else df.repartition(n_tasks)
    )
