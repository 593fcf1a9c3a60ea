"""Build, validate, publish and query the data catalogue of a cohort study on Spark."""

from cohort_catalog.jobs.refresh import Settings, refresh
from cohort_catalog.plans.catalog import CatalogTables
from cohort_catalog.session import build_session
from cohort_catalog.sources.bucket import Bucket
from cohort_catalog.sources.release import Release, parquet_release
from cohort_catalog.storage import Location

__version__ = "0.1.0"

__all__ = [
    "Bucket",
    "CatalogTables",
    "Location",
    "Release",
    "Settings",
    "build_session",
    "parquet_release",
    "refresh",
]
