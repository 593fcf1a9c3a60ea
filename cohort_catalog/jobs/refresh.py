"""The nightly job: choose a release, then download, transform and upload it."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import SparkSession

from cohort_catalog.jobs.download import download
from cohort_catalog.jobs.publish import Catalog
from cohort_catalog.jobs.status import Refused, RunReport, Status
from cohort_catalog.jobs.transform import transform
from cohort_catalog.sinks.bundle import Bundle
from cohort_catalog.sources.bucket import Bucket
from cohort_catalog.sources.folder import SourceFolder
from cohort_catalog.sources.store import LATEST, choose_release
from cohort_catalog.storage import Location

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Settings:
    """Refresh configuration: the release, paths and enabled stages. Paths may be on any Hadoop file system.

    Each stage persists its output to its own folder, so a later run can resume from any stage. For releases
    already stored as folders, including in an object store, skip the download and point `source_dir` at them.
    """

    source_dir: str
    target_dir: str
    catalog_dir: str
    bucket_dir: str | None = None
    # `latest` for the last name in code-point order, or the exact name of a release.
    release: str = LATEST
    # Skip and report records with too many fields instead of rejecting the release, and never publish.
    debug: bool = False
    download: bool = True
    transform: bool = True
    upload: bool = True

    def __post_init__(self) -> None:
        if self.download and self.bucket_dir is None:
            raise ValueError("the download stage needs a bucket_dir")


def refresh(spark: SparkSession, settings: Settings) -> RunReport:
    """Run the enabled stages, stopping at the first failure."""
    source = Location.of(spark, settings.source_dir)
    target = Location.of(spark, settings.target_dir)
    release = None
    status = Status.SELECTED
    stage = "select"
    try:
        bucket = (
            Bucket.from_parquet(spark, settings.bucket_dir)
            if settings.download
            else None
        )
        release_names = (
            bucket.releases()
            if bucket
            else sorted({*SourceFolder(source).releases(), *target.subfolders()})
        )
        release = choose_release(release_names, settings.release)
        if release is None:
            raise Refused(Status.NO_RELEASE, f"no release matches {settings.release!r}")
        log.info(
            "chose release %s; the last ones are %s",
            release,
            ", ".join(release_names[-5:]),
        )

        if settings.download:
            stage = "download"
            download(bucket, source, releases=[release])
            status = Status.DOWNLOADED
        if settings.transform:
            stage = "transform"
            outcome = transform(
                SourceFolder(source), [release], target, settings.debug
            )[release]
            if isinstance(outcome, Refused):
                raise outcome
            status = Status.TRANSFORMED
        if settings.upload and settings.debug:
            log.warning("debug mode never publishes; the upload stage is left out")
        elif settings.upload:
            stage = "upload"
            bundle = Bundle.current(target.at_key(release))
            if bundle is None:
                raise Refused(
                    Status.INCOMPLETE, f"release {release} has not been transformed"
                )
            Catalog(Location.of(spark, settings.catalog_dir)).publish(bundle)
            status = Status.PUBLISHED
    except Refused as error:
        log.error("the %s stage refused release %s: %s", stage, release, error)
        return RunReport(release, error.status, stage, str(error))
    except Exception as error:
        log.exception("the %s stage failed on release %s", stage, release)
        return RunReport(release, Status.FAILED, stage, str(error))
    return RunReport(release, status)
