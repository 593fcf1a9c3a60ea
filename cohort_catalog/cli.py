"""Command-line interface for jobs and queries. Jobs read a JSON settings file and print their result as JSON."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, replace
from pathlib import Path

from pyspark.sql import SparkSession

from cohort_catalog import __version__
from cohort_catalog.jobs.archive import backfill
from cohort_catalog.jobs.download import download
from cohort_catalog.jobs.refresh import Settings, refresh
from cohort_catalog.jobs.transform import REPORTS
from cohort_catalog.quality.dry_run import validate_releases
from cohort_catalog.ready_made import discover_queries
from cohort_catalog.session import build_session
from cohort_catalog.sources.bucket import Bucket
from cohort_catalog.sources.csv_files import find_missing_inputs
from cohort_catalog.sources.faults import OverlongRecords, strict
from cohort_catalog.sources.folder import SourceFolder
from cohort_catalog.sources.store import choose_release
from cohort_catalog.storage import Location

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(options.log_level)
    return options.run(options)


def _run_job(options: argparse.Namespace) -> int:
    settings = Settings(**json.loads(options.settings.read_text(encoding="utf-8")))
    if options.release:
        settings = replace(settings, release=options.release)
    succeeded, result = options.job(build_session(), settings)
    print(json.dumps(result, ensure_ascii=False))
    return 0 if succeeded else 1


def _list_queries(options: argparse.Namespace) -> int:
    """List the predefined queries."""
    for name, query in discover_queries().items():
        print(f"{name:35}{query.__doc__.splitlines()[0]}")
    return 0


def _run_query(options: argparse.Namespace) -> int:
    """Run a predefined query on a folder of input tables."""
    query = discover_queries()[options.name]
    accepts_output_dir = "output_dir" in inspect.signature(query).parameters
    result = query(
        build_session(),
        options.data_dir,
        **({"output_dir": options.tables} if accepts_output_dir else {}),
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()
    return 0


def _refresh(spark: SparkSession, settings: Settings) -> tuple[bool, dict]:
    """Download, transform and publish one release."""
    report = refresh(spark, settings)
    return report.succeeded, asdict(report)


def _validate(spark: SparkSession, settings: Settings) -> tuple[bool, dict]:
    """Check whether a release would be published, without copying, building or publishing it."""
    source_folder = SourceFolder(Location.of(spark, settings.source_dir))
    store = (
        Bucket.from_parquet(spark, settings.bucket_dir)
        if settings.download
        else source_folder
    )
    release = choose_release(store.releases(), settings.release)
    if release is None:
        return False, {"release": None}
    files = store.files(releases=[release])
    if missing_inputs := find_missing_inputs(files, release):
        return False, {"release": release, "absent": missing_inputs}
    report_dir = (Location.of(spark, settings.target_dir) / REPORTS).fresh("violations")
    try:
        counts = {
            row.rule: row.n_violations
            for row in validate_releases(
                strict(store.open(files)), report_dir
            ).collect()
        }
    except OverlongRecords as error:
        return False, {"release": release, "bad_lines": str(error)}
    return not any(counts.values()), {
        "release": release,
        "violations": counts,
        "report": str(report_dir),
    }


def _backfill(spark: SparkSession, settings: Settings) -> tuple[bool, dict]:
    """Transform every complete release into `<target_dir>/_archive` without publishing."""
    source_root = Location.of(spark, settings.source_dir)
    if settings.download:
        download(Bucket.from_parquet(spark, settings.bucket_dir), source_root)
    bundles = backfill(
        SourceFolder(source_root), Location.of(spark, settings.target_dir) / "_archive"
    )
    return True, {bundle.origin.release: str(bundle.folder) for bundle in bundles}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cohort-catalog", description="Maintain a cohort study's data catalogue."
    )
    parser.add_argument("--version", action="version", version=__version__)
    parser.add_argument(
        "--log-level", default="INFO", choices=["DEBUG", "INFO", "WARNING", "ERROR"]
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    for name, job in {
        "refresh": _refresh,
        "validate": _validate,
        "backfill": _backfill,
    }.items():
        job_parser = subparsers.add_parser(name, help=job.__doc__)
        job_parser.set_defaults(run=_run_job, job=job, release=None)
        job_parser.add_argument("settings", type=Path, help="JSON file of settings")
        if job is not _backfill:
            job_parser.add_argument(
                "--release", help="use this release instead of the one in the settings"
            )

    subparsers.add_parser("list", help=_list_queries.__doc__).set_defaults(
        run=_list_queries
    )
    query_parser = subparsers.add_parser("query", help=_run_query.__doc__)
    query_parser.set_defaults(run=_run_query)
    query_parser.add_argument("name", choices=discover_queries(), metavar="name")
    query_parser.add_argument(
        "data_dir", help="folder of raw_*.parquet and bucket_*.parquet tables"
    )
    query_parser.add_argument(
        "--output",
        help="new folder for the whole result as Parquet; else its first rows are shown",
    )
    query_parser.add_argument(
        "--tables",
        help="folder for the tables, copies or stream state that the query keeps",
    )
    return parser
