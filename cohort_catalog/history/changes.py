"""Change detection and persisted version history for variables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, lag, lead, lit, when

from cohort_catalog.operators.frames import local_lookup, stored_table
from cohort_catalog.plans.variables import deduplicate_variables
from cohort_catalog.sinks.versions import VersionedFolder
from cohort_catalog.sources.csv_files import CsvFiles
from cohort_catalog.sources.release import Release
from cohort_catalog.storage import Location

COMPARED_COLUMNS = (
    "variable_name",
    "label",
    "definition_en",
    "definition_nl",
    "section_name",
    "subsection_name",
    "alt_section_name",
    "alt_subsection_name",
)

# These columns are only compared for equality, so they are hashed to reduce shuffle size.
_LONG_COLUMNS = ("definition_en", "definition_nl")
_TRACKED_ATTRIBUTES_EXPR = "struct(name, label, section_name, subsection_name)"
_HISTORY_SCHEMA = """
    variable_id bigint, valid_from string, valid_to string,
    name string, label string, section_name string, subsection_name string
"""


def detect_variable_changes(files: CsvFiles) -> DataFrame:
    """Return the variables added, removed or changed per release: `release, variable_id, change, changed_columns`.

    All releases are compared in one pass. Each window partition holds one variable, with at most one row per release.
    """
    release_names = files.releases
    release_order = local_lookup(
        files.spark,
        zip(release_names, [None, *release_names], [*release_names[1:], None]),
        "release string, previous string, next string",
    )
    compare_exprs = (
        f"unhex(md5({name})) AS {name}" if name in _LONG_COLUMNS else name
        for name in COMPARED_COLUMNS
    )
    snapshots = deduplicate_variables(
        files.side_by_side(), f"struct({', '.join(compare_exprs)}) AS new"
    )
    window = Window.partitionBy("variable_id").orderBy("release")
    timeline = snapshots.join(release_order, "release").withColumns(
        {
            "old": when(
                lag("release").over(window) == col("previous"), lag("new").over(window)
            ),
            "stays": lead("release").over(window).eqNullSafe(col("next")),
        }
    )
    diff_sql = ", ".join(
        f"IF(old IS NULL OR old.{c} <=> new.{c}, NULL, '{c.upper()}')"
        for c in COMPARED_COLUMNS
    )
    changes = timeline.withColumn(
        "columns", expr(f"array_compact(array({diff_sql}))")
    ).selectExpr(
        """stack(2,
               release, variable_id,
               CASE WHEN old IS NULL AND previous IS NOT NULL THEN 'added' WHEN size(columns) > 0 THEN 'changed' END,
               columns,
               next, variable_id, IF(stays, NULL, 'removed'), slice(columns, 1, 0)
           ) AS (release, variable_id, change, changed_columns)"""
    )
    return changes.filter("change IS NOT NULL")


class VariableHistory:
    """An SCD Type 2 table with one row per variable and range of consecutive releases in which it is unchanged.

    Closed records are immutable, so a merge rewrites only the open records.
    """

    def __init__(self, root: Location):
        self._versions = VersionedFolder(root)

    def table(self) -> DataFrame:
        folders = list(self._merges().values())
        closed_paths = [f"{folder}/open=false" for folder in folders]
        return self._read(
            closed_paths + [f"{folder}/open=true" for folder in folders[-1:]]
        )

    def merge(self, name: str, release: Release) -> None:
        """Insert records for new and changed variables, and close the open records of changed and removed ones.

        Releases must be merged in name order. Merging the same release again is a no-op.
        """
        merges = self._merges()
        if name in merges:
            return
        if merges and name < max(merges):
            raise ValueError(
                f"release {name} comes before {max(merges)}, which is already in the history"
            )

        open_records = self._read(
            [f"{merges[max(merges)]}/open=true"] if merges else []
        )
        incoming = deduplicate_variables(
            release, "variable_name AS name", "label", "section_name", "subsection_name"
        )
        joined = open_records.selectExpr(
            "variable_id", "valid_from", f"{_TRACKED_ATTRIBUTES_EXPR} AS old"
        ).join(
            incoming.selectExpr("variable_id", f"{_TRACKED_ATTRIBUTES_EXPR} AS new"),
            "variable_id",
            "full",
        )
        intervals = joined.withColumn("release", lit(name)).selectExpr(
            "variable_id",
            """stack(2, valid_from, IF(old <=> new, NULL, release), old,
                        release, NULL, IF(old <=> new, NULL, new)) AS (valid_from, valid_to, state)""",
        )
        history_records = intervals.filter("state IS NOT NULL").selectExpr(
            "variable_id",
            "valid_from",
            "valid_to",
            "state.*",
            "valid_to IS NULL AS open",
        )
        staging_dir = self._versions.draft()
        history_records.write.partitionBy("open").parquet(str(staging_dir))
        self._versions.commit(staging_dir, merges=merges | {name: staging_dir.name})

    def _merges(self) -> dict[str, str]:
        """Map each merged release to its output folder, in merge order."""
        version = self._versions.current()
        return version.details["merges"] if version else {}

    def _read(self, paths: list[str]) -> DataFrame:
        root = self._versions.root
        return stored_table(
            root.spark,
            [root / path for path in paths if (root / path).exists()],
            _HISTORY_SCHEMA,
        )
