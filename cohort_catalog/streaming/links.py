"""Streaming jobs for typed rows from the two link tables. Use `read_row_stream` as their input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from cohort_catalog.cohort.participation import count_participants_per_id
from cohort_catalog.functions.id_lists import format_id_set, collect_sorted_ids
from cohort_catalog.operators.frames import materialize, stored_table
from cohort_catalog.operators.relational import count_per_key, drop_null_keys, lookup
from cohort_catalog.operators.skew import salted_join
from cohort_catalog.plans.participants import numbered_participants
from cohort_catalog.plans.variables import variant_assessments
from cohort_catalog.session import run_concurrently
from cohort_catalog.sinks.versions import VersionedFolder
from cohort_catalog.sources.release import Release
from cohort_catalog.storage import Location
from cohort_catalog.streaming.job import StreamJob
from cohort_catalog.streaming.tables import AppendTable, Bucketing

_FACT_SCHEMA = "fact_pos bigint, ll_nr bigint, variant_id bigint"
_UNMATCHED_SCHEMA = "fact_pos bigint, participant_id string, variant_id bigint"
_COUNT_SCHEMA = "assessment_id bigint, n_rows bigint, n_participants bigint"
_COUNTED_SCHEMA = "participant_id string, assessment_id bigint, counted_in bigint"
_SET_SCHEMA = "variable_id bigint, variant_ids array<bigint>"
_PARTICIPANT_ASSESSMENT_KEY = ("participant_id", "assessment_id")


class FactRekeying(StreamJob):
    """Replaces participant ids with `ll_nr` on incoming facts by joining to a static participant table."""

    def __init__(self, folder: Location, release: Release):
        super().__init__(folder)
        self._participants = numbered_participants(release).drop("row_pos")
        self._facts = AppendTable(folder / "facts", _FACT_SCHEMA)
        self._unmatched = AppendTable(folder / "quarantine", _UNMATCHED_SCHEMA)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        facts = batch_df.withColumnRenamed("row_pos", "fact_pos")
        joined = materialize(
            salted_join(
                facts, self._participants, ["participant_id"], "fact_pos", "left"
            )
        )
        run_concurrently(
            self.spark,
            lambda: self._unmatched.append(
                joined.filter("ll_nr IS NULL").drop("ll_nr"), batch_id
            ),
            lambda: self._facts.append(
                joined.filter("ll_nr IS NOT NULL").drop("participant_id"), batch_id
            ),
        )

    def table(self) -> DataFrame:
        return self._facts.read()

    def quarantine(self) -> DataFrame:
        """Return the facts with no matching participant, including their private ids."""
        return self._unmatched.read()


class AssessmentCounts(StreamJob):
    """Maintains exact running counts of facts and distinct participants per assessment.

    Already counted participants are tracked in a table rather than in streaming state. Stateful queries
    run without adaptive query execution and deduplicate only after the shuffle, so a skewed participant
    id would cause a straggler task in every batch. That table and the participant counts, which are
    computed once on the first run, are both bucketed, so only the incoming batch is shuffled.
    """

    def __init__(self, folder: Location, release: Release):
        super().__init__(folder)
        self._release = release
        self._versions = VersionedFolder(folder / "counts")
        self._by_pair = Bucketing.of_stream(
            folder, _COUNTED_SCHEMA, *_PARTICIPANT_ASSESSMENT_KEY
        )
        self._by_id = Bucketing.of_stream(
            folder, "participant_id string, n_participants bigint", "participant_id"
        )
        self._by_id.write_once(
            self._by_id.dealt(count_participants_per_id(release)),
            folder,
            "participants",
        )
        self._participants = self._by_id.read(folder / "participants")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        current = self._versions.current()
        if current and current.details["batch_id"] >= batch_id:
            return
        visits = materialize(self.visits(batch_df, batch_id))
        first_visits = visits.filter("counted_in IS NULL").selectExpr(
            *_PARTICIPANT_ASSESSMENT_KEY, f"{batch_id}L AS counted_in"
        )
        self._by_pair.write_once(
            first_visits, self.folder / "counted", f"batch-{batch_id}"
        )

        new_participants_expr = "IF(counted_in IS NULL, n_participants, 0)"
        increments = visits.selectExpr(
            "assessment_id", "n_rows * n_participants", new_participants_expr
        )
        totals = self.table().union(increments).groupBy("assessment_id")
        draft = self._versions.draft()
        totals.agg(
            *(F.sum(column).alias(column) for column in ("n_rows", "n_participants"))
        ).write.parquet(str(draft))
        self._versions.commit(draft, batch_id=batch_id)

    def visits(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return `n_rows` per known participant and assessment, with any earlier batch's id in `counted_in`."""
        visits = count_per_key(
            lookup(batch_df, variant_assessments(self._release), "variant_id", "inner"),
            *_PARTICIPANT_ASSESSMENT_KEY,
        )
        already_counted = self._by_pair.read(self.folder / "counted").filter(
            col("counted_in") < batch_id
        )
        matched_visits = self._by_id.dealt(visits).join(
            self._participants, "participant_id"
        )
        return self._by_pair.dealt(matched_visits).join(
            already_counted, list(_PARTICIPANT_ASSESSMENT_KEY), "left"
        )

    def table(self) -> DataFrame:
        current = self._versions.current()
        return stored_table(
            self.spark, [current.folder] if current else [], _COUNT_SCHEMA
        )


class VariantLists(StreamJob):
    """Maintains each variable's set of variants by upserting every batch into a bucketed table.

    Set union is idempotent, so replaying a batch does not change the result.
    """

    def __init__(self, folder: Location):
        super().__init__(folder)
        self._versions = VersionedFolder(folder / "lists")
        self._by_variable = Bucketing.of_stream(folder, _SET_SCHEMA, "variable_id")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        draft = self._versions.draft()
        self._by_variable.write_once(
            self.merged(batch_df), self._versions.root, draft.name
        )
        self._versions.commit(draft)

    def merged(self, batch_df: DataFrame) -> DataFrame:
        """Return the stored variant sets merged with those in the batch, preserving bucket partitioning."""
        links = drop_null_keys(batch_df, "variable_id", "variant_id")
        updates = self._by_variable.dealt(
            links.groupBy("variable_id").agg(
                collect_sorted_ids("variant_id").alias("arrived")
            )
        )
        union_expr = "coalesce(array_union(variant_ids, arrived), variant_ids, arrived) AS variant_ids"
        return (
            self._sets()
            .join(updates, "variable_id", "full")
            .selectExpr("variable_id", union_expr)
        )

    def table(self) -> DataFrame:
        variants_col = format_id_set(col("variant_ids")).alias("variants")
        return self._sets().select(
            "variable_id", variants_col, expr("bigint(size(variant_ids)) AS n_variants")
        )

    def _sets(self) -> DataFrame:
        current = self._versions.current()
        return (
            self._by_variable.read(current.folder)
            if current
            else stored_table(self.spark, [], _SET_SCHEMA)
        )
