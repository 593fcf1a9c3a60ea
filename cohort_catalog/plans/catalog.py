"""Build all twelve tables of a release, sharing generated ids so that they are consistent across tables."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from cohort_catalog.model import ENTITIES
from cohort_catalog.operators.frames import materialize
from cohort_catalog.operators.numbering import number_rows
from cohort_catalog.plans import code_lists, filing, participants, variables
from cohort_catalog.session import memoize_step
from cohort_catalog.sources.release import Release


class CatalogTables(Mapping[str, DataFrame]):
    """The twelve tables by entity name, projected with `select_published_columns`. No validation is performed.

    A table whose key is generated from row order at publish time also keeps `row_pos`.
    Each table, and the ids it depends on, is built once, on first access. Access is thread-safe,
    so small tables can be written while the large ones are still being sorted.
    """

    def __init__(self, release: Release):
        self._scope = release.scope
        # Four tables need only the filing columns. Materialize those so the long definitions are parsed just once.
        pruned_release = memoize_step(
            lambda: release.replace(
                variable=materialize(filing.select_filing_columns(release))
            )
        )
        sections = memoize_step(lambda: filing.section(pruned_release()))
        subsections = memoize_step(lambda: filing.sub_section(pruned_release()))
        numbered = memoize_step(
            lambda: participants.numbered_participants(
                release, *participants.PUBLISHED_NAMES
            )
        )
        self._builders = {
            **{
                entity: partial(builder, release)
                for entity, builder in code_lists.BUILDERS.items()
            },
            "section": sections,
            "sub_section": subsections,
            "tree": memoize_step(
                lambda: filing.tree(pruned_release(), sections(), subsections())
            ),
            "subsection_variable": memoize_step(
                lambda: filing.subsection_variable(pruned_release(), subsections())
            ),
            "variable": lambda: variables.variable(release, subsections()),
            "who": lambda: participants.who(numbered()),
            "who_when": memoize_step(
                lambda: participants.numbered_facts(release, numbered())
            ),
        }

    def __getitem__(self, entity: str) -> DataFrame:
        order_cols = ("row_pos",) if ENTITIES[entity].key.auto else ()
        return select_published_columns(
            entity, self._builders[entity](), (*self._scope, *order_cols)
        )

    def __iter__(self) -> Iterator[str]:
        return iter(ENTITIES)

    def __len__(self) -> int:
        return len(ENTITIES)


def build_row_level_entities(release: Release) -> dict[str, DataFrame]:
    """Build the entities that map one-to-one to source rows, keeping `row_pos`, without joins or sorts.

    As a result, `variable` lacks its two array columns and `who` lacks `ll_nr`.
    """
    renamed = {
        "variable": variables.rename_variable_columns(release.variable),
        "who": participants.who(release.who),
    }
    return {
        entity: builder(release) for entity, builder in code_lists.BUILDERS.items()
    } | renamed


def select_published_columns(
    entity: str, df: DataFrame, scope: tuple[str, ...] = ()
) -> DataFrame:
    """Select the scope columns, the entity's declared columns and `extras` if the source provides it."""
    extras = ["extras"] if "extras" in df.columns else []
    return df.select(*scope, *ENTITIES[entity].columns, *extras)


def with_computed_columns(entity: str, df: DataFrame) -> DataFrame:
    attributes = ENTITIES[entity].attributes
    return df.select(
        "*",
        *(
            expr(attr.expression).alias(attr.name)
            for attr in attributes
            if attr.expression
        ),
    )


def with_generated_key(entity: str, df: DataFrame) -> DataFrame:
    """Prepend the entity's surrogate key, which its source lacks: the row number by `row_pos`, as a string."""
    key = ENTITIES[entity].key
    numbered = number_rows(
        df.select("row_pos", struct("*").alias("row")), ["row_pos"], "place"
    )
    return numbered.select(col("place").cast("string").alias(key.name), "row.*")
