"""Tables that map one-to-one to their source rows. Duplicates, nulls and `row_pos` are preserved."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohort_catalog.functions.text import lower
from cohort_catalog.sources.release import Release


def age_group(release: Release) -> DataFrame:
    return release.agegroup.withColumnsRenamed({"agegroup_id": "id", "label": "name"})


def gender_group(release: Release) -> DataFrame:
    return release.gender.withColumnsRenamed(
        {"gender_id": "id", "label": "name"}
    ).withColumn("name", lower("name"))


def assessment(release: Release) -> DataFrame:
    return release.assessment.withColumnRenamed("assessment_id", "id")


def variant(release: Release) -> DataFrame:
    return release.variant.withColumnRenamed("variant_id", "id")


def variable_enum(release: Release) -> DataFrame:
    """Build the answer options table, replacing null labels with empty strings."""
    column_mapping = {
        "variable_id": "variable",
        "enumeration_code": "code",
        "enumeration_nl": "label_nl",
        "enumeration_en": "label_en",
    }
    return release.enumeration.withColumnsRenamed(column_mapping).fillna(
        "", ["label_nl", "label_en"]
    )


BUILDERS = {
    "age_group": age_group,
    "gender_group": gender_group,
    "assessment": assessment,
    "variant": variant,
    "variable_enum": variable_enum,
}
