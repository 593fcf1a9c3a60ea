"""Release layout: the nine source CSV files and their required columns."""

from __future__ import annotations

from dataclasses import dataclass

from cohort_catalog.functions.cells import NULL_MARKERS

NUMBER, FLAG, TEXT = "bigint", "boolean", "string"


@dataclass(frozen=True, eq=False)
class SourceFile:
    """Definition of a source file. Its header lists `columns` in upper case, in any order."""

    table: str
    name: str
    columns: dict[str, str]
    marks: tuple[str, ...] = NULL_MARKERS
    # The entity that this file's extra columns are passed through to.
    passes_to: str | None = None

    @property
    def listed(self) -> list[str]:
        return [column.upper() for column in self.columns]


AGEGROUP = SourceFile(
    "agegroup",
    "agegroup.csv",
    {"agegroup_id": NUMBER, "label": TEXT},
    passes_to="age_group",
)
GENDER = SourceFile(
    "gender",
    "gender.csv",
    {"gender_id": NUMBER, "label": TEXT},
    passes_to="gender_group",
)
ASSESSMENT = SourceFile(
    "assessment",
    "assessment.csv",
    {"assessment_id": NUMBER, "name": TEXT},
    passes_to="assessment",
)
VARIANT = SourceFile(
    "variant",
    "variant.csv",
    {"variant_id": NUMBER, "name": TEXT, "assessment_id": NUMBER},
)
VARIABLE = SourceFile(
    "variable",
    "variable.csv",
    {
        "variable_id": NUMBER,
        "variable_name": TEXT,
        "label": TEXT,
        "definition_en": TEXT,
        "definition_nl": TEXT,
        "subvariable_of": NUMBER,
        "section_name": TEXT,
        "subsection_name": TEXT,
        "alt_section_name": TEXT,
        "alt_subsection_name": TEXT,
        "wiki_hyperlink": TEXT,
    },
)
# "NA" is a valid answer, so null markers are disabled for this file.
ENUMERATION = SourceFile(
    "enumeration",
    "variable-enumeration.csv",
    {
        "variable_id": NUMBER,
        "enumeration_code": NUMBER,
        "enumeration_nl": TEXT,
        "enumeration_en": TEXT,
    },
    marks=(),
    passes_to="variable_enum",
)
WHATWHEN = SourceFile(
    "whatwhen", "whatwhen.csv", {"variable_id": NUMBER, "variant_id": NUMBER}
)
WHO = SourceFile(
    "who",
    "who.csv",
    {
        "participant_id": TEXT,
        "gender": NUMBER,
        "age_group_at1a": NUMBER,
        "age_group_at2a": NUMBER,
        "age_group_at3a": NUMBER,
        "date_of_birth": NUMBER,
        "subcohortgwas": FLAG,
        "subcohortugli": FLAG,
        "subcohortdeep": FLAG,
        "subcohortdag3": FLAG,
    },
)
WHOWHEN = SourceFile(
    "whowhen", "whowhen.csv", {"participant_id": TEXT, "variant_id": NUMBER}
)

SOURCE_FILES: dict[str, SourceFile] = {
    source.name: source
    for source in (
        AGEGROUP,
        GENDER,
        ASSESSMENT,
        VARIANT,
        VARIABLE,
        ENUMERATION,
        WHATWHEN,
        WHO,
        WHOWHEN,
    )
}
