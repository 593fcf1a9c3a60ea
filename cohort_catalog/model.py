"""Schema of the published catalogue: twelve entities and their attributes.

These definitions drive validation, search, label resolution and the published attribute table.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

READ, COUNT_ONLY = "read", "count"

_SPARK_TYPES = {
    "int": "bigint",
    "bool": "boolean",
    "string": "string",
    "text": "string",
    "xref": "bigint",
    "mref": "string",
}


@dataclass(frozen=True)
class Attribute:
    """A column definition.

    `type` is int, bool, string, text, xref (a foreign key to `target`), mref (a comma-separated list of
    foreign keys) or onetomany (the rows of `target` whose `mapped_by` column references this row).
    """

    name: str
    type: str
    required: bool = False
    key: bool = False
    label: bool = False
    lookup: bool = False
    aggregateable: bool = False
    target: str | None = None
    mapped_by: str | None = None
    # The code list that an integer column's values should come from. Not enforced at publish time.
    codes: str | None = None
    # Values absent from the source are generated at publish time (`auto`) or computed from a SQL `expression`.
    auto: bool = False
    expression: str | None = None
    # The transform assigns consecutive row numbers starting at 0.
    numbered: bool = False
    # Treat an empty cell as an empty string rather than null.
    never_null: bool = False

    @property
    def written(self) -> bool:
        """Whether this column is included in the entity's TSV table."""
        return not (self.auto or self.expression or self.mapped_by)

    @property
    def spark_type(self) -> str:
        return _SPARK_TYPES[self.type]


@dataclass(frozen=True)
class Entity:
    """A published table. `access` controls whether public users can read its rows or only count them."""

    name: str
    attributes: tuple[Attribute, ...]
    access: str = READ

    @property
    def key(self) -> Attribute:
        return next(attribute for attribute in self.attributes if attribute.key)

    @property
    def label(self) -> Attribute:
        """The attribute used as a row's display label when another table references it. Defaults to the key."""
        return next(
            (attribute for attribute in self.attributes if attribute.label), self.key
        )

    @property
    def written(self) -> list[Attribute]:
        return [attribute for attribute in self.attributes if attribute.written]

    @property
    def columns(self) -> list[str]:
        return [attribute.name for attribute in self.written]


def _key_attribute(name: str = "id") -> Attribute:
    return Attribute(name, "int", required=True, key=True, lookup=True)


def _numbered_key_attribute(name: str = "id") -> Attribute:
    return replace(_key_attribute(name), numbered=True)


_NAME_AS_LABEL = Attribute("name", "string", required=True, label=True, lookup=True)

_ENTITIES = (
    Entity("age_group", (_key_attribute(), _NAME_AS_LABEL)),
    Entity("assessment", (_key_attribute(), _NAME_AS_LABEL)),
    Entity("gender_group", (_key_attribute(), _NAME_AS_LABEL)),
    Entity("section", (_numbered_key_attribute(), Attribute("name", "string"))),
    Entity(
        "sub_section",
        (
            _numbered_key_attribute(),
            Attribute("name", "string"),
            Attribute("wiki", "string"),
        ),
    ),
    Entity(
        "subsection_variable",
        (
            _numbered_key_attribute(),
            Attribute("subsection_id", "xref", required=True, target="sub_section"),
            Attribute("variable_id", "xref", required=True, target="variable"),
            Attribute(
                "subsection_agg",
                "string",
                aggregateable=True,
                expression="CAST(subsection_id AS STRING)",
            ),
        ),
    ),
    Entity(
        "tree",
        (
            _numbered_key_attribute(),
            Attribute("section_id", "xref", target="section"),
            Attribute("subsection_id", "xref", target="sub_section"),
        ),
    ),
    Entity(
        "variable",
        (
            _key_attribute(),
            _NAME_AS_LABEL,
            Attribute("label", "string", lookup=True),
            Attribute("variants", "mref", target="variant"),
            Attribute("definition_en", "text"),
            Attribute("definition_nl", "text"),
            Attribute("subvariable_of", "xref", target="variable"),
            Attribute(
                "subvariables",
                "onetomany",
                target="variable",
                mapped_by="subvariable_of",
            ),
            Attribute(
                "options", "onetomany", target="variable_enum", mapped_by="variable"
            ),
            Attribute("subsections", "string", never_null=True),
        ),
    ),
    Entity(
        "variable_enum",
        (
            Attribute("id", "string", required=True, key=True, auto=True),
            Attribute("variable", "xref", required=True, target="variable"),
            Attribute("code", "int"),
            Attribute("label_nl", "string", never_null=True),
            Attribute("label_en", "string", label=True, lookup=True, never_null=True),
        ),
    ),
    Entity(
        "variant",
        (
            _key_attribute(),
            Attribute("name", "string"),
            Attribute("assessment_id", "int", codes="assessment"),
        ),
    ),
    Entity(
        "who",
        (
            _numbered_key_attribute("ll_nr"),
            Attribute("gender_group", "int", required=True, codes="gender_group"),
            Attribute("age_group_at_1a", "int", codes="age_group"),
            Attribute("age_group_at_2a", "int", codes="age_group"),
            Attribute("age_group_at_3a", "int", codes="age_group"),
            Attribute("year_of_birth", "int", required=True),
            Attribute("subcohortgwas_group", "bool", required=True),
            Attribute("subcohortugli_group", "bool", required=True),
            Attribute("subcohortdeep_group", "bool", required=True),
            Attribute("subcohortdag3_group", "bool", required=True),
        ),
        access=COUNT_ONLY,
    ),
    Entity(
        "who_when",
        (
            _numbered_key_attribute(),
            Attribute("ll_nr", "xref", required=True, target="who"),
            Attribute(
                "variant_id",
                "xref",
                required=True,
                aggregateable=True,
                target="variant",
            ),
        ),
        access=COUNT_ONLY,
    ),
)

ENTITIES: dict[str, Entity] = {entity.name: entity for entity in _ENTITIES}
