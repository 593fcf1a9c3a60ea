"""A small synthetic release and its twelve expected output tables."""

from __future__ import annotations

from pathlib import Path

INPUT_FILES = {
    "agegroup.csv": "AGEGROUP_ID,LABEL\n1,0-17\n2,18-64\n",
    "gender.csv": "GENDER_ID,LABEL\n1,MALE\n2,Female\n",
    "assessment.csv": "ASSESSMENT_ID,NAME\n1,1A\n2,2A\n",
    "variant.csv": "VARIANT_ID,NAME,ASSESSMENT_ID\n1,visit,1\n2,form,2\n10,extra,\n",
    "variable.csv": (
        "VARIABLE_ID,VARIABLE_NAME,LABEL,DEFINITION_EN,DEFINITION_NL,SUBVARIABLE_OF,"
        "SECTION_NAME,SUBSECTION_NAME,ALT_SECTION_NAME,ALT_SUBSECTION_NAME,WIKI_HYPERLINK\n"
        '1,height,Height,"Height, ""barefoot""",Lengte,,Physical,Body,Lifestyle,Diet,w/body\n'
        "2,meals,Meals,Meals a day,Maaltijden,,Lifestyle,Diet,,,\n"
        "3,snacks,NA,,,2,Lifestyle,Diet,Physical,Diet,w/diet\n"
        "4,glucose,Glucose,,,,blood,Sugar,,Fasting,w/sugar\n"
        "5,loose,Loose,,,2,,,,,\n"
    ),
    "variable-enumeration.csv": (
        "VARIABLE_ID,ENUMERATION_CODE,ENUMERATION_NL,ENUMERATION_EN\n2,1,één,one\n2,9,NA,N/A\n3,,,unknown\n"
    ),
    "whatwhen.csv": "VARIABLE_ID,VARIANT_ID\n1,2\n1,10\n1,1\n1,2\n2,1\n4,10\n99,1\n",
    "who.csv": (
        "PARTICIPANT_ID,GENDER,AGE_GROUP_AT1A,AGE_GROUP_AT2A,AGE_GROUP_AT3A,DATE_OF_BIRTH,"
        "SUBCOHORTGWAS,SUBCOHORTUGLI,SUBCOHORTDEEP,SUBCOHORTDAG3\n"
        "P30,2,2,2,,1970,1,0,0,1\nP10,1,1,2,2,1995,0,1,0,0\nP20,2,2,,,1960,0,0,1,0\n"
    ),
    "whowhen.csv": "PARTICIPANT_ID,VARIANT_ID\nP10,2\nP30,10\nP99,1\nP10,1\nP30,1\nP10,2\n",
}

EXPECTED_TABLES = {
    "age_group": [(1, "0-17"), (2, "18-64")],
    "gender_group": [(1, "male"), (2, "female")],
    "assessment": [(1, "1A"), (2, "2A")],
    "variant": [(1, "visit", 1), (2, "form", 2), (10, "extra", None)],
    "section": [(0, "Lifestyle"), (1, "Physical"), (2, "blood")],
    "sub_section": [
        (0, "Body", "w/body"),
        (1, "Diet", None),
        (2, "Fasting", "w/sugar"),
        (3, "Sugar", "w/sugar"),
    ],
    "tree": [(0, 0, 1), (1, 1, 0), (2, 1, 1), (3, 2, 3)],
    "subsection_variable": [
        (0, 0, 1),
        (1, 1, 1),
        (2, 1, 2),
        (3, 1, 3),
        (4, 2, 4),
        (5, 3, 4),
    ],
    "variable": [
        (1, "height", "Height", "1,10,2", 'Height, "barefoot"', "Lengte", None, "0,1"),
        (2, "meals", "Meals", "1", "Meals a day", "Maaltijden", None, "1"),
        (3, "snacks", None, None, None, None, 2, "1,1"),
        (4, "glucose", "Glucose", "10", None, None, None, "3,2"),
        (5, "loose", "Loose", None, None, None, 2, ""),
    ],
    "variable_enum": [
        (2, 1, "één", "one"),
        (2, 9, "NA", "N/A"),
        (3, None, "", "unknown"),
    ],
    "who": [
        (0, 2, 2, 2, None, 1970, True, False, False, True),
        (1, 1, 1, 2, 2, 1995, False, True, False, False),
        (2, 2, 2, None, None, 1960, False, False, True, False),
    ],
    "who_when": [(0, 0, 10), (1, 0, 1), (2, 1, 2), (3, 1, 1), (4, 1, 2)],
}


def write_release(
    release_dir: Path, overrides: dict[str, str | None] | None = None
) -> None:
    """Write the release files with `overrides` applied. An override of None omits the file."""
    release_dir.mkdir(parents=True, exist_ok=True)
    for file_name, text in (INPUT_FILES | (overrides or {})).items():
        if text is not None:
            (release_dir / file_name).write_bytes(text.encode())


def with_appended_records(file_name: str, *records: str) -> dict[str, str]:
    return {
        file_name: INPUT_FILES[file_name] + "".join(f"{record}\n" for record in records)
    }


def with_replaced_text(file_name: str, old: str, new: str) -> dict[str, str]:
    assert old in INPUT_FILES[file_name]
    return {file_name: INPUT_FILES[file_name].replace(old, new, 1)}
