"""Small synthetic tables covering the edge cases the formats allow. All values, including ids, are test data."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from cohort_catalog.functions.cells import NULL_MARKERS
from cohort_catalog.sources.bucket import OBJECT_SCHEMA
from cohort_catalog.sources.csv_files import RECORD_SCHEMA
from cohort_catalog.sources.layout import SOURCE_FILES
from cohort_catalog.sources.release import parquet_schema

LATEST_RELEASE = "r9 é[x]{y}%41:*"

TEXTS = [
    "Sleep",
    "sleep_q1",
    "asleep at 12",
    "CAFÉ",
    "café",
    " blanks ",
    " ",
    "a,b",
    'say "hi"',
    '"',
    "tab\there",
    "back\\slash\\",
    "two\nlines",
    "crlf\r\nlines",
    "ends\n",
    "\nstarts",
    '"\n\n",x\n',
    "cr\ronly",
    "na",
    "None",
    "😴",
]
NAMES = [
    "Diet",
    "diet",
    "Diet ",
    "Zed",
    "apple",
    "Café",
    "Café",
    "Ａ",
    "𝛽",
    "a,b",
    "x\ny",
    "Lone",
]
BIG_IDS = [-(2**63), -7, 2**31, 2**63 - 1]
NUMERALS = [
    "1970.5",
    "1971.5",
    "-2.5",
    "-0.5",
    "007",
    "3.0",
    "0.5" + "0" * 50 + "1",
    "0" * 50 + "12",
    "2.4" + "9" * 50,
    "9223372036854775807",
    "9223372036854775807.4",
    "-9223372036854775808.5",
]
INVALID_VALUES = [
    "1970-05-01",
    "yes",
    "t",
    "+1",
    " 1",
    "1 ",
    "1e3",
    "1.",
    ".5",
    "١",
    "1\n",
    "9223372036854775808",
    "9223372036854775807.5",
    "9" * 60,
    "9" * 60 + ".5",
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SCHEMAS = {
    f"raw_{source.table}": parquet_schema(source) for source in SOURCE_FILES.values()
} | {
    "bucket_objects": OBJECT_SCHEMA,
    "bucket_records": RECORD_SCHEMA,
}


def write_tables(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write all eleven input tables as Parquet. Tables missing from `rows_by_table` are written empty."""
    for table in _SCHEMAS:
        write_rows(output_dir / f"{table}.parquet", table, rows_by_table.get(table, []))
    return str(output_dir)


def write_rows(path: Path, table: str, rows: list[tuple]) -> None:
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype])
        for name, dtype in map(str.split, _SCHEMAS[table].split(","))
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def tables(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)
    rows_by_table = _generate_parsed_release(rng) | _generate_bucket(rng)
    for rows in rows_by_table.values():
        rng.shuffle(rows)
    return rows_by_table


def _generate_parsed_release(rng: Random) -> dict[str, list[tuple]]:
    def generate_rows(count: int, *column_values: list) -> list[tuple]:
        positions = sorted(
            rng.sample(range(-50, 10**12), count - 3) + [-(2**63), -60, 2**63 - 1]
        )
        return [
            (position, *(rng.choice(values) for values in column_values))
            for position in positions
        ]

    texts = [*TEXTS, "", "NA", None, None]
    names = [*NAMES, "", None, None]
    flags = [True, False, None]
    codes = [1, 2, 3, 10, -1, None]
    variants = [1, 2, 3, 10, 11, 12, 20, 100, -5, 2**40, None]
    variables = [*range(1, 60), *BIG_IDS, None, None]
    participants = [
        *(f"P{number}" for number in range(40)),
        "p1",
        "P1 ",
        "",
        None,
        *["P0"] * 15,
    ]
    return {
        "raw_agegroup": generate_rows(6, codes, ["35-49", "50-69", "35-49 ", "", None]),
        "raw_gender": generate_rows(
            6, codes, ["FEMALE", "Female", "NON DÉCLARÉ", "", None]
        ),
        "raw_assessment": generate_rows(
            9, codes, ["1A", "2A", "1A", "2A", "3A", "2a", None]
        ),
        "raw_variant": generate_rows(16, variants, texts, codes),
        "raw_variable": generate_rows(
            90,
            variables,
            texts,
            texts,
            [*texts, '"long", ' * 4000],
            texts,
            [*variables, 777, *[None] * 6],
            names,
            names,
            [*names, *[None] * 20],
            [*names, "Only alternative", *[None] * 120],
            texts,
        ),
        "raw_enumeration": generate_rows(
            110,
            [*variables, 777],
            [1, 2, None],
            texts,
            ["yes", "", None, "NA", "sleep 12"],
        ),
        "raw_whatwhen": [
            row[1:]
            for row in generate_rows(160, [*variables, 777, *[1] * 20], variants)
        ],
        "raw_who": generate_rows(
            70,
            participants,
            *[codes] * 4,
            [1950, 1960, 1969, 1979, 0, 9999, None],
            *[flags] * 4,
        ),
        "raw_whowhen": generate_rows(260, [*participants, "stranger"], variants),
    }


def _generate_bucket(rng: Random) -> dict[str, list[tuple]]:
    contents: dict[str, list[str | None]] = {
        "readme.txt": ["One folder per release"],
        "zzz": ["Not a release"],
    }
    for release, with_invalid_values, with_extra_fields, with_invalid_keys in [
        ("2022", False, False, True),
        ("2023-12", True, True, True),
        ("2023-12_fix", False, False, False),
        ("2024", True, False, False),
        ("r10", False, True, False),
        (LATEST_RELEASE, False, False, False),
    ]:
        for name, cells in _generate_release_cells(
            rng, with_invalid_values, with_invalid_keys
        ).items():
            contents[f"{release}/{name}"] = _to_csv_lines(
                rng, SOURCE_FILES[name].listed, cells, with_extra_fields
            )

    del contents["r10/whatwhen.csv"]
    contents["r10/gender.csv"][0] = None
    contents["r10/variant.csv"][1:] = []
    contents["r10/variable.csv"][0] = contents["r10/variable.csv"][0].replace(
        "LABEL", "label"
    )
    contents["r10/whowhen.csv"][0] = contents["r10/whowhen.csv"][0].replace(
        "VARIANT_ID", "VARIANT_ID "
    )
    contents["r10/who.csv"].insert(3, contents["r10/who.csv"][0])
    contents["r11/variable.csv"] = [None]
    contents["../who.csv"] = contents["2022/who.csv"]
    for path in ["old", "old/who.csv", "who.csv/copy", "_notes/../a b.txt"]:
        contents[f"{LATEST_RELEASE}/{path}"] = ["", 'an "odd quote', "", "één"]
    contents[f"{LATEST_RELEASE}/"] = [None, "belongs to no object"]

    upload_times = [
        datetime(2022, 1, 1) + timedelta(days=rng.randrange(900)) for _ in contents
    ]
    records = [(key, text) for key, lines in contents.items() for text in lines[1:]] + [
        ("2025/who.csv", "unlisted")
    ]
    return {
        "bucket_objects": [
            (key, uploaded_at, lines[0])
            for (key, lines), uploaded_at in zip(contents.items(), upload_times)
        ],
        "bucket_records": [
            (key, 3 * index - 100, text) for index, (key, text) in enumerate(records)
        ],
    }


def _generate_release_cells(
    rng: Random, with_invalid_values: bool, with_invalid_keys: bool
) -> dict[str, list[list[str]]]:
    """Generate cells for the declared columns of the nine source files.

    The data is valid unless `with_invalid_values` or `with_invalid_keys` is set.
    """

    def make_sampler(*values: object) -> Callable[[], str]:
        return lambda: str(rng.choice(values))

    def generate_rows(keys: list, *samplers: Callable[[], str]) -> list[list[str]]:
        return [[str(key), *(sampler() for sampler in samplers)] for key in keys]

    null_values = ["", "", *rng.sample(NULL_MARKERS, 4)]
    invalid_values = INVALID_VALUES if with_invalid_values else []
    variables = rng.sample([*range(1, 14), *BIG_IDS], 14) + (
        [3, 3, ""] if with_invalid_keys else []
    )
    unknown_ids = [404, "NA"] if with_invalid_keys else []
    gen_variable = make_sampler(*variables, *unknown_ids)
    gen_variant = make_sampler(1, 2, "2.0", 10, *unknown_ids)
    gen_text = make_sampler(*TEXTS, *null_values)
    gen_required_text = make_sampler(*TEXTS)
    gen_name = make_sampler(*NAMES, *null_values)
    gen_number = make_sampler(*NUMERALS, *invalid_values)
    gen_flag = make_sampler(0, 1, "true", "FALSE", "True", *invalid_values[:4])
    gen_nullable_number = make_sampler(*NUMERALS, *null_values, *invalid_values)
    gen_participant = make_sampler(
        *(f"P{n}" for n in range(12)), "p1", "P\n2", "NA", ""
    )

    variable_rows = generate_rows(
        variables,
        gen_required_text,
        gen_text,
        gen_text,
        gen_text,
        make_sampler(*variables, *unknown_ids, *null_values),
        *[gen_name] * 4,
        gen_text,
    )
    for row in variable_rows:
        if row[0] in "1 2 3 4 5 6".split() and rng.random() < 0.8:
            row[1:] = [f"steady {row[0]}", *(rng.choice(null_values) for _ in row[2:])]
    return {
        "agegroup.csv": generate_rows([1, 2], gen_required_text),
        "gender.csv": generate_rows([1, "2.0"], gen_required_text),
        "assessment.csv": generate_rows([1, 2], gen_required_text),
        "variant.csv": generate_rows([1, 2, 10], gen_text, gen_nullable_number),
        "variable.csv": variable_rows,
        "variable-enumeration.csv": generate_rows(
            [gen_variable() for _ in range(15)],
            make_sampler(1, 2, "", *invalid_values),
            gen_text,
            gen_text,
        ),
        "whatwhen.csv": generate_rows(
            [gen_variable() for _ in range(25)] + [777, ""], gen_variant
        ),
        "who.csv": generate_rows(
            [gen_participant() for _ in range(16)],
            gen_number,
            *[gen_nullable_number] * 3,
            gen_number,
            *[gen_flag] * 4,
        ),
        "whowhen.csv": generate_rows(
            [gen_participant() for _ in range(40)], gen_variant
        ),
    }


def _to_csv_lines(
    rng: Random, columns: list[str], rows: list[list[str]], with_extra_fields: bool
) -> list[str | None]:
    """Return a CSV header and records with shuffled and extra columns, redundant quoting, and short and blank records."""

    def format_record(cells: list[str]) -> str:
        needs_quotes = [
            rng.random() < 0.2 or any(special in cell for special in ',"\r\n')
            for cell in cells
        ]
        return ",".join(
            '"' + c.replace('"', '""') + '"' if quote else c
            for c, quote in zip(cells, needs_quotes)
        )

    column_order = rng.sample(range(len(columns)), len(columns))
    extra_columns = rng.sample(
        ["NOTE", "note", "id", "release", "a.b `c`", "x,\ty", "", columns[0]],
        rng.randrange(7),
    )
    lines: list[str | None] = [
        format_record([columns[index] for index in column_order] + extra_columns)
    ]
    for row in rows:
        field_count_delta = (
            rng.randrange(1, 3)
            if with_extra_fields and rng.random() < 0.15
            else -rng.randrange(3)
        )
        cells = [row[index] for index in column_order]
        cells += rng.choices(
            [*TEXTS, "", "", "NA"], k=max(len(extra_columns) + field_count_delta, 0)
        )
        lines += [format_record(cells), *rng.choice([[], [], [], [], [""], ["  "]])]
    return lines
