"""Test CSV record, field and value parsing against Python's `csv` and `decimal` modules."""

import csv
import io
import re
from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cohort_catalog.functions import cells
from cohort_catalog.operators.frames import local_table
from cohort_catalog.sources.layout import VARIANT
from cohort_catalog.sources.store import choose_release
from tests import awkward
from tests.support import settings

HEADER = "VARIANT_ID,NAME,ASSESSMENT_ID\n"


def collect_variant_rows(files):
    return [
        tuple(row)
        for row in files.rows(VARIANT)
        .orderBy("row_pos")
        .select(*VARIANT.columns)
        .collect()
    ]


def evaluate_expression(spark, expression, values):
    return dict(
        local_table(spark, zip(values), "cell string")
        .selectExpr("cell", expression)
        .collect()
    )


@given(
    st.lists(
        st.from_regex(r"-?[0-9]{1,20}(\.[0459]{1,45})?", fullmatch=True)
        | st.text("-+.01e "),
        min_size=50,
    )
)
def test_numbers_are_rounded_half_to_even_and_must_fit_64_bits(spark, raw_values):
    def reference_parse(text):
        if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
            return None
        value = int(Decimal(text).to_integral_value(ROUND_HALF_EVEN))
        return value if -(2**63) <= value < 2**63 else None

    raw_values += awkward.NUMERALS + awkward.INVALID_VALUES
    assert evaluate_expression(spark, cells.to_number("cell"), raw_values) == {
        text: reference_parse(text) for text in raw_values
    }


def test_flags_accept_1_0_and_case_insensitive_true_false(spark):
    expected = {
        "1": True,
        "tRuE": True,
        "0": False,
        "FALSE": False,
        "yes": None,
        "t": None,
        "1.0": None,
        " 1": None,
    }
    assert evaluate_expression(spark, cells.to_flag("cell"), expected) == expected


def test_only_exact_null_markers_parse_as_null(spark):
    expected = dict.fromkeys(["", *cells.NULL_MARKERS]) | {
        text: text for text in ("None", "na", " NA", " ")
    }
    assert (
        evaluate_expression(spark, cells.to_text("cell", cells.NULL_MARKERS), expected)
        == expected
    )


def test_chooses_lexicographically_last_release_or_exact_pinned_match():
    assert choose_release(["r10", "r9"]) == "r9"
    assert choose_release(["2023-12", "2023-12_fix"], "2023-12") == "2023-12"
    assert choose_release(["2023-12"], "2023") is None
    assert choose_release([]) is None
