"""Test the generic operators against brute-force results, using Spark settings that simulate large tables."""

from collections import Counter
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cohort_catalog.cohort.availability import count_complete_cases
from cohort_catalog.operators.coverage import (
    SETS_PER_TILE,
    count_members_with_all,
    count_members_with_any,
)
from cohort_catalog.operators.frames import local_table
from cohort_catalog.operators.numbering import number_in_blocks, number_rows
from cohort_catalog.operators.relational import count_per_key, first_per_key, lookup
from cohort_catalog.operators.skew import salted_join
from cohort_catalog.plans.code_lists import gender_group
from cohort_catalog.plans.variables import with_subsection_ids
from cohort_catalog.sources.release import Release, parquet_release
from tests.support import assert_same_rows, final_plan, largest_task_share, settings

pytestmark = pytest.mark.usefixtures("as_if_large")


@given(
    st.sets(
        st.tuples(st.sampled_from(["", "a", "b"]), st.text(max_size=3)), min_size=40
    ),
    st.integers(1, 9),
)
def test_row_numbers_are_consecutive_in_code_point_order_for_any_partitioning(
    spark, rows, n_partitions
):
    df = local_table(spark, rows, "grp string, name string").repartition(n_partitions)
    assert_same_rows(
        number_rows(df, ["grp", "name"]),
        [(i, *row) for i, row in enumerate(sorted(rows))],
    )
    expected_per_group = [
        (sum(other < row and other[0] == row[0] for other in rows), *row)
        for row in rows
    ]
    assert_same_rows(number_rows(df, ["name"], within=["grp"]), expected_per_group)


def test_number_rows_distributes_skewed_key_across_tasks(spark):
    df = spark.range(80_000).selectExpr(
        "IF(id % 2 = 0, 7, id) AS owner", "id AS position"
    )
    assert largest_task_share(number_rows(df, ["owner", "position"], "nr")) < 0.2


def test_number_in_blocks_matches_number_rows_and_distributes_large_file(spark):
    df = (
        spark.range(30_000)
        .filter("id % 7 > 0 AND id NOT BETWEEN 900 AND 2500")
        .repartition(5)
    )
    df = df.selectExpr("IF(id % 10 = 0, 'small', 'large') AS file", "id AS position")
    numbered_df = number_in_blocks(
        df, expr("position DIV 300"), ["position"], "nr", ["file"]
    )
    assert_same_rows(numbered_df, number_rows(df, ["position"], "nr", ["file"]))
    assert largest_task_share(numbered_df.filter("nr >= 0")) < 0.3
    assert "rangepartitioning" not in final_plan(numbered_df)


def test_first_per_key_keeps_first_row_with_null_value(spark):
    rows = [("a", 2, "x"), ("a", 1, None), ("b", 5, "y"), (None, 0, "z")]
    df = local_table(spark, rows, "k string, at int, v string")
    assert_same_rows(first_per_key(df, ["k"], ["at"]), [("a", None), ("b", "y")])


def test_lookup_on_aggregated_table_allows_skew_join_optimization(spark):
    df = spark.range(200_000, numPartitions=8).selectExpr(
        "IF(id % 4 > 0, 1, id) AS key", "xxhash64(id) AS payload"
    )
    counts_df = count_per_key(spark.range(1000).toDF("key"), "key")
    skew_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with settings(spark, skew_settings):
        assert "skew=true" in final_plan(
            lookup(df, counts_df, "key").agg(F.max("payload"), F.sum("n_rows"))
        )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_and_distributes_hot_keys(spark, how):
    left_df = spark.range(1_200_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 5000 END AS key"
    )
    right_df = spark.range(4000).selectExpr("id % 3000 AS key", "id AS partner")
    salted_df = salted_join(left_df, right_df, ["key"], "id", how)
    agg_exprs = ["count(*)", "count(partner)", "bit_xor(xxhash64(id, key, partner))"]
    assert_same_rows(
        salted_df.selectExpr(*agg_exprs),
        left_df.join(right_df, "key", how).selectExpr(*agg_exprs),
    )
    hot_key_partitions_df = (
        salted_df.selectExpr("key", "spark_partition_id() AS task")
        .filter("key = 7")
        .distinct()
    )
    assert hot_key_partitions_df.count() >= 4


@pytest.mark.parametrize("tile", [{}, {"bytes_per_tile": 400, "sets_per_tile": 5}])
def test_coverage_counts_match_brute_force(spark, tile):
    rng = Random(5)
    members = [rng.sample(range(-3, 12), rng.randrange(12)) for _ in range(700)] + [
        [1, 2, 3]
    ] * 333
    sets = [
        (
            rng.choice("aaaaaabcd"),
            sorted(rng.sample(range(-3, 15), rng.randrange(1, 9))),
        )
        for _ in range(40)
    ]
    sets += [("nobody", [99]), ("nothing", [])]
    members_df = local_table(spark, zip(members), "items array<bigint>")
    sets_df = local_table(spark, sets, "key string, items array<bigint>")

    matches = {
        tuple(items): {
            i for i, member in enumerate(members) if set(member) & set(items)
        }
        for _, items in sets
    }
    inputs_by_parity = (
        members_df.selectExpr("*", "size(items) % 2L AS group"),
        sets_df.selectExpr("*", "explode(array(0L, 2L)) AS group"),
    )
    even_counts = [
        (0, items, sum(len(members[i]) % 2 == 0 for i in indices))
        for items, indices in matches.items()
    ]
    assert_same_rows(
        count_members_with_any(*inputs_by_parity, **tile),
        even_counts + [(2, s, 0) for s in matches],
    )
    complete_counts = {
        key: len(
            set.intersection(
                *(matches[tuple(items)] for set_key, items in sets if set_key == key)
            )
        )
        for key in Counter(key for key, _ in sets)
    }
    assert complete_counts["a"] > 0
    assert_same_rows(
        count_members_with_all(members_df, sets_df, **tile),
        list(complete_counts.items()),
    )


def test_lowercasing_ignores_jvm_locale(spark):
    locale_cls = spark._jvm.java.util.Locale
    df = local_table(spark, [("INDÉFINI",)], "label string").repartition(1)
    original = locale_cls.getDefault()
    lowercase_df = gender_group(Release(spark, lambda source: df))
    locale_cls.setDefault(locale_cls.forLanguageTag("tr-TR"))
    try:
        assert lowercase_df.first().name == "indéfini" and lowercase_df.dtypes == [
            ("name", "string")
        ]
    finally:
        locale_cls.setDefault(original)


def test_multi_tile_subsection_without_participants_has_no_complete_cases(
    spark, empty_dir
):
    empty_release = parquet_release(spark, empty_dir)
    ids_df = spark.range(SETS_PER_TILE + 1)
    subsection_exprs = (
        "'large' AS subsection_name",
        "string(NULL) AS alt_subsection_name",
    )
    release = empty_release.replace(
        variable=ids_df.selectExpr("id AS variable_id", *subsection_exprs),
        whatwhen=ids_df.selectExpr(
            "id AS variable_id",
            "explode(array(id % 100, 100 + id DIV 100)) AS variant_id",
        ),
    )
    assert_same_rows(count_complete_cases(release), [("large", SETS_PER_TILE + 1, 0)])


def test_null_alt_subsections_do_not_cause_skew_with_aqe_disabled(spark):
    name_exprs = (
        "string(id % 500) AS subsection_name",
        "IF(id % 50 = 0, string(id % 7), NULL) AS alt_subsection_name",
    )
    release = Release(
        spark,
        lambda source: spark.range(40_000).selectExpr("id AS row_pos", *name_exprs),
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        variables_df = with_subsection_ids(
            release, spark.range(500).selectExpr("id", "string(id) AS name")
        )
        assert largest_task_share(variables_df) < 0.2
        assert variables_df.filter("alt_subsection_id = row_pos % 7").count() == 800
