"""Tests for the shared DataFrame and join helpers."""

from itertools import accumulate

import pytest
from pyspark.sql.functions import col, spark_partition_id

from cohort_catalog.llm import joins
from cohort_catalog.llm.frames import (
    SizedTable,
    select_exact_columns,
    unpack,
    with_running_total,
)
from cohort_catalog.llm.joins import (
    prefiltered_lookup_join,
    salted_join,
    prefiltered_join,
)
from cohort_catalog.operators.relational import count_per_key
from tests.support import assert_same_rows


def test_selects_columns_by_exact_name_and_preserves_other_columns(spark):
    df = spark.sql("SELECT 1 AS TEXT, 2 AS text, 3 AS row, 4 AS `a.b`")
    selected_df = select_exact_columns(df, "text", whole_row="row")
    assert selected_df.first().text == 2
    unpacked_df = unpack(selected_df, more=col("text") + 3)
    assert unpacked_df.first().asDict() == {
        "TEXT": 1,
        "text": 2,
        "row": 3,
        "a.b": 4,
        "more": 5,
    }


def test_running_total_spans_range_partitions_and_ties(spark, as_if_large):
    df = spark.range(3000).selectExpr("id DIV 2 AS place", "(id DIV 2) % 7 AS amount")
    amounts = [(number // 2) % 7 for number in range(3000)]
    expected = zip(
        (number // 2 for number in range(3000)), amounts, accumulate([0, *amounts])
    )
    assert_same_rows(
        with_running_total(df, ["place"], col("amount"), "start"), list(expected)
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_distributes_skewed_key(
    spark, as_if_large, how
):
    df = spark.range(6000).selectExpr("IF(id % 3 = 0, 7, id % 500) AS key", "id")
    counts_df = count_per_key(df, "key").filter("key < 400")
    joined_rows = (
        salted_join(df, counts_df, "key", "id", how)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert_same_rows([row[:-1] for row in joined_rows], df.join(counts_df, "key", how))
    assert len({row.task for row in joined_rows if row.key == 7}) >= 4


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize("sieve_words", [1, 3, joins.SIEVE_WORDS])
def test_prefiltered_join_matches_plain_join_at_any_filter_saturation(
    spark, as_if_large, monkeypatch, how, sieve_words
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", sieve_words)
    left_df = spark.range(2000).selectExpr(
        "id", "IF(id % 97 = 1, NULL, struct(nullif(id % 900, 0) AS nr)) AS key"
    )
    right_df = spark.range(150).selectExpr(
        "struct(nullif(id % 140 * 7, 0) AS nr) AS key", "array(id) AS found"
    )
    actual_df = prefiltered_join(left_df, SizedTable(right_df, False), "key", how)
    expected_df = left_df.join(right_df, "key", how)
    assert actual_df.dtypes == expected_df.dtypes
    assert_same_rows(actual_df, expected_df)


def test_rows_excluded_by_prefilter_are_not_shuffled(spark, as_if_large):
    left_df = spark.range(5000, numPartitions=1)
    right_df = spark.range(0, 5000, 50).selectExpr("id", "true AS found")
    joined_rows = (
        prefiltered_join(left_df, SizedTable(right_df, False), "id", "left")
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert len({row.task for row in joined_rows if row.found}) > 1
    assert len({row.task for row in joined_rows if not row.found}) == 1


def test_prefiltering_with_salting_preserves_all_matches(spark, too_large_to_broadcast):
    df = spark.range(6000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id ELSE id % 50 END AS key", "id"
    )
    counts_df = count_per_key(df, "key").filter("n_rows > 1")
    assert_same_rows(
        prefiltered_lookup_join(df, counts_df, "key", "id"), df.join(counts_df, "key")
    )
