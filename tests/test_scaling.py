"""Scalability tests for column pruning, predicate pushdown, shuffle counts and skew handling."""

import re

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daytally.jobs import discover_jobs
from daytally.operators.itemsets import frequent_itemsets
from daytally.operators.ordered import OrderedGroups
from daytally.operators.skew import HotKeys, Lookup
from daytally.settings import MAX_BROADCAST_BYTES
from tests.comparing import collect_sorted_rows


@pytest.fixture
def plan_of(spark, capsys):
    def capture_plan(df: DataFrame) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    yield capture_plan
    spark.conf.unset("spark.sql.debug.maxToStringFields")


@pytest.fixture
def skewed(spark) -> DataFrame:
    key_expr = "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN NULL ELSE id DIV 20 END AS key"
    return spark.range(900).selectExpr(
        "id", key_expr, "nullif(id * 7 % 11, 3) AS value"
    )


def test_query_prunes_unused_columns(spark, small_dir, plan_of):
    plan = plan_of(discover_jobs()["work_by_sex"](spark, small_dir))
    (columns,) = re.findall(r"ReadSchema: struct<(.*)>", plan)

    assert len(columns.split(",")) == 23 + 2
    assert "LessThanOrEqual(telfs,4)" in plan


def test_activity_class_filter_is_pushed_down(spark, odd_dir, plan_of):
    assert "StringStartsWith(activity_code,t05)" in plan_of(
        discover_jobs()["work_spells"](spark, odd_dir)
    )


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("respondent_summary", 0),
        ("activity_long_form", 0),
        ("episode_gaps_overlaps", 1),
        ("work_spells", 1),
    ],
)
def test_number_of_shuffles(spark, odd_dir, plan_of, name, shuffles):
    assert (
        len(
            re.findall(
                r"\(\d+\) Exchange", plan_of(discover_jobs()[name](spark, odd_dir))
            )
        )
        == shuffles
    )


def test_raw_lines_are_parsed_once_without_python_udfs(spark, odd_dir, plan_of):
    plan = plan_of(discover_jobs()["delivered_lines_report"](spark, odd_dir))
    assert plan.count("(raw_line") == 1
    assert "Python" not in plan


def test_lookup_is_broadcast_only_within_size_threshold(
    spark, request, skewed, plan_of
):
    lookup_df = spark.range(-1, 30).selectExpr("id AS key", "id AS floor")
    above_floor = F.col("value") > F.col("floor")
    broadcast_join = Lookup.of(lookup_df).join(skewed, ["key"], "left", above_floor)
    assert "BroadcastHashJoin" in plan_of(broadcast_join)
    expected = collect_sorted_rows(broadcast_join)

    request.getfixturevalue("tight_limits")
    salted_join = Lookup.of(lookup_df).join(skewed, ["key"], "left", above_floor)
    assert "Broadcast" not in plan_of(salted_join)
    assert re.search(r"hashpartitioning\(key#\w+, _salt", plan_of(salted_join))
    assert collect_sorted_rows(salted_join) == expected and len(expected) == 900


def test_large_lookup_join_does_not_auto_broadcast_either_side(spark, plan_of):
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_BYTES.key, "100")
    df = session.range(90).selectExpr("id % 30 AS key")
    lookup_df = session.range(30).selectExpr("id AS key", "id")
    joined = Lookup.of(lookup_df).join(df, ["key"])

    assert len(joined.collect()) == 90
    assert "Broadcast" not in plan_of(joined)


def test_sliced_groups_match_native_window_functions(skewed, tight_limits):
    hot_keys = HotKeys.find(skewed, ["key"])
    value = F.col("value")
    groups = OrderedGroups.of(skewed, hot_keys, ["id"])
    windowed = (
        groups.sum_before("a", value).sum_after("b", value).max_before("c", value)
    )
    window = Window.partitionBy("key").orderBy("id")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, 900)
    expected = skewed.withColumns(
        {
            "a": F.coalesce(F.sum(value).over(preceding), F.lit(0)),
            "b": F.coalesce(F.sum(value).over(following), F.lit(0)),
            "c": F.max(value).over(preceding),
            "d": F.lag(value).over(window),
            "e": F.lead(value).over(window),
        }
    )

    assert sorted(hot_keys.sizes.values()) == [300, 300] and groups.sliced
    assert collect_sorted_rows(
        windowed.previous("d", value).following("e", value).rows
    ) == collect_sorted_rows(expected)


def test_frequent_itemsets_are_correct_when_split_across_tasks(spark):
    baskets = spark.createDataFrame(
        [([0, 1, 2],), ([0, 1, 2, 3],), ([1, 3],), ([],)], "items array<int>"
    )
    actual = frequent_itemsets(
        baskets, width=4, min_count=2, sets_per_task=3, baskets_per_task=1
    )
    min_support_itemsets = [[0], [2], [3], [0, 1], [0, 2], [1, 2], [1, 3], [0, 1, 2]]
    assert collect_sorted_rows(actual) == sorted(
        [([1], 3), *[(items, 2) for items in min_support_itemsets]]
    )
