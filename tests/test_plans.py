"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql.functions import col, when

from scoretape.plans.market import comparison, refresh, trends
from scoretape.plans.students import rankings, reports
from scoretape.plans.uploads import inspection
from scoretape.session import scoped_settings
from scoretape.sources.literals import create_literal_df
from tests.helpers import get_physical_plan, rows


@pytest.fixture
def plan_of(spark, data_dirs):
    return lambda job: get_physical_plan(job(spark, data_dirs["sf0.001"]))


def get_plan_before_first_shuffle(plan):
    return plan.rpartition("Exchange hashpartitioning")[2]


@pytest.mark.parametrize(
    "job", [reports.higher_education_students, reports.high_scorers_without_prep]
)
def test_filters_are_pushed_down_to_scan(plan_of, job):
    assert re.search(r"PushedFilters: \[(In|IsNotNull)\(", plan_of(job))


def test_regional_report_prunes_columns_and_aggregates_before_join(plan_of):
    plan_below_join = plan_of(reports.regional_report).partition("BroadcastHashJoin")[2]
    assert "partial_sum(math_score" in plan_below_join
    assert (
        "ReadSchema: struct<parental_level_of_education:string,math_score:int>"
        in plan_below_join
    )


@pytest.mark.parametrize(
    "job",
    [
        reports.score_columns,
        reports.students_with_parent_salary,
        refresh.market_wide_to_long,
        inspection.csv_header_cleaning,
    ],
)
def test_row_level_jobs_do_not_shuffle(plan_of, job):
    assert not re.search(r"\bExchange\b", plan_of(job))


@pytest.mark.parametrize(
    "job",
    [
        trends.market_rolling_metrics,
        trends.market_ema_trend,
        trends.market_monthly_bars,
    ],
)
def test_hot_ticker_versions_are_partially_aggregated_before_shuffle(plan_of, job):
    plan = plan_of(job)
    assert "partial_max(struct(" in get_plan_before_first_shuffle(plan)
    assert plan.count("Exchange hashpartitioning") == 2


@pytest.mark.parametrize(
    "job", [rankings.school_top_students, comparison.market_top_movers]
)
def test_top_n_jobs_apply_partial_window_group_limit(plan_of, job):
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan_of(job))


@pytest.mark.parametrize(
    "job",
    [
        inspection.csv_type_inference,
        inspection.json_field_inventory,
        refresh.market_fetch_report,
    ],
)
def test_parsing_uses_no_python_udfs(plan_of, job):
    assert not re.search("Python|Arrow|Pandas", plan_of(job))


def test_results_of_unskewed_schools_are_shuffled_once(spark):
    results_df = spark.range(20_000).selectExpr(
        "id AS record_id", "id % 1000 AS school_id", "id % 101 AS math_score"
    )
    ranked_df = rankings.compute_percentile_ranks(results_df, "math_score")
    assert len(ranked_df.collect()) == 20_000
    shuffles = set(
        re.findall(
            r"Exchange hashpartitioning\((\w+).*plan_id=(\d+)",
            get_physical_plan(ranked_df),
        )
    )
    assert sorted(key for key, _ in shuffles) == ["math_score", "school_id"]


def test_edge_cases_are_ranked_consistently_in_small_and_large_schools(spark):
    def percentile(score, scores):
        return (
            100
            * (sum(other < score for other in scores) + scores.count(score) / 2)
            / len(scores)
        )

    edge_cases = [
        (1, 50),
        (1, 50),
        (1, 60),
        (2, 50),
        (None, 0),
        (None, 0),
        (None, 100),
        (3, None),
        (4, -1),
        (5, 101),
    ]
    results = [
        (record_id, school_id, score)
        for school_id in (1, 2, None)
        for record_id, score in edge_cases
    ]
    results += [(record_id, 2, record_id % 101) for record_id in range(10, 1_000)]
    valid_results = {result for result in results if result[2] in range(101)}
    all_scores = [score for _, _, score in valid_results]
    by_school = {
        school_id: [
            score for _, other_id, score in valid_results if other_id == school_id
        ]
        for school_id in (1, 2)
    }
    expected = {
        (
            record_id,
            school_id,
            score,
            percentile(score, all_scores),
            school_id and percentile(score, by_school[school_id]),
        )
        for record_id, school_id, score in valid_results
    }
    results_df = create_literal_df(
        spark, results, "record_id bigint, school_id bigint, math_score int"
    )
    ranked = rows(rankings.compute_percentile_ranks(results_df, "math_score"))
    assert len(ranked) == len(expected) and set(ranked) == expected


def test_hot_school_with_single_score_is_ranked_with_skew_join(spark):
    is_hot = col("id") % 3 == 0
    results_df = spark.range(90_000).select(
        col("id").alias("record_id"),
        when(is_hot, -1).otherwise(col("id") % 1_000).alias("school_id"),
        when(is_hot, 50).otherwise(col("id") % 101).alias("math_score"),
    )
    scaled_down_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20kb",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20kb",
    }
    with scoped_settings(spark, scaled_down_conf):
        ranked_df = rankings.compute_percentile_ranks(results_df, "math_score")
        assert {
            row.school_percentile for row in ranked_df.collect() if row.school_id == -1
        } == {50.0}
    assert "skew=true" in get_physical_plan(ranked_df)
