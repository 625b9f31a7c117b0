"""Tests for the standard reports, using small inputs and hand-computed expected values."""

import pytest

from scoretape.plans.students import reports
from scoretape.plans.students.columns import EDUCATION_LEVEL_COL, PREP_COURSE_COL
from scoretape.sources.datasets import SCHEMAS
from scoretape.sources.literals import create_literal_df
from tests.helpers import make_dataset_df, rows


@pytest.fixture
def regions(spark):
    lookup_rows = [
        ("a", "Łęki", "Dolne", 1000),
        ("b", "Łęki", "Dolne", 2002),
        ("c", "Łęki", "Górne", 500),
    ]

    def build_report(scores_by_level):
        results = [
            {EDUCATION_LEVEL_COL: level, "math_score": score}
            for level, scores in scores_by_level.items()
            for score in scores
        ]
        demographics_df = create_literal_df(
            spark, lookup_rows, SCHEMAS["parent_demographics"]
        )
        return reports.rank_regions(
            make_dataset_df(spark, "student_results", results), demographics_df
        ).collect()

    return build_report


def test_mean_rounds_half_away_from_zero(regions):
    report = regions({"a": [50, 50, 50, 51], "c": [0, 0, 0, -1]})
    assert [row.Avg_Math_Score for row in report] == [50.3, -0.3]


def test_null_score_counts_toward_average_salary_but_not_student_count(regions):
    assert regions({"a": [70, None, None], "b": [None]}) == [
        ("Dolne", "Łęki", 70.0, 1251.0, 1)
    ]


def test_region_without_scores_sorts_last(regions):
    assert regions({"a": [None], "c": [0]}) == [
        ("Górne", "Łęki", 0.0, 500.0, 1),
        ("Dolne", "Łęki", None, 1000.0, 0),
    ]


def test_levels_missing_from_lookup_are_dropped(regions):
    assert regions({"A": [90], "a ": [90], None: [90]}) == []


def test_high_scorer_filter_requires_score_above_threshold_and_exact_labels(spark):
    candidates = [("female", "none", score) for score in (None, 80, 81, 999)]
    candidates += [
        ("male", "none", 90),
        ("Female", "none", 90),
        ("female", None, 90),
        ("female", "finished", 90),
    ]
    results_df = create_literal_df(
        spark, candidates, f"gender string, {PREP_COURSE_COL} string, math_score int"
    )
    assert rows(
        reports.filter_unprepared_high_scorers(results_df, ["female"]).select(
            "math_score"
        )
    ) == [(81,), (999,)]


def test_empty_level_list_matches_no_rows(spark):
    results_df = make_dataset_df(
        spark,
        "student_results",
        [{EDUCATION_LEVEL_COL: "a"}, {EDUCATION_LEVEL_COL: None}],
    )
    assert [
        reports.filter_by_education_level(results_df, levels).count()
        for levels in (["a"], [])
    ] == [1, 0]
