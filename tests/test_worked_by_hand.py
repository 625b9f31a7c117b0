"""Tests with hand-computed expected values for analyses otherwise checked only against their reference SQL."""

from datetime import date, datetime
from math import nan

from pytest import approx

from scoretape.functions.dates import DateRange
from scoretape.plans.market import agreement, comparison, history
from scoretape.plans.market import quality as market_quality
from scoretape.plans.students import follow_up, quality
from scoretape.plans.students.columns import PREP_COURSE_COL
from scoretape.sources.prices import RecordedPriceSource
from tests.helpers import make_dataset_df, rows


def january_date(day):
    return date(2024, 1, day)


def feed(spark, closes, late=()):
    """Build January market bars from ``closes``, a {ticker: {day: close}} mapping.

    Each bar is fetched on the night of its trade date. ``late`` adds late-arriving
    (ticker, day, close) versions fetched on 20 January.
    """
    versions = [
        (ticker, day, close, day)
        for ticker, daily_closes in closes.items()
        for day, close in daily_closes.items()
    ]
    bars = [
        {
            "bar_id": i,
            "ticker": ticker,
            "trade_date": january_date(day),
            "close_price": close,
        }
        | {"fetched_at": datetime(2024, 1, fetch_day, 23)}
        for i, (ticker, day, close, fetch_day) in enumerate(
            versions + [(*version, 20) for version in late]
        )
    ]
    return make_dataset_df(spark, "market_bars", bars)


def watchlist(spark, *entries):
    return make_dataset_df(
        spark,
        "watchlist",
        [dict(zip(("ticker", "market_group"), entry)) for entry in entries],
    )


def results(spark, *records):
    defaults = {
        "student_id": 1,
        "school_id": 1,
        "exam_date": january_date(1),
        "uploaded_at": datetime(2024, 1, 2),
    }
    return make_dataset_df(
        spark,
        "student_results",
        [defaults | {"record_id": i} | record for i, record in enumerate(records)],
    )


def test_find_label_variants(spark):
    actual_df = quality.find_label_variants(
        results(spark, *[{"gender": " Male"}] * 2, {"gender": "male", "lunch": ""})
    )
    assert rows(actual_df) == [("gender", " Male", "male", 2), ("lunch", "", None, 1)]


def test_summarise_upload_delays(spark):
    # Delays are 0, 2, 14 and 24 days; the last record is duplicated. The 90th percentile is 14 + 0.7 * 10.
    uploads = [
        {"record_id": day, "uploaded_at": datetime(2024, 1, day, 23)}
        for day in (1, 3, 15, 25, 25)
    ]
    actual_df = follow_up.summarise_upload_delays(
        results(spark, *uploads, {"exam_date": None})
    )
    assert rows(actual_df) == [(1, 4, 1, 8, approx(21), 24)]


def test_find_corrections(spark):
    corrected_at = datetime(2024, 1, 9)
    versions = [
        {"math_score": 60, "lunch": "packed", "uploaded_at": corrected_at},
        {"math_score": 50},
        {"math_score": 55},
    ]
    duplicates = [{"record_id": 9, "student_id": 2}] * 2
    actual_df = follow_up.find_corrections(
        results(spark, *versions, *duplicates, {"exam_date": january_date(5)})
    )
    assert rows(actual_df) == [
        (1, january_date(1), 1, 0, corrected_at, "lunch,math_score")
    ]


def test_compute_resit_changes(spark):
    # Student 1 goes from 50 (after correction) to 70, and student 2 from 80 to 76. Student 3 has no resit.
    resit = {"exam_date": january_date(20), PREP_COURSE_COL: "Finished "}
    student_1 = [
        {"math_score": 10},
        {"math_score": 50},
        resit | {"math_score": 70, "reading_score": 90},
    ]
    student_2 = [
        {"student_id": 2, "math_score": 80},
        resit | {"student_id": 2, "math_score": 76},
    ]
    actual_df = follow_up.compute_resit_changes(
        results(spark, *student_1, *student_2, {"student_id": 3, "math_score": 1}),
        PREP_COURSE_COL,
    )
    assert rows(actual_df) == [("finished", "math", 2, 1, 65, 8)]


def test_close_is_restated_only_by_later_download(spark):
    closes = [
        (1, 2, 10.0),
        (1, 2, 9.0),
        (1, 3, 5.0),
        (2, 3, 4.0),
        (3, 3, 4.5),
        (1, 4, 7.0),
        (2, 4, nan),
        (3, 4, 7.0),
    ]
    downloads = [
        {
            "download_id": -fetch_day,
            "fetched_at": datetime(2024, 2, fetch_day),
            "bar_time": datetime(2024, 1, day),
        }
        | {"zorva_close": close}
        for fetch_day, day, close in closes
    ]
    actual_df = agreement.find_restated_closes(
        make_dataset_df(spark, "market_wide", downloads), ["ZORVA"]
    )
    assert rows(actual_df) == [("ZORVA", "2024-01-03", 5.0, 4.5, 4.0, 5.0)]


def test_reconcile_closes(spark):
    payload = '[{"Date":"2024-01-02","Close":1},{"Date":"2024-01-03","Close":2},{"Date":"2024-01-04","Close":3}]'
    response = {
        "response_id": 1,
        "ticker": "A",
        "fetched_at": datetime(2024, 1, 9),
        "http_status": 200,
        "payload": payload,
    }
    source = RecordedPriceSource(make_dataset_df(spark, "market_responses", [response]))
    bars_df = feed(spark, {"A": {2: 1, 3: 9, 5: 1, 8: 1}})
    actual_df = agreement.reconcile_closes(
        watchlist(spark, "A", "B"), source, bars_df, january_date(31)
    )
    assert rows(actual_df) == [("A", 1, 1, 1, 2), ("B", 0, 0, 0, 0)]


def test_compute_betas(spark):
    # Index returns are +10%, -10% and +20%; A's are double. A's close on the 4th has no index close and is excluded.
    closes = {
        "I": {2: 100, 3: 110, 5: 99, 8: 118.8},
        "A": {2: 100, 3: 120, 4: 1, 5: 96, 8: 134.4},
        "B": {2: 1, 3: 2},
    }
    actual = rows(comparison.compute_betas(feed(spark, closes), "I", min_pairs=3))
    assert actual == [
        ("A", 3, approx(2), approx(1)),
        ("B", 1, None, None),
        ("I", 3, approx(1), approx(1)),
    ]


def test_compute_group_indices(spark):
    # The constituents gain 10% and 30% on the 3rd. On the 4th only A trades, and it falls 50%.
    bars_df = feed(
        spark, {"A": {2: 100, 3: 110, 4: 55}, "B": {2: 10, 3: 13}, "C": {2: 1, 3: 9}}
    )
    actual = rows(
        comparison.compute_group_indices(
            watchlist(spark, ("A", "g"), ("A", "g"), ("B", "g"), "C"), bars_df
        )
    )
    assert actual == [
        ("g", january_date(3), 2, approx(0.2), approx(120)),
        ("g", january_date(4), 1, approx(-0.5), approx(60)),
    ]


def test_find_gaps(spark):
    # Trading days are the 2nd to 5th, 8th and 9th. A's close of 0 on the 5th is treated as missing.
    bars_df = feed(
        spark, {"I": dict.fromkeys((2, 3, 4, 5, 8, 9), 1), "A": {3: 1, 5: 0, 9: 1}}
    )
    assert rows(market_quality.find_gaps(bars_df)) == [
        ("A", january_date(4), january_date(8), 3)
    ]


def test_diff_snapshots(spark):
    bars_df = feed(
        spark,
        {"A": {2: 1, 3: 2, 12: 4}},
        late=[("A", 2, 1), ("A", 3, 2.5), ("A", 4, 3)],
    )
    assert [
        row[1:5]
        for row in rows(
            history.diff_snapshots(bars_df, january_date(10), january_date(31))
        )
    ] == [
        (january_date(3), "revised", 2, 2.5),
        (january_date(4), "added", None, 3),
        (january_date(12), "added", None, 4),
    ]


def test_align_closes(spark):
    # The window is Thursday the 4th to Tuesday the 9th. A trades on a Saturday; its Monday close is revised to NaN.
    bars_df = feed(
        spark,
        {"A": {2: 1, 6: 2, 8: 3, 10: 4}, "B": {9: 5}, "C": {4: 6}},
        late=[("A", 8, nan)],
    )
    actual_df = comparison.align_closes(
        watchlist(spark, "A", "A", "B", "D"),
        bars_df,
        DateRange(january_date(4), january_date(10)),
    )
    assert [
        (ticker, day.day, close_date.day, *rest)
        for ticker, day, close_date, *rest in rows(actual_df)
    ] == [
        ("A", 4, 2, 1, 2),
        ("A", 5, 2, 1, 3),
        ("A", 8, 6, 2, 2),
        ("A", 9, 6, 2, 3),
        ("B", 9, 9, 5, 0),
    ]
