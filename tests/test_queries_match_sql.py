"""Check that every query with a reference SQL file returns the same result as that SQL does in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import scoretape
from scoretape.jobs import find_jobs
from tests.helpers import assert_matches_sql

SQL_FILES = {
    file.stem: file for file in sorted(Path(scoretape.__file__).parent.rglob("*.sql"))
}
QUERIES = find_jobs()

SETTINGS = {
    "usual": {},
    "unusual": {
        "spark.sql.session.timeZone": "Europe/Warsaw",
        "spark.sql.ansi.enabled": "false",
        "spark.sql.caseSensitive": "true",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    },
}
# Runs of a job on the same data directory share tables, so each config uses a different directory.
RUN_CONFIGS = [
    ("sf0.01", "usual"),
    ("awkward", "usual"),
    ("awkward copy", "unusual"),
    ("empty", "usual"),
]


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dirs):
    """Run the selected cases concurrently in separate sessions, since a single case leaves most cores idle."""

    def compare(name, data, settings):
        session = spark.newSession()
        for key, value in SETTINGS[settings].items():
            session.conf.set(key, value)
        sql = SQL_FILES[name].read_text(encoding="utf-8")
        assert_matches_sql(
            QUERIES[name](session, data_dirs[data]), data_dirs[data], sql
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["data"], case["settings"]): pool.submit(compare, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("data", "settings"), RUN_CONFIGS)
@pytest.mark.parametrize("name", SQL_FILES)
def test_query_matches_reference_sql(comparisons, name, data, settings):
    comparisons[name, data, settings].result()
