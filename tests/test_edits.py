"""Edit-feed jobs against DuckDB, plus laws and estimate bounds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starweave.plans import edits as E
from tests.oracle import assert_matches, duck

CASES = [
    (E.feed_problems_job, E.FEED_PROBLEMS_SQL, False),
    (E.normalized_times_job, E.NORMALIZED_TIMES_SQL, False),
    (E.edit_rollup_job, E.EDIT_ROLLUP_SQL, False),
    (E.hourly_rollup_job, E.HOURLY_ROLLUP_SQL, False),
    (E.event_totals_job, E.EVENT_TOTALS_SQL, False),
    (E.distinct_records_job, E.DISTINCT_RECORDS_SQL, False),
    (E.lateness_job, E.LATENESS_SQL, False),
    (E.top_pages_job, E.TOP_PAGES_SQL, False),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=IDS)
def test_matches_reference(spark, sf01, job, sql, ordered):
    rows = assert_matches(job(spark, sf01), sql, sf01, ordered=ordered)
    assert rows


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=IDS)
def test_matches_reference_on_dirty_rows(spark, odd_dir, job, sql, ordered):
    assert_matches(job(spark, odd_dir), sql, odd_dir, ordered=ordered)


def test_distinct_editors_within_two_percent(spark, sf01):
    got = {(r.day, r.language): (r.edits, r.users) for r in E.distinct_editors_job(spark, sf01).collect()}
    _, exact = duck(E.PARSED_FEED_SQL + """
        SELECT event_time::DATE, language, count(*), count(DISTINCT "user") FROM valid GROUP BY 1, 2""", sf01)
    assert len(got) == len(exact)
    for day, lang, edits, users in exact:
        g_edits, g_users = got[(day, lang)]
        assert g_edits == edits and abs(g_users - users) <= 0.02 * users


def test_validation_cases(spark):
    # Made-up feed records covering each way a record can fail or pass.
    rows = [
        ("edits-2013-08-31-00.json", 1, '{"timestamp": 1377907200000, "page": "A"}'),
        ("edits-2013-08-31-00.json", 2, ' {"timestamp": "1377907200000", "page": "A"} '),
        ("edits-2013-08-31-00.json", 3, '{"timestamp": "2013-08-31T02:00:00+02:00"}'),
        ("edits-2013-08-31-00.json", 4, '{"timestamp": "2013-08-31T00:00:00"}'),
        ("edits-2013-08-31-00.json", 5, '{"timestamp": null}'),
        ("edits-2013-08-31-00.json", 6, '{"page": "B"}'),
        ("edits-2013-08-31-00.json", 7, '{"timestamp": "2013-08-31T00:00:00Z", "page": "cut'),
        ("edits-2013-08-31-00.json", 8, '[1, 2]'),
        ("edits-2013-08-31-00.json", 9, 'not json'),
        ("edits-2013-08-31-00.json", 10, '{"timestamp": 1377907200000} {"timestamp": 1377907200000}'),
        ("edits-2013-08-31-00.json", 11, '{"timestamp": 1377907200000}, {"timestamp": 1377907200000}'),
        ("edits-2013-08-31-00.json", 12, '{"timestamp": 1377907200000, "added": NaN}'),
        ("edits-2013-08-31-00.json", 13, '{"timestamp": 1377907200000, "page": {"title": ["C", 1]}}'),
    ]
    feed = spark.createDataFrame(rows, "feed_file string, line_no bigint, payload string")
    reasons = {r.line_no: r.reason for r in E.feed_problems(feed).collect()}
    assert reasons == {4: "bad_time", 5: "bad_time", 6: "bad_time", 7: "malformed", 8: "malformed", 9: "malformed",
                       10: "malformed", 11: "malformed", 12: "malformed"}
    times = {r.line_no: r.event_time for r in E.normalized_times(feed).collect()}
    assert times[1] == times[2] == times[3]


def test_results_do_not_depend_on_session_time_zone(spark, odd_dir):
    from starweave.plans import calendar

    def snapshot():
        times = E.normalized_times_job(spark, odd_dir).select(
            "feed_file", "line_no", F.unix_millis("event_time").alias("ms")).collect()
        hours = E.lateness_job(spark, odd_dir).select(F.unix_seconds("arrival_hour"), "records").collect()
        buckets = calendar.lines_by_bucket_job(spark, odd_dir).select(F.unix_seconds("bucket"), "lines").collect()
        days = E.distinct_editors_job(spark, odd_dir).select("day", "language", "edits").collect()
        return sorted(map(tuple, times)), sorted(map(tuple, hours)), sorted(map(tuple, buckets)), \
            sorted(map(tuple, days), key=str)

    before = snapshot()
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = snapshot()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after


def test_strict_ingest_fails_when_records_are_invalid(spark, sf001):
    with pytest.raises(ValueError):
        E.ingest_edit_rollup(spark, sf001, strict=True)
    assert E.ingest_edit_rollup(spark, sf001).count() > 0
