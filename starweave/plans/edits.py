"""Batch jobs on the page-edit feed: validation, time normalization, the exact
time rollup and what is read from it, de-duplication, lateness, distinct
editors and top pages.

All of them start from ``starweave.sources.edit_feed.parse_feed``, a single
projection over the landed records, so the JSON is parsed once per job inside
generated code and never in Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starweave.functions.dates import DateLike, in_intervals, utc_day, utc_floor
from starweave.operators import rollup as R
from starweave.operators.ordering import top_k_per_group
from starweave.sources import edit_feed as EF
from starweave.workspace import fresh_dir

DEFAULT_INTERVAL = ("2013-08-31T00:00:00Z", "2013-09-01T00:00:00Z")
FULL_INTERVAL = ("2013-08-25T00:00:00Z", "2013-09-08T00:00:00Z")


def _instant(value: DateLike | str):
    """A bound as a timestamp literal column (ISO text with offset, or a date = UTC midnight)."""
    text = value.isoformat() if hasattr(value, "isoformat") else str(value)
    if "T" not in text:
        text = f"{text}T00:00:00Z"
    return EF.instant_of(F.lit(text))


def in_instant_interval(col: str, start, end):
    return (F.col(col) >= _instant(start)) & (F.col(col) < _instant(end))


# --------------------------------------------------------------------------- validation

def feed_problems(feed: DataFrame) -> DataFrame:
    """Every record that cannot be ingested, with ``malformed`` or ``bad_time``."""
    return EF.invalid_records(feed)


def feed_problems_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_problems(EF.read_feed(spark, base_dir))


def normalized_times(feed: DataFrame) -> DataFrame:
    """The raw timestamp text of every record beside its UTC instant."""
    return EF.parse_feed(feed).select("feed_file", "line_no", "raw_time", "event_time")


def normalized_times_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalized_times(EF.read_feed(spark, base_dir))


# --------------------------------------------------------------------------- rollup

def edit_metrics():
    return {
        "count": F.count(F.lit(1)),
        "added": F.sum(F.coalesce(F.col("added"), F.lit(0.0))),
        "deleted": F.sum(F.coalesce(F.col("deleted"), F.lit(0.0))),
        "delta": F.sum(F.coalesce(F.col("delta"), F.lit(0.0))),
    }


def build_edit_rollup(feed: DataFrame, interval: tuple = DEFAULT_INTERVAL) -> DataFrame:
    """Valid records in ``[start, end)`` rolled up by exact event time and the
    12 dimensions, with the record count and summed sizes (missing as 0)."""
    valid = EF.valid_records(feed)
    return R.build(valid, F.col("event_time"), "event_time", EF.DIMENSIONS, edit_metrics(),
                   where=in_instant_interval("event_time", *interval))


def ingest_edit_rollup(spark: SparkSession, base_dir: str, interval: tuple = DEFAULT_INTERVAL,
                       path: str | None = None, quarantine: str | None = None, strict: bool = False) -> DataFrame:
    """Parse the feed, quarantine invalid records with file and line, and store
    the rollup in day segments; return the stored rollup rows.

    With ``strict`` the ingest fails, before writing, when any record is invalid.
    """
    feed = EF.read_feed(spark, base_dir)
    bad = EF.parse_feed(feed).where(F.col("reason").isNotNull()).select("feed_file", "line_no", "payload", "reason")
    if strict and bad.limit(1).count():
        raise ValueError("the edit feed holds records that cannot be ingested; see the quarantine list")
    bad.write.mode("errorifexists").parquet(quarantine or fresh_dir(spark, "edit-quarantine"))
    rollup = build_edit_rollup(feed, interval)
    target = path or fresh_dir(spark, "edit-rollup")
    R.write_segments(rollup, target, "event_time", segment_fn=lambda c: F.date_format(utc_day(c), "yyyy-MM-dd"))
    return R.read_segments(spark, target, rollup.schema).drop(R.SEGMENT)


def edit_rollup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest_edit_rollup(spark, base_dir)


def hourly_rollup(rollup: DataFrame) -> DataFrame:
    """Re-aggregate the edit rollup to UTC hours by language and robot flag."""
    return rollup.groupBy(utc_floor("event_time", 3600).alias("hour"), "language", "robot").agg(
        F.sum("count").alias("count"), F.sum("added").alias("added"), F.sum("deleted").alias("deleted"),
        F.sum("delta").alias("delta"))


def hourly_rollup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return hourly_rollup(ingest_edit_rollup(spark, base_dir, FULL_INTERVAL))


def event_totals(rollup: DataFrame, intervals: Sequence[tuple] = (("2010-01-01", "2020-01-01"),)) -> DataFrame:
    """Event count and characters added over intervals of the edit rollup."""
    kept = rollup.where(in_intervals("event_time", [(_instant(s), _instant(e)) for s, e in intervals]))
    return kept.agg(F.sum("count").alias("edit_count"), F.sum("added").alias("chars_added"))


def event_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return event_totals(ingest_edit_rollup(spark, base_dir, FULL_INTERVAL))


# --------------------------------------------------------------------------- records

def distinct_records(feed: DataFrame) -> DataFrame:
    """One row per distinct valid payload: its instant, number of copies, first
    (file, line) and last file holding it. Min and max are combined map-side,
    so a record repeated very often costs no more than any other."""
    first = F.min(F.struct("feed_file", "line_no"))
    return (EF.valid_records(feed).groupBy("payload")
            .agg(F.first("event_time").alias("event_time"), F.count(F.lit(1)).alias("copies"),
                 first.alias("_first"), F.max("feed_file").alias("last_file"))
            .select("payload", "event_time", "copies", F.col("_first.feed_file").alias("first_file"),
                    F.col("_first.line_no").alias("first_line"), "last_file"))


def distinct_records_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_records(EF.read_feed(spark, base_dir))


def lateness(feed: DataFrame) -> DataFrame:
    """Per arrival hour: records, those at least 1 and 24 hours late, and the
    largest lag in whole hours (arrival hour minus the event's hour)."""
    arrival = EF.arrival_hour(F.col("feed_file"))
    lag = ((F.unix_seconds(arrival) - F.unix_seconds(utc_floor("event_time", 3600))) / 3600).cast("long")
    return (EF.valid_records(feed).select(arrival.alias("arrival_hour"), lag.alias("lag"))
            .groupBy("arrival_hour")
            .agg(F.count(F.lit(1)).alias("records"), F.count_if(F.col("lag") >= 1).alias("late_1h"),
                 F.count_if(F.col("lag") >= 24).alias("late_24h"), F.max("lag").alias("max_lag_hours")))


def lateness_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return lateness(EF.read_feed(spark, base_dir))


def distinct_editors(feed: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Edits and estimated distinct editors per UTC day and language."""
    return (EF.valid_records(feed)
            .groupBy(utc_day("event_time").alias("day"), "language")
            .agg(F.count(F.lit(1)).alias("edits"), F.approx_count_distinct("user", rsd).alias("users")))


def distinct_editors_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_editors(EF.read_feed(spark, base_dir))


def top_pages(feed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-edited pages of each UTC day, ties by characters added,
    then page; a null page ranks after non-null pages on ties.

    Records are first counted per (day, page); the ranking then runs in two
    steps (within hash buckets of pages, then per day), so a busy day is
    ranked by many tasks.
    """
    per_page = (EF.valid_records(feed)
                .groupBy(utc_day("event_time").alias("day"), "page")
                .agg(F.count(F.lit(1)).alias("edits"), F.sum(F.coalesce("added", F.lit(0.0))).alias("added")))
    order = [F.col("edits").desc(), F.col("added").desc(), F.col("page").asc_nulls_last()]
    ranked = top_k_per_group(per_page, ["day"], order, k, split_on=["page"])
    return ranked.select("day", "rank", "page", "edits", "added")


def top_pages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_pages(EF.read_feed(spark, base_dir))


# --------------------------------------------------------------------------- reference SQL

# DuckDB: the feed parsed with the same rules.
PARSED_FEED_SQL = r"""
WITH landed AS (
  SELECT feed_file, line_no, payload,
         CASE WHEN json_valid(trim(payload)) THEN trim(payload) END AS pj
  FROM edit_feed),
objects AS (
  SELECT *, pj IS NOT NULL AND json_type(pj) = 'OBJECT' AS complete FROM landed),
fields AS (
  SELECT *, CASE WHEN complete THEN json_extract_string(pj, '$.timestamp') END AS raw_time FROM objects),
parsed AS (
  SELECT feed_file, line_no, payload, complete, raw_time,
    epoch_ms(CASE
      WHEN regexp_full_match(raw_time, '[0-9]+') THEN TRY_CAST(raw_time AS BIGINT)
      WHEN regexp_full_match(raw_time,
        '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:?[0-9]{2})')
      THEN epoch_ms(TRY_CAST(raw_time AS TIMESTAMPTZ)) END) AS event_time,
    json_extract_string(pj, '$.page') AS page, json_extract_string(pj, '$.language') AS language,
    json_extract_string(pj, '$.user') AS "user",
    CASE WHEN lower(trim(json_extract_string(pj, '$.unpatrolled'))) IN ('true', 'false')
         THEN lower(trim(json_extract_string(pj, '$.unpatrolled'))) ELSE json_extract_string(pj, '$.unpatrolled') END AS unpatrolled,
    CASE WHEN lower(trim(json_extract_string(pj, '$.newPage'))) IN ('true', 'false')
         THEN lower(trim(json_extract_string(pj, '$.newPage'))) ELSE json_extract_string(pj, '$.newPage') END AS "newPage",
    CASE WHEN lower(trim(json_extract_string(pj, '$.robot'))) IN ('true', 'false')
         THEN lower(trim(json_extract_string(pj, '$.robot'))) ELSE json_extract_string(pj, '$.robot') END AS robot,
    CASE WHEN lower(trim(json_extract_string(pj, '$.anonymous'))) IN ('true', 'false')
         THEN lower(trim(json_extract_string(pj, '$.anonymous'))) ELSE json_extract_string(pj, '$.anonymous') END AS anonymous,
    json_extract_string(pj, '$.namespace') AS namespace, json_extract_string(pj, '$.continent') AS continent,
    json_extract_string(pj, '$.country') AS country, json_extract_string(pj, '$.region') AS region,
    json_extract_string(pj, '$.city') AS city,
    TRY_CAST(json_extract_string(pj, '$.added') AS DOUBLE) AS added,
    TRY_CAST(json_extract_string(pj, '$.deleted') AS DOUBLE) AS deleted,
    TRY_CAST(json_extract_string(pj, '$.delta') AS DOUBLE) AS delta
  FROM fields),
feed AS (
  SELECT *, CASE WHEN NOT complete THEN 'malformed' WHEN event_time IS NULL THEN 'bad_time' END AS reason
  FROM parsed),
valid AS (SELECT * FROM feed WHERE reason IS NULL)"""

_DIMS = ('page, language, "user", unpatrolled, "newPage", robot, anonymous, namespace, continent, country, '
         'region, city')


def _rollup_sql(start: str, end: str) -> str:
    return (f"SELECT event_time, {_DIMS}, count(*) AS count, sum(coalesce(added, 0)) AS added, "
            f"sum(coalesce(deleted, 0)) AS deleted, sum(coalesce(delta, 0)) AS delta FROM valid "
            f"WHERE event_time >= TIMESTAMP '{start}' AND event_time < TIMESTAMP '{end}' GROUP BY ALL")


FEED_PROBLEMS_SQL = PARSED_FEED_SQL + "\nSELECT feed_file, line_no, reason FROM feed WHERE reason IS NOT NULL"
NORMALIZED_TIMES_SQL = PARSED_FEED_SQL + "\nSELECT feed_file, line_no, raw_time, event_time FROM feed"
EDIT_ROLLUP_SQL = PARSED_FEED_SQL + "\n" + _rollup_sql("2013-08-31", "2013-09-01")
HOURLY_ROLLUP_SQL = PARSED_FEED_SQL + f""", rollup AS ({_rollup_sql("2013-08-25", "2013-09-08")})
SELECT date_trunc('hour', event_time) AS hour, language, robot, sum(count)::BIGINT AS count, sum(added) AS added,
       sum(deleted) AS deleted, sum(delta) AS delta
FROM rollup GROUP BY 1, 2, 3"""
EVENT_TOTALS_SQL = PARSED_FEED_SQL + f""", rollup AS ({_rollup_sql("2013-08-25", "2013-09-08")})
SELECT sum(count)::BIGINT AS edit_count, sum(added) AS chars_added FROM rollup
WHERE event_time >= TIMESTAMP '2010-01-01' AND event_time < TIMESTAMP '2020-01-01'"""
DISTINCT_RECORDS_SQL = PARSED_FEED_SQL + """
SELECT payload, any_value(event_time) AS event_time, count(*) AS copies,
       arg_min(feed_file, (feed_file, line_no)) AS first_file, arg_min(line_no, (feed_file, line_no)) AS first_line,
       max(feed_file) AS last_file
FROM valid GROUP BY payload"""
LATENESS_SQL = PARSED_FEED_SQL + r""", lags AS (
  SELECT strptime(regexp_extract(feed_file, 'edits-([0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2})\.json', 1), '%Y-%m-%d-%H')
           AS arrival_hour, event_time FROM valid)
SELECT arrival_hour, count(*) AS records,
       count(*) FILTER (WHERE datediff('hour', date_trunc('hour', event_time), arrival_hour) >= 1) AS late_1h,
       count(*) FILTER (WHERE datediff('hour', date_trunc('hour', event_time), arrival_hour) >= 24) AS late_24h,
       max(datediff('hour', date_trunc('hour', event_time), arrival_hour)) AS max_lag_hours
FROM lags GROUP BY 1"""
TOP_PAGES_SQL = PARSED_FEED_SQL + """, per_page AS (
  SELECT event_time::DATE AS day, page, count(*) AS edits, sum(coalesce(added, 0)) AS added FROM valid GROUP BY 1, 2),
ranked AS (
  SELECT day, (row_number() OVER (PARTITION BY day ORDER BY edits DESC, added DESC, page ASC NULLS LAST))::INT AS rank,
         page, edits, added FROM per_page)
SELECT * FROM ranked WHERE rank <= 10"""


# --------------------------------------------------------------------------- sessions

def edit_sessions(feed: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Each user's edits in sessions; an edit ``gap_seconds`` or more after the last starts a new one.

    One user may hold most of the edits, so edits are ordered within a user's hour.
    What an hour needs from earlier ones, the last edit and the last session start,
    is carried over between hours, of which a user has few.
    """
    hour, carried = ["user", "_hour"], Window.partitionBy("user").orderBy("_hour")
    edits = (EF.valid_records(feed).where(F.col("user").isNotNull()).dropDuplicates(["payload"])
             .select("user", "event_time", "page", "added", "deleted", utc_floor("event_time", 3600).alias("_hour")))
    inside = Window.partitionBy(*hour).orderBy("event_time")
    ends = edits.groupBy(*hour).agg(F.max("event_time").alias("_end")).select(
        *hour, F.lag("_end").over(carried).alias("_earlier"))
    previous = F.coalesce(F.lag("event_time").over(inside), F.col("_earlier"))
    pause = F.unix_micros("event_time") - F.unix_micros(previous)
    begun = edits.join(ends, hour).withColumn(
        "_start", F.when(F.coalesce(pause >= gap_seconds * 1_000_000, F.lit(True)), F.col("event_time")))
    starts = begun.groupBy(*hour).agg(F.max("_start").alias("_last")).select(
        *hour, F.last("_last", ignorenulls=True).over(carried.rowsBetween(Window.unboundedPreceding, -1)).alias("_open"))
    start = F.coalesce(F.max("_start").over(inside), F.col("_open"))
    return (begun.join(starts, hour).withColumn("session_start", start).groupBy("user", "session_start")
            .agg(F.max("event_time").alias("session_end"), F.count(F.lit(1)).alias("edits"),
                 F.count_distinct("page").alias("pages"), F.sum(F.coalesce("added", F.lit(0.0))).alias("added"),
                 F.sum(F.coalesce("deleted", F.lit(0.0))).alias("deleted")))


def edit_sessions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return edit_sessions(EF.read_feed(spark, base_dir))


EDIT_SESSIONS_SQL = PARSED_FEED_SQL + """,
edit AS (SELECT DISTINCT ON (payload) * FROM valid WHERE "user" IS NOT NULL),
paused AS (SELECT *, coalesce(event_time - lag(event_time) OVER (PARTITION BY "user" ORDER BY event_time)
                              >= INTERVAL 30 MINUTE, true) AS new FROM edit),
numbered AS (SELECT *, sum(new::INT) OVER (PARTITION BY "user" ORDER BY event_time) AS session FROM paused)
SELECT "user", min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS edits,
       count(DISTINCT page) AS pages, sum(coalesce(added, 0)) AS added, sum(coalesce(deleted, 0)) AS deleted
FROM numbered GROUP BY "user", session"""
