"""Web analytics jobs over access-log lines (``file_name, line_no, value``).

Arrival order of log events is (file_name, line_no): line numbers restart in
every file, so the file name comes first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.operators import weblogs as ops
from rillflow.operators.pinning import pin_columns
from rillflow.session import new_work_dir, read_table
from rillflow.sources.files import text_line_scan

LOG_LINES_TABLE = "web_log_lines"


def log_arrival():
    return F.struct("file_name", "line_no")


def _lines(spark, tables_dir):
    return read_table(spark, tables_dir, LOG_LINES_TABLE)


def web_log_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events parsed from raw log lines; lines that do not parse are dropped."""
    return ops.parse_web_log(_lines(spark, tables_dir)).select(
        "file_name", "line_no", "seq", "timestamp", "user_id", "action", "page")


def _marker_candidates(spark, tables_dir):
    """Events from lines that name a marker's action."""
    value = F.col("value")
    return ops.parse_web_log(_lines(spark, tables_dir).filter(value.contains("go_to") | value.contains("close")))


def web_session_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session start and end markers of parsed log events.

    Every marker's line contains ``go_to`` or ``close``, so other lines are
    dropped with a cheap text test before they are parsed.
    """
    return ops.session_markers(_marker_candidates(spark, tables_dir))


def web_session_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, the last start and last end time in arrival order."""
    return ops.session_bounds(_marker_candidates(spark, tables_dir), log_arrival())


def web_session_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session length in seconds for users with both a start and an end."""
    return ops.session_durations(web_session_bounds(spark, tables_dir))


def web_avg_session_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean session duration over users with a complete session."""
    return ops.avg_session_duration(web_session_durations(spark, tables_dir))


def _single_events(spark, tables_dir):
    """Parsed log events. Equal lines of a file are retries of its writer and count once, where they first stand."""
    lines = _lines(spark, tables_dir).groupBy("file_name", "value").agg(F.min("line_no").alias("line_no"))
    return ops.parse_web_log(lines)


def web_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every visit of every web user with its start, end, length and number of events."""
    return ops.visits(_single_events(spark, tables_dir))


def web_page_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which page web users go to next, where their paths begin and where they end."""
    return ops.page_flow(_single_events(spark, tables_dir))


def web_event_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of events parsed from the log."""
    return ops.event_count(_lines(spark, tables_dir).filter(ops.line_accepted(F.col("value"))))


def web_unique_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct users among parsed events."""
    return ops.unique_users(ops.parse_web_log(_lines(spark, tables_dir).select("value")))


def web_log_ingest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines read against lines the parser accepts."""
    return ops.ingest_audit(_lines(spark, tables_dir))


def web_log_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log lines the parser drops (empty, junk, truncated, missing labels), with
    their file and line number: the quarantine behind the ingest audit."""
    lines = _lines(spark, tables_dir)
    tested = pin_columns(lines.withColumn("_accepted", ops.line_accepted(F.col("value"))))
    return tested.filter(~F.col("_accepted")).select("file_name", "line_no", "value")


def session_report_from_lines(lines: DataFrame, audit_dir: str | None = None) -> DataFrame:
    """Event count, unique users and mean session duration from log lines, in
    one pass: parse, one per-user aggregate, one final row.

    With ``audit_dir`` the final row also carries lines read and lines
    accepted; it is written there, and the report is read back from it, so the
    lines are still parsed only once.
    """
    if audit_dir is None:
        return ops.session_report(ops.per_user_sessions(ops.parse_web_log(lines), log_arrival()))
    events = ops.parse_web_log(lines, keep_rejected=True)
    ops.session_report(ops.per_user_sessions(events, log_arrival()), with_audit=True) \
        .write.mode("overwrite").parquet(audit_dir)
    return lines.sparkSession.read.parquet(audit_dir).select(
        "num_logs", "unique_users", "avg_duration_s")


def web_log_files_report(spark: SparkSession, log_dir: str,
                         audit_dir: str | None = None) -> DataFrame:
    """The web analytics report read straight from access-log files.

    All files under ``log_dir``, at any depth, are read line by line with
    their line numbers (``file_name`` relative to ``log_dir``), then reported as
    ``web_log_session_report`` does; the ingest audit goes to ``audit_dir``.
    """
    lines = text_line_scan(spark, log_dir, root=log_dir)
    return session_report_from_lines(lines, audit_dir or new_work_dir(spark, "web-log-audit"))


def web_log_session_report(spark: SparkSession, tables_dir: str,
                           audit_dir: str | None = None) -> DataFrame:
    """The web analytics report from raw log lines; the ingest audit (lines
    read against lines accepted) goes to ``audit_dir``."""
    return session_report_from_lines(_lines(spark, tables_dir),
                                     audit_dir or new_work_dir(spark, "web-log-audit"))


# DuckDB SQL for the same results, used as an independent check.
def _strip_sql(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


WEB_LOG_PARSE_SQL = f"""
WITH s AS (
  SELECT file_name, line_no, string_split({_strip_sql('value')}, ' -- ') AS seg FROM web_log_lines
), k AS (
  SELECT file_name, line_no, seg[1] AS s0, seg[2] AS s1, seg[3] AS s2, seg[4] AS s3 FROM s
  WHERE len(seg) >= 4 AND contains(seg[2], 'User_id : ') AND contains(seg[3], ' : ')
    AND contains(seg[4], ' : ')
)
SELECT file_name, line_no,
       CASE WHEN regexp_full_match({_strip_sql('s0')}, '[+-]?\\d+')
            THEN TRY_CAST({_strip_sql('s0')} AS BIGINT) END AS seq,
       {_strip_sql("split_part(substr(s1, strpos(s1, ' : ') + 3), ' - ', 1)")} AS timestamp,
       {_strip_sql("split_part(substr(s1, strpos(s1, 'User_id : ') + 10), ' --', 1)")} AS user_id,
       {_strip_sql("split_part(s2, ' : ', 2)")} AS action,
       {_strip_sql("split_part(s3, ' : ', 2)")} AS page
FROM k
"""

# A usable event time: two-digit fields and 1-6 fraction digits, read as UTC.
EVENT_TIME_SQL = """
CASE WHEN regexp_full_match(timestamp, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:[0-5]\\d\\.\\d{1,6}')
     THEN try_strptime(split_part(timestamp, '.', 1) || '.' || rpad(split_part(timestamp, '.', 2), 6, '0'),
                       '%Y-%m-%d %H:%M:%S.%f') END"""

WEB_MARKERS_SQL = f"""
SELECT *, CASE WHEN usable AND action = 'go_to' AND page = 'home' THEN 'start'
               WHEN usable AND action = 'close' THEN 'end' END AS marker
FROM (SELECT *, ts IS NOT NULL AND user_id IS NOT NULL AND user_id <> '' AS usable
      FROM (SELECT *, {EVENT_TIME_SQL} AS ts FROM ({WEB_LOG_PARSE_SQL})))
"""

WEB_SESSION_BOUNDS_SQL = f"""
SELECT user_id,
       arg_max(ts, [file_name, lpad(CAST(line_no AS VARCHAR), 20, '0')]) FILTER (WHERE marker = 'start') AS session_start,
       arg_max(ts, [file_name, lpad(CAST(line_no AS VARCHAR), 20, '0')]) FILTER (WHERE marker = 'end') AS session_end
FROM ({WEB_MARKERS_SQL}) WHERE marker IS NOT NULL GROUP BY user_id
"""

# A visit is the span from a start to the next marker; it ends there if that is an end.
WEB_VISITS_SQL = f"""
WITH events AS (
  SELECT m.* FROM ({WEB_MARKERS_SQL}) m
  JOIN (SELECT file_name, min(line_no) AS line_no FROM web_log_lines GROUP BY file_name, value) USING (file_name, line_no)
  WHERE usable
), placed AS (
  SELECT user_id, ts, marker, row_number() OVER (PARTITION BY user_id ORDER BY ts, file_name, line_no) AS place FROM events
), spans AS (
  SELECT user_id, place AS first, ts AS visit_start, marker,
         lead(place) OVER following AS last, lead(marker) OVER following AS closing, lead(ts) OVER following AS closed
  FROM placed WHERE marker IS NOT NULL WINDOW following AS (PARTITION BY user_id ORDER BY place)
), ends AS (SELECT user_id, max(place) AS final FROM placed GROUP BY user_id)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY first) AS visit_no, visit_start,
       CASE WHEN closing = 'end' THEN closed END AS visit_end,
       CASE WHEN closing = 'end' THEN last + 1 ELSE coalesce(last, final + 1) END - first AS events,
       CASE WHEN closing = 'end' THEN (epoch_us(closed) - epoch_us(visit_start)) / 1e6 END AS duration_s
FROM spans JOIN ends USING (user_id) WHERE marker = 'start'
"""

# A path is a user's views up to the next close; its ends have a null page on one side.
WEB_PAGE_FLOW_SQL = f"""
WITH steps AS (
  SELECT m.user_id, m.ts, m.file_name, m.line_no, m.action, m.page FROM ({WEB_MARKERS_SQL}) m
  JOIN (SELECT file_name, min(line_no) AS line_no FROM web_log_lines GROUP BY file_name, value) USING (file_name, line_no)
  WHERE usable AND action IN ('go_to', 'close')
), beside AS (
  SELECT action, page, lag(CASE WHEN action = 'go_to' THEN page END) OVER path AS before,
         lead(CASE WHEN action = 'go_to' THEN page END) OVER path AS after
  FROM steps WINDOW path AS (PARTITION BY user_id ORDER BY ts, file_name, line_no)
), moves AS (
  SELECT before AS from_page, page AS to_page FROM beside WHERE action = 'go_to'
  UNION ALL SELECT page, NULL FROM beside WHERE action = 'go_to' AND after IS NULL
)
SELECT from_page, to_page, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM moves GROUP BY from_page, to_page
"""

WEB_SESSION_DURATIONS_SQL = f"""
SELECT user_id, (epoch_us(session_end) - epoch_us(session_start)) / 1e6 AS duration_s
FROM ({WEB_SESSION_BOUNDS_SQL})
WHERE session_start IS NOT NULL AND session_end IS NOT NULL
"""

WEB_AVG_SESSION_DURATION_SQL = f"""
SELECT round(coalesce(avg(duration_s), 0.0), 2) AS avg_duration_s FROM ({WEB_SESSION_DURATIONS_SQL})
"""

WEB_EVENT_COUNT_SQL = f"SELECT count(*) AS num_logs FROM ({WEB_LOG_PARSE_SQL})"

WEB_LOG_REJECTS_SQL = f"""
SELECT file_name, line_no, value FROM web_log_lines
WHERE (file_name, line_no) NOT IN (SELECT (file_name, line_no) FROM ({WEB_LOG_PARSE_SQL}))
"""

WEB_UNIQUE_USERS_SQL = f"SELECT count(DISTINCT user_id) AS unique_users FROM ({WEB_LOG_PARSE_SQL})"

WEB_LOG_INGEST_AUDIT_SQL = f"""
SELECT (SELECT count(*) FROM web_log_lines) AS lines_total,
       (SELECT count(*) FROM ({WEB_LOG_PARSE_SQL})) AS lines_accepted
"""

WEB_LOG_SESSION_REPORT_SQL = f"""
SELECT (SELECT count(*) FROM ({WEB_LOG_PARSE_SQL})) AS num_logs,
       (SELECT count(DISTINCT user_id) FROM ({WEB_LOG_PARSE_SQL})) AS unique_users,
       (SELECT round(coalesce(avg(duration_s), 0.0), 2) FROM ({WEB_SESSION_DURATIONS_SQL})) AS avg_duration_s
"""
