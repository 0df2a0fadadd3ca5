"""Access-log parsing and visitor/session statistics.

A log line reads
``N -- Timestamp : <time> - User_id : <user> -- Action : <action> -- Page : <page>``.
Parsing is positional and lenient: only the ``User_id : `` label is checked,
extra segments are ignored and a missing piece drops the line.

Sessions: per user, the last start marker (``go_to`` on ``home``) and the last
end marker (``close`` on any page) *in arrival order* are kept; the duration is
end minus start and may be negative. All statistics come from one per-user
aggregate, so a report needs a single shuffle of at most one row per user and
task, and a user holding a large share of events is merged map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillflow.functions.numbers import integer_text
from rillflow.functions.text import strip_ws
from rillflow.functions.times import event_time, seconds_between
from rillflow.operators.pinning import pin_columns
from rillflow.operators.running import with_running


def _after_first(text: Column, sep: str) -> Column:
    """Text after the first ``sep``; callers only use it where ``sep`` occurs."""
    return F.substr(text, F.instr(text, sep) + F.lit(len(sep)))


def parse_web_log(lines: DataFrame, value_col: str = "value", keep_rejected: bool = False,
                  prefix: str = "") -> DataFrame:
    """Parse log lines into events, dropping lines that do not parse.

    Adds ``seq`` (the leading number, null if it is not an integer),
    ``timestamp``, ``user_id``, ``action`` and ``page`` (all stripped of white
    space, case kept) and keeps the other input columns. With
    ``keep_rejected`` every line stays and ``accepted`` tells which parsed;
    ``prefix`` is put before the added column names.
    """
    seg = F.split(strip_ws(F.col(value_col)), " -- ", -1)
    s0, s1, s2, s3 = (F.get(seg, i) for i in range(4))
    keep = (F.size(seg) >= 4) & s1.contains("User_id : ") & s2.contains(" : ") & s3.contains(" : ")
    others = [c for c in lines.columns if c != value_col]
    split = pin_columns(lines.select(*others, s0.alias("_s0"), s1.alias("_s1"), s2.alias("_s2"),
                                     s3.alias("_s3"), keep.alias("_keep")))
    if not keep_rejected:
        split = split.filter("_keep")
    fields = [
        integer_text("_s0").alias(prefix + "seq"),
        strip_ws(F.substring_index(_after_first(F.col("_s1"), " : "), " - ", 1)).alias(prefix + "timestamp"),
        strip_ws(F.substring_index(_after_first(F.col("_s1"), "User_id : "), " --", 1)).alias(prefix + "user_id"),
        strip_ws(F.get(F.split("_s2", " : ", -1), 1)).alias(prefix + "action"),
        strip_ws(F.get(F.split("_s3", " : ", -1), 1)).alias(prefix + "page"),
    ]
    if keep_rejected:
        fields = [F.when(F.col("_keep"), f) for f in fields]
        fields = [f.alias(name) for f, name in zip(fields, [prefix + n for n in
                  ("seq", "timestamp", "user_id", "action", "page")])]
        fields.append(F.col("_keep").alias(prefix + "accepted"))
    return split.select(*others, *fields)


def line_accepted(value: Column) -> Column:
    """Whether a log line would be kept by ``parse_web_log``."""
    seg = F.split(strip_ws(value), " -- ", -1)
    return ((F.size(seg) >= 4) & F.get(seg, 1).contains("User_id : ")
            & F.get(seg, 2).contains(" : ") & F.get(seg, 3).contains(" : "))


def with_markers(events: DataFrame) -> DataFrame:
    """Add ``ts`` (parsed time) and ``marker`` ('start', 'end' or null).

    An event is usable for sessions when its user is non-empty and its time is
    ``yyyy-MM-dd HH:mm:ss.f`` with 1-6 fraction digits; start is ``go_to`` on
    ``home``, end is ``close``; both exact and case-sensitive.
    """
    # Each step refers to the previous one by column, so the time is parsed once
    # per row rather than inside every branch of the marker condition.
    timed = events.withColumn("ts", event_time("timestamp"))
    usable = timed.withColumn(
        "_usable", F.col("user_id").isNotNull() & (F.col("user_id") != "") & F.col("ts").isNotNull())
    marker = (F.when(F.col("_usable") & (F.col("action") == "go_to") & (F.col("page") == "home"), "start")
               .when(F.col("_usable") & (F.col("action") == "close"), "end"))
    return usable.withColumn("marker", marker).drop("_usable")


def session_markers(events: DataFrame, keep=("file_name", "line_no")) -> DataFrame:
    """One row per usable start or end event: ``keep``, user_id, ts, marker."""
    return pin_columns(with_markers(events)).filter(F.col("marker").isNotNull()).select(
        *keep, "user_id", "ts", "marker")


def per_user_sessions(events: DataFrame, arrival: Column) -> DataFrame:
    """Per user: number of events and the last start/end time in ``arrival`` order.

    ``arrival`` is an ordering expression (often a struct) that is unique per
    event. Null users form one group that only counts events. When ``events``
    carries an ``accepted`` flag (``parse_web_log(keep_rejected=True)``),
    rejected lines are counted in ``lines`` only.
    """
    marked = with_markers(events)
    start_order = F.when(F.col("marker") == "start", arrival)
    end_order = F.when(F.col("marker") == "end", arrival)
    counted = (F.count_if(F.col("accepted")) if "accepted" in events.columns
               else F.count(F.lit(1)))
    return (marked.groupBy("user_id")
            .agg(counted.alias("events"), F.count(F.lit(1)).alias("lines"),
                 F.max_by("ts", start_order).alias("session_start"),
                 F.max_by("ts", end_order).alias("session_end"),
                 F.max(F.col("marker").isNotNull()).alias("has_marker")))


def session_bounds(events: DataFrame, arrival: Column) -> DataFrame:
    """Per user with at least one marker: last start and last end by arrival."""
    return (per_user_sessions(events, arrival).filter("has_marker")
            .select("user_id", "session_start", "session_end"))


def session_durations(bounds: DataFrame) -> DataFrame:
    """Seconds from the last start to the last end, for users who have both."""
    return (bounds.filter(F.col("session_start").isNotNull() & F.col("session_end").isNotNull())
            .select("user_id", seconds_between("session_start", "session_end").alias("duration_s")))


#: The order of a user's log events: by time, then by place in the log.
EVENT_ORDER = ["ts", "file_name", "line_no"]


def visits(events: DataFrame, num_ranges: int | None = None) -> DataFrame:
    """Every visit of every user, from log events with ``file_name`` and ``line_no``.

    A start event opens a visit and cuts off one that is still open; the next end
    event closes it. Events are taken in ``EVENT_ORDER``; those outside visits don't
    count. The events of one user may fill many tasks.
    """
    usable = (pin_columns(with_markers(events).select("user_id", *EVENT_ORDER, "marker"))
              .where("ts is not null and user_id <> ''"))
    marker = F.col("marker")
    numbered = with_running(usable, "user_id", EVENT_ORDER, counted={"visit_no": marker == "start"},
                            previous={"last_marker": marker}, num_ranges=num_ranges)
    return (numbered.where("marker = 'start' or last_marker = 'start'").groupBy("user_id", "visit_no")
            .agg(F.min("ts").alias("visit_start"), F.max(F.when(marker == "end", F.col("ts"))).alias("visit_end"),
                 F.count("*").alias("events"))
            .withColumn("duration_s", seconds_between("visit_start", "visit_end")))


def page_flow(events: DataFrame, num_ranges: int | None = None) -> DataFrame:
    """How often users move from one page to another, with the share of all moves from that page.

    A ``go_to`` event views a page. A user's views in ``EVENT_ORDER`` form a path up to
    the next ``close``. A null ``from_page`` stands for the beginning of a path, a null
    ``to_page`` for its end.
    """
    timed = events.where("action in ('go_to', 'close') and user_id <> ''").withColumn("ts", event_time("timestamp"))
    steps = pin_columns(timed.select("user_id", *EVENT_ORDER, F.when(F.col("action") == "go_to", F.col("page")).alias("page"))).where("ts is not null")
    # Inside a struct the null page of a close counts as a value.
    views = with_running(steps, "user_id", EVENT_ORDER, previous={"last_step": F.struct("page")}, num_ranges=num_ranges).where("page is not null")
    moves = views.groupBy(F.col("last_step.page").alias("from_page"), F.col("page").alias("to_page")).agg(F.count("*").alias("moves"))
    # Every view is left again: where no other page followed, the path ended.
    ended = (moves.select(F.col("to_page").alias("from_page"), "moves")
             .union(moves.where("from_page is not null").select("from_page", -F.col("moves")))
             .groupBy("from_page").agg(F.sum("moves").alias("moves")).where("moves > 0"))
    every = moves.union(ended.select("from_page", F.lit(None).cast("string"), "moves"))
    return every.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("from_page")))


def _avg_2dp(duration: Column) -> Column:
    return F.round(F.coalesce(F.avg(duration), F.lit(0.0)), 2)


def avg_session_duration(durations: DataFrame) -> DataFrame:
    """Mean duration rounded half up to 2 places; 0.0 when there is none."""
    return durations.agg(_avg_2dp(F.col("duration_s")).alias("avg_duration_s"))


def event_count(events: DataFrame) -> DataFrame:
    """Number of events, repeats included."""
    return events.agg(F.count(F.lit(1)).alias("num_logs"))


def unique_users(events: DataFrame) -> DataFrame:
    """Exact number of distinct non-null ``user_id`` texts (empty text counts)."""
    return events.agg(F.count_distinct("user_id").alias("unique_users"))


def session_report(per_user: DataFrame, with_audit: bool = False) -> DataFrame:
    """Event count, distinct users and mean session duration from the per-user
    aggregate of ``per_user_sessions``: one row. With ``with_audit`` the row
    also has ``lines_total`` and ``lines_accepted`` (lines read against lines
    parsed, when the events came from ``parse_web_log(keep_rejected=True)``)."""
    both = F.col("session_start").isNotNull() & F.col("session_end").isNotNull()
    duration = F.when(both, seconds_between("session_start", "session_end"))
    figures = [
        F.coalesce(F.sum("events"), F.lit(0)).cast("bigint").alias("num_logs"),
        F.count_if(F.col("user_id").isNotNull() & (F.col("events") > 0)).cast("bigint").alias("unique_users"),
        _avg_2dp(duration).alias("avg_duration_s")]
    if with_audit:
        figures += [F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines_total"),
                    F.coalesce(F.sum("events"), F.lit(0)).cast("bigint").alias("lines_accepted")]
    return per_user.agg(*figures)


def session_sums(per_user: DataFrame, by: str) -> DataFrame:
    """What a session report adds up, for each group ``by`` of the users of ``per_user_sessions``."""
    length = F.unix_micros("session_end") - F.unix_micros("session_start")
    return per_user.groupBy(by).agg(
        F.sum("events").alias("events"), F.count_if(F.col("user_id").isNotNull() & (F.col("events") > 0)).alias("users"),
        F.count(length).alias("sessions"), F.coalesce(F.sum(length), F.lit(0)).alias("micros"))


def report_from_sums(sums: DataFrame) -> DataFrame:
    """The row of ``session_report``, from the rows of ``session_sums``."""
    mean = F.try_divide(F.sum("micros"), F.sum("sessions")) / 1_000_000
    return sums.agg(F.coalesce(F.sum("events"), F.lit(0)).alias("num_logs"),
                    F.coalesce(F.sum("users"), F.lit(0)).alias("unique_users"),
                    F.round(F.coalesce(mean, F.lit(0.0)), 2).alias("avg_duration_s"))


def ingest_audit(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Lines read against lines the parser accepts: one row."""
    return lines.agg(F.count(F.lit(1)).alias("lines_total"),
                     F.count_if(line_accepted(F.col(value_col))).alias("lines_accepted"))


def log_line(seq: Column, timestamp: Column, user_id: Column, action: Column,
             page: Column) -> Column:
    """Format an event as a numbered log line; null fields are written empty."""
    def text(c):
        return F.coalesce(c, F.lit(""))
    return F.concat(seq.cast("string"), F.lit(" -- Timestamp : "), text(timestamp),
                    F.lit(" - User_id : "), text(user_id), F.lit(" -- Action : "),
                    text(action), F.lit(" -- Page : "), text(page))
