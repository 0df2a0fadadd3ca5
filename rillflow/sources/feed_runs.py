"""The product feed when it was cut into files without regard to records.

A run is all files of one folder. Read in order of their names, their contents form
one CSV text, whose records may begin in one file and end in a later one. Where a
record ends depends on the quotes before it. So every file is first read from each
state that a file before it can end in, which tells how it moves between states;
following these moves along a run gives the state that each file begins in. Then
all files are cut at once, and only records that cross a file end are put together.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillflow.session import write_once
from rillflow.sources.product_feed import RAW_FEED

#: Where a file can begin, with text that leads there from the start of a record: at a new record, at a
#: later field, in a plain field, inside quotes, and after a quote that ends the field or is the first of two.
LEADS = ["", ",", "x", '"', '""']
NEW_RECORD, NEW_FIELD, PLAIN, QUOTED, AFTER_QUOTE = range(len(LEADS))
FIELD = re.compile(r'(?:"(?:[^"]++|"")*+"[^,\n]*+|[^",\n][^,\n]*+|)([,\n])')
UNFINISHED = re.compile(r'"(?:[^"]++|"")*+("?)(.*)', re.DOTALL)
PIECES = "array<struct<place int, begins boolean, ends boolean, quoted boolean, piece string>>"


def record_ends(text: str, state: int) -> tuple[list[int], int]:
    """Where records end in a text that begins in ``state``, and the state at its end."""
    lead, ends, place, last = len(LEADS[state]), [], 0, "\n"
    text = LEADS[state] + text
    while field := FIELD.match(text, place):
        place, last = field.end(), field[1]
        if last == "\n":
            ends.append(place - lead)
    if place == len(text):
        return ends, NEW_RECORD if last == "\n" else NEW_FIELD
    if text[place] != '"':
        return ends, PLAIN
    closing, more = UNFINISHED.match(text, place).groups()
    return ends, QUOTED if not closing else PLAIN if more else AFTER_QUOTE


def cut(text: str, state: int) -> list[tuple[int, bool, bool, bool, str]]:
    """The records of a file, and the parts of records that begin before it or end after it."""
    ends, final = record_ends(text, state)
    edges = [0, *ends, len(text)]
    return [(i, i > 0 or state == NEW_RECORD, i < len(ends), i == len(ends) and final == QUOTED, text[a:b])
            for i, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]


def _first_states(files: pd.DataFrame) -> pd.DataFrame:
    files, states = files.sort_values("file_name"), [NEW_RECORD]
    for moves in files["moves"]:
        states.append(int(moves[states[-1]]))
    return pd.DataFrame({"name": files["file_name"], "state": states[:-1]})


def whole_records(files: DataFrame) -> DataFrame:
    """(file_name, place, record, quoted) from ``file_name`` and ``content``.

    ``file_name`` is the file that holds the first character of the record, ``place``
    numbers the records and parts of a file from 0, and ``quoted`` tells that the run
    ended inside quotes. Following a run takes a few bytes for each of its files in one
    task, not their contents; parts of records are numbered without their text too.
    """
    moves = F.udf(lambda text: [record_ends(text, state)[1] for state in range(len(LEADS))], "array<int>", useArrow=True)
    run = F.regexp_extract("file_name", "(?s)^.*/", 0)
    states = (files.select("file_name", run.alias("run"), moves("content").alias("moves"))
              .groupBy("run").applyInPandas(_first_states, "name string, state int"))
    pieces = (files.join(states, F.col("file_name") == F.col("name"))
              .select("file_name", run.alias("run"), F.inline(F.udf(cut, PIECES, useArrow=True)("content", "state"))))
    parts = write_once(pieces.where("not (begins and ends)"), "record-parts")
    in_order = Window.partitionBy("run").orderBy("file_name", "place")
    numbers = parts.select("run", "file_name", "place", F.count_if("begins").over(in_order).alias("number"))
    joined = (parts.join(numbers, ["run", "file_name", "place"]).groupBy("run", "number")
              .agg(F.array_sort(F.collect_list(F.struct("file_name", "place", "piece", "quoted"))).alias("parts"))
              .select(F.col("parts")[0]["file_name"].alias("file_name"), F.col("parts")[0]["place"].alias("place"),
                      F.array_join("parts.piece", "").alias("record"), F.element_at("parts", -1)["quoted"].alias("quoted")))
    return pieces.where("begins and ends").select("file_name", "place", F.col("piece").alias("record"), "quoted").union(joined)


def parse_records(records: DataFrame) -> DataFrame:
    """The records as ``read_feed`` gives them: text fields ``_corrupt_record`` and ``place``. Blank lines are left out."""
    record = F.regexp_replace("record", r"\n\z", "")
    fields = F.from_csv(record, RAW_FEED.simpleString()[len("struct<"):-1].replace(":", " "), {
        "multiLine": "true", "escape": '"', "columnNameOfCorruptRecord": "_corrupt_record",
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"})
    parsed = records.where(record != "").select("file_name", "place", "quoted", record.alias("record"), fields.alias("fields"))
    return parsed.select("file_name", "place", "fields.*", "quoted", "record").withColumn(
        "_corrupt_record", F.when(F.col("quoted"), F.col("record")).otherwise(F.col("_corrupt_record"))).drop("quoted", "record")
