"""Running values over ranges: one user with half of all rows, against a plain fold."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rillflow.operators.running import with_running
from rillflow.operators.weblogs import page_flow, visits

START = dt.datetime(2026, 3, 1)


@pytest.fixture()
def uncombined(spark):
    """Keep small partitions apart, so that the spread of rows can be seen."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, "true")


def made_up_events(seed, n=600):
    """Log events of which one user has half; many share a time, and some users begin inside a visit."""
    rng = random.Random(seed)
    users = ["hot"] * 6 + ["a", "b", "c", "é", "z", ""]
    return [(f"f{rng.randrange(3)}", i, f"{START + dt.timedelta(seconds=rng.randrange(n // 3))}.5", rng.choice(users),
             rng.choice(["go_to", "go_to", "close", "click"]), rng.choice(["home", "cart", "faq", ""])) for i in range(n)]


def frame(spark, events):
    return spark.createDataFrame(events, "file_name string, line_no bigint, timestamp string, user_id string, action string, page string")


def by_user(events):
    users = {}
    for event in sorted((e for e in events if e[3]), key=lambda e: (e[2], e[0], e[1])):
        users.setdefault(event[3], []).append(event)
    return users


def test_one_key_spreads_over_tasks(spark, uncombined):
    rows = [("hot" if i % 2 else f"k{i % 40}" if i % 40 else None, i, i % 7 == 0) for i in range(2000)]
    found = with_running(spark.createDataFrame(rows, "key string, at bigint, mark boolean"), "key", ["at"], {"marks": F.col("mark")},
                         {"last": F.when(F.col("mark"), F.col("at"))}, num_ranges=8).withColumn("task", F.spark_partition_id()).collect()
    marks, last = Counter(), {}
    for key, at, mark in rows:
        rows[at] = key, at, mark, marks[key] + mark, last.get(key)
        marks[key] += mark
        last[key] = at if mark else last.get(key)
    assert sorted((tuple(r)[:5] for r in found), key=lambda r: r[1]) == rows
    assert len({r.task for r in found if r.key == "hot"}) >= 3


@pytest.mark.parametrize("num_ranges", [1, 3, 16])
def test_visits_equal_a_fold(spark, num_ranges):
    events = made_up_events(num_ranges)
    expected = []
    for user, own in by_user(events).items():
        found, is_open = [], False
        for _, _, time, _, action, page in own:
            if action == "go_to" and page == "home":
                found.append([user, len(found) + 1, time, None, 1])
                is_open = True
            elif is_open:
                found[-1][4] += 1
                if action == "close":
                    found[-1][3], is_open = time, False
        expected += map(tuple, found)
    got = visits(frame(spark, events), num_ranges).select("user_id", "visit_no", F.date_format("visit_start", "yyyy-MM-dd HH:mm:ss.S"),
                                                          F.date_format("visit_end", "yyyy-MM-dd HH:mm:ss.S"), "events").collect()
    assert sorted(map(tuple, got)) == sorted(expected)


@pytest.mark.parametrize("num_ranges", [1, 16])
def test_page_flow_equals_a_fold(spark, num_ranges):
    events, moves = made_up_events(num_ranges + 50), Counter()
    for own in by_user(events).values():
        page = None
        for *_, action, target in own:
            if action == "go_to":
                moves[page, target] += 1
                page = target
            elif action == "close" and page is not None:
                moves[page, None] += 1
                page = None
        moves[page, None] += page is not None
    got = {(r.from_page, r.to_page): (r.moves, r.share) for r in page_flow(frame(spark, events), num_ranges).collect()}
    leaving = Counter()
    for (page, _), count in moves.items():
        leaving[page] += count
    assert got == {move: (count, pytest.approx(count / leaving[move[0]])) for move, count in moves.items() if count}


def test_no_events(spark):
    assert visits(frame(spark, [])).count() == page_flow(frame(spark, [])).count() == 0
