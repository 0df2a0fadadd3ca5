"""Results kept current over several micro-batches and runs, against one pass over everything."""

import glob
import os
from collections import defaultdict
from datetime import timedelta

import pytest

from rillflow.plans import audience, products, sales, streams, web_topic
from rillflow.session import read_table
from tests.feed_rules import accepted_rows
from tests.helpers import assert_same_rows, duckdb_rows


@pytest.fixture()
def arriving(spark, sf001, tmp_dir):
    """Put a table into a folder in four parts; each call lets one more arrive."""
    def arrive(name):
        source, folder = f"{tmp_dir}/parts/{name}", f"{tmp_dir}/tables/{name}.parquet"
        if not os.path.exists(source):
            read_table(spark, sf001, name).repartition(4).write.parquet(source)
            os.makedirs(folder)
        waiting = [path for path in sorted(glob.glob(f"{source}/*.parquet")) if not os.path.exists(f"{folder}/{os.path.basename(path)}")]
        os.link(waiting[0], f"{folder}/{os.path.basename(waiting[0])}")
        return f"{tmp_dir}/tables"
    return arrive


@pytest.mark.parametrize("job,table,module,sql", [
    (audience.web_page_visits, "web_log_lines", audience, "WEB_PAGE_VISITS_SQL"),
    (sales.streaming_sales_by_hour, "order_messages", sales, "SALES_BY_HOUR_SQL")], ids=["page_visits", "sales_by_hour"])
def test_late_rows_correct_stored_hours(spark, sf001, tmp_dir, arriving, job, table, module, sql):
    for _ in range(4):
        result = job(spark, arriving(table), f"{tmp_dir}/work")
    assert_same_rows(map(tuple, result.collect()), duckdb_rows(sf001, getattr(module, sql))[1], 2)


def test_active_users_lie_close_to_exact_counts(spark, sf001, tmp_dir, arriving):
    for _ in range(4):
        result = audience.web_active_users(spark, arriving("web_event_messages"), f"{tmp_dir}/work")
    events = web_topic.events_from_envelope(read_table(spark, sf001, "web_event_messages"))
    users = defaultdict(set)
    for row in events.where("user_id <> ''").select("user_id", audience.event_time("timestamp").cast("date").alias("day")).distinct().collect():
        users[row.day].add(row.user_id)
    users.pop(None, None)
    found = {row.day: row for row in result.collect()}
    assert found.keys() == users.keys() and len(found) > 20
    for day, row in found.items():
        for span in audience.SPANS:
            exact = len(set().union(*(users.get(day - timedelta(ago), set()) for ago in range(span))))
            assert abs(row[f"users_{span}d"] - exact) <= 0.05 * exact


def test_numbering_goes_on_where_it_ended(spark, sf001, tmp_dir, arriving):
    known = {}
    for _ in range(4):
        rows = streams.streaming_event_numbering(spark, arriving("web_event_messages"), f"{tmp_dir}/work").collect()
        numbers = {(r.topic, r.partition, r.offset): r.seq for r in rows}
        assert sorted(numbers.values()) == list(range(1, len(rows) + 1)) and len(rows) > len(known)
        assert all(numbers[event] == seq for event, seq in known.items())
        known = numbers
    assert len(known) == web_topic.web_event_numbering(spark, sf001).count()


def _feed(spark, sf001, folder):
    files = [tuple(row) for row in read_table(spark, sf001, "product_files").select("file_name", "content").collect()]
    for name, content in files:
        os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as file:
            file.write(content)
    return files


def test_rankings_over_many_batches_equal_one_pass(spark, sf001, tmp_dir):
    files = _feed(spark, sf001, f"{tmp_dir}/feed")
    streamed = streams.streaming_product_rankings(spark, f"{tmp_dir}/feed", f"{tmp_dir}/work", max_files_per_trigger=len(files) // 3 + 1, buckets=4)
    batch = products.product_feed_rankings_batch(spark, f"{tmp_dir}/feed")
    assert len(glob.glob(f"{tmp_dir}/work/checkpoint-records/commits/[0-9]*")) >= 3
    assert sorted(map(str, streamed.collect())) == sorted(map(str, batch.select(streamed.columns).collect()))


def test_catalogue_holds_the_newest_record_of_each_page(spark, sf001):
    runs = defaultdict(str)
    for name, content in sorted(map(tuple, read_table(spark, sf001, "product_files").select("file_name", "content").collect())):
        runs[name.rpartition("/")[0]] += content
    newest = {}
    # (run, url, name, sku, selling_price, original_price, ..., crawled_at) in the order of the feed.
    for place, row in enumerate(accepted_rows(sorted(runs.items()))):
        if row[1] is not None:
            key = (row[20] is not None, row[20] and row[20].replace(tzinfo=None), place)
            newest[row[1]] = max(newest.get(row[1], (key, row)), (key, row), key=lambda entry: entry[0])
    found = {r.url: r for r in products.product_catalogue(spark, sf001).collect()}
    assert found.keys() == newest.keys()
    for url, (_, row) in newest.items():
        r = found[url]
        assert (r.name, r.brand, r.category, r.selling_price, r.availability, r.reviews_count) == (row[2], row[14], row[9], row[4], row[7], row[19])
        assert r.breadcrumbs == (None if row[12] is None else row[12].split("/")) and r.images == (None if row[15] is None else row[15].split("~"))
        assert (r.discount_percentage is None) == (r.original_price is None or r.original_price > 0 and r.selling_price is None)
