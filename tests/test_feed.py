"""Product feed files: multi-line records, headers in any file, cut records."""

import datetime as dt
import os

from rillflow.plans.products import product_feed_parse, product_feed_rankings_batch, product_feed_rejects
from rillflow.schemas import PRODUCT_COLUMNS

HEADER = ",".join(PRODUCT_COLUMNS)


# Made-up product feed records for the test.
def record(url, sell="10.0", orig="$20", desc="plain", reviews="3", rating="4.5",
           crawled="2026-03-01 10:00:00.123456", images='"https://i/1.jpg,w_1~https://i/2.jpg,w_2"'):
    return ",".join([url, "Name " + url, "S1", sell, orig, "USD", "InStock", "Red", "Shoes", "crawler",
                     "https://shop", "A/B", desc, "Brand", images, "USA", "en", rating, reviews, crawled])


def write(root, name, text):
    path = os.path.join(root, "feed-run", name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as handle:
        handle.write(text)


def test_feed_records(spark, tmp_dir):
    # The feed was cut inside a quoted description: this file ends in it.
    cut = 'u4,Name u4,S1,10.0,$20,USD,InStock,Red,Shoes,crawler,https://shop,A/B,"starts here'
    write(tmp_dir, "xaa", "\n".join([
        HEADER,
        record("u1"),
        record("u2", desc='"line one\n\nline two, with ""quotes"""', sell="", reviews=""),
        record("u3", rating="n/a"),
        cut,
    ]) + "\n")
    write(tmp_dir, "xab", "\n".join([
        'and ends here",Brand,x,USA,en,4.0,1,2026-03-01 10:00:00',
        HEADER,
        record("u5", crawled="2026-03-01 10:00:00"),
        "u6,too,few",
        record("u7", crawled="2026-02-30 10:00:00"),
        record("u8", reviews="99999999999"),
    ]) + "\n")
    rows = {r.url: r for r in product_feed_parse(spark, tmp_dir).collect()}
    assert sorted(rows) == ["u1", "u2", "u5"]
    assert rows["u1"].file_name == "feed-run/xaa"
    assert rows["u1"].images == "https://i/1.jpg,w_1~https://i/2.jpg,w_2"
    assert rows["u1"].crawled_at == dt.datetime(2026, 3, 1, 10, 0, 0, 123456)
    assert rows["u2"].description == 'line one\n\nline two, with "quotes"'
    assert rows["u2"].selling_price is None and rows["u2"].reviews_count is None
    assert rows["u5"].crawled_at == dt.datetime(2026, 3, 1, 10, 0, 0)
    rejects = product_feed_rejects(spark, tmp_dir).collect()
    assert len(rejects) == 6
    assert not any(r.record.startswith("url,name,sku") for r in rejects)


def test_feed_rankings_shape(spark, tmp_dir):
    write(tmp_dir, "xaa", "\n".join([record(f"u{i}", reviews=str(i), orig="$" + str(10 + i))
                                     for i in range(1, 8)]) + "\n")
    rows = product_feed_rankings_batch(spark, tmp_dir).collect()
    popular = [(r["rank"], r.url) for r in rows if r.ranking == "popular_cheap"]
    assert popular == [(1, "u7"), (2, "u6"), (3, "u5"), (4, "u4"), (5, "u3")]
    discount = [r for r in rows if r.ranking == "discount"]
    assert len(discount) == 5 and all(r.total_reviews is None for r in discount)
    assert [r.url for r in discount][0] == "u7"


def test_feed_landing_takes_each_file_once_across_restarts(spark, tmp_dir):
    from rillflow.plans.streams import product_feed_stream_landing

    feed, work = f"{tmp_dir}/feed", f"{tmp_dir}/work"
    write(feed, "xaa", "\n".join([HEADER, record("u1"), record("u2")]) + "\n")
    first = product_feed_stream_landing(spark, feed, work_dir=work)
    assert sorted(r.url for r in first.collect()) == ["u1", "u2"]
    write(feed, "xab", "\n".join([record("u3"), "u4,too,few"]) + "\n")
    second = product_feed_stream_landing(spark, feed, work_dir=work)
    assert sorted(r.url for r in second.collect()) == ["u1", "u2", "u3"]
    quarantined = spark.read.parquet(f"{work}/quarantine/batch=*").collect()
    assert [r.file_name for r in quarantined] == ["feed-run/xab"]


def test_landing_refuses_work_folder_inside_watched_folder(spark, tmp_dir):
    import pytest

    from rillflow.plans.streams import product_feed_stream_landing

    with pytest.raises(ValueError):
        product_feed_stream_landing(spark, tmp_dir, work_dir=f"{tmp_dir}/work")
