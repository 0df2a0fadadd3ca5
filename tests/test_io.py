"""Round trips through messages and files, with nulls and non-ASCII text."""

import os

from pyspark.sql import functions as F

from rillflow.operators.customers import customer_records
from rillflow.operators.messages import decode_json_records, encode_keyed_json
from rillflow.operators.weblogs import log_line, parse_web_log
from rillflow.schemas import CUSTOMER, CUSTOMER_CSV
from rillflow.sinks.files import json_array_export, json_lines_export
from rillflow.sources.files import csv_scan, json_array_scan, json_lines_scan, number_lines, text_line_scan, text_line_stream

# Made-up customer rows for the test, including awkward text.
CUSTOMERS = [
    (1, "Zoë \"Z\", Ltd", " Osaka", "Kansai", "Japan", "2023-01-01", "True"),
    (2, "Line\nbreak", "Łódź", None, "Poland", "", "FALSE"),
    (2, "Line\nbreak", "Łódź", None, "Poland", "", "FALSE"),
    (3, "x" * 3000, "", "S", None, "31/12/2023", "yes"),
    (4, None, "Pune", "S", "India", None, None),
]


def _records(spark):
    return customer_records(spark.createDataFrame(CUSTOMERS, CUSTOMER_CSV))


def _expected():
    flags = {"true": True, "false": False}
    return sorted([r[:6] + (flags.get((r[6] or "").lower()),) for r in CUSTOMERS], key=str)


def test_keyed_json_round_trip(spark):
    messages = encode_keyed_json(_records(spark), "customer_id")
    keys = sorted(r.key for r in messages.collect())
    assert keys == ["1", "2", "2", "3", "4"]
    back = decode_json_records(messages, CUSTOMER)
    assert sorted(map(tuple, back.collect()), key=str) == _expected()


def test_json_lines_and_array_round_trip(spark, tmp_dir):
    json_lines_export(_records(spark), f"{tmp_dir}/lines")
    assert sorted(map(tuple, json_lines_scan(spark, f"{tmp_dir}/lines", CUSTOMER).collect()), key=str) == _expected()
    json_array_export(_records(spark).coalesce(1), f"{tmp_dir}/array")
    files = [f for f in os.listdir(f"{tmp_dir}/array") if f.startswith("part-")]
    text = open(os.path.join(f"{tmp_dir}/array", files[0]), encoding="utf-8").read()
    assert text.startswith("[\n{") and text.rstrip().endswith("]") and text.count("\n") > 20
    assert sorted(map(tuple, json_array_scan(spark, f"{tmp_dir}/array", CUSTOMER).collect()), key=str) == _expected()


def test_csv_round_trip_keeps_text(spark, tmp_dir):
    raw = spark.createDataFrame(CUSTOMERS, CUSTOMER_CSV)
    (raw.write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(f"{tmp_dir}/csv"))
    back = csv_scan(spark, f"{tmp_dir}/csv", CUSTOMER_CSV)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(CUSTOMERS, key=str)


def test_log_export_parses_back(spark, tmp_dir):
    events = spark.createDataFrame(
        [(1, "2026-03-01 10:00:00.5", "usr-1", "go_to", "home"),
         (2, "2026-03-01 10:00:01.5", "usr-é", "close", "cart")],
        "seq bigint, timestamp string, user_id string, action string, page string")
    lines = events.select(log_line(*[F.col(c) for c in events.columns]).alias("value"))
    lines.coalesce(1).write.text(f"{tmp_dir}/logs/run")
    read = text_line_scan(spark, f"{tmp_dir}/logs/run", root=f"{tmp_dir}/logs")
    parsed = parse_web_log(read).select("seq", "timestamp", "user_id", "action", "page")
    assert sorted(map(tuple, parsed.collect())) == sorted(map(tuple, events.collect()))
    assert {r.line_no for r in read.collect()} == {1, 2}


def test_files_report_equals_lines_report(spark, tmp_dir):
    from rillflow.plans.weblogs import session_report_from_lines, web_log_files_report

    # Made-up access-log lines for the test, spread over two files.
    first = ["1 -- Timestamp : 2026-03-01 10:00:00.5 - User_id : u1 -- Action : go_to -- Page : home",
             "junk line",
             "3 -- Timestamp : 2026-03-01 10:05:00.5 - User_id : u1 -- Action : close -- Page : faq"]
    second = ["1 -- Timestamp : 2026-03-01 11:00:00.5 - User_id : u2 -- Action : go_to -- Page : home"]
    for name, lines in (("a.log", first), ("b.log", second)):
        os.makedirs(f"{tmp_dir}/logs/run", exist_ok=True)
        with open(f"{tmp_dir}/logs/run/{name}", "w", encoding="utf-8") as handle:
            handle.write("\n".join(lines) + "\n")
    report = web_log_files_report(spark, f"{tmp_dir}/logs", audit_dir=f"{tmp_dir}/audit").collect()[0]
    table = spark.createDataFrame([("run/a.log", i + 1, v) for i, v in enumerate(first)]
                                  + [("run/b.log", 1, second[0])],
                                  "file_name string, line_no bigint, value string")
    expected = session_report_from_lines(table).collect()[0]
    assert report == expected
    assert (report.num_logs, report.unique_users, report.avg_duration_s) == (3, 2, 300.0)
    audit = spark.read.parquet(f"{tmp_dir}/audit").collect()[0]
    assert (audit.lines_total, audit.lines_accepted) == (4, 3)


def test_json_array_export_one_array_per_task(spark, tmp_dir):
    records = _records(spark).repartition(3)
    json_array_export(records, f"{tmp_dir}/arrays")
    files = [f for f in os.listdir(f"{tmp_dir}/arrays") if f.startswith("part-")]
    texts = [open(os.path.join(f"{tmp_dir}/arrays", f), encoding="utf-8").read() for f in files]
    non_empty = [t for t in texts if t.strip()]
    assert len(non_empty) >= 2 and all(t.startswith("[\n") and t.rstrip().endswith("]") for t in non_empty)
    back = json_array_scan(spark, f"{tmp_dir}/arrays", CUSTOMER)
    assert sorted(map(tuple, back.collect()), key=str) == _expected()


def test_log_landing_takes_each_file_once_across_restarts(spark, tmp_dir):
    from rillflow.plans.streams import web_log_stream_landing

    # Made-up access-log lines for the test.
    line = "{} -- Timestamp : 2026-03-01 10:00:0{}.5 - User_id : u{} -- Action : go_to -- Page : home"
    os.makedirs(f"{tmp_dir}/logs/run", exist_ok=True)
    with open(f"{tmp_dir}/logs/run/a.log", "w", encoding="utf-8") as handle:
        handle.write("\n".join(line.format(i, i, i) for i in range(1, 4)) + "\nnoise\n")
    work = f"{tmp_dir}/work"
    assert web_log_stream_landing(spark, f"{tmp_dir}/logs", work_dir=work).count() == 3
    with open(f"{tmp_dir}/logs/run/b.log", "w", encoding="utf-8") as handle:
        handle.write(line.format(1, 9, 9) + "\n")
    landed = web_log_stream_landing(spark, f"{tmp_dir}/logs", work_dir=work)
    assert sorted((r.file_name, r.line_no) for r in landed.collect()) == [
        ("run/a.log", 1), ("run/a.log", 2), ("run/a.log", 3), ("run/b.log", 1)]
    audit = spark.read.parquet(f"{work}/audit/batch=*").collect()
    assert sum(r.lines_total for r in audit) == 5 and sum(r.lines_accepted for r in audit) == 4


def test_publish_counts_lines_on_the_job(spark, sf001, tmp_dir):
    from rillflow.plans.web_topic import web_log_topic_publish

    published = web_log_topic_publish(spark, sf001, topic_dir=f"{tmp_dir}/topic",
                                      audit_dir=f"{tmp_dir}/audit")
    audit = spark.read.parquet(f"{tmp_dir}/audit").collect()[0]
    lines = spark.read.parquet(f"{sf001}/web_log_lines.parquet").count()
    assert audit.lines_total == lines
    assert audit.lines_published == published.count() < lines


def test_lines_of_a_file_in_many_splits_keep_their_numbers(spark, tmp_dir):
    texts = {"a.log": [f"line {i} " + "x" * (i % 50) for i in range(3000)], "b/c.log": ["", "one", "", "\u00e9\r", ""]}
    os.makedirs(f"{tmp_dir}/logs/b")
    for name, lines in texts.items():
        with open(f"{tmp_dir}/logs/{name}", "w", encoding="utf-8", newline="") as file:
            file.write("\n".join(lines) + ("\n" if name == "a.log" else "end"))
    texts["b/c.log"][-1] = "end"
    expected = {(name, i, line) for name, lines in texts.items() for i, line in enumerate(lines, 1)}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        scanned = text_line_scan(spark, f"{tmp_dir}/logs", root=f"{tmp_dir}/logs")
        assert spark.read.text(f"{tmp_dir}/logs/a.log").select("_metadata.file_block_start").distinct().count() > 5
        streamed = []
        text_line_stream(spark, f"{tmp_dir}/logs").writeStream.trigger(availableNow=True).option(
            "checkpointLocation", f"{tmp_dir}/checkpoint").foreachBatch(
            lambda lines, _: streamed.extend(number_lines(lines, f"{tmp_dir}/logs").collect())).start().awaitTermination()
        for rows in scanned.collect(), streamed:
            assert len(rows) == len(expected) and set(map(tuple, rows)) == expected
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
