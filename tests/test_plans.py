"""Physical plans: built-in expressions only, pruned scans, bounded top-k."""

import pytest

from rillflow.plans import orders, products, streams, text, web_topic, weblogs
from rillflow.session import listing_by_core
from rillflow.sources.files import text_line_scan


def _plan(df, capsys):
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("job", [orders.revenue_by_city, orders.order_json_decode, text.word_count,
                                 products.discount_by_product, weblogs.web_log_session_report,
                                 web_topic.web_topic_session_report])
def test_no_python_in_plan(spark, sf001, capsys, job):
    plan = _plan(job(spark, sf001), capsys)
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_revenue_reads_only_value_and_aggregates_partially(spark, sf001, capsys):
    plan = _plan(orders.revenue_by_city(spark, sf001), capsys)
    assert "ReadSchema: struct<value:binary>" in plan
    assert plan.count("HashAggregate") >= 2


def test_top_k_is_take_ordered(spark, sf001, capsys):
    plan = _plan(products.top_popular_cheap_products(spark, sf001), capsys)
    assert "TakeOrderedAndProject" in plan
    assert "ReadSchema: struct<url:string,name:string,selling_price:double,reviews_count:int>" in plan


def test_session_report_single_shuffle_on_user(spark, sf001, capsys):
    from pyspark.sql import functions as F

    from rillflow.operators import weblogs as ops
    from rillflow.session import read_table

    lines = read_table(spark, sf001, "web_log_lines")
    report = ops.session_report(ops.per_user_sessions(
        ops.parse_web_log(lines, keep_rejected=True), F.struct("file_name", "line_no")), with_audit=True)
    plan = _plan(report, capsys)
    assert plan.count("hashpartitioning(") == 1 and "hashpartitioning(user_id" in plan
    assert "Window" not in plan


def test_log_counts_read_only_the_lines(spark, sf001, capsys):
    for job in (weblogs.web_event_count, weblogs.web_unique_users):
        assert "ReadSchema: struct<value:string>" in _plan(job(spark, sf001), capsys)
    assert "Contains(value,go_to)" in _plan(weblogs.web_session_bounds(spark, sf001), capsys)


def test_numbering_lines_never_shuffles_them(spark, tmp_dir, capsys):
    spark.range(100).selectExpr("cast(id as string)").write.text(f"{tmp_dir}/lines")
    # Without automatic broadcasts small files are planned like large ones.
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(text_line_scan(spark, f"{tmp_dir}/lines"), capsys)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_small_files_are_listed_by_one_task_per_core(spark, tmp_dir):
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(key)
    paths = [f"{tmp_dir}/{i}" for i in range(40)]
    for path in paths:
        with open(path, "w") as file:
            file.write("line\n")
    spark.sparkContext.setJobGroup(tmp_dir, "listing")
    try:
        with listing_by_core(spark):
            assert spark.read.text(paths).count() == 40
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(tmp_dir) for s in tracker.getJobInfo(job).stageIds]
    assert max(stage.numTasks for stage in stages) <= spark.sparkContext.defaultParallelism
    assert spark.conf.get(key) == before


def test_feed_landing_plans_its_parsing_once(spark, tmp_dir, monkeypatch):
    planned = []
    monkeypatch.setattr(streams, "classify_feed", lambda raw, classify=streams.classify_feed: planned.append(raw) or classify(raw))
    for i in range(3):
        with open(f"{tmp_dir}/{i}", "w") as file:
            file.write(f"made-up-url-{i}" + "," * 19 + "\n")
    landed = streams.product_feed_stream_landing(spark, tmp_dir, max_files_per_trigger=1)
    assert {row.url for row in landed.collect()} == {f"made-up-url-{i}" for i in range(3)}
    assert len(planned) == 1
