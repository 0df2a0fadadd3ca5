"""The command-line runner writes a job's result."""

from rillflow.__main__ import JOBS, main


def test_runner_writes_result(spark, sf001, tmp_dir):
    main(["revenue_by_city", sf001, "--out", f"{tmp_dir}/out", "--show", "0"], spark=spark)
    written = spark.read.parquet(f"{tmp_dir}/out")
    assert written.columns == ["country", "city", "total_amount"] and written.count() > 0


def test_runner_knows_the_jobs():
    assert {"web_log_session_report", "streaming_revenue_by_city", "product_feed_parse"} <= set(JOBS)
