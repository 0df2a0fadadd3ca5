"""Each batch job against DuckDB SQL that states the same result."""

import pytest

from rillflow.plans import audience, customers, delays, orders, products, registry, sales, streams, text, web_topic, weblogs
from tests.helpers import assert_same_rows, duckdb_rows

CASES = [
    (orders.revenue_by_city, orders.REVENUE_BY_CITY_SQL),
    (orders.order_revenue_by_site, orders.REVENUE_BY_SITE_SQL),
    (orders.order_json_decode, orders.ORDER_JSON_DECODE_SQL),
    (products.product_price_clean, products.PRODUCT_PRICE_CLEAN_SQL),
    (products.product_discount_rows, products.PRODUCT_DISCOUNT_ROWS_SQL),
    (products.reviews_by_product, products.REVIEWS_BY_PRODUCT_SQL),
    (products.discount_by_product, products.DISCOUNT_BY_PRODUCT_SQL),
    (products.top_popular_cheap_products, products.TOP_POPULAR_CHEAP_SQL),
    (products.top_discount_products, products.TOP_DISCOUNT_SQL),
    (products.product_price_history, products.PRICE_HISTORY_SQL),
    (weblogs.web_visits, weblogs.WEB_VISITS_SQL),
    (weblogs.web_page_flow, weblogs.WEB_PAGE_FLOW_SQL),
    (weblogs.web_log_parse, weblogs.WEB_LOG_PARSE_SQL),
    (weblogs.web_event_count, weblogs.WEB_EVENT_COUNT_SQL),
    (weblogs.web_unique_users, weblogs.WEB_UNIQUE_USERS_SQL),
    (weblogs.web_log_ingest_audit, weblogs.WEB_LOG_INGEST_AUDIT_SQL),
    (weblogs.web_log_rejects, weblogs.WEB_LOG_REJECTS_SQL),
    (weblogs.web_session_bounds, weblogs.WEB_SESSION_BOUNDS_SQL),
    (weblogs.web_session_durations, weblogs.WEB_SESSION_DURATIONS_SQL),
    (weblogs.web_avg_session_duration, weblogs.WEB_AVG_SESSION_DURATION_SQL),
    (weblogs.web_log_session_report, weblogs.WEB_LOG_SESSION_REPORT_SQL),
    (web_topic.web_event_json_decode, web_topic.WEB_EVENT_JSON_DECODE_SQL),
    (web_topic.web_topic_session_bounds, web_topic.WEB_TOPIC_SESSION_BOUNDS_SQL),
    (web_topic.web_topic_session_durations, web_topic.WEB_TOPIC_SESSION_DURATIONS_SQL),
    (web_topic.web_topic_session_report, web_topic.WEB_TOPIC_SESSION_REPORT_SQL),
    (web_topic.web_checkout_funnel, web_topic.WEB_CHECKOUT_FUNNEL_SQL),
    (sales.city_customer_revenue, sales.CITY_CUSTOMER_REVENUE_SQL),
    (sales.streaming_sales_by_hour, sales.SALES_BY_HOUR_SQL),
    (audience.web_page_visits, audience.WEB_PAGE_VISITS_SQL),
    (delays.topic_delay_report, delays.TOPIC_DELAY_SQL),
    (registry.customer_registry, registry.CUSTOMER_REGISTRY_SQL),
    (streams.streaming_event_numbering, web_topic.WEB_EVENT_NUMBERING_SQL),
    (web_topic.web_event_numbering, web_topic.WEB_EVENT_NUMBERING_SQL),
    (web_topic.web_log_export, web_topic.WEB_LOG_EXPORT_SQL),
    (web_topic.web_log_via_topic_report, weblogs.WEB_LOG_SESSION_REPORT_SQL),
    (customers.customer_message_round_trip, customers.CUSTOMER_RECORDS_SQL),
    (customers.customer_json_array_read, customers.CUSTOMER_RECORDS_SQL),
    (customers.bus_position_round_trip, customers.BUS_POSITIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, job, sql, scale):
    tables = f"{data_root}/{scale}"
    cols, expected = duckdb_rows(tables, sql)
    result = job(spark, tables)
    assert result.columns == cols
    assert_same_rows([tuple(r) for r in result.collect()], expected, places=2)


def _tokens_from_invalid_text(tables, table):
    import os
    import pyarrow.parquet as pq

    words = set()
    for value in pq.read_table(os.path.join(tables, f"{table}.parquet"), columns=["value"]).column(0).to_pylist():
        if value is None:
            continue
        try:
            value.decode("utf-8")
        except UnicodeDecodeError:
            words.update(value.decode("utf-8", "replace").split(" "))
    return words


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_word_count_matches_sql(spark, data_root, scale):
    """Tokens of values that are not valid UTF-8 are left out of the comparison."""
    tables = f"{data_root}/{scale}"
    skip = _tokens_from_invalid_text(tables, "text_messages")
    _, expected = duckdb_rows(tables, text.WORD_COUNT_SQL)
    got = [tuple(r) for r in text.word_count(spark, tables).collect()]
    assert_same_rows([r for r in got if r[0] not in skip], [r for r in expected if r[0] not in skip])


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_text_tokens_match_sql(spark, data_root, scale):
    """Messages whose value is not valid UTF-8 are left out of the comparison."""
    import os
    import pyarrow.parquet as pq

    tables = f"{data_root}/{scale}"
    table = pq.read_table(os.path.join(tables, "text_messages.parquet"),
                          columns=["partition", "offset", "value"]).to_pylist()
    invalid = set()
    for row in table:
        try:
            if row["value"] is not None:
                row["value"].decode("utf-8")
        except UnicodeDecodeError:
            invalid.add((row["partition"], row["offset"]))
    _, expected = duckdb_rows(tables, text.TEXT_TOKENS_SQL)
    got = [tuple(r) for r in text.text_tokens(spark, tables).collect()]
    assert_same_rows([r for r in got if r[:2] not in invalid], expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_streaming_word_count_matches_sql(spark, data_root, scale):
    """Tokens of values that are not valid UTF-8 are left out of the comparison."""
    tables = f"{data_root}/{scale}"
    skip = _tokens_from_invalid_text(tables, "order_messages")
    _, expected = duckdb_rows(tables, text.ORDER_WORD_COUNT_SQL)
    got = [tuple(r) for r in streams.streaming_word_count(spark, tables).collect()]
    assert_same_rows([r for r in got if r[0] not in skip], [r for r in expected if r[0] not in skip])
