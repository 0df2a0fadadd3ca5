"""Command-line runner: ``python -m rillflow JOB INPUT [--out PATH] [--show N]``.

INPUT is the folder of input tables for table jobs, or the input folder for
file jobs (feed folder, log folder, customer CSV path). The result is shown
(``--show``) and/or written as parquet (``--out``).
"""

from __future__ import annotations

import argparse

from rillflow.plans import audience, customers, delays, orders, products, registry, sales, streams, text, web_topic, weblogs
from rillflow.session import build_session

JOBS = {
    "revenue_by_city": orders.revenue_by_city,
    "order_message_decode": orders.order_message_decode,
    "order_json_decode": orders.order_json_decode,
    "word_count": text.word_count,
    "text_tokens": text.text_tokens,
    "product_price_clean": products.product_price_clean,
    "product_discount_rows": products.product_discount_rows,
    "reviews_by_product": products.reviews_by_product,
    "discount_by_product": products.discount_by_product,
    "top_popular_cheap_products": products.top_popular_cheap_products,
    "top_discount_products": products.top_discount_products,
    "product_feed_parse": products.product_feed_parse,
    "product_feed_rejects": products.product_feed_rejects,
    "product_feed_rankings_batch": products.product_feed_rankings_batch,
    "web_log_parse": weblogs.web_log_parse,
    "web_log_rejects": weblogs.web_log_rejects,
    "web_session_markers": weblogs.web_session_markers,
    "web_session_bounds": weblogs.web_session_bounds,
    "web_session_durations": weblogs.web_session_durations,
    "web_avg_session_duration": weblogs.web_avg_session_duration,
    "web_event_count": weblogs.web_event_count,
    "web_unique_users": weblogs.web_unique_users,
    "web_log_ingest_audit": weblogs.web_log_ingest_audit,
    "web_log_session_report": weblogs.web_log_session_report,
    "web_log_files_report": weblogs.web_log_files_report,
    "web_event_json_decode": web_topic.web_event_json_decode,
    "web_topic_session_bounds": web_topic.web_topic_session_bounds,
    "web_topic_session_durations": web_topic.web_topic_session_durations,
    "web_topic_session_report": web_topic.web_topic_session_report,
    "web_unique_users_approx": web_topic.web_unique_users_approx,
    "web_event_numbering": web_topic.web_event_numbering,
    "web_log_export": web_topic.web_log_export,
    "web_log_export_round_trip": web_topic.web_log_export_round_trip,
    "web_log_topic_publish": web_topic.web_log_topic_publish,
    "web_log_via_topic_report": web_topic.web_log_via_topic_report,
    "customer_csv_to_json_export": customers.customer_csv_to_json_export,
    "customer_csv_typed_read": customers.customer_csv_typed_read,
    "customer_ingest": customers.customer_ingest,
    "customer_json_array_read": customers.customer_json_array_read,
    "customer_topic_publish": customers.customer_topic_publish,
    "customer_message_round_trip": customers.customer_message_round_trip,
    "bus_position_publish": customers.bus_position_publish,
    "bus_position_round_trip": customers.bus_position_round_trip,
    "streaming_revenue_by_city": streams.streaming_revenue_by_city,
    "revenue_by_city_upsert": streams.revenue_by_city_upsert,
    "order_stream_landing": streams.order_stream_landing,
    "streaming_word_count": streams.streaming_word_count,
    "streaming_unique_users": streams.streaming_unique_users,
    "streaming_web_session_report": streams.streaming_web_session_report,
    "streaming_reviews_by_product": streams.streaming_reviews_by_product,
    "streaming_discount_by_product": streams.streaming_discount_by_product,
    "web_log_stream_landing": streams.web_log_stream_landing,
    "product_feed_stream_landing": streams.product_feed_stream_landing,
    "streaming_product_rankings": streams.streaming_product_rankings,
    "order_revenue_by_site": orders.order_revenue_by_site,
    "order_topic_routing": orders.order_topic_routing,
    "city_customer_revenue": sales.city_customer_revenue,
    "streaming_sales_by_hour": sales.streaming_sales_by_hour,
    "customer_registry": registry.customer_registry,
    "product_feed_reassembly": products.product_feed_reassembly,
    "product_price_history": products.product_price_history,
    "product_catalogue": products.product_catalogue,
    "topic_delay_report": delays.topic_delay_report,
    "web_visits": weblogs.web_visits,
    "web_page_flow": weblogs.web_page_flow,
    "web_checkout_funnel": web_topic.web_checkout_funnel,
    "web_page_visits": audience.web_page_visits,
    "web_active_users": audience.web_active_users,
    "streaming_event_numbering": streams.streaming_event_numbering,
}


def main(argv=None, spark=None) -> None:
    """Run one job; a session passed in is used and left running."""
    parser = argparse.ArgumentParser(prog="python -m rillflow", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS), metavar="JOB",
                        help="one of: " + ", ".join(sorted(JOBS)))
    parser.add_argument("input", help="folder of input tables, or the job's input folder")
    parser.add_argument("--out", help="write the result here as parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0: none)")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    own = spark is None
    session = build_session(args.master) if own else spark
    result = JOBS[args.job](session, args.input)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if own:
        session.stop()


if __name__ == "__main__":
    main()
