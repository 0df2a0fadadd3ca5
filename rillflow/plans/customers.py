"""Customer and bus-position jobs: CSV to JSON export, JSON arrays, keyed
messages and their round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.operators.customers import customer_records
from rillflow.operators.messages import decode_json_records, encode_keyed_json
from rillflow.schemas import BUS_POSITION, CUSTOMER, CUSTOMER_CSV
from rillflow.session import new_work_dir, read_table
from rillflow.sinks.files import json_array_export, json_lines_export
from rillflow.sinks.topics import publish
from rillflow.sources.files import csv_scan, csv_scan_inferred, json_array_scan, json_lines_scan
from rillflow.sources.topics import topic_bounded_scan, topic_stream_scan
from rillflow.sinks.tables import read_appended
from rillflow.streaming.queries import run_to_end, stop_after_batches, stream_append

CUSTOMER_TABLE = "customer_rows"
BUS_TABLE = "bus_positions"


def _published_text(spark, topic, topic_dir):
    stored = topic_bounded_scan(spark, topic, path=topic_dir)
    return stored.select(F.col("key").cast("string").alias("key"),
                         F.col("value").cast("string").alias("value"))


def publish_records(spark: SparkSession, records: DataFrame, key_col: str, topic: str,
                    topic_dir: str | None = None, kafka_options: dict | None = None,
                    num_partitions: int = 4) -> str:
    """Publish each record as a JSON message keyed by ``key_col``; returns the
    topic folder (when publishing to a folder)."""
    topic_dir = topic_dir or new_work_dir(spark, "topic-" + topic)
    publish(encode_keyed_json(records, key_col), topic, path=topic_dir,
            kafka_options=kafka_options, num_partitions=num_partitions)
    return topic_dir


# Customers -----------------------------------------------------------------

def customer_csv_to_json_export(spark: SparkSession, csv_path: str,
                                out_dir: str | None = None) -> DataFrame:
    """Read the customer CSV export (header row), normalise ``is_active``, write
    JSON Lines with explicit nulls, and return the records as read back."""
    out_dir = out_dir or new_work_dir(spark, "customers-json")
    records = customer_records(csv_scan(spark, csv_path, CUSTOMER_CSV, header=True))
    json_lines_export(records, out_dir)
    return json_lines_scan(spark, out_dir, CUSTOMER)


def customer_csv_typed_read(spark: SparkSession, csv_path: str) -> DataFrame:
    """The customer CSV with types inferred from the data."""
    return csv_scan_inferred(spark, csv_path)


def customer_json_array_read(spark: SparkSession, tables_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Write the customer records as indented JSON arrays and read them back."""
    out_dir = out_dir or new_work_dir(spark, "customers-array")
    records = customer_records(read_table(spark, tables_dir, CUSTOMER_TABLE))
    json_array_export(records, out_dir)
    return json_array_scan(spark, out_dir, CUSTOMER)


def customer_topic_publish(spark: SparkSession, tables_dir: str, topic: str = "ecommerce",
                           topic_dir: str | None = None,
                           kafka_options: dict | None = None) -> DataFrame:
    """Publish every customer record keyed by customer id; returns the
    published key and value texts (as sent, when publishing to Kafka)."""
    records = customer_records(read_table(spark, tables_dir, CUSTOMER_TABLE))
    if kafka_options:
        publish_records(spark, records, "customer_id", topic, kafka_options=kafka_options)
        return encode_keyed_json(records, "customer_id")
    topic_dir = publish_records(spark, records, "customer_id", topic, topic_dir)
    return _published_text(spark, topic, topic_dir)


def customer_message_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer records encoded as keyed JSON messages and decoded back."""
    records = customer_records(read_table(spark, tables_dir, CUSTOMER_TABLE))
    return decode_json_records(encode_keyed_json(records, "customer_id"), CUSTOMER)


def consume_topic(spark: SparkSession, topic: str, topic_dir: str | None, table_dir: str,
                  checkpoint: str, max_files_per_trigger: int | None = None,
                  stop_after: int | None = None, kafka_options: dict | None = None) -> DataFrame:
    """Consume a topic from the earliest message (or from the position committed
    in ``checkpoint``) into a table of key/value texts; returns the table.

    With ``stop_after`` the consumer is stopped after that many micro-batches
    (a later call resumes where it stopped); otherwise it takes everything
    available and stops.
    """
    stream = topic_stream_scan(spark, topic, path=topic_dir, kafka_options=kafka_options,
                               max_files_per_trigger=max_files_per_trigger)
    decoded = stream.select(F.col("key").cast("string").alias("key"),
                            F.col("value").cast("string").alias("value"))
    if stop_after:
        stop_after_batches(stream_append(decoded, table_dir, checkpoint, trigger="0 seconds"),
                           stop_after)
    else:
        run_to_end(stream_append(decoded, table_dir, checkpoint))
    return read_appended(spark, table_dir, decoded.schema)


def customer_ingest(spark: SparkSession, csv_path: str, work_dir: str | None = None,
                    topic: str = "ecommerce", kafka_options: dict | None = None) -> DataFrame:
    """The customer ingest job: CSV export -> JSON records -> keyed messages ->
    consumed from the earliest offset and decoded to text. With
    ``kafka_options`` the messages go through that Kafka topic instead of a
    stored topic folder."""
    work_dir = work_dir or new_work_dir(spark, "customer-ingest")
    customer_csv_to_json_export(spark, csv_path, f"{work_dir}/json")
    records = json_lines_scan(spark, f"{work_dir}/json", CUSTOMER)
    topic_dir = None if kafka_options else f"{work_dir}/topic"
    publish_records(spark, records, "customer_id", topic, topic_dir, kafka_options=kafka_options)
    return consume_topic(spark, topic, topic_dir, f"{work_dir}/consumed",
                         f"{work_dir}/checkpoint", kafka_options=kafka_options)


# Bus positions -------------------------------------------------------------

def bus_position_publish(spark: SparkSession, tables_dir: str, topic: str = "bus-positions",
                         topic_dir: str | None = None,
                         kafka_options: dict | None = None) -> DataFrame:
    """Publish every position report keyed by bus id; returns the published
    texts (as sent, when publishing to Kafka)."""
    positions = read_table(spark, tables_dir, BUS_TABLE).select("bus_id", "longitude", "latitude")
    if kafka_options:
        publish_records(spark, positions, "bus_id", topic, kafka_options=kafka_options)
        return encode_keyed_json(positions, "bus_id")
    topic_dir = publish_records(spark, positions, "bus_id", topic, topic_dir)
    return _published_text(spark, topic, topic_dir)


def bus_position_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bus positions encoded as keyed JSON messages and decoded back."""
    positions = read_table(spark, tables_dir, BUS_TABLE).select("bus_id", "longitude", "latitude")
    return decode_json_records(encode_keyed_json(positions, "bus_id"), BUS_POSITION)


# DuckDB SQL for the customer records every customer job must reproduce, and
# for the bus positions the round trip must give back.
CUSTOMER_RECORDS_SQL = """
SELECT customer_id, name, city, state, country, registration_date,
       CASE lower(is_active) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_active
FROM customer_rows
"""

BUS_POSITIONS_SQL = "SELECT bus_id, longitude, latitude FROM bus_positions"
