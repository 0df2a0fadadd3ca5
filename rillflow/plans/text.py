"""Text topic jobs: tokens and word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillflow.functions.text import utf8_text
from rillflow.operators.words import tokenize_words, word_count as word_count_op
from rillflow.session import read_table
from rillflow.sources.topics import topic_bounded_scan

TEXT_TOPIC_TABLE = "text_messages"


def _texts(spark, tables_dir, kafka_options=None, topic="text-lines"):
    envelope = (topic_bounded_scan(spark, topic, kafka_options=kafka_options) if kafka_options
                else read_table(spark, tables_dir, TEXT_TOPIC_TABLE))
    return envelope.select("partition", "offset", utf8_text("value").alias("value"))


def text_tokens(spark: SparkSession, tables_dir: str, kafka_options: dict | None = None,
                topic: str = "text-lines") -> DataFrame:
    """One row per space-separated token of each text message."""
    return tokenize_words(_texts(spark, tables_dir, kafka_options, topic), "value",
                          keep=("partition", "offset"))


def word_count(spark: SparkSession, tables_dir: str, kafka_options: dict | None = None,
               topic: str = "text-lines") -> DataFrame:
    """Occurrences of every space-separated token over all text messages."""
    return word_count_op(_texts(spark, tables_dir, kafka_options, topic), "value")


# DuckDB SQL for the same results (values that are not valid UTF-8 decode to
# null there and give no tokens).
TEXT_TOKENS_SQL = """
SELECT "partition", "offset", unnest(string_split(try(decode(value)), ' ')) AS word
FROM text_messages
WHERE value IS NOT NULL
"""

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count FROM ({TEXT_TOKENS_SQL}) GROUP BY word
"""

ORDER_WORD_COUNT_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(try(decode(value)), ' ')) AS word
      FROM order_messages WHERE value IS NOT NULL)
GROUP BY word
"""
