"""Reading topics as batch or streaming frames with the message envelope schema.

Two transports give the same envelope columns
(``key, value, topic, partition, offset, timestamp, timestampType``):

* Kafka, when ``kafka_options`` are given (``kafka.bootstrap.servers``,
  security settings, ...). Connection settings are always supplied by the
  caller; nothing is stored here. The Kafka connector package must be on the
  classpath.
* A stored topic folder of parquet envelope files (what a topic archiver or
  this package's ``publish`` writes), at any depth. A streaming read takes files
  in arrival order and records them in its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.schemas import ENVELOPE
from rillflow.session import stream_path


def _kafka(reader, topic: str, kafka_options: dict):
    return (reader.format("kafka").options(**kafka_options)
            .option("subscribe", topic).option("startingOffsets", "earliest"))


def topic_stream_scan(spark: SparkSession, topic: str | None = None, *, path: str | None = None,
                      kafka_options: dict | None = None,
                      max_files_per_trigger: int | None = None,
                      max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Follow a topic from its earliest message.

    A query started on this frame resumes from the offsets (or files) recorded
    in its checkpoint, so a restart neither loses nor repeats messages.
    ``max_offsets_per_trigger`` (Kafka) or ``max_files_per_trigger`` (folder)
    bounds each micro-batch, so catching up on a long backlog runs as a series
    of batches of known size instead of one huge one.
    """
    if kafka_options is not None:
        reader = _kafka(spark.readStream, topic, kafka_options)
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        return reader.load()
    reader = spark.readStream.schema(ENVELOPE).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.parquet(stream_path(path))
    return df.filter(F.col("topic") == topic) if topic else df


def topic_bounded_scan(spark: SparkSession, topic: str | None = None, *, path: str | None = None,
                       kafka_options: dict | None = None) -> DataFrame:
    """Drain a topic once, from the earliest to the latest offset present now."""
    if kafka_options is not None:
        return (_kafka(spark.read, topic, kafka_options)
                .option("endingOffsets", "latest").load())
    df = spark.read.schema(ENVELOPE).option("recursiveFileLookup", True).parquet(path)
    return df.filter(F.col("topic") == topic) if topic else df
