"""Keyed messages: encoding rows as keyed JSON and decoding topic envelopes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillflow.functions.json_fields import json_object, typed_members
from rillflow.functions.text import utf8_text
from rillflow.schemas import ORDER, WEB_EVENT_FIELDS

ENVELOPE_ID = ("topic", "partition", "offset")


def encode_keyed_json(df: DataFrame, key_col: str, value_cols=None) -> DataFrame:
    """One message per row: key is ``key_col`` as text, value the row as a JSON
    object. Null fields are written as JSON null, so every member is present."""
    cols = list(value_cols or df.columns)
    value = F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})
    return df.select(F.col(key_col).cast("string").alias("key"), value.alias("value"))


def decode_messages(envelope: DataFrame) -> DataFrame:
    """Key and value bytes read as UTF-8 text, with the message coordinates.

    Null stays null and empty stays empty; invalid byte sequences become U+FFFD
    instead of failing the job.
    """
    return envelope.select("topic", "partition", "offset", "timestamp",
                           utf8_text("key").alias("key"), utf8_text("value").alias("value"))


def decode_orders(envelope: DataFrame, keep=ENVELOPE_ID) -> DataFrame:
    """Typed order rows from order-topic messages, one per message.

    Text fields must be JSON strings and ``amount`` a JSON number; anything else
    (missing, JSON null, other type, a value that is not a JSON object, invalid
    text) gives null for that field only. Undecodable messages stay as rows.
    """
    fields = [(f.name, "number" if f.name == "amount" else "string") for f in ORDER.fields]
    parsed = envelope.select(*keep, json_object(utf8_text("value"), ORDER.names).alias("_json"))
    return typed_members(parsed, "_json", fields, keep)


def decode_order_amount(envelope: DataFrame, *names: str) -> DataFrame:
    """Only the text members ``names`` and ``amount`` of each order message."""
    parsed = envelope.select(json_object(utf8_text("value"), (*names, "amount")).alias("_json"))
    return typed_members(parsed, "_json", [*((name, "string") for name in names), ("amount", "number")])


def decode_order_location(envelope: DataFrame) -> DataFrame:
    """Only ``country``, ``city`` and ``amount`` of each order message."""
    return decode_order_amount(envelope, "country", "city")


def message_digest() -> Column:
    """SHA-256 of a message's key and value; a null key differs from an empty one."""
    key = F.coalesce(F.col("key"), F.lit(b""))
    length = F.coalesce(F.length("key"), F.lit(-1)).cast("string").cast("binary")
    return F.unhex(F.sha2(F.concat(length, F.lit(b":"), key, F.col("value")), 256))


def route_messages(envelope: DataFrame) -> DataFrame:
    """The messages of a topic that orders and customer records share, with ``route`` and ``is_copy``.

    The route is ``tombstone`` without a value, ``order`` or ``customer`` for a
    JSON object with such an id, and else ``reject``. Of messages with the same key
    and value all but the earliest are copies. The earliest ones are found by an
    aggregate over digests and looked up by their coordinates, so a message that was
    sent very often stays spread over the tasks, and no message is shuffled to be compared.
    """
    text, value = F.col("value").cast("string"), F.col("value")
    parsed = envelope.select(*ENVELOPE_ID, "timestamp", "key", "value",
                             F.when(F.is_valid_utf8(text), json_object(text, (), ("order_id", "customer_id"))).alias("_json"))
    route = (F.when(value.isNull(), "tombstone").when(F.col("_json.order_id").isNotNull(), "order")
             .when(F.col("_json.customer_id").isNotNull(), "customer").otherwise("reject"))
    earliest = (envelope.where(value.isNotNull()).groupBy("topic", message_digest().alias("_digest"))
                .agg(F.min(F.struct("timestamp", "partition", "offset")).alias("_first"))
                .select("topic", "_first.partition", "_first.offset", F.lit(True).alias("_original")))
    return (parsed.withColumn("route", route).drop("_json").join(earliest, list(ENVELOPE_ID), "left")
            .withColumn("is_copy", value.isNotNull() & F.col("_original").isNull()).drop("_original"))


def decode_web_events(envelope: DataFrame, keep=ENVELOPE_ID, arrival: bool = False) -> DataFrame:
    """Web event rows from web-event messages, one per message.

    Adds ``is_event`` (the value is a JSON object) and the four text members
    ``timestamp``, ``user_id``, ``action`` and ``page``. With ``arrival`` the
    envelope time is kept as ``arrival_ts`` for ordering.
    """
    extra = [F.col("timestamp").alias("arrival_ts")] if arrival else []
    parsed = envelope.select(*keep, *extra, json_object(utf8_text("value"), WEB_EVENT_FIELDS).alias("_json"))
    flagged = parsed.withColumn("is_event", F.col("_json").isNotNull())
    return typed_members(flagged, "_json", [(name, "string") for name in WEB_EVENT_FIELDS],
                         keep=(*keep, *(["arrival_ts"] if arrival else []), "is_event"))


def decode_json_records(messages: DataFrame, schema, value_col: str = "value") -> DataFrame:
    """Parse JSON text values with a fixed schema into columns (``data.*``).

    Meant for messages this package produced itself; bad input gives null
    fields and the row stays.
    """
    return messages.select(F.from_json(F.col(value_col), schema).alias("data")).select("data.*")
