"""The customer register: the customer export, brought up to date from the order topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.functions.json_fields import json_object, string_value, typed_value
from rillflow.functions.times import calendar_date
from rillflow.operators.customers import active_flag
from rillflow.operators.messages import ENVELOPE_ID, route_messages
from rillflow.operators.pinning import pin_columns
from rillflow.plans.customers import CUSTOMER_TABLE
from rillflow.plans.orders import ORDER_TOPIC_TABLE
from rillflow.session import new_work_dir, read_table, write_once

TEXTS = ("name", "city", "state", "country")
FIELDS = (*TEXTS, "registration_date", "is_active")


def exported_customers(rows: DataFrame) -> DataFrame:
    """One row per customer of the export. Where its rows differ in a column, that is null and ``conflict`` true."""
    typed = rows.select("customer_id", *TEXTS, calendar_date("registration_date").alias("registration_date"), active_flag("is_active").alias("is_active"))
    agreed = [(F.count(name) == 0) | ((F.count(name) == F.count("*")) & (F.min(name) == F.max(name))) for name in FIELDS]
    grouped = typed.groupBy("customer_id").agg(*[F.struct(F.min(name).alias("value"), F.coalesce(same, F.lit(False)).alias("agreed")).alias(name)
                                                 for name, same in zip(FIELDS, agreed)])
    return grouped.select("customer_id", *[F.when(F.col(name)["agreed"], F.col(name)["value"]).alias(name) for name in FIELDS],
                          F.lit("export").alias("source"), (~F.forall(F.array(*[F.col(name)["agreed"] for name in FIELDS]), lambda same: same)).alias("conflict"))


def customer_updates(envelope: DataFrame) -> DataFrame:
    """The customer records of a topic, each with its message; ``customer_id`` is null unless it is a JSON integer."""
    sent = route_messages(envelope).where("route = 'customer' and not is_copy").drop("route", "is_copy")
    parsed = pin_columns(sent.withColumn("_json", json_object(F.col("value").cast("string"), ("customer_id", *FIELDS))))
    members = {name: string_value(F.col("_json")[name]) for name in TEXTS}
    members |= {"customer_id": typed_value(F.col("_json.customer_id"), "BIGINT"), "is_active": typed_value(F.col("_json.is_active"), "BOOLEAN"),
                "registration_date": calendar_date(string_value(F.col("_json.registration_date")))}
    return parsed.withColumns(members).drop("_json")


def customer_registry(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per customer: the latest update from the topic, or what the export says.

    The register is written to ``<out_dir>/register`` and returned from there. Customer
    messages without a usable id go to ``<out_dir>/quarantine`` with their original bytes.
    """
    out_dir = out_dir or new_work_dir(spark, "customer-register")
    updates = write_once(customer_updates(read_table(spark, tables_dir, ORDER_TOPIC_TABLE)), "customer-updates")
    updates.where("customer_id is null").select(*ENVELOPE_ID, "timestamp", "key", "value").write.parquet(f"{out_dir}/quarantine")
    latest = (updates.where("customer_id is not null").groupBy("customer_id")
              .agg(F.max_by(F.struct(*FIELDS), F.struct("timestamp", "partition", "offset")).alias("last"))
              .select("customer_id", "last.*", F.lit("topic").alias("source"), F.lit(False).alias("conflict")))
    exported = exported_customers(read_table(spark, tables_dir, CUSTOMER_TABLE))
    exported.join(latest, "customer_id", "left_anti").union(latest).write.parquet(f"{out_dir}/register")
    return spark.read.parquet(f"{out_dir}/register")


# DuckDB SQL for the same result, used as an independent check.
_DATE_SQL = "CASE WHEN regexp_full_match({0}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN TRY_CAST({0} AS DATE) END"


def _member_sql(name: str) -> str:
    return f"CASE WHEN json_type(j, '$.{name}') = 'VARCHAR' THEN json_extract_string(j, '$.{name}') END"


CUSTOMER_REGISTRY_SQL = f"""
WITH sent AS (
  SELECT *, try(decode(value)) AS j, row_number() OVER (PARTITION BY topic, key, value ORDER BY timestamp, "partition", "offset") AS copy FROM order_messages
), updates AS (
  SELECT CAST(json_extract_string(j, '$.customer_id') AS BIGINT) AS customer_id, {", ".join(f"{_member_sql(name)} AS {name}" for name in TEXTS)},
         {_DATE_SQL.format(f"({_member_sql('registration_date')})")} AS registration_date,
         CASE WHEN json_type(j, '$.is_active') = 'BOOLEAN' THEN json_extract_string(j, '$.is_active') = 'true' END AS is_active, 'topic' AS source, false AS conflict
  FROM sent WHERE copy = 1 AND json_valid(j) AND json_type(j) = 'OBJECT' AND json_extract_string(j, '$.order_id') IS NULL
    AND (json_type(j, '$.customer_id') = 'BIGINT' OR json_type(j, '$.customer_id') = 'UBIGINT' AND TRY_CAST(json_extract_string(j, '$.customer_id') AS BIGINT) IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY timestamp DESC, "partition" DESC, "offset" DESC) = 1
), typed AS (
  SELECT customer_id, {", ".join(TEXTS)}, {_DATE_SQL.format("registration_date")} AS registration_date,
         CASE lower(is_active) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_active FROM customer_rows
), exported AS (
  SELECT customer_id, {", ".join(f"CASE WHEN count(DISTINCT [{name}]) = 1 THEN min({name}) END AS {name}" for name in FIELDS)}, 'export' AS source,
         {" OR ".join(f"count(DISTINCT [{name}]) > 1" for name in FIELDS)} AS conflict
  FROM typed GROUP BY customer_id
)
SELECT * FROM updates UNION ALL SELECT * FROM exported WHERE customer_id NOT IN (SELECT customer_id FROM updates)
"""
