"""File readers: CSV, JSON records, JSON arrays and line-numbered text."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def csv_scan_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header row; column types inferred from the data.

    Inference costs an extra pass over the input; pass a schema to
    ``csv_scan`` for large inputs.
    """
    return (spark.read.option("header", True).option("inferSchema", True)
            .option("multiLine", True).option("escape", '"').csv(path))


# Stands for "no value" while reading, so that an unquoted empty field reads as
# null and a quoted empty field ("") as empty text, as Spark's CSV writer wrote them.
_NO_VALUE = "\u0000"


def csv_scan(spark: SparkSession, path: str, schema, header: bool = True) -> DataFrame:
    """CSV with a fixed schema; quoted fields may hold commas, line ends and
    doubled quotes, and text is not trimmed. An unquoted empty field is null,
    a quoted empty field is empty text."""
    return (spark.read.schema(schema).option("header", header).option("multiLine", True)
            .option("escape", '"').option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).option("nullValue", _NO_VALUE)
            .csv(path))


def csv_stream(spark: SparkSession, folder: str, schema, header: bool = True, multi_line: bool = True,
               escape: str = '"', max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow a folder of CSV files with the given columns: every new file at any depth, once.

    ``header`` tells whether files begin with a header line, ``multi_line``
    whether quoted fields may hold line ends, and ``escape`` what stands before a
    quote inside a quoted field. Text keeps its edge blanks; empty text is null.
    """
    reader = (spark.readStream.schema(schema).option("recursiveFileLookup", True).option("header", header)
              .option("multiLine", multi_line).option("escape", escape)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.csv(folder)
    return rows.select(*[F.nullif(F.col(name), F.lit("")).alias(name) if kind == "string" else F.col(name)
                         for name, kind in rows.dtypes])


def json_lines_scan(spark: SparkSession, path: str, schema) -> DataFrame:
    """JSON Lines records with a fixed schema."""
    return spark.read.schema(schema).json(path)


def json_array_scan(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Files that each hold one (possibly indented) JSON array; one row per element.

    A multi-line JSON file is read by one task, so parallelism comes from the
    number of files.
    """
    reader = spark.read.option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def file_lines(reader, path: str) -> DataFrame:
    """Lines of the files at any depth below ``path``, with their file and the start of their split."""
    return (reader.option("recursiveFileLookup", True).option("lineSep", "\n").text(path)
            .select("value", F.col("_metadata.file_path").alias("_path"),
                    F.col("_metadata.file_block_start").alias("_split")))


def number_lines(lines: DataFrame, root: str | None = None) -> DataFrame:
    """``(file_name, line_no, value)`` from lines as ``text_line_stream`` reads them.

    Many tasks read a large file, each some splits of it. Ids rise along every
    split, so a line's number is its place in the split plus the lines of the
    splits before, which are counted first: one row per split. These few rows go
    to every task, so the lines are never shuffled and stay in the tasks that read them.
    """
    lines = lines.withColumn("_id", F.monotonically_increasing_id())
    earlier = Window.partitionBy("_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (lines.groupBy("_path", "_split").agg(F.min("_id").alias("_first"), F.count("*").alias("_count"))
              .select("_path", "_split", "_first", F.coalesce(F.sum("_count").over(earlier), F.lit(0)).alias("_before")))
    path = F.col("_path")
    name = path if root is None else F.regexp_replace(path, r"^.*?" + _root_pattern(root) + "/", "")
    return lines.join(F.broadcast(splits), ["_path", "_split"]).select(
        name.alias("file_name"), (F.col("_id") - F.col("_first") + F.col("_before") + 1).alias("line_no"), "value")


def _root_pattern(root: str) -> str:
    """The root folder, without its scheme, as a literal regular expression."""
    return re.escape(root.rstrip("/").split(":", 1)[-1])


def text_line_scan(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Text files as ``(file_name, line_no, value)``, one row per line.

    ``path`` is a file, or a folder whose files are read at any depth;
    ``file_name`` is relative to ``root`` when given. Lines end at ``\\n`` only.
    """
    return number_lines(file_lines(spark.read, path), root)


def text_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The lines of each new file under ``path``, at any depth, once; ``number_lines``
    numbers those of a micro-batch."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return file_lines(reader, path)
