"""CSV files with line ends inside quotes, each read by many tasks.

Spark's own reader gives such a file to one task, because a line may begin inside
quotes. Here the lines are read in splits and handled like a feed that was cut into
many pieces: each piece is read from every state it can begin in, and records that
cross an edge are put together afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.sources.feed_runs import whole_records
from rillflow.sources.files import file_lines

#: Characters of a piece. A task holds a few at a time.
PIECE_CHARS = 1 << 20


def text_pieces(lines: DataFrame, piece_chars: int = PIECE_CHARS) -> DataFrame:
    """(file_name, content) from the lines of files; names are the path, the split and the place in it, in order."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, part, held, size = None, 0, [], 0

        def piece() -> pa.RecordBatch:
            name = f"{place[0]}/{place[1]:020d}-{part:010d}"
            return pa.RecordBatch.from_arrays([pa.array([name]), pa.array(["\n".join([*held, ""])])], names=["file_name", "content"])

        for batch in batches:
            for path, split, value in zip(*(batch.column(name).to_pylist() for name in ("_path", "_split", "value"))):
                if held and (size >= piece_chars or place != (path, split)):
                    yield piece()
                    held, size, part = [], 0, part + 1
                if place != (path, split):
                    place, part = (path, split), 0
                held.append(value)
                size += len(value) + 1
        if held:
            yield piece()

    return lines.select("_path", "_split", "value").mapInArrow(join, "file_name string, content string")


def csv_rows(lines: DataFrame, schema, header: bool = True, piece_chars: int = PIECE_CHARS) -> DataFrame:
    """The rows of CSV files from their lines, in the columns of ``schema``.

    Quotes inside a quoted field are doubled. With ``header`` the first record of
    every file is left out. Text keeps its edge blanks; empty text is null, and so is
    a value that doesn't fit its type. Blank lines are no records.
    """
    records = whole_records(text_pieces(lines, piece_chars))
    if header:
        records = records.where(~(F.col("file_name").rlike("/0{20}-0{10}$") & (F.col("place") == 0)))
    record = F.regexp_replace("record", r"\r?\n\z", "")
    columns = schema if isinstance(schema, str) else ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    rows = records.where(record != "").select(F.from_csv(record, columns, {
        "multiLine": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}).alias("row")).select("row.*")
    return rows.select(*[F.nullif(F.col(name), F.lit("")).alias(name) if kind == "string" else F.col(name) for name, kind in rows.dtypes])


def csv_split_scan(spark: SparkSession, path: str, schema, header: bool = True, piece_chars: int = PIECE_CHARS) -> DataFrame:
    """All CSV files at any depth below ``path``, in splits of ``spark.sql.files.maxPartitionBytes``."""
    return csv_rows(file_lines(spark.read, path), schema, header, piece_chars)
