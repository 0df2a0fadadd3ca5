"""File exports: JSON Lines, indented JSON arrays and text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def json_lines_export(df: DataFrame, path: str) -> None:
    """One JSON record per row, written in parallel; null fields written as null."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def json_array_export(df: DataFrame, path: str) -> None:
    """Indented JSON arrays: each task writes one file holding one array of its rows.

    Elements are rendered with Spark's pretty JSON writer (nulls kept); a small
    per-task step adds the brackets and separators. One task's rows give one
    file, so a single array file is written when the input has one partition.
    """
    def array_lines(batches):
        # Defined here so that tasks receive it by value and need no package import.
        import pandas as pd

        first = True
        for batch in batches:
            if batch.empty:
                continue
            out = batch["element"].copy()
            if first:
                out.iloc[0] = "[\n" + out.iloc[0]
                out.iloc[1:] = ",\n" + out.iloc[1:]
                first = False
            else:
                out = ",\n" + out
            yield pd.DataFrame({"value": out})
        if not first:
            yield pd.DataFrame({"value": ["]"]})

    elements = df.select(F.to_json(F.struct(*df.columns),
                                   {"pretty": "true", "ignoreNullFields": "false"}).alias("element"))
    lines = elements.mapInPandas(array_lines, "value string")
    lines.write.mode("overwrite").text(path)


def text_export(lines: DataFrame, path: str, col: str = "line") -> None:
    """Write one text line per row, keeping the frame's partition and row order."""
    lines.select(col).write.mode("overwrite").text(path)
