"""Helpers that the text operators share: raw text bytes, words and repeats.

Words are runs of bytes other than ASCII white space (space, tab to carriage
return), which is exactly what ``bytes.split`` returns, so texts are handled as
UTF-8 bytes and never decoded.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillflow.session import shared_root


def text_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of an Arrow string column, with b"" for null."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def as_text(column: str = "text") -> Column:
    """A column as string, whatever its type."""
    return F.col(column).cast("string").alias(column)


def as_id(column: str = "doc_id") -> Column:
    """An id column as bigint."""
    return F.col(column).cast("bigint").alias(column)


def documents(frame: DataFrame) -> DataFrame:
    """Only the id and the text of a frame of documents, so that extra columns can't clash."""
    return frame.select(as_id(), as_text())


def stored(frame: DataFrame) -> DataFrame:
    """The frame, computed once and kept in the session's shared checkpoint folder."""
    shared_root(frame.sparkSession)
    return frame.checkpoint()


def repeated_trigram_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window which the text holds twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered, reach = 0, 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered += start + 3 - max(start, reach)
            reach = start + 3
    return covered


def repeated_lines(text: bytes) -> tuple[int, int]:
    """How many lines hold a word, and how many of those equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines), len(lines) - len(set(lines))
