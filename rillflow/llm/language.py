"""Language of a text: multinomial naive Bayes over hashed character n-grams.

Texts become sequences of lower-case letters with single spaces for everything
else. Each run of three such characters is hashed to a column of a table with one
row per language. Spark adds up how often each language uses each column; the
logarithms of these shares are small enough to be broadcast, and a text is scored
by the sum of the columns that it uses.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.texts import as_id, as_text, documents
from rillflow.session import read_table

#: Columns of the table, and the languages it may hold; 4 bytes a cell make at most 256 MB.
COLUMNS, MOST_LANGUAGES = 1 << 16, 1000
#: Added to every count, so that an n-gram a language never showed doesn't rule it out.
SMOOTHING = 0.1
#: Characters that are counted or scored at once; longer texts are handled in parts.
PART = 1 << 20
UNKNOWN = "und"
SPACE = ord(" ")


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point its lower-case letter, or a space if it is no letter."""
    characters = map(chr, range(0x110000))
    return np.array([ord(c.lower()[0]) if c.isalpha() else SPACE for c in characters], np.uint32)


def text_columns(text: str) -> Iterator[np.ndarray]:
    """The table columns of a text's n-grams, repeats included, one array per part of the text."""
    held, edge = np.array([SPACE], np.uint32), np.array([SPACE], np.uint32)
    for start in range(0, len(text), PART):
        part = np.frombuffer(text[start:start + PART].encode("utf-32-le", "replace"), "<u4")
        letters = np.concatenate([held, _letters()[part], edge[:start + PART >= len(text)]])
        blank = letters == SPACE
        letters = letters[np.concatenate([[True], ~(blank[1:] & blank[:-1])])]
        mixed = (letters[:-2] * np.uint32(0x9E3779B1) + letters[1:-1]) * np.uint32(0x85EBCA77) + letters[2:]
        yield (mixed * np.uint32(0xC2B2AE3D)) >> np.uint32(33 - COLUMNS.bit_length())
        # The next part goes on from the last two letters, so no n-gram is lost or counted twice.
        held = letters[-2:]


def column_counts(labelled: DataFrame) -> DataFrame:
    """(lang, position, count) over rows of ``lang`` and ``text``: how often each language uses each column.

    The row with a null position counts the texts of the language. Counts are added
    up within each task first, so a task sends at most one row per cell.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used, texts = defaultdict(lambda: np.zeros(COLUMNS, np.int64)), defaultdict(int)
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                texts[lang] += 1
                for columns in text_columns(text or ""):
                    used[lang] += np.bincount(columns, minlength=COLUMNS)
        for lang, number in texts.items():
            positions = np.flatnonzero(used[lang])
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * (len(positions) + 1), pa.string()), pa.array([None, *positions.tolist()], pa.int32()),
                 pa.array([number, *used[lang][positions].tolist()], pa.int64())], names=["lang", "position", "count"])

    return (labelled.select("lang", "text").mapInArrow(count, "lang string, position int, count bigint")
            .groupBy("lang", "position").agg(F.sum("count").alias("count")))


class LanguageModel:
    """The languages, and for each the logarithm of its share of texts and of each column."""

    def __init__(self, counts: pa.Table):
        names = counts.column("lang").to_numpy(zero_copy_only=False).astype(str)
        self.languages, rows = np.unique(names, return_inverse=True)
        positions = counts.column("position").fill_null(COLUMNS).to_numpy()
        table = np.zeros((len(self.languages), COLUMNS + 1))
        table[rows, positions] = counts.column("count").to_numpy()
        self.prior = np.log(table[:, -1] / max(table[:, -1].sum(), 1))
        cells = table[:, :-1] + SMOOTHING
        self.weights = np.log(cells / cells.sum(axis=1, keepdims=True)).T.astype(np.float32)

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The likeliest language of each text, and how likely it is among those known."""
        scores = np.tile(self.prior, (len(texts), 1))
        owners, parts, held = [], [], 0
        for owner, text in enumerate(texts):
            for columns in text_columns(text or ""):
                owners.append(owner)
                parts.append(columns)
                held += len(columns)
                if held >= PART:
                    self._add(scores, owners, parts)
                    owners, parts, held = [], [], 0
        self._add(scores, owners, parts)
        named = [bool(len(self.languages)) and any(map(str.isalpha, text or "")) for text in texts]
        if not any(named):
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        best = scores.argmax(axis=1)
        chance = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
        return ([str(self.languages[at]) if known else UNKNOWN for at, known in zip(best, named)],
                np.where(named, chance, 0.0).tolist())

    def _add(self, scores: np.ndarray, owners: list[int], parts: list[np.ndarray]) -> None:
        """Add the product of a sparse matrix, one row per part and one column per table column, and the weights."""
        if not parts:
            return
        row = np.repeat(np.arange(len(parts), dtype=np.uint64), [len(part) for part in parts])
        cells, times = np.unique(row * np.uint64(COLUMNS) + np.concatenate(parts), return_counts=True)
        row, column = np.divmod(cells.astype(np.int64), COLUMNS)
        first = np.flatnonzero(np.diff(row, prepend=-1))
        for lang in range(len(self.languages)):
            sums = np.add.reduceat(self.weights[column, lang] * times.astype(np.float64), first)
            np.add.at(scores[:, lang], np.array(owners)[row[first]], sums)


def train(labelled: DataFrame) -> LanguageModel:
    """Learn from all rows of ``lang`` and ``text``; rows with a null ``lang`` teach nothing."""
    labelled = labelled.select(as_text("lang"), as_text()).where("lang is not null")
    if labelled.select("lang").distinct().count() > MOST_LANGUAGES:
        raise ValueError(f"the labels name more than {MOST_LANGUAGES} languages")
    return LanguageModel(column_counts(labelled).toArrow())


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs``, repeated rows and null ids included.

    A text that is null or has no letter is ``und`` with score 0, as is every text
    when the model knows no language. Texts are read whole, however long.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, scores = shared.value.predict(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(languages, pa.string()),
                                              pa.array(scores, pa.float64())], names=["doc_id", "lang_pred", "score"])

    return documents(docs).mapInArrow(score, "doc_id bigint, lang_pred string, score double")


def held_out(folds: int = 4, fold: int = 2) -> Column:
    """Whether a document is kept out of training, by a checksum of its id; a null id is not."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of those that name theirs."""
    docs = read_table(spark, tables_dir, "documents")
    model = train(docs.where(~held_out()))
    return predict_languages(docs.select(as_id(), "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")
