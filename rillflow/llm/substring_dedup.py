"""Removing passages that occurred before, word by word.

Every word starts a suffix of its document. Suffixes are split by prefixes just
long enough for each group to fit in memory, and each group becomes a suffix tree.
Only nodes ``WINDOW`` words deep matter: the suffixes below such a node share that
many words, the earliest of them is the original, and the others are repeats. So a
suffix is stored as the hash of its first words, which names its node at that depth.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.texts import documents, text_bytes
from rillflow.llm.windows import NO_ID, PACKED, blocks, expand, grouped, pack, prefix_bits, repeats, squeeze, unpack
from rillflow.session import read_table

#: Words in a row that make a repeat.
WINDOW = 20


def repeated_starts(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, version, size, packed): packed starts of the windows of each document that occurred before."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = prefix_bits(size)

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch):
                yield pack(block, np.flatnonzero(block.left >= window), window, bits)

    def deep_nodes(group: pa.Table) -> pa.Table:
        run, *place = repeats(*unpack(group))
        first = np.flatnonzero(np.diff(run, prepend=0))
        original = np.repeat(first, np.diff([*first, len(run)]))
        later = np.any([column != column[original] for column in place], axis=0)
        doc, version, start = (column[later] for column in place)
        order = np.lexsort((start, version, doc))
        doc, version, start = doc[order], version[order], start[order]
        edges = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (version[1:] != version[:-1])])[:len(doc)])
        parts = [start[a:b] for a, b in zip(edges, [*edges[1:], len(doc)])]
        return pa.table({"doc_id": pa.array(doc[edges], pa.int64()), "version": pa.array(version[edges], pa.int64()),
                         "size": pa.array(map(len, parts), pa.int32()), "packed": pa.array(map(squeeze, parts), pa.binary())})

    return grouped(docs.mapInArrow(suffixes, PACKED), bits).applyInArrow(
        deep_nodes, "doc_id bigint, version bigint, size int, packed binary")


def drop_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, n_words, n_removed, text) for every row, with words joined by one space.

    A word goes when it lies in a window whose words also start earlier: in a
    document with a smaller id, or further up in the same one. A null text has no
    words. A null id comes after all others. Rows with the same id and text aren't
    repeats of each other; those with the same id and other texts are ordered by a
    checksum of the text.
    """
    docs = documents(docs)
    marks = repeated_starts(docs, window).groupBy("doc_id", "version").agg(F.collect_list(F.struct("size", "packed")).alias("marks"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, marks in zip(text_bytes(batch.column("text")), batch.column("marks").to_pylist()):
                words = text.split()
                change = np.zeros(len(words) + window + 1, np.int64)
                for mark in marks or ():
                    starts = expand(mark["packed"], mark["size"], "u4")[0]
                    change[starts] += 1
                    change[starts + window] -= 1
                gone = np.cumsum(change)[:len(words)] > 0
                rows.append((len(words), int(gone.sum()), b" ".join([w for w, g in zip(words, gone) if not g] if marks else words)))
            columns = list(zip(*rows)) or [()] * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                 pa.array(columns[2], pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "text"])

    # Rows without an id are told apart by their texts, so their marks don't gather in one place.
    texts = docs.withColumns({"id": F.coalesce("doc_id", F.lit(int(NO_ID))), "version": F.crc32(F.coalesce("text", F.lit("")))})
    return (texts.join(marks.withColumnRenamed("doc_id", "id"), ["id", "version"], "left")
            .select("doc_id", "text", "marks").mapInArrow(cut, "doc_id bigint, n_words bigint, n_removed bigint, text string"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts of every document, and the SHA-256 of what is left of its text."""
    left = drop_repeats(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
