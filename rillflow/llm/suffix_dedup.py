"""Finding long passages that documents share, with a sparse suffix array.

Only suffixes at minimisers are kept: words where the hash of the next few words is
the smallest around. The choice depends on the text alone, so every copy of a
passage keeps the same suffixes. Suffixes are sorted, each is compared with its
neighbour, and a match is extended to the left and right in the texts of the two
documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.texts import documents
from rillflow.llm.windows import PACKED, Block, blocks, expand, grouped, pack, prefix_bits, repeats, squeeze, unpack
from rillflow.session import read_table

#: Fewest words of a passage, words hashed to choose minimisers, and places among which one is chosen.
MIN_WORDS, SEED_WORDS, SPREAD = 50, 6, 16


def minimisers(block: Block) -> np.ndarray:
    """The words that start a kept suffix: the smallest seed hash of some ``SPREAD`` places in a row."""
    seeds = block.hashes(SEED_WORDS)
    seeds[block.left < SEED_WORDS] = np.iinfo(np.uint64).max
    if len(seeds) < SPREAD:
        return np.arange(0)
    views = np.lib.stride_tricks.sliding_window_view(seeds, SPREAD)
    return np.unique(np.arange(len(views)) + views.argmin(axis=1))


def neighbours(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, other_id, size, packed): packed places where two documents have equal suffix starts.

    A passage of ``min_words`` has a minimiser among its first ``SPREAD`` words, so
    that suffix starts with at least ``min_words - SPREAD + 1`` shared words. Sorted
    by these, and then by document and place, each suffix meets the one before it.
    So that a shorter match with one document doesn't hide a longer one with
    another, suffixes are also sorted by ``min_words`` words, from the minimiser and
    from half of ``SPREAD`` before it. A passage is sure to be found from
    ``min_words + SPREAD / 2`` words on; a shorter one can be missed when its suffix
    has a neighbour that shares less.
    """
    bits = prefix_bits((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // 4)

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch):
                block.version[:] = 0  # matches are checked in the texts, so versions needn't travel
                kept = minimisers(block)
                for back, size in (0, min_words - SPREAD + 1), (0, min_words), (SPREAD // 2, min_words):
                    own = kept[block.start[kept] >= back] - back
                    yield pack(block, own[block.left[own] >= size], size, bits)

    def compare(group: pa.Table) -> pa.Table:
        run, doc, _, start = repeats(*unpack(group))
        pair = np.flatnonzero((run[1:] == run[:-1]) & ((doc[1:] != doc[:-1]) | (start[1:] != start[:-1]))) + 1
        doc, start, other, place = doc[pair], start[pair], doc[pair - 1], start[pair - 1]
        order = np.lexsort((start, other, doc))
        doc, start, other, place = (column[order] for column in (doc, start, other, place))
        edges = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (other[1:] != other[:-1])])[:len(doc)])
        spans = list(zip(edges, [*edges[1:], len(doc)]))
        return pa.table({"doc_id": pa.array(doc[edges], pa.int64()), "other_id": pa.array(other[edges], pa.int64()),
                         "size": pa.array([int(b - a) for a, b in spans], pa.int32()),
                         "packed": pa.array([squeeze(start[a:b], place[a:b]) for a, b in spans], pa.binary())})

    return grouped(docs.mapInArrow(suffixes, PACKED), bits).applyInArrow(
        compare, "doc_id bigint, other_id bigint, size int, packed binary")


def extend(words: np.ndarray, others: np.ndarray, starts: np.ndarray, places: np.ndarray, min_words: int) -> list[tuple[int, int, int]]:
    """(start, other_start, length) of the longest matches through the given pairs of places."""
    found = []
    for shift in np.unique(places - starts):
        low, high = max(0, -shift), min(len(words), len(others) - shift)
        equal = np.concatenate([[False], words[low:high] == others[low + shift:high + shift], [False]])
        edges = np.flatnonzero(equal[1:] != equal[:-1]).reshape(-1, 2) + low
        anchors = starts[places - starts == shift]
        hit = np.unique(np.searchsorted(edges[:, 0], anchors, "right") - 1)
        found += [(int(a), int(a + shift), int(b - a)) for a, b in edges[hit[hit >= 0]] if b - a >= min_words]
    return found


def shared_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, start, length, other_id, other_start), in words, for passages that also occur earlier.

    Every document that holds a passage is tied to the one before it, by id, so a
    passage in many documents gives a chain, not all pairs. ``other_id`` can equal
    ``doc_id``: then the passage repeats within the document. Null texts hold
    nothing; rows without an id are left out. Rows that share an id are versions of
    one document, and a passage counts when it lies in one of them.
    """
    docs = documents(docs).where("doc_id is not null and text is not null")
    pairs = (neighbours(docs, min_words).groupBy("doc_id", "other_id")
             .agg(F.collect_list(F.struct("size", "packed")).alias("places")))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                both = Block([0, 1], [0, 0], [row["text"].encode().split(), row["other_text"].encode().split()])
                words, others = np.split(both.words, both.lengths[:1])
                starts, places = (np.concatenate(column).astype(np.int64) for column in zip(
                    *(expand(part["packed"], part["size"], "u4", "u4") for part in row["places"])))
                rows += [(row["doc_id"], start, length, row["other_id"], place)
                         for start, place, length in extend(words, others, starts, places, min_words)]
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in (zip(*rows) if rows else [()] * 5)],
                                             names=["doc_id", "start", "length", "other_id", "other_start"])

    others = docs.select(F.col("doc_id").alias("other_id"), F.col("text").alias("other_text"))
    return (pairs.join(docs, "doc_id").join(others, "other_id")
            .select("doc_id", "text", "other_id", "other_text", "places")
            .mapInArrow(match, "doc_id bigint, start bigint, length bigint, other_id bigint, other_start bigint")
            .distinct())


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of at least 50 words that documents share with earlier ones."""
    return shared_passages(read_table(spark, tables_dir, "documents"))
