"""Hashes of word windows, packed for the shuffle.

A window is a number of consecutive words of one text. Its hash comes from sums
over the hashes of its words, so all windows of many texts are computed together.
Windows travel in rows that hold thousands of them, grouped by the leading bits
of their hashes and compressed, at about nine bytes each.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, GroupedData

#: Odd constants: the base of the sums, modulo 2^64, with its inverse, and a multiplier that mixes bits.
BASE, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
#: Words hashed at a time; bounds what a task holds, together with the longest text.
BLOCK_WORDS = 1_000_000
#: Stands for a null id, and comes after all others.
NO_ID = np.iinfo(np.int64).max
PACKED = "prefix int, size int, packed binary"


def powers(base: np.uint64, count: int) -> np.ndarray:
    """The first ``count`` powers of ``base`` modulo 2^64, from 1."""
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(count, base)]))[:count]


class Block:
    """The words of some texts in a row, as hashes.

    ``version`` is a checksum that tells apart texts with the same id.
    """

    def __init__(self, doc_ids: list[int], versions: list[int], texts: list[list[bytes]]):
        self.lengths = np.array([len(words) for words in texts], np.int64)
        self.words = np.fromiter((xxhash.xxh3_64_intdigest(word) for words in texts for word in words),
                                 np.uint64, int(self.lengths.sum()))
        first = np.cumsum(self.lengths) - self.lengths
        self.doc = np.repeat(np.array(doc_ids, np.int64), self.lengths)
        self.version = np.repeat(np.array(versions, np.uint32), self.lengths)
        self.start = np.arange(len(self.words)) - np.repeat(first, self.lengths)
        self.left = np.repeat(self.lengths, self.lengths) - self.start

    def hashes(self, size: int) -> np.ndarray:
        """The hash of the window of ``size`` words at each word; only valid where ``left >= size``."""
        count = len(self.words)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.words * powers(BASE, count))])
        ends = np.minimum(np.arange(count) + size, count)
        # Multiplying by the inverse power makes the hash independent of where the window starts.
        window = (sums[ends] - sums[:-1]) * powers(INVERSE, count)
        window = (window ^ (window >> np.uint64(32))) * MIX
        return window ^ (window >> np.uint64(29))


def blocks(batch: pa.RecordBatch) -> Iterator[Block]:
    """A batch of documents, some ``BLOCK_WORDS`` words at a time."""
    ids, versions, texts, held = [], [], [], 0
    for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary())):
        text = text.as_py() or b""
        ids.append(NO_ID if doc_id is None else doc_id)
        versions.append(zlib.crc32(text))
        texts.append(text.split())
        held += len(texts[-1])
        if held >= BLOCK_WORDS:
            yield Block(ids, versions, texts)
            ids, versions, texts, held = [], [], [], 0
    if held:
        yield Block(ids, versions, texts)


def squeeze(*columns: np.ndarray) -> bytes:
    """Arrays of equal length as compressed bytes, with bytes of equal rank side by side."""
    planes = b"".join(column.view(np.uint8).reshape(len(column), -1).T.tobytes() for column in columns)
    return pa.compress(planes, "zstd", asbytes=True)


def expand(packed: bytes, size: int, *types: str) -> list[np.ndarray]:
    """The arrays that went into ``squeeze``."""
    widths = [np.dtype(kind).itemsize for kind in types]
    planes = np.frombuffer(pa.decompress(packed, size * sum(widths), "zstd", asbytes=True), np.uint8).reshape(-1, size)
    edges = np.cumsum([0, *widths])
    return [np.ascontiguousarray(planes[a:b].T).view(kind).ravel() for a, b, kind in zip(edges, edges[1:], types)]


def pack(block: Block, places: np.ndarray, size: int, prefix_bits: int) -> pa.RecordBatch:
    """The windows of ``size`` words at ``places``; those in a row share a group, named by ``prefix``.

    The leading ``prefix_bits`` bits of a window's hash name its group. There, only
    the earliest of the block's equal windows goes, so a window that very many
    documents hold sends one entry for each block, not one for each document.
    Equal windows of a block go together to a group with a negative number that
    depends on the block; there each meets an earlier one.
    """
    columns = hashes, doc, version, start = [column[places] for column in (block.hashes(size), block.doc, block.version, block.start)]
    run, *_, again = repeats(hashes, doc, version, start, np.arange(len(places)))
    group = (hashes >> np.uint64(64 - prefix_bits)).astype(np.int32)
    group[again[np.diff(run, prepend=0) == 0]] = 1 << prefix_bits
    order = np.argsort(group, kind="stable")
    numbers, edges = np.unique(group[order], return_index=True)
    parts = {int(number): order[a:b] for number, a, b in zip(numbers, edges, [*edges[1:], len(order)])}
    if parts.pop(1 << prefix_bits, None) is not None:
        parts[-1 - int(hashes[0] >> np.uint64(64 - prefix_bits))] = np.sort(again)
    rows = [(number, len(own), squeeze(*(np.diff(column[own], prepend=0) if column is doc else column[own].astype(kind)
                                         for column, kind in zip(columns, ("u8", "i8", "u4", "u4")))))
            for number, own in parts.items()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 3, (pa.int32(), pa.int32(), pa.binary()))],
                                      names=["prefix", "size", "packed"])


def unpack(group: pa.Table) -> tuple[np.ndarray, ...]:
    """(hashes, doc, version, start) of all windows in a group of packed rows."""
    parts = [expand(packed, size, "u8", "i8", "u4", "u4") for size, packed in
             zip(group.column("size").to_pylist(), group.column("packed").to_pylist())]
    return tuple(map(np.concatenate, zip(*((hashes, np.cumsum(steps), *rest) for hashes, steps, *rest in parts))))


def repeats(hashes: np.ndarray, *place: np.ndarray) -> tuple[np.ndarray, ...]:
    """(run, doc, version, start) of windows whose hash occurs again, in this order; equal hashes share a run."""
    order = np.argsort(hashes)
    equal = hashes[order][1:] == hashes[order][:-1]
    again = order[(np.concatenate([equal, [False]]) | np.concatenate([[False], equal]))[:len(order)]]
    again = again[np.lexsort((*(column[again] for column in reversed(place)), hashes[again]))]
    run = np.cumsum(np.concatenate([[True], hashes[again][1:] != hashes[again][:-1]])[:len(again)])
    return run, *(column[again] for column in place)


def prefix_bits(text_bytes: int, group_bytes: int = 32_000_000) -> int:
    """How many leading bits split the windows of so much text into groups that fit in memory."""
    return max(4, min(30, (text_bytes // group_bytes).bit_length()))


def grouped(packed: DataFrame, bits: int) -> GroupedData:
    """Packed rows by group. The number of tasks follows that of the groups, up to 100,000, so tasks don't grow with the text."""
    return packed.repartition(min(4 << bits, 100_000), "prefix").groupBy("prefix")
