"""Alignment of two tokenizers over the same texts.

Each tokenizer gives a matrix with one row per token and one column per byte of the
text, held as sparse rows. The product of one matrix and the other's transpose has an
entry for every pair of tokens that share bytes. Where tokens of both end together the
text falls into groups; the product of the token-by-group matrices has an entry for
every pair that shares a group.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.packing import WORD_PATTERN
from rillflow.llm.texts import documents
from rillflow.session import read_table, write_once


class Rows(NamedTuple):
    """A sparse matrix of ones: row i holds the columns ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray


def transpose(matrix: Rows, width: int) -> Rows:
    """The matrix with rows and columns exchanged; ``width`` is its number of columns."""
    owner = np.repeat(np.arange(len(matrix.starts) - 1), np.diff(matrix.starts))
    sizes = np.bincount(matrix.columns, minlength=width)
    return Rows(np.concatenate([[0], sizes.cumsum()]), owner[np.argsort(matrix.columns, kind="stable")])


def product(left: Rows, right: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, column, value) of the entries of ``left`` times ``right``, row by row (Gustavson's order).

    A row of the result is the sum of those rows of ``right`` that the row of ``left`` names.
    """
    sizes = np.diff(right.starts)[left.columns]
    ends = sizes.cumsum()
    taken = np.arange(ends[-1] if len(ends) else 0) + np.repeat(right.starts[left.columns] - ends + sizes, sizes)
    row = np.repeat(np.repeat(np.arange(len(left.starts) - 1), np.diff(left.starts)), sizes)
    width = int(right.columns.max(initial=0)) + 1
    cells, values = np.unique(row * width + right.columns[taken], return_counts=True)
    return cells // width, cells % width, values


class Alignment:
    """Two tokenizations of the same bytes, given by where their tokens end."""

    def __init__(self, a_ends: np.ndarray, b_ends: np.ndarray):
        self.ends = a_ends, b_ends
        common = np.intersect1d(a_ends, b_ends, assume_unique=True)
        self.groups = len(common)
        #: The group of each token, for both tokenizers.
        self.group = np.searchsorted(common, a_ends), np.searchsorted(common, b_ends)

    def overlaps(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(a, b, bytes) for every pair of tokens that share bytes."""
        length = int(self.ends[0][-1]) if len(self.ends[0]) else 0
        a, b = (Rows(np.concatenate([[0], ends]), np.arange(length)) for ends in self.ends)
        return product(a, transpose(b, length))

    def group_rows(self) -> tuple[Rows, Rows]:
        """The token-by-group matrices of both tokenizers."""
        a, b = (Rows(np.arange(len(group) + 1), group) for group in self.group)
        return a, b

    def group_mates(self) -> tuple[np.ndarray, np.ndarray]:
        """(a, b) for every pair of tokens that lie in the same group."""
        a, b = self.group_rows()
        return product(a, transpose(b, self.groups))[:2]


class TokenizerPair:
    """A byte-level tokenizer (A) and a piece tokenizer (B), with the bytes of their tokens."""

    def __init__(self, folder: str):
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.a = tiktoken.Encoding(folder, pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
        pieces = map(self.b.id_to_piece, range(self.b.get_piece_size()))
        self.bytes = sorted(ranks, key=ranks.get), [piece_bytes(piece) for piece in pieces]
        self.lengths = tuple(np.array([*map(len, tokens)]) for tokens in self.bytes)
        ids = [*map(str, range(max(map(len, self.bytes))))]
        #: Every id with a comma, a bar and a semicolon behind it.
        self.written = [number + mark for mark in ",|;" for number in ids]
        self.numbers = len(ids)

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of both for a space and the text; none if the text is empty or a tokenizer changes its bytes."""
        found = (self.a.encode_ordinary(" " + text), self.b.encode(text)) if text else ([], [])
        whole = b" " + text.encode() if text else b""
        if any(b"".join(map(tokens.__getitem__, ids)) != whole for tokens, ids in zip(self.bytes, found)):
            found = [], []
        return np.array(found[0], np.int64), np.array(found[1], np.int64)

    def align(self, a: np.ndarray, b: np.ndarray) -> Alignment:
        return Alignment(self.lengths[0][a].cumsum(), self.lengths[1][b].cumsum())

    def groups_text(self, ids: tuple[np.ndarray, np.ndarray], aligned: Alignment) -> str:
        """The groups as text: ids of A, a bar, ids of B; groups are parted by semicolons."""
        group_a, group_b = aligned.group
        tokens_a, tokens_b = (transpose(rows, aligned.groups).starts for rows in aligned.group_rows())
        order = np.empty(len(group_a) + len(group_b), np.int64)
        marked = [numbers.copy() for numbers in ids]
        marked[0][tokens_a[1:] - 1] += self.numbers
        marked[1][tokens_b[1:] - 1] += 2 * self.numbers
        order[np.arange(len(group_a)) + tokens_b[group_a]] = marked[0]
        order[np.arange(len(group_b)) + tokens_a[group_b + 1]] = marked[1]
        return "".join(map(self.written.__getitem__, order.tolist()))[:-1]


def piece_bytes(piece: str) -> bytes:
    """The bytes that a piece stands for: U+2581 is a space, and <0x41> is one byte."""
    single = re.fullmatch(r"<0x([0-9A-F]{2})>", piece)
    return bytes.fromhex(single[1]) if single else piece.replace("▁", " ").encode()


@lru_cache(maxsize=1)
def tokenizer_pair(folder: str) -> TokenizerPair:
    """The tokenizers of a Python worker, which serve all its tasks."""
    return TokenizerPair(folder)


LINKS = "doc_id bigint, kind string, a_place int, b_place int, a_id int, b_id int, shared_bytes int, end_together boolean"


def token_links(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Every pair of linked tokens of every document, in the columns of ``LINKS``.

    Pairs of kind ``overlap`` share bytes; those of kind ``group`` share a group. Texts that
    have no tokens (see ``align_documents``) have no links.
    """
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(tokenizer_dir)
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                a, b = pair.encode(text)
                aligned = pair.align(a, b)
                mates = aligned.group_mates()
                for kind, (i, j, shared) in (("overlap", aligned.overlaps()), ("group", (*mates, None))):
                    together = aligned.ends[0][i] == aligned.ends[1][j]
                    columns = [[doc_id] * len(i), [kind] * len(i), i, j, a[i], b[j], [None] * len(i) if shared is None else shared, together]
                    yield pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(columns, LINK_FIELDS)], schema=LINK_FIELDS)

    return documents(docs).mapInArrow(link, LINKS)


LINK_FIELDS = pa.schema([("doc_id", pa.int64()), ("kind", pa.string()), *[(name, pa.int32()) for name in ("a_place", "b_place", "a_id", "b_id", "shared_bytes")],
                         ("end_together", pa.bool_())])
ALIGNED = pa.schema([("doc_id", pa.int64()), *[(name, pa.int64()) for name in ("n_a", "n_b", "n_groups", "n_links")],
                     ("groups_sha256", pa.string()), ("pairs", pa.binary())])


def align_documents(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """One row per document: its tokens, groups and links, and ``pairs``, the linked ids.

    Here two tokens are linked if they overlap and end together. Each pair is an
    unsigned 32-bit number, the id of A times the size of B's vocabulary plus the id
    of B. A text that is null or empty, or whose bytes a tokenizer doesn't keep, has no
    tokens. Texts are aligned whole; a worker needs some 100 bytes for each byte of its longest.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(tokenizer_dir)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                a, b = pair.encode(text)
                aligned = pair.align(a, b)
                i, j, _ = aligned.overlaps()
                together = aligned.ends[0][i] == aligned.ends[1][j]
                linked = (a[i[together]] * len(pair.bytes[1]) + b[j[together]]).astype("<u4")
                digest = hashlib.sha256(pair.groups_text((a, b), aligned).encode()).hexdigest() if len(a) else ""
                rows.append((doc_id, len(a), len(b), aligned.groups, len(linked), digest, linked.tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(zip(*rows), ALIGNED)], schema=ALIGNED)

    return documents(docs).mapInArrow(align, "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, pairs binary")


def joined_pairs(column: pa.Array) -> np.ndarray:
    """The pairs of all rows of a batch, one after another."""
    return np.frombuffer(b"".join(column.to_pylist()), "<u4")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, count) over all documents; each task adds up its own before the shuffle."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.empty(0, np.uint32), np.empty(0, np.int64)
        for batch in batches:
            more, times = np.unique(joined_pairs(batch.column("pairs")), return_counts=True)
            pairs, place = np.unique(np.concatenate([pairs, more]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([counts, times]), len(pairs)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(counts)], names=["pair", "count"])

    return aligned.select("pairs").mapInArrow(count, "pair bigint, count bigint").groupBy("pair").agg(F.sum("count").alias("count"))


def with_corpus_counts(aligned: DataFrame, b_size: int) -> DataFrame:
    """Adds ``n_best``, the links whose pair is the most frequent one of its B id, and ``count_sum`` over all links.

    The counts are broadcast. Of two tokens that end together the shorter is an end of
    the longer one, so there are no more pairs than both vocabularies have bytes.
    """
    counts = pair_counts(aligned).toArrow().sort_by("pair")
    pairs, times = counts.column("pair").to_numpy(), counts.column("count").to_numpy()
    highest = np.zeros(b_size, np.int64)
    np.maximum.at(highest, pairs % b_size, times)
    shared = aligned.sparkSession.sparkContext.broadcast((pairs.astype(np.uint32), times, times == highest[pairs % b_size]))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, times, best = shared.value
        for batch in batches:
            place = np.searchsorted(pairs, joined_pairs(batch.column("pairs")))
            ends = batch.column("n_links").to_numpy().cumsum()
            sums = [np.diff(np.concatenate([[0], values[place].cumsum()])[np.concatenate([[0], ends])]) for values in (best.astype(np.int64), times)]
            kept = batch.drop_columns(["pairs"])
            yield pa.RecordBatch.from_arrays([*kept.columns, *map(pa.array, sums)], names=[*kept.schema.names, "n_best", "count_sum"])

    fields = ", ".join(f"{name} {kind}" for name, kind in aligned.dtypes if name != "pairs")
    return aligned.mapInArrow(look_up, f"{fields}, n_best bigint, count_sum bigint")


def document_alignments(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of the two tokenizers line up in every document.

    The tokenizers lie in ``tokenizer_dir``, or in the folder that TOKENIZER_DIR names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned = write_once(align_documents(read_table(spark, tables_dir, "documents"), folder), "token-alignments")
    b_size = len(tokenizer_pair(folder).bytes[1])
    return with_corpus_counts(aligned, b_size)
