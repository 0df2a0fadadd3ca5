"""Packing documents into sequences of fixed length, next to related ones.

Documents are brought together by topic and handled in shards that fit in memory.
Each shard has a BM25 index over its tokens. A seed document opens a sequence; the index then names the
unused documents most like it, and these fill the sequence one after another.
A document that doesn't fit is cut, and its rest opens the next sequence as the
new seed. So only the last sequence of a shard can have room left, and that one
is cut into powers of two, which need no padding.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from rillflow.llm.texts import documents
from rillflow.llm.topics import FEATURES, MAX_TOPICS, Topics, features
from rillflow.llm.windows import expand, squeeze
from rillflow.session import read_table

SEQUENCE_TOKENS, END_TOKEN = 1024, 0
#: A shard is closed once it holds this many tokens, of 4 bytes each beside the index, or this many documents.
SHARD_TOKENS, SHARD_DOCUMENTS = 2_000_000, 20_000
#: Documents sampled to find topics, and documents whose topics are computed at a time.
SAMPLE, TOGETHER = 2_000, 256
#: Tokens of a topic for each of its partitions; more when there would be over ``MAX_PARTITIONS`` in all.
PARTITION_TOKENS, MAX_PARTITIONS = 8_000_000, 100_000
#: How the byte-level tokenizer cuts texts before it merges bytes, and the text of its one special token.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
UNEVEN_SPACE = re.compile(r"\s\s|^\s|\s$")
#: Words whose ids a Python worker remembers, some 200 bytes each; others are tokenized each time.
REMEMBERED_WORDS = 1_000_000
#: BM25's constants, and the share of documents from which on the index keeps a token's weights as a row with a place for each document.
K1, B, COMMON = 1.2, 0.75, 0.05

PIECES = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"
PIECE_NAMES = [field.split()[0] for field in PIECES.split(", ")]


class WordTokenizer:
    """Byte-level BPE that remembers the ids of each word.

    Tokens never cross the space or line end between two words, so the ids of a text
    are those of its words, each with the space or line end before it. Texts with white space at an end,
    or next to other white space, are tokenized whole. The text of the
    end-of-text token stands for that token, as in the tokenizer's own library.
    """

    def __init__(self, path: str):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.bpe = tiktoken.Encoding(path, pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """The ids as consecutive unsigned 32-bit integers."""
        return array("I", self.bpe.encode(text, allowed_special="all") if END_OF_TEXT in text
                     else self.bpe.encode_ordinary(text)).tobytes()

    def __call__(self, text: str) -> np.ndarray:
        # Splitting is much faster than the pattern, and settles texts with nothing but single spaces and line ends.
        if text.replace("\n", " ").split(" ") != text.split() and UNEVEN_SPACE.search(text):
            return np.frombuffer(self.encode(text), "<u4")
        first, *rest = text.replace("\n", " \n").split(" ")
        ids = [self.encode(first), *map(self.known.get, rest)]
        if None in ids:
            for at, word in enumerate(rest, 1):
                if ids[at] is None:
                    ids[at] = self.encode(word if word[0] == "\n" else " " + word)
                    if len(self.known) < REMEMBERED_WORDS:
                        self.known[word] = ids[at]
        return np.frombuffer(b"".join(ids), "<u4")


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a Python worker, which serves all its tasks."""
    return WordTokenizer(path)


class Bm25Index:
    """The documents of one shard by token, for finding unused ones like a given one."""

    def __init__(self, docs: list[np.ndarray]):
        lengths = np.array([len(ids) for ids in docs])
        tokens = np.concatenate(docs)
        kind = np.uint32 if (int(tokens.max()) + 1) * len(docs) < 1 << 32 else np.uint64
        pairs = tokens.astype(kind) * kind(len(docs)) + np.repeat(np.arange(len(docs), dtype=kind), lengths)
        pairs.sort()
        first = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]]))
        times = np.diff(first, append=len(pairs))
        token, self.doc = (part.astype(np.int64) for part in np.divmod(pairs[first], kind(len(docs))))
        self.edges = np.searchsorted(token, np.arange(token[-1] + 2))
        listed = np.diff(self.edges)
        rarity = np.log1p((len(docs) - listed + 0.5) / (listed + 0.5))
        self.weight = (rarity[token] * times * (K1 + 1)
                       / (times + K1 * (1 - B + B * lengths[self.doc] / lengths.mean()))).astype(np.float32)
        common = np.flatnonzero(listed > COMMON * len(docs))
        self.row = np.full(len(listed), -1)
        self.row[common] = np.arange(len(common))
        self.rows = np.zeros((len(common), len(docs)), np.float32)
        held = self.row[token] >= 0
        self.rows[self.row[token[held]], self.doc[held]] = self.weight[held]
        self.tokens = np.split(token[np.argsort(self.doc, kind="stable")], np.cumsum(np.bincount(self.doc))[:-1])

    def scores(self, seed: int) -> np.ndarray:
        """How much each document is like the document ``seed``, by all tokens they share."""
        tokens = self.tokens[seed]
        rows = self.row[tokens]
        scores = self.rows[rows[rows >= 0]].sum(axis=0)
        rare = tokens[rows < 0]
        spans = [slice(a, b) for a, b in zip(self.edges[rare].tolist(), self.edges[rare + 1].tolist())]
        if spans:
            scores += np.bincount(np.concatenate([self.doc[span] for span in spans]),
                                  np.concatenate([self.weight[span] for span in spans]), len(scores))
        return scores

    def nearest(self, seed: int, used: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` documents most like the document ``seed`` that aren't ``used``, best first; among equals, the first."""
        scores = self.scores(seed)
        left = np.flatnonzero(~used)
        if len(left) > count:
            least = np.partition(scores[left], -count)[-count]
            above, equal = left[scores[left] > least], left[scores[left] == least]
            left = np.sort(np.concatenate([above, equal[:count - len(above)]]))
        return left[np.argsort(-scores[left], kind="stable")]


def pack_shard(doc_ids: list[int | None], docs: list[np.ndarray], first_sequence: int) -> list[tuple]:
    """The pieces of one shard, with sequences numbered from ``first_sequence``.

    The document at the start of a sequence is its seed, and the rest of the
    sequence goes to the unused documents most like that seed.
    """
    index, total = Bm25Index(docs), sum(map(len, docs))
    rest = total % SEQUENCE_TOKENS
    ends = [*range(SEQUENCE_TOKENS, total + 1, SEQUENCE_TOKENS)]
    for power in reversed(range(SEQUENCE_TOKENS.bit_length() - 1)):
        if rest >> power & 1:
            ends.append((ends[-1] if ends else 0) + (1 << power))
    pieces, sequence, begun, at = [], 0, 0, 0
    used = np.zeros(len(docs), bool)
    unseen, neighbours, seed = 0, iter(()), None
    for _ in docs:
        if at == begun:
            while used[unseen]:
                unseen += 1
            current, seed = unseen, None
        else:
            if seed is None:
                seed = current
                # Every document has a token, so no more than this many fit.
                neighbours = iter(index.nearest(seed, used, ends[sequence] - at).tolist())
            current = next(neighbours)
        used[current] = True
        ids, start = docs[current], 0
        while start < len(ids):
            length = min(len(ids) - start, ends[sequence] - at)
            pieces.append((doc_ids[current], start, length, zlib.crc32(ids[start:start + length].tobytes()), len(ids),
                           first_sequence + sequence, at - begun))
            start, at = start + length, at + length
            if at == ends[sequence]:
                sequence, begun, seed = sequence + 1, at, None
    return pieces


def token_ids(batch: pa.RecordBatch, tokenize: WordTokenizer) -> Iterator[np.ndarray]:
    """The ids of each document of a batch, with the end token."""
    for text in batch.column("text").to_pylist():
        yield np.append(tokenize(text or ""), np.uint32(END_TOKEN))


def fit_topics(docs: DataFrame, tokenizer_path: str, shard_tokens: int) -> tuple[Topics, np.ndarray]:
    """Topics of a sample of some ``SAMPLE`` documents, and how many partitions each needs.

    There is about one topic for each shard, up to ``MAX_TOPICS``. A topic with many
    documents, or with many copies of one, gets more partitions.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenize = word_tokenizer(tokenizer_path)
        for batch in batches:
            rows = [(len(ids), squeeze(features(ids))) for ids in token_ids(batch, tokenize)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 2, (pa.int64(), pa.binary()))],
                                             names=["tokens", "features"])

    total = docs.count()
    sample = (docs.sample(min(1.0, SAMPLE / max(total, 1)), seed=0)
              .mapInArrow(count, "tokens bigint, features binary").toArrow())
    if not len(sample):
        return Topics(np.zeros((1, FEATURES), np.uint8), 1), np.ones(1, np.int64)
    tokens = sample.column("tokens").to_numpy() * (total / len(sample))
    counts = np.stack([expand(row, FEATURES, "u1")[0] for row in sample.column("features").to_pylist()])
    topics = Topics(counts, int(np.clip(tokens.sum() / shard_tokens, 1, MAX_TOPICS)))
    held = np.bincount(topics(counts)[0], tokens, len(topics.centres))
    return topics, np.ceil(held / max(PARTITION_TOKENS, tokens.sum() / MAX_PARTITIONS)).astype(np.int64).clip(1)


def by_topic(docs: DataFrame, tokenizer_path: str, shard_tokens: int) -> DataFrame:
    """(part, feature, doc_id, tokens, ids): all documents as token ids, partitioned by topic and near copies in a row.

    The partition of a document depends on its id and text alone, so a repeated task sends it to the same one.
    """
    topics, parts = fit_topics(docs, tokenizer_path, shard_tokens)
    first = np.cumsum(parts) - parts

    def tokenized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenize = word_tokenizer(tokenizer_path)
        for batch in batches:
            for at in range(0, len(batch), TOGETHER):
                some = batch.slice(at, TOGETHER)
                docs = list(token_ids(some, tokenize))
                topic, feature = topics(np.stack([features(ids) for ids in docs]))
                data = [(ids.astype("<u2") if ids.max() < 1 << 16 else ids).tobytes() for ids in docs]
                spread = np.array([zlib.crc32(own, (doc_id or 0) & 0xFFFFFFFF) for own, doc_id in zip(data, some.column("doc_id").to_pylist())])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(first[topic] + spread % parts[topic], pa.int32()), pa.array(feature, pa.int32()), some.column("doc_id"),
                     pa.array(map(len, docs), pa.int32()), pa.array(data, pa.binary())], names=["part", "feature", "doc_id", "tokens", "ids"])

    return (docs.mapInArrow(tokenized, "part int, feature int, doc_id bigint, tokens int, ids binary")
            .repartitionById(int(parts.sum()), "part").sortWithinPartitions("feature", "doc_id", "tokens"))


def pack_documents(docs: DataFrame, tokenizer_path: str, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """One row per piece of a document, in the columns of ``PIECES``.

    Each document is its token ids and an end token; a null or empty text is the
    end token alone. Repeated rows and null ids are packed like any other row.
    Documents of one topic share shards, wherever they are stored; the topics come
    from a sample, but every document is dealt to one. ``tokenizer_path`` must be
    readable wherever tasks run.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        doc_ids: list[int | None] = []
        docs: list[np.ndarray] = []

        def close_shard() -> pa.RecordBatch:
            nonlocal sequence
            pieces = pack_shard(doc_ids, docs, sequence)
            sequence = pieces[-1][PIECE_NAMES.index("sequence_id")] + 1
            doc_ids.clear()
            docs.clear()
            return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*pieces)], names=PIECE_NAMES)

        held = 0
        for batch in batches:
            for doc_id, tokens, ids in zip(*(batch.column(name).to_pylist() for name in ("doc_id", "tokens", "ids"))):
                doc_ids.append(doc_id)
                docs.append(np.frombuffer(ids, f"<u{len(ids) // tokens}").astype("<u4"))
                held += tokens
                if held >= shard_tokens or len(docs) >= SHARD_DOCUMENTS:
                    yield close_shard()
                    held = 0
        if docs:
            yield close_shard()

    return by_topic(documents(docs), tokenizer_path, shard_tokens).mapInArrow(pack, PIECES)


def default_tokenizer() -> str:
    """Path of the byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), default_tokenizer())
