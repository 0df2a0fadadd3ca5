"""Near-duplicate documents through SimHash fingerprints.

Fingerprints that differ in up to 4 bits are linked. Cut into 3 segments, two such
fingerprints have a segment where they differ by one bit at most. So each segment
is indexed once for every bit, with that bit left out: the two then share an entry.
An equality join on the entries finds the pairs, and counting bits verifies them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.components import connected_components
from rillflow.llm.texts import documents, stored, text_bytes
from rillflow.session import read_table

SHINGLE_WORDS, MAX_BITS = 4, 4


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit fingerprint of a text, with ASCII capitals lower-cased.

    A bit is set when more than half of the shingle hashes have it. Fewer words
    than a shingle form one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], ">u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
    return int(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_hash, fingerprint) for every row."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array([simhash(text, shingle_words) for text in text_bytes(batch.column("text"))], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), prints], names=["doc_id", "text_hash", "fingerprint"])

    return documents(docs).withColumn("text_hash", F.xxhash64("text")).mapInArrow(compute, "doc_id bigint, text_hash bigint, fingerprint bigint")


def segments(max_bits: int) -> list[tuple[int, int]]:
    """(lowest bit, width) of the fewest segments of which one differs by at most one bit."""
    count = max_bits // 2 + 1
    edges = [64 * i // count for i in range(count + 1)]
    return [(low, high - low) for low, high in zip(edges, edges[1:])]


def close_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b): distinct fingerprints that differ by at most ``max_bits`` bits, each pair once.

    Two fingerprints can share several entries. Only one counts: in the first
    segment with at most one differing bit, the entry that leaves out that bit, or
    the segment's lowest bit when none differs.

    The index has 64 entries for each fingerprint, which Spark's size estimate
    doesn't know. The join is told to shuffle, or the index might be broadcast.
    """
    signed = lambda bits: bits - (1 << 64) if bits >> 63 else bits
    entries, chosen = [], F.lit(-1)
    for low, width in reversed(segments(max_bits)):
        mask = ((1 << width) - 1) << low
        entries += [F.struct(F.lit(bit).alias("bit"), F.col("fingerprint").bitwiseAND(F.lit(signed(mask & ~(1 << bit)))).alias("rest"))
                    for bit in range(low, low + width)]
        differing = F.col("a").bitwiseXOR(F.col("b")).bitwiseAND(F.lit(signed(mask)))
        only = F.when(differing == 0, F.lit(low)).otherwise(F.bit_count((differing - 1).bitwiseAND(F.bitwise_not(differing))))
        chosen = F.when(F.bit_count(differing) <= 1, only).otherwise(chosen)
    indexed = prints.select("fingerprint", F.inline(F.array(*entries)))
    left, right = (indexed.withColumnRenamed("fingerprint", name) for name in "ab")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return (left.join(right.hint("merge"), ["bit", "rest"]).where((F.col("a") < F.col("b")) & near & (F.col("bit") == chosen))
            .select("a", "b"))


def components_of(marked: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(fingerprint, component, component_id) for every distinct fingerprint of ``marked``.

    ``component_id`` is the smallest doc_id of the component, null if none of its rows has one.
    """
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest"))
    components = connected_components(close_pairs(distinct.select("fingerprint"), max_bits))
    named = stored(distinct.join(components, distinct.fingerprint == components.node, "left")
                   .select("fingerprint", "smallest", F.coalesce("component", "fingerprint").alias("component")))
    return named.join(named.groupBy("component").agg(F.min("smallest").alias("component_id")), "component").drop("smallest")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Rows with the same fingerprint, or linked ones, or linked through others,
    share a component, named by its smallest doc_id. A null text is like an empty
    one. A row with a null id belongs to its component but can't name it; the name
    is null when no row of the component has an id. Links are sought between
    distinct fingerprints only, so copies cost nothing.
    """
    marked = stored(fingerprints(docs, shingle_words))
    return marked.join(components_of(marked, max_bits), "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One row of each component with all its columns: one with the smallest id, or without an id if there is none.

    Of the texts that share that id in a component, one is chosen by its hash. Rows
    that share an id but lie in different components all stay.
    """
    no_id = F.lit(-1 << 63)
    marked = stored(fingerprints(docs))
    first = (marked.join(components_of(marked), "fingerprint").groupBy("component")
             .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", no_id).alias("id"), "text_hash")).alias("first"))
             .select("first.id", "first.text_hash"))
    # The row travels as one column, so that its own columns can have any name.
    rows = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), no_id).alias("id"), F.xxhash64(F.col("text").cast("string")).alias("text_hash"),
                       F.struct("*").alias("row"))
    return rows.join(first, ["id", "text_hash"], "left_semi").dropDuplicates(["id", "text_hash"]).select("row.*")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint, as 16 hex digits, and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
