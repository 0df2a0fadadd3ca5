"""Removing benchmark passages from training documents.

Spaced seeds find passages even when single words were replaced. A seed is a
fixed mask over consecutive words; only the words at its marks are hashed, so
changes elsewhere don't matter. Every place in a document is hashed with each
seed and joined with the hashes of the benchmark. Around each hit the item is
laid over the document, and the hit counts when enough words agree in a long
enough stretch. So a document that quotes part of an item is found too.

All of it is built-in column functions. Texts are lower-cased and cut into runs
of letters and digits, so punctuation and line breaks don't matter either.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.texts import documents, stored
from rillflow.session import read_table

#: Marked positions are hashed, the others are free to differ.
SEEDS = ("1101011", "1110110111")
#: Words in a row of an item, or the whole of a shorter one, of which a document must hold this share in their places.
MIN_STRETCH, MIN_SHARE = 13, 0.8
#: Inserted or missing words by which the places may be off on either side of a hit.
MAX_SHIFT = 2
#: Seed hashes of the benchmark that a broadcast may hold; larger benchmarks are searched in blocks.
BLOCK_ROWS = 1_000_000


def normal_words() -> Column:
    """Lower-case runs of letters and digits of the column ``text``; at either end there may be an empty word."""
    return F.split(F.lower("text"), r"[^\p{L}\p{N}]+")


def seed_hash(words: str, start: str, seed: str) -> str:
    """SQL for the hash of the marked words of a seed laid at ``start``. Words past either end are left out."""
    marked = (f"get({words}, {start} + {i})" for i, mark in enumerate(seed) if mark == "1")
    return f"xxhash64({len(seed)}, {', '.join(marked)})"


def benchmark_hashes(benchmark: DataFrame, seeds: tuple[str, ...]) -> DataFrame:
    """(item_id, item_words, seed, hash, before, item_start): every seed at every place of every item.

    ``before`` is the hash one place earlier, null at the start of the item.
    """
    items = benchmark.where("text is not null").select(
        "item_id", F.filter(normal_words(), lambda word: word != "").alias("item_words"))
    places = [F.expr(f"""transform(filter(sequence(0, size(item_words)), at -> at <= size(item_words) - {len(seed)}),
        at -> struct({number} AS seed, {seed_hash('item_words', 'at', seed)} AS hash,
                     if(at = 0, null, {seed_hash('item_words', 'at - 1', seed)}) AS before, at AS item_start))""")
              for number, seed in enumerate(seeds)]
    return items.select("item_id", "item_words", F.inline(F.concat(*places)))


def words_in_place() -> str:
    """SQL for an array that tells which of ``item_words`` are in ``doc_words``, which begins ``MAX_SHIFT`` words earlier.

    Where words were inserted or left out, the places after them are shifted. A
    shifted word counts only next to another one with the same shift.
    """
    same = lambda at, shift: f"coalesce(get(doc_words, {at} + {MAX_SHIFT + shift}) = get(item_words, {at}), false)"
    shifted = (f"{same('i', shift)} and ({same('i - 1', shift)} or {same('i + 1', shift)})"
               for shift in range(-MAX_SHIFT, MAX_SHIFT + 1) if shift)
    return f"transform(item_words, (word, i) -> {' or '.join([same('i', 0), *shifted])})"


def has_stretch(min_stretch: int, min_share: float) -> str:
    """SQL that tells whether ``min_share`` of some stretch of ``in_place`` is true.

    Stretches of twice the least length needn't be tried: one of their halves holds the share too.
    """
    least = f"least({min_stretch}, size(in_place))"
    return f"""exists(sequence(0, size(in_place) - {least}), a -> exists(
        sequence({least}, least({2 * min_stretch - 1}, size(in_place) - a)),
        n -> size(filter(slice(in_place, a + 1, n), same -> same)) >= {min_share} * n))"""


def find_contamination(docs: DataFrame, benchmark: DataFrame, seeds: tuple[str, ...] = SEEDS,
                       min_share: float = MIN_SHARE, block_rows: int = BLOCK_ROWS,
                       min_stretch: int = MIN_STRETCH) -> DataFrame:
    """(doc_id, item_id, start, matching_words, item_words), one row per document and item it holds or quotes.

    ``start`` is the word of the document where the item begins, or would begin if
    it were whole; it is negative when only the item's end lies in the document. Null texts hold nothing, and
    items shorter than the shortest seed are too common to search. Rows that
    share a ``doc_id``, null included, are reported as one document.
    """
    hashes = stored(benchmark_hashes(benchmark, seeds))
    blocks = -(-hashes.count() // block_rows)
    places = (documents(docs).where("text is not null").select("doc_id", normal_words().alias("words"))
              .select("doc_id", "words", F.explode(F.expr("sequence(0, size(words) - 1)")).alias("at")))

    searches = []
    for block in range(max(blocks, 1)):
        part = hashes.where(F.pmod(F.xxhash64("hash", "item_id", "item_start"), F.lit(max(blocks, 1))) == block)
        for number, seed in enumerate(seeds):
            # Of hits in a row, only the first is kept: it leads to the same alignment as the others.
            first = F.col("before").isNull() | (F.col("before") != F.expr(seed_hash("words", "at - 1", seed)))
            here = part.where(F.col("seed") == number).select("hash", "before", "item_id", "item_start", F.size("item_words").alias("length"))
            hits = places.join(F.broadcast(here), (F.expr(seed_hash("words", "at", seed)) == F.col("hash")) & first)
            searches.append(hits.select("doc_id", "item_id", (F.col("at") - F.col("item_start")).alias("start"), F.expr(
                f"transform(sequence(-{MAX_SHIFT}, length - 1 + {MAX_SHIFT}), i -> get(words, at - item_start + i))").alias("doc_words")))
    found = reduce(DataFrame.union, searches)

    items = hashes.select("item_id", "item_words").distinct()
    matching = F.expr("size(filter(in_place, same -> same))")
    return (found.join(items, "item_id")
            .select("doc_id", "item_id", "start", F.size("item_words").alias("item_words"), F.expr(words_in_place()).alias("in_place"))
            .where((matching >= min_share * F.least(F.lit(min_stretch), "item_words")) & F.expr(has_stretch(min_stretch, min_share)))
            .select("doc_id", "item_id", "item_words", F.struct(matching.alias("matching_words"), (-F.col("start")).alias("start")).alias("best"))
            .groupBy("doc_id", "item_id", "item_words").agg(F.max("best").alias("best"))
            .select("doc_id", "item_id", (-F.col("best.start")).alias("start"), "best.matching_words", "item_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that neither hold nor quote benchmark items, with all their columns."""
    found = find_contamination(docs, benchmark).select(F.col("doc_id").alias("_found")).distinct()
    return docs.join(found, F.col("doc_id").cast("bigint").eqNullSafe(F.col("_found")), "left_anti")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that documents hold."""
    return find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
