"""Removing boilerplate lines that spread over many sites.

Each line is hashed, and a HyperLogLog sketch per hash estimates how many sites
hold it. Sketches merge, so partial ones are built before the shuffle. Lines whose
estimate is near the limit get an exact count of distinct sites.

The lines of a page that was copied to many sites are shared too, and without them
nothing would be left of the page. Such pages are told from short pages with much
boilerplate by their lines, which occur together on many sites and seldom elsewhere.
"""

from __future__ import annotations

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.texts import stored
from rillflow.session import read_table

#: A line on this many sites or more is boilerplate.
MIN_SITES = 10
#: 2^SKETCH_BITS registers for each line; estimates are off by a few percent, MARGIN covers them amply.
SKETCH_BITS, MARGIN = 9, 0.25
#: Only a text that would lose a larger share of its characters can be a copied page.
MAX_SHARE = 0.5
#: Lines in more than one of this many documents are looked up by broadcast. There are at most so many of them as
#: that number times the mean number of lines of a document.
COMMON = 1000
#: Lines in up to this many times the documents of a page's rarest shared line belong to the page itself; others were added to it.
SPREAD = 2


def line_hash(line: str) -> str:
    """SQL for the hash of a line without surrounding spaces."""
    return f"xxhash64(trim({line}))"


def hashed_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, site, lines): hashes of the distinct lines of each text that hold a word."""
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("text_hash"), F.col("source").alias("site"),
        F.expr(f"""array_distinct(transform(filter(split(text, '\n'), line -> line rlike '[^\\x20\\x09-\\x0D]'),
                                            line -> {line_hash('line')}))""").alias("lines"))


def without_lines(text: str | None, hashes: list[int] | None) -> str | None:
    """A text without the lines whose ``line_hash`` is given; null if there are none to take out."""
    if text is None or hashes is None:
        return None
    gone = {number % (1 << 64) for number in hashes}
    return "\n".join(line for line in text.split("\n") if xxhash.xxh64_intdigest(line.strip(" ").encode(), 42) not in gone)


def look_up(single: DataFrame, known: DataFrame, documents: int) -> DataFrame:
    """Inner join of rows with a ``line`` and ``known`` lines, which say in how many of all ``documents`` they are.

    The documents with a very common line would all meet in one task, so such lines are
    broadcast; the others are joined by their hashes.
    """
    is_common = F.col("documents") * COMMON > documents
    common, rest = F.broadcast(known.where(is_common)), known.where(~is_common)
    return single.join(common, "line").union(single.join(common, "line", "left_anti").join(rest, "line"))


def boilerplate_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """(line, documents, sites): hashes of the lines that at least ``min_sites`` distinct sites hold.

    Documents with a null site don't count. Far above the limit ``sites`` is the estimate, near it the exact number.
    """
    single = lines.where("site is not null").select("site", F.explode("lines").alias("line"))
    estimated = stored(
        single.groupBy("line").agg(F.count("*").alias("documents"), F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites"))
        .where(F.col("sites") >= min_sites * (1 - MARGIN)))
    near = F.col("sites") < min_sites * (1 + MARGIN)
    exact = (look_up(single.select("line", "site"), estimated.where(near).select("line", "documents"), lines.count()).distinct()
             .groupBy("line", "documents").agg(F.count("*").alias("sites")).where(F.col("sites") >= min_sites))
    return estimated.where(~near).union(exact)


def copied_pages(pages: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """The pages, from (page, site, documents), that ``min_sites`` sites hold and whose rarest line is mostly found there.

    ``documents`` is the number of documents with that line. A line that most of
    them hold among other text is boilerplate, however many short pages share it.
    """
    return (pages.groupBy("page").agg(F.count_distinct("site").alias("sites"), F.count("site").alias("copies"), F.min("documents").alias("documents"))
            .where((F.col("sites") >= min_sites) & (2 * F.col("copies") >= F.col("documents"))).select("page"))


def shared_lines(lines: DataFrame, boilerplate: DataFrame) -> DataFrame:
    """(id, text_hash, shared): the boilerplate lines of each text, with the number of documents that hold them."""
    single = lines.select(F.coalesce("doc_id", F.lit(-1 << 63)).alias("id"), "text_hash", F.explode("lines").alias("line"))
    return (look_up(single, boilerplate, lines.count()).groupBy("id", "text_hash")
            .agg(F.collect_set(F.struct("documents", "line")).alias("shared")))


def drop_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """All rows and columns of ``docs``, with boilerplate lines taken out of ``text``.

    Copied pages stay as they are, since near-duplicate removal handles them: texts
    that would lose more than ``MAX_SHARE`` of their characters, by lines that
    ``copied_pages`` finds together on many sites. Null texts stay null. Rows without an
    id, or with the same one, are told apart by their texts. Each line of a text is
    hashed a fixed number of times, however many lines it has.
    """
    lines = stored(hashed_lines(docs))
    shared = shared_lines(lines, stored(boilerplate_lines(lines, min_sites)).select("line", "documents"))
    # The row travels as one column, so that its own columns can have any name.
    rows = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-1 << 63)).alias("id"), F.xxhash64("text").alias("text_hash"),
                       F.col("source").alias("site"), "text", F.struct(*[name for name in docs.columns if name != "text"]).alias("row"))
    affected = F.when(F.col("shared").isNotNull(), F.col("text").cast("string"))
    cut = rows.join(shared, ["id", "text_hash"], "left").withColumn("kept", F.udf(without_lines, "string", useArrow=True)(affected, "shared.line"))

    pages = (cut.where(F.length("kept") < (1 - MAX_SHARE) * F.length("text")).select("text_hash", "site", "shared")
             .withColumn("documents", F.array_min("shared.documents"))
             .withColumn("page", F.expr(f"xxhash64(array_sort(filter(shared, line -> line.documents <= {SPREAD} * documents).line))")))
    pages = stored(pages.drop("shared"))
    copies = pages.join(copied_pages(pages, min_sites), "page").select("text_hash", F.lit(True).alias("copied")).distinct()

    text = F.when(F.col("shared").isNotNull() & F.col("copied").isNull(), F.col("kept")).otherwise(F.col("text"))
    return (cut.join(copies, "text_hash", "left").withColumn("text", text)
            .select(*[F.col("text") if name == "text" else F.col("row")[name].alias(name) for name in docs.columns]))


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the text that is left of it."""
    return drop_boilerplate(read_table(spark, tables_dir, "documents").select("doc_id", "source", "text"))
