"""Merkle manifest of a dataset: one root digest, and a proof for every document.

The documents of a source are the leaves of its tree, in order of doc_id; every 16
neighbours share a parent. The roots of the sources are the leaves of one more tree.
A proof lists the digests beside the path from a leaf to the root. Proofs are built
by pointer jumping: every node knows one ancestor and the siblings on the way there.
Joining the nodes with themselves doubles that distance, until all reach the root.
All 16 leaves of a run share the path above it, so only inner nodes take part.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillflow.llm.texts import as_id, as_text, stored
from rillflow.operators.numbering import arrange
from rillflow.session import read_table

FAN_OUT = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts, joined, as hexadecimal text."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf_digest(fields) -> Column:
    """Digest of a row: each field with its length in bytes before it, and ``-`` for null."""
    texts = [(F.col(field) if isinstance(field, str) else field).cast("string") for field in fields]
    return digest(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts])


def placed(leaves: DataFrame, group: str, order: list[Column]) -> DataFrame:
    """Number the rows of each ``group`` from 0 in ``order``; adds ``tree``, ``place`` and ``total``.

    ``tree`` names the group by a number that rises with it. The rows are sorted in
    ranges, so a group of any size spreads over many tasks, and only counts per range
    are added up.
    """
    tagged = stored(arrange(leaves, [F.asc_nulls_first(group), *order])
                    .select("*", F.spark_partition_id().alias("_range"), F.monotonically_increasing_id().alias("_at")))
    runs = tagged.groupBy("_range", group).agg(F.count("*").alias("_size"), F.min("_at").alias("_first"))
    whole = Window.partitionBy(group)
    before = F.sum("_size").over(whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select(F.col("_range").alias("_r"), F.col(group).alias("_g"), (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"),
                       F.sum("_size").over(whole).alias("total"), F.min("_first").over(whole).alias("tree"))
    return (tagged.join(runs, (F.col("_range") == F.col("_r")) & F.col(group).eqNullSafe(F.col("_g")))
            .withColumn("place", F.col("_at") + F.col("_shift")).drop("_range", "_at", "_r", "_g", "_shift"))


def siblings(children: str, position: Column) -> Column:
    """The digests left and right of one of a run's ``children``."""
    digests = F.col(children)["digest"]
    return F.struct(F.array_join(F.slice(digests, 1, position), "").alias("left"),
                    F.array_join(F.slice(digests, position + 2, FAN_OUT), "").alias("right"))


def parents(nodes: DataFrame, level: int, *kept: str) -> DataFrame:
    """One node for every 16 neighbours of a tree, which it holds as ``children`` with the columns ``kept``."""
    children = F.array_sort(F.collect_list(F.struct("place", "digest", *kept)))
    up = F.floor(F.col("place") / FAN_OUT).alias("place")
    return (nodes.groupBy("tree", up).agg(F.ceil(F.max("total") / FAN_OUT).alias("total"), children.alias("children"))
            .withColumn("node", F.struct("tree", F.lit(level).alias("level"), "place"))
            .withColumn("digest", digest(F.array_join(F.col("children")["digest"], ""))))


def grown(nodes: DataFrame, level: int) -> tuple[DataFrame, list[DataFrame]]:
    """The roots of the trees over ``nodes``, and the links of each level to the one above.

    A link holds ``node``, its parent as ``up`` and the ``steps`` between them.
    """
    columns = ["tree", "place", "total", "node", "digest"]
    roots, links = nodes.where("total = 1").select(columns), []
    most = nodes.agg(F.max("total")).first()[0] or 1
    while most > 1:
        level, most = level + 1, -(-most // FAN_OUT)
        above = stored(parents(nodes.where("total > 1"), level, "node"))
        children = above.select(F.col("node").alias("up"), "children", F.posexplode("children").alias("position", "child"))
        links.append(children.select(F.col("child.node").alias("node"), "up", F.array(siblings("children", F.col("position"))).alias("steps")))
        nodes = above.select(columns)
        roots = roots.union(nodes.where("total = 1"))
    return roots, links


def paths_to_root(links: DataFrame, height: int) -> DataFrame:
    """(node, steps, subroot) with all steps up to the root, at most ``height`` links away.

    Where ``up`` is null, a path ends at the root and takes no further part in the joins.
    """
    links, distance = stored(links), 1
    while distance <= height:
        upper = links.select(F.col("node").alias("up"), *[F.col(name).alias(f"_{name}") for name in ("up", "steps", "subroot")])
        jumped = links.where("up is not null").join(upper, "up").select(
            "node", F.col("_up").alias("up"), F.concat("steps", "_steps").alias("steps"), F.coalesce("subroot", "_subroot").alias("subroot"))
        links, distance = stored(links.where("up is null").union(jumped)), 2 * distance
    return links.drop("up")


def manifest(leaves: DataFrame) -> DataFrame:
    """Trees over ``leaves`` (doc_id, source, leaf and other columns); adds ``subroot``, ``root`` and ``steps``.

    ``steps`` lists, from the leaf up, the digests to its left and right. Rows of a
    null source form the first source, and those with a null doc_id come first in
    theirs. Rows with equal ids are ordered by their digest. No leaves give no rows.
    """
    payload = [name for name in leaves.columns if name not in ("source", "leaf")]
    ordered = placed(leaves.withColumnRenamed("leaf", "digest"), "source", [F.asc_nulls_first("doc_id"), F.col("digest")])
    # The only leaf of a source is its root: no digest is taken and no step.
    alone = (F.size("children") == 1) & (F.col("total") == 1)
    runs = stored(parents(ordered, 0, *payload).withColumn("alone", alone).withColumn(
        "digest", F.when(alone, F.col("children")[0]["digest"]).otherwise(F.col("digest"))))
    subroots, links = grown(runs, 0)
    sources = placed(subroots.select(F.lit(0).alias("dataset"), F.col("tree").alias("source"), "node", "digest"), "dataset", [F.col("source")])
    sources = stored(sources.withColumn("tree", F.lit(-1).cast("bigint")))
    top, upper_links = grown(sources, len(links))
    links += upper_links
    root = top.select("digest").first()
    nowhere = top.select("node", F.lit(None).cast(runs.schema["node"].dataType).alias("up"),
                         F.array().cast("array<struct<left:string,right:string>>").alias("steps"))
    linked = reduce(DataFrame.union, links, nowhere).join(sources.select("node", F.col("digest").alias("subroot")), "node", "left")
    found = runs.join(paths_to_root(linked, len(links)), "node").select(
        "alone", "steps", "subroot", "children", F.posexplode("children").alias("position", "child"))
    steps = F.when(F.col("alone"), F.col("steps")).otherwise(F.concat(F.array(siblings("children", F.col("position"))), "steps"))
    return found.select(*[F.col("child")[name].alias(name) for name in payload], F.col("child.digest").alias("leaf"),
                        "subroot", F.lit(root and root.digest).cast("string").alias("root"), steps.alias("steps"))


def fold(leaf: Column, steps: Column) -> Column:
    """The root that follows from a leaf and the digests beside its path."""
    return F.aggregate(steps, leaf, lambda below, step: digest(step["left"], below, step["right"]))


def proof_digest(steps: Column) -> Column:
    """Digest of all siblings of a path, level by level from the leaf, left to right."""
    return digest(F.array_join(F.transform(steps, lambda step: F.concat(step["left"], step["right"])), ""))


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proof of every document, and whether it still holds after some texts were tampered with.

    One document in five is altered: its ASCII capitals become lower case. Its proof
    fails, unless it has no capitals.
    """
    docs = read_table(spark, tables_dir, "documents").select(as_id(), as_text("source"), as_text("lang"), as_text("n_chars"), as_text())
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0,
                     leaf_digest([*FIELDS[:-1], F.translate("text", CAPITALS, CAPITALS.lower())]))
    # Stored, since the leaves are sorted in ranges, which reads them twice.
    proven = manifest(stored(docs.select("doc_id", "source", leaf_digest(FIELDS).alias("leaf"), altered.alias("altered"))))
    return proven.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("steps")).alias("proof_sha256"),
                         fold(F.coalesce("altered", "leaf"), F.col("steps")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
