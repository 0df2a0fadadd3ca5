"""Merkle manifests against trees that plain Python builds."""

import hashlib

import pytest
from pyspark.sql import functions as F

from rillflow.llm import manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def grow(digests):
    """The root over a list of digests, and for each of them the siblings left and right on its path."""
    steps, at, level = [[] for _ in digests], list(range(len(digests))), digests
    while len(level) > 1:
        for leaf, place in enumerate(at):
            run = level[place // 16 * 16:place // 16 * 16 + 16]
            steps[leaf].append(("".join(run[:place % 16]), "".join(run[place % 16 + 1:])))
        at, level = [place // 16 for place in at], [sha("".join(level[i:i + 16])) for i in range(0, len(level), 16)]
    return level[0], steps


def expected(rows):
    trees = {}
    for source in sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode())):
        leaves = sorted(((r[0] is not None, r[0] or 0, r[2]) for r in rows if r[1] == source))
        trees[source] = leaves, *grow([leaf for *_, leaf in leaves])
    root, upper = grow([tree[1] for tree in trees.values()])
    return sorted((leaf, subroot, root, tuple(own + above))
                  for (leaves, subroot, steps), above in zip(trees.values(), upper) for (*_, leaf), own in zip(leaves, steps))


def rows_of(sizes):
    return [(i, source, sha(f"{source}{i}")) for source, size in sizes.items() for i in range(size)]


@pytest.mark.parametrize("sizes", [
    {"a": 300, "b": 1, None: 16, "ü": 17, "": 2, **{f"s{i}": 1 for i in range(15)}}, {"a": 1}, {None: 40}, {"a": 1, "b": 1}, {"a": 257, "b": 3}])
def test_proofs_equal_plain_trees(spark, sizes):
    rows = rows_of(sizes)
    rows += [(None, source, sha(f"{source}?")) for source in list(sizes)[:1]] + rows[:1] if len(rows) > 2 else []
    found = manifest.manifest(spark.createDataFrame(rows, "doc_id bigint, source string, leaf string")).collect()
    assert sorted((r.leaf, r.subroot, r.root, tuple(map(tuple, r.steps))) for r in found) == expected(rows)


def test_no_documents(spark):
    assert manifest.manifest(spark.createDataFrame([], "doc_id bigint, source string, leaf string")).count() == 0


def test_fields_are_told_apart(spark):
    rows = [(1, "a", None), (1, None, "a"), (1, "-", None), (1, "", ""), (1, "ü\n", "x" * 100_000)]
    found = spark.createDataFrame(rows, "doc_id bigint, source string, text string").select(
        manifest.leaf_digest(["doc_id", "source", "text"]).alias("leaf")).collect()
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    assert [r.leaf for r in found] == [sha("".join(map(field, row))) for row in rows]


def test_tampering_is_found(spark, sf001):
    found = manifest.document_manifest(spark, sf001)
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    checked = found.join(docs, "doc_id").withColumn("changed", (F.crc32(F.col("doc_id").cast("string")) % 5 == 0) & F.col("text").rlike("[A-Z]"))
    assert found.count() == docs.count() == checked.count()
    assert checked.where("changed").count() > 100
    assert checked.where("changed = verified").count() == 0
    assert found.select("root").distinct().count() == 1
    assert found.select("subroot").distinct().count() == docs.select("source").distinct().count()
