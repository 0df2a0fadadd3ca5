"""Result tables kept current by streaming queries.

A result table lies in up to three ``version=<n>`` folders. A small manifest beside
them says which micro-batch wrote the table last and which version holds its data,
now and before that micro-batch. It is replaced in one step when a micro-batch has
written its data, so readers never see a half-written table and list no folders.
Re-running the last micro-batch (after a failure or restart) starts from the state
before it and gives the same result. New data go to the version that neither state
needs, over what an earlier run may have left there, so old versions don't pile up.

A keyed table has one row per key. The changed rows of a micro-batch replace the
rows with equal keys (null-safe, so null keys are keys too) or are inserted. Its
rows lie in hash buckets of the key, and a micro-batch writes only the buckets that
it touches. Each bucket has its own current version.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow import fs

VERSION, VERSIONS = "version", 3
BUCKET = "_bucket"
#: Buckets of a keyed table. One task writes a bucket, so a table of many gigabytes wants more.
BUCKETS = 32


class Manifest:
    """Which version holds each bucket, after the last micro-batch (``current``) and before it (``previous``)."""

    def __init__(self, spark: SparkSession, table: str):
        self.spark, self.path = spark, f"{table}/_manifest"
        text = fs.read_text(spark, self.path)
        stored = json.loads(text) if text else {"batch": None, "current": {}, "previous": {}}
        self.batch = stored["batch"]
        self.current, self.previous = ({int(b): v for b, v in stored[name].items()} for name in ("current", "previous"))

    def before(self, batch_id: int) -> dict[int, int]:
        """The state from which micro-batch ``batch_id`` starts, also when it runs again."""
        return self.previous if self.batch == batch_id else self.current

    def unused(self, bucket: int) -> int:
        """A version of a bucket that neither state needs."""
        return min(set(range(VERSIONS)) - {self.current.get(bucket), self.previous.get(bucket)})

    def commit(self, batch_id: int, written: dict[int, int]) -> None:
        """Make ``written`` the current versions of its buckets."""
        before = self.before(batch_id)
        fs.replace_text(self.spark, self.path, json.dumps({"batch": batch_id, "current": before | written, "previous": before}))


class ResultTable:
    """A result table that every micro-batch replaces as a whole, or adds rows to."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def replace(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` handler for complete output: the batch is the table."""
        manifest = Manifest(self.spark, self.path)
        version = manifest.unused(0)
        batch.write.mode("overwrite").parquet(f"{self.path}/{VERSION}={version}")
        manifest.commit(batch_id, {0: version})

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` handler for landing rows: batch ``n`` owns one folder,
        so a replayed batch overwrites its own rows instead of adding copies."""
        rows.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id:020d}")

    def read(self) -> DataFrame | None:
        """The table as the last micro-batch left it, or None before the first."""
        current = Manifest(self.spark, self.path).current
        return self.spark.read.parquet(f"{self.path}/{VERSION}={current[0]}") if current else None


class KeyedTable:
    """A table with one row per key, in hash buckets that are rewritten only when touched.

    ``buckets`` must stay the same for the life of a table.
    """

    def __init__(self, spark: SparkSession, path: str, keys, buckets: int = BUCKETS):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.buckets = buckets
        self._written: set[tuple[int, int]] = set()

    def _bucket_path(self, bucket: int, version: int) -> str:
        return f"{self.path}/{VERSION}={version}/{BUCKET}={bucket}"

    def _load(self, buckets: dict[int, int]) -> DataFrame | None:
        """The rows of some buckets, with their ``_bucket``."""
        paths = [self._bucket_path(*place) for place in buckets.items()]
        return self.spark.read.option("basePath", self.path).parquet(*paths).drop(VERSION) if paths else None

    def merge(self, changed: DataFrame, batch_id: int) -> DataFrame:
        """``foreachBatch`` handler for update output: upsert changed keys.

        Returns all rows of the buckets that were touched, with their ``_bucket``.
        """
        manifest = Manifest(self.spark, self.path)
        changed = changed.withColumn(BUCKET, F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")).persist()
        # One number per bucket at most.
        touched = {row[0]: manifest.unused(row[0]) for row in changed.select(BUCKET).distinct().collect()}
        before = manifest.before(batch_id)
        rows, previous = changed, self._load({b: v for b, v in before.items() if b in touched})
        if previous is not None:
            same_key = reduce(lambda a, b: a & b, [previous[k].eqNullSafe(changed[k]) for k in self.keys])
            rows = previous.join(changed.select(*self.keys), same_key, "left_anti").unionByName(changed)
        if touched:
            version = F.get(F.lit([touched.get(bucket, 0) for bucket in range(self.buckets)]), F.col(BUCKET))
            (rows.withColumn(VERSION, version).repartition(BUCKET).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(VERSION, BUCKET).parquet(self.path))
        changed.unpersist()
        manifest.commit(batch_id, touched)
        self._drop_superseded(before, touched)
        return self._load(touched) if touched else self.spark.createDataFrame([], rows.schema)

    def _drop_superseded(self, before: dict[int, int], touched: dict[int, int]) -> None:
        """Remove buckets of this run that neither the table nor a replay of its last batch needs."""
        needed = set(before.items()) | set(touched.items())
        for place in self._written - needed:
            fs.delete(self.spark, self._bucket_path(*place))
        self._written = (self._written & needed) | set(touched.items())

    def read(self) -> DataFrame | None:
        """The table as its last complete micro-batch left it, or None before its first row."""
        rows = self._load(Manifest(self.spark, self.path).current)
        return rows if rows is None else rows.drop(BUCKET)


def read_appended(spark: SparkSession, path: str, schema) -> DataFrame:
    """All rows of a table that a streaming file sink fills (or an empty frame before its first rows)."""
    if not fs.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_landed(spark: SparkSession, path: str, schema, batch_id: int | None = None) -> DataFrame:
    """All rows appended through ``ResultTable.append`` (or an empty frame), or those of one micro-batch."""
    if not fs.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path.rstrip('/')}/batch={'*' if batch_id is None else f'{batch_id:020d}'}")
