"""Placing documents into shards through a permutation-filled lookup table.

Each shard has its own order of preference over the slots of a prime-sized
table. The shards take turns, and each turn claims the shard's most preferred
free slot, so every shard gets the same number of slots, give or take one.
A document's key hashes to a slot, and the slot names its shard. When a shard
is added or removed, most slots keep their owner, so few documents move.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from rillflow.session import read_table

#: A prime, and over a hundred times the number of shards, so that shares differ by under one percent.
TABLE_SIZE = 65537
SHARDS = tuple(f"shard-{number:03d}" for number in range(256))


def lookup_table(shards: tuple[str, ...] = SHARDS, size: int = TABLE_SIZE) -> list[int]:
    """The position in ``shards`` of the shard that owns each slot.

    A shard prefers the slots offset, offset + step, offset + 2 * step, ...
    modulo the table size. Both numbers come from hashes of its name, and since
    the size is prime the walk visits every slot.
    """
    if not 0 < len(shards) <= size or len(set(shards)) < len(shards):
        raise ValueError("name each shard once, and no more shards than the table has slots")
    if any(size % divisor == 0 for divisor in range(2, int(size**0.5) + 1)):
        raise ValueError(f"the table size must be prime, not {size}")
    position = [xxhash.xxh64_intdigest(name, 1) % size for name in shards]
    step = [xxhash.xxh64_intdigest(name, 2) % (size - 1) + 1 for name in shards]
    owner, claimed = np.full(size, -1, np.int32), 0
    while claimed < size:
        for shard in range(min(len(shards), size - claimed)):
            while owner[position[shard]] >= 0:
                position[shard] = (position[shard] + step[shard]) % size
            owner[position[shard]] = shard
            claimed += 1
    return owner.tolist()


def assign_shards(frame: DataFrame, key: str = "doc_id", shards: tuple[str, ...] = SHARDS,
                  size: int = TABLE_SIZE) -> DataFrame:
    """All columns of ``frame`` and a column ``shard``, without a shuffle.

    The table has ``size`` rows whatever the input, so it is broadcast. Rows
    with equal keys share a shard. Null keys share one too: they hash like a
    constant. Integers of any width share a shard if they are equal. A column
    already named ``shard`` is replaced.
    """
    spark = frame.sparkSession
    slots = spark.createDataFrame([(slot, shards[owner]) for slot, owner in enumerate(lookup_table(shards, size))],
                                  "_slot int, shard string")
    hashed = F.col(key).cast("bigint") if isinstance(frame.schema[key].dataType, IntegralType) else F.col(key)
    # The row travels as one column, so that its own columns can have any name.
    rows = frame.select(F.pmod(F.xxhash64(hashed), F.lit(size)).cast("int").alias("_slot"), F.struct(*frame.drop("shard").columns).alias("row"))
    return rows.join(F.broadcast(slots), "_slot").select("row.*", "shard")


def write_shards(frame: DataFrame, path: str, key: str = "doc_id", shards: tuple[str, ...] = SHARDS,
                 files_per_shard: int = 1) -> None:
    """Write ``frame`` as Parquet with one folder per shard, named ``shard=NAME``.

    ``files_per_shard`` spreads each shard over that many tasks and files.
    """
    part = F.pmod(F.xxhash64(F.col(key), F.lit("part")), F.lit(files_per_shard))
    (assign_shards(frame, key, shards).repartition(len(shards) * files_per_shard, "shard", part)
     .write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document."""
    return assign_shards(read_table(spark, tables_dir, "documents")).select("doc_id", "shard")
