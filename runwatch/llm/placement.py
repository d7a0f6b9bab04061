"""Write documents to shards given by a permutation-filled lookup table."""

from __future__ import annotations

from hashlib import blake2b

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runwatch.sources.state_store import fresh_folder

TABLE_SIZE = 65_537


def lookup_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """Index of the shard that owns each slot of a table of prime ``size``.

    Each shard prefers the slots in an order of its own, a permutation given
    by its name alone.  Shards take turns to claim their next free slot, so
    they end within one slot of each other, and when a shard comes or goes
    few of the others' slots change hands.
    """
    if size < 2 or any(size % d == 0 for d in range(2, int(size**0.5) + 1)):
        raise ValueError(f"the table size must be a prime number, not {size}")
    if not 0 < len(set(shards)) == len(shards) <= size:
        raise ValueError("shards must be one or more different names, at most one per slot")
    at, step = [], []
    for name in shards:
        digest = blake2b(name.encode(), digest_size=16).digest()
        at.append(int.from_bytes(digest[:8], "little") % size)
        step.append(int.from_bytes(digest[8:], "little") % (size - 1) + 1)
    owner, free = [-1] * size, size
    while True:
        for shard in range(len(shards)):
            while owner[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % size
            owner[at[shard]] = shard
            free -= 1
            if not free:
                return owner


def place(docs: DataFrame, shards: list[str], size: int = TABLE_SIZE, path: str | None = None) -> DataFrame:
    """Write each row of ``docs`` to its shard, and read back where it is: doc_id, slot, shard.

    The doc_id's hash names the slot; a row without a doc_id is placed by its
    text, so such rows spread too.  The table has ``size`` rows whatever the
    input, and is broadcast.  Whole rows go to ``path``/shard=<name> (by
    default in a new folder under the checkpoint folder), large shards in
    several files.  Columns slot and shard of an earlier placement are replaced.
    """
    spark = docs.sparkSession
    path = path or f"{fresh_folder(spark, 'llm')}/shards"
    table = spark.createDataFrame([(slot, shards[owner]) for slot, owner in enumerate(lookup_table(shards, size))], "slot int, shard string")
    key = F.when(F.col("doc_id").isNull(), F.xxhash64(F.lit(1), "text")).otherwise(F.xxhash64("doc_id"))
    placed = docs.drop("slot", "shard").withColumn("slot", F.pmod(key, F.lit(size)).cast("int")).join(F.broadcast(table), "slot")
    placed.hint("rebalance", "shard").write.partitionBy("shard").option("compression", "zstd").parquet(path)
    return spark.read.schema(placed.schema).parquet(path).select("doc_id", "slot", "shard")
