"""Consistent sharding with a Maglev hashing lookup table (Eisenbud et al., NSDI 2016), in pure Spark SQL.

Each shard has its own preference order over the slots of a prime-sized table. Slots are assigned round-robin, with each
shard taking its first free preference. Slot counts differ by at most one, and adding or removing a shard moves few
slots between the others. Assigning a row takes one hash and one lookup in the broadcast table.
"""

import hashlib
import itertools
import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.corpus import text_or_empty

DEFAULT_SLOTS = 65_537
# Caps the broadcast size of the lookup table, which depends only on the shards and never on the data.
MAX_SLOTS = 2**20


def make_shard_names(count: int) -> list[str]:
    """Return ``count`` shard names. Increasing the count only appends names, so most rows keep their shard."""
    return [f"shard-{index:05d}" for index in range(count)]


def preferences(shard: str, slots: int) -> Iterator[int]:
    """Return the slots in the shard's preference order. Any stride visits every slot because the slot count is prime."""
    digest = hashlib.sha256(shard.encode()).digest()
    offset = int.from_bytes(digest[:8]) % slots
    stride = int.from_bytes(digest[8:16]) % (slots - 1) + 1
    return ((offset + step * stride) % slots for step in range(slots))


def assign_slots(shards: Sequence[str], slots: int = DEFAULT_SLOTS) -> list[str]:
    """Return the shard assigned to each slot. The result is independent of the order of ``shards``."""
    if not 2 <= slots <= MAX_SLOTS or any(
        slots % factor == 0 for factor in range(2, math.isqrt(slots) + 1)
    ):
        raise ValueError(
            f"the number of slots must be a prime below {MAX_SLOTS}, not {slots}"
        )
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError(f"name between 1 and {slots} shards, each once")
    owners: list[str | None] = [None] * slots
    round_robin = itertools.cycle(
        [(shard, preferences(shard, slots)) for shard in sorted(shards)]
    )
    for shard, preferred_slots in itertools.islice(round_robin, slots):
        owners[next(slot for slot in preferred_slots if owners[slot] is None)] = shard
    return owners


def build_lookup_table(
    spark: SparkSession, shards: Sequence[str], slots: int = DEFAULT_SLOTS
) -> DataFrame:
    """Return the ``assign_slots`` mapping as ``slot`` and ``shard`` columns. It is passed to Spark as a single literal."""
    shard_indices = {shard: str(index) for index, shard in enumerate(shards)}
    owners = F.split(
        F.lit(",".join(shard_indices[shard] for shard in assign_slots(shards, slots))),
        ",",
    )
    table = spark.range(1, numPartitions=1).select(
        F.posexplode(owners).alias("slot", "owner")
    )
    return table.select(
        "slot", F.lit(list(shards))[F.col("owner").cast("int")].alias("shard")
    )


def assign_shards(
    docs: DataFrame,
    shards: Sequence[str],
    key: str = "doc_id",
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns without a shuffle, replacing any existing columns with those names.

    Rows with the same ``key``, including duplicates, go to the same shard. Rows with a null key are hashed by text.
    Keep ``slots`` fixed when the shards change, and at least 100 times the shard count.
    """
    lookup = build_lookup_table(docs.sparkSession, shards, slots)
    slot = F.pmod(
        F.xxhash64(F.coalesce(docs[key].cast("string"), text_or_empty(docs))),
        F.lit(slots),
    )
    rows = docs.withColumn("slot", slot.cast("int")).drop("shard")
    return rows.join(F.broadcast(lookup), rows["slot"] == lookup["slot"], "left").drop(
        lookup["slot"]
    )


def write_shards(sharded_docs: DataFrame, path: str) -> DataFrame:
    """Write the output of ``assign_shards`` to a new Parquet directory partitioned by shard, and read it back.

    Spark splits a large shard across as many tasks and files as its size requires.
    """
    sharded_docs.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return sharded_docs.sparkSession.read.schema(sharded_docs.schema).parquet(path)


def build_shard_manifest(sharded_docs: DataFrame) -> DataFrame:
    """Return ``n_docs``, ``n_bytes`` of text and an order-independent ``checksum`` for each non-empty shard."""
    return sharded_docs.groupBy("shard").agg(
        F.count("*").alias("n_docs"),
        F.sum(F.octet_length(text_or_empty(sharded_docs))).alias("n_bytes"),
        F.sum(
            F.xxhash64("doc_id", text_or_empty(sharded_docs)).cast("decimal(38, 0)")
        ).alias("checksum"),
    )
