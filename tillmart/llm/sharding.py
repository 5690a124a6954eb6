"""Assign documents to shards using a lookup table populated in weighted round-robin order.

Implements the consistent hashing of Eisenbud et al., "Maglev" (2016). Each shard gets almost exactly its
share of the table, assigning a row takes one lookup, and adding or removing a shard reassigns few other
rows. The table depends only on the shard configuration, and no row leaves the JVM.
"""

from collections.abc import Iterator, Mapping
from hashlib import blake2b
from heapq import heapify, heapreplace
from itertools import count
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.llm.frames import text_or_empty

DEFAULT_SLOTS = 65_537

# Maximum table size, which limits the broadcast to about a million rows of two integers.
MAX_SLOTS = 1_048_583

# Either a count of equally weighted shards or a mapping from shard id to weight.
Shards = int | Mapping[int, float]


def build_lookup_table(shards: Shards, slots: int = DEFAULT_SLOTS) -> list[int]:
    """Return the shard id for each slot. Allow 100 slots per shard to keep shares within 1% of their targets.

    Each shard has its own preference list of slots and takes the first free one on its turn. Turns are
    proportional to shard weight. Keep ``slots`` constant when the shards change, otherwise all rows
    are reassigned.
    """
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else shards
    if not 2 <= slots <= MAX_SLOTS or any(
        slots % factor == 0 for factor in range(2, isqrt(slots) + 1)
    ):
        raise ValueError(f"slots must be a prime of at most {MAX_SLOTS}")
    if not 0 < len(weights) <= slots or min(weights.values()) <= 0:
        raise ValueError(
            "need between one shard and as many as slots, each with a positive weight"
        )
    preferences = {shard: _iter_preferred_slots(shard, slots) for shard in weights}
    shard_heap = [(0.0, shard, 0) for shard in weights]
    heapify(shard_heap)
    shard_by_slot: dict[int, int] = {}
    while len(shard_by_slot) < slots:
        _, shard, num_assigned = shard_heap[0]
        shard_by_slot[
            next(slot for slot in preferences[shard] if slot not in shard_by_slot)
        ] = shard
        heapreplace(
            shard_heap, ((num_assigned + 1) / weights[shard], shard, num_assigned + 1)
        )
    return [shard_by_slot[slot] for slot in range(slots)]


def assign_shards(
    docs: DataFrame,
    shards: Shards,
    key: Column | None = None,
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns without a shuffle.

    Rows with equal keys go to the same shard. The key defaults to ``doc_id``, falling back to the text if
    it is null, which avoids skew from a large source or many copies of one text.
    """
    shard_by_slot = F.from_json(
        F.lit(str(build_lookup_table(shards, slots))), "array<int>"
    )
    lookup_table = docs.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(shard_by_slot).alias("slot", "shard")
    )
    key = (
        F.coalesce(F.col("doc_id").cast("string"), text_or_empty())
        if key is None
        else key
    )
    docs_with_slot = docs.withColumn(
        "slot", F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")
    ).drop("shard")
    packed_rows = docs_with_slot.select("slot", F.struct("*").alias("row"))
    return packed_rows.join(F.broadcast(lookup_table), "slot", "left").select(
        "row.*", "shard"
    )


def write_shards(
    sharded_docs: DataFrame, path: str, rows_per_file: int = 1_000_000
) -> DataFrame:
    """Write rows as Parquet partitioned by ``shard``, and return document and text byte counts per shard.

    ``path`` must not exist. A shard that is too large for one task is split across several.
    """
    rebalanced = sharded_docs.hint("rebalance", "shard")
    rebalanced.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)
    written_docs = sharded_docs.sparkSession.read.schema(sharded_docs.schema).parquet(
        path
    )
    return written_docs.groupBy("shard").agg(
        F.count("*").alias("documents"),
        F.sum(F.octet_length(text_or_empty())).alias("text_bytes"),
    )


def _iter_preferred_slots(shard: int, slots: int) -> Iterator[int]:
    """Iterate slots with a start and step hashed from the shard id. ``slots`` is prime, so any step visits them all."""
    shard_hash = int.from_bytes(blake2b(str(shard).encode(), digest_size=16).digest())
    step, start = divmod(shard_hash, slots)
    return (position % slots for position in count(start, step % (slots - 1) + 1))
