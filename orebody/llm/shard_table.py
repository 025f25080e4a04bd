"""Placing documents on shards with a permutation-filled lookup table.

Each shard has its own order of preference over the slots of a table of prime size. Shards take
turns; each claims its most preferred free slot, until every slot has an owner. A document's key
hashes to a slot and the slot's owner is its shard. Shards get equal shares to within one slot, and
adding or removing a shard moves little besides that shard's own documents.

The table has a fixed size whatever the corpus, so it is broadcast and placement is one
constant-time look-up per row, with no shuffle.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orebody.llm.text import drop_names, free_name

# Slots of the table (a prime, far above the number of shards; 65,537 rows are about 1 MB).
TABLE_SIZE = 65_537


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n**0.5) + 1))


def fill_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """Owner (position in ``shards``) of every slot."""
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shard names must be given and differ")
    if not _is_prime(size) or size < len(shards):
        raise ValueError("the table needs a prime size of at least the number of shards")
    # With a prime size every step from 1 to size - 1 visits all slots.
    offsets = [xxhash.xxh64_intdigest(name, 1) % size for name in shards]
    steps = [xxhash.xxh64_intdigest(name, 2) % (size - 1) + 1 for name in shards]
    owner = np.full(size, -1, np.int64)
    at, free = list(offsets), size
    while free:
        for shard in range(len(shards)):
            while owner[at[shard]] >= 0:
                at[shard] = (at[shard] + steps[shard]) % size
            owner[at[shard]] = shard
            free -= 1
            if not free:
                break
    return owner.tolist()


def place_on_shards(
    docs: DataFrame, shards: list[str], key_column: str = "doc_id", table_size: int = TABLE_SIZE, seed: int = 0
) -> DataFrame:
    """``docs`` with ``slot`` and ``shard`` (a name of ``shards``).

    Rows with equal keys share a shard; null keys are placed together on one shard. Columns of
    ``docs`` named like a result column are replaced (the key may not be one of them).
    """
    if key_column in ("slot", "shard"):
        raise ValueError("rename the key column first")
    spark = docs.sparkSession
    table = spark.createDataFrame(
        [(slot, shards[owner]) for slot, owner in enumerate(fill_table(shards, table_size))], "slot long, shard string"
    )
    kept = drop_names(docs, ["slot", "shard"])
    slot = F.pmod(F.xxhash64(F.lit(seed), F.col(f"`{key_column}`")), F.lit(table_size))
    placed = kept.withColumn("slot", slot).join(F.broadcast(table), "slot")
    return placed.select(*[F.col(f"`{c}`") for c in kept.columns], "slot", "shard")


def write_shards(placed: DataFrame, path: str, files_per_shard: int = 1) -> None:
    """Write placed rows as Parquet with one folder per shard.

    Each shard's rows are spread over ``files_per_shard`` tasks, so that a large shard is not
    written by one task.
    """
    part = free_name(placed, "part")
    (
        placed.withColumn(part, F.pmod(F.monotonically_increasing_id(), F.lit(files_per_shard)))
        .repartition("shard", part).drop(part)
        .write.partitionBy("shard").parquet(path)
    )
