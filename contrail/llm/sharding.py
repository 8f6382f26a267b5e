"""Placement of rows on named shards through a permutation-filled lookup table.

Each shard prefers the slots of a prime-sized table in an order of its own.  The
shards take turns, each claiming the first slot on its list that is still free,
until none is left.  Every shard so holds almost the same number of slots, and
when a shard is added or removed few slots change hands.  A row's key is hashed
to a slot, and the broadcast table names the slot's shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from math import isqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.store import table

SLOTS = 65_537
SHARDS = tuple(f"shard-{i:03d}" for i in range(256))


def lookup_table(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """Index of the owning shard for each slot.

    ``slots`` must be prime, so that every step size visits all slots, and not
    smaller than the number of shards.  It also bounds the table that is broadcast.
    """
    if len(set(shards)) != len(shards) or not 0 < len(shards) <= slots:
        raise ValueError("shard names must differ, and there must be 1 to `slots` of them")
    if slots < 2 or any(slots % d == 0 for d in range(2, isqrt(slots) + 1)):
        raise ValueError(f"{slots} slots: the number must be prime")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    at = [int.from_bytes(d[:8], "big") % slots for d in digests]
    step = [int.from_bytes(d[8:16], "big") % (slots - 1) + 1 for d in digests]
    owner, free = [-1] * slots, slots
    while free:
        for i in range(len(shards)):
            while owner[at[i]] >= 0:
                at[i] = (at[i] + step[i]) % slots
            owner[at[i]] = i
            free -= 1
            if not free:
                break
    return owner


def placed(df: DataFrame, key: str, shards: Sequence[str] = SHARDS, slots: int = SLOTS) -> DataFrame:
    """``df`` with the columns ``slot`` and ``shard`` of each row's ``key``.

    Equal keys share a shard; NULL is a key like any other.  Columns of these two
    names are replaced.
    """
    spark = df.sparkSession
    owners = ",".join(map(str, lookup_table(shards, slots)))
    names = F.split(F.lit("\n".join(shards)), "\n")
    filled = spark.range(1).select(F.posexplode(F.split(F.lit(owners), ",")).alias("slot", "owner"))
    filled = filled.select("slot", F.element_at(names, F.col("owner").cast("int") + 1).alias("shard"))
    rest = df.drop("slot", "shard") if key not in ("slot", "shard") else df
    keyed = rest.withColumn("slot", F.pmod(F.xxhash64(df[key]), F.lit(slots)).cast("int"))
    return keyed.join(F.broadcast(filled), "slot", "left").select(*rest.columns, "slot", "shard")


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Shard of every document, by its id."""
    return placed(table(spark, tables, "documents").select("doc_id"), "doc_id")
