"""Shards of near-equal size by a distributed histogram sort.

Documents are ordered by a hash of their id and text. Splitters between the
shards are found by counting: each round counts the bytes between candidate
boundaries, keeps for every splitter the interval that holds its place, and
cuts that interval into finer ones, until a boundary is close enough. Only
then do rows move, once.

Rows that are equal in id and text cannot be told apart and share a shard.
A null text has no bytes; a null id is a value like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plenary.llm.ordering import with_total_before

KEY_BITS = 64
#: An interval is cut into this power of two per round.
STEP_BITS = 12


def order_key(*parts: Column) -> Column:
    return F.xxhash64(F.lit("order of shards"), *parts)


def byte_size(text: Column) -> Column:
    """Bytes of the text in UTF-8, and one for its end."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def splitters(sized: DataFrame, shards: int, tolerance: float = 0.001) -> list[int]:
    """Keys at which shards 1, 2, ... begin, so that the bytes before each come
    within ``tolerance`` of a shard of its exact place, or as near as single keys allow.

    At most ``shards`` times 4096 counts reach the driver in a round.
    """
    total = sized.agg(F.sum("size")).first()[0] or 0
    wanted = {k: total * k / shards for k in range(1, shards)}
    found: dict[int, int] = {}
    # Splitter -> the interval that holds its place, as leading bits of the key, and the bytes before it.
    inside: dict[int, tuple[int, int]] = {}
    depth = 0
    while len(found) < len(wanted):
        finer = min(depth + STEP_BITS, KEY_BITS)
        rows = sized
        if depth:
            rows = sized.where(F.shiftright("key", KEY_BITS - depth).isin(sorted({p for p, _ in inside.values()})))
        counted = rows.groupBy(F.shiftright("key", KEY_BITS - finer).alias("part")).agg(F.sum("size").alias("size"))
        parts = sorted((r.part, r.size) for r in counted.collect())
        for k in wanted.keys() - found.keys():
            outer, before = inside.get(k, (None, 0))
            for part, size in parts:
                if outer is not None and part >> (finer - depth) != outer:
                    continue
                if before + size > wanted[k]:
                    break
                before += size
            else:
                part, size = 1 << (finer - 1), 0  # past every key: the shards from k on stay empty
            low, high = wanted[k] - before, before + size - wanted[k]
            if min(low, high) <= tolerance * total / shards or finer == KEY_BITS:
                found[k] = (part + (high < low)) << (KEY_BITS - finer)
            else:
                inside[k] = part, before
        depth = finer
    return [found[k] for k in sorted(found)]


def shard(sized: DataFrame, shards: int = 16, tolerance: float = 0.001) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's gapless place in its shard, to rows of ``key`` and ``size``."""
    number = F.lit(0)
    for start in splitters(sized, shards, tolerance):
        if start < 1 << (KEY_BITS - 1):
            number = number + (F.col("key") >= F.lit(start)).cast("int")
    return with_total_before(
        sized.withColumns({"shard": number, "_one": F.lit(1)}), "shard", "key", "_one", "slot"
    ).drop("_one")


def sharded_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shards: int = 16) -> DataFrame:
    """The documents with ``shard`` and ``slot`` beside the columns they came with,
    which replace columns of those names."""
    rows = docs.select(
        F.struct("*").alias("row"), byte_size(F.col(text)).alias("size"), order_key(F.col(doc_id), F.col(text)).alias("key")
    )
    kept = [F.col(f"row.`{c}`") for c in docs.columns if c not in ("shard", "slot")]
    return shard(rows, shards).select(*kept, "shard", "slot")
