"""Near-duplicate texts by SimHash fingerprints and covering bit masks.

A fingerprint has 64 bits; a bit is 1 if it is set in more than half of the
hashes of the text's word shingles. Texts link when their fingerprints differ
in at most two bits, and linked texts form a group.

Candidates come from seven tables, one per mask. Every bit position carries a
non-zero vector of three bits, and mask v keeps the positions whose vector
has an odd product with v. Whatever two positions differ, some v is
orthogonal to both, so that mask hides the difference: every pair within two
bits meets in a table, with certainty.

Fingerprints that meet are verified without comparing pairs. Two of them
differ in at most two bits exactly if some value lies within one bit of both,
so each lists the values one bit away and those that share a value are linked.
At most 65 fingerprints can share one, whatever the size of the group.

Null texts and texts without words have fingerprint zero and link like any
other. Rows that repeat a document id count as one document each.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plenary.llm.components import components
from plenary.llm.storage import written

BITS = 64
SEED = 42
#: Shingles whose bits are counted at a time, which bounds the memory of a long text.
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The text's fingerprint as a signed number; A to Z count as lower case."""
    w = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not w:
        return 0
    shingles = zip(*(w[i:] for i in range(shingle_words))) if len(w) > shingle_words else [w]
    digests = [xxhash.xxh64_digest(b" ".join(s), SEED) for s in shingles]
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(digests), BLOCK):
        block = np.frombuffer(b"".join(digests[start : start + BLOCK]), dtype=np.uint8).reshape(-1, BITS // 8)
        ones += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(digests)).view(">i8")[0])


def fingerprints(text: Column, shingle_words: int = 3) -> Column:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: fingerprint(t, shingle_words)).astype("int64")

    return of(text)


def masks() -> list[int]:
    """The bits that each of the seven tables keeps."""
    return [sum(1 << i for i in range(BITS) if ((i % 7 + 1) & v).bit_count() % 2) for v in range(1, 8)]


def links(prints: DataFrame) -> DataFrame:
    """Edges ``a``-``b`` that connect all distinct values of ``fp`` within two bits of each other."""
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks()]
    tables = F.explode(F.array(*(F.struct(F.lit(m).alias("mask"), F.col("fp").bitwiseAND(F.lit(m)).alias("key")) for m in signed)))
    placed = prints.select("fp", tables.alias("t")).select("fp", "t.*")
    shared = placed.groupBy("mask", "key").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    # The bits that a table hides are those in which its candidates may differ.
    candidates = placed.join(shared, ["mask", "key"]).groupBy("fp").agg(F.bit_or(F.bitwise_not("mask")).alias("hidden"))
    one_off = F.filter(
        F.array(*(F.lit(1 << i if i < BITS - 1 else -(1 << i)) for i in range(BITS))),
        lambda bit: F.col("hidden").bitwiseAND(bit) != 0,
    )
    near = F.explode(F.concat(F.array("fp"), F.transform(one_off, lambda bit: F.col("fp").bitwiseXOR(bit))))
    met = candidates.select("fp", near.alias("point")).groupBy("point").agg(F.collect_set("fp").alias("fps")).where("size(fps) > 1")
    return met.select(F.array_min("fps").alias("a"), F.explode("fps").alias("b")).where("a <> b").distinct()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (hex) and ``component_id``,
    the smallest id among the documents it is linked to, itself included."""
    prints = written(docs.select(F.col(f"`{doc_id}`").alias("doc_id"), fingerprints(F.col(f"`{text}`"), shingle_words).alias("fp")), "simhash")
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    roots = components(links(distinct)).select(F.col("node").alias("fp"), "root")
    rooted = written(distinct.join(roots, "fp", "left").where("n > 1 or root is not null").select(
        "fp", "first", F.coalesce("root", "fp").alias("root")
    ), "simhash")
    groups = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    # Only fingerprints with a copy or a link need the join; each has one row.
    members = rooted.join(groups, "root").select("fp", "component_id")
    return prints.join(members, "fp", "left").select(
        "doc_id",
        F.lpad(F.lower(F.hex("fp")), BITS // 4, "0").alias("fingerprint"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3) -> DataFrame:
    """The documents without those that link to a document of a smaller id.

    Different texts that share an id are told apart by their fingerprints. Of
    rows that share both, one stays; rows without an id all stay.
    """
    key, content = F.col(f"`{doc_id}`"), F.col(f"`{text}`")
    groups = written(near_duplicates(docs, doc_id, text, shingle_words), "simhash")
    print_of = F.conv("fingerprint", 16, -10).cast("long")
    copies = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_copy"), print_of.alias("_print")).distinct()
    repeated = groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return docs.join(copies, key == F.col("_copy"), "left_anti")
    marked = docs.withColumn("_fp", fingerprints(content, shingle_words))
    kept = marked.join(copies, (key == F.col("_copy")) & (F.col("_fp") == F.col("_print")), "left_anti")
    same = Window.partitionBy(key, "_fp").orderBy(content)
    first = kept.where(key.isNotNull()).withColumn("_rank", F.row_number().over(same)).where("_rank = 1").drop("_rank")
    return first.union(kept.where(key.isNull())).drop("_fp")
