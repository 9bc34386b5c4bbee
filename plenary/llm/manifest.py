"""A Merkle manifest of a dataset: one root digest that stands for every row.

Each row's digest is a leaf. Per group, runs of ``arity`` neighbouring nodes
become one node, level by level, until one is left, the group's subroot; the
subroots then become the root in the same way. On every level the nodes are
joined with themselves on the index of each sibling, and the first node of a
run emits the parent. A row's proof is what its siblings on the way to the
root hash to, so anyone with the root can check a row without the others.

A digest is the SHA-256 of the hexadecimal texts of the digests below it. The
last run of a level may be short, even a single node, which is hashed again.
Null is a group like any other and comes first. Leaves of a group stand in
the order of their keys, then of their digests, so equal rows can't change
the root. A table without rows has no root and gives no rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plenary.llm.storage import broadcast_if_small, written

#: Bits of ``monotonically_increasing_id`` that count the rows of a partition.
ROW_BITS = 33


def digest(*texts: Column) -> Column:
    """SHA-256 of the concatenated texts, 32 bytes."""
    return F.unhex(F.sha2(F.concat(*texts), 256))


def text_of(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def leaf(*fields: Column) -> Column:
    """Digest of a row: each field as ``-`` if null, else its length in bytes, a colon and its text."""
    texts = [f.cast("string") for f in fields]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def numbered(rows: DataFrame, group: str, *keys: str) -> DataFrame:
    """Rows of ``tree``, ``node`` (from ``leaf``), ``row`` (all other columns), ``at``,
    the place in the group in the order of the keys, from 0, and ``n``, the group's rows.

    Rows are sorted once over all tasks, however large a group is; only the
    number of rows of each group in each task is added up.
    """
    others = [F.col(f"`{c}`") for c in rows.columns if c not in (group, "leaf")]
    rows = rows.select(F.col(f"`{group}`").alias("tree"), F.col("leaf").alias("node"), F.struct(*others).alias("row"))
    order = [F.col(c).asc_nulls_first() for c in ("tree", *(f"row.`{k}`" for k in keys), "node")]
    ordered = written(
        rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_row", F.monotonically_increasing_id()), "manifest"
    ).withColumn("_part", F.shiftright("_row", ROW_BITS))
    inside = Window.partitionBy("_group")
    parts = written(
        ordered.groupBy(F.col("tree").alias("_group"), F.col("_part").alias("_of")).agg(F.count("*").alias("_n"), F.min("_row").alias("_first"))
        .withColumn("n", F.sum("_n").over(inside))
        .withColumn("_start", F.sum("_n").over(inside.orderBy("_of")) - F.col("_n") - F.col("_first")).drop("_n", "_first"),
        "manifest",
    )
    return (
        ordered.join(broadcast_if_small(parts), F.col("tree").eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_of")))
        .withColumn("at", F.col("_row") + F.col("_start")).drop("_row", "_part", "_group", "_of", "_start")
    )


def with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Add ``before`` and ``after``, the digests of a node's siblings on either side."""
    at, slot = F.col("at"), F.col("at") % arity
    empty = F.lit(b"")
    before, after = [empty], [empty]
    for shift in range(1, arity):
        sibling = at.bitwiseXOR(F.lit(1).cast("long")) if arity == 2 else at - slot + (slot + shift) % arity
        others = nodes.select(F.col("tree").alias("_tree"), F.col("at").alias("_at"), F.col("node").alias(f"_{shift}"))
        nodes = nodes.withColumn("_sibling", sibling).join(
            others, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("_sibling") == F.col("_at")), "left"
        ).drop("_tree", "_at", "_sibling")
        found = F.coalesce(f"_{shift}", empty)
        after.append(F.when(slot + shift < arity, found).otherwise(empty))
        before.append(F.when(slot + shift >= arity, found).otherwise(empty))
    return nodes.withColumns({"before": F.concat(*before), "after": F.concat(*after)}).drop(*(f"_{s}" for s in range(1, arity)))


def grow(leaves: DataFrame, arity: int = 2) -> tuple[DataFrame, DataFrame]:
    """Trees over rows of ``tree``, ``at``, ``n`` and ``node``.

    Returns the roots (``tree``, ``node``) and the rows with ``proof``: from
    the leaf up, the siblings before and after each node on the way.
    """
    none = F.array().cast("array<struct<before:binary,after:binary>>")
    levels, roots = [], []
    level, left = leaves.select("tree", "at", "n", "node"), leaves.agg(F.max("n")).first()[0] or 0
    while left > 1:
        roots.append(level.where("n = 1").select("tree", "node"))
        level = written(with_siblings(level.where("n > 1"), arity), "manifest")
        levels.append(level.select("tree", "at", F.struct("before", "after").alias("step")))
        level = level.where(F.col("at") % arity == 0).select(
            "tree", F.expr(f"at div {arity}").alias("at"), F.ceil(F.col("n") / arity).alias("n"),
            digest(text_of(F.col("node")), text_of(F.col("after"))).alias("node"),
        )
        left = -(-left // arity)
    roots.append(level.where("n = 1").select("tree", "node"))
    proofs = None
    for steps in reversed(levels):
        proof = F.array("step")
        if proofs is not None:
            steps = steps.join(proofs, F.col("tree").eqNullSafe(F.col("_tree")) & (F.expr(f"at div {arity}") == F.col("_at")), "left")
            proof = F.concat(proof, F.coalesce("_proof", none))
        proofs = steps.select(F.col("tree").alias("_tree"), F.col("at").alias("_at"), proof.alias("_proof"))
    if proofs is None:
        proven = leaves.withColumn("proof", none)
    else:
        proven = leaves.join(proofs, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("at") == F.col("_at")), "left")
        proven = proven.withColumn("proof", F.coalesce("_proof", none)).drop("_tree", "_at", "_proof")
    return written(reduce(DataFrame.union, roots), "manifest"), proven


def build(rows: DataFrame, group: str, *keys: str, arity: int = 2) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to narrow rows with a digest named ``leaf`` and any other columns."""
    subroots, proven = grow(numbered(rows, group, *keys), arity)
    one_tree = subroots.select(F.lit(0).alias("all"), F.col("tree").alias("key"), F.col("node").alias("leaf"))
    root, tops = grow(numbered(one_tree, "all", "key"), arity)
    tops = tops.select(F.col("row.key").alias("_key"), F.col("node").alias("_subroot"), F.col("proof").alias("_rest"))
    joined = proven.join(tops, F.col("tree").eqNullSafe(F.col("_key"))).withColumn("_root", root.select("node").scalar())
    return joined.select(
        "row.*", F.col("tree").alias(group), F.col("node").alias("leaf"), F.col("_subroot").alias("subroot"),
        F.col("_root").alias("root"), F.concat("proof", "_rest").alias("proof"),
    )


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all sibling digests of a proof, level by level, from left to right."""
    return digest(F.array_join(F.transform(proof, lambda s: text_of(F.concat(s["before"], s["after"]))), ""))


def folded(of_leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to with the siblings of its proof."""
    return F.aggregate(proof, of_leaf, lambda node, s: digest(text_of(F.concat(s["before"], node, s["after"]))))
