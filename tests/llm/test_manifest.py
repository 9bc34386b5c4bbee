"""The Merkle manifest against trees built in plain Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from plenary.llm import manifest


def hashed(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def tree(nodes: list[str], arity: int) -> tuple[str, list[list[tuple]]]:
    """Root and, for each leaf, its siblings before and after it on every level."""
    proofs, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + arity, len(nodes))) for i in range(0, len(nodes), arity)]
        for run in runs:
            for i in run:
                for found in under[i]:
                    proofs[found].append((nodes[run[0] : i], nodes[i + 1 : run[-1] + 1]))
        nodes, under = [hashed(*(nodes[i] for i in run)) for run in runs], [[x for i in run for x in under[i]] for run in runs]
    return nodes[0], proofs


def rows(spark):
    """Groups of 1 to 11 rows, a null group, repeated rows, null ids, and columns named like the tree's own."""
    made = [(i, group, f"text {i}") for group, n in (("a", 1), ("b", 7), ("c", 11), (None, 4), ("é", 2)) for i in range(n)]
    made += [(3, "b", "text 3"), (3, "b", "other"), (None, "b", None), (None, "b", "")]
    return spark.createDataFrame([(*m, 9, 9) for m in made], "id long, kind string, text string, at int, n int")


@pytest.mark.parametrize("arity", [2, 3])
def test_manifest_equals_plain_trees(spark, arity):
    leaves = rows(spark).repartition(5).select("*", manifest.leaf(F.col("id"), F.col("text")).alias("leaf"))
    built = manifest.build(leaves, "kind", "id", arity=arity)
    got = [
        (r.kind, r.id, r.leaf.hex(), r.subroot.hex(), r.root.hex(), r.proof_digest.hex(), r.folded == r.root)
        for r in built.withColumns({"proof_digest": manifest.proof_digest(F.col("proof")), "folded": manifest.folded(F.col("leaf"), F.col("proof"))}).collect()
    ]
    groups = {}
    for r in leaves.collect():
        text = "".join("-" if x is None else f"{len(str(x).encode())}:{x}" for x in (r.id, r.text))
        assert r.leaf.hex() == hashed(text)
        groups.setdefault(r.kind, []).append((r.id is not None, r.id, r.leaf.hex()))
    kinds = sorted(groups, key=lambda k: (k is not None, (k or "").encode()))
    trees = {k: tree([x[2] for x in sorted(groups[k])], arity) for k in kinds}
    root, tops = tree([trees[k][0] for k in kinds], arity)
    expected = [
        (k, i, leaf, trees[k][0], root, hashed(*(d for before, after in proof + top for d in before + after)), True)
        for k, top in zip(kinds, tops)
        for (_, i, leaf), proof in zip(sorted(groups[k]), trees[k][1])
    ]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_a_changed_row_does_not_lead_to_the_root(spark):
    leaves = rows(spark).select("*", manifest.leaf(F.col("id"), F.col("text")).alias("leaf"))
    changed = manifest.leaf(F.col("id") + 1, F.col("text"))
    found = manifest.build(leaves, "kind", "id").select("id", (manifest.folded(changed, F.col("proof")) == F.col("root")).alias("same")).collect()
    assert {(r.id is None, r.same) for r in found} == {(True, True), (False, False)}


def test_empty_table_gives_no_rows(spark):
    leaves = rows(spark).limit(0).withColumn("leaf", manifest.leaf(F.col("id")))
    assert manifest.build(leaves, "kind", "id").count() == 0
