"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plenary.llm.storage import written


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every node of ``a``-``b`` edges.

    Alternates two steps until nothing changes: every node's larger
    neighbours, then its smaller ones, are linked to the smallest neighbour.
    Both keep the components as they are, and the number of steps grows with
    the logarithm of the longest chain. No neighbourhood is gathered into one
    row, and each step is written to the shared folder.
    """
    state = written(
        edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(),
        "components",
    )
    before = None
    while (mark := _mark(state)) != before:
        before = mark
        both = state.union(state.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        larger = both.join(least, "node").where("root > node").select(
            F.col("root").alias("node"), F.least("node", "least").alias("root")
        ).distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node")
        links = smaller.select(F.col("root").alias("node"), F.col("least").alias("root")).union(
            least.select("node", F.col("least").alias("root"))
        )
        state = written(links.where("node <> root").distinct(), "components")
    return state.union(state.select("root", "root").distinct())


def _mark(state: DataFrame) -> tuple[int, int | None]:
    row = state.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
    return row[0], row[1]
