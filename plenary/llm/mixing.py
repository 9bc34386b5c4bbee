"""Mix sources to target weights by cutting each at an exact word budget.

Every document gets a random but repeatable place in its source. The source
is taken from the start of that order until its budget of words is spent,
going round again where the budget exceeds the source, three times at most.

A text without words has size 0 and takes nothing. Documents without a
source form a source of their own. Rows that repeat an id are mixed one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plenary.llm.ordering import with_total_before
from plenary.llm.storage import written
from plenary.llm.text import word_count

WEIGHTS = (1, 2, 3)
MOST_EPOCHS = 3


def place(*parts: Column) -> Column:
    """A document's random place in its source, the same on every run."""
    return F.xxhash64(F.lit("place in the mix"), *parts)


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """Add ``target`` to a table of one row per ``source`` with its ``source_size``.

    Sources weigh ``weights`` in turn, ordered by code point with null last,
    and share the sum of all sizes by weight. A source stops at
    ``most_epochs`` times its size and the others share the excess. The shares
    then follow one price per weight: with sources ordered by the price at
    which they are full, it is the highest that any suffix of them could pay.
    """
    size, weight = F.col("source_size"), F.col("weight")
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_price = Window.orderBy(F.col("full") / weight, F.col("source").asc_nulls_last())
    earlier, all_rows = by_price.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum(size).over(all_rows) - F.coalesce(F.sum("full").over(earlier), F.lit(0))
    heavier = F.sum(weight).over(all_rows) - F.coalesce(F.sum(weight).over(earlier), F.lit(0))
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    return (
        sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn - 1))
        .withColumn("full", (most_epochs * size).cast("double"))
        .withColumn("price", left / heavier)
        .withColumn("target", F.least("full", F.max("price").over(all_rows) * weight))
        .select("source", "source_size", "target")
    )


def mix(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """Add to rows of ``source``, ``size`` and ``place`` what the mix takes of each.

    ``taken`` counts words and meets the source's ``target`` to the word, so
    it may end inside one document. ``copies`` counts whole documents: that
    one counts if at least half of it is taken.
    """
    totals = written(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "mixing")
    plan = written(targets(totals, weights, most_epochs).withColumnRenamed("source", "_source"), "mixing")
    budget = F.round("target").cast("long")
    epochs = F.coalesce(F.try_divide(budget, F.col("source_size")), F.lit(0)).cast("long")
    rest = F.greatest(F.lit(0), F.least(F.col("size"), budget - F.col("_epochs") * F.col("source_size") - F.col("_before")))
    return (
        with_total_before(sized, "source", "place", "size", "_before")
        .join(plan, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_epochs", epochs)
        .withColumn("_rest", rest)
        .withColumn("taken", (F.col("_epochs") * F.col("size") + F.col("_rest")).cast("long"))
        .withColumn("copies", F.col("_epochs") + ((F.col("_rest") > 0) & (2 * F.col("_rest") >= F.col("size"))).cast("long"))
        .drop("_before", "_source", "_epochs", "_rest")
    )


def mixed_documents(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """The documents of the mix, each as often as the mix takes it, with the columns they came with."""
    rows = docs.select(
        F.struct("*").alias("row"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"),
        place(F.col(doc_id), F.col(text)).alias("place"),
    )
    times = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return mix(rows).select("row", times.alias("_copy")).select("row.*")
