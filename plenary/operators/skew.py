"""Inner equi-joins that stay balanced when one key is hot.

A many-to-many join on a key that holds a large share of the rows (a member
with many votes who sits in most caucuses) would otherwise send that key's
whole cross product through one task. Here such a key gets a grid of cells:
its left rows are spread over the rows of the grid and copied to every
column, its right rows are spread over the columns and copied to every row.
Every output row is still produced exactly once, in the cell where its two
sides meet. Only hot keys pay the copies, and the grid grows with the key's
row counts, so no cell joins more than about ``rows_per_bucket`` rows of one
key with as many of the other side.

When the joined rows are only counted per group, the whole join gets one grid
instead: see ``together`` of ``salted_inner_join``.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil, sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_BUCKET = 2000
#: Joined rows that one task groups, on average.
ROWS_PER_TASK = 2_000_000
#: The column that tells in which task a row of a join by groups came out.
TASK = "__task"


def hot_keys(df: DataFrame, key: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """``key, __k``: keys holding more than ``rows_per_bucket`` rows, with their bucket count.

    One row per hot key only, so at most rows(df) / rows_per_bucket rows.
    """
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("__n"))
        .filter(F.col("__n") > rows_per_bucket)
        .select(key, F.ceil(F.col("__n") / F.lit(rows_per_bucket)).cast("int").alias("__k"))
    )


def on_grid(df: DataFrame, grid: DataFrame, key: str, own: str, other: str, spread: Sequence[str]) -> DataFrame:
    """``df`` with its cells: a hash of ``spread`` picks the index ``own``, and each row is copied to all of ``other``."""
    size = {c: F.coalesce(F.col(f"{c}_n"), F.lit(1)) for c in (own, other)}
    return (
        df.join(grid, on=key, how="left")
        .withColumn(own, F.pmod(F.xxhash64(*spread), size[own]).cast("int"))
        .withColumn(other, F.explode(F.sequence(F.lit(0), size[other] - 1)))
        .drop(f"{own}_n", f"{other}_n")
    )


def task_grid(left: DataFrame, right: DataFrame, key: str, rows_per_task: int = ROWS_PER_TASK) -> tuple[int, int]:
    """Rows and columns of a grid of tasks for ``left.join(right, key)``.

    It has a cell for every ``rows_per_task`` joined rows. Left rows are copied
    to every column and right rows to every row, so the larger side gets fewer copies.
    """
    counts = left.groupBy(key).agg(F.count("*").alias("l")).join(right.groupBy(key).agg(F.count("*").alias("r")), key)
    n = counts.agg(F.sum(F.col("l").cast("double") * F.col("r")).alias("joined"), F.sum("l").alias("l"), F.sum("r").alias("r")).first()
    if not n.joined:
        return 1, 1
    cells = ceil(n.joined / rows_per_task)
    columns = min(cells, max(1, round(sqrt(cells * n.r / n.l))))
    return ceil(cells / columns), columns


def salted_inner_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    spread: Sequence[str],
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    together: Sequence[str] = (),
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """``left.join(right, key)`` with hot keys of either side split over a grid.

    ``spread`` names right-side columns whose hash assigns a bucket; left rows
    are spread by all their columns. Rows with a null key never match, as in
    any equi-join.

    With ``together``, left rows are spread by those columns, over one grid for
    all keys. Joined rows that agree in ``together`` and ``spread`` then come
    out in one task, which the added column ``TASK`` names: grouping by it and
    them moves no joined row, and a task groups about ``rows_per_task`` rows
    however many there are.
    """
    left = left.filter(F.col(key).isNotNull())
    right = right.filter(F.col(key).isNotNull())
    if together:
        rows, columns = task_grid(left, right, key, rows_per_task)

        def dealt(df: DataFrame, own: Sequence[str], n: int, step: int, other: int, other_step: int) -> DataFrame:
            first = F.pmod(F.xxhash64(*own), F.lit(n)).cast("int") * step
            copies = F.explode(F.sequence(F.lit(0), F.lit(other - 1)))
            return df.withColumn("__copy", copies).withColumn(TASK, first + F.col("__copy") * other_step).drop("__copy").repartitionById(rows * columns, TASK)

        return dealt(left, together, rows, columns, columns, 1).join(dealt(right, spread, columns, 1, rows, columns), on=[key, TASK])
    grid = hot_keys(left, key, rows_per_bucket).withColumnRenamed("__k", "__l_n").join(
        hot_keys(right, key, rows_per_bucket).withColumnRenamed("__k", "__r_n"), on=key, how="full"
    )
    lft = on_grid(left, grid, key, "__l", "__r", left.columns)
    rgt = on_grid(right, grid, key, "__r", "__l", spread)
    return lft.join(rgt, on=[key, "__l", "__r"], how="inner").drop("__l", "__r")
