"""Running totals over a random order, computed in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plenary.llm.storage import written

#: Rows that one ordered bin holds on average.
BIN_ROWS = 1 << 14


def with_total_before(rows: DataFrame, group: str, key: str, value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same group that
    come earlier in the order of ``key``, a 64-bit hash.

    The hash is evenly spread, so cutting its range into equal bins gives bins
    of about equal size even in a group with most of the rows. Each bin is
    ordered on its own and starts from the total of the bins before it, a
    small table. Null is a group like any other.
    """
    bits = (rows.count() // BIN_ROWS).bit_length()
    bin_of = F.shiftright(F.col(key), 64 - bits) if bits else F.lit(0).cast("long")
    binned = rows.withColumn("_bin", bin_of)
    earlier = Window.partitionBy(group).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = written(
        binned.groupBy(group, "_bin").agg(F.sum(value).alias("_sum"))
        .select(
            F.col(group).alias("_group"), F.col("_bin").alias("_at"),
            F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"),
        ),
        "ordering",
    )
    inside = Window.partitionBy(group, "_bin").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    return (
        binned.withColumn(name, F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_bin") == F.col("_at")))
        .withColumn(name, (F.col(name) + F.col("_start")).cast("long"))
        .drop("_bin", "_group", "_at", "_start")
    )
