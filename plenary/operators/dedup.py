"""Keep the most recent row per key.

Implemented as an aggregation, not a window: each key keeps
``max(struct(order, rest))``. The aggregation combines map-side, so a key
repeated millions of times (the hot-key case) is reduced inside every input
partition before the shuffle, and no task ever sorts a whole key group. Ties
on the order value are broken by the remaining columns, which makes the
survivor deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plenary.functions.temporal import parse_instant


def ingest_order() -> Column:
    """The instant a landed record was written, from its lineage."""
    return parse_instant(F.col("_audit.ingest_ts"))


def dedup_keep_last(
    df: DataFrame, key: Sequence[str], order: Column | None = None
) -> DataFrame:
    """One row per ``key`` (nulls equal), the one with the greatest ``order``.

    ``order`` defaults to the lineage ingest time. If a key column is
    missing the table is returned unchanged. Idempotent.
    """
    if not key or any(k not in df.columns for k in key):
        return df
    if order is None:
        if "_audit" not in df.columns:
            return df.dropDuplicates(list(key))
        order = ingest_order()
    rest = [c for c in df.columns if c not in key]
    if not rest:
        return df.select(*key).distinct()
    q = {c: "`" + c.replace("`", "``") + "`" for c in df.columns}
    packed = F.struct(order.alias("__order"), F.expr("struct(" + ", ".join(q[c] for c in rest) + ")").alias("__rest"))
    best = df.groupBy(*key).agg(F.max(packed).alias("__best"))
    return best.selectExpr(*[q[c] if c in key else f"__best.__rest.{q[c]} AS {q[c]}" for c in df.columns])
