"""Expectations checked on silver tables after conforming.

One summary row per table: rows, rows with a null key part, rows whose key
repeats (must be 0) and, for tables that reference members, rows pointing at
a member missing from the member table. Each count is a one-row aggregate;
orphans are found with an anti-join. A repeated key fails the action that
evaluates the summary; orphans only warn.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plenary import entities as E

log = logging.getLogger(__name__)

MEMBER_CHILDREN = ("silver_caucus_members", "silver_attendance", "silver_votes", "silver_expenses")


def _summary(name: str, df: DataFrame, key: tuple[str, ...], members: DataFrame | None) -> DataFrame:
    """One row for one table, from a single pass over its per-key counts."""
    null_key = F.lit(False)
    for k in key:
        null_key = null_key | F.col(k).isNull()
    per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("__n"))
    if members is not None:
        known = members.select("id_deputado").distinct().withColumn("__known", F.lit(True))
        per_key = per_key.join(known, on="id_deputado", how="left")
        orphans = F.sum(
            F.when(F.col("id_deputado").isNotNull() & F.col("__known").isNull(), F.col("__n")).otherwise(0)
        )
    else:
        orphans = F.lit(None)
    repeated = F.coalesce(F.sum(F.when(F.col("__n") > 1, F.col("__n"))), F.lit(0))
    summary = per_key.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("linhas"),
        F.coalesce(F.sum(F.when(null_key, F.col("__n"))), F.lit(0)).cast("bigint").alias("chave_nula"),
        repeated.cast("bigint").alias("__rep"),
        orphans.cast("bigint").alias("orfaos"),
    )
    return summary.select(
        F.lit(name).alias("tabela"),
        "linhas",
        "chave_nula",
        F.when(F.col("__rep") > 0, F.raise_error(F.lit(f"repeated key in {name}")))
        .otherwise(F.col("__rep"))
        .cast("bigint")
        .alias("chave_repetida"),
        "orfaos",
    )


def silver_expectations(silver: Mapping[str, DataFrame]) -> DataFrame:
    """Summary of every silver table present in ``silver`` (keyed by silver name)."""
    members = silver.get(E.MEMBERS.silver)
    parts = [
        _summary(spec.silver, silver[spec.silver], spec.key, members if spec.silver in MEMBER_CHILDREN else None)
        for spec in E.ALL
        if spec.silver in silver
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def enforce(summary: DataFrame) -> list[dict]:
    """Evaluate a summary (one row per table), warn on orphans, return the rows.

    A repeated key raises while the summary is evaluated.
    """
    rows = [r.asDict() for r in summary.collect()]
    for r in rows:
        if r.get("orfaos"):
            log.warning("%s: %d rows reference unknown members", r["tabela"], r["orfaos"])
    return rows
