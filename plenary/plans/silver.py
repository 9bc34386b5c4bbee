"""Bronze -> silver: one spec-driven conformer for all ten entities.

For every entity: drop corrupt landed lines, lift nested member fields,
rename to snake_case, project the declared silver columns (missing optional
ones become typed nulls), keep the latest ingested row per key, and only
then parse dates and times, so parsing runs once per surviving row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plenary.entities import EntitySpec
from plenary.functions.temporal import date_sql, timestamp_sql
from plenary.operators.columns import lift_struct_fields, rename_columns
from plenary.operators.dedup import dedup_keep_last, ingest_order


def conform(
    bronze: DataFrame, spec: EntitySpec, source_tz: str = "UTC", order: Column | None = None, keep_undeclared: bool = False,
    ingest_as: str | None = None,
) -> DataFrame:
    """Conform one landed entity to its silver table.

    ``order`` decides which record of a key is the latest; by default the
    ingest time. ``keep_undeclared`` keeps top-level fields that the spec
    doesn't name, after the declared columns. Lineage is dropped, except that
    ``ingest_as`` names a last column that keeps what ``order`` gave.
    """
    df = bronze
    if "_corrupt_record" in df.columns:
        df = df.filter(F.col("_corrupt_record").isNull())
    if order is None:
        order = ingest_order() if "_audit" in df.columns else F.lit(None).cast("timestamp")
    df = df.withColumn("__ingest", order)
    df = lift_struct_fields(df, spec.lift)
    df = rename_columns(df, spec.renames)
    temporal = set(spec.timestamps) | set(spec.dates)
    have = set(df.columns)
    raw = []
    for f in spec.silver_schema.fields:
        target = "STRING" if f.name in temporal else f.dataType.simpleString()
        source = _ref(f.name) if f.name in have else "NULL"
        raw.append(f"CAST({source} AS {target}) AS {_ref(f.name)}")
    if keep_undeclared:
        raw += [_ref(c) for c in df.columns if c not in spec.silver_schema.names and not c.startswith("_")]
    df = df.selectExpr(*raw, "__ingest")
    df = dedup_keep_last(df, spec.key, order=F.col("__ingest"))
    df = df.withColumnRenamed("__ingest", ingest_as) if ingest_as else df.drop("__ingest")
    if not temporal:
        return df
    typed = [
        timestamp_sql(c, source_tz) + f" AS {_ref(c)}" if c in spec.timestamps
        else date_sql(c) + f" AS {_ref(c)}" if c in spec.dates
        else _ref(c)
        for c in df.columns
    ]
    return df.selectExpr(*typed)


def _ref(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
