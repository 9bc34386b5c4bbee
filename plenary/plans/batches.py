"""Silver tables that grow by appended batches and are read as the latest row per key.

A table is a folder with one Parquet folder per batch. Nothing is rewritten
when a batch arrives: its rows carry the instant they were ingested, and the
reader keeps the newest row of each key. So batches may arrive in any order
or twice, and a late record never replaces a newer one.

Spark marks a finished batch with ``_SUCCESS``, and readers take no other. A
write that stops midway therefore leaves the table as it was, and running it
again under the same name completes it. ``compact`` copies the current rows
into a new table once many batches have piled up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from plenary.entities import EntitySpec
from plenary.operators.dedup import dedup_keep_last
from plenary.plans.silver import conform
from plenary.sources.sinks import write_parquet

INGESTED = "_ingested"
ACTIONS = ("inserted", "updated", "unchanged")


def silver_batch(landed: DataFrame, spec: EntitySpec) -> DataFrame:
    """The silver rows of newly landed records, each with the instant it was ingested."""
    return conform(landed, spec, ingest_as=INGESTED)


def batch_schema(spec: EntitySpec) -> StructType:
    return StructType([*spec.silver_schema.fields]).add(INGESTED, TimestampType())


def append_batch(batch: DataFrame, root: str, name: str) -> int:
    """Write ``batch`` into the table under ``root``; returns its rows. A batch of the same name is replaced."""
    return write_parquet(batch, f"{root}/{name}")


def batch_names(spark: SparkSession, root: str) -> list[str]:
    """Names of the finished batches."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(f.getPath().getParent().getName() for f in found or [])


def read_batches(spark: SparkSession, spec: EntitySpec, root: str, names: list[str]) -> DataFrame:
    """All rows of the named batches, older versions of a key included."""
    schema = batch_schema(spec)
    return spark.read.schema(schema).parquet(*(f"{root}/{n}" for n in names)) if names else spark.createDataFrame([], schema)


def current(spark: SparkSession, spec: EntitySpec, root: str) -> DataFrame:
    """The silver table: the newest row of every key. Empty before the first batch."""
    names = batch_names(spark, root)
    rows = read_batches(spark, spec, root, names)
    if len(names) == 1:  # a batch has one row per key
        return rows.drop(INGESTED)
    return dedup_keep_last(rows, spec.key, order=F.col(INGESTED)).drop(INGESTED)


def compact(spark: SparkSession, spec: EntitySpec, root: str, into: str, name: str = "compacted") -> int:
    """Write the newest row of every key as the first batch of a new table under ``into``; returns its rows."""
    rows = read_batches(spark, spec, root, batch_names(spark, root))
    return append_batch(dedup_keep_last(rows, spec.key, order=F.col(INGESTED)), into, name)


def changes(before: DataFrame, batch: DataFrame, spec: EntitySpec) -> DataFrame:
    """What ``batch`` does to a table that holds the rows ``before``: one row per key of the batch.

    Returns the key columns, ``acao`` and ``colunas``. The action is
    'inserted' for a new key, 'updated' if a column of the current row
    changes (``colunas`` names them) and 'unchanged' otherwise. Nulls are
    equal. Only rows of the batch's keys are shuffled by key.
    """
    key = list(spec.key)
    values = [c for c in spec.silver_schema.names if c not in key]
    keys = batch.select(*(F.col(k).alias(f"_{k}") for k in key)).distinct()
    touched = before.join(keys, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in key], "left_semi")
    # A constant keeps the inner struct valid for tables that consist of their key.
    row = F.struct(INGESTED, F.struct(F.lit(0).alias("_"), *values).alias("row")).alias("version")
    versions = touched.select(*key, F.lit(True).alias("held"), row).unionByName(batch.select(*key, F.lit(False).alias("held"), row))
    pairs = versions.groupBy(*key).agg(
        F.max(F.when(F.col("held"), F.col("version"))).alias("old"), F.max("version").alias("new")
    )
    changed = F.array_compact(F.array(F.lit(None).cast("string"), *(
        F.when(~F.col(f"old.row.{c}").eqNullSafe(F.col(f"new.row.{c}")), F.lit(c)) for c in values
    )))
    inserted = F.col("old").isNull()
    return pairs.withColumn("colunas", F.when(~inserted, changed)).select(
        *key,
        F.when(inserted, "inserted").when(F.size("colunas") > 0, "updated").otherwise("unchanged").alias("acao"),
        "colunas",
    )


def merge_batch(spark: SparkSession, landed: DataFrame, spec: EntitySpec, root: str, name: str) -> DataFrame:
    """Append newly landed records as batch ``name``; returns its ``changes`` to the other batches.

    The changes are read from what was written, so a rerun gives the same.
    """
    append_batch(silver_batch(landed, spec), root, name)
    others = [n for n in batch_names(spark, root) if n != name]
    batch = read_batches(spark, spec, root, [name])
    if not others:  # a batch has one row per key, and all are new
        return batch.select(*spec.key, F.lit("inserted").alias("acao"), F.lit(None).cast("array<string>").alias("colunas"))
    return changes(read_batches(spark, spec, root, others), batch, spec)


def count_actions(changed: DataFrame) -> DataFrame:
    """``acao, linhas``: keys per action, with a row for every action."""
    counts = [F.struct(F.lit(a).alias("acao"), F.count_if(F.col("acao") == a).alias("linhas")) for a in ACTIONS]
    return changed.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))
