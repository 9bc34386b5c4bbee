"""Read landed entity tables (one Parquet dataset per entity) from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plenary import entities as E


def landed_path(landed_dir: str, name: str) -> str:
    return f"{landed_dir.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, landed_dir: str, name: str) -> DataFrame:
    """One landed entity as written by the collector, lineage included."""
    return spark.read.parquet(landed_path(landed_dir, name))


def read_all_landed(spark: SparkSession, landed_dir: str) -> dict[str, DataFrame]:
    return {spec.name: read_landed(spark, landed_dir, spec.name) for spec in E.ALL}
