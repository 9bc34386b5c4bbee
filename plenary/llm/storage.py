"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plenary.session import run_folder

BROADCAST_ROWS = 1_000_000


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back: later steps neither repeat its work
    nor depend on the executors that did it, and Spark knows its real size."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a written table of narrow rows for broadcast if it has at most
    ``rows`` rows; a larger one is left to an ordinary shuffled join."""
    return F.broadcast(df) if df.count() <= rows else df
