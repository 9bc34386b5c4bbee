"""Writers: JSON Lines and Parquet datasets, catalog tables, and reading them back.

Row counts are taken with ``observe`` while the data is written, so a write
is one pass over its input and never a second job that recomputes the plan.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

COUNT = "rows"


def _write_counted(df: DataFrame, writer) -> int:
    obs = Observation()
    writer(df.observe(obs, F.count(F.lit(1)).alias(COUNT)))
    return int(obs.get.get(COUNT, 0) or 0)


def write_jsonl(df: DataFrame, path: str) -> int:
    """Overwrite ``path`` with one JSON object per row; nulls kept, non-ASCII unescaped."""
    return _write_counted(
        df,
        lambda d: d.write.mode("overwrite").option("ignoreNullFields", "false").json(path),
    )


def write_parquet(df: DataFrame, path: str) -> int:
    """Overwrite ``path`` with ``df`` as Parquet (an empty table keeps its schema)."""
    return _write_counted(df, lambda d: d.write.mode("overwrite").parquet(path))


def jsonl_sink(spark: SparkSession, df: DataFrame, entity: str, path: str) -> DataFrame:
    """Write one entity's JSON Lines dataset and report ``entity, rows``."""
    n = write_jsonl(df, path)
    return spark.createDataFrame([(entity, n)], "entity string, rows bigint")


def parquet_sink(spark: SparkSession, tables: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Write each named table under ``root/<name>`` and report ``tabela, linhas``."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = {name: pool.submit(write_parquet, df, f"{root}/{name}") for name, df in tables.items()}
        counts = [(name, futures[name].result()) for name in tables]
    return spark.createDataFrame(counts, "tabela string, linhas bigint")


def ensure_namespace(spark: SparkSession, layer: str, location: str | None = None) -> None:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{layer}`{where}")


def table_overwrite(
    spark: SparkSession,
    df: DataFrame,
    layer: str,
    name: str,
    path: str | None = None,
    fmt: str = "parquet",
) -> int:
    """Create ``layer`` if needed and replace table ``layer.name`` (rows and schema).

    With ``path`` the table's files live there (an external table on shared
    storage); otherwise in the catalog's warehouse. Returns rows written.
    """
    ensure_namespace(spark, layer)
    ident = f"`{layer}`.`{name}`"

    def write(d: DataFrame) -> None:
        w = d.write.mode("overwrite").format(fmt)
        if path:
            w = w.option("path", path)
        w.saveAsTable(ident)

    return _write_counted(df, write)


def table_scan(spark: SparkSession, layer: str | None = None, name: str | None = None,
               path: str | None = None, fmt: str = "parquet", sql: bool = False) -> DataFrame:
    """A layer table read by catalog name, or its files read by path.

    With ``sql=True`` the read is a SQL statement (``SELECT * FROM layer.name``
    or ``SELECT * FROM parquet.`path```), as a report author would write it.
    """
    if name is not None:
        ident = f"`{layer}`.`{name}`" if layer else f"`{name}`"
        return spark.sql(f"SELECT * FROM {ident}") if sql else spark.table(ident)
    if path is not None:
        if sql:
            return spark.sql(f"SELECT * FROM {fmt}.`{path}`")
        return spark.read.format(fmt).load(path)
    raise ValueError("give a table name or a path")
