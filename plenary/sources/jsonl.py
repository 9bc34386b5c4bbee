"""JSON Lines landing files: scan with a declared schema, scan a landing folder, load bronze.

``jsonl_scan`` keeps malformed lines (as ``_corrupt_record``) and numbers
lines in dataset order. Spark reads a file split as one contiguous run of
rows in line order, so a row's position is the number of lines in all
earlier splits (ordered by file path and byte offset) plus its offset inside
its split. Split sizes come from a small per-split aggregate whose running
total runs over one row per split, never over the data. The scan is planned
twice (aggregate and rows) with the same file splits, so the row ids of both
plans agree; a rescan of changed files would not, so the landing folder must
not change while a scan runs.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from plenary.operators.lineage import batch_lineage
from plenary.sources.sinks import table_overwrite

log = logging.getLogger(__name__)

CORRUPT = "_corrupt_record"


def jsonl_scan(
    spark: SparkSession, path: str, schema: StructType | None, with_seq: bool = True
) -> DataFrame:
    """Rows of the JSON Lines at ``path``: ``_seq``, ``_corrupt_record``, then the declared fields.

    Blank lines are skipped. A malformed line yields a row whose fields are
    null and whose ``_corrupt_record`` holds the raw line. Without a schema
    the fields are inferred (an extra pass over the data). ``with_seq=False``
    leaves out the line number and with it the per-split pass.
    """
    reader = spark.read.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
    if schema is not None:
        fields = [f for f in schema.fields if f.name != CORRUPT]
        reader = reader.schema(StructType(fields + [StructField(CORRUPT, StringType())]))
    raw = reader.json(path)
    if CORRUPT not in raw.columns:
        raw = raw.withColumn(CORRUPT, F.lit(None).cast("string"))
    declared = [c for c in raw.columns if c != CORRUPT]
    if not declared:
        # No line parsed as an object: every non-blank line is a corrupt record.
        raw = spark.read.text(path).filter(F.trim("value") != "").select(F.col("value").alias(CORRUPT))
    if not with_seq:
        return raw.select(F.col(CORRUPT), *[F.col(f"`{c}`") for c in declared])
    located = raw.select(
        "*",
        F.col("_metadata.file_path").alias("__file"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__row"),
    )
    splits = located.groupBy("__file", "__block").agg(
        F.count(F.lit(1)).alias("__lines"), F.min("__row").alias("__first")
    )
    in_order = Window.orderBy("__file", "__block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "__file", "__block", "__first",
        F.coalesce(F.sum("__lines").over(in_order), F.lit(0)).alias("__before"),
    )
    # One row per file split, so it is broadcast and the lines stay where they are read.
    return located.join(F.broadcast(offsets), on=["__file", "__block"]).select(
        (F.col("__before") + F.col("__row") - F.col("__first")).cast("bigint").alias("_seq"),
        F.col(CORRUPT),
        *[F.col(f"`{c}`") for c in declared],
    )


def list_entries(spark: SparkSession, folder: str) -> list[tuple[str, str, int]]:
    """(name, full path, bytes) of the entries directly in ``folder``.

    A plain file reports its length; a folder (a dataset written by the JSON
    Lines sink) reports the total length of its data files, ignoring Spark's
    marker and checksum files.
    """
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    out = []
    for st in fs.listStatus(path):
        p = st.getPath()
        if st.isFile():
            out.append((p.getName(), p.toString(), int(st.getLen())))
        elif st.isDirectory():
            size = sum(
                int(f.getLen()) for f in fs.listStatus(p)
                if f.isFile() and not f.getPath().getName().startswith(("_", "."))
            )
            out.append((p.getName(), p.toString(), size))
    return sorted(out)


def landing_files(spark: SparkSession, folder: str) -> list[tuple[str, str]]:
    """(entity, path) of every non-empty ``*.jsonl`` file or dataset folder in ``folder``."""
    return [
        (name[: -len(".jsonl")], full)
        for name, full, length in list_entries(spark, folder)
        if name.endswith(".jsonl") and length > 0
    ]


def landing_scan(
    spark: SparkSession, folder: str, schema_for: Callable[[str], StructType | None]
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Every non-empty ``*.jsonl`` file (or dataset folder) of ``folder`` as a table named after it.

    Returns the tables and a report ``entity, rows, ok``: rows are the
    non-blank lines read, ok is false when no line parses as a JSON object.
    A file that cannot be read is reported and the others still load.
    """
    tables: dict[str, DataFrame] = {}
    report = []
    for entity, full in landing_files(spark, folder):
        try:
            df = jsonl_scan(spark, full, schema_for(entity))
            fields = [c for c in df.columns if c not in ("_seq", CORRUPT)]
            parsed = F.col(CORRUPT).isNull()
            # Counting the parsed fields (not only the raw-line column) keeps the
            # JSON parser in the plan, which Spark requires for raw-line queries.
            good = (
                F.count(F.when(parsed, F.to_json(F.struct(*[F.col(f"`{c}`") for c in fields]))))
                if fields
                else F.count_if(parsed)
            )
            stats = df.agg(F.count(F.lit(1)).alias("rows"), good.alias("good")).first()
            tables[entity] = df
            report.append((entity, int(stats["rows"]), int(stats["good"]) > 0))
        except Exception as err:  # one unreadable file must not stop the others
            log.warning("landing file %s unreadable: %s", entity, str(err).splitlines()[0])
            report.append((entity, 0, False))
    return tables, spark.createDataFrame(report, "entity string, rows bigint, ok boolean")


def ingest_bronze(
    spark: SparkSession,
    folder: str,
    schema_for: Callable[[str], StructType | None],
    clock: datetime,
    bronze_root: str,
    layer: str = "bronze",
) -> DataFrame:
    """Load each landed entity file into bronze table ``layer.<entity>`` with batch lineage.

    Malformed lines stay as corrupt rows. Each table is replaced (rows and
    schema) and its files live under ``bronze_root``. Returns
    ``endpoint, linhas`` with the lines loaded per entity; a file that fails
    to load is reported with null ``linhas`` and the others still load.
    """
    rows = []
    for entity, full in landing_files(spark, folder):
        try:
            # One pass per file: read, stamp and write, counting lines as they are written.
            df = jsonl_scan(spark, full, schema_for(entity), with_seq=False)
            stamped = batch_lineage(df, entity, clock)
            n = table_overwrite(spark, stamped, layer, entity, path=f"{bronze_root}/{entity}")
            rows.append((entity, n))
        except Exception as err:  # one failing file must not stop the others
            log.warning("bronze load of %s failed: %s", entity, str(err).splitlines()[0])
            rows.append((entity, None))
    return spark.createDataFrame(rows, "endpoint string, linhas bigint")
