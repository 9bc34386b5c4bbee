"""Keep silver expenses current from a stream of landed expense files.

The stream keeps no state: each micro-batch is conformed and appended to a
table that is read as the latest row per key (see ``plans.batches``). So
arrival order doesn't matter, a late record with an older ingest time never
replaces a newer one, and a micro-batch that is replayed after a stop changes
nothing. Progress lives in the checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from plenary import entities as E
from plenary.plans.batches import append_batch, silver_batch


def start_expense_stream(
    spark: SparkSession,
    landing_dir: str,
    table_root: str,
    checkpoint: str,
    file_glob: str = "deputado_despesas*",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream from ``landing_dir`` into the table under ``table_root``.

    ``file_glob`` names landed files or folders of part files in
    ``landing_dir``. ``plans.batches.current`` reads the table.
    """
    reader = spark.readStream.schema(E.EXPENSES.bronze_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))

    def append(landed: DataFrame, batch_id: int) -> None:
        # A name of its own, because a new checkpoint counts from zero again.
        append_batch(silver_batch(landed, E.EXPENSES), table_root, f"{batch_id}-{uuid.uuid4().hex[:12]}")

    writer = (
        reader.parquet(f"{landing_dir}/{file_glob}")
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(append)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
