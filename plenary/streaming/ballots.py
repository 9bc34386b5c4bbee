"""Keep the tally of every roll call current from a stream of landed votes.

The state holds, per ballot, each member's latest vote, so a vote that is
fetched again with another value leaves one count and enters another, and a
repeated or late older record changes nothing. Every micro-batch emits the
tallies of the ballots it touched into a folder of its own; writing a
replayed batch again replaces that folder. The reader takes each ballot's
tally from its latest batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from plenary import entities as E
from plenary.functions.temporal import parse_iso_timestamp
from plenary.functions.votes import NO_VOTES, YES_VOTES
from plenary.operators.dedup import ingest_order

TALLY = "id_votacao string, sim bigint, nao bigint, outros bigint, ultimo_voto_us bigint"
#: Columns that order the records of one member: by ingest time, ties by value as in the silver table.
VERSION = ("ingest", "tipo", "registro", "nome", "partido", "uf")


def _rank(version: list[str | None]) -> tuple:
    """Nulls come before values, and texts stand in the order of their bytes."""
    ingest, *texts = version[: len(VERSION)]
    return int(ingest or 0), *((x is not None, (x or "").encode()) for x in texts)


def update_tally(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take a ballot's new records into its state, and emit its tally."""
    latest = dict(zip(*map(list, state.get))) if state.exists else {}
    for batch in batches:
        for member, *version in batch[["membro", *VERSION, "registrado"]].astype(object).where(batch.notna(), None).itertuples(index=False):
            member = member or ""
            if member not in latest or _rank(version) > _rank(latest[member]):
                latest[member] = version
    state.update((list(latest), list(latest.values())))
    votes = [v[1] for v in latest.values()]
    yes, no = sum(v in YES_VOTES for v in votes), sum(v in NO_VOTES for v in votes)
    dates = [int(v[-1]) for v in latest.values() if v[-1] is not None]
    tally = {"id_votacao": [key[0]], "sim": [yes], "nao": [no], "outros": [len(votes) - yes - no]}
    yield pd.DataFrame(tally | {"ultimo_voto_us": pd.array([max(dates, default=None)], dtype="Int64")})


def start_ballot_tally(
    spark: SparkSession, landing_dir: str, tally_root: str, checkpoint: str,
    file_glob: str = "votacao_votos*", max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Start the stream from the landed vote files in ``landing_dir`` into ``tally_root``."""
    reader = spark.readStream.schema(E.VOTES.bronze_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    member = F.col("deputado_")
    records = reader.parquet(f"{landing_dir}/{file_glob}").select(
        F.col("_parent_id").alias("id_votacao"), member["id"].cast("string").alias("membro"), F.unix_micros(ingest_order()).cast("string").alias("ingest"),
        F.col("tipoVoto").alias("tipo"), F.col("dataRegistroVoto").alias("registro"), member["nome"].alias("nome"),
        member["siglaPartido"].alias("partido"), member["siglaUf"].alias("uf"),
        F.unix_micros(parse_iso_timestamp("dataRegistroVoto")).cast("string").alias("registrado"),
    )
    tallies = records.groupBy("id_votacao").applyInPandasWithState(
        update_tally, TALLY,
        "members array<string>, versions array<array<string>>", "update", GroupStateTimeout.NoTimeout,
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{tally_root}/batch={batch_id}")

    writer = tallies.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_tally(spark: SparkSession, tally_root: str) -> DataFrame:
    """Each ballot's tally from the latest batch that touched it."""
    batches = spark.read.schema(f"{TALLY}, batch bigint").parquet(tally_root)
    latest = batches.groupBy("id_votacao").agg(F.max(F.struct("batch", "sim", "nao", "outros", "ultimo_voto_us")).alias("t"))
    return latest.select("id_votacao", "t.sim", "t.nao", "t.outros", F.timestamp_micros("t.ultimo_voto_us").alias("ultimo_voto"))
