"""The daily run: new records into silver, gold where its sources changed, and a feed of changed silver rows.

Silver tables grow by appended batches (see ``batches``), so the cost of the
silver step follows the new records. The feed tells which silver tables
changed; only gold tables that read one of those are written again, and the
public calendar, whose content also moves with the date.

Every step is keyed by the batch's name and replaces what a stopped run of
the same batch left behind, so running it again gives the same tables.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenary import entities as E
from plenary.plans import batches, refresh
from plenary.sources.sinks import write_parquet

ATLAS = {"silver_members", "silver_caucuses", "silver_caucus_members"}
#: The silver tables that each gold table is computed from.
GOLD_SOURCES = {
    "dim_member": {"silver_members"},
    "dim_party": {"silver_parties"},
    "dim_caucus": {"silver_caucuses"},
    "dim_body": {"silver_bodies"},
    "dim_event": {"silver_events"},
    "fact_vote": {"silver_votes"},
    "fact_attendance": {"silver_attendance"},
    "fact_expense": {"silver_expenses"},
    "caucus_atlas": ATLAS,
    "caucus_diversity": ATLAS,
    "top_members_by_caucuses": ATLAS,
    "attendance_rate": {"silver_attendance", "silver_events", "silver_members"},
    "weekly_event_density": {"silver_events"},
    "upcoming_events": {"silver_events"},
    "party_cohesion": {"silver_votes"},
    "caucus_cohesion": {"silver_votes", "silver_caucus_members", "silver_caucuses"},
    "supplier_ranking": {"silver_expenses"},
    "monthly_party_spend": {"silver_expenses", "silver_members"},
    "expense_outliers": {"silver_expenses", "silver_members"},
    "top_expenses_by_category": {"silver_expenses", "silver_members"},
    "inquiry_audit": {"silver_bodies"},
    "engagement_score": {"silver_members", "silver_attendance", "silver_votes"},
    "vote_absenteeism": {"silver_members", "silver_ballots", "silver_votes"},
}
DATED = {"upcoming_events"}


def change_feed(changed: Mapping[str, DataFrame]) -> DataFrame:
    """``tabela, chave_1, chave_2, acao, colunas`` of the new and updated rows, from the changes of each silver table."""
    def rows(spec: E.EntitySpec) -> DataFrame:
        first, second = (*(F.col(k).cast("string") for k in spec.key), F.lit(None).cast("string"))[:2]
        return changed[spec.silver].filter(F.col("acao") != "unchanged").select(
            F.lit(spec.silver).alias("tabela"), first.alias("chave_1"), second.alias("chave_2"), "acao", "colunas"
        )

    return reduce(DataFrame.unionByName, (rows(spec) for spec in E.ALL if spec.silver in changed))


def read_silver(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The current silver tables under ``root``, by name."""
    return {spec.silver: batches.current(spark, spec, f"{root}/silver/{spec.silver}") for spec in E.ALL}


def refresh_with(
    spark: SparkSession, landed: Mapping[str, DataFrame], root: str, name: str, as_of: datetime | None = None
) -> DataFrame:
    """Bring the layers under ``root`` up to date with newly landed records, by entity; returns the change feed.

    ``name`` names this batch. Its feed is written to ``root/changes/<name>``,
    and the rows written per gold table to ``root/built/<name>`` at the end.
    Gold also catches up on earlier batches that stopped before that. The
    first batch builds every gold table.
    """
    specs = [spec for spec in E.ALL if spec.name in landed]
    changed = refresh.write_all({
        spec.silver: (lambda spec=spec: batches.merge_batch(spark, landed[spec.name], spec, f"{root}/silver/{spec.silver}", name))
        for spec in specs
    })
    write_parquet(change_feed(changed), f"{root}/changes/{name}")
    built = set(batches.batch_names(spark, f"{root}/built")) - {name}
    open_feeds = [f"{root}/changes/{n}" for n in batches.batch_names(spark, f"{root}/changes") if n not in built]
    moved = {r.tabela for r in spark.read.parquet(*open_feeds).select("tabela").distinct().collect()}
    stale = [table for table, sources in GOLD_SOURCES.items() if not built or table in DATED or sources & moved]
    silver = read_silver(spark, root)
    # A silver table is read by several gold tables, so the newest rows of several batches are picked once.
    merged = [spec.silver for spec in E.ALL if len(batches.batch_names(spark, f"{root}/silver/{spec.silver}")) > 1]
    for table in merged:
        silver[table].persist(StorageLevel.DISK_ONLY)
    try:
        report = refresh.build_gold(spark, silver, f"{root}/gold", as_of, stale)
    finally:
        for table in merged:
            silver[table].unpersist()
    write_parquet(report, f"{root}/built/{name}")
    return spark.read.parquet(f"{root}/changes/{name}")
