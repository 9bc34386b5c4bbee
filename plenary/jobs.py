"""Runnable jobs: each takes a SparkSession and the folder of landed tables.

Every job reads the landed entities it needs, conforms them to silver and
computes one gold table or report. They are the units scheduled in
production and the units the test suite compares with independent SQL.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenary import entities as E
from plenary.functions.temporal import parse_instant, parse_iso_timestamp
from plenary.operators import columns as C
from plenary.operators.dedup import dedup_keep_last as keep_last
from plenary.operators.lineage import batch_lineage as stamp_batch
from plenary.plans import gold as G
from plenary.plans import batches, collection, incremental, quality, refresh
from plenary.plans import reports as R
from plenary.plans import silver as S
from plenary.plans import suppliers, votes
from plenary.session import run_folder
from plenary.sources import fanout, sinks
from plenary.sources import pages as P
from plenary.sources.landed import read_all_landed, read_landed
from plenary.streaming import ballots as ballot_stream
from plenary.streaming import expenses as expense_stream

# Reference instant for the public calendar of upcoming events.
UPCOMING_AS_OF = datetime(2026, 10, 1, tzinfo=timezone.utc)


class Silver:
    """Lazily conformed silver tables of one landed folder."""

    def __init__(self, spark: SparkSession, landed_dir: str):
        self.spark = spark
        self.landed_dir = landed_dir
        self._cache: dict[str, DataFrame] = {}

    def landed(self, name: str) -> DataFrame:
        return read_landed(self.spark, self.landed_dir, name)

    def table(self, spec: E.EntitySpec) -> DataFrame:
        if spec.silver not in self._cache:
            self._cache[spec.silver] = S.conform(self.landed(spec.name), spec)
        return self._cache[spec.silver]

    @property
    def members(self) -> DataFrame:
        return self.table(E.MEMBERS)

    @property
    def parties(self) -> DataFrame:
        return self.table(E.PARTIES)

    @property
    def caucuses(self) -> DataFrame:
        return self.table(E.CAUCUSES)

    @property
    def caucus_members(self) -> DataFrame:
        return self.table(E.CAUCUS_MEMBERS)

    @property
    def bodies(self) -> DataFrame:
        return self.table(E.BODIES)

    @property
    def events(self) -> DataFrame:
        return self.table(E.EVENTS)

    @property
    def attendance(self) -> DataFrame:
        return self.table(E.ATTENDANCE)

    @property
    def ballots(self) -> DataFrame:
        return self.table(E.BALLOTS)

    @property
    def votes(self) -> DataFrame:
        return self.table(E.VOTES)

    @property
    def expenses(self) -> DataFrame:
        return self.table(E.EXPENSES)

    def atlas(self) -> DataFrame:
        return G.caucus_atlas(self.caucus_members, self.members, self.caucuses)


# --------------------------------------------------------------------- silver


def silver_members(spark: SparkSession, landed_dir: str) -> DataFrame:
    return Silver(spark, landed_dir).members


def silver_parties(spark: SparkSession, landed_dir: str) -> DataFrame:
    return Silver(spark, landed_dir).parties


def silver_caucuses(spark: SparkSession, landed_dir: str) -> DataFrame:
    return Silver(spark, landed_dir).caucuses


def silver_caucus_members(spark: SparkSession, landed_dir: str) -> DataFrame:
    return Silver(spark, landed_dir).caucus_members


def silver_bodies(spark: SparkSession, landed_dir: str) -> DataFrame:
    return Silver(spark, landed_dir).bodies


def silver_events(spark: SparkSession, landed_dir: str) -> DataFrame:
    return Silver(spark, landed_dir).events


def silver_attendance(spark: SparkSession, landed_dir: str) -> DataFrame:
    return Silver(spark, landed_dir).attendance


def silver_ballots(spark: SparkSession, landed_dir: str) -> DataFrame:
    return Silver(spark, landed_dir).ballots


def silver_votes(spark: SparkSession, landed_dir: str) -> DataFrame:
    return Silver(spark, landed_dir).votes


def silver_expenses(spark: SparkSession, landed_dir: str) -> DataFrame:
    return Silver(spark, landed_dir).expenses


# ----------------------------------------------------------------- star schema


def dim_member(spark: SparkSession, landed_dir: str) -> DataFrame:
    return G.dim_member(Silver(spark, landed_dir).members)


def dim_party(spark: SparkSession, landed_dir: str) -> DataFrame:
    return G.dim_party(Silver(spark, landed_dir).parties)


def dim_caucus(spark: SparkSession, landed_dir: str) -> DataFrame:
    return G.dim_caucus(Silver(spark, landed_dir).caucuses)


def dim_body(spark: SparkSession, landed_dir: str) -> DataFrame:
    return G.dim_body(Silver(spark, landed_dir).bodies)


def dim_event(spark: SparkSession, landed_dir: str) -> DataFrame:
    return G.dim_event(Silver(spark, landed_dir).events)


def fact_vote(spark: SparkSession, landed_dir: str) -> DataFrame:
    return G.fact_vote(Silver(spark, landed_dir).votes)


def fact_attendance(spark: SparkSession, landed_dir: str) -> DataFrame:
    return G.fact_attendance(Silver(spark, landed_dir).attendance)


def fact_expense(spark: SparkSession, landed_dir: str) -> DataFrame:
    return G.fact_expense(Silver(spark, landed_dir).expenses)


# ------------------------------------------------------------------ analytics


def caucus_atlas(spark: SparkSession, landed_dir: str) -> DataFrame:
    return Silver(spark, landed_dir).atlas()


def caucus_diversity(spark: SparkSession, landed_dir: str) -> DataFrame:
    return G.caucus_diversity(Silver(spark, landed_dir).atlas())


def caucus_party_state_counts(spark: SparkSession, landed_dir: str) -> DataFrame:
    return G.caucus_party_state_counts(Silver(spark, landed_dir).atlas())


def top_members_by_caucuses(spark: SparkSession, landed_dir: str) -> DataFrame:
    return G.top_members_by_caucuses(Silver(spark, landed_dir).atlas())


def caucus_overlap(spark: SparkSession, landed_dir: str) -> DataFrame:
    return G.caucus_overlap(Silver(spark, landed_dir).caucus_members)


def attendance_rate(spark: SparkSession, landed_dir: str) -> DataFrame:
    s = Silver(spark, landed_dir)
    return G.attendance_rate(s.attendance, s.events, s.members)


def attendance_rate_by_event_type(spark: SparkSession, landed_dir: str) -> DataFrame:
    s = Silver(spark, landed_dir)
    return G.attendance_rate_by_event_type(s.attendance, s.events)


def weekly_event_density(spark: SparkSession, landed_dir: str) -> DataFrame:
    return G.weekly_event_density(Silver(spark, landed_dir).events)


def upcoming_events(spark: SparkSession, landed_dir: str) -> DataFrame:
    return G.upcoming_events(Silver(spark, landed_dir).events, UPCOMING_AS_OF)


def events_per_body(spark: SparkSession, landed_dir: str) -> DataFrame:
    s = Silver(spark, landed_dir)
    return G.events_per_body(s.events, s.bodies)


def ballot_cohesion(spark: SparkSession, landed_dir: str) -> DataFrame:
    return G.ballot_cohesion(Silver(spark, landed_dir).votes)


def party_cohesion(spark: SparkSession, landed_dir: str) -> DataFrame:
    return G.party_cohesion(Silver(spark, landed_dir).votes)


def caucus_cohesion(spark: SparkSession, landed_dir: str) -> DataFrame:
    s = Silver(spark, landed_dir)
    return G.caucus_cohesion(s.votes, s.caucus_members, s.caucuses)


def cohesion_comparison(spark: SparkSession, landed_dir: str) -> DataFrame:
    s = Silver(spark, landed_dir)
    return G.cohesion_comparison(
        G.caucus_cohesion(s.votes, s.caucus_members, s.caucuses), G.party_cohesion(s.votes)
    )


def vote_absenteeism(spark: SparkSession, landed_dir: str) -> DataFrame:
    s = Silver(spark, landed_dir)
    return G.vote_absenteeism(s.members, s.ballots, s.votes)


def supplier_ranking(spark: SparkSession, landed_dir: str) -> DataFrame:
    return G.supplier_ranking(Silver(spark, landed_dir).expenses)


def expense_monthly_outliers(spark: SparkSession, landed_dir: str) -> DataFrame:
    s = Silver(spark, landed_dir)
    return G.expense_monthly_outliers(s.expenses, s.members)


def supplier_concentration(spark: SparkSession, landed_dir: str) -> DataFrame:
    s = Silver(spark, landed_dir)
    return G.supplier_concentration(s.expenses, s.members)


def monthly_party_spend(spark: SparkSession, landed_dir: str) -> DataFrame:
    s = Silver(spark, landed_dir)
    return G.monthly_party_spend(s.expenses, s.members)


def expense_outliers(spark: SparkSession, landed_dir: str) -> DataFrame:
    s = Silver(spark, landed_dir)
    return G.expense_outliers(s.expenses, s.members)


def top_expenses_by_category(spark: SparkSession, landed_dir: str) -> DataFrame:
    s = Silver(spark, landed_dir)
    return G.top_expenses_by_category(s.expenses, s.members)


def inquiry_audit(spark: SparkSession, landed_dir: str) -> DataFrame:
    return G.inquiry_audit(Silver(spark, landed_dir).bodies)


def engagement_score(spark: SparkSession, landed_dir: str) -> DataFrame:
    s = Silver(spark, landed_dir)
    return G.engagement_score(s.members, s.attendance, s.votes)


def member_party_history(spark: SparkSession, landed_dir: str) -> DataFrame:
    return G.member_party_history(read_landed(spark, landed_dir, E.MEMBERS.name))


# -------------------------------------------------------------------- reports


def report_diverse_caucuses(spark: SparkSession, landed_dir: str) -> DataFrame:
    return R.report_diverse_caucuses(caucus_diversity(spark, landed_dir))


def report_top_attendance(spark: SparkSession, landed_dir: str) -> DataFrame:
    return R.report_top_attendance(attendance_rate(spark, landed_dir))


def report_cohesive_caucuses(spark: SparkSession, landed_dir: str) -> DataFrame:
    return R.report_cohesive_caucuses(caucus_cohesion(spark, landed_dir))


def report_top_suppliers(spark: SparkSession, landed_dir: str) -> DataFrame:
    return R.report_top_suppliers(supplier_ranking(spark, landed_dir))


def report_top_outliers(spark: SparkSession, landed_dir: str) -> DataFrame:
    return R.report_top_outliers(expense_outliers(spark, landed_dir))


def report_inquiries(spark: SparkSession, landed_dir: str) -> DataFrame:
    return R.report_inquiries(inquiry_audit(spark, landed_dir))


def report_most_engaged(spark: SparkSession, landed_dir: str) -> DataFrame:
    return R.report_most_engaged(engagement_score(spark, landed_dir))


def report_most_absent(spark: SparkSession, landed_dir: str) -> DataFrame:
    return R.report_most_absent(vote_absenteeism(spark, landed_dir))


def report_table_counts(spark: SparkSession, landed_dir: str) -> DataFrame:
    s = Silver(spark, landed_dir)
    return R.report_table_counts(
        G.dim_member(s.members),
        G.fact_vote(s.votes),
        G.fact_attendance(s.attendance),
        G.fact_expense(s.expenses),
    )


def report_bronze_counts(spark: SparkSession, landed_dir: str) -> DataFrame:
    return R.report_bronze_counts(read_all_landed(spark, landed_dir))


# ----------------------------------------------------------- votes and audits


def member_agreement(spark: SparkSession, landed_dir: str) -> DataFrame:
    return votes.member_agreement(Silver(spark, landed_dir).votes)


def party_dissent(spark: SparkSession, landed_dir: str) -> DataFrame:
    return votes.party_dissent(Silver(spark, landed_dir).votes)


def reconcile_roll_calls(spark: SparkSession, landed_dir: str) -> DataFrame:
    s = Silver(spark, landed_dir)
    return votes.reconcile_roll_calls(s.ballots, s.votes)


def duplicate_claims(spark: SparkSession, landed_dir: str) -> DataFrame:
    return suppliers.duplicate_claims(Silver(spark, landed_dir).expenses)


def dim_supplier(spark: SparkSession, landed_dir: str) -> DataFrame:
    return suppliers.dim_supplier(Silver(spark, landed_dir).expenses)


# ------------------------------------------------------- quality and history


def silver_expectations(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Summary of every silver table, with a warning for each that names unknown members."""
    s = Silver(spark, landed_dir)
    summary = quality.silver_expectations({spec.silver: s.table(spec) for spec in E.ALL})
    return spark.createDataFrame(quality.enforce(summary), summary.schema)


# ----------------------------------------------------------- column operators

# Clock used by the lineage jobs when none is given: a fixed load time, so
# reruns stamp identical values.
LINEAGE_CLOCK = datetime(2027, 1, 10, 3, 4, 5, 678000, tzinfo=timezone.utc)


def lift_struct_fields(spark: SparkSession, landed_dir: str) -> DataFrame:
    return C.lift_struct_fields(read_landed(spark, landed_dir, E.VOTES.name), E.VOTES.lift)


def flatten_structs(spark: SparkSession, landed_dir: str) -> DataFrame:
    return C.flatten_structs(read_landed(spark, landed_dir, E.VOTES.name))


def drop_by_prefix(spark: SparkSession, landed_dir: str) -> DataFrame:
    return C.drop_by_prefix(C.flatten_structs(read_landed(spark, landed_dir, E.VOTES.name)), "_audit")


def rename_columns(spark: SparkSession, landed_dir: str) -> DataFrame:
    mapping = dict(E.MEMBERS.renames)
    mapping["fotoPerfil"] = "foto_perfil"
    return C.rename_columns(read_landed(spark, landed_dir, E.MEMBERS.name), mapping)


def coerce_temporal(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Landed events with their start and end text parsed as UTC timestamps."""
    starts = {name: parse_iso_timestamp(name) for name in ("dataHoraInicio", "dataHoraFim")}
    return read_landed(spark, landed_dir, E.EVENTS.name).withColumns(starts)


def dedup_keep_last(spark: SparkSession, landed_dir: str) -> DataFrame:
    return keep_last(read_landed(spark, landed_dir, E.CAUCUS_MEMBERS.name), ["_parent_id", "id"])


def select_existing(spark: SparkSession, landed_dir: str) -> DataFrame:
    return C.select_existing(read_landed(spark, landed_dir, E.MEMBERS.name), ["id", "nome", "fotoPerfil", "siglaUf", "email"])


def ensure_columns(spark: SparkSession, landed_dir: str) -> DataFrame:
    return C.ensure_columns(
        read_landed(spark, landed_dir, E.BODIES.name),
        [("dataInicio", "string"), ("dataFim", "string"), ("dataInstalacao", "date")],
    )


def batch_lineage(spark: SparkSession, landed_dir: str) -> DataFrame:
    return stamp_batch(read_landed(spark, landed_dir, E.MEMBERS.name), E.MEMBERS.name, LINEAGE_CLOCK)


# ------------------------------------------------------------- fetched pages

PAGES = "landed_pages"


def envelope_records(spark: SparkSession, landed_dir: str) -> DataFrame:
    return P.envelope_records(read_landed(spark, landed_dir, PAGES))


def page_continuation(spark: SparkSession, landed_dir: str) -> DataFrame:
    return P.page_continuation(read_landed(spark, landed_dir, PAGES))


def record_lineage(spark: SparkSession, landed_dir: str) -> DataFrame:
    pages = read_landed(spark, landed_dir, PAGES)
    # These pages list members and caucus members only, whose parents have numeric ids.
    return P.record_lineage(pages, LINEAGE_CLOCK).withColumn("_parent_id", F.col("_parent_id").try_cast("bigint"))


# Parents that one collection run fetches children for, per child endpoint.
RUN_CAPS = {"frente_membros": 30, "deputado_despesas": 20, "evento_deputados": 10, "votacao_votos": 40}


def fanout_parent_keys(spark: SparkSession, landed_dir: str) -> DataFrame:
    return fanout.fanout_parent_keys(read_all_landed(spark, landed_dir), RUN_CAPS)


# Run year of the default request plan.
RUN_YEAR = 2026


def fanout_requests(spark: SparkSession, landed_dir: str) -> DataFrame:
    return fanout.fanout_requests(fanout_parent_keys(spark, landed_dir), RUN_YEAR)


# ------------------------------------------------------------ writing jobs
# Each writes under a new folder of the shared work area of the session.


def land_pages_to_bronze(spark: SparkSession, landed_dir: str) -> DataFrame:
    return P.land_pages(spark, read_landed(spark, landed_dir, PAGES), run_folder(spark, "bronze"), LINEAGE_CLOCK)


def jsonl_sink(spark: SparkSession, landed_dir: str) -> DataFrame:
    target = f"{run_folder(spark, 'jsonl')}/{E.VOTES.name}"
    return sinks.jsonl_sink(spark, read_landed(spark, landed_dir, E.VOTES.name), E.VOTES.name, target)


def parquet_sink(spark: SparkSession, landed_dir: str) -> DataFrame:
    s = Silver(spark, landed_dir)
    return sinks.parquet_sink(spark, {spec.silver: s.table(spec) for spec in E.ALL}, run_folder(spark, "silver"))


def table_overwrite(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Write members as ``silver.expenses``, then replace it (rows and schema) with expenses."""

    s = Silver(spark, landed_dir)
    path = f"{run_folder(spark, 'tables')}/silver/expenses"
    first = sinks.table_overwrite(spark, s.members, "silver", "expenses", path=path)
    second = sinks.table_overwrite(spark, s.expenses, "silver", "expenses", path=path)
    return spark.createDataFrame(
        [(1, "silver.expenses", first), (2, "silver.expenses", second)],
        "ordem int, tabela string, linhas bigint",
    )


def table_scan(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Parties written as ``silver.parties``, read back by name (SQL) and by path (DataFrame API)."""

    path = f"{run_folder(spark, 'tables')}/silver/parties"
    sinks.table_overwrite(spark, Silver(spark, landed_dir).parties, "silver", "parties", path=path)
    by_name = sinks.table_scan(spark, "silver", "parties", sql=True).select(F.lit("name").alias("via"), "*")
    by_path = sinks.table_scan(spark, path=path).select(F.lit("path").alias("via"), "*")
    return by_name.unionByName(by_path)


def build_silver(spark: SparkSession, landed_dir: str) -> DataFrame:
    return refresh.build_silver(spark, lambda name: read_landed(spark, landed_dir, name), run_folder(spark, "silver"))


def build_gold(spark: SparkSession, landed_dir: str) -> DataFrame:
    root = run_folder(spark, "layers")
    refresh.build_silver(spark, lambda name: read_landed(spark, landed_dir, name), f"{root}/silver").collect()
    return refresh.build_gold(spark, refresh.read_silver(spark, f"{root}/silver"), f"{root}/gold", UPCOMING_AS_OF)


def run_refresh(spark: SparkSession, landed_dir: str) -> DataFrame:
    return refresh.run_refresh(
        spark, lambda name: read_landed(spark, landed_dir, name), run_folder(spark, "refresh"),
        as_of=UPCOMING_AS_OF,
    )


def collect_and_refresh(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Recorded API answers to bronze, silver and gold; returns a profile of every silver column."""
    return collection.collect_and_refresh(spark, read_landed(spark, landed_dir, "api_responses"), run_folder(spark, "collection"), UPCOMING_AS_OF)


# Records landed before this instant are in the tables already; the others arrive as the new batch.
BATCH_CUT = datetime(2027, 1, 1, tzinfo=timezone.utc)


def _split_at_cut(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The records landed before the cut, and all others."""
    before = F.coalesce(parse_instant(F.col("_audit.ingest_ts")) < F.lit(BATCH_CUT).cast("timestamp"), F.lit(False))
    return landed.filter(before), landed.filter(~before)


def upsert_silver_snapshot(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Silver expenses of records landed before the cut, then the later batch merged in; keys per action."""
    old, new = _split_at_cut(read_landed(spark, landed_dir, E.EXPENSES.name))
    root = run_folder(spark, "expenses")
    batches.append_batch(batches.silver_batch(old, E.EXPENSES), root, "first")
    return batches.count_actions(batches.merge_batch(spark, new, E.EXPENSES, root, "second"))


def incremental_refresh(spark: SparkSession, landed_dir: str) -> DataFrame:
    """All layers of records landed before the cut, then brought up to date; returns the feed of changed silver rows."""
    parts = {spec.name: _split_at_cut(read_landed(spark, landed_dir, spec.name)) for spec in E.ALL}
    root = run_folder(spark, "incremental")
    incremental.refresh_with(spark, {name: old for name, (old, _) in parts.items()}, root, "first", UPCOMING_AS_OF)
    return incremental.refresh_with(spark, {name: new for name, (_, new) in parts.items()}, root, "second", UPCOMING_AS_OF)


def stream_expense_landing(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Run the expense stream over the landed files until caught up; return the current rows."""

    root = run_folder(spark, "stream")
    query = expense_stream.start_expense_stream(spark, landed_dir, f"{root}/expenses", f"{root}/checkpoint")
    query.awaitTermination()
    return batches.current(spark, E.EXPENSES, f"{root}/expenses")


def stream_ballot_tally(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Run the vote stream over the landed files until caught up; return the tallies."""
    root = run_folder(spark, "stream")
    ballot_stream.start_ballot_tally(spark, landed_dir, f"{root}/tally", f"{root}/checkpoint").awaitTermination()
    return ballot_stream.current_tally(spark, f"{root}/tally")
