"""Layer rebuilds: silver from landed bronze, gold from written silver, and the whole refresh.

Every table is rewritten in full with overwrite semantics, so a rerun after
a stop at any point produces the same tables. Silver is written before gold
and gold reads the written silver back: the written layer is the restart
point, and gold never recomputes deduplication.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from plenary import entities as E
from plenary.plans import gold as G
from plenary.plans.quality import enforce, silver_expectations
from plenary.plans.silver import conform
from plenary.sources.sinks import write_parquet

log = logging.getLogger(__name__)

GOLD_TABLES = (
    "dim_member", "dim_party", "dim_caucus", "dim_body", "dim_event",
    "fact_vote", "fact_attendance", "fact_expense",
    "caucus_atlas", "caucus_diversity", "top_members_by_caucuses", "attendance_rate",
    "weekly_event_density", "upcoming_events", "party_cohesion", "caucus_cohesion",
    "supplier_ranking", "monthly_party_spend", "expense_outliers", "top_expenses_by_category",
    "inquiry_audit", "engagement_score", "vote_absenteeism",
)

BronzeReader = Callable[[str], DataFrame]

# Independent table writes submitted at once; each is its own Spark job, so
# small tables no longer leave the cluster idle while the next one plans.
CONCURRENT_WRITES = 4


def write_all(builders: Mapping[str, Callable[[], object]], workers: int = CONCURRENT_WRITES) -> dict:
    """Run independent write callables concurrently; results keyed like ``builders``."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = {name: pool.submit(fn) for name, fn in builders.items()}
        return {name: f.result() for name, f in futures.items()}


def build_silver(spark: SparkSession, read_bronze: BronzeReader, silver_root: str) -> DataFrame:
    """Conform and write every entity; a missing or failing entity is reported and skipped.

    Returns ``entidade, linhas_bronze, linhas_silver, ok``. Bronze and silver
    counts are observed during the single write of each table.
    """
    def load(spec: E.EntitySpec):
        try:
            bronze = read_bronze(spec.name)
            seen = Observation()
            silver = conform(bronze.observe(seen, F.count(F.lit(1)).alias("n")), spec)
            n_silver = write_parquet(silver, f"{silver_root}/{spec.silver}")
            return (spec.name, int(seen.get.get("n", 0)), n_silver, True)
        except Exception as err:  # a missing or failing entity is reported and skipped
            log.warning("entity %s skipped: %s", spec.name, str(err).splitlines()[0])
            return (spec.name, None, None, False)

    done = write_all({spec.name: (lambda spec=spec: load(spec)) for spec in E.ALL})
    rows = [done[spec.name] for spec in E.ALL]
    return spark.createDataFrame(
        rows, "entidade string, linhas_bronze bigint, linhas_silver bigint, ok boolean"
    )


def read_silver(spark: SparkSession, silver_root: str) -> dict[str, DataFrame]:
    """The written silver tables, keyed by silver name; absent ones are typed empty tables."""
    out = {}
    for spec in E.ALL:
        path = f"{silver_root}/{spec.silver}"
        try:
            out[spec.silver] = spark.read.schema(spec.silver_schema).parquet(path)
        except AnalysisException:
            out[spec.silver] = spark.createDataFrame([], spec.silver_schema)
    return out


def gold_tables(silver: Mapping[str, DataFrame], as_of: datetime) -> dict[str, Callable[[], DataFrame]]:
    """The 23 gold tables as deferred builders over silver (the atlas is resolved by the caller)."""
    m, p, c = silver["silver_members"], silver["silver_parties"], silver["silver_caucuses"]
    cm, b, ev = silver["silver_caucus_members"], silver["silver_bodies"], silver["silver_events"]
    at, bl = silver["silver_attendance"], silver["silver_ballots"]
    vt, ex = silver["silver_votes"], silver["silver_expenses"]
    return {
        "dim_member": lambda: G.dim_member(m),
        "dim_party": lambda: G.dim_party(p),
        "dim_caucus": lambda: G.dim_caucus(c),
        "dim_body": lambda: G.dim_body(b),
        "dim_event": lambda: G.dim_event(ev),
        "fact_vote": lambda: G.fact_vote(vt),
        "fact_attendance": lambda: G.fact_attendance(at),
        "fact_expense": lambda: G.fact_expense(ex),
        "caucus_atlas": lambda: G.caucus_atlas(cm, m, c),
        "attendance_rate": lambda: G.attendance_rate(at, ev, m),
        "weekly_event_density": lambda: G.weekly_event_density(ev),
        "upcoming_events": lambda: G.upcoming_events(ev, as_of),
        "party_cohesion": lambda: G.party_cohesion(vt),
        "caucus_cohesion": lambda: G.caucus_cohesion(vt, cm, c),
        "supplier_ranking": lambda: G.supplier_ranking(ex),
        "monthly_party_spend": lambda: G.monthly_party_spend(ex, m),
        "expense_outliers": lambda: G.expense_outliers(ex, m),
        "top_expenses_by_category": lambda: G.top_expenses_by_category(ex, m),
        "inquiry_audit": lambda: G.inquiry_audit(b),
        "engagement_score": lambda: G.engagement_score(m, at, vt),
        "vote_absenteeism": lambda: G.vote_absenteeism(m, bl, vt),
    }


def build_gold(spark: SparkSession, silver: Mapping[str, DataFrame], gold_root: str,
               as_of: datetime | None = None, only: Collection[str] = GOLD_TABLES) -> DataFrame:
    """Write the gold tables that ``only`` names under ``gold_root`` and report ``tabela, linhas``.

    The atlas is written first and read back for the two tables built on it.
    """
    as_of = as_of or datetime.now(timezone.utc)
    builders = gold_tables(silver, as_of)
    counts: dict[str, int] = {}
    build_atlas = builders.pop("caucus_atlas")
    if "caucus_atlas" in only:
        counts["caucus_atlas"] = write_parquet(build_atlas(), f"{gold_root}/caucus_atlas")
    builders["caucus_diversity"] = lambda: G.caucus_diversity(spark.read.parquet(f"{gold_root}/caucus_atlas"))
    builders["top_members_by_caucuses"] = lambda: G.top_members_by_caucuses(spark.read.parquet(f"{gold_root}/caucus_atlas"))
    counts.update(
        write_all(
            {name: (lambda name=name, build=build: write_parquet(build(), f"{gold_root}/{name}"))
             for name, build in builders.items() if name in only}
        )
    )
    return spark.createDataFrame(
        [(name, counts[name]) for name in GOLD_TABLES if name in counts], "tabela string, linhas bigint"
    )


def run_refresh(
    spark: SparkSession,
    read_bronze: BronzeReader,
    out_root: str,
    collect: Callable[[], None] | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Optionally collect bronze, then rebuild silver and gold and verify written counts.

    ``collect`` lands fresh bronze when given; without it the landed bronze
    is the starting point. Returns ``camada, tabela, linhas`` with the counts
    read back from the written tables; a table whose read-back count differs
    from what was written fails the run. A landed entity that cannot be
    conformed fails it before any gold table is touched; an entity that was
    never landed is only reported.
    """
    if collect is not None:
        collect()
    bronze_counts = []
    for spec in E.ALL:
        try:
            bronze_counts.append(("bronze", spec.name, read_bronze(spec.name).count()))
        except AnalysisException:
            log.warning("no landed bronze for %s", spec.name)
    silver_root, gold_root = f"{out_root}/silver", f"{out_root}/gold"
    silver_report = build_silver(spark, read_bronze, silver_root).collect()
    landed = {name for _, name, _ in bronze_counts}
    if failed := [r.entidade for r in silver_report if not r.ok and r.entidade in landed]:
        raise RuntimeError(f"gold left as it was: no silver for landed {', '.join(failed)}")
    silver = read_silver(spark, silver_root)
    enforce(silver_expectations(silver))
    gold_report = build_gold(spark, silver, gold_root, as_of).collect()
    written = [("silver", E.BY_NAME[r.entidade].silver, r.linhas_silver) for r in silver_report if r.ok]
    written += [("gold", r.tabela, r.linhas) for r in gold_report]
    checked = list(bronze_counts)
    for layer, table, n in written:
        root = silver_root if layer == "silver" else gold_root
        back = spark.read.parquet(f"{root}/{table}").count()
        if back != n:
            raise RuntimeError(f"{layer}.{table}: wrote {n} rows, read back {back}")
        checked.append((layer, table, back))
    return spark.createDataFrame(checked, "camada string, tabela string, linhas bigint")
