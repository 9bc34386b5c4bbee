"""Silver expectations and layer rebuilds."""

import pytest

from plenary import entities as E
from plenary import jobs
from plenary.plans.quality import enforce, silver_expectations
from plenary.plans.refresh import build_silver


def test_repeated_key_fails_and_orphans_are_counted(spark, sf_dir):
    s = jobs.Silver(spark, sf_dir)
    members = s.members
    attendance = s.attendance
    ok = {r.tabela: r for r in silver_expectations(
        {"silver_members": members, "silver_attendance": attendance}).collect()}
    assert ok["silver_members"].chave_repetida == 0 and ok["silver_members"].orfaos is None
    assert ok["silver_attendance"].orfaos is not None
    doubled = members.unionAll(members.limit(1))
    with pytest.raises(Exception, match="repeated key"):
        enforce(silver_expectations({"silver_members": doubled}))


def test_build_silver_skips_missing_entity(spark, sf_dir, tmp_path):
    def read(name):
        if name == E.BODIES.name:
            return spark.read.parquet(str(tmp_path / "no-such-table.parquet"))
        return spark.read.parquet(f"{sf_dir}/{name}.parquet")

    rep = {r.entidade: r for r in build_silver(spark, read, str(tmp_path / "silver")).collect()}
    assert rep["orgaos"].ok is False and rep["orgaos"].linhas_silver is None
    assert rep["deputados"].ok and rep["deputados"].linhas_silver == jobs.silver_members(spark, sf_dir).count()
    back = spark.read.parquet(str(tmp_path / "silver" / "silver_expenses"))
    assert back.count() == rep["deputado_despesas"].linhas_silver


def test_refresh_rerun_after_a_stop_gives_the_same_tables(spark, sf_dir, tmp_path):
    from plenary.plans.refresh import run_refresh

    out = str(tmp_path / "refresh")
    def read(name):
        return spark.read.parquet(f"{sf_dir}/{name}.parquet")

    first = sorted(map(tuple, run_refresh(spark, read, out).collect()))
    # A stop mid-run leaves a half-written table behind; the rerun replaces it.
    spark.range(3).write.mode("overwrite").parquet(f"{out}/gold/caucus_atlas")
    second = sorted(map(tuple, run_refresh(spark, read, out).collect()))
    assert first == second
    layers = {layer for layer, _, _ in second}
    assert layers == {"bronze", "silver", "gold"} and len(second) == 10 + 10 + 23


def test_refresh_stops_before_gold_when_a_landed_entity_fails(spark, sf_dir, tmp_path):
    from plenary.plans.refresh import run_refresh

    def read(name):
        landed = spark.read.parquet(f"{sf_dir}/{name}.parquet")
        # An id that cannot become a number, made up for the test.
        return landed.selectExpr("array(id) AS id", "_audit") if name == E.BODIES.name else landed

    spark.range(3).write.parquet(str(tmp_path / "gold" / "dim_body"))
    with pytest.raises(RuntimeError, match="orgaos"):
        run_refresh(spark, read, str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "gold" / "dim_body")).count() == 3


def test_layered_build_matches_standalone_jobs(spark, sf_dir, tmp_path):
    from datetime import datetime, timezone

    from compare import rows_key
    from plenary.plans.refresh import build_gold, read_silver

    out = str(tmp_path / "layers")
    build_silver(spark, lambda name: spark.read.parquet(f"{sf_dir}/{name}.parquet"), f"{out}/silver").collect()
    report = {r.tabela: r.linhas for r in build_gold(
        spark, read_silver(spark, f"{out}/silver"), f"{out}/gold", datetime(2026, 10, 1, tzinfo=timezone.utc)).collect()}
    assert len(report) == 23
    for name in ("caucus_diversity", "expense_outliers", "engagement_score", "upcoming_events", "vote_absenteeism"):
        written = spark.read.parquet(f"{out}/gold/{name}")
        direct = getattr(jobs, name)(spark, sf_dir)
        assert report[name] == direct.count()
        # Means and deviations may differ in the last bits with summation order.
        assert rows_key(written.collect()) == rows_key(direct.collect())
