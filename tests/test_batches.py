"""Silver tables of appended batches, and the daily run built on them."""

import datetime as dt

import pytest
from compare import rows_key
from pyspark.sql import functions as F

from plenary import entities as E
from plenary import jobs
from plenary.plans import batches, incremental, refresh
from plenary.plans.silver import conform

PARTY = "id long, sigla string, nome string, uri string, _audit struct<ingest_ts: string, endpoint: string, source_url: string>"


def _landed(spark, *rows):
    # Made-up party records: id, short name, day of October 2026 on which each was ingested.
    return spark.createDataFrame([(i, s, None, "u", (f"2026-10-{day:02}T00:00:00Z", "partidos", "u")) for i, s, day in rows], PARTY)


def _table(spark, root):
    return {r.id_partido: r.sigla_partido for r in batches.current(spark, E.PARTIES, root).collect()}


def _merge(spark, root, name, *rows):
    changed = batches.merge_batch(spark, _landed(spark, *rows), E.PARTIES, root, name)
    return {r.id_partido: (r.acao, r.colunas) for r in changed.collect()}


def test_newest_record_wins_in_any_order_and_reruns_change_nothing(spark, tmp_path):
    root = f"{tmp_path}/parties"
    assert _table(spark, root) == {}
    assert _merge(spark, root, "b", (1, "A", 5), (2, "B", 5), (None, "N", 5)) == dict.fromkeys((1, 2, None), ("inserted", None))
    second = [(1, "older", 3), (2, "C", 6), (2, "D", 7), (3, "E", 1), (None, "N", 9)]
    want = {1: ("unchanged", []), 2: ("updated", ["sigla_partido"]), 3: ("inserted", None), None: ("unchanged", [])}
    for _ in range(2):
        assert _merge(spark, root, "a", *second) == want
        assert _table(spark, root) == {1: "A", 2: "D", 3: "E", None: "N"}
    assert batches.compact(spark, E.PARTIES, root, f"{tmp_path}/compact") == 4
    assert _table(spark, f"{tmp_path}/compact") == _table(spark, root)
    assert _merge(spark, f"{tmp_path}/compact", "late", (2, "older", 6))[2] == ("unchanged", [])


def test_batch_that_stops_midway_leaves_the_table_as_it_was(spark, tmp_path):
    root = f"{tmp_path}/parties"
    _merge(spark, root, "first", (1, "A", 1))
    new = _landed(spark, *((i, "B", 2) for i in range(50))).repartition(5)
    bad = new.withColumn("sigla", F.when(F.col("id") == 7, F.raise_error(F.lit("made-up failure"))).otherwise(F.col("sigla")))
    with pytest.raises(Exception, match="made-up failure"):
        batches.merge_batch(spark, bad, E.PARTIES, root, "second")
    assert _table(spark, root) == {1: "A"}
    batches.merge_batch(spark, new, E.PARTIES, root, "second")
    assert _table(spark, root) == dict.fromkeys(range(50), "B")


def test_gold_sources_cover_every_gold_table():
    assert tuple(incremental.GOLD_SOURCES) == refresh.GOLD_TABLES


def _by_key(df, spec):
    return {tuple(r[k] for k in spec.key): r for r in df.collect()}


@pytest.mark.parametrize("folder, with_gold", [("sf_dir", False), ("odd_dir", True)])
def test_daily_run_equals_a_full_rebuild(spark, request, monkeypatch, tmp_path, folder, with_gold):
    source, root = request.getfixturevalue(folder), str(tmp_path)
    if not with_gold:
        monkeypatch.setattr(refresh, "build_gold", lambda spark, *_: spark.createDataFrame([], "tabela string, linhas bigint"))
    parts = {spec.name: jobs._split_at_cut(jobs.read_landed(spark, source, spec.name)) for spec in E.ALL}
    incremental.refresh_with(spark, {n: old for n, (old, _) in parts.items()}, root, "first", jobs.UPCOMING_AS_OF)
    feed = incremental.refresh_with(spark, {n: new for n, (_, new) in parts.items()}, root, "second", jobs.UPCOMING_AS_OF)
    want, silver = set(), {}
    for spec in E.ALL:
        silver[spec.silver] = conform(jobs.read_landed(spark, source, spec.name), spec).persist()
        before, after = _by_key(conform(parts[spec.name][0], spec), spec), _by_key(silver[spec.silver], spec)
        assert _by_key(incremental.read_silver(spark, root)[spec.silver], spec) == after
        for key, row in after.items():
            texts = tuple(None if k is None else str(k) for k in (*key, None)[:2])
            if key not in before:
                want.add((spec.silver, *texts, "inserted", None))
            elif before[key] != row:
                want.add((spec.silver, *texts, "updated", tuple(c for c in row.asDict() if row[c] != before[key][c])))
    got = [(r.tabela, r.chave_1, r.chave_2, r.acao, r.colunas and tuple(r.colunas)) for r in feed.collect()]
    assert len(got) == len(set(got)) and set(got) == want
    if not with_gold:
        return
    refresh.build_gold(spark, silver, f"{root}/full", jobs.UPCOMING_AS_OF).collect()
    for table in refresh.GOLD_TABLES:
        assert rows_key(spark.read.parquet(f"{root}/gold/{table}").collect()) == rows_key(spark.read.parquet(f"{root}/full/{table}").collect()), table


def test_gold_catches_up_after_a_stop(spark, tmp_path, monkeypatch):
    root, day = str(tmp_path), dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
    incremental.refresh_with(spark, {"partidos": _landed(spark, (1, "A", 1))}, root, "1", day)
    with monkeypatch.context() as m:
        m.setattr(refresh, "build_gold", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            incremental.refresh_with(spark, {"partidos": _landed(spark, (2, "B", 2))}, root, "2", day)
    incremental.refresh_with(spark, {"partidos": _landed(spark, (1, "A", 3))}, root, "3", day)
    assert spark.read.parquet(f"{root}/gold/dim_party").count() == 2
    assert {r.tabela for r in spark.read.parquet(f"{root}/built/3").collect()} == {"dim_party", "upcoming_events"}


def test_first_batch_is_read_without_a_shuffle(spark, tmp_path):
    audit = ("2026-11-01T00:00:00+00:00", "partidos", "u")
    landed = spark.createDataFrame([(1, "A", "Made up", "u", audit), (1, "A", "Made up", "u", audit), (2, "B", None, "u", audit)], E.PARTIES.bronze_schema)
    changed = batches.merge_batch(spark, landed, E.PARTIES, str(tmp_path / "t"), "first")
    current = batches.current(spark, E.PARTIES, str(tmp_path / "t"))
    for df in (changed, current):
        assert "Exchange" not in df._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, changed.collect())) == [(1, "inserted", None), (2, "inserted", None)]
    assert current.count() == 2
