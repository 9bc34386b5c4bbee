"""Gold tables on a minimal silver set and on one case per edge rule."""

import datetime as dt
import itertools
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from plenary.operators.skew import salted_inner_join
from plenary.plans import gold as G

MEMBERS = "id_deputado bigint, nome string, sigla_partido string, sigla_uf string, id_legislatura bigint, email string"
VOTES = ("id_votacao string, id_deputado bigint, tipo_voto string, data_registro_voto timestamp, "
         "nome_deputado string, sigla_partido string, sigla_uf string")
EXPENSES = ("id_deputado bigint, ano int, mes int, tipo_despesa string, cod_documento string, valor_liquido decimal(18,2), "
            "nome_fornecedor string, cnpj_fornecedor string, data_documento timestamp")


@pytest.fixture(scope="module")
def silver(spark):
    s = {}
    s["members"] = spark.createDataFrame(
        [(1, "A", "PT", "SP", 57, None), (2, "B", "PT", "SP", 57, None), (3, "C", "PL", "RJ", 57, None)], MEMBERS)
    s["caucuses"] = spark.createDataFrame([(10, "F1", 57), (20, "F2", 57)], "id_frente bigint, nome_frente string, id_legislatura bigint")
    s["caucus_members"] = spark.createDataFrame(
        [(10, 1), (10, 2), (10, 3), (20, 1)], "id_frente bigint, id_deputado bigint")
    s["votes"] = spark.createDataFrame(
        [("100", 1, "Sim", None, "A", "PT", "SP"), ("100", 2, "Sim", None, "B", "PT", "SP"),
         ("100", 3, "Nao", None, "C", "PL", "RJ")], VOTES)
    s["events"] = spark.createDataFrame([(1, None)], "id_evento bigint, data_hora_inicio timestamp")
    s["attendance"] = spark.createDataFrame(
        [(1, 1, "PT", "SP"), (1, 2, "PT", "SP")], "id_evento bigint, id_deputado bigint, sigla_partido string, sigla_uf string")
    s["expenses"] = spark.createDataFrame(
        [(1, 2024, 1, "COMBUSTIVEIS", "D1", D(100), "F1", "00000000000001", None),
         (2, 2024, 1, "COMBUSTIVEIS", "D2", D(5000), "F2", "00000000000002", None)], EXPENSES)
    return s


def test_atlas_and_diversity(silver):
    atlas = G.caucus_atlas(silver["caucus_members"], silver["members"], silver["caucuses"])
    assert atlas.count() == 4
    d = {r.id_frente: r for r in G.caucus_diversity(atlas).collect()}
    assert d[10].hhi == pytest.approx(5 / 9) and (d[10].n_membros, d[10].n_partidos, d[10].n_ufs) == (3, 2, 2)
    assert d[20].hhi == 1.0 and (d[20].n_membros, d[20].n_partidos, d[20].n_ufs) == (1, 1, 1)
    top = G.top_members_by_caucuses(atlas).collect()
    assert [(r.id_deputado, r.n_frentes) for r in top] == [(1, 2), (2, 1), (3, 1)]


def test_cohesion(silver):
    party = {r.sigla_partido: r for r in G.party_cohesion(silver["votes"]).collect()}
    assert party["PT"].alinhamento_medio == 1.0 and party["PT"].qtd_votacoes == 1 and "PL" not in party
    caucus = {r.id_frente: r for r in G.caucus_cohesion(silver["votes"], silver["caucus_members"], silver["caucuses"]).collect()}
    assert caucus[10].alinhamento_medio == pytest.approx(2 / 3) and 20 not in caucus


def test_attendance_and_expenses(silver):
    rates = {r.id_deputado: r.taxa_presenca for r in G.attendance_rate(silver["attendance"], silver["events"], silver["members"]).collect()}
    assert rates == {1: 1.0, 2: 1.0}
    ranking = G.supplier_ranking(silver["expenses"]).collect()
    assert [r.nome_fornecedor for r in ranking] == ["F2", "F1"]
    monthly = G.monthly_party_spend(silver["expenses"], silver["members"]).collect()
    assert [(r.ano, r.mes, r.sigla_partido, float(r.total), r.qtd) for r in monthly] == [(2024, 1, "PT", 5100.0, 2)]
    assert G.expense_outliers(silver["expenses"], silver["members"]).count() == 0
    top = G.top_expenses_by_category(silver["expenses"], silver["members"], top=2).collect()
    assert len(top) == 2 and top[0].rank == 1 and float(top[0].valor_liquido) == 5000.0


def test_engagement(silver):
    rows = {r.id_deputado: r for r in G.engagement_score(silver["members"], silver["attendance"], silver["votes"]).collect()}
    assert {k: r.engajamento for k, r in rows.items()} == {1: 0.5, 2: 0.5, 3: 0.0}
    assert rows[1].percentil == pytest.approx(5 / 6) and rows[3].percentil == pytest.approx(1 / 3)
    pr = {r.id_deputado: r.percentil for r in G.engagement_score(
        silver["members"], silver["attendance"], silver["votes"], percentile="percent_rank").collect()}
    assert pr == {1: 0.5, 2: 0.5, 3: 0.0}


def test_both_no_spellings_count(spark):
    votes = spark.createDataFrame(
        [("1", i, t, None, None, "P", None) for i, t in enumerate(["Sim", "Sim", "Não", "Nao", "Abstenção", None, "sim"])], VOTES)
    r = G.ballot_cohesion(votes).first()
    assert (r.Sim, r.Nao, r.total, r.alinhamento) == (2, 2, 4, 0.5)


def test_iso_week_year(spark):
    ev = spark.createDataFrame(
        [(1, dt.datetime(2024, 12, 30, 12)), (2, dt.datetime(2021, 1, 1, 12)), (3, None)],
        "id_evento bigint, data_hora_inicio timestamp")
    got = sorted((r.ano, r.semana, r.qtd_eventos) for r in G.weekly_event_density(ev).collect())
    assert got == [(2020, 53, 1), (2025, 1, 1)]


def test_unknown_party_is_a_bucket_and_unknown_state_counts(spark):
    atlas = spark.createDataFrame(
        [(1, 1, "a", "PT", "SP", "F", 1), (1, 2, "b", None, None, "F", 1)],
        "id_frente bigint, id_deputado bigint, nome string, sigla_partido string, sigla_uf string, nome_frente string, id_legislatura bigint")
    r = G.caucus_diversity(atlas).first()
    assert (r.hhi, r.n_partidos, r.n_ufs) == (0.5, 1, 2)


def test_absence_modes(spark):
    members = spark.createDataFrame([(1, "A", "P", "S", 1, None)], MEMBERS)
    ballots = spark.createDataFrame([("b1",), ("b2",)], "id_votacao string")
    votes = spark.createDataFrame([("b1", 1, "Sim", None, None, None, None)], VOTES)
    assert G.vote_absenteeism(members, ballots, votes).first().taxa_ausencia == 0.5
    assert G.vote_absenteeism(members, ballots, votes, mode="with_votes").first().taxa_ausencia == 0.0
    assert G.vote_absenteeism(members, ballots.limit(0), votes).count() == 0


def test_zscore_only_large_deviation_flagged(spark):
    members = spark.createDataFrame([(1, "A", "P", "S1", 1, None), (2, "B", "P", "S2", 1, None),
                                     (3, "C", "P", "S3", 1, None)], MEMBERS)
    rows = [(1, 2024, 1, "T", "a1", D(5), None, None, None), (1, 2024, 1, "T", "a2", D(5), None, None, None),
            (2, 2024, 1, "T", "b1", D(5), None, None, None)]
    rows += [(3, 2024, 1, "T", f"c{i}", D(0), None, None, None) for i in range(10)]
    rows += [(3, 2024, 1, "T", "c100", D(100), None, None, None), (9, 2024, 1, "T", "orphan", D(10**6), None, None, None)]
    out = G.expense_outliers(spark.createDataFrame(rows, EXPENSES), members).collect()
    assert [(r.cod_documento, round(r.zscore, 3)) for r in out] == [("c100", 3.015)]


def test_inquiry_matching_and_deadline(spark):
    bodies = spark.createDataFrame(
        [(1, "s", "COMISSÃO DE INQUÉRITO X", "t", dt.date(2024, 1, 1), dt.date(2024, 6, 29)),
         (2, "s", "cpi da água", "t", dt.date(2024, 1, 1), dt.date(2024, 6, 30)),
         (3, "s", "Cpmi aberta", "t", dt.date(2024, 1, 1), None),
         (4, "s", "Comissão Permanente", "t", dt.date(2024, 1, 1), None),
         (5, "s", None, "t", None, None)],
        "id_orgao bigint, sigla_orgao string, nome_orgao string, tipo_orgao string, data_inicio date, data_fim date")
    got = {r.id_orgao: (r.duracao_dias, r.excedeu_prazo) for r in G.inquiry_audit(bodies).collect()}
    assert got == {1: (180, False), 2: (181, True), 3: (None, False)}


def test_upcoming_excludes_the_instant_itself(spark):
    ev = spark.createDataFrame([(1, dt.datetime(2026, 10, 1)), (2, dt.datetime(2026, 10, 1, 0, 0, 1)), (3, None)],
                               "id_evento bigint, data_hora_inicio timestamp")
    got = [r.id_evento for r in G.upcoming_events(ev, dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)).collect()]
    assert got == [2]


def test_all_null_supplier_totals_zero(spark):
    ex = spark.createDataFrame([(1, 2024, 1, "T", "d", None, "S", "1", None)], EXPENSES)
    assert float(G.supplier_ranking(ex).first().valor_total) == 0.0


def test_empty_inputs_keep_schemas(spark, silver):
    empty = {k: v.limit(0) for k, v in silver.items()}
    out = G.caucus_diversity(G.caucus_atlas(empty["caucus_members"], empty["members"], empty["caucuses"]))
    assert out.count() == 0 and out.columns == ["id_frente", "nome_frente", "n_membros", "n_partidos", "n_ufs", "hhi"]
    assert G.engagement_score(empty["members"], empty["attendance"], empty["votes"]).count() == 0


def test_caucus_overlap_matches_brute_force(spark):
    # One member sits in every caucus (the hot key), others in a few.
    pairs = [(c, 1) for c in range(1, 9)] + [(1, 2), (2, 2), (3, 3), (3, 4), (4, 4), (None, 5), (5, None), (1, 2)]
    bridge = spark.createDataFrame(pairs, "id_frente bigint, id_deputado bigint")
    got = {(r.id_frente_a, r.id_frente_b): (r.n_comuns, round(r.jaccard, 9)) for r in G.caucus_overlap(bridge).collect()}
    members = {}
    for c, m in set(pairs):
        if c is not None and m is not None:
            members.setdefault(c, set()).add(m)
    want = {}
    for a, b in itertools.combinations(sorted(members), 2):
        n = len(members[a] & members[b])
        if n:
            want[(a, b)] = (n, round(n / len(members[a] | members[b]), 9))
    assert got == want


def test_salted_join_equals_plain_join(spark):
    left = spark.createDataFrame([(k % 3, i) for i, k in enumerate(range(30))] + [(None, 99)], "k bigint, l bigint")
    right = spark.createDataFrame([(0, j) for j in range(20)] + [(1, 100), (None, 7)], "k bigint, r bigint")
    plain = sorted(tuple(r) for r in left.join(right, "k").select("k", "l", "r").collect())
    salted = sorted(tuple(r) for r in salted_inner_join(left, right, "k", ["r"], rows_per_bucket=3).select("k", "l", "r").collect())
    assert salted == plain


def test_key_that_is_hot_on_both_sides_spreads_over_a_grid(spark):
    from plenary.operators.skew import hot_keys, on_grid

    left = spark.createDataFrame([(1, i) for i in range(3000)] + [(2, 0)], "k bigint, l bigint")
    grid = hot_keys(left, "k", 500).select("k", F.col("__k").alias("__l_n"), F.lit(4).alias("__r_n"))
    cells = {(r["k"], r["__l"], r["__r"]): r["count"] for r in on_grid(left, grid, "k", "__l", "__r", ["l"]).groupBy("k", "__l", "__r").count().collect()}
    assert len(cells) == 6 * 4 + 1 and sum(cells.values()) == 3000 * 4 + 1
    assert max(cells.values()) < 700


def test_percentile_ranks_scores_however_they_are_spread(spark):
    from plenary.operators.metrics import average_rank_percentile

    # Nearly all scores lie close together, a few far away, some are equal.
    scores = [i / 1e6 for i in range(900)] + [5e-6] * 50 + [1e9, 2e9]
    got = average_rank_percentile(spark.createDataFrame([(s,) for s in scores], "s double"), "s", ranges=16)
    for s, p in {(r.s, r.percentil) for r in got.collect()}:
        below, equal = sum(x < s for x in scores), scores.count(s)
        assert abs(p - (below + (equal + 1) / 2) / len(scores)) < 1e-12
    assert got.count() == len(scores)
    assert average_rank_percentile(spark.createDataFrame([], "s double"), "s").count() == 0


def test_party_history_versions(spark):
    a = "struct<ingest_ts:string,endpoint:string,source_url:string>"
    rows = [(1, "A", ("2026-10-01T00:00:00+00:00", "d", "u")), (1, "A", ("2026-10-01T00:00:00+00:00", "d", "u")),
            (1, "B", ("2026-11-01T00:00:00+00:00", "d", "u")), (1, None, ("2026-12-01T00:00:00+00:00", "d", "u")),
            (1, None, ("2026-12-15T00:00:00+00:00", "d", "u")), (1, "A", ("2027-01-01T00:00:00+00:00", "d", "u"))]
    landed = spark.createDataFrame(rows, f"id bigint, siglaPartido string, _audit {a}")
    got = [(r.sigla_partido, r.valido_de.month, r.atual) for r in
           G.member_party_history(landed).orderBy("valido_de").collect()]
    assert got == [("A", 10, False), ("B", 11, False), (None, 12, False), ("A", 1, True)]


def test_min_group_size_suppresses_small_groups(spark):
    members = spark.createDataFrame([(3, "C", "P", "S3", 1, None)], MEMBERS)
    rows = [(3, 2024, 1, "T", f"c{i}", D(0), None, None, None) for i in range(10)]
    rows += [(3, 2024, 1, "T", "c100", D(100), None, None, None)]
    ex = spark.createDataFrame(rows, EXPENSES)
    assert G.expense_outliers(ex, members, min_group=11).count() == 1
    assert G.expense_outliers(ex, members, min_group=12).count() == 0


def test_hot_key_gets_buckets_by_its_size(spark):
    from plenary.operators.skew import hot_keys

    # One member holds most rows on the right side of the join.
    right = spark.createDataFrame([(1, j) for j in range(10000)] + [(2, 0), (None, 5)], "k bigint, r bigint")
    got = {r["k"]: r["__k"] for r in hot_keys(right, "k", rows_per_bucket=1000).collect()}
    assert got == {1: 10}
    left = spark.createDataFrame([(1, 0), (1, 1), (2, 2)], "k bigint, l bigint")
    joined = salted_inner_join(left, right, "k", ["r"], rows_per_bucket=1000)
    assert joined.count() == 2 * 10000 + 1


@pytest.mark.parametrize("name", ["report_diverse_caucuses", "report_top_attendance", "report_cohesive_caucuses",
                                  "report_top_suppliers", "report_top_outliers", "report_inquiries",
                                  "report_most_engaged", "report_most_absent", "report_table_counts"])
def test_reports_run_as_spark_sql(spark, sf_dir, name):
    from plenary import jobs
    from plenary.plans.reports import REPORT_SOURCES, sql_report

    gold = {view: getattr(jobs, view)(spark, sf_dir) for view in REPORT_SOURCES[name]}
    via_sql = [tuple(r) for r in sql_report(spark, name, gold).collect()]
    via_df = [tuple(r) for r in getattr(jobs, name)(spark, sf_dir).collect()]
    assert via_sql == via_df


def test_vote_classes_are_parameters(spark):
    votes = spark.createDataFrame(
        [("1", i, t, None, None, "P", None) for i, t in enumerate(["Sim", "SIM", "Não", "Obstrução"])], VOTES)
    strict = G.party_cohesion(votes).first()
    assert strict.alinhamento_medio == 0.5
    loose = G.party_cohesion(votes, yes=("Sim", "SIM"), no=("Não", "Obstrução")).first()
    assert loose.alinhamento_medio == 0.5 and G.ballot_cohesion(votes, ("Sim", "SIM"), ("Não",)).first().total == 3


def test_join_by_groups_keeps_each_group_in_one_task_and_moves_no_joined_row(spark):
    from plenary.operators.skew import TASK

    # One made-up member holds most rows of both sides.
    left = spark.createDataFrame([(0 if i % 3 else i, i % 100) for i in range(900)], "k long, l long")
    right = spark.createDataFrame([(0 if i % 2 else i, i % 60) for i in range(300)], "k long, r long")
    joined = salted_inner_join(left, right, "k", ["r"], together=["l"], rows_per_task=4000)
    counted = joined.groupBy(TASK, "l", "r").count()
    want = left.join(right, "k").groupBy("l", "r").count()
    assert sorted(tuple(r[1:]) for r in counted.collect()) == sorted(map(tuple, want.collect()))
    sizes = [r["count"] for r in joined.groupBy(TASK).count().collect()]
    assert len(sizes) >= 20 and max(sizes) < 4 * 4000
    # Both sides are dealt out by task; nothing is shuffled by a hash before or after the join.
    assert "hashpartitioning(__task" not in (plan := counted._jdf.queryExecution().executedPlan().toString()) and "hashpartitioning(l" not in plan


def test_caucus_pairs_and_ballots_are_counted_where_they_are_joined(spark):
    bridge = spark.createDataFrame([(f, m) for f in range(6) for m in range(f, 9)], "id_frente long, id_deputado long")
    plan = G.caucus_overlap(bridge)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(id_frente_a" not in plan
    votes = spark.createDataFrame([("b", m, "Sim") for m in range(9)], "id_votacao string, id_deputado long, tipo_voto string")
    names = spark.createDataFrame([(1, "made up")], "id_frente long, nome_frente string")
    plan = G.caucus_cohesion(votes, bridge, names)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(id_votacao" not in plan
