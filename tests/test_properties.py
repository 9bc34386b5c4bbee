"""Properties on generated inputs: brute-force agreement, bounds, partition independence."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from plenary.operators.dedup import dedup_keep_last
from plenary.operators.metrics import cohesion
from plenary.plans import gold as G

SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
AUDIT = "struct<ingest_ts:string,endpoint:string,source_url:string>"

keys = st.one_of(st.none(), st.integers(1, 4))
stamps = st.integers(0, 5).map(lambda s: f"2026-10-0{s + 1}T00:00:00+00:00")
values = st.one_of(st.none(), st.sampled_from(["a", "b", "Ã", " a"]))


@SETTINGS
@given(st.lists(st.tuples(keys, keys, values, stamps), min_size=0, max_size=25))
def test_dedup_matches_brute_force(spark, rows):
    df = spark.createDataFrame([(a, b, v, (t, "e", "u")) for a, b, v, t in rows],
                               f"a bigint, b bigint, v string, _audit {AUDIT}")
    got = {(r.a, r.b): (r.v, r._audit.ingest_ts) for r in dedup_keep_last(df, ["a", "b"]).collect()}
    want = {}
    for a, b, v, t in rows:
        cur = want.get((a, b))
        # Latest instant wins; ties go to the greatest value (null lowest).
        cand = (t, v is not None, v or "")
        if cur is None or cand > cur[0]:
            want[(a, b)] = (cand, v)
    assert got == {k: (v, c[0]) for k, (c, v) in want.items()}


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 3), st.sampled_from(["P", "Q", None]), st.sampled_from(["Sim", "Não", "Nao", "Abstenção", None])),
                min_size=0, max_size=30))
def test_cohesion_bounds_and_counts(spark, rows):
    votes = spark.createDataFrame([(str(b), p, v) for b, p, v in rows], "id_votacao string, sigla_partido string, tipo_voto string")
    out = cohesion(votes, "id_votacao", "sigla_partido", "tipo_voto").collect()
    counts = Counter((str(b), p, v) for b, p, v in rows if p is not None)
    for r in out:
        assert 0.5 <= r.alinhamento <= 1.0 and r.total >= 2
        assert r.Sim == counts[(r.id_votacao, r.sigla_partido, "Sim")]
        assert r.Nao == counts[(r.id_votacao, r.sigla_partido, "Não")] + counts[(r.id_votacao, r.sigla_partido, "Nao")]


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(1, 6), st.sampled_from(["P", "Q", "R", None])), min_size=1, max_size=30),
       st.integers(1, 7))
def test_diversity_bounds_and_partition_independence(spark, rows, parts):
    atlas = spark.createDataFrame(
        [(f, m, "n", p, "S", "F", 1) for f, m, p in rows],
        "id_frente bigint, id_deputado bigint, nome string, sigla_partido string, sigla_uf string, nome_frente string, id_legislatura bigint")
    one = sorted(G.caucus_diversity(atlas.repartition(1)).collect(), key=lambda r: r.id_frente)
    many = sorted(G.caucus_diversity(atlas.repartition(parts)).collect(), key=lambda r: r.id_frente)
    assert [tuple(r) for r in one] == [tuple(r) for r in many]
    for r in one:
        buckets = len({p for f, m, p in rows if f == r.id_frente})
        assert 1.0 / buckets - 1e-12 <= r.hhi <= 1.0 + 1e-12


@SETTINGS
@given(st.lists(st.integers(1, 5), min_size=0, max_size=20), st.lists(st.integers(1, 5), min_size=0, max_size=20))
def test_engagement_within_unit_interval(spark, attended, voted):
    members = spark.createDataFrame([(i, "n", "P", "S") for i in range(1, 6)],
                                    "id_deputado bigint, nome string, sigla_partido string, sigla_uf string")
    att = spark.createDataFrame([(k, m) for k, m in enumerate(attended)], "id_evento bigint, id_deputado bigint")
    vts = spark.createDataFrame([(str(k), m) for k, m in enumerate(voted)], "id_votacao string, id_deputado bigint")
    rows = G.engagement_score(members, att, vts).collect()
    assert len(rows) == 5
    for r in rows:
        assert 0.0 <= r.engajamento <= 1.0 and 0.0 < r.percentil <= 1.0
    assert abs(sum(r.percentil for r in rows) - 3.0) < 1e-9  # mean rank over n sums to (n + 1) / 2


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 3)), st.integers(0, 50)), min_size=0, max_size=40),
       st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 3)), st.integers(0, 50)), min_size=0, max_size=40),
       st.integers(1, 5))
def test_salted_join_equals_plain_join(spark, left_rows, right_rows, per_bucket):
    from plenary.operators.skew import salted_inner_join

    left = spark.createDataFrame(left_rows, "k bigint, l bigint")
    right = spark.createDataFrame(right_rows, "k bigint, r bigint")
    plain = sorted((k, a, b) for k, a in left_rows for k2, b in right_rows if k is not None and k == k2)
    salted = sorted(tuple(r) for r in salted_inner_join(left, right, "k", ["r"], per_bucket).select("k", "l", "r").collect())
    assert salted == plain
