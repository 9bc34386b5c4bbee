"""From recorded API answers to silver: which pages land, and what becomes of undeclared fields."""

import json

from plenary.plans import collection

SCHEMA = "response_id long, collection_id long, endpoint string, parent_id string, ano int, page int, http_status int, request_url string, body string, fetched_at string"


def answers(*rows):
    """Made-up answers: (collection, endpoint, parent, page, status, records or body text, next page)."""
    out = []
    for i, (run, endpoint, parent, page, status, records, following) in enumerate(rows):
        links = [{"rel": "self", "href": "u"}] + ([{"rel": "next", "href": f"https://api.example/x?itens=5&pagina={following}"}] if following else [])
        body = records if records is None or isinstance(records, str) else json.dumps({"dados": records, "links": links})
        out.append((100 + i, run, endpoint, parent, None, page, status, f"u{i}", body, f"2026-10-05T00:00:{i:02}+00:00"))
    return out


ROWS = answers(
    (1, "deputados", None, 1, 503, None, None),
    (1, "deputados", None, 1, 200, '{"dados": [{"id"', None),  # cut off
    (1, "deputados", None, 1, 200, [{"id": 1, "nome": "A", "gabinete": {"sala": 5, "anexo": {"n": "II"}}, "obs": None}, {"id": 2, "nome": "B"}], 2),
    (1, "deputados", None, 2, 200, [{"id": 2, "nome": "B2"}, {"id": 2, "nome": "B3"}], 4),
    (1, "deputados", None, 3, 200, [{"id": 30, "nome": "stray"}], None),  # nothing links here
    (1, "deputados", None, 4, 429, None, None),
    (1, "deputados", None, 4, 200, {"id": 4, "nome": "D", "email": 7}, None),
    (1, "deputado_despesas", "1", 1, 200, [{"codDocumento": 9, "valorLiquido": 12.5, "dataDocumento": "2024-02-31"}], None),
    (1, "deputado_despesas", "30", 1, 200, [{"codDocumento": 1}], None),  # parent only on the stray page
    (2, "deputados", None, 1, 200, [{"id": 1, "nome": "A new"}], None),
    (2, "deputado_despesas", "2", 1, 200, [{"codDocumento": 3}], None),  # parent not named in this collection
)


def test_reachable_pages_land_and_undeclared_fields_stay(spark, tmp_path):
    responses = spark.createDataFrame(ROWS, SCHEMA)
    profile = {tuple(r[:2]): tuple(r[2:]) for r in collection.collect_and_refresh(spark, responses, str(tmp_path / "once")).collect()}
    members = spark.read.parquet(f"{tmp_path}/once/silver/silver_members")
    assert {r.id_deputado: (r.nome, r.email, r.gabinete_sala, r.gabinete_anexo_n, r.obs) for r in members.collect()} == {
        1: ("A new", None, None, None, None), 2: ("B3", None, None, None, None), 4: ("D", "7", None, None, None)
    }
    expenses = spark.read.parquet(f"{tmp_path}/once/silver/silver_expenses").collect()
    assert [(r.id_deputado, r.cod_documento, float(r.valor_liquido), r.data_documento) for r in expenses] == [(1, "9", 12.5, None)]
    assert profile["silver_members", "nome"] == (3, 3, 3) and profile["silver_members", "gabinete_sala"] == (3, 0, 0)
    assert profile["silver_votes", "tipo_voto"] == (0, 0, 0) and ("silver_members", "obs") in profile
    # The same answers recorded twice change nothing.
    twice = collection.collect_and_refresh(spark, responses.union(responses), str(tmp_path / "twice")).collect()
    assert {tuple(r[:2]): tuple(r[2:]) for r in twice} == profile


def test_long_and_circular_lists_end(spark, tmp_path):
    links = [("a", i, i + 1) for i in range(1, 38)] + [("a", 38, None), ("a", 50, 51), ("b", 1, 2), ("b", 2, 1), ("c", 2, 1), ("d", 1, 1)]
    found = collection.reachable_pages(spark.createDataFrame(links, "list string, page int, next_page int"), str(tmp_path)).collect()
    assert {tuple(r) for r in found} == {("a", i) for i in range(1, 39)} | {("b", 1), ("b", 2), ("c", 1), ("d", 1)}
