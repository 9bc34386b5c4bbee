"""Fetched pages, sinks and the expense stream."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from plenary import jobs
from plenary.plans.silver import conform
from plenary.sources.sinks import jsonl_sink, parquet_sink, table_overwrite

PAGES = ("request_id bigint, endpoint string, request_url string, page int, http_status int, "
         "link_header string, body string, fetched_at string")
BASE = "https://api.example/v2/frentes/77/membros?itens=100&pagina="


@pytest.fixture(scope="module")
def pages(spark):
    # Page bodies made up for the test: a list with a non-object element, a lone
    # object, a null list, a truncated body, a failed request, and a body without links.
    rows = [
        (1, "frente_membros", BASE + "1", 1, 200, None,
         json.dumps({"dados": [{"id": 5, "nome": "Ânia"}, 7, {"id": "x"}],
                     "links": [{"rel": "self", "href": BASE + "1"}, {"rel": "next", "href": BASE + "2"}]},
                    ensure_ascii=False), "t"),
        (2, "frente_membros", BASE + "2", 2, 200, f'<{BASE}2>; rel="self", <{BASE}3>; rel="next"',
         json.dumps({"dados": {"id": 6}}), "t"),
        (3, "frente_membros", BASE + "3", 3, 200, None, json.dumps({"dados": None, "links": []}), "t"),
        (4, "deputados", "https://api.example/v2/deputados?pagina=1", 1, 200, None, '{"dados": [{"id": 1}', "t"),
        (5, "deputados", "https://api.example/v2/deputados?pagina=2", 2, 503, None, None, "t"),
        (6, "deputados", "https://api.example/v2/deputados?pagina=9", 9, 200,
         '<https://api.example/v2/deputados?pagina=9>; rel="next"', json.dumps({"dados": []}), "t"),
    ]
    return spark.createDataFrame(rows, PAGES)


def test_jsonl_sink_round_trip(spark, sf_dir, tmp_path):
    votes = spark.read.parquet(f"{sf_dir}/votacao_votos.parquet")
    target = str(tmp_path / "votes")
    jsonl_sink(spark, votes.limit(3), "votacao_votos", target)
    out = jsonl_sink(spark, votes, "votacao_votos", target).first()
    assert out.rows == votes.count()
    back = spark.read.schema(votes.schema).json(target)
    assert back.exceptAll(votes).count() == 0 and votes.exceptAll(back).count() == 0
    text = "\n".join(r.value for r in spark.read.text(target).collect())
    assert "Não" in text and "\\u00" not in text          # non-ASCII written as is
    assert '":null' in text                                   # null fields written, not dropped


def test_parquet_sink_and_overwrite(spark, sf_dir, tmp_path):
    s = jobs.Silver(spark, sf_dir)
    tables = {"silver_members": s.members, "empty": s.members.limit(0)}
    rep = {r.tabela: r.linhas for r in parquet_sink(spark, tables, str(tmp_path / "p")).collect()}
    assert rep == {"silver_members": s.members.count(), "empty": 0}
    assert spark.read.parquet(str(tmp_path / "p" / "empty")).schema == s.members.schema
    path = str(tmp_path / "t")
    table_overwrite(spark, s.members, "silver_t", "x", path=path)
    table_overwrite(spark, s.expenses, "silver_t", "x", path=path)
    assert spark.table("silver_t.x").columns == s.expenses.columns


def test_stream_equals_silver(spark, sf_dir):
    out = jobs.stream_expense_landing(spark, sf_dir)
    full = jobs.silver_expenses(spark, sf_dir)
    assert out.count() == full.count() and out.exceptAll(full).count() == 0


def test_table_scan_by_name_and_path_in_both_apis(spark, sf_dir, tmp_path):
    from plenary.sources.sinks import table_scan

    parties = jobs.silver_parties(spark, sf_dir)
    path = str(tmp_path / "parties")
    table_overwrite(spark, parties, "silver_scan", "parties", path=path)
    for df in (table_scan(spark, "silver_scan", "parties"), table_scan(spark, "silver_scan", "parties", sql=True),
               table_scan(spark, path=path), table_scan(spark, path=path, sql=True)):
        assert df.exceptAll(parties).count() == 0 and parties.exceptAll(df).count() == 0


def test_command_line_lists_every_job(capsys):
    from plenary.__main__ import job_names, main

    main(["list"])
    listed = capsys.readouterr().out.split()
    assert listed == job_names() and "caucus_diversity" in listed and "Silver" not in listed


def test_command_line_writes_a_job_result(spark, sf_dir, tmp_path):
    from plenary.__main__ import main

    target = str(tmp_path / "inquiries")
    main(["job", "inquiry_audit", "--landed", sf_dir, "--write", target])
    back = spark.read.parquet(target)
    want = jobs.inquiry_audit(spark, sf_dir)
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
