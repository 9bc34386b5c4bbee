"""Column operators, dedup and date parsing on small hand-built rows."""

import datetime as dt


from plenary.functions.temporal import parse_iso_date, parse_iso_timestamp
from plenary.operators.columns import (
    drop_by_prefix, ensure_columns, flatten_structs, lift_struct_fields, rename_columns, select_existing,
)
from plenary.operators.dedup import dedup_keep_last

AUDIT = "struct<ingest_ts:string,endpoint:string,source_url:string>"


def test_lift_struct_fields_places_fields_and_handles_null(spark):
    df = spark.createDataFrame(
        [("b1", (1, "Ana"), "x"), ("b2", None, "y")], "p string, d struct<id:bigint,nome:string>, z string"
    )
    out = lift_struct_fields(df, [("d", "id", "id_deputado"), ("d", "nome", "nome_deputado")])
    assert out.columns == ["p", "id_deputado", "nome_deputado", "z"]
    assert sorted(out.collect(), key=lambda r: r.p)[1].id_deputado is None
    assert lift_struct_fields(df.drop("d"), [("d", "id", "x")]).columns == ["p", "z"]


def test_flatten_structs_recursive_keeps_arrays(spark):
    df = spark.createDataFrame(
        [(1, ((2, "a"), "b"), [(3, "c")])],
        "id int, s struct<inner:struct<x:int,y:string>,w:string>, arr array<struct<k:int,v:string>>",
    )
    out = flatten_structs(df)
    assert out.columns == ["id", "s_inner_x", "s_inner_y", "s_w", "arr"]
    assert out.first().arr[0].k == 3


def test_drop_rename_select_ensure(spark):
    df = spark.createDataFrame([(1, "a", "b")], "id int, _audit_x string, nome string")
    assert drop_by_prefix(df, "_audit").columns == ["id", "nome"]
    assert drop_by_prefix(df, "zzz").columns == df.columns
    assert rename_columns(df, {"id": "id_x", "absent": "y"}).columns == ["id_x", "_audit_x", "nome"]
    assert select_existing(df, ["nome", "missing", "id"]).columns == ["nome", "id"]
    out = ensure_columns(df, [("nome", "string"), ("d", "date"), ("n", "bigint")])
    assert out.columns == ["id", "_audit_x", "nome", "d", "n"]
    assert dict(out.dtypes)["d"] == "date" and out.first().n is None


def test_dedup_keeps_latest_nulls_equal_and_is_idempotent(spark):
    rows = [
        (1, None, "old", ("2026-10-05T02:00:00+00:00", "e", "u")),
        (1, None, "new", ("2026-10-06T02:00:00.5+00:00", "e", "u")),
        (1, "a", "only", ("2026-10-05T02:00:00+00:00", "e", "u")),
        (1, "a", "only", ("2026-10-05T02:00:00+00:00", "e", "u")),
        (None, None, "k", ("2026-10-05T02:00:00+00:00", "e", "u")),
    ]
    df = spark.createDataFrame(rows, f"id bigint, code string, v string, _audit {AUDIT}")
    once = dedup_keep_last(df, ["id", "code"])
    got = {(r.id, r.code): r.v for r in once.collect()}
    assert got == {(1, None): "new", (1, "a"): "only", (None, None): "k"}
    assert sorted(map(repr, dedup_keep_last(once, ["id", "code"]).collect())) == sorted(map(repr, once.collect()))
    assert dedup_keep_last(df, ["id", "missing"]).count() == 5


def test_timestamp_parsing_mixed_precision_and_bad_text(spark):
    texts = ["2025-03-15T10:00", "2025-03-15T10:00:08", "2025-03-15T10:00:08.25", "2025-03-15",
             "x", "", None, "31/02/2024 10:00", "2024-02-31", "2024-02-29T23:59"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.t for r in df.select(parse_iso_timestamp("s").alias("t")).collect()]
    assert got[:4] == [
        dt.datetime(2025, 3, 15, 10, 0), dt.datetime(2025, 3, 15, 10, 0, 8),
        dt.datetime(2025, 3, 15, 10, 0, 8, 250000), dt.datetime(2025, 3, 15),
    ]
    assert got[4:9] == [None] * 5
    assert got[9] == dt.datetime(2024, 2, 29, 23, 59)


def test_timestamp_source_zone(spark):
    df = spark.createDataFrame([("2025-03-15T10:00",)], "s string")
    got = df.select(parse_iso_timestamp("s", "America/Sao_Paulo").alias("t")).first().t
    assert got == dt.datetime(2025, 3, 15, 13, 0)


def test_date_parsing(spark):
    df = spark.createDataFrame([("2024-08-08T00:00",), ("2023-09-18",), ("2024-02-31",), ("18/09/2023",), (None,)], "s string")
    got = [r.d for r in df.select(parse_iso_date("s").alias("d")).collect()]
    assert got == [dt.date(2024, 8, 8), dt.date(2023, 9, 18), None, None, None]


def test_conform_fills_missing_declared_columns_with_typed_nulls(spark):
    from plenary import entities as E
    from plenary.plans.silver import conform

    # A landed body batch without the optional date fields (made up for the test).
    landed = spark.createDataFrame(
        [(1, "S", "CPI X", 3, "T", ("2026-10-05T02:00:00+00:00", "orgaos", "u"))],
        f"id bigint, sigla string, nome string, codTipoOrgao bigint, tipoOrgao string, _audit {AUDIT}",
    )
    out = conform(landed, E.BODIES)
    assert out.columns == ["id_orgao", "sigla_orgao", "nome_orgao", "cod_tipo_orgao", "tipo_orgao", "data_inicio", "data_fim"]
    assert dict(out.dtypes)["data_inicio"] == "date" and out.first().data_fim is None
