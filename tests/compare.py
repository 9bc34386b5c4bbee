"""Row-multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

LANDED = (
    "partidos", "deputados", "frentes", "frente_membros", "orgaos", "eventos",
    "evento_deputados", "votacoes", "votacao_votos", "deputado_despesas", "landed_pages",
)


def duck(landed_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDED:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{landed_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        # Structs and maps both compare by their sorted (name, value) items.
        return tuple(sorted(((str(k), norm(x)) for k, x in v.items()), key=repr))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_key(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def assert_same(spark_df, con, sql: str, ordered: bool = False):
    got = [tuple(r) for r in spark_df.collect()]
    res = con.execute(sql)
    want = res.fetchall()
    cols = [d[0] for d in res.description]
    assert spark_df.columns == cols, (spark_df.columns, cols)
    if ordered:
        assert [tuple(norm(x) for x in r) for r in got] == [tuple(norm(x) for x in r) for r in want]
    else:
        g, w = rows_key(got), rows_key(want)
        assert len(g) == len(w), (len(g), len(w))
        diff = [(a, b) for a, b in zip(g, w) if a != b]
        assert not diff, diff[:3]
