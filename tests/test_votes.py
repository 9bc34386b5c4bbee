"""Agreement, dissent and the live tally of votes, against plain Python on made-up votes."""

from itertools import combinations
from random import Random

import pyarrow.parquet as pq
import pytest

from plenary import entities as E
from plenary.plans.silver import conform
from plenary.streaming.ballots import current_tally, start_ballot_tally

KINDS = ["Sim", "Não", "Nao", "Abstenção", "sim", None]
SILVER = "id_votacao string, id_deputado bigint, tipo_voto string, sigla_partido string"


@pytest.fixture(scope="module")
def made_votes():
    source = Random(4)
    return [
        (f"b{b}", m if m < 38 else None, source.choice(KINDS), source.choice(["A", "B", None]))
        for b in range(150) for m in range(40) if source.random() < 0.6 and (m < 38 or m == 39)
    ]


def _record(source):
    day = source.randint(10, 28)
    return (f"b{source.randrange(4)}", source.choice(KINDS), source.choice([f"2026-05-{day}T10:00", "?", None]),
            (source.choice([1, 2, 3, None]), "N", "P", "UF", "u"), (f"2026-11-{source.randint(10, 20)}T00:00:00+00:00", "votacao_votos", "u"))


def test_live_tally_equals_the_batch_tally_after_every_restart(spark, tmp_path):
    source, landing, seen = Random(8), tmp_path / "landing", []
    landing.mkdir()
    for step in range(3):
        rows = [_record(source) for _ in range(25)] + seen[:5]  # some records land again
        seen += rows
        pq.write_table(spark.createDataFrame(rows, E.VOTES.bronze_schema).toArrow(), f"{landing}/votacao_votos_{step}.parquet")
        start_ballot_tally(spark, str(landing), f"{tmp_path}/tally", f"{tmp_path}/checkpoint").awaitTermination()
        want = {}
        for r in conform(spark.createDataFrame(seen, E.VOTES.bronze_schema), E.VOTES).collect():
            yes, no, other, last = want.get(r.id_votacao, (0, 0, 0, None))
            dates = [d for d in (last, r.data_registro_voto) if d]
            kind = r.tipo_voto
            want[r.id_votacao] = (yes + (kind == "Sim"), no + (kind in ("Não", "Nao")), other + (kind not in ("Sim", "Não", "Nao")), max(dates, default=None))
        assert {r[0]: tuple(r[1:]) for r in current_tally(spark, f"{tmp_path}/tally").collect()} == want
