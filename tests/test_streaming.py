"""The expense stream: restarts from its checkpoint, late older records never win."""

from decimal import Decimal as D

from plenary import entities as E
from plenary.plans.batches import current
from plenary.streaming.expenses import start_expense_stream


def _write(spark, folder, name, rows):
    import pyarrow.parquet as pq

    # One landed file per batch, as the collector lands them.
    pq.write_table(spark.createDataFrame(rows, E.EXPENSES.bronze_schema).toArrow(), f"{folder}/{name}.parquet")


def _row(member, code, value, ts):
    # A made-up expense record landed at ingest time ``ts``.
    return (member, 2024, 1, "T", code, None, None, D(value), D(value), D(0), "2024-01-05", "S", "1", None,
            (ts, "deputado_despesas", "u"))


def test_restart_and_late_records(spark, tmp_path):
    landing, root = tmp_path / "landing", tmp_path / "out"
    landing.mkdir()
    snap, ckpt = str(root / "table"), str(root / "checkpoint")
    _write(spark, landing, "deputado_despesas_1", [
        _row(1, "a", 10, "2026-10-05T00:00:00+00:00"),
        _row(1, "a", 11, "2026-11-05T00:00:00+00:00"),
        _row(2, None, 5, "2026-10-05T00:00:00+00:00"),
    ])
    start_expense_stream(spark, str(landing), snap, ckpt, file_glob="deputado_despesas*").awaitTermination()
    first = {(r.id_deputado, r.cod_documento): r.valor_liquido for r in current(spark, E.EXPENSES, snap).collect()}
    assert first == {(1, "a"): D(11), (2, None): D(5)}

    # After a restart: a late record with an older ingest time, a newer one, and a new key.
    _write(spark, landing, "deputado_despesas_2", [
        _row(1, "a", 99, "2026-10-01T00:00:00+00:00"),
        _row(2, None, 7, "2026-12-05T00:00:00+00:00"),
        _row(3, "c", 1, "2026-10-05T00:00:00+00:00"),
    ])
    start_expense_stream(spark, str(landing), snap, ckpt, file_glob="deputado_despesas*").awaitTermination()
    rows = current(spark, E.EXPENSES, snap).collect()
    got = {(r.id_deputado, r.cod_documento): r.valor_liquido for r in rows}
    assert got == {(1, "a"): D(11), (2, None): D(7), (3, "c"): D(1)}
    assert len(rows) == 3


def test_folder_of_part_files_is_read_whole(spark, tmp_path):
    rows = [_row(m, "a", m, "2026-10-05T00:00:00+00:00") for m in range(40)]
    spark.createDataFrame(rows, E.EXPENSES.bronze_schema).repartition(4).write.parquet(f"{tmp_path}/landing/deputado_despesas.parquet")
    start_expense_stream(spark, f"{tmp_path}/landing", f"{tmp_path}/table", f"{tmp_path}/checkpoint").awaitTermination()
    assert current(spark, E.EXPENSES, f"{tmp_path}/table").count() == 40
