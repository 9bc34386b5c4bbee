"""JSON Lines scans: line order, blank and malformed lines, landing folders."""

from plenary.sources.jsonl import jsonl_scan, landing_scan
from plenary.sources.sinks import write_jsonl

SCHEMA_DDL = "id bigint, nome string, cod string"


def test_scan_numbers_lines_across_files_and_keeps_bad_lines(spark, tmp_path):
    folder = tmp_path / "members.jsonl"
    folder.mkdir()
    # Two made-up part files: blank lines, a malformed line, a code as number and as text.
    (folder / "part-0.json").write_text('{"id": 1, "nome": "Ana", "cod": 7}\n\n{"id": 2, "nome": "Ênio", "cod": "7"}\n', encoding="utf-8")
    (folder / "part-1.json").write_text('not json\n{"id": 3, "nome": null}\n   \n', encoding="utf-8")
    from pyspark.sql.types import StructType

    schema = StructType.fromDDL(SCHEMA_DDL)
    rows = jsonl_scan(spark, str(folder), schema).orderBy("_seq").collect()
    assert [(r.id, r._corrupt_record) for r in rows] == [(1, None), (2, None), (None, "not json"), (3, None)]
    assert [r._seq for r in rows] == sorted({r._seq for r in rows})
    assert rows[0].cod == "7" and rows[1].cod == "7" and rows[1].nome == "Ênio"


def test_landing_scan_reads_files_and_sink_folders(spark, tmp_path):
    land = tmp_path / "landing"
    land.mkdir()
    (land / "partidos.jsonl").write_text('{"id": 1}\n{"id": 2}\n', encoding="utf-8")
    (land / "vazio.jsonl").write_text("", encoding="utf-8")
    (land / "notes.txt").write_text("made-up notes\n", encoding="utf-8")
    (land / "quebrado.jsonl").write_text("{broken\n", encoding="utf-8")
    write_jsonl(spark.createDataFrame([(5, "x")], "id bigint, nome string"), str(land / "deputados.jsonl"))
    tables, report = landing_scan(spark, str(land), lambda entity: None)
    got = {r.entity: (r.rows, r.ok) for r in report.collect()}
    assert got == {"partidos": (2, True), "quebrado": (1, False), "deputados": (1, True)}
    assert tables["deputados"].first().nome == "x"


def test_line_numbers_survive_files_cut_into_many_splits(spark, tmp_path):
    from pyspark.sql.types import StructType

    folder = tmp_path / "many"
    folder.mkdir()
    # Made-up lines; each carries its own position in the dataset.
    lines = [f'{{"id": {i}, "nome": "linha {i} ção", "cod": "{i % 7}"}}' for i in range(3000)]
    (folder / "part-0.json").write_text("\n".join(lines[:1700]) + "\n", encoding="utf-8")
    (folder / "part-1.json").write_text("\n".join(lines[1700:]) + "\n", encoding="utf-8")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        df = jsonl_scan(spark, str(folder), StructType.fromDDL(SCHEMA_DDL))
        assert df.rdd.getNumPartitions() > 4
        rows = df.select("_seq", "id").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert sorted((r._seq, r.id) for r in rows) == [(i, i) for i in range(3000)]


def test_numbering_leaves_the_lines_where_they_are_read(spark, tmp_path):
    from pyspark.sql.types import StructType

    (tmp_path / "a.jsonl").write_text('{"id": 1}\n', encoding="utf-8")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = jsonl_scan(spark, str(tmp_path / "a.jsonl"), StructType.fromDDL(SCHEMA_DDL))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
