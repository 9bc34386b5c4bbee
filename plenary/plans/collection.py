"""From recorded API answers to bronze, silver and gold in one run.

A collection's answers hold failures, repeated answers and pages that nothing
led to. A page counts if it can be reached from the first page of its list
along the ``next`` links, and a child's list only if the collection's own
parent lists name the parent. Every good answer of such a page lands, as raw
JSON Lines with lineage; where answers repeat a record, the latest one wins
in silver. Fields that no entity declares are kept, with the types that the
landed records show.
"""

from __future__ import annotations

import re
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, NullType, StructType, VariantType

from plenary import entities as E
from plenary.plans import refresh
from plenary.plans.silver import conform
from plenary.sources import pages as P
from plenary.sources.sinks import write_parquet

#: What tells one list of a collection from another.
LIST = ("collection_id", "endpoint", "parent_id", "ano")


def _kept(df: DataFrame, path: str) -> DataFrame:
    """Write a table that later steps read several times."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def reachable_pages(links: DataFrame, work: str) -> DataFrame:
    """Pages that can be reached from page 1 of their list, as ``list`` and ``page``.

    ``links`` has ``list``, ``page`` and ``next_page``. Each round doubles the
    length of the known jumps, so a list of a thousand pages takes ten rounds.
    """
    reached = _kept(links.select("list", F.lit(1).alias("page")).distinct(), f"{work}/reached-0")
    jumps = links.filter(F.col("next_page").isNotNull()).select("list", "page", F.col("next_page").alias("to")).distinct()
    known, step = reached.count(), 0
    while True:
        step += 1
        jumps = _kept(jumps, f"{work}/jumps-{step}")
        further = reached.join(jumps, ["list", "page"]).select("list", F.col("to").alias("page"))
        reached = _kept(reached.union(further).distinct(), f"{work}/reached-{step}")
        if (now := reached.count()) == known:
            return reached
        known = now
        second = jumps.select("list", F.col("page").alias("to"), F.col("to").alias("beyond"))
        jumps = jumps.join(second, ["list", "to"]).select("list", "page", F.col("beyond").alias("to")).distinct()


def collected_records(responses: DataFrame, work: str) -> DataFrame:
    """The records of all pages that count: ``endpoint``, ``record``, ``_parent_id`` and ``_audit``."""
    named = F.to_json(F.struct(*LIST), {"ignoreNullFields": "false"}).alias("list")
    good = responses.filter((F.col("http_status") == 200) & P.body_is_object(F.col("body"))).select("*", named)
    links = F.from_json("body", P.ENVELOPE)["links"]
    following = F.get(F.filter(links, lambda link: link["rel"] == "next"), F.lit(0))["href"]
    number = F.try_parse_url(following, F.lit("QUERY"), F.lit("pagina")).try_cast("int")
    reached = reachable_pages(good.select("list", F.col("page").cast("int").alias("page"), number.alias("next_page")), work)
    answers = good.join(reached, ["list", "page"], "left_semi")
    carried = ("collection_id", "endpoint", "parent_id", "response_id", "request_url", "fetched_at")
    records = _kept(P.page_records(answers, *carried), f"{work}/records")
    parents = {spec.name: spec.parent for spec in P.CHILDREN}
    parent_of = F.create_map(*(F.lit(x) for pair in parents.items() for x in pair))
    listed = records.filter(F.col("endpoint").isin(*set(parents.values()))).select(
        "collection_id", F.col("endpoint").alias("_parents"), F.get_json_object("record", "$.id").alias("parent_id")
    ).distinct()
    children = records.withColumn("_parents", parent_of[F.col("endpoint")])
    named_children = children.filter(F.col("_parents").isNotNull()).join(listed, ["collection_id", "_parents", "parent_id"], "left_semi")
    return children.filter(F.col("_parents").isNull()).unionByName(named_children).select(
        "endpoint", "record", F.col("parent_id").alias("_parent_id"),
        F.struct(
            F.col("fetched_at").alias("ingest_ts"), "endpoint", F.col("request_url").alias("source_url"), "response_id", F.col("rec_pos").alias("position")
        ).alias("_audit"),
    )


def land(responses: DataFrame, bronze: str, work: str) -> None:
    """Write the collected records as JSON Lines, one folder ``endpoint=<name>`` per entity."""
    P.bronze_lines(collected_records(responses, work)).write.partitionBy("endpoint").mode("overwrite").text(bronze)


def load(spark: SparkSession, bronze: str, spec: E.EntitySpec) -> DataFrame:
    """The landed records of an entity: its declared fields, then all others.

    The types of the others come from the records themselves. An object gives
    one column per field, named ``parent_child``; a field that is always null,
    or has values of several types, is text.
    """
    lines = spark.read.schema("value string, endpoint string").text(bronze).filter(F.col("endpoint") == spec.name)
    typed = lines.select(F.parse_json("value").alias("v"))
    found = typed.agg(F.schema_of_variant_agg("v")).first()[0]
    landed = StructType.fromDDL("r " + re.sub(r"\bOBJECT<", "STRUCT<", found))["r"].dataType if found.startswith("OBJECT<") else StructType()
    declared = [_field(["_audit", name], kind, name) for name, kind in (("response_id", "bigint"), ("position", "int"))]
    declared += [_field([f.name], f.dataType.simpleString(), f.name) for f in spec.bronze_schema if f.name != "_audit"]
    names = {*spec.bronze_schema.names}
    others = [column for f in landed if f.name not in names for column in _flat([f.name], f.dataType)]
    return typed.select(*declared, *others)


def _field(path: list[str], kind: str, name: str) -> Column:
    quoted = "".join("['" + p.replace("\\", "\\\\").replace("'", "\\'") + "']" for p in path)
    return F.try_variant_get("v", "$" + quoted, kind).alias(name)


def _flat(path: list[str], kind: DataType) -> list[Column]:
    if isinstance(kind, StructType):
        return [column for f in kind for column in _flat([*path, f.name], f.dataType)]
    text = isinstance(kind, (NullType, VariantType)) or isinstance(kind, ArrayType) and isinstance(kind.elementType, (NullType, VariantType))
    return [_field(path, "string" if text else kind.simpleString(), "_".join(path))]


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, non-null values and distinct values of every column, exact, in one pass over (column, value) pairs."""
    def pairs(name: str, df: DataFrame) -> DataFrame:
        nested = (ArrayType, MapType, StructType)
        values = [
            F.struct(F.lit(f.name).alias("coluna"), (F.to_json(f"`{f.name}`") if isinstance(f.dataType, nested) else F.col(f"`{f.name}`").cast("string")).alias("value"))
            for f in df.schema
        ]
        return df.select(F.lit(name).alias("tabela"), F.explode(F.array(*values)).alias("x")).select("tabela", "x.*")

    spark = next(iter(tables.values())).sparkSession
    columns = spark.createDataFrame([(name, c) for name, df in tables.items() for c in df.columns], "tabela string, coluna string")
    counted = reduce(DataFrame.union, (pairs(*item) for item in tables.items())).groupBy("tabela", "coluna", "value").agg(F.count("*").alias("n"))
    profile = counted.groupBy("tabela", "coluna").agg(
        F.sum("n").alias("linhas"), F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("preenchidos"), F.count("value").alias("distintos")
    )
    return columns.join(profile, ["tabela", "coluna"], "left").select(
        "tabela", "coluna", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("linhas", "preenchidos", "distintos"))
    )


def collect_and_refresh(spark: SparkSession, responses: DataFrame, root: str, as_of: datetime | None = None) -> DataFrame:
    """Land the answers, write the ten silver tables and all gold tables under ``root``; return the column profile."""
    land(responses, f"{root}/bronze", f"{root}/work")

    def conformed(spec: E.EntitySpec) -> None:
        latest = F.struct("response_id", "position")
        silver = conform(load(spark, f"{root}/bronze", spec), spec, order=latest, keep_undeclared=True)
        write_parquet(silver.drop("response_id", "position"), f"{root}/silver/{spec.silver}")

    refresh.write_all({spec.silver: (lambda spec=spec: conformed(spec)) for spec in E.ALL})
    refresh.build_gold(spark, refresh.read_silver(spark, f"{root}/silver"), f"{root}/gold", as_of)
    return column_profile({spec.silver: spark.read.parquet(f"{root}/silver/{spec.silver}") for spec in E.ALL})
