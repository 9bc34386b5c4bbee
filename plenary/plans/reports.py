"""Presentation reports over gold tables: top-k lists and row counts.

Each report rounds half away from zero, orders by the rounded value and then
the key (so ties across the cut are decided by the key), and keeps the first
rows; sort plus limit plans as one TakeOrderedAndProject.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plenary.functions.numeric import round_half_away


def report_diverse_caucuses(diversity: DataFrame, top: int = 10) -> DataFrame:
    return (
        diversity.select(
            "id_frente", "nome_frente", "n_membros", "n_partidos",
            round_half_away("hhi", 4).alias("hhi"),
        )
        .orderBy(F.col("hhi").asc(), F.col("id_frente").asc())
        .limit(top)
    )


def report_top_attendance(rates: DataFrame, top: int = 10) -> DataFrame:
    return (
        rates.select(
            "id_deputado", "nome", "sigla_partido", "sigla_uf", "n_presencas",
            round_half_away("taxa_presenca", 3).alias("taxa_presenca"),
        )
        .orderBy(F.col("taxa_presenca").desc(), F.col("id_deputado").asc())
        .limit(top)
    )


def report_cohesive_caucuses(caucus_c: DataFrame, top: int = 10, min_ballots: int = 5) -> DataFrame:
    return (
        caucus_c.filter(F.col("qtd_votacoes") >= min_ballots)
        .select(
            "id_frente", "nome_frente",
            round_half_away("alinhamento_medio", 3).alias("alinhamento"),
            "qtd_votacoes",
        )
        .orderBy(F.col("alinhamento").desc(), F.col("id_frente").asc())
        .limit(top)
    )


def report_top_suppliers(ranking: DataFrame, top: int = 10) -> DataFrame:
    return (
        ranking.select("nome_fornecedor", "cnpj_fornecedor", "valor_total", "qtd_documentos", "qtd_deputados")
        .orderBy(
            F.col("valor_total").desc(),
            F.col("cnpj_fornecedor").asc_nulls_last(),
            F.col("nome_fornecedor").asc_nulls_last(),
        )
        .limit(top)
    )


def report_top_outliers(outliers: DataFrame, top: int = 10) -> DataFrame:
    return (
        outliers.select(
            "id_deputado", "cod_documento", "nome", "sigla_uf", "tipo_despesa",
            round_half_away(F.col("valor_liquido").cast("double"), 2).alias("valor"),
            round_half_away("zscore", 1).alias("zscore"),
        )
        .orderBy(
            F.col("zscore").desc(),
            F.col("id_deputado").asc_nulls_last(),
            F.col("cod_documento").asc_nulls_last(),
        )
        .limit(top)
    )


def report_inquiries(inquiries: DataFrame) -> DataFrame:
    return inquiries.orderBy(F.col("data_inicio").desc_nulls_last(), F.col("id_orgao").asc())


def report_most_engaged(engagement: DataFrame, top: int = 10) -> DataFrame:
    return (
        engagement.select(
            "id_deputado", "nome", "sigla_partido", "sigla_uf", "n_presencas", "n_votos",
            round_half_away("engajamento", 3).alias("engajamento"),
            round_half_away("percentil", 3).alias("percentil"),
        )
        .orderBy(F.col("engajamento").desc(), F.col("id_deputado").asc())
        .limit(top)
    )


def report_most_absent(absences: DataFrame, top: int = 10) -> DataFrame:
    return (
        absences.filter(F.col("taxa_ausencia") > 0)
        .select(
            "id_deputado", "nome", "sigla_partido", "sigla_uf", "n_ausencias",
            round_half_away("taxa_ausencia", 3).alias("taxa_ausencia"),
        )
        .orderBy(F.col("taxa_ausencia").desc(), F.col("id_deputado").asc())
        .limit(top)
    )


def count_rows(tables: Mapping[str, DataFrame], name_col: str = "tabela", count_col: str = "linhas") -> DataFrame:
    """One row per named table with its row count, as a UNION ALL of one-row aggregates."""
    parts = [
        df.agg(F.count(F.lit(1)).alias(count_col)).select(F.lit(name).alias(name_col), count_col)
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def report_table_counts(dim_member: DataFrame, fact_vote: DataFrame, fact_attendance: DataFrame, fact_expense: DataFrame) -> DataFrame:
    return count_rows(
        {
            "dim_member": dim_member,
            "fact_vote": fact_vote,
            "fact_attendance": fact_attendance,
            "fact_expense": fact_expense,
        }
    ).orderBy(F.col("linhas").desc(), F.col("tabela").asc())


def report_bronze_counts(bronze: Mapping[str, DataFrame]) -> DataFrame:
    return count_rows(bronze, name_col="endpoint").orderBy(F.col("linhas").desc(), F.col("endpoint").asc())


# Gold tables each report reads, by report name.
REPORT_SOURCES = {
    "report_diverse_caucuses": ("caucus_diversity",),
    "report_top_attendance": ("attendance_rate",),
    "report_cohesive_caucuses": ("caucus_cohesion",),
    "report_top_suppliers": ("supplier_ranking",),
    "report_top_outliers": ("expense_outliers",),
    "report_inquiries": ("inquiry_audit",),
    "report_most_engaged": ("engagement_score",),
    "report_most_absent": ("vote_absenteeism",),
    "report_table_counts": ("dim_member", "fact_vote", "fact_attendance", "fact_expense"),
}


def sql_report(spark, name: str, gold: Mapping[str, DataFrame]) -> DataFrame:
    """Run report ``name`` as Spark SQL over the gold tables, registered as temporary views.

    The statement is the report's SQL text (``plans/sql/<name>.sql``), the
    same one the tests run in DuckDB.
    """
    from plenary.plans import reference_sql

    for view in REPORT_SOURCES[name]:
        gold[view].createOrReplaceTempView(view)
    return spark.sql(reference_sql.statement(name))
