"""Suppliers behind expenses: a dimension of them, and documents reimbursed more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tax_id_digits() -> Column:
    """The digits of the supplier's tax id, null if there are none."""
    return F.nullif(F.regexp_replace("cnpj_fornecedor", "[^0-9]", ""), F.lit(""))


def duplicate_claims(expenses: DataFrame) -> DataFrame:
    """Supplier documents that were reimbursed more than once, with the members and the money involved."""
    number = F.nullif(F.trim("numDocumento"), F.lit(""))
    return (
        expenses.select(tax_id_digits().alias("cnpj"), number.alias("numero"), "id_deputado", "valor_liquido")
        .filter(F.col("cnpj").isNotNull() & F.col("numero").isNotNull())
        .groupBy("cnpj", "numero")
        .agg(
            F.count("*").alias("n_reembolsos"),
            F.count_distinct("id_deputado").alias("n_deputados"),
            F.coalesce(F.sum("valor_liquido"), F.lit(0)).cast("decimal(28,2)").alias("valor_total"),
        )
        .filter("n_reembolsos > 1")
    )


def dim_supplier(expenses: DataFrame) -> DataFrame:
    """One row per tax id, or per name where there is none, with the most frequent spelling of the name.

    Expenses are counted per name first, so a supplier with a large share of
    all rows is reduced before its names meet in one task.
    """
    cnpj, name = tax_id_digits(), F.col("nome_fornecedor")
    spelled = expenses.groupBy(cnpj.alias("cnpj"), name.alias("nome")).agg(
        F.count("*").alias("n"), F.min("data_documento").alias("first"), F.max("data_documento").alias("last")
    )
    best = F.min(F.when(F.col("nome").isNotNull(), F.struct((-F.col("n")).alias("n"), "nome")))["nome"]
    return (
        spelled.groupBy("cnpj", F.when(F.col("cnpj").isNull(), F.col("nome")).alias("__only"))
        .agg(
            best.alias("nome"), F.count("nome").alias("n_nomes"), F.sum("n").alias("n_despesas"),
            F.min("first").alias("primeira_despesa"), F.max("last").alias("ultima_despesa"),
        )
        .drop("__only")
    )
