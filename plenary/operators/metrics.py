"""Analytic kernels over generic column names.

Each kernel is written as stacked aggregations or joins to small aggregates,
so work is combined map-side before any shuffle and no window runs over fact
rows without a partition key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plenary.functions.votes import NO_VOTES, YES_VOTES, is_no, is_yes
from plenary.session import written


def herfindahl(df: DataFrame, group: str, category: str) -> DataFrame:
    """Concentration of ``category`` within each ``group``.

    Returns ``group, n, hhi`` with hhi = sum over categories of share^2; a
    null category is one more bucket. Two stacked aggregations: the first
    (group, category) counts combine map-side, the second is one row per
    group.
    """
    per_cat = df.groupBy(group, category).agg(F.count(F.lit(1)).alias("__n"))
    return per_cat.groupBy(group).agg(
        F.sum("__n").alias("n"),
        (
            F.sum(F.col("__n") * F.col("__n")).cast("double")
            / (F.sum("__n").cast("double") * F.sum("__n").cast("double"))
        ).alias("hhi"),
        F.count(category).alias("n_categories"),
    )


def cohesion(
    votes: DataFrame,
    ballot: str,
    group: str,
    vote: str,
    yes: tuple[str, ...] = YES_VOTES,
    no: tuple[str, ...] = NO_VOTES,
    min_total: int = 2,
    within: Sequence[str] = (),
) -> DataFrame:
    """Per (ballot, group): yes and no counts and the majority share.

    Rows with a null ballot or group are left out; votes that are neither
    yes nor no are ignored. Keeps groups with at least ``min_total`` yes/no
    votes. ``alinhamento = max(Sim, Nao) / total``. ``within`` names columns
    that every (ballot, group) has one value of, by which the rows already lie together.
    """
    counted = (
        votes.filter(F.col(ballot).isNotNull() & F.col(group).isNotNull())
        .groupBy(*within, ballot, group)
        .agg(
            F.count_if(is_yes(vote, yes)).alias("Sim"),
            F.count_if(is_no(vote, no)).alias("Nao"),
        )
        .withColumn("total", F.col("Sim") + F.col("Nao"))
        .filter(F.col("total") >= min_total)
    )
    return counted.withColumn(
        "alinhamento", F.greatest("Sim", "Nao").cast("double") / F.col("total").cast("double")
    )


def mean_cohesion(per_ballot: DataFrame, group: str) -> DataFrame:
    """Unweighted mean cohesion per group and the number of ballots behind it."""
    return per_ballot.groupBy(group).agg(
        F.avg("alinhamento").alias("alinhamento_medio"),
        F.count(F.lit(1)).alias("qtd_votacoes"),
    )


def group_zscore(
    df: DataFrame, groups: Sequence[str], value: str, min_group: int | None = None
) -> DataFrame:
    """Attach group mean, sample deviation and z-score of ``value``.

    Statistics are one aggregate per group, combined map-side and written
    first. Spark then knows their true size, one row per group, and joins
    them without shuffling ``df`` by group. Rows whose group has a null part
    get null statistics. z is null when a term is null or the deviation is 0,
    and also when the group has fewer than ``min_group`` values, if given.
    """
    v = F.col(value).cast("double")
    stats = written(
        df.dropna(subset=list(groups)).groupBy(*groups).agg(
            F.avg(v).alias("media_grupo"),
            F.stddev_samp(v).alias("desvio_grupo"),
            F.count(v).alias("__n"),
        ),
        "group-statistics",
    )
    joined = df.join(stats, on=list(groups), how="left")
    big_enough = F.lit(True) if min_group is None else F.col("__n") >= min_group
    z = F.when(
        (F.col("desvio_grupo") != 0) & big_enough,
        (F.col(value).cast("double") - F.col("media_grupo")) / F.col("desvio_grupo"),
    )
    return joined.withColumn("zscore", z).drop("__n")


def minmax_scaled(c: str, lo: Column, hi: Column) -> Column:
    """(x - min) / (max - min); 0 when max equals min."""
    return F.when(hi == lo, F.lit(0.0)).otherwise(
        (F.col(c) - lo).cast("double") / (hi - lo).cast("double")
    )


# Ranges used to rank distinct scores in parallel; bounds the offset table.
RANK_RANGES = 256


def average_rank_percentile(
    df: DataFrame, score: str, out: str = "percentil", ranges: int = RANK_RANGES
) -> DataFrame:
    """Mean 1-based ascending rank of ``score`` divided by the row count.

    Tied scores share their mean rank. Ranking runs over the distinct scores
    (one row each, with their multiplicity). A quantile sketch cuts them into
    ``ranges`` of similar numbers of scores, however the values are spread;
    each range ranks its own scores, and a table of at most ``ranges`` rows
    gives how many rows lie in the ranges below. That table is the only thing
    broadcast, and its size is fixed by ``ranges``.
    """
    freq = df.groupBy(score).agg(F.count(F.lit(1)).alias("__k"))
    cuts = F.percentile_approx(score, [i / ranges for i in range(1, ranges)], 100 * ranges)
    totals = freq.agg(F.struct(cuts.alias("cuts"), F.sum("__k").alias("n"))).scalar()
    below = F.size(F.filter(F.col("__totals")["cuts"], lambda cut: cut < F.col(score)))
    binned = freq.withColumn("__totals", totals).withColumn("__b", F.greatest(below, F.lit(0)))
    offsets = binned.groupBy("__b").agg(F.sum("__k").alias("__bk")).select(
        "__b",
        F.coalesce(
            F.sum("__bk").over(Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__before_range"),
    )
    inside = F.coalesce(
        F.sum("__k").over(
            Window.partitionBy("__b").orderBy(F.col(score).asc()).rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.lit(0),
    )
    ranked = (
        binned.withColumn("__below_in_range", inside)
        .join(F.broadcast(offsets), on="__b")
        .select(
            score,
            (
                (F.col("__before_range") + F.col("__below_in_range") + (F.col("__k") + 1) / 2.0)
                / F.col("__totals")["n"].cast("double")
            ).alias(out),
        )
    )
    return df.join(ranked, on=score, how="left")
