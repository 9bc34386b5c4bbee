"""Silver -> gold: star schema and analytic tables.

Every function takes silver DataFrames and returns a lazy DataFrame. Joins
to dimensions are plain equi-joins (adaptive execution broadcasts a side
whose measured size is under the threshold and splits skewed partitions
otherwise); facts are aggregated before they are joined whenever the result
only needs per-key totals.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plenary.functions.votes import NO_VOTES, YES_VOTES, is_no, is_yes
from plenary.operators.columns import select_existing
from plenary.operators.metrics import (
    average_rank_percentile,
    cohesion,
    group_zscore,
    herfindahl,
    mean_cohesion,
    minmax_scaled,
)
from plenary.operators.skew import TASK, salted_inner_join
from plenary.session import written

WHO = ("id_deputado", "nome", "sigla_partido", "sigla_uf")


def _who(members: DataFrame) -> DataFrame:
    return members.select(*WHO)


def utc_wall_clock(ts: Column | str) -> Column:
    """An instant as its UTC wall-clock time, whatever the session zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.convert_timezone(None, F.lit("UTC"), ts)


# ----------------------------------------------------------------- dimensions


def dim_member(members: DataFrame) -> DataFrame:
    return select_existing(
        members, ["id_deputado", "nome", "sigla_partido", "sigla_uf", "id_legislatura", "email"]
    )


def dim_party(parties: DataFrame) -> DataFrame:
    return select_existing(parties, ["id_partido", "sigla_partido", "nome_partido"])


def dim_caucus(caucuses: DataFrame) -> DataFrame:
    return select_existing(caucuses, ["id_frente", "nome_frente", "id_legislatura"])


def dim_body(bodies: DataFrame) -> DataFrame:
    return select_existing(
        bodies, ["id_orgao", "sigla_orgao", "nome_orgao", "tipo_orgao", "cod_tipo_orgao"]
    )


def dim_event(events: DataFrame) -> DataFrame:
    return select_existing(
        events, ["id_evento", "data_hora_inicio", "data_hora_fim", "descricao_tipo", "situacao"]
    )


# ---------------------------------------------------------------------- facts


def fact_vote(votes: DataFrame) -> DataFrame:
    return select_existing(votes, ["id_votacao", "id_deputado", "tipo_voto", "data_registro_voto"])


def fact_attendance(attendance: DataFrame) -> DataFrame:
    return select_existing(attendance, ["id_evento", "id_deputado", "sigla_partido", "sigla_uf"])


def fact_expense(expenses: DataFrame) -> DataFrame:
    return select_existing(
        expenses,
        [
            "id_deputado",
            "ano",
            "mes",
            "tipo_despesa",
            "valor_liquido",
            "nome_fornecedor",
            "cnpj_fornecedor",
            "data_documento",
            "cod_documento",
        ],
    )


# -------------------------------------------------------------------- caucuses


def caucus_atlas(caucus_members: DataFrame, members: DataFrame, caucuses: DataFrame) -> DataFrame:
    """Every membership with the member's (not the page's) party and state and the caucus name."""
    return (
        caucus_members.select("id_frente", "id_deputado")
        .join(_who(members), on="id_deputado", how="left")
        .join(caucuses.select("id_frente", "nome_frente", "id_legislatura"), on="id_frente", how="left")
        .select("id_frente", *WHO, "nome_frente", "id_legislatura")
    )


def caucus_diversity(atlas: DataFrame) -> DataFrame:
    """Herfindahl index of party shares per caucus, with member, party and state counts.

    A null party is one more share bucket but not a party; a null state
    counts as one state.
    """
    hhi = herfindahl(atlas, "id_frente", "sigla_partido").select(
        "id_frente", "hhi", F.col("n_categories").alias("n_partidos")
    )
    counts = atlas.groupBy("id_frente").agg(
        F.max("nome_frente").alias("nome_frente"),
        F.count(F.lit(1)).alias("n_membros"),
        (
            F.count_distinct("sigla_uf")
            + F.max(F.col("sigla_uf").isNull().cast("int"))
        ).alias("n_ufs"),
    )
    return counts.join(hhi, on="id_frente").select(
        "id_frente",
        "nome_frente",
        "n_membros",
        "n_partidos",
        F.col("n_ufs").cast("bigint").alias("n_ufs"),
        "hhi",
    )


def caucus_party_state_counts(atlas: DataFrame) -> DataFrame:
    """Memberships per (caucus, member's party, member's state), with each cell's share."""
    cells = atlas.groupBy("id_frente", "sigla_partido", "sigla_uf").agg(
        F.max("nome_frente").alias("nome_frente"), F.count(F.lit(1)).alias("n_membros")
    )
    per_caucus = Window.partitionBy("id_frente")
    return cells.select(
        "id_frente",
        F.max("nome_frente").over(per_caucus).alias("nome_frente"),
        "sigla_partido",
        "sigla_uf",
        "n_membros",
        (F.col("n_membros") / F.sum("n_membros").over(per_caucus)).cast("double").alias("share"),
    )


def top_members_by_caucuses(atlas: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` members with the most memberships (known members with party and state)."""
    known = atlas
    for c in WHO:
        known = known.filter(F.col(c).isNotNull())
    return (
        known.groupBy(*WHO)
        .agg(F.count(F.lit(1)).alias("n_frentes"))
        .orderBy(F.col("n_frentes").desc(), F.col("id_deputado").asc())
        .limit(top)
    )


def caucus_overlap(caucus_members: DataFrame) -> DataFrame:
    """Shared members and Jaccard similarity for every caucus pair sharing a member.

    The pair counts come from a self-join of the membership bridge on the
    member. Each task gets whole pairs of caucuses and counts them where they
    are joined, so a member who sits in most caucuses is spread over many
    tasks. Memberships carry their caucus's size into the join.
    """
    m = (
        caucus_members.select("id_frente", "id_deputado")
        .filter(F.col("id_frente").isNotNull() & F.col("id_deputado").isNotNull())
        .distinct()
    )
    m = m.join(m.groupBy("id_frente").agg(F.count(F.lit(1)).alias("__size")), "id_frente")
    a = m.select("id_deputado", F.col("id_frente").alias("id_frente_a"), F.col("__size").alias("__sa"))
    b = m.select("id_deputado", F.col("id_frente").alias("id_frente_b"), F.col("__size").alias("__sb"))
    return (
        salted_inner_join(a, b, "id_deputado", spread=["id_frente_b"], together=["id_frente_a"])
        .filter(F.col("id_frente_a") < F.col("id_frente_b"))
        .groupBy(TASK, "id_frente_a", "id_frente_b")
        .agg(F.count(F.lit(1)).alias("n_comuns"), F.max(F.col("__sa") + F.col("__sb")).alias("__sizes"))
        .select(
            "id_frente_a",
            "id_frente_b",
            "n_comuns",
            (F.col("n_comuns").cast("double") / (F.col("__sizes") - F.col("n_comuns")).cast("double")).alias("jaccard"),
        )
    )


# ----------------------------------------------------------------- attendance


def attendance_rate(attendance: DataFrame, events: DataFrame, members: DataFrame) -> DataFrame:
    """Attendances of each attending member over all distinct events."""
    total = events.agg(F.count_distinct("id_evento")).scalar()
    per_member = (
        attendance.filter(F.col("id_deputado").isNotNull())
        .groupBy("id_deputado")
        .agg(F.count(F.lit(1)).alias("n_presencas"))
    )
    return (
        per_member.join(_who(members), on="id_deputado", how="left")
        .withColumn("total_eventos", total)
        .filter(F.col("total_eventos") > 0)
        .select(
            *WHO,
            "n_presencas",
            "total_eventos",
            (F.col("n_presencas") / F.col("total_eventos")).cast("double").alias("taxa_presenca"),
        )
    )


def attendance_rate_by_event_type(attendance: DataFrame, events: DataFrame) -> DataFrame:
    """Attendance of each member within each event type, over that type's events."""
    typed = events.filter(F.col("descricao_tipo").isNotNull()).select("id_evento", "descricao_tipo")
    per_type = typed.groupBy("descricao_tipo").agg(F.count(F.lit(1)).alias("total_tipo"))
    present = (
        attendance.filter(F.col("id_deputado").isNotNull())
        .select("id_evento", "id_deputado")
        .join(typed, on="id_evento")
        .groupBy("id_deputado", "descricao_tipo")
        .agg(F.count(F.lit(1)).alias("n_presencas"))
    )
    return present.join(per_type, on="descricao_tipo").select(
        "id_deputado",
        "descricao_tipo",
        "n_presencas",
        "total_tipo",
        (F.col("n_presencas") / F.col("total_tipo")).cast("double").alias("taxa_presenca"),
    )


# --------------------------------------------------------------------- events


def weekly_event_density(events: DataFrame) -> DataFrame:
    """Events per ISO week-based year and ISO week of their UTC start."""
    start = utc_wall_clock("data_hora_inicio")
    return (
        events.filter(F.col("data_hora_inicio").isNotNull())
        .select(
            F.date_part(F.lit("YEAROFWEEK"), start).cast("int").alias("ano"),
            F.date_part(F.lit("WEEK"), start).cast("int").alias("semana"),
        )
        .groupBy("ano", "semana")
        .agg(F.count(F.lit(1)).alias("qtd_eventos"))
    )


def upcoming_events(events: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Events starting strictly after ``as_of`` (default: now)."""
    as_of = as_of or datetime.now(timezone.utc)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    return events.filter(F.col("data_hora_inicio") > F.lit(as_of).cast("timestamp"))


def events_per_body(events: DataFrame, bodies: DataFrame) -> DataFrame:
    """Events promoted by each body listed on them, with the first and last start."""
    listed = events.select(
        "id_evento", "data_hora_inicio", F.explode("orgaos").alias("__o")
    ).select(F.col("__o.id").alias("id_orgao"), "id_evento", "data_hora_inicio")
    per_body = (
        listed.filter(F.col("id_orgao").isNotNull())
        .groupBy("id_orgao")
        .agg(
            F.count_distinct("id_evento").alias("qtd_eventos"),
            F.min("data_hora_inicio").alias("primeiro_evento"),
            F.max("data_hora_inicio").alias("ultimo_evento"),
        )
    )
    return per_body.join(
        bodies.select("id_orgao", "sigla_orgao", "nome_orgao"), on="id_orgao", how="left"
    ).select("id_orgao", "sigla_orgao", "nome_orgao", "qtd_eventos", "primeiro_evento", "ultimo_evento")


# ---------------------------------------------------------------------- votes


def ballot_cohesion(
    votes: DataFrame, yes: tuple[str, ...] = YES_VOTES, no: tuple[str, ...] = NO_VOTES
) -> DataFrame:
    """Per ballot and party on the vote record: yes, no, total and majority share."""
    return cohesion(votes, "id_votacao", "sigla_partido", "tipo_voto", yes, no).select(
        "id_votacao", "sigla_partido", "Sim", "Nao", "total", "alinhamento"
    )


def party_cohesion(
    votes: DataFrame, yes: tuple[str, ...] = YES_VOTES, no: tuple[str, ...] = NO_VOTES
) -> DataFrame:
    """Mean cohesion of each party over ballots where it cast two or more yes/no votes."""
    return mean_cohesion(ballot_cohesion(votes, yes, no), "sigla_partido")


def caucus_cohesion(
    votes: DataFrame,
    caucus_members: DataFrame,
    caucuses: DataFrame,
    yes: tuple[str, ...] = YES_VOTES,
    no: tuple[str, ...] = NO_VOTES,
) -> DataFrame:
    """Mean cohesion of each caucus, each vote counted once per caucus of its member.

    Only yes/no votes can change a count, so the others are dropped before the
    many-to-many join. Each task of the join gets all votes of its ballots and
    caucuses and counts them on the spot.
    """
    yes_no = votes.filter(
        F.col("id_votacao").isNotNull() & (is_yes("tipo_voto", yes) | is_no("tipo_voto", no))
    ).select("id_votacao", "id_deputado", "tipo_voto")
    bridge = caucus_members.filter(F.col("id_frente").isNotNull()).select("id_frente", "id_deputado")
    paired = salted_inner_join(yes_no, bridge, "id_deputado", spread=["id_frente"], together=["id_votacao"])
    per_ballot = cohesion(paired, "id_votacao", "id_frente", "tipo_voto", yes, no, within=[TASK])
    return (
        mean_cohesion(per_ballot, "id_frente")
        .join(caucuses.select("id_frente", "nome_frente"), on="id_frente", how="left")
        .select("id_frente", "alinhamento_medio", "qtd_votacoes", "nome_frente")
    )


def cohesion_comparison(caucus_c: DataFrame, party_c: DataFrame) -> DataFrame:
    """One row: do caucuses vote more cohesively than parties, on average?"""
    caucus = caucus_c.agg(
        F.struct(
            F.avg("alinhamento_medio").alias("m"), F.count(F.lit(1)).alias("n")
        )
    ).scalar()
    return party_c.agg(
        F.avg("alinhamento_medio").alias("media_partidos"),
        F.count(F.lit(1)).alias("n_partidos"),
    ).select(
        caucus["m"].cast("double").alias("media_frentes"),
        caucus["n"].cast("bigint").alias("n_frentes"),
        "media_partidos",
        "n_partidos",
        (caucus["m"] > F.col("media_partidos")).alias("frentes_mais_coesas"),
    )


def vote_absenteeism(
    members: DataFrame, ballots: DataFrame, votes: DataFrame, mode: str = "all"
) -> DataFrame:
    """Ballots each member missed out of all ballots held.

    ``mode='all'`` counts every ballot, symbolic ones included;
    ``'with_votes'`` counts only ballots that have votes.
    """
    if mode == "all":
        total = ballots.agg(F.count_distinct("id_votacao")).scalar()
    elif mode == "with_votes":
        total = votes.agg(F.count_distinct("id_votacao")).scalar()
    else:
        raise ValueError(f"unknown mode {mode!r}")
    voted = (
        votes.filter(F.col("id_votacao").isNotNull() & F.col("id_deputado").isNotNull())
        .groupBy("id_deputado")
        .agg(F.count_distinct("id_votacao").alias("n_votou"))
    )
    return (
        _who(members)
        .join(voted, on="id_deputado", how="left")
        .withColumn("__total", total)
        .filter(F.col("__total") > 0)
        .select(
            *WHO,
            F.coalesce("n_votou", F.lit(0)).cast("bigint").alias("n_votou"),
            (F.col("__total") - F.coalesce("n_votou", F.lit(0))).cast("bigint").alias("n_ausencias"),
            (
                (F.col("__total") - F.coalesce("n_votou", F.lit(0))) / F.col("__total")
            ).cast("double").alias("taxa_ausencia"),
        )
    )


# ------------------------------------------------------------------- expenses


def supplier_ranking(expenses: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` (tax id, name) suppliers by net total, with document and member counts."""
    return (
        expenses.groupBy("cnpj_fornecedor", "nome_fornecedor")
        .agg(
            F.coalesce(F.sum("valor_liquido"), F.lit(0)).cast("decimal(28,2)").alias("valor_total"),
            F.count("cod_documento").alias("qtd_documentos"),
            F.count_distinct("id_deputado").alias("qtd_deputados"),
        )
        .orderBy(
            F.col("valor_total").desc(),
            F.col("cnpj_fornecedor").asc_nulls_last(),
            F.col("nome_fornecedor").asc_nulls_last(),
        )
        .limit(top)
    )


def monthly_party_spend(expenses: DataFrame, members: DataFrame) -> DataFrame:
    """Net spend and document count per filing (year, month) and member's party.

    Spend of members with no party, or unknown to the member table, is left
    out. Expenses are first reduced to one row per (member, year, month), so
    the join to the member table moves per-member totals, not documents.
    """
    per_member = expenses.groupBy("id_deputado", "ano", "mes").agg(
        F.sum("valor_liquido").alias("__v"), F.count("cod_documento").alias("__q")
    )
    return (
        per_member.join(members.select("id_deputado", "sigla_partido"), on="id_deputado")
        .filter(F.col("sigla_partido").isNotNull())
        .groupBy("ano", "mes", "sigla_partido")
        .agg(
            F.coalesce(F.sum("__v"), F.lit(0)).cast("decimal(28,2)").alias("total"),
            F.sum("__q").cast("bigint").alias("qtd"),
        )
    )


def expense_outliers(
    expenses: DataFrame, members: DataFrame, z_thresh: float = 3.0, min_group: int | None = None
) -> DataFrame:
    """Expenses more than ``z_thresh`` sample deviations from their (category, state) mean.

    With ``min_group`` only groups of at least that many values can flag an
    expense (with the row itself included, a threshold of 3 already needs 11).
    """
    enriched = expenses.join(_who(members), on="id_deputado", how="left")
    scored = group_zscore(enriched, ["tipo_despesa", "sigla_uf"], "valor_liquido", min_group)
    return scored.filter(F.abs(F.col("zscore")) > z_thresh).select(
        "id_deputado",
        "cod_documento",
        "nome",
        "sigla_partido",
        "sigla_uf",
        "tipo_despesa",
        "valor_liquido",
        "media_grupo",
        "desvio_grupo",
        "zscore",
        "nome_fornecedor",
        "cnpj_fornecedor",
        "data_documento",
    )


def top_expenses_by_category(expenses: DataFrame, members: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` largest expenses per category, ranked 1..top without shared ranks.

    The rank filter becomes a per-partition group limit before the shuffle,
    so each category moves at most ``top`` rows per input partition; member
    names are joined to the kept rows only.
    """
    w = Window.partitionBy("tipo_despesa").orderBy(
        F.col("valor_liquido").desc(),
        F.col("id_deputado").asc_nulls_last(),
        F.col("cod_documento").asc_nulls_last(),
    )
    kept = (
        expenses.filter(F.col("tipo_despesa").isNotNull() & F.col("valor_liquido").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= top)
    )
    return kept.join(_who(members), on="id_deputado", how="left").select(
        "tipo_despesa",
        F.col("rank").cast("int").alias("rank"),
        "id_deputado",
        "cod_documento",
        "nome",
        "sigla_partido",
        "sigla_uf",
        "valor_liquido",
        "nome_fornecedor",
        "cnpj_fornecedor",
        "data_documento",
    )


def supplier_concentration(expenses: DataFrame, members: DataFrame) -> DataFrame:
    """How concentrated each member's reimbursed documents are on few suppliers.

    Per member: documents, distinct supplier tax ids (a missing id is one
    more supplier), the Herfindahl index of document shares per supplier,
    and the supplier with the most documents (ties go to the smaller tax id)
    with its share. A member who files most documents with one supplier is a
    common audit lead. Stacked aggregations: (member, supplier) counts first,
    combined map-side, then one row per member.
    """
    per_supplier = (
        expenses.filter(F.col("id_deputado").isNotNull())
        .groupBy("id_deputado", "cnpj_fornecedor")
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    top = F.min(F.struct(
        (-F.col("__n")).alias("neg"),
        F.col("cnpj_fornecedor").isNull().alias("missing"),
        F.col("cnpj_fornecedor").alias("cnpj"),
        F.col("__n").alias("n"),
    ))
    per_member = per_supplier.groupBy("id_deputado").agg(
        F.sum("__n").alias("n_documentos"),
        F.count(F.lit(1)).alias("n_fornecedores"),
        F.sum(F.col("__n") * F.col("__n")).alias("__sq"),
        top.alias("__top"),
    )
    return per_member.join(_who(members), on="id_deputado", how="left").select(
        *WHO,
        F.col("n_documentos").cast("bigint").alias("n_documentos"),
        "n_fornecedores",
        (F.col("__sq").cast("double") / (F.col("n_documentos").cast("double") ** 2)).alias("hhi"),
        F.col("__top.cnpj").alias("fornecedor_principal"),
        (F.col("__top.n") / F.col("n_documentos")).cast("double").alias("participacao_principal"),
    )


# Modified z-score cut-off and the factor that makes the median absolute
# deviation estimate a normal standard deviation.
ROBUST_Z_THRESH = 3.5
MAD_TO_SIGMA = 1.4826


def expense_monthly_outliers(
    expenses: DataFrame, members: DataFrame, z_thresh: float = ROBUST_Z_THRESH
) -> DataFrame:
    """Filing months in which a member's net spend is far above the member's own norm.

    Each member's spend is summed per filing (year, month); the member's
    median month and median absolute deviation give a robust z-score,
    (total - median) / (1.4826 * MAD), which one huge month cannot mask the
    way it inflates a standard deviation. Months above ``z_thresh`` are
    kept; a member with MAD 0 has no score. The exact medians run per member
    over that member's months, so no group grows beyond the number of months
    in the data.
    """
    monthly = (
        expenses.filter(F.col("id_deputado").isNotNull())
        .groupBy("id_deputado", "ano", "mes")
        .agg(F.coalesce(F.sum("valor_liquido"), F.lit(0)).cast("double").alias("total"))
    )
    center = monthly.groupBy("id_deputado").agg(
        F.median("total").alias("mediana"), F.count(F.lit(1)).alias("n_meses")
    )
    spread = (
        monthly.join(center, on="id_deputado")
        .withColumn("__dev", F.abs(F.col("total") - F.col("mediana")))
        .groupBy("id_deputado")
        .agg(F.median("__dev").alias("mad"))
    )
    scored = (
        monthly.join(center, on="id_deputado")
        .join(spread, on="id_deputado")
        .withColumn(
            "z_robusto",
            F.when(
                F.col("mad") > 0,
                (F.col("total") - F.col("mediana")) / (F.lit(MAD_TO_SIGMA) * F.col("mad")),
            ),
        )
        .filter(F.col("z_robusto") > z_thresh)
    )
    return scored.join(_who(members), on="id_deputado", how="left").select(
        *WHO, "ano", "mes", "total", "mediana", "mad", "n_meses", "z_robusto"
    )


# --------------------------------------------------------------------- bodies

# Name fragments that mark a committee of inquiry, matched anywhere in the
# name with Unicode case folding.
INQUIRY_PATTERN = r"(?iu)(CPI|CPMI|Inquérito|Inquerito)"
INQUIRY_DEADLINE_DAYS = 180


def inquiry_audit(bodies: DataFrame) -> DataFrame:
    """Committees of inquiry, their duration in days and whether they ran past 180 days."""
    dur = F.datediff("data_fim", "data_inicio")
    return bodies.filter(F.col("nome_orgao").rlike(INQUIRY_PATTERN)).select(
        "id_orgao",
        "sigla_orgao",
        "nome_orgao",
        "tipo_orgao",
        "data_inicio",
        "data_fim",
        dur.cast("int").alias("duracao_dias"),
        F.coalesce(dur > INQUIRY_DEADLINE_DAYS, F.lit(False)).alias("excedeu_prazo"),
    )


# ----------------------------------------------------------------- engagement


def engagement_score(
    members: DataFrame, attendance: DataFrame, votes: DataFrame, percentile: str = "average"
) -> DataFrame:
    """Attendance and vote counts scaled to 0..1 over all members, their mean and percentile.

    ``percentile='average'`` is the mean 1-based rank over the member count
    (ties share their mean rank); ``'percent_rank'`` is Spark's percent_rank.
    """
    pres = attendance.groupBy("id_deputado").agg(F.count(F.lit(1)).alias("__p"))
    vots = votes.groupBy("id_deputado").agg(F.count(F.lit(1)).alias("__v"))
    # The bounds, the ranks and the result all start from these counts.
    base = written(
        _who(members)
        .join(pres, on="id_deputado", how="left")
        .join(vots, on="id_deputado", how="left")
        .select(
            *WHO,
            F.coalesce("__p", F.lit(0)).cast("bigint").alias("n_presencas"),
            F.coalesce("__v", F.lit(0)).cast("bigint").alias("n_votos"),
        ),
        "engagement",
    )
    bounds = base.agg(
        F.struct(
            F.min("n_presencas").alias("p_lo"),
            F.max("n_presencas").alias("p_hi"),
            F.min("n_votos").alias("v_lo"),
            F.max("n_votos").alias("v_hi"),
        )
    ).scalar()
    # One column holds the bounds, so the plan has their subquery once.
    b = F.col("__bounds")
    scored = base.withColumn("__bounds", bounds).withColumns(
        {
            "presencas_norm": minmax_scaled("n_presencas", b["p_lo"], b["p_hi"]),
            "votos_norm": minmax_scaled("n_votos", b["v_lo"], b["v_hi"]),
        }
    ).withColumn("engajamento", (F.col("presencas_norm") + F.col("votos_norm")) / 2.0)
    if percentile == "average":
        ranked = average_rank_percentile(scored, "engajamento")
    elif percentile == "percent_rank":
        ranked = scored.withColumn(
            "percentil", F.percent_rank().over(Window.orderBy("engajamento"))
        )
    else:
        raise ValueError(f"unknown percentile {percentile!r}")
    return ranked.select(
        *WHO,
        "n_presencas",
        "n_votos",
        "presencas_norm",
        "votos_norm",
        "engajamento",
        "percentil",
    )


# -------------------------------------------------------------------- history


def member_party_history(landed_members: DataFrame) -> DataFrame:
    """Type-2 history of each member's party across collection runs.

    Consecutive observations with the same party (null equal to null) form
    one version; a return to an earlier party opens a new one. The window is
    partitioned by member, so each task sorts one member's observations.
    """
    obs = (
        landed_members.select(
            F.col("id").alias("id_deputado"),
            F.col("siglaPartido").alias("sigla_partido"),
            F.col("_audit.ingest_ts").try_cast("timestamp").alias("__t"),
        )
        .filter(F.col("__t").isNotNull())
        .distinct()
    )
    by_time = Window.partitionBy("id_deputado").orderBy("__t", "sigla_partido")
    prev = F.lag(F.struct("sigla_partido")).over(by_time)
    starts = obs.withColumn(
        "__new", prev.isNull() | ~prev["sigla_partido"].eqNullSafe(F.col("sigla_partido"))
    ).filter("__new")
    nxt = F.lead("__t").over(Window.partitionBy("id_deputado").orderBy("__t"))
    return starts.select(
        "id_deputado",
        "sigla_partido",
        F.col("__t").alias("valido_de"),
        nxt.alias("valido_ate"),
    ).withColumn("atual", F.col("valido_ate").isNull())
