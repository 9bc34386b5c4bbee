"""Plan child requests from landed parents: which parents, and one request per parent (and year).

Children of the API are fetched per parent id. The parents are taken in
landing order (ascending ingest instant), ballots only when they are roll
calls (their description carries a tally, 'Total:'). A caller may cap them to the
first N per child endpoint, which bounds how many child requests a run makes
against a rate-limited source.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plenary import entities as E
from plenary.functions.temporal import parse_instant

# Text that marks a roll-call ballot in its description.
ROLL_CALL_MARK = "Total:"

CHILDREN = (E.CAUCUS_MEMBERS, E.EXPENSES, E.ATTENDANCE, E.VOTES)

FIRST_YEAR = 2023


def fanout_parent_keys(
    landed: Mapping[str, DataFrame], caps: Mapping[str, int] | None = None
) -> DataFrame:
    """``endpoint, parent_pos, parent_id``: the parents of each child endpoint in landing order.

    An endpoint named in ``caps`` keeps the first N, planned as a bounded
    ordered take; only the kept rows are numbered.
    """
    caps = caps or {}
    parts = []
    for child in CHILDREN:
        parents = landed[child.parent].filter(F.col("id").isNotNull())
        if child is E.VOTES:
            parents = parents.filter(F.col("descricao").contains(ROLL_CALL_MARK))
        kept = parents.select(
            F.col("id").cast("string").alias("parent_id"),
            parse_instant(F.col("_audit.ingest_ts")).alias("__t"),
        )
        order = (F.col("__t").asc_nulls_last(), F.col("parent_id").asc())
        if child.name in caps:
            kept = kept.orderBy(*order).limit(caps[child.name])
        w = Window.orderBy(*order)
        parts.append(
            kept.select(
                F.lit(child.name).alias("endpoint"),
                F.row_number().over(w).cast("int").alias("parent_pos"),
                "parent_id",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fanout_requests(parent_keys: DataFrame, run_year: int) -> DataFrame:
    """One request per (child endpoint, parent position) and, for yearly children, per year."""
    specs = {c.name: c for c in CHILDREN}
    template = F.col("endpoint")
    path_expr = None
    params_expr = None
    years_expr = None
    for name, spec in specs.items():
        cond = template == name
        fixed = F.create_map(*[F.lit(x) for kv in spec.params for x in kv]) if spec.params else None
        with_year = (
            F.map_concat(fixed, F.create_map(F.lit("ano"), F.col("ano").cast("string")))
            if fixed is not None
            else F.create_map(F.lit("ano"), F.col("ano").cast("string"))
        )
        params = with_year if spec.yearly else (fixed if fixed is not None else F.create_map().cast("map<string,string>"))
        years = F.sequence(F.lit(FIRST_YEAR), F.lit(run_year)) if spec.yearly else F.array(F.lit(None).cast("int"))
        path = F.replace(F.lit(spec.path), F.lit("{id}"), F.col("parent_id"))
        path_expr = F.when(cond, path) if path_expr is None else path_expr.when(cond, path)
        params_expr = F.when(cond, params) if params_expr is None else params_expr.when(cond, params)
        years_expr = F.when(cond, years) if years_expr is None else years_expr.when(cond, years)
    per_year = parent_keys.select("endpoint", "parent_pos", "parent_id", F.explode(years_expr).alias("ano"))
    return per_year.select(
        "endpoint",
        "parent_pos",
        "parent_id",
        F.col("ano").cast("int").alias("ano"),
        path_expr.alias("path"),
        params_expr.cast("map<string,string>").alias("params"),
    )
