"""Vote classes used by the cohesion metrics.

A yes vote is the exact text 'Sim'. A no vote is 'Não' or its unaccented
spelling 'Nao', both of which occur in landed data. Every other value
(abstention, obstruction, 'Artigo 17', null, case or spacing variants) is
neither yes nor no.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact vote texts counted as yes and as no.
YES_VOTES = ("Sim",)
NO_VOTES = ("Não", "Nao")


def is_yes(c: Column | str, values: tuple[str, ...] = YES_VOTES) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.isin(*values)


def is_no(c: Column | str, values: tuple[str, ...] = NO_VOTES) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.isin(*values)
