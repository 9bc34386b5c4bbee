"""Date and time parsing that never depends on the session time zone.

Landed dates are zone-less ISO text of mixed precision
(``yyyy-MM-dd``, ``yyyy-MM-ddTHH:mm``, ``yyyy-MM-ddTHH:mm:ss[.fff]``).
They are split with a regular expression and rebuilt with
``try_make_timestamp`` in an explicit source zone, so bad text (including
impossible dates such as 2024-02-31) becomes null instead of failing the job,
and every precision parses in one column. Each parser is one SQL expression,
so building it costs a single call into the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd, optionally followed by T and HH:mm, optionally :ss and a fraction.
ISO_LOCAL = "^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:T([0-9]{2}):([0-9]{2})(?::([0-9]{2}(?:[.][0-9]{1,9})?))?)?$"

# A date, alone or followed by T and a time of day.
ISO_DATE_PREFIX = "^[0-9]{4}-[0-9]{2}-[0-9]{2}(?:T[0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:[.][0-9]{1,9})?)?)?$"


def _ref(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def timestamp_sql(name: str, source_tz: str = "UTC") -> str:
    """SQL text parsing column ``name`` as zone-less ISO text in ``source_tz``."""
    c = _ref(name)

    def part(i: int, default: str = "0") -> str:
        return f"coalesce(nullif(regexp_extract({c}, '{ISO_LOCAL}', {i}), ''), '{default}')"

    sec = f"CAST({part(6)} AS DECIMAL(16,6))"
    tz = source_tz.replace("'", "")
    # A seconds field of 60 would roll over to the next minute; it is not valid ISO text.
    return (
        f"CAST(CASE WHEN {c} RLIKE '{ISO_LOCAL}' AND {sec} < 60 THEN try_make_timestamp("
        f"CAST({part(1)} AS INT), CAST({part(2)} AS INT), CAST({part(3)} AS INT), "
        f"CAST({part(4)} AS INT), CAST({part(5)} AS INT), {sec}, '{tz}') END AS TIMESTAMP)"
    )


def date_sql(name: str) -> str:
    """SQL text parsing column ``name`` when it starts with a valid ``yyyy-MM-dd``."""
    c = _ref(name)
    return (
        f"CAST(CASE WHEN {c} RLIKE '{ISO_DATE_PREFIX}' "
        f"THEN try_to_date(substring({c}, 1, 10), 'yyyy-MM-dd') END AS DATE)"
    )


def parse_iso_timestamp(name: str, source_tz: str = "UTC") -> Column:
    """Zone-less ISO text read in ``source_tz`` -> TIMESTAMP, null when invalid."""
    return F.expr(timestamp_sql(name, source_tz))


def parse_iso_date(name: str) -> Column:
    """Text starting with a valid ``yyyy-MM-dd`` (alone or with a time) -> DATE."""
    return F.expr(date_sql(name))


def parse_instant(c: Column | str) -> Column:
    """ISO-8601 text with an offset (the lineage ``ingest_ts``) -> TIMESTAMP instant."""
    c = F.col(c) if isinstance(c, str) else c
    return c.try_cast("timestamp")
