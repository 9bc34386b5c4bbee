"""Column expressions shared by the operators: parsing, rounding, vote classes."""

from plenary.functions.temporal import parse_instant, parse_iso_date, parse_iso_timestamp
from plenary.functions.numeric import round_half_away
from plenary.functions.votes import NO_VOTES, YES_VOTES, is_no, is_yes

__all__ = [
    "parse_instant",
    "parse_iso_date",
    "parse_iso_timestamp",
    "round_half_away",
    "YES_VOTES",
    "NO_VOTES",
    "is_yes",
    "is_no",
]
