"""Column expressions that split whole texts into words."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space: blank, tab, line feed, vertical tab, form feed, return.
SPACES = " \t\n\x0b\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def spaced(text: Column) -> Column:
    """The words of a text with one blank between them; null counts as empty.

    Replacing single characters and splitting on a blank is several times
    faster than splitting on a regular expression, which only runs where
    white space repeats.
    """
    t = F.coalesce(text, F.lit(""))
    for space in SPACES[1:]:
        t = F.replace(t, F.lit(space), F.lit(" "))
    return F.trim(t)


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    return bind(
        spaced(text),
        lambda t: F.when(t == "", F.array().cast("array<string>"))
        .when(F.contains(t, F.lit("  ")), F.split(F.regexp_replace(t, " +", " "), " "))
        .otherwise(F.split(t, " ")),
    )


def word_count(text: Column) -> Column:
    """How many words ``words`` finds, from the blanks between them."""
    return bind(
        bind(spaced(text), lambda t: F.when(F.contains(t, F.lit("  ")), F.regexp_replace(t, " +", " ")).otherwise(t)),
        lambda t: F.when(t == "", F.lit(0)).otherwise(
            F.octet_length(t) - F.octet_length(F.replace(t, F.lit(" "), F.lit(""))) + 1
        ),
    ).cast("long")


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it.

    Inside a lambda function a repeated expression would run again for every
    element of the array.
    """
    return F.get(F.transform(F.array(value), lambda x: use(x)), 0)


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z only. ``lower`` does the same, faster, where every character is ASCII."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower())
    )


#: ASCII characters that are neither letters nor digits.
MARKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def split_at_marks(text: Column) -> Column:
    """The parts between runs of marks, in lower case, always with an empty part at
    the end and one more at the start of a text that starts with a mark."""
    return F.split(F.concat(lower_ascii(F.coalesce(text, F.lit(""))), F.lit(" ")), MARKS)


def plain_words(text: Column) -> Column:
    """Lower-case runs of ASCII letters and digits and of all characters beyond ASCII."""
    return F.filter(split_at_marks(text), lambda w: w != "")
