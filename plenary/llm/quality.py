"""Rule-based text quality: counts and ratios against a table of thresholds.

Everything is a projection of built-in expressions over the whole text, so no
row leaves its partition and no user function runs. A null or empty text has
no words and fails.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plenary.llm.text import SPACES, bind, words

#: The most frequent function words of English, German, French, Spanish, Portuguese, Italian, Dutch,
#: Polish, Czech, Swedish, Danish, Finnish, Hungarian, Romanian, Turkish and Indonesian, in this order.
STOP_WORDS = """
the of and to in a is that for it with as was on be by at this are from or an not have has
der die das und in zu den von mit ist des im dem ein eine auf für sich nicht als auch es an
de la le et les des du en un une est que dans pour qui sur pas au par avec il ce plus
el los las y se del por con no una su para al lo como más o
os do da em um uma não na dos que com ao
il di che è per non della sono
het van een dat niet voor zijn
w i na się z nie że jest
v je se že to
och att det som är på
og til af ikke
ja on ei että
és egy hogy nem
și să din nu
ve bir bu için ile
dan yang di untuk dengan ini
""".split()
#: Bytes a character above which a text is in another script than Latin.
LATIN_BYTES = 1.3


@dataclass(frozen=True)
class Rule:
    """A ratio of two measures that must stay within its bounds."""

    name: str
    part: str
    whole: str
    least: float | None = None
    most: float | None = None
    #: Whether texts in other scripts pass without the comparison.
    latin_only: bool = False

    def passes(self, measures: Column) -> Column:
        part, whole = measures[self.part], F.greatest(measures[self.whole], F.lit(1))
        bounds = [part >= self.least * whole] if self.least is not None else []
        bounds += [part <= self.most * whole] if self.most is not None else []
        within = reduce(and_, bounds, F.lit(True))
        return within | (measures["word_bytes"] > LATIN_BYTES * measures["word_chars"]) if self.latin_only else within


RULES = (
    Rule("mean word length", "word_chars", "n_words", least=2.5, most=14),
    Rule("symbols a word", "n_symbols", "n_words", most=0.1),
    Rule("share of stop words", "n_stop_words", "n_words", least=0.06, latin_only=True),
    Rule("share of repeated lines", "n_dup_lines", "n_lines", most=0.5),
)


def repeated_words(w: Column) -> Column:
    """Words that lie in a three-word window found twice or more.

    Each window becomes one number, its hash above its position, so that
    sorting plain numbers brings equal windows together. Neighbours count
    once their words are equal too. The work grows with n log n for a text
    of any length.
    """
    n = F.size(w)

    def count(bits: Column) -> Column:
        windows = F.transform(
            F.sequence(F.lit(0), n - 3),
            lambda i: F.call_function("shiftleft", F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)), bits)
            .bitwiseOR(i.cast("long")),
        )
        return bind(F.sort_array(windows), lambda ordered: _covered(w, ordered, bits))

    return F.when(n < 3, F.lit(0)).otherwise(bind(F.length(F.bin(n)), count))


def _covered(w: Column, ordered: Column, bits: Column) -> Column:
    """Distinct word positions under the windows that equal a neighbour."""
    def position(x: Column) -> Column:
        return x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1).cast("int")

    near = F.filter(
        F.sequence(F.lit(0), F.size(ordered) - 1),
        lambda k: F.call_function("shiftrightunsigned", F.get(ordered, k).bitwiseXOR(F.get(ordered, k + 1)), bits) == 0,
    )
    pairs = F.transform(near, lambda k: F.array(position(F.get(ordered, k)), position(F.get(ordered, k + 1))))
    equal = F.filter(pairs, lambda p: F.slice(w, p[0] + 1, 3) == F.slice(w, p[1] + 1, 3))
    return F.size(F.array_distinct(F.flatten(F.transform(F.flatten(equal), lambda i: F.array(i, i + 1, i + 2)))))


def measures(text: Column) -> Column:
    """A struct of the counts that the rules compare, each over the whole text.

    ``n_dup_lines`` counts lines with a word that equal an earlier line of
    the same text; ``n_symbols`` counts characters of ``[#*$%&|<>]``. The text
    is split once, whatever a query does with the struct.
    """
    t = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(t, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")

    def counts(split: Column) -> Column:
        w, filled = split["words"], split["lines"]
        found = {
            "n_words": F.size(w),
            "word_chars": F.char_length(F.array_join(w, "")),
            "word_bytes": F.octet_length(F.array_join(w, "")),
            "n_symbols": F.regexp_count(t, F.lit(r"[#*$%&|<>]")),
            "n_repeat_words": repeated_words(w),
            "n_lines": F.size(filled),
            "n_dup_lines": F.size(filled) - F.size(F.array_distinct(filled)),
            "n_stop_words": F.size(F.filter(w, lambda x: F.lower(x).isin(STOP_WORDS))),
        }
        return F.struct(*(count.cast("long").alias(name) for name, count in found.items()))

    return bind(F.struct(words(text).alias("words"), lines.alias("lines")), counts)


def base_failed(m: Column, least_words: int = 50) -> Column:
    """Too short, or over half of the words repeated in windows."""
    return (m["n_words"] < least_words) | (100 * m["n_repeat_words"] > 50 * m["n_words"])


def passes(m: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The base check and every rule of the table."""
    return reduce(and_, (rule.passes(m) for rule in rules), ~base_failed(m))


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass every rule, with the columns they came with."""
    return docs.where(bind(measures(F.col(text)), passes))
