"""The language of whole texts, with the spans of texts that mix several.

Every word gets a score per language from its letter triples, learned from
labelled texts. Languages that hardly use the word's script are left out.
The best labelling of all words, where each change of language costs a fixed
penalty, gives the spans; the language with the most letters is the text's.

A null text or one without letters has the language ``und`` and score 0, and
so has every text if there is nothing to learn from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
#: Texts per language that the model is fitted on, at most.
SAMPLE = 2000
#: Cells into which letter triples are hashed.
CELLS = 1 << 16
#: What a change of language costs, in units of log-likelihood.
SWITCH = 12.0
#: A language is left out for scripts that make up less than this share of its letters.
SCRIPT_SHARE = 0.01

#: First and last code point of script ranges.
SCRIPTS = {
    "Latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F)],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Tamil": [(0xB80, 0xBFF)],
    "Thai": [(0xE00, 0xE7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Ethiopic": [(0x1200, 0x137F)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x2FA1F)],
}


@dataclass
class Letters:
    """Per code point: its lower case if it is a letter, else 0; and its script's number, 0 for others."""

    lower: np.ndarray
    script: np.ndarray

    @classmethod
    def table(cls) -> Letters:
        lower = np.zeros(0x110000, dtype=np.uint32)
        for point in range(0x110000):
            c = chr(point)
            if c.isalpha():
                small = c.lower()
                lower[point] = ord(small) if len(small) == 1 else point
        script = np.zeros(0x110000, dtype=np.uint8)
        for number, ranges in enumerate(SCRIPTS.values(), start=1):
            for first, last in ranges:
                script[first : last + 1] = number
        return cls(lower, script)

    def read(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Cell of the triple around each letter, its script, its offset, and where words start among the letters."""
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        c = np.zeros(len(points) + 2, dtype=np.uint32)
        c[1:-1] = self.lower[points]
        at = np.flatnonzero(c)
        # Any odd factors will do; they spread the triples over the cells.
        mixed = c[at - 1] * np.uint32(0x9E3779B1) ^ c[at] * np.uint32(0x85EBCA77) ^ c[at + 1] * np.uint32(0xC2B2AE3D)
        cells = (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(16)
        return cells, self.script[points[at - 1]], at - 1, np.flatnonzero(c[at - 1] == 0)


@dataclass
class Model:
    languages: list[str]
    #: Log-likelihood of each cell and language, as a difference from the mean over languages.
    scores: np.ndarray
    #: Penalty by script and language: 0, or very large where the language is left out.
    excluded: np.ndarray
    letters: Letters


def sample(labelled: DataFrame, per_language: int = SAMPLE) -> DataFrame:
    """At most ``per_language`` texts of each ``lang``, picked by the hash of ``doc_id``."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = (
        labelled.where(F.col("lang").isNotNull()).select("doc_id", "lang").distinct()
        .withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= per_language).drop("_rank")
    )
    return labelled.select("doc_id", "lang", "text").join(picked, ["doc_id", "lang"]).select("lang", "text")


def train(labelled: DataFrame, per_language: int = SAMPLE) -> Model:
    """Count letter triples and scripts per language in a sample of ``doc_id``, ``lang`` and ``text``."""
    letters = Letters.table()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                cells, scripts, _, _ = letters.read(text or "")
                total = totals.setdefault(lang, np.zeros(CELLS + 256, dtype=np.int64))
                total += np.bincount(np.concatenate([cells, CELLS + scripts.astype(np.int64)]), minlength=CELLS + 256)
        for lang, total in totals.items():
            cell = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "cell": cell, "n": total[cell]})

    counted = sample(labelled, per_language).mapInPandas(count, "lang string, cell long, n long")
    rows = counted.groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((CELLS + 256, len(languages)))
    counts[rows["cell"], rows["lang"].map(languages.index).astype(int)] = rows["n"]
    triples, scripts = counts[:CELLS] + 0.5, counts[CELLS:]
    scores = np.log(triples / triples.sum(axis=0))
    left_out = scripts < SCRIPT_SHARE * np.maximum(1, scripts.sum(axis=0))
    left_out[left_out.all(axis=1)] = False  # nobody's script: any language may use it
    return Model(languages, (scores - scores.mean(axis=1, keepdims=True)).astype(np.float32), np.where(left_out, 1e4, 0).astype(np.float32), letters) if languages else Model([], scores, scores, letters)


def best_path(scores: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The labelling of all words with the highest sum of scores less ``switch`` for each change (Viterbi)."""
    single = int(scores.sum(axis=0).argmax())
    if scores.shape[1] == 1:
        return np.full(len(scores), single)
    # Leaving the best single label can only pay if some stretch gains more than one change costs.
    gain = np.concatenate([[0.0], np.cumsum(np.delete(scores, single, axis=1).max(axis=1) - scores[:, single])])
    if (gain - np.minimum.accumulate(gain)).max() <= switch:
        return np.full(len(scores), single)
    labels = range(scores.shape[1])
    value, origins = scores[0].tolist(), []
    for row in scores[1:].tolist():
        top = max(labels, key=value.__getitem__)
        floor = value[top] - switch
        origin = [i if value[i] >= floor else top for i in labels]
        value = [max(value[i], floor) + row[i] for i in labels]
        origins.append(origin)
    path = [max(labels, key=value.__getitem__)]
    for origin in reversed(origins):
        path.append(origin[path[-1]])
    return np.array(path[::-1])


def label(model: Model, text: str | None, switch: float = SWITCH) -> tuple[str, float, list[dict]]:
    """Language, the share of letters in it, and the spans (language, first character, length)."""
    cells, scripts, at, starts = model.letters.read(text or "")
    if not len(at) or not model.languages:
        return UNDETERMINED, 0.0, []
    scores = np.add.reduceat(model.scores[cells], starts, axis=0) - model.excluded[scripts[starts]]
    path = best_path(scores, switch)
    weight = np.bincount(path, np.diff(np.append(starts, len(at))), minlength=len(model.languages))
    first = np.flatnonzero(np.diff(path, prepend=-1))
    ends = at[np.append(starts[first[1:]], len(at)) - 1] + 1
    spans = [
        {"lang": model.languages[path[i]], "start": int(begin), "length": int(end - begin)}
        for i, begin, end in zip(first, at[starts[first]], ends)
    ]
    return model.languages[int(weight.argmax())], float(weight.max() / weight.sum()), spans


def identify(text: Column, model: Model, switch: float = SWITCH) -> Column:
    """A struct of ``lang``, ``score`` and ``spans`` for each whole text."""
    @F.pandas_udf("lang string, score double, spans array<struct<lang:string,start:int,length:int>>")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([label(model, t, switch) for t in texts], columns=["lang", "score", "spans"])

    return of(text)
