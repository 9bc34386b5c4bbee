"""Licence statements in documents, by MinHash bands over overlapping windows.

Texts are compared by shingles of five words. A shingle that no template
holds adds nothing to the containment of a template, so only the others take
part, and most text is left out at once. Templates fall into classes of
length; for each class, windows a quarter longer than its templates start at
every quarter of that length. A statement thus fills most of one window, and
their similarity is at least 0.6 when four fifths of the statement are there.

A window is a candidate for a template if one band of their MinHash
signatures is equal. With 16 bands of two rows this happens with probability
1 - (1 - 0.6 ** 2) ** 16, over 0.999. Candidates count once the share of the
template's shingles in the window, counted exactly, reaches the limit.

Notices of related licences share most shingles, so one notice can reach the
limit of several templates. Each place in a text then counts for the match
with the most shingles, and a match that has no place of its own is dropped.

A tag such as ``SPDX-License-Identifier: MIT`` is too short for shingles, so
the tag is repeated behind the identifier before the text is split. Then
every shingle of a tag holds part of the identifier. In an expression with
OR or AND each identifier counts.

A null text or one of fewer than five words has no match. Rows that repeat a
document id are reported as one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plenary.llm.license_texts import LICENSES, TAG
from plenary.llm.storage import broadcast_if_small, written
from plenary.llm.text import split_at_marks

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
BANDS, ROWS = 16, 2
#: Longest template of each class, in shingles.
CLASSES = (4, 8, 16, 32, 64, 128, 256, 512)


def close_tags(text: Column) -> Column:
    """The text with every licence identifier of a tag between two tags."""
    split = F.regexp_replace(text, rf"(?<={TAG}:[^\n]{{0,200}}) (?:OR|AND) ", f" {TAG}: ")
    closed = F.regexp_replace(split, rf"{TAG}:[ \t(]*[A-Za-z0-9.+-]+", f"$0 {TAG} ")
    return F.when(F.contains(text, F.lit(TAG)), closed).otherwise(text)


def shingles(rows: DataFrame, text: str) -> DataFrame:
    """Replace the text by one row per shingle: ``pos`` and its hash ``shingle``."""
    others = [F.col(c) for c in rows.columns if c != text]
    w = F.col("_words")
    hashed = F.transform(
        F.slice(w, 1, F.greatest(F.lit(0), F.size(w) - SHINGLE_WORDS)),
        lambda _, i: F.xxhash64(*(F.get(w, i + k) for k in range(SHINGLE_WORDS))),
    )
    return rows.select(*others, split_at_marks(close_tags(F.col(text))).alias("_words")).select(*others, hashed.alias("_hashes")).select(
        *others, F.posexplode_outer("_hashes").alias("pos", "shingle")
    ).where(F.col("shingle").isNotNull())


def templates(spark: SparkSession, licenses: dict[str, tuple[str, ...]] = LICENSES) -> DataFrame:
    """Rows of ``license``, ``template``, ``size`` (its distinct shingles), ``length`` (its class) and ``shingle``."""
    texts = [(name, n, text) for name, wordings in licenses.items() for n, text in enumerate(wordings)]
    rows = F.explode(F.array(*(F.struct(F.lit(a).alias("license"), F.lit(b).alias("wording"), F.lit(c).alias("text")) for a, b, c in texts)))
    held = shingles(spark.range(1).select(rows.alias("t")).select("t.*"), "text").select("license", "wording", "shingle").distinct()
    sizes = held.groupBy("license", "wording").agg(F.count("*").alias("size"))
    length = F.element_at(F.filter(F.array(*map(F.lit, CLASSES)), lambda c: c >= F.col("size")), 1)
    return held.join(sizes, ["license", "wording"]).withColumns(
        {"length": length, "template": F.concat_ws("/", "license", "wording")}
    ).drop("wording")


def bands(rows: DataFrame, *keys: str) -> DataFrame:
    """One row per group of ``keys`` and band, with the hash of the band's rows."""
    lows = [F.min(F.xxhash64(F.lit(i), F.col("shingle"))).alias(f"_{i}") for i in range(BANDS * ROWS)]
    band = F.array(*(F.xxhash64(F.lit(b), *(F.col(f"_{b * ROWS + r}") for r in range(ROWS))) for b in range(BANDS)))
    return rows.groupBy(*keys).agg(*lows).select(*keys, F.explode(band).alias("band"))


def windows_of(pos: Column, length: Column) -> Column:
    """First words of the windows that hold a position: one every quarter length, each 5 quarters long."""
    step = F.greatest(F.lit(1), F.floor(length / 4)).cast("int")
    last = F.floor(pos / step).cast("int")
    return F.transform(F.sequence(F.greatest(F.lit(0), last - 4), last), lambda n: n * step)


def find_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", licenses: dict[str, tuple[str, ...]] = LICENSES) -> DataFrame:
    """One row per document and licence found: ``doc_id``, ``license``, ``containment``
    (of its best match) and ``first_word`` (where that match's window begins, counting the repeated tags before it)."""
    held = written(templates(docs.sparkSession, licenses), "licenses")
    known = written(held.select("shingle").distinct(), "licenses")
    # A struct around the id, because equal structs match in joins even if they hold null.
    # The text's hash keeps rows apart that repeat an id.
    doc = F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("copy")).alias("doc")
    found = shingles(docs.select(doc, F.col(text).alias("text")), "text")
    found = written(found.join(broadcast_if_small(known), "shingle"), "licenses")
    lengths = broadcast_if_small(written(held.select("shingle", "length").distinct(), "licenses"))
    placed = written(
        found.join(lengths, "shingle").withColumn("window", F.explode(windows_of(F.col("pos"), F.col("length")))), "licenses"
    )
    candidates = (
        bands(placed, "doc", "length", "window").join(bands(held, "template", "length"), ["length", "band"])
        .select("doc", "length", "window", "template").distinct()
    )
    matches = (
        placed.join(candidates, ["doc", "length", "window"])
        .join(held, ["template", "length", "shingle"])
        .groupBy("doc", "license", "template", "window")
        .agg(F.count_distinct("shingle").alias("met"), F.min("size").alias("size"), F.collect_list("pos").alias("places"))
        .withColumn("containment", F.col("met") / F.col("size"))
        .where(F.col("containment") >= CONTAINMENT)
    )
    rank = F.struct("met", "containment")
    return (
        matches.withColumn("pos", F.explode("places"))
        .withColumn("best", F.max(rank).over(Window.partitionBy("doc", "pos")))
        .where(rank == F.col("best"))
        .groupBy(F.col("doc.id").alias("doc_id"), "license")
        .agg(F.max("containment").alias("containment"), F.max_by("window", F.struct("containment", -F.col("window"))).alias("first_word"))
    )
