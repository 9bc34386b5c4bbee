"""Benchmark passages in training documents, by a positional inverted index.

A passage is a window of consecutive item words. The index holds postings
(document, position) of the two rarest words of every window. Each posting,
less the word's offset in the item, names a place where the item could start,
and places that both words agree on, up to a slack, are candidates. Only
there is the document's own text compared with the window, word for word and
by proximity: every word of the window within the slack of its place.

A document or item without words matches nothing, and an item shorter than
the window is one window. Rows that repeat a document or item id are looked
up one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plenary.llm.storage import broadcast_if_small, written
from plenary.llm.text import plain_words, split_at_marks

WINDOW = 10
#: How far a word may stand from its place in the phrase and still count as near.
SLACK = 3
#: Items with fewer words say too little to drop a document for.
LEAST_WORDS = 8
#: The posting that closes a document; its position is the document's length in words.
END = ""
PLACE = ["doc", "copy", "item", "start"]


def item_words(items: DataFrame, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """Rows of ``item``, ``item_id``, ``n`` (its words), ``at`` (offset) and ``word``."""
    key, text = F.col(f"`{item_id}`"), F.col(f"`{text}`")
    return items.select(F.xxhash64(key, text).alias("item"), key.alias("item_id"), plain_words(text).alias("words")).select(
        "item", "item_id", F.size("words").alias("n"), F.posexplode("words").alias("at", "word")
    ).distinct()


def document_key(doc_id: str, text: str) -> list[Column]:
    """Two hashes that tell documents apart where ids repeat or are null."""
    key = [F.col(f"`{doc_id}`"), F.col(f"`{text}`")]
    return [F.xxhash64(*key).alias("doc"), F.hash(*key).alias("copy")]


def placed_words(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Rows of ``doc``, ``copy``, ``doc_id``, ``pos`` and ``word``, and one for the end of each document."""
    parts = docs.select(*document_key(doc_id, text), F.col(f"`{doc_id}`").alias("doc_id"), split_at_marks(F.col(f"`{text}`")).alias("parts"))
    # The outer form: for the other Spark would split each text two more times, to skip empty arrays.
    placed = parts.select("doc", "copy", "doc_id", (F.get("parts", F.lit(0)) == "").cast("int").alias("skip"), F.posexplode_outer("parts").alias("pos", "word"))
    return placed.withColumn("pos", F.col("pos") - F.col("skip")).drop("skip").where("pos >= 0")


def rarest(counts: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """The item words that are among the two rarest of some window; ``rank`` is 1 for the rarest.

    A window with a word that no document has is left out, since it can't be found.
    """
    first = F.greatest(F.lit(0), F.col("at") - (window - 1))
    last = F.greatest(F.lit(0), F.least(F.col("at"), F.col("n") - window))
    inside = Window.partitionBy("item", "window")
    return (
        items.select("item", "n", "at", "word").distinct().join(counts, "word")
        .withColumn("window", F.explode(F.sequence(first, last)))
        .withColumn("known", F.count("*").over(inside))
        .withColumn("rank", F.row_number().over(inside.orderBy("postings", "at")))
        .where((F.col("rank") <= 2) & (F.col("known") == F.least(F.col("n"), F.lit(window))))
        .groupBy("item", "word", "at").agg(F.min("rank").alias("rank"), F.min("n").alias("n"))
    )


def build_index(docs: DataFrame, anchors: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Postings of the words of ``anchors``, one more closing each document."""
    known = written(anchors.select("word").union(docs.sparkSession.range(1).select(F.lit(END))).distinct(), "index")
    return written(placed_words(docs, doc_id, text).join(broadcast_if_small(known), "word"), "index")


def candidates(index: DataFrame, anchors: DataFrame, slack: int) -> DataFrame:
    """Places that the two rarest words of a window agree on: ``PLACE``, ``anchor`` (offset of the rarest) and ``n``.

    Starts within the slack of each other fall into one of the overlapping bands of starts.
    """
    band = F.floor(F.col("start") / (slack + 1))
    starts = (
        index.join(anchors, "word")
        .select("doc", "copy", "item", (F.col("pos") - F.col("at")).alias("start"), F.col("at").alias("anchor"), "rank", "n")
        .withColumn("band", F.explode(F.array(band - 1, band)))
    )
    shared = written(
        starts.groupBy("doc", "copy", "item", "band")
        .agg(F.min("anchor").alias("first"), F.max("anchor").alias("last"), F.min("n").alias("n"))
        .where((F.col("first") < F.col("last")) | (F.col("n") == 1)).select("doc", "copy", "item", "band"),
        "index",
    )
    return starts.where("rank = 1").join(broadcast_if_small(shared), ["doc", "copy", "item", "band"], "left_semi").select(*PLACE, "anchor", "n").distinct()


def matches(
    docs: DataFrame, items: DataFrame, window: int = WINDOW, slack: int = SLACK, doc_id: str = "doc_id", text: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """The index, and the places where a document holds part of an item.

    A place has ``doc``, ``copy``, ``item``, ``start``, ``exact``, the item's
    offsets whose words stand there word for word in whole windows, and
    ``near``, whether all words of a window stand within the slack of their places.
    """
    counts = placed_words(docs, doc_id, text).join(
        broadcast_if_small(written(items.select("word").distinct(), "index")), "word"
    ).groupBy("word").agg(F.count("*").alias("postings"))
    anchors = broadcast_if_small(written(rarest(written(counts, "index"), items, window), "index"))
    index = build_index(docs, anchors, doc_id, text)
    phrases = items.groupBy("item").agg(F.transform(F.array_sort(F.collect_set(F.struct("at", "word"))), lambda x: x["word"]).alias("phrase"))
    places = written(candidates(index, anchors, slack), "index").join(broadcast_if_small(written(phrases, "index")), "item")
    # Only documents with a candidate are split again; each meets its places by its key.
    asked = broadcast_if_small(written(places.select("doc", "copy").distinct(), "index"))
    texts = docs.select(*document_key(doc_id, text), F.col(f"`{text}`").alias("text")).join(asked, ["doc", "copy"], "left_semi")
    held = written(texts.distinct().select("doc", "copy", plain_words(F.col("text")).alias("words")), "index")
    first = F.greatest(F.lit(0), F.col("anchor") - (window - 1))
    last = F.least(F.col("n") - 1, F.col("anchor") + (window - 1))
    # The document's words around the place, with the slack on either side; blanks stand for what lies outside of it.
    begin = F.col("start") + F.col("first") - slack
    outside = F.greatest(F.lit(0), -begin)
    around = F.concat(
        F.array_repeat(F.lit(END), outside),
        F.slice("words", F.greatest(F.lit(0), begin) + 1, F.col("last") - F.col("first") + 1 + 2 * slack - outside),
    )
    compared = held.join(places.withColumns({"first": first, "last": last}), ["doc", "copy"]).select(
        *PLACE, "first", F.least(F.col("n"), F.lit(window)).alias("need"), around.alias("around"),
        F.slice("phrase", F.col("first") + 1, F.col("last") - F.col("first") + 1).alias("sought"),
    )
    same = F.transform("sought", lambda word, i: F.get("around", i + slack) == word)
    close = F.transform("sought", lambda word, i: F.array_contains(F.slice("around", i + 1, 2 * slack + 1), word))
    flags = {name: F.array_join(F.transform(found, lambda x: F.when(x, "1").otherwise("0")), "") for name, found in (("same", same), ("close", close))}
    whole = compared.select(*PLACE, "first", "need", *(flag.alias(name) for name, flag in flags.items())).select(
        *PLACE, "first", "need", "same", F.contains("close", F.repeat(F.lit("1"), F.col("need"))).alias("near")
    )
    # An offset counts if one of the windows over it has all its words.
    windows = F.filter(F.sequence(F.lit(0), F.greatest(F.lit(0), F.length("same") - F.col("need"))), lambda i: F.substr("same", i + 1, F.col("need")) == F.repeat(F.lit("1"), F.col("need")))
    covered = F.array_distinct(F.flatten(F.transform(windows, lambda i: F.sequence(i + F.col("first"), i + F.col("first") + F.col("need") - 1))))
    return index, written(whole.select(*PLACE, covered.alias("exact"), "near").where("near or size(exact) > 0"), "index")


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, slack: int = SLACK, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_hit`` (words inside a
    benchmark window), ``item_ids`` of these windows and ``near_ids`` of the
    items found by proximity, which include them; both sorted as strings."""
    asked = written(item_words(items), "index")
    index, found = matches(docs, asked, window, slack, doc_id, text)
    named = found.join(broadcast_if_small(written(asked.select("item", F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("name")).distinct(), "index")), "item")
    hit = found.select("doc", "copy", F.explode("exact").alias("at"), "start").select("doc", "copy", (F.col("start") + F.col("at")).alias("pos"))
    hits = hit.distinct().groupBy("doc", "copy").agg(F.count("*").alias("n_hit"))
    ids = named.groupBy("doc", "copy").agg(
        F.sort_array(F.collect_set(F.when(F.size("exact") > 0, F.col("name")))).alias("item_ids"), F.sort_array(F.collect_set("name")).alias("near_ids")
    )
    none = F.array().cast("array<string>")
    return (
        index.where(F.col("word") == END)
        .select("doc", "copy", "doc_id", F.col("pos").cast("long").alias("n_words"))
        .join(hits, ["doc", "copy"], "left").join(ids, ["doc", "copy"], "left")
        .select("doc", "copy", "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                F.coalesce("item_ids", none).alias("item_ids"), F.coalesce("near_ids", none).alias("near_ids"))
    )


def keep_clean(
    docs: DataFrame, items: DataFrame, window: int = WINDOW, slack: int = SLACK, least_words: int = LEAST_WORDS, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The documents without any benchmark window, with the columns they came with.

    Items with fewer than ``least_words`` words don't count, and those shorter
    than the window count word for word only.
    """
    asked = written(item_words(items).where(F.col("n") >= least_words), "index")
    _, found = matches(docs, asked, window, slack, doc_id, text)
    long = asked.where(F.col("n") >= window).select("item").distinct()
    hit = found.where(F.size("exact") > 0).select("doc", "copy").union(found.join(broadcast_if_small(long), "item", "left_semi").select("doc", "copy"))
    hit = written(hit.distinct(), "index")
    doc, copy = document_key(doc_id, text)
    return docs.join(hit, (doc == hit["doc"]) & (copy == hit["copy"]), "left_anti")
