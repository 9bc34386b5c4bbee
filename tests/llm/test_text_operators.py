"""Quality rules, near duplicates and benchmark lookup against plain Python versions."""

import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from plenary.llm import decontaminate, quality, simhash
from plenary.llm.text import word_count

#: Made up for the tests: odd texts, one of them long, some equal or nearly so.
TEXTS = [
    None, "", " \t\n", "one", "a b", "A b C a B c a b c", "x\n\nx\nx \n y", "tab\tand\x0bfeed\x0c end\r\n", "É é ß İstanbul",
    "the cat sat on the mat and the cat sat on the mat", "### && $$ %", " ".join(f"w{i % 977}" for i in range(30000)),
    " ".join(f"v{i}" for i in range(400)), " ".join(f"v{i}" for i in range(400)) + " end", " ".join(f"v{i}" for i in range(400)),
]
LOWER = {i: i + 32 for i in range(ord("A"), ord("Z") + 1)}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i != 7 else None, t, "extra") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string").repartition(3)


def test_quality_counts(spark, docs):
    m = quality.measures(docs.text)
    measured = docs.select("text", word_count(docs.text).alias("words"), m.alias("m")).select(
        "text", "words", "m.*", quality.base_failed(F.col("m")).alias("base_failed")
    )
    for r in measured.collect():
        w = (r.text or "").encode().split()
        times = Counter(zip(w, w[1:], w[2:]))
        repeated = {i + k for i in range(len(w) - 2) if times[tuple(w[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in (r.text or "").split("\n") if x.strip(" \t\x0b\x0c\r")]
        assert (r.n_words, r.words, r.n_repeat_words) == (len(w), len(w), len(repeated)), r.text
        assert r.word_chars == sum(len(x.decode()) for x in w)
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", r.text or ""))
        assert r.base_failed == (len(w) < 50 or 100 * len(repeated) > 50 * len(w))


def test_good_text_stays_and_junk_goes(spark):
    good = "It was in the house that he had been for a long time, and she was not there. " * 2 + " ".join(f"word{i} of the" for i in range(40))
    junk = " ".join(f"TERM{i}!!" for i in range(90))
    # Made-up words in a script for which there are no stop words.
    russian = " ".join("".join(chr(0x430 + (i * i + j * (i % 7 + 1)) % 32) for j in range(3 + i % 5)) for i in range(90))
    docs = spark.createDataFrame([(1, good, 5), (2, junk, 5), (3, None, 5), (4, russian, 5)], "doc_id long, text string, kept int")
    assert sorted(map(tuple, quality.keep_good(docs).collect())) == [(1, good, 5), (4, russian, 5)]


def _fingerprint(text):
    w = (text or "").translate(LOWER).encode().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(w[i : i + 3]), 42) for i in range(max(1, len(w) - 2))] if w else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark, docs):
    prints = {i if i != 7 else None: _fingerprint(t) for i, t in enumerate(TEXTS)}
    groups = {i: {i} for i in prints}
    for a in prints:
        for b in prints:
            if (prints[a] ^ prints[b]).bit_count() <= 2 and groups[a] is not groups[b]:
                groups[a] |= groups[b]
                for member in groups[a]:
                    groups[member] = groups[a]
    for r in simhash.near_duplicates(docs).collect():
        assert r.fingerprint == f"{prints[r.doc_id]:016x}"
        ids = [i for i in groups[r.doc_id] if i is not None]
        assert r.component_id == (min(ids) if ids else None)


def test_chain_of_fingerprints_is_one_group(spark):
    values = [0, 0b11, 0b1111, 0b111111, 1 << 40, (1 << 40) + (7 << 50), -1, -4, 0x0F0F]
    edges = simhash.components(simhash.links(spark.createDataFrame([(v,) for v in values], "fp long"))).collect()
    groups = {}
    for r in edges:
        groups.setdefault(r.root, set()).add(r.node)
    assert sorted(map(sorted, groups.values())) == [[-4, -1], [0, 0b11, 0b1111, 0b111111, 1 << 40]]


def test_masks_cover_every_pair_of_bits():
    masks = simhash.masks()
    assert all(any(not m >> a & 1 and not m >> b & 1 for m in masks) for a in range(64) for b in range(64))


def test_one_of_each_group_stays(spark, docs):
    kept = [r.doc_id for r in simhash.keep_one_of_each(docs).collect()]
    assert 12 in kept and 14 not in kept and len(kept) == len(set(kept))


def _passages(docs, items, window=10):
    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))

    wanted = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - window + 1)) if w else ():
            wanted.setdefault(tuple(w[i : i + window]), set()).add(str(item))
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for phrase, ids in wanted.items():
            for i in range(len(w) - len(phrase) + 1):
                if tuple(w[i : i + len(phrase)]) == phrase:
                    hit |= set(range(i, i + len(phrase)))
                    found |= ids
        yield doc, len(w), len(hit), sorted(found)


def test_a_unique_text_stays_when_its_id_also_names_a_copy(spark):
    long = [" ".join(f"{x}{i}" for i in range(60)) for x in "uvw"]
    rows = [(1, long[0]), (2, long[0]), (2, long[1]), (3, long[2]), (3, long[2]), (None, long[2]), (None, long[0])]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, `meta.url` string")
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text[0]) for r in kept.collect()) == [(0, "u"), (0, "w"), (1, "u"), (2, "v"), (3, "w")]


def test_benchmark_passages_match_a_plain_search(spark):
    line = " ".join(f"term{i}" for i in range(14))
    items = [(1, line), (2, "of the"), (3, ""), (4, None), (10, "a a a a a a a a a a a"), (1, "other words, but the same id")]
    docs = [
        (1, f"Start. {line.upper()}! End of the."), (2, line[:60]), (3, "a " * 15), (4, None), (5, ""), (6, "?of  THE"),
        (6, "of-the"), (None, f"x {line}"), (7, "term0 " + line + " " + line), (8, "of the of the"), (8, "of the of the"),
    ]
    found = decontaminate.contamination(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    got = [(r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in found.collect()]
    assert sorted(got, key=str) == sorted(_passages(docs, items), key=str)


def test_words_near_each_other_match_within_the_slack(spark):
    items = decontaminate.item_words(spark.createDataFrame([(1, "red green blue white black")], "item_id long, text string"))
    texts = ["red green blue white black", "red x green blue white black", "red x x x x green blue white black", "red green"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    index, found = decontaminate.matches(docs, items, slack=1)
    near = found.where("near").join(index.select("doc", "doc_id").distinct(), "doc")
    assert {(r.doc_id, tuple(r.exact)) for r in near.collect()} == {(0, (0, 1, 2, 3, 4)), (1, ())}


def test_short_items_do_not_drop_documents(spark):
    texts = ["yes it is", "one two three four five six seven eight", "one two three four more five six seven eight", "no"]
    docs = spark.createDataFrame([(i, t, "u") for i, t in enumerate(texts)], "doc_id long, text string, `meta.url` string")
    items = spark.createDataFrame([(1, "yes"), (2, "One two, three four five six seven eight")], "item_id long, text string")
    kept = decontaminate.keep_clean(docs, items)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]


def test_passages_with_a_word_put_in_are_dropped(spark):
    w = [f"term{i}" for i in range(15)]
    items = spark.createDataFrame([(1, " ".join(w))], "item_id long, text string")
    texts = [" ".join([*w[:8], "more", *w[8:]]), " ".join(w), " ".join(w[:9]), " ".join(f"{x} a b" for x in w), "the " * 3000 + " ".join(w[::-1])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.item_ids, r.near_ids) for r in decontaminate.contamination(docs, items).collect()}
    assert found == {0: ([], ["1"]), 1: (["1"], ["1"]), 2: ([], []), 3: ([], []), 4: ([], [])}
    assert sorted(r.doc_id for r in decontaminate.keep_clean(docs, items).collect()) == [2, 3, 4]


def _near(docs, items, window=10, slack=3):
    """Pairs of document and item with a window whose words stand near their places, seen from its rarest word."""
    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))

    texts = {doc: words(t) for doc, t in docs}
    times = Counter(x for w in texts.values() for x in w)
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - window + 1)) if w else ():
            at = range(i, min(len(w), i + window))
            anchor = min(at, key=lambda k: (times[w[k]], k))
            for doc, d in texts.items():
                for start in (p - anchor for p, x in enumerate(d) if x == w[anchor]):
                    if all(w[k] in d[max(0, start + k - slack) : max(0, start + k + slack + 1)] for k in at):
                        yield doc, item


def test_near_passages_match_a_plain_search(spark):
    # Made-up texts of few words, so that windows often match nearly.
    rng = random.Random(5)
    items = [(i, " ".join(rng.choices("abcdefgh", k=n))) for i, n in enumerate([1, 2, 5, 10, 12, 15, 30])]
    docs = [(i, " ".join(rng.choices("abcdefghijkl", k=rng.randrange(60)))) for i in range(60)]
    found = decontaminate.contamination(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    got = {(r.doc_id, int(i)) for r in found.collect() for i in r.near_ids}
    assert got == set(_near(docs, items)) and {i for _, i in got} == {0, 1, 2, 5, 6}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert quality.keep_good(none).count() == simhash.keep_one_of_each(none).count() == decontaminate.keep_clean(none, items).count() == 0
