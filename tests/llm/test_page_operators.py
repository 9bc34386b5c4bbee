"""Page text, archives and languages on made-up rows."""

import time

import numpy as np
import pytest

from plenary.llm import labelled_pages, language, main_text, warc
from plenary.llm.dom import parse


@pytest.fixture(scope="module")
def weights():
    return main_text.train(labelled_pages.pages())


def test_unseen_labelled_pages_are_read_right(weights):
    wrong = runs = 0
    for page in labelled_pages.pages(of_each=5, seed=11):
        tree = parse(page)
        main, _ = main_text.marginals(main_text.Forest.of([tree]), weights)
        truth = main_text.true_labels(tree)
        found = [(m > 0.5) == y for m, y, t in zip(main, truth, tree.text) if t]
        wrong, runs = wrong + found.count(False), runs + len(found)
    assert wrong <= 0.02 * runs


def test_messages_give_the_exact_probabilities(weights):
    tree = parse("<div class=menu><p>one</p></div><article><p>Two is here.</p></article>")
    forest, n = main_text.Forest.of([tree]), len(tree.parent)
    unary = [sum(weights.feature[f] for f in main_text.features(tree, i)[0]) for i in range(n)]
    total, main = 0.0, np.zeros(n)
    for code in range(1 << n):
        y = [code >> i & 1 for i in range(n)]
        p = np.exp(sum(u * v for u, v in zip(unary, y)) + sum(weights.bond[forest.bond[i], y[tree.parent[i]], y[i]] for i in range(1, n)))
        total, main = total + p, main + p * np.array(y)
    assert np.allclose(main_text.marginals(forest, weights)[0], main / total)


def test_text_of_odd_pages(spark, weights):
    page = (
        "<html><head><title>no</title><script>if (a < b) '</p>'</script></head><body><nav><a href='/'>Home</a></nav><article><h1>A  title</h1>"
        "<p>Fish &amp; chips,\n<b>with <i>salt.<p>Second&nbsp;part of the text.<br>Same block.</article><footer>&copy; us</footer>"
    )
    rows = [(1, page), (2, None), (3, ""), (4, "<<<>"), (5, "<p " + "x" * 100000), (6, "<div>" * 3000 + "deep")]
    df = spark.createDataFrame(rows, "page_id long, html string")
    text = {r.page_id: r.text for r in df.select("page_id", main_text.main_text(df.html, weights).alias("text")).collect()}
    assert text[1] == "A title\nFish & chips, with salt.\nSecond part of the text. Same block."
    assert text[2] == text[3] == "" and len(text) == 6


def test_archives_give_back_every_page(spark, tmp_path):
    same = "<p>é</p>" * 40
    rows = [(1, "http://a/ b\r\nX: y", same), (2, None, same), (3, "u", None), (4, "u", ""), (5, "u", "short"), (6, "u", "short"), (None, "u", same), (7, "u", "x" * 3_000_000), (8, "u", "a\r\n\r\nb" * 30)]
    pages = spark.createDataFrame([(*r, 0) for r in rows], "page_id long, url string, html string, digest int").repartition(2)
    index = warc.write_archives(pages, str(tmp_path))
    got = {r.page_id: r for r in warc.read_archives(index, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    for page_id, _, html in rows:
        r = got[page_id]
        assert r.payload_bytes == len((html or "").encode())
        assert (r.record_type, r.refers_to) == (("revisit", 1) if page_id == 2 else ("response", None))
        assert page_id == 2 or bytes(r.payload).decode() == (html or "")


def test_languages_of_held_out_and_mixed_texts(spark):
    # Made-up languages: each has its own letters in part.
    rng = np.random.default_rng(5)
    sounds = {"aa": ["ka", "to", "mi"], "bb": ["schr", "eu", "nk"], "cc": ["да", "ко", "ри"]}

    def text(lang, words):
        return " ".join("".join(rng.choice(sounds[lang], rng.integers(1, 4))) for _ in range(words))

    rows = [(i, lang, text(lang, 40)) for i, lang in enumerate(list(sounds) * 20)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, lang string, text string"))
    assert all(language.label(model, text(lang, 12))[0] == lang for lang in sounds for _ in range(20))
    parts = [text("aa", 20), text("cc", 10), text("bb", 15)]
    lang, score, spans = language.label(model, " ".join(parts))
    assert [s["lang"] for s in spans] == ["aa", "cc", "bb"] and 0 < score < 1
    assert [" ".join(parts)[s["start"] :][: s["length"]] for s in spans] == parts
    assert language.label(model, None) == language.label(model, "12 !") == ("und", 0.0, [])


def test_best_path_matches_all_labellings():
    rng = np.random.default_rng(3)
    for _ in range(30):
        scores = rng.normal(0, 6, (6, 3))
        best = max(np.ndindex(*[3] * 6), key=lambda p: sum(scores[i, x] for i, x in enumerate(p)) - 5 * sum(a != b for a, b in zip(p, p[1:])))
        assert tuple(language.best_path(scores, 5)) == best


def test_no_labels(spark):
    model = language.train(spark.createDataFrame([], "doc_id long, lang string, text string"))
    assert language.label(model, "some text") == ("und", 0.0, [])


def test_articles_keep_their_text(weights):
    pages = {
        "<article><p>First paragraph is here.</p><p>Second one follows it.</p></article>": "First paragraph is here.\nSecond one follows it.",
        "<article><h1>Links of the week</h1><ul><li><a href=/a>One thing</a></li><li><a href=/b>Other</a></li></ul></article>": "Links of the week\nOne thing\nOther",
        "<nav><a href=/>Home</a></nav><article><p>Before it.</p><button>Open<p>Text that must stay in the page.</p></article>": "Before it.\nOpen\nText that must stay in the page.",
        "<article><p>Some text.</p><svg><text>drawn</text></svg><p>And more of it.</p></article>": "Some text.\nAnd more of it.",
    }
    assert main_text.extract(list(pages), weights) == list(pages.values())


def test_broken_pages_take_time_in_proportion():
    # Made-up pages of about a megabyte each that never close what they open.
    for broken in ("<a", "<div>", '<a "x>', "<!", "</script", "<button>", "<p><td><div>", "</x>"):
        start = time.process_time()
        tree = parse(broken * (1_000_000 // len(broken)))
        assert time.process_time() - start < 60 and max(tree.depth) <= 513
