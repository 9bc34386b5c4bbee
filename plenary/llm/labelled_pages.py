"""Labelled web pages to train the extraction of main text on.

Each layout is a page whose elements carry ``data-main``: 1 where the main
text begins, 0 where something else does. The pages are made up: ``{t}``
stands for a title, ``{p}`` for paragraphs, ``{s}`` for a short phrase and
``{m}`` for a list of links.
"""

from __future__ import annotations

import random
import re

LAYOUTS = (
    '<nav>{m}</nav><div class="ad">{s}</div><article data-main=1><h1>{t}</h1>{p}</article><footer>&copy; {s}</footer>',
    '<header><a href="/">{s}</a>{m}</header><main data-main=1><h1>{t}</h1>{p}</main><aside>{m}</aside><footer>{s}{m}</footer>',
    '<div id="header">{s}<ul class="menu">{m}</ul></div><div id="content" data-main=1><h2>{t}</h2>{p}</div><div id="sidebar"><h3>{s}</h3>{m}</div><div id="footer">{s}</div>',
    '<div class="cookie-notice"><p>{s}</p></div><div class="wrapper"><div class="post-body" data-main=1>{p}<h2>{t}</h2>{p}</div><div class="comments" data-main=0><h3>{s}</h3><p>{s}</p>{p}</div></div>',
    '<nav class="breadcrumb">{m}</nav><article data-main=1><header><h1>{t}</h1></header>{p}<aside class="related" data-main=0>{m}</aside>{p}</article><section id="comments"><article class="comment">{p}</article><article class="comment">{p}</article></section>',
    '<div class="topbar"><p>{s}</p></div><section data-main=1><h1>{t}</h1>{p}<ul><li>{s}</li><li>{s}</li></ul>{p}</section><form class="newsletter"><p>{s}</p><label>{s}</label></form>',
    '<div class="banner"><p>{s}</p></div><div class="main"><div class="entry" data-main=1><h1>{t}</h1>{p}<blockquote>{p}</blockquote></div><div class="share">{m}</div><div class="advert"><p>{s}</p></div></div><div class="copyright">{s}</div>',
    '<table><tr><td class="menu">{m}</td><td class="text" data-main=1><h1>{t}</h1>{p}</td></tr></table><div class="legal">{s}</div>',
    '<div role="navigation">{m}</div><div role="main" data-main=1><h1>{t}</h1>{p}<div class="promo" data-main=0><p>{s}</p></div>{p}</div><div role="contentinfo"><p>{s}</p></div>',
    '<article data-main=1><h1>{t}</h1><p>{s}</p>{p}<div class="notice" data-main=0><p>{s}</p></div><form data-main=0><p>{s}</p></form></article><div id="disqus_thread"><p>{s}</p>{p}</div>',
    '<div><div data-main=1><h1>{t}</h1>{p}{p}</div><div>{m}</div></div>',
    '<header><h2>{s}</h2><p>{s}</p></header><div class="article-content" data-main=1>{p}<table><tr><td>{s}</td><td>{s}</td></tr></table></div><aside class="sidebar"><h3>{s}</h3><p>{s}</p>{p}</aside>',
    '<div class="alert"><p>{s} {s}</p></div><main><article data-main=1><h1>{t}</h1>{p}<figure><figcaption>{s}</figcaption></figure><pre>{s}</pre></article><section class="reader-comments"><h2>{s}</h2><div><p>{s}</p></div><div>{p}</div></section></main>',
    '<article data-main=1><h1>{t}</h1><p>{s}</p></article><footer><p>{s}</p></footer>',
    '<nav>{m}</nav><article data-main=1>{p}</article><footer>{s}</footer>',
    '<article data-main=1><p>{s}</p><p>{s}</p></article>',
    '<header>{s}</header><article data-main=1>{p}</article><section class="comments"><h3>{s}</h3><article class="comment"><p>{s}</p></article></section>',
    '<nav>{m}</nav><article data-main=1><h1>{t}</h1>{p}{m}{p}</article><footer>{m}</footer>',
    '<header>{m}</header><article data-main=1><h1>{t}</h1>{m}</article><aside>{m}</aside>',
    '<main data-main=1><h1>{t}</h1>{m}<table><tr><td>{s}</td><td>{s}</td></tr><tr><td>{s}</td><td>{s}</td></tr></table></main><footer>{s}</footer>',
    '<div class="nav">{m}</div><div data-main=1>{p}</div><div class="footer">{s}</div>',
    '<div data-main=1>{p}</div>',
)


def pages(of_each: int = 8, seed: int = 7) -> list[str]:
    """``of_each`` pages of every layout, filled with made-up words."""
    source = random.Random(seed)

    def phrase(least: int, most: int, end: str = "") -> str:
        words = ("".join(source.choices("aeioulnrstdm", k=source.randint(2, 9))) for _ in range(source.randint(least, most)))
        return " ".join(words).capitalize() + end

    def fill(place: re.Match) -> str:
        if place[1] == "t":
            return phrase(3, 12)
        if place[1] == "s":
            return phrase(1, 14, source.choice(["", ".", "."]))
        if place[1] == "m":
            return "<ul>" + "".join(f'<li><a href="/">{phrase(1, 3)}</a></li>' for _ in range(source.randint(2, 7))) + "</ul>"
        return "".join(f"<p>{paragraph()}</p>" for _ in range(source.randint(1, 5)))

    def paragraph() -> str:
        end = source.choice([".", ".", ".", ""])  # some text has no punctuation at all
        return " ".join(phrase(2, 15, end) for _ in range(source.choice([1, 2, 4, 8, 16, 32])))

    return [f"<html><body>{re.sub('{(.)}', fill, layout)}</body></html>" for layout in LAYOUTS for _ in range(of_each)]
