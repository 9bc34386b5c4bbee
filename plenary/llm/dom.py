"""A page's block elements and text runs as a tree of arrays.

Broken markup is read much as browsers do, in time that grows in proportion to the page.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""")
#: Characters in which a tag's quotes must pair up; otherwise it ends at the first ``>``.
TAG_LENGTH = 4096
#: Open elements at most; what lies deeper belongs to the deepest of them.
DEPTH = 512
ATTRIBUTE = re.compile(r"""(class|id|role|data-main)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Elements that hold text up to their end tag, whatever it looks like. None of it is text of the page.
RAW = {"script", "style", "textarea", "title"}
#: Elements that hold no text of the page, unless they are never closed.
HIDDEN = {"template", "noscript", "svg", "iframe", "object", "select", "button", "canvas"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "input", "ins",
    "kbd", "label", "mark", "q", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: Open elements that the start of another of the same group ends.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Elements that keep what is open outside of them open.
BARRIERS = {"table", "ul", "ol", "dl", "td", "th", "article", "section", "main", "body", "html"}


@dataclass
class Tree:
    """Nodes in page order; the parent of node 0 is itself. Text runs have the tag ``#text``."""

    parent: list[int] = field(default_factory=lambda: [0])
    depth: list[int] = field(default_factory=lambda: [0])
    tag: list[str] = field(default_factory=lambda: ["html"])
    names: list[str] = field(default_factory=lambda: [""])
    text: list[str] = field(default_factory=lambda: [""])
    link_share: list[float] = field(default_factory=lambda: [0.0])
    main: list[str] = field(default_factory=lambda: [""])

    def add(self, parent: int, tag: str, names: str = "", text: str = "", link_share: float = 0.0, main: str = "") -> int:
        self.parent.append(parent)
        self.depth.append(self.depth[parent] + 1)
        self.tag.append(tag)
        self.names.append(names)
        self.text.append(text)
        self.link_share.append(link_share)
        self.main.append(main)
        return len(self.parent) - 1


def tag_at(html: str, at: int) -> tuple[str, str, str, int]:
    """What the ``<`` at this place begins: slash, tag name (empty if no element), attributes, and where it ends."""
    if html.startswith("<!--", at):
        end = html.find("-->", at + 4)
        return "", "", "", end + 3 if end >= 0 else len(html)
    if found := TAG.match(html, at, at + TAG_LENGTH):
        return found[1], found[2].lower(), found[3], found.end()
    kind = re.compile(r"<(?:[!?]|(/?)([a-zA-Z][^\s/>]*+))").match(html, at)
    if not kind:
        return "", "", "", at
    end = html.find(">", at) + 1 or len(html) + 1
    return kind[1] or "", (kind[2] or "").lower() if end <= len(html) else "", html[kind.end() : end - 1], min(end, len(html))


def end_of_skipped(html: str, tag: str, at: int) -> int:
    """Where to go on after the start tag of an element without text of the page."""
    if tag in RAW:
        closing = re.compile(f"</{tag}(?=[\\s/>])", re.I).search(html, at)
        return closing.start() if closing else len(html)
    beside = re.compile(f"<(/?){re.escape(tag)}(?=[\\s/>])", re.I).search(html, at)
    return beside.start() if beside and beside[1] else at


def parse(html: str) -> Tree:
    tree, opened, pieces, in_link, linked, at = Tree(), [0], [], False, 0, 0
    tags = Counter()

    def end_run() -> None:
        nonlocal pieces, linked, in_link
        text = " ".join("".join(pieces).split())
        if text:
            tree.add(opened[-1], "#text", text=text, link_share=min(1.0, linked / len(text)))
        pieces, linked, in_link = [], 0, False

    def close(wanted: set[str], barriers: set[str]) -> None:
        if not any(tags[t] for t in wanted):
            return
        for i in range(len(opened) - 1, 0, -1):
            if tree.tag[opened[i]] in wanted:
                tags.subtract(tree.tag[node] for node in opened[i:])
                del opened[i:]
                return
            if tree.tag[opened[i]] in barriers:
                return

    while at < len(html):
        start = html.find("<", at)
        slash, tag, attributes, end = tag_at(html, start) if start >= 0 else ("", "", "", len(html))
        if end == start:  # a plain character
            end = start = start + 1
        text = unescape(html[at : start if start >= 0 else end])
        pieces.append(text)
        linked += len(text) if in_link else 0
        at = end
        if not tag:
            continue
        if tag in RAW or tag in HIDDEN:
            if not slash and not attributes.endswith("/"):
                at = end_of_skipped(html, tag, at)
        elif tag in INLINE:
            if tag == "a":
                in_link = not slash
            elif tag == "br":
                pieces.append("\n")
        else:
            end_run()
            if slash:
                close({tag}, set())
            else:
                close({"p"}, BARRIERS)
                if tag in CLOSED_BY:
                    close(CLOSED_BY[tag], BARRIERS - CLOSED_BY[tag])
                if tag not in VOID:
                    found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)} if attributes else {}
                    names = " ".join(found.get(k, "") for k in ("class", "id", "role"))
                    node = tree.add(opened[-1], tag, names, main=found.get("data-main", ""))
                    if len(opened) < DEPTH:
                        opened.append(node)
                        tags[tag] += 1
    end_run()
    return tree
