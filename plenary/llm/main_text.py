"""The main text of web pages, by a graphical model over the page's tree.

Every block element and text run is a node that is either main text or not.
Features of a node speak for one of the two; potentials between parent and
child make neighbours agree. Messages passed up the tree and down again give
each node's exact probability, and the text runs more likely main than not
are the result. The weights are trained on labelled pages by likelihood.

White space inside a text run becomes one blank; runs are joined by line
feeds in page order. A null or empty page, or one without text, gives an empty text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from plenary.llm import labelled_pages
from plenary.llm.dom import Tree, parse

#: Parts of class names, ids and roles, by what they say about an element.
NAMES = {
    "menu": "nav navigation navbar menu breadcrumb breadcrumbs tabs toolbar pagination pager",
    "top": "header masthead topbar banner logo",
    "bottom": "footer foot copyright legal contentinfo colophon",
    "side": "sidebar aside complementary rail widget related recommended popular trending",
    "notice": "cookie cookies consent notice alert popup modal overlay gdpr warning",
    "advert": "ad ads advert adverts advertisement sponsor sponsored promo promotion",
    "form": "form search login signup subscribe newsletter",
    "share": "share sharing social follow",
    "comment": "comment comments disqus reply replies respond discussion",
    "main": "article content post entry story main text prose",
}
NAME_KIND = {name: kind for kind, names in NAMES.items() for name in names.split()}
TAGS = "#text html body article main section div p h1 h2 h3 h4 h5 h6 ul ol li dl table tr td blockquote pre figure nav header footer aside form dialog".split()
LENGTHS = 8
FEATURES = [*TAGS, "other", *NAMES, "header of an article", "mostly links", "no links", "ends a sentence", *(f"2^{i} words" for i in range(LENGTHS))]
FEATURE = {name: i for i, name in enumerate(FEATURES)}
#: Kinds of bond with the parent: of a text run, of a plain element, of one whose tag or names tell its purpose.
BONDS = 3
TELLING = {"article", "main", "nav", "header", "footer", "aside", "form", "dialog"}
#: Pages whose nodes are computed together.
BLOCK = 256


@dataclass
class Weights:
    feature: np.ndarray
    bond: np.ndarray


@dataclass
class Forest:
    """The nodes of several pages; ``ids`` holds their features, beginning at ``starts``."""

    parent: np.ndarray
    depth: np.ndarray
    ids: np.ndarray
    starts: np.ndarray
    bond: np.ndarray

    @classmethod
    def of(cls, trees: list[Tree]) -> Forest:
        parent, depth, ids, starts, bond = [], [], [], [], []
        for tree in trees:
            first = len(parent)
            parent += [first + p for p in tree.parent]
            depth += tree.depth
            for node in range(len(tree.parent)):
                found, kind = features(tree, node)
                starts.append(len(ids))
                ids += found
                bond.append(kind)
        return cls(*(np.array(x, dtype=np.int64) for x in (parent, depth, ids, starts, bond)))


def features(tree: Tree, node: int) -> tuple[list[int], int]:
    """A node's features, and its kind of bond with the parent."""
    tag = tree.tag[node]
    found = [FEATURE.get(tag, FEATURE["other"])]
    if tag == "#text":
        text, links = tree.text[node], tree.link_share[node]
        found.append(FEATURE[f"2^{min(LENGTHS - 1, (text.count(' ') + 1).bit_length() - 1)} words"])
        if links > 0.5 or links == 0:
            found.append(FEATURE["mostly links" if links else "no links"])
        if text[-1] in ".!?…。\"”»":
            found.append(FEATURE["ends a sentence"])
        return found, 0
    kinds = {NAME_KIND[n] for n in re.split(r"[^a-z]+", tree.names[node].lower()) if n in NAME_KIND} if tree.names[node].strip() else set()
    if tag == "header" and tree.tag[tree.parent[node]] in ("article", "main"):
        found = [FEATURE["header of an article"]]
    return found + [FEATURE[k] for k in sorted(kinds)], 2 if kinds or tag in TELLING else 1


def marginals(forest: Forest, weights: Weights) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each node is main text, and of each pair of labels of parent and node (sum-product)."""
    unary = np.zeros((len(forest.parent), 2))
    unary[:, 1] = np.add.reduceat(weights.feature[forest.ids], forest.starts)
    bond = weights.bond[forest.bond]  # node, label of parent, label of node
    levels = [np.flatnonzero(forest.depth == d) for d in range(forest.depth.max() + 1)]
    below, up, down = unary.copy(), np.zeros_like(unary), np.zeros_like(unary)
    for level in levels[:0:-1]:
        up[level] = np.logaddexp.reduce(bond[level] + below[level][:, None, :], axis=2)
        np.add.at(below, forest.parent[level], up[level])
    pairs = np.zeros_like(bond)
    for level in levels[1:]:
        parent = forest.parent[level]
        joint = bond[level] + (below[parent] + down[parent] - up[level])[:, :, None]
        down[level] = np.logaddexp.reduce(joint, axis=1)
        joint = joint + below[level][:, None, :]
        pairs[level] = np.exp(joint - np.logaddexp.reduce(joint.reshape(-1, 4), axis=1)[:, None, None])
    belief = below + down
    return np.exp(belief[:, 1] - np.logaddexp.reduce(belief, axis=1)), pairs


def true_labels(tree: Tree) -> list[int]:
    """Labels of a labelled page: a text run follows the nearest ``data-main``
    above it, an element most of the text below it."""
    mark = ["0"] * len(tree.parent)
    balance = [0] * len(tree.parent)
    for node in range(1, len(tree.parent)):
        mark[node] = tree.main[node] or mark[tree.parent[node]]
        balance[node] = len(tree.text[node]) * (1 if mark[node] == "1" else -1)
    for node in range(len(tree.parent) - 1, 0, -1):
        balance[tree.parent[node]] += balance[node]
    return [int(b > 0) for b in balance]


def train(pages: list[str], steps: int = 300, rate: float = 0.1, decay: float = 0.002) -> Weights:
    """Weights of greatest likelihood for pages labelled with ``data-main``, by gradient ascent (Adam)."""
    trees = [parse(p) for p in pages]
    forest = Forest.of(trees)
    truth = np.array([y for t in trees for y in true_labels(t)])
    inner = np.flatnonzero(forest.depth > 0)
    weights = np.zeros(len(FEATURES) + BONDS * 4)
    seen = np.zeros_like(weights)
    seen[len(FEATURES) :] = np.bincount(forest.bond[inner] * 4 + truth[forest.parent[inner]] * 2 + truth[inner], minlength=BONDS * 4)
    counts = np.diff(np.append(forest.starts, len(forest.ids)))
    seen[: len(FEATURES)] = np.bincount(forest.ids, np.repeat(truth, counts), minlength=len(FEATURES))
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        main, pairs = marginals(forest, _split(weights))
        expected = np.zeros_like(weights)
        expected[: len(FEATURES)] = np.bincount(forest.ids, np.repeat(main, counts), minlength=len(FEATURES))
        for kind in range(BONDS):
            expected[len(FEATURES) + 4 * kind :][:4] = pairs[inner][forest.bond[inner] == kind].sum(axis=0).ravel()
        slope = (seen - expected) / len(pages) - decay * weights
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        weights += rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return _split(weights)


def _split(weights: np.ndarray) -> Weights:
    return Weights(weights[: len(FEATURES)], weights[len(FEATURES) :].reshape(BONDS, 2, 2))


def extract(pages: list[str], weights: Weights) -> list[str]:
    trees = [parse(p) for p in pages]
    main, _ = marginals(Forest.of(trees), weights)
    texts, first = [], 0
    for tree in trees:
        texts.append("\n".join(t for t, m in zip(tree.text, main[first : first + len(tree.text)]) if t and m > 0.5))
        first += len(tree.text)
    return texts


def main_text(html: Column, weights: Weights | None = None) -> Column:
    """The main text of each whole page; trained on the built-in labelled pages unless ``weights`` are given."""
    weights = weights or train(labelled_pages.pages())

    @F.pandas_udf("string")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            pages = [p or "" for p in batch]
            yield pd.Series([t for i in range(0, len(pages), BLOCK) for t in extract(pages[i : i + BLOCK], weights)], dtype=object)

    return of(html)
