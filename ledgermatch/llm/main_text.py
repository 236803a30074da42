"""The main text of web pages, by a conditional random field over their blocks.

A page is read as a sequence of leaf blocks: runs of text between the starts and
ends of block-level elements. Each block is described by its ancestors (their
tags and the words in their class, id and role) and by its text (length, share
of links, closing punctuation). A linear-chain conditional random field with two
labels, main text or not, is trained on labelled pages; the best labelling of a
page as a whole is found by the Viterbi algorithm.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.training_pages import labelled_pages
from ledgermatch.session import ship_package

# Quotes only enclose a value right after its equals sign; elsewhere they are ordinary characters.
_ATTRIBUTES = r"(?:=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>\"'][^\s>]*+)|[^>])*+"
# Of the elements whose content is skipped, only an svg can close itself.
_MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|(?i:svg)(?=[\s/]){_ATTRIBUTES}(?<=/)>"
    rf"|(?i:(script|style|template|noscript|iframe|svg|title))(?=[\s/>]){_ATTRIBUTES}>"
    r".*?(?:</(?i:\1)(?=[\s/>])[^>]*>|\Z)"
    rf"|(/?)([a-zA-Z][^\s/>]*)({_ATTRIBUTES})>"
    r"|[!?/][^>]*>)", re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_WORD = re.compile(r"[a-z]+")
#: Elements that stand within a line of text.
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby s samp "
                    "small span strike strong sub sup time tt u var wbr br img".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose open predecessor of the same kind ends when they start.
_SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
             "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}

Block = tuple[str, tuple[str, ...], int, bool]    # text, ancestors' features, characters in links, labelled as main


def blocks_of(html: str | None) -> list[Block]:
    """Leaf blocks with text, in page order, with white space made single spaces."""
    found: list[Block] = []
    stack: list[tuple[str, tuple[str, ...], bool]] = []
    text: list[str] = []
    linked = 0

    def close():
        nonlocal linked
        if text and (joined := " ".join("".join(text).split())):
            described = tuple(dict.fromkeys(f for _, features, _ in stack for f in features))
            found.append((joined, described, linked, any(main for *_, main in stack)))
        text.clear()
        linked = 0

    def add(part: str):
        nonlocal linked
        if part:
            part = unescape(part) if "&" in part else part
            text.append(part)
            if any(tag == "a" for tag, *_ in stack):
                linked += len(part)

    def leave(tags: Sequence[str], within: Sequence[str] = ()):
        for k in range(len(stack) - 1, -1, -1):
            if stack[k][0] in tags:
                del stack[k:]
                return
            if stack[k][0] in within:
                return

    at, html = 0, html or ""
    for m in _MARKUP.finditer(html):
        add(html[at:m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag not in _INLINE:
            close()
        elif tag == "br":
            text.append(" ")
        if m[2]:
            leave((tag,))
        elif tag not in _VOID:
            if tag not in _INLINE:
                leave(("p", "h1", "h2", "h3", "h4", "h5", "h6"), ("div", "td", "li", "article", "section", "body"))
                if tag in _SIBLINGS:
                    leave(_SIBLINGS[tag], ("ul", "ol", "dl", "table", "select"))
            names = " ".join(filter(None, (x for n in _NAMES.findall(m[4]) for x in n))).lower() if "=" in m[4] else ""
            stack.append((tag, (f"<{tag}>", *(f".{w}" for w in _WORD.findall(names))), "data-main" in m[4]))
    add(html[at:])
    close()
    return found


def text_features(text: str, linked: int) -> tuple[str, ...]:
    size = len(text)
    return (f"size {min(size.bit_length(), 10)}", f"links {min(4, 4 * linked // size)}",
            f"ends {text[-1] if text[-1] in '.!?:' else '-'}")


def _pair_scores(steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return steps[:2], steps[2:].reshape(2, 2)


class BlockLabeller:
    """A trained field: a weight per feature for "main", first-label scores and
    label-to-label scores."""

    def __init__(self, weights: dict[str, float], steps: np.ndarray):
        self.weights = weights
        self.first, self.then = (x.tolist() for x in _pair_scores(steps))
        self.by_ancestors: dict[tuple[str, ...], float] = {}

    def _score(self, features: tuple[str, ...]) -> float:
        return sum(self.weights.get(f, 0.0) for f in features)

    def labels(self, blocks: list[Block]) -> list[bool]:
        """The most probable labels of the whole sequence."""
        if len(self.by_ancestors) > 100_000:
            self.by_ancestors.clear()
        other, main, back = 0.0, 0.0, []
        for k, (text, ancestors, linked, _) in enumerate(blocks):
            if ancestors not in self.by_ancestors:
                self.by_ancestors[ancestors] = self._score(ancestors)
            score = self.by_ancestors[ancestors] + self._score(text_features(text, linked))
            if not k:
                other, main = self.first[0], self.first[1] + score
                continue
            ways = ((other + self.then[0][0], main + self.then[1][0]), (other + self.then[0][1], main + self.then[1][1]))
            back.append((ways[0][1] > ways[0][0], ways[1][1] > ways[1][0]))
            other, main = max(ways[0]), max(ways[1]) + score
        if not blocks:
            return []
        labels = [main > other]
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return labels[::-1]

    def extract(self, html: str | None) -> str:
        blocks = blocks_of(html)
        return "\n\n".join(b[0] for b, main in zip(blocks, self.labels(blocks)) if main)


def train(pages: Sequence[str], steps: int = 80, decay: float = 1e-4) -> BlockLabeller:
    """Fit on pages whose main text is marked by ``data-main`` attributes, by
    maximum likelihood; all pages are worked through side by side."""
    sequences = [s for s in map(blocks_of, pages) if s]
    names: dict[str, int] = {}
    longest = max(map(len, sequences))
    truth = np.full((len(sequences), longest), -1)
    owners, features = [], []
    for i, blocks in enumerate(sequences):
        for k, (text, ancestors, linked, main) in enumerate(blocks):
            truth[i, k] = main
            for f in (*ancestors, *text_features(text, linked)):
                owners.append(i * longest + k)
                features.append(names.setdefault(f, len(names)))
    owners, features = np.array(owners), np.array(features)
    real = truth >= 0
    weights, pairs = np.zeros(len(names)), np.zeros(6)
    squares, pair_squares = np.full(len(names), 1e-6), np.full(6, 1e-6)
    seen = np.zeros(6)
    np.add.at(seen, truth[:, 0], 1)
    both = real[:, 1:]
    np.add.at(seen, 2 + 2 * truth[:, :-1][both] + truth[:, 1:][both], 1)
    for _ in range(steps):
        score = np.bincount(owners, weights[features], truth.size).reshape(truth.shape)
        emit = np.stack([np.zeros_like(score), score], axis=2)
        first, then = _pair_scores(pairs)
        ahead = np.zeros_like(emit)
        ahead[:, 0] = first + emit[:, 0]
        for k in range(1, longest):
            ahead[:, k] = np.logaddexp.reduce(ahead[:, k - 1, :, None] + then, axis=1) + emit[:, k]
        behind = np.zeros_like(emit)
        for k in range(longest - 2, -1, -1):
            step = np.logaddexp.reduce(then + (emit[:, k + 1] + behind[:, k + 1])[:, None, :], axis=2)
            behind[:, k] = np.where(real[:, k + 1, None], step, 0)
        total = np.logaddexp.reduce(ahead[:, 0] + behind[:, 0], axis=1)
        chance = np.exp(ahead + behind - total[:, None, None])
        moves = np.exp(ahead[:, :-1, :, None] + then + (emit[:, 1:] + behind[:, 1:])[:, :, None, :]
                       - total[:, None, None, None])
        error = np.where(real, chance[:, :, 1] - truth, 0).ravel()
        slope = np.bincount(features, error[owners], len(names)) / len(sequences) + decay * weights
        expected = np.concatenate([chance[:, 0].sum(0), moves[both].sum(0).ravel()])
        pair_slope = (expected - seen) / len(sequences) + decay * pairs
        squares += slope ** 2
        pair_squares += pair_slope ** 2
        weights -= 0.3 * slope / np.sqrt(squares)
        pairs -= 0.3 * pair_slope / np.sqrt(pair_squares)
    return BlockLabeller({f: float(weights[k]) for f, k in names.items()}, pairs)


def extract_main_text(pages: DataFrame, labeller: BlockLabeller | None = None, html_col: str = "html",
                      name: str = "main_text") -> DataFrame:
    """``pages`` with a column ``name``: the blocks of the main text in page order,
    with an empty line between them. Character references are decoded. A null or
    empty page, or one without main text, gives an empty string; repeated rows
    stay. Without a ``labeller`` one is trained on made-up labelled pages."""
    ship_package(pages.sparkSession)
    labeller = labeller or train(labelled_pages())

    @F.pandas_udf("string")
    def extract(htmls: pd.Series) -> pd.Series:
        return htmls.map(labeller.extract, na_action=None).astype(object)

    return pages.withColumn(name, extract(html_col))
