"""The main text of web pages, by boosted trees over the elements of a page.

A gradient-boosted model says how likely each block element holds article text, from the
density of text below it, its attribute words, its depth and its siblings. Elements are
then chosen together: an element can only be kept with all elements around it, and the
choice with the largest sum of log-odds wins.

Pages come without labels, so the model learns from layouts made for it: paragraphs of a
bounded sample of the pages are set as articles amid menus, adverts, notices, forms,
sidebars and comments, with tags or attribute words or neither to tell them by.
"""

from __future__ import annotations

from dataclasses import dataclass
from html import escape

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.dom import ROLES, PageTree

SAMPLE_PAGES = 200
LAYOUTS = 500
TREES, DEPTH = 20, 5
FILLER = "The quick brown fox jumps over the lazy dog, and the dog sleeps on. It is late."


class LayoutMaker:
    """Pages of random layout whose elements say in ``data-keep`` whether they hold the article."""

    def __init__(self, paragraphs: list[str], seed: int = 0) -> None:
        self.rng = np.random.default_rng(seed)
        self.paragraphs = paragraphs or [FILLER]

    def _chance(self, p: float) -> bool:
        return self.rng.random() < p

    def _prose(self) -> str:
        text = self.paragraphs[self.rng.integers(len(self.paragraphs))]
        return escape(text[: int(self.rng.integers(20, 1500))])

    def _words(self, most: int) -> str:
        words = self._prose().split() or ["x"]
        return " ".join(words[: int(self.rng.integers(1, most + 1))])

    def _part(self, role: str, tag: str, inner: str, keep: int = 0) -> str:
        """An element that shows its role by tag, by an attribute word or by both."""
        by_tag = tag != "div" and self._chance(0.6)
        word = str(self.rng.choice(ROLES[role].split()))
        named = f' {self.rng.choice(["class", "id"])}="{self.rng.choice(["", "site-", "page-"])}{word}"' if not by_tag or self._chance(0.4) else ""
        name = tag if by_tag else str(self.rng.choice(["div", "div", "section"]))
        return f'<{name}{named} data-keep="{keep}">{inner}</{name}>'

    def _links(self, most: int) -> str:
        items = "".join(f'<li><a href="#">{self._words(3)}</a></li>' for _ in range(self.rng.integers(2, most)))
        return f"<ul>{items}</ul>"

    def _menu(self) -> str:
        return self._part("menu", "nav", self._links(12))

    def _advert(self) -> str:
        return self._part("ad", "div", self._words(25) if self._chance(0.7) else f"<p>{self._words(40)}</p>")

    def _notice(self) -> str:
        return self._part("notice", "div", f"<p>{self._words(40)}</p><button>{self._words(2)}</button>")

    def _form(self) -> str:
        return self._part("form", "form", f"<label>{self._words(3)}</label><input><p>{self._words(15)}</p><button>{self._words(2)}</button>")

    def _sidebar(self) -> str:
        return self._part("side", "aside", f"<h3>{self._words(4)}</h3>" + (self._links(8) if self._chance(0.6) else f"<p>{self._prose()}</p>"))

    def _comments(self) -> str:
        each = "".join(f"<div><b>{self._words(2)}</b><p>{self._prose()}</p></div>" for _ in range(self.rng.integers(1, 8)))
        return self._part("talk", "div", f"<h3>{self._words(2)}</h3>{each}")

    def _article(self) -> str:
        title = f"<h1>{self._words(12)}</h1>"
        blocks = [f"<header>{title}</header>" if self._chance(0.1) else title] * self._chance(0.9)
        for _ in range(self.rng.integers(1, 4) if self._chance(0.4) else self.rng.integers(1, 25)):
            kind = self.rng.random()
            text = self._prose()
            blocks.append(
                f"<p>{text}</p>" if kind < 0.8 else f"<h2>{self._words(8)}</h2>" if kind < 0.87 else f"<p><b>{text}<br>"
                if kind < 0.91 else f"<ul><li>{text}</li><li>{self._words(20)}</li></ul>" if kind < 0.95 else f"<blockquote><p>{text}</p></blockquote>"
            )
            if self._chance(0.03):
                blocks.append([self._advert, self._form, self._sidebar][self.rng.integers(3)]())
        inner = "".join(blocks)
        if self._chance(0.1):
            return f'<div data-keep="1">{inner}</div>'
        return self._part("content", str(self.rng.choice(["article", "main"])), inner, keep=1)

    def page(self) -> str:
        some = lambda part, p: part() if self._chance(p) else ""
        top = some(self._notice, 0.2) + self._part("head", "header", f"<p>{self._words(5)}</p>" + some(self._menu, 0.5)) * self._chance(0.5)
        top += some(self._menu, 0.6) + some(self._advert, 0.5) + some(self._sidebar, 0.2)
        end = some(self._advert, 0.3) + some(self._sidebar, 0.3) + some(self._comments, 0.4) + some(self._form, 0.3)
        foot = self._part("foot", "footer", f"&copy; {self._words(30)}" + (self._links(6) if self._chance(0.3) else "")) * self._chance(0.9)
        middle = top + self._article() + end
        if self._chance(0.4):
            middle = f'<div class="{self.rng.choice(["wrapper", "container", "page", "content"])}" data-keep="1">{middle}</div>'
        return f'<html data-keep="1"><body data-keep="1">{middle}{foot}{some(self._notice, 0.2)}</body></html>'


@dataclass
class BoostedTrees:
    """Trees as arrays (tree, node): the feature and threshold to go by, the children, the leaf values."""

    feature: np.ndarray
    threshold: np.ndarray
    low: np.ndarray
    high: np.ndarray
    value: np.ndarray
    depth: int

    @classmethod
    def of(cls, model: GBTClassificationModel) -> BoostedTrees:
        trees = []
        for tree, weight in zip(model.trees, model.treeWeights):
            rows: list[list[float]] = []

            def grow(node) -> int:
                at = len(rows)
                rows.append([0, 0.0, at, at, weight * node.prediction()])
                if node.subtreeDepth():
                    split = node.split()
                    rows[at][:2] = [split.featureIndex(), split.threshold()]
                    rows[at][2] = grow(node.leftChild())
                    rows[at][3] = grow(node.rightChild())
                return at

            grow(tree._java_obj.rootNode())
            trees.append(np.array(rows, float))
        most = max(map(len, trees))
        table = np.stack([np.pad(t, ((0, most - len(t)), (0, 0))) for t in trees])
        whole = [table[:, :, k].astype(np.int64) for k in (0, 2, 3)]
        return cls(whole[0], table[:, :, 1], whole[1], whole[2], table[:, :, 4], model.getMaxDepth())

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        tree, at = np.arange(len(self.value))[None], np.zeros((len(rows), len(self.value)), np.int64)
        item = np.arange(len(rows))[:, None]
        for _ in range(self.depth):
            goes_low = rows[item, self.feature[tree, at]] <= self.threshold[tree, at]
            at = np.where(goes_low, self.low[tree, at], self.high[tree, at])
        return 2 * self.value[tree, at].sum(1)


def chosen(parents: list[int], log_odds: np.ndarray) -> np.ndarray:
    """The elements to keep: the best sum of log-odds in which no element lacks its parent."""
    gain = log_odds.tolist()
    for k in range(len(gain) - 1, 0, -1):
        if gain[k] > 0:
            gain[parents[k]] += gain[k]
    kept = np.array(gain) > 0
    kept[0] = True
    for k in range(1, len(gain)):
        kept[k] &= kept[parents[k]]
    return kept


def fit_main_text(pages: DataFrame, html_col: str = "html") -> BoostedTrees:
    """Learn from layouts made of the paragraphs of about ``SAMPLE_PAGES`` pages."""
    draw = F.pmod(F.xxhash64(html_col), F.lit(1 << 30)) / F.lit(float(1 << 30))
    share = SAMPLE_PAGES / max(1, pages.count())

    @F.pandas_udf("array<string>")
    def paragraphs(htmls: pd.Series) -> pd.Series:
        def of(html: str) -> list[str]:
            tree = PageTree(html)
            is_p = [t == "p" for t in tree.tags]
            return [" ".join(t.split())[:2000] for at, t in tree.texts if t and is_p[at] and len(t) > 40][:20]

        return htmls.map(of)

    found = pages.where(F.col(html_col).isNotNull() & (draw < share)).select(F.explode(paragraphs(html_col)).alias("p")).orderBy("p").toPandas()["p"]
    maker = LayoutMaker(found.tolist())
    trees = [PageTree(maker.page()) for _ in range(LAYOUTS)]
    rows = pd.DataFrame({"features": [r for t in trees for r in t.features().tolist()], "label": [float(y) for t in trees for y in t.labels]})
    examples = pages.sparkSession.createDataFrame(rows, "features array<double>, label double")
    examples = examples.select(array_to_vector("features").alias("features"), "label").coalesce(4)
    return BoostedTrees.of(GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=0).fit(examples))


def main_text(html: Column, model: BoostedTrees) -> Column:
    """The article of each page as plain text; empty for null, empty and pages without one.

    Character references are decoded, white space within a block becomes one space, and
    blocks are joined by one space in page order.
    """

    @F.pandas_udf("string")
    def extract(htmls: pd.Series) -> pd.Series:
        def of(html: str | None) -> str:
            tree = PageTree(html)
            return tree.text(chosen(tree.parents, model.log_odds(tree.features())))

        return pd.Series([of(h) for h in htmls], dtype=object)

    return extract(html)
