"""Main text of pages: made-up layouts with a known article, and markup that is broken or missing."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quire.llm.dom import PageTree
from quire.llm.main_text import chosen, fit_main_text, main_text

PROSE = "A long walk by the river took us past the mill, and nobody was there. We went on."
PAGE = (
    "<html><head><title>x</title><style>p{{}}</style></head><body><nav><ul><li><a href='/'>Home</a></ul></nav>"
    "<div class='cookie-notice'><p>We use cookies.</p></div>{}<div id='comments'><p>First!</p></div>"
    "<footer>&copy; 2020</footer><script>var a = '</p>';</script></body></html>"
)


@pytest.fixture(scope="module")
def pages(spark):
    article = f"<article><h1>Mill &amp; river</h1><p>{PROSE}<p>{PROSE}<br>So\n  it <b>en</b>ds.</article>"
    rows = [
        (1, PAGE.format(article)), (2, None), (3, ""), (4, "<nav><a href='/'>Home</a></nav>"),
        (5, PAGE.format(article)), (6, "<![odd[ <p data-keep>&#xZZ; <"), (7, PAGE.format(article.replace(PROSE, PROSE * 3000))),
    ]
    return spark.createDataFrame(rows, "page_id long, html string")


@pytest.fixture(scope="module")
def texts(pages):
    return dict(pages.select("page_id", main_text(F.col("html"), fit_main_text(pages))).collect())


def test_article_without_its_surroundings(texts):
    assert texts[1] == f"Mill & river {PROSE} {PROSE} So it ends."
    assert texts[5] == texts[1]


def test_long_article_is_whole(texts):
    assert texts[7].count("nobody") == 6000


def test_pages_without_an_article(texts):
    assert texts[2] == texts[3] == texts[4] == ""
    assert texts[6] is not None


def test_no_element_is_kept_without_its_parent():
    rng = np.random.default_rng(1)
    for _ in range(200):
        n = 7
        parents = [-1] + [int(rng.integers(k)) for k in range(1, n)]
        odds = rng.normal(size=n)
        odds[0] = 0.0
        valid = [
            keep for keep in (np.array([1, *(m >> k & 1 for k in range(n - 1))], bool) for m in range(1 << (n - 1)))
            if all(keep[parents[k]] for k in range(1, n) if keep[k])
        ]
        kept = chosen(parents, odds)
        assert any(np.array_equal(kept, keep) for keep in valid)
        assert odds[kept].sum() == pytest.approx(max(odds[keep].sum() for keep in valid))


def test_implied_ends():
    tree = PageTree("<ul><li>a<li>b</ul><p>c<p>d")
    assert tree.parents[1:] == [0, 1, 1, 0, 0]


@pytest.mark.parametrize("start", ["<body>", "<div>", "<svg></svg>", "<br/>", ""])
def test_head_without_end_tag(start):
    tree = PageTree(f"<html><head><meta charset=utf-8><title>x</title><style>p{{}}</style>\n{start}So it begins.<p>{PROSE}</p>")
    assert tree.text(np.ones(len(tree.tags), bool)) == f"So it begins. {PROSE}"


def test_article_of_a_page_without_head_end(pages, spark):
    html = PAGE.format(f"<article><p>{PROSE}<p>{PROSE}</article>").replace("</head>", "")
    page = spark.createDataFrame([(1, html)], "page_id long, html string")
    assert page.select(main_text(F.col("html"), fit_main_text(pages))).first()[0] == f"{PROSE} {PROSE}"


def test_empty_table(spark):
    none = spark.createDataFrame([], "page_id long, html string")
    assert none.select(main_text(F.col("html"), fit_main_text(none))).collect() == []
