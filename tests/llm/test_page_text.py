"""Main text of small made-up pages."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketlens.llm.html_text import MainText, main_text

PROSE = "A long paragraph tells the reader what happened in the town that day, who was there, and why it still matters to all of them now."
PAGES = {
    "article": (f"<head><title>No</title></head><header>Site</header><nav><a href=x>Home</a></nav><article><h1>Head</h1><p>{PROSE}</p><p>Ti.</p></article><footer>{PROSE}</footer>",
                f"Head\n\n{PROSE}\n\nTi."),
    "around": (f"<main><div class='cookie-notice'>{PROSE}</div><p>Text &amp;\n more&nbsp;<b>bo</b>ld<br>end</p><aside>{PROSE}</aside><form><p>{PROSE}</p></form>"
               f"<section id=comments><p>{PROSE}</p></section><p>Last</p></main>", "Text & more bold end\n\nLast"),
    "unknown": (f"<div><a href=a>One</a></div><div><a href=b>Two</a></div><div><p>{PROSE}</p><p>{PROSE}</p></div><div><a href=c>Three</a></div>", f"{PROSE}\n\n{PROSE}"),
    "hidden code": ("<article><script>var a = '<p>no</p>';</script><style>p{}</style><!-- <p>no</p> --><p>1 < 2 &lt; 3</p><p title='a > b'>x</p>", "1 < 2 < 3\n\nx"),
    "unclosed": ("<article><p><b>One<br><p>Two</p><script>never ends", "One\n\nTwo"),
    "ad first": (f"<div class=\"ad\">{PROSE}</div><article><p>Short.</p></article>", "Short."),
    "no head end": (f"<html><head><title>t</title><meta charset=utf-8><body><article><p>{PROSE}</p></article>", PROSE),
    "no head end, no body": (f"<head><title>t</title><article><p>{PROSE}</p></article>", PROSE),
    "unclosed button": (f"<nav><button>Menu</nav><article><p>{PROSE}</p><button>Share<p>Last</p></article><button>Up</button>", f"{PROSE}\n\nLast"),
    "unclosed noscript": (f"<noscript><img src=x><article><p>{PROSE}</p></article><noscript>No</noscript>", PROSE),
    "drawings": (f"<nav><svg/><svg class='a' /></nav><article><p>{PROSE}<svg><title/><g><svg><text>No</text></svg></g><text>No</text></svg></p></article>", PROSE),
    "kept out": (f"<article><button><div>No</div></button><noscript></div>No</noscript><object><object>No</object>No</object><p>{PROSE}</p></article>", PROSE),
    "hidden in a class": (f"<article class='post hidden md:block'><p>{PROSE}</p></article>", PROSE),
    "hidden in a title": (f'<article data-title="The hidden life of trees"><p>{PROSE}</p></article>', PROSE),
    "hidden": (f"<article><p>{PROSE}</p><div hidden><p>{PROSE}</p></div><div style='display: none'>{PROSE}</div></article>", PROSE),
    "form around the page": (f"<body><form action=x><div class=menu><a href=a>Home</a></div><div><h1>The day in town</h1><p>{PROSE}</p><p>{PROSE}</p></div></form>", f"The day in town\n\n{PROSE}\n\n{PROSE}"),
    "longer names": (f"<div class='market-share'><p>{PROSE}</p></div><div class='social-history'><p>{PROSE}</p></div><section id='search-for-truth'><p>{PROSE}</p></section>", "\n\n".join([PROSE] * 3)),
    "panel around the page": (f"<div class='modal'><div><p>{PROSE}</p><p>{PROSE}</p></div></div><div class=footer>All rights reserved.</div>", f"{PROSE}\n\n{PROSE}"),
    "more comments than text": (f"<div><p>{PROSE}</p></div><div class='comments-list'>" + f"<p>{PROSE}</p>" * 9 + "</div>", PROSE),
    "links in an article": (f"<article><h1>Head</h1><ul><li><a href=a>Share</a><li><a href=b>Print</a><li><a href=c>Mail</a></ul><p>{PROSE}</p><p><a href=d>A linked line</a></p><p>{PROSE}</p></article>",
                            f"Head\n\n{PROSE}\n\nA linked line\n\n{PROSE}"),
    "empty": ("", ""), "null": (None, ""), "no text": ("<article></article>", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_pages(name):
    page, text = PAGES[name]
    assert MainText()(page) == text


def test_lengths_and_links_decide_without_names():
    page = (f"<div><div><a href=a>Home</a></div><div><a href=b>News</a></div><div>Buy this today now.</div></div><div><div>A day in the town</div><div>{PROSE}</div>"
            f"<div>It was late.</div><div>{PROSE}</div></div><div>All rights reserved 2024.</div>")
    assert MainText()(page) == f"A day in the town\n\n{PROSE}\n\nIt was late.\n\n{PROSE}"
    assert MainText().tree.feature < 6  # the names' hint is not asked first


def test_long_and_odd_pages_in_spark(spark):
    pages = [*PAGES.values(), ("<article>" + "<p>word</p>" * 20000, "\n\n".join(["word"] * 20000)), ("<" * 50000, "")]
    rows = spark.createDataFrame([(i, p, "t") for i, (p, _) in enumerate(pages)], "page_id int, html string, text string")
    got = {r.page_id: r.main for r in rows.select("page_id", main_text(F.col("html")).alias("main")).collect()}
    assert {i: t for i, t in got.items() if i < len(pages) - 1} == {i: t for i, (_, t) in enumerate(pages) if i < len(pages) - 1}
