"""The main text of small made-up web pages."""

from __future__ import annotations

import time

import pytest

from tablepipes.llm.html_text import extract_texts, main_text

STORY = "The ferry was late again, so the whole village waited at the pier and told old stories."

PAGES = {
    "null": (None, ""),
    "empty": ("", ""),
    "no text": ("<html><body><img src=x></body></html>", ""),
    "no markup": (f"  {STORY}\n ", STORY),
    "article": (f"<head><title>Site</title><style>p{{}}</style></head><nav><a href=/>Home</a></nav><div class=ad>Buy!</div>"
                f"<article><h1>Late</h1><p>{STORY}</p><p>So.</p></article><footer>&copy; 2025</footer>", f"Late\n{STORY}\nSo."),
    "open elements": (f"<article><h1>Late</h1><p><b>Why?<br><p>{STORY}<p>So.", f"Late\nWhy?\n{STORY}\nSo."),
    "references": ("<article><p>A &lt;b&gt; &amp;&amp; caf&eacute;&nbsp;&#x41;</p></article>", "A <b> && café A"),
    "tags in scripts": (f'<article><script>var t="</p><p>no</p>";</script><p>{STORY}</p></article>', STORY),
    "comments of readers": (f"<main><p>Short.</p><section id=comments><p>{STORY}</p></section></main>", "Short."),
    "advert within a sentence": ("<article><p>One <span class='ad-slot'>Buy!</span> two</p></article>", "One two"),
    "own header": (f"<main><header><h1>Late</h1><p>by Ann</p></header><p>{STORY}</p></main>", f"Late\n{STORY}"),
    "no article element": (f"<body class='no-sidebar'><div id=top-menu>Home</div><div><a href=/a>One</a> <a href=/b>Two</a></div>"
                           f"<div id=text><h2>Late</h2><p>{STORY}</p><p>{STORY}</p><p>So.</p></div><div>2025</div>",
                           f"Late\n{STORY}\n{STORY}\nSo."),
    "teasers": (f"<article><p>{STORY}</p></article><article><a href=/x>More</a></article>", STORY),
    "table and list": ("<article><table><tr><td>a<td>b<tr><td>c</table><ul><li>d<li>e</ul></article>", "a b\nc\nd\ne"),
    "cut off within a tag": (f"<article><p>{STORY}</p><p class='x", STORY),
    "cut off within a comment": (f"<article><p>{STORY}</p><!-- ad <p>no</p>", STORY),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    html, text = PAGES[name]
    assert main_text(html) == text


def test_one_row_for_each_page(spark):
    rows = [(i, f"u{i}", html, "x") for i, (html, _) in enumerate(PAGES.values())] + [(0, None, STORY, "x"), (None, "u", STORY, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    expected = [(i, f"u{i}", text, len(text)) for i, (_, text) in enumerate(PAGES.values())]
    expected += [(0, None, STORY, len(STORY)), (None, "u", STORY, len(STORY))]
    found = extract_texts(pages)
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))
    assert extract_texts(pages.where("false")).count() == 0


@pytest.mark.parametrize("html", ["<p a='" * 100_000, "<!--" * 100_000, "<b>" * 100_000 + "<p>x</p>" * 1000, "<li>" * 50_000,
                                  "word " * 1_000_000])
def test_odd_long_pages_take_no_more_than_their_share_of_time(html):
    start = time.monotonic()
    main_text(html)
    assert time.monotonic() - start < 30
