"""Main text of small pages made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from cdclake.llm.html_text import extract_text, main_text, smooth

PROSE = "A sentence with several plain words that goes on for a while, as articles do."


def test_article_without_what_surrounds_it():
    page = f"""<!DOCTYPE html><html><head><title>Title</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
    <header><h2>Site</h2></header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies. {PROSE}</div>
    <article><h1>Fish &amp; chips</h1><p><b>First<br>line.<p>{PROSE}</p><ul><li>one</li><li>two&nbsp;&lt;3</li></ul><div class="ad">Buy! {PROSE}</div>
    <p>Short.</p><form><p>Send</p></form></article><aside>{PROSE}</aside><div id="comments"><p>{PROSE} {PROSE}</p></div><footer>&copy; me</footer></body>"""
    assert main_text(page) == "\n\n".join(["Fish & chips", "First line.", PROSE, "one", "two <3", "Short."])


def test_region_is_found_without_semantic_tags():
    links = "".join(f"<li><a href='/{i}'>Section {i}</a></li>" for i in range(12))
    page = f"<body><div><ul>{links}</ul></div><div><h1>Head</h1><p>{PROSE}</p><p>Hm.</p><p>{PROSE}</p></div><div><a href='x'>Imprint</a></div></body>"
    assert main_text(page) == f"Head\n\n{PROSE}\n\nHm.\n\n{PROSE}"


def test_odd_pages():
    assert [main_text(h) for h in (None, "", "  ", "<p>", "<nav>x</nav>", "just text", "a < b &amp c", "<p>é")] == ["", "", "", "", "", "just text", "a < b & c", "é"]
    long = "<article>" + f"<p>{PROSE}</p>" * 20_000 + "</article>"
    assert main_text(long).count(PROSE) == 20_000


def test_smoothing_keeps_a_constant_and_the_order():
    assert np.allclose(smooth(np.full(5, 3.0)), 3)
    assert smooth(np.array([0, 0, 9.0, 0, 0])).argmax() == 2


def test_pages_keep_their_rows_and_columns(spark):
    pages = spark.createDataFrame([(1, f"<p>{PROSE}", "old"), (1, f"<p>{PROSE}", "old"), (None, None, None)], "page_id bigint, html string, text string")
    rows = extract_text(pages).collect()
    assert sorted(r.text for r in rows) == ["", PROSE, PROSE] and set(rows[0].asDict()) == {"page_id", "html", "text"}
    assert extract_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("advert", ['<p class="advert">Buy now!', '<p class="ad">Buy now!</p>', '<ul><li class="ad">Buy now!<li>two</ul>', '<ul><li>two</li><li class="ad"><b>Buy</b> now!</ul>'])
def test_marked_paragraphs_and_items_go(advert):
    kept = ["two"] if "two" in advert else []
    assert main_text(f"<article><p>{PROSE}</p>{advert}<p>{PROSE}</article>") == "\n\n".join([PROSE, *kept, PROSE])


def test_names_with_another_sense_are_judged_by_their_links():
    related = f'<section class="related"><p>{PROSE}</p></section>'
    links = '<div class="related">' + "".join(f"<p><a href='/{i}'>Another story {i}</a></p>" for i in range(4)) + "</div>"
    page = f'<article><h2 class="comment">A comment on fish</h2><p>{PROSE}</p><h2 id="social">Social life</h2><p>{PROSE}</p>{related}{links}</article>'
    assert main_text(page) == "\n\n".join(["A comment on fish", PROSE, "Social life", PROSE, PROSE])


def test_lead_in_an_element_of_its_own():
    page = f"<body><div><div>A short lead to the story.</div><div><p>{PROSE}</p><p>{PROSE}</p><p>{PROSE}</p></div></div><div><a href='x'>Imprint</a></div></body>"
    assert main_text(page) == "\n\n".join(["A short lead to the story.", PROSE, PROSE, PROSE])
    # without clustering, nothing would tell the lead from the imprint
    assert "Imprint" not in main_text(page)
