"""Tests for main text extraction. All sites and pages are synthetic."""

from __future__ import annotations

from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from grantbook.llm.html_tree import ParsedPage
from grantbook.llm.main_text import ContentExtractor
from grantbook.llm.site_templates import extract_main_text
from tests.llm.support import sort_rows, generate_text, table

ARTICLE_HTML = (
    "<h1>Title</h1><p>The story, which is by far the longest part of its page.</p>"
)
ARTICLE_TEXT = "Title The story, which is by far the longest part of its page."
NAV_LINKS_HTML = "<a href=1>Home</a> | <a href=2>News</a> | <a href=3>Contact</a>"
HTML_FUZZ_TOKENS = [
    " ",
    *"< > </ <! <![ <? -- &# ; ' = / p a h1 div article form li td script x".split(),
]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        ("\N{BYTE ORDER MARK}plain  text", "plain text"),
        (
            "<p>a&amp;b &eacute;&#233;&#xE9; &lt;p&gt;\n c<b>d</b>e<br>f<p>g < h",
            "a&b ééé <p> cde f g < h",
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c -->kept<![if x]><![odd]>',
            "kept",
        ),
        (
            "<ul><li>a<li class=ad>b<li>c</ul><table><tr><td>d<td hidden>e<tr><td>f</table>",
            "a c d f",
        ),
        (
            f"<header>h</header><nav>n</nav>x<article><b>{ARTICLE_HTML}<aside>s</aside></article><footer>f",
            ARTICLE_TEXT,
        ),
        (
            f"<article><header><h1>Own</h1></header><div>{NAV_LINKS_HTML}</div><p>a <a href=1>b</a></article>",
            "Own a b",
        ),
        (
            f"<main>{ARTICLE_HTML}<form>Sign up</form><div id=userComments><article>{'me too ' * 99}</article></div>",
            ARTICLE_TEXT,
        ),
        (
            f"<article class=has-comments>{ARTICLE_HTML}</article><div class=comments>{'me too ' * 99}</div>",
            ARTICLE_TEXT,
        ),
        (
            "<header><h1>Site</h1></header><div class=post><header><h1>Own</h1></header><p>Text</div>",
            "Own Text",
        ),
        (
            f"<form><div class='page has-sidebar'>{ARTICLE_HTML}<div class=sidebar>s</div></div></form>",
            ARTICLE_TEXT,
        ),
        (
            f"<div class=x>Offer</div><div class=y>{ARTICLE_HTML}</div><div class=y>More.</div><p>Imprint",
            f"{ARTICLE_TEXT} More.",
        ),
        (
            f"<div class=cookie-notice>c</div><p style='display: none'>h<div role=navigation>n</div>{ARTICLE_HTML}",
            ARTICLE_TEXT,
        ),
    ],
)
def test_extracts_main_text_using_only_markup(html, text):
    assert ContentExtractor(ParsedPage(html)).text() == text


def test_handles_deep_nesting_and_unmatched_end_tags():
    assert (
        ContentExtractor(
            ParsedPage("<div><b>" * 20_000 + ARTICLE_HTML + "</i>" * 20_000)
        ).text()
        == ARTICLE_TEXT
    )


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FUZZ_TOKENS)))
def test_malformed_html_yields_whitespace_normalised_text(tokens):
    text = ContentExtractor(ParsedPage("".join(tokens))).text()
    assert text == " ".join(text.split())


def test_removes_site_boilerplate_and_keeps_shared_article_content(spark, as_if_large):
    rng = Random(12)
    slogan = "<div><p>Fresh news every day</p></div>"
    donation_prompt = "<p>Please donate.</p>"
    quote = "<p>A famous quote.</p>"
    cases = []
    for i in range(12):
        body = generate_text(rng, 30)
        has_quote = i % 3 == 0
        expected_text = body + " A famous quote." * has_quote
        cases.append(
            (
                f"http://BARE.org/{i}",
                f"{slogan}<div><p>{body}</p>{quote * has_quote}{donation_prompt}</div>",
                expected_text,
            )
        )
        cases.append(
            (
                f"http://marked.org/{i}",
                f"<article><p>{body}</p>{quote * has_quote}{donation_prompt}</article>",
                expected_text,
            )
        )
        cases.append(
            (f"http://copies.org/{i}", f"<p>Told again.</p><!-- {i} -->", "Told again.")
        )
        cases.append(
            (None, f"<p>{body}</p>{donation_prompt}", f"{body} Please donate.")
        )
    long_text = generate_text(rng, 200_000)
    cases += [
        ("http://bare.org/", slogan, ""),
        ("http://bare.org/", None, ""),
        ("http://bare.org/", None, ""),
    ]
    cases += [
        ("http://other.org/", slogan, "Fresh news every day"),
        ("http://bare.org/", f"{slogan}<p>{long_text}", long_text),
    ]
    pages_df = table(
        spark,
        "pages",
        [(1, url, html) for url, html, _ in cases],
        extra=["TEXT", "host", "_template"],
    )
    result = (
        extract_main_text(pages_df)
        .select("url", "html", "text", "host", "_template")
        .collect()
    )
    assert sort_rows(result) == sort_rows((*case, "mine", "mine") for case in cases)


def test_removes_section_boilerplate_only_within_that_section(spark):
    rng = Random(14)
    notice = "<div>Édition française</div>"
    donation_prompt = "<p>Please donate.</p>"
    quote = "<p>A famous quote.</p>"
    cases = []
    for i in range(30):
        body = generate_text(rng, 30)
        has_quote = i % 4 == 0
        expected_text = body + " A famous quote." * has_quote
        cases.append(
            (
                f"http://big.org/en/{i}",
                f"<article><p>{body}</p>{quote * has_quote}{donation_prompt}</article>",
                expected_text,
            )
        )
    for i in range(6):
        body = generate_text(rng, 30, "bb")
        cases.append((f"http://big.org/fr/{i}", f"{notice}<p>{body}</p>", body))
        cases.append(
            (
                f"http://big.org/story?v={i}",
                f"<article>{ARTICLE_HTML}<p>{i}</article>",
                f"{ARTICLE_TEXT} {i}",
            )
        )
    cases += [("http://big.org/fr", f"{notice}<p>Accueil", "Accueil")]
    cases += [
        (url, notice, "Édition française")
        for url in ("http://big.org/de/1", "http://other.org/fr/1")
    ]
    pages_df = table(spark, "pages", [(1, url, html) for url, html, _ in cases])
    assert sort_rows(
        extract_main_text(pages_df).select("url", "html", "text").collect()
    ) == sort_rows(cases)


def test_extract_main_text_handles_empty_input(spark):
    assert extract_main_text(table(spark, "pages", [])).isEmpty()
