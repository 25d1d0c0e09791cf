import re
from html import unescape

import pytest

from starfold.llm import queries
from starfold.llm.html_outline import Outline
from starfold.llm.main_text import extract_main_text
from tests.llm.corpus import make_dataframe, random_text, read_rows, collect_results
from tests.support import assert_same_rows

# All pages are synthetic test data.
BODY = random_text(1, 60)
NOISE = random_text(2, 90)
LINKS = "<a href='/x'>some other page</a> " * 6

LAYOUTS = [
    f"""<!DOCTYPE html><head><title>{NOISE}</title><style>p{{}}</style></head><header>Site</header>
    <nav>{LINKS}</nav><div class=cookie-notice>{NOISE}</div><main><article><header><h1>Title</h1>
    </header><p>{BODY}<div class="ad">Buy</div><form><p>Sign up</form><footer>Tags</footer>
    <section id="comments"><article><p>{NOISE}</article></section></article><aside>{NOISE}</aside>
    </main><footer>{NOISE}</footer>""",
    f"<body class=sidebar><div>{LINKS}</div><div><h1>Title</h1><p>{BODY}</div><div>Imprint</div>",
    f"<table><tr><td>{LINKS}<td><b>Title</b><br>{BODY}<td>Imprint</table>",
    f"<div class=post><h1>Title</h1><div class=post-body>{BODY}</div></div><p>Imprint",
    f"<form><div class=sidebar-left><article><h1>Title</h1>{BODY}</article>Imprint</div></form>",
    f"<div class='page has-sidebar'><section>Title</section><section>{BODY}</section></div>",
    f"<div id=header>Us</div><ul><li>{LINKS}</ul><h1><a href=/>Title</a></h1><p>{BODY}</p>{LINKS}",
    f"<a name=top><article>Title <a href=/>{BODY[:20]}<a name=rest>{BODY[20:]}</article>",
    f"Title {BODY}",
]


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a<b>b</b> \n c<br>d<p>e", ["ab c d", "e"]),
        (
            "&lt;p&gt; &amp;amp; &#233;&#x1F600;&nbsp;x &bogus;",
            ["<p> &amp; é😀 x &bogus;"],
        ),
        ("a<SCRIPT>'</p><p>x'</Script >b<!-- <p>x -->c<script src=x />d", ["abcd"]),
        ("<p title='a>b' class=x>1 < 2 <3", ["1 < 2 <3"]),
        ("<ul><li class=ad>x<li>a</ul></div></span>b", ["a", "b"]),
        (
            "a<p hidden>x<p style='display: none'>x<p>b<svg/>c<svg><text>x</svg>",
            ["a", "bc"],
        ),
        pytest.param(
            f"&#{'0' * 5000}65;&#{'9' * 5000};", ["A\ufffd"], id="endless references"
        ),
        ("a<script>never closed", ["a"]),
        ("a<!-- never closed", ["a"]),
        ("a<p class='cut off", ["a"]),
    ],
)
def test_outline_parses_text_blocks(html, blocks):
    assert [block.text for block in Outline(html).blocks] == blocks


def test_extracts_main_text_from_single_pages_across_layouts(spark):
    pages = make_dataframe(
        spark, [(n, f"http://h{n}/", html) for n, html in enumerate(LAYOUTS)], "pages"
    )
    expected = [(n, f"Title {BODY}") for n in range(len(LAYOUTS))]
    assert_same_rows(
        collect_results(extract_main_text(pages), "page_id", "text"), expected
    )


@pytest.mark.parametrize("names", [("class='k1 n-{}'", "class=k2"), ("", "")])
def test_host_level_vote_corrects_misleading_page(spark, names):
    def make_page(page_number, article, sidebar):
        return f"<div {names[0].format(10 + page_number)}>{article}</div><div {names[1]}>{sidebar}</div>"

    misleading_page = make_page(500, "Short news.", NOISE)
    cases = [("http://a.test/", make_page(n, BODY, "About us"), BODY) for n in range(5)]
    cases += [("http://a.test/", f"<td>{BODY}</td><td>About us", BODY)] * 2
    cases += [("http://a.test/", f"<section class=rare>{BODY}</section>", BODY)]
    cases += [
        ("http://A.test/", misleading_page, "Short news."),
        ("http://b.test/", misleading_page, NOISE),
    ]
    pages = make_dataframe(
        spark, [(None, url, html) for url, html, _ in cases], "pages"
    )
    assert_same_rows(
        collect_results(extract_main_text(pages), "url", "html", "text"), cases
    )


def test_host_level_vote_applies_to_every_template(spark):
    def make_page(template, article, sidebar):
        return f"<div class={template}>{article}</div><div class=k2>{sidebar}</div>"

    cases = []
    for template in (f"k{first}{second}" for first in "uvwxy" for second in "ghijklmn"):
        cases += [(make_page(template, BODY, "About us"), BODY)] * 2
        cases += [(make_page(template, "Short news.", NOISE), "Short news.")]
    pages = make_dataframe(
        spark, [(None, "http://a.test/", html) for html, _ in cases], "pages"
    )
    assert_same_rows(collect_results(extract_main_text(pages), "html", "text"), cases)


def test_extracts_most_voted_container_present_on_page(spark):
    common_template = "<article class=k1>{}</article>"
    rare_template = "<div class=k2>{}</div>"
    cases = [(common_template.format(BODY), BODY)] * 6 + [
        (rare_template.format(BODY), BODY)
    ] * 2
    cases += [
        (
            rare_template.format(NOISE) + common_template.format("Short news."),
            "Short news.",
        )
    ] * 2
    cases += [
        (
            rare_template.format(NOISE)
            + common_template.format("<a href=/>Only a link</a>"),
            "Only a link",
        )
    ]
    pages = make_dataframe(
        spark, [(None, "http://a.test/", html) for html, _ in cases], "pages"
    )
    assert_same_rows(collect_results(extract_main_text(pages), "html", "text"), cases)


def test_block_ranked_low_on_most_pages_does_not_win_vote(spark):
    about_block = "<div class=k1>About us</div>"
    filler_blocks = "<div>A somewhat longer box</div>" * 20
    cases = [(about_block, "About us")] * 2
    cases += [
        (f"<article class={name}>{BODY}</article>{filler_blocks}{about_block}", BODY)
        for name in "xyz"
    ]
    pages = make_dataframe(
        spark, [(None, "http://a.test/", html) for html, _ in cases], "pages"
    )
    assert_same_rows(collect_results(extract_main_text(pages), "html", "text"), cases)


def test_handles_edge_case_pages(spark):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{NOISE}</nav><div>{LINKS}</div>", ""),
        ("<div>" * 50_000 + "deep" + "</span>" * 50_000, "deep"),
        ("<article>" + "<p>word" * 50_000, " ".join(["word"] * 50_000)),
        ("<a <a " * 50_000, ""),
        ("<article class=x>tie 1</article><article class=y>tie 2</article>", "tie 1"),
    ] * 2
    pages = make_dataframe(spark, [(None, None, html) for html, _ in cases], "pages")
    assert_same_rows(collect_results(extract_main_text(pages), "html", "text"), cases)


def test_main_texts_match_reference_on_sample_pages(spark, sample_dir):
    def build_expected_row(page_id, url, html):
        article = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        return page_id, url, text, len(text)

    expected = [build_expected_row(*row) for row in read_rows(sample_dir, "pages")]
    assert_same_rows(queries.main_texts(spark, sample_dir), expected)
