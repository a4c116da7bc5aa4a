import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shotwise.functions.frames import create_local_df
from shotwise.llm.corpus import read_corpus_table
from shotwise.llm.html_extraction import (
    dense_cluster,
    extract_main_text,
    main_text,
    smooth,
)
from shotwise.llm.queries import page_texts

# Synthetic page content for the tests.
FIRST_PARAGRAPH = (
    "The press closed at dawn, and the first shots of the day came out of the mould a little short. "
    * 2
    + "Odd."
)
SECOND_PARAGRAPH = (
    "After the barrel had warmed up, the cushion settled and the weights came back into range. "
    * 2
    + "Good."
)
NAV_LINKS_HTML = "".join(f'<li><a href="/{i}">Section {i}</a></li>' for i in range(8))
ARTICLE_HTML = f"<h1>Short shots</h1><p>{FIRST_PARAGRAPH}</p><p>Why?</p><p>{SECOND_PARAGRAPH}</p><p>End.</p>"
ARTICLE_TEXT = f"Short shots\n{FIRST_PARAGRAPH}\nWhy?\n{SECOND_PARAGRAPH}\nEnd."
BOILERPLATE_TEXT = (
    "I have seen this at our plant too and nobody ever believed me when I told them about it. "
    * 4
)
HTML_FRAGMENTS = "<p> </p> <h1> <li> <td> <tr> </div> <div> <b> </b> <article> <main> <nav> <br> < <! & x y \n".split(
    " "
)

LAYOUTS = {
    "semantic": f"""<html><head><title>T</title><style>p{{}}</style><script>x="<p>{BOILERPLATE_TEXT}</p>"</script></head><body>
        <header><p>Plant news</p></header><nav><ul>{NAV_LINKS_HTML}</ul></nav><main><article>{ARTICLE_HTML}</article>
        <section id="comments"><article><p>{BOILERPLATE_TEXT}</p></article></section></main>
        <aside><p>{BOILERPLATE_TEXT}</p></aside><footer>{BOILERPLATE_TEXT}</footer></body></html>""",
    "named_divs": f"""<body class="has-sidebar"><div class="cookieNotice">{BOILERPLATE_TEXT}</div><div class="with-sidebar">
        <div class="text">{ARTICLE_HTML}<div class="ad-slot">Buy resin</div><form><p>Your mail</p><input></form></div>
        <div class="sidebar">{BOILERPLATE_TEXT}</div></div><div class="comment">{BOILERPLATE_TEXT}</div></body>""",
    "nameless_divs": f"""<body><div class="a"><ul>{NAV_LINKS_HTML}</ul></div><div class="b"><span>Log in</span></div>
        <div class="c">{ARTICLE_HTML}<ul>{NAV_LINKS_HTML}</ul></div>
        <div class="d"><div><b>Ann</b></div><div><i>Nice one</i></div></div><div class="e">All rights kept</div>""",
    "wordy_bare_divs": f"""<div><div>{BOILERPLATE_TEXT}</div><div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div>
        <div><h3>3 replies</h3><p>{BOILERPLATE_TEXT}</p><p>{BOILERPLATE_TEXT}</p></div><div><p>{BOILERPLATE_TEXT}</p><p>Imprint</p></div></div>""",
    "main_with_extras": f"""<main><div>{ARTICLE_HTML}</div><div><div><b>Ann</b></div><p>{BOILERPLATE_TEXT}</p></div></main>""",
    "lead_and_body": f"<div><h1>Short shots</h1><div><p>{FIRST_PARAGRAPH}<p>Why?<p>{SECOND_PARAGRAPH}</div><p>End.</p></div><p>Imprint",
    "table": f"<table><tr><td><ul>{NAV_LINKS_HTML}</ul><td>{ARTICLE_HTML}<tr><td>Imprint<td>Contact</table>",
    "flat": f"<body><div>Home</div><ul>{NAV_LINKS_HTML}</ul>{ARTICLE_HTML}<ul>{NAV_LINKS_HTML}</ul><div>Imprint</div></body>",
    "sections": f"""<h1>Short shots</h1><div><section><p>{FIRST_PARAGRAPH}<p>Why?</section><div class="promo">{BOILERPLATE_TEXT}</div>
        <section><p>{SECOND_PARAGRAPH}<p>End.</section></div>""",
    "page_in_a_form": f"<form><nav>{NAV_LINKS_HTML}</nav><div>{ARTICLE_HTML}</div><footer>{BOILERPLATE_TEXT}</footer></form><div>Imprint</div>",
    "page_in_a_named_frame": f"""<div class="menu-closed"><div class="menu">{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div>
        <div class="comments"><p>{BOILERPLATE_TEXT}</p></div></div>""",
    "named_article": f"""<nav>{NAV_LINKS_HTML}</nav><article class="post comments-open">{ARTICLE_HTML}
        <div class="comments"><article><p>{BOILERPLATE_TEXT}</p></article></div></article>""",
    "line_breaks": f"""<body><h1>Short shots</h1><p>{FIRST_PARAGRAPH}<br>Why?</p><p class="ad">Buy<br>{BOILERPLATE_TEXT}</p>
        <p hidden>Secret<br>{BOILERPLATE_TEXT}</p><p>{SECOND_PARAGRAPH}<br/>End.</p></body>""",
    "unclosed": f"<nav>{NAV_LINKS_HTML}</nav><article><h1>Short shots</h1><p><b>{FIRST_PARAGRAPH}<br><p>Why?<p><i>{SECOND_PARAGRAPH}<p>End.",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_from_each_layout(layout):
    assert main_text(LAYOUTS[layout]) == ARTICLE_TEXT


@pytest.mark.parametrize(
    "markup",
    [
        "<div>{h}<div>{p}{p}</div><div class='ad'>Buy resin</div><div>{p}{p}{p}</div></div>",
        "<div>{h}<div>{p}{p}{p}</div><div class='ad'>Buy resin</div><div>{p}{p}</div></div>",
        "<main>{h}<div class='intro'>{p}{p}</div><div class='rest'>{p}{p}{p}</div></main>",
        "<main>{h}<section><div>{p}{p}{p}</div></section><section><div>{p}{p}</div></section></main>",
        "<main>{h}<div>{p}{p}{p}{p}{p}</div><div><div><b>Ann</b></div><p>Nice one</p></div></main>",
        "<main>{h}<div class='text'>{p}{p}{p}{p}{p}</div><div class='more'><p>Nice one<p>Thanks</div></main>",
        "<div><div><p>Hello<p>Welcome</div>{h}<div>{p}{p}{p}{p}{p}</div></div><div><div><p>Imprint<p>Jobs</div></div>",
    ],
    ids=[
        "longer_end",
        "longer_start",
        "unlike_parts",
        "nested_parts",
        "signed_comment",
        "unlike_tail",
        "outside",
    ],
)
def test_extracts_article_across_containers_without_boilerplate(markup):
    page = markup.format(h="<h1>Short shots</h1>", p=f"<p>{FIRST_PARAGRAPH}</p>")
    assert main_text(page).splitlines() == ["Short shots", *[FIRST_PARAGRAPH] * 5]


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p>a &amp; b &lt;i&gt; &#233;&#x41; &copy &am</p>", "a & b <i> éA © &am"),
        (
            "<p>  in<b>line</b>\n\t <a href='/'>link</a> and more words </p>",
            "inline link and more words",
        ),
        (
            "<p>seen<span hidden>x</span><span style='display: none'>y</span><!-- z --></p>",
            "seen",
        ),
        ("no markup at all", "no markup at all"),
        ("<nav>only a menu</nav><article></article>", ""),
        (
            f"<nav>{NAV_LINKS_HTML}</nav><form><h1>Log in</h1><p>{BOILERPLATE_TEXT}</p></form>",
            "",
        ),
        ("<div class='banner'><h1>Plant news</h1></div>", ""),
        ("<p>a<![if x]>b&#" + "9" * 5000 + ";</p>", "ab�"),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=range(9),
)
def test_decodes_entities_and_cleans_text(markup, text):
    assert main_text(markup) == text


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
@settings(deadline=None, max_examples=500)
def test_malformed_html_yields_trimmed_non_empty_lines(fragments):
    assert all(
        line and line == line.strip()
        for line in main_text("".join(fragments)).splitlines()
    )


def test_smoothing_retains_short_line_between_dense_lines():
    ratios = np.array([2.0, 1, 2, 1, 200, 3, 180, 1, 1, 2, 1])
    assert dense_cluster(ratios).nonzero()[0].tolist() == [4, 6]
    assert dense_cluster(smooth(ratios, 1.0))[[0, 1, 4, 5, 6, 9]].tolist() == [
        False,
        False,
        True,
        True,
        True,
        False,
    ]


def test_extraction_handles_edge_case_rows_and_empty_input(spark):
    long_page = "<article>" + f"<p>{FIRST_PARAGRAPH}</p>" * 8000
    rows = [
        (1, None, None, "x"),
        (None, "u", "", "x"),
        (2, "u", "<p>a</p>", "x"),
        (2, "u", "<p>a</p>", "x"),
    ]
    pages = create_local_df(
        spark,
        [*rows, (3, "u", long_page, "x")],
        "page_id long, url string, html string, text string",
    )
    expected = [
        (1, None, ""),
        (None, "u", ""),
        (2, "u", "a"),
        (2, "u", "a"),
        (3, "u", "\n".join([FIRST_PARAGRAPH] * 8000)),
    ]
    assert extract_main_text(pages).collect() == expected
    assert extract_main_text(pages.limit(0)).collect() == []


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    def extract_article_text(page: str) -> str:
        parts = re.split(
            "</?p>|</?h1>|<br>",
            re.search("<article>(.*)</article>", page, re.DOTALL)[1],
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(part.replace("<b>", "")).split())
                    for part in parts
                ),
            )
        )

    expected = {
        row.page_id: extract_article_text(row.html)
        for row in read_corpus_table(spark, sample_dir, "pages").collect()
    }
    actual = page_texts(spark, sample_dir).collect()
    assert {row.page_id: row.text for row in actual} == expected
    assert all(row.n_chars == len(row.text) for row in actual)
