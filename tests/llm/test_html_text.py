"""Tests for main content extraction from HTML. All pages are synthetic."""

import html
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daytally.llm.html_text import (
    content_threshold,
    extract_main_text,
    gaussian_smooth,
    main_text,
)
from daytally.llm.queries import page_texts
from daytally.llm.tables import read_corpus_table
from daytally.sources.tables import create_literal_df
from tests.llm.corpora import collect_by_id, random_sentence, with_clashing_columns

RNG = random.Random(1)
PARAGRAPHS = [
    random_sentence(RNG, num_words) for num_words in (60, 2, 45, 1, 1, 80, 30, 1)
]
ARTICLE = "\n".join(["The headline", *PARAGRAPHS])
HTML_FRAGMENTS = {
    "h1": "<h1>The headline</h1>",
    "body": "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS),
    "start": "".join(f"<p>{paragraph}" for paragraph in PARAGRAPHS[:4]),
    "rest": "".join(f"<p>{paragraph}" for paragraph in PARAGRAPHS[4:]),
    "boxes": "".join(f"<div>{paragraph}</div>" for paragraph in PARAGRAPHS),
    "broken": "<br><br>".join(PARAGRAPHS),
    "menu": "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(8))
    + "</ul>",
    "talk": "".join(
        f'<div class="c7"><a href="/u">Ann</a><p>{random_sentence(RNG, 50)}</p></div>'
        for _ in range(12)
    ),
    "blurb": random_sentence(RNG, 25),
    "remarks": "".join(
        f"<article><footer>Ann</footer><p>{random_sentence(RNG, 60)}</p></article>"
        for _ in range(8)
    ),
}
LAYOUTS = {
    "declared": "<header><h1>Site</h1>{menu}</header><main><article><header>{h1}By us</header>{start}"
    '<div class="ad-slot">{blurb}</div>{rest}<section id="comments">{talk}</section></article></main>'
    "<aside>{blurb}</aside><form>{blurb}</form><footer>{blurb}</footer>",
    "nameless boxes": "<div>{blurb}</div><div>{menu}</div><div>{h1}{body}</div><div>{talk}</div><div>{blurb}</div>",
    "table": "<table><tr><td>{menu}{blurb}<td>{h1}{broken}<tr><td>Copyright</table>",
    "box per paragraph": '<div class="a">{menu}</div><div class="b">{h1}{boxes}</div><div class="c">{blurb}</div>',
    "sections": "{menu}<div>{h1}<section>{start}</section><section>{rest}</section></div><div>{blurb}</div>",
    "wrapped in a form": '<form><nav>{menu}</nav><div class="post has-comments">{h1}{body}</div></form>',
    "teasers": "<div>{h1}{body}</div><div><article><p>{blurb}</article><article><p>Short.</article></div>",
    "flat": "<body>{menu}<div>{blurb}</div>{h1}{body}<div>{blurb}</div>{menu}<div>Copyright</div></body>",
    "headline named by the title": "<title>The headline - Site</title><div><h1>Site</h1></div><div>{blurb}</div>"
    "<div><h2>The headline</h2>{body}</div><div>{talk}</div>",
    "second-level headline": "<div><h1>Site</h1>{menu}</div><div>{blurb}{blurb}</div><div><h2>The headline</h2>{body}",
    "headline in its own box": '<div class="entry-header">{h1}</div><div class="entry">{body}</div><div>{talk}</div>',
    "site name as headline": "<div><h1>Site</h1>{menu}</div><div>{blurb}</div><div>{h1}{body}</div>",
    "captioned comments": "<article>{h1}{body}<section><h2>12 Comments</h2><p>{blurb}</section></article>",
    "comments in the article's box": "<div>{h1}{body}<h3>Comments (2)</h3><ol><li>{blurb}<li>{blurb}</ol></div>",
    "comments as inner articles": "<article>{h1}{body}<section>{remarks}</section></article>",
    "nameless thread in the article": "<article>{h1}{body}<div>{talk}</div></article>",
    "related links": "<div>{h1}{start}<div><h3>More</h3>{menu}</div>{rest}<h3>Related stories</h3>{menu}</div>",
    "captioned advert": "<article>{h1}{start}<div><span>Advertisement</span><p>{blurb}</div>{rest}</article>",
    "inline advert": '<article>{h1}{start}<span class="ad">Buy</span>{rest}<ins class="adsbygoogle">Buy</ins>',
    "other attributes": '<article>{h1}{start}<div aria-label="Advertisement">Buy</div>{rest}<div itemprop="comment">Hi',
    "main by its role": '<div>{talk}</div><div role="main"><h2>The headline</h2>{body}</div>',
    "header of the main part": "<header>{menu}</header><main><header>{h1}</header>{body}</main>",
    "header of a box": "<header><h1>Site</h1>{menu}</header><div><header>{h1}</header>{body}</div>",
    "unclosed header": "<header>{menu}<main>{h1}{body}</main><footer>{blurb}",
    "two unlike boxes": '{menu}<div>{h1}<div class="a">{start}</div><div class="b">{rest}</div></div><div>{blurb}',
    "two nameless siblings": "{menu}<div>{h1}{start}</div><div>{rest}</div><div>{talk}</div><div><p>{blurb}</div>",
    "two unlike siblings": '<div class="a">{h1}{start}</div><div class="b">{rest}</div><footer><p>{blurb}</footer>',
    "siblings around an advert": '<div>{h1}{start}</div><div class="ad"><p>{blurb}</div><div>{rest}</div>{menu}',
    "siblings before another story": "<div>{h1}{start}</div><div>{rest}</div>{menu}<div><h2>Next</h2><p>{blurb}</div>",
    "lead above the box": '{menu}<div>{h1}{start}<div class="text">{rest}</div></div><div>{talk}</div>',
    "wrapper and long discussion": '<div class="sidebar-wrap">{h1}{body}</div><div id="comments">{talk}</div>',
    "markup in a text area": "<article>{h1}{start}<textarea></article><p>x</textarea>{rest}</article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert main_text(LAYOUTS[layout].format(**HTML_FRAGMENTS)) == ARTICLE


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ('<pre><span class="comment"># add them</span></pre>', "# add them"),
        (
            f'<p><a href="/source">{HTML_FRAGMENTS["blurb"]}</a></p>',
            HTML_FRAGMENTS["blurb"],
        ),
        (
            '<ul><li>a<li>b</ul><table><tr><th>x<td class="number">1</table>',
            "a\nb\nx\n1",
        ),
        ("<h2>Comments on the plan</h2><p>None.", "Comments on the plan\nNone."),
        ("<h2>Sponsored</h2><p>Buy.<h2>Outlook</h2><p>Fine.", "Outlook\nFine."),
    ],
)
def test_keeps_article_content_that_resembles_boilerplate(markup, text):
    page = "{menu}<div>{h1}{body}{markup}</div><div>{blurb}</div>".format(
        markup=markup, **HTML_FRAGMENTS
    )
    assert main_text(page) == f"{ARTICLE}\n{text}"


def test_keeps_siblings_of_top_scoring_container_in_document_order():
    middle = HTML_FRAGMENTS["body"] * 6
    page = "{menu}<div>{h1}{start}</div><div>{middle}</div><div>{rest}</div>".format(
        middle=middle, **HTML_FRAGMENTS
    )
    assert main_text(page) == "\n".join(
        ["The headline", *PARAGRAPHS[:4], *PARAGRAPHS * 6, *PARAGRAPHS[4:]]
    )


def test_extracts_comment_thread_only_when_page_has_no_article():
    assert (
        main_text("<div>{h1}<p>Short.</div><div>{talk}</div>".format(**HTML_FRAGMENTS))
        == "The headline\nShort."
    )
    assert (
        main_text("{menu}<div>{h1}{talk}</div>".format(**HTML_FRAGMENTS)).count(".")
        == 12
    )


def test_falls_back_to_text_to_tag_ratio_without_semantic_markup():
    tag_heavy_html = "".join(
        f"<p>{'<span><i>word</i></span> ' * 12}</p>" for _ in range(40)
    )
    page = f"<div>{tag_heavy_html}</div><div>{HTML_FRAGMENTS['body']}</div>"

    assert len(re.sub("<.*?>", "", tag_heavy_html)) > len(ARTICLE)
    assert main_text(page) == "\n".join(PARAGRAPHS)


def test_smoothing_and_clustering():
    assert gaussian_smooth(np.full(2, 3.0), 1.0) == pytest.approx([3, 3])
    assert gaussian_smooth(np.eye(15)[7], 1.0)[6:9] == pytest.approx(
        [0.242, 0.399, 0.242], abs=1e-3
    )
    assert content_threshold(np.array([0.5, 1, 1, 2, 9, 10, 11])) == 5


def test_extracts_and_normalizes_visible_text_within_blocks():
    page = (
        '<title>Not this</title><style>p{}</style><script>var s="</p>no"</script>'
        "<p> Fish &amp;\n\t chips&#33; <!-- x -->"
        'Un<b>broken</b> <a href="/">link</a> &lt;b&gt; &eacute;😀<span hidden>secret</span><p>Next<br>line'
    )
    assert main_text(page) == "Fish & chips! Unbroken link <b> é😀\nNext\nline"


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <article> <main> <section> <h1> </h1> <nav> </nav> <td> <tr> <li> <a> </a> <br> </br> "
            "<div/> </html> <html> <header> </header> <table> <textarea> <h2> Comments <![ <!-- <script> < > &# &#x110000; ; 9 "
            "word".split() + [HTML_FRAGMENTS["blurb"], "9" * 5000]
        )
    ).map("".join)
)
def test_malformed_html_yields_trimmed_non_empty_lines(page):
    assert all(line and line == line.strip() for line in main_text(page).splitlines())


def test_handles_edge_case_rows(spark):
    long_html = "<p>Many words here.</p>" * 20_000
    nested_html = "<div>" * 20_000 + "deep"
    pages = [
        (1, None),
        (2, ""),
        (3, "<nav>Only a menu</nav>"),
        (4, "plain 😀"),
        (4, "plain 😀"),
        (5, long_html),
        (None, nested_html),
    ]
    pages += [(6, "<div><p>First.<p>Tie.</div><div><p>Other.<p>Two.</div>")]
    pages_df = with_clashing_columns(
        create_literal_df(
            spark, pages, "page_id bigint, html string, text int, n_chars string"
        )
    )
    results = extract_main_text(pages_df).orderBy("page_id").collect()

    expected = [
        "deep",
        "",
        "",
        "",
        "plain 😀",
        "plain 😀",
        "\n".join(["Many words here."] * 20_000),
        "First.\nTie.",
    ]
    assert [(row.text, row.n_chars) for row in results] == [
        (text, len(text)) for text in expected
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_query_extracts_every_article(spark, small_dir):
    results = collect_by_id(page_texts(spark, small_dir), "page_id")
    for page in read_corpus_table(spark, small_dir, "pages").collect():
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("<article>(.*)</article>", page.html, re.DOTALL)[1],
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("</?b>", "", block)).split())
                    for block in blocks
                ),
            )
        )
        assert results[page.page_id] == (page.page_id, page.url, text, len(text))
