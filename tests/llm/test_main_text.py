"""Tests for main text extraction on synthetic pages with common web layouts."""

import html
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm import plans
from quayside.llm.html_tree import Node
from quayside.llm.main_text import composite_density, extract_main_text, main_text
from tests.compare import assert_rows, collect_rows
from tests.helpers import make_df, get_query_plan
from tests.llm.corpus import with_conflicting_columns

ONE, TWO, THREE = (
    f"Paragraph {name} tells of the harbour at some length. " * 6 + "End."
    for name in "abc"
)
MENU = (
    "<ul>" + "".join(f'<li><a href="/{i}">Section {i}</a>' for i in range(8)) + "</ul>"
)
READER_COMMENTS = "<p>A reader goes on and on about the story. " * 40
FRAGMENTS = "< > </ <! <![ &# x <p> </p> <a> </a> <li> <td> <article> <nav> <svg> <div> </div> <b> <h1> <main>".split()

PAGES = {
    "declared": (
        f"<header><h1>Site</h1></header><nav>{MENU}</nav><main><article><header><h1>Title</h1><p>By Jo</p></header>"
        f'<p>{ONE}<aside>Also read</aside><div class="ad-slot">Buy</div><h2>Short</h2><p>{TWO}</p><footer>Tags</footer>'
        f'</article><section id="comments"><article>{READER_COMMENTS}</article></section></main><form><p>Sign up</form>',
        ["Title", ONE, "Short", TWO],
    ),
    "by density alone": (
        f"<div>{MENU}</div><div><div><h1>Title</h1><div><p>{ONE}<p>Short.<p>{TWO}</div></div>"
        f'<div><p>Offer of the <a href="/">day</a></p>{MENU}</div></div><div>© Site <a href="/">Terms</a></div>',
        ["Title", ONE, "Short.", TWO],
    ),
    "in two parts": (
        f"<div>{MENU}</div><div><p>{ONE}<p>{TWO}</div><div><a href='/'>Buy now</a> today</div><div><p>{THREE}</div>",
        [ONE, TWO, THREE],
    ),
    "with undeclared comments": (
        f"<div>{MENU}</div><div><h1>Title</h1><p>{ONE}</div><div>"
        + f"<div><b>Jo</b> wrote<p>{TWO}</div>" * 3,
        ["Title", ONE],
    ),
    "with articles as teasers": (
        f"<div>{MENU}</div><div><h1>Title</h1><p>{ONE}<p>{TWO}</div><div>"
        + "<article><h3><a href='/'>More</a></h3><p>What else happened today.</article>"
        * 3,
        ["Title", ONE, TWO],
    ),
    "with a short article and a long rest": (
        f"<article><p>Short.</article><div><p>{ONE}<p>{TWO}</div>",
        ["Short."],
    ),
    "with the headline in its own header": (
        f'<nav>{MENU}</nav><div><div class="post-header"><h1>Title</h1>By Jo</div><div><p>{ONE}<p>{TWO}</div></div>',
        ["Title", ONE, TWO],
    ),
    "with a headline for the site and one for the text": (
        f"<header><h1>Site</h1></header><main><header><h1>Title</h1></header><p>{ONE}<p>{TWO}</main>",
        ["Title", ONE, TWO],
    ),
    "with a headline for the site only": (
        f"<div><div><h1>Site</h1>News daily</div>{MENU}<div><p>{ONE}<p>{TWO}</div><div>Since 1999</div></div>",
        [ONE, TWO],
    ),
    "densest in a subsection": (
        f"<nav>{MENU}</nav><main><h1>Title</h1><p>Lead<div><h2>Part</h2><p>{ONE}<p>{TWO}</div><p>Last</main>",
        ["Title", "Lead", "Part", ONE, TWO, "Last"],
    ),
    "densest in a table row": (
        f"<div>{MENU}</div><div><h1>Title</h1><p>Lead<table><tr><td>{ONE}<td>{TWO}<tr><td>a<td>b</table></div>",
        ["Title", "Lead", ONE, TWO, "a", "b"],
    ),
    "after an undeclared notice": (
        f"<div><p>{THREE}<button>OK</button></div><div>{MENU}</div><div><h1>Title</h1><p>{ONE}<p>{TWO}</div>",
        ["Title", ONE, TWO],
    ),
    "declared by role": (
        f'<div>{READER_COMMENTS}</div><div role="main"><h1>Title</h1><p>{ONE}</div>',
        ["Title", ONE],
    ),
    "of questions and answers": (
        "<article><h1>Title</h1>"
        + f'<div class="turn"><p><b>Why?</b><p>{ONE}</div><div class="adbox">Buy</div>'
        * 2,
        ["Title", "Why?", ONE, "Why?", ONE],
    ),
    "in a table": (
        f"<table><tr><td>{MENU}<td>{ONE}<br>{TWO}<tr><td>Since 1999</table>",
        [f"{ONE} {TWO}"],
    ),
    "inside one form": (
        f'<form><div class="has-sidebar">{MENU}<div><h1>Title</h1><p>{ONE}</div>'
        f'<div class="sidebar">{TWO}</div></form>',
        ["Title", ONE],
    ),
    "with lists and quotations": (
        f"<article>Lead<p>{ONE}<ul><li>a <a href='/'>link</a> inside<li>b</ul>"
        "<blockquote>Said</blockquote>tail</article>",
        ["Lead", ONE, "a link inside", "b", "Said", "tail"],
    ),
    "with things unseen": (
        '<title>No</title><script>a="</p><p>no"</script><style>p{}</style><!-- no --><article><p>in<b>line &amp;lt;\n'
        '&eacute;&#x1F600;&nbsp; x<span hidden>no</span><p style="display: none">no<p><i>a<p>b</i>c<button>no</button>',
        ["inline &lt; é😀 x", "a", "bc"],
    ),
    "without an article": (
        f'<nav>{MENU}</nav><div class="cookieNotice">{ONE}</div><footer>{TWO}</footer>',
        [],
    ),
    "without markup": ("just\n words", ["just words"]),
    "deeply nested": ("<div>" * 20_000 + ONE, [ONE]),
}


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_main_text_from_layout(layout):
    page, expected_blocks = PAGES[layout]
    assert main_text(page) == "\n\n".join(expected_blocks)


def test_composite_density_matches_formula_and_penalizes_links():
    body = Node("body", 0, chars=1000, link_chars=100)
    prose, links = (
        Node("div", 0, chars=200, link_chars=n, tags=4, link_tags=2) for n in (20, 180)
    )
    assert composite_density(prose, body) == pytest.approx(
        50 * math.log(20, math.log(200 / 180 * 20 + 20 + math.e))
    )
    assert composite_density(links, body) < composite_density(prose, body) / 4


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_malformed_html_yields_normalized_blocks(fragments):
    text = main_text("".join(fragments))
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n\n")
    )


def test_preserves_all_rows_without_shuffle(spark):
    rows = [
        (1, None),
        (None, ""),
        (2, "<p>😀"),
        (2, "<p>😀"),
        (3, f"<article>{'<p>word' * 50_000}"),
    ]
    pages = with_conflicting_columns(
        make_df(spark, "page_id long, html string", rows), "text", "extracted"
    )
    result_df = extract_main_text(pages)
    assert result_df.columns == [
        *pages.columns,
        "n_chars",
    ] and "Exchange" not in get_query_plan(result_df)
    assert_rows(
        result_df.select("page_id", "n_chars"),
        [(1, 0), (None, 0), (2, 1), (2, 1), (3, 6 * 50_000 - 2)],
    )
    assert extract_main_text(pages.limit(0)).isEmpty()


def test_sample_page_texts_match_article_elements(spark, data_dir):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:h1|p)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<b>|<br>", " ", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    input_dir = str(data_dir / "sf0.1")
    pages = collect_rows(
        spark.read.parquet(f"{input_dir}/pages.parquet").select(
            "page_id", "url", "html"
        )
    )
    assert_rows(
        plans.page_texts(spark, input_dir),
        [
            (*key, extract_article(page), len(extract_article(page)))
            for *key, page in pages
        ],
    )
