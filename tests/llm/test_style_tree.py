"""All pages in this file are synthetic test data."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from namesift.llm import jobs
from namesift.llm.html_outline import parse_outline
from namesift.llm.style_tree import extract_main_text, build_site_style_tree
from tests.llm.support import create_pages_df, prose
from tests.support.compare import assert_same_rows

ARTICLE_TEXT = prose(0, 80)

MARKUP_CASES = {
    f"""<html><head><title>T</title><style>p {{}}</style></head><body class="has-sidebar">
    <header><h1>Site</h1></header><nav>Go</nav><div class="cookieNotice">We use cookies.</div>
    <main><article><header><h1>Title</h1></header><p>{ARTICLE_TEXT}<div class="ad-slot">Buy</div>
    <ul><li>One<li><a href=x>Two</a></ul><form><label>Mail</label></form><p hidden>No</p>
    <section id="comments"><article><p>{prose(1, 300)}</article></section></article></main>
    <aside>More</aside><div>Unnamed small print.</div>
    <footer>Us</footer>""": f"Title\n{ARTICLE_TEXT}\nOne\nTwo",
    f"<form><div class='page sidebar-left'><h1>Title</h1>{ARTICLE_TEXT}</div></form>": f"Title\n{ARTICLE_TEXT}",
    f"<div><a href=a>Home</a> | <a href=b>News</a></div><div>{ARTICLE_TEXT}</div>": ARTICLE_TEXT,
    f"<div>{ARTICLE_TEXT}</div><aside><article><h1>Teaser</h1></article></aside>": ARTICLE_TEXT,
    "<nav>Go</nav><article> </article><footer>Us</footer>": "",
    "just text": "just text",
    "": "",
}


def build_templated_page(n: int) -> str:
    """Build a page with no semantic markup to distinguish content from boilerplate."""
    return f"""<body><div>The Daily Example, since 1901</div>
    <div><div><h2>Summary</h2>{f"<p>{prose(n, 30)}</p>" * (1 + n % 2)}</div>
    <div><p>Write to us at any time. {prose(999, 60)}</p><div>{prose(n + 500, 2)}</div></div></div>
    <div>Printed on {n + 1} May, visitor {n * 37}</div>"""


def expected_article_text(n: int) -> str:
    return "\n".join(["Summary", *[prose(n, 30)] * (1 + n % 2)])


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a&amp;b &lt;i&gt;\n&#233;&#x1F600; <b>c</b>d<br>e<p>f",
            ["a&b <i> é😀 cd e", "f"],
        ),
        (
            '<script>var t="</p>";</script>a<!-- <p> -->b<a title="x>y">c</a> 1 < 2',
            ["abc 1 < 2"],
        ),
        ("<table><tr><td>a<td>b<tr><th>c</table>d", ["a", "b", "c", "d"]),
        ("<P HIDDEN>a<P>b<svg/>c<svg><text>d</text></svg><button>e</button>", ["bc"]),
        ('a <span class="textAd">b</span><i class=add>c</i>', ["a c"]),
        (f"&#{'9' * 5000};&#{'0' * 5000}65;<!-- unclosed", ["�A"]),
        ("<div>" * 30_000 + "deep" + "</b>" * 30_000, ["deep"]),
        ("a" + '<a b="' * 30_000, ["a"]),
    ],
    ids=range(8),
)
def test_parses_blocks_from_malformed_html(page, blocks):
    assert [block.text for block in parse_outline(page).blocks] == blocks


@given(
    st.lists(
        st.sampled_from(
            '< > </ p div nav article a li script = " <!-- &# svg /'.split()
        )
    )
)
def test_parser_handles_arbitrary_markup(fragments):
    outline = parse_outline("".join(fragments))
    assert all(block.node in outline.nodes and block.text for block in outline.blocks)


def test_removes_site_template_using_entropy_only(spark, as_on_a_cluster):
    rows = [
        (n, f"https://Daily.example:80/{n}", build_templated_page(n)) for n in range(12)
    ]
    rows += [
        (n, "http://daily.example?reprint", build_templated_page(0))
        for n in range(20, 80)
    ]
    rows.append(
        (99, "https://other.example/", "<div>The Daily Example, since 1901</div>")
    )
    result_df = extract_main_text(
        create_pages_df(spark, rows), trust_markup=False
    ).select("page_id", "text")
    expected = [(n, expected_article_text(n if n < 12 else 0)) for n, _, _ in rows[:-1]]
    assert_same_rows(result_df, [*expected, (99, "The Daily Example, since 1901")])


def test_removes_varying_ads_even_when_longer_than_article(spark):
    articles = {n: f"{prose(n, 3)}\n{prose(n, 200 if n else 2)}" for n in range(6)}
    render_page = "<div>{ad}</div><div><h1>{}</h1><p>{}</p></div><div><div>{ad}</div></div>".format
    rows = [
        (n, "//h", render_page(*text.split("\n"), ad=prose(n + 50, 20)))
        for n, text in articles.items()
    ]
    result_df = extract_main_text(
        create_pages_df(spark, rows), trust_markup=False
    ).select("page_id", "text")
    assert_same_rows(result_df, articles.items())


@pytest.mark.parametrize("trust_markup", [True, False])
def test_keeps_short_sections_next_to_long_section(spark, trust_markup):
    layouts = [
        "<article><section><h1>{}</h1>{}</section><section><h2>{}</h2>{}</section></article>",
        "<main><div class=lead><h2>{}</h2>{}</div><div class=rest><p>{}<p>{}</div></main>",
        "<article><div><div><h1>{}</h1>{}</div></div><p>{}<p>{}</article>",
        "<div><div><h1>{}</h1>{}</div><section><p>{}<p>{}</section></div>",
        "<div><div class=lead><h1>{}</h1>{}</div><div class=rest><h3>{}</h3>{}</div></div>",
        "<div><div><h1>{}</h1>{}</div><div><p>{}<p>{}</div></div>",
    ]
    if trust_markup:
        layouts.append(
            "<div role=main><article><h1>{}</h1>{}</article><p>{}<p>{}</div>"
        )
    rows, expected = [], []
    for n in range(6 * len(layouts)):
        host, page_index = divmod(n, 6)
        # On each host's first page, the section that is usually short is the long one.
        lengths = (3, 300, 3, 30) if page_index else (3, 30, 3, 120)
        parts = [prose(4 * n + i, length) for i, length in enumerate(lengths)]
        ad_html = f"<div>{prose(n + 900, 10)}</div>"
        rows.append((n, f"//host{host}", layouts[host].format(*parts) + ad_html))
        expected.append((n, "\n".join(parts)))
    result_df = extract_main_text(
        create_pages_df(spark, rows), trust_markup=trust_markup
    )
    assert_same_rows(result_df.select("page_id", "text"), expected)


def test_style_tree_reports_entropies_per_node(spark):
    bodies = ["<p>aaaa</p>", "<h2>aaaa</h2>", "<p>bbbb</p>", "<h2>cccc</h2>"]
    rows = [
        (n, "//h", f"<div>same</div><div>{body}</div>") for n, body in enumerate(bodies)
    ]
    tree_df = build_site_style_tree(create_pages_df(spark, rows))
    assert_same_rows(
        tree_df.select("path", "pages", "presentation", "content", "branch"),
        [
            ("page", 4, 0.0, None, 0.35),
            ("page/div", 4, 0.0, 0.0, 0.0),
            ("page/div[2]", 4, 0.5, 0.75, 0.7),
        ],
    )


def test_uses_markup_for_single_page_hosts(spark):
    rows = [
        (n, f"https://site{n}.example/", page) for n, page in enumerate(MARKUP_CASES)
    ]
    result_df = extract_main_text(create_pages_df(spark, rows)).select(
        "page_id", "text"
    )
    assert_same_rows(result_df, enumerate(MARKUP_CASES.values()))


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = prose(1, 100_000)
    rows = [
        (1, None, None),
        (None, None, "a"),
        (2, "::", "b"),
        (2, "::", "c"),
        (3, "u", long_text),
    ] * 2
    assert_same_rows(
        extract_main_text(create_pages_df(spark, rows)),
        [(*row[:2], row[2] or "") for row in rows],
    )
    assert extract_main_text(create_pages_df(spark, [])).collect() == []


def test_job_extracts_articles_from_sample_data(spark, sample_dir):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        block_words = (
            html.unescape(re.sub("<[^>]*>", "", block)).split() for block in blocks
        )
        return "\n".join(" ".join(words) for words in block_words if words)

    rows = jobs.read(spark, sample_dir, "pages", "page_id", "url", "html").collect()
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in rows
    ]
    assert_same_rows(jobs.page_texts(spark, sample_dir), expected)
    entropy_only_df = extract_main_text(
        jobs.read(spark, sample_dir, "pages", "*"), trust_markup=False
    )
    assert len(
        set(entropy_only_df.collect()) & {row[:3] for row in expected}
    ) > 0.97 * len(expected)
