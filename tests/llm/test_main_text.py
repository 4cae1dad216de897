import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tarnmill.llm import queries
from tarnmill.llm.main_text import extract_main_text
from tarnmill.llm.page_blocks import extract_blocks
from tests.llm.texts import generate_text
from tests.support import assert_same_rows, rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
COUNT_COLUMNS = ("n_template", "n_furniture")
ARTICLE_TEXT = generate_text(60, 0)


def text_of(page):
    return " ".join(
        block.text for block in extract_blocks(page) if not block.is_furniture
    )


def extract_texts(frame, pages, **options):
    pages_df = frame([(n, *page) for n, page in enumerate(pages)], PAGES_SCHEMA)
    return [row[2] for row in sorted(rows(extract_main_text(pages_df, **options)))]


def test_query_extracts_exact_article_text(spark, sf_dir, table):
    def build_expected_row(page):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        return page["page_id"], page["url"], text, len(text)

    result_df = queries.page_texts(spark, sf_dir).drop(*COUNT_COLUMNS)
    assert_same_rows(result_df, map(build_expected_row, table("pages")))


def test_removes_template_without_semantic_markup_per_host(frame):
    def make_page(n):
        article = f"<div><h2>Title {n}</h2><p>{generate_text(40, n)}<p>End {n}</div>"
        return f"<div><b>The Daily</b><ul><li>News<li>Sport</ul></div>{article}Offer {n % 2}"

    pages = [
        (f"https://{'WWW.' * (n % 2)}daily.example:80/{n}", make_page(n))
        for n in range(8)
    ]
    pages += [
        ("https://other.example/?daily.example", make_page(8)),
        (None, make_page(9)),
    ]
    article_texts = [f"Title {n} {generate_text(40, n)} End {n}" for n in range(10)]
    full_texts = [
        f"The Daily News Sport {article_texts[n]} Offer {n % 2}" for n in (8, 9)
    ]
    assert extract_texts(frame, pages) == article_texts[:8] + full_texts


def test_removes_only_site_wide_boilerplate_inside_articles(frame):
    def make_article(n):
        return (
            f"<h1>Title {n}</h1><p>{generate_text(30, n)}</p>"
            + "<p>A saying.</p>" * (n < 6)
        )

    boilerplate = "<p>Write to the editor.</p>"
    pages = [
        ("http://a.example", f"<article>{make_article(n)}{boilerplate}</article>")
        for n in range(10)
    ]
    assert extract_texts(frame, pages) == [text_of(make_article(n)) for n in range(10)]


def test_frequency_filter_takes_precedence_over_markup_filter(frame):
    def make_page(n):
        return f'<nav>Home</nav><div class="ad">Buy {n}</div><article><p>Story {n}</p></article>'

    pages = [("http://a.example", make_page(n)) for n in range(3)]
    assert extract_texts(frame, pages, trust_markup=False) == [
        f"Buy {n} Story {n}" for n in range(3)
    ]
    result_df = extract_main_text(frame([(1, *page) for page in pages], PAGES_SCHEMA))
    assert_same_rows(
        result_df.select("text", *COUNT_COLUMNS),
        [(f"Story {n}", 1, 1) for n in range(3)],
    )


def test_preserves_main_text_of_duplicate_pages(frame):
    pages = [
        (f"http://a.example/{n}", f"<nav>{n}</nav><p>{ARTICLE_TEXT}</p>")
        for n in range(20)
    ]
    assert extract_texts(frame, pages) == [ARTICLE_TEXT] * 20


@pytest.mark.parametrize(
    "page, text",
    [
        ("<p>a<b>b</b> &amp;lt;&#233;&#x1F642;\n\t c<br>d<p>e", "ab &lt;é🙂 c d e"),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- c -->a < b',
            "a < b",
        ),
        (
            "<header>h</header><nav>n</nav><p>a</p><aside>s</aside><footer>f</footer>",
            "a",
        ),
        ("<p>a</p><form><p>Mail<input></p></form><button>Go</button><p hidden>x", "a"),
        (
            '<div class="cookieNotice">c</div><p class="shadow">a</p><div id="comments">x</div>',
            "a",
        ),
        (
            '<ul><li><a href="/">Home</a></ul><p>see <a href="/x">this</a> page',
            "see this page",
        ),
        (
            "x<article><header><h1>T</h1>by me</header><p>a<article>reply</article></article>",
            "T a",
        ),
        (f"<article><h1>T</h1></article><article>{ARTICLE_TEXT}</article>", "T"),
        ('<p>a</p><div class="comments"><article>reply</article></div>', "a"),
        ('<form><div class="with-sidebar"><main><p>a</p></main>x</div></form>', "a"),
        (f"<form><h1>T</h1><p>{ARTICLE_TEXT}</form>", f"T {ARTICLE_TEXT}"),
        (
            '<p>a<span class="ad">buy</span></p><pre><span class="comment"># b</span></pre>',
            "a # b",
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table><![if x]>d</div></b>", "a b c d"),
        ("<div>" * 5000 + "deep", "deep"),
    ],
    ids=lambda value: value[:24],
)
def test_extracts_text_from_markup(page, text):
    assert text_of(page) == text


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.from_regex(
            r"</?(p|li|td|b|svg|article|nav|h1)/?>|[<&#x!\[ ]", fullmatch=True
        )
    )
)
def test_parser_handles_malformed_html(fragments):
    assert all(
        block.text == " ".join(block.text.split())
        for block in extract_blocks("".join(fragments))
    )


def test_handles_nulls_duplicates_and_large_pages(frame, no_broadcasts):
    paragraphs = [generate_text(20, seed) for seed in range(5000)]
    pages = [
        (1, None, None),
        (None, "", ""),
        (2, "x", "<p>a"),
        (2, "x", "<p>a"),
        (2, "x", "<p>b"),
    ]
    pages += [(3, "http://a.example", "<p>".join(paragraphs))]
    expected_texts = ["", "", "a", "a", "b", " ".join(paragraphs)]
    conflicting_columns_df = frame(pages, PAGES_SCHEMA).withColumns(
        {name: F.lit(0) for name in ("text", "host", "row")}
    )
    result_df = extract_main_text(conflicting_columns_df).drop(*COUNT_COLUMNS)
    assert_same_rows(result_df, [(*p[:2], t) for p, t in zip(pages, expected_texts)])


def test_handles_empty_input(frame):
    assert rows(extract_main_text(frame([], PAGES_SCHEMA))) == []
