"""HTML article extraction tests. All pages and sites are synthetic."""

import re
from html import unescape
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.building import make_df
from tests.comparing import collect_sorted
from tests.llm.corpus import CONFLICTING_COLUMNS, prose, with_conflicting_columns
from tillhouse.llm.html_extraction import (
    Template,
    extract_article_text,
    extract_articles,
)
from tillhouse.llm.html_templates import infer_templates
from tillhouse.llm.queries import page_articles, read_corpus_table

PAGES_SCHEMA = "page_id long, url string, html string"


def extract_without_template(html):
    return extract_article_text(html, "", Template.of([]))


def extract_texts(pages):
    return dict(
        collect_sorted(
            extract_articles(pages, infer_templates(pages)).select("page_id", "text")
        )
    )


def expected_article_text(html):
    blocks = re.split("</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", html)[1])
    texts = (
        " ".join(unescape(re.sub("<[^>]*>", " ", block)).split()) for block in blocks
    )
    return "\n\n".join(filter(None, texts))


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        ("1 < 2 &amp;&#x41;  b\n c", "1 < 2 &A b c"),
        ("<P>a<B>b</b><br>c<p title='>'>d<ul><li>e<li>f</ul>", "ab c\n\nd\n\ne\n\nf"),
        (
            "<title>t</title><script>'</p>'</script><!-- <p>x --><style>p{}</style><p>a",
            "a",
        ),
        ("<nav>m</nav><p>a</p><div class='ad top'>b</div><form>c</form><footer>d", "a"),
        (
            "<article><header><h1>t</h1></header><p>a<div id=comments><p>c</div></article>",
            "t\n\na",
        ),
        (
            "<div><a href=/>Home</a></div><div class=has-sidebar><p>a<p hidden>b</div>",
            "a",
        ),
        (
            "<div><h1>t</h1></div><div><p>the long body</div><div>x</div>",
            "t\n\nthe long body",
        ),
        (
            "<section>a long chapter</section><section>b</section>",
            "a long chapter\n\nb",
        ),
        ("<form><nav>m</nav><main><p>a</main></form>", "a"),
        ("<p>cut <a href='", "cut"),
    ],
)
def test_extracts_text_without_template(html, text):
    assert extract_without_template(html) == text


ARTICLE_HTML = "<h1>Title</h1><p>The story as it was told.</p>"
COMMENT_HTML = "<div><b>A reader</b><p>Well said indeed.</p></div>"


@pytest.mark.parametrize(
    "html",
    [
        f"<article>{ARTICLE_HTML}</article><div>{COMMENT_HTML * 9}</div>",
        f"<p>We value your privacy.</p><main>{ARTICLE_HTML}</main><div>{COMMENT_HTML * 9}</div>",
        f"<div>{ARTICLE_HTML}</div><div><h3>Views</h3>{COMMENT_HTML * 2}</div>",
        f"<article>{ARTICLE_HTML}<article>{COMMENT_HTML}</article></article>",
        f"<article><article>{ARTICLE_HTML}</article></article>",
        f"{ARTICLE_HTML}<div CLASS=userComments>{COMMENT_HTML}</div><div id=sideBar>{COMMENT_HTML}</div>",
        f"<div class=hasSidebar>{ARTICLE_HTML}</div>",
        f"<div class=content-sidebar><article class=comments-open>{ARTICLE_HTML}</article>{COMMENT_HTML}</div>",
        f"<aside><article><h1>Other</h1><p>news</article></aside><div>{ARTICLE_HTML}</div>",
        f"<div>{ARTICLE_HTML}</div><div class=related><article><h1>Other</h1><p>news</article></div>",
    ],
)
def test_separates_article_from_comments_teasers_and_wrappers(html):
    assert extract_without_template(html) == "Title\n\nThe story as it was told."


def test_extracts_full_article_when_split_by_ad():
    html = f"<div>{ARTICLE_HTML}</div><div class=ad>Buy</div><div><p>And how it went on.</div>"
    assert (
        extract_without_template(html)
        == "Title\n\nThe story as it was told.\n\nAnd how it went on."
    )


def test_handles_deeply_nested_and_long_pages():
    assert (
        extract_without_template("<div>" * 20_000 + "deep" + "</span></li>" * 20_000)
        == "deep"
    )
    assert extract_without_template("<p>word" * 50_000) == "\n\n".join(
        ["word"] * 50_000
    )


@given(
    st.lists(
        st.sampled_from(
            ["<", ">", "</", "p", "div", "td", "<!--", "&#", "9", '="', " "]
        )
    )
)
def test_malformed_html_yields_trimmed_text(parts):
    text = extract_without_template("".join(parts))
    assert text == text.strip()


def test_inferred_template_finds_articles_without_semantic_markup(spark):
    rng, rows, articles = Random(8), [], {}

    def make_text(num_words):
        return " ".join(prose(rng, num_words))

    shared_quote = make_text(30)
    for page_id in range(12):
        blocks = (
            [make_text(1)]
            if page_id == 0
            else [make_text(60), make_text(80), *[shared_quote] * (page_id % 2)]
        )
        articles[page_id] = "\n\n".join(blocks)
        html = (
            f"<div class=x>{'The same long welcome on every page. ' * 60}</div>"
            f"{'<div class=w>Closed on Monday</div>' * (page_id % 3 == 0)}"
            f"<div class=y>{''.join(f'<p>{block}' for block in blocks)}<p>Tell your friends</div>"
            f"<div class=z>{make_text(15)}</div>"
        )
        rows.append((page_id, f"https://Site.example/{page_id}", html))
    for page_id in range(20, 25):
        rows.append(
            (page_id, "http://copies.example/", "<div><p>All pages say this.</div>")
        )
        articles[page_id] = "All pages say this."
    assert extract_texts(make_df(spark, PAGES_SCHEMA, rows)) == articles


def test_reordered_blocks_are_not_treated_as_boilerplate(spark):
    orders = ["abc", "bca", "cab", "bac"]
    rows = [
        (n, "http://a.example/", f"<p>{n}<p>{'<p>'.join(o)}")
        for n, o in enumerate(orders)
    ]
    expected = {n: "\n\n".join(f"{n}{order}") for n, order in enumerate(orders)}
    assert extract_texts(make_df(spark, PAGES_SCHEMA, rows)) == expected


@pytest.mark.usefixtures("no_broadcast")
def test_handles_edge_case_rows(spark):
    rows = [
        (None, None, "<p>a"),
        *[(1, "http://a.example", None)] * 3,
        (2, "nowhere", ""),
    ]
    pages = with_conflicting_columns(make_df(spark, PAGES_SCHEMA, rows)).withColumn(
        "text", lit(1)
    )
    actual = collect_sorted(extract_articles(pages, infer_templates(pages)))
    assert actual == [
        (*row, *CONFLICTING_COLUMNS, "a" if row[2] else "") for row in rows
    ]
    assert extract_texts(make_df(spark, PAGES_SCHEMA, [])) == {}


def test_page_articles_query_returns_article_element_text(spark, medium_dir):
    pages = read_corpus_table(spark, medium_dir, "pages").collect()
    articles = {
        page.page_id: (page.url, expected_article_text(page.html)) for page in pages
    }
    expected = [
        (page_id, url, text, len(text)) for page_id, (url, text) in articles.items()
    ]
    assert collect_sorted(page_articles(spark, medium_dir)) == sorted(expected)


def test_extracts_same_articles_with_semantic_tags_removed(spark, medium_dir):
    pages = read_corpus_table(spark, medium_dir, "pages").collect()
    tag_pattern = re.compile("(</?)(?:nav|article|footer|div)[^>]*")
    stripped_pages = [
        (p.page_id, "http://one.example/", tag_pattern.sub(r"\1div", p.html))
        for p in pages
    ]
    expected = {page.page_id: expected_article_text(page.html) for page in pages}
    assert extract_texts(make_df(spark, PAGES_SCHEMA, stripped_pages)) == expected
