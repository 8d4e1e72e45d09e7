"""Tests for main text extraction. All pages are synthetic, and some are intentionally malformed."""

import math
import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    make_docs_df,
    random_words,
    read_parquet_rows,
)
from tests.support import rows
from tillwise.llm.main_text.counts import ElementStats
from tillwise.llm.main_text.density import composite_density, measure
from tillwise.llm.main_text.extraction import extract_main_text, extract_page_text
from tillwise.llm.main_text.tree import Page


def words(seed: object, count: int) -> str:
    return " ".join(random_words(seed, count))


def make_paragraphs(texts: list[str]) -> str:
    return "".join(f"<p>{text}</p>" for text in texts)


def links(count: int) -> str:
    return (
        "<ul>"
        + "".join(f'<li><a href="/{i}">{words(i, 3)}</a></li>' for i in range(count))
        + "</ul>"
    )


def strip_semantic_hints(markup: str) -> str:
    """Replace semantic tags with divs and remove class, id and role attributes."""
    div_markup = re.sub(
        r"(</?)(article|aside|footer|header|main|nav)\b", r"\1div", markup
    )
    return re.sub(r' (class|id|role)="[^"]*"', "", div_markup)


TITLE = words("title", 5)
TEXTS = [words(i, count) for i, count in enumerate([60, 3, 90, 40, 1, 70])]
H1 = f"<h1>{TITLE}</h1>"
BODY = make_paragraphs(TEXTS)
MENU = links(8)
START = make_paragraphs(TEXTS[:3])
REST = make_paragraphs(TEXTS[3:])
NOTICE = words("notice", 25)
LEGAL = words("legal", 15)
COMMENTS = "".join(
    f'<div><a href="/u">{words(i, 1)}</a><p>{words(-i, 80)}</p></div>'
    for i in range(1, 9)
)
H2 = f"<h2>{TITLE}</h2>"
SUBHEADING = f"<h3>{words('box', 6)}</h3>"
DATED_COMMENTS = "".join(
    f"<div><div>{words(i, 2)} <time>2024</time></div><p>{words(-i, 120)}</p></div>"
    for i in range(11)
)
SIGNED_COMMENTS = "".join(
    f"<li><cite>{words(i, 2)}</cite><p>{words(-i, 120)}" for i in range(3)
)
TEASERS = "".join(
    f'<article><h3><a href="/">{words(i, 5)}</a></h3><p>{words(i, 90)}</article>'
    for i in range(5)
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{MENU}</nav></header><main><article><header>{H1}</header>{START}
        <aside>{NOTICE}</aside>{REST}<footer>{LEGAL}</footer></article><section id="comments">{COMMENTS}</section>
        </main><form><label>{NOTICE}</label><textarea></form></textarea></form><footer>{LEGAL}</footer>""",
    "class names": f"""<div class="cookieBar"><p>{NOTICE}</p></div><div class="page has-sidebar"><div class="post">{H1}
        {START}<div class="ad-slot">{LEGAL}</div>{REST}</div><div id="sidebar"><p>{NOTICE}</p></div></div>""",
    "run-together names": f"""<div id="mainmenu">{NOTICE}</div><div class="story tag-cookies"><header>{H1}</header>
        {BODY}<ol class="commentlist">{COMMENTS}</ol></div><div id="sitefooter">{COMMENTS}</div>""",
    "nested articles": f"<article>{H1}{BODY}<section><article>{COMMENTS}</article></section></article>",
    "no hints": f"""<div>{MENU}</div><div>{NOTICE}</div><div><div>{H1}{BODY}<div>{links(4)}</div></div>
        <div>{COMMENTS}</div></div><div><p>{LEGAL}</p></div>""",
    "layout table": f"<table><tr><td colspan=2>{NOTICE}<tr><td>{MENU}<td>{H1}{BODY}<tr><td>{LEGAL}</table>",
    "line breaks": f"<div>{MENU}</div><div>{H1}{'<br><br>'.join(TEXTS)}</div><div>{LEGAL}</div>",
    "headline apart": f"<h1>Site</h1>{MENU}<div>{H1}{make_paragraphs(TEXTS[:2])}<div>{make_paragraphs(TEXTS[2:])}</div></div>",
    "split by an advert": f"""{MENU}<div>{H1}<div class="x1">{START}</div><div><a href="/buy">{LEGAL}</a></div>
        <div class="x1">{REST}</div></div>""",
    "sections": f"<main>{H1}<section>{START}</section><section>{REST}</section></main><p>{LEGAL}</p>",
    "one big form": f"<form>{MENU}<div>{H1}{BODY}</div><button>{LEGAL}</button></form>",
    "bare body": f"<title>{LEGAL}</title>{MENU}{H1}{BODY}<div hidden>{NOTICE}</div><p style='display: none'>{LEGAL}",
    "long thread": f"{MENU}<div><div><div>{H1}</div><div>{BODY}</div></div><div>{COMMENTS * 6}</div></div>",
    "dated thread": f'<h1><a href="/">Site</a></h1>{MENU}<div>{H2}{BODY}</div><div>{DATED_COMMENTS * 8}</div>',
    "thread in the article": f"<article>{H1}{BODY}<section>{SUBHEADING}{DATED_COMMENTS}</section><ol>{SIGNED_COMMENTS}</ol></article>",
    "announced comment": f"<main>{H1}{BODY}<h3>Kommentare</h3><div>{NOTICE}</div></main>",
    "counted comments": f"<main>{H1}{BODY}<h3>Comments <span>(2)</span></h3><p>{NOTICE}<p>{LEGAL}</main>",
    "microdata": f'<div><div>{H2}{BODY}</div><div itemprop="comment"><p>{words("long", 900)}</div></div>',
    "teasers": f"<div>{H2}{BODY}</div><div>{TEASERS}</div>",
    "headed links": f"<article>{H1}{START}<div>{SUBHEADING}{links(3)}</div>{REST}{SUBHEADING}{links(4)}</article>",
    "labelled adverts": f"""<article>{H1}{START}<div><span>Advertisement</span><p>{LEGAL}</div><p>ANZEIGE</p>
        <div id="adbox">{LEGAL}</div>{REST}</article>""",
    "headline beside the article": f"<main><header>{H1}</header><article>{BODY}</article></main>",
    "headline in a page header": f'{MENU}<div><div class="page-header">{H1}</div><div>{BODY}</div></div>',
    "site name in a page header": f"{MENU}<div><header><h1>Site</h1></header><div>{H2}{BODY}</div></div>",
    "lesser headline apart": f"<div>{MENU}</div><div>{H2}<div>{BODY}</div></div><div>{LEGAL}</div>",
    "bare halves": f'{MENU}<div>{H1}<div><div>{START}</div><div class="ad">{LEGAL}</div><div>{REST}</div></div></div>',
    "adverts declared to machines": f"""<article>{H1}{START}<div aria-label="Advertisement">{LEGAL}</div>
        <div data-ad-slot="7">{LEGAL}</div><p><b><a rel="nofollow sponsored" href="/">{LEGAL}</a></b></p>{REST}""",
    "declared body": f'<div itemprop="articleBody">{H2}{BODY}</div><div><p>{words("aside", 500)}</p></div>',
    "minified": f"""<article>{H1}{START}<form action=/search/><label>{NOTICE}</label></form>
        <div class=ad data-to=/buy/>{LEGAL}</div><div class="ad"/>{REST}</article>""",
    "fallbacks": f"""<article>{H1}{START}<noembed><p>{LEGAL}</noembed><datalist><option>{LEGAL}</datalist>
        <div class="ad" class="x">{LEGAL}</div>{REST}</article>""",
    "names of states": f"""<div class="content-sidebar-wrap"><div class="post comments-open">{H2}{BODY}</div>
        <div class="sidebar">{NOTICE}</div></div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert extract_page_text(LAYOUTS[layout]).split("\n") == [TITLE, *TEXTS]


def test_keeps_unmarked_link_free_text_inside_article():
    assert LEGAL in extract_page_text(
        f"{MENU}<div>{H1}{START}<div>{LEGAL}</div>{REST}</div>"
    ).split("\n")


@pytest.mark.parametrize(
    "part",
    [
        f"<h2>Comments</h2><p>{LEGAL}</p>",
        f"<h2>3 Comments</h2><div><pre>{LEGAL}</pre></div><h2>4 Names</h2><p>{NOTICE}</p>",
        f"<section><h2>Advertisement</h2><p>{LEGAL}</p></section>",
        f"<div><b>Advertisement</b> {LEGAL}</div>",
        f'<div><h2><a href="/">{TITLE}</a></h2><p>{LEGAL}</p></div>' * 4,
        f"<div><b>{TITLE}</b><p>{LEGAL}</p></div>" * 4,
        "<ul>" + f'<li><a href="/">{TITLE}</a><p>{NOTICE}</p></li>' * 4 + "</ul>",
        "<ul>" + f"<li><time>1990</time> {LEGAL} <b>{TITLE}</b></li>" * 4 + "</ul>",
        f'{SUBHEADING}<div class="ad"></div>',
        f'<p>{LEGAL} <a rel="sponsored" href="/">{TITLE}</a></p><p data-address="x">{NOTICE}</p>',
        f'<div itemprop="liveBlogUpdate"><time>10:30</time><p>{NOTICE}</p></div>' * 4,
    ],
    ids=range(11),
)
def test_keeps_article_content_that_resembles_boilerplate(part):
    page = f"<article>{H1}{BODY}{part}</article>"
    assert (
        extract_page_text(MENU + page).split() == re.sub("<[^>]*>", " ", page).split()
    )


def test_posts_without_preceding_article_text_are_main_content():
    text = extract_page_text(
        f'<div class="cookies"><p>{NOTICE}</p></div>{MENU}<div>{H1}{DATED_COMMENTS}</div>'
    )
    assert all(words(-i, 120) in text for i in range(11))


def test_text_density_extracts_sample_articles_without_semantic_hints(sample_dir):
    pages = [page for (page,) in read_parquet_rows(sample_dir, "pages", "html")]
    assert sum(
        extract_page_text(strip_semantic_hints(page)) == extract_page_text(page)
        for page in pages
    ) >= 0.98 * len(pages)


def test_densities_match_published_formula():
    page = Page(
        '<div><p>abcdefgh <a href="/">ij</a></p><p>klmno</p></div><a href="/">pqrst</a>'
    )
    _, div, first_p, _, second_p, _ = measure(page).values()
    assert (div.chars, div.link_chars, div.tags, div.links) == (15, 2, 3, 1)
    assert div.density == pytest.approx(
        15 / 3 * math.log(15 / 2 * 3, math.log(15 / 13 * 2 + 7 / 20 * 15 + math.e))
    )
    assert div.density_sum == pytest.approx(first_p.density + second_p.density)
    assert (
        composite_density(ElementStats(chars=9, link_chars=9, tags=3, links=3), 0.5)
        == 0
    )


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p> a\t&amp;amp;\n b&nbsp;&eacute;&#233;&#xE9; &lt;p&gt; 1 < 2",
            "a &amp; b ééé <p> 1 < 2",
        ),
        (
            "<p>un<b>bro</b>ken<!-- <p>no --> word<p><b>bold<br><p>next</b> line",
            "unbroken word\nbold\nnext line",
        ),
        (
            '<script>"</p>"</script><style>p{}</style><p title="a > b">text<svg><text>no</text></svg>',
            "text",
        ),
        (
            "<article><ul><li>a<ul><li>b</ul><li>c</ul><table><tr><td>d<td>e</table>",
            "a\nb\nc\nd\ne",
        ),
        (
            '<article><h2 id="social">a</h2><pre><span class="comment">b</span></pre><p><a href="/">c</a>',
            "a\nb\nc",
        ),
        (f"<nav>{MENU}</nav><footer>{LEGAL}</footer>", ""),
        (f"<div>{MENU}</div>", ""),
        ("<p>cut off <a href='", "cut off"),
        ("&#" + "9" * 5000, chr(0xFFFD)),
    ],
    ids=range(9),
)
def test_strips_markup_and_normalizes_whitespace(markup, text):
    assert extract_page_text(markup) == text


TAGS = "<p> </p> <a <div> </div> <b> </b> <h1> </h1> <h2> <script> <article> <header> <li> <time>".split()


@given(
    st.lists(
        st.sampled_from(
            [*"<>/!-=\"' \n&#x", *TAGS, "Comments", "Advertisement", "<a href=/>x</a>"]
        )
    )
)
def test_arbitrary_input_yields_trimmed_blocks(fragments):
    text = extract_page_text("".join(fragments))
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n")
    )


@pytest.mark.parametrize(
    "unit",
    [
        *(
            "<div>word ",
            "<b>word </i>",
            "<p>word",
            '<a href="',
            "<!--",
            "<script>",
            "<x a=b ",
        ),
        *("<p>Advertisement<p>word", "<div><p>word", "<div>"),
    ],
)
def test_deeply_nested_and_unclosed_markup_takes_linear_time(unit):
    start_time = time.process_time()
    assert extract_page_text(unit * 50_000).count("word") == 50_000 * unit.count("word")
    assert time.process_time() - start_time < 20


def test_preserves_all_rows_and_other_columns(spark):
    long_text = words("long", 200_000)
    pages = [
        (1, None),
        (2, ""),
        (3, "<p>twice"),
        (3, "<p>twice"),
        (None, "<p>日本語 🙂"),
        (4, f"<p>{long_text}"),
    ]
    pages_df = make_docs_df(spark, pages).selectExpr("*", "text AS html")
    result_df = extract_main_text(pages_df)
    assert result_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS, "html"]
    assert rows(result_df, "doc_id", "text") == [
        (None, "日本語 🙂"),
        (1, ""),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, long_text),
    ]
    assert rows(extract_main_text(pages_df.limit(0))) == []
