import html
import re

import pytest

from tests.llm.corpus import (
    assert_input_columns_preserved,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tickloom.llm.html_text import extract_main_text, with_main_text
from tickloom.llm.queries import page_texts
from tickloom.operators.tables import create_small_dataframe

BLOCKS = ["A title", generate_text(1, 70), "Short.", generate_text(2, 40), "The end."]
ARTICLE = f"<h1>{BLOCKS[0]}</h1>" + "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
AS_DIVS = "".join(f"<div>{block}</div>" for block in BLOCKS)
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(n, 3)}</a>' for n in range(12))
    + "</ul>"
)
NOISE = generate_text(3, 20)
LONG_NOISE = generate_text(4, 300)

LAYOUTS = {
    "elements": f"""<header><h1>Site</h1>{MENU}</header><main><article>{ARTICLE}</article>
        <section id="comments"><article><p>{LONG_NOISE}</p></article></section></main>
        <aside><p>{NOISE}</p></aside><form><label>{NOISE}</label></form><footer>{NOISE}</footer>""",
    "classes": f"""<body class="sidebar"><div class="cookieNotice">{NOISE}</div>
        <div class="has-comments"><div class="content sidebar-left">{ARTICLE}</div>
        <div id="sidebar-content">{LONG_NOISE}</div></div>
        <div class='comment-list'><p>{LONG_NOISE}</p></div>""",
    "no hints": f"""<div>{MENU}</div><div>{NOISE}</div><div>{ARTICLE}</div>
        <div><h3>More</h3>{MENU}<p>{NOISE}</p></div><div>{NOISE}</div>""",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE}<td>{NOISE}<tr><td>&copy; {NOISE}</table>",
    "divs as paragraphs": f"""<div>{MENU}</div><div>{NOISE}</div><div>{AS_DIVS}</div>
        <div>{NOISE}</div>""",
    "line breaks": f"<div>{MENU}</div><div>{'<br><br>'.join(BLOCKS)}</div><div>{NOISE}</div>",
    "advert inside": "<div>"
    + ARTICLE.replace(
        "<p>Short.</p>", f'<div class="ad"><div>{NOISE}</div></div><p>Short.</p>'
    )
    + f"</div><div>{NOISE}</div>",
    "teasers": f"<article>{ARTICLE}</article><div><article><p>{NOISE}</p></article></div>",
    "page in a form": f"<form><nav>{MENU}</nav><div>{ARTICLE}</div><button>Send</button></form>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_main_text(LAYOUTS[layout]) == "\n".join(BLOCKS)


def test_wider_window_includes_short_trailing_block():
    page = f"<div>{ARTICLE}</div><div><p>Postscript</p></div>"
    assert extract_main_text(page) == "\n".join(BLOCKS)
    assert extract_main_text(page, window=9) == "\n".join([*BLOCKS, "Postscript"])


def test_merges_only_sections_with_matching_markup():
    section = f"<p>{BLOCKS[1]}</p><p>{BLOCKS[3]}</p>"
    page = f"<div class=a>{ARTICLE}</div><div class=a>{section}</div><div class=b>{section}</div>"
    assert extract_main_text(page) == "\n".join([*BLOCKS, BLOCKS[1], BLOCKS[3]])


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p> a \n\t b&nbsp;&amp;&#x41;&lt;i&gt; &amp;lt; </p>", "a b &A<i> &lt;"),
        ("<p>un<b>broken</b> <a href=x>word</a> of a text", "unbroken word of a text"),
        (
            '<script>s="</p><p>no"</script><style>p{}</style><p title="a>b">yes<!-- <p>no -->',
            "yes",
        ),
        ("<TITLE>no</TITLE><P>1 < 2 > 0<BR/>next</B></DIV>", "1 < 2 > 0\nnext"),
        ('<p class="ad">no<p>yes<p hidden>no<p style="display: none">no', "yes"),
        ("plain text", "plain text"),
        ("<p>cut off<a hre", "cut off"),
        ("<nav>menu</nav><footer>only furniture</footer>", ""),
        (f"<p>&#{'9' * 5000};", "�"),
    ],
    ids=lambda value: value[:20],
)
def test_handles_markup_entities_and_whitespace(page, text):
    assert extract_main_text(page) == text


@pytest.mark.parametrize(
    "flood", ["<div>", "</p>", "<!--", '<a b="', "<script>", "<b><p>"]
)
def test_parses_repeated_malformed_markup_in_linear_time(flood):
    assert extract_main_text("<p>text</p>" + flood * 30_000) == "text"


def test_handles_edge_case_rows(spark):
    long_text = generate_text(5, 200_000)
    rows = [
        (None, None),
        (1, ""),
        (2, "<p>twice"),
        (2, "<p>twice"),
        (3, f"<p>{long_text}<p>end"),
    ]
    pages = with_conflicting_columns(
        create_small_dataframe(spark, rows, "page_id bigint, html string"), "text"
    )
    results = with_main_text(pages).collect()
    assert [row.text for row in results] == [
        "",
        "",
        "twice",
        "twice",
        f"{long_text}\nend",
    ]
    assert_input_columns_preserved(results)
    assert with_main_text(pages.filter("false")).collect() == []


def test_extracts_article_blocks_from_sample_pages(spark, data_dir):
    expected = {}
    for page in read_sample_rows(data_dir, "pages"):
        article = "".join(re.findall("(?s)<article>(.*)</article>", page["html"] or ""))
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        ]
        expected[page["page_id"]] = "\n".join(filter(None, blocks))
    results = page_texts(spark, data_dir).collect()
    assert {row.page_id: row.text for row in results} == expected
    assert all(row.n_chars == len(row.text) for row in results)
