"""Tests for HTML main content extraction. All pages and URLs are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barflow.llm.html_content import ContentExtractor
from barflow.llm.html_extraction import extract_main_text
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import collect_sorted_tuples

FIRST = generate_text(1, 40)
SECOND = generate_text(2, 30)
NOISE = generate_text(3, 200)
BODY = f"<p>{FIRST}</p><p>{SECOND}</p>"
LEAD = generate_text(1, 25)
REST = FIRST.removeprefix(LEAD)
LINKED_TEXT = " ".join(f'<a href="/{word}">{word}</a>' for word in FIRST.split())
LINKS = "".join(f'<li><a href="/{word}">{word}</a>' for word in NOISE.split()[:9])

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav><main><article><header><h1>Title</h1>
        <p>by someone</p></header><p>{FIRST}<div class="ad-slot">{NOISE}</div><aside>{NOISE}</aside><p>{SECOND}
        <footer>tags</footer><section id="comments"><article>{NOISE}</article></section></article></main>""",
    "named boxes": f"""<body class="has-sidebar"><div id="header"><h1>Site</h1></div><div class="content-sidebar-wrap">
        <div class="post post-123"><h1>Title</h1><div class="entry">{BODY}</div></div>
        <div class="sideBar widget">{NOISE}</div></div><div class="cookieNotice">{NOISE}</div>""",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td><h1>Title</h1>{FIRST}<br>{SECOND}<tr><td>small print</table>",
    "page in a form": f"""<form><div role="navigation">{NOISE}</div><div><h1>Title</h1>{BODY}<button>Go</button></div>
        </form><form><label>Your name</label><textarea>{NOISE}</textarea></form>""",
    "sections": f"""<main><h1 id="on-comments">Title</h1><section><p>{FIRST}</p></section><p hidden>{NOISE}</p>
        <section><p>{SECOND}</p></section><div style="display: none">{NOISE}</div></main>""",
    "teasers": f"<article><h1>Title</h1>{BODY}</article><article><h2>More</h2>{NOISE}</article>",
    "lead and body": f"""<div class="topnav">{NOISE}</div><div class="story"><h1>Title</h1><div class="lead">{LEAD}
        </div><div class="body">{REST} {SECOND}<ul>{LINKS}</ul></div></div><div id="cookiebar">{NOISE}</div>""",
    "linked prose": f"<main><h1>Title</h1><article><p>{LINKED_TEXT} {SECOND}</article></main>",
    "meaningless names": f"""<div class="x11"><p>We use cookies.</p><div class="x12"><h1>Title</h1>
        <div class="x13">{FIRST}</div><div class="x13">{SECOND}</div></div>
        <div class="x14">{NOISE[:150]}</div></div>""",
}


def make_pages_df(spark, rows):
    return spark.createDataFrame(list(rows), "page_id long, url string, html string")


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert ContentExtractor(LAYOUTS[layout]).extract()[0] == f"Title {FIRST} {SECOND}"


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<title>no</title><p>un<b>bro</b>ken <i>and</i>\n\t apart</p><p>next<br>line",
            "unbroken and apart next line",
        ),
        (
            "<p>&lt;b&gt; &amp;amp; &#233;&#x1F600; &copy 1 < 2 &unknown;",
            "<b> &amp; é😀 © 1 < 2 &unknown;",
        ),
        (
            '<script>x = "</p><p>no"</SCRIPT ><style>p{}</style><!-- <p>no --><P title="a>b">yes</div>',
            "yes",
        ),
        ("<p>cut off <a href='/x", "cut off"),
        ("<p>a<!-- never closed <p>b", "a"),
        (f"<div><ul>{LINKS * 40}</ul><div>{FIRST}</div></div>", FIRST),
        ("<nav>only</nav><footer>furniture</footer>", ""),
        (f"&#{'9' * 5000};", "�"),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, "deep"),
    ],
    ids=lambda value: value[:20],
)
def test_markup_edge_cases(html, text):
    assert ContentExtractor(html).extract()[0] == text


_TAGS = "article div p a h1 header nav main table td li script form".split()
_TAG_FRAGMENTS = [f"<{slash}{tag}>" for tag in _TAGS for slash in ("", "/")]
_TAG_FRAGMENTS += [*"<>&=\"' /xİ", "<!--", "-->", "&#x", " class=ad", FIRST]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(_TAG_FRAGMENTS), max_size=60).map("".join))
def test_normalizes_whitespace_for_malformed_html(html):
    text, _ = ContentExtractor(html).extract(["body>div", "body>article"])
    assert text == " ".join(text.split())


def test_host_consensus_overrides_per_page_extraction(spark, either_join):
    def build_page(item_id: int, content: str, sidebar: str) -> str:
        return f'<div class="left item-{100 + item_id}"><p>{content}</p></div><div class="right"><p>{sidebar}</p></div>'

    rows = [
        (
            page_id,
            f"https://www.a.example/{page_id}",
            build_page(page_id, FIRST, "short"),
        )
        for page_id in range(4)
    ]
    misleading_html = build_page(9, "brief", NOISE)
    rows += [
        (4, "HTTP://A.example:80/4", misleading_html),
        (5, "https://b.example/", misleading_html),
    ]
    rows += [(6, "https://a.example/other", f"<article>{SECOND}</article>")]
    actual = collect_sorted_tuples(
        extract_main_text(make_pages_df(spark, rows)), "page_id", "text", "by_consensus"
    )
    assert actual[3:] == [
        (3, FIRST, True),
        (4, "brief", True),
        (5, NOISE, False),
        (6, SECOND, False),
    ]


def test_edge_case_rows(spark):
    long_text = generate_text(0, 100_000)
    rows = [
        (1, None, "<p>é😀"),
        (1, None, "<p>é😀"),
        (2, "no url", None),
        (3, "//a.example", ""),
        (None, "", "x"),
    ]
    rows += [
        (4, "http://a.example", f"<article><p>{long_text.replace(' ', '<p>', 20_000)}")
    ]
    result_df = extract_main_text(with_conflicting_columns(make_pages_df(spark, rows)))
    expected = [
        (1, "é😀", 2),
        (1, "é😀", 2),
        (2, "", 0),
        (3, "", 0),
        (4, long_text, len(long_text)),
        (None, "x", 1),
    ]
    assert collect_sorted_tuples(result_df, "page_id", "text", "n_chars") == expected


def test_empty_input(spark):
    assert extract_main_text(make_pages_df(spark, [])).count() == 0
