"""Tests for article extraction across page layouts. All pages are synthetic."""

import html
import re
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from finclose.llm import queries
from finclose.llm.html_extraction import extract_article, extract_main_text
from tests.llm.corpus import documents, with_conflicting_columns
from tests.llm.layouts import unnamed_page
from tests.support import get_executed_plan, collect_tuples

FIRST_PARAGRAPH = "The river rose overnight, and by morning, the lower town was cut off. Boats, it is said, were scarce."
SECOND_PARAGRAPH = "Engineers opened the sluices at noon. The water fell slowly, but it fell; nobody was hurt."
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
MENU_HTML = "<ul><li><a href=/>Home</a><li><a href=/news>All the news</a><li><a href=/sport>Sport</a></ul>"
PAGES = {
    f"<header><h1>Site</h1>{MENU_HTML}</header><main><article><header><h1>Flood</h1></header><section>{ARTICLE_HTML}</section>"
    f"<aside>{FIRST_PARAGRAPH}</aside></article></main><footer><p>{FIRST_PARAGRAPH * 5}</p></footer>": [
        "Flood",
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
    ],
    f"<div class=a>{MENU_HTML}</div><div class=b><h2>Flood</h2>{ARTICLE_HTML}<ul><li>Boats<li>Sand</ul>{MENU_HTML}</div>"
    "<div class=c><p>Buy now</p></div><div>All rights reserved.</div>": [
        "Flood",
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
        "Boats",
        "Sand",
    ],
    f"<div id=post>{ARTICLE_HTML}<div class=ad-slot>{SECOND_PARAGRAPH}</div></div><div id=comments>{ARTICLE_HTML * 9}</div>": [
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
    ],
    f"<body class=has-sidebar><form><div><h1>Flood</h1>{ARTICLE_HTML}</div><nav>Top</nav></form>": [
        "Flood",
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
    ],
    f"<table><tr><td>{MENU_HTML}<td class=x>{FIRST_PARAGRAPH}<br> <br>{SECOND_PARAGRAPH}<tr><td>Imprint</table>": [
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
    ],
    f"<article><div class=post-header><h1>Flood</h1></div>{ARTICLE_HTML}<article>{ARTICLE_HTML * 3}": [
        "Flood",
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
    ],
    f"<div class='story with-ads'>{ARTICLE_HTML}</div><div class=readerComments>{ARTICLE_HTML * 9}</div>": [
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
    ],
    f"<div>{ARTICLE_HTML}<table class=x><tr><td>Depth<td>4 m</table><div>Buy now</div></div>": [
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
        "Depth",
        "4 m",
    ],
    f"<div class=x><p>{FIRST_PARAGRAPH * 3}</div><article><h1>Flood</h1><p>Over.</article>": [
        "Flood",
        "Over.",
    ],
    "<p>Fish &amp; chips,\n  &lt;b&gt; <b>un<i>closed<br>caf&eacute; &#x1F600;<p>Next <a href=x>one</a>.": [
        "Fish & chips, <b> unclosed café 😀",
        "Next one.",
    ],
    '<title>T</title><script>var t="</p><p>no";</script><style>p{}</style><!-- <p>no</p> --><p hidden>no</p>'
    '<p style="display: none">no</p><p>Yes<button>no</button></p><form><p>Write to us.</p></form>': [
        "Yes"
    ],
    "<P title='a > b' CLASS = x>1 < 2<!--><svg/> <IMG alt=\"<p>\"><SCRIPT>'<p>'</Script >holds": [
        "1 < 2 holds"
    ],
    f"<nav>{MENU_HTML}</nav><footer>{FIRST_PARAGRAPH}</footer>": [],
    "</p></div>plain text &#" + "9" * 5000 + ";": ["plain text \ufffd"],
    "<div>" * 20_000 + "deep": ["deep"],
    "<article>" + ARTICLE_HTML * 10_000: [FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 10_000,
    "": [],
    None: [],
}
TITLE_HTML = "<title>Flood | Daily</title>"
# Pages with misleading markup around or beside the article. Each should yield only the headline and body.
MISLEADING_LAYOUTS = {
    "wrapper named after a sidebar": f"{TITLE_HTML}<div class=content-sidebar-wrap><div><h2>Flood</h2>{ARTICLE_HTML}</div>"
    "<div class=sidebar><p>Buy now.</p></div></div>",
    "form around the page": f"{TITLE_HTML}<form><h2>Flood</h2>{ARTICLE_HTML}</form>",
    "topics as classes": f"<article class='post category-social-life tag-ads comments-open'><h2>Flood</h2>{ARTICLE_HTML}",
    "menu never closed": f"<body><nav>{MENU_HTML}<main><h1>Flood</h1>{ARTICLE_HTML}</main></body>",
    "header never closed": f"<header>{MENU_HTML}<div><h1>Flood</h1>{ARTICLE_HTML}</div>",
    "header of the main part": f"<main><header><h1>Flood</h1></header>{ARTICLE_HTML}</main>",
    "header of a post": f"<div><div class=entry-header><h1>Flood</h1></div>{ARTICLE_HTML}</div>",
    "logo as a heading": f"<div id=top><h1><a href='/'>Daily</a></h1></div><div><h2>Flood</h2>{ARTICLE_HTML}</div>",
    "site name in a long footer": f"{TITLE_HTML}<h1>Flood</h1>{ARTICLE_HTML}<div class=footer><h3>Daily</h3>{ARTICLE_HTML * 3}</div>",
    "comments after the text": f"<div><h1>Flood</h1>{ARTICLE_HTML}<h3>3 Comments</h3>{ARTICLE_HTML * 3}</div>",
}
# Maps HTML inserted between two article paragraphs to the text blocks it should add.
INSERTED_HTML_CASES = {
    "<p>See the <a class=related-link href=x>earlier report</a> too.</p>": [
        "See the earlier report too."
    ],
    "<p>Rain <span class=ad><span>Buy</span> now</span> fell.</p>": ["Rain fell."],
    "<h2 id=social-effects>Social effects</h2>": ["Social effects"],
    "<pre><code>depth = 4 <span class=comment># metres</span></code></pre>": [
        "depth = 4 # metres"
    ],
    "<ul><li><a href=x>Boats</a><li>Sand for the dykes</ul>": [
        "Boats",
        "Sand for the dykes",
    ],
    "<table><tr><td><a href=x>Weir</a><td>4 metres</table>": ["Weir", "4 metres"],
    "<p><a href=x>Boats</a> and <a href=y>sandbags</a>.</p>": ["Boats and sandbags."],
    "<b><p>Bold</b> start.</p>": ["Bold start."],
    "One.</p>Two</br>three.": ["One.", "Two three."],
    "<h2>Kommentare (2)</h2><h3>Ann</h3><p>Wrong.</p><h2>Outlook</h2>": ["Outlook"],
    "<section><h3>Related articles</h3><div><h3>Drought</h3><p>No rain.</p></div></section>": [],
    "<p><a href=x>Share</a> | <a href=y>Print</a></p>": [],
    "<p>Advertisement</p><div aria-label=Advertisement><p>Buy now.</p></div><p aria-hidden=true>No.</p>": [],
    "<video>Your browser plays no video.</video><textarea><!-- </textarea>": [],
}
HTML_FRAGMENTS = [
    f"<{slash}{tag}>"
    for tag in "a p h1 div td li article nav form title script".split()
    for slash in ("", "/")
]
HTML_FRAGMENTS += [
    "<br>",
    "<div class=ad>",
    "<!--",
    "<![x[",
    "<![",
    "<?",
    "<",
    ">",
    "&#x",
    "&#xD800;",
    "\x00",
    " ",
    "Text.",
]


def pages(spark, html_pages: list):
    return documents(spark, ["to be replaced"] * len(html_pages), html=html_pages)


def test_extracts_article_from_each_layout(spark):
    rows = extract_main_text(pages(spark, list(PAGES))).orderBy("doc_id").collect()
    assert [row.text for row in rows] == [
        "\n\n".join(blocks) for blocks in PAGES.values()
    ]
    assert all(row.n_chars == len(row.text) for row in rows)


@pytest.mark.parametrize("frame", MISLEADING_LAYOUTS)
def test_extracts_exact_article_from_misleading_layout(frame):
    assert extract_article(MISLEADING_LAYOUTS[frame], threshold=0.5).split("\n\n") == [
        "Flood",
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
    ]


@pytest.mark.parametrize("insert", INSERTED_HTML_CASES)
def test_keeps_content_and_removes_boilerplate_within_article(insert):
    page = f"<article><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p>{insert}<p>{SECOND_PARAGRAPH}</p></article>"
    assert extract_article(page, threshold=0.5).split("\n\n") == [
        "Flood",
        FIRST_PARAGRAPH,
        *INSERTED_HTML_CASES[insert],
        SECOND_PARAGRAPH,
    ]


def test_ratio_features_find_article_without_semantic_markup(spark):
    html_pages, articles = zip(*map(unnamed_page, range(1000, 1500)), strict=True)
    rows = extract_main_text(pages(spark, html_pages)).orderBy("doc_id").collect()
    results = [
        (row.text.split("\n\n"), expected)
        for row, expected in zip(rows, articles, strict=True)
    ]
    assert sum(actual == expected for actual, expected in results) >= 0.95 * len(
        results
    )
    assert all(set(expected) <= set(actual) for actual, expected in results)


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=30))
def test_arbitrary_markup_yields_whitespace_normalised_blocks(fragments):
    text = extract_article("".join(fragments), threshold=0.5)
    assert (
        all(block == " ".join(block.split()) for block in text.split("\n\n"))
        and text == text.strip()
    )


@pytest.mark.parametrize(
    "scrap",
    ["<a ", "<a b='", "<!--", "</", "<", "&", "<b>", "<script>", "<p>x</", "<h1>x"],
)
def test_pathological_markup_parses_within_time_limit(scrap):
    start = time.process_time()
    extract_article(scrap * 30_000, threshold=0.5)
    assert time.process_time() - start < 5


def test_very_long_class_name_parses_within_time_limit():
    start = time.process_time()
    for fragment in ("a", "a-", "post-", "post" + "-" * 99, "aB"):
        assert (
            extract_article(f"<div class={fragment * 30_000}>Text.", threshold=0.5)
            == "Text."
        )
    assert time.process_time() - start < 10


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    extracted = extract_main_text(
        with_conflicting_columns(pages(spark, ["<p>Hi", "<p>Hi"]))
    )
    assert collect_tuples(extracted.select("text", "row")) == [("Hi", "mine")] * 2
    assert extract_main_text(pages(spark, [])).collect() == []


def test_job_extracts_sample_articles_in_one_pass_without_shuffle(spark, sample_books):
    def reference_extract_article(page: str) -> str:
        blocks = re.split(
            r"</?(?:h1|p)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<br?>", " ", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    extracted = queries.page_texts(spark, sample_books)
    input_rows = pq.read_table(Path(sample_books) / "pages.parquet").to_pylist()
    assert dict(collect_tuples(extracted.select("page_id", "text"))) == {
        row["page_id"]: reference_extract_article(row["html"]) for row in input_rows
    }
    plan = get_executed_plan(extracted)
    assert plan.count("main_text(") == 1 and "Exchange" not in plan
