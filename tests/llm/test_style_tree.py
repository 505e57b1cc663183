"""All pages in this module, including their comments, are synthetic test data."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from martwright.llm import jobs
from martwright.llm.html_outline import parse_page_outline
from martwright.llm.style_tree import extract_main_text
from tests.llm.corpora import generate_text
from tests.support import collect_multiset

# Page templates with a {title}, {body} paragraphs, and {other} boilerplate that varies per page.
UNMARKED = {
    "divs": "<div>Welcome to our site, the home of stories</div><div><h2>{title}</h2>{body}"
    "<div>Tell a friend about story {number}</div></div><div>All rights reserved</div>",
    "opaque": "<div class=q><div class=w><h1>The Site</h1></div><div class=e>{other}</div>"
    "<div class=r><div class=t><h1>{title}</h1></div><div class='y{number}'>{body}</div>"
    "<p class=u>We use biscuits.</p></div></div>",
    "table": "<table><tr><td><a href=/a>Home</a> <a href=/b>{other}</a><td><h3>{title}</h3>{body}"
    f"<tr><td>{generate_text(400, 'terms of use')}</table>",
}
MARKED = {
    "semantic": "<header><h1>The Site</h1></header><p>{other}</p><main><article><header><h1>"
    "<a href=/>{title}</a></h1></header>{body}<div class='ad-slot'>{other}</div><footer>{other}"
    "</footer></article><section id=comments><h2>Replies</h2>"
    + "<article><p>{other}</p></article>" * 30
    + "</section></main><aside>{other}</aside>",
    "wrapped": "<form id=page><div class='layout has-sidebar'><ul class=menu><li>{other}</ul>"
    "<div class=post><h1>{title}</h1>{body}<div hidden>{other}</div><form>Name <input></form>"
    "</div><div class=sidebar><p>{other}</div></div></form>",
}
TAGS = "<p>,</p>,<li>,<p hidden>,<svg>,<b>,</b>,<b hidden>,<ad-box>,</ad-box>,</body>".split(
    ","
)


def site(host, template, num_pages):
    """Yield (url, html, main text) for each page. All articles end with the same sentence."""
    for page_id in range(num_pages):
        title, *paragraphs = [
            generate_text(num_words, f"{host}{page_id}{num_words}")
            for num_words in (5, 40, 60, 30)
        ]
        paragraphs = [*paragraphs[: 1 + page_id % 3], "The end."]
        body = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
        markup = template.format(
            title=title, body=body, other=generate_text(9, page_id), number=page_id
        )
        yield f"https://{host}.example/{page_id}", markup, "\n".join(
            [title, *paragraphs]
        )


def extract(spark, rows, **options):
    pages = spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(2)
    with_conflicting_columns = pages.withColumns(
        dict.fromkeys(["text", "block", "node"], lit("extra"))
    )
    return extract_main_text(with_conflicting_columns, **options)


@pytest.mark.parametrize("templates, pages", [(UNMARKED | MARKED, 8), (MARKED, 1)])
def test_removes_boilerplate_by_entropy_or_by_markup_for_single_pages(
    spark, templates, pages
):
    site_pages = [
        page
        for host, template in templates.items()
        for page in site(host, template, pages)
    ]
    result = extract(
        spark, [(1, url, markup) for url, markup, _ in site_pages], block_bytes=9_000
    )
    assert dict(result.select("url", "text").collect()) == {
        url: text for url, _, text in site_pages
    }


def test_boilerplate_is_detected_per_host(spark):
    site_pages = [
        *site("many", UNMARKED["divs"], 5),
        *site("lone", UNMARKED["divs"], 1),
    ]
    result = extract(
        spark, [(1, url, markup) for url, markup, _ in site_pages]
    ).collect()
    assert [row.url for row in result if "Tell a friend" in row.text] == [
        "https://lone.example/0"
    ]


def test_tables_terms_and_headings_are_kept_or_dropped_with_their_content(spark):
    rows, expected = [], {}
    for page_id in range(8):
        title, story, place, reply = (
            generate_text(num_words, f"{page_id}{num_words}")
            for num_words in (4, 50, 3, 20)
        )
        cells = ["Item", "Price", "Tea", f"{page_id}.50", "Milk", f"1{page_id}.20"]
        table = (
            "<table><tr><th>{}<th>{}<tr><td>{}<td>{}<tr><td>{}<td>{}</table>".format(
                *cells
            )
        )
        markup = (
            f"<article><h1>{title}</h1><h2 id=related-work>Related work</h2><div class=ad>Buy</div>"
            f"<p>{story}{table}<dl><dt>Place<dd>{place}</dl>"
            f"<cookie-banner>{reply}</cookie-banner>"
            f"<h3>Comments</h3><div class=commentList><p>{reply}</div></article>"
        )
        rows.append((page_id, f"http://shop.example/{page_id}", markup))
        expected[page_id] = "\n".join(
            [title, "Related work", story, *cells, "Place", place]
        )
    assert dict(extract(spark, rows).select("page_id", "text").collect()) == expected


def test_handles_edge_case_pages(spark):
    duplicate_page = (
        1,
        "http://a.example/",
        "<nav>Home</nav><article><p>One story 🙂</article>",
    )
    long_text = generate_text(50_000, 0)
    text_by_page = {
        (None, None, "<p>No host"): "No host",
        (2, "not a url", "no markup"): "no markup",
        (3, "http://b.example/", None): "",
        (4, "http://c.example/", "<div class=ad>Buy</div><article></article>"): "",
        (5, "http://d.example/", "<div>" * 5_000 + long_text): long_text,
    }
    cases = [*text_by_page.items(), *[(duplicate_page, "One story 🙂")] * 9]
    expected = [(*row[:2], text, len(text)) for row, text in cases]
    assert collect_multiset(
        extract(spark, [*text_by_page, *[duplicate_page] * 9]).drop("removed_blocks")
    ) == collect_multiset(expected)


def test_empty_input_returns_no_rows(spark):
    assert extract(spark, []).collect() == []


@pytest.mark.parametrize(
    "markup, blocks",
    [
        ("<P>a <b>bo</b>ld\n\t word<br>next</P>tail", ["a bold word", "next", "tail"]),
        ("&lt;p&gt; &amp;amp; &#233;&#x41;&nbsp;&copy", ["<p> &amp; éA ©"]),
        ('<script>t="</p>"</script ><!-- <p>x --><style>p{}</style>1 < 2', ["1 < 2"]),
        (
            "<title>t</title><p title='a>b'>x<svg><text>icon</text></svg>y<svg/>z",
            ["xyz"],
        ),
        ("</div></p>stray<p>cut <a href='", ["stray", "cut"]),
        ("kept<!-- never closed", ["kept"]),
        pytest.param(
            f"&#{'9' * 5_000};&#{'0' * 5_000}65;", ["\ufffdA"], id="endless references"
        ),
        (
            "<p>a<span hidden>x<span>y</span>z</span> b<ins class=adSlot>buy</ins>",
            ["a b"],
        ),
        ("<p>a<span style='display: none'>left open<p>b<img hidden>c", ["a", "bc"]),
        ("<body hidden><pre>x <span class=comment># why</span></pre>", ["x # why"]),
    ],
)
def test_parses_markup_into_text_blocks(markup, blocks):
    assert [block.text for block in parse_page_outline(markup)[1]] == blocks


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from([*"<>/= '\"x&", *TAGS])))
def test_parses_arbitrary_input_into_valid_tree(fragments):
    elements, blocks = parse_page_outline("".join(fragments))
    assert all(element.parent < index for index, element in enumerate(elements))
    assert all(block.text and block.element < len(elements) for block in blocks)


def test_extracts_exact_article_text_from_sample_pages(spark, data_sets):
    expected = {}
    for page in pq.read_table(f"{data_sets['sf0.01']}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]+>", article)
        )
        expected[page["page_id"]] = "\n".join(filter(None, blocks))
    result = jobs.main_texts(spark, data_sets["sf0.01"])
    assert dict(result.select("page_id", "text").collect()) == expected
