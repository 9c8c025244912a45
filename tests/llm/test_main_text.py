"""Tests for main text extraction by wrapper induction. All sites are synthetic."""

import html
import re

import pytest

from pricetrail.llm import queries
from pricetrail.llm.dom import Outline, align, parse
from pricetrail.llm.wrappers import extract_main_text, induce_wrappers
from tests.comparing import assert_same_rows
from tests.llm.corpus import generate_text, read_rows, with_conflicting_columns

COOKIE_NOTICE = "We set cookies and you agree to that by reading on. " * 12

LAYOUTS = {
    "semantic": """<header><h1>Site</h1></header><nav>{links}</nav><main><article><header><h1>{title}</h1></header>
        {body}<div class="share-bar">{noise}</div><section id="comments"><article><p>{long_noise}</article></section>
        </article><aside>{noise}</aside></main><footer>{noise}</footer>""",
    "nameless": """<div><p>{notice}</div><div>{links}</div><div><div><h1>{title}</h1>{body}<p>Follow us.</p></div>
        <div><p>{noise}</p></div></div><div>All rights reserved.</div>""",
    "discussion": """<div><div><h1>{title}</h1>{body}</div>
        <div><div><p>{noise}</div><div><p>{reply}</div></div></div>""",
    "table": """<form><table><tr><td>{links}<td><h1>{title}</h1>{body}<td>{noise}<tr><td>{notice}</table></form>""",
    "title apart": """<div class="page has-sidebar"><div class="x1"><h1>{title}</h1></div><div class="story">{body}
        <ul>{links}</ul></div><div class="sideBar sidebar">{long_noise}</div></div>""",
}


def make_page(layout: str, seed: int) -> tuple[str, str]:
    """Return a page's HTML and its expected article text."""
    blocks = [
        generate_text(4, (seed, "title")),
        *(generate_text(25, (seed, i)) for i in range(1 + seed % 4)),
    ]
    template_values = {
        "title": blocks[0],
        "body": "".join(f"<p>{block}</p>" for block in blocks[1:]),
        "links": "".join(
            f'<li><a href="/{link}">{generate_text(3, (seed, link))}</a>'
            for link in "abc"
        ),
        "noise": generate_text(6, (seed, "noise")),
        "reply": generate_text(110, (seed, "reply")),
        "long_noise": generate_text(300, (seed, "noise")),
        "notice": COOKIE_NOTICE,
    }
    banner = "<div><b>Sale ends today</b></div>" * (seed % 3 == 0)
    return (
        f"<html><head><title>t</title></head><body>{banner}{LAYOUTS[layout].format(**template_values)}",
        "\n".join(blocks),
    )


def make_pages_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "url string, html string, expected string")


def assert_extracts(pages_df, **options) -> None:
    result_rows = extract_main_text(pages_df, **options).collect()
    assert len(result_rows) == pages_df.count()
    assert [row.text for row in result_rows] == [row.expected for row in result_rows]


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p>a &amp;amp; b&#33; &lt;p&gt;\n\t c<b>d</b></p>", ["a &amp; b! <p> cd"]),
        (
            '<script>x = "</p><p>no"</script><style>p{}</style><!-- <p>no --><p>yes',
            ["yes"],
        ),
        (
            "<p><b>one<br><p>two</i></div><P TITLE='a>b'>three<hr>four",
            ["one", "two", "three", "four"],
        ),
        ("1 < 2 > 0 <p>cut <a href='", ["1 < 2 > 0", "cut"]),
        (
            '<p>a<span class="ad"><span>x</span>y</span> b<button>no</p><p hidden>no<p>c',
            ["a b", "c"],
        ),
        (
            '<div style="display: none"><p>no</div><svg/><p class="shadow lead">yes<!-- open',
            ["yes"],
        ),
        ("<p>&#" + "9" * 5000 + ";", ["�"]),
    ],
    ids=range(7),
)
def test_parse_extracts_text_blocks(markup, blocks):
    assert [block.text for block in parse(markup)[1]] == blocks


def test_alignment_preserves_order_and_ancestry():
    template = Outline.from_text("-1 body 0 div 1 ul 0 div 3 h1 3 p 0 footer")
    shifted_outline = Outline.from_text(
        "-1 body 0 div 0 div 2 ul 0 div 4 p 4 h1 0 section 7 footer"
    )
    node_mapping = align(shifted_outline, template)
    assert node_mapping in (
        {0: 0, 2: 1, 3: 2, 4: 3, 5: 5},
        {0: 0, 2: 1, 3: 2, 4: 3, 6: 4},
    )


def test_induces_separate_template_per_host(spark):
    hosts = list(enumerate(LAYOUTS))
    rows = [
        (f"https://Site{host}.example/{n}", *make_page(layout, n))
        for host, layout in hosts
        for n in range(8)
    ]
    assert_extracts(make_pages_df(spark, rows))


def test_wrapper_removes_boilerplate_missed_by_single_page_extraction(spark):
    rows = [("http://site.example/", *make_page("nameless", seed)) for seed in range(9)]
    held_out_df = make_pages_df(spark, rows[8:])
    assert "cookies" in extract_main_text(held_out_df).first().text
    assert_extracts(
        held_out_df, wrappers=induce_wrappers(make_pages_df(spark, rows[:8]))
    )


def test_duplicated_article_is_not_treated_as_template(spark):
    seeds = [1] * 30 + [2, 3]
    assert_extracts(
        make_pages_df(
            spark,
            [(f"http://site.example/?{n}", *make_page("semantic", n)) for n in seeds],
        )
    )


@pytest.mark.parametrize(
    "opening",
    ["<nav>" + "<div></div>" * 600 + "</nav>" + "<div>" * 3, "<div>" * 1500],
    ids=["wide", "deep"],
)
def test_extracts_article_from_wide_and_deep_templates(spark, opening):
    rows = []
    for seed in range(8):
        markup, article = make_page("nameless", seed)
        rows.append(
            (
                f"http://site.example/{seed}",
                markup.replace("<body>", f"<body>{opening}"),
                article,
            )
        )
    assert_extracts(make_pages_df(spark, rows))


def test_handles_edge_case_pages(spark):
    lines = [generate_text(8, seed) for seed in range(20_000)]
    rows = [
        (None, *make_page("semantic", 1)),
        ("no host", *make_page("semantic", 2)),
        ("http://a.example", None, ""),
        ("http://a.example", "", ""),
        (None, None, ""),
        ("http://b.example", "plain  text", "plain text"),
        ("http://b.example", "plain  text", "plain text"),
        ("http://c.example", "<div>" * 5000 + "deep", "deep"),
        ("http://d.example", "".join(f"<p>{line}" for line in lines), "\n".join(lines)),
        (
            "http://e.example",
            "".join(f"<div>{line}</div>" for line in lines[:900]),
            "\n".join(lines[:900]),
        ),
    ]
    pages_df = with_conflicting_columns(make_pages_df(spark, rows)).selectExpr(
        "*", "1 AS text"
    )
    assert_extracts(pages_df)
    assert_extracts(pages_df.limit(0))


def test_main_text_query_on_sample_data(spark, small_sample):
    expected = []
    for page_id, url, markup in read_rows(
        small_sample, "pages", "page_id", "url", "html"
    ):
        parts = re.split(
            r"<[^>]*>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.main_text(spark, small_sample), expected)
