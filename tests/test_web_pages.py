"""Test HTML parsing and page structure extraction. The markup is synthetic and often deliberately malformed."""

import html
import random
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import fieldledger
from fieldledger.functions.html_rows import flatten_html
from fieldledger.operators.page_nodes import extract_text, with_html_nodes
from tests.building import make_response, collect_sorted_rows


def shape(nodes: list, position: int = 0) -> str:
    rendered, child_position = "", position + 1
    while child_position < nodes[position].end:
        node = nodes[child_position]
        rendered += (
            f"{node.tag}({shape(nodes, child_position)})" if node.tag else node.text
        )
        child_position = node.end
    return rendered


def parse_page_nodes(spark, pages: list[str]) -> dict[str, list]:
    return dict(
        with_html_nodes(
            spark.createDataFrame([(page,) for page in pages], "html string"), "html"
        ).collect()
    )


TREE_STRUCTURE_CASES = [
    ("<P>A<p>B<div>C", "p(A)p(B)div(C)"),
    ("<ul><li>A<ul><li>B</ul><li>C</ul>", "ul(li(Aul(li(B)))li(C))"),
    ("<h1>A<h2>B</h1>C", "h1(A)h2(B)C"),
    ("<table><td>A<td>B<tr><th>C</table>D", "table(tbody(tr(td(A)td(B))tr(th(C))))D"),
    (
        "<table><thead><tr><th>A<tbody><tr><td><table></table>B",
        "table(thead(tr(th(A)))tbody(tr(td(table()B))))",
    ),
    ("<td>A</td>", "A"),
    ("<form>A<form>B</form>C</form>", "form(AB)C"),
    ("<form><div></form>A</div>B", "form(div(A))B"),
    ("<a>A<a>B", "a(A)a(B)"),
    ("<p><a>A<p>B", "p(a(A))p(a(B))"),
    ("<b>A<a>B</b>C</a>", "b(Aa(B))a(C)"),
    (
        "<table><tr><td><h2>B</h2></td></tr><h1>A</h1>x</table>",
        "h1(A)xtable(tbody(tr(td(h2(B)))))",
    ),
    (
        "<p><a>" + "<font>" * 40 + "A<p>B",
        "p(a(" + "font(" * 40 + "A" + ")" * 42 + "p(a(B))",
    ),
    ("A<![x]>B<title>cut &amp; off", "ABtitle(cut & off)"),
    ("<a>A<p>B</a>C</p>", "a(A)p(a(B)C)"),
    ("<plaintext><h1>T</h1>", "plaintext(<h1>T</h1>)"),
    ("<button>A<button>B", "button(A)button(B)"),
    ("<span><div></span>A</div>B", "span(div(A)B)"),
    ("<div/>A<br/>B<svg><path/>C</svg>", "div(Abr()Bsvg(path()C))"),
    (
        "<script>'<h1>&amp;'</SCRIPT ><title><b>&amp;</title>",
        "script('<h1>&amp;')title(<b>&)",
    ),
    ("A<!-- <h1> -->B<!-->C<?x>D<!-- open", "ABCD"),
    ("1 < 2 &lt 3 &am &#x41;<i title='>'>B<b class=\"cut", "1 < 2 < 3 &am Ai(B)"),
    ("<p><b class=box>one<p>two", "p(b(one))p(b(two))"),
    ("<p><b class=box>one</b><p>two", "p(b(one))p(two)"),
    ("<a>A<i><div>B<p>C</a>D", "a(Ai())div(a(B)p(a(C)D))"),
    (
        "<table><td>A<table><td>C</td>B</table>D</td>Z</table>",
        "Ztable(tbody(tr(td(ABtable(tbody(tr(td(C))))D))))",
    ),
    ("<template><a><p>A</a></template>B", "template()B"),
]


@pytest.fixture(scope="module")
def nested(spark):
    return parse_page_nodes(spark, [markup for markup, _ in TREE_STRUCTURE_CASES])


@pytest.mark.parametrize(("markup", "expected"), TREE_STRUCTURE_CASES)
def test_tag_nesting_matches_browser_parsing(nested, markup, expected):
    assert shape(nested[markup]) == expected


TAGS = "a b p div li ul table tr td tbody caption form button select h1 h2 svg title object script".split()
HTML_FRAGMENTS = [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")] + [
    "Z",
    "<a/>",
    "<td/>",
    "&",
    "<b class=box>",
]


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=30))
def test_text_is_preserved_in_malformed_html(fragments):
    texts = [text for _, _, _, _, text, *_ in flatten_html("".join(fragments)) if text]
    assert "".join(texts).count("Z") == fragments.count("Z")


def test_node_ends_at_next_node_of_equal_or_lower_depth(spark):
    rng = random.Random(0)
    for page, nodes in parse_page_nodes(
        spark, ["".join(rng.choices(HTML_FRAGMENTS, k=40)) for _ in range(500)]
    ).items():
        depths = [
            row[2] for row in sorted(flatten_html(page), key=lambda row: row[:3])
        ] + [0]
        ends = [
            next(j for j in range(i + 1, len(depths)) if depths[j] <= depths[i])
            for i in range(len(nodes))
        ]
        assert [(node.position, node.end) for node in nodes] == list(
            zip(range(len(depths) - 1), ends, strict=True)
        )
        assert all(node.end == node.position + 1 for node in nodes if not node.tag)


def test_page_with_only_unclosed_tags_is_fully_parsed(spark):
    pages_df = with_html_nodes(
        spark.createDataFrame([("<div><span><table><td>Z" * 5000,)], "html string"),
        "html",
    )
    assert pages_df.select(extract_text(F.get("nodes", 0))).first()[0] == "Z" * 5000


def test_pages_are_parsed_once_without_shuffle(spark, capsys):
    with_html_nodes(spark.createDataFrame([("<p>A",)], "html string"), "html").select(
        extract_text(F.get("nodes", 0))
    ).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and plan.count("EvalPython") == 1


@pytest.mark.parametrize("root", ["html", "body"])
def test_extraction_handles_deep_nesting_and_root_attributes(spark, make_input, root):
    nested_markup = (
        "<div>" * 2000
        + "<a href=/x>Link</a><h1><b>T</b></h1><form><input name=q></form><table><th>H</table>"
    )
    page = f"<{root} role=navigation class=box>{nested_markup}"
    input_dir = make_input(
        pages=[{"page_id": 1, "html": page}],
        api_responses=[make_response("web_page", page)],
    )
    assert collect_sorted_rows(
        fieldledger.page_outline(spark, input_dir), "nav_texts", "headings"
    ) == [(["Link"], ["T"])]
    assert collect_sorted_rows(
        fieldledger.page_controls_inventory(spark, input_dir), "kind", "label", "parts"
    ) == [
        ("form", None, ["q"]),
        ("panel", "T", None),
        ("table", None, ["H"]),
    ]


def test_page_outline_extracts_title_nav_links_and_headings(spark, make_input):
    page = """<svg><title>icon</title></svg><TITLE> Open\n jobs&nbsp;</TITLE><title>second</title>
        <header><a href="/"><img></a><nav><a href="?a=1&copy=2&amp;b"> Start <b>here</b></a><a>Bare</a></nav></header>
        <a href="/outside">Outside</a><div role="navigation"><a href=/last href=/ignored>Last</a></div>
        <h2>One <small>two</small></h2><!-- <h1>no</h1> --><template><h1>no</h1></template><H6></H6>"""
    pages = [
        {"page_id": 1, "html": page},
        {"page_id": 2, "html": None},
        {"page_id": 3, "html": ""},
    ]
    result_df = fieldledger.page_outline(spark, make_input(pages=pages))
    assert collect_sorted_rows(result_df, *result_df.columns) == [
        (
            1,
            "Open jobs\xa0",
            ["Start here", "Bare", "Last"],
            ["?a=1&copy=2&b", None, "/last"],
            ["One two", ""],
            [2, 6],
        ),
        (2, "", [], [], [], []),
        (3, "", [], [], [], []),
    ]


def test_page_outline_matches_regex_extraction_on_sample_pages(spark, sample_data):
    def find_texts(pattern: str, markup: str) -> list[str]:
        return [
            re.sub(r"[ \t\n\r\f]+", " ", html.unescape(text)).strip(" ")
            for text in re.findall(pattern, markup)
        ]

    expected = [
        (
            page["page_id"],
            find_texts(r"(?s)<title>(.*?)</title>", page["html"])[0],
            [
                text
                for text in find_texts(r'(?s)<li><a href=".*?">(.*?)</a>', page["html"])
                if text
            ],
            find_texts(r"(?s)<h1>(.*?)</h1>", page["html"]),
        )
        for page in pq.read_table(sample_data / "sf0.01" / "pages.parquet").to_pylist()
    ]
    result_df = fieldledger.page_outline(spark, str(sample_data / "sf0.01"))
    assert collect_sorted_rows(
        result_df, "page_id", "title", "nav_texts", "headings"
    ) == sorted(expected)


def test_controls_inventory_lists_buttons_forms_panels_and_tables(
    spark, make_input, output, store
):
    page = """<form action="/find"><input name=q><select name=crew><option>All</select><button>Help</button>
        <button type=submit name=go> Go  now </button></form><FORM><textarea name=note><input></textarea>
        <input type=submit></FORM><table><thead><tr><th> Job<th>Work<tbody><tr><td>1<tr><td>2</table>
        <table><tr><th>Implied</table><div class="card wide"><p class=title>To do</p><a class="btn">Add</a></div>
        <div class="cardboard"><span class=btn>No</span></div><section role=button>Both</section>"""
    input_dir = make_input(
        api_responses=[make_response("web_page", page), make_response("web_page", None)]
    )
    result_df = fieldledger.page_controls_inventory(spark, input_dir, output)
    assert collect_sorted_rows(
        result_df, "kind", "seq", "label", "parts", "row_count"
    ) == [
        ("button", 1, "Help", None, None),
        ("button", 2, "Go  now", None, None),
        ("button", 3, "", None, None),
        ("button", 4, "Add", None, None),
        ("button", 5, "Both", None, None),
        ("form", 1, "/find", ["q", "crew", "go"], None),
        ("form", 2, None, ["note", ""], None),
        ("panel", 1, "To do", None, None),
        ("panel", 2, None, None, None),
        ("table", 1, None, ["Job", "Work"], 2),
        ("table", 2, None, ["Implied"], 1),
    ]
    assert collect_sorted_rows(
        spark.read.json(store().folders("page_structures")), "row_id"
    ) == [1]
