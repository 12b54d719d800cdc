"""Tests for HTML parsing and main text extraction. All pages are synthetic."""

import pytest
from pyspark.sql.functions import create_map, spark_partition_id

from hourlake.llm import crowds, frames, site_style
from hourlake.llm.page_tree import PageTree
from tests.llm.corpus import (
    TextGenerator,
    assert_extra_columns_preserved,
    with_extra_columns,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"

PAGE_TEMPLATES = {
    "semantic": """<header><h1>The Site</h1></header><nav>{links}</nav><div class="ad">{other}</div>
        <main><article><header><h1>{title}</h1></header><p>{first}</p>
        <div class="ad-slot">{other}</div><p>{second}</p><form><label>Mail</label></form></article>
        <section id="comments"><article><p>{comment}</p></article></section></main>
        <aside>{other}</aside><footer>{other}</footer>""",
    "nameless": """<div class="x1">{links}</div><div class="x2"><p>{legal}</p></div>
        <div class="x3"><div class="x4"><h1>{title}</h1><p>{first}</p>
        <div class="x5">Printed on day {number} for our readers</div><p>{second}</p></div>
        <div class="x6"><div class="x7"><p>{comment}</p></div></div></div>""",
    "untitled": """<div class="x1"><p>{legal}</p><p>{legal} again</p></div>
        <div class="x2"><h2>{title}</h2><p>{first}<p>{second}<p class="x3">Tell a friend.</div>""",
    "wrapped": """<form><div class="page has-sidebar"><div class="post"><h1>{title}</h1>
        <div class="body"><div class="para">{first}</div><div class="para">{second}</div></div>
        <div class="more">{links}</div></div><div class="sidebar">{other}</div></div></form>""",
    "table": """<table><tr><td class="l">{links}<td class="m"><h1>{title}</h1>{first}<br>{second}
        <td class="r">{legal}</table>""",
}


@pytest.mark.parametrize(
    "source, expected",
    [
        ("<p>a<b>b</b> \n c&amp;d&nbsp;&#233;<br>e<p>f", ["ab c&d é e", "f"]),
        ('<script>var t="</p>";</script><style>p{}</style><!-- <p>x -->y', ["y"]),
        ('<a title="1 > 0" href=/x/>link</a> 1 < 2 &lt;p&gt;', ["link 1 < 2 <p>"]),
        ("<div hidden>x</div><p style='display: none'>y</p><button>z</button>w", ["w"]),
        ("<ul><li>a<ul><li>b</ul><li>c</ul></div></span>d", ["a", "b", "c", "d"]),
        (
            '<svg/>a<svg><path d="1"/><text>b</text></svg><span class="ad">c</span>d',
            ["ad"],
        ),
        ("<p>cut <a href='", ["cut"]),
        ("&#" + "9" * 5000 + ";", ["\N{REPLACEMENT CHARACTER}"]),
    ],
    ids=range(8),
)
def test_parses_malformed_html_like_a_browser(source, expected):
    assert [text for _, text in PageTree(source).runs] == expected


@pytest.mark.parametrize("broadcast", [10**6, 0])
def test_extracts_only_article_text_from_every_template(spark, monkeypatch, broadcast):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", broadcast)
    monkeypatch.setattr(crowds, "PART_ROWS", 5)
    gen, rows, expected = TextGenerator(), [], {}
    legal = gen.text(90)
    for name, template in PAGE_TEMPLATES.items():
        for number in range(12):
            content = {
                "title": gen.text(5),
                "first": gen.text(40),
                "second": gen.text(30),
            }
            links = "".join(f'<a href="/{word}">{word}</a>' for word in gen.words(6))
            boilerplate = {
                "other": gen.text(20),
                "comment": gen.text(120),
                "links": links,
            }
            html = template.format(**content, **boilerplate, legal=legal, number=number)
            url = f"https://{name}.example.org/{number}"
            rows.append((len(rows), url, f"<html><body>{html}</body></html>"))
            expected[url] = " ".join(content.values())
    actual = site_style.extract_main_text(spark.createDataFrame(rows, PAGES_SCHEMA))
    assert dict(actual.select("url", "text").collect()) == expected


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = TextGenerator().text(100_000)
    url = "http://example.org/"
    cases = [
        (url, None, ""),
        (url, "", ""),
        (url, "<nav>menu</nav><footer>end</footer>", ""),
    ]
    cases += [
        (None, "just text", "just text"),
        ("::", "<div>" * 5000 + long_text, long_text),
    ]
    cases += [
        (url, "<article><h1>Same</h1><p>every time</p></article>", "Same every time")
    ] * 9
    rows = [(None, url, html) for url, html, _ in cases]
    pages = with_extra_columns(
        spark.createDataFrame(rows, PAGES_SCHEMA), "_page", "ratings", "host", "text"
    )
    actual = site_style.extract_main_text(pages).collect()
    assert sorted(row.text for row in actual) == sorted(text for *_, text in cases)
    assert_extra_columns_preserved(actual, "_page", "ratings", "host")
    assert site_style.extract_main_text(pages.limit(0)).isEmpty()


def test_handles_empty_elements_and_hosts_without_text(spark):
    body = TextGenerator(4).text(60)
    html = (
        f'<div class="clear"></div><article><p>{body}</p><div id="end"></div></article>'
    )
    rows = [(1, "https://one.example/", html), (2, "https://two.example/", None)]
    rows += [(3, "https://three.example/", "<div></div>")]
    pages = spark.createDataFrame(rows, PAGES_SCHEMA)
    actual = site_style.extract_main_text(pages).select("page_id", "text")
    assert dict(actual.collect()) == {1: body, 2: "", 3: ""}


def test_distributes_duplicate_pages_across_partitions(spark, monkeypatch, configure):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(crowds, "PART_ROWS", 10)
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    rows = [(i, "https://one.example/", "<p>Not found</p>") for i in range(400)]
    pages = with_extra_columns(
        spark.createDataFrame(rows, PAGES_SCHEMA), "count", "row", "page", "_part"
    )
    actual = site_style.extract_main_text(
        pages.withColumn("headers", create_map("url", "url"))
    )
    actual = actual.withColumn("task", spark_partition_id()).collect()
    assert sorted((row.page_id, row.text) for row in actual) == [
        (r[0], "Not found") for r in rows
    ]
    assert_extra_columns_preserved(actual, "count", "row", "page", "_part")
    partition_ids = [row.task for row in actual]
    assert max(map(partition_ids.count, set(partition_ids))) < len(rows) / 3
