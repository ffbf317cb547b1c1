"""Tests for main text extraction, using synthetic sites and pages."""

import html
import re
from collections import Counter
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from queuecast.llm.extraction.dom import parse_page
from queuecast.llm.extraction.style_tree import build_style_trees, extract_main_text
from queuecast.llm.queries import page_texts
from tests.helpers import values
from tests.llm.corpus import generate_text, table

PAGE_SCHEMA = "page_id long, url string, html string"


def make_unmarked_page(site: str, page_id: int) -> str:
    """Build a page with no semantic tags or class names to distinguish the article from boilerplate."""
    return f"""
        <div class=a>Welcome to {site}, visitor {page_id}</div>
        <div class=b><div class=c><h1>{generate_text(f"title {page_id}", 4)}</h1><p>{generate_text(page_id, 60)}<p>Same last words.</div>
          <div class=d><div>{generate_text(site, 30)}</div><div>{generate_text(f"teaser {page_id}", 2)}</div></div></div>
        <div>{generate_text("small print", 90)}</div>"""


def make_article(page_id: int) -> str:
    return f"{generate_text(f'title {page_id}', 4)}\n{generate_text(page_id, 60)}\nSame last words."


def extract_reference_article(markup: str) -> list[str]:
    blocks = re.split(
        "<[^>]*>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
    )
    return list(
        filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
    )


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<P>a <B>b</B>c&amp;d&#233; \n e<br>f<p> <p>1 < 2",
            ["a bc&dé e", "f", "1 < 2"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><!-- <p>no --><style>p{}</style><p title="a>b">c<!-- open',
            ["c"],
        ),
        (
            "<header>h</header><div>a<aside>s</aside>b</div><form>f<input></form><footer>end",
            ["a", "b"],
        ),
        (
            "x<article><header><h1>t</h1></header><p>a<div id=comments><article>c</article></div></article>",
            ["t", "a"],
        ),
        (
            '<form><div class="has-sidebar"><main>a<div class="ad-slot">b</div></main></div></form>',
            ["a"],
        ),
        (
            "<ul><li><a href=/>Home<li><a href=/b>News</ul><p>See <a href=/c>this</a> page",
            ["See this page"],
        ),
        (
            '<p>a <span hidden>x<span>y</span>z</span>b<button>go</button> c<div style="display: none">d',
            ["a b c"],
        ),
        (
            "<article><table><tr><td>1<td>2<tr><td>3</table></div>4</article>",
            ["1", "2", "3", "4"],
        ),
        ("<article></article><div>Only furniture</div>", []),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=range(10),
)
def test_extracts_article_blocks_from_markup(markup, blocks):
    page = parse_page(markup)
    article_branches = page.article_by_markup()
    assert [
        text for branch, text in page.blocks if branch in article_branches
    ] == blocks


def test_style_tree_alone_removes_boilerplate_and_handles_edge_cases(spark):
    rows = [
        (n, f"https://{'ab'[n % 2]}.example/{n}", make_unmarked_page("ab"[n % 2], n))
        for n in range(12)
    ]
    rows += [
        (12, "HTTP://user@A.example:80?x", make_unmarked_page("a", 12)),
        *[rows[0]] * 30,
    ]
    expected = {(page_id, make_article(page_id)) for page_id, _, _ in rows}
    edge_cases = [
        (20, "https://copies.example/1", "the same page"),
        (21, "https://copies.example/2", "the same page"),
        (22, "https://counter.example/1", "visit 1"),
        (23, "https://counter.example/2", "visit 2"),
        (24, None, generate_text("long", 60_000)),
        (None, "no host", "no id"),
        (25, "https://a.example/empty", ""),
        (26, "https://a.example/null", None),
    ]
    expected |= {(page_id, text or "") for page_id, _, text in edge_cases}
    pages_df = table(spark, rows + edge_cases, PAGE_SCHEMA, "site noise text row")
    trees_df = build_style_trees(pages_df)
    extracted_df = extract_main_text(pages_df, trees_df, trust_markup=False)
    actual = values(extracted_df, "page_id", "text")
    assert (
        extracted_df.columns == pages_df.columns
        and len(actual) == len(rows + edge_cases)
        and set(actual) == expected
    )

    nodes = {
        node.label: node for node in trees_df.where("site = 'b.example'").collect()
    }
    assert (nodes["div.a"].pages, nodes["div.a"].content) == (6, pytest.approx(0))
    assert nodes["div.c"].content == nodes["div.c"].importance == pytest.approx(12 / 13)
    assert (
        nodes["div.b"].presentation == pytest.approx(0)
        and nodes["div.d"].composite < 0.1
    )


def test_removes_boilerplate_inside_article_but_keeps_recurring_paragraphs(spark):
    template = "<article><p>{}<p>Often said.<div class=box>Become a member</div></article><div class=x>{}</div>"
    rows = [
        (
            n,
            f"//site.example/{n}",
            template.format(generate_text(n, 30), generate_text(-n - 1, 9)),
        )
        for n in range(5)
    ]
    assert set(values(extract_main_text(table(spark, rows, PAGE_SCHEMA)), "text")) == {
        f"{generate_text(n, 30)}\nOften said." for n in range(5)
    }


def test_removes_unmarked_dynamic_slots_but_keeps_titles_and_insets(spark):
    rows, expected = [], set()
    for n in range(8):
        title, inset, advert, teaser = (
            generate_text(f"{part} {n}", 4)
            for part in ("title", "inset", "advert", "teaser")
        )
        paragraphs = [
            generate_text(f"{n} {position}", 40) for position in range(2 + n % 4)
        ]
        body = (
            f"<div class=c><p>{'<p>'.join(paragraphs)}<div class=d>{inset}</div></div>"
        )
        page = f"<div class=a>{advert}</div><div class=b><h1>{title}</h1></div>{body}<div>{teaser}</div>"
        rows.append((n, f"//site.example/{n}", page))
        expected.add("\n".join([title, *paragraphs, inset]))
    assert (
        set(values(extract_main_text(table(spark, rows, PAGE_SCHEMA)), "text"))
        == expected
    )


def test_paragraph_divs_are_not_treated_as_dynamic_slots(spark):
    articles = [
        [
            generate_text(f"{n} {position}", 200 if position == 1 else 5)
            for position in range(3 + n)
        ]
        for n in range(6)
    ]
    rows = [
        (n, "//site.example/", "".join(f"<div>{text}</div>" for text in texts))
        for n, texts in enumerate(articles)
    ]
    assert set(
        values(extract_main_text(table(spark, rows, PAGE_SCHEMA)), "text")
    ) == set(map("\n".join, articles))


def test_removes_only_boilerplate_from_small_section_of_large_host(spark):
    section = (
        f"<div class=s>{generate_text('section', 12)}</div><div class=t>{{}}</div>"
    )
    layouts = [
        f"<div class=a>Welcome</div>{section if n < 3 else '<div class=c>{}</div>'}"
        for n in range(2000)
    ]
    rows = [
        (n, f"//site.example/{n}", layout.format(generate_text(n, 20)))
        for n, layout in enumerate(layouts)
    ]
    other_host_row = (2000, "//other.example/", section.format("alone"))
    actual = values(
        extract_main_text(
            table(spark, [*rows, rows[0], other_host_row], PAGE_SCHEMA, "page node")
        ),
        "page_id",
        "text",
    )
    expected = [
        *((n, generate_text(n, 20)) for n in (0, *range(2000))),
        (2000, f"{generate_text('section', 12)}\nalone"),
    ]
    assert len(actual) == len(expected) and not Counter(actual) - Counter(expected)


def test_keeps_rare_nodes_for_host_with_near_duplicate_pages(spark):
    rows = [
        (n, "//site.example/", f"<div class={'abc'[n % 3]}>visit {n}</div>")
        for n in range(6)
    ]
    pages_df = table(spark, rows, PAGE_SCHEMA)
    extracted_df = extract_main_text(
        pages_df, build_style_trees(pages_df, min_share=0.5)
    )
    assert set(values(extracted_df, "text")) == {f"visit {n}" for n in range(6)}


def test_sample_page_texts_match_reference_articles(spark, sample_dir):
    actual = page_texts(spark, sample_dir).toPandas()
    for page in actual.merge(
        pd.read_parquet(f"{sample_dir}/pages.parquet"), how="right"
    ).itertuples():
        assert page.text == "\n".join(extract_reference_article(page.html))
        assert page.n_chars == len(page.text)


def test_entropy_alone_cleans_most_sample_pages_and_keeps_all_article_blocks(
    spark, sample_dir
):
    pages_df = spark.read.parquet(
        str(Path(sample_dir).with_name("sf0.1") / "pages.parquet")
    )
    generic_html = F.regexp_replace(
        "html", "<(/?)(nav|footer|article|div)( [^>]*)?>", "<$1div>"
    )
    unmarked_df = pages_df.withColumns(
        {
            "original": F.col("html"),
            "html": F.regexp_replace(generic_html, "<a [^>]*>", "<a>"),
        }
    )
    rows = values(
        extract_main_text(unmarked_df, trust_markup=False), "original", "text"
    )
    pairs = [
        (extract_reference_article(original), text.split("\n"))
        for original, text in rows
    ]
    assert all(Counter(expected) <= Counter(actual) for expected, actual in pairs)
    assert sum(expected == actual for expected, actual in pairs) > 0.75 * len(pairs)


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(table(spark, [], PAGE_SCHEMA)).collect() == []
