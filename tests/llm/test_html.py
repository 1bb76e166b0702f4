"""Tests for HTML text extraction. All pages, including malformed ones, are synthetic."""

from __future__ import annotations

import html
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import generate_text, random_strings
from tests.rows import make_df
from tests.support import query_duckdb, data_folder, to_sorted_tuples
from yardlake.llm import queries, tasks
from yardlake.llm.dom import Shape
from yardlake.llm.wrappers import (
    Slot,
    extract_text,
    extract_main_texts,
    simple_tree_matching,
    with_cohorts,
)
from yardlake.storage import scratch

PAGE_SCHEMA = "page_id bigint, url string, html string"


def make_article(seed):
    return [
        f"Title {seed}",
        *(generate_text(40, 10 * seed + n) for n in range(2 + seed % 3)),
    ]


def make_non_semantic_page(seed):
    """Build a page with no semantic tags or classes and more boilerplate than article text."""
    title, *paragraphs = make_article(seed)
    offer = f"<div class=q><p>Offer {seed}</p></div>" * (seed % 2)
    return f"""<title>{title}</title><div class=a><a href=/{seed}>{generate_text(3, seed)}</a></div>{offer}
        <div class=b><h1>{title}</h1><div class=c>By our staff</div><p>{"<p>".join(paragraphs)}
        <p>Thanks for reading.</div><div class=d><p>{generate_text(300, -1)}</p></div>"""


def test_tree_matching_preserves_order_and_prefers_larger_subtree():
    wrapper = Slot("r", [Slot("a"), Slot("b", [Slot("x"), Slot("y")]), Slot("c")])
    large_subtree = Shape("b", (Shape("x", ()), Shape("z", ()), Shape("y", ())))
    matching = simple_tree_matching(
        wrapper, Shape("r", (large_subtree, Shape("a", ()), Shape("c", ())))
    )
    assert matching.size == 5 and {shape.label for shape in matching.children} == {
        "b",
        "c",
    }


def test_infers_template_from_other_pages():
    pages = [make_non_semantic_page(seed) for seed in range(6)]
    assert extract_main_texts(pages) == [
        "\n".join(make_article(seed)) for seed in range(6)
    ]
    assert extract_main_texts(pages[:1]) != ["\n".join(make_article(0))]


def test_prefers_sectioned_article_over_longer_unmarked_comments_and_teasers():
    def make_page(seed):
        title, subheading, *paragraphs = make_article(seed)
        comment_texts = (generate_text(200, 1000 * seed + n) for n in range(seed))
        comments = (
            f"<div class=c7><b>{text[:9]}</b><p>{text}</div>" for text in comment_texts
        )
        return f"""<div class=c1><h1>{title}</h1><div class=c2><h2>{subheading}</h2></div>
            <div class=c2><p>{"<p>".join(paragraphs)}</div><div class=c3>{"".join(comments)}</div></div>
            <div class=c4><article><p>{generate_text(30, 99 + seed)}</article></div>"""

    assert extract_main_texts([make_page(n) for n in range(5)]) == [
        "\n".join(make_article(n)) for n in range(5)
    ]


def test_duplicate_and_near_duplicate_articles_are_not_treated_as_template():
    versions = [[*make_article(2), f"Edit {n // 2}"] for n in range(12)]
    pages = [f"<article><p>{'<p>'.join(blocks)}</article>" for blocks in versions]
    assert extract_main_texts(pages) == ["\n".join(blocks) for blocks in versions]


def test_removes_page_specific_boilerplate():
    page = """<form><header><h1>Site</h1></header><div id=cookieBar>We use cookies</div>
        <main><article><header><h1>Head&shy;line</h1></header><p>One <a href=x>long</a> paragraph of
        the article, with more text than all around it.<div class="ad-slot">Buy</div>
        <form><label>Mail</label> Sign up</form><p hidden>Unseen</p><ul><li>first<li>second</ul>
        <section id=comments><article><p>Nice!</article></section></article><aside>More</aside>
        </main><footer>Imprint</footer></form>"""
    paragraph = "One long paragraph of the article, with more text than all around it."
    assert extract_main_texts([page]) == [f"Head\xadline\n{paragraph}\nfirst\nsecond"]


@pytest.mark.parametrize(
    "layout",
    [
        "<main><header><h1>{title}</h1></header><div class=a>{body}</div></main>",
        "<div><div class=entry-header><h1>{title}</h1></div><div class=b>{body}</div></div>",
        "<h1>{title}</h1><div class='text no-ads has-comments tag-social'>{body}</div>",
        "<table><tr><td><a href=/>{title} too</a><td><h1>{title}</h1>{body}</table>",
    ],
    ids=["main", "entry", "qualifiers", "table"],
)
@pytest.mark.parametrize("n_pages", [1, 6])
def test_extracts_headline_and_body_from_common_layouts(layout, n_pages):
    def make_page(seed):
        title, *paragraphs = make_article(seed)
        content = layout.format(
            title=title, body="".join(f"<p>{text}</p>" for text in paragraphs)
        )
        return f"<header><h1>Site</h1></header>{content}<footer>Page {seed}</footer>"

    seeds = range(n_pages)
    assert extract_main_texts([make_page(n) for n in seeds]) == [
        "\n".join(make_article(n)) for n in seeds
    ]


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p> a \n\t b&amp;amp; &#233;&lt;i&gt; </p>", "a b&amp; é<i>"),
        ("<P>wo<B>r</B>d<br>line<br> <br>block", "word line\nblock"),
        (
            '<script>x = "</p><p>no"</script><!-- <p>no --><p title="a>b">1 < 2<style>p{',
            "1 < 2",
        ),
        ("<p>a <button>no <b>no</b></button><svg/>b</i></div>", "a b"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<p>again" * 20_000, "\n".join(["again"] * 20_000)),
        (f"bare &#{'9' * 5000};", "bare \ufffd"),
    ],
    ids=["references", "breaks", "raw", "silent", "deep", "long", "bare"],
)
def test_converts_markup_to_text_blocks(markup, text):
    assert extract_main_texts([markup]) == [text]


def test_handles_random_malformed_html():
    tags = [
        "div",
        "p",
        "li",
        "td",
        "h1",
        "article",
        "nav",
        "form",
        "svg",
        "script",
        "a href",
    ]
    fragments = [f"<{slash}{tag}>" for tag in tags for slash in ("", "/")]
    fragments += [*"<>\"'=&x ", "<!--", "<b "]
    for seed in range(40):
        assert len(extract_main_texts(random_strings(fragments, 20, 40, seed))) == 20


def test_query_extracts_article_from_each_page(spark):
    folder, expected = data_folder("sf0.1"), []
    for page in query_duckdb(folder, "FROM pages"):
        blocks = re.split(
            "<p>|</h1>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        words = (
            html.unescape(re.sub("<[^>]*>", "", block)).split() for block in blocks
        )
        text = "\n".join(" ".join(block) for block in words if block)
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert to_sorted_tuples(queries.page_texts(spark, folder)) == sorted(expected)


def test_splits_skewed_host_and_preserves_edge_case_rows(spark):
    skewed_rows = [
        (n, f"https://{'Hh'[n % 2]}ot.example:80/{n}", make_non_semantic_page(n))
        for n in range(90)
    ]
    edge_case_rows = [
        (None, None, "<p>alone"),
        (None, None, "<p>alone"),
        (-2, "::", None),
        (-1, "", ""),
    ]
    colliding_columns = dict.fromkeys(["text", "host", "cohort", "a.`b"], F.lit(0))
    pages = make_df(spark, skewed_rows + edge_case_rows, PAGE_SCHEMA).withColumns(
        colliding_columns
    )
    expected = [(None, "alone"), (None, "alone"), (-2, ""), (-1, "")]
    expected += [(n, "\n".join(make_article(n))) for n in range(90)]
    assert (
        to_sorted_tuples(extract_text(pages, cohort_pages=20), "page_id", "text")
        == expected
    )
    assert extract_text(pages.limit(0)).isEmpty()


def test_distributes_duplicate_rows_across_cohorts(spark):
    duplicates_df = spark.range(0, 4000, numPartitions=8).select(
        F.lit("https://hot.example/").alias("url"), F.lit("<p>again").alias("html")
    )
    cohorts_df = with_cohorts(
        duplicates_df.selectExpr("'hot.example' AS host", "url AS address", "html"), 20
    )
    assert (
        max(size for _, size in to_sorted_tuples(cohorts_df.groupBy("cohort").count()))
        <= 1000
    )
    assert to_sorted_tuples(extract_text(duplicates_df).groupBy("text").count()) == [
        ("again", 4000)
    ]


def test_detects_host_template_despite_duplicates_and_small_cohorts(spark):
    versions = [[*make_article(2), f"Edit {n}"] for n in range(30)]
    cases = [("a", make_non_semantic_page(n), make_article(n)) for n in range(6)]
    cases += [("a", make_non_semantic_page(6), make_article(6))] * 4000
    cases += [
        ("b", f"<article><p>{'<p>'.join(blocks)}</article>", blocks)
        for blocks in versions
    ]
    rows = [
        (n, f"https://{host}.example/{n}", page)
        for n, (host, page, _) in enumerate(cases)
    ]
    expected = {n: "\n".join(blocks) for n, (_, _, blocks) in enumerate(cases)}
    for cohort_pages in (48, 1):
        extracted_df = extract_text(
            make_df(spark, rows, PAGE_SCHEMA), cohort_pages=cohort_pages
        )
        assert sorted(to_sorted_tuples(extracted_df, "page_id", "text")) == sorted(
            expected.items()
        )


def test_does_not_write_page_text_to_scratch_storage(spark, monkeypatch, tmp_path):
    tasks.prepare_session(spark)
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    pages = make_df(
        spark,
        [(0, "https://a.example/", "<article><p>telltale</article>")],
        PAGE_SCHEMA,
    )
    assert to_sorted_tuples(extract_text(pages), "text") == [("telltale",)]
    scratch_data = [
        pq.read_table(path).to_pylist() for path in tmp_path.glob("*/*.parquet")
    ]
    assert scratch_data and "telltale" not in str(scratch_data)
