"""Test main-text extraction on synthetic pages, and the minimum cut against a brute-force search."""

from __future__ import annotations

import html
import re
from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st

from tallybook.llm import jobs
from tallybook.llm.html_blocks import read_page
from tallybook.llm.main_text import (
    PRIOR_WEIGHTS,
    extract_main_text,
    fit_block_classifier,
)
from tallybook.llm.min_cut import source_side
from tests.llm.corpus import sort_by_id

PAGE_SCHEMA = "page_id long, html string"
FIRST_PARAGRAPH = "The river rose through the night and by morning it had reached the old mill, where nobody had lived for years."
SECOND_PARAGRAPH = "People from the village came with sacks of sand, and by noon the water had begun to fall back again."
NOISE = "This is a long sentence that has nothing to do with the article, but it reads just like one does."
MENU = "".join(
    f'<li><a href="/{word}">{word}</a>'
    for word in ("Home", "News", "Sport", "About us")
)
BODY = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}<p>Yes<p>{SECOND_PARAGRAPH}</p>"
DISCUSSION = 8 * f'<div class="m"><p><a href="/u">reader</a></p><p>{NOISE}</p></div>'
ARTICLE = f"Flood\n{FIRST_PARAGRAPH}\nYes\n{SECOND_PARAGRAPH}"
FRAGMENTS = "<p> </p> <li> <td> <tr> </div> <div> <a href> </a> <b </ <![ <!-- & &#; x <br>".split()

LAYOUTS = [
    f"<header><h1>Daily</h1><p>{NOISE}</header><nav>{MENU}</nav><article>{BODY}</article><footer>{NOISE}",
    f'<main><article>{BODY}<section id="comments"><article><p>{NOISE * 9}</article></section></article></main>',
    f'<body class="has-sidebar"><div id="content">{BODY}</div><div class="sideBar"><p>{NOISE}</div>',
    f'<div class="cookie-notice">{NOISE}</div><div><ul>{MENU}</ul></div><div>{BODY}</div><div>© Daily</div>',
    f"<table><tr><td><ul>{MENU}</ul><td>{BODY}<tr><td>© Daily <a href=/t>Terms</a></table>",
    f'<article><header><h1>Flood</h1></header><p>{FIRST_PARAGRAPH}<div class="ad-slot">{NOISE}</div><p>Yes<p>{SECOND_PARAGRAPH}</article>',
    f"<article>{BODY}<form><label>{NOISE}</label><button>Send</button></form><aside>{NOISE}</aside></article>",
    f"<form><div><ul>{MENU}</ul></div><article>{BODY}</article></form>",
    f'<script>x="</p>{NOISE}"</script><style>p{{}}</style><!-- {NOISE} -->{BODY}<p hidden>{NOISE}<![odd]>',
    f'<div class="content-with-sidebar"><article class="post tag-social">{BODY}</article><div>{NOISE}</div></div>',
    f"<article>{BODY}<div><ul>{MENU}</ul></div></article>",
    f"<title>Flood</title><div><h1>Flood</h1>{FIRST_PARAGRAPH}<br>Yes<br><br>{SECOND_PARAGRAPH}</div><div><a href=/>Back</a></div>",
    f'<div class="q1">{NOISE}</div><div class="c7ad2">{BODY}</div><div class="z">{DISCUSSION}</div><div>{NOISE}</div>',
    f"<main><div><h1>Flood</h1></div><div>{FIRST_PARAGRAPH}<br>Yes<br>{SECOND_PARAGRAPH}</div><div>{DISCUSSION}</div></main>",
    f"<div><h1>Flood</h1><div>{FIRST_PARAGRAPH}</div><div>Yes</div><div>{SECOND_PARAGRAPH}</div></div><div><h3>More</h3><p>{NOISE}</div>",
    f'<h1>Flood</h1><div class="s"><p>{FIRST_PARAGRAPH}</div><div class="s"><ul><li>Yes</ul><p>{SECOND_PARAGRAPH}</div><div><p>{NOISE}',
    f'<form id="page"><div><ul>{MENU}</ul></div><div>{BODY}</div></form>',
    f'<div class="page sidebar-right"><article>{BODY}</article><div class="sidebar">{NOISE}</div></div>',
    f"<div><h1>Flood</h1><p>{FIRST_PARAGRAPH}<table><tr><td hidden>No<td>Yes</table><blockquote>{SECOND_PARAGRAPH}</blockquote></div>",
]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(-6, 6), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 5)), max_size=14
    ),
)
def test_min_cut_returns_smallest_optimal_labelling(gains, edges):
    def score(nodes):
        return sum(gains[n] for n in nodes) - sum(
            weight for a, b, weight in edges if (a in nodes) != (b in nodes)
        )

    labellings = (
        set(nodes) for size in range(8) for nodes in combinations(range(7), size)
    )
    assert source_side(gains, edges) == max(labellings, key=score)


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_malformed_markup_parses_into_trimmed_non_empty_blocks(fragments):
    assert all(
        block.text == block.text.strip() != ""
        for block in read_page(" ".join(fragments)).blocks
    )


def test_unterminated_markup_is_excluded_from_text():
    for opening in ("<a ", "<!-- >", "</"):
        assert [
            block.text
            for block in read_page(f"<p>{FIRST_PARAGRAPH}{opening * 100_000}").blocks
        ] == [FIRST_PARAGRAPH]


def test_extracts_article_across_layouts(spark, sample_ledger):
    pages = spark.createDataFrame(list(enumerate(LAYOUTS)), PAGE_SCHEMA)
    other_crawl = spark.read.parquet(f"{sample_ledger}/pages.parquet")
    for weights in (
        PRIOR_WEIGHTS,
        fit_block_classifier(pages),
        fit_block_classifier(other_crawl),
    ):
        assert dict(
            extract_main_text(pages, weights).select("page_id", "text").collect()
        ) == dict.fromkeys(range(len(LAYOUTS)), ARTICLE)


def test_ambiguous_block_is_classified_by_adjacent_blocks(spark):
    link = "<p><a href=/report>The full report</a></p>"
    pages = [
        f"<article><p>{FIRST_PARAGRAPH}{link}<p>{SECOND_PARAGRAPH}",
        f"<article><p>{FIRST_PARAGRAPH}<div><ul>{MENU}</ul>{link}</div>",
    ]
    texts = [
        row.text
        for row in sort_by_id(
            extract_main_text(
                spark.createDataFrame(list(enumerate(pages)), PAGE_SCHEMA)
            )
        )
    ]
    assert texts == [
        f"{FIRST_PARAGRAPH}\nThe full report\n{SECOND_PARAGRAPH}",
        FIRST_PARAGRAPH,
    ]


def test_extraction_handles_edge_cases(spark):
    inline_html = "<article><p> A&amp;B\n\t<b>bo</b>ld&nbsp;&#x1F600; &lt;p&gt; 1 < 2. </p></article>"
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{MENU}</nav>"),
        (4, "<article>" + f"<div><p>{FIRST_PARAGRAPH}" * 20_000),
    ]
    rows += [(None, inline_html)] * 2
    pages = spark.createDataFrame(
        [(*row, 1) for row in rows], f"{PAGE_SCHEMA}, text int"
    )
    texts = [
        row.text
        for row in sort_by_id(extract_main_text(pages, fit_block_classifier(pages)))
    ]
    assert texts == [
        "",
        "",
        "",
        "\n".join([FIRST_PARAGRAPH] * 20_000),
        *["A&B bold 😀 <p> 1 < 2."] * 2,
    ]
    assert (
        extract_main_text(
            pages.limit(0), fit_block_classifier(pages.limit(0))
        ).collect()
        == []
    )


def test_extracted_text_matches_article_content_on_sample_pages(spark, large_ledger):
    pages = spark.read.parquet(f"{large_ledger}/pages.parquet")
    for row in (
        jobs.page_texts(spark, large_ledger)
        .join(pages, ["page_id", "url"], "right")
        .collect()
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        )
        expected = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        assert (row.text, row.n_chars) == (expected, len(expected))
