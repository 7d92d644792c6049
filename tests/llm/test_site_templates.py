"""Extraction removes recurring subtrees, keeps articles and tolerates malformed HTML. All pages are synthetic."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cashward.llm.html_outline import parse_outline
from cashward.llm.site_templates import (
    TemplateRules,
    extract_main_text,
    parse_page_outlines,
    find_site_templates,
)
from tests.llm.corpora import (
    frame,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)

PAGE_SCHEMA = "page_id long, url string, html string"
BODY = "This paragraph is long enough to be most of the page."


def extract_blocks(html: str) -> list[str]:
    return [block for block in parse_outline(html).blocks if block]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<p> a\n <b>b</b>c&nbsp;&amp;&#233;&lt;p&gt; <p>d<br>e",
            ["a bc &é<p>", "d", "e"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f",
            list("abcdef"),
        ),
        (
            '<title>t</title><style>p{}</style><script>"</p><p>x"</script><!-- <p>y -->a',
            ["a"],
        ),
        (
            "<p>a<i hidden>x</i><svg><text>x</text></svg>b</p><p style='display: none'>x",
            ["ab"],
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>a</h1></header><p>b",
            ["a", "b"],
        ),
        (
            "<div>x</div><main><h1>a</h1><article>b<aside>x</aside><form>x</form>",
            ["a", "b"],
        ),
        (
            "<article>a</article><div id='comments'><article>a longer remark</article></div>",
            ["a"],
        ),
        (
            f"<div class='cookieNotice'>x</div><div class='download'><p>{BODY}</div>",
            [BODY],
        ),
        (
            f"<form><div class='has-sidebar'><h1>a</h1><p>{BODY}</p><nav>x</nav>",
            ["a", BODY],
        ),
        (
            f"<div><a>Home</a> | <a>About</a></div><div><p>{BODY}<p><a>a</a></div>",
            [BODY, "a"],
        ),
        (
            "<article><h2 id='related-work'>a</h2><p>b <a class='social'>c</a>",
            ["a", "b"],
        ),
        ("a < b <![odd[ x ]]> c</div></p><p>d <a href='cut off", ["a < b c", "d"]),
        ("<p hidden>x<p>a<span class='ad'>x<p>b<button><p>x</button>c", ["a", "bc"]),
        (f"<div class='post tag-social-media'><p>{BODY}</div>", [BODY]),
        (
            f"<div class='social'><p>{BODY}</div><div class='share-buttons'>x</div>",
            [BODY],
        ),
        (
            f"<header>x</header><article class='post has-comments'><h2>a</h2><p>{BODY}",
            ["a", BODY],
        ),
        (
            "<article><section id='social-history'>a</section><table class='market-share'>b",
            [*"ab"],
        ),
        (
            "<p>The <span class='share-price'>42 dollars</span> price",
            ["The 42 dollars price"],
        ),
        (
            f"<main><h1>a</h1><p>{BODY}</p><article><h2>x</h2>Read on</article></main>",
            ["a", BODY],
        ),
        (
            f"<div><p>{BODY}</div><article><h2>a</h2>b</article><div>x</div>",
            [BODY, "a", "b"],
        ),
        ("<div role='navigation'>x</div><div id='siteHeader'>x</div><article>a", ["a"]),
        ("<div>" * 5000 + "deep", ["deep"]),
    ],
    ids=lambda value: value[:30] if isinstance(value, str) else "",
)
def test_extracts_text_blocks(html, expected):
    assert extract_blocks(html) == expected


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <li> <td> <h1> </h1> <b> </b> <a> <nav> </nav> <article> </article> <svg> "
            "</svg> <script> <br/> <p/> <! <![ <? </ < > & &# &#x110000; -- x".split()
            + ["<p hidden>", "<b hidden>", f"&#{'9' * 5000};"]
        )
    )
)
def test_parses_arbitrary_malformed_html(parts):
    blocks, subtrees = parse_outline("".join(parts))
    assert all(0 <= subtree.start < subtree.end <= len(blocks) for subtree in subtrees)


def test_subtree_hash_covers_tags_and_text_but_not_attributes():
    def get_digest(html: str) -> int:
        return parse_outline(html).subtrees[-1].digest

    assert get_digest("<ul><li class='on'>a</li></ul>") == get_digest(
        "<ul id='x'>\n<li> a </ul>"
    )
    assert get_digest("<ul><li>a</ul>") not in (
        get_digest("<ol><li>a</ol>"),
        get_digest("<ul><li>b</ul>"),
    )


def test_detects_templates_by_frequency_without_markup_hints(spark_at_scale):
    slogan = "Fine words since always"
    offers = ["Offer one", "Offer two"]
    quote = "Often quoted."

    def make_article(seed: int) -> list[str]:
        return [generate_text(30, seed), *([quote] if seed % 2 else [])]

    def make_page(seed: int) -> str:
        paragraphs = "".join(f"<p>{text}</p>" for text in make_article(seed))
        return (
            f"<div><div>{slogan}</div></div><div>{paragraphs}<p>Tell a friend.</p></div>"
            f"<div>{offers[seed % 2]}</div>"
        )

    rows = [
        (n, f"https://me@Big.example:8{n % 2}/{n}?a=b", make_page(n)) for n in range(40)
    ]
    rows += [(n, "http://copies.example/", make_page(40)) for n in range(40, 60)]
    rows += [(60, "small.example/only", make_page(60))]
    result = extract_main_text(frame(spark_at_scale, rows, PAGE_SCHEMA))
    texts = {row.page_id: row.text.split("\n") for row in result.collect()}

    assert all(texts[n] == make_article(n) for n in range(40))
    for page_id, seed in ((45, 40), (60, 60)):
        assert texts[page_id] == [
            slogan,
            *make_article(seed),
            "Tell a friend.",
            offers[0],
        ]


def test_article_selection_breaks_length_ties_by_document_order():
    subtrees = parse_outline("<div>one</div><div>two</div>").subtrees
    assert [subtree.in_article for subtree in subtrees] == [True, False]


def test_class_keyword_marks_boilerplate_only_if_subtree_recurs(spark):
    def make_page(seed: int) -> str:
        snippet = "Pass it on." if seed < 4 else f"Up {seed} points."
        return f"<article><p>{generate_text(30, seed)}</p><div class='share-news'>{snippet}</div></article>"

    result = extract_main_text(
        frame(spark, [(n, "a.example", make_page(n)) for n in range(9)], PAGE_SCHEMA)
    )
    assert {row.page_id for row in result.collect() if "\n" in row.text} == {
        4,
        5,
        6,
        7,
        8,
    }


def test_templates_match_brute_force_counts_per_host(spark):
    rng = Random(1)
    page_boxes = [
        (f"h{n % 3}", rng.sample(range(12 + 60 * (n % 3)), 3)) for n in range(150)
    ]
    counts = Counter((host, box) for host, boxes in page_boxes for box in boxes)
    recurring = {
        key: page_count for key, page_count in counts.items() if page_count / 50 >= 0.05
    }
    rows, expected = [], {}
    for page_id, (host, boxes) in enumerate(page_boxes):
        boxes_html = "".join(f"<div>Box {box}</div>" for box in boxes)
        rows.append(
            (
                page_id,
                f"http://{host}/",
                f"<div><p>{generate_text(30, page_id)}</div>{boxes_html}",
            )
        )
        retained = (f"Box {box}" for box in boxes if (host, box) not in recurring)
        expected[page_id] = "\n".join([generate_text(30, page_id), *retained])

    pages = frame(spark, rows, PAGE_SCHEMA)
    templates_df = find_site_templates(
        parse_page_outlines(pages), TemplateRules()
    ).select("host", "pages")
    assert sorted(templates_df.collect()) == sorted(
        (host, n) for (host, _), n in recurring.items()
    )
    assert (
        dict(extract_main_text(pages).select("page_id", "text").collect()) == expected
    )


def test_handles_edge_case_rows(spark):
    long_page = "".join(f"<p>{number}</p>" for number in range(30_000))
    cases = [
        ((1, "http://a.example/", None), ""),
        ((2, "http://a.example/", ""), ""),
        ((3, "http://a.example/", "<nav>only a menu</nav>"), ""),
        ((None, None, "<p>no host"), "no host"),
        ((4, "::not a url::", "plain text"), "plain text"),
        *[((5, "http://a.example/", "<p>same"), "same")] * 6,
        ((6, "http://a.example/", long_page), "\n".join(map(str, range(30_000)))),
    ]
    pages = with_conflicting_columns(
        frame(spark, [row for row, _ in cases], PAGE_SCHEMA), "text"
    )
    rows = extract_main_text(pages).collect()
    expected = Counter((page_id, url, text) for (page_id, url, _), text in cases)
    assert Counter((row.page_id, row.url, row.text) for row in rows) == expected
    assert preserves_conflicting_columns(rows)


def test_handles_empty_input(spark):
    assert extract_main_text(frame(spark, [], PAGE_SCHEMA)).collect() == []
