"""Tests for wrapper induction and text extraction on small sites. All pages, including malformed ones, are synthetic."""

from itertools import combinations
from random import Random

import pytest

from deedbook.llm.dom import parse
from deedbook.llm.html_extraction import extract_main_text, induce_wrappers
from deedbook.llm.tree_matching import TreeMatcher
from tests.llm.corpus import generate_text
from tests.support import create_df, records

NAV_LINKS = "".join(f'<li><a href="/{i}">Section {i}</a>' for i in range(5))
LAYOUTS = {
    "semantic": """<header><h1>The Site</h1></header><nav>{noise}</nav><main><article><header><h1>{title}</h1></header>
        <p>{first}<div class="ad-slot">{noise}</div><p>{second}</p><form><label>{noise}</label></form></article>
        <section id="comments"><article><p>{comment}</p></article></section></main><aside>{noise}</aside>""",
    "unmarked": f"""<div class="x"><ul>{NAV_LINKS}</ul></div><div class="y"><div class="z"><h1>{{title}}</h1>
        <div>{{first}}</div><div>Please share this story</div><div>{{second}}</div></div>
        <div class="w"><div class="v"><p>{{noise}}</p></div><div class="v"><p>{{noise}} too</p></div></div></div>
        <div class="u">{"All rights are reserved. " * 40}</div>""",
    "bare": f"""<div>{NAV_LINKS}</div><div><p>{{noise}}</p></div><div><h1>{{title}}</h1><p>{{first}}<p>{{second}}</div>
        <div>Imprint</div>""",
    "table": f"""<table><tr><td colspan=2>The Site<tr><td><ul>{NAV_LINKS}</ul><td><h2>{{title}}</h2><p>{{first}}
        <p>{{second}}<tr><td>{{noise}}</table>""",
    "wrapped": """<form><div class="page with-sidebar"><div class="post"><h1>{title}</h1><div class="body"><p>{first}
        <p>{second}</div></div><div class="sidebar">{noise}</div></div></form><div id="cookie-notice">{noise}</div>""",
    "sectioned": """<div id="top">{noise}</div><div id="story"><h1>{title}</h1><section><p>{first}</p></section>
        <section><blockquote><p>{second}</p></blockquote></section></div><div class="comment">{comment}</div>""",
}
SPLIT_LAYOUTS = {
    "plain": "<div><h1>{title}</h1><div><p>{first}</div><div><p>{second}</div></div>",
    "named": """<div><div class="x"><p>{noise}</div><h1>{title}</h1><div class="body"><p>{first}</div>
        <div class="ad">{noise}</div><div class="more"><p>{second}</div></div>""",
    "nested": """<div><h1>{title}</h1><div class="body"><div class="in"><p>{first}</div></div>
        <div class="more"><div class="in"><p>{second}</div></div></div>""",
    "loose": '<div><h1>{title}</h1><div class="body"><p>{first}</div>{second}</div>',
    "untitled": '<div class="lead"><p>{title}</div><div class="body"><p>{first}</div><p>{second}',
}
BYLINE_LAYOUTS = {
    "signed": """<div><div class="body"><h1>{title}</h1><p>{first}</div><div class="x"><p>Written by our staff</div>
        <div class="more"><p>{second}</div></div>""",
}
# The CSS class of the article, its body or its headline contains a word that usually indicates boilerplate.
MISLEADING_LAYOUTS = {
    "whole": """<article class="post social"><h2>{title}</h2><p>{first}<p>{second}</article><div>The Site Ltd</div>
        <div class="comments"><p>{noise}</div>""",
    "body": '<div><h1>{title}</h1><div class="article-body ads"><p>{first}<p>{second}</div></div>',
    "headline": """<div class="site-header"><h1>The Site</h1></div><div class="post-header"><h1>{title}</h1></div>
        <div class="text"><p>{first}<p>{second}</div>""",
}
DECLARED_LAYOUTS = {
    "category": '<article class="post category-social"><h2>{title}</h2><p>{first}<p>{second}</article><p>The Site',
    "modifier": '<article><h1>{title}</h1><div class="article-body has-ads"><p>{first}<p>{second}</div></article>',
    "reactions": """<main><h1>{title}</h1><div class="text"><p>{first}<p>{second}</div><div class="reactions">
        <h2>Your views</h2><div class="view"><p>{noise}</div><div class="view"><p>{noise} too</div></div></main>""",
    "letters": """<article><h1>{title}</h1><p>{first}<p>{second}<div class="letter">{noise}</div>
        <div class="letter"><p>{comment}</div></article>""",
    "boxes": '<article><h1>{title}</h1><div class="box"><p>{first}</div><div class="box"><p>{second}</div></article>',
}


def generate_site_pages(spark, pages_per_host, seed=0, layouts=LAYOUTS):
    rng, rows = Random(seed), []
    for host, layout in layouts.items():
        for i in range(pages_per_host):
            word_counts = {
                "title": 5,
                "first": 30,
                "second": 25,
                "noise": 12,
                "comment": 90,
            }
            parts = {
                name: generate_text(rng, num_words)
                for name, num_words in word_counts.items()
            }
            article = "\n".join(parts[name] for name in ("title", "first", "second"))
            rows.append((f"http://{host}.test/{i}", layout.format(**parts), article))
    return create_df(spark, rows, "url string, html string, article string")


def assert_articles(extracted_df):
    for page in records(extracted_df):
        assert page["text"] == page["article"], page["url"]


def test_induces_one_wrapper_per_host(spark, monkeypatch):
    monkeypatch.setattr("deedbook.llm.frames.BROADCAST_BYTES", 0)
    assert_articles(extract_main_text(generate_site_pages(spark, 5)))


def test_wrappers_generalize_to_unseen_pages(spark):
    assert_articles(
        extract_main_text(
            generate_site_pages(spark, 1, seed=1),
            induce_wrappers(generate_site_pages(spark, 5)),
        )
    )


@pytest.mark.parametrize("pages_per_host", [2, 5])
def test_extracts_full_article_split_across_sibling_elements(spark, pages_per_host):
    layouts = SPLIT_LAYOUTS | BYLINE_LAYOUTS
    pages_df = generate_site_pages(spark, pages_per_host, layouts=layouts)
    assert_articles(
        extract_main_text(
            pages_df.union(generate_site_pages(spark, 1, 1, layouts)),
            induce_wrappers(pages_df),
        )
    )


def test_single_page_host_keeps_sections_under_headline(spark):
    assert_articles(
        extract_main_text(
            generate_site_pages(
                spark, 1, layouts=SPLIT_LAYOUTS | {"bare": LAYOUTS["bare"]}
            )
        )
    )


def test_article_duplicated_across_host_is_not_treated_as_boilerplate(spark):
    body = generate_text(Random(0), 80)
    rows = [
        ("http://a.test/", f"<div><p>{body}<p>{i // 2}</div>", f"{body}\n{i // 2}")
        for i in range(20)
    ]
    assert_articles(
        extract_main_text(
            create_df(spark, rows, "url string, html string, article string")
        )
    )


def test_split_article_duplicated_across_host_is_fully_extracted(spark):
    body = generate_text(Random(0), 80)
    continuation = generate_text(Random(1), 40)
    layout = '<div class="body"><p>{}<p>{}</div><div class="more"><p>{}</div>'
    rows = [
        (
            "http://a.test/",
            layout.format(body, i, continuation),
            f"{body}\n{i}\n{continuation}",
        )
        for i in range(5)
    ]
    assert_articles(
        extract_main_text(
            create_df(spark, rows, "url string, html string, article string")
        )
    )


def test_wrapper_is_required_to_override_misleading_css_classes(spark):
    pages_df = generate_site_pages(spark, 3, layouts=MISLEADING_LAYOUTS)
    wrappers_df = induce_wrappers(pages_df)
    assert_articles(extract_main_text(pages_df, wrappers_df))
    assert all(
        page["text"] != page["article"]
        for page in records(extract_main_text(pages_df, wrappers_df.limit(0)))
    )


def test_declared_article_keeps_sections_and_links_but_drops_comments(spark):
    link_texts = [
        [f"source {i} {word}" for i in range(3)] for word in ("north", "south")
    ]
    link_lists = [
        "".join(f'<li><a href="/">{text}</a>' for text in texts) for texts in link_texts
    ]
    rows = [
        (
            "http://links.test/",
            f"<article><p>{texts[0]}<ul>{list_html}</ul></article>",
            "\n".join([texts[0], *texts]),
        )
        for texts, list_html in zip(link_texts, link_lists)
    ]
    pages_df = generate_site_pages(spark, 3, layouts=DECLARED_LAYOUTS)
    assert_articles(
        extract_main_text(pages_df.union(create_df(spark, rows, pages_df.schema)))
    )


def test_removes_boilerplate_notice_for_any_host_size_and_article_length(spark):
    rng = Random(2)
    notice = "This site is kept by volunteers. " * 10
    rows = []
    for num_pages in (2, 3, 50):
        for num_words in ([3, 400] * num_pages)[:num_pages]:
            title = generate_text(rng, 3)
            body = generate_text(rng, num_words)
            html = f"<div><h1>{title}</h1><p>{body}<p>{notice}</div>"
            rows.append((f"http://{num_pages}.test/", html, f"{title}\n{body}"))
    assert_articles(
        extract_main_text(
            create_df(spark, rows, "url string, html string, article string")
        )
    )


def test_extraction_is_independent_of_nesting_depth(spark):
    layouts = {
        f"depth{depth}": "<div>" * depth + LAYOUTS["semantic"] for depth in (10, 5000)
    }
    noisy_layouts = {
        host: f"{layout}<div><p>{{noise}}</div>" for host, layout in layouts.items()
    }
    assert_articles(
        extract_main_text(
            generate_site_pages(spark, 2, layouts=layouts).union(
                generate_site_pages(spark, 1, 1, noisy_layouts)
            )
        )
    )


def test_tree_alignment_matches_brute_force():
    def generate_tree(depth):
        return rng.choice("ab"), [
            generate_tree(depth - 1) for _ in range(rng.randrange(4) if depth else 0)
        ]

    def get_shape_id(node):
        return matcher.number(node[0], map(get_shape_id, node[1]))

    def compute_best_score(left, right):
        alignments = (
            zip(a, b)
            for n in range(4)
            for a in combinations(left[1], n)
            for b in combinations(right[1], n)
        )
        return left[0] == right[0] and 1 + max(
            sum(compute_best_score(*pair) for pair in pairs) for pairs in alignments
        )

    rng, matcher = Random(0), TreeMatcher()
    for _ in range(300):
        left, right = generate_tree(3), generate_tree(3)
        score, alignment = matcher.match(get_shape_id(left), get_shape_id(right))
        assert score == compute_best_score(left, right)
        assert not score or score == 1 + sum(
            compute_best_score(left[1][a], right[1][b]) for a, b in alignment.items()
        )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p>a<b>b</b>\n c<br>d&nbsp;&lt;e&gt; &#x1F600; 1 < 2<P>f",
            ["ab c d <e> 😀 1 < 2", "f"],
        ),
        ("<title>t</title><script>'</p>'</SCRIPT>a<!-- <p>b --><style>c", ["a"]),
        (
            """<p title="a > b" x='>'>c</div></p></p>d<p hidden>e<div style="display: none">f""",
            ["c", "d"],
        ),
        ("<div>" * 5000 + "deep" + "<i a='" * 5000, ["deep"]),
        (f"&#{'9' * 5000}; &#{'0' * 5000}65; &#x{'f' * 5000}", ["\ufffd A \ufffd"]),
    ],
    ids=["text", "hidden parts", "attributes", "depth", "oversized references"],
)
def test_parses_html_into_text_blocks(html, blocks):
    assert [text for _, text in parse(html).blocks()] == blocks


def test_optional_element_does_not_shift_slots():
    body = "<div><h1>a</h1><p>b</p></div><div><ul><li>c</ul></div>"
    exemplar = parse(f"<div><h2>extra</h2></div>{body}")
    page = parse(body)
    matcher = TreeMatcher()
    assert matcher.match(matcher.of(page), matcher.of(exemplar)) == (7, {0: 1, 1: 2})
    for root in (exemplar, page):
        matcher.assign_slots(root, exemplar.shape)
    assert [element.slot for element in page.elements] == [
        element.slot for element in exemplar.elements[1:]
    ]
