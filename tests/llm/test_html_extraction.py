"""Tests for main text extraction from web pages. All sites and markup are synthetic."""

import html
import re
from collections import Counter, defaultdict
from itertools import product

from hypothesis import given
from hypothesis import strategies as st

from panelsmith.llm import queries
from panelsmith.llm.html_extraction import (
    HOST_WIDE_LAYOUT,
    infer_templates,
    extract_main_text,
)
from panelsmith.llm.page_template import Template
from panelsmith.llm.page_tokens import build_page_outline, page_tokens
from tests.llm.corpus import prose, table
from tests.support import assert_rows, get_executed_plan, collect_sorted_rows

PAGE_SCHEMA = "page_id long, url string, html string"


def extract_texts(spark, pages: list[tuple[str, str]]) -> list[str]:
    pages_df = table(spark, [(i, *page) for i, page in enumerate(pages)], PAGE_SCHEMA)
    return [
        text
        for _, text in sorted(
            collect_sorted_rows(extract_main_text(pages_df), "page_id", "text")
        )
    ]


def extract_without_template(page: str) -> str:
    return Template().main_text(page_tokens(build_page_outline(page)))


def article(seed: int) -> list[str]:
    """Generate a headline and paragraphs. Some articles are very short, and half share a paragraph."""
    paragraphs = [prose(100 * seed + i, 40) for i in range(seed % 4)] or [
        prose(seed, 2)
    ]
    return [
        prose(-seed, 5),
        *paragraphs,
        *["A paragraph that many articles quote."] * (seed % 2),
    ]


def make_unlabelled_page(seed: int, blocks: list[str]) -> str:
    """Build a page with no semantic tags or class names to identify its sections."""
    headline, first, *rest = blocks
    comments = "".join(
        f"<div class=k><div class=u>{prose(seed + i, 1)}</div><p>{prose(7 * seed + i, 30)}</div>"
        for i in range(seed % 5)
    )
    return (
        f"<body><div><a href=/>Home</a> <a href=/{seed}>{prose(seed, 90)}</a></div>"
        f"<div>{prose(0, 150)}</div><div><h1>{headline}</h1><div><p>{first}"
        f"<div class=z><h6>From our partners</h6><p>{prose(seed + 5000, 12)}</p></div>"
        f"{''.join(f'<p>{text}</p>' for text in rest)}<p>Liked this? Tell a friend.</p></div>"
        f"<div>{comments}</div></div><div>Page {seed}, all rights reserved</div></body>"
    )


def test_query_extracts_article_from_every_page(spark, data_root):
    data_dir, expected = str(data_root / "sf0.01"), []
    for page_id, url, page in collect_sorted_rows(
        queries.read_table(spark, data_dir, "pages")
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows(queries.page_main_texts(spark, data_dir), expected)


def test_template_finds_article_without_semantic_markup(spark, as_if_large):
    articles = [article(seed) for seed in range(1, 61)] + [article(3)] * 30
    pages = [
        (f"http://s{i % 3}.test/{i}", make_unlabelled_page(i, blocks))
        for i, blocks in enumerate(articles)
    ]
    expected = ["\n".join(blocks) for blocks in articles]
    assert extract_texts(spark, pages) == expected
    texts_without_template = [extract_without_template(page) for _, page in pages]
    assert not set(texts_without_template) & set(expected)


def test_extracts_generated_pages_without_semantic_tags_or_class_names(
    spark, data_root
):
    pages, expected = [], []
    for _, url, page in collect_sorted_rows(
        queries.read_table(spark, str(data_root / "sf0.1"), "pages")
    ):
        unlabelled_page = re.sub(
            r"<(/?)(?:article|nav|footer|div)\b[^>]*>", r"<\1div>", page
        )
        pages.append((url, unlabelled_page))
        expected.append(extract_without_template(page))
    assert extract_texts(spark, pages) == expected
    assert [extract_without_template(page) for _, page in pages] != expected


def test_equivalence_classes_group_tokens_by_occurrence_vector(spark):
    pages = [make_unlabelled_page(n, article(n)) for n in range(1, 16)]
    tokens = [page_tokens(build_page_outline(page)) for page in pages]
    counts = [Counter(token.key for token in page) for page in tokens]
    box_roles = {token.element.box.role for page in tokens for token in page}
    keys_by_vector = defaultdict(set)
    for key in set().union(*counts):
        keys_by_vector[tuple(count[key] for count in counts)].add(key)
    classes = [
        (sum(map(bool, vector)), keys) for vector, keys in keys_by_vector.items()
    ]
    expected = sorted(
        (n, sorted(keys)) for n, keys in classes if n > 1 and keys & box_roles
    )

    pages_df = table(
        spark, [(0, "http://a.test/", page) for page in pages + pages[:4]], PAGE_SCHEMA
    )
    classes_df = infer_templates(pages_df).where(
        f"layout = {HOST_WIDE_LAYOUT} AND tokens IS NOT NULL"
    )
    assert len(expected) > 1
    assert (
        sorted(
            (n, sorted(keys))
            for n, keys in collect_sorted_rows(classes_df, "support", "tokens")
        )
        == expected
    )


def test_extracts_minority_layouts_regardless_of_page_count(spark):
    majority_format = "<body><div>Shop</div><div>Offers</div><div><p>{}</div></body>"
    recipe_format = (
        "<body><div><h1>{}</h1><h2>Ingredients</h2><p>{}<h2>Method</h2><p>{}</div>"
    )
    swapped_format = (
        "<body><div><p>{}</div><div>Offers</div><div><p>{}</div><div>Bye</div></body>"
    )
    cases = []
    for n_pages in (2, 3, 9, 10):
        host_cases = [
            (majority_format.format(prose(n, 120)), [prose(n, 120)]) for n in range(200)
        ]
        for n in range(1, n_pages + 1):
            title = prose(-n, 4)
            first = prose(n + 300, 20)
            second = prose(n + 400, 50)
            recipe_blocks = [title, "Ingredients", first, "Method", second]
            host_cases += [
                (make_unlabelled_page(5 * n + 1, article(n)), article(n)),
                (recipe_format.format(title, first, second), recipe_blocks),
                (swapped_format.format(second, first), [second]),
            ]
        cases += [(f"http://h{n_pages}.test/", *case) for case in host_cases]
    assert extract_texts(spark, [case[:2] for case in cases]) == [
        "\n".join(case[2]) for case in cases
    ]


def test_extracts_full_article_without_boilerplate(spark):
    """Square brackets mark the expected article text in each page format."""
    page_formats = {
        "sections": "<article><h1>[{t}]</h1><section id=intro><h2>[Intro]</h2><p>[{a}]</section>"
        "<section id=results><p>[{b}]</section><section id=outlook><p>[{c}]</section></article>",
        "bare-sections": "<div>{x}</div><section id=a><p>[{a}]</section><section id=b><p>[{b}]",
        "lead": "<article><h1>[{t}]</h1><div class=lead>[{a}]</div>"
        "<div class=text><p>[{b}]<p>[{c}]",
        "head": "<div class=a><h1>[{t}]</h1><p>[{a}]</div>"
        "<div class=b><p>[{b}]<p>[{c}]</div><p>{x}",
        "parts": "<div><h1>[{t}]</h1><div class=a><p>[{a}]<p>[{b}]</div>"
        "<div class=b><p>[{c}]</div>",
        "blocks": "<article><h1>[{t}]</h1><div class=l>[{a}]</div><div class=p><p>[{b}]</div>"
        "<div class=p><p>[{c}]</div></article>",
        "topic": "<article><h1>[{t}]</h1><p>[{b}]<section id=social-history><p>[{a}]</section>",
        "cookies": "<article><section id=cookies><p>[{a}]</section><section id=cakes><p>[{b}]",
        "heading": "<article><h1>[{t}]</h1><p>[{a}]<h2 class=section-header>[{u}]</h2><p>[{b}]",
        "fixed": "<article><h1>[{t}]</h1><p>[{a}]<h4>[Method]</h4><p>[{b}]<p>Share this</article>",
        "cell": "<article><h1>[{t}]</h1><p>[{b}]<table><tr><th>[Name]<th>[Site]<tr><td>[{u}]"
        "<td><a href=/>[{t}]</a></table></article>",
        "tagged": "<div>{x}</div><article class='post {tag}'><h1>[{t}]</h1><p>[{a}]</article>",
        "inline": "<article><h1>[{t}]</h1><p>[{a}]<span hidden>{u}<span>!</span></span>"
        "<ins class=ad>{x}</ins><p>[{b}]</article>",
        "boxes": "<article><h1>[{t}]</h1><div class=i><h4>[Ingredients]</h4><ul><li>[{u}]</ul>"
        "</div><div class=m><h4>[Method]</h4><p>[{b}]</div></article>",
        "lesser-headline": "<div class=p><h2>[{t}]</h2><div class=b><p>[{a}]<p>[{b}]</div></div>",
        "unboxed": "<body><div>{u}</div><h1>[{t}]</h1><p>[{a}]<p>[{b}]</p><div>Page {n}</div>",
        "lead-and-blocks": "<div><h1>[{t}]</h1><div class=lead><p>[{a}]</div><div class=b>"
        "<div class=p><p>[{b}]</div><div class=p><p>[{c}]</div></div></div>",
        "untitled": "<div class=a><p>[{b}]</div><div><div class=c><p>{y}</div><div class=c><p>{z}",
        "declared": "<article><p>[{a}]<p>[{c}]</article><div class=x><p>{y}<p>{z}</div>",
        "listed": "<div><h1>[{t}]</h1><p>[{b}]</div><div><ol><li>{u}<p>{y}<li>{t}<p>{z}</ol></div>",
        "nested": "<article><h1>[{t}]</h1><p>[{a}]<section><h2>Replies</h2>"
        "<article><p>{y}</article><article><p>{z}</article></section></article>",
        "signed": "<div><h1>[{t}]</h1><p>[{a}]</div><div><div><div>{u}</div><p>{y}<p>{x}</div>"
        "<div><div>{u}</div><p>{z}</div></div>",
        "records": "<div><h1>[{t}]</h1><p>[{a}]</div><div class=x><div class=c><p>{y}</div>"
        "<div class=c><p>{z}</div></div>",
        "flat": "<div class=a><h1>[{t}]</h1><p>[{a}]<p>[{c}]</div><div class=b><p>{y}<p>{z}</div>",
        "inner": "<article><h1>[{t}]</h1><div class=a><p>[{a}]<p>[{c}]</div><div class=b>"
        "<h3>{n} replies</h3><div class=c><p>{y}</div><div class=c><p>{z}</div></div></article>",
    }
    pages, expected = [], []
    for (host, page_format), n in product(page_formats.items(), range(30)):
        word_counts = {
            "t": 4,
            "u": 2,
            "a": 25,
            "b": 60,
            "c": 30,
            "x": 15,
            "y": 200,
            "z": 150,
        }
        texts = {
            name: prose(100 * n + ord(name), n_words)
            for name, n_words in word_counts.items()
        }
        page = page_format.format(n=n, tag="" if n else "tag-cookies", **texts)
        pages.append((f"http://{host}.test/{n}", re.sub(r"[][]", "", page)))
        expected.append((pages[-1][0], "\n".join(re.findall(r"\[(.*?)]", page))))
    assert [
        (url, text) for (url, _), text in zip(pages, extract_texts(spark, pages))
    ] == expected


def test_multi_layout_pages_are_parsed_once_without_shuffling_html(spark, as_if_large):
    rows = [
        (n, f"http://h{n % 5}.test/", f"<div class=a{n % 3}>{prose(n, 9)}")
        for n in range(30)
    ]
    plan = get_executed_plan(extract_main_text(table(spark, rows, PAGE_SCHEMA)))
    assert "SortMergeJoin" in plan and "html#" not in plan


def test_first_container_wins_score_tie():
    assert (
        extract_without_template("<div class=a>one</div><div class=b>two</div>")
        == "one"
    )


def test_infers_template_for_layout_on_two_percent_of_host_pages(spark, as_if_large):
    majority_formats = {
        "named": "<body><div class=top>Shop</div><div class=item><p>{}</div></body>",
        "same-roles": "<body><div>Shop</div><div>Offers</div><div><p>{}</div></body>",
        "copies": "<body><div>Not found</div></body>",
    }
    pages, expected = [], []
    for host, page_format in majority_formats.items():
        for n in range(1, 1001):
            if n <= 20:
                page = make_unlabelled_page(5 * n + 1, article(n))
                text = "\n".join(article(n))
            else:
                text = "Not found" if host == "copies" else prose(n, 120)
                page = page_format.format(text)
            pages.append((f"http://{host}.test/{n}", page))
            expected.append(text)
    assert extract_texts(spark, pages) == expected


def test_infers_separate_templates_for_many_small_layouts(spark):
    page_format = (
        "<div class=a{0}><h6>Read on</h6><p>{1}</div><div class=b{0}><p>{2}</div>"
    )
    texts = [prose(n, 60 if n % 4 else 3) for n in range(120)]
    pages = [
        (f"http://a.test/{n}", page_format.format(n // 4, text, prose(n + 500, 12)))
        for n, text in enumerate(texts)
    ]
    assert extract_texts(spark, pages) == texts


def test_duplicate_articles_with_rare_tag_are_not_treated_as_boilerplate(spark):
    page_format = "<body><div><h1>{}</h1><p>{}</p>{}</div><div>Visit {}</div></body>"
    articles = [[prose(n, 4), prose(n + 100, 80)] for n in range(22)]
    cases = [
        (page_format.format(*blocks, "", n), blocks)
        for n, blocks in enumerate(articles[2:])
    ]
    rare_tag_format = page_format.format(*articles[0], "<div class=q></div>", "{}")
    cases += [(rare_tag_format.format(n), articles[0]) for n in range(12)]
    for blocks in articles[:2]:
        cases += [
            (
                page_format.format(*blocks, "<blockquote>Said twice</blockquote>", 0),
                [*blocks, "Said twice"],
            )
        ]
    cases += cases[-1:] * 100
    actual = extract_texts(spark, [("http://a.test/", page) for page, _ in cases])
    assert actual == ["\n".join(blocks) for _, blocks in cases]


def test_layout_without_article_returns_empty_text(spark):
    texts = [prose(n, 60) if n % 2 else "" for n in range(24)]
    bodies = [text and f"<div><p>{text}</div>" for text in texts]
    pages = [
        f"{body}<aside>{prose(n + 50, 8)}</aside>" for n, body in enumerate(bodies)
    ]
    assert extract_texts(spark, [("http://a.test/", page) for page in pages]) == texts


def test_templates_from_previous_crawl_apply_to_page_with_new_tags(spark):
    previous_crawl = [
        (n, "http://a.test/", make_unlabelled_page(n, article(n))) for n in range(1, 31)
    ]
    page = make_unlabelled_page(44, article(44)).replace(
        "</body>", "<div class=v>New</div></body>"
    )
    templates_df = infer_templates(table(spark, previous_crawl, PAGE_SCHEMA))
    result_df = extract_main_text(
        table(spark, [(0, "http://a.test/", page)], PAGE_SCHEMA), templates_df
    )
    assert collect_sorted_rows(result_df, "text") == [("\n".join(article(44)),)]


def test_extracts_article_from_misleading_layouts(spark):
    layouts = {
        "divs": ("<div>{}</div>", "<div><div>{body}</div></div><div><p>{other}</div>"),
        "cells": ("{}<br>", "<table><tr><td>{other}<td>{body}</table>"),
        "flat": ("{}<br>", "<body><div>{other}</div><div>{body}</div><div>Bye</div>"),
        "columns": (
            "<p>{}",
            "<div class=c1><p>{other}</div><div class='c2 post-{n}'>{body}</div>",
        ),
        "teasers": (
            "<p>{}",
            "<div>{body}</div><article>{other}</article><article>x</article>",
        ),
        "wrapped": ("<p>{}", "<form><nav>{other}</nav><div>{body}</div></form>"),
        "remarks": (
            "<p>{}",
            "<article><div>{body}<div><a>{n}</a></div></div><div>{other}</div>",
        ),
    }
    pages, expected = [], []
    for (host, (block_format, page_format)), n in product(
        layouts.items(), range(1, 13)
    ):
        blocks = article(n)[1:]
        page = page_format.format(
            body="".join(map(block_format.format, blocks)), other=prose(-n, 12), n=n
        )
        pages.append((f"http://{host}.test/{n}", page))
        expected.append("\n".join(blocks))
    assert extract_texts(spark, pages) == expected


def test_heading_in_header_is_headline_only_if_it_varies_across_pages(spark):
    site_header = "<header><h1>The site</h1></header>"
    page_formats = {
        "within": "<div class=post><header><h1>{title}</h1><p>by {n}</header>{body}</div>",
        "above": "<main><div class=entry-header><h1>{title}</h1></div><div>{body}</div></main>",
        "untitled": "<aside><h1>{title}</h1></aside><div>{body}</div>",
    }
    pages, expected = [], []
    for (host, page_format), n in product(page_formats.items(), range(1, 7)):
        title_lines = [prose(-n, 4), prose(n + 50, 3)]
        blocks = [prose(n, 40), prose(n + 20, 40)]
        page = page_format.format(
            title="<br>".join(title_lines), body="<p>" + "<p>".join(blocks), n=n
        )
        pages.append((f"http://{host}.test/{n}", site_header + page))
        expected.append(
            "\n".join(blocks if host == "untitled" else title_lines + blocks)
        )
    assert extract_texts(spark, pages) == expected


def test_excludes_hidden_elements_and_media_fallbacks():
    page = (
        "<article><p title='a hidden cost'>One</p><div class=x hidden>Saved!</div>"
        "<video>No player</video><details><summary>Two</summary>Three</details></article>"
    )
    assert extract_without_template(page) == "One\nTwo\nThree"


def test_extracts_article_duplicated_on_every_page_of_host(spark):
    page_formats = {"a": "<article>{}</article>", "b": "<div>{}</div>"}
    body = f"<h1>Title</h1><p>{prose(1, 50)}</p>"
    pages = [
        (
            f"http://{host}.test/",
            f"<div class=ad>{prose(i, 4)}</div>{page_format.format(body)}",
        )
        for host, page_format in page_formats.items()
        for i in range(12)
    ]
    assert set(extract_texts(spark, pages)) == {f"Title\n{prose(1, 50)}"}


def test_edge_case_rows_and_single_page_hosts(spark):
    page = (
        "<html><head><title>t</title><style>p{}</style></head><body class=has-sidebar>"
        f"<header>Site</header><nav>Menu</nav><div id=cookie-notice>{prose(0, 99)}</div>"
        "<article><header><h1>A &amp; B</h1><p>by someone</p></header><script>'</p>'</script>"
        "<p title='<p>'>One\n\t<b>bo</b>ld&nbsp; &lt;i&gt; &#233;<!-- x --><p style=display:none>x"
        "<p>Two<br>Three<div class='ad slot1'>Buy</div><ul><li>a<li><a href=x>b</a></ul>"
        "<form>Mail <input></form><section id=comments><article>First!</article></section>"
        f"</article><aside>{prose(1, 99)}</aside><footer>End</footer>"
    )
    text = "A & B\nOne bold <i> é\nTwo\nThree\na\nb"
    long_article = [prose(i, 20) for i in range(10_000)]
    rows = [
        *[
            (1, None, page, text),
            (2, "http://a/", page, text),
            (2, "http://a/", page, text),
        ],
        *[
            (None, "x", "bare text", "bare text"),
            (3, "http://b/", None, ""),
            (4, "", "", ""),
        ],
        (5, "http://c/", "<nav><a href=/>Only a menu</a></nav>", ""),
        (
            6,
            "http://d/",
            "<div>" * 3000 + "<p>".join(long_article),
            "\n".join(long_article),
        ),
    ]
    result_df = extract_main_text(table(spark, [row[:3] for row in rows], PAGE_SCHEMA))
    assert_rows(result_df, [(page_id, url, text) for page_id, url, _, text in rows])
    assert extract_main_text(table(spark, [], PAGE_SCHEMA)).isEmpty()


def test_template_ignores_equivalence_classes_out_of_order_or_spanning_slots():
    tokens = page_tokens(
        build_page_outline("<div>a<br>b<br>c<br>d<br>e</div><div>f</div>")
    )
    key_by_text = {token.text: token.key for token in tokens}
    tag_keys = [token.key for token in tokens if not token.text]
    classes = [
        tag_keys,
        [key_by_text["a"], key_by_text["b"]],
        [key_by_text["d"], key_by_text["c"]],
        [key_by_text["e"], key_by_text["f"]],
    ]
    template = Template([{"support": 9, "tokens": keys} for keys in classes])
    assert [tokens[index].text for index in sorted(template.wording(tokens))] == [
        "a",
        "b",
    ]


FRAGMENTS = [
    *"<p> </p> <div> </div> <article> </article> <h1> </h1> <li> <td> <a> <nav> <br> x < &".split(),
    *[
        "<section id=ad>",
        "</section>",
        "<header>",
        "<form>",
        "<i hidden>",
        "</i>",
        "long " * 15,
    ],
]


@given(st.lists(st.sampled_from(FRAGMENTS)).map("".join))
def test_extracts_arbitrary_markup_without_blank_lines(page):
    assert "\n\n" not in extract_without_template(page)
