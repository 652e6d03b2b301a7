import html
import random
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from crawlweave.llm.html_extraction import extract_main_text
from crawlweave.llm.page_trees import parse_page
from crawlweave.llm.queries import page_texts
from crawlweave.llm.tree_matching import assign_slots, induce_wrapper
from tests.llm.samples import make_df, random_text, read_parquet_rows

PAGES_SCHEMA = "page_id long, url string, html string"
# Synthetic site templates. Each takes a headline, article paragraphs and variable non-article text.
LAYOUTS = {
    "nameless": """<div>Example Daily, all the news</div><div><div><h1>{headline}</h1>{story}
        <div>Thank you for reading.</div></div><div><p>{other}</p></div></div><div>Imprint</div>""",
    "tables": """<table><tr><td>Welcome<td><a href=1>{other}</a> <a href=2>more</a>
        <tr><td>{other}<td><h1>{headline}</h1>{story}</table><p>Best viewed in any browser""",
    "split": """<div><h1>Example Blog</h1></div><div class=a><h1>{headline}</h1></div>
        <div class=b>{story}<p>Please subscribe.</p></div><div class=c>{other}</div>""",
    "semantic": """<header><h1>Site</h1></header><nav>{other}</nav><main><article><header>
        <h1>{headline}</h1></header>{story}<div class="adSlot">{other}</div><p>Please subscribe.</p>
        <section id=comments><article>{other}</article></section></article></main>
        <aside>{other}</aside><form><label>{other}</label></form><footer>{other}</footer>""",
    "wrapped": """<form><div class="has-sidebar"><div><h1>{headline}</h1>{story}</div>
        <div class=sidebar>{other}</div></div><div class="cookie-notice">{other}</div></form>""",
}


def test_learns_templates_per_host_and_preserves_duplicate_articles(spark):
    rng, rows, expected = random.Random(1), [], {}
    for host, layout in LAYOUTS.items():
        for article_id in range(12):
            blocks = [
                random_text(rng, 5),
                *(random_text(rng, 30) for _ in range(rng.randint(1, 9))),
            ]
            paragraphs = "".join(f"<p>{block}</p>" for block in blocks[1:])
            for _ in range(100 if article_id == 0 else 1):
                page = layout.format(
                    headline=blocks[0], story=paragraphs, other=random_text(rng, 8)
                )
                expected[len(rows)] = "\n".join(blocks)
                rows.append((len(rows), f"https://{host}.example/{article_id}", page))
    texts_df = extract_main_text(make_df(spark, rows, PAGES_SCHEMA).repartition(5))
    assert {row.page_id: row.text for row in texts_df.collect()} == expected


def test_removes_boilerplate_from_rare_layout_on_large_host(spark):
    rng, rows, expected = random.Random(3), [], {}
    common_layout = "<article><h1>{headline}</h1>{story}</article>"
    for host, rare_layout in LAYOUTS.items():
        for layout in [rare_layout] * 12 + [common_layout] * 2000:
            blocks = [
                random_text(rng, 5),
                *(random_text(rng, 30) for _ in range(rng.randint(1, 4))),
            ]
            paragraphs = "".join(f"<p>{block}</p>" for block in blocks[1:])
            page = layout.format(
                headline=blocks[0], story=paragraphs, other=random_text(rng, 8)
            )
            expected[len(rows)] = "\n".join(blocks)
            rows.append((len(rows), f"https://{host}.example/{len(rows)}", page))
    texts = dict(
        extract_main_text(make_df(spark, rows, PAGES_SCHEMA)).drop("url").collect()
    )
    assert sum(texts[page_id] != text for page_id, text in expected.items()) == 0


def test_extracts_full_article_from_many_plain_divs(spark):
    rng = random.Random(2)
    articles = [[random_text(rng, 20) for _ in range(400)] for _ in range(3)]
    rows = [
        (
            page_id,
            "http://a.example/",
            "".join(f"<div>{block}</div>" for block in ["Home", *article]),
        )
        for page_id, article in enumerate(articles)
    ]
    actual = (
        extract_main_text(make_df(spark, rows, PAGES_SCHEMA))
        .orderBy("page_id")
        .collect()
    )
    assert [row.text.split("\n") for row in actual] == articles


def test_slots_are_stable_when_similar_sibling_is_inserted():
    base_page = parse_page("<div>Top</div><div><h1>One</h1><p>a</div><div>End</div>")
    extended_page = parse_page(
        "<div>Hi</div><div>Top</div><div><h1>Two</h1><p>b<p>c</div><div>End</div>"
    )
    wrapper = induce_wrapper([base_page.root])
    base_slots, extended_slots = (
        {
            text: assign_slots(wrapper, page.root)[element]
            for element, text in page.blocks
        }
        for page in (base_page, extended_page)
    )
    assert [base_slots[text] for text in ("Top", "One", "a", "a", "End")] == list(
        extended_slots.values()
    )[1:]
    assert extended_slots["Hi"] not in base_slots.values()


@pytest.mark.parametrize(
    "page, blocks",
    [
        ("<p> a&amp;b\n&#x263A;&nbsp; <b>bo</b>ld &lt;i&gt;", ["a&b ☺ bold <i>"]),
        (
            "<title>t</title><script>x='</p><p>'</script><style>p{}</style><!-- <p>c -->d",
            ["d"],
        ),
        ("<div>a<p><b>b<br><p>c</p>d</div><ul><li>e<li>f</ul>", list("abcdef")),
        (
            "<p>a<span hidden>x</span>b<div style='display: none'><p>y</div></i></div>c",
            ["ab", "c"],
        ),
        ("<p>a</p><![if old]><![weird]><p>b &", ["a", "b &"]),
        ("<p>1 < 2</p><p>cut<a href='x", ["1 < 2", "cut"]),
        pytest.param(
            f"&#{'0' * 5000}65;&#{'9' * 5000};", ["A\ufffd"], id="endless references"
        ),
        ("<p>a<button><div>Buy</div></button>b</p>", ["ab"]),
        ("<pre><code>x <span class=comment># why</span></code></pre>", ["x # why"]),
    ],
)
def test_parses_markup_into_text_blocks(page, blocks):
    assert [text for _, text in parse_page(page).blocks] == blocks


@given(
    st.lists(
        st.sampled_from(
            [*"< </ <! <![ <? <!-- > /> p td a svg x & &# ' =".split(), " "]
        )
    )
)
def test_assigns_slot_to_every_block_of_malformed_html(fragments):
    page = parse_page("".join(fragments))
    slots = assign_slots(induce_wrapper([page.root]), page.root)
    assert all(element in slots for element, _ in page.blocks)


def test_handles_edge_case_rows(spark):
    lines = [f"line {i}" for i in range(20_000)]
    cases = [
        (None, None, None, ""),
        (1, "http://a.example/", "", ""),
        (2, "no host", "plain text", "plain text"),
        *[(3, "http://b.example/", "<p>twice", "twice")] * 2,
        (4, "http://c.example/", "<div>" * 5000 + "deep", "deep"),
        (
            5,
            "http://c.example/",
            "".join(f"<div>{line}</div>" for line in lines),
            "\n".join(lines),
        ),
    ]
    rows = [(*case[:3], "own", "own") for case in cases]
    pages_df = make_df(spark, rows, f"{PAGES_SCHEMA}, host string, text string")
    assert Counter(extract_main_text(pages_df).collect()) == Counter(
        (*c[:2], c[3]) for c in cases
    )


@pytest.mark.parametrize("depth", [100, 5000])
def test_detects_semantic_markup_at_any_depth(depth):
    unclosed_divs = "<div>" * depth
    boilerplate = "<nav>a</nav><p class=comments>b</p><footer>c</footer>"
    plain_page = parse_page(f"{unclosed_divs}<p>Story</p>{boilerplate}")
    article_page = parse_page(
        f"{unclosed_divs}Teaser<article><p>Story</p></article>{boilerplate}"
    )
    assert [text for page in (plain_page, article_page) for _, text in page.blocks] == [
        "Story",
        "Story",
    ]
    assert article_page.marked and not plain_page.marked


def test_learns_templates_and_regions_at_any_depth(spark):
    rng, rows, expected = random.Random(4), [], {}
    for host, layout in LAYOUTS.items():
        for _ in range(6):
            headline = random_text(rng, 5)
            body = random_text(rng, 60)
            page = layout.format(
                headline=headline, story=f"<p>{body}</p>", other=random_text(rng, 8)
            )
            expected[len(rows)] = f"{headline}\n{body}"
            rows.append((len(rows), f"https://{host}.example/", "<div>" * 100 + page))
    lines = [f"line {i}" for i in range(20_000)]
    expected[len(rows)] = "\n".join(lines)
    rows.append((len(rows), "https://stairs.example/", "<div>".join(lines)))
    assert (
        dict(
            extract_main_text(make_df(spark, rows, PAGES_SCHEMA)).drop("url").collect()
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(make_df(spark, [], PAGES_SCHEMA)).collect() == []


def test_extracts_article_text_from_corpus_pages(spark, corpus_dir):
    def build_expected_row(page):
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (re.sub("<[^>]*>", "", block) for block in article_html.split("<p>"))
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        return page["page_id"], page["url"], text, len(text)

    expected = sorted(map(build_expected_row, read_parquet_rows(corpus_dir, "pages")))
    assert sorted(page_texts(spark, corpus_dir).collect()) == expected
