"""Tests for HTML text extraction. All pages, including comments and broken markup, are synthetic."""

from __future__ import annotations

import html
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from tests.llm.corpus import column, prose
from tests.support import frame, rows
from tillhouse.llm.html_extraction import extract_text, sample_labelled, train_extractor
from tillhouse.llm.html_tree import parse_page
from tillhouse.llm.page_layouts import generate_example_pages
from tillhouse.llm.queries import page_texts, read_table
from tillhouse.llm.tree_model import Forest, FeaturizedForest, TreeCRF

TITLE = "The harbour reopens"
ARTICLE_PARAGRAPHS = [
    f"{prose(1, 45)}.",
    "It rained.",
    f"{prose(2, 70)}.",
    f"{prose(3, 30)}.",
]
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in ARTICLE_PARAGRAPHS)
LINKS = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "World", "Sport", "Shop")
)
ASIDE = f"<p>{prose(4, 40)}.</p>"
REPLIES = [f"<p>{prose(seed, 50)}.</p>" for seed in range(10, 210)]

LAYOUTS = {
    "landmarks": f"""<header><h1>Gazette</h1><nav><ul>{LINKS}</ul></nav></header><main><article>
        <header><h1>{TITLE}</h1></header>{BODY}<aside>{ASIDE}</aside><footer>Filed under
        <a href=/n>News</a></footer></article></main><footer>{ASIDE}</footer>""",
    "named_divs": f"""<div id=cookieBar>{ASIDE}<button>Accept</button></div><div class=top-menu>
        <ul>{LINKS}</ul></div><div class="wrap has-sidebar"><div class=post-body><h1>{TITLE}</h1>
        {BODY}</div><div class=sidebar>{ASIDE * 3}</div></div>
        <div class=site-footer>{ASIDE}</div>""",
    "unnamed_divs": f"""<div class=k1><ul>{LINKS}</ul></div><div class=k2>Half price, today only!
        </div><div class=k3><h1>{TITLE}</h1>{BODY}</div><div class=k4>{ASIDE}<ul>{LINKS}</ul></div>
        <div class=k5>&copy; Gazette. {prose(5, 12)}.</div>""",
    "table": f"""<table><tr><td><ul>{LINKS}</ul><td><h1>{TITLE}</h1>{BODY}<td>{ASIDE}
        <tr><td colspan=3>All rights reserved.</table>""",
    "long_thread": f"""<article><h1>{TITLE}</h1>{BODY}</article><section id=comments>
        {"".join(f"<article>{reply}</article>" for reply in REPLIES)}</section>""",
    "thread_inside": f"""<nav>{LINKS}</nav><article><h1>{TITLE}</h1>{BODY}<div class=comments>
        {"".join(REPLIES)}</div></article>""",
    "titled_thread": f"""<div><h1>{TITLE}</h1>{BODY}</div><div><h3>12 Comments</h3>
        {"".join(REPLIES[:12])}</div>""",
    "insets": f"""<article><h1>{TITLE}</h1><div class=share><a href=/s>Share</a></div><p>{ARTICLE_PARAGRAPHS[0]}
        <div class=ad-slot>{ASIDE}</div><p>{ARTICLE_PARAGRAPHS[1]}<p>{ARTICLE_PARAGRAPHS[2]}<form><p>Get our weekly letter.
        <input><button>Go</button></form><p>{ARTICLE_PARAGRAPHS[3]}</article>""",
    "page_wide_form": f"""<form id=page><div><ul>{LINKS}</ul></div><div id=story><h1>{TITLE}</h1>
        {BODY}</div><div id=footer>{ASIDE}</div></form>""",
    "loose_text": f"""<div><ul>{LINKS}</ul></div><div class=entry><h1>{TITLE}</h1>
        {"<br><br>".join(ARTICLE_PARAGRAPHS)}</div><div class=footer>{ASIDE}</div>""",
    "bare_body": f"<ul>{LINKS}</ul><h1>{TITLE}</h1>{BODY}<footer>{ASIDE}</footer>",
}


@pytest.fixture(scope="module")
def model() -> TreeCRF:
    return train_extractor(generate_example_pages(500))


def run_extraction(spark, model: TreeCRF, html_pages: list) -> list[str]:
    pages_df = frame(spark, list(enumerate(html_pages)), "page_id long, html string")
    return column(extract_text(pages_df, model), "text", "page_id")


def test_message_passing_marginals_match_brute_force():
    rng = np.random.default_rng(1)
    parents = np.array([-1, 0, 1, 1, 0, -1, 5])
    forest = Forest(parents, np.array([0, 1, 2, 2, 1, 0, 1]))
    featurized = FeaturizedForest(
        forest, np.eye(7, dtype=np.float32), rng.integers(2, size=7)
    )
    crf = TreeCRF(rng.normal(size=(7, 3)), rng.normal(size=(2, 3, 3)))
    nodes = np.arange(7)
    children = np.flatnonzero(parents >= 0)
    expected = np.zeros((7, 3))
    for states in map(np.array, product(range(3), repeat=7)):
        edges = (
            featurized.edge_kinds[children],
            states[parents[children]],
            states[children],
        )
        score = crf.node_weights[nodes, states].sum() + crf.edge_weights[edges].sum()
        expected[nodes, states] += np.exp(score)
    assert np.allclose(
        crf.marginals(featurized)[0], expected / expected[0].sum(), atol=1e-6
    )


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a<b>b</b> \n c<br>d<p>e", ["ab c d", "e"]),
        (
            "&lt;p&gt; &amp;amp; &#233;&#xE9;&eacute;&nbsp;x &odd;",
            ["<p> &amp; ééé x &odd;"],
        ),
        ("<script>a = '</p><p>b'</script><STYLE>p {}</STYLE ><title>t</title>c", ["c"]),
        (
            "<!DOCTYPE html><!-- <p>a --><?xml b?><p title='>' x=\"<p>\">1 < 2",
            ["1 < 2"],
        ),
        (
            "<p hidden>a</p><p>b<span style='display: none'><span>c</span>d</span>e",
            ["be"],
        ),
        ("<ul><li>a<li>b<ul><li>c</ul>d</ul></div></b>e", ["a", "b", "c", "d", "e"]),
        (
            "<p>a<svg/>b<select><option>c</select><template><div>d</div></template>e",
            ["abe"],
        ),
        ("a<br> <br>b<hr>c<p>cut off <a href='", ["a", "b", "c", "cut off"]),
        (f"&#{'9' * 5000};&#{'0' * 5000}65;", ["\ufffdA"]),
    ],
    ids=lambda value: value[:20] if isinstance(value, str) else "",
)
def test_parses_malformed_html_into_text_blocks(page, blocks):
    assert [node.text for node in parse_page(page) if node.text] == blocks


def test_extracts_article_from_handwritten_layouts(spark, model):
    extracted = dict(zip(LAYOUTS, run_extraction(spark, model, list(LAYOUTS.values()))))
    assert [
        name
        for name, text in extracted.items()
        if text != "\n\n".join([TITLE, *ARTICLE_PARAGRAPHS])
    ] == []


def test_extraction_precision_and_recall_on_unseen_layouts(spark, model):
    html_pages, expected_texts = zip(*generate_example_pages(300, seed=99))
    actual_counts = [
        Counter(text.split()) for text in run_extraction(spark, model, html_pages)
    ]
    expected_counts = [Counter(text.split()) for text in expected_texts]
    true_positives = sum(
        (actual & expected).total()
        for actual, expected in zip(actual_counts, expected_counts)
    )
    assert true_positives >= 0.96 * sum(counts.total() for counts in actual_counts)
    assert true_positives >= 0.98 * sum(counts.total() for counts in expected_counts)


def test_training_labels_determine_extracted_content(spark):
    def make_labelled_page(seed: int) -> tuple[str, str]:
        aside_text = prose(seed, 8)
        return (
            f"<article><p>{prose(-seed, 60)}</article><aside><p>{aside_text}</aside>",
            aside_text,
        )

    labelled_df = frame(
        spark,
        [make_labelled_page(seed) for seed in range(1, 90)],
        "html string, text string",
    )
    sample = sample_labelled(labelled_df, sample_size=30)
    assert len(sample) == 30
    unseen_page, aside_text = make_labelled_page(1000)
    assert run_extraction(spark, train_extractor(sample), [unseen_page]) == [aside_text]


def test_handles_empty_deeply_nested_and_long_pages_without_truncation(spark, model):
    paragraphs = [f"{prose(seed, 12)}." for seed in range(15_000)]
    html_pages = [
        None,
        "",
        "<html><script>a</script>",
        f"<nav><ul>{LINKS}</ul></nav>",
        "<a " * 100_000,
    ]
    html_pages += [
        ARTICLE_PARAGRAPHS[0],
        "<div>" * 5000 + BODY,
        "<article><p>" + "<p>".join(paragraphs),
    ]
    expected = [""] * 5 + [
        ARTICLE_PARAGRAPHS[0],
        "\n\n".join(ARTICLE_PARAGRAPHS),
        "\n\n".join(paragraphs),
    ]
    assert [
        a == b for a, b in zip(run_extraction(spark, model, html_pages), expected)
    ] == [True] * 8


def test_extracts_articles_from_generated_pages(spark, tables):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        texts = [
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        ]
        return "\n\n".join(filter(None, texts))

    pages = rows(read_table(spark, tables, "pages"))
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert rows(page_texts(spark, tables)) == expected
