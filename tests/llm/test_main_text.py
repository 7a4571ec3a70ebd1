"""Tests for HTML parsing, exact inference and main text extraction on held-out pages. All pages are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from shredline.llm.main_text import extract_main_text, fit_content_model, starter_labels
from shredline.llm.main_text.blocks import parse_pages
from shredline.llm.main_text.layouts import compose_page
from shredline.llm.main_text.tree_model import STATES, WRAPPER, sum_product
from tests.comparing import assert_rows
from tests.llm.corpus import read_parquet_rows, table

TITLE = "Harbour bridge reopens"
STORY = [
    "The old harbour bridge reopened on Monday after two years of repairs, and the first tram crossed it at dawn.",
    "It was late.",
    "Engineers replaced the bearings and most of the deck. They expect it to last for another sixty years or more.",
]
BOILERPLATE = "This is a long and well-formed sentence that is nevertheless no part of the article, whatever it looks like."
PARTS = {
    "title": f"<h1>{TITLE}</h1>",
    "story": "".join(f"<p>{line}</p>" for line in STORY),
    "first": f"<p>{STORY[0]}<p>{STORY[1]}</p>",
    "last": f"<p>{STORY[2]}</p>",
    "divs": "".join(f"<div>{line}</div>" for line in STORY),
    "broken": "<br><br>".join(STORY),
    "links": "".join(
        f'<li><a href="/{word}">{word}</a>'
        for word in ("Home", "World", "Sport", "Weather")
    ),
    "other": BOILERPLATE,
    "remark": f'<div class="k7"><span>reader42</span><p>{BOILERPLATE} {BOILERPLATE}</p></div>',
}
LAYOUTS = {
    "landmarks": """<header><h1>Daily Paper</h1><p>{other}</p></header><nav><ul>{links}</ul></nav><main><article>{title}
        {story}</article></main><aside><p>{other}</p></aside><footer><p>{other}</p></footer>""",
    "class names": """<div id="top-menu"><ul>{links}</ul></div>
        <div class="cookieBanner">{other}<button>OK</button></div>
        <div class="post">{title}<div class="post-body">{story}</div></div><div class="sidebar"><p>{other}</p></div>""",
    "long comments": """<article>{title}{story}</article>
        <section id="comments"><h2>Comments</h2>{remark}{remark}{remark}{remark}</section>""",
    "unnamed comments": """<div><ul>{links}</ul></div><div class="k1">{title}{story}</div>
        <div class="k2">{remark}{remark}{remark}{remark}</div><div>© Daily Paper</div>""",
    "intrusions": """<article>{title}{first}<div class="ad">{other}</div><aside>{other}</aside>{last}
        <form><p>{other}</p><input></form><div class="comments">{remark}</div></article>""",
    "table": """<table><tr><td><ul>{links}</ul><td>{title}{broken}<td><a href="/buy">{other}</a>
        <tr><td colspan=3>© Daily Paper</table>""",
    "bare divisions": "<div><div><ul>{links}</ul></div><div>{title}{divs}</div><div>© Daily Paper. {other}</div></div>",
    "no container": "<nav><ul>{links}</ul></nav>{title}{story}<footer>{other}</footer>",
    "all in a form": '<form><div class="nav"><ul>{links}</ul></div><div class="content">{title}{story}</div></form>',
    "misleading wrapper": '<div class="with-sidebar"><div>{title}{story}</div><div class="sidebar">{other}</div></div>',
}


def extract_blocks(page):
    return [text for text in parse_pages([page]).text if text]


def pages(spark, rows):
    return table(spark, rows, page_id=pa.int64(), html=pa.string(), text=pa.string())


@pytest.fixture(scope="module")
def model(spark):
    return fit_content_model(starter_labels(pages(spark, [])))


def extract_texts(model, *html_pages):
    forest = parse_pages(html_pages)
    return forest.texts_of(model.content_marginals(forest) > 0.5)


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<P>a<b>b</b> \n c<p>d<br>e", ["ab c", "d", "e"]),
        ("<ul><li>a<li>b<ul><li>c</ul></ul>d", ["a", "b", "c", "d"]),
        (
            "&lt;p&gt; &amp;amp; &#233;&#xE9;&eacute; &nosuch; &amp",
            ["<p> &amp; ééé &nosuch; &"],
        ),
        (
            'a<script>if (1 < 2) "</p>"</script><style>p{}</style><!-- <p>no --><?x?><![if x]>b',
            ["ab"],
        ),
        ('<title>a<b</title><a title="1 > 0" href=/>link</a> 1 < 2', ["link 1 < 2"]),
        (
            '<p hidden>a</p><div style="display: none"><p>b</div><select><option>c</select><svg/>d',
            ["d"],
        ),
        ("</div></p>a<b><p>b</b>c</p><p unfinished", ["a", "bc"]),
        ("a<!-- never closed <p>b", ["a"]),
        ("&#" + "9" * 5000 + ";", ["\ufffd"]),
    ],
    ids=range(9),
)
def test_parses_html_into_visible_text_blocks(page, expected):
    assert extract_blocks(page) == expected


def test_sum_product_matches_brute_force_marginals():
    forest = parse_pages(["<div><p>a</p>b</div><p>c</p>"])
    rng = np.random.default_rng(0)
    nodes = np.arange(len(forest.text))
    scores = rng.normal(size=(len(nodes), 3))
    coupling = rng.normal(size=(2, 3, 3))
    node_types = np.array([int(bool(text)) for text in forest.text])
    joint = np.zeros((len(nodes), 3, 3))
    for states in map(np.array, product(STATES, repeat=len(nodes))):
        parents = np.where(nodes == 0, WRAPPER, states[forest.parent])
        joint[nodes, parents, states] += np.exp(
            scores[nodes, states].sum() + coupling[node_types, parents, states].sum()
        )
    assert sum_product(forest, scores, coupling) == pytest.approx(
        joint / joint[0].sum()
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(model, layout):
    assert extract_texts(model, LAYOUTS[layout].format(**PARTS)) == [
        "\n".join([TITLE, *STORY])
    ]


def test_word_f1_exceeds_threshold_on_held_out_layouts(model):
    html_pages, texts = zip(*map(compose_page, range(10_000, 10_400)))
    word_sets = [
        (set(actual.split()), set(text.split()))
        for actual, text in zip(extract_texts(model, *html_pages), texts)
    ]
    assert (
        np.mean(
            [
                2 * len(actual & expected) / (len(actual) + len(expected))
                for actual, expected in word_sets
            ]
        )
        > 0.96
    )


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir, model):
    def extract_article(page):
        lines = re.split(
            r"</?p>|</h1>|<br>",
            page[page.index("<article>") : page.index("</article>")],
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", line)).split())
                    for line in lines
                ),
            )
        )

    rows = read_parquet_rows(sample_dir, "pages", "page_id", "html")
    result_df = extract_main_text(pages(spark, rows), model).select("page_id", "text")
    assert_rows(result_df, [(page_id, extract_article(page)) for page_id, page in rows])


def test_handles_empty_deeply_nested_and_very_long_pages(spark, model):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav><ul>{PARTS['links']}</ul></nav>", ""),
        (BOILERPLATE, BOILERPLATE),
        ("<div>" * 3000 + PARTS["story"], "\n".join(STORY)),
        (f"<article>{PARTS['story'] * 8000}</article>", "\n".join(STORY * 8000)),
    ]
    result_df = extract_main_text(
        pages(spark, [(None, page, "replaced") for page, _ in cases]), model
    )
    assert_rows(
        result_df.select("size", "text"), [("extra", text) for _, text in cases]
    )
    assert extract_main_text(pages(spark, []), model).isEmpty()
