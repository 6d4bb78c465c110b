"""Tests for main text extraction. All pages and reader comments are synthetic."""

import html
import re
from itertools import pairwise, product

import numpy as np
import pytest

from plumbline.llm import jobs
from plumbline.llm.crf import LinearChainCRF, compute_marginals
from plumbline.llm.html_blocks import Block, page_blocks
from plumbline.llm.main_text import extract_main_text, label_by_markup, train_extractor
from plumbline.llm.tables import read_corpus_table
from tests.llm.corpus import with_conflicting_columns
from tests.support import (
    assert_rows,
    get_generated_source_dir,
    read_source_records,
    table,
)

TITLE = "Otters return to the river"
FIRST_PARAGRAPH = "For the first time in forty years, otters have been seen below the old mill, wardens say."
SECOND_PARAGRAPH = "Cleaner water has brought back the eels that they feed on, and the banks are quiet again."
COMMENT = "What wonderful news, I walked there last week and I am sure that I saw one of them too."
ARTICLE = f"<h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
LINKS = '<a href="/">Home</a> | <a href="/n">News</a> | <a href="/s">Sport</a>'
# Layouts that the model has not been trained on.
LAYOUTS = [
    f"<header><h1>Daily Bugle</h1></header><main>{ARTICLE}</main><aside><p>{COMMENT}</p></aside>",
    f'<article>{ARTICLE}<section class="comments"><article><p>{COMMENT}</p></article></section>',
    f"<article><header><h1>{TITLE}</h1></header><p>{FIRST_PARAGRAPH}"
    f"<div class=adSlot>{COMMENT}</div><p>{SECOND_PARAGRAPH}",
    f'<body class="has-sidebar"><div id="content">{ARTICLE}</div><div id="sidebar">{COMMENT}</div>',
    f"<div>{LINKS}</div><div>{ARTICLE}</div><div>© 2024 Daily Bugle. All rights reserved.</div>",
    f"<table><tr><td>{LINKS}<td>{ARTICLE}<h2>Comments</h2><p>{COMMENT}</table>",
    f'<form><div role="dialog">We value your privacy.</div><article>{ARTICLE}</article></form>',
    f"<main>{ARTICLE}<form><p>{COMMENT}</p><button>Send</button></form></main><p>{LINKS}</p>",
    ARTICLE,
]


def pages(spark, rows):
    return table(spark, "page_id bigint, html string", rows).repartition(3)


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(
        label_by_markup(
            read_corpus_table(spark, get_generated_source_dir("sf0.001"), "pages")
        )
    )


@pytest.mark.parametrize(
    "page, texts",
    [
        ("<p>a <b>b</b>c<br>d\n\t e&nbsp;f</p> <p> </p>g", ["a bc d e f", "g"]),
        (
            "&lt;b&gt; &amp;amp; &#233;&#xE9; &bogus; 1 < 2",
            ["<b> &amp; éé &bogus; 1 < 2"],
        ),
        (
            '<script>"</p><p>x"</script>a<STYLE>p{}</Style>b<!-- <p>c -->d<title>t</title>',
            ["abd"],
        ),
        (
            '<a title="x > y" href=z>a</a><p hidden>b<p style="display: none">c<p>d',
            ["a", "d"],
        ),
        (
            "</div><ul><li>a<li>b</ul><select><option>c</select><svg/>d<!-- open",
            ["a", "b", "d"],
        ),
        (f"a&#{'9' * 5000};b&#{'0' * 5000}65;<p class='open", ["a�bA"]),
    ],
    ids=[
        "white space",
        "references",
        "unread text",
        "attributes",
        "stray tags",
        "long numbers",
    ],
)
def test_splits_pages_into_normalized_text_blocks(page, texts):
    assert [block.text for block in page_blocks(page)] == texts


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_and_forward_backward_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(size=6)
    transitions = rng.normal(size=(2, 2, 2))
    kinds = rng.integers(2, size=6)
    labellings = np.array(list(product((0, 1), repeat=6)))
    path_scores = labellings @ scores + [
        sum(
            transitions[kind][pair]
            for kind, pair in zip(kinds[1:], pairwise(labels), strict=True)
        )
        for labels in labellings
    ]
    blocks = [Block("", [str(i)], bool(kind)) for i, kind in enumerate(kinds)]
    model = LinearChainCRF(
        {str(i): score for i, score in enumerate(scores.tolist())}, transitions.tolist()
    )
    assert model.viterbi(blocks) == labellings[path_scores.argmax()].tolist()

    path_probs = np.exp(path_scores) / np.exp(path_scores).sum()
    marginals, pair_marginals = compute_marginals(
        scores[:, None], transitions[kinds][:, None]
    )
    assert np.allclose(marginals[:, 0], path_probs @ labellings)
    assert np.allclose(
        pair_marginals[:, 0, 1, 0],
        path_probs @ (labellings[:, :-1] > labellings[:, 1:]),
    )


def test_extracts_articles_from_unseen_layouts_with_or_without_labelled_pages(
    spark, model
):
    for extractor in (model, train_extractor(label_by_markup(pages(spark, [])))):
        result_df = extract_main_text(
            pages(spark, enumerate(LAYOUTS)), extractor
        ).select("html", "text")
        assert_rows(
            result_df,
            [
                (page, f"{TITLE}\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}")
                for page in LAYOUTS
            ],
        )


def test_learns_main_text_from_hand_labelled_pages(spark):
    page = f"<article><p>{FIRST_PARAGRAPH}</p><blockquote>{COMMENT}</blockquote><p>{SECOND_PARAGRAPH}</p></article>"
    for lines in ([FIRST_PARAGRAPH, SECOND_PARAGRAPH], [COMMENT]):
        rows = [(page, "\n".join(lines))] * 20 + [(None, "x"), (page, None)]
        labelled_df = table(spark, "html string, main_text string", rows)
        result_df = extract_main_text(
            pages(spark, [(1, page)]), train_extractor(labelled_df, layout_pages=0)
        )
        assert result_df.first().text.split("\n") == lines


def test_handles_empty_long_and_deeply_nested_pages_without_truncation(spark, model):
    lines = [f"{FIRST_PARAGRAPH} {number}" for number in range(30_000)]
    cases = [
        *[(None, ""), ("", ""), (f"<nav>{LINKS}</nav><footer>Imprint</footer>", "")],
        (f"<article><p>{'<p>'.join(lines)}", "\n".join(lines)),
        (
            f"<article>{'<div><b>' * 20_000}{FIRST_PARAGRAPH}{'</i>' * 20_000}",
            FIRST_PARAGRAPH,
        ),
    ]
    pages_df = with_conflicting_columns(
        pages(spark, [(None, page) for page, _ in cases] * 2), "text"
    )
    assert_rows(extract_main_text(pages_df, model).select("html", "text"), cases * 2)
    assert extract_main_text(pages_df.limit(0), model).count() == 0


def test_job_extracts_exact_article_text_from_unseen_pages(spark):
    source = get_generated_source_dir("sf0.1")
    expected = []
    for page in read_source_records(source, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(jobs.extract_articles(spark, source), expected)
