"""Tests for main text extraction. All pages defined here are synthetic."""

import html
import re

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from forgeboard.llm import queries
from forgeboard.llm.corpus import read_table
from forgeboard.llm.decision_tree import Split, predict_tree, fit_tree
from forgeboard.llm.html_blocks import extract_blocks
from forgeboard.llm.html_extraction import (
    FEATURES,
    build_block_table,
    example_blocks,
    extract_main_text,
    train_block_classifier,
)
from forgeboard.operators.frames import create_local_df
from tests.llm.support import generate_prose, with_conflicting_columns
from tests.support import collect_sorted, plan_of

TITLE = generate_prose(6, 1)
FIRST = generate_prose(70, 2)
SHORT = "Yes."
LAST = generate_prose(25, 3)
BODY = f"<p>{FIRST}</p><p>{SHORT}</p><p>{LAST}</p>"
MENU = "<ul>" + "".join(f"<li><a href='/{n}'>Item {n}</a>" for n in range(5)) + "</ul>"
NOISE = generate_prose(18, 4)
LONG_NOISE = generate_prose(150, 5)

# None of these layouts appears in the decision tree's training data.
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{MENU}</header><main><article><header><h1>{TITLE}</h1>
        </header>{BODY}<footer>{NOISE}</footer></article><section class="comments"><article>
        <p>{LONG_NOISE}</p></article></section></main><aside><p>{LONG_NOISE}</p></aside>""",
    "named divisions": f"""<div class="topNav">{MENU}</div><div id="cookie-bar">{NOISE}</div>
        <div class="wrap has-sidebar"><div id="content"><h1>{TITLE}</h1>{BODY}</div>
        <div class="sidebar"><p>{NOISE}</p></div></div><div class="site_footer">{NOISE}</div>""",
    "unnamed divisions": f"""<div class="a1">{MENU}</div><div class="a2">{NOISE}</div>
        <div class="a3"><h1>{TITLE}</h1>{BODY}</div><div class="a4"><div><a href="/u">Ann</a>
        <p>{generate_prose(60, 6)}</p></div></div><div class="a5">&copy; {NOISE}</div>""",
    "more comment than story": f"""<a name="top"><div><h1>{TITLE}</h1>{BODY}</div>
        <div>{f"<p>{LONG_NOISE}</p>" * 5}</div><div><article><p>{NOISE}</p></article></div>""",
    "divisions as paragraphs": f"""<div>{MENU}</div><div><div>{TITLE}</div><div>{FIRST}</div>
        <div>{SHORT}</div><div>{LAST}</div></div><div>{MENU}{NOISE}</div>""",
    "table": f"""<table><tr><td>{MENU}<td><h1>{TITLE}</h1>{BODY}<td>{NOISE}<tr><td>{NOISE}
        </table>""",
    "page inside a form": f"""<form><nav>{MENU}</nav><div><h1>{TITLE}</h1>{BODY}</div>
        <select><option>One</select><button>Send</button></form>""",
    "interruptions": f"""<article><h1>{TITLE}</h1><p>{FIRST}<div class="advert">{NOISE}</div>
        <p>{SHORT}<script>x = "<p>no</p>"</script><p hidden>{NOISE}<p>{LAST}<!-- <p>no -->
        <form><label>Mail</label><input></form><div style="display: none">{NOISE}</div>""",
}

STORY = f"<h1>{TITLE}</h1>{BODY}"
COMMENT = f"<p>{LONG_NOISE}</p>"

# Layouts with misleading class names or IDs, or with boilerplate not identified by a class.
MISLEADING_LAYOUTS = {
    "topics as classes": f"""<article class="post tag-social category-legal">{STORY}</article>
        <div id="comments">{COMMENT}</div>""",
    "states as classes": f"""<article class="comments-open ad-free">{STORY}</article>
        <div id="comments">{COMMENT}</div>""",
    "wrapper with a sidebar": f"""<div class="layout-with-sidebar"><div><h2>{TITLE}</h2>{BODY}</div>
        <div class="sidebar">{NOISE}</div></div>""",
    "wrapper named after its sidebar": f"""<div class="page sidebar-left"><article><h2>{TITLE}</h2>
        {BODY}</article><div class="sidebar">{NOISE}</div></div>""",
    "teasers in a sidebar": f"""<div>{STORY}</div><div class="sidebar"><article>{COMMENT}</article>
        </div>""",
    "main role inside a form": f'<form><div role="main"><h2>{TITLE}</h2>{BODY}</div></form>',
    "ids made from headings": f"""<article><h1 id="social-search">{TITLE}</h1><p>{FIRST}</p>
        <h2 id="legal-notice">{SHORT}</h2><p>{LAST}</p></article>""",
    "main header": f"""<div class="main-header"><h1>Site</h1><p>{NOISE}</p></div>
        <div><h2>{TITLE}</h2>{BODY}</div>""",
    "title apart from the post": f"""<div class="post-title"><h1>{TITLE}</h1></div>
        <div class="post-body">{BODY}</div>""",
    "post in the main region": f'<main><div class="post">{STORY}</div><div>{COMMENT}</div></main>',
    "wrapped paragraphs": f"""<div><h1>{TITLE}</h1><div><p>{FIRST}</div><div><p>{SHORT}</div>
        <div><p>{LAST}</div></div><div>{NOISE}</div>""",
    "nested articles": f"<article>{STORY}<section><article>{COMMENT}</article></section></article>",
    "comments by heading": f"<main>{STORY}<div><h3>3 comments</h3>{COMMENT}</div></main>",
    "comments by label": f'<main>{STORY}<section aria-label="Comments">{COMMENT}</section></main>',
    "comments by property": f'<article>{STORY}<div itemprop="comment">{COMMENT}</div></article>',
    "custom elements": f"""<site-header>{NOISE}</site-header><main>{STORY}<comment-list>{COMMENT}
        </comment-list></main>""",
    "inline adverts": f"""<article><h1>{TITLE}</h1><p>{FIRST} <span class="ad">{NOISE}</span></p>
        <pre><span class="comment">{SHORT}</span></pre><ins class="ads">{NOISE}</ins><p>{LAST}""",
}


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_classifier(example_blocks(spark))


@pytest.fixture
def extract(spark, tree):
    def extract_texts(*pages):
        pages_df = create_local_df(
            spark, "page_id long, html string", list(enumerate(pages))
        )
        rows = collect_sorted(
            extract_main_text(pages_df, tree), "page_id", "text", "n_chars"
        )
        assert all(n_chars == len(text) for _, text, n_chars in rows)
        return [text for _, text, _ in rows]

    return extract_texts


def test_extracted_text_matches_sample_articles(spark, sample_dir):
    def parse_article(page):
        blocks = re.split(
            r"</?(?:p|h1)>", re.search(r"<article>(.*)</article>", page, re.S)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<br?>", " ", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = collect_sorted(read_table(spark, sample_dir, "pages"))
    expected = [
        (page_id, url, parse_article(page), len(parse_article(page)))
        for page_id, url, page in pages
    ]
    assert collect_sorted(queries.page_texts(spark, sample_dir)) == expected


@pytest.mark.parametrize(
    "layouts", [LAYOUTS, MISLEADING_LAYOUTS], ids=["plain", "misleading"]
)
def test_removes_boilerplate_from_held_out_layouts(extract, layouts):
    actual = dict(zip(layouts, extract(*layouts.values())))
    assert actual == dict.fromkeys(layouts, "\n\n".join([TITLE, FIRST, SHORT, LAST]))


def test_extracts_full_article_split_across_containers(extract):
    lead = generate_prose(35, 7)
    paragraphs = [SHORT, *(generate_prose(50, seed) for seed in range(10, 50))]
    intro = f"<h1>{TITLE}</h1><p>{lead}</p>"
    blocks = [f"<p>{text}</p>" for text in paragraphs]
    body_start = "".join(blocks[:5])
    body_end = "".join(blocks[5:])
    layouts = {
        "intro": f'<div class="intro">{intro}</div><div class="content">{body_start}{body_end}</div>',
        "wrapped intro": f"<div><div class='a1'>{intro}</div></div><div>{body_start}{body_end}</div>",
        "loose paragraphs": f"<div>{intro}</div>{body_start}{body_end}",
        "article after the lead": f"<div>{intro}</div><article>{body_start}{body_end}</article>",
        "two articles": f"""<article>{intro}{body_start}</article><aside>{COMMENT * 2}</aside>
            <article>{body_end}</article>""",
        "two divisions": f"<div>{intro}{body_start}</div><div>{body_end}</div>",
    }
    teaser = f"<article><h2><a href='/next'>{TITLE}</a></h2><p>{FIRST}</p></article>"
    boilerplate = f'{teaser}<div id="comments">{COMMENT}</div><div>{NOISE}</div>'
    actual = dict(
        zip(
            layouts,
            extract(*(f"{MENU}{page}{boilerplate}" for page in layouts.values())),
        )
    )
    assert actual == dict.fromkeys(layouts, "\n\n".join([TITLE, lead, *paragraphs]))


def test_keeps_short_lead_and_section_with_heading(extract):
    page = f"""<div class="a1"><h1>{TITLE}</h1><p>{LAST}</p></div><div class="a2">{BODY * 3}</div>
        <div class="a3"><h2>{SHORT}</h2><p>{FIRST}</p></div><div class="a4">{NOISE}</div>"""
    assert extract(page) == [
        "\n\n".join([TITLE, LAST, *[FIRST, SHORT, LAST] * 3, SHORT, FIRST])
    ]


def test_decodes_html_entities_and_collapses_whitespace(extract):
    page = "<article><p>\n a&amp;b &lt;i&gt;\t<b>bo</b>ld<br>&#x1F642; <a href=x>go</a> on </p>"
    assert extract(page) == ["a&b <i> bold 🙂 go on"]


def test_handles_missing_and_malformed_html(extract):
    no_content_pages = [
        "</p></div><![x <p>",
        "<script>never closed",
        "<nav>only a menu</nav>",
    ]
    assert extract(None, "", *no_content_pages, "plain words") == [""] * 5 + [
        "plain words"
    ]
    assert extract() == []


def test_long_deeply_nested_pages_are_not_truncated(extract):
    paragraphs = [generate_prose(20, seed) for seed in range(5000)]
    page = (
        "<div>" * 5000 + "<article>" + "".join(f"<p><b>{text}" for text in paragraphs)
    )
    assert extract(page) == ["\n\n".join(paragraphs)]


def test_extraction_preserves_rows_and_columns_without_shuffle(spark, tree):
    pages_df = create_local_df(
        spark, "page_id long, html string", [(None, "<main>Twice</main>")] * 2
    )
    result_df = extract_main_text(
        with_conflicting_columns(pages_df, "text n_chars blocks"), tree
    )
    assert (
        collect_sorted(result_df, "page_id", "text", "blocks")
        == [(None, "Twice", "extra")] * 2
    )
    assert "Exchange" not in plan_of(result_df)
    assert plan_of(result_df).count(") ArrowEvalPython") == 1


def test_block_table_includes_adjacent_block_features(spark):
    page = "<p>one <a href>two</a></p><p>three</p><p><a href>four five six</a></p>"
    blocks_df = build_block_table(
        create_local_df(spark, "page_id long, html string", [(1, page)])
    )
    columns = [
        "previous_words",
        "previous_link_density",
        "next_words",
        "next_link_density",
    ]
    expected = [(0, 0, 0, 1, 0), (1, 2, 0.5, 3, 1), (2, 1, 0, 0, 0)]
    assert collect_sorted(blocks_df, "place", *columns) == expected
    assert [block.text for block in extract_blocks(page)] == [
        "one two",
        "three",
        "four five six",
    ]


def test_tree_has_high_training_accuracy(spark, tree):
    prediction = predict_tree(tree, {name: col(name) for name in FEATURES})
    is_correct = (prediction == col("is_main")).cast("int")
    assert example_blocks(spark).agg(avg(is_correct)).first()[0] > 0.97


def test_tree_splits_on_informative_feature():
    features = {"noise": np.array([1.0, 2, 1, 2]), "signal": np.array([1.0, 2, 6, 7])}
    assert fit_tree(features, np.array([0, 0, 1, 1])) == Split(
        "signal", 4.0, False, True
    )
    assert fit_tree({"signal": np.zeros(0)}, np.zeros(0)) is False
