"""Tests for HTML block parsing, the BiLSTM block classifier, and main text extraction on synthetic pages."""

import time
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from spellclock.llm.extraction.blocks import parse_blocks
from spellclock.llm.extraction.extractor import TextExtractor
from spellclock.llm.extraction.lessons import SyntheticPage
from spellclock.llm.extraction.lstm import BiLstm
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpora import with_conflicting_columns

ARTICLE = [
    "The river returns",
    "After three dry years the river has come back to the valley, and with it the herons & the first trout.",
    "What farmers say",
    "Most of them had given up on the lower fields. Now they are buying seed again, though few trust the water yet.",
    "It may not last.",
]
BODY = "<h1>{}</h1><p>{}<h2>{}</h2><p>{}</p>{{}}<p>{}</p>".format(*ARTICLE).replace(
    "&", "&amp;"
)
MENU = '<ul><li><a href="/">Home</a><li><a href="/n">News</a><li><a href="/s">Sport</a></ul>'
USER_COMMENT = "<p>I walked there last week and it was far muddier than this piece lets on, so bring boots.</p>"
PAGES = [
    f"""<!DOCTYPE html><html><head><title>x</title><script>let a = "</p>";</script></head><body class="has-sidebar">
    <div id="cookieNotice"><p>We use cookies to improve your experience on this site.</p></div>
    <header><h1>Valley Post</h1><nav>{MENU}</nav></header>
    <main><article>{BODY.format('<div class="ad">Buy the best waders in town today.</div>')}</article>
    <section id="comments"><h3>Comments</h3><article>{USER_COMMENT}</article></section></main>
    <aside><h3>Popular</h3>{MENU}</aside><form><p>Get our letter.</p><input><button>Go</button></form>
    <footer>&copy; Valley Post</footer>""",
    f"""<div class="top-menu">{MENU}</div><div class="wrap"><div class="post-body">{BODY.format("<style>p{}</style>")}
    </div><div class="comment">{USER_COMMENT}</div><div class="sidebar">{USER_COMMENT}</div></div><div id="foot">Imprint</div>""",
    f"<body><div>{MENU}</div><div>{BODY.format('')}</div><div>Copyright © Valley Post {MENU}</div></body>",
]


@pytest.fixture(scope="module")
def extractor(spark):
    return TextExtractor.fit(make_df(spark, [], "html STRING"))


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<p>a<b>b</b> \n c<br>d<p>e", ["ab c d", "e"]),
        (
            "<P title='a>b'>1 < 2 &lt;i&gt; &#233;&nbsp;&amp;amp;</P>",
            ["1 < 2 <i> é &amp;"],
        ),
        (
            "a<!-- <p>b -->c<script>'<p>d'</SCRIPT >e<div hidden>f</div>g<select><option>h</select>",
            ["ace", "g"],
        ),
        (
            "</div>a</b><ul><li>b<ul><li>c</ul><li>d</ul><a href='cut",
            ["a", "b", "c", "d"],
        ),
        ("&#" + "9" * 5000 + ";<style>never closed", ["\ufffd"]),
    ],
    ids=["inline", "references", "invisible", "broken", "overlong"],
)
def test_parse_blocks_extracts_visible_text(html, texts):
    assert [block.text for block in parse_blocks(html)] == texts


@pytest.mark.parametrize(
    "unit", ["<div>", "<b><p>x", "</i>", "<", '<a b="', "<!--", "<li><b>", "<a ='", "&"]
)
def test_parses_pathological_markup_in_linear_time(unit):
    start = time.process_time()
    parse_blocks(unit * 30_000)
    assert time.process_time() - start < 5


def test_lstm_gradients_match_finite_differences_and_context_is_bidirectional():
    rng = np.random.default_rng(0)
    model = BiLstm(5, rng, embedded=4, hidden=3)
    lengths = np.array([3, 0, 5, 1])
    model.weights = {name: value.astype(float) for name, value in model.weights.items()}
    features = 4 * rng.normal(size=(9, 5))
    labels = rng.random(9) < 0.5

    def compute_loss() -> float:
        return np.mean(
            np.logaddexp(0, model.log_odds(features, lengths) * np.where(labels, -1, 1))
        )

    for name, gradient in model.gradients(features, lengths, labels).items():
        perturbation = 1e-7 * rng.normal(size=gradient.shape)
        baseline = compute_loss()
        model.weights[name] += perturbation
        assert compute_loss() - baseline == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3, abs=1e-14
        )

    baseline = model.log_odds(features, lengths)
    features[5] *= -1
    assert np.flatnonzero(model.log_odds(features, lengths) != baseline).tolist() == [
        3,
        4,
        5,
        6,
        7,
    ]


def test_extracts_only_article_text_regardless_of_markup_style(spark, extractor):
    long_article = [
        f"Paragraph {i} goes on about the river for a while." for i in range(10_000)
    ]
    rows = [(1, page) for page in PAGES] + [
        (None, None),
        (2, ""),
        (3, f"<nav>{MENU}</nav>"),
    ]
    rows.append(
        (4, f"<article><p>{'<p>'.join(long_article)}</article><footer>End</footer>")
    )
    expected = [(1, "\n\n".join(ARTICLE))] * 3 + [
        (None, ""),
        (2, ""),
        (3, ""),
        (4, "\n\n".join(long_article)),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, rows, "page_id BIGINT, html STRING")
    )
    assert_same_rows(
        extractor.extract(pages_df.withColumn("text", pages_df.page_id)).select(
            "page_id", "text"
        ),
        expected,
    )
    assert extractor.extract(pages_df.filter("page_id = 9")).collect() == []


@pytest.mark.parametrize(
    ("style", "least"), [("tags", 0.995), ("names", 0.99), ("bare", 0.92)]
)
def test_block_classification_accuracy_on_unseen_layouts(extractor, style, least):
    pages = [SyntheticPage(Random(seed), style) for seed in range(100_000, 100_200)]
    texts = extractor.main_texts(pa.array([page.html for page in pages])).to_pylist()
    is_correct = [
        (block.text in page.main_texts) == (block.text in text.split("\n\n"))
        for page, text in zip(pages, texts)
        for block in parse_blocks(page.html)
    ]
    assert np.mean(is_correct) >= least
