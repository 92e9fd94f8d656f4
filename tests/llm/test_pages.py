"""Main-text extraction on given pages and on made-up ones."""

import os
import random
import re

import pytest

from castellan.llm import page_blocks, page_text

SCHEMA = "page_id long, url string, html string, text long, around string"
NEWS = """<!DOCTYPE html><html><head><title>Not this</title><style>p > a {}</style></head><body>
<!-- <p>hidden</p> --><header class="site-header"><div>Daily</div></header>
<div id="navMenu"><ul><li><a href="/?a=1>2">Home<li><a href="/b">Sport</a></ul></div>
<div class="story-body"><h1>Rain &amp; wind</h1><script>if (a < b) document.write("<p>no</p>")</script>
<p>It rained  <b>all</b>\n day,<br>they say: 3 &lt; 4, and it will go on until the end of the week, at least in the north.
<p>Roofs flew off &#x2014; nobody was hurt, as the town had been warned the evening before by radio.</p>
<form class="newsletter"><label>Subscribe to our letter</label><button>Go</button></form>
<p>More rain is due tomorrow, with strong wind on the coast and a little snow in the hills.</p></div>
<section class="comments"><h3>Comments</h3><p>First!</p><p>I liked the wind, it blew my hat to the neighbour.</p></section>
<div class="cookie-notice">We use cookies.</div><footer>&copy; Daily"""


@pytest.fixture(scope="module")
def model():
    rng = random.Random(1)
    return page_text.train([page_blocks.example_page(rng) for _ in range(800)])


def test_made_up_layouts(model):
    """On layouts that it wasn't trained on, at least 99 of 100 blocks get the right label."""
    rng, labeller, right, total = random.Random(77), page_text.Labeller(model), 0, 0
    for _ in range(400):
        blocks, labels = page_blocks.example_page(rng)
        main = {id(block) for block in labeller.main_blocks(blocks)}
        right += sum((id(block) in main) == label for block, label in zip(blocks, labels))
        total += len(blocks)
    assert right >= 0.99 * total


def test_whole_page(spark, model):
    rows = [(1, "u", NEWS, 1, "x"), (1, "u", NEWS, 1, "x"), (None, None, None, None, None), (3, "v", "", 1, ""),
            (4, "w", "<" * 5000 + '<p class="' * 200, 1, ""), (5, "w", "<div>" * 3000 + "deep", 1, "")]
    pages = spark.createDataFrame(rows, SCHEMA)
    got = page_text.extract_text(pages, model).collect()
    assert len(got) == 6
    story = [r for r in got if r["page_id"] == 1]
    assert len(story) == 2 and story[0] == story[1]
    lines = story[0]["text"].split("\n")
    assert lines[0] == "Rain & wind" and len(lines) == 4
    assert lines[1].startswith("It rained all day, they say: 3 < 4, and it")
    assert lines[2].startswith("Roofs flew off — nobody") and lines[3].startswith("More rain")
    assert story[0]["n_chars"] == len(story[0]["text"])
    assert [r["text"] for r in got if r["page_id"] in (None, 3)] == ["", ""]
    assert page_text.extract_text(pages.limit(0), page_text.learn_from(pages.limit(0), examples=20)).count() == 0


def test_given_pages(spark):
    """Pages that name their article yield all of it and nothing else."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    html = {r["page_id"]: r["html"] for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    got = page_text.page_text_report(spark, folder).collect()
    assert len(got) == len(html)
    for row in got:
        article = re.search("<article>(.*)</article>", html[row["page_id"]], re.DOTALL)[1]
        blocks = page_blocks.leaf_blocks(article)
        assert row["text"] == "\n".join(block.text for block in blocks)


def test_viterbi_finds_the_best_labels():
    rng = random.Random(4)
    block = page_blocks.Block
    for _ in range(50):
        weights = {f"in w{k}": rng.uniform(-3, 3) for k in range(6)}
        model = page_text.Model(weights, page_text.np.array([[rng.uniform(-2, 2) for _ in "ab"] for _ in "ab"]))
        blocks = [block(frozenset({f"in w{rng.randrange(6)}"}), "x", 0) for _ in range(7)]

        def score(labels):
            return (sum(weights[next(iter(b.around))] for b, on in zip(blocks, labels) if on)
                    + sum(model.steps[i, j] for i, j in zip(labels, labels[1:])))

        best = max(([k >> i & 1 for i in range(7)] for k in range(128)), key=score)
        main = {id(b) for b in page_text.Labeller(model).main_blocks(blocks)}
        assert [int(id(b) in main) for b in blocks] == best
