"""Main text of pages: exact marginals, unseen layouts and awkward markup."""

import itertools
import math
import random
import re
from collections import Counter

import pytest

from meteolake.llm import main_text
from meteolake.llm.page_examples import example_page, example_pages


@pytest.fixture(scope="module")
def model():
    return main_text.ContentModel(example_pages())


# Small made-up pages.
PAGES = {
    "<article><h1>T</h1><p>One two three four.</p><p>More text here.</p><div class=ad>Buy</div></article>": "T One two three four. More text here.",
    "<main><p>First paragraph of text.</p><p>Second one.</p><ul><li><a href=x>L1</a></li><li><a href=y>L2</a></li></ul></main>":
        "First paragraph of text. Second one.",
    "<html><body><h1>Head</h1><p>Plain para one is here.</p><p>Plain two.</p></body></html>": "Head Plain para one is here. Plain two.",
    "<article><p>Text of article is here.</p><div class=comments><p>I liked it a lot.</p></div><form><p>Subscribe now to us.</p></form></article>":
        "Text of article is here.",
    "<article><p>Text of article is here.</p><section class=comments><article><p>I liked it a lot.</p></article></section></article>":
        "Text of article is here.",
    "<nav><a>Menu</a></nav><article><h1>A &amp; B</h1><p>One<b>two</b>\n three<p>four</article><footer>end</footer>": "A & B Onetwo three four",
    "": "",
}


@pytest.mark.parametrize("source", PAGES)
def test_articles_stay_and_the_rest_goes(model, source):
    assert model.main_text(source) == PAGES[source]


def test_marginals_equal_sums_over_all_states(model):
    page = main_text.Page("<div><nav><ul>a</ul></nav><article><p>Some text.</p><aside>b</aside></article></div>")
    own, n = model.evidence_of(page), len(page.tags)
    totals = [[0.0] * 3 for _ in range(n)]
    for states in itertools.product(range(3), repeat=n):
        weight = math.prod(own[i][s] for i, s in enumerate(states)) * math.prod(model.spread[states[page.parents[i]]][states[i]] for i in range(1, n))
        for i, s in enumerate(states):
            totals[i][s] += weight
    for found, sums in zip(model.marginals(page), totals):
        assert found == pytest.approx([s / sum(sums) for s in sums], rel=1e-6, abs=1e-9)


def test_pages_kept_out_of_training(model):
    rng, found, wanted = random.Random(99), Counter(), Counter()
    for i in range(200):
        source = example_page(rng)
        page = main_text.Page(source)
        states = main_text.states_of(page)
        wanted.update((i, w) for node, _, text in page.texts if states[node] == main_text.MAIN for w in text.split())
        found.update((i, w) for w in model.main_text(re.sub(r" data-label=\w+", "", source)).split())
    both = (found & wanted).total()
    assert both > 0.9 * found.total() and both > 0.95 * wanted.total()


def test_deep_and_broken_markup(model):
    assert model.main_text("<div>" * 30_000 + "<p>x") is not None
    assert model.main_text("<article><p>Text that is cut off <a href='x") == "Text that is cut off"
