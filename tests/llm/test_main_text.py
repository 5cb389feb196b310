"""Page reading, the choice of elements, and whole pages whose article is known."""

import time
from itertools import product

import numpy as np
import pytest

from ledgerlens.llm.dom import Node, read_page
from ledgerlens.llm.main_text import decode, examples, extract_main_text
from tests.llm.conftest import prose

SCHEMA = "page_id long, url string, html string, text string"


def page(i: int) -> str:
    paragraphs = "".join(f"<p>{p}" for p in prose(i, 90).split("\n"))
    return (
        f'<html><head><title>T</title><script>var a="</p><article>";</script></head><body><nav><ul><li><a href="/">Home</a><li>'
        f'<a href="/x">{prose(i, 3)}</a></ul></nav><div class="ad">{prose(i + 500, 12)}</div><article><h1>Title &amp; {i}</h1>{paragraphs}'
        f"</article><footer>&copy; {prose(i + 900, 6)}</footer></body></html>"
    )


#: An invented page of another make than those trained on.
OTHER = """<body><header><h1>My site</h1><p>All about things, every day.</p></header><div id="wrap"><div class="menu"><a href=x>Home</a></div>
<div class="entry-content"><h2>A title</h2><p>The first&nbsp;paragraph has   some words &amp; more. Another sentence follows here.</p>
<p>The second one is also long enough to count as text. It goes on.</p><div class="share">Share this!</div></div>
<div id="comments"><p>What a great article. Thanks for it.</p></div></div><aside><p>Read this too. It is good.</p></aside>
<div class="cookie-banner">We use cookies. Accept.</div><form><p>Your name here.</p></form><footer>(c) My site.</footer></body>"""


def test_articles_are_extracted_whole_and_alone(spark):
    rows = [(i, None, page(i), "own") for i in range(120)] + [(200, "u", OTHER, None), (201, None, None, None), (None, "v", "", None), (3, None, page(3), None)]
    found = extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    texts = {r.page_id: r.text for r in found}
    assert all(texts[i] == f"Title & {i} " + " ".join(prose(i, 90).split("\n")) for i in range(120))
    assert texts[200] == (
        "A title The first paragraph has some words & more. Another sentence follows here. "
        "The second one is also long enough to count as text. It goes on."
    )
    assert texts[201] == texts[None] == "" and all(r.n_chars == len(r.text) for r in found)


def test_pages_without_articles_and_empty_table(spark):
    plain = spark.createDataFrame([(1, "u", "just <b>text</b> &lt; here", None), (2, "u", "<nav>menu</nav><p>Some text.", None)], SCHEMA)
    assert {r.page_id: r.text for r in extract_main_text(plain).collect()} == {1: "just text < here", 2: "Some text."}
    assert extract_main_text(plain.limit(0)).count() == 0


def test_head_without_end_tag_hides_no_text():
    head = '<html><head><meta charset="utf-8"><title>T</title><style>p {}</style>\n'
    for rest in ("<body><p>a</p></body></html>", "<p>a</p>", "</head><body><p>a</p></body>"):
        assert [(n.tag, t) for n in read_page(head + rest) for _, t in n.texts] == [("p", "a")]


def test_reader_supplies_end_tags():
    nodes = read_page("<ul><li>a<li>b</ul><p><b>c<br>d<p>e</i></b><div>f<!-- <p>g --></div>h")
    assert [(n.tag, t) for n in nodes for _, t in n.texts] == [("html", "h"), ("li", "a"), ("li", "b"), ("p", "c d"), ("p", "e"), ("div", "f")]


def test_unclosed_quotes_leave_no_markup():
    text = lambda page: [t for _, t in sorted(block for n in read_page(page) for block in n.texts)]
    assert text('<p>one <b title="x>bold</b> and <i>more</i></p><p>two</p>') == ["one bold and more", "two"]
    assert text("<p>a</p><p class='b' title=\"c>d</p>e") == ["a", "d", "e"]
    assert text("<p>a</p><p>b <a href=") == ["a", "b"]


@pytest.mark.parametrize("part", ["<a ", "<a>", "<!", '<b title="x>', '<a "b>" ', "</i><b>", "<p><b></i>", "</script ", "<article>", "<article ", "<td><p></b>"])
def test_broken_pages_take_linear_time(part):
    page = part * (1_000_000 // len(part))  # made up; a quadratic reader would take minutes
    begun = time.monotonic()
    read_page(page)
    examples(page)
    assert time.monotonic() - begun < 30


def test_decoding_finds_the_best_of_all_choices():
    pick = np.random.default_rng(5)
    for _ in range(150):
        n = int(pick.integers(1, 8))
        parents = [-1] + [int(pick.integers(0, i)) for i in range(1, n)]
        nodes = [Node("div", p, 0, (), [(i, "x" * int(pick.integers(0, 30)))]) for i, p in enumerate(parents)]
        odds = pick.normal(0, 1, n).tolist()
        best: dict[tuple, float] = {}
        for states in product(range(3), repeat=n):  # before, in and after the main text
            steps = [s - (states[p] if p >= 0 else 0) for s, p in zip(states, parents)]
            if min(steps) >= 0:
                gains = [o * len(node.texts[0][1]) ** 0.5 for o, node in zip(odds, nodes)]
                total = sum(g if s == 1 else -g for g, s in zip(gains, states)) - 0.5 * sum(steps)
                kept = tuple(s == 1 for s in states)
                best[kept] = max(best.get(kept, total), total)
        assert best[tuple(decode(nodes, odds))] == pytest.approx(max(best.values()))
