"""The main text of web pages: boosted trees over page elements, decoded as a whole.

Every block element gets a chance of being main text from gradient-boosted
trees over its features. Elements are then not judged one by one: going down
the page's tree, a path may enter the main text once and leave it once, and the
best such choice for the whole page is taken.
"""

from __future__ import annotations

import re
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.arrow import map_batches
from ledgerlens.llm.dom import Node, read_page
from ledgerlens.session import checkpoint_root

#: Words in tags, classes, ids and roles that speak for and against main text.
CONTENT_NAMES = frozenset("article articlebody body content entry main maincontent post story text".split())
OTHER_NAMES = frozenset(
    "ad ads advert advertisement alert aside banner breadcrumb breadcrumbs byline button comment comments complementary "
    "consent contentinfo cookie cookies dialog disqus foot footer form gdpr header login masthead menu meta modal nav navbar "
    "navigation newsletter notice notification pagination pager popup promo promotion recommended related replies reply "
    "respond search share sharing sidebar signup social sponsor sponsored subscribe tags toolbar widget".split()
)
FEATURES = (
    "depth", "chars", "chars_below", "page_share", "parent_share", "link_share", "chars_per_tag", "siblings", "like_siblings",
    "heading", "paragraph", "list", "content_name", "other_name", "content_above", "other_above", "nearest_name", "sentences",
)
CONTENT_TAGS = frozenset(["article", "main"])
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Trees are applied to this many pages together.
PAGES_AT_ONCE = 200
_OTHER_TAGS = frozenset("aside footer form header menu nav dialog".split())


def extract_main_text(
    pages: DataFrame, max_pages: int = 1_500, id_column: str = "page_id", url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Extract the main text of every page.

    Returns page_id, url, text and n_chars, one row per row of ``pages``. Text
    is that of menus, headers, footers, sidebars, notices, adverts, forms and
    comments taken away; blocks are in page order, joined by one space. A null,
    empty or textless page gives an empty text. The trees are trained on at
    most ``max_pages`` of the pages (see ``examples``); without any page that
    marks its article, a fixed rule on element names stands in for them.
    """
    checkpoint_root(pages.sparkSession)
    rows = pages.select(F.col(id_column).cast("long").alias("page_id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"))
    trees = train(rows, max_pages)

    def extract(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = []
        for begin in range(0, batch.num_rows, PAGES_AT_ONCE):
            texts += main_texts(batch["html"][begin : begin + PAGES_AT_ONCE].to_pylist(), trees)
        return pa.RecordBatch.from_arrays(
            [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())],
            names=["page_id", "url", "text", "n_chars"],
        )

    return map_batches(rows, extract, "page_id long, url string, text string, n_chars long")


def train(rows: DataFrame, max_pages: int) -> list[np.ndarray]:
    """Fit the trees on elements of a bounded sample of pages."""
    marked = rows.where("page_id IS NOT NULL AND html RLIKE '(?i)<(article|main)[ >]'").select(F.col("page_id").alias("chosen"))
    chosen = F.broadcast(marked.orderBy(F.xxhash64("chosen"), "chosen").limit(max_pages))
    sample = rows.join(chosen, F.col("page_id") == F.col("chosen"), "left_semi")

    def label(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [pair for page in batch["html"].to_pylist() for pair in examples(page)]
        features = [f.tolist() for f, _ in found]
        return pa.RecordBatch.from_arrays(
            [pa.array(features, pa.list_(pa.float64())), pa.array([float(y) for _, y in found], pa.float64())],
            names=["values", "label"],
        )

    elements = map_batches(sample.select("html"), label, "values array<double>, label double").checkpoint()
    if elements.select("label").distinct().count() < 2:
        return []
    data = elements.select(array_to_vector("values").alias("features"), "label")
    return tree_tables(GBTClassifier(maxIter=40, maxDepth=4, stepSize=0.2, featureSubsetStrategy="onethird", seed=7).fit(data))


#: What pages of other make hold besides their article; {} stands for some text.
_EXTRAS = (
    '<header class="site-header"><p>{}</p></header>',
    '<aside class="sidebar"><h3>{}</h3><p>{}</p></aside>',
    '<div class="cookie-notice"><p>{}</p></div>',
    '<form id="search"><p>{}</p></form>',
    '<div class="related"><ul><li>{}</li><li>{}</li></ul></div>',
    '<section id="comments"><div class="comment"><p>{}</p></div><div class="comment"><p>{}</p></div></section>',
    '<div class="newsletter promo">{}</div>',
    '<div class="share">{}</div>',
)
#: The article's element there, and what ends it.
_FRAMES = (
    ("<article>", "</article>"),
    ('<div id="wrap"><main>', "</main></div>"),
    ('<div class="post-content">', "</div>"),
    ('<div class="page"><div class="row"><div id="content">', "</div></div></div>"),
    ('<div class="wrap"><section class="entry">', "</section></div>"),
)


def examples(page: str) -> list[tuple[np.ndarray, bool]]:
    """Features and labels of the elements of a page that marks its article.

    Text inside the article is main text, unless in a menu, form, header or the
    like. So that the trees also learn of pages of other make, two more versions
    of the page are read, one of them cut short, with the article in another
    frame and furniture inside and outside it that holds the page's own sentences.
    """
    begin = re.search(r"<(article|main)\b[^>]*(?:>|\Z)", page, re.I)
    *_, end = [None, *re.finditer(f"</{begin[1]}>", page, re.I)] if begin else [None]
    if not end or end.start() < begin.end():
        return []
    content = page[begin.end() : end.start()]
    sentences = re.findall(r"[^<>.]{20,200}\.", content) or ["."]
    pick = np.random.default_rng(len(page))
    versions = [(page, begin[0])]
    for cut in (False, True):
        extras = [_EXTRAS[k].replace("{}", sentences[k % len(sentences)]) for k in pick.permutation(len(_EXTRAS))[:4]]
        frame, frame_end = _FRAMES[pick.integers(len(_FRAMES))]
        article = "</p>".join(content.split("</p>")[:3]) if cut else content
        made = [page[: begin.start()], *extras[:2], frame, article, *extras[2:], frame_end, page[end.end() :]]
        versions.append(("".join(made), frame))
    pairs = []
    for version, mark in versions:
        nodes = read_page(version)
        top = read_page(mark)[-1]
        inside = np.zeros(len(nodes), dtype=bool)
        for i, node in enumerate(nodes[1:], start=1):
            begins = node.tag == top.tag and node.names == top.names
            inside[i] = (inside[node.parent] or begins) and not _is_other(node)
        features = node_features(nodes)
        pairs += [(features[i], bool(inside[i])) for i, node in enumerate(nodes) if node.texts]
    return pairs


def _is_other(node: Node) -> bool:
    return node.tag in _OTHER_TAGS or not OTHER_NAMES.isdisjoint(node.names)


def node_features(nodes: list[Node]) -> np.ndarray:
    """One row of FEATURES per element, of one page or of several after each other.

    Parents are places in ``nodes``; a page's first element has a negative one.
    """
    n = len(nodes)
    parent = np.array([node.parent for node in nodes])
    roots = np.flatnonzero(parent < 0)
    page = np.repeat(np.arange(len(roots)), np.diff(np.append(roots, n)))
    parent[roots] = roots
    up = parent.tolist()
    own = [sum(len(t) for _, t in node.texts) for node in nodes]
    below, tags, links = own.copy(), [1 + node.inner_tags for node in nodes], [node.link_chars for node in nodes]
    content = [node.tag in CONTENT_TAGS or not CONTENT_NAMES.isdisjoint(node.names) for node in nodes]
    other = [_is_other(node) for node in nodes]
    content_above, other_above = [False] * n, [False] * n
    nearest = [int(c) - 2 * int(o) for c, o in zip(content, other)]  # what the closest telling name says
    alike: dict[tuple[int, str], int] = {}
    for i, p in enumerate(up):
        if i != p:
            content_above[i] = content_above[p] or content[p]
            other_above[i] = other_above[p] or other[p]
            nearest[i] = nearest[i] or nearest[p]
        kind = (p, nodes[i].tag)
        alike[kind] = alike.get(kind, 0) + 1
    for i in range(n - 1, 0, -1):
        if up[i] != i:
            below[up[i]] += below[i]
            tags[up[i]] += tags[i]
            links[up[i]] += links[i]
    below, tags, links = np.array(below, float), np.array(tags, float), np.array(links, float)
    return np.column_stack([
        [node.depth for node in nodes], np.log1p(own), np.log1p(below), below / np.maximum(1, below[roots])[page],
        below / np.maximum(1, below[parent]), links / np.maximum(1, below), np.log1p(below / tags),
        np.log1p(np.bincount(parent, minlength=n)[parent]), np.log1p([alike[p, node.tag] for p, node in zip(up, nodes)]),
        [node.tag in _HEADINGS for node in nodes], [node.tag == "p" for node in nodes],
        [node.tag in ("ul", "ol", "li") for node in nodes], content, other, content_above, other_above, nearest,
        [sum(t.count(". ") + t.endswith(".") for _, t in node.texts) for node in nodes],
    ]).astype(float)


def tree_tables(model: GBTClassificationModel) -> list[np.ndarray]:
    """The model's trees as tables: feature, threshold, left, right, value; a leaf leads to itself."""
    tables = []
    for tree, weight in zip(model.trees, model.treeWeights):
        rows: list[list[float]] = []

        def add(node) -> int:
            at = len(rows)
            rows.append([0, np.inf, at, at, weight * node.prediction()])
            if node.subtreeDepth():
                rows[at][:2] = [node.split().featureIndex(), node.split().threshold()]
                rows[at][2] = add(node.leftChild())
                rows[at][3] = add(node.rightChild())
            return at

        add(tree._java_obj.rootNode())
        tables.append(np.array(rows))
    return tables


def log_odds(features: np.ndarray, trees: list[np.ndarray]) -> np.ndarray:
    """Log-odds of main text for each element."""
    if not trees:
        return np.where((features[:, FEATURES.index("other_name")] + features[:, FEATURES.index("other_above")]) > 0, -2.0, 1.0)
    total = np.zeros(len(features))
    rows = np.arange(len(features))
    for table in trees:
        at = np.zeros(len(features), dtype=int)
        while True:
            left = features[rows, table[at, 0].astype(int)] <= table[at, 1]
            after = np.where(left, table[at, 2], table[at, 3]).astype(int)
            if (after == at).all():
                break
            at = after
        total += table[at, 4]
    return 2 * total


def decode(nodes: list[Node], odds: list[float]) -> list[bool]:
    """Which elements of a page are main text, so that no path enters it twice.

    An element is before, in or after the main text, and its children are in
    the same state or a later one. The choice with the highest total of
    log-odds, weighted by the elements' own text, is found from the leaves up.
    """
    n = len(nodes)
    gain = [o * sum(len(t) for _, t in node.texts) ** 0.5 for node, o in zip(nodes, odds)]
    before, inside, after = [-g for g in gain], gain, [-g for g in gain]
    change = 0.5  # what a change of state must be worth
    for i in range(n - 1, 0, -1):
        up = nodes[i].parent
        later = max(inside[i], after[i] - change)
        before[up] += max(before[i], later - change)
        inside[up] += later
        after[up] += after[i]
    kept = [False] * n
    state = [0] * n  # 0 before, 1 in, 2 after
    for i in range(n):
        state[i] = state[nodes[i].parent] if i else 0
        later = 1 if inside[i] >= after[i] - change else 2
        if state[i] == 0 and max(inside[i], after[i] - change) - change > before[i]:
            state[i] = later
        elif state[i] == 1:
            state[i] = later
        kept[i] = state[i] == 1
    return kept


def main_texts(pages: list[str | None], trees: list[np.ndarray]) -> list[str]:
    """The main text of each page; see ``extract_main_text``."""
    read = [read_page(page or "") for page in pages]
    forest = []
    for nodes in read:
        first = len(forest)
        forest += [replace(node, parent=node.parent + first if node.parent >= 0 else -1) for node in nodes]
    odds = log_odds(node_features(forest), trees).tolist()
    texts, first = [], 0
    for nodes in read:
        kept = decode(nodes, odds[first : first + len(nodes)])
        first += len(nodes)
        blocks = sorted(block for node, keep in zip(nodes, kept) if keep for block in node.texts)
        texts.append(" ".join(text for _, text in blocks))
    return texts
