"""Main-text extraction: boosted trees judge the nodes of a page, and the tree of nodes decides.

A node is an element or a run of text in it.  Trees fitted on labelled pages
give each node the log odds that it holds main text.  Of all choices in which
a kept node's ancestors are kept too, the one with the greatest total is
taken, so no node contradicts those above or below it.
"""

from __future__ import annotations

import re
import sys
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, functions as F

from ratewise.llm.common import Shared, offsets_of, portions
from ratewise.llm.page_layouts import MARK, PageMaker
from ratewise.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Pages made for fitting, and the size of the fitted model.
TRAINING_PAGES, TREES, DEPTH = 1_500, 20, 5

#: Elements within a line whose content is no text of the page.
UNSHOWN = ("svg", "select", "button", "object", "canvas")
RAW = ("script", "style", "title", "textarea", "iframe", "noscript", "template")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end the line they stand in; all others, unknown ones included, are part of it.
BLOCKS = frozenset("address article aside blockquote body caption center dd details dialog dir div dl dt fieldset "
                   "figcaption figure footer form frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li "
                   "listing main menu nav noframes ol optgroup option p plaintext pre search section summary table "
                   "tbody td tfoot th thead tr ul xmp".split())
#: What can stand in a page's head; anything else ends it, as its closing tag may be left out.
IN_HEAD = frozenset("base basefont bgsound head html link meta noframes".split())
#: Forms of a formula for programs, beside the one that readers see.
ANNOTATIONS = ("annotation", "annotation-xml")
#: Opening the first closes an open element of the second kind.
CLOSES = {"li": ("li", "p"), "dt": ("dt", "dd", "p"), "dd": ("dt", "dd", "p"), "tr": ("tr", "td", "th", "p"),
          "td": ("td", "th", "p"), "th": ("td", "th", "p"), "option": ("option",)}

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>" + "|".join(RAW) + r")\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)|"
    r"<(?P<end>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9:-]*)(?P<attributes>(?:[^<>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)>|"
    r"<[!?/][^>]*>", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
PARTS = re.compile(r"[a-z]+")

#: Kinds of element and of attribute word that the trees tell apart.
TAG_KINDS = (("#text",), ("p", "pre", "blockquote"), ("h1", "h2", "h3", "h4", "h5", "h6"), ("article", "main"),
             ("div", "section"), ("ul", "ol", "li", "dl", "dt", "dd"), ("table", "tbody", "thead", "tr", "td", "th"),
             ("nav", "menu"), ("header",), ("footer",), ("aside",), ("form", "fieldset"))
NAME_KINDS = (("article", "content", "post", "entry", "story", "text", "body", "main"),
              ("nav", "navigation", "navbar", "topnav", "menu", "breadcrumb", "breadcrumbs", "tabs", "links"),
              ("ad", "ads", "advert", "advertisement", "banner", "sponsor", "sponsored", "promo", "promoted"),
              ("cookie", "cookies", "consent", "gdpr", "notice", "alert", "popup", "modal", "message", "paywall"),
              ("sidebar", "side", "widget", "related", "popular", "recommended", "teaser", "trending"),
              ("comment", "comments", "reply", "replies", "response", "responses", "discussion", "disqus", "reader"),
              ("footer", "bottom", "copyright", "legal", "colophon"),
              ("header", "masthead", "branding", "logo", "top"),
              ("share", "social", "tags", "tools", "follow", "subscribe", "newsletter", "login", "search", "contact"))
TAG_KIND = {tag: k for k, tags in enumerate(TAG_KINDS) for tag in tags}
NAME_KIND = {name: k for k, names in enumerate(NAME_KINDS) for name in names}


class Pages:
    """The nodes of a batch of pages in page order, each with what it holds itself.

    ``last[i]`` is the end of the run of nodes below node i, itself first.
    """

    def __init__(self, pages: list[str]):
        self.parent: list[int] = []
        self.last: list[int] = []
        self.kind: list[int] = []
        self.names: list[int] = []  # one bit for each kind of attribute word
        self.depth: list[int] = []
        self.linked: list[int] = []  # characters inside links
        self.text: list[str] = []
        self.page_ends = [0]
        for page in pages:
            self._read(page)
            self.page_ends.append(len(self.parent))

    def _open(self, parent: int, tag: str, attributes: str, depth: int) -> int:
        names = 0
        if attributes:
            for groups in NAMES.findall(attributes):
                for word in PARTS.findall("".join(groups).lower()):
                    if word in NAME_KIND:
                        names |= 1 << NAME_KIND[word]
        self.parent.append(parent)
        self.last.append(0)
        self.kind.append(TAG_KIND.get(tag, len(TAG_KINDS)))
        self.names.append(names)
        self.depth.append(depth)
        self.linked.append(0)
        self.text.append("")
        return len(self.parent) - 1

    def _read(self, page: str) -> None:
        opened = [("", self._open(-1, "", "", 0))]
        hidden = links = linked = at = nested = 0
        formula = annotation = False
        unshown = ""
        held: list[str] = []

        def flush() -> None:
            nonlocal linked
            text = " ".join(unescape("".join(held)).split())
            held.clear()
            if text:
                node = self._open(opened[-1][1], "#text", "", len(opened))
                self.text[node], self.linked[node], self.last[node] = text, min(linked, len(text)), node + 1
            linked = 0

        def close(depth: int) -> None:
            nonlocal hidden
            while len(opened) > depth:
                tag, node = opened.pop()
                hidden -= tag == "head"
                self.last[node] = len(self.parent)

        def read(text: str) -> None:
            nonlocal linked
            if hidden and opened[-1][0] == "head" and text.strip():
                close(len(opened) - 1)
            if not (hidden or annotation or unshown):
                held.append(text)
                linked += len(text) * (links > 0)

        for token in TOKEN.finditer(page):
            if token.start() > at and (not hidden or opened[-1][0] == "head"):
                read(page[at:token.start()])
            at = token.end()
            tag = (token["tag"] or "").lower()
            if hidden and opened[-1][0] == "head" and tag and not token["end"] and tag not in IN_HEAD:
                close(len(opened) - 1)
            opens = not token["end"] and not (token["attributes"] or "").endswith("/")
            if unshown:
                if tag == unshown:
                    nested += 1 if opens else -1 if token["end"] else 0
                    unshown = unshown if nested else ""
                if tag not in BLOCKS or not token["end"] or all(name != tag for name, _ in opened):
                    continue
                unshown = ""  # the closing tag was left out
            if tag in UNSHOWN:
                if opens:
                    unshown, nested = tag, 1
                continue
            if formula or tag == "math":
                if tag == "math":
                    formula, annotation = opens, False
                elif tag in ANNOTATIONS:
                    annotation = opens
                if tag not in BLOCKS:
                    continue
            if tag not in BLOCKS:
                if tag == "a":
                    links = 0 if token["end"] else 1
                elif tag == "br":
                    held.append(" ")
                continue
            flush()
            links = 0
            formula = annotation = False
            if token["end"]:
                for depth in range(len(opened) - 1, 0, -1):
                    if opened[depth][0] == tag:
                        close(depth)
                        break
            elif tag not in VOID:
                if tag == "body":
                    close(1)
                while len(opened) > 1 and opened[-1][0] in CLOSES.get(tag, ("p",)):
                    close(len(opened) - 1)
                opened.append((tag, self._open(opened[-1][1], tag, token["attributes"], len(opened))))
                hidden += tag == "head"
        read(page[at:])
        flush()
        close(0)

    def features(self) -> np.ndarray:
        """One row per node: subtree density, attribute words, element kind, depth and sibling statistics."""
        n = len(self.parent)
        parent, last, depth = (np.array(x, np.int64) for x in (self.parent, self.last, self.depth))
        kind, names = np.array(self.kind, np.int64), np.array(self.names, np.int64)
        chars = np.fromiter(map(len, self.text), np.int64, n)
        stops = np.fromiter((t.count(".") + t.count(",") + t.count("!") + t.count("?") if t else 0 for t in self.text),
                            np.int64, n)
        own = np.stack([chars, np.array(self.linked, np.int64), stops, chars > 0, np.ones(n, np.int64)], axis=1)
        sums = np.concatenate([np.zeros((1, 5), np.int64), np.cumsum(own, axis=0)])
        text, linked, stopped, texts, nodes = (sums[last] - sums[:n]).T.astype(float)
        starts, ends = (np.repeat(x, np.diff(self.page_ends)) for x in (self.page_ends[:-1], self.page_ends[1:]))
        page_text = np.maximum(1, sums[ends, 0] - sums[starts, 0])
        above = np.maximum(parent, 0)
        inner = parent >= 0
        siblings = np.bincount(parent[inner], minlength=n)[above] * inner
        sibling_text = np.bincount(parent[inner], text[inner], n)[above] * inner
        alike = np.unique(above * 64 + kind, return_inverse=True, return_counts=True)
        bits = names | 1 << (kind + len(NAME_KINDS))
        around = np.zeros(n, np.int64)  # the names and kinds of all ancestors
        for at in self.levels()[1:]:
            around[at] = around[parent[at]] | bits[parent[at]]
        shares = text / page_text
        every = np.arange(len(NAME_KINDS) + len(TAG_KINDS))
        return np.column_stack([
            np.log1p(text), text / nodes, linked / np.maximum(1, text), stopped / np.maximum(1, text) * 100,
            np.log1p(texts), shares, shares[above], shares[above[above]], np.minimum(depth, 30), siblings,
            sibling_text / np.maximum(1, siblings), text / np.maximum(1, sibling_text), alike[2][alike[1]],
            bits[:, None] >> every & 1, around[:, None] >> every & 1]).astype(np.float32)

    def levels(self) -> list[np.ndarray]:
        """The nodes of each depth, from the pages' roots down."""
        order = np.argsort(self.depth, kind="stable")
        return np.split(order, np.cumsum(np.bincount(self.depth))[:-1])

    def kept(self, odds: np.ndarray) -> np.ndarray:
        """The best choice of nodes in which every kept node's parent is kept, given each node's log odds."""
        parent, gain, levels = np.array(self.parent), odds.astype(float).copy(), self.levels()
        for at in levels[:0:-1]:
            np.add.at(gain, parent[at], np.maximum(gain[at], 0))
        keep = gain > 0
        for at in levels[1:]:
            keep[at] &= keep[parent[at]]
        return keep

    def main_texts(self, odds: np.ndarray) -> list[str]:
        """The kept text of every page, one line per block."""
        keep = self.kept(odds).tolist()
        return ["\n".join([self.text[i] for i in range(a, b) if keep[i] and self.text[i]])
                for a, b in zip(self.page_ends, self.page_ends[1:])]


class BoostedTrees:
    """Fitted boosted trees as arrays, so tasks can score many nodes at once."""

    def __init__(self, model):
        self.weights = [2.0 * w for w in model.treeWeights]
        self.trees = [self._flat(tree._java_obj.rootNode()) for tree in model.trees]

    @staticmethod
    def _flat(root) -> tuple[np.ndarray, ...]:
        nodes, rows = [root], []
        for node in nodes:
            if node.numDescendants() if hasattr(node, "numDescendants") else node.subtreeDepth():
                split = node.split()
                rows.append((split.featureIndex(), split.threshold(), len(nodes), len(nodes) + 1, 0.0))
                nodes += [node.leftChild(), node.rightChild()]
            else:
                rows.append((0, np.inf, len(rows), len(rows), node.prediction()))
        feature, threshold, left, right, value = zip(*rows)
        return (np.array(feature), np.array(threshold), np.array(left), np.array(right), np.array(value))

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        total, rows = np.zeros(len(features)), np.arange(len(features))
        for weight, (feature, threshold, left, right, value) in zip(self.weights, self.trees):
            at = np.zeros(len(features), np.int64)
            for _ in range(DEPTH):
                at = np.where(features[rows, feature[at]] <= threshold[at], left[at], right[at])
            total += weight * value[at]
        return total


def labelled_nodes(spark: SparkSession, n_pages: int) -> DataFrame:
    """Features and ``label`` of the nodes of made pages: 1 where a node holds text of the article."""
    def make(batches):
        for batch in batches:
            pages = Pages([PageMaker(seed).page() for seed in batch.column(0).to_pylist()])
            marked = offsets_of(np.array([MARK in t for t in pages.text]))
            label = marked[pages.last] > marked[:-1]
            features = pages.features().astype(float)
            ends = np.arange(len(label) + 1, dtype=np.int32) * features.shape[1]
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(ends), pa.array(features.ravel())),
                                              pa.array(label.astype(float))], ["features", "label"])

    return spark.range(0, n_pages, 1, 12).mapInArrow(make, "features array<double>, label double")


def fit_node_trees(spark: SparkSession, n_pages: int = TRAINING_PAGES) -> BoostedTrees:
    """Boosted trees that tell the nodes of an article from those around it."""
    nodes = labelled_nodes(spark, n_pages).select(array_to_vector("features").alias("features"), "label")
    return BoostedTrees(GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=1, maxMemoryInMB=64,
                                      checkpointInterval=-1).fit(nodes))


def main_text(pages: DataFrame, trees: BoostedTrees | None = None) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars``: the main text of every page.

    One line per block, white space inside a block as one space, character
    references decoded.  A null or empty page, or one without main text, gives
    an empty text.  Repeated rows give repeated results.
    """
    shared = Shared(pages.sparkSession, trees or fit_node_trees(pages.sparkSession))

    def run(batches):
        fitted = shared.value
        for batch in portions(batches, 2_000_000):
            read = Pages([x or "" for x in batch.column(2).to_pylist()])
            texts = read.main_texts(fitted.log_odds(read.features()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                                              pa.array([len(t) for t in texts], pa.int64())],
                                             ["page_id", "url", "text", "n_chars"])

    return (pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
            .mapInArrow(run, "page_id long, url string, text string, n_chars long"))


def main_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return main_text(read_table(spark, data_dir, "pages"))
