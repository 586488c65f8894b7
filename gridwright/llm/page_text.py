"""Main text of web pages: boosted trees over DOM nodes, decoded from the root down.

Every block element, and every run of text that stands directly in the body or outside any element,
gets features of its subtree, attributes, depth and siblings. Boosted trees,
trained on generated page layouts, estimate whether it belongs to the article. Decoding picks the
likeliest set of nodes in which no kept node lies below a dropped one.
"""

from __future__ import annotations

import random
import re
from collections.abc import Callable
from functools import partial
from html.parser import HTMLParser

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from gridwright.llm.texts import map_texts

INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements without readable text of the page.
SILENT = frozenset("head script style title noscript template svg iframe object canvas select textarea button".split())
#: Opening one of these ends a paragraph that is still open.
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
ITEMS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SPACE = re.compile(r"[ \t\n\r\f\v]+")
TOKEN = re.compile(r"[a-z]+")

#: Parts of names that pages give to what surrounds an article, and to the article.
AROUND = frozenset("""ad ads advert advertisement alert author banner breadcrumb breadcrumbs comment comments consent cookie cookies
copyright disclaimer dialog discussion feedback footer form gdpr header login masthead menu meta modal nav navbar navigation newsletter
notice pagination popup promo promoted recommended related replies reply respond share sharing sidebar signup social sponsor sponsored
subscribe tags teaser toolbar topbar widget""".split())
WITHIN = frozenset("article body content entry main post story text".split())
#: Names that say nothing about what they hold.
NEUTRAL = ["col-8", "row", "wrapper", "container", "inner", "left", "grid", "block", "page", "x1 y2"]
KINDS = ({"nav", "menu"}, {"aside"}, {"footer"}, {"header"}, {"form", "fieldset"}, {"article", "main"}, {"p", "pre", "blockquote"},
         {"h1", "h2", "h3", "h4", "h5", "h6"}, {"li", "ul", "ol", "dl"}, {"#text"})

NO_KIND = (0.0,) * len(KINDS)
KIND_FLAGS = {t: tuple(float(t in k) for k in KINDS) for own in KINDS for t in own}

#: Generated pages to learn from, and the size of the model.
PAGES, TREES, DEPTH = 500, 8, 5


class Node:
    __slots__ = ("tag", "names", "parent", "children", "chars", "link_chars", "ends", "label")

    def __init__(self, tag: str, attributes: dict[str, str | None], parent: Node | None):
        self.tag, self.parent, self.children = tag, parent, []
        self.names = set(TOKEN.findall(" ".join(attributes.get(k) or "" for k in ("class", "id", "role")).lower()))
        self.chars = self.link_chars = self.ends = 0
        self.label = attributes.get("data-label")


class Page(HTMLParser):
    """The block elements of a page, and its text blocks in order, each with the element it is in."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = Node("html", {}, None)
        self.nodes, self.blocks = [self.root], []
        self.open: list[tuple[str, Node]] = [("html", self.root)]
        self.parts: list[str] = []
        self.silent = self.links = 0
        self.label: str | None = None
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        text = SPACE.sub(" ", "".join(self.parts)).strip(" ")
        self.parts = []
        if text:
            node = self.open[-1][1]
            if node.tag in ("html", "body"):
                run = Node("#text", {"data-label": self.label}, node)
                run.link_chars, node.link_chars = node.link_chars, 0
                node.children.append(run)
                self.nodes.append(run)
                node = run
            self.blocks.append((node, text))
            node.chars += len(text)
            node.ends += text.count(".") + text.count("!") + text.count("?")
        self.label = None

    def leave(self, tags: set[str] | frozenset[str], until: frozenset[str]) -> None:
        """Close the innermost open element of tags, unless one of until is met first."""
        for i in range(len(self.open) - 1, 0, -1):
            tag = self.open[i][0]
            if tag in tags:
                if any(t not in INLINE for t, _ in self.open[i:]):
                    self.end_block()
                for t, _ in self.open[i:]:
                    self.silent -= t in SILENT
                    self.links -= t == "a"
                del self.open[i:]
                return
            if tag in until:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body":
            self.leave({"head"}, frozenset())
        if tag in ENDS_PARAGRAPH:
            self.leave({"p"}, frozenset(("table", "td", "th", "li", "div", "article", "section")))
        if tag in ITEMS:
            self.leave(ITEMS[tag], frozenset(("ul", "ol", "dl", "table", "select")))
        if tag in INLINE:
            if tag == "br":
                self.parts.append(" ")
            if tag not in VOID:
                self.label = dict(attrs).get("data-label", self.label) if attrs else self.label
                self.links += tag == "a"
                self.open.append((tag, self.open[-1][1]))
            return
        if self.silent == 0:
            self.end_block()
        if tag in VOID or tag == "html":
            return
        node = self.open[-1][1]
        if tag not in SILENT and self.silent == 0:
            node = Node(tag, dict(attrs), node)
            node.parent.children.append(node)
            self.nodes.append(node)
        self.silent += tag in SILENT
        self.open.append((tag, node))

    def handle_endtag(self, tag: str) -> None:
        self.leave({tag}, frozenset(("td", "th", "table")) if tag in INLINE or tag == "p" else frozenset())

    def handle_data(self, data: str) -> None:
        if self.silent == 0:
            self.parts.append(data)
            if self.links:
                self.open[-1][1].link_chars += len(data.strip())


def features(page: Page) -> np.ndarray:
    """One row per node of the page: subtree, attributes, depth and siblings."""
    index = {id(n): i for i, n in enumerate(page.nodes)}
    n = len(page.nodes)
    total = np.array([[x.chars, x.link_chars, x.ends, 1] for x in page.nodes], float)
    depth, around, within = np.zeros(n), np.zeros(n), np.zeros(n)
    for i in range(n - 1, 0, -1):
        total[index[id(page.nodes[i].parent)]] += total[i]
    siblings, kinds = np.ones(n), np.zeros((n, len(KINDS)))
    above = np.zeros(n, int)
    for i, x in enumerate(page.nodes):
        kinds[i] = KIND_FLAGS.get(x.tag, NO_KIND)
        around[i], within[i] = len(x.names & AROUND), len(x.names & WITHIN) + (x.tag in KINDS[5])
        if i:
            above[i] = up = index[id(x.parent)]
            siblings[i], depth[i] = len(x.parent.children), depth[up] + 1
            around[i] += around[up]
            within[i] += within[up]
    chars, links, ends, nodes = total.T
    return np.column_stack([
        np.log1p(chars), links / (chars + 1), ends / (chars / 100 + 1), np.log1p(chars / nodes), nodes, chars / (chars[above] + 1),
        chars / (chars[0] + 1), chars[above] / (chars[0] + 1), depth, siblings, around, within, around - around[above], kinds])


def layout(rng: random.Random) -> str:
    """A made-up page whose elements say in data-label whether they belong to the article.

    In some pages the article stands directly in the body, or there is no body element. Text
    without a block element of its own is labelled by a span.
    """
    words = lambda low, high: " ".join("".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 9))) for _ in range(rng.randint(low, high)))
    prose = lambda: " ".join(words(3, 20).capitalize() + "." for _ in range(rng.randint(1, 9)))
    name = lambda group: rng.choice(sorted(group)) + rng.choice(["", "-box", "_1", " wide"])
    tag = lambda t, keep, inner, extra="": f'<{t} data-label="{keep}"{extra}>{inner}</{t}>'

    neutral = lambda: rng.choice(["", "", f' class="{rng.choice(NEUTRAL)}"'])

    def around() -> str:
        links = "".join(tag("li", 0, f'<a href="#">{words(1, 3)}</a>') for _ in range(rng.randint(2, 9)))
        inner = rng.choice([tag("ul", 0, links), tag("p", 0, prose()), words(2, 12), tag("p", 0, words(1, 9)) + tag("div", 0, prose()),
                            "".join(tag("div", 0, tag("p", 0, prose())) for _ in range(rng.randint(1, 5)))])
        kind = rng.choice(["nav", "aside", "footer", "header", "form", "div", "div", "div", "div", "section"])
        if kind in ("div", "section") and rng.random() < 0.25:  # links or a few words tell a nameless box
            return tag(kind, 0, rng.choice([tag("ul", 0, links), tag("p", 0, words(1, 9)), words(2, 9)]), neutral())
        named = kind in ("div", "section") or rng.random() < 0.3
        return tag(kind, 0, inner, f' {rng.choice(["class", "id"])}="{name(AROUND)}"' if named else "")

    parts = [tag(rng.choice(["h1", "h2"]), 1, words(2, 12))] * (rng.random() < 0.9)
    for _ in range(rng.choice([1, 1, 2, 3, 5, 8, 12])):
        items = "".join(tag("li", 1, words(2, 15)) for _ in range(rng.randint(2, 6)))
        parts.append(rng.choices([tag("p", 1, prose()), tag("p", 1, words(1, 3).capitalize() + "."), tag("h2", 1, words(1, 6)), tag("ul", 1, items),
                                  tag("blockquote", 1, tag("p", 1, prose())), tag("div", 1, prose()), around()], [60, 14, 8, 6, 4, 4, 4])[0])
    def loose() -> str:
        links = " | ".join(f'<a href="#">{words(1, 3)}</a>' for _ in range(rng.randint(2, 9)))
        return tag("span", 0, rng.choice([links, words(1, 8), f"© {words(1, 6)}."]))

    before, after = ("".join(rng.choices([around, loose], [5, 1])[0]() for _ in range(rng.randint(0, 4))) for _ in range(2))
    if rng.random() < 0.4:
        alone = rng.random() < 0.4  # a small page of nothing else, perhaps without whole sentences
        said = lambda: words(1, 8).capitalize() if alone and rng.random() < 0.5 else prose()
        bare = [tag("span", 1, "<br><br>".join(said() for _ in range(rng.randint(1, 5)))) for _ in range(rng.randint(1, 3))]
        headed = [x for text in bare for x in (tag(rng.choice(["h1", "h2", "h3"]), 1, words(1, 12)), text)][rng.random() < 0.3:]
        page = "".join(headed) if alone else f"{before}<hr>{''.join(rng.choice([headed, headed, parts]))}<hr>{after}"
        return page if rng.random() < 0.3 else f"<body>{page}</body>"
    body = "".join(parts)
    main = rng.choices([tag("article", 1, body), tag("div", 1, body, f' class="{name(WITHIN)}"'), tag(rng.choice(["div", "section"]), 1, body, neutral())], [3, 2, 5])[0]
    for _ in range(rng.choice([0, 0, 1, 1, 2, 3])):
        # A name that surroundings bear as well, as in "with-sidebar", says little where nearly the whole text is.
        main = tag(rng.choice(["main", "div", "div", "section"]), 1, main, f' class="{name(AROUND)}"' if rng.random() < 0.3 else neutral())
    return f"<body>{before}{main}{after}</body>"


def train(spark: SparkSession, pages: int = PAGES, seed: int = 5) -> list[tuple[float, list]]:
    """Fit boosted trees to generated layouts: (weight, tree) with trees as nested [feature, threshold, low, high] or values."""
    rng = random.Random(seed)
    rows = []
    for _ in range(pages):
        page = Page(layout(rng))
        rows += [(float(n.label), x.tolist()) for n, x in zip(page.nodes, features(page)) if n.label is not None]
    data = spark.createDataFrame(rows, "label double, x array<double>").select("label", array_to_vector("x").alias("features")).coalesce(1)
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.5, seed=seed).fit(data)

    def unfold(node) -> list | float:
        if node.subtreeDepth() == 0:
            return node.prediction()
        split = node.split()
        return [split.featureIndex(), split.threshold(), unfold(node.leftChild()), unfold(node.rightChild())]

    return [(w, unfold(t._java_obj.rootNode())) for w, t in zip(model.treeWeights, model.trees)]


def margins(trees: list[tuple[float, list]], x: np.ndarray) -> np.ndarray:
    """Half the log-odds that each row belongs to the article."""
    def value(tree: list | float, rows: np.ndarray) -> np.ndarray:
        if not isinstance(tree, list):
            return np.full(len(rows), tree)
        low = rows[:, tree[0]] <= tree[1]
        out = np.empty(len(rows))
        out[low], out[~low] = value(tree[2], rows[low]), value(tree[3], rows[~low])
        return out

    return sum(w * value(t, x) for w, t in trees)


def kept_nodes(page: Page, margin: np.ndarray) -> set[int]:
    """The likeliest nodes (by id) to keep, given that a kept node's parent is kept."""
    gain = {id(n): float(m) for n, m in zip(page.nodes, margin)}
    for n in reversed(page.nodes[1:]):  # children come after their parent
        gain[id(n.parent)] += max(0.0, gain[id(n)])
    kept = {id(page.root)}
    for n in page.nodes[1:]:
        if id(n.parent) in kept and (gain[id(n)] > 0 or n.tag == "body"):
            kept.add(id(n))
    return kept


def _extract(trees: list[tuple[float, list]]) -> Callable[[list[str | None]], dict[str, list[str]]]:
    def run(pages: list[str | None]) -> dict[str, list[str]]:
        parsed = [Page(html or "") for html in pages]
        rows = [features(p) for p in parsed]
        margin = np.split(margins(trees, np.concatenate(rows)), np.cumsum([len(r) for r in rows])[:-1])
        texts = []
        for page, own in zip(parsed, margin):
            kept = kept_nodes(page, own)
            texts.append("\n\n".join(t for n, t in page.blocks if id(n) in kept))
        return {"text": texts}

    return run


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """pages with text, the article of each page, instead of its html; null, empty and textless pages give an empty one."""
    trees = train(pages.sparkSession)
    return map_texts(pages, html, StructType([StructField("text", StringType())]), partial(_extract, trees))


def page_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text and its length for every page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))
