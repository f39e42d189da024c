"""Main text of web pages: boosted trees over the page's element tree.

Every block element gets features of its tag, attribute words, text and link density of
its subtree, depth and siblings. Gradient-boosted trees give the probability that it
belongs to the article. Decoding then picks the likeliest set of elements in which
nothing inside a left-out element is kept, so no two choices contradict each other.

The trees are fitted with Spark ML on page layouts that ``example_page`` composes, where
the article's elements are known.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.tables import stored
from salesmart.session import ship_package

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
NEVER_TEXT = set("script style noscript template head title select option button textarea input iframe object svg canvas".split())
# A head without an end tag ends where anything else begins.
IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
HEADINGS = {f"h{i}" for i in range(1, 7)}
# An element of the key's kind ends when one of these begins directly inside it.
ENDS = {"p": {"p", "div", "ul", "ol", "dl", "table", "section", "article", "aside", "nav", "header", "footer", "form", "blockquote", "pre", "figure", "main", *HEADINGS},
        "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
TAG_GROUPS = [{"p"}, HEADINGS, {"ul", "ol", "dl", "li", "dt", "dd"}, {"div", "section"}, {"article", "main"}, {"nav", "menu"}, {"header"}, {"footer"},
              {"aside"}, {"form", "fieldset", "dialog"}, {"table", "tr", "td", "th", "tbody"}, {"blockquote", "pre", "figure", "figcaption"}, {"html", "body"}]
WORD_GROUPS = [set("article content main post entry story text body page wrapper container".split()),
               set("ad ads advert advertisement banner sponsor sponsored promo promotion".split()),
               set("nav navigation menu navbar breadcrumb breadcrumbs pager pagination toc".split()),
               set("header masthead topbar footer copyright legal colophon".split()),
               set("sidebar aside widget related recommended more rail trending share social".split()),
               set("notice cookie consent banner popup modal alert newsletter subscribe signup login search".split()),
               set("comment comments reply replies respond discussion disqus feedback".split())]


def _bits(groups: list[set[str]], first: int) -> dict[str, int]:
    """For each word a number with one bit for every group that has it."""
    return {w: sum(1 << (first + i) for i, g in enumerate(groups) if w in g) for w in set().union(*groups)}


WORD_BITS, TAG_BITS = _bits(WORD_GROUPS, 0), _bits(TAG_GROUPS, len(WORD_GROUPS))


class Page(HTMLParser):
    """An element tree, and the text between tags with the element it stands in."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.words, self.parents, self.pieces = ["html"], [set()], [-1], []
        self.open = [0]  # the open elements, which of them are blocks, and how many there are of each tag
        self.open_blocks: list[int] = []
        self.open_tags: Counter[str] = Counter()
        self.feed(html)
        self.close()

    def parse_html_declaration(self, i: int) -> int:
        """Skip a comment up to its end, or the page's, and any other ``<!`` up to the next ``>``."""
        comment = self.rawdata.startswith("<!--", i)
        if comment and (short := re.compile("<!---?>").match(self.rawdata, i)):
            return short.end()
        end = self.rawdata.find("-->" if comment else ">", i + (4 if comment else 2))
        return len(self.rawdata) if end < 0 else end + (3 if comment else 1)

    parse_comment = parse_html_declaration

    def end_from(self, at: int) -> None:
        """Close the open elements from the given place on."""
        self.open_tags.subtract(self.tags[n] for n in self.open[at:])
        del self.open[at:]
        while self.open_blocks and self.open_blocks[-1] >= at:
            self.open_blocks.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html":
            return
        if tag == "body" or (self.tags[self.open[-1]] == "head" and tag not in IN_HEAD):
            self.handle_endtag("head")
        while len(self.open) > 1:
            block = self.open_blocks[-1] if self.open_blocks else 0
            if tag not in ENDS.get(self.tags[self.open[block]], ()):
                break
            self.end_from(block)
        words = {w for name, value in attrs if name in ("class", "id", "role") for w in re.split(r"[^a-z]+", (value or "").lower())}
        self.tags.append(tag)
        self.words.append(words)
        self.parents.append(self.open[-1])
        if tag not in INLINE:
            self.pieces.append((-1, ""))
        elif tag == "br":
            self.pieces.append((self.open[-1], " "))
        if tag not in VOID:
            if tag not in INLINE:
                self.open_blocks.append(len(self.open))
            self.open_tags[tag] += 1
            self.open.append(len(self.tags) - 1)

    def handle_endtag(self, tag: str) -> None:
        if self.open_tags[tag]:
            at = next(n for n in range(len(self.open) - 1, 0, -1) if self.tags[self.open[n]] == tag)
            if self.open_blocks and self.open_blocks[-1] >= at:
                self.pieces.append((-1, ""))
            self.end_from(at)

    def handle_data(self, data: str) -> None:
        if self.tags[self.open[-1]] == "head" and data.strip():
            self.handle_endtag("head")
        self.pieces.append((self.open[-1], data))

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """The block elements, and a row of features for each."""
        n = len(self.tags)
        text, links, points, size = [0] * n, [0] * n, [0] * n, [1] * n
        for at, data in self.pieces:
            if at >= 0 and self.tags[at] not in NEVER_TEXT:
                text[at] += len(data)
                points[at] += data.count(".") + data.count(",")
        depth, nth, children, own, above = [0] * n, [0] * n, [0] * n, [0] * n, [0] * n
        for i, (tag, words, up) in enumerate(zip(self.tags, self.words, self.parents)):
            own[i] = TAG_BITS.get(tag, 0)
            for word in words:
                own[i] |= WORD_BITS.get(word, 0)
            if i:
                depth[i], nth[i] = depth[up] + 1, children[up]
                children[up] += 1
                above[i] = above[up] | own[up]
        for i in range(n - 1, 0, -1):
            up = self.parents[i]
            text[up] += text[i]
            links[up] += text[i] if self.tags[i] == "a" else links[i]
            points[up] += points[i]
            size[up] += size[i]
        blocks = np.array([i for i, t in enumerate(self.tags) if t not in INLINE and t not in NEVER_TEXT])
        up = np.maximum(np.array(self.parents)[blocks], 0)
        text, links, points, size, children = (np.array(v, float) for v in (text, links, points, size, children))
        depth, nth, own, above = (np.array(v)[blocks] for v in (depth, nth, own, above))
        siblings, around = children[up], text[up]
        text_, size_ = text[blocks], size[blocks]
        bits = np.arange(len(WORD_GROUPS) + len(TAG_GROUPS))
        return blocks, np.column_stack([
            np.log1p(text_), links[blocks] / (text_ + 1), points[blocks] / (text_ + 1), text_ / size_, np.log1p(size_), depth, nth,
            (nth + 1) / (siblings + 1), np.log1p(siblings), text_ / (around + 1), text_ / (text[0] + 1), own[:, None] >> bits & 1, above[:, None] >> bits & 1])

    def main_text(self, blocks: np.ndarray, chance: np.ndarray) -> str:
        """Text of the likeliest consistent set of elements, one line a block."""
        n = len(self.tags)
        inside, outside = np.zeros(n), np.zeros(n)
        chance = np.clip(chance, 1e-6, 1 - 1e-6)
        inside[blocks], outside[blocks] = np.log(chance), np.log(1 - chance)
        best, without = inside.tolist(), outside.tolist()
        for i in range(n - 1, 0, -1):
            up = self.parents[i]
            best[up] += max(best[i], without[i])
            without[up] += without[i]
        kept = [False] * n
        kept[0] = best[0] > without[0]
        for i in range(1, n):
            kept[i] = kept[self.parents[i]] and self.tags[i] not in NEVER_TEXT and best[i] >= without[i]
        lines, line = [], []
        for at, data in [*self.pieces, (-1, "")]:
            if at < 0:
                lines.append(" ".join("".join(line).split()))
                line = []
            elif kept[at]:
                line.append(data)
        return "\n".join(x for x in lines if x)


def example_page(seed: int) -> str:
    """A page of one of many layouts. Elements of the article carry the attribute ``data-main``."""
    r = random.Random(seed)
    say = lambda n: " ".join("x" * r.randint(1, 11) + r.choice(["", "", "", "", ",", "."]) for _ in range(max(1, n)))
    named = lambda words: f' {r.choice(["class", "id"])}="{r.choice(words)}"' if words and r.random() < 0.8 else ""
    box = lambda tags, words, inner: (lambda t: f"<{t}{named(words)}>{inner}</{t}>")(r.choice(tags))
    items = lambda n: "<ul>" + "".join(f'<li><a href="/x">{say(r.randint(1, 4))}</a></li>' for _ in range(n)) + "</ul>"
    around = {
        "menu": lambda: box(["nav", "nav", "div"], ["menu", "nav", "navbar", "main-menu"], items(r.randint(3, 9))),
        "header": lambda: box(["header", "div"], ["header", "masthead", "topbar"], r.choice(["<h1>{}</h1>", "<p>{}</p>", "<div>{}</div>", "{}"]).format(say(r.randint(1, 9)))),
        "footer": lambda: box(["footer", "footer", "div"], ["footer", "copyright"], r.choice(["{}", "<p>{}</p>"]).format(say(r.randint(3, 30)))),
        "sidebar": lambda: box(["aside", "div"], ["sidebar", "widget", "related"], f"<h3>{say(2)}</h3>" + r.choice([items(4), f"<p>{say(r.randint(5, 40))}</p>"])),
        "advert": lambda: box(["div", "div", "aside", "section"], ["ad", "ads", "advert", "banner", "sponsored", "promo"], r.choice(["{}", "<p>{}</p>"]).format(say(r.randint(2, 30)))),
        "notice": lambda: box(["div", "section", "aside"], ["cookie-notice", "notice", "consent", "newsletter", "alert"], r.choice(["{}", "<p>{}</p>"]).format(say(r.randint(4, 40)))),
        "form": lambda: f"<form{named(['search', 'login', 'subscribe'])}><label>{say(2)}</label><input><p>{say(r.randint(1, 12))}</p></form>",
        "comments": lambda: box(["section", "div", "ol"], ["comments", "comment-list", "replies", "discussion"],
                                "".join(box(["div", "article", "li"], ["comment", "reply"], f"<p>{say(r.randint(3, 60))}</p>") for _ in range(r.randint(1, 5)))),
    }
    some = lambda names, most: "".join(around[r.choice(names)]() for _ in range(r.randint(0, most)))
    main = " data-main"
    body = [f"<h1{main}>{say(r.randint(2, 12))}</h1>"] if r.random() < 0.9 else []
    for _ in range(r.choice([1, 2, 3, 5, 8, 14])):
        kind = r.random()
        body.append(f"<p{main}>{say(r.choice([1, 3, 10, 40, 90, 200]))}</p>" if kind < 0.8 else f"<h2{main}>{say(4)}</h2>" if kind < 0.86 else
                    f"<ul{main}>" + "".join(f"<li{main}>{say(r.randint(2, 14))}</li>" for _ in range(4)) + "</ul>" if kind < 0.92 else
                    f"<blockquote{main}><p{main}>{say(20)}</p></blockquote>" if kind < 0.96 else around[r.choice(["advert", "notice", "form", "sidebar"])]())
    tag = r.choice(["article", "article", "article", "main", "div", "section"])
    named_main = named(["article", "content", "post", "entry", "story"]) if tag in ("div", "section") or r.random() < 0.3 else ""
    inner = "".join(body) + (around["comments"]() if r.random() < 0.15 else "")
    page = some(["header", "menu", "notice", "advert", "form"], 4) + f"<{tag}{named_main}{main}>{inner}</{tag}>" + some(["comments", "sidebar", "advert", "form", "menu"], 3)
    if r.random() < 0.4:
        page = f"<div{named(['wrapper', 'container', 'page'])}{main}>{page}</div>"
    return f"<html><head><title>{say(5)}</title></head><body{main}>{page}{around['footer']() if r.random() < 0.9 else ''}</body></html>"


class _Labelled(Page):
    def __init__(self, html: str):
        self.main = [True]
        super().__init__(html)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        super().handle_starttag(tag, attrs)
        self.main += [any(name == "data-main" for name, _ in attrs)] * (len(self.tags) - len(self.main))


def fit_trees(spark: SparkSession, pages: int = 1200, trees: int = 20, depth: int = 5) -> list[tuple[float, np.ndarray]]:
    """Weight and nodes of each tree; a node is (feature, threshold, left, right, value), a leaf has feature -1."""
    ship_package(spark)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for seed in batch.column(0).to_pylist():
                page = _Labelled(example_page(seed))
                blocks, found = page.features()
                yield pa.RecordBatch.from_arrays([pa.array(found.tolist(), pa.list_(pa.float64())), pa.array(np.array(page.main)[blocks].astype(float))], ["x", "label"])

    data = stored(spark.range(pages).repartition(4).mapInArrow(rows, "x array<double>, label double"), "page-examples")
    model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=1).fit(data.select(array_to_vector("x").alias("features"), "label"))

    def nodes(node, out: list) -> int:
        at = len(out)
        out.append(None)
        if node.subtreeDepth() == 0:
            out[at] = (-1, 0.0, at, at, node.prediction())
        else:
            split = node.split()
            out[at] = (split.featureIndex(), split.threshold(), nodes(node.leftChild(), out), nodes(node.rightChild(), out), 0.0)
        return at

    found = []
    for weight, tree in zip(model.treeWeights, model._java_obj.trees()):
        out: list = []
        nodes(tree.rootNode(), out)
        found.append((weight, np.array(out)))
    return found


def chances(trees: list[tuple[float, np.ndarray]], x: np.ndarray) -> np.ndarray:
    """Probability of the article for each row of features."""
    margin = np.zeros(len(x))
    for weight, nodes in trees:
        at = np.zeros(len(x), np.int64)
        feature, step = nodes[:, 0].astype(np.int64), nodes[:, 2:4].astype(np.int64)
        while (feature[at] >= 0).any():
            at = np.where(x[np.arange(len(x)), np.maximum(feature[at], 0)] <= nodes[at, 1], step[at, 0], step[at, 1])
        margin += weight * nodes[at, 4]
    return 1 / (1 + np.exp(-2 * margin))


def extract_main_text(df: DataFrame, html: str = "html", trees: list[tuple[float, np.ndarray]] | None = None) -> DataFrame:
    """``df`` without ``html``, with ``text``: a line for each block of the article; empty for a NULL page or if there is none.

    A column of ``df`` named ``text`` is replaced. Markup may be broken in any way: unclosed
    elements end with the page, an unclosed comment hides the rest of it, and the time
    grows with the page's length.
    """
    spark = df.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(trees or fit_trees(spark))

    def texts(pages: list[str | None]) -> list[str]:
        parsed = [Page(p or "") for p in pages]
        found = [p.features() for p in parsed]
        all_chances = chances(shared.value, np.concatenate([x for _, x in found]))
        ends = np.cumsum([len(b) for b, _ in found])
        return [p.main_text(b, all_chances[e - len(b):e]) for p, (b, _), e in zip(parsed, found, ends)]

    others = [c for c in df.columns if c not in (html, "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 256):
                part = batch.slice(a, 256)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts(part.column(len(others)).to_pylist()), pa.string())], [*others, "text"])

    schema = df.select(*others, F.lit("").alias("text")).schema
    return df.select(*others, df[html].cast("string").alias("_html")).mapInArrow(run, schema)
