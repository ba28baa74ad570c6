"""The main text of web pages, by a graphical model over the tree of their elements.

Every element that can hold a block of text either belongs to the article or not.  How
well each label suits an element follows from its tag, the words of its class, id and
role, and how much text and how many links it holds.  Potentials between parents and
children make labels agree along the tree.  Sum-product messages, first from the leaves
up and then from the root down, turn both into each element's exact probability.  All of
it is counted on labelled pages.

The trees of many pages form one forest, through which messages pass a level at a time.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.labelled_pages import labelled_pages
from skein.llm.textbytes import slices

#: Elements that are part of a line of text.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt
                   ruby s samp small span strike strong sub sup time tt u var wbr""".split())
#: Elements without content, and those whose content is never text of the page.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("""audio button canvas head iframe math noscript object script select style svg template textarea
                   title video""".split())
#: Elements that end when another one of their group begins, up to the one that holds them.
SIBLINGS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
            "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}),
            "th": ({"td", "th"}, {"table", "tr"})}
#: Bytes of pages whose trees are handled together.
FOREST_BYTES = 1 << 22


class Tree(HTMLParser):
    """A page as block elements in page order, parents first, and its blocks of text.

    Elements that lack their end tags end where browsers end them."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.depth, self.named, self.label = [-1], [0], [["tag page"]], [0]
        self.blocks: list[tuple[int, str]] = []
        self.linked: Counter[int] = Counter()
        self._open: list[tuple[str, int]] = [("page", 0)]
        self._text: list[str] = []
        self._links = self._hidden = 0
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.blocks.append((self._open[-1][1], text))
        self._text = []

    def _end(self, at: int) -> None:
        """End the open elements from number ``at`` on."""
        ended = self._open[at:]
        if any(tag not in INLINE for tag, _ in ended):
            self._end_block()
        self._links -= sum(tag == "a" for tag, _ in ended)
        self._hidden -= sum(tag in HIDDEN for tag, _ in ended)
        del self._open[at:]

    def _last(self, tags: set[str], within: set[str]) -> int | None:
        """The outermost open element of ``tags`` that no element of ``within`` parts from here."""
        found = None
        for at in range(len(self._open) - 1, 0, -1):
            if self._open[at][0] in within:
                break
            if self._open[at][0] in tags:
                found = at
        return found

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            if tag == "br":
                self._text.append(" ")
            elif tag not in VOID:
                self._open.append((tag, self._open[-1][1]))
                self._links += tag == "a"
            return
        if tag == "body" and (at := self._last({"head"}, set())):
            self._end(at)
        if at := self._last(*SIBLINGS.get(tag, ({"p"}, {"table", "td", "th", "li", "div"}))):
            self._end(at)
        self._end_block()
        if tag in VOID:
            return
        given = dict(attrs)
        words = " ".join(given.get(x) or "" for x in ("class", "id", "role")).lower()
        above = self._open[-1][1]
        self._open.append((tag, len(self.parent)))
        self._hidden += tag in HIDDEN
        self.parent.append(above)
        self.depth.append(self.depth[above] + 1)
        self.named.append([f"tag {tag}", *{f"word {x}" for x in re.findall("[a-z]+", words)}])
        self.label.append(int(given.get("data-main") or self.label[above]))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        # An inline element doesn't end the block that it is in.
        for at in range(len(self._open) - 1, 0, -1):
            if self._open[at][0] == tag:
                return self._end(at)
            if tag in INLINE and self._open[at][0] not in INLINE:
                return None

    def handle_data(self, data: str) -> None:
        if not self._hidden:
            self._text.append(data)
            if self._links:
                self.linked[self._open[-1][1]] += len(data)

    def features(self) -> list[list[str]]:
        """What is known of each element."""
        chars, links, ends = [0] * len(self.parent), [0] * len(self.parent), [0] * len(self.parent)
        for node, text in self.blocks:
            chars[node] += len(text)
            ends[node] += text[-1] in ".!?"
        for node, count in self.linked.items():
            links[node] += count
        for node in range(len(self.parent) - 1, 0, -1):
            for count in (chars, links, ends):
                count[self.parent[node]] += count[node]
        return [[*named, f"length {min(c.bit_length() // 2, 6)}", f"links {min(4 * k // (c + 1), 3)}",
                 f"sentences {min(e, 1)}"] for named, c, k, e in zip(self.named, chars, links, ends)]


class Forest:
    """The elements of many pages, one tree after the other."""

    def __init__(self, trees: list[Tree]):
        first = np.cumsum([0, *(len(x.parent) for x in trees)])
        depth = np.concatenate([x.depth for x in trees])
        self.parent = np.concatenate([np.array(x.parent) + at for x, at in zip(trees, first)])
        self.label = np.concatenate([x.label for x in trees])
        self.features = [x for tree in trees for x in tree.features()]
        order = np.argsort(depth, kind="stable")
        self.levels = np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)

    def marginals(self, suits: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The probability of label 1 for each element, and those of all pairs of labels of
        its parent and itself.  ``suits`` are log-odds of single labels, ``pairs`` log potentials."""
        belief, up = np.zeros((len(suits), 2)), np.zeros((len(suits), 2))
        belief[:, 1] = suits
        for level in self.levels[:0:-1]:
            up[level] = np.logaddexp.reduce(pairs + belief[level, None, :], axis=2)
            np.add.at(belief, self.parent[level], up[level])
        belief[self.levels[0], 1] = -1e9  # A page as a whole is more than its article.
        both = np.zeros((len(suits), 2, 2))
        for level in self.levels[1:]:
            above = (belief[self.parent[level]] - up[level])[:, :, None] + pairs
            both[level] = above + belief[level, None, :]
            belief[level] += np.logaddexp.reduce(above, axis=1)
        both = np.exp(both - both.max((1, 2), keepdims=True))
        belief = np.exp(belief - belief.max(1, keepdims=True))
        return belief[:, 1] / belief.sum(1), both / both.sum((1, 2), keepdims=True)


class PageModel:
    """How well features suit the article, and how well the labels of parent and child go
    together: the weights under which the labels of ``pages`` are likeliest.

    Each step moves the weights by what the labels hold beyond what the messages expect;
    ``ridge`` keeps weights of rare features small."""

    def __init__(self, pages: Iterable[str], steps: int = 150, ridge: float = 0.5):
        forest = Forest([Tree(x) for x in pages])
        names = sorted({name for x in forest.features for name in x})
        number = {name: i for i, name in enumerate(names)}
        row = np.repeat(np.arange(len(forest.features)), [len(x) for x in forest.features])
        cell = np.array([number[name] for x in forest.features for name in x])
        child = forest.parent >= 0
        child[forest.levels[0]] = False
        true_pairs = np.zeros((2, 2))
        np.add.at(true_pairs, (forest.label[forest.parent[child]], forest.label[child]), 1)

        weight, pace, spread = np.zeros(len(names) + 4), 0.0, 0.0
        for step in range(1, steps + 1):
            suits = np.bincount(row, weight[cell], len(forest.features))
            main, both = forest.marginals(suits, weight[-4:].reshape(2, 2))
            slope = np.concatenate([np.bincount(cell, (forest.label - main)[row], len(names)),
                                    (true_pairs - both[child].sum(0)).ravel()]) - ridge * weight
            pace, spread = 0.9 * pace + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
            weight += 0.15 * pace / (1 - 0.9**step) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        self.weights, self.pairs = dict(zip(names, weight.tolist())), weight[-4:].reshape(2, 2)

    def main(self, trees: list[Tree]) -> np.ndarray:
        """The probability of each element of all ``trees`` that it belongs to the article."""
        forest = Forest(trees)
        suits = np.array([sum(self.weights.get(name, 0.0) for name in x) for x in forest.features])
        return forest.marginals(suits, self.pairs)[0]


def main_texts(pages: list[str | None], model: PageModel) -> list[str]:
    """The main text of each page: its blocks in page order, joined by line feeds."""
    trees = [Tree(x or "") for x in pages]
    main, at, found = model.main(trees) >= 0.5, 0, []
    for tree in trees:
        found.append("\n".join(text for node, text in tree.blocks if main[at + node]))
        at += len(tree.parent)
    return found


def extract_main_text(pages: DataFrame, model: PageModel | None = None) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for each row of ``pages``
    (``page_id``, ``url``, ``html``): the article without menus, headers, footers,
    sidebars, notices, adverts, forms, scripts, styles and comments.

    In a block of text, white space becomes one space; character references are decoded.
    ``model`` is fitted on the labelled pages of this library if none is given.  Null and
    empty pages have an empty text, repeated rows are kept, other columns are ignored, and
    an empty table gives an empty result.
    """
    model = model or PageModel(labelled_pages())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "html", FOREST_BYTES):
            texts = pa.array(main_texts(part.column("html").to_pylist(), model), pa.string())
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), texts],
                                             ["page_id", "url", "text"])

    return (pages.select(F.col("page_id").cast("bigint"), "url", "html")
            .mapInArrow(run, "page_id bigint, url string, text string")
            .withColumn("n_chars", F.length("text").cast("bigint")))


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
