"""Main text of web pages by a tree-structured graphical model.

Every element of a page is a node with one of three states: it is part of the main
text, part of something else such as a menu, or a frame that holds both.
Its tag, the words in its class, id and role, the length of its text, its last
character and how much of it is links are evidence; potentials between parent and
child let that evidence spread.
Messages go from the leaves up and from the root down, which gives the exact
marginal of every node.  All probabilities are counted on labelled
pages.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm.page_examples import example_pages
from meteolake.llm.tables import read_table

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark",
          "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img"}
# Elements whose text is never shown as part of the page.
UNSEEN = {"script", "style", "noscript", "template", "head", "title", "textarea", "select", "button", "svg", "iframe"}
# An opening tag ends an open element of the same group, up to the element that holds the group.
ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
        "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}
# Words in class, id and role that mean the same.
MEANINGS = {
    "advert": "ad ads advert adverts advertisement advertising adsense banner promo promotion sponsor sponsored",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs header masthead toolbar tabs pagination pager",
    "footer": "footer imprint copyright legal disclaimer",
    "aside": "sidebar aside related recommended popular widget widgets rail teaser share social",
    "notice": "cookie cookies consent notice alert popup modal newsletter subscribe signup login overlay",
    "comment": "comment comments reply replies discussion disqus feedback reviews",
    "main": "article content main post entry story body text",
}
_MEANING = {word: meaning for meaning, words in MEANINGS.items() for word in words.split()}
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*?)(?:>|\Z)", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
_PART = re.compile(r"[a-z]+")


class Page:
    """Elements of a page in order of appearance, and its pieces of text."""

    def __init__(self, source: str):
        self.parents, self.tags, self.names, self.labels = [-1], ["#page"], [()], [None]
        self.texts: list[tuple[int, int, str]] = []   # element, block, text
        self._open, self._block, at = [0], 0, 0
        self._tags = Counter()  # how many elements of each tag are open
        while at < len(source):
            found = _TOKEN.search(source, at)
            self._text(source[at:found.start() if found else len(source)])
            if not found:
                break
            at = found.end()
            if found[2]:
                tag = found[2].lower()
                if found[1]:
                    self._close(tag)
                else:
                    self._start(tag, found[3])
                    if tag in ("script", "style", "textarea", "title"):
                        end = re.compile(f"</{tag}", re.I).search(source, at)
                        at = end.start() if end else len(source)
        if "body" not in self.tags:
            self.tags[0] = "body"

    def _text(self, text: str) -> None:
        if text:
            self.texts.append((self._open[-1], self._block, html.unescape(text)))

    def _end(self, tags: set[str], within: set[str]) -> None:
        """Closes the innermost open element of ``tags``, unless one of ``within`` is nearer."""
        if not any(self._tags[tag] for tag in tags):
            return
        for i in range(len(self._open) - 1, 0, -1):
            tag = self.tags[self._open[i]]
            if tag in tags:
                self._cut(i)
                return
            if tag in within:
                return

    def _cut(self, i: int) -> None:
        self._tags.subtract(self.tags[node] for node in self._open[i:])
        del self._open[i:]

    def _start(self, tag: str, attributes: str) -> None:
        if tag not in INLINE:
            self._block += 1
            if tag not in VOID:
                self._end({"p"}, {"table", "button", "td", "th"})
        if tag in ENDS:
            self._end(*ENDS[tag])
        if tag in VOID:
            return
        given = {n.lower(): a or b or c for n, a, b, c in _ATTRIBUTE.findall(attributes)} if "=" in attributes else {}
        self.parents.append(self._open[-1])
        self.tags.append(tag)
        self.names.append(tuple({_MEANING.get(p, p) for n in ("class", "id", "role") for p in _PART.findall(given.get(n, "").lower())}))
        self.labels.append(given.get("data-label"))
        self._open.append(len(self.tags) - 1)
        self._tags[tag] += 1

    def _close(self, tag: str) -> None:
        if tag not in INLINE:
            self._block += 1
        for i in range(len(self._open) - 1, 0, -1) if self._tags[tag] else ():
            if self.tags[self._open[i]] == tag:
                self._cut(i)
                return

    def evidence(self) -> list[list[str]]:
        """What is seen of each element: its tag, the words that name it, its text's length and end, and its share of linked text.

        Inline elements belong to the text around them, so only names tell of them.
        """
        n = len(self.tags)
        size, linked, own, last = [0] * n, [0] * n, [0] * n, [""] * n
        for node, _, text in self.texts:
            text = text.strip()
            size[node] += len(text)
            while self.tags[node] in INLINE:
                node = self.parents[node]
            if text:
                own[node] += len(text)
                last[node] = text[-1]
        for node in range(n - 1, 0, -1):
            if self.tags[node] == "a":
                linked[node] = size[node]
            size[self.parents[node]] += size[node]
            linked[self.parents[node]] += linked[node]
        seen = []
        for node, tag in enumerate(self.tags):
            found = [f"name {name}" for name in self.names[node]]
            if tag not in INLINE:
                found.append(f"tag {tag}")
                if 2 * linked[node] > size[node]:
                    found.append("linked")
                if own[node] >= 80:
                    found.append("long")
                elif own[node]:
                    found.append(f"short, {'a sentence' if last[node] in '.!?…:' else 'no sentence'}")
            seen.append(found)
        return seen


FRAME, MAIN, OTHER = range(3)
STATES = {"main": MAIN, "other": OTHER}


def states_of(page: Page) -> list[int]:
    """The state of each element of a labelled page."""
    states = [FRAME]
    for label, parent in zip(page.labels[1:], page.parents[1:]):
        states.append(STATES[label] if label else states[parent])
    return states


class ContentModel:
    """The tree model, with probabilities counted on labelled pages."""

    def __init__(self, pages: Iterable[str]):
        seen, nodes, children = defaultdict(Counter), Counter(), Counter()
        for source in pages:
            page = Page(source)
            states = states_of(page)
            nodes.update(states)
            children.update((states[p], c) for p, c in zip(page.parents[1:], states[1:]))
            for state, evidence in zip(states, page.evidence()):
                seen[state].update(evidence)
        #: P(evidence | state) of each piece of evidence
        self.weights = {e: [(seen[s][e] + 0.3) / (nodes[s] + 1) for s in range(3)] for e in set().union(*seen.values())}
        #: P(state of a child | state of its parent)
        self.spread = [[(children[p, c] + 0.1) / (sum(children[p, x] for x in range(3)) + 0.3) for c in range(3)] for p in range(3)]

    def evidence_of(self, page: Page) -> list[list[float]]:
        """The probability of what is seen of each element under each state, up to a factor."""
        own = []
        for seen in page.evidence():
            x = y = z = 1.0
            for e in seen:
                if e in self.weights:
                    a, b, c = self.weights[e]
                    most = max(a, b, c)
                    x, y, z = x * a / most, y * b / most, z * c / most
            own.append([x + 1e-12, y + 1e-12, z + 1e-12])
        return own

    def marginals(self, page: Page) -> list[list[float]]:
        """Probabilities of the states of each element."""
        # Unnamed inline elements are part of the text around them and share its state.
        joined = [t in INLINE and not names for t, names in zip(page.tags, page.names)]
        (aa, ab, ac), (ba, bb, bc), (ca, cb, cc) = self.spread
        parents, n = page.parents, len(page.tags)
        # Upward: ``up`` collects an element's evidence and its children's messages, ``sent`` is its own message.
        up, sent = self.evidence_of(page), [[1.0] * 3] * n
        for node in range(n - 1, 0, -1):
            x, y, z = up[node]
            sent[node] = x, y, z = (x, y, z) if joined[node] else (aa * x + ab * y + ac * z, ba * x + bb * y + bc * z, ca * x + cb * y + cc * z)
            parent = up[parents[node]]
            x, y, z = parent[0] * x, parent[1] * y, parent[2] * z
            most = max(x, y, z)
            parent[:] = x / most + 1e-200, y / most + 1e-200, z / most + 1e-200
        # Downward: what the parent believes without this child's message, passed through the potentials.
        belief = up
        for node in range(1, n):
            x, y, z = belief[parents[node]]
            if not joined[node]:
                x, y, z = (b / s for b, s in zip((x, y, z), sent[node]))
                x, y, z = (b * u for b, u in zip((aa * x + ba * y + ca * z, ab * x + bb * y + cb * z, ac * x + bc * y + cc * z), up[node]))
            total = x + y + z
            belief[node] = [x / total, y / total, z / total]
        total = sum(belief[0])
        belief[0] = [b / total for b in belief[0]]
        return belief

    def main_text(self, source: str) -> str:
        """Text of the elements that are more likely main text than not, blocks joined by a space."""
        page = Page(source)
        likely = self.marginals(page)
        unseen = [False] * len(likely)
        for node in range(1, len(likely)):
            unseen[node] = unseen[page.parents[node]] or page.tags[node] in UNSEEN
        blocks: dict[int, list[str]] = {}
        for node, block, text in page.texts:
            if likely[node][MAIN] > 0.5 and not unseen[node]:
                blocks.setdefault(block, []).append(text)
        return " ".join(t for parts in blocks.values() if (t := " ".join("".join(parts).split())))


def extract_main_text(pages: DataFrame, training: Iterable[str] | None = None) -> DataFrame:
    """``page_id, url, text, n_chars``: the main text of every page's whole html.

    ``training`` are labelled pages like those of :func:`example_pages`.  Null
    and empty pages, and pages without main text, have an empty text.  Broken
    markup is read as far as it goes.
    """
    model = ContentModel(training or example_pages())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [model.main_text(h.as_py() or "") for h in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                                              pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    wanted = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                          F.col("html").cast("string").alias("html"))
    return wanted.mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages."""
    return extract_main_text(read_table(spark, folder, "pages"))
