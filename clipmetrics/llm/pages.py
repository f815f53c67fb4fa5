"""Main text of web pages from a tree-structured graphical model over their elements.

Each block element of a page is a node that is either content or not. What an element looks like (the tag of a part,
the words of its class, id and role, how long its text is and how much of it is links) speaks for one or the other,
and so does what its parent is. Sum-product messages, from the leaves up and from the root down, give each element's
exact marginal. The text of elements that are more likely content than not is the page's main text.

The potentials are frequencies in labelled pages (``page_samples`` or the caller's own).
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from math import exp, log

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements without text to read that run to their end tag, whatever markup stands in them.
RAW = "script style noscript iframe textarea title"
#: Elements that hide all elements in them. They end with the element around them, if not before.
SILENT = "template svg object select option canvas audio video annotation annotation-xml"
#: Elements that run on within a line of text.
INLINE = (
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var wbr "
    "math maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle "
    "msub msubsup msup mtable mtd mtext mtr munder munderover semantics"
)
#: Elements that divide a page. Others, unless they have a name of their own, mostly are what their parent is.
PARTS = "article aside body dialog fieldset footer form head header main nav section"
VOID = "area base br col embed hr img input link meta param source track wbr"
#: What an opening tag ends if it is still open: the tags on the right.
ENDS = {
    "li": "li p", "dt": "dt dd p", "dd": "dt dd p", "tr": "tr td th p", "td": "td th p", "th": "td th p",
    "tbody": "tr td th thead tbody p", "body": "head",
}

_INLINE, _PARTS, _VOID, _SILENT = (frozenset(x.split()) for x in (INLINE, PARTS, VOID, SILENT))
_SPACE = frozenset(["br", "mspace", "mtd"])
_ENDS = {k: frozenset(v.split()) for k, v in ENDS.items()}
_PARAGRAPH = frozenset(["p"])
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(" + "|".join(RAW.split()) + r")(?=[\s/>])[^>]*>"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>=]|=\s*(?:"[^"]*"|'[^']*')?)*+)>|<[a-z/!?][^>]*(?:>|\Z)""", re.IGNORECASE | re.DOTALL,
)
_RAW_END = {tag: re.compile(rf"</{tag}\s*>|\Z", re.IGNORECASE) for tag in RAW.split()}
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")


class Page:
    """The block elements of a page (parent, tag, words of its names) and its runs of text (element, text)."""

    def __init__(self, source: str):
        self.parents, self.tags, self.names = [-1], ["html"], [frozenset()]
        self.length, self.linked = [0], [0]
        self.runs: list[tuple[int, str]] = []
        self._build(source)

    def _build(self, source: str) -> None:
        stack, at, said, links = [0], 0, [], 0
        hidden: list[str] = []  # a silent element and what is open in it
        while m := _MARKUP.search(source, at):
            if m.start() > at and not hidden:
                said.append(source[at : m.start()])
                if links:
                    self.linked[stack[-1]] += m.start() - at
            at = m.end()
            if m[1]:
                if "svg" not in hidden or not m[0].endswith("/>"):
                    at = _RAW_END[m[1].lower()].search(source, at).end()
                continue
            tag = (m[3] or "").lower()
            if hidden and m[2] and tag not in hidden and any(self.tags[k] == tag for k in stack[1:]):
                hidden.clear()
            elif hidden or tag in _SILENT:
                if tag == "option" and hidden[-1:] == ["option"] or m[2] and tag in hidden:
                    while hidden.pop() != tag:
                        pass
                if tag and not m[2] and tag not in _VOID and not (m[0].endswith("/>") and "svg" in (tag, *hidden)):
                    hidden.append(tag)
                continue
            if not tag or tag in _INLINE:
                if tag == "a":
                    links = 0 if m[2] else 1
                elif tag in _SPACE:
                    said.append(" ")
                continue
            self._run(stack[-1], said)
            links = 0
            if m[2]:
                if any(self.tags[k] == tag for k in stack[1:]):
                    while self.tags[stack.pop()] != tag:
                        pass
                continue
            if tag in ("html", "meta", "link", "base"):
                continue
            closes = _ENDS.get(tag, _PARAGRAPH)
            while len(stack) > 1 and self.tags[stack[-1]] in closes:
                stack.pop()
            self.parents.append(stack[-1])
            self.tags.append(tag)
            self.names.append(frozenset(_WORD.findall(" ".join(a or b or c for a, b, c in _NAMES.findall(m[4])).lower())) if "=" in m[4] else frozenset())
            self.length.append(0)
            self.linked.append(0)
            if tag not in _VOID:
                stack.append(len(self.tags) - 1)
        if not hidden:
            said.append(source[at:])
        self._run(stack[-1], said)

    def _run(self, element: int, said: list[str]) -> None:
        text = " ".join(html.unescape("".join(said)).split())
        said.clear()
        if text:
            self.runs.append((element, text))
            self.length[element] += len(text)

    def divides(self, k: int) -> bool:
        return self.tags[k] in _PARTS or bool(self.names[k])

    def features(self, k: int) -> Iterator[str]:
        if self.divides(k):
            yield f"tag {self.tags[k]}"
            yield from (f"name {name}" for name in self.names[k])
        n = self.length[k]
        yield f"length {n.bit_length() // 2 if n else -1}"
        if n:
            yield f"links {min(self.linked[k] * 4 // n, 4)}"


class ContentModel:
    """Log-potentials of elements and of parent and child, from frequencies in labelled pages."""

    def __init__(self, labelled: Iterable[tuple[str, frozenset[str]]]):
        """``labelled``: page source, and the names of elements that are content with all that is in them, except
        elements inside with the name ``skipped``."""
        seen, pairs, totals = (Counter(), Counter()), Counter(), [0, 0]
        for source, names in labelled:
            page, labels = Page(source), []
            for k, parent in enumerate(page.parents):
                up = labels[parent] if parent >= 0 else 0
                own = int((up or bool(page.names[k] & names)) and "skipped" not in page.names[k])
                labels.append(own)
                if parent >= 0:
                    pairs[page.divides(k), up, own] += 1
                totals[own] += 1
                seen[own].update(f for f in page.features(k) if f not in ("name skipped", *(f"name {i}" for i in names)))
        self.odds = {f: log((seen[1][f] + 0.2) / (totals[1] + 1)) - log((seen[0][f] + 0.2) / (totals[0] + 1)) for f in {*seen[0], *seen[1]}}
        self.steps = [[[(pairs[d, a, b] + 0.01) / (pairs[d, a, 0] + pairs[d, a, 1] + 0.02) for b in (0, 1)] for a in (0, 1)] for d in (False, True)]

    def marginals(self, page: Page) -> list[float]:
        """The chance of each element to be content: one pass of messages up the tree and one down."""
        n, odds = len(page.parents), self.odds
        steps = [self.steps[page.divides(k)] for k in range(n)]
        # Each element's evidence as a ratio content : not content, then with that of all below it.
        own = [exp(max(-30.0, min(30.0, sum(odds.get(f, 0.0) for f in page.features(k))))) for k in range(n)]
        up = [1.0] * n
        for k in range(n - 1, 0, -1):
            r, step = own[k], steps[k]
            up[k] = (step[1][0] + step[1][1] * r) / (step[0][0] + step[0][1] * r)
            p = page.parents[k]
            own[p] = max(1e-100, min(1e100, own[p] * up[k]))
        belief = [0.0] * n
        belief[0] = 0.05 * own[0] / (1 + 0.05 * own[0])
        for k in range(1, n):
            # What the parent believes without this child, carried down to it.
            b, step = belief[page.parents[k]], steps[k]
            rest = b / up[k] / (b / up[k] + (1 - b)) if b < 1 else 1.0
            down = (rest * step[1][1] + (1 - rest) * step[0][1]) / (rest * step[1][0] + (1 - rest) * step[0][0])
            belief[k] = down * own[k] / (1 + down * own[k])
        return belief

    def extract(self, source: str | None) -> str:
        page = Page(source or "")
        chance = self.marginals(page)
        return "\n".join(text for k, text in page.runs if chance[k] > 0.5)


def main_text(source: Column, model: ContentModel) -> Column:
    """Column with the main text of each whole page: its blocks in page order, one line each.

    Character references are decoded and white space inside a block is one space. A null or empty page, and one
    without content, gives an empty text. Pages that break off or leave elements open are read as far as they go.
    """

    @F.arrow_udf("string")
    def text(pages: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in pages:
            yield pa.array([model.extract(x.as_py()) for x in batch], pa.string())

    return text(source)
