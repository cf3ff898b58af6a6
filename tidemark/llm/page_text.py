"""Main text of web pages by a graphical model over the element tree.

Every block element is main text or not. Its tag, names, links and length speak for
one or the other, and potentials between parent and child carry this along the
tree: messages pass from the leaves to the root and back, which gives each element its
probability in linear time. The weights are learned from labelled pages.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.page_examples import example_pages

OTHER = r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)"
NAME = r"<(/?)([a-zA-Z][^\s/>]*+)"
#: A quote only opens a value after an equals sign; anywhere else it is an ordinary character.
MARKUP = re.compile(rf"{OTHER}|{NAME}((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)>", re.S)
#: For the rest of a page in which a quoted value never ends.
LOOSE_MARKUP = re.compile(rf"{OTHER}|{NAME}([^>]*+)(?:>|\Z)", re.S)
TAG_START = re.compile(r"</?[a-zA-Z]")
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
LABEL = re.compile(r"data-label=\"(\w+)\"")
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big cite code data dfn em font i ins kbd label mark q rp rt ruby s samp small span strike "
             "strong sub sup time tt u var del "
             "math annotation annotation-xml maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom "
             "mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics".split())
#: Elements whose content is never text of the page.
UNSEEN = set("script style template noscript head title textarea select button option svg iframe object canvas video audio "
             "annotation annotation-xml".split())
#: Elements whose content is not parsed as markup.
RAW = set("script style textarea title iframe noscript".split())
#: What may stand in a head; anything else ends it.
IN_HEAD = set("base basefont bgsound link meta title noscript noframes style script template".split())
#: Drawings and formulas: in them "/>" closes an element, and an opening tag of the second ends them.
FOREIGN = ("svg", "math")
ENDS_FOREIGN = set("blockquote body center dd div dl dt h1 h2 h3 h4 h5 h6 head hr li menu ol p pre table ul".split())
#: An opening tag of these ends an open paragraph.
ENDS_PARAGRAPH = set("address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header "
                     "hr main menu nav ol p pre section table ul".split())
#: An opening tag of the first ends an open one of the second, up to the given container.
SIBLINGS = {"li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
            "tr": (("tr",), ("table",)), "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table"))}
PAGE = ("#page", "html", "body")
PARAGRAPHS = set("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre td th tr tbody table ul ol dl figcaption".split())


@dataclass
class Element:
    """A block element; ``parent`` is its place in the page's list of elements."""
    tag: str
    parent: int
    names: list[str] = field(default_factory=list)
    label: str = ""
    text: int = 0
    linked: int = 0


class Markup:
    """Finds a page's tags and comments one after the other, in time linear in its length."""

    def __init__(self, page: str):
        self.page = page
        self.pattern = MARKUP

    def following(self, at: int) -> re.Match | None:
        while (at := self.page.find("<", at)) >= 0:
            if match := self.pattern.match(self.page, at):
                return match
            if self.pattern is MARKUP and TAG_START.match(self.page, at):
                self.pattern = LOOSE_MARKUP
            else:
                at += 1
        return None


def parse_page(page: str) -> tuple[list[Element], list[tuple[int, str]]]:
    """Block elements, parents first, and the text blocks with their element, in page order.

    Unclosed and stray tags are treated as browsers do in the common cases.
    """
    elements, blocks = [Element("#page", -1)], []
    stack: list[tuple[str, int]] = [("#page", 0)]  # open tags and the block element each is in
    opened: Counter[str] = Counter()               # how many of each tag are on the stack
    markup = Markup(page)
    pieces: list[str] = []
    unseen = at = links = 0

    def close_block() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            blocks.append((stack[-1][1], text))

    def pop_to(depth: int) -> None:
        nonlocal unseen, links
        if any(tag not in INLINE for tag, _ in stack[depth:]):
            close_block()
        for tag, _ in stack[depth:]:
            opened[tag] -= 1
            unseen -= tag in UNSEEN
            links -= tag == "a"
        del stack[depth:]

    def pop_open(tags: tuple[str, ...], limits: tuple[str, ...]) -> None:
        if not any(opened[tag] for tag in tags):
            return None
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth][0] in tags:
                return pop_to(depth)
            if stack[depth][0] in limits:
                return None

    def text_until(end: int) -> None:
        if end > at and not unseen:
            piece = page[at:end]
            pieces.append(piece)
            size = len(piece.strip())
            element = elements[stack[-1][1]]
            element.text += size
            element.linked += size if links else 0

    while match := markup.following(at):
        if stack[-1][0] == "head" and page[at:match.start()].strip():
            pop_to(len(stack) - 1)
        text_until(match.start())
        at = match.end()
        tag = (match[2] or "").lower()
        if not tag:
            continue
        if match[1]:
            if not opened[tag]:
                continue
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == tag:
                    pop_to(depth)
                    break
                if tag in INLINE and stack[depth][0] not in INLINE:
                    break
            continue
        if stack[-1][0] == "head" and tag not in IN_HEAD:
            pop_to(len(stack) - 1)
        if tag in ENDS_FOREIGN:
            pop_open(FOREIGN, ("foreignobject", "desc", "annotation-xml", "mi", "mo", "mn", "ms", "mtext"))
        if tag in ENDS_PARAGRAPH:
            pop_open(("p",), ("table", "td", "th", "button", "object"))
        if tag in SIBLINGS:
            pop_open(*SIBLINGS[tag])
        if tag in VOID:
            if tag == "hr":
                close_block()
            elif tag == "br" and not unseen:
                pieces.append(" ")
            continue
        if match[3].endswith("/") and (tag in FOREIGN or any(opened[name] for name in FOREIGN)):
            continue
        if tag in INLINE:
            stack.append((tag, stack[-1][1]))
        else:
            close_block()
            names = " ".join(filter(None, (x for found in NAMES.findall(match[3]) for x in found)))
            label = LABEL.search(match[3])
            elements.append(Element(tag, stack[-1][1], re.findall(r"[a-z]+", names.lower()), label[1] if label else ""))
            stack.append((tag, len(elements) - 1))
        opened[tag] += 1
        unseen += tag in UNSEEN
        links += tag == "a"
        if tag in RAW:
            end = re.compile(f"</{tag}[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            pop_to(len(stack) - 1)
    if stack[-1][0] == "head" and page[at:].strip():
        pop_to(len(stack) - 1)
    text_until(len(page))
    close_block()
    return elements, blocks


def _features(elements: list[Element]) -> list[list[str]]:
    """Names of what speaks for or against each element; text and links count with everything below."""
    text, linked = [e.text for e in elements], [e.linked for e in elements]
    for i in range(len(elements) - 1, 0, -1):
        text[elements[i].parent] += text[i]
        linked[elements[i].parent] += linked[i]
    found = []
    for e, size, links in zip(elements, text, linked):
        # Paragraphs are alike in and around an article; what decides is where they stand.
        kind = ["paragraph"] if e.tag in PARAGRAPHS else ["part", f"tag {e.tag}"]
        if e.tag in PARAGRAPHS and elements[e.parent].tag in PAGE:
            kind = ["bare paragraph"]  # nothing above tells what it belongs to
        share = 4 * links // max(1, size)
        # Plain paragraphs say nothing, or many of them would outvote the element that they stand in.
        if kind != ["paragraph"] or share:
            kind = [*kind[1:], f"{kind[0]} links {share}"]
        else:
            kind = []
        found.append([*kind, *(f"name {name}" for name in e.names)])
    return found


@dataclass
class PageModel:
    """Weights of features, and of equal labels of parent and child by the child's kind."""
    weights: dict[str, float] = field(default_factory=dict)
    ties: dict[tuple[bool, int, int], float] = field(default_factory=dict)

    def shares(self, kind: bool) -> list[float]:
        """How a parent of either label deals labels to its children, so that a child without evidence tells it nothing."""
        raw = [[math.exp(self.ties.get((kind, a, b), 0.0)) for b in (0, 1)] for a in (0, 1)]
        return [x / sum(row) for row in raw for x in row]

    def beliefs(self, elements: list[Element]) -> tuple[list[float], list[tuple[float, float, float, float]]]:
        """Probability of main text per element, and of each pair of labels with its parent."""
        weight = self.weights.get
        own = [math.exp(max(-30.0, min(30.0, sum(weight(f, 0.0) for f in found)))) for found in _features(elements)]
        tie = {kind: self.shares(kind) for kind in (False, True)}
        kinds = [tie[e.tag in PARAGRAPHS] for e in elements]
        below = [(1 / (1 + x), x / (1 + x)) for x in own]   # own evidence and messages from children
        upward = [(1.0, 1.0)] * len(elements)
        for i in range(len(elements) - 1, 0, -1):
            t, (no, yes) = kinds[i], below[i]
            a, b = t[0] * no + t[1] * yes, t[2] * no + t[3] * yes
            upward[i] = a / (a + b), b / (a + b)
            p = elements[i].parent
            no, yes = below[p][0] * upward[i][0], below[p][1] * upward[i][1]
            below[p] = no / (no + yes), yes / (no + yes)
        belief, pairs = list(below), [(0.0,) * 4] * len(elements)
        for i in range(1, len(elements)):
            t, p = kinds[i], elements[i].parent
            no, yes = (max(belief[p][k], 1e-300) / max(upward[i][k], 1e-300) for k in (0, 1))  # the parent without this child
            joint = no * t[0] * below[i][0], no * t[1] * below[i][1], yes * t[2] * below[i][0], yes * t[3] * below[i][1]
            total = sum(joint)
            pairs[i] = tuple(x / total for x in joint)
            belief[i] = pairs[i][0] + pairs[i][2], pairs[i][1] + pairs[i][3]
        return [yes for _, yes in belief], pairs


def train(pages: list[str], rounds: int = 12) -> PageModel:
    """Fit to labelled pages by gradient steps on the likelihood of each page's labels."""
    model, spread = PageModel(), {}
    ready = []
    for page in pages:
        elements, _ = parse_page(page)
        gold = [0] * len(elements)
        for i, e in enumerate(elements[1:], 1):
            gold[i] = int(e.label == "main") if e.label else gold[e.parent]
        ready.append((elements, _features(elements), gold))

    def step(table: dict, key, slope: float) -> None:
        spread[key] = spread.get(key, 1e-3) + slope * slope
        table[key] = table.get(key, 0.0) * 0.9999 + 0.3 * slope / math.sqrt(spread[key])

    for _ in range(rounds):
        for elements, features, gold in ready:
            belief, pairs = model.beliefs(elements)
            for i, element in enumerate(elements):
                for name in features[i]:
                    step(model.weights, name, gold[i] - belief[i])
                if i:
                    kind, parent = element.tag in PARAGRAPHS, gold[element.parent]
                    excess = [(k == 2 * parent + gold[i]) - chance for k, chance in enumerate(pairs[i])]
                    for k, share in enumerate(model.shares(kind)):
                        step(model.ties, (kind, k // 2, k % 2), excess[k] - share * (excess[k & 2] + excess[k | 1]))
    return model


@lru_cache(maxsize=1)
def standard_model() -> PageModel:
    """The model trained on the package's own labelled pages."""
    return train(example_pages(600))


def main_text(page: str | None, model: PageModel) -> str:
    """Blocks of main text in page order, joined by an empty line."""
    if not page:
        return ""
    elements, blocks = parse_page(page)
    belief, _ = model.beliefs(elements)
    return "\n\n".join(text for element, text in blocks if belief[element] > 0.5)


def extract_main_text(pages: DataFrame, model: PageModel | None = None, id_column: str = "page_id",
                      url_column: str = "url", html_column: str = "html") -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    Character references are decoded and white space inside a block becomes one blank. Null and
    empty pages, and pages without main text, give an empty text. Rows are independent; nulls in
    id or address pass. Other columns are ignored.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model or standard_model())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [main_text(page, shared.value) for page in part.column(2).to_pylist()]
                yield pa.record_batch([part.column(0), part.column(1), pa.array(texts, pa.string()),
                                       pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    kinds = [pages.schema[c].dataType.simpleString() for c in (id_column, url_column)]
    return pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url"), F.col(html_column).alias("html")) \
        .mapInArrow(run, f"page_id {kinds[0]}, url {kinds[1]}, text string, n_chars long")
