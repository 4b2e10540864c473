"""The main text of web pages, found by a linear-chain conditional random field.

A page is read as a row of leaf blocks: stretches of text between block elements. Each block has features of its
ancestors (element names, words of class, id and role) and of its text, and neighbouring blocks influence each other.
Most of the features are the names themselves, so what they mean is learned. The model is trained on labelled pages when
the job starts, and pages are decoded by Viterbi where they lie.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkiln.llm.labelled_pages import PAGES, varied_pages
from eventkiln.llm.store import corpus_table

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^'">]|"[^"]*"|'[^']*')*+)(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_RESUME = re.compile(r"<(?:address|article|aside|blockquote|div|dl|fieldset|figure|footer|form|h[1-6]|header|main|nav|ol|p|pre|section|table|ul)\b", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements whose content is never text of the page.
HIDDEN = {"script", "style", "noscript", "template", "svg", "title", "textarea", "select", "iframe", "object"}
#: Elements inside a block of text.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q ruby rt rp s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that hold a paragraph or less.
LEAVES = set("blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li ol p pre table tbody td th tr ul".split())
VOID = set("area base col embed hr input link meta param source track".split())
LANDMARKS = {"article", "aside", "footer", "form", "header", "main", "nav", "section"}
#: Names that tell what an element is for.
ASIDE = set(
    "ad ads adv advert adverts advertisement aside banner breadcrumb breadcrumbs button comment comments complementary consent contentinfo cookie cookies "
    "copyright dialog disqus feedback footer form gdpr login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo promotion "
    "recommended related replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe tags toolbar widget".split()
)
CONTENT = set("article main content post entry story body text".split())


class Block(NamedTuple):
    """A leaf block: its text, its features, and whether it is marked as main text in a labelled page."""

    text: str
    features: tuple[str, ...]
    main: bool


class Element(NamedTuple):
    """An open element: its name, what its names tell, their words, whether it is marked as main text, and its number."""

    name: str
    kind: str
    words: frozenset[str]
    main: bool
    number: int


class Model(NamedTuple):
    """How much each feature speaks for main text, and what staying (both kinds) and changing add."""

    weights: dict[str, float]
    steps: tuple[tuple[float, float], tuple[float, float]]


def _words(name: str, attributes: str) -> frozenset[str]:
    """Words of an element's name, class, id and role; those of the whole page tell nothing about its parts."""
    if name in ("html", "body"):
        return frozenset()
    words = {w.lower() for names in _NAMES.findall(attributes) for w in _WORD.findall(names)}
    return frozenset(words | ({name} if name in LANDMARKS else set()))


def _kind(name: str, words: frozenset[str], above: str) -> str:
    """``aside``, ``content`` or what holds above; a header inside content belongs to it, and an article is content."""
    if name not in ("article", "main") and (words & ASIDE or ("header" in words and above != "content")):
        return "aside"
    return "content" if words & CONTENT else above


def _features(text: str, linked: int, path: list[Element], below: bool) -> tuple[str, ...]:
    """What is known of a block before the page has been read to its end."""
    kinds = {e.kind for e in path}
    last = path[-1].name if path else "none"
    found = ["any", f"in {path[-1].kind if path else 'open'}", f"tag {last if last in ('p', 'li', 'td', 'pre') else 'h' if re.fullmatch('h[1-6]', last) else 'other'}"]
    found += [f"under {k}" for k in ("aside",) if k in kinds]
    found.append("long" if len(text) > 60 else "short" if len(text) < 25 else "middle")
    found += ["below a first heading"] if below else []
    named = [e for e in path if e.words]
    found += sorted({f"name {w}" for e in named[-1:] for w in e.words} | {f"above {w}" for e in named[:-1] for w in e.words})
    if text[-1:] in ".!?":
        found.append("sentence")
    if linked > 0.6 * len(text):
        found.append("links")
    if re.search(r"©|\bcopyright\b|all rights reserved", text, re.I):
        found.append("legal")
    return tuple(found)


def _bulk(blocks: list[Block], paths: list[tuple[int, ...]]) -> list[Block]:
    """Adds whether a block stands in the innermost element that holds most of the page's running text.

    That counts for more where no element above the block has a name, so such blocks have features of their own.
    """
    sizes: dict[int, int] = {}
    total = 0
    for block, path in zip(blocks, paths):
        size = len(block.text) if "links" not in block.features and len(block.text) > 40 else 0
        total += size
        for element in path:
            sizes[element] = sizes.get(element, 0) + size
    best = max((e for e, size in sizes.items() if 2 * size > total), default=None)
    marked = []
    for block, path in zip(blocks, paths):
        where = "nowhere" if best is None else "in the bulk" if best in path else "off the bulk"
        named = any(f.startswith(("name ", "above ")) for f in block.features)
        marked.append(block._replace(features=(*block.features, where if named else f"{where} without a name")))
    return marked


def read_blocks(html: str) -> list[Block]:
    """The leaf blocks of a page in order; broken markup is read as far as it goes.

    Hidden elements that are never closed end where the next block element begins.
    """
    found: list[Block] = []
    path: list[Element] = []
    parts: list[str] = []
    linked, link, at, opened, below = 0, False, 0, 0, False
    places: list[tuple[int, ...]] = []

    def close() -> None:
        nonlocal linked, below
        text = " ".join(unescape("".join(parts)).split())
        if text:
            below = below or bool(path) and path[-1].name == "h1"
            found.append(Block(text, _features(text, linked, path, below), bool(path) and path[-1].main))
            places.append(tuple(e.number for e in path if e.name not in LEAVES))
        parts.clear()
        linked = 0

    while True:
        token = _TOKEN.search(html, at)
        piece = html[at : token.start() if token else len(html)]
        parts.append(piece)
        linked += len(piece) if link else 0
        if not token:
            break
        at = token.end()
        end, name, attributes = (token[1], token[2], token[3]) if token[2] else (token[4], token[5], token[6])
        if not name:
            continue
        name = name.lower()
        if name in HIDDEN:
            if not end and not attributes.endswith("/"):
                stop = re.compile(rf"</{name}\b[^>]*(?:>|\Z)", re.I).search(html, at)
                resume = None if stop else _RESUME.search(html, at)
                at = stop.end() if stop else resume.start() if resume else len(html)
            parts.append(" ")
        elif name in INLINE:
            if name == "br":
                parts.append(" ")
            elif name == "a":
                link = not end
        else:
            close()
            link = False
            if end:
                place = next((k for k in range(len(path) - 1, -1, -1) if path[k].name == name), None)
                if place is not None:
                    del path[place:]
            elif name not in VOID:
                if path and path[-1].name in ("p", "li", "td", "h1", "h2", "h3") and (path[-1].name == name or path[-1].name == "p"):
                    path.pop()
                main = ("data-main" in attributes or (bool(path) and path[-1].main)) and "data-rest" not in attributes
                opened += 1
                words = _words(name, attributes)
                path.append(Element(name, _kind(name, words, path[-1].kind if path else "open"), words, main, opened))
    close()
    return _bulk(found, places)


def train(pages: list[str], rounds: int = 200, rate: float = 0.3, penalty: float = 0.02) -> Model:
    """Fit the field to labelled pages by gradient ascent on their penalised log likelihood, all pages side by side.

    Features that occur on one page only are left out, so names of that page are not learned by heart.
    """
    labelled = [blocks for blocks in map(read_blocks, pages) if blocks]
    seen: dict[str, int] = {}
    for blocks in labelled:
        for feature in {f for b in blocks for f in b.features}:
            seen[feature] = seen.get(feature, 0) + 1
    names = {f: k for k, f in enumerate(sorted(f for f, n in seen.items() if n > 1))}
    length = max(map(len, labelled))
    x, y = np.zeros((len(labelled), length, len(names)), np.float32), np.zeros((len(labelled), length), int)
    there = np.zeros((len(labelled), length), bool)
    for row, blocks in enumerate(labelled):
        for place, block in enumerate(blocks):
            there[row, place], y[row, place] = True, block.main
            x[row, place, [names[f] for f in block.features if f in names]] = 1
    both = there[:, 1:] & there[:, :-1]
    true_steps = np.array([[(both & (y[:, :-1] == a) & (y[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)], float)
    weights, steps = np.zeros(len(names)), np.zeros((2, 2))
    speed_w, speed_s = np.full(len(names), 1e-6), np.full((2, 2), 1e-6)
    for _ in range(rounds):
        local = np.stack([np.ones(y.shape), np.exp(np.clip(x @ weights.astype(np.float32), -30, 30))], 2)
        local[~there] = 1
        moves = np.exp(steps)
        ahead, behind = local.copy(), np.ones_like(local)
        for k in range(1, length):
            ahead[:, k] *= np.where(both[:, k - 1, None], ahead[:, k - 1] @ moves, 1)
            ahead[:, k] /= ahead[:, k].sum(1, keepdims=True)
        for k in range(length - 2, -1, -1):
            behind[:, k] = np.where(both[:, k, None], (local[:, k + 1] * behind[:, k + 1]) @ moves.T, 1)
            behind[:, k] /= behind[:, k].sum(1, keepdims=True)
        belief = ahead * behind
        belief /= belief.sum(2, keepdims=True)
        pairs = ahead[:, :-1, :, None] * moves * (local[:, 1:] * behind[:, 1:])[:, :, None, :]
        pairs /= pairs.sum((2, 3), keepdims=True)
        slope_w = np.einsum("pkf,pk->f", x, np.where(there, y - belief[:, :, 1], 0), optimize=True) - penalty * weights
        slope_s = true_steps - pairs[both].sum(0) - penalty * steps
        speed_w, speed_s = speed_w + slope_w**2, speed_s + slope_s**2
        weights, steps = weights + rate * slope_w / np.sqrt(speed_w), steps + rate * slope_s / np.sqrt(speed_s)
    return Model({f: float(weights[k]) for f, k in names.items()}, tuple(map(tuple, steps.tolist())))


def decode(blocks: list[Block], model: Model) -> list[bool]:
    """The most likely labels of all blocks together."""
    rest = main = 0.0
    turns = []
    (rr, rm), (mr, mm) = model.steps
    for k, block in enumerate(blocks):
        own = sum(model.weights.get(f, 0.0) for f in block.features)
        if k:
            turns.append((main + mr > rest + rr, main + mm > rest + rm))
            rest, main = max(rest + rr, main + mr), max(rest + rm, main + mm)
        main += own
    state, found = main > rest, []
    for turn in [*reversed(turns), None]:
        found.append(state)
        state = turn[state] if turn else state
    return found[::-1] if blocks else []


def main_text(html: str | None, model: Model) -> str:
    """The main text of a page, blocks joined by single spaces; empty if there is none."""
    blocks = read_blocks(html or "")
    return " ".join(b.text for b, keep in zip(blocks, decode(blocks, model)) if keep)


@lru_cache(maxsize=1)
def general_model() -> Model:
    """The model for pages of any site."""
    return train([*PAGES * 6, *varied_pages(250)])


def extract_text(pages: DataFrame, labelled: list[str] | None = None) -> DataFrame:
    """``pages(html, ...)`` with column ``text`` in place of ``html``; null and empty pages have an empty text.

    The model learns from ``labelled`` pages, by default the made-up ones of this package.
    """
    model = general_model() if labelled is None else train(labelled)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                texts = pa.array([main_text(x.as_py(), model) for x in part.column(part.num_columns - 1)], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], texts], [*part.schema.names[:-1], "text"])

    kept = pages.drop("html", "text")
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept.schema)
    return pages.select(*kept.columns, "html").mapInArrow(run, f"{schema}text string")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text and its length in characters for every web page."""
    found = extract_text(corpus_table(spark, base_dir, "pages").select("page_id", "url", "html"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
