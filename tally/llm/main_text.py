"""The main text of web pages by minimum cut.

A page is a row of text blocks.  A classifier gives each block a cost for being
content and one for being boilerplate; these are its capacities to the two
terminals.  Neighbouring blocks, and blocks under one parent, are joined by
edges that cost more to cut the closer they are in the document tree.  The
minimum cut labels all blocks of a page together.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.fitting import balanced, newton

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)>|<[!?][^>]*>""", re.S)
# Left open, the first run to the end of the page; of the others only the tag is skipped.
RAW = {"script", "style", "title", "textarea"}
SKIPPED = {"template", "noscript", "iframe", "svg", "select", "object"}
CLOSED = re.compile(r"""(?:^|[\s"']|\s[^\s=]+)/\s*\Z""")
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
VOID = set("area base col embed hr img input link meta param source track wbr".split())
APART = {"nav", "footer", "aside"}
OUTSIDE = {"form", "menu", "dialog", "button", "fieldset"}
INSIDE = {"article", "main"}
CLOSED_BY_NEXT = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
# Words in class, id and role attributes that name parts other than the article;
# "has-sidebar" and the like tell of a whole layout.
NAMED_OUTSIDE = re.compile(
    r"(?:^|[^a-z])(?<!has-)(?<!with-)(?<!no-)(?:ads?|adverts?|advertisements?|banners?|breadcrumbs?|comments?|consent|cookies?|dialog|disqus|footers?|forms?|gdpr|masthead|menus?|modal|"
    r"nav|navbar|navigation|newsletters?|notices?|pager|pagination|popups?|promos?|related|replies|respond|search|shar(?:e|ing)|sidebars?|signup|social|"
    r"sponsor(?:ed|s)?|subscribe|toolbar|topbar|widgets?)(?=$|[^a-z])", re.I)
NAMES = re.compile(r"""(?:class|id|role|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?=$|[\s=])|display\s*:\s*none""", re.I)
HEADINGS = {f"h{i}" for i in range(1, 7)}
NEAR = 1.5
# What the ancestors say weighs more than prose, as comments and adverts can read
# like an article, but less than links, which no markup turns into one.
HINT = 3.0
LEAST, MOST = -6.0, 2.0
DEFAULT = np.array([1.0, -6.0, 1.0, 0.5, -0.5])


class Place(NamedTuple):
    """What the ancestors of a block are: whether it is in an article and in a
    navigation, aside or footer; its elements that look like boilerplate, and how
    many of these are not within the innermost article."""

    inside: bool = False
    apart: bool = False
    boxes: tuple[int, ...] = ()
    around: int = 0


class Block(NamedTuple):
    """A run of text, its place in the tree and what its ancestors say: 1 for
    content, -1 for boilerplate, 0 if neither.  It stands in ``depth`` elements, of
    which it shares ``shared`` with the block before it."""

    text: str
    depth: int
    shared: int
    parent: int
    tag: str
    hint: int
    linked: int


def wrappers(row: list[Block], places: list[Place]) -> set[int]:
    """Elements that look like boilerplate but hold what the page is about.

    These are the ones around the articles that stand in the fewest of them; on
    a page without articles, those with three quarters of its text."""
    plain = [b.tag not in HEADINGS and 2 * b.linked <= len(b.text) for b in row]
    own = [(not t, len(p.boxes), p.boxes) for t, p in zip(plain, places) if p.inside and not p.apart and len(p.boxes) == p.around]
    if own:
        least = min(own)[:2]
        return {n for *rank, boxes in own if tuple(rank) == least for n in boxes}
    held: dict[int, list[int]] = {}
    total = 0
    for block, text, place in zip(row, plain, places):
        if text and not place.apart:
            total += len(block.text)
            for n in place.boxes:
                held.setdefault(n, []).append(len(block.text))
    return {n for n, sizes in held.items() if len(sizes) > 1 and 4 * sum(sizes) >= 3 * total}


def with_hints(row: list[Block], places: list[Place]) -> list[Block]:
    """The blocks with what their places say."""
    fine = wrappers(row, places) if any(p.boxes for p in places) else set()
    return [b._replace(hint=-1 if p.apart or not fine.issuperset(p.boxes) else int(p.inside)) for b, p in zip(row, places)]


def ends(page: str, name: str) -> dict[int, int]:
    """Where each element of this name ends, by the end of its start tag."""
    found, opened = {}, []
    for tag in re.finditer(rf"""<!--.*?-->|<(script|style)\b.*?</\1\s*>|<(/?){name}(?=[\s/>])((?:"[^"]*"|'[^']*'|[^>"'])*+)>""", page, re.S | re.I):
        if tag[2]:
            if opened:
                found[opened.pop()] = tag.end()
        elif tag[2] is not None and not CLOSED.search(tag[3]):
            opened.append(tag.end())
    return found


def blocks(page: str) -> list[Block]:
    """Cut a page into blocks: text between tags that are not inline."""
    out: list[Block] = []
    places: list[Place] = []
    stack: list[tuple[str, int, Place]] = [("", 0, Place())]
    pieces: list[str] = []
    skips: dict[str, dict[int, int]] = {}
    opened = Counter()
    linked = links = at = number = 0
    lowest = 1

    def leave(depth: int) -> None:
        nonlocal lowest
        opened.subtract(s[0] for s in stack[depth:])
        del stack[depth:]
        lowest = min(lowest, depth)

    def close() -> None:
        nonlocal linked, lowest
        text = " ".join("".join(pieces).split())
        if text:
            out.append(Block(text, len(stack), lowest, stack[-2][1] if len(stack) > 1 else -1, stack[-1][0], 0, linked))
            lowest = len(stack)
            places.append(stack[-1][2])
        pieces.clear()
        linked = 0

    def read(text: str) -> None:
        nonlocal linked
        if text:
            text = html.unescape(text)
            pieces.append(text)
            linked += len(text) if links else 0

    while True:
        found = TAG.search(page, at)
        read(page[at : found.start()] if found else page[at:])
        if not found:
            close()
            return with_hints(out, places)
        at = found.end()
        ending, name, rest = found[1], (found[2] or "").lower(), found[3]
        if not name:
            continue
        if name in RAW and not ending:
            if not CLOSED.search(rest):
                end = re.compile(rf"</{name}\s*>", re.I).search(page, at)
                at = end.end() if end else len(page)
            continue
        if name in SKIPPED and not ending:
            if name not in skips:
                skips[name] = ends(page, name)
            at = skips[name].get(at, at)
            continue
        if name == "br":
            pieces.append(" ")
            continue
        named = bool(rest) and not ending and name not in VOID and any(NAMED_OUTSIDE.search(v) for v in NAMES.findall(rest))
        if name in INLINE and not named and stack[-1][0] != name:
            links = max(links + (-1 if ending else 1), 0) if name == "a" else links
            continue
        close()
        if name in VOID:
            continue
        if ending:
            if opened[name] > 0:
                leave(next(d for d in range(len(stack) - 1, 0, -1) if stack[d][0] == name))
            continue
        while stack[-1][0] == "p" or stack[-1][0] == name and name in CLOSED_BY_NEXT:
            leave(len(stack) - 1)
        number += 1
        place = stack[-1][2]
        if name in APART:
            place = place._replace(apart=True)
        elif name in OUTSIDE or named and name not in {"body", "html"} or rest and HIDDEN.search(rest) or name == "header" and not place.inside:
            place = place._replace(boxes=(*place.boxes, number))
        if name in INSIDE:
            place = place._replace(inside=True, around=len(place.boxes))
        stack.append((name, number, place))
        opened[name] += 1


def traits(row: list[Block]) -> np.ndarray:
    """What the classifier sees of each block's text.  Tags are left out, as on
    pages of one make they tell all and would be wrong on the others; only a
    heading may be a link, which often leads to its own page."""
    return np.array([
        (min(len(b.text), 400) / 200, 0.0 if b.tag in HEADINGS else min(b.linked / len(b.text), 1.0), b.text[-1] in ".!?:…\"'", min(b.text.count(" "), 40) / 20)
        for b in row], dtype=np.float64).reshape(-1, 4)


def minimum_cut(gain: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """The labelling with the least total cost: a node with gain ``g`` costs
    ``g`` if it is not chosen (or ``-g`` if it is, for negative ``g``), and an edge
    costs its capacity if only one end is chosen.

    Nodes whose own gain outweighs their edges are settled first, which changes
    their neighbours' gains; the flow runs over the others."""
    near: list[dict[int, float]] = [{} for _ in gain]
    for a, b, c in edges:
        near[a][b] = near[a].get(b, 0.0) + c
        near[b][a] = near[b].get(a, 0.0) + c
    gain, chosen = list(gain), [False] * len(gain)
    waiting, open_nodes = list(range(len(gain))), set(range(len(gain)))
    while waiting:
        a = waiting.pop()
        if a in open_nodes and abs(gain[a]) >= sum(near[a].values()):
            open_nodes.discard(a)
            chosen[a] = gain[a] > 0
            for b, c in near[a].items():
                gain[b] += c if chosen[a] else -c
                del near[b][a]
                waiting.append(b)
    if open_nodes:
        source, sink = -1, -2
        room: dict[int, dict[int, float]] = {n: dict(near[n]) for n in open_nodes} | {source: {}, sink: {}}
        for n in open_nodes:
            a, b = (source, n) if gain[n] > 0 else (n, sink)
            room[a][b] = abs(gain[n])
            room[b].setdefault(a, 0.0)
        while True:
            came, line = {source: source}, [source]
            for a in line:
                for b, c in room[a].items():
                    if c > 1e-9 and b not in came:
                        came[b] = a
                        line.append(b)
            if sink not in came:
                break
            path, b = [], sink
            while b != source:
                path.append((came[b], b))
                b = came[b]
            flow = min(room[a][b] for a, b in path)
            for a, b in path:
                room[a][b] -= flow
                room[b][a] = room[b].get(a, 0.0) + flow
        for n in open_nodes:
            chosen[n] = n in came
    return chosen


def smoothness(row: list[Block]) -> list[tuple[int, int, float]]:
    """Edges between neighbours and between blocks that follow under one parent."""
    edges, last = [], {}
    for i, block in enumerate(row):
        if i:
            edges.append((i - 1, i, NEAR / (1 + row[i - 1].depth + block.depth - 2 * block.shared)))
        if last.get(block.parent, i - 1) != i - 1:
            edges.append((last[block.parent], i, NEAR / 3))
        last[block.parent] = i
    return edges


def main_text(page: str, weights: np.ndarray) -> str:
    """The blocks of a page that are content, joined by line feeds."""
    row = blocks(page)
    if not row:
        return ""
    own = np.clip(traits(row) @ weights[:-1] + weights[-1], LEAST, MOST)
    chosen = minimum_cut([o + HINT * b.hint for o, b in zip(own.tolist(), row)], smoothness(row))
    return "\n".join(b.text for b, c in zip(row, chosen) if c)


def hinted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Traits of the blocks whose ancestors tell what they are."""
    for batch in batches:
        rows = [[b for b in blocks(p) if b.hint] for p in batch.column(0).to_pylist()]
        x = [t.tolist() for r in rows for t in traits(r)]
        yield pa.RecordBatch.from_arrays([pa.array([b.hint for r in rows for b in r], pa.int32()), pa.array(x, pa.list_(pa.float64()))], ["hint", "x"])


def learn_blocks(pages: DataFrame, html_column: str = "html", key: str = "page_id", sample: int = 500, most: int = 50_000) -> np.ndarray:
    """Fit the block classifier on about ``sample`` pages, chosen by a hash of
    ``key``, and at most ``most`` of their blocks: those whose ancestors say what
    they are serve as labels.  Without both kinds the default weights are used."""
    known = pages.filter(F.col(html_column).isNotNull())
    total = max(known.count(), 1)
    chosen = known.filter(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < sample * 1_000_000 // total)
    rows = chosen.select(html_column).mapInArrow(hinted, "hint int, x array<double>").orderBy(F.xxhash64("x"), "hint").limit(most).toPandas()
    y = rows["hint"].to_numpy(dtype=float)
    if not (y > 0).any() or not (y < 0).any():
        return DEFAULT
    return newton(np.stack(rows["x"].to_numpy()), y, balanced(y), 1.0, hinge=False)


def extracted(batches: Iterator[pa.RecordBatch], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            texts = [main_text(p, weights) if p else "" for p in part.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame, weights: np.ndarray, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """The article of every page: ``page_id``, ``url``, ``text``, ``n_chars``.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined in page order by one line feed.  A null or empty
    page, or one without content, has an empty text.  Repeated rows are all
    returned, an empty table gives an empty result, and other columns are not
    read."""
    rows = pages.select(F.col(id_column).cast("bigint"), F.col(url_column).cast("string"), F.col(html_column).cast("string"))
    return rows.mapInArrow(partial(extracted, weights=weights), "page_id bigint, url string, text string, n_chars bigint")
