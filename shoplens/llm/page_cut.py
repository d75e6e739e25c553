"""Main text of web pages by minimum cut over their blocks.

A page is cut into blocks at block-level tags. A small classifier, learned from
pages that mark up their own parts (``article`` or ``nav``, for instance), says
how much it costs to call a block content or boilerplate. Neighbouring blocks
and blocks of one parent cost extra if they get different labels. The cheapest
labelling of the whole page is a minimum cut between content and boilerplate,
found by maximum flow.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.corpus import map_texts

# Elements whose inside is never text to read. Code goes on to the end of the page if its end tag is missing.
CODE = ("script", "style")
UNREAD = (*CODE, "template", "noscript", "iframe", "object", "svg", "select", "textarea", "button", "title")
END_TAGS = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.I) for tag in UNREAD}
# Comments, self-closed svg elements, start tags of unread elements, tags, and what a cut-off page leaves of a tag.
MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<svg(?=[\s/>])(?:[^>"']|"[^"]*"|'[^']*')*+(?<=/)>|<({"|".join(UNREAD)})(?=[\s/>])[^>]*>
    |<(/?)([a-z][a-z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[/!?a-z][^>]*(?:>|\Z)""", re.S | re.I | re.X)
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q rp rt
    ruby s samp small span strike strong sub sup time tt u var wbr""".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CONTENT_TAGS = frozenset(("article", "main"))
OTHER_TAGS = frozenset("nav footer aside form menu dialog".split())
# What the last telling word of a class or id says about an element: that it holds content or something else.
CONTENT_NAMES = frozenset("article content post entry story main body text".split())
OTHER_NAMES = frozenset("""ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies
    discussion disclaimer disqus footer login menu modal nav navbar navigation newsletter notice notices pagination popular popup
    promo promotion recommended related replies reply respond responses search share sharing sidebar signup social sponsor
    sponsored subscribe toolbar trending widget""".split())
# The same outside of content; inside it they hold a heading.
TOP_NAMES = frozenset("header masthead topbar".split())
# Words for the form of an element, which leave it to the other words what it holds.
FORM_NAMES = frozenset("""area bar block body box button buttons container content form group icons inner item items links list
    main outer panel row section slot text thread unit wrap wrapper""".split())
# A name that starts so tells the state of an element (``has-sidebar``), not what it holds.
STATE_NAMES = frozenset("has is no not with without".split())
# How far a word that only qualifies another (``ad-free``, ``share-price``) counts.
HINT = 0.2
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)|'([^']*)|([^\s"'>]+))""", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
RIGHTS = re.compile(r"[©®]|\(c\) |copyright\b|.{0,200}\ball rights reserved\W*\Z", re.I)
# What the classifier weighs of a block, with the weights that it starts from: a constant, signs of content and of
# something else around it, content elsewhere on the page only, length, share of linked text, an end of sentence, list
# item, heading, and a notice of rights.
PRIOR = np.array([-0.5, 4, -5, -3, 1, -3, 1, 0, 1.5, -4])
AROUND = slice(1, 4)


class Block:
    """A run of text between block-level tags, with where it stands in the page."""

    __slots__ = ("text", "linked", "part", "parent", "depth", "tag")

    def __init__(self, text: str, linked: int, part: float, parent: int, depth: int, tag: str):
        self.text, self.linked, self.part, self.parent, self.depth, self.tag = text, linked, part, parent, depth, tag


def named(attributes: str, in_content: bool) -> float:
    """What the names of an element say of it, from -1 (something else) to 1 (content); 0 if nothing or if they disagree."""
    votes = []
    for name in " ".join("".join(found) for found in NAMES.findall(attributes)).split():
        words = [word.lower() for word in WORD.findall(name)]
        if not words or words[0] in STATE_NAMES:
            continue
        words = [word for word in words if word not in FORM_NAMES] or words
        signs = [(word in CONTENT_NAMES) - (word in OTHER_NAMES or not in_content and word in TOP_NAMES) for word in words]
        vote = signs[-1] or HINT * (min(signs) or max(signs))
        if vote:
            votes.append(vote)
    return sum(votes) / len(votes) if votes else 0


def part_of(tag: str, attributes: str, part: float) -> float:
    """How far an element is marked as content (1) or something else (-1), given the same of what surrounds it."""
    if tag in OTHER_TAGS or tag == "header" and part <= 0:
        return -1
    name = named(attributes, part > 0) if attributes and tag not in ("html", "body") else 0
    if tag in CONTENT_TAGS and (part > -1 or tag == "main"):
        return 1 + min(name, 0)
    if name < 0:
        return part * (1 + name) + name
    return max(part, name) if part >= 0 else part + name * (1 + part)


def blocks(page: str) -> list[Block]:
    """The page's blocks in order, character references decoded and white space reduced to single spaces."""
    found: list[Block] = []
    pieces: list[str] = []
    stack = [("", 0, 0)]  # open elements: tag, part, number
    linked = in_link = number = at = 0
    opened: Counter[str] = Counter()  # open elements by tag
    endless = set()  # unread elements without an end tag in the rest of the page

    def close_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            tag, part, parent = stack[-1]
            found.append(Block(text, linked, part, stack[-2][2] if len(stack) > 1 else parent, len(stack), tag))
        pieces.clear()
        linked = 0

    while match := MARKUP.search(page, at):
        if match.start() > at:
            pieces.append(page[at:match.start()])
            if in_link:
                linked += match.start() - at
        at = match.end()
        unread = match[1] and match[1].lower()
        if unread and unread not in endless:
            end = END_TAGS[unread].search(page, at)
            if end or unread in CODE:
                at = end.end() if end else len(page)
            else:
                endless.add(unread)
        tag = match[3]
        if not tag:
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "a":
                in_link = not match[2]
            continue
        if tag == "br":
            pieces.append(" ")
            continue
        close_block()
        if match[2]:
            while opened[tag]:
                closed = stack.pop()[0]
                opened[closed] -= 1
                if closed == tag:
                    break
        elif tag not in EMPTY:
            if stack[-1][0] == "p" or stack[-1][0] == tag == "li":
                opened[stack.pop()[0]] -= 1
            number += 1
            opened[tag] += 1
            stack.append((tag, part_of(tag, match[4], stack[-1][1]), number))
    pieces.append(page[at:])
    close_block()
    return found


def is_heading(block: Block) -> bool:
    return block.tag[:1] == "h" and block.tag[1:].isdigit()


def describe(page: list[Block]) -> np.ndarray:
    """One row per block of what ``PRIOR`` lists."""
    marked = any(block.part == 1 for block in page)
    return np.array([(1, max(block.part, 0), max(-block.part, 0), marked and block.part <= 0, np.log1p(len(block.text)) / 5,
                      min(1, block.linked / len(block.text)), block.text[-1] in ".!?:;\"'", block.tag == "li",
                      is_heading(block), bool(RIGHTS.match(block.text)))
                     for block in page], dtype=np.float64).reshape(-1, len(PRIOR))


def train(pages: DataFrame, sample: int = 1000) -> np.ndarray:
    """Weights of a logistic classifier of blocks, from at most ``sample`` pages with ``page_id`` and ``html``.

    Blocks inside elements that say what they hold are the examples. Each counts
    twice, once with those surroundings hidden, so that the classifier also
    judges blocks on pages without such elements. What the examples do not tell
    stays as in ``PRIOR``.
    """
    chosen = pages.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(sample).distinct()

    def make():
        return lambda texts: [pa.array([describe(blocks(text.decode("utf-8", "replace"))).astype("<f4").tobytes()
                                        for text in texts], pa.binary())]
    picked = pages.select("page_id", "html").join(F.broadcast(chosen), "page_id")
    found = (map_texts(picked, "rows binary", make, ("page_id",), "html").groupBy("page_id").agg(F.min("rows").alias("rows"))
             .orderBy("page_id").toPandas()["rows"])
    rows = np.frombuffer(b"".join(found), dtype="<f4").astype(np.float64).reshape(-1, len(PRIOR))
    labels = rows[:, 1] - rows[:, 2]
    rows, labels = rows[abs(labels) == 1], (labels[abs(labels) == 1] > 0).astype(float)
    weights = PRIOR
    if not len(rows):
        return weights
    hidden = rows.copy()
    hidden[:, AROUND] = 0
    rows, labels = np.vstack([rows, hidden]), np.tile(labels, 2)
    weight = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9)) / len(labels)
    for _ in range(30):  # Newton steps with a pull toward the first weights
        odds = 1 / (1 + np.exp(-rows @ weights))
        slope = rows.T @ (weight * (odds - labels)) + 1e-3 * (weights - PRIOR)
        weights = weights - np.linalg.solve((rows * (weight * odds * (1 - odds))[:, None]).T @ rows
                                            + 1e-3 * np.eye(len(PRIOR)), slope)
    return weights


def content_side(costs: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """The cheapest labelling: which nodes are on the content side of a minimum cut.

    ``costs[i]`` is what calling block ``i`` boilerplate costs more than calling
    it content (its net terminal capacity); an edge costs its weight if its ends
    differ. Every pass finds the distance of all nodes from the content
    terminal and then fills all paths that lead away from it, so long pages
    take a few passes, not one for every path.
    """
    spare, tiny = costs.copy(), 1e-9
    arcs: list[list[int]] = [[] for _ in costs]
    ends, room = [], []  # arc n and its reverse, n ^ 1
    for a, b, weight in edges:
        arcs[a].append(len(ends))
        arcs[b].append(len(ends) + 1)
        ends += (b, a)
        room += (weight, weight)
    while True:
        distance = [-1] * len(costs)
        sources = front = [node for node, left in enumerate(spare) if left > tiny]
        for node in front:
            distance[node] = 0
        open_end = False
        while front:
            reached = []
            for node in front:
                for arc in arcs[node]:
                    other = ends[arc]
                    if room[arc] > tiny and distance[other] < 0:
                        distance[other] = distance[node] + 1
                        open_end = open_end or spare[other] < -tiny
                        reached.append(other)
            front = reached
        if not open_end:
            return [far >= 0 for far in distance]
        tried = [0] * len(costs)
        for source in sources:
            path: list[int] = []
            node = source
            while spare[source] > tiny:
                if spare[node] < -tiny:
                    flow = min(spare[source], -spare[node], *(room[arc] for arc in path))
                    spare[source] -= flow
                    spare[node] += flow
                    for arc in path:
                        room[arc] -= flow
                        room[arc ^ 1] += flow
                    path, node = [], source
                elif tried[node] < len(arcs[node]):
                    arc = arcs[node][tried[node]]
                    if room[arc] > tiny and distance[ends[arc]] == distance[node] + 1:
                        path.append(arc)
                        node = ends[arc]
                    else:
                        tried[node] += 1
                elif path:
                    node = ends[path.pop() ^ 1]
                    tried[node] += 1
                else:
                    break


def main_text(page: str, weights: np.ndarray, smoothness: float = 0.5, heading: float = 3.0) -> str:
    """The page's content blocks, joined by line feeds. A heading is tied to the block after it by ``heading``."""
    found = blocks(page)
    if not found:
        return ""
    edges, last = [], {}
    for i, block in enumerate(found):
        if i:
            before = found[i - 1]
            near = smoothness / (1 + abs(block.depth - before.depth) + (block.parent != before.parent))
            edges.append((i - 1, i, near + heading * is_heading(before)))
        if last.get(block.parent, i - 1) != i - 1:
            edges.append((last[block.parent], i, smoothness / 2))
        last[block.parent] = i
    content = content_side((describe(found) @ weights).tolist(), edges)
    return "\n".join(block.text for block, keep in zip(found, content) if keep)


def extract(pages: DataFrame, weights: np.ndarray, keys: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The ``keys`` columns and ``text``, the main text of the whole ``html``; empty for NULL and pages without any."""
    def make():
        return lambda texts: [pa.array([main_text(text.decode("utf-8", "replace"), weights) for text in texts])]
    return map_texts(pages, "text string", make, keys, "html")
