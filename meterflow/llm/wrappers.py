"""Main text of web pages, with the help of a template inferred for each host.

Pages of one host come from few templates.  Their tag streams are aligned one
after the other: what differs becomes an optional or repeated part or a text
slot, and what is left of a slot's text on all pages is part of the template.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import if_small, saved, text_slices

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|select|svg|iframe|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^<>\"']|\"[^\"<]*\"|'[^'<]*')*+)>"
    r"|<[/!?a-z][^>]*>"
    r"|[^<]+|<",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
WORD = re.compile(r"[a-z]+|[A-Z][a-z]*|[A-Z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line of text.  All others end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark meter q ruby rp rt s samp small "
    "span strike strong sub sup time tt u var wbr br".split()
)
#: Elements that never hold an article's text.
NOT_TEXT = frozenset("head nav footer aside form button menu dialog audio video canvas object".split())
#: Words in a class, id or role that mark menus, notices, adverts, comments and the like.
NOT_TEXT_WORDS = frozenset(
    "ad ads adsense advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices "
    "overlay pager pagination popup promo promoted recommended related replies reply respond search share sharebar sharing "
    "sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split()
)
COMMENT_WORDS = frozenset("comment comments reply replies respond".split())
#: First words of a class that says how a page is laid out, such as has-sidebar.
LAYOUT_WORDS = frozenset("has no with without is show hide".split())
#: Elements that end an open one of the same kind, and blocks that end a paragraph.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements nested deeper stand beside each other, as in browsers.
DEEPEST = 200
#: A slot needs so many pages before its unchanged text counts as template.
PAGES = 3


class Node:
    """An element with its children in order, or a text block (``#text``)."""

    __slots__ = ("children", "label", "linked", "name", "text", "words")

    def __init__(self, name: str, label: str, words: frozenset[str] = frozenset(), text: str = "", linked: int = 0):
        self.name, self.label, self.words, self.text, self.linked = name, label, words, text, linked
        self.children: list[Node] = []


def _element(name: str, attributes: str) -> Node:
    if not attributes:
        return Node(name, name)
    marks, words = [], set()
    for _, *values in ATTRIBUTE.findall(attributes):
        for token in "".join(values).split():
            parts = [w.lower() for w in WORD.findall(token)]
            marks += parts
            if parts and parts[0] not in LAYOUT_WORDS:
                words.update(parts)
    return Node(name, ".".join([name, *marks]), frozenset(words))


def parse_page(page: str) -> Node:
    """Tree of a page's blocks.  Unclosed and wrongly nested tags are closed where a browser would."""
    root = Node("#page", "#page")
    open_, text, links, linked = [root], [], 0, 0

    def flush() -> None:
        nonlocal linked
        if text:
            block = " ".join(html.unescape("".join(text)).split())
            if block:
                open_[-1].children.append(Node("#text", "#text", text=block, linked=min(linked, len(block))))
            text.clear()
            linked = 0

    for match in TOKEN.finditer(page):
        closing, name = match[2], match[3]
        if name is None:
            token = match[0]
            if token[0] != "<" or token == "<":
                text.append(token)
                linked += len(token) if links else 0
            continue
        name = name.lower()
        if name == "a":
            links = max(0, links + (-1 if closing else 1))
        element = None if closing or name in VOID else _element(name, match[4])
        if name in INLINE:
            if name == "br":
                text.append(" ")
            if not (element and element.words and element.words & NOT_TEXT_WORDS) and not (closing and any(n.name == name for n in open_[1:])):
                continue
        flush()
        if closing:
            for depth in range(len(open_) - 1, 0, -1):
                if open_[depth].name == name:
                    del open_[depth:]
                    break
        elif element:
            links = links if name in INLINE else 0
            ended = SIBLINGS.get(name, ())
            if open_[-1].name == "p" and name not in INLINE or open_[-1].name in ended or len(open_) > DEEPEST:
                open_.pop()
            open_[-1].children.append(element)
            open_.append(element)
    flush()
    return root


def _labels(children: list[Node]) -> list[str]:
    """Labels to align by; a container without a name of its own goes by what it starts with."""
    return [c.label if "." in c.label or c.name not in ("div", "section") or not c.children else f"{c.label}>{c.children[0].name}" for c in children]


def fold_repeats(labels: list[str]) -> tuple[list[str], list[int], set[int]]:
    """Fold neighbouring equal groups of up to four labels.

    Returns the labels left, the place of every given one among them, and the repeated places.
    """
    if len(labels) < 2:
        return labels, [0] * len(labels), set()
    left: list[str] = []
    place: list[int] = []
    repeated: set[int] = set()
    for label in labels:
        left.append(label)
        place.append(len(left) - 1)
        for k in range(1, 5):
            if len(left) >= 2 * k and left[-k:] == left[-2 * k : -k]:
                cut = len(left) - k
                for i in range(len(place) - 1, -1, -1):
                    if place[i] < cut:
                        break
                    place[i] -= k
                del left[cut:]
                repeated = {r if r < cut else r - k for r in repeated} | set(range(cut - k, cut))
                break
    return left, place, repeated


def _slots(children: list[Node]) -> list[dict]:
    """A page's part of a template: ``l`` label, ``n`` pages, ``r`` repeated, ``c`` inner slots, and for
    text slots ``t`` the hash of a text that never changed, ``s`` characters, ``a`` those in links."""
    left, place, repeated = fold_repeats(_labels(children))
    slots: list[dict | None] = [None] * len(left)
    for child, at in zip(children, place, strict=True):
        new = {"l": left[at], "n": 1, "r": at in repeated}
        if child.name == "#text":
            new |= {"t": hashlib.blake2b(child.text.encode(errors="replace"), digest_size=8).hexdigest(), "s": len(child.text), "a": child.linked}
        else:
            new["c"] = _slots(child.children)
        old = slots[at]
        slots[at] = new if old is None else _merged(old, new) | {"n": 1}
    return slots


def _merged(old: dict, new: dict) -> dict:
    both = {"l": old["l"], "n": old["n"] + new["n"], "r": old["r"] or new["r"]}
    if "t" in old:
        return both | {"t": old["t"] if old["t"] == new["t"] else None, "s": old["s"] + new["s"], "a": old["a"] + new["a"]}
    return both | {"c": align(old["c"], new["c"])}


def align(old: list[dict], new: list[dict]) -> list[dict]:
    """Align two slot lists.  Slots of only one side become optional: fewer pages have them."""
    a, b = [s["l"] for s in old], [s["l"] for s in new]
    if a == b:
        return [_merged(x, y) for x, y in zip(old, new, strict=True)]
    result, i, j = [], 0, 0
    for at, to, size in SequenceMatcher(None, a, b, autojunk=False).get_matching_blocks():
        result += old[i:at] + new[j:to] + [_merged(old[at + k], new[to + k]) for k in range(size)]
        i, j = at + size, to + size
    return result


def _is_text(node: Node) -> bool:
    if node.name in ("html", "body", "main", "article"):
        return not node.words & COMMENT_WORDS
    return node.name not in NOT_TEXT and not node.words & NOT_TEXT_WORDS


def _regions(node: Node, strict: bool = True) -> list[Node]:
    """The outermost ``article`` and ``main`` elements."""
    found = []
    for child in node.children:
        if child.name in NOT_TEXT or (not _is_text(child) and (strict or child.words & COMMENT_WORDS)):
            continue
        found += [child] if child.name in ("article", "main") or "main" in child.words and child.name != "body" else _regions(child, strict)
    return found


def _weight(slot: dict) -> int:
    """Characters outside links that differ from page to page."""
    if "c" in slot:
        return sum(map(_weight, slot["c"]))
    return slot["s"] - slot["a"] if slot["t"] is None or slot["n"] < PAGES else 0


def _varies(slots: list[dict]) -> bool:
    return any(_varies(s["c"]) if "c" in s else s["t"] is None and not s["r"] for s in slots)


def main_text(page: str, template: list[dict]) -> str:
    """The article of a page: one line for each block."""
    root = parse_page(page)
    regions = _regions(root) or _regions(root, strict=False)
    blocks: list[str] = []
    contrast = _varies(template)

    def matched(node: Node, slots: list[dict]) -> list[dict | None]:
        left, place, _ = fold_repeats(_labels(node.children))
        b = [s["l"] for s in slots]
        to = dict(zip(range(len(left)), range(len(b)))) if left == b else {
            m.a + k: m.b + k for m in SequenceMatcher(None, left, b, autojunk=False).get_matching_blocks() for k in range(m.size)
        }
        return [slots[to[p]] if p in to else None for p in place]

    def walk(node: Node, slots: list[dict], inside: bool, heavy: bool) -> None:
        """``heavy``: no region is marked, so the text is where most of the host's changing text is."""
        pairs = list(zip(node.children, matched(node, slots), strict=True))
        if heavy:
            weights = [_weight(s) if s and "c" in s and _is_text(c) else 0 for c, s in pairs]
            most = max(weights, default=0)
            if most and most > 0.8 * sum(_weight(s) for s in slots):
                pairs = [p for p, w in zip(pairs, weights, strict=True) if w == most]
            heavy = all(c.name in ("html", "body", "div", "section", "table", "tbody", "tr", "td", "center") for c, _ in pairs) and len(pairs) == 1
        for child, slot in pairs:
            if child.name == "#text":
                fixed = contrast and slot and not slot["r"] and slot["n"] >= PAGES and slot["t"]
                if inside and not fixed:
                    blocks.append(child.text)
            elif child in regions:
                walk(child, slot["c"] if slot else [], True, False)
            elif not inside or _is_text(child):
                walk(child, slot["c"] if slot else [], inside, heavy)

    walk(root, template, not regions, not regions)
    return "\n".join(blocks)


def _host(url: str) -> F.Column:
    return F.lower(F.regexp_extract(F.coalesce(F.col(url).cast("string"), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))


def host_templates(pages: DataFrame) -> DataFrame:
    """``host, template`` as JSON from the columns ``host, text``.

    Every task aligns the pages that it has of a host, and the partial templates
    are aligned in turn, so a host with very many pages costs one row per task.
    """

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[dict]] = {}
        for part, texts in text_slices(batches):
            for host, text in zip(part.column("host").to_pylist(), texts, strict=True):
                slots = _slots(parse_page(text.decode(errors="replace")).children)
                held[host] = align(held[host], slots) if host in held else slots
            if len(held) > 2000:
                yield shown(held)
                held = {}
        if held:
            yield shown(held)

    def shown(held: dict[str, list[dict]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()), pa.array([json.dumps(s, separators=(",", ":")) for s in held.values()], pa.string())], ["host", "template"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, slots = None, []
        for batch in batches:
            for host, text in zip(batch.column("host").to_pylist(), batch.column("template").to_pylist(), strict=True):
                if host != last and last is not None:
                    yield shown({last: slots})
                slots = align(slots, json.loads(text)) if host == last else json.loads(text)
                last = host
        if last is not None:
            yield shown({last: slots})

    parts = pages.where("host <> ''").mapInArrow(learn, "host string, template string")
    return parts.repartition("host").sortWithinPartitions("host", "template").mapInArrow(join, "host string, template string")


def extract_text(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """Add ``text`` and ``n_chars``: the article of each page, one line per block.

    Menus, headers, footers, sidebars, notices, adverts, forms, comments and text
    that the host repeats on every page are left out; character references are
    decoded, and white space in a block becomes one space.  A null or empty page
    gives an empty text, and a page without a host is judged on its own.
    """
    names = [c for c in pages.columns if c not in ("text", "n_chars")]
    rows = pages.select(_host(url).alias("host"), F.col(page).cast("string").alias("text"), F.struct(*names).alias("row"))
    templates = saved(host_templates(rows.select("host", "text")))
    rows = rows.join(if_small(templates, 5_000), "host", "left")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, list[dict]] = {}
        for part, texts in text_slices(batches):
            known = {h: known[h] for h in list(known)[-1000:]}
            found = []
            for host, template, text in zip(part.column("host").to_pylist(), part.column("template"), texts, strict=True):
                text = text.decode(errors="replace")
                if not host:
                    slots = _slots(parse_page(text).children)
                elif host not in known:
                    slots = known[host] = json.loads(template.as_py())
                else:
                    slots = known[host]
                found.append(main_text(text, slots))
            yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(found, pa.string()), pa.array([len(t) for t in found], pa.int64())], ["row", "text", "n_chars"])

    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(extract, f"row {kind}, text string, n_chars long").select("row.*", "text", "n_chars")
