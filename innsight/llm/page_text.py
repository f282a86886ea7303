"""Main text of web pages, found where most pages of their host have it.

Each page scores its containers by the prose directly in them, and votes for
the best one by its path of tags and classes, with numbers left out.  Where
the best one has headings or more prose beside it, such as a lead or a further
section, the container around them all takes its place.  Spark
counts the votes of each host.  Every page is then read again: the text comes
from the containers that match its host's winning path, or from the page's
own best one where the host's path is missing, and again from what belongs
beside them.

Classes and ids tell clutter such as sidebars, but also the layout of the whole
page ("no-sidebar").  So a container with such a name is only hidden if the
page's prose is elsewhere.

Pages are read as they come: unclosed and stray tags are tolerated.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.functions.ranking import broadcast_if_small
from innsight.llm.rows import saved
from innsight.llm.words import slices

BROADCAST_HOSTS = 500_000

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?>[^>"']+|"[^"]*"|'[^']*')*+|[^>]*)>""", re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_RAW = {t: re.compile(rf"</{t}\s*>", re.IGNORECASE) for t in ("script", "style", "textarea", "title", "noscript", "template")}

_UNFINISHED = re.compile(r"<[a-zA-Z/!?]")

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split())
_TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote td th figcaption".split())
_CONTAINERS = _BLOCKS - _TEXT_BLOCKS - {"html", "body"}
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CLUTTER_TAGS = frozenset("nav footer aside form button select dialog menu iframe object svg canvas head".split())
_CLUTTER = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|side-?bar|menu|nav\w*|breadcrumbs?|footer|masthead|"
    r"comments?|disqus|repl(?:y|ies)|cookies?|consent|notices?|gdpr|popup|modal|overlay|newsletter|subscribe|signup|"
    r"login|(?:share|sharing|social)(?=$|\s|[_-](?:buttons?|bar|links?|icons?|tools?|box|list|media|this|on|widget|menu))|related|recommended|widget|pagination|pager|toolbar|search)(?:$|[\s_-])", re.IGNORECASE)
_CLOSES = {"p": _BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
           "th": {"td", "th", "tr"}}


# How many times the prose outside a container with a clutter name must its own be for the name not to count
_HOLDS_MAIN, _HOLDS_ARTICLE, _ENDS_NAME, _STARTS_NAME = 0.0, 1.0, 4.0, 1e9


class Block(NamedTuple):
    """A piece of text: its path of containers, the share of it in links, and whether it's a heading.

    ``named`` has the numbers of the containers around it whose names speak of clutter.
    """

    path: tuple[str, ...]
    text: str
    linked: float
    heading: bool
    named: tuple[int, ...] = ()

    @property
    def prose(self) -> float:
        return len(self.text) * (1 - self.linked) * (1.0 if len(self.text) > 80 else 0.3)

    def under(self, path: str) -> bool:
        return f"{'/'.join(self.path)}/".startswith(f"{path}/")


def without_clutter(blocks: list[Block], needs: list[float]) -> list[Block]:
    """The blocks outside containers with clutter names, and inside those that hold the page's prose."""
    freed: set[int] = set()
    while True:
        prose: dict[tuple[int, ...], float] = {(): 0.0}
        for block in blocks:
            named = tuple(n for n in block.named if n not in freed)
            prose[named] = prose.get(named, 0.0) + block.prose
        need = {named: max(needs[n] for n in named) for named in prose if named}
        fit = [named for named, times in need.items() if prose[named] > times * prose[()]]
        if not fit:
            return [block for block in blocks if freed.issuperset(block.named)]
        freed.update(min(fit, key=lambda named: (need[named], -prose[named])))


def read_blocks(page: str) -> list[Block]:
    """Each block of visible text that isn't clutter."""
    blocks, buffer, linked = [], [], 0
    needs: list[float] = []  # of each container with a clutter name
    named: list[tuple[int, int]] = []  # the open ones: depth in the stack, number
    stack: list[tuple[str, str, bool]] = []  # tag, its step in a path, whether it's clutter
    places: dict[str, list[int]] = {}  # where in the stack each tag is open, and under "" any block
    hidden = links = at = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(buffer)).split())
        if text:
            # pages may leave out the tags of the document and its body
            path = ("body", *(step for tag, step, _ in stack if tag in _CONTAINERS))
            heading = any(places.get(tag) for tag in _HEADINGS)
            blocks.append(Block(path, text, min(1.0, linked / len(text)), heading, tuple(n for _, n in named)))
        buffer.clear()
        linked = 0

    def pop() -> None:
        nonlocal hidden, links
        if named and named[-1][0] == len(stack) - 1:
            flush()
            named.pop()
        tag, _, clutter = stack.pop()
        places[tag].pop()
        if tag in _BLOCKS:
            places[""].pop()
        hidden -= clutter
        links -= tag == "a"

    def take(text: str) -> None:
        nonlocal linked
        if text and not hidden:
            buffer.append(text)
            linked += len(text) * (links > 0)

    while found := _TAG.search(page, at):
        take(page[at: found.start()])
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if tag in _BLOCKS:
            flush()
        elif tag == "br":
            take(" ")
        if found[1]:
            if places.get(tag):
                while stack[-1][0] != tag:
                    pop()
                pop()
        elif tag in _RAW:
            end = _RAW[tag].search(page, at)
            at = end.end() if end else len(page)
        elif tag not in _VOID and not found[3].endswith("/"):
            if stack and tag in _CLOSES.get(stack[-1][0], ()):
                pop()
            elif tag in _BLOCKS:  # an open paragraph ends here even if inline tags inside it never closed
                if places.get("p") and places[""][-1] == places["p"][-1]:
                    while stack[-1][0] != "p":
                        pop()
                    pop()
            names = " ".join("".join(m) for m in _NAMES.findall(found[3])) if found[3] else ""
            inside = places.get("article") or places.get("main")
            clutter = tag in _CLUTTER_TAGS or tag == "header" and not inside
            if tag in _BLOCKS and not clutter and tag not in ("html", "body") and _CLUTTER.search(names):
                if tag not in ("article", "main"):
                    named.append((len(stack), len(needs)))
                    needs.append(_STARTS_NAME if any(map(_CLUTTER.match, names.split())) else _ENDS_NAME)
            elif tag in ("article", "main") and not hidden:
                for _, n in named:
                    needs[n] = min(needs[n], _HOLDS_MAIN if tag == "main" else _HOLDS_ARTICLE)
            step = tag + "".join(f".{n}" for n in sorted(set(re.sub(r"\d+", "", names).lower().split())))
            places.setdefault(tag, []).append(len(stack))
            if tag in _BLOCKS:
                places.setdefault("", []).append(len(stack))
            stack.append((tag, step, clutter))
            hidden += clutter
            links += tag == "a"
    unfinished = _UNFINISHED.search(page, at)
    take(page[at: unfinished.start() if unfinished else len(page)])
    flush()
    return without_clutter(blocks, needs)


def widen(blocks: list[Block], path: str) -> str:
    """The widest container around ``path`` whose other blocks are mostly prose or headings, up to an article or main."""
    inside = next((block.path for block in blocks if block.under(path)), ())
    steps = [(step, "/".join(inside[:depth])) for depth, step in enumerate(inside, 1)]
    for step, around in reversed([x for x in steps if len(x[1]) <= len(path)]):
        whole = step.split(".")[0] in ("article", "main")
        others = [block for block in blocks if block.under(around) and not block.under(path)]
        fitting = sum(len(x.text) for x in others if x.linked < 0.5 and (x.heading or len(x.text) > 80 or x.text[-1] in ".!?"))
        if fitting < (0.5 if whole else 0.8) * sum(len(x.text) for x in others):
            break
        if others:
            path = around
        if whole:
            break
    return path


def best_container(blocks: list[Block]) -> str:
    """Path of the container with most prose, widened; half of a block's score also counts for the container around."""
    scores: dict[str, float] = {}
    for block in blocks:
        for depth, share in ((len(block.path), 1.0), (len(block.path) - 1, 0.5)):
            if depth > 0:
                name = "/".join(block.path[:depth])
                scores[name] = scores.get(name, 0.0) + block.prose * share
    return widen(blocks, max(sorted(scores), key=scores.get)) if scores else ""


def extract(page: str, winner: str | None) -> str:
    """The blocks under the winning path, widened, or under the page's best container, joined by blank lines."""
    blocks = read_blocks(page)
    found = winner and any(block.under(winner) for block in blocks)
    path = widen(blocks, winner) if found else best_container(blocks)
    return "\n\n".join(block.text for block in blocks if block.under(path))


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url and text of every row of ``pages`` (page_id, url, html).

    Pages without a host vote together.  Null and empty pages have an empty
    text, and so have pages without prose.  Other columns are ignored.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            paths = [best_container(read_blocks(page or "")) for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(paths, pa.string())], ["host", "path"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [extract(page or "", path) for page, path in zip(
                batch.column("html").to_pylist(), batch.column("winner").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    votes = pages.select(host.alias("host"), "html").mapInArrow(vote, "host string, path string")
    votes = votes.where("path <> ''").groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"))
    winners = votes.groupBy("host").agg(F.max_by("path", F.struct("n", "path")).alias("winner"))
    kinds = ", ".join(f"{c} {pages.schema[c].dataType.simpleString()}" for c in ("page_id", "url"))
    winners = broadcast_if_small(saved(winners), BROADCAST_HOSTS)  # else whole pages are shuffled by host
    return pages.select("page_id", "url", "html", host.alias("host")).join(winners, "host", "left").mapInArrow(
        read, f"{kinds}, text string")
