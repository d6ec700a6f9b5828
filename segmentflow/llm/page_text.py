"""Main text of web pages, by wrappers inferred from all pages of a host.

A wrapper is a regular expression without alternatives: which elements with text
follow each other within an element, which of them may be missing or repeat, and
where the text is the same on every page or a slot that varies. Pages are aligned
with their host's wrapper one after the other. An element that the wrapper doesn't
have, or that a page lacks, becomes optional; one that returns to an earlier place
makes a repeated group of all between; a text that differs becomes a slot.

A page that marks its article is taken at its word. For others, the finished
wrapper says which elements hold the article, and which hold text of the page's own
if its layout is another than most pages of the host have. Each task builds wrappers of its own pages first, so a
host with most of the pages is only a few wrappers to put together.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_hexdigest

from segmentflow.llm.batches import map_rows
from segmentflow.llm.url_filter import split_address

#: Quotes hold a value only after an equals sign; a stray one is a letter like any other.
ATTRIBUTES = r"(?:[^>=]|=\s*\"[^\"]*\"|=\s*'[^']*'|=)*+"
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<svg(?=[\s/]){ATTRIBUTES}(?<=/)>"
    r"|<(?P<raw>script|style|noscript|template|textarea|select|iframe|svg)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>{ATTRIBUTES})>"
    r"|<[!?][^>]*>"
    r"|(?P<text>[^<]+|<)",
    re.S | re.I,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none", re.I)

#: Elements that start and end blocks of text.
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary "
    "table tbody td tfoot th thead title tr ul".split()
)
#: Elements that end when one of the second kind starts.
CLOSED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
    "tr": {"tr"}, "option": {"option"}, "head": {"body"}, "p": BLOCKS,
    **{f"h{i}": {f"h{j}" for j in range(1, 7)} for i in range(1, 7)},
}
#: Elements, and names of classes and ids, that hold no part of an article.
ASIDE_TAGS = frozenset("aside button dialog footer form head header menu nav title".split())
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs byline comment comments consent cookie cookies "
    "discussion disqus footer form gdpr header login masthead menu modal nav navbar navigation newsletter notice "
    "notification pagination popup promo related replies reply respond search share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split()
)
MAIN_TAGS = frozenset(("article", "main"))
MAIN_NAMES = frozenset(("article", "main"))
#: Words that such names are joined with. Any other word makes another name: ``no-sidebar`` is no sidebar.
JOINED = frozenset(
    "area bar block body bottom box container content group inner item items left link links list page primary right "
    "section secondary site slot text top unit wrap wrapper".split()
)

#: Pages on which a text must be the same before it counts as the site's own.
CONSTANT_FROM = 5
MOST_LINKED = 0.5
MAIN_SHARE = 0.7
HOSTS_AT_ONCE = 2_000
DEALS = 64
VARIES = "*"


def digest_of(text: str) -> str:
    return xxh64_hexdigest(text.encode("utf-8", "replace"))


def deal_of(url: str | None) -> int:
    """Group in which a task's wrappers are put together first; the same whenever the task runs again."""
    return int(digest_of(url or ""), 16) % DEALS


def means(name: str, kinds: frozenset[str]) -> bool:
    """Whether a class, id or role is one of ``kinds``, alone or joined with words that say nothing else."""
    words = [w for w in re.split(r"[^a-z]+", name) if w]
    return not kinds.isdisjoint(words) and all(w in kinds or w in JOINED or w in MAIN_NAMES for w in words)


def label_of(tag: str, attributes: str) -> str:
    """The element's tag and first name, marked ``-`` if it is no part of an article and ``+`` if it is one.

    Names are the words of its class, id and role; numbers in them differ from page to page and are left out.
    """
    names = [name for m in NAMES.finditer(attributes) for name in (m[1] or m[2] or m[3] or "").lower().split()]
    first = next((w for name in names for w in re.split(r"[^a-z]+", name) if w), None)
    label = f"{tag}.{first}" if first else tag
    named = () if tag in ("html", "body") else names
    if tag in ASIDE_TAGS or HIDDEN.search(attributes) or any(means(name, ASIDE_NAMES) for name in named):
        return f"{label}-"
    return f"{label}+" if tag in MAIN_TAGS or any(means(name, MAIN_NAMES) for name in named) else label


def text_blocks(page: str | None) -> Iterator[tuple[tuple[tuple[str, int], ...], str, int]]:
    """(path, text, linked characters) of each block of text in a page.

    A path holds the label and number of each element around the block. One
    inside another with the same label counts as the outer one, so that paths are
    no longer than there are labels; an element between them that holds no part of an
    article stays in the path. White space is one space, a line break too.
    """
    stack: list[tuple[str, tuple]] = []
    path: tuple[tuple[str, int], ...] = ()
    parts: list[str] = []
    linked, in_link = 0, False
    number = 0

    def block():
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        return text

    for token in TOKEN.finditer(page or ""):
        text = token["text"]
        if text:
            parts.append(text)
            linked += len(text) if in_link else 0
            continue
        tag = (token["tag"] or "").lower()
        if tag == "a":
            in_link = not token["end"]
        elif tag == "br":
            parts.append(" ")
        if tag not in BLOCKS:
            continue
        if text := block():
            yield path, text, linked
        linked, in_link = 0, False
        if token["end"]:
            if any(open_tag == tag for open_tag, _ in stack):
                while (last := stack.pop())[0] != tag:
                    pass
                path = last[1]
            continue
        while stack and tag in CLOSED_BY.get(stack[-1][0], ()):
            path = stack.pop()[1]
        if tag != "hr":
            stack.append((tag, path))
            label = label_of(tag, token["attributes"])
            number += 1
            around = next((i for i, (other, _) in enumerate(path) if other == label), None)
            if around is None:
                path = (*path, (label, number))
            else:
                path = path[: around + 1] + tuple(e for e in path[around + 1 :] if e[0].endswith("-"))[:1]
    if text := block():
        yield path, text, linked


def page_blocks(page: str | None) -> list[tuple]:
    """Blocks as of :func:`text_blocks`; a form around the article or most of the page counts as any element."""
    blocks = list(text_blocks(page))
    held: dict[tuple[str, int], int] = {}
    for path, text, _ in blocks:
        for place, element in enumerate(path):
            if element[0].startswith("form") and element[0].endswith("-"):
                marked = any(label.endswith("+") for label, _ in path[place:])
                held[element] = held.get(element, 0) + (len(page) if marked else len(text))
    total = sum(len(text) for _, text, _ in blocks)
    around = {element: (element[0][:-1], element[1]) for element, size in held.items() if size >= MAIN_SHARE * total}
    if around:
        blocks = [(tuple(around.get(e, e) for e in path), text, linked) for path, text, linked in blocks]
    return blocks


class Wrapper:
    """What may stand within an element: a regular expression without alternatives."""

    def __init__(self):
        self.parts: dict[str, Wrapper] = {}
        self.order: list[str] = []
        self.loops: list[set[str]] = []
        self.optional: set[str] = set()
        self.pages = self.chars = self.linked = 0
        self.text: str | None = None

    def enter(self, label: str, after: str | None) -> Wrapper:
        """Align the next element: ``after`` is the one before it in the same parent."""
        if label not in self.parts:
            self.parts[label] = Wrapper()
            self.order.insert(self.order.index(after) + 1 if after else 0, label)
            if self.pages:
                self.optional.add(label)
        elif after and self.order.index(label) <= self.order.index(after):
            self.repeat(self.order[self.order.index(label) : self.order.index(after) + 1])
        return self.parts[label]

    def repeat(self, labels: list[str]) -> None:
        """Make one repeated group of neighbours and the groups they belong to."""
        group = set(labels)
        for loop in [x for x in self.loops if x & group]:
            self.loops.remove(loop)
            group |= loop
        places = [self.order.index(x) for x in group]
        self.loops.append(set(self.order[min(places) : max(places) + 1]))

    def take_text(self, text: str) -> None:
        self.text = text if self.text in (None, text) else VARIES

    def align(self, blocks: list[tuple]) -> None:
        """Make the wrapper fit one more page."""
        inside: dict[int, tuple[Wrapper, list[str]]] = {0: (self, [])}
        for path, text, linked in blocks:
            around, found = 0, self
            for label, number in path:
                if number not in inside:
                    parent, seen = inside[around]
                    inside[number] = (parent.enter(label, seen[-1] if seen else None), [])
                    seen.append(label)
                around, (found, _) = number, inside[number]
            found.take_text(digest_of(text))
            found.chars += len(text)
            found.linked += linked
        for found, seen in inside.values():
            found.optional |= found.parts.keys() - set(seen)
            found.pages += 1

    def merge(self, other: Wrapper) -> None:
        """Make the wrapper fit all that ``other`` fits."""
        before = None
        for label in other.order:
            self.enter(label, before).merge(other.parts[label])
            before = label
        for loop in other.loops:
            self.repeat([x for x in self.order if x in loop])
        if self.pages and other.pages:
            self.optional |= self.parts.keys() - other.parts.keys()
        self.optional |= other.optional
        if other.text is not None:
            self.take_text(other.text)
        self.pages += other.pages
        self.chars += other.chars
        self.linked += other.linked

    def expression(self) -> str:
        """The wrapper as text: ``#`` is a slot, ``"`` a text that never changes, ``?`` and ``+`` mark groups."""
        found, open_loop = ["#" if self.text == VARIES else '"'] if self.text else [], None
        for label in self.order:
            loop = next((x for x in self.loops if label in x), None)
            if open_loop is not None and loop is not open_loop:
                found[-1] += ")+"
            inner = self.parts[label].expression()
            item = f"<{label.rstrip('+-')}>{'(' + inner + ')' if inner else ''}{'?' * (label in self.optional)}"
            found.append("(" + item if loop is not None and loop is not open_loop else item)
            open_loop = loop
        return " ".join(found) + (")+" if open_loop is not None else "")

    def to_json(self) -> list:
        parts = [[x, self.parts[x].to_json()] for x in self.order]
        loops = [sorted(x) for x in self.loops]
        return [parts, loops, sorted(self.optional), self.pages, self.chars, self.linked, self.text]

    @staticmethod
    def from_json(state: list) -> Wrapper:
        found = Wrapper()
        parts, loops, optional, found.pages, found.chars, found.linked, found.text = state
        found.parts = {label: Wrapper.from_json(part) for label, part in parts}
        found.order = [label for label, _ in parts]
        found.loops, found.optional = [set(x) for x in loops], set(optional)
        return found

    def elements(self, path: tuple[str, ...] = ()) -> Iterator[tuple[tuple[str, ...], Wrapper]]:
        yield path, self
        for label in self.order:
            yield from self.parts[label].elements((*path, label))

    def article(self) -> tuple[list[str], list[str]]:
        """Paths of the elements whose text belongs to the article on pages that don't mark it, and of all that may.

        The second are all without lists of links and without texts that are the
        same on every page. The first are those in the innermost element that
        holds most of their text.
        """
        texts = [(p, w) for p, w in self.elements() if w.text and not any(x.endswith(("-", "+")) for x in p)]
        varied = any(w.text == VARIES for _, w in texts)
        texts = [
            (p, w)
            for p, w in texts
            if w.linked <= MOST_LINKED * w.chars and not (varied and w.text != VARIES and w.pages >= CONSTANT_FROM)
        ]
        total, inner = sum(w.chars for _, w in texts), ()
        while True:
            held: dict[tuple[str, ...], int] = {}
            for p, w in texts:
                if p[: len(inner)] == inner and len(p) > len(inner):
                    held[p[: len(inner) + 1]] = held.get(p[: len(inner) + 1], 0) + w.chars
            best = max(held, key=held.get, default=None)
            if best is None or held[best] < MAIN_SHARE * total or best[-1] in ("p", "li", "td"):
                return ["/".join(p) for p, _ in texts if p[: len(inner)] == inner], ["/".join(p) for p, _ in texts]
            inner = best


def article_text(page: str | None, article: set[str], own: set[str]) -> str:
    """The page's text in the elements that it marks, else in those of ``article``, or of ``own`` if much lies elsewhere."""
    blocks = [([label for label, _ in path], text) for path, text, _ in page_blocks(page)]
    blocks = [(path, text) for path, text in blocks if not any(x.endswith("-") for x in path)]
    found = [text for path, text in blocks if any(x.endswith("+") for x in path)]
    if not found:
        found = [text for path, text in blocks if "/".join(path) in article]
        every = [text for path, text in blocks if "/".join(path) in own]
        if sum(map(len, found)) < MAIN_SHARE * sum(map(len, every)):
            found = every
    return "\n".join(found)


def infer_wrappers(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """``host``, ``wrapper`` (the expression), ``article`` and ``own`` (paths of elements) of every host."""
    state = pa.schema([("host", pa.string()), ("deal", pa.int32()), ("state", pa.string())])

    def rows(found: dict[str, Wrapper], deal: int) -> pa.RecordBatch:
        states = [json.dumps(w.to_json()) for w in found.values()]
        return pa.RecordBatch.from_arrays([pa.array(list(found)), pa.array([deal] * len(found), pa.int32()), pa.array(states)], schema=state)

    def own(batches):
        found: dict[str, Wrapper] = {}
        for batch in batches:
            for url, page in zip(*(c.to_pylist() for c in batch.columns)):
                found.setdefault(split_address(url)[0], Wrapper()).align(page_blocks(page))
                if len(found) > HOSTS_AT_ONCE:
                    yield rows(found, deal_of(url))
                    found = {}
        if found:
            yield rows(found, deal_of(url))

    def put_together(group):
        found = Wrapper()
        for one in group["state"]:
            found.merge(Wrapper.from_json(json.loads(one)))
        return group[["host", "deal"]].head(1).assign(state=json.dumps(found.to_json()))

    texts = pages.select(F.col(url_column).cast("string").alias("url"), F.col(html_column).cast("string").alias("html"))
    states = texts.mapInArrow(own, "host string, deal int, state string")
    for keys in (["host", "deal"], ["host"]):
        states = states.groupBy(*keys).applyInPandas(put_together, "host string, deal int, state string")

    def finish(host, text):
        found = Wrapper.from_json(json.loads(text))
        return host, found.expression(), *found.article()

    return map_rows(
        states,
        {"host": F.col("host"), "state": F.col("state")},
        finish,
        "host string, wrapper string, article array<string>, own array<string>",
    )


def extract_text(
    pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """The id, url, main ``text`` and ``n_chars`` of every page, one block of text on each line.

    A null or empty page has an empty text. Pages whose address is null or has no
    host share one wrapper. Repeated rows come back each; other columns are ignored.
    """
    host = F.regexp_extract(F.coalesce(F.col(url_column).cast("string"), F.lit("")), "://([^/?#]*)", 1)
    host = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    rows = pages.select(
        F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.col(html_column).cast("string").alias("html"), host.alias("host")
    ).join(infer_wrappers(pages, url_column, html_column).select("host", "article", "own"), "host", "left")

    def extract(page, url, text, article, own):
        found = article_text(text, set(article or ()), set(own or ()))
        return page, url, found, len(found)

    kinds = [pages.schema[c].dataType.simpleString() for c in (id_column, url_column)]
    return map_rows(
        rows,
        {c: F.col(c) for c in ("id", "url", "html", "article", "own")},
        extract,
        f"`{id_column}` {kinds[0]}, `{url_column}` {kinds[1]}, text string, n_chars long",
    )
