"""The article text of web pages, by tag-path ratios.

Text blocks of one kind, such as the paragraphs of an article or the links of
a menu, share the path of tags from the page's root. Per path, the length of
the text outside links and its punctuation are added up and set against the
number of blocks. Scores are smoothed over neighbouring blocks, so that a
heading counts with the paragraphs it introduces, and fused by path. Every path
above the threshold is content, and so is what stands beside it, except for
branches of the page that hold no content path and mostly links.

Names of elements and classes tell which parts are menus, notices or comments.
A name isn't trusted if hardly any sentences would be left without the element.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements that never hold article text.
NO_TEXT = frozenset("head script style noscript template iframe svg canvas object audio video button select textarea input".split())
#: Elements around an article, and words that name such elements in a class, id or role.
AROUND = frozenset("nav footer aside form menu header dialog".split())
AROUND_WORDS = frozenset("nav navigation navbar menu header masthead footer sidebar aside ad ads advert adverts "
                         "advertisement sponsored sponsor promo banner cookie cookies consent notice popup modal "
                         "overlay newsletter subscribe signup login share sharing social related recommended "
                         "breadcrumb breadcrumbs pagination".split())
COMMENT_WORDS = frozenset({"comment", "comments", "replies", "disqus", "respond"})
#: Words that also name an element when others follow, as in "cookie-box".
LEADING_WORDS = COMMENT_WORDS | {"advert", "advertisement", "breadcrumb", "cookie", "newsletter", "related", "sidebar", "sponsored"}
#: Words before a name that tell of a layout, as in "has-sidebar".
NOT_A_NAME = frozenset("has no not with without".split())
#: Elements that hold content whatever their class says, unless an article is a reader's comment.
CONTENT = frozenset({"html", "body", "main", "article"})
HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby "
                   "s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset({"script", "style", "textarea", "title"})
#: Open elements that a start tag ends, besides paragraphs.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
        "th": ("td", "th"), "option": ("option",)}
#: Elements that such an end doesn't reach beyond.
SCOPES = frozenset("ul ol dl table td th article section div main body blockquote".split())

#: A path is content from this share of the page's mean score on, weighted by length.
THRESHOLD = 0.1
#: Share of a page's sentences that names must leave, and sentences of an element that may be more than its name says.
LEFT_OVER = 0.1
SENTENCES = 3

# A quote opens a value only after an equals sign, so a stray one can't hide the end of a tag.
_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)>", re.DOTALL)
_ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
_NOT_SHOWN = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_SPLIT = re.compile(r"[^a-z]+")
_PUNCTUATION = re.compile(r"[.,;:!?。、，！？؟।]")


def _is_around(names: str) -> tuple[bool, bool]:
    """Whether one of the ``names`` is of an element around an article, and whether one is of readers' comments."""
    around = comments = False
    for name in names.lower().split():
        words = [w for w in _SPLIT.split(name) if w]
        if words and words[0] not in NOT_A_NAME:
            told = {words[-1], *({words[0]} & LEADING_WORDS)}
            around |= bool(told & AROUND_WORDS)
            comments |= bool(told & COMMENT_WORDS)
    return around, comments


class Page:
    """Elements and text blocks of a page, in order. An element is a number, higher than that of its parent.

    Elements inside a line of text have none. Each open tag is looked at a fixed
    number of times, however deep it is.
    """

    def __init__(self, html: str) -> None:
        self.tags, self.parents, self.paths = ["#page"], [0], [0]
        #: Elements named as being around an article, and whether that is certain.
        self.around: dict[int, bool] = {}
        #: Element, text and length of links of each block.
        self.blocks: list[tuple[int, str, int]] = []
        self._path_numbers: dict[tuple[int, str], int] = {}
        # Per open tag: name, nearest element with a number, and whether its text counts.
        self._open: list[tuple[str, int, bool]] = [("#page", 0, True)]
        self._places: dict[str, list[int]] = defaultdict(list)
        # Place of each open scope, and of the tags right inside it that an end may reach.
        self._scopes: list[tuple[int, dict[str, int]]] = [(0, {})]
        self._parts: list[str] = []
        self._linked = 0
        self._read(html)
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join(unescape("".join(self._parts)).split()) if self._parts else ""
        if text:
            self.blocks.append((self._element, text, self._linked))
        self._parts, self._linked = [], 0

    def _add(self, text: str) -> None:
        _, element, counts = self._open[-1]
        if text and counts and (self._parts or not text.isspace()):
            if not self._parts:
                self._element = element
            self._parts.append(text)
            if self._places["a"]:
                self._linked += len(text)

    def _close(self, place: int) -> None:
        """Close the tag at ``place`` and all inside it."""
        while len(self._open) > place:
            tag = self._open.pop()[0]
            self._places[tag].pop()
            if tag not in INLINE:
                self._end_block()
            if tag in SCOPES:
                self._scopes.pop()
            if self._scopes[-1][1].get(tag) == len(self._open):
                del self._scopes[-1][1][tag]

    def _start(self, tag: str, attributes: str) -> None:
        _, parent, counts = self._open[-1]
        place, element = len(self._open), parent
        values = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)} if attributes else {}
        counts = counts and tag not in NO_TEXT and "hidden" not in values and not _NOT_SHOWN.search(values.get("style", ""))
        if tag not in INLINE:
            element = len(self.tags)
            self.tags.append(tag)
            self.parents.append(parent)
            self.paths.append(self._path_numbers.setdefault((self.paths[parent], tag), len(self._path_numbers) + 1))
            around, comments = _is_around(" ".join(values.get(a, "") for a in ("class", "id", "role")))
            if comments and tag not in CONTENT - {"article"}:
                self.around[element] = True
            elif tag in AROUND or around and tag not in CONTENT:
                self.around[element] = tag in ("nav", "footer")
        self._open.append((tag, element, counts))
        self._places[tag].append(place)
        if tag in SCOPES:
            self._scopes.append((place, {}))
        else:
            self._scopes[-1][1][tag] = place

    def _end_before(self, tag: str) -> None:
        """Close the tags that the start of ``tag`` ends."""
        ended = ENDS.get(tag, ())
        if self._open[self._scopes[-1][0]][0] in ended:
            self._close(self._scopes[-1][0])
        places = [self._scopes[-1][1][t] for t in ("p", *ended) if t in self._scopes[-1][1]]
        if places:
            self._close(min(places))

    def _read(self, html: str) -> None:
        position, last = 0, html.rfind(">") + 1
        while position < last and (m := _TAG.search(html, position)):
            self._add(html[position:m.start()])
            position, tag = m.end(), (m[2] or "").lower()
            if not tag:
                continue
            if m[1]:
                if self._places[tag]:
                    self._close(self._places[tag][-1])
                continue
            if tag not in INLINE:
                self._end_block()
                self._end_before(tag)
            if tag in VOID or m[3].endswith("/") and tag not in INLINE:
                if tag == "br":
                    self._add(" ")
                continue
            self._start(tag, m[3])
            if tag in RAW:
                end = re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(html, position)
                self._add(html[position:end.start() if end else len(html)])
                position = end.end() if end else len(html)
                self._close(len(self._open) - 1)
        self._add(html[position:])


def path_scores(blocks: list[tuple[int, int, int]]) -> dict[int, float]:
    """The score of each path from its blocks' (path, length outside links, punctuation), in page order."""
    length, signs, count = defaultdict(int), defaultdict(int), defaultdict(int)
    for path, size, marks in blocks:
        length[path] += size
        signs[path] += marks
        count[path] += 1
    ratio = [length[path] / count[path] * (1 + signs[path] / count[path]) for path, _, _ in blocks]
    fused: dict[int, float] = defaultdict(float)
    for i, (path, _, _) in enumerate(blocks):
        near = ratio[max(0, i - 1):i + 2]
        fused[path] += sum(near) / len(near) / count[path]
    return fused


def _named(page: Page, sentences: dict[int, tuple[int, int]]) -> list[bool]:
    """Whether each element lies in one that its name puts around the article.

    ``sentences`` has the number and length of the blocks with sentences right in an element.
    """
    # Sums per nearest named element; 0 stands for none.
    nearest = [0] * len(page.tags)
    for e in range(1, len(page.tags)):
        heading = page.tags[e] in HEADINGS and page.tags[page.parents[e]] == "header" and nearest[page.parents[e]] == page.parents[e]
        in_article = heading and page.tags[page.parents[page.parents[e]]] in ("article", "main")
        # An article's header is around it, but its headings are not.
        nearest[e] = e if e in page.around else nearest[page.parents[page.parents[e]]] if in_article else nearest[page.parents[e]]
    own: dict[int, list[int]] = defaultdict(lambda: [0, 0])
    for e, (n, size) in sentences.items():
        own[nearest[e]][0] += n
        own[nearest[e]][1] += size
    total = sum(size for _, size in own.values())
    under: dict[int, list[int]] = defaultdict(list)
    held = {e: list(own[e]) for e in page.around}
    for e in sorted(page.around, reverse=True):
        outer = nearest[page.parents[e]]
        under[outer].append(e)
        if outer:
            held[outer] = [a + b for a, b in zip(held[outer], held[e], strict=True)]
    # The largest named element is more than its name says as long as too little is left.
    trusted = set(page.around)
    left = own[0][1]
    candidates = [(-held[e][1], e) for e in under[0]]
    heapify(candidates)
    while candidates and left < LEFT_OVER * total:
        _, e = heappop(candidates)
        if not page.around[e] and held[e][0] >= SENTENCES:
            trusted.remove(e)
            left += own[e][1]
            for inner in under[e]:
                heappush(candidates, (-held[inner][1], inner))
    out = [False] * len(page.tags)
    for e in range(1, len(page.tags)):
        n = nearest[e]
        out[e] = n in trusted or bool(n) and out[page.parents[n]]
    return out


def content(html: str) -> str:
    """The page's article: blocks in page order, one per line; empty if there is none."""
    page = Page(html)
    sentences: dict[int, tuple[int, int]] = {}
    marks = [len(_PUNCTUATION.findall(text)) for _, text, _ in page.blocks]
    plain = [max(0, len(text) - linked) for _, text, linked in page.blocks]
    for (e, _, _), size, signs in zip(page.blocks, plain, marks, strict=True):
        if size and signs:
            n, held = sentences.get(e, (0, 0))
            sentences[e] = n + 1, held + size
    named = _named(page, sentences)
    kept = [i for i, (e, _, _) in enumerate(page.blocks) if not named[e]]
    scores = path_scores([(page.paths[page.blocks[i][0]], plain[i], marks[i]) for i in kept])
    weight = sum(plain[i] for i in kept)
    mean = sum(scores[page.paths[page.blocks[i][0]]] * plain[i] for i in kept) / weight if weight else 0

    # Sums over whole branches, from the innermost elements out.
    good, linked, size = ([0] * len(page.tags) for _ in range(3))
    for i in kept:
        e, text, links = page.blocks[i]
        good[e] += scores[page.paths[e]] > 0 and scores[page.paths[e]] >= THRESHOLD * mean and plain[i] > 0
        linked[e] += links
        size[e] += len(text)
    for e in range(len(page.tags) - 1, 0, -1):
        for sums in (good, linked, size):
            sums[page.parents[e]] += sums[e]
    # The outermost element around each one that holds no content.
    branch = list(range(len(page.tags)))
    for e in range(1, len(page.tags)):
        if not good[page.parents[e]]:
            branch[e] = branch[page.parents[e]]
    return "\n".join(page.blocks[i][1] for i in kept
                     if good[page.blocks[i][0]] or 2 * linked[branch[page.blocks[i][0]]] < size[branch[page.blocks[i][0]]])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Article text of ``pages`` (page_id, url, html; other columns ignored): page_id, url, text.

    A page that is NULL, empty or without an article has an empty text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([content(h or "") for h in batch["html"].to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], texts], ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html") \
        .mapInArrow(run, "page_id long, url string, text string")


def page_main_text(spark: SparkSession, path: str) -> DataFrame:
    """Article text of all pages below ``path``, with its length in code points."""
    texts = extract_main_text(spark.read.parquet(f"{path}/pages.parquet"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
