"""Main text of web pages, by paths that the pages of a host agree on."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linescope.llm.blocks import row_blocks
from linescope.session import stored

#: Elements whose content is never text of the page.
_SILENT = "script|style|template|noscript|textarea|title|iframe|svg|annotation-xml|annotation|select|button|object|canvas"
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_SILENT})\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[/!?a-z][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""(?:\A|\s)(class|id|role|hidden)(?=[\s=]|\Z)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+)))?""", re.IGNORECASE)
#: Elements that hold parts of a page; they make up the paths.
CONTAINERS = frozenset("html body main article section div table tbody tr td th ul ol dl nav header footer aside form menu dialog fieldset figure blockquote details center".split())
#: Elements within which text runs on.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr "
    "math menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr "
    "munder munderover semantics".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Containers nested deeper than this count as part of the one around them, as in browsers.
DEEPEST = 512
#: A block of so many characters is a sentence rather than a label.
SENTENCE = 60
ASIDE_TAGS = frozenset("nav footer aside menu dialog".split())
#: Words of classes, ids and roles that speak for a part beside the main text.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog "
    "disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo promoted related reply replies "
    "respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Parts that are often longer than the text they belong to.
TALK_WORDS = frozenset("comment comments disqus reply replies respond".split())
#: With these a name tells what its element has beside or around it, or which part of an article it is.
_OTHER_SENSE = frozenset("has no with without open closed".split())
_OF_ARTICLE = frozenset("entry post article story content".split())


@dataclass
class Page:
    """Text blocks of a page in order, and the containers they stand in."""

    paths: list[str] = field(default_factory=lambda: [""])
    parents: list[int] = field(default_factory=lambda: [-1])
    tags: list[str] = field(default_factory=lambda: ["body"])
    #: Containers that may stand beside the main text, and why: "talk", "header" or "other".
    doubts: dict[int, str] = field(default_factory=dict)
    #: Container, text, how many of its characters are links, and the level of a heading or 0.
    blocks: list[tuple[int, str, int, int]] = field(default_factory=list)


def _totals(page: Page, own: list[int]) -> list[int]:
    """For each container the sum over itself and all its parts."""
    totals = own.copy()
    for i in range(len(totals) - 1, 0, -1):
        totals[page.parents[i]] += totals[i]
    return totals


def _doubt(tag: str, names: str, path: str) -> str:
    """What speaks against a container, judged by its tag, class, id and role; empty if nothing does."""
    if tag in ("html", "body", "main", "article"):
        return ""
    found = {"header"} if tag == "header" else set()
    for name in names.lower().split():
        words = set(re.findall(r"[a-z]+", name))
        if words.isdisjoint(_OTHER_SENSE) and not ("header" in words and words & _OF_ARTICLE):
            found |= words & ASIDE_WORDS
    if re.search(r"/(article|main)\b", path):
        found.discard("header")
    if found & TALK_WORDS:
        return "talk"
    return "header" if found == {"header"} else "other" if found or tag == "form" else ""


def _without_asides(page: Page) -> Page:
    """Drop the blocks of doubtful containers, unless their share of the running text clears them.

    A container stays if it holds the main element, an article with a quarter of the running text, or
    more than half of that text while no article of some size stands beside it. Comments can be longer than what they are about, so they stay
    only where hardly anything is said elsewhere. A header below the body's top level stays
    if it holds the main heading.
    """
    if not page.doubts:
        return page
    count = len(page.paths)
    running, titled = [0] * count, [0] * count
    for i, text, linked, level in page.blocks:
        running[i] += max(0, len(text) - 2 * linked)
        titled[i] += level == 1
    running, titled = _totals(page, running), _totals(page, titled)
    core = _totals(page, [int(t == "main" or (t == "article" and 4 * n >= running[0] > 0)) for t, n in zip(page.tags, running, strict=True)])
    told = [int(t in ("main", "article") and 10 * n >= running[0] > 0) for t, n in zip(page.tags, running, strict=True)]
    within, around = _totals(page, told), told.copy()
    dropped = [False] * count
    for i in range(1, count):
        above, doubt = page.parents[i], page.doubts.get(i)
        dropped[i] = dropped[above]
        around[i] += around[above]
        if doubt and not dropped[i]:
            if doubt == "talk":
                stays = 20 * (running[0] - running[i]) < running[i]
            else:
                stays = core[i] > 0 or (2 * running[i] > running[0] and within[0] == within[i] + around[i]) or (doubt == "header" and titled[i] > 0 and page.tags[above] not in ("html", "body"))
            dropped[i] = not stays
    page.blocks = [b for b in page.blocks if not dropped[b[0]]]
    return page


def read_page(html: str) -> Page:
    """The text blocks of a page without scripts, menus, adverts and other parts beside the text.

    A container's path lists the tags and classes from the root, with digits left out. End tags
    that are missing or stray do no harm: a container ends with its parent at the latest. A `<`
    behind the last `>` begins no tag and stays text.
    """
    page = Page()
    last = html.rfind(">") + 1
    html = html[:last] + html[last:].partition("<!--")[0].replace("<", "&lt;")
    stack: list[tuple[str, int]] = [("", 0)]
    is_open: Counter[str] = Counter()
    pieces: list[str] = []
    linked = at = silent = in_link = level = 0

    def end_block() -> None:
        nonlocal linked
        if pieces:
            text = " ".join(unescape("".join(pieces)).split())
            if text:
                page.blocks.append((stack[-1][1], text, linked, level))
            pieces.clear()
        linked = 0

    for mark in _MARKUP.finditer(html):
        if mark.start() > at and not silent:
            pieces.append(html[at : mark.start()])
            linked += in_link * (mark.start() - at)
        at = mark.end()
        tag = (mark[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "a":
                in_link = not mark[2]
            elif tag == "br" and not silent:
                pieces.append(" ")
            continue
        end_block()
        in_link = 0
        level = int(tag[1]) if tag in HEADINGS and not mark[2] else 0
        if tag not in CONTAINERS:
            continue
        if mark[2]:
            if is_open[tag]:
                depth = next(i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag)
                is_open.subtract(name for name, _ in stack[depth:])
                del stack[depth:]
                silent = silent if depth > silent else 0
            continue
        above = stack[-1][1]
        if not silent:
            names = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _NAMES.finditer(mark[4])}
            if "hidden" in names or tag in ASIDE_TAGS:
                silent = len(stack)
            elif len(stack) <= DEEPEST:
                doubt = _doubt(tag, " ".join(names.values()), page.paths[above])
                if doubt:
                    page.doubts[len(page.paths)] = doubt
                kind = ".".join([tag, *sorted(re.sub(r"\d+", "", names.get("class", "")).split())])
                page.paths.append(f"{page.paths[above]}/{kind}")
                page.parents.append(above)
                page.tags.append(tag)
        stack.append((tag, above if silent or len(stack) > DEEPEST else len(page.paths) - 1))
        is_open[tag] += 1
    if not silent:
        pieces.append(html[at:])
    end_block()
    return _without_asides(page)


def container_scores(page: Page) -> list[float]:
    """How much running text each container holds: all of its own, half of what its parts score."""
    scores = [0.0] * len(page.paths)
    for container, text, linked, _ in page.blocks:
        scores[container] += max(0, len(text) - 2 * linked)
    for i in range(len(scores) - 1, 0, -1):
        scores[page.parents[i]] += scores[i] / 2
    return scores


def widened(page: Page, at: int, known: Collection[str] = ()) -> int:
    """The widest container around `at` in which the text goes on.

    An article is taken whole if most of it is running text. Any other container is taken if most
    of what it adds is: sentences and headings, and what stands in it directly. Once an article is
    reached, other articles count against a wider container. The body adds notices more often than
    text, so it must add its own main heading or a tenth of the text. With `known` paths it must
    be one of them.
    """
    count = len(page.paths)
    size, plain, prose, direct, titled = [0] * count, [0] * count, [0] * count, [0] * count, [False] * count
    for i, text, linked, level in page.blocks:
        size[i] += len(text)
        running = max(0, len(text) - 2 * linked)
        plain[i] += running
        titled[i] |= level == 1
        if level == 1 or (running and (level or len(text) >= SENTENCE)):
            prose[i] += len(text)
        else:
            direct[i] += running
    # Sentences outside the articles within a container.
    apart = prose.copy()
    for i in range(count - 1, 0, -1):
        if page.tags[i] != "article":
            apart[page.parents[i]] += apart[i]
    size, plain, prose = (_totals(page, own) for own in (size, plain, prose))
    in_article, in_main = page.tags[at] == "article", page.tags[at] in ("article", "main")
    above = page.parents[at]
    while above >= 0:
        tag, rest = page.tags[above], size[above] - size[at]
        added = (apart[above] if in_article else prose[above] - prose[at]) + direct[above]
        if tag == "article" and not in_article:
            wider = 2 * plain[above] > size[above]
        elif tag == "main" and not in_main:
            wider = 2 * (plain[above] - plain[at]) > rest
        elif tag in ("html", "body"):
            wider = not in_main and (not known or page.paths[above] in known) and 2 * added > rest and (titled[above] or 10 * added >= prose[at])
        else:
            wider = 2 * added > rest
        if wider:
            at = above
        in_article |= tag == "article"
        in_main |= tag in ("article", "main")
        above = page.parents[above]
    return at


def own_container(page: Page) -> int:
    """The container that holds the main text as far as the page itself shows."""
    scores = container_scores(page)
    return widened(page, scores.index(max(scores)))


def _below(page: Page, chosen: Collection[int]) -> list[tuple[int, str, int, int]]:
    """The blocks within the chosen containers."""
    inside = [False] * len(page.paths)
    for i in range(len(inside)):
        inside[i] = i in chosen or (i > 0 and inside[page.parents[i]])
    return [block for block in page.blocks if inside[block[0]]]


def _main_blocks(page: Page, known: Collection[str]) -> list[tuple[int, str, int, int]]:
    own = _below(page, {own_container(page)})
    scores = container_scores(page)
    found = [i for i, path in enumerate(page.paths) if path in known and scores[i] > 0]
    if not found:
        return own
    path = page.paths[widened(page, max(found, key=lambda i: (scores[i], -i)), known)]
    usual = _below(page, {i for i, other in enumerate(page.paths) if other == path})
    running = [sum(max(0, len(text) - 2 * linked) for _, text, linked, _ in blocks) for blocks in (own, usual)]
    return own if running[0] > 3 * running[1] else usual


def main_text(page: Page, known: Collection[str] = ()) -> str:
    """The blocks of the main text, joined by blank lines.

    Of the `known` paths, those of the page's host, the one that scores best on this page is taken.
    The page's own best container goes first if it holds three times as much running text.
    """
    return "\n\n".join(text for _, text, *_ in _main_blocks(page, known))


def url_host(url: Column) -> Column:
    """The lower-case host of a URL, empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url.cast("string"), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]*)", 1))


def host_paths(pages: DataFrame) -> DataFrame:
    """The paths that hold the main text on a twentieth or more of each host's pages: `host`, `known`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_blocks(batch, "html"):
                paths = []
                for html in part.column("html").to_pylist():
                    page = read_page(html or "")
                    paths.append(page.paths[own_container(page)] if page.blocks else None)
                yield pa.RecordBatch.from_arrays([part.column("host"), pa.array(paths, pa.string())], ["host", "path"])

    votes = pages.where("host <> ''").select("host", "html").mapInArrow(run, "host string, path string").where("path IS NOT NULL")
    counted = votes.groupBy("host", "path").count()
    total = counted.groupBy(F.col("host").alias("voter")).agg(F.sum("count").alias("total"))
    supported = counted.join(total, F.col("host") == F.col("voter")).where("count * 20 >= total")
    return supported.groupBy("host").agg(F.sort_array(F.collect_list("path")).alias("known"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """`page_id`, `url` and main `text` of every row of `pages`, which has also `html`.

    Each page votes for the path of the container that scores best, widened to all of the
    article around it. The paths with a twentieth of a host's votes tell where its templates keep
    the text; each page uses the one that scores best on it. A page with none of them, or with far
    more text elsewhere, uses its own best container. White space inside a block becomes one
    space, and blocks are joined by a blank line.

    Null and empty pages give an empty text. Pages without a host go by their own containers. Repeated
    rows give a row each, an empty table an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_blocks(batch, "html"):
                texts = [main_text(read_page(h or ""), k or ()) for h, k in zip(part.column("html").to_pylist(), part.column("known").to_pylist(), strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"), url_host(F.col("url")).alias("host"))
    # One row per host. As a written table its size is known, so Spark broadcasts it only if it is small.
    winners = stored(host_paths(rows), "host-paths").withColumnRenamed("host", "named")
    return rows.join(winners, F.col("host") == F.col("named"), "left").select("page_id", "url", "html", "known").mapInArrow(run, "page_id long, url string, text string")
