"""The main text of web pages, found by the text ratios of their tag paths."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.llm.common import in_parts, read_table, sliced, texts_of

# Elements without an end tag, and elements whose content is not markup.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe template".split())
# Elements that hold controls or media, never text of their own.
CONTROLS = frozenset("button datalist noframes object option select svg audio video canvas".split())
# Elements that surround the main text.
ASIDE = frozenset("aside dialog footer header menu nav".split())
# Elements that flow within a line; all others start a new block.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
# Words in a class, id or role that mark what other people wrote or what leads elsewhere.
OTHER_TEXT_NAMES = frozenset(
    """ad ads adv advert advertisement advertising comment comments discussion disqus promo promoted promotion recommended related
    replies sponsor sponsored""".split()
)
# The same for menus, notices and the like around a text.
ASIDE_NAMES = OTHER_TEXT_NAMES | frozenset(
    """banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies disclaimer footer gdpr header login masthead
    menu menubar modal nav navbar navigation newsletter notice notices notification pager pagination paywall popup search share
    sharing sidebar signup skip social subscribe subscription tags toolbar topbar warning widget""".split()
)
# A name that begins so tells about the page, as in "no-sidebar".
ABOUT_PAGE = frozenset("no not has with without".split())
# Elements that structure a text; they belong to the region around them.
STRUCTURE = frozenset(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre table tbody td tfoot th thead tr ul".split()
)
# Elements that wrap the main text of a page.
ARTICLE = frozenset(["article", "main"])
PAGE = frozenset(["html", "body"])
# Which open elements a start tag ends; a paragraph is ended by every block.
ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"},
    "option": {"option"},
}
PUNCTUATION = re.compile(r"[.,;:!?…。、，؟]")
# Comments, declarations, texts and the start of a tag; a lone "<" is text.
TOKENS = re.compile(r"<!--(?:-?>|.*?(?:--!?>|\Z))|<(?:[!?]|/(?![a-zA-Z]))[^>]*+(?:>|\Z)|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)|[^<]++|<", re.S)
# The rest of a tag, with and without regard to quotes.
QUOTED_REST = re.compile(r"""((?:[^>"']|"[^"]*+"|'[^']*+')*+)>""")
PLAIN_REST = re.compile(r"([^>]*+)>")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
WORD_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Weight of a path's own ratio against that of the paths beside it, and the share
# of the page's best score from which a path counts as main text.
OWN_SHARE = 0.5
KEEP_SHARE = 0.1


@dataclass(slots=True)
class Element:
    """An element that starts a block."""

    above: int
    tag: str
    path: int
    aside: bool  # looks like a menu, an advert or the like
    region: int  # nearest element around the text that does not structure it


@dataclass(slots=True)
class Block:
    """White space made even, character references decoded; ``linked`` characters lie inside links."""

    element: int
    text: str
    linked: int


@dataclass(slots=True)
class PathTotals:
    """What the blocks of one tag path hold together; text inside links is not counted."""

    blocks: int = 0
    chars: int = 0
    marks: int = 0


@dataclass
class Page:
    """Text blocks of a page, its elements, and its tag paths as (path above, tag)."""

    elements: list[Element] = field(default_factory=lambda: [Element(0, "", 0, False, 0)])
    blocks: list[Block] = field(default_factory=list)
    paths: dict[tuple[int, str], int] = field(default_factory=lambda: {(-1, ""): 0})


def _is_named(attributes: str, words: frozenset[str]) -> bool:
    """Whether a class, id or role holds one of ``words``, or the element is hidden."""
    for found in NAMES.findall(attributes):
        for name in "".join(found).split():
            parts = [part.lower() for part in WORD_PARTS.findall(name)]
            if parts and parts[0] not in ABOUT_PAGE and not words.isdisjoint(parts):
                return True
    return bool(HIDDEN.search(attributes))


def _looks_aside(tag: str, attributes: str, in_article: bool) -> bool:
    # The header of an article holds its title.
    if tag in ASIDE and not (tag == "header" and in_article) or tag == "form":
        return True
    if not attributes or tag in PAGE:
        return False
    return _is_named(attributes, OTHER_TEXT_NAMES if tag in ARTICLE or tag == "header" else ASIDE_NAMES)


def read_page(source: str) -> Page:
    """Text blocks and elements of a page, in time linear in its length however broken it is."""
    page = Page()
    elements, paths = page.elements, page.paths
    # Open elements: tag, element of its blocks, whether text is left out, place of the nearest block, inside an article.
    stack: list[tuple[str, int, bool, int, bool]] = [("", 0, False, 0, False)]
    places: dict[str, list[int]] = defaultdict(list)  # where each tag is open in the stack
    text: list[str] = []
    rest, at, size = QUOTED_REST, 0, len(source)
    in_link, linked = False, 0

    def close_block() -> None:
        nonlocal linked
        if text:
            words = html.unescape("".join(text)).split()
            text.clear()
            if words:
                page.blocks.append(Block(stack[-1][1], " ".join(words), linked))
        linked = 0

    def close_to(depth: int) -> None:
        while len(stack) > depth:
            places[stack.pop()[0]].pop()

    while at < size:
        token = TOKENS.match(source, at)
        start, at = at, token.end()
        tag = token["tag"]
        if tag is None:
            if not stack[-1][2] and (source[start] != "<" or at - start == 1):
                text.append(token[0])
                linked += len(token[0].strip()) * in_link
            continue
        tag = tag.lower()
        attributes = rest.match(source, at)
        if attributes is None and rest is QUOTED_REST:
            # A quote stays open to the end of the page: from here on, quotes are not heeded.
            rest = PLAIN_REST
            attributes = rest.match(source, at)
        if attributes is None:
            break  # the page ends within this tag
        at = attributes.end()
        if tag == "br":
            text.append("\n")
            continue
        if tag not in INLINE:
            close_block()
        if token["end"]:
            # An inline end tag does not close the blocks opened since.
            if places[tag] and (tag not in INLINE or places[tag][-1] > stack[-1][3]):
                close_to(places[tag][-1])
        elif tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}(?![\w-])[^>]*+(?:>|\Z)", re.I).search(source, at)
            at = end.end() if end else size
        elif tag not in VOID:
            if tag not in INLINE:
                while (block := stack[-1][3]) and (stack[block][0] == "p" or stack[block][0] in ENDS.get(tag, ())):
                    close_to(block)
            _, above, left_out, block, in_article = stack[-1]
            places[tag].append(len(stack))
            if tag in INLINE:
                hidden = left_out or bool(attributes[1]) and _is_named(attributes[1], ASIDE_NAMES)
                stack.append((tag, above, hidden, block, in_article))
            else:
                path = paths.setdefault((elements[above].path, tag), len(paths))
                region = elements[above].region if tag in STRUCTURE else len(elements)
                stack.append((tag, len(elements), left_out or tag in CONTROLS, len(stack), in_article or tag in ARTICLE))
                elements.append(Element(above, tag, path, _looks_aside(tag, attributes[1], in_article), region))
        if tag == "a":
            in_link = not token["end"]
    close_block()
    return page


def _added_up(elements: list[Element], own: list[int]) -> list[int]:
    """Sum of ``own`` over every element and all within it."""
    sums = own.copy()
    for k in range(len(elements) - 1, 0, -1):
        sums[elements[k].above] += sums[k]
    return sums


def blocks_outside_asides(page: Page) -> list[Block]:
    """Blocks that do not lie in a menu, advert, notice, form, comment or the like.

    An element that looks like one but holds the article and most of the page's
    text is a wrapper, and stays.
    """
    elements = page.elements
    own = [0] * len(elements)
    for block in page.blocks:
        own[block.element] += max(0, len(block.text) - block.linked)
    chars = _added_up(elements, own)
    articles = _added_up(elements, [e.tag in ARTICLE and not e.aside for e in elements])
    titles = _added_up(elements, [e.tag == "h1" for e in elements])

    def kept(is_wrapper: list[bool]) -> list[Block]:
        aside = [False] * len(elements)
        for k, element in enumerate(elements):
            aside[k] = aside[element.above] or element.aside and not is_wrapper[k]
        return [block for block in page.blocks if not aside[block.element]]

    most = [2 * n > chars[0] for n in chars]
    found = kept([m and bool(articles[k] or titles[k] and e.tag not in ASIDE) for k, (m, e) in enumerate(zip(most, elements))])
    return found or kept([m and e.tag not in ASIDE for m, e in zip(most, elements)])


def path_scores(page: Page, blocks: list[Block]) -> dict[int, float]:
    """Score of every tag path: text and punctuation per block, smoothed over sibling paths.

    A path that holds only links scores 0.
    """
    totals: dict[int, PathTotals] = defaultdict(PathTotals)
    for block in blocks:
        total = totals[page.elements[block.element].path]
        total.blocks += 1
        total.chars += max(0, len(block.text) - block.linked)
        total.marks += len(PUNCTUATION.findall(block.text))
    # Both ratios are fused: long blocks of punctuated sentences score high.
    ratio = {p: t.chars / t.blocks * (1 + t.marks / t.blocks) for p, t in totals.items()}
    above = {path: parent for (parent, _), path in page.paths.items()}
    beside: dict[int, list[float]] = defaultdict(lambda: [0.0, 0])
    for path, total in totals.items():
        group = beside[above[path]]
        group[0] += ratio[path] * total.blocks
        group[1] += total.blocks

    def smoothed(path: int) -> float:
        total, n = beside[above[path]]
        return OWN_SHARE * ratio[path] + (1 - OWN_SHARE) * total / n

    return {path: smoothed(path) if ratio[path] else 0.0 for path in ratio}


def main_text(source: str, keep_share: float = KEEP_SHARE) -> str:
    """Main text of one page, one line per block; empty if there is none."""
    page = read_page(source)
    elements = page.elements
    blocks = blocks_outside_asides(page)
    if not blocks:
        return ""
    scores = path_scores(page, blocks)
    least = keep_share * max(scores.values())
    chosen = [b for b in blocks if scores[elements[b.element].path] >= least > 0]
    if not chosen:
        return ""
    # The core is the innermost region with most of the chosen text, or the article around it.
    own = [0] * len(elements)
    for block in chosen:
        own[block.element] += len(block.text) - min(block.linked, len(block.text))
    chars = _added_up(elements, own)
    core = max(k for k, e in enumerate(elements) if e.region == k and 2 * chars[k] > chars[0] or k == 0)
    article = core
    while article and elements[article].tag not in ARTICLE:
        article = elements[article].above
    core = article or core
    # What lies within the core, and within an article, is found from the top down.
    in_core, in_article = [False] * len(elements), [False] * len(elements)
    for k, element in enumerate(elements):
        in_core[k] = k == core or in_core[element.above]
        in_article[k] = element.tag in ARTICLE or in_article[element.above]
    whole = core != 0 and elements[core].tag not in PAGE
    regions = {elements[b.element].region for b in chosen if in_article[b.element] or not article}

    def stays(block: Block) -> bool:
        if whole and in_core[block.element]:
            return True
        return elements[block.element].region in regions and scores[elements[block.element].path] > 0

    kept = [stays(block) for block in blocks]
    # A title that stands apart belongs to the text below it.
    titles = [k for k, block in enumerate(blocks) if elements[block.element].tag == "h1"]
    if not any(kept[k] for k in titles):
        kept[max((k for k in titles if k < kept.index(True)), default=kept.index(True))] = True
    return "\n".join(block.text for block, keep in zip(blocks, kept) if keep)


def extract_pages(pages: DataFrame, html_col: str = "html", keep_share: float = KEEP_SHARE) -> DataFrame:
    """``pages`` with the main text of each page in place of its markup.

    A page's text blocks are grouped by their tag path from the root.  Menus,
    headers, footers, sidebars, adverts, notices, forms, scripts and comments are
    left out, unless such an element holds the article and most of the page's text.
    Each path is scored by its text and punctuation per block, smoothed with the
    paths beside it; paths that reach ``keep_share`` of the best score hold main
    text.  The innermost region with most of it, or the article around that region,
    is kept whole: link lists, short items and table cells included.  So are other
    regions with such paths, but for paths that hold only links.  White space within a
    block becomes one space and character references are decoded.

    Null, empty and text-free pages give an empty text.  Broken markup is read
    as far as it goes, and a tag cut off by the end of the page is left out.  Every row is handled by itself, so repeated rows stay
    repeated.  Adds ``text`` and ``n_chars``; input columns of these names are
    replaced.
    """
    others = [c for c in pages.columns if c not in (html_col, "text", "n_chars")]
    rows = pages.select(*others, html_col)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            texts = pa.array([main_text(source, keep_share) for source in texts_of(batch.column(len(others)))], pa.string())
            yield from sliced({c: batch.column(k) for k, c in enumerate(others)} | {"text": texts})

    schema = rows.drop(html_col).withColumn("text", F.lit("").cast("string")).schema
    return rows.mapInArrow(run, schema).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all pages of an input folder."""
    return extract_pages(read_table(spark, folder, "pages").select("page_id", "url", "html"))
