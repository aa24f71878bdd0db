"""Main text of web pages by tag-path ratios.

Every block of text has a path of tags from the root.  Blocks that share a path
serve the same purpose, so text length and punctuation are added up for each
path and divided by its blocks.  The two ratios fuse into the path's score, which
weighs the text of its blocks.  Each container (a section of the page) collects
the weight of the blocks in it and takes over a share from those near it, which
keeps a headline beside long paragraphs.  Containers that reach a share of the
best weight hold the main text.

Elements that say what they are help: an article competes before the text around
it, and menus, footers, forms, adverts, reader comments and the like stay out.
Such a part must be closed; one whose end is missing is judged like other text.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyframe.llm.labelled import with_results

#: Least share of the best container's weight.
THRESHOLD = 0.2
#: Share that a container takes over from the one around it or in it; two steps are too far.
SMOOTHING = 0.4

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var".split())
SILENT = set("head script style noscript template svg math iframe object canvas audio video map select textarea button".split())
SIDE_TAGS = set("nav footer aside form dialog menu".split())
#: Elements that may stand in the head of a page; any other one ends an open head.
HEAD_TAGS = set("html head title style script noscript template".split())
#: Elements and roles that hold an article, the surer ones higher.
ARTICLES = {"main": 1, "article": 2}
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
#: Elements that group text without setting it apart.
PLAIN_GROUPS = HEADINGS | set("html body p ul ol li dl dt dd table caption thead tbody tfoot tr td th blockquote figure figcaption pre hgroup address hr".split())
SIDE_WORDS = (
    "ads?|advert[a-z0-9]*|sponsor[a-z0-9]*|promo[a-z0-9]*|banner|nav[a-z0-9]*|menu|breadcrumbs?|side-?bar|footer|masthead|cookies?|consent|popup|modal"
    "|newsletter|subscribe|share|social|related|recommend[a-z0-9]*|comments?|disqus|replies|respond|login|search"
)
#: Words that page templates add to such names, as in "related-posts" or "entry-footer".
TEMPLATE_WORDS = (
    "area|articles?|bar|block|body|box|bottom|buttons?|container|content|entry|form|heading|icons?|inner|items?|left|links?|list|media|notice|panel|post|posts"
    "|right|section|signup|site|slot|stories|thread|title|top|unit|widget|wrap|wrapper|[0-9]+"
)
#: Only a whole name marks a side part: "related-work" and "has-sidebar" do not.
SIDE_NAME = re.compile(rf"(?:(?:{TEMPLATE_WORDS})[_-]+)*(?:{SIDE_WORDS})(?:[_-]+(?:{TEMPLATE_WORDS}|{SIDE_WORDS}))*", re.IGNORECASE)
#: Elements that end when another of the group begins in the same container.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "option": {"option"}}
CONTAINERS = {"ul", "ol", "dl", "table", "body"}
#: Elements that hold plain text only, so "<!--" begins no comment in them.  (The parser itself knows scripts and styles.)
PLAIN = set("title textarea iframe noembed noframes xmp".split())
#: A comment that never ends hides the rest of the page.
COMMENT = re.compile(r"<!--(?:-?>|.*?(?:--!?\s*>|\Z))", re.DOTALL)
#: Numbers in class names tell copies of one part apart.
DIGITS = re.compile("[0-9]+")
PUNCTUATION = re.compile(r"[.,;:!?…。，、！？；]")


class Block(NamedTuple):
    path: int
    container: int
    side: int  # the innermost side part around it, 0 for none
    article: int
    text: str
    linked: int  # characters that are links


class Element(NamedTuple):
    """An open element, with what holds for the text in it."""

    tag: str
    path: int
    container: int
    side: int
    article: int
    silent: bool


def is_side_part(tag: str, attrs: list[tuple[str, str | None]], article: int) -> bool:
    """Whether an element's names mark it as no part of the main text.

    Headings and sections often have ids made from their titles, so an id says
    nothing about them or inside an article.
    """
    names = (v for k, v in attrs if v and (k in ("class", "role") or (k == "id" and not article and tag not in HEADINGS and tag != "section")))
    return any(SIDE_NAME.fullmatch(name) for value in names for name in value.split())


class Page(HTMLParser):
    """Collects the blocks of a page in order; the work grows with its length, however deep it nests."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Element("", 0, 0, 0, 0, False)]
        self.depth: Counter[str] = Counter()  # open elements of each tag
        self.paths: dict[tuple[int, str], int] = {}
        self.around = [0]  # of each container the one it stands in
        self.sides = [(0, "")]  # of each side part the one it stands in, and its tag
        self.closed: set[int] = set()
        self.spared: set[int] = set()
        self.muted: list[str] = []  # an inline side part and the same tags in it
        self.links = 0
        self.blocks: list[Block] = []
        self.text: list[str] = []
        self.linked = 0

    def flush(self):
        text = " ".join("".join(self.text).split())
        if text:
            here = self.open[-1]
            self.blocks.append(Block(here.path, here.container, here.side, here.article, text, self.linked))
        self.text, self.linked = [], 0

    def cut(self, k: int):
        """End the open elements from the ``k``-th on."""
        for element in self.open[k:]:
            self.depth[element.tag] -= 1
        del self.open[k:]

    def innermost(self, tags: set[str], stop: set[str] = frozenset()) -> int:
        """Place of the innermost open element of some tags; 0 if there is none before one of ``stop``."""
        if any(self.depth[tag] for tag in tags):
            for k in range(len(self.open) - 1, 0, -1):
                if self.open[k].tag in tags:
                    return k
                if self.open[k].tag in stop:
                    break
        return 0

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.text.append(" ")
        elif tag == "a":
            self.links += 1
        if tag in INLINE and (tag in self.muted or (not self.muted and is_side_part(tag, attrs, 2))):
            self.muted.append(tag)
        if tag in VOID or tag in INLINE:
            return
        self.flush()
        self.links, self.muted = 0, []
        if tag not in HEAD_TAGS and self.depth["head"]:
            self.cut(self.innermost({"head"}))
        if self.open[-1].tag == "p":
            self.cut(len(self.open) - 1)
        if ended := self.innermost(ENDS.get(tag, set()), CONTAINERS):
            self.cut(ended)
        parent = self.open[-1]
        kind = next((v for k, v in attrs if k == "role" and v in ARTICLES), tag)
        article = max(parent.article, ARTICLES.get(kind, 0))
        names = " ".join(v for k, v in attrs if k == "class" and v)
        path = self.paths.setdefault((parent.path, f"{kind} {DIGITS.sub('', names)}"), len(self.paths) + 1)
        container, side = parent.container, parent.side
        if kind not in PLAIN_GROUPS and parent.article < ARTICLES["article"]:
            container = len(self.around)
            self.around.append(parent.container)
        if kind in ARTICLES:
            self.spare_forms(side)
        elif tag in SIDE_TAGS or (tag == "header" and not parent.article) or (tag not in ("html", "body") and is_side_part(tag, attrs, parent.article)):
            self.sides.append((side, tag))
            side = len(self.sides) - 1
        self.open.append(Element(tag, path, container, side, article, parent.silent or tag in SILENT))
        self.depth[tag] += 1

    def spare_forms(self, side: int):
        """A form around an article is the page's own, not a part of it."""
        while side and side not in self.spared:
            if self.sides[side][1] != "form":
                break
            self.spared.add(side)
            side = self.sides[side][0]

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag == "a":
            self.links = max(0, self.links - 1)
        if self.muted and tag == self.muted[-1]:
            self.muted.pop()
        if tag in VOID or tag in INLINE:
            return
        if k := self.innermost({tag}):
            self.flush()
            if self.open[k].side != self.open[k - 1].side:
                self.closed.add(self.open[k].side)
            self.cut(k)

    def parse_comment(self, i, report=1):
        """Position after the comment at ``i``; the parser asks only where markup can begin."""
        if self.open[-1].tag in PLAIN:
            self.handle_data("<!--")
            return i + len("<!--")
        return COMMENT.match(self.rawdata, i).end()

    def handle_data(self, data):
        if self.open[-1].tag == "head" and not data.isspace():
            self.cut(len(self.open) - 1)
        if not self.open[-1].silent and not self.muted:
            self.text.append(data)
            if self.links:
                self.linked += len(data)

    def visible(self) -> list[Block]:
        """The blocks outside side parts."""
        hidden = [False]
        for side, (around, _) in enumerate(self.sides[1:], 1):
            hidden.append(hidden[around] or (side in self.closed and side not in self.spared))
        return [block for block in self.blocks if not hidden[block.side]]


def path_scores(blocks: list[Block]) -> dict[int, float]:
    """Fused ratios of text and of punctuation to blocks for each path; 0 where all text is links."""
    sums: dict[int, list[int]] = {}
    for block in blocks:
        s = sums.setdefault(block.path, [0, 0, 0])
        s[0] += max(0, len(block.text) - block.linked)
        s[1] += len(PUNCTUATION.findall(block.text)) if block.linked < len(block.text) / 2 else 0
        s[2] += 1
    return {path: length / n * (1 + marks / n) for path, (length, marks, n) in sums.items()}


def main_text(html: str | None) -> str:
    """The blocks of main text, two line breaks apart; empty if there are none."""
    page = Page()
    page.feed(html or "")
    page.close()
    page.flush()
    blocks = page.visible()
    scores = path_scores(blocks)
    own = [0.0] * len(page.around)
    most = [0.0] * 3  # greatest weight anywhere, in the main part and in an article
    for block in blocks:
        own[block.container] += max(0, len(block.text) - block.linked) * scores[block.path]
    for block in blocks:
        for k in range(block.article + 1):
            most[k] = max(most[k], own[block.container])
    article = max(k for k in range(3) if most[k] >= THRESHOLD * most[0])
    least = THRESHOLD * most[article]
    near = own.copy()
    for k in range(len(near) - 1, 0, -1):
        near[page.around[k]] = max(near[page.around[k]], SMOOTHING * near[k])
    for k in range(1, len(near)):
        near[k] = max(near[k], SMOOTHING * near[page.around[k]])

    def belongs(block: Block) -> bool:
        if block.article < article:
            return False
        if scores[block.path]:
            return near[block.container] >= least
        # Links alone are a menu, unless they stand among the text: a linked headline or a list of sources.
        return own[block.container] >= least and bool(block.container and (least or block.article))

    return "\n\n".join(block.text for block in blocks if belongs(block))


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` without the markup, with the main ``text``; a null page has an empty one."""
    return with_results(pages, html_col, lambda: lambda html: (list(map(main_text, html.to_pylist())),), "text string")
