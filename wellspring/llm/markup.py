"""Reading web pages: their text blocks, where each one stands, and which belong to the frame of a page."""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from hashlib import blake2b
from html.parser import HTMLParser
from typing import NamedTuple

BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol optgroup option p pre section summary table tbody td "
    "tfoot th thead title tr ul".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEAD_TAGS = frozenset("base link meta noscript script style template title".split())

# Elements that never hold article text. The lenient ones may wrap the article itself.
FRAME_TAGS = frozenset("aside button canvas dialog footer head iframe menu nav noscript object script select style svg template "
                       "textarea title".split())
LENIENT_FRAME_TAGS = frozenset(["form", "header"])
FRAME_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search "
                        "toolbar".split())

# Words in the class or id of elements that hold reader comments, and of other parts of the frame.
COMMENT_WORDS = frozenset("comment comments commentlist discussion disqus replies respond".split())
FRAME_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs consent cookie cookies footer gdpr header "
    "masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promotion related "
    "share sharing sidebar social sponsor sponsored subscribe teaser toolbar widget".split())
# In the name of an element, these words deny a frame word, or make a header that of the article.
DENYING_WORDS = frozenset("has no with without".split())
ARTICLE_WORDS = frozenset("article content entry post story title".split())

# An element of the left kind ends an open one of the same group, unless one of the right kind is in between.
ENDED_BY_NEXT = {"li": (frozenset(["li"]), frozenset(["ul", "ol", "menu"])),
                 "dt": (frozenset(["dt", "dd"]), frozenset(["dl"])), "dd": (frozenset(["dt", "dd"]), frozenset(["dl"])),
                 "tr": (frozenset(["tr"]), frozenset(["table"])),
                 "td": (frozenset(["td", "th"]), frozenset(["tr", "table"])),
                 "th": (frozenset(["td", "th"]), frozenset(["tr", "table"])),
                 "option": (frozenset(["option"]), frozenset(["select"]))}

KEPT, LENIENT, FRAME = range(3)
BODY, MAIN, ARTICLE = range(3)


class Block(NamedTuple):
    """Text between two borders of blocks: its token, the part of the page it is in, and whether all of it is links."""

    text: str
    token: int
    part: int
    linked: bool


@lru_cache(1 << 16)
def element_token(parent: int, tag: str, names: str) -> int:
    """An even number for an element in its place among its ancestors."""
    return text_token(parent, f"{tag} {names}") & ~1


def text_token(parent: int, text: str) -> int:
    """An odd number for a text in its place."""
    digest = blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8, key=parent.to_bytes(8, "little", signed=True))
    return int.from_bytes(digest.digest(), "little", signed=True) | 1


@lru_cache(1 << 16)
def frame_by_name(names: str) -> int:
    """Whether the class and id of an element tell that it belongs to the frame."""
    for name in names.split():
        words = set(re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", name).lower()))
        if words & DENYING_WORDS:
            continue
        if words & COMMENT_WORDS:
            return FRAME
        frame = words & FRAME_WORDS
        if frame - {"header"} or (frame and not words & ARTICLE_WORDS):
            return LENIENT
    return KEPT


class Open(NamedTuple):
    tag: str
    token: int
    frame: int
    part: int


class Page(HTMLParser):
    """Elements and text blocks of a page, read leniently: missing end tags are supplied, stray ones ignored."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.stack = [Open("", 0, KEPT, BODY)]
        self.count: Counter[str] = Counter()
        self.tokens: list[int] = []
        self.blocks: list[Block] = []
        self.part = BODY
        self.pieces: list[str] = []
        self.linked = True
        # A tag that the end of the page cuts off is no text.
        last = html.rfind("<")
        cut = html.find(">", last) < 0 and re.match("<[a-zA-Z/!?]", html[last:last + 2])
        self.feed(html[:last] if cut else html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        if self.pieces:
            text = " ".join("".join(self.pieces).split())
            if text:
                place = next(e for e in reversed(self.stack) if e.tag in BLOCK_TAGS or not e.tag)
                self.blocks.append(Block(text, text_token(place.token, text), place.part, self.linked))
                self.tokens.append(self.blocks[-1].token)
            self.pieces = []
        self.linked = True

    def end_element(self, tags: frozenset[str], up_to: frozenset[str]) -> None:
        """End the innermost open element of such a tag, and all within it, unless a border is in between."""
        if not any(self.count[tag] for tag in tags):
            return
        for place in range(len(self.stack) - 1, 0, -1):
            tag = self.stack[place].tag
            if tag in tags:
                self.count.subtract(e.tag for e in self.stack[place:])
                del self.stack[place:]
                return
            if tag in up_to:
                return

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            if self.count["p"]:
                self.end_element(frozenset(["p"]), BLOCK_TAGS - {"p"})
            if tag in ENDED_BY_NEXT:
                self.end_element(*ENDED_BY_NEXT[tag])
        if self.count["head"] and tag not in HEAD_TAGS:
            self.end_element(frozenset(["head"]), frozenset())
        if tag in VOID_TAGS:
            if tag == "br" and self.pieces:
                self.pieces.append(" ")
            return
        above = self.stack[-1]
        given = dict(attributes) if attributes else {}
        names = " ".join(filter(None, (given.get("class"), given.get("id"))))
        frame, part = above.frame, above.part
        whole = tag in ("html", "body")
        if tag in ("article", "main") or given.get("role") == "main":
            # Comments and teasers are often articles of their own, inside a part of the frame or named as such.
            own = frame_by_name(names)
            frame = FRAME if FRAME in (frame, own) or (tag == "article" and own) else KEPT
            if frame == KEPT:
                part = max(part, ARTICLE if tag == "article" else MAIN)
                self.part = max(self.part, part)
        elif not whole and frame != FRAME:
            frame = max(frame, frame_by_name(names) if names else KEPT)
            if tag in FRAME_TAGS or "hidden" in given or given.get("aria-hidden") == "true" or (
                    "display:none" in (given.get("style") or "").replace(" ", "").lower()):
                frame = FRAME
            elif given.get("role") in FRAME_ROLES or (tag in LENIENT_FRAME_TAGS and not (tag == "header" and part == ARTICLE)):
                frame = max(frame, LENIENT)
        self.stack.append(Open(tag, element_token(above.token, tag, names), frame, part))
        self.count[tag] += 1
        self.tokens.append(self.stack[-1].token)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            self.end_element(frozenset([tag]), frozenset())
        else:
            self.end_element(frozenset([tag]), BLOCK_TAGS)

    def handle_data(self, data: str) -> None:
        if self.stack[-1].frame == KEPT:
            self.pieces.append(data)
            if self.linked and not self.count["a"] and data.strip():
                self.linked = False

    def text_blocks(self) -> list[Block]:
        """Blocks of the article; of the main part or the whole page where none is marked."""
        # Without a marked article, menus without a name are known by their links.
        return [b for b in self.blocks if b.part >= self.part and (self.part or not b.linked)]
