"""Extract the visible lines of an HTML page and classify each by its surrounding markup."""

import html
import re
from collections import Counter
from typing import NamedTuple

# Line roles: FURNITURE is boilerplate, PROSE is main text, and UNMARKED has no markup signal.
FURNITURE, UNMARKED, PROSE = 0, 1, 2

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<unseen>script|style|title|textarea|noscript|iframe)(?=[\s>]).*?
        (?:</(?P=unseen)\s*>|\Z)
      | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?][^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([\w-]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_REFERENCE = re.compile("&#[0-9]{100,};?")

# Tags grouped by their role in the page layout.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADINGS | set(
    "article blockquote dd dt figcaption li p pre td th".split()
)
_BLOCK_TAGS = _PROSE_TAGS | set(
    """address aside body br caption center details dialog div dl fieldset figure footer form header
    hr html main menu nav ol section summary table tr ul""".split()
)
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form menu nav select svg template".split()
)
_SIBLING_CLOSED_TAGS = set("a dd dt li option td th tr".split())
# Tokens in a class, id or role that indicate boilerplate.
_BOILERPLATE_NAMES = set(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies share sidebar social sponsor
    sponsored subscribe toolbar""".split()
)
# A name with one of these tokens, such as has-sidebar, describes the page, not the element.
_MODIFIERS = set("category has no tag with without".split())


class _Scope(NamedTuple):
    tag: str = ""
    furniture: bool = False
    header: bool = False
    main: bool = False
    article: bool = False
    link: bool = False
    block: str = ""


def _child_scope(parent: _Scope, tag: str, attribute_text: str) -> _Scope:
    """Derive an element's scope from its parent scope, tag and attributes."""
    matches = _ATTRIBUTE.findall(attribute_text)
    attributes = {name.lower(): value.strip("\"'") for name, value in matches}
    tokens = set()
    if attributes and tag not in ("html", "body", "main"):
        for name in " ".join(
            attributes.get(key, "") for key in ("class", "id", "role")
        ).split():
            parts = [part.lower() for part in _NAME_PART.findall(name)]
            tokens.update(parts if _MODIFIERS.isdisjoint(parts) else ())
    style = attributes.get("style", "").replace(" ", "")
    boilerplate = (
        tag in _BOILERPLATE_TAGS or "hidden" in attributes or "display:none" in style
    )
    # Main content is not boilerplate, even when a form or layout element wraps the whole page.
    main = tag == "main" or attributes.get("role") == "main"
    return _Scope(
        tag,
        (parent.furniture and not main)
        or boilerplate
        or not tokens.isdisjoint(_BOILERPLATE_NAMES),
        parent.header or tag == "header" or "header" in tokens,
        parent.main or main,
        parent.article
        or tag == "article"
        or attributes.get("itemprop") == "articleBody",
        parent.link or (tag == "a" and "href" in attributes),
        tag if tag in _BLOCK_TAGS else parent.block,
    )


def _classify_block(scope: _Scope, only_links: bool) -> int:
    is_headline = (scope.article or scope.main) and scope.block in _HEADINGS
    if scope.furniture or (scope.header and not is_headline):
        return FURNITURE
    if scope.article and scope.block in _PROSE_TAGS:
        return PROSE
    return FURNITURE if only_links and scope.block != "h1" else UNMARKED


class _BlockParser:
    """Tracks open elements and collects text blocks, tolerating missing and unmatched end tags."""

    def __init__(self) -> None:
        self.blocks: list[tuple[str, int, _Scope]] = []
        self._scopes, self._open = [_Scope()], Counter()
        self._pieces: list[tuple[str, _Scope]] = []

    def text(self, source: str) -> None:
        if source:
            sanitised = _OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", source)
            self._pieces.append((html.unescape(sanitised), self._scopes[-1]))

    def end_block(self) -> None:
        fragments, self._pieces = self._pieces, []
        if any(text.strip() and not scope.furniture for text, scope in fragments):
            fragments = [
                fragment for fragment in fragments if not fragment[1].furniture
            ]
        if line := " ".join("".join(text for text, _ in fragments).split()):
            scope = next(scope for text, scope in fragments if text.strip())
            in_link = [
                scope.link for text, scope in fragments if any(map(str.isalnum, text))
            ]
            self.blocks.append(
                (line, _classify_block(scope, bool(in_link) and all(in_link)), scope)
            )

    def _close(self, tag: str) -> None:
        remaining = self._open[tag] - 1
        while 0 <= remaining < self._open[tag]:
            self._open[self._scopes.pop().tag] -= 1

    def element(self, tag: str, closing: bool, attributes: str) -> None:
        if tag in _BLOCK_TAGS and self._pieces:
            self.end_block()
        if closing or (tag in _SIBLING_CLOSED_TAGS and self._scopes[-1].tag == tag):
            self._close(tag)
        if closing or tag in _VOID_TAGS or (attributes.endswith("/") and tag != "a"):
            return
        if tag in _BLOCK_TAGS:
            self._close("p")
        self._scopes.append(_child_scope(self._scopes[-1], tag, attributes))
        self._open[tag] += 1


def visible_lines(page: str) -> list[tuple[str, int]]:
    """Return the text and role of each block in document order; ``<br>`` also ends a block.

    If the page marks an article, or else a main region, everything outside it is boilerplate.
    """
    parser, offset = _BlockParser(), 0
    for match in _MARKUP.finditer(page):
        parser.text(page[offset : match.start()])
        offset = match.end()
        if match["tag"]:
            parser.element(
                match["tag"].lower(), bool(match["closing"]), match["attributes"]
            )
    parser.text(page[offset:])
    parser.end_block()

    def depth(scope: _Scope) -> int:
        return 2 if scope.article else int(scope.main)

    max_depth = max(
        (depth(s) for _, role, s in parser.blocks if role != FURNITURE), default=0
    )
    return [
        (line, role if depth(s) == max_depth else FURNITURE)
        for line, role, s in parser.blocks
    ]
