"""Split an HTML page into leaf text blocks, with features for boilerplate detection.

Like a browser, the parser tolerates malformed markup such as unclosed and unmatched tags. It is
non-recursive and runs in linear time on any input.
"""

import html
import re
from collections import Counter
from functools import lru_cache
from typing import NamedTuple


def _words(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Tags grouped by parsing behaviour.
BLOCK_TAGS = _words(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul"""
)
VOID_TAGS = _words(
    "area base br col embed hr img input link meta param source track wbr"
)
RAW_TEXT_TAGS = _words("iframe noembed noframes noscript script style textarea title")
SKIPPED_TAGS = _words("audio button canvas datalist object select svg template video")
# Each start tag implicitly closes any of the listed tags that is the innermost open block.
IMPLIED_END_TAGS = {
    "li": ["li"],
    "dd": ["dd", "dt"],
    "dt": ["dd", "dt"],
    "td": ["td", "th"],
    "th": ["td", "th"],
    "tr": ["td", "th", "tr"],
}
# Boilerplate roles, with the keywords that identify them in class, id and role attributes.
BOILERPLATE_WORDS = {
    "menu": _words(
        """breadcrumb breadcrumbs links menu nav navbar navigation pager pagination skip subnav
        toolbar topnav"""
    ),
    "header": _words("header masthead topbar"),
    "footer": _words("colophon contentinfo copyright foot footer legal"),
    "sidebar": _words(
        """aside complementary popular recommended related share sharing side sidebar social tags
        teaser trending widget"""
    ),
    "notice": _words(
        "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay paywall popup"
    ),
    "advert": _words(
        "ad ads adsbygoogle advert advertisement banner promo sponsor sponsored"
    ),
    "form": _words("form login newsletter search signup subscribe"),
    "comments": _words(
        "comment commentlist comments discussion disqus replies reply respond responses"
    ),
}
CONTENT_WORDS = _words("article content entry main post story")
# A class with one of these words, like "has-sidebar", marks a layout wrapper and implies no role.
WRAPPER_WORDS = _words("category has layout no tag with without")
# Common boilerplate phrases, and headings that typically introduce trailing boilerplate.
BOILERPLATE_PHRASES = re.compile(
    "©|advertis|all rights reserved|cookie|log in|newsletter|privacy policy|share this|sign in"
    "|sign up|sponsored|subscribe|terms of"
)
TRAILER_HEADINGS = re.compile(
    r"(\d+ |reader )?(comments?|replies|responses)( \(\d+\))?|leave a \w+|related( \w+)?"
    r"|you m\w+ also like"
)

MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
    | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
# A decimal reference with more digits than any code point has. Python refuses to parse long ones.
OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Block(NamedTuple):
    """A text block, its features, and whether it shares a parent with the previous block."""

    text: str
    features: list[str]
    follows_sibling: bool


class _Element(NamedTuple):
    """An open element and the state its children inherit: roles, block and that block's parent."""

    tag: str = ""
    roles: frozenset[str] = frozenset()
    is_unread: bool = False
    is_link: bool = False
    block_tag: str = "body"
    block: int = 0
    parent: int = 0


class _Leaf(NamedTuple):
    text: str
    link_share: float
    element: _Element


def page_blocks(page: str | None) -> list[Block]:
    """Return the page's blocks in order, with HTML entities decoded and whitespace collapsed."""
    leaves = _BlockParser().read(page or "")
    zones = {_classify_zone(leaf.element.roles) for leaf in leaves}
    blocks, in_trailer, prev_parent = [], False, None
    for text, link_density, element in leaves:
        zone, prefix = _classify_zone(element.roles), text[:200].lower()
        starts_trailer = bool(TRAILER_HEADINGS.fullmatch(prefix))
        in_trailer = element.block_tag != "h1" and (in_trailer or starts_trailer)
        phrase_match = BOILERPLATE_PHRASES.search(prefix)
        # Cross these with the zone: text features matter less where the markup is informative.
        base_features = [
            f"tag:{element.block_tag}",
            f"words:{min(text.count(' ').bit_length(), 6)}",
            f"many_links:{link_density > 0.3}",
            f"mostly_links:{link_density > 0.6}",
            f"sentence:{text[-1] in '.!?。…”'}",
            f"phrase:{bool(phrase_match)}",
            f"opening_phrase:{bool(phrase_match) and phrase_match.start() < 30}",
            f"trailer:{in_trailer}",
            f"page_has_article:{'article' in zones}",
            f"page_is_marked:{not zones.isdisjoint(['article', 'content'])}",
        ]
        features = [f"{zone}/{feature}" for feature in base_features]
        features += [f"zone:{zone}", *(f"in:{role}" for role in sorted(element.roles))]
        blocks.append(Block(text, features, element.parent == prev_parent))
        prev_parent = element.parent
    return blocks


class _BlockParser:
    def __init__(self) -> None:
        self._open = [_Element()]
        self._open_tags = Counter()
        self._parts: list[tuple[str, _Element]] = []
        self._leaves: list[_Leaf] = []

    def read(self, page: str) -> list[_Leaf]:
        position = 0
        while match := MARKUP.search(page, position):
            self._text(page[position : match.start()])
            position, (closing, tag, attributes) = match.end(), match.groups("")
            tag = tag.lower()
            if closing:
                self._end(tag)
            elif tag in RAW_TEXT_TAGS and not attributes.endswith("/"):
                position = RAW_TEXT_ENDS[tag].search(page, position).start()
            elif tag:
                self._start(tag, attributes, position)
        self._text(page[position:])
        self._finish_leaf()
        return self._leaves

    def _text(self, raw: str) -> None:
        if raw and not self._open[-1].is_unread and (self._parts or not raw.isspace()):
            text = html.unescape(OVERLONG_REFERENCE.sub(r"&#\1", raw))
            self._parts.append((text, self._open[-1]))

    def _start(self, tag: str, attributes: str, position: int) -> None:
        if tag in BLOCK_TAGS:
            self._finish_leaf()
            for implied in ("p", *IMPLIED_END_TAGS.get(tag, ())):
                if self._open[-1].block_tag == implied:
                    self._end(implied)
        if tag == "br":
            self._text(" ")
        if (
            tag in VOID_TAGS
            or attributes.endswith("/")
            and tag not in BLOCK_TAGS
            and tag != "a"
        ):
            return
        outer = self._open[-1]
        attribute_roles, is_hidden = (
            _read_attributes(attributes) if attributes else ((), False)
        )
        context = (tag, position, outer.block) if tag in BLOCK_TAGS else outer[-3:]
        is_skipped = outer.is_unread or is_hidden or tag in SKIPPED_TAGS
        roles = _inherit_roles(outer.roles, tag, attribute_roles)
        self._open.append(
            _Element(tag, roles, is_skipped, outer.is_link or tag == "a", *context)
        )
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._finish_leaf()
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > remaining >= 0:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag in BLOCK_TAGS:
                self._finish_leaf()

    def _finish_leaf(self) -> None:
        if self._parts:
            full_text = "".join(part for part, _ in self._parts)
            link_chars = sum(
                len(part) for part, element in self._parts if element.is_link
            )
            # Inline elements may have different roles, so use the one with the most text.
            element = max(self._parts, key=lambda part: len(part[0].strip()))[1]
            if text := " ".join(full_text.split()):
                self._leaves.append(_Leaf(text, link_chars / len(text), element))
            self._parts = []


def _read_attributes(attributes: str) -> tuple[tuple[str, ...], bool]:
    """Return an element's roles from its class, id, role and itemprop, and whether it is hidden."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in ATTRIBUTE.findall(attributes)
    }
    style = values.get("style", "").replace(" ", "").lower()
    is_hidden = (
        "hidden" in values or "display:none" in style or "visibility:hidden" in style
    )
    names = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    ).split()
    return (
        tuple(role for name in names for role in _roles_from_name(name[:100])),
        is_hidden,
    )


@lru_cache(maxsize=1 << 14)
def _roles_from_name(name: str) -> tuple[str, ...]:
    words = {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)}
    if words & WRAPPER_WORDS or words >= {"content", "sidebar", "wrap"}:
        return ()
    boilerplate_roles = tuple(
        role for role, names in BOILERPLATE_WORDS.items() if words & names
    )
    return boilerplate_roles or (("content",) if words & CONTENT_WORDS else ())


@lru_cache(maxsize=1 << 14)
def _inherit_roles(
    outer: frozenset[str], tag: str, named: tuple[str, ...]
) -> frozenset[str]:
    """Merge the ancestors' roles (`outer`) with those from the tag and its attributes (`named`)."""
    if tag in ("html", "body"):
        return outer
    if tag == "main":
        return frozenset(["content"])
    own_roles = {
        *named,
        *(role for role, names in BOILERPLATE_WORDS.items() if tag in names),
    }
    if tag in ("article", "blockquote", "figure", "li", "table"):
        own_roles.add(tag)
    if outer & {"article", "content"}:
        # A header inside an article contains the headline, so it is not boilerplate.
        own_roles.discard("header")
    # Some sites wrap the whole page in a form, so content does not inherit that role.
    return (
        outer - {"form"} if own_roles & {"article", "content"} else outer
    ) | own_roles


@lru_cache(maxsize=1 << 14)
def _classify_zone(roles: frozenset[str]) -> str:
    if not roles.isdisjoint(BOILERPLATE_WORDS):
        return "furniture"
    return next((zone for zone in ("article", "content") if zone in roles), "unmarked")
