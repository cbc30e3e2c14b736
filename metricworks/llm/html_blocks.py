"""Parse a page's visible text into blocks, each linked to its node in the block element tree.

The parser runs in linear time and accepts any input. It recovers from common HTML errors, such as
missing or unmatched end tags, but only as far as text extraction requires.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

# HTML tags, grouped by how they affect the text around and inside them.
RAW_TEXT_TAGS = frozenset(
    "script style title textarea noscript iframe noembed noframes".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    "template svg canvas object video audio select datalist button".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    """main article section div center nav aside header footer form dialog menu fieldset td
    th""".split()
)
BLOCK_TAGS = CONTAINER_TAGS.union(
    HEADING_TAGS,
    """p pre blockquote address ul ol li dl dt dd figure figcaption details summary hgroup legend
    table caption thead tbody tfoot tr""".split(),
)

# Boilerplate indicators: tags, and words in a class, id, ARIA role or custom tag name.
BOILERPLATE_TAGS = frozenset("nav aside header footer dialog menu".split())
BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert adverts advertisement advertising alert alertdialog banner
    breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie
    cookies copyright dialog disqus foot footer gdpr header masthead menu menubar modal nav navbar
    navigation newsletter notice pager pagination popup promo recommended related replies reply
    search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar
    widget widgets""".split()
)
# Boilerplate words that are also common in headings, and so in id slugs such as side-effects.
AMBIGUOUS_WORDS = frozenset(
    """advertising alert complementary copyright foot notice recommended related search share
    sharing side social""".split()
)
# Words that do not change a boilerplate word's meaning, as in ad-slot or related-posts.
NEUTRAL_WORDS = frozenset(
    """area articles bar block bottom box buttons container form icons left links list media posts
    reader right section site slot stories thread top unit user wrap wrapper""".split()
)
# A class made up of only these words indicates the main content.
CONTENT_WORDS = frozenset("article body content entry main post story text".split())
# A class with one of these prefixes describes the page, as in has-sidebar or tag-search.
_MODIFIER_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
# The open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(["dt", "dd"], {"dt", "dd"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}


class BoilerplateLevel(IntEnum):
    """How strongly an element's tag and attributes indicate boilerplate."""

    NONE = 0
    # Same as LIKELY, but on a section or alongside a main content class.
    FAINT = 1
    # A form, or a boilerplate word mixed with other words, as in class="share-enabled".
    LIKELY = 2
    # A boilerplate tag, or a name whose non-neutral words are all boilerplate words.
    PLAIN = 3


@dataclass(eq=False)
class Element:
    """A block element, or an inline element flagged as boilerplate.

    Elements with the same tags, classes and boilerplate levels from the root share a ``path``.
    """

    tag: str
    parent: Element | None = None
    path: int = 0
    depth: int = 0
    mark: BoilerplateLevel = BoilerplateLevel.NONE
    is_header: bool = False
    is_article: bool = False


@dataclass(eq=False)
class Block:
    """A run of text between block boundaries, with whitespace collapsed and entities decoded."""

    text: str
    link_chars: int
    element: Element


def parse_blocks(page: str) -> tuple[list[Element], list[Block]]:
    """Return the page's block elements, parents first, and its non-empty blocks in document order."""
    scanner, position = _Scanner(), 0
    while match := _MARKUP.search(page, position):
        if match.start() > position:
            scanner.add_text(page[position : match.start()])
        position = match.end()
        closing, tag, attributes = match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing:
            scanner.close(tag)
        elif tag not in RAW_TEXT_TAGS:
            scanner.open(tag, attributes)
        elif not attributes.endswith("/"):
            position = _RAW_TEXT_END_PATTERNS[tag].search(page, position).start()
    scanner.add_text(page[position:])
    scanner.end_block()
    return scanner.elements, scanner.blocks


class _OpenTag(NamedTuple):
    """An open tag, the element that its text belongs to, and the tag of the enclosing block."""

    tag: str
    element: Element
    block_tag: str = ""
    is_hidden: bool = False
    is_link: bool = False


class _Attributes(NamedTuple):
    first_class: str
    is_hidden: bool
    mark: BoilerplateLevel
    is_header: bool
    is_article: bool


class _Scanner:
    def __init__(self) -> None:
        self.elements = [Element("body")]
        self.blocks: list[Block] = []
        self._stack = [_OpenTag("", self.elements[0])]
        self._open: Counter[str] = Counter()
        self._paths: dict[tuple, int] = {}
        # Inline boilerplate text is buffered separately so it does not split the enclosing block.
        self._parts: dict[Element, list[str]] = {}
        self._link_chars: Counter[Element] = Counter()

    def add_text(self, text: str) -> None:
        current = self._stack[-1]
        if not current.is_hidden:
            self._parts.setdefault(current.element, []).append(
                text := html.unescape(text)
            )
            if current.is_link:
                self._link_chars[current.element] += len(text.strip())

    def end_block(self) -> None:
        for element, parts in self._parts.items():
            if text := " ".join("".join(parts).split()):
                self.blocks.append(
                    Block(text, min(self._link_chars[element], len(text)), element)
                )
        self._parts.clear()
        self._link_chars.clear()

    def open(self, tag: str, attributes: str) -> None:
        if tag in ("br", "hr"):
            self.end_block()
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        if tag not in BLOCK_TAGS and attributes.endswith("/") and tag != "a":
            return
        if tag in BLOCK_TAGS:
            self.end_block()
            while (
                enclosing_tag := self._stack[-1].block_tag
            ) == "p" or enclosing_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.close(enclosing_tag)
        parsed = _parse_attributes(tag, attributes)
        _, element, block_tag, is_hidden, is_link = self._stack[-1]
        if tag in BLOCK_TAGS or self._stands_apart(tag, parsed.mark):
            path_key = element.path, tag, parsed.first_class, parsed.mark
            path = self._paths.setdefault(path_key, len(self._paths) + 1)
            depth = element.depth + 1
            element = Element(tag, element, path, depth, parsed.mark, parsed.is_header)
            element.is_article = parsed.is_article
            self.elements.append(element)
        is_hidden = is_hidden or parsed.is_hidden or tag in INVISIBLE_TAGS
        is_link = is_link or tag == "a" and "href" in attributes.lower()
        block_tag = tag if tag in BLOCK_TAGS else block_tag
        self._stack.append(_OpenTag(tag, element, block_tag, is_hidden, is_link))
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in ("p", "br") or tag in BLOCK_TAGS and self._open[tag]:
            self.end_block()
        while self._open[tag]:
            if self._stack[-1].tag in BLOCK_TAGS:
                if not (
                    tag in BLOCK_TAGS
                    or tag in INVISIBLE_TAGS
                    or tag in ("a", "ins")
                    or "-" in tag
                ):
                    return
                self.end_block()
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1
            if closed_tag == tag:
                return

    def _stands_apart(self, inline_tag: str, level: BoilerplateLevel) -> bool:
        # Syntax highlighters emit spans with a "comment" class, which are not boilerplate.
        is_code = self._open["pre"] or self._open["code"]
        return not is_code and level >= (
            BoilerplateLevel.LIKELY if "-" in inline_tag else BoilerplateLevel.PLAIN
        )


def _parse_attributes(tag: str, attributes: str) -> _Attributes:
    level = (
        BoilerplateLevel.PLAIN
        if tag in BOILERPLATE_TAGS
        else BoilerplateLevel.LIKELY if tag == "form" else BoilerplateLevel.NONE
    )
    if not attributes and "-" not in tag:
        return _Attributes("", False, level, tag == "header", tag == "article")

    values = {
        key.lower(): "".join(value) for key, *value in _ATTRIBUTE.findall(attributes)
    }
    classes = values.get("class", "").split()
    indicators = {tag} if level else set()
    names = [*classes, values.get("role", ""), tag if "-" in tag else ""]
    names = [
        _words(name)
        for name in names
        if name and not name.startswith(_MODIFIER_PREFIXES)
    ]
    is_content = tag == "section" or any(
        words and words <= CONTENT_WORDS for words in names
    )
    id_words = _words(values.get("id", ""))
    is_slug = (
        id_words - BOILERPLATE_WORDS and id_words & BOILERPLATE_WORDS <= AMBIGUOUS_WORDS
    )
    for words in names if is_slug or tag in HEADING_TAGS else [*names, id_words]:
        if matched_words := words & BOILERPLATE_WORDS:
            partial_match_level = (
                BoilerplateLevel.FAINT if is_content else BoilerplateLevel.LIKELY
            )
            level = max(
                level,
                (
                    BoilerplateLevel.PLAIN
                    if matched_words == words
                    else partial_match_level
                ),
            )
            indicators |= matched_words
    style = values.get("style", "").replace(" ", "").lower()
    return _Attributes(
        classes[0].rstrip("0123456789") if classes else "",
        "hidden" in values or "display:none" in style or "visibility:hidden" in style,
        level,
        indicators == {"header"},
        values.get("itemprop") == "articleBody"
        or "article" in (tag, values.get("role")),
    )


def _words(name: str) -> set[str]:
    return {word.lower() for word in _NAME_WORD.findall(name)} - NEUTRAL_WORDS
