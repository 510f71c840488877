"""Parse HTML into lines of visible text, each annotated with features of its enclosing markup."""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import chain
from typing import NamedTuple
from zlib import crc32

# Page zones that the markup can declare.
PLAIN, MAIN, ARTICLE = range(3)

# Tag groups: elements with no visible text, void elements that break a line, headings and other prose, elements that
# are boilerplate by definition, and block elements, which also break a line.
_HIDDEN_TAGS = frozenset(
    "script style title textarea noscript template iframe svg".split()
)
_BREAK_TAGS = frozenset("br hr".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | set(
    "p pre blockquote ul ol li dl dt dd table thead tbody tfoot tr td th caption".split()
)
_PROSE_TAGS |= {"figure", "figcaption", "hgroup"}
_BOILERPLATE_TAGS = frozenset(
    "nav menu header footer aside form dialog button select".split()
)
_BLOCK_TAGS = (
    _PROSE_TAGS
    | _BOILERPLATE_TAGS
    | set(
        "body main article section div center address details summary fieldset".split()
    )
)
_ANCHOR_TARGET_TAGS = _PROSE_TAGS | {"section", "article"}

# Words in a class, id or role that indicate boilerplate, and modifiers that cancel that signal (as in "no-sidebar").
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies footer header masthead menu nav navbar navigation newsletter notice popup promo related
    replies reply share sidebar social sponsor sponsored subscribe""".split()
)
_MODIFIER_WORDS = frozenset("category has no tag with".split())

_NAME_ATTRIBUTES = re.compile(
    r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I
)
_NAME_WORD = re.compile("[a-z]+")
_ARTICLE_ATTRIBUTE = re.compile(
    r"""(?:itemprop\s*=\s*["']?articleBody|role\s*=\s*["']?article)\b""", re.I
)
_MAIN_ATTRIBUTE = re.compile(r"""role\s*=\s*["']?main\b""", re.I)
_HIDDEN_ATTRIBUTE = re.compile(
    r"""(?:^|\s)hidden(?:\s*=|\s*$|\s+[\w-]+\s*=)|display\s*:\s*none""", re.I
)

# A numeric character reference so far out of range that Python may fail to parse it as an integer.
_OVERLONG_CHAR_REF = re.compile("&#[0-9]{1000,};?")

_MARKUP = re.compile(
    r"""<(?:(/?)([A-Za-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)>?|!--.*?(?:-->|\Z)|[!?][^>]*+>?)""",
    re.S,
)


class Line(NamedTuple):
    """A block of visible text and its markup features.

    ``box`` is the range of tag indices spanned by the nearest non-prose container, and ``path`` is a hash of the tag
    names and classes of the enclosing containers. ``zone`` is the page zone declared by the markup, and ``article``
    identifies the enclosing article element. ``furniture`` is the range of the nearest ancestor that is boilerplate by
    its tag or by an entire class, id or role. ``suspect`` is the range of the nearest form, or ancestor with a
    boilerplate word in a longer name. Either range may be empty. ``is_bare`` is true if the line is directly inside its
    container, outside any paragraph, heading or list. ``in_links`` is true if most of the text is link text.
    """

    text: str
    path: int
    box: range
    furniture: range
    suspect: range
    zone: int
    article: int
    is_title: bool
    is_bare: bool
    in_links: bool


class _Element(NamedTuple):
    """An open block element, identified by ``number``, the index of its start tag."""

    name: str = ""
    number: int = 0
    path: int = 0
    box: int = 0
    furniture: int | None = None
    suspect: int | None = None
    zone: int = PLAIN
    article: int = 0
    is_hidden: bool = False
    outside_header: "_Element | None" = None


def text_lines(html: str | None) -> list[Line]:
    """Return the non-empty lines in document order, with character references decoded and whitespace collapsed.

    Malformed HTML is tolerated: unmatched end tags are ignored and unclosed elements are closed with their parent.
    """
    stack, open_tag_counts, spans = [_Element()], Counter(), {None: range(0)}
    raw_lines = []
    text_parts = []
    link_chars = 0
    in_link = False
    for tag_index, (text, is_closing, tag, attributes) in enumerate(
        _tokenize_html(html or ""), start=1
    ):
        if text:
            text_parts.append(unescape(_OVERLONG_CHAR_REF.sub("\ufffd", text)))
            link_chars += in_link * len(text_parts[-1].strip())
        if tag == "a":
            in_link = not is_closing
        if tag not in _BLOCK_TAGS and tag not in _BREAK_TAGS:
            continue
        if (line := " ".join("".join(text_parts).split())) and not (
            parent := stack[-1]
        ).is_hidden:
            raw_lines.append(
                (
                    line,
                    parent,
                    parent.name == "h1",
                    parent.name not in _PROSE_TAGS,
                    2 * link_chars > len(line),
                )
            )
        text_parts, link_chars = [], 0

        if open_tag_counts[tag] and (
            is_closing or tag == stack[-1].name and tag in _PROSE_TAGS
        ):
            in_link = False
            target_depth = open_tag_counts[tag] - 1
            while open_tag_counts[tag] > target_depth:
                closed = stack.pop()
                open_tag_counts[closed.name] -= 1
                spans[closed.number] = range(closed.number, tag_index)
        if tag in _BLOCK_TAGS and not is_closing:
            stack.append(_open_element(stack[-1], tag, attributes, tag_index))
            open_tag_counts[tag] += 1
    spans |= {element.number: range(element.number, tag_index) for element in stack}
    return [
        Line(
            text,
            parent.path,
            spans[parent.box],
            spans[parent.furniture],
            spans[parent.suspect],
            parent.zone,
            parent.article,
            *flags,
        )
        for text, parent, *flags in raw_lines
    ]


def _tokenize_html(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield ``(preceding_text, is_closing, tag, attributes)`` for each markup token, then a final sentinel ``br``."""
    position = 0
    while markup := _MARKUP.search(html, position):
        closing_slash, tag, attributes = markup.groups("")
        tag = tag.lower()
        yield html[position : markup.start()], bool(closing_slash), tag, attributes
        position = markup.end()
        if tag in _HIDDEN_TAGS and not closing_slash and not attributes.endswith("/"):
            end_tag = re.compile(f"</{tag}", re.I).search(html, position)
            position = end_tag.start() if end_tag else len(html)
    yield html[position:], False, "br", ""


def _open_element(
    parent: _Element, tag: str, attributes: str, tag_index: int
) -> _Element:
    """Create a block element under ``parent``. Outside an article, each table cell is a container with a unique path."""
    names = list(_extract_name_words(tag, attributes)) if attributes else []
    element = _classify_element(parent, tag, attributes, names, tag_index)._replace(
        name=tag, number=tag_index
    )
    if tag in _PROSE_TAGS and (tag != "td" or element.zone == ARTICLE):
        return element
    path_segment = str(tag_index) if tag == "td" else " ".join([tag, *chain(*names)])
    return element._replace(
        path=crc32(path_segment.encode(), parent.path), box=tag_index
    )


def _extract_name_words(tag: str, attributes: str) -> Iterator[list[str]]:
    """Yield the words of each class, role and id, skipping ids that look like anchors generated from heading text."""
    for attribute, *values in _NAME_ATTRIBUTES.findall(attributes):
        for words in map(_NAME_WORD.findall, "".join(values).lower().split()):
            is_anchor = (
                tag in _HEADING_TAGS
                or tag in _ANCHOR_TARGET_TAGS
                and not _BOILERPLATE_WORDS.issuperset(words)
            )
            if words and not (attribute.lower() == "id" and is_anchor):
                yield words


def _classify_element(
    parent: _Element, tag: str, attributes: str, names: list[list[str]], tag_index: int
) -> _Element:
    """Inherit the parent's classification and update it from the element's own tag and attributes.

    Names on ``body`` and names such as ``no-sidebar`` only describe the page, so they are ignored. A header inside the
    content holds the title alongside bylines and similar metadata, so a heading there is classified as if it were
    outside the header.
    """
    if parent.is_hidden or _HIDDEN_ATTRIBUTE.search(attributes):
        return parent._replace(is_hidden=True)
    relevant_names = [
        words for words in names if tag != "body" and _MODIFIER_WORDS.isdisjoint(words)
    ]
    boilerplate_terms = (
        _BOILERPLATE_WORDS.intersection(chain(*relevant_names))
        | {tag} & _BOILERPLATE_TAGS
    )
    if parent.zone != PLAIN and boilerplate_terms == {"header"}:
        return parent._replace(
            furniture=tag_index, outside_header=parent.outside_header or parent
        )
    if (
        tag in _BOILERPLATE_TAGS
        and tag != "form"
        or any(map(_BOILERPLATE_WORDS.issuperset, relevant_names))
    ):
        return parent._replace(furniture=tag_index, outside_header=None)

    element = (
        parent._replace(suspect=tag_index, outside_header=None)
        if boilerplate_terms
        else parent
    )
    if tag == "main" or _MAIN_ATTRIBUTE.search(attributes):
        return element._replace(zone=MAIN, suspect=None)
    if (
        tag == "article"
        or parent.zone != ARTICLE
        and _ARTICLE_ATTRIBUTE.search(attributes)
    ):
        return element._replace(zone=ARTICLE, article=tag_index)
    return tag in _HEADING_TAGS and element.outside_header or element
