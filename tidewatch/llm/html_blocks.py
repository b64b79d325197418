"""Lenient HTML parser that builds a tree of block elements and text, even from malformed markup."""

import re
from collections import defaultdict
from html import unescape

# Inline elements, which do not split a text segment.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q "
    "ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
# Void elements and document wrappers that carry no layout information.
_EMPTY_TAGS = frozenset(
    "area base body br col embed head hr html input link meta param source track".split()
)
# Raw text elements, whose content is neither parsed as markup nor rendered as page text.
_RAW_TEXT_TAGS = "script style title textarea iframe noscript noembed noframes".split()
# Open elements that each start tag implicitly closes. Any other block tag closes only <p>.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
    "option": ("option",),
}
_SELF_CLOSING_SUFFIXES = ("/", " /", '"/', "'/")
_MARKUP_PATTERN = re.compile(
    r"<(?:!--(?:-?>|.*?(?:-->|\Z))"
    rf"|({'|'.join(_RAW_TEXT_TAGS)})(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>?|\Z)"
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"|[!?/][^>]*>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
# Used to truncate long numeric character references: eight digits already exceed the Unicode
# range, and Python raises an error when parsing an integer with thousands of digits.
_LONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Block:
    """A block element. ``parent`` is the index of its parent in the page's block list."""

    __slots__ = ("tag", "attributes", "parent", "linked")

    def __init__(self, tag: str, attributes: str, parent: int):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.linked = 0


def parse_page(html: str) -> tuple[list[Block], list[tuple[int, str]]]:
    """Parse HTML into blocks (parents first) and (block index, text) pairs in document order.

    Character references are decoded and whitespace is collapsed. ``Block.linked`` counts the
    characters of link text in a block, excluding its child blocks.
    """
    blocks, texts = [Block("page", "", -1)], []
    block_stack = [0]
    open_tag_counts = defaultdict(int)
    text_buffer, in_link = [], False

    def flush_text() -> None:
        if text_buffer and (text := " ".join("".join(text_buffer).split())):
            texts.append((block_stack[-1], text))
        text_buffer.clear()

    def close_block() -> str:
        tag = blocks[block_stack.pop()].tag
        open_tag_counts[tag] -= 1
        return tag

    parts = [*_MARKUP_PATTERN.split(html), None, None, None, None]
    for text, closing, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text:
            text_buffer.append(_unescape_html(text))
            if in_link:
                blocks[block_stack[-1]].linked += len(text_buffer[-1].strip())
        if tag is None:
            continue
        tag = tag.lower()
        if tag in _INLINE_TAGS:
            if tag == "a":
                in_link = not closing and "href" in attributes.lower()
        elif tag in _EMPTY_TAGS or closing and not open_tag_counts[tag]:
            text_buffer.append(" ")
        elif closing:
            flush_text()
            in_link = False
            while close_block() != tag:
                continue
        else:
            flush_text()
            while blocks[block_stack[-1]].tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                close_block()
            blocks.append(Block(tag, attributes, block_stack[-1]))
            if attributes[-2:] not in _SELF_CLOSING_SUFFIXES:
                block_stack.append(len(blocks) - 1)
                open_tag_counts[tag] += 1
    flush_text()
    return blocks, texts


def _unescape_html(text: str) -> str:
    return unescape(_LONG_CHARREF_PATTERN.sub(r"&#\1", text)) if "&" in text else text
