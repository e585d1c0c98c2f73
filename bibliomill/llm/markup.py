"""Fault-tolerant parsing of HTML into a balanced tree of block elements and text."""

import html
import re
import zlib
from collections import Counter

from bibliomill.llm.wrappers import Term, collapse_repeats

TEXT_LABEL = "#text"
LINKS_LABEL = "#links"
BOILERPLATE_PREFIX = "!"

# Term trees are traversed recursively, so cap their depth regardless of how deeply a page is nested.
_MAX_DEPTH = 60
_MAX_BOILERPLATE_DEPTH = 80

_TOKEN_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|textarea|title)(?=[\s/>]).*?(?:</\1[^>]*>|\Z)
      | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)
      | [!?][^>]*(?:>|\Z)
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NUMERIC_SUFFIX_PATTERN = re.compile(r"[-_][0-9]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display:\s*none|visibility:\s*hidden", re.IGNORECASE
)

# HTML tags grouped by parsing behavior.
_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q rp rt ruby s samp small"
    " span strike strong sub sup time tt u var".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_TEXT_BLOCK_TAGS = set("blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 p pre th".split())
_LANDMARK_TAGS = {"article", "h1", "main", "p"}
_IMPLICITLY_CLOSED_BY = {
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th tr",
    "th": "td th tr",
    "tr": "tr",
}

# Tags and class, id or role keywords that commonly indicate boilerplate.
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form head header iframe label menu nav noscript object select svg"
    " template video".split()
)
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice"
    " pagination popup promo related replies share sidebar social sponsor sponsored subscribe widget".split()
)
# Class name prefixes that describe an element's context or topic, as in "has-sidebar".
_QUALIFIERS = set("category has no tag with without".split())


def parse_html(page: str) -> tuple[Term, list[str]]:
    """Return a page's term tree, with repeats collapsed, and its text blocks in document order.

    Inline tags are merged into their enclosing block. Scripts, styles, comments and elements without
    text are dropped. Missing end tags are inferred and unmatched ones ignored. A label is the tag plus
    its first class or id, without numeric suffixes. It starts with ``BOILERPLATE_PREFIX`` if the markup
    identifies the element as boilerplate.

    Beyond ``_MAX_DEPTH``, plain containers are flattened into their parent. Boilerplate terms are kept
    at any depth, as are the outermost landmarks, which distinguish an article wrapper from boilerplate.
    Beyond ``_MAX_BOILERPLATE_DEPTH``, boilerplate directly inside other boilerplate is hoisted to that depth.
    """
    root = Term("page")
    stack, elements, open_tags = [], [("page", root)], Counter()
    open_terms, deep_landmarks = [root], {}
    blocks, text_buffer, link_chars = [], [], 0

    def flush_block() -> None:
        nonlocal link_chars
        if text_buffer and (
            text := " ".join(html.unescape("".join(text_buffer)).split())
        ):
            tag, parent = elements[-1]
            is_link_block = link_chars > 0.6 * len(text) and tag not in _TEXT_BLOCK_TAGS
            parent.items.append(
                Term(
                    LINKS_LABEL if is_link_block else TEXT_LABEL,
                    chars=len(text),
                    blocks=[len(blocks)],
                )
            )
            blocks.append(text)
        text_buffer.clear()
        link_chars = 0

    def open_term(label: str) -> Term:
        term = Term(label)
        if len(open_terms) >= _MAX_DEPTH and not label.startswith(BOILERPLATE_PREFIX):
            if (
                get_tag(term) not in _LANDMARK_TAGS
                or deep_landmarks.setdefault(get_tag(term), term) is not term
            ):
                return open_terms[-1]
        open_terms.append(term)
        return term

    def close_term() -> None:
        term, parent = open_terms.pop(), open_terms[-1]
        if deep_landmarks and deep_landmarks.get(get_tag(term)) is term:
            del deep_landmarks[get_tag(term)]
        if (
            len(open_terms) > _MAX_BOILERPLATE_DEPTH
            and term.label.startswith(BOILERPLATE_PREFIX)
            and parent.label.startswith(BOILERPLATE_PREFIX)
        ):
            parent = open_terms[_MAX_BOILERPLATE_DEPTH - 1]
        if term.items:
            term.items = collapse_repeats(term.items)
            parent.items.append(term)

    def close_tag(tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag, is_element = stack.pop()
            open_tags[closed_tag] -= 1
            if is_element:
                flush_block()
                _, term = elements.pop()
                if term is not elements[-1][1]:
                    close_term()

    def open_tag(tag: str, attributes: str) -> None:
        label = _build_label(tag, attributes)
        is_block = tag not in _INLINE_TAGS
        while is_block and _is_implied_end(elements[-1][0], tag):
            close_tag(elements[-1][0])
        is_element = is_block or label.startswith(BOILERPLATE_PREFIX)
        if is_element:
            flush_block()
            elements.append((tag, open_term(label)))
        stack.append((tag, is_element))
        open_tags[tag] += 1

    tokens = _TOKEN_PATTERN.split(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", page))
    text_buffer.append(tokens[0])
    for slash, name, attributes, text in zip(
        tokens[2::5], tokens[3::5], tokens[4::5], tokens[5::5]
    ):
        tag = name and name.lower()
        if tag in ("br", "hr"):
            text_buffer.append(" ")
        elif slash and open_tags[tag]:
            close_tag(tag)
        elif slash and tag == "p":
            flush_block()
        elif tag and not slash and tag not in _VOID_TAGS:
            open_tag(tag, attributes)
            if attributes == "/" or attributes.endswith((" /", '"/', "'/")):
                close_tag(tag)
        if text:
            text_buffer.append(text)
            link_chars += len(text.strip()) if open_tags["a"] else 0
    while stack:
        close_tag(stack[0][0])
    flush_block()

    root.items = collapse_repeats(root.items)
    _mark_first_occurrences([root], {})
    for term in root.walk():
        term.pages = term.places = 1
        if term.blocks:
            term.digest = zlib.crc32(
                "\n".join(blocks[index] for index in term.blocks).encode()
            )
    return root, blocks


def get_tag(term: Term) -> str:
    """Return the tag name from a term's label."""
    return term.label.lstrip(BOILERPLATE_PREFIX).partition(".")[0]


def _mark_first_occurrences(items: list[Term], seen: dict[str, dict]) -> None:
    """Mark the first term with each label path. ``seen`` is a trie of the paths already visited."""
    for item in items:
        if item.is_group:
            _mark_first_occurrences(item.items, seen)
        else:
            item.firsts = int(item.label not in seen)
            _mark_first_occurrences(item.items, seen.setdefault(item.label, {}))


def _is_implied_end(open_tag: str, tag: str) -> bool:
    if open_tag in ("p", "head"):
        return tag not in (
            "audio",
            "button",
            "iframe",
            "label",
            "noscript",
            "select",
            "svg",
            "template",
            "video",
        )
    return (
        open_tag in _IMPLICITLY_CLOSED_BY
        and tag in _IMPLICITLY_CLOSED_BY[open_tag].split()
    )


def _build_label(tag: str, attributes: str) -> str:
    if not attributes or tag in ("html", "body"):
        return BOILERPLATE_PREFIX + tag if tag in _BOILERPLATE_TAGS else tag
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    raw_names = " ".join(
        values.get(name, "") for name in ("class", "id", "role")
    ).split()
    tokenized_names = [
        [part.lower() for part in _NAME_PART_PATTERN.findall(name)]
        for name in raw_names
    ]
    is_hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
    has_boilerplate_name = any(
        _BOILERPLATE_KEYWORDS.intersection(parts) and parts[0] not in _QUALIFIERS
        for parts in tokenized_names
    )
    if values.get("itemprop") == "articleBody" or values.get("role") == "article":
        tag = "article"
    primary_name = next(
        iter(values.get("class", "").split() or filter(str.isalpha, raw_names)), ""
    )
    label = (
        f"{tag}.{_NUMERIC_SUFFIX_PATTERN.sub('', primary_name)[:40]}"
        if primary_name
        else tag
    )
    return (
        BOILERPLATE_PREFIX + label
        if tag in _BOILERPLATE_TAGS or is_hidden or has_boilerplate_name
        else label
    )
