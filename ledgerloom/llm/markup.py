"""Tokenize HTML into a flat sequence of tags and text runs, each labeled with a feature for content extraction."""

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

# Element names by their role in the HTML standard.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer"
    " form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre section summary table tbody td"
    " tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
# Maps a start tag to the open elements it implicitly closes when one of them is the innermost block.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}}

# Tags, and keywords in a class, id or role, that indicate site boilerplate rather than article content.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies copyright disclaimer discussion footer gdpr masthead menu modal"
    " nav navbar navigation newsletter notice pager pagination popup promo recommended related replies reply respond"
    " share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# A class with one of these prefixes describes an element's state or topic, as in "has-sidebar" or "tag-cookies".
_QUALIFIERS = frozenset("category has is no tag with without".split())
_ARTICLE_NAME = re.compile(r"(?:article|entry|post|story)[-_]*(?:body|content|text)")

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?"""
    r"""|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_CLOSING_TAG_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for name in _RAW_TEXT_TAGS
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Matches whichever comes first: the end of a form, or a marker showing that the form wraps the whole page.
_FORM_END_OR_PAGE_MARKER = re.compile(
    r"</?form\b|(<(?:article|aside|h1|main|nav)[\s>]|__VIEWSTATE)|\Z", re.IGNORECASE
)

MAIN, ARTICLE = 1, 2


class Token(NamedTuple):
    """A tag, or the text between two tags.

    ``feature`` is ``<name>`` for a tag, or the name of the enclosing link or block for text. Boilerplate text is
    dropped, and all boilerplate tags share the ``<furniture>`` feature. ``landmark`` is ``ARTICLE`` or ``MAIN``
    strictly inside such an element, and 0 otherwise.
    """

    feature: str
    count: int
    landmark: int
    text: str
    ends_block: bool

    @property
    def is_prose(self) -> bool:
        """Whether the token contains non-blank text outside a link."""
        return self.feature != "a" and bool(self.text.strip())


class _Element(NamedTuple):
    name: str
    block: str
    in_link: bool
    in_header: bool
    is_furniture: bool
    landmark: int


def tokenize_html(html: str) -> list[Token]:
    """Tokenize a page in linear time, even if its markup is malformed."""
    tokens = list(_scan_tokens(html, trust_names=True))
    if any(
        token.is_prose or token.landmark and token.feature != "<furniture>"
        for token in tokens
    ):
        return tokens
    # Some sites wrap the whole page in an element with a boilerplate name. Detect this by an article or title inside it.
    fallback_tokens = list(_scan_tokens(html, trust_names=False))
    is_wrapped = any(
        token.is_prose and (token.landmark or token.feature == "h1")
        for token in fallback_tokens
    )
    return fallback_tokens if is_wrapped else tokens


def _scan_tokens(html: str, trust_names: bool) -> Iterator[Token]:
    stack = [_Element("", "body", False, False, False, 0)]
    open_tag_counts = Counter()

    def close_element(name: str) -> _Element:
        while True:
            element = stack.pop()
            open_tag_counts[element.name] -= 1
            if element.name == name:
                return element

    pos = 0
    while pos < len(html):
        match = _MARKUP.search(html, pos)
        text = html[pos : match.start() if match else None]
        current = stack[-1]
        if (
            text
            and not current.is_furniture
            and (not current.in_header or current.block in _HEADING_TAGS)
        ):
            yield Token(
                "a" if current.in_link else current.block,
                _count_words(text),
                current.landmark,
                text,
                False,
            )
        if not match:
            return
        pos = match.end()
        is_end_tag, name, attributes = match.groups()
        if not name:
            continue
        name = name.lower()
        if is_end_tag:
            element = close_element(name) if open_tag_counts[name] else current
        elif name in _CLOSING_TAG_PATTERNS:
            pos = (
                pos
                if attributes.endswith("/")
                else _CLOSING_TAG_PATTERNS[name].search(html, pos).end()
            )
            continue
        elif (
            name == "form"
            and not current.landmark
            and _FORM_END_OR_PAGE_MARKER.search(html, pos)[1]
        ):
            continue
        else:
            while name in _BLOCK_TAGS and (
                stack[-1].block in ("p", "head")
                or stack[-1].block in _IMPLIED_END_TAGS.get(name, ())
            ):
                close_element(stack[-1].block)
            element = _open_element(stack[-1], name, attributes, trust_names)
        kind = (
            "furniture"
            if element.is_furniture
            else name if name in _BLOCK_TAGS or name in ("a", "img") else "inline"
        )
        ends_block = name in _BLOCK_TAGS and not stack[-1].is_furniture
        yield Token(
            f"<{kind}>", 1, stack[-1].landmark, " " if name == "br" else "", ends_block
        )
        if not (
            is_end_tag or name in _VOID_TAGS or attributes.endswith("/") and name != "a"
        ):
            stack.append(element)
            open_tag_counts[name] += 1


def _count_words(text: str) -> int:
    """Count words, estimating one word per twelve characters for languages written without spaces."""
    words = text.split()
    return max(len(words), sum(map(len, words)) // 12)


def _open_element(
    parent: _Element, name: str, attributes: str, trust_names: bool
) -> _Element:
    landmark, has_boilerplate_name, is_hidden = (
        _parse_attribute_hints(attributes) if attributes else (0, False, False)
    )
    landmark = max(
        landmark, ARTICLE if name == "article" else MAIN if name == "main" else 0
    )
    is_boilerplate = (
        parent.is_furniture
        or is_hidden
        or name in _BOILERPLATE_TAGS
        or (name == "header" and not parent.landmark)
        or (
            has_boilerplate_name
            and (trust_names or parent.landmark > 0)
            and name not in ("html", "body", "main")
        )
    )
    return _Element(
        name,
        name if name in _BLOCK_TAGS else parent.block,
        parent.in_link or name == "a",
        parent.in_header or name == "header",
        is_boilerplate,
        max(parent.landmark, landmark),
    )


@lru_cache(maxsize=256)
def _parse_attribute_hints(attributes: str) -> tuple[int, bool, bool]:
    """Parse a tag's attributes into ``(landmark, has_boilerplate_name, is_hidden)``."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(
        values.get(key, "") for key in ("class", "id", "role", "itemprop")
    ).split()
    name_parts = [
        [part.lower() for part in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)]
        for name in names
    ]
    is_article = (
        any(_ARTICLE_NAME.fullmatch(name.lower()) for name in names)
        or values.get("role") == "article"
    )
    landmark = ARTICLE if is_article else MAIN if values.get("role") == "main" else 0
    has_boilerplate_name = any(
        _BOILERPLATE_NAMES.intersection(words)
        or words in (["header"], ["site", "header"])
        for words in name_parts
        if words and words[0] not in _QUALIFIERS
    )
    is_hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(values.get("style", ""))
    )
    return landmark, has_boilerplate_name and not landmark, bool(is_hidden)
