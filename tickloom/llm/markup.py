"""A lenient tokenizer for real-world HTML that accepts any input and runs in linear time."""

import re
from collections.abc import Iterator
from html import unescape

# Elements that delimit a block of text. All others are treated as inline.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre section summary "
    "table tbody td tfoot th thead tr ul".split()
)

_TAG_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_TOKEN = re.compile(
    rf"""(?:<(?:
        (script|style|title|textarea|noscript|iframe|noframes)(?=[\s/>]){_TAG_REST}>?
            (?:(?<=/>)|((?:[^<]++|<(?!/\1[\s/>]))*+)(?:<[^>]*+>?)?)
        | (/?[a-z][^\s/>]*+)({_TAG_REST})>?
        | !--(?:-?>|.*?(?:--!?>|\Z))
        | [!?/][^>]*+>?
    ))?((?:[^<]++|<(?![a-z!?/]))*+)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# Decimal character references can be any length, but Python limits the number of digits when parsing an integer.
_LONG_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


def tokenize(html: str) -> Iterator[tuple[str, str, str]]:
    """Yield each tag with its raw attribute string and the decoded text that follows it.

    Tag names are lowercased, start with ``/`` for closing tags, and are empty for comments and leading text.
    Elements whose content is not page text, such as scripts and the title, are emitted as a single token: the name
    is prefixed with ``!`` and the content takes the place of the attributes.
    """
    for raw_tag, content, tag, attributes, text in _TOKEN.findall(html):
        yield ("!" + raw_tag if raw_tag else tag).lower(), content or attributes, (
            decode(text) if "&" in text else text
        )


def read_attributes(raw_attrs: str) -> dict[str, str]:
    """Parse a tag's attributes into decoded values keyed by lowercase name, keeping the first of any duplicates."""
    return {
        name.lower(): decode("".join(value))
        for name, *value in reversed(_ATTRIBUTE.findall(raw_attrs))
    }


def decode(text: str) -> str:
    """Unescape HTML character references."""
    return unescape(_LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


def normalize_whitespace(text: str) -> str:
    """Collapse each run of whitespace into a single space and trim both ends."""
    return (
        text.strip()
        if "  " not in text and text.isprintable()
        else " ".join(text.split())
    )
