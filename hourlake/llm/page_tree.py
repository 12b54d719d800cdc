"""Lenient parsing of possibly malformed HTML into a tree of block elements and their text."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

_TOKEN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|template|iframe)(?=[\s>])
        (?:[^>]*+(?<=/)>|.*?(?:</\1\s*>|\Z))
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | [!?][^>]*+>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_STYLE_ATTRIBUTES = re.compile("class|id|role|hidden|style", re.IGNORECASE)
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORDS = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_NUMERIC_SUFFIX = re.compile(r"[-_]\d+$")

# HTML tags grouped by their role in a page.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | set(
    "address blockquote dl figure hgroup ol p pre table ul".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_BLOCK_TAGS = (
    PROSE_TAGS
    | _BOILERPLATE_TAGS
    | set(
        "article center details div fieldset figcaption legend main section summary".split()
    )
    | set("caption dd dt li tbody td tfoot th thead tr".split())
)
_CONTROL_TAGS = frozenset(
    "audio button canvas datalist object select svg video".split()
)
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_IGNORED_TAGS = _VOID_TAGS | {"html", "head", "body"}

# Open blocks that each start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Words in a class, id or ARIA role that mark an element as boilerplate.
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement adverts alert alertdialog banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr
    login masthead menu modal nav navbar navigation newsletter notice pagination popup promo related
    replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar
    widget""".split()
)


@dataclass
class Block:
    """A block element, matched across pages by ``style``: its tag plus class, id and role names.

    ``furniture`` is true if its own markup identifies it as boilerplate, such as a menu or an ad.
    """

    parent: int
    tag: str
    style: str
    furniture: bool = False
    in_article: bool = False
    chars: int = 0
    link_chars: int = 0
    children: list[int] = field(default_factory=list)


class PageTree:
    """A page's ``blocks`` in document order, body first, and text ``runs`` with their block index.

    Scripts, styles, comments, controls and hidden elements yield no text. Character references are
    decoded and whitespace is collapsed. Missing end tags are implied and unmatched ones ignored.
    """

    def __init__(self, source: str):
        self.blocks = [Block(-1, "body", "body")]
        self.runs: list[tuple[int, str]] = []
        # Stack of open elements: (tag, block index, is hidden, is inside a link).
        self._open = [("body", 0, False, False)]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        pos = 0
        for token in _TOKEN.finditer(source):
            if token.start() > pos:
                self._add_text(source[pos : token.start()])
            pos = token.end()
            _, closing, tag, attributes = token.groups()
            if not tag or (tag := tag.lower()) in _IGNORED_TAGS:
                continue
            if tag in ("br", "hr"):
                self._pieces.append(" ")
            elif closing:
                self._end(tag)
            else:
                self._start(tag, attributes)
        self._add_text(source[pos:])
        self._end_run()

    def _add_text(self, text: str) -> None:
        _, block_idx, in_hidden, in_link = self._open[-1]
        if not in_hidden:
            self._pieces.append(text := _unescape(text))
            if in_link:
                self.blocks[block_idx].link_chars += len(" ".join(text.split()))

    def _end_run(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            block_idx = self._open[-1][1]
            self.runs.append((block_idx, text))
            self.blocks[block_idx].chars += len(text)
        self._pieces.clear()

    def _start(self, tag: str, attributes: str) -> None:
        if (
            tag not in _BLOCK_TAGS
            and attributes.endswith(("'/", '"/', " /"))
            or attributes == "/"
        ):
            self._pieces.append(" " * (tag in _BLOCK_TAGS))
            return
        names, is_boilerplate, is_hidden = _parse_attributes(attributes)
        if tag not in _BLOCK_TAGS:
            _, block_idx, in_hidden, in_link = self._open[-1]
            is_hidden |= (
                tag in _CONTROL_TAGS
                or is_boilerplate
                and self.blocks[block_idx].tag != "pre"
            )
            in_link |= tag == "a" and "href" in attributes.lower()
        else:
            self._end_run()
            implied_end_tags = _IMPLIED_END_TAGS.get(tag, ())
            while (
                (open_tag := self._innermost()) == "p"
                or open_tag in HEADING_TAGS
                or open_tag in implied_end_tags
            ):
                self._end(open_tag)
            _, parent_idx, in_hidden, in_link = self._open[-1]
            block_idx = len(self.blocks)
            in_article = self.blocks[parent_idx].in_article
            # A header inside an article contains the headline, so it is not a boilerplate tag there.
            is_boilerplate |= tag in _BOILERPLATE_TAGS and not (
                tag == "header" and in_article
            )
            in_article |= tag in ("article", "main")
            self.blocks.append(
                Block(parent_idx, tag, f"{tag} {names}", is_boilerplate, in_article)
            )
            self.blocks[parent_idx].children.append(block_idx)
        self._open.append((tag, block_idx, in_hidden or is_hidden, in_link))
        self._open_tags[tag] += 1

    def _innermost(self) -> str:
        return self.blocks[self._open[-1][1]].tag

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_run()
        while self._open_tags[tag]:
            open_tag = self._open[-1][0]
            if open_tag in _BLOCK_TAGS and tag not in _BLOCK_TAGS:
                break
            self._open.pop()
            self._open_tags[open_tag] -= 1
            if open_tag == tag:
                break


def _unescape(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        # Python rejects integers with thousands of digits, which are invalid code points anyway.
        return html.unescape(
            re.sub(r"&#\d{1000,};?", "\N{REPLACEMENT CHARACTER}", text)
        )


def _parse_attributes(source: str) -> tuple[str, bool, bool]:
    """Return class, id and role names without numeric suffixes, plus boilerplate and hidden flags."""
    if not _STYLE_ATTRIBUTES.search(source):
        return "", False, False
    attributes = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(source)
    }
    raw_names = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
    names = sorted({_NUMERIC_SUFFIX.sub("", name) for name in raw_names.split()})
    # Name parts with digits are usually auto-generated, so any words in them are accidental.
    parts = (
        part for name in names for part in re.split("[-_]", name) if part.isalpha()
    )
    words = {word.lower() for part in parts for word in _NAME_WORDS.findall(part)}
    is_hidden = "hidden" in attributes or bool(
        _INVISIBLE.search(attributes.get("style", ""))
    )
    return " ".join(names), not words.isdisjoint(_BOILERPLATE_NAMES), is_hidden
