"""Parse an HTML page into the leaf text blocks of its DOM."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple


def _name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tags grouped by layout behaviour.
BLOCK_TAGS = _name_set("""
    address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav
    ol p pre search section summary table tbody td tfoot th thead tr ul""")
VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
SKIPPED_TAGS = _name_set("audio button canvas object select svg template video")

# End-tag patterns for raw text elements, whose content is neither parsed nor shown as text.
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
    for tag in _name_set("iframe noembed noframes noscript script style textarea title")
}

# Matches a comment, tag or declaration. Unclosed ones run to the end of input to avoid rescanning.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)
        (?P<attributes>(?:[^>=]+|=\s*(?:"[^"]*"?|'[^']*'?)?)*+)>?
      | <[!?/][^>]*>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*|'[^']*|\S*))?""")
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{99,};?")

# Start tag -> (open tags it implicitly closes, scope boundary tags that stop the search).
IMPLIED_END_TAGS = {
    "p": (_name_set("p"), BLOCK_TAGS),
    "li": (_name_set("li"), _name_set("ul ol menu")),
    "dd": (_name_set("dd dt"), _name_set("dl")),
    "dt": (_name_set("dd dt"), _name_set("dl")),
    "td": (_name_set("td th"), _name_set("table")),
    "th": (_name_set("td th"), _name_set("table")),
    "tr": (_name_set("tr"), _name_set("table")),
    "a": (_name_set("a"), BLOCK_TAGS),
}

# Keywords that identify a page region in tag names, roles, classes and ids, in English, Spanish,
# French and German. Earlier regions take precedence.
REGION_WORDS = {
    "comments": """comment comments reply replies respond responses discussion disqus reactions
        feedback comentario comentarios commentaire commentaires kommentar kommentare""",
    "advert": """ad ads adv advert adverts advertisement advertising adsense adsbygoogle sponsor
        sponsored promo promoted promotion banner cta outbrain taboola anuncio publicidad publicite
        anzeige werbung""",
    "notice": """cookie cookies consent gdpr notice notification announcement alert alertdialog
        popup modal dialog overlay disclaimer paywall aviso hinweis""",
    "form": "form newsletter subscribe signup login search formulario formulaire formular",
    "menu": """nav navi navbar navigation menu breadcrumb breadcrumbs crumbs pagination pager
        toolbar navegacion""",
    "sidebar": """aside sidebar side rail widget related recommended popular trending teaser
        complementary lateral relacionados laterale seitenleiste""",
    "byline": "byline author meta share sharing social tags autor compartir auteur partage teilen",
    "footer": "footer foot copyright contentinfo legal colophon pied fusszeile impressum",
    "header": "header masthead topbar cabecera entete kopfzeile",
    "article": """article main content post entry story prose articulo contenido contenu artikel
        beitrag inhalt""",
}
_REGION_BY_WORD = {
    word: region for region, words in REGION_WORDS.items() for word in words.split()
}

# Attributes that indicate an element's purpose.
NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop", "data-testid")

# Matches a keyword with an optional location prefix and container suffix, e.g. "topnavbox".
_COMPOUND = re.compile(
    "(?:top|bottom|left|right|site|page|main|sub|global|user|reader)?"
    f"({'|'.join(_REGION_BY_WORD)})"
    "(?:area|bar|block|body|box|container|links|list|section|slot|unit|wrap|wrapper)?"
)

# Class names such as "has-sidebar" describe the page, not the element they are set on.
_MODIFIERS = re.compile(r"\S*\b(?:has|with|without|no|tag|category)[-_]\S+")
_CLASS_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Depth limit when searching open elements for implied end tags, which keeps parsing linear.
_MAX_SCOPE_DEPTH = 32


@dataclass(eq=False, slots=True)
class Element:
    """A DOM element. `parent` is its nearest block-level ancestor."""

    tag: str
    parent: "Element | None" = None
    region: str | None = None
    classes: str = ""
    unread: bool = False
    linked: bool = False
    inline: bool = False


class Block(NamedTuple):
    """A run of text between block-level tags."""

    text: str
    element: Element
    link_share: float
    # The region of the inline element that contains all of the text, if any.
    region: str | None


def parse(html: str) -> tuple[list[Block], list[Element]]:
    """Return a page's visible blocks and block-level elements (root first) in document order."""
    parser = _BlockParser()
    parser.read(html)
    return parser.blocks, parser.elements


class _BlockParser:
    """A lenient HTML parser that infers omitted end tags and ignores unmatched ones.

    The standard library's parser is unsuitable: depending on the Python version, it raises or
    takes quadratic time on some malformed markup.
    """

    def __init__(self):
        self.blocks: list[Block] = []
        self.elements = [Element("root")]
        self._open = [*self.elements]
        self._open_tags = Counter()
        self._pieces: list[tuple[str, Element]] = []
        self._after_break = False

    def read(self, html: str) -> None:
        html = _OVERLONG_CHAR_REFERENCE.sub("\ufffd", html.removeprefix("\ufeff"))
        position = 0
        while markup := _MARKUP.search(html, position):
            self._text(html[position : markup.start()])
            position = markup.end()
            tag = (markup["tag"] or "").lower()
            if markup["end"]:
                self._end_tag(tag)
            elif tag in _RAW_TEXT_ENDS and not markup["attributes"].endswith("/"):
                position = _RAW_TEXT_ENDS[tag].search(html, position).start()
            elif tag:
                self._start_tag(tag, markup["attributes"])
        self._text(html[position:])
        self._end_block()

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag == "br":
            if self._after_break:
                self._end_block()
            self._text(" ")
            self._after_break = True
        elif tag in BLOCK_TAGS:
            self._imply_end(*IMPLIED_END_TAGS["p"])
            if not self._open[-1].unread:
                self._end_block()
        if tag in IMPLIED_END_TAGS:
            self._imply_end(*IMPLIED_END_TAGS[tag])
        if tag not in VOID_TAGS and (tag == "a" or not attributes.endswith("/")):
            attribute_pairs = _ATTRIBUTE.findall(attributes)
            self._open_element(
                tag, {name.lower(): value for name, value in attribute_pairs}
            )

    def _end_tag(self, tag: str) -> None:
        if self._open_tags[tag] and tag not in ("body", "html"):
            while self._close_element() != tag:
                continue

    def _text(self, data: str) -> None:
        if data and not self._open[-1].unread:
            self._pieces.append((unescape(data), self._open[-1]))
            self._after_break = self._after_break and data.isspace()

    def _open_element(self, tag: str, attributes: dict[str, str]) -> None:
        enclosing = self._open[-1]
        inline = tag not in BLOCK_TAGS
        # Ignore page-level attributes: they do not identify regions, and scripts unhide the page.
        attributes = {} if tag in ("html", "body") else attributes
        hidden = "hidden" in attributes or bool(
            _INVISIBLE.search(attributes.get("style", ""))
        )
        element = Element(
            tag,
            parent=enclosing.parent if enclosing.inline else enclosing,
            region=_classify_region(tag, attributes)
            or (enclosing.region if inline and enclosing.inline else None),
            classes=attributes.get("class", ""),
            unread=enclosing.unread or hidden or tag in SKIPPED_TAGS,
            linked=enclosing.linked or (tag == "a" and "href" in attributes),
            inline=inline,
        )
        if not inline:
            self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def _close_element(self) -> str:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if not element.inline and not element.unread:
            self._end_block()
        return element.tag

    def _imply_end(
        self, tags_to_close: frozenset[str], boundary_tags: frozenset[str]
    ) -> None:
        for element in self._open[:-_MAX_SCOPE_DEPTH:-1]:
            if element.tag in tags_to_close:
                self._end_tag(element.tag)
            if (
                element.tag in tags_to_close
                or element.tag in boundary_tags
                or element.tag in SKIPPED_TAGS
            ):
                break

    def _end_block(self) -> None:
        fragments, self._pieces = self._pieces, []
        if not fragments or not (
            text := " ".join("".join([data for data, _ in fragments]).split())
        ):
            return
        sizes = [
            (size, element)
            for data, element in fragments
            if (size := len(data.strip()))
        ]
        link_chars = sum([size for size, element in sizes if element.linked])
        regions = {element.region if element.inline else None for _, element in sizes}
        first = sizes[0][1]
        link_density = link_chars / sum([size for size, _ in sizes])
        region = regions.pop() if len(regions) == 1 else None
        self.blocks.append(
            Block(text, first.parent if first.inline else first, link_density, region)
        )


def _classify_region(tag: str, attributes: dict[str, str]) -> str | None:
    names = [attributes[name] for name in NAMING_ATTRIBUTES if name in attributes]
    # Ignore longer labels, which describe the content rather than the element's role.
    if (label := attributes.get("aria-label")) and label.count(" ") < 2:
        names.append(label)
    return (
        _classify_region_by_names(tag, " ".join(names)[:200])
        if names
        else _REGION_BY_WORD.get(tag)
    )


def _classify_region_by_names(tag: str, names: str) -> str | None:
    words = [tag, *_CLASS_WORDS.findall(_MODIFIERS.sub("", names))]
    candidates = {
        _REGION_BY_WORD[match[1]]
        for word in words
        if (match := _COMPOUND.fullmatch(word.lower()))
    }
    if tag in ("article", "main"):
        # Content management systems add the author's name to an article's classes.
        candidates.discard("byline")
    return next((region for region in REGION_WORDS if region in candidates), None)
