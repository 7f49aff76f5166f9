"""Parse possibly malformed HTML into a tree of block elements and their text."""

import html
import re
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import filterfalse

# Block tags start a new text block, boilerplate tags are never content, and prose tags hold only inline text.
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BOILERPLATE_TAGS = {
    "nav",
    "aside",
    "footer",
    "header",
    "form",
    "menu",
    "dialog",
    "button",
    "select",
    "video",
    "audio",
}
_PROSE_TAGS = {"p", "pre", *HEADINGS}
_BLOCK_TAGS = {
    *(
        "address",
        "article",
        "blockquote",
        "caption",
        "center",
        "dd",
        "details",
        "div",
        "dl",
        "dt",
        "fieldset",
    ),
    *(
        "figcaption",
        "figure",
        "hgroup",
        "li",
        "main",
        "ol",
        "section",
        "summary",
        "table",
        "td",
        "th",
        "tr",
        "ul",
    ),
    *_PROSE_TAGS,
    *_BOILERPLATE_TAGS,
}
_NO_CONTENT_TAGS = {
    "html",
    "head",
    "body",
    "area",
    "base",
    "col",
    "embed",
    "img",
    "input",
    "link",
    "meta",
    "source",
}
# The open elements that each start tag implicitly closes, in addition to prose elements.
_IMPLIED_END_TAGS = {"li": {"li"}, "tr": {"td", "th", "tr"}} | dict.fromkeys(
    ("td", "th"), {"td", "th"}
)
_IMPLIED_END_TAGS |= dict.fromkeys(("dd", "dt"), {"dd", "dt"})
# Words in a class, id or role that suggest boilerplate rather than article content.
_BOILERPLATE_WORDS = {
    *(
        "ad",
        "ads",
        "advert",
        "advertisement",
        "banner",
        "breadcrumb",
        "breadcrumbs",
        "comment",
        "comments",
    ),
    *(
        "complementary",
        "consent",
        "contentinfo",
        "cookie",
        "cookies",
        "footer",
        "header",
        "masthead",
        "menu",
        "modal",
    ),
    *(
        "nav",
        "navbar",
        "navigation",
        "newsletter",
        "notice",
        "pagination",
        "popup",
        "promo",
        "related",
        "replies",
    ),
    *(
        "reply",
        "share",
        "sidebar",
        "social",
        "sponsor",
        "sponsored",
        "subscribe",
        "toolbar",
        "widget",
    ),
}
# Modifier classes such as ``has-ads`` or ``category-social`` describe an element's context, not its purpose.
_MODIFIER = re.compile(r"(?<![a-z])(?:has|with|without|no|category|tag)[-_]\S*")
# Character references over seven significant digits are invalid, and Python's int() raises on thousands of digits.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{8})0*+([0-9]{0,8})[0-9]*+")

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        |(script|style|title|textarea|template|noscript|iframe|svg)(?=[\s>])[^>]*+(?<!/)>.*?(?:</\1\s*>|\Z)
        |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
        |[!?/][^>]*+>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")


class Element:
    """A block element. Its ``children`` are elements and text blocks, in document order.

    Attributes:
        label: The tag plus words from its class and role, used to match elements across pages.
        is_furniture: Whether the element is hidden or has a boilerplate tag such as ``menu`` or ``footer``.
        is_suspect: Whether a word in its class, id or role suggests boilerplate.
        is_link_list: Whether it contains several links that make up most of its text.
        characters, link_characters, links: Totals over the subtree.
        landmarks: The ``h1``, ``article`` and ``main`` tags found on the element or its descendants.
        shape, slot: Assigned by tree matching.
    """

    def __init__(self, tag: str, label: str, parent: "Element | None"):
        self.tag = tag
        self.label = label
        self.parent = parent
        self.is_furniture = self.is_suspect = self.is_link_list = False
        self.children: list[Element | str] = []
        self.elements: list[Element] = []
        self.characters = self.link_characters = self.links = 0
        self.landmarks = {tag} & {"h1", "article", "main"}
        self.shape = self.slot = 0

    def is_marked(self) -> bool:
        return self.is_furniture or self.is_suspect or self.is_link_list

    def blocks(
        self, skip: Callable[["Element"], bool] = is_marked
    ) -> Iterator[tuple["Element", str]]:
        """Yield ``(parent, text)`` for each text block in the subtree, pruning descendants that match ``skip``."""
        stack = [(self, child) for child in reversed(self.children)]
        while stack:
            parent, child = stack.pop()
            if isinstance(child, str):
                yield parent, child
            elif not skip(child):
                stack += [
                    (child, grandchild) for grandchild in reversed(child.children)
                ]

    def subtree(
        self, skip: Callable[["Element"], bool] | None = None
    ) -> list["Element"]:
        """Return this element and its descendants in breadth-first order, pruning descendants that match ``skip``."""
        nodes = [self]
        for element in nodes:
            nodes += filterfalse(skip, element.elements) if skip else element.elements
        return nodes

    def lineage(self) -> Iterator["Element"]:
        """Yield this element and then its ancestors, up to the root."""
        element: Element | None = self
        while element:
            yield element
            element = element.parent


def parse(page: str) -> Element:
    """Parse an HTML page and return the root element.

    Decodes character references and collapses whitespace. Scripts, styles, comments and the title are dropped.
    """
    builder = _TreeBuilder()
    parts = _MARKUP.split(page)
    builder.text(parts[0])
    for slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
        if text:
            builder.text(text)
    return builder.finish()


def _classify_element(tag: str, attributes: str) -> tuple[str, set[str], set[str]]:
    """Return an element's label, its explicit boilerplate markers, and weaker hints from its class, id or role."""
    markers = {tag} & _BOILERPLATE_TAGS
    if not re.search("class|role|style|hidden|id", attributes := attributes.lower()):
        return tag, markers, set()
    values = dict(_ATTRIBUTE.findall(attributes))
    class_words = re.findall(
        "[a-z]+",
        _MODIFIER.sub("", f"{values.get('class', '')} {values.get('role', '')}"),
    )
    # The id of a heading or section is usually a slug of its title, so it says nothing about the element's purpose.
    id_words = [] if tag in HEADINGS else re.findall("[a-z]+", values.get("id", ""))
    hints = _BOILERPLATE_WORDS.intersection(
        class_words + (id_words if tag != "section" or len(id_words) == 1 else [])
    )
    if "hidden" in values or re.search(r"display\s*:\s*none", values.get("style", "")):
        markers.add("hidden")
    return " ".join([tag, *(class_words or id_words)[:2]]), markers, hints


class _TreeBuilder:
    def __init__(self):
        self._open = [Element("body", "body", None)]
        self._open_tags: Counter[str] = Counter()
        self._pending: list[str] = []
        self._in_link = False
        self._marked_landmarks: list[Element] = []

    def text(self, text: str) -> None:
        self._pending.append(
            html.unescape(_LONG_REFERENCE.sub(r"&#0\1", text)) if "&" in text else text
        )
        if self._in_link:
            self._open[-1].link_characters += len(self._pending[-1].strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._pending.append(" ")
        elif tag == "hr":
            self._end_block()
        elif tag == "a":
            self._in_link = True
            self._open[-1].links += 1
        elif tag in _BLOCK_TAGS:
            self._end_block()
            while self._open[-1].tag in _PROSE_TAGS or self._open[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close()
            self._push(tag, *_classify_element(tag, attributes))
        elif (
            attributes
            and tag not in _NO_CONTENT_TAGS
            and self._open[-1].tag not in _PROSE_TAGS
        ):
            label, markers, hints = _classify_element(tag, attributes)
            if (markers or hints) and not "".join(self._pending[-3:]).strip():
                self._end_block()
                self._push(tag, label, markers, hints)

    def end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif tag in _BLOCK_TAGS or tag == self._open[-1].tag:
            self._end_block()
            open_count = self._open_tags[tag]
            while open_count and self._open_tags[tag] == open_count:
                self._close()

    def finish(self) -> Element:
        self._end_block()
        root = self._open[0]
        while self._open:
            self._close()
        # A layout wrapper such as <div class="sidebar-left"> or a page-wide <form> is not boilerplate.
        for element in self._marked_landmarks:
            has_most_text = 2 * element.characters > root.characters
            if (
                "main" in element.landmarks
                or has_most_text
                or len(element.landmarks) > 1
            ):
                element.is_furniture = element.is_suspect = False
        return root

    def _push(self, tag: str, label: str, markers: set[str], hints: set[str]) -> None:
        element = Element(tag, label, self._open[-1])
        if markers | hints != {"header"} or not (
            self._open_tags["article"] or self._open_tags["main"]
        ):
            element.is_furniture, element.is_suspect = bool(markers), bool(hints)
        self._open.append(element)
        self._open_tags[tag] += 1

    def _end_block(self) -> None:
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                self._open[-1].children.append(text)
                self._open[-1].characters += len(text)
            self._pending.clear()
        self._in_link = False

    def _close(self) -> None:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if not (parent := element.parent) or not element.characters:
            return
        if (
            element.links >= 3
            and element.tag not in _PROSE_TAGS
            and not element.landmarks
        ):
            element.is_link_list = element.link_characters > 0.7 * element.characters
        if element.is_marked() and element.landmarks - {"article"}:
            self._marked_landmarks.append(element)
        parent.children.append(element)
        parent.elements.append(element)
        parent.characters += element.characters
        parent.landmarks |= element.landmarks
        if not element.is_marked():
            parent.link_characters += element.link_characters
            parent.links += element.links
