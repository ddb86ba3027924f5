"""Extract the text that follows a label in a stored HTML page.

Spark's XPath functions reject pages with unclosed tags, and a regular expression cannot tell a
sibling from a child. This step therefore runs in Python: it builds an element tree using the main
parsing rules of the HTML standard, then searches the tree for the labels.
"""

import html
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Element categories from the HTML standard.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = set("iframe noembed noframes script style textarea title xmp".split())
HIDDEN_TAGS = {"script", "style", "template"}
FOREIGN_TAGS = {"math", "svg"}
HEAD_TAGS = set("base link meta noscript script style template title".split())
FORMATTING_TAGS = set("a b big code em font i nobr s small strike strong tt u".split())
HEADING_TAGS = {f"h{level}" for level in range(1, 7)}
BLOCK_TAGS = HEADING_TAGS | set(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form header hgroup hr li main menu nav ol p pre section summary table ul".split()
)
TABLE_SECTION_TAGS = ("tbody", "thead", "tfoot")
TABLE_STRUCTURE_TAGS = {"table", *TABLE_SECTION_TAGS, "tr"}
# Required ancestors between a table and each of its parts; a missing one defaults to the first tag.
TABLE_PARENTS = {
    **dict.fromkeys(("caption", "colgroup", *TABLE_SECTION_TAGS), ()),
    "col": (("colgroup",),),
    "tr": (TABLE_SECTION_TAGS,),
    **dict.fromkeys(("td", "th"), (TABLE_SECTION_TAGS, ("tr",))),
}
# The open elements that each start tag implicitly closes.
IMPLIED_END_TAGS = {name: {name} for name in ("a", "button", "li", "option")}
IMPLIED_END_TAGS |= dict.fromkeys(("dd", "dt"), {"dd", "dt"})
# An end tag moves blocks out of its formatting element only if at most this many elements are open
# inside it, which keeps parsing time linear.
MAX_LIFT_DEPTH = 12

MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<slash>/?)(?P<name>[a-z][^\s/>]*)
        (?P<attributes>(?:[^>=]+|=\s*"[^"]*"?|=\s*'[^']*'?|=)*)(?P<whole>>)?
      | <(?:[!?]|/(?=.))[^>]*>?""",
    re.VERBOSE | re.DOTALL | re.ASCII | re.IGNORECASE,
)
WHITESPACE_PATTERN = re.compile(r"[\s\xa0]+", re.ASCII)


class Element(NamedTuple):
    """An HTML element: tag name, children (elements, text, None for comments), raw attributes."""

    name: str
    children: list
    attributes: str = ""


class TreeBuilder:
    """Builds an element tree from a stream of tags and text, inferring omitted end tags."""

    def __init__(self):
        head = Element("head", [])
        self.body = Element("body", [])
        self.root = Element("html", [head, self.body])
        self.open = [head]
        self.depths: dict[str, list[int]] = {}
        self.interrupted: list[str] = []

    def in_foreign(self) -> bool:
        """Return whether SVG or MathML is open, where ``/>`` self-closes and no text is raw."""
        return bool(self.depths.keys() & FOREIGN_TAGS)

    def start(self, name: str, attributes: str) -> None:
        """Handle a start tag."""
        if name not in HEAD_TAGS and name not in ("html", "head"):
            self._enter_body()
        if name in TABLE_PARENTS:
            self._start_table_part(name)
        elif name not in ("html", "head", "body"):
            if name in IMPLIED_END_TAGS:
                self._end(IMPLIED_END_TAGS[name], BLOCK_TAGS - {"address", "div", "p"})
            if name in BLOCK_TAGS:
                self._end({"p"}, {"table", "button"})
                if name in HEADING_TAGS and self.open[-1].name in HEADING_TAGS:
                    self._close_from(len(self.open) - 1)
            elif name not in HEAD_TAGS:
                self._resume_formatting()
            self._push(name, attributes)
            if attributes.endswith("/") and self.in_foreign():
                self._end({name}, BLOCK_TAGS)

    def end(self, name: str) -> None:
        """Handle an end tag. Unmatched end tags are ignored, except for ``p`` and ``br``."""
        if name in self.interrupted:
            self.interrupted.remove(name)
            return
        if name in FORMATTING_TAGS:
            self._lift_blocks(name)
        is_block_like = name in BLOCK_TAGS or name in TABLE_PARENTS or name == "button"
        scope_tags = (
            set() if name == "template" else {"table"} if is_block_like else BLOCK_TAGS
        )
        if not self._end(HEADING_TAGS if name in HEADING_TAGS else {name}, scope_tags):
            if name in ("p", "br"):
                self.add(Element(name, []), stray=True)

    def text(self, text: str) -> None:
        """Handle the text between two tags."""
        is_visible = bool(text.strip(" \t\n\f\r"))
        if is_visible:
            self._enter_body()
        self._resume_formatting()
        self.add(text, stray=is_visible)

    def add(self, node: Element | str | None, stray: bool = False) -> None:
        """Add a child node. ``stray`` content between table cells is inserted before the table."""
        siblings = self.open[-1].children
        index = len(siblings)
        if stray and self.open[-1].name in TABLE_STRUCTURE_TAGS:
            siblings = self.open[self._depth({"table"}) - 1].children
            index = len(siblings) - 1
        if isinstance(node, str) and index > 0 and isinstance(siblings[index - 1], str):
            siblings[index - 1] += node
        else:
            siblings.insert(index, node)

    def _enter_body(self) -> None:
        if self.open[0] is not self.body and "template" not in self.depths:
            self._close_from(1)
            self.open = [self.body]

    def _push(self, name: str, attributes: str = "") -> None:
        element = Element(name, [], attributes)
        self.add(element, stray=name not in TABLE_PARENTS and name not in HIDDEN_TAGS)
        if name not in VOID_TAGS:
            self._open(element)

    def _open(self, *elements: Element) -> None:
        for element in elements:
            self.depths.setdefault(element.name, []).append(len(self.open))
            self.open.append(element)

    def _lift_blocks(self, name: str) -> None:
        """Move open blocks out of ``name``: ``<b>1<p>2`` becomes ``<b>1</b><p><b>2``."""
        while len(self.open) - 1 - (depth := self._depth({name})) <= MAX_LIFT_DEPTH:
            if not self._depth({"table", "template"}) < depth < self._depth(BLOCK_TAGS):
                return
            index = next(
                i
                for i in range(depth, len(self.open))
                if self.open[i].name in BLOCK_TAGS
            )
            parent, block, *inner = self.open[index - 1 :]
            clone = self.open[depth]._replace(children=block.children)
            parent.children.pop()
            self._close_from(depth)
            self._push(block.name, block.attributes)
            self.add(clone)
            self._open(clone, *inner)

    def _close_from(self, depth: int) -> list[str]:
        names = [element.name for element in self.open[depth:]]
        del self.open[depth:]
        for name in names:
            self.depths[name].pop()
            if not self.depths[name]:
                del self.depths[name]
        return names

    def _depth(self, names: set[str]) -> int:
        """Return the stack depth of the innermost open element in ``names``, or 0 if none."""
        return max([0] + [self.depths[name][-1] for name in self.depths.keys() & names])

    def _end(self, names: set[str], scope_tags: set[str]) -> bool:
        """Close the innermost of ``names``, unless one of ``scope_tags`` is open inside it."""
        depth = self._depth(names)
        if not depth or depth < max(self._depth(scope_tags), self._depth({"template"})):
            return False
        closed_tag, *inner = self._close_from(depth)
        tags_to_reopen = [
            name for name in inner if name in FORMATTING_TAGS
        ] + self.interrupted
        in_table = closed_tag == "table" or closed_tag in TABLE_PARENTS
        self.interrupted = [] if in_table else list(dict.fromkeys(tags_to_reopen))
        return True

    def _resume_formatting(self) -> None:
        """Reopen formatting elements, such as ``<b>``, left open when an ancestor was closed."""
        while self.interrupted:
            self._push(self.interrupted.pop(0))

    def _start_table_part(self, name: str) -> None:
        depth = self._depth({"table"})
        if not depth:
            return
        for parents in TABLE_PARENTS[name]:
            depth += 1
            if depth == len(self.open) or self.open[depth].name not in parents:
                self._close_from(depth)
                self._push(parents[0])
        self._close_from(depth + 1)
        self.interrupted = []
        self._push(name)


def parse_html(page: str) -> Element:
    """Parse a page into an element tree, dropping a truncated tag or comment at the end."""
    builder, position = TreeBuilder(), 0
    while position < len(page):
        markup = MARKUP_PATTERN.search(page, position)
        if text := page[position : markup.start() if markup else None]:
            builder.text(_decode_entities(text))
        if not markup:
            break
        position = markup.end()
        name = markup["whole"] and markup["name"].lower()
        if not name:
            builder.add(None)
        elif markup["slash"]:
            builder.end(name)
        else:
            builder.start(name, markup["attributes"])
            if name in RAW_TEXT_TAGS and not builder.in_foreign():
                end = re.compile(rf"</{name}[\s/>]|\Z", re.IGNORECASE).search(
                    page, position
                )
                text = page[position : end.start()]
                position = end.start()
                builder.add(
                    _decode_entities(text) if name in ("title", "textarea") else text
                )
    return builder.root


def _decode_entities(text: str) -> str:
    try:
        return html.unescape(text)
    except (
        ValueError
    ):  # Raised for a numeric character reference with thousands of digits.
        return text


def _iter_labelled_elements(root: Element) -> Iterator[tuple[str, Element]]:
    """Yield (previous sibling's first direct text node, element) pairs in document order.

    Iterative, like ``_get_visible_text``, because unclosed tags nest too deeply for recursion.
    """
    stack = [("", root)]
    while stack:
        label_text, element = stack.pop()
        if label_text:
            yield label_text, element
        children, sibling_text = [], ""
        for child in element.children if element.name != "template" else ():
            if isinstance(child, Element):
                children.append((sibling_text, child))
                sibling_text = next(
                    (node for node in child.children if isinstance(node, str)), ""
                )
        stack.extend(reversed(children))


def _get_visible_text(element: Element) -> str:
    """Return an element's visible text with whitespace normalised."""
    fragments, stack = [], [element]
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            fragments.append(node)
        elif node and node.name not in HIDDEN_TAGS:
            stack.extend(reversed(node.children))
    return WHITESPACE_PATTERN.sub(" ", "".join(fragments)).strip(" ")


def extract_labelled_texts(page: str, labels: Sequence[str]) -> list[str | None]:
    """Return, for each label, the text of the first element whose previous sibling matches it.

    A sibling matches if its first direct text node contains the label. Unmatched labels give None.
    """
    text_by_label = {}
    for label_text, element in _iter_labelled_elements(parse_html(page)):
        for label in labels:
            if label in label_text and label not in text_by_label:
                text_by_label[label] = _get_visible_text(element)
        if len(text_by_label) == len(labels):
            break
    return [text_by_label.get(label) for label in labels]


def labelled_texts(page: Column | str, labels: Sequence[str]) -> Column:
    """Apply ``extract_labelled_texts`` as a UDF, giving an array of one text or null per label."""

    @arrow_udf("array<string>")
    def extract_batch(pages: pa.Array) -> pa.Array:
        encoded = pages.fill_null("").dictionary_encode()
        texts = [
            extract_labelled_texts(entry.as_py(), labels)
            for entry in encoded.dictionary
        ]
        return pa.array(texts, pa.list_(pa.string())).take(encoded.indices)

    return extract_batch(page)
