"""Parse real-world HTML into a tree of visible block elements.

Omitted tags are inferred as in the HTML standard, unmatched end tags are ignored, and hidden content is
excluded. Inline elements are flattened to text. Inline styles are applied; style sheets are not.
"""

import html
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

# Tag names grouped by their behaviour in the HTML standard.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = set("iframe noembed noframes script style textarea title xmp".split())
METADATA_TAGS = set("base link meta noscript script style template title".split())
HIDDEN_TAGS = (
    set(
        "audio canvas datalist desc head iframe metadata noembed noframes rp video".split()
    )
    | METADATA_TAGS
)
PREFORMATTED_TAGS = set("listing pre textarea xmp".split())
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = set("dir menu ol ul".split())
CELL_TAGS = {"td", "th"}
ROW_GROUP_TAGS = {"tbody", "tfoot", "thead"}
TABLE_PART_TAGS = {"caption", "tr"} | CELL_TAGS | ROW_GROUP_TAGS
PARAGRAPH_CLOSING_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | set(
        "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form "
        "header hgroup hr li listing main nav p pre search section summary table xmp".split()
    )
)
BLOCK_TAGS = (
    PARAGRAPH_CLOSING_TAGS
    | CELL_TAGS
    | {"br", "caption", "legend", "optgroup", "option", "tr"}
)
SCOPE_TAGS = {"button", "caption", "object", "table", "template"} | CELL_TAGS

# Maps a start tag to (open elements it implicitly closes, scope boundaries that stop the search).
IMPLIED_END_TAGS = {
    "li": ({"li"}, SCOPE_TAGS | LIST_TAGS),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, SCOPE_TAGS | {"dl"})),
    **dict.fromkeys(("optgroup", "option"), ({"option"}, {"select"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, {"ruby"})),
    **dict.fromkeys(CELL_TAGS, (CELL_TAGS | {"caption"}, {"table"})),
    "tr": ({"caption", "tr"}, {"table"}),
    **dict.fromkeys(ROW_GROUP_TAGS, (ROW_GROUP_TAGS | {"caption", "tr"}, {"table"})),
}

# Blocks nested beyond this depth keep their text and line breaks but lose their indentation.
MAX_DEPTH = 100
# NUL is stripped from the input, so it is a safe sentinel for a space that must not be collapsed.
PRESERVED_SPACE = "\0"

# Every alternative also matches at end of input, so unclosed markup is never scanned twice.
MARKUP_PATTERN = re.compile(
    r"""<!(?=--).*?(?:--!?>|\Z)
      | <(/?)([A-Za-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"?|=\s*'[^']*'?|=)*)>?
      | <[!?/][^>]*>?""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?"""
)
CSS_DECLARATION_PATTERN = re.compile(
    r"(?:^|;)\s*(display|visibility|white-space)\s*:\s*([a-z-]+)"
)
OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{20,};?")


class Block(NamedTuple):
    """A block-level element whose children are strings and nested blocks."""

    tag: str
    attributes: dict[str, str]
    children: list


class _OpenElement(NamedTuple):
    """An open element, with the list its content is appended to and the state that content inherits."""

    tag: str
    children: list
    depth: int = 0
    displayed: bool = True
    visible: bool = True
    keeps_spaces: bool = False
    folded: bool = False


def build_tree(page: str) -> Block:
    """Parse a page's visible content into a block tree in linear time."""
    builder = _TreeBuilder()
    for text, is_end_tag, tag, raw_attributes in _tokenize(
        page.replace("\0", "").replace("\r\n", "\n").replace("\r", "\n")
    ):
        if text:
            builder.add_text(text)
        if is_end_tag:
            builder.end(tag)
        elif tag:
            builder.start(tag, raw_attributes)
    return Block("body", {}, builder.stack[0].children)


def _tokenize(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield ``(preceding_text, is_end_tag, tag, raw_attributes)``. Comments and declarations have an empty tag."""
    position = 0
    while match := MARKUP_PATTERN.search(page, position):
        slash, name, raw_attributes = match.groups("")
        tag = name.lower()
        is_self_closing = (
            raw_attributes.endswith("/") and raw_attributes[-2:-1] in " \"'"
        )
        yield page[position : match.start()], bool(slash), tag, raw_attributes
        position = match.end()
        if is_self_closing and not slash and tag not in VOID_TAGS:
            yield "", True, tag, ""
        elif tag in RAW_TEXT_TAGS and not slash:
            end = (
                re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
                .search(page, position)
                .start()
            )
            yield page[position:end], False, "", ""
            position = end
    yield page[position:], False, "", ""


class _TreeBuilder:
    def __init__(self) -> None:
        self.stack = [_OpenElement("body", [])]
        self.places = defaultdict(list)

    def add_text(self, text: str) -> None:
        if self.stack[-1].tag == "head" and text.strip():
            self._close({"head"})
        parent = self.stack[-1]
        if not parent.displayed or not parent.visible or parent.folded:
            return
        text = html.unescape(OVERLONG_CHAR_REF_PATTERN.sub("�", text)).replace(
            "\xa0", PRESERVED_SPACE
        )
        if not parent.keeps_spaces:
            parent.children.append(
                text.replace("\n", " ").replace("\t", " ").replace("\f", " ")
            )
            return
        if parent.tag in PREFORMATTED_TAGS and not parent.children:
            text = text.removeprefix("\n")
        for line_index, line in enumerate(
            text.replace(" ", PRESERVED_SPACE).split("\n")
        ):
            parent.children.extend(
                [Block("br", {}, []), line] if line_index else [line]
            )

    def start(self, tag: str, raw_attributes: str = "") -> None:
        if tag == "body" or self.stack[-1].tag == "head" and tag not in METADATA_TAGS:
            self._close({"head"})
        if (
            tag in ("html", "body")
            or tag in TABLE_PART_TAGS
            and not self.places["table"]
        ):
            return
        if tag in IMPLIED_END_TAGS:
            while self._close(*IMPLIED_END_TAGS[tag]):
                pass
        if tag in PARAGRAPH_CLOSING_TAGS:
            self._close({"p"}, SCOPE_TAGS)
        if tag in HEADING_TAGS and self.stack[-1].tag in HEADING_TAGS:
            self._close(HEADING_TAGS)
        if tag in CELL_TAGS and self._innermost({"tr"}) < self._innermost({"table"}):
            self.start("tr")

        attributes = {
            name.lower(): "".join(value)
            for name, *value in reversed(ATTRIBUTE_PATTERN.findall(raw_attributes))
        }
        element = self._open(tag, attributes)
        if tag not in VOID_TAGS:
            self.places[tag].append(len(self.stack))
            self.stack.append(element)

    def end(self, tag: str) -> None:
        if tag == self.stack[-1].tag:
            self._close({tag})
        elif tag == "br":
            self.start(tag)
        elif tag == "table" or tag in TABLE_PART_TAGS:
            self._close({tag}, {"table"})
        elif tag in BLOCK_TAGS:
            if not self._close(
                HEADING_TAGS if tag in HEADING_TAGS else {tag},
                SCOPE_TAGS | LIST_TAGS if tag == "li" else SCOPE_TAGS,
            ):
                self.stack[-1].children.extend(
                    [Block(tag, {}, [])]
                    if tag == "p" and self.stack[-1].displayed
                    else []
                )
        else:
            self._close(
                {tag},
                (
                    ()
                    if tag in HIDDEN_TAGS
                    else (
                        SCOPE_TAGS
                        if tag in SCOPE_TAGS
                        else SCOPE_TAGS | PARAGRAPH_CLOSING_TAGS
                    )
                ),
            )

    def _open(self, tag: str, attributes: dict[str, str]) -> _OpenElement:
        """Resolve an element's inherited state and append it to its parent if it is a displayed block."""
        parent = self.stack[-1]
        style = dict(
            CSS_DECLARATION_PATTERN.findall(attributes.get("style", "").lower())
        )
        is_collapsed = tag in ("details", "dialog") and "open" not in attributes
        is_hidden = (
            tag in HIDDEN_TAGS
            or "hidden" in attributes
            or tag == "dialog"
            and is_collapsed
        )
        display = (
            "none"
            if is_hidden
            else style.get("display", "block" if tag in BLOCK_TAGS else "inline")
        )
        is_displayed = (
            parent.displayed
            and display != "none"
            and (not parent.folded or tag == "summary")
        )
        is_visible = {"visible": True, "hidden": False, "collapse": False}.get(
            style.get("visibility"), parent.visible
        )
        white_space = style.get(
            "white-space",
            "pre" if parent.keeps_spaces or tag in PREFORMATTED_TAGS else "normal",
        )

        children, depth = parent.children, parent.depth
        if (
            is_displayed
            and tag not in ROW_GROUP_TAGS
            and (tag == "table" or not display.startswith(("inline", "contents")))
        ):
            children.append(block := Block(tag, attributes, []))
            if depth < MAX_DEPTH:
                children, depth = block.children, depth + 1
        return _OpenElement(
            tag,
            children,
            depth,
            is_displayed,
            is_visible,
            white_space.startswith("pre"),
            is_collapsed,
        )

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            (self.places[tag][-1] for tag in tags if self.places[tag]), default=0
        )

    def _close(self, tags: Iterable[str], boundary_tags: Iterable[str] = ()) -> bool:
        """Close the innermost of ``tags`` and its open descendants, unless a descendant is in ``boundary_tags``."""
        stack_index = self._innermost(tags)
        if not stack_index or stack_index < self._innermost(boundary_tags):
            return False
        while len(self.stack) > stack_index:
            self.places[self.stack.pop().tag].pop()
        return True
