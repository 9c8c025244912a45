"""Parse HTML pages into outlines and align them using simple tree matching (Yang, 1991)."""

import re
from collections import Counter
from collections.abc import Callable, Generator
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# Tags grouped by their role in a page. All other elements are treated as inline.
_CONTAINER_TAGS = set(
    "article center details div fieldset form header hgroup main section table td th tr".split()
)
_TEXT_BLOCK_TAGS = set(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre summary ul".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer menu nav".split())
_WIDGET_TAGS = set("audio button canvas label object select svg template video".split())
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | _TEXT_BLOCK_TAGS | _BOILERPLATE_TAGS

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ["li"],
    "dd": ["dd", "dt"],
    "dt": ["dd", "dt"],
    "td": ["td", "th"],
    "th": ["td", "th"],
}
_IMPLIED_END_TAGS["tr"] = ["td", "th", "tr"]

# Words in a class, id or role that suggest boilerplate rather than main content.
_BOILERPLATE_WORDS = set("""
    ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup
    promo related replies share sharing sidebar social sponsor sponsored subscribe toolbar widget
    """.split())

# Match scores for nodes with identical labels and for nodes that only share a tag.
_SAME_LABEL, _SAME_TAG = 4, 1

_TOKEN = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:-->|\Z))
        |(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
        |[!?][^>]*>?
        |(/?)([a-z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*')?)*+)>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+\d*|[A-Z]+\d*|\d+[a-z\d]*")


@dataclass
class Outline:
    """A tree of a page's block elements. Parents precede their children, and node 0 is the root.

    A label is a tag plus the words of its class. Text blocks with the same label and parent, such as the
    paragraphs of an article, share a node, so pages built from the same template have similar outlines.
    """

    parents: list[int] = field(default_factory=lambda: [-1])
    labels: list[str] = field(default_factory=lambda: ["body"])

    @classmethod
    def from_text(cls, text: str) -> "Outline":
        tokens = text.split(" ")
        return cls(list(map(int, tokens[::2])), tokens[1::2])

    def to_text(self) -> str:
        return " ".join(
            f"{parent} {label}" for parent, label in zip(self.parents, self.labels)
        )

    def tag(self, node: int) -> str:
        return self.labels[node].partition(".")[0]

    def is_passage(self, node: int) -> bool:
        return self.tag(node) in _TEXT_BLOCK_TAGS

    def children(self) -> list[list[int]]:
        children: list[list[int]] = [[] for _ in self.parents]
        for node, parent in enumerate(self.parents[1:], 1):
            children[parent].append(node)
        return children

    def totals(self, node_values: dict[int, int]) -> list[int]:
        """Return the sum of ``node_values`` over each node's subtree."""
        totals = [node_values.get(node, 0) for node in range(len(self.parents))]
        for node in range(len(totals) - 1, 0, -1):
            totals[self.parents[node]] += totals[node]
        return totals

    def below(self, roots: set[int]) -> set[int]:
        """Return ``roots`` and all their descendants."""
        subtree_nodes = set(roots)
        for node, parent in enumerate(self.parents):
            if parent in subtree_nodes:
                subtree_nodes.add(node)
        return subtree_nodes

    def shapes(self, shape_ids: dict[tuple, int]) -> list[int]:
        """Return an id per node that only identical subtrees share. Reuse ``shape_ids`` to compare across outlines."""
        children = self.children()
        shapes = [0] * len(self.parents)
        for node in reversed(range(len(shapes))):
            shapes[node] = shape_ids.setdefault(
                (self.labels[node], *(shapes[child] for child in children[node])),
                len(shape_ids),
            )
        return shapes


class Block(NamedTuple):
    """A run of text between two block boundaries."""

    node: int
    text: str
    link_chars: int


def parse(html: str) -> tuple[Outline, list[Block]]:
    """Parse a page into its outline and ordered text blocks, dropping blocks marked up as boilerplate or hidden."""
    builder = _OutlineBuilder()
    parts = _TOKEN.split(html)
    for text, closing, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text:
            builder.text(text)
        if closing:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    builder.text(parts[-1])
    return builder.finish()


def align(page: Outline, template: Outline) -> dict[int, int]:
    """Map page nodes to template nodes using the best matching that preserves ancestry and sibling order.

    Nodes match if their tags are equal, and score higher if their full labels are. Identical subtrees
    are matched node by node without a search. There is no limit on outline size or depth.
    """
    page_children = page.children()
    template_children = template.children()
    shape_ids = {}
    page_shapes = page.shapes(shape_ids)
    template_shapes = template.shapes(shape_ids)
    template_tags = list(map(template.tag, range(len(template_shapes))))
    max_scores = page.totals(dict.fromkeys(range(len(page_shapes)), _SAME_LABEL))

    def match_subtrees(
        node: int, template_node: int
    ) -> Generator[tuple[int, int], tuple, tuple]:
        """Return the score and a linked list of (previous link, child, candidate, subtree links).

        Yields node pairs to `_trampoline` instead of recursing.
        """
        children = page_children[node]
        candidates = template_children[template_node]
        prefix = (0, None)
        prefix_len = 0
        for child, candidate in zip(children, candidates):
            if page_shapes[child] != template_shapes[candidate]:
                break
            prefix = (
                prefix[0] + max_scores[child],
                (prefix[1], child, candidate, None),
            )
            prefix_len = prefix_len + 1
        row = [prefix] * (len(candidates) - prefix_len + 1)
        for child in children[prefix_len:]:
            prev_row = row
            row = [prefix]
            tag = page.tag(child)
            for column, candidate in enumerate(candidates[prefix_len:]):
                best = (
                    row[-1]
                    if row[-1][0] >= prev_row[column + 1][0]
                    else prev_row[column + 1]
                )
                if (
                    tag == template_tags[candidate]
                    and prev_row[column][0] + max_scores[child] > best[0]
                ):
                    is_equal = page_shapes[child] == template_shapes[candidate]
                    score, subtree_links = (
                        (max_scores[child], None)
                        if is_equal
                        else (yield child, candidate)
                    )
                    if prev_row[column][0] + score > best[0]:
                        best = (
                            prev_row[column][0] + score,
                            (prev_row[column][1], child, candidate, subtree_links),
                        )
                row.append(best)
        return (
            row[-1][0]
            + (
                _SAME_LABEL
                if page.labels[node] == template.labels[template_node]
                else _SAME_TAG
            ),
            row[-1][1],
        )

    mapping = {}
    stack = [(None, 0, 0, _trampoline(match_subtrees, 0, 0)[1])]
    while stack:
        if link := stack.pop():
            prev_link, node, template_node, subtree_links = link
            mapping[node] = template_node
            stack.append(prev_link)
            if page_shapes[node] == template_shapes[template_node]:
                stack += [
                    (None, *pair, None)
                    for pair in zip(
                        page_children[node], template_children[template_node]
                    )
                ]
            else:
                stack.append(subtree_links)
    return mapping


def _trampoline(func: Callable[..., Generator], *args: int) -> tuple:
    """Run a recursive generator on an explicit stack. It yields each call's arguments and is sent the result."""
    stack, result = [func(*args)], None
    while stack:
        try:
            stack.append(func(*stack[-1].send(result)))
            result = None
        except StopIteration as stop:
            stack.pop()
            result = stop.value
    return result


class _OutlineBuilder:
    """Builds an outline incrementally from a stream of tags, tolerating missing and unmatched end tags."""

    def __init__(self):
        self._outline, self._blocks = Outline(), []
        self._open = [("body", 0)]
        self._open_tags = Counter()
        self._shared: dict[tuple[int, str], int] = {}
        self._furniture, self._suspects = set(), set()
        self._parts = []
        self._link_chars = 0
        self._link_depth = 0
        self._muted_by = None
        self._muted_nesting = 0
        self._muted_depth = 0

    def text(self, text: str) -> None:
        if not self._muted_by:
            self._parts.append(_safe_unescape(text))
            if self._link_depth:
                self._link_chars += len(self._parts[-1].strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._start_block(tag, *_parse_attributes(attributes))
        elif tag in ("br", "hr"):
            self._flush()
        elif (
            tag in _VOID_TAGS
            or tag in ("html", "body")
            or (attributes.endswith("/") and tag != "a")
        ):
            return
        elif self._muted_by:
            self._muted_nesting += tag == self._muted_by
        elif tag in _WIDGET_TAGS or any(_parse_attributes(attributes)[1:]):
            self._muted_by, self._muted_nesting, self._muted_depth = (
                tag,
                1,
                len(self._open),
            )
        elif tag == "a" and "href" in attributes.lower():
            self._link_depth = len(self._open)

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._flush()
            while self._open_tags[tag] and self._close() != tag:
                pass
        elif tag == self._muted_by:
            self._muted_nesting -= 1
            self._muted_by = tag if self._muted_nesting else None
        elif tag == "a":
            self._link_depth = 0

    def finish(self) -> tuple[Outline, list[Block]]:
        """Return the outline and its non-boilerplate blocks.

        Suspected boilerplate is kept if it is a page wrapper: a non-header element that contains
        an ``h1`` or ``main`` and most of the page's text.
        """
        self._flush()
        outline, node_chars = self._outline, Counter()
        for block in self._blocks:
            node_chars[block.node] += len(block.text)
        subtree_chars = outline.totals(node_chars)
        main_counts = outline.totals(
            {
                node: 1
                for node in range(len(subtree_chars))
                if outline.tag(node) in ("h1", "main")
            }
        )
        wrappers = {
            n
            for n in self._suspects
            if main_counts[n]
            and 2 * subtree_chars[n] > subtree_chars[0]
            and outline.tag(n) != "header"
        }
        dropped_nodes = outline.below(self._furniture | self._suspects - wrappers)
        return outline, [
            block for block in self._blocks if block.node not in dropped_nodes
        ]

    def _start_block(
        self, tag: str, label_suffix: str, is_hidden: bool, has_boilerplate_name: bool
    ) -> None:
        self._flush()
        while tag in _IMPLIED_END_TAGS["tr"] and self._open[-1][0] in _TEXT_BLOCK_TAGS:
            self._close()
        for implied_tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
            if self._open[-1][0] == implied_tag:
                self._close()
        parent = self._open[-1][1]
        label = tag + label_suffix
        node = len(self._outline.parents)
        if is_hidden or tag in _BOILERPLATE_TAGS:
            self._furniture.add(node)
        elif (
            has_boilerplate_name
            or tag == "form"
            or (tag == "header" and not self._open_tags["article"])
        ):
            self._suspects.add(node)
        elif self._outline.is_passage(parent):
            node = parent
        elif tag in _TEXT_BLOCK_TAGS:
            node = self._shared.setdefault((parent, label), node)
        if node == len(self._outline.parents):
            self._outline.parents.append(parent)
            self._outline.labels.append(label)
        self._open.append((tag, node))
        self._open_tags[tag] += 1

    def _close(self) -> str:
        tag, _ = self._open.pop()
        self._open_tags[tag] -= 1
        if len(self._open) < self._link_depth:
            self._link_depth = 0
        if len(self._open) < self._muted_depth:
            self._muted_by = None
        return tag

    def _flush(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            self._blocks.append(
                Block(self._open[-1][1], text, min(self._link_chars, len(text)))
            )
        self._parts, self._link_chars = [], 0


def _safe_unescape(text: str) -> str:
    """Unescape HTML entities, first replacing oversized numeric references that would make `unescape` fail."""
    return unescape(re.sub(r"&#\d{100,};?", "�", text) if "&#" in text else text)


def _parse_attributes(attributes: str) -> tuple[str, bool, bool]:
    """Return an element's label suffix, whether it is hidden, and whether its names suggest boilerplate."""
    if not attributes:
        return "", False, False
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDING_STYLE.search(values.get("style", ""))
    )
    names = " ".join(values[name] for name in ("class", "id", "role") if name in values)
    words = [word.lower() for word in _NAME_WORD.findall(names) if word.isalpha()]
    return (
        "".join(f".{word}" for word in words),
        bool(hidden),
        not _BOILERPLATE_WORDS.isdisjoint(words),
    )
