"""Wrappers: union-free regular expressions over page tokens (Crescenzi, Mecca and Merialdo, 2001).

A page is a wrapper that matches only itself. Aligning two wrappers produces one that matches both:
text mismatches become slots, runs of different lengths become repeated groups, and any other node
missing from one side becomes optional. There is no alternation. All traversals are iterative, so
pages may nest to any depth.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from functools import reduce
from itertools import groupby
from operator import attrgetter
from typing import TypeVar

TEXT, ANYTHING = "#text", "#any"
VARIES = 0
# Baseline budget for rare nodes in every wrapper, regardless of page size.
SPARE_PARTS = 200
_STORED = (
    "label",
    "is_optional",
    "is_repeated",
    "seen",
    "chars",
    "linked",
    "text",
    "page",
)

Item = TypeVar("Item")


@dataclass(eq=False)
class WrapperNode:
    """An element, group of consecutive elements or text node, with its occurrence statistics.

    ``text`` and ``page`` are digests of the node's text and source page, or ``VARIES`` if not unique.
    ``is_present`` and ``blocks`` describe the page being extracted, and are not serialized.
    ``unaligned`` holds the child lists that have yet to be aligned into ``parts``.
    """

    label: str
    is_optional: bool = False
    is_repeated: bool = False
    seen: int = 1
    chars: int = 0
    linked: int = 0
    text: int = VARIES
    page: int = VARIES
    parts: list[WrapperNode] = field(default_factory=list)
    is_present: bool = False
    blocks: list[int] = field(default_factory=list)
    unaligned: tuple[list[WrapperNode], ...] = ()

    @property
    def tag(self) -> str:
        return self.label.partition(" ")[0].partition("/")[0]

    @property
    def is_group(self) -> bool:
        return self.label.startswith("(")

    def walk(self) -> Iterator[WrapperNode]:
        """Yield this node and its descendants in pre-order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack.extend(reversed(node.parts))

    def pattern(self) -> str:
        """Render the wrapper as a human-readable expression."""
        fragments, stack = [], [self]
        while stack:
            if isinstance(node := stack.pop(), str):
                fragments.append(node)
                continue
            start, end = ("", "") if node.is_group else (f"<{node.label}>", "</>")
            if node.label in (TEXT, ANYTHING):
                leaf_symbols = {
                    ANYTHING: ANYTHING,
                    TEXT: "#slot" if node.text == VARIES else "#fixed",
                }
                start, end = leaf_symbols[node.label], ""
            if quantifier := [["", "+"], ["?", "*"]][node.is_optional][
                node.is_repeated
            ]:
                start, end = f"({start}", f"{end}){quantifier}"
            stack += [end, *reversed(node.parts), start]
        return "".join(fragments)


def generalise(first: WrapperNode, second: WrapperNode) -> WrapperNode:
    """Merge two wrappers with the same root label into one matching both. Neither is modified."""
    stack = [wrapper := _merge_nodes(first, second)]
    while stack:
        if (node := stack.pop()).unaligned:
            node.parts, node.unaligned = _tree_reduce(_align, list(node.unaligned)), ()
            stack += node.parts
    return wrapper


def prune_rare_nodes(wrapper: WrapperNode) -> WrapperNode:
    """Replace the rarest nodes with wildcards once the wrapper is many times the size of a page.

    Page-specific nodes would otherwise accumulate without bound. The result still matches every
    page, and nodes found in a quarter of the pages are never pruned, regardless of template size.
    """
    nodes = list(wrapper.walk())
    frequencies = [min(node.seen, wrapper.seen) for node in nodes]
    node_budget = SPARE_PARTS + 4 * sum(frequencies) // wrapper.seen
    if len(nodes) > 2 * node_budget:
        threshold = sorted(frequencies, reverse=True)[node_budget]
        for node in nodes:
            runs, node.parts = (
                groupby(node.parts, lambda child: child.seen <= threshold),
                [],
            )
            for is_rare, run in runs:
                node.parts += (
                    [WrapperNode(ANYTHING, True, True, seen=0)] if is_rare else run
                )
    return wrapper


def to_json(wrapper: WrapperNode) -> str:
    """Serialize a wrapper as a pre-order list of nodes, each with its child count."""
    rows = [[*attrgetter(*_STORED)(node), len(node.parts)] for node in wrapper.walk()]
    return json.dumps(rows, separators=(",", ":"))


def from_json(stored: str) -> WrapperNode:
    """Deserialize a wrapper from the output of :func:`to_json`."""
    stack = []
    for *fields, child_count in reversed(json.loads(stored)):
        stack.append(WrapperNode(*fields, [stack.pop() for _ in range(child_count)]))
    return stack[0]


def _merge_nodes(first: WrapperNode, second: WrapperNode) -> WrapperNode:
    """Merge two nodes, deferring the alignment of their children."""
    child_lists = (first.unaligned or (first.parts,)) + (
        second.unaligned or (second.parts,)
    )
    return WrapperNode(
        first.label,
        first.is_optional or second.is_optional,
        first.is_repeated or second.is_repeated,
        first.seen + second.seen,
        first.chars + second.chars,
        first.linked + second.linked,
        first.text if first.text == second.text else VARIES,
        first.page if first.page == second.page else VARIES,
        [],
        first.is_present or second.is_present,
        first.blocks + second.blocks,
        () if first.label == TEXT else child_lists,
    )


def _labels(parts: list[WrapperNode]) -> tuple[str, ...]:
    return tuple([node.label for node in parts])


def _align(first: list[WrapperNode], second: list[WrapperNode]) -> list[WrapperNode]:
    for fold in (_fold_runs, _fold_groups):
        if _labels(first) == _labels(second):
            return [*map(_merge_nodes, first, second)]
        first, second = fold(first, second)
    aligned = []
    matcher = SequenceMatcher(None, _labels(first), _labels(second), autojunk=False)
    for opcode, i1, i2, j1, j2 in matcher.get_opcodes():
        if opcode == "equal":
            aligned += map(_merge_nodes, first[i1:i2], second[j1:j2])
        else:
            aligned += (
                _with_flag(node, "is_optional") for node in first[i1:i2] + second[j1:j2]
            )
    return aligned


def _fold_runs(
    first: list[WrapperNode], second: list[WrapperNode]
) -> list[list[WrapperNode]]:
    """Collapse runs of a label into repeated nodes where its count differs between the sides."""
    counts = Counter(_labels(first)), Counter(_labels(second))
    repeated_labels = {node.label for node in first + second if node.is_repeated}
    folded = [[], []]
    for result, nodes in zip(folded, (first, second)):
        for label, (*run,) in groupby(nodes, lambda node: node.label):
            should_fold = len(run) > 1 and (
                label in repeated_labels or counts[0][label] != counts[1][label]
            )
            result += [_merge_as_repeated(run)] if should_fold else run
    return folded


def _fold_groups(
    first: list[WrapperNode], second: list[WrapperNode]
) -> list[list[WrapperNode]]:
    """Collapse label sequences that repeat consecutively on either side into repeated groups."""
    groups = (
        (*node.unaligned, node.parts)[0] for node in first + second if node.is_group
    )
    known_groups = defaultdict(list)
    for pattern in (
        *map(_labels, groups),
        *_find_tandem_repeats(_labels(first)),
        *_find_tandem_repeats(_labels(second)),
    ):
        if pattern not in known_groups[pattern[0]]:
            known_groups[pattern[0]].append(pattern)
    return [
        _fold_known_groups(nodes, known_groups) if known_groups else nodes
        for nodes in (first, second)
    ]


def _find_tandem_repeats(labels: tuple[str, ...]) -> Iterator[tuple[str, ...]]:
    """Yield consecutively repeated sequences, of any length, that contain their first label once."""
    last_index, consumed = {}, 0
    for index, label in enumerate(labels):
        start, last_index[label] = last_index.get(label, -1), index
        end = 2 * index - start
        if (
            consumed <= start < index - 1
            and labels[end - 1 : end] == labels[index - 1 : index]
        ):
            if (pattern := labels[start:index]) == labels[index:end]:
                yield pattern
                consumed = end
                while labels[consumed : consumed + len(pattern)] == pattern:
                    consumed += len(pattern)


def _fold_known_groups(
    parts: list[WrapperNode], known_groups: dict[str, list[tuple[str, ...]]]
) -> list[WrapperNode]:
    labels, folded, pos = _labels(parts), [], 0
    while pos < len(parts):
        matches = (
            group
            for group in known_groups.get(labels[pos], ())
            if labels[pos : pos + len(group)] == group
        )
        pattern, run = next(matches, None), []
        while pattern and labels[pos : pos + len(pattern)] == pattern:
            children = parts[pos : (pos := pos + len(pattern))]
            run.append(
                WrapperNode(
                    f"({'|'.join(pattern)})",
                    seen=children[0].seen,
                    unaligned=(children,),
                )
            )
            run[-1].is_present = any(child.is_present for child in children)
        folded.append(_merge_as_repeated(run) if run else parts[pos])
        pos += not run
    return folded


def _merge_as_repeated(run: list[WrapperNode]) -> WrapperNode:
    return _with_flag(_tree_reduce(_merge_nodes, run), "is_repeated")


def _tree_reduce(combine: Callable[[Item, Item], Item], items: list[Item]) -> Item:
    """Reduce items pairwise to avoid the repeated copying of a linear ``reduce`` on long lists."""
    while len(items) > 2:
        items = [reduce(combine, items[i : i + 2]) for i in range(0, len(items), 2)]
    return reduce(combine, items)


def _with_flag(node: WrapperNode, flag: str) -> WrapperNode:
    return node if getattr(node, flag) else WrapperNode(**vars(node) | {flag: True})
