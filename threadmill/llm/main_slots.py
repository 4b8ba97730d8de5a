"""Identify the text slots of a wrapper that contain the main content.

The wrapper provides information that a single page cannot: which texts are static parts of the
site's template, which slots contain links, and where the variable prose usually appears. The
container with the most variable prose is the host's *main slot*. Names such as ``sidebar`` lower a
container's score, but ancestors of the main slot are never boilerplate, regardless of their names.
The article extends from its headline to its last prose container.
"""

from __future__ import annotations

from collections.abc import Iterator

from threadmill.llm import page_names
from threadmill.llm.wrappers import TEXT, VARIES, WrapperNode

_CONTAINER_TAGS = {"html", "main", "article", "section", "div", "td", "form", "center"}
_SUBHEADING_TAGS = {"h2", "h3", "h4", "h5", "h6", "th", "dt", "caption"}
_PROSE_TAGS = {
    *_SUBHEADING_TAGS,
    *"article blockquote dl figure h1 li main p pre table".split(),
}
# Headline ranks, and the score multiplier for a container that starts with each rank.
_RANKS, _UNTITLED = {"h1": 1, "h2": 2}, 3
_TITLE_BONUS = {1: 3, 2: 2, _UNTITLED: 1}
_MIN_TEMPLATE_OCCURRENCES = 3
_MENU_LINK_DENSITY = 0.8
_SUSPECT_WEIGHT = 0.3
_CONTINUATION_RATIO = 0.25


def find_main_blocks(wrapper: WrapperNode, texts: list[str]) -> list[int]:
    """Return the article's indices in ``texts``, given a wrapper generalised with that page."""
    nodes = _flatten_wrapper(wrapper)
    for node in reversed(nodes):
        node.measure(wrapper.seen)
        node.judge()
    _clear_main_slot_penalties(nodes)
    # Break ties by choosing the first container, then the innermost one within it.
    containers = [node for node in _iter_content_nodes(nodes[0]) if node.is_box]
    main_node = max(
        containers,
        key=lambda node: (node.declared(), node.score(), -node.end, node.start),
    )
    return _filter_content_blocks(_select_article_nodes(main_node), main_node, texts)


class _Node:
    """A wrapper element or text node, with statistics aggregated over all observed pages."""

    def __init__(
        self, part: WrapperNode, parent: _Node | None, in_repeat: bool, start: int
    ) -> None:
        self.part = part
        self.parent = parent
        self.children = []
        self.start = self.end = start
        self.tag = part.tag
        self.names = part.label.partition(" ")[2]
        self.is_repeated = part.is_repeated or in_repeat
        self.in_article = bool(parent) and (
            parent.in_article or parent.tag == "article"
        )
        self.in_main = self.tag == "main" or bool(parent) and parent.in_main
        # Ranks of the node's leading headline, child headline and immediately preceding headline.
        self.opening = self.title = self.title_before = _UNTITLED
        self.is_box = self.is_headline = False
        self.credit = 1.0

    def measure(self, page_count: int) -> None:
        """Aggregate text statistics over the non-boilerplate children.

        ``prose`` counts variable, unlinked text. ``weight`` is the same, but nested containers are
        weighted by half.
        """
        if self.tag == TEXT:
            part = self.part
            is_frequent = part.seen >= max(_MIN_TEMPLATE_OCCURRENCES, page_count / 4)
            self.was_different = part.text == VARIES
            self.varies = self.was_different or not is_frequent or part.page != VARIES
            self.chars, self.linked = part.chars, part.linked
            self.prose = self.weight = (part.chars - part.linked) * self.varies
            return
        self.chars = self.linked = self.prose = self.weight = 0
        variable_children, last_rank = [], _UNTITLED
        for child in self.children:
            self.end = child.end
            if child.credit == 1:
                self.chars, self.linked = (
                    self.chars + child.chars,
                    self.linked + child.linked,
                )
                self.prose += child.prose
                self.weight += child.weight * (
                    child.part.is_present / 2 if child.is_box else 1
                )
                if child.varies:
                    child.title_before = last_rank
                    last_rank = child.opening if child.is_headline else _UNTITLED
                    self.title = (
                        last_rank
                        if last_rank == 1 or not variable_children
                        else self.title
                    )
                    variable_children.append(child)
        self.varies = bool(variable_children)
        self.was_different = self.varies and variable_children[0].was_different
        if variable_children:
            self.opening = _RANKS.get(self.tag, variable_children[0].opening)
            wraps_one_child = (
                self.tag in ("div", "section", "hgroup") and len(variable_children) == 1
            )
            self.is_headline = (
                self.tag in _RANKS
                or wraps_one_child
                and variable_children[0].is_headline
            )

    def judge(self) -> None:
        """Determine whether this node is a block container, and set its boilerplate penalty."""
        tag = self.tag
        if not self.names and (
            tag == TEXT or tag in _PROSE_TAGS and tag not in _CONTAINER_TAGS
        ):
            return
        child_tags = {child.tag for child in self.children}
        is_subsection = (
            "p" in child_tags
            and "h1" not in child_tags
            and not child_tags.isdisjoint({"h2", "h3"})
        )
        is_paragraph = self.is_repeated and child_tags <= {TEXT}
        is_fragment = (
            is_paragraph or self.is_headline or is_subsection and tag == "section"
        )
        self.is_box = tag in _CONTAINER_TAGS and not is_fragment or not self.parent
        is_prose = (
            tag in _PROSE_TAGS
            or is_subsection
            or tag == "section"
            and "p" in child_tags
        )
        is_list = tag in ("div", "section", "ul", "ol") and not self.is_headline
        if tag in page_names.BOILERPLATE_TAGS or "hidden" in self.names.split():
            self.credit = 0
        elif (tag == "header" or "header" in self.names) and self._heads_the_article():
            self.is_headline, self.is_box = (
                self.opening != _UNTITLED,
                self.is_box and "p" in child_tags,
            )
        elif tag == "header":
            self.credit = 0
        elif tag == "form" or is_list and self.linked > _MENU_LINK_DENSITY * self.chars:
            self.credit = _SUSPECT_WEIGHT
        else:
            self.credit = (
                page_names.credit(self.names, is_prose) if tag not in _RANKS else 1
            )

    def score(self) -> float:
        bonus = _TITLE_BONUS[min(self.title, self.title_before)]
        return self.weight / self.part.seen * bonus

    def declared(self) -> int:
        """Return the markup priority: 2 for the page's ``<article>``, 1 in ``<main>``, else 0."""
        is_article = self.tag == "article" and (self.title == 1 or not self.is_repeated)
        return 2 * is_article or self.in_main

    def paragraphs(self) -> int:
        return sum(1 + child.is_repeated for child in self.children if child.tag == "p")

    def blocks(self) -> list[int]:
        return [block for part in self.part.walk() for block in part.blocks]

    def _heads_the_article(self) -> bool:
        has_headline = self.opening != _UNTITLED
        return self.in_article or has_headline and (self.in_main or self.was_different)


def _flatten_wrapper(wrapper: WrapperNode) -> list[_Node]:
    """Return the nodes in pre-order, attaching each group's members to the group's parent."""
    nodes, stack = [], [(wrapper, None, False)]
    while stack:
        part, parent, in_repeat = stack.pop()
        if not (is_group := part.is_group):
            nodes.append(node := _Node(part, parent, in_repeat, len(nodes)))
            if parent:
                parent.children.append(node)
            parent = node
        stack += [(child, parent, is_group) for child in reversed(part.parts)]
    return nodes


def _clear_main_slot_penalties(nodes: list[_Node]) -> None:
    """Find the host's main slot and clear the boilerplate penalties on it and its ancestors."""
    multipliers = {None: 1.0}
    best = None
    best_score = 0.0
    for node in nodes:
        multiplier = multipliers[node] = node.credit * multipliers[node.parent]
        if node.is_box and (score := multiplier * node.score()) > best_score:
            is_article_like = (
                min(node.title, node.title_before) != _UNTITLED or node.paragraphs() > 1
            )
            if (
                is_article_like
                or multiplier == 1
                or node.credit > _SUSPECT_WEIGHT
                and not node.is_repeated
            ):
                best, best_score = node, score
    has_penalty = multipliers[best] < 1
    while best and has_penalty:
        best.credit = 1
        best.measure(nodes[0].part.seen)
        best = best.parent


def _iter_content_nodes(root: _Node) -> Iterator[_Node]:
    stack = [root]
    while stack:
        yield (node := stack.pop())
        stack += [
            child
            for child in node.children
            if child.credit == 1 and child.part.is_present
        ]


def _select_article_nodes(main_node: _Node) -> list[_Node]:
    """Return the main container, the preceding headline if it lacks one, and any continuations."""
    selected, node, rank = (
        [main_node],
        main_node,
        min(main_node.title, main_node.opening),
    )
    while node.parent:
        siblings = [
            sibling
            for sibling in node.parent.children
            if sibling is node or sibling.credit == 1
        ]
        first_index = node_index = siblings.index(node)
        for i in reversed(range(node_index)):
            if siblings[i].opening < rank and (
                node is main_node or siblings[i].is_headline
            ):
                first_index, rank = i, siblings[i].opening
        has_headline = first_index < node_index and (
            siblings[first_index].is_headline or main_node.tag != "article"
        )
        selected += [siblings[first_index]] * has_headline
        if (node is main_node or has_headline) and main_node.tag not in (
            "article",
            "main",
        ):
            candidates = siblings if rank == _UNTITLED else siblings[first_index + 1 :]
            continuations = (
                sibling
                for sibling in candidates
                if _is_continuation(sibling, main_node, has_headline)
            )
            selected += (sibling for sibling in continuations if sibling is not node)
        if rank != _UNTITLED:
            break
        node = node.parent
    return selected


def _is_continuation(node: _Node, main_node: _Node, shares_headline: bool) -> bool:
    if not node.prose:
        return shares_headline and node.tag in _SUBHEADING_TAGS
    is_long = (
        node.prose / node.part.seen
        >= _CONTINUATION_RATIO * main_node.prose / main_node.part.seen
    )
    is_prose = (
        node.paragraphs() > 0
        or node.tag in _PROSE_TAGS
        and node.tag not in _CONTAINER_TAGS
    )
    if shares_headline:
        return is_long or is_prose
    shares_article_label = (
        node.part.label == main_node.part.label
        and page_names.ARTICLE_NAME.search(main_node.names)
    )
    return is_long and is_prose and not node.is_repeated or bool(shares_article_label)


def _filter_content_blocks(
    article_nodes: list[_Node], main_node: _Node, texts: list[str]
) -> list[int]:
    """Return the nodes' blocks, excluding boilerplate, static text, comments and their headings."""
    content_blocks = set()
    headings = {}
    stack = list(article_nodes)
    while stack:
        node = stack.pop()
        if (
            not node.part.is_present
            or node is not main_node
            and _is_reader_comments(node, texts)
        ):
            continue
        if node.tag != TEXT:
            is_component = (
                node.tag == "div" or node.names
            ) and node.tag not in _SUBHEADING_TAGS
            if node.varies or not (is_component and main_node.varies):
                stack += [child for child in node.children if child.credit == 1]
        elif node.parent.tag in _SUBHEADING_TAGS:
            headings |= dict.fromkeys(node.part.blocks, node.varies)
        # Inside explicit article markup, a plain paragraph is never treated as template text.
        elif node.varies or main_node.declared() and node.parent.tag != "div":
            content_blocks.update(node.part.blocks)
    if headings:
        last_content_block = max(content_blocks, default=-1)
        last_block = max(
            block for article_node in article_nodes for block in article_node.blocks()
        )
        for block, varies in sorted(headings.items(), reverse=True):
            if (
                block + 1 in content_blocks
                or varies
                and (
                    block < last_content_block
                    or block == last_block
                    or not content_blocks
                )
            ):
                content_blocks.add(block)
    return sorted(content_blocks)


def _is_reader_comments(node: _Node, texts: list[str]) -> bool:
    """Return whether the node is a nested article or a list of comments after the prose.

    Records count as comments only if they have an author or a comments heading. Other records,
    such as the steps of a recipe, are part of the article.
    """
    if node.tag == "article":
        return node.in_article
    if node.tag not in ("div", "section", "ul", "ol"):
        return False
    records = [
        candidate for candidate in (node, *node.children) if _is_record(candidate)
    ]
    following_tags = (
        sibling.tag for sibling in node.parent.children if sibling.start > node.start
    )
    if not records or "p" in following_tags:
        return False
    if any(
        page_names.STEP_NAME.search(candidate.names) for candidate in (node, *records)
    ):
        return False
    first_block = min(node.blocks(), default=0)
    captions = (
        text
        for text in texts[max(first_block - 1, 0) : first_block + 1]
        if text.count(" ") < 4
    )
    if any(map(page_names.COMMENTS_HEADING.search, captions)):
        return True
    return any(_has_author(record, node, texts) for record in records)


def _is_record(node: _Node) -> bool:
    return (
        node.is_repeated
        and len(node.children) > 1
        and (node.is_box or node.tag == "li")
    )


def _has_author(record: _Node, container: _Node, texts: list[str]) -> bool:
    """Return whether a record has author markup or starts with a single-word name."""
    if any(page_names.AUTHOR_NAME.search(part.label) for part in record.part.walk()):
        return True
    first_child = record.children[0]
    is_optional = record.part.is_optional or container.part.is_optional
    if not (record.is_box and is_optional) or first_child.tag in ("h2", "h3"):
        return False
    names = [texts[block] for block in first_child.blocks()]
    return bool(names) and all(" " not in name and name[0].isalpha() for name in names)
