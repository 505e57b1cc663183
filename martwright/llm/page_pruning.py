"""Main content extraction for a single page, using site-level style node importance scores."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from martwright.llm.html_outline import HEADING_TAGS, Element, Hint, TextBlock

# The more layouts a node has across its site, the more its presentation outweighs its descendants.
_ATTENUATION = 0.9

# Weight multiplier for the text of a subtree that is marked up as main content.
_MAIN_WEIGHT = 10.0

# Minimum share of its parent's importance-weighted text a child needs to become the main subtree.
_DOMINANT_SHARE = 0.6

# Body text ranks below the six heading levels.
_TEXT_LEVEL = 7

_PROSE = HEADING_TAGS | frozenset("blockquote dl li ol p pre ul".split())


class NodeImportance(NamedTuple):
    """A style node's entropy-based importance scores (0 to 1), layout count and mean text length."""

    content: float
    presentation: float
    layouts: int
    chars_per_page: float


@dataclass(eq=False)
class _Subtree:
    """An element with aggregates over its descendants. Sizes are site-wide means, not per page."""

    element: Element
    style: NodeImportance
    children: list[_Subtree] = field(default_factory=list)
    page_chars: int = 0
    own_size: float = 0.0
    size: float = 0.0
    important_size: float = 0.0
    importance: float = 0.0
    peak_importance: float = 0.0
    holds_headline: bool = False
    holds_main: bool = False
    holds_column_titles: bool = False
    holds_table: bool = False
    is_furniture: bool = False
    is_noise: bool = False


def extract_main_blocks(
    elements: Sequence[Element],
    text_blocks: Sequence[TextBlock],
    node_ids: Sequence[int],
    importance_by_node: Mapping[int, NodeImportance],
    threshold: float,
) -> list[str]:
    """Return the text blocks of the main subtree after pruning low-importance subtrees.

    A subtree is noise if nothing in it exceeds ``threshold`` times the importance of the page's
    highest-weighted text. The cutoff is relative, so content is retained even if every page of the
    site repeats it. Data tables are kept or dropped as a whole, and a recurring heading is kept or
    dropped with the text under it.
    """
    subtrees = _build_subtrees(elements, text_blocks, node_ids, importance_by_node)
    _mark_boilerplate(subtrees)
    for subtree in reversed(subtrees):
        _score_subtree(subtree)
    top_subtree = max(
        subtrees, key=lambda subtree: subtree.own_size * subtree.style.content
    )
    cutoff = threshold * top_subtree.style.content
    for subtree in subtrees:
        subtree.is_noise = not subtree.size or subtree.peak_importance <= cutoff

    content_elements = _select_content_elements(
        _find_main_subtree(subtrees[0], cutoff), cutoff
    )
    blocks = [(subtrees[block.element], block.text) for block in text_blocks]
    return _drop_orphan_headings(
        [block for block in blocks if block[0] in content_elements], cutoff
    )


def _build_subtrees(
    elements: Sequence[Element],
    text_blocks: Sequence[TextBlock],
    node_ids: Sequence[int],
    importance_by_node: Mapping[int, NodeImportance],
) -> list[_Subtree]:
    subtrees = [
        _Subtree(element, importance_by_node[node_id])
        for element, node_id in zip(elements, node_ids)
    ]
    block_counts = Counter(node_ids[block.element] for block in text_blocks)
    for block in text_blocks:
        subtree = subtrees[block.element]
        subtree.page_chars += len(block.text)
        subtree.own_size += (
            subtree.style.chars_per_page / block_counts[node_ids[block.element]]
        )
    for subtree in reversed(subtrees[1:]):
        parent = subtrees[subtree.element.parent]
        parent.children.append(subtree)
        parent.page_chars += subtree.page_chars
    return subtrees


def _mark_boilerplate(subtrees: list[_Subtree]) -> None:
    """Flag subtrees as boilerplate based on markup hints.

    The hint is ignored for elements that wrap ``<main>``, or both an ``<h1>`` and most of the text.
    """
    ancestors_by_tag: dict[str, set[int]] = {"main": set(), "h1": set()}
    for idx in range(len(subtrees) - 1, 0, -1):
        element = subtrees[idx].element
        for tag, ancestors in ancestors_by_tag.items():
            if element.tag == tag or idx in ancestors:
                ancestors.add(element.parent)
    for idx, subtree in enumerate(subtrees[1:], 1):
        has_most_text = 2 * subtree.page_chars > subtrees[0].page_chars
        wraps_content = idx in ancestors_by_tag["main"] or (
            idx in ancestors_by_tag["h1"] and has_most_text
        )
        is_boilerplate = subtree.element.hint == Hint.FURNITURE and not wraps_content
        if is_boilerplate or subtrees[subtree.element.parent].is_furniture:
            subtree.is_furniture, subtree.own_size = True, 0.0


def _score_subtree(subtree: _Subtree) -> None:
    """Combine the element's own importance with its children's. Children must be scored first."""
    style, tag = subtree.style, subtree.element.tag
    subtree.size = subtree.own_size
    subtree.important_size = content_sum = subtree.own_size * style.content
    subtree.peak_importance = style.content if subtree.own_size else 0.0
    for child in subtree.children:
        subtree.size += child.size
        subtree.important_size += child.important_size
        subtree.peak_importance = max(subtree.peak_importance, child.peak_importance)
        subtree.holds_headline |= child.holds_headline
        subtree.holds_main |= child.holds_main
        subtree.holds_column_titles |= (
            child.holds_column_titles or child.element.tag == "th"
        )
        subtree.holds_table |= child.holds_table or child.element.tag == "table"
        content_sum += child.size * child.importance
    if not subtree.size:
        return
    content_weight = _ATTENUATION**style.layouts if subtree.children else 1.0
    content_importance = content_sum / subtree.size
    subtree.importance = (
        1 - content_weight
    ) * style.presentation + content_weight * content_importance
    subtree.peak_importance = max(subtree.peak_importance, subtree.importance)
    subtree.holds_headline |= tag == "h1"
    if subtree.element.hint == Hint.MAIN and not subtree.holds_main:
        subtree.holds_main = True
        subtree.important_size *= _MAIN_WEIGHT


def _find_main_subtree(subtree: _Subtree, cutoff: float) -> _Subtree:
    """Descend while a single child container dominates and has no related sibling content."""
    in_main = False
    while subtree.element.tag != "article":
        candidates = [child for child in subtree.children if not child.is_noise]
        best = max(candidates, key=lambda child: child.important_size, default=None)
        if best is None or best.element.tag in _PROSE or _is_data_table(best):
            break
        if best.important_size < _DOMINANT_SHARE * subtree.important_size:
            break
        has_own_text = subtree.own_size and subtree.style.content > cutoff
        has_related_sibling = any(
            _is_related_sibling(sibling, best)
            for sibling in candidates
            if sibling is not best
        )
        if (has_own_text or has_related_sibling) and (in_main or not best.holds_main):
            break
        subtree, in_main = best, in_main or best.element.hint == Hint.MAIN
    return subtree


def _is_related_sibling(sibling: _Subtree, best: _Subtree) -> bool:
    """Return whether a sibling contains the headline, is plain prose or is a section like ``best``."""
    _, tag, names, _ = sibling.element
    is_same_kind = (tag, names) == best.element[1:3] and (
        bool(names) or tag == "section"
    )
    return sibling.holds_headline or (tag in _PROSE and not names) or is_same_kind


def _select_content_elements(main_subtree: _Subtree, cutoff: float) -> set[_Subtree]:
    """Return the elements of the main subtree whose own text should be kept."""
    selected, stack = set(), [(main_subtree, False)]
    while stack:
        subtree, in_data_table = stack.pop()
        in_data_table = in_data_table or _is_data_table(subtree)
        if in_data_table or _is_title(subtree) or subtree.style.content > cutoff:
            selected.add(subtree)
        stack += [
            (child, in_data_table)
            for child in subtree.children
            if not child.is_furniture
            and (in_data_table or _is_title(child) or not child.is_noise)
        ]
    return selected


def _drop_orphan_headings(
    blocks: Sequence[tuple[_Subtree, str]], cutoff: float
) -> list[str]:
    """Return the texts, dropping recurring subheadings (e.g. "Comments") whose section is empty."""
    texts, next_level = [], 0
    for subtree, text in reversed(blocks):
        tag = subtree.element.tag
        level = int(tag[1]) if tag in HEADING_TAGS else _TEXT_LEVEL
        is_orphan = 1 < level < _TEXT_LEVEL and next_level <= level
        if not is_orphan or subtree.style.content > cutoff:
            texts.append(text)
            next_level = level
    return texts[::-1]


def _is_data_table(subtree: _Subtree) -> bool:
    """Return whether the subtree is a data table rather than a layout table.

    A layout table has no header cells, or contains the headline or nested tables.
    """
    is_layout = (
        subtree.holds_table or subtree.holds_headline or not subtree.holds_column_titles
    )
    return subtree.element.tag == "table" and not is_layout


def _is_title(subtree: _Subtree) -> bool:
    """Return whether the element is a heading, definition term or table header.

    These repeat across a site but are part of the surrounding content.
    """
    return subtree.element.tag in HEADING_TAGS or subtree.element.tag in ("dt", "th")
